"""Column expressions over landed file names and paths.

File names follow ``TD-LTE_MRO_<vendor>_OMC<nid>_[<enbid>_]<yyyyMMddHHmmss>_<tag>.<ext>``:
split on ``_`` the vendor is token 2 and the eNB token 4 (from 0), and the
file time is the last 14-digit group followed by ``_`` or ``.``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellcover import config

FILE_TIME_PATTERN = r".+_(\d{14})[_.].+"


def tokens(name: Column) -> Column:
    return F.split(name, "_")


def token(name: Column, i: int) -> Column:
    """Token i (from 0) of the name, NULL when there are fewer tokens."""
    return F.get(tokens(name), i)


def ntokens(name: Column) -> Column:
    return F.size(tokens(name))


def vendor_token(name: Column) -> Column:
    return token(name, 2)


def enb_from_name(name: Column) -> Column:
    """Token 4 as an integer when it is all digits, else NULL."""
    t = token(name, 4)
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("int"))


def file_time(name: Column) -> Column:
    """The file's timestamp from its name, NULL when absent or invalid."""
    digits = F.regexp_extract(name, FILE_TIME_PATTERN, 1)
    # Written out, so that no time zone shifts an hour that its clocks skip.
    return F.regexp_replace(digits, r"(....)(..)(..)(..)(..)(..)", "$1-$2-$3 $4:$5:$6").try_cast("timestamp_ntz")


def hour_of(ts: Column) -> Column:
    return F.concat(F.left(ts.cast("timestamp_ntz").cast("string"), F.lit(13)), F.lit(":00:00")).cast("timestamp_ntz")


def file_hour(name: Column) -> Column:
    return hour_of(file_time(name))


def normalise_vendor(vendor: Column) -> Column:
    return F.upper(F.regexp_replace(vendor, r"^\s+|\s+$", ""))


def vendor_extension(vendor: Column) -> Column:
    """Extension of a vendor's landed MRO files: '.gz' or '.zip'."""
    return F.when(vendor.isin(*config.GZ_VENDORS), F.lit(".gz")).otherwise(F.lit(".zip"))


def vendor_route(vendor: Column) -> Column:
    """'single' for vendors that land one document per file, else 'bundle'."""
    return F.when(vendor.isin(*config.SINGLE_ROUTE_VENDORS), F.lit("single")).otherwise(F.lit("bundle"))


def date_dir(hour: Column, vendor: Column) -> Column:
    expr = None
    for v, (fmt, _depth, _ext, _route) in config.VENDOR_LAYOUTS.items():
        cond = vendor == v
        val = F.date_format(hour, fmt)
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    return expr


def dir_depth(vendor: Column) -> Column:
    return F.when(vendor.isin(*config.GZ_VENDORS), F.lit(2)).otherwise(F.lit(1))


def base_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)
