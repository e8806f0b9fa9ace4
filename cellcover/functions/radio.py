"""Column expressions over raw radio codes.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation (array lambdas are interpreted, but remain JVM-side).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellcover import config


def decode_rsrp(code: Column) -> Column:
    """Raw RSRP code to dBm; NULL for a NULL code and for code 141 (0 dBm)."""
    return F.when(code != config.RSRP_OFFSET, code - config.RSRP_OFFSET)


def operator_code(earfcn: Column) -> Column:
    """EARFCN to operator 0 (own), 1 or 2 (competitors); NULL otherwise."""
    expr = None
    for code, earfcns in config.BAND_PLAN.items():
        cond = earfcn.isin(*earfcns)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr


def sc_dbm(samples_serving: str = "serving") -> Column:
    return decode_rsrp(F.col(f"{samples_serving}.rsrp"))


def nc_levels(neighbours: str = "neighbours") -> Column:
    """Array of decoded neighbour levels, in neighbour order."""
    return F.transform(F.col(neighbours), lambda n: decode_rsrp(n["rsrp"]))


def decoded_neighbours(neighbours: Column) -> Column:
    """Each neighbour row as (nc, op, earfcn): decoded level, operator code
    and carrier, computed once per row for the per-operator bests."""
    return F.transform(
        neighbours,
        lambda n: F.struct(
            decode_rsrp(n["rsrp"]).alias("nc"), operator_code(n["earfcn"]).alias("op"), n["earfcn"].alias("earfcn")
        ),
    )


def own_best_decoded(sc: Column, rows: Column) -> Column:
    """``own_best`` over rows of ``decoded_neighbours``."""
    own_rows = F.filter(rows, lambda x: x["op"] == 0)
    any_missing = F.exists(own_rows, lambda x: x["nc"].isNull())
    best_nc = F.array_max(F.transform(own_rows, lambda x: x["nc"]))
    return F.when(sc.isNull() | any_missing, F.lit(None).cast("int")).otherwise(F.greatest(sc, best_nc))


def competitor_best_decoded(rows: Column, op: int) -> Column:
    """``competitor_best`` over rows of ``decoded_neighbours``."""
    return F.aggregate(
        rows,
        F.lit(None).cast("int"),
        lambda acc, x: F.when(
            x["op"] == op,
            F.when(x["nc"].isNull(), F.lit(None).cast("int")).otherwise(F.greatest(acc, x["nc"])),
        ).otherwise(acc),
    )


def own_best(sc: Column, neighbours: Column) -> Column:
    """Best own-network level of a sample, with the parser's missing rules.

    The maximum of the serving level and every own-network neighbour level,
    but NULL when the serving level or any own-network neighbour level is
    missing (a missing level acted as 0 dBm and voided the comparison).
    """
    own_rows = F.filter(neighbours, lambda n: operator_code(n["earfcn"]) == 0)
    any_missing = F.exists(own_rows, lambda n: decode_rsrp(n["rsrp"]).isNull())
    best_nc = F.array_max(F.transform(own_rows, lambda n: decode_rsrp(n["rsrp"])))
    return F.when(sc.isNull() | any_missing, F.lit(None).cast("int")).otherwise(F.greatest(sc, best_nc))


def competitor_best(neighbours: Column, op: int) -> Column:
    """Best level of one competitor: the maximum after its last missing level.

    Each missing level of that operator resets the running best, so only the
    rows after the last missing one count; NULL when there are none.
    """
    return F.aggregate(
        neighbours,
        F.lit(None).cast("int"),
        lambda acc, n: F.when(
            operator_code(n["earfcn"]) == op,
            F.when(decode_rsrp(n["rsrp"]).isNull(), F.lit(None).cast("int")).otherwise(
                F.greatest(acc, decode_rsrp(n["rsrp"]))
            ),
        ).otherwise(acc),
    )


def plain_best(neighbours: Column, op: int) -> Column:
    """Greatest present level of one operator's neighbour rows (NULL if none)."""
    return F.array_max(
        F.transform(
            F.filter(neighbours, lambda n: operator_code(n["earfcn"]) == op),
            lambda n: decode_rsrp(n["rsrp"]),
        )
    )


def count_true(pred: Column) -> Column:
    """Count of rows where pred holds; NULL, not 0, when it never holds."""
    return F.sum(F.when(pred, F.lit(1)))


def count_true0(pred: Column) -> Column:
    """Count of rows where pred holds; 0 when it never holds."""
    return F.count(F.when(pred, F.lit(1)))


def max_gsm_rssi(neighbours: Column) -> Column:
    """Greatest non-negative GSM RSSI of the neighbour rows, NULL if none."""
    return F.array_max(
        F.filter(F.transform(neighbours, lambda n: n["gsm_rssi"]), lambda r: r >= 0)
    )


def overlap_flag(sc: Column, neighbours: Column, missing_sc_as_zero: bool = True) -> Column:
    """More than three neighbours within 6 dB of serving (a missing serving
    level acts as 0 dBm unless ``missing_sc_as_zero`` is off)."""
    base = F.coalesce(sc, F.lit(0)) if missing_sc_as_zero else sc
    close = F.filter(
        neighbours,
        lambda n: decode_rsrp(n["rsrp"]).isNotNull()
        & F.coalesce((base - decode_rsrp(n["rsrp"])) <= config.OVERLAP_DB, F.lit(False)),
    )
    return F.size(close) > config.OVERLAP_MIN_NEIGHBOURS


def sector(eci: Column) -> Column:
    return eci % 256


def coverage_group(eci: Column) -> Column:
    return eci % 256 % 3


def dw_end_date(starttime: Column) -> Column:
    """Expiry date of a file's rows: its date plus the retention period."""
    return F.date_add(F.to_date(starttime), config.RETENTION_DAYS)
