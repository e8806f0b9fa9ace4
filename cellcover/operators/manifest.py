"""Discovery of landed files and the processing ledger.

The landing listing (one row per file per hourly scan) and the ledger (one
row per file sent for processing) are both append-only tables that grow with
the data. Everything here is a projection, filter, hash aggregate or
equi-join over them; the source configuration is a small dimension.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcover import config, schemas
from cellcover.functions import files


# -- source configuration --------------------------------------------------

CONFIG_COLUMNS = ("id", "omc_name", "vendor", "area", "ip", "user", "password", "port", "type", "path", "mode")


def read_source_config(spark: SparkSession, path: str, encoding: str = "GBK") -> DataFrame:
    """Read the headerless source configuration file (11 text fields).

    GBK text needs ``spark.sql.legacy.javaCharsets=true`` on recent Spark.
    """
    schema = ", ".join(f"{c} string" for c in CONFIG_COLUMNS)
    return spark.read.schema(schema).option("encoding", encoding).csv(path)


def source_config_scan(sources: DataFrame) -> DataFrame:
    """Source ids, normalised vendor and connection fields; no login secrets."""
    return sources.select(
        F.col("id").try_cast("int").alias("nid"),
        files.normalise_vendor(F.col("vendor")).alias("vendor"),
        "ip", "port", "type", "path", "mode",
    )


def source_vendors(sources: DataFrame) -> DataFrame:
    """Every integer source id with all its vendors, in text order; a repeated
    id can have several, and a source without any has an empty list."""
    s = source_config_scan(sources).where(F.col("nid").isNotNull())
    return s.groupBy("nid").agg(F.array_sort(F.collect_set("vendor")).alias("vendors"))


def known_sources(sources: DataFrame) -> DataFrame:
    """One row per source id with a known vendor, the first in text order."""
    known = F.filter("vendors", lambda v: v.isin(*config.VENDOR_LAYOUTS))
    return source_vendors(sources).select("nid", F.get(known, 0).alias("vendor")).where(F.col("vendor").isNotNull())


# -- listing ---------------------------------------------------------------

def first_rows(listed: DataFrame, *columns: str) -> DataFrame:
    """One row per path with nid, filename and the given columns: the latest
    listing wins, then modification time and size; source id and name break any
    remaining tie so reruns agree."""
    latest = F.max_by(F.struct("nid", "filename", *columns), F.struct("listed_at", "modification_time", "size", "nid", "filename"))
    return listed.groupBy("path").agg(latest.alias("l")).select("l.nid", "path", "l.filename", *[f"l.{c}" for c in columns])


def manifest_scan(landing: DataFrame) -> DataFrame:
    """Latest listing of every landed path, with first and last listing time."""
    times = landing.select(
        "*", F.struct("listed_at", "modification_time", "size", "nid", "filename").alias("_order")).groupBy("path").agg(
        F.max("_order").alias("l"), F.min("listed_at").alias("first_listed"), F.max("listed_at").alias("last_listed"))
    return times.select("l.nid", "path", "l.filename", "l.size", "l.modification_time", "first_listed", "last_listed")


def filename_metadata(landing: DataFrame) -> DataFrame:
    """Vendor, eNB and file hour of every distinct listed file name."""
    n = landing.select("filename").distinct()
    name = F.col("filename")
    return n.select(
        "filename",
        files.ntokens(name).alias("ntokens"),
        files.vendor_token(name).alias("vendor"),
        files.token(name, 4).alias("enb_token"),
        files.enb_from_name(name).alias("enbid"),
        files.file_time(name).alias("file_time"),
        files.file_hour(name).alias("file_hour"),
    )


def valid_files(landing: DataFrame, sources: DataFrame) -> DataFrame:
    """Listing rows of MRO files that end as one of their source's vendors has
    it, with that vendor (the first in text order)."""
    name = F.col("filename")
    vendors = F.when(F.size("vendors") == 0, F.array(F.lit(None).cast("string"))).otherwise(F.col("vendors"))
    fitting = F.filter(vendors, lambda v: name.endswith(files.vendor_extension(v)))
    rows = landing.where(name.contains("MRO")).join(source_vendors(sources), "nid").withColumn("_fitting", fitting)
    return rows.where(F.size("_fitting") > 0).select(*landing.columns, F.get("_fitting", 0).alias("vendor"))


def valid_file_filter(landing: DataFrame, sources: DataFrame, hour: dt.datetime) -> DataFrame:
    """Listed MRO files with their vendor's extension and the requested hour."""
    wanted = landing.where(files.file_hour(F.col("filename")) == F.lit(hour).cast("timestamp_ntz"))
    return first_rows(valid_files(wanted, sources), "vendor")


def vendor_route(landing: DataFrame) -> DataFrame:
    """Route label of each listed file with at least four name tokens.

    The label only says how the file was dispatched; archive reading goes by
    content, not by this label.
    """
    p = first_rows(landing.where(files.ntokens(F.col("filename")) >= 4))
    v = files.vendor_token(F.col("filename"))
    return p.select("path", v.alias("vendor"), files.vendor_route(v).alias("route"))


def source_filter(landing: DataFrame, source_ids) -> DataFrame:
    """Listing rows of the given source ids only (an empty set keeps none)."""
    ids = [int(i) for i in source_ids]
    if not ids:
        return landing.where(F.lit(False))
    return landing.where(F.col("nid").isin(ids))


def source_hour_plan(spark: SparkSession, sources: DataFrame, hours) -> DataFrame:
    """Every configured source paired with every requested hour.

    The requested hours are a parameter list, so each source row simply
    expands into one row per hour (no join).
    """
    s = known_sources(sources)
    hour_list = F.array(*[F.lit(h).cast("timestamp_ntz") for h in hours]) if hours else F.array().cast("array<timestamp_ntz>")
    p = s.select("nid", "vendor", F.explode(hour_list).alias("hour"))
    v = F.col("vendor")
    return p.select(
        "nid", "hour", "vendor",
        files.date_dir(F.col("hour"), v).alias("date_dir"),
        files.dir_depth(v).alias("depth"),
        files.vendor_extension(v).alias("ext"),
    )


def finished_files(ledger: DataFrame) -> DataFrame:
    """(nid, filename) pairs the ledger records as finished, each once, so a
    file sent many times cannot skew the join that uses them."""
    return ledger.where(F.col("taskend").isNotNull()).select("nid", "filename").distinct()


def new_file_anti_join(landing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Listed paths not yet finished according to the ledger, one row each.

    Files sent but never finished do not count as seen, so they are offered
    again.
    """
    return first_rows(landing.join(finished_files(ledger), ["nid", "filename"], "left_anti"))


def lookback_filter(landing: DataFrame, as_of: dt.datetime, hours: int = config.LOOKBACK_HOURS) -> DataFrame:
    """Listed files whose hour is the as-of hour or one of the hours before."""
    h = as_of.replace(minute=0, second=0, microsecond=0)
    lo = h - dt.timedelta(hours=hours - 1)
    rows = landing.withColumn("file_hour", files.file_hour(F.col("filename"))).where(
        (F.col("file_hour") >= F.lit(lo).cast("timestamp_ntz")) & (F.col("file_hour") <= F.lit(h).cast("timestamp_ntz")))
    return first_rows(rows, "file_hour")


def hourly_discovery(
    landing: DataFrame, sources: DataFrame, ledger: DataFrame, as_of: dt.datetime,
    lookback: int = config.LOOKBACK_HOURS,
) -> DataFrame:
    """Landed MRO files of the last ``lookback`` hours not yet finished.

    ``as_of`` is the run's whole hour H; the listing is taken as of minute 20
    of H, and a file is new until a ledger row with its source and name has
    finished.
    """
    h = as_of.replace(minute=0, second=0, microsecond=0)
    name = F.col("filename")
    fh = files.file_hour(name)
    listed = landing.where(
        (F.col("listed_at") <= F.lit(h + dt.timedelta(minutes=20)).cast("timestamp_ntz"))
        & (files.ntokens(name) >= 4)
        & (fh >= F.lit(h - dt.timedelta(hours=lookback - 1)).cast("timestamp_ntz"))
        & (fh <= F.lit(h).cast("timestamp_ntz")))
    valid = valid_files(listed, sources)
    # The ledger grows without end while an hour's candidates are few: look up
    # only these in it (they are small enough to broadcast, so the ledger
    # streams through without a shuffle), then drop the finished ones.
    done = finished_files(ledger.join(valid.select("nid", "filename").distinct(), ["nid", "filename"], "left_semi"))
    c = first_rows(valid.join(done, ["nid", "filename"], "left_anti"))
    v = files.vendor_token(name)
    return c.select("nid", "path", "filename", v.alias("vendor"), fh.alias("filetime"), files.vendor_route(v).alias("route"))


def first_discovery_hours(landing: DataFrame, sources: DataFrame, ledger: DataFrame,
                          lookback: int = config.LOOKBACK_HOURS) -> DataFrame:
    """For every listed path, the run hour that first discovers it (the hour
    of its first listing), kept only when that run would offer it: a valid
    MRO name with its vendor's extension, a file hour within the lookback,
    and not yet finished in the ledger."""
    first = landing.groupBy("path", "nid", "filename").agg(F.min("listed_at").alias("listed_at"))
    name = F.col("filename")
    run = files.hour_of(F.col("listed_at"))
    fh = files.file_hour(name)
    ok = (files.ntokens(name) >= 4) & (fh >= run - F.expr(f"INTERVAL {lookback - 1} HOURS")) & (fh <= run)
    c = valid_files(first.where(ok), sources).join(finished_files(ledger), ["nid", "filename"], "left_anti")
    return c.select("path", "filename", run.alias("run_hour"), fh.alias("file_hour"))


def ledger_rows(found: DataFrame, sent_at: dt.datetime) -> DataFrame:
    """New ledger rows for dispatched files: sent now, not begun or finished."""
    ts = F.lit(sent_at).cast("timestamp_ntz")
    none = F.lit(None).cast("timestamp_ntz")
    return found.select(
        F.col("nid").cast("int").alias("nid"), "filename", F.col("filetime").cast("timestamp_ntz").alias("filetime"),
        ts.alias("tasksend"), none.alias("taskbegin"), none.alias("taskend"),
        F.lit(None).cast("string").alias("status"), "route",
    )


def ledger_append_rows(landing: DataFrame, ledger: DataFrame, sent_at: dt.datetime) -> DataFrame:
    """Ledger rows to append for files not yet finished, excluding rows this
    same send already recorded (so a rerun with the same time adds nothing)."""
    new = new_file_anti_join(landing, ledger)
    name = F.col("filename")
    v = files.vendor_token(name)
    found = new.select(
        "nid", "filename", files.file_hour(name).alias("filetime"), files.vendor_route(v).alias("route")
    ).where(F.col("filetime").isNotNull())
    rows = ledger_rows(found, sent_at)
    seen = ledger.select("nid", "filename", "tasksend")
    return rows.join(seen, ["nid", "filename", "tasksend"], "left_anti").select(*schemas.LEDGER_COLUMNS)


def ledger_state(ledger: DataFrame) -> DataFrame:
    """Latest processing state of every (source, file name) in the ledger."""
    latest = F.max_by(
        F.struct("filetime", "tasksend", "taskbegin", "taskend", "route"),
        F.struct("tasksend", "taskbegin", "taskend"),
    )
    agg = ledger.groupBy("nid", "filename").agg(latest.alias("l"), F.count(F.lit(1)).alias("sends"))
    return agg.select(
        "nid", "filename", "l.filetime", "l.tasksend", "l.taskbegin", "l.taskend", "l.route", "sends",
        F.col("l.taskend").isNotNull().alias("finished"),
    )


def apply_status_events(ledger: DataFrame, events: DataFrame) -> DataFrame:
    """Upsert processing events onto the ledger.

    ``events`` has (nid, filename, kind, at) with kind 'begin' or 'end'. Every
    ledger row of a (nid, filename) pair takes the latest event time of each
    kind; a kind without events keeps its value; events of unknown pairs
    insert nothing. Replaying events changes nothing.
    """
    ev = events.groupBy("nid", "filename").agg(
        F.max(F.when(F.col("kind") == "begin", F.col("at"))).alias("ev_begin"),
        F.max(F.when(F.col("kind") == "end", F.col("at"))).alias("ev_end"),
    )
    j = ledger.join(ev, ["nid", "filename"], "left")
    return j.select(
        "nid", "filename", "filetime", "tasksend",
        F.coalesce("ev_begin", "taskbegin").alias("taskbegin"),
        F.coalesce("ev_end", "taskend").alias("taskend"),
        "route",
    )


def backfill_scan(landing: DataFrame, sources: DataFrame, vendors, dates) -> DataFrame:
    """Listed MRO files of the chosen vendors whose date directory is one of
    the chosen dates."""
    vs = [v.strip().upper() for v in vendors]
    ds = [d.strftime("%Y%m%d") if isinstance(d, (dt.date, dt.datetime)) else str(d).replace("-", "") for d in dates]
    dd = F.regexp_replace(F.substring_index(F.col("path"), "/", 1), "-", "")
    chosen = source_vendors(sources).select("nid", F.get(F.filter("vendors", lambda v: v.isin(*vs)), 0).alias("vendor"))
    rows = landing.where(F.col("filename").contains("MRO") & dd.isin(*ds)).join(chosen.where(F.col("vendor").isNotNull()), "nid")
    return first_rows(rows, "vendor").select("nid", "vendor", "path", "filename", date_dir_day(F.col("path")).alias("day"))


def hour_value(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(str(value))


def latest_listing(landing: DataFrame) -> dt.datetime:
    """Time of the most recent listing scan (the default as-of time)."""
    return landing.agg(F.max("listed_at").alias("t")).first()["t"]


def first_listed_day(landing: DataFrame) -> dt.date:
    return landing.agg(F.min(date_dir_day(F.col("path"))).alias("d")).first()["d"]


def latest_file_hour(landing: DataFrame) -> dt.datetime:
    """Most recent file hour named in the listing (the default run hour)."""
    return landing.agg(F.max(files.file_hour(F.col("filename"))).alias("h")).first()["h"]


def date_dir_day(path: Column) -> Column:
    """Day named by the first path segment (``yyyyMMdd`` or ``yyyy-MM-dd``)."""
    dd = F.regexp_replace(F.substring_index(path, "/", 1), "-", "")
    return F.try_to_timestamp(dd, F.lit("yyyyMMdd")).cast("date")


# ---------------------------------------------------------------------------
# The same results stated in plain SQL (DuckDB dialect) over the stored
# listing, ledger and configuration tables, with each job's default
# parameters (latest file hour, latest listing, first listed day).

_FILE_HOUR_SQL = (
    "date_trunc('hour', try_strptime(nullif(regexp_extract({n}, '.+_(\\d{{14}})[_.].+', 1), ''), "
    "'%Y%m%d%H%M%S'))"
)


def _file_hour_sql(n: str) -> str:
    return _FILE_HOUR_SQL.format(n=n)


#: Keeps a path's first row in the order of the manifest.
FIRST_ROW_SQL = """
QUALIFY row_number() OVER (PARTITION BY path
        ORDER BY listed_at DESC, modification_time DESC, size DESC, nid DESC, filename DESC) = 1
"""

#: A vendor's file extension.
_EXT_SQL = "CASE WHEN {v} IN ('NSN', 'DATANG') THEN '.gz' ELSE '.zip' END"

SOURCES_SQL = """src AS (
  SELECT DISTINCT TRY_CAST(id AS INTEGER) AS nid, upper(trim(vendor)) AS vendor
  FROM mr_sources WHERE TRY_CAST(id AS INTEGER) IS NOT NULL),
valid AS (
  SELECT l.nid, l.path, l.filename, l.listed_at, l.modification_time, l.size, min(s.vendor) AS vendor
  FROM mr_landing l JOIN src s ON l.nid = s.nid
  WHERE contains(l.filename, 'MRO') AND suffix(l.filename, """ + _EXT_SQL.format(v="s.vendor") + """)
  GROUP BY ALL),
maxh AS (SELECT max(""" + _file_hour_sql("filename") + """) AS h FROM mr_landing)"""

SOURCE_CONFIG_SCAN_SQL = """
SELECT TRY_CAST(id AS INTEGER) AS nid, upper(trim(vendor)) AS vendor, ip, port, type, path, mode
FROM mr_sources
"""

MANIFEST_SCAN_SQL = """
SELECT nid, path, filename, size, modification_time, first_listed, last_listed FROM (
  SELECT *, row_number() OVER (PARTITION BY path
            ORDER BY listed_at DESC, modification_time DESC, size DESC, nid DESC, filename DESC) AS rn,
         min(listed_at) OVER (PARTITION BY path) AS first_listed,
         max(listed_at) OVER (PARTITION BY path) AS last_listed
  FROM mr_landing) WHERE rn = 1
"""

FILENAME_METADATA_SQL = """
SELECT filename, CAST(len(t) AS INTEGER) AS ntokens, t[3] AS vendor, t[5] AS enb_token,
       CASE WHEN regexp_full_match(t[5], '[0-9]+') THEN TRY_CAST(t[5] AS INTEGER) END AS enbid,
       try_strptime(nullif(regexp_extract(filename, '.+_(\\d{14})[_.].+', 1), ''), '%Y%m%d%H%M%S') AS file_time,
       """ + _file_hour_sql("filename") + """ AS file_hour
FROM (SELECT DISTINCT filename, string_split(filename, '_') AS t FROM mr_landing)
"""

VALID_FILE_FILTER_SQL = "WITH " + SOURCES_SQL + """
SELECT nid, path, filename, vendor FROM valid WHERE """ + _file_hour_sql("filename") + """ = (SELECT h FROM maxh)
""" + FIRST_ROW_SQL

VENDOR_ROUTE_SQL = """
SELECT path, string_split(filename, '_')[3] AS vendor,
       CASE WHEN string_split(filename, '_')[3] IN ('ERICSSON', 'NSN') THEN 'single' ELSE 'bundle' END AS route
FROM mr_landing WHERE len(string_split(filename, '_')) >= 4
""" + FIRST_ROW_SQL

SOURCE_FILTER_SQL = """
SELECT nid, listed_at, path, filename, size, modification_time FROM mr_landing
WHERE nid IN (SELECT TRY_CAST(id AS INTEGER) FROM mr_sources)
"""

SOURCE_HOUR_PLAN_SQL = "WITH " + SOURCES_SQL + """,
known AS (
  SELECT nid, min(vendor) AS vendor FROM src
  WHERE vendor IN ('HUAWEI', 'ZTE', 'POTEVO', 'ERICSSON', 'NSN', 'DATANG') GROUP BY nid),
hours AS (SELECT (SELECT h FROM maxh) - to_hours(i) AS hour FROM range(0, 4) t(i))
SELECT s.nid, h.hour, s.vendor,
       CASE WHEN s.vendor IN ('HUAWEI', 'ERICSSON', 'NSN') THEN strftime(h.hour, '%Y%m%d')
            ELSE strftime(h.hour, '%Y-%m-%d') END AS date_dir,
       CASE WHEN s.vendor IN ('NSN', 'DATANG') THEN 2 ELSE 1 END AS depth,
       """ + _EXT_SQL.format(v="s.vendor") + """ AS ext
FROM known s CROSS JOIN hours h
"""

NEW_FILE_ANTI_JOIN_SQL = """
SELECT l.nid, l.path, l.filename FROM mr_landing l
WHERE NOT EXISTS (SELECT 1 FROM mr_ledger g
                  WHERE g.nid = l.nid AND g.filename = l.filename AND g.taskend IS NOT NULL)
""" + FIRST_ROW_SQL

LOOKBACK_FILTER_SQL = "WITH " + SOURCES_SQL + """
SELECT nid, path, filename, """ + _file_hour_sql("filename") + """ AS file_hour
FROM mr_landing
WHERE """ + _file_hour_sql("filename") + """ BETWEEN (SELECT h FROM maxh) - INTERVAL 3 HOUR AND (SELECT h FROM maxh)
""" + FIRST_ROW_SQL

HOURLY_DISCOVERY_SQL = "WITH " + SOURCES_SQL + """
SELECT nid, path, filename, string_split(filename, '_')[3] AS vendor,
       """ + _file_hour_sql("filename") + """ AS filetime,
       CASE WHEN string_split(filename, '_')[3] IN ('ERICSSON', 'NSN') THEN 'single' ELSE 'bundle' END AS route
FROM valid
WHERE listed_at <= (SELECT h FROM maxh) + INTERVAL 20 MINUTE AND len(string_split(filename, '_')) >= 4
  AND """ + _file_hour_sql("filename") + """ BETWEEN (SELECT h FROM maxh) - INTERVAL 3 HOUR AND (SELECT h FROM maxh)
  AND NOT EXISTS (SELECT 1 FROM mr_ledger g
                  WHERE g.nid = valid.nid AND g.filename = valid.filename AND g.taskend IS NOT NULL)
""" + FIRST_ROW_SQL

LEDGER_APPEND_SQL = """
WITH t AS (SELECT max(listed_at) AS t FROM mr_landing),
n AS (""" + NEW_FILE_ANTI_JOIN_SQL + """),
a AS (
  SELECT nid, filename, """ + _file_hour_sql("filename") + """ AS filetime, (SELECT t FROM t) AS tasksend,
         CAST(NULL AS TIMESTAMP) AS taskbegin, CAST(NULL AS TIMESTAMP) AS taskend,
         CAST(NULL AS VARCHAR) AS status,
         CASE WHEN string_split(filename, '_')[3] IN ('ERICSSON', 'NSN') THEN 'single' ELSE 'bundle' END AS route
  FROM n)
SELECT nid, filename, filetime, tasksend, taskbegin, taskend, status, route FROM mr_ledger
UNION ALL
SELECT * FROM a WHERE filetime IS NOT NULL
"""

LEDGER_STATE_SQL = """
SELECT nid, filename, filetime, tasksend, taskbegin, taskend, route, sends, taskend IS NOT NULL AS finished
FROM (
  SELECT *, row_number() OVER (PARTITION BY nid, filename
            ORDER BY tasksend DESC NULLS LAST, taskbegin DESC NULLS LAST, taskend DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY nid, filename) AS sends
  FROM mr_ledger) WHERE rn = 1
"""

BACKFILL_SCAN_SQL = "WITH " + SOURCES_SQL + """,
chosen AS (
  SELECT nid, min(vendor) AS vendor FROM src
  WHERE vendor IN ('HUAWEI', 'ZTE', 'POTEVO', 'ERICSSON', 'NSN', 'DATANG') GROUP BY nid),
l AS (SELECT *, CAST(try_strptime(replace(split_part(path, '/', 1), '-', ''), '%Y%m%d') AS DATE) AS day FROM mr_landing)
SELECT nid, vendor, path, filename, day FROM l JOIN chosen USING (nid)
WHERE contains(filename, 'MRO') AND day = (SELECT min(day) FROM l)
""" + FIRST_ROW_SQL

def ledger_latency(ledger: DataFrame) -> DataFrame:
    """Per source and file hour: files, files finished, and the mean minutes
    from the file hour to the latest send, begin and end of processing.

    Built on ``ledger_state`` so a file sent twice counts once, with its
    latest state.
    """
    s = ledger_state(ledger)

    def minutes(c: str) -> Column:
        return (F.unix_timestamp(F.col(c)) - F.unix_timestamp(F.col("filetime"))) / 60.0

    return s.groupBy("nid", "filetime").agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(F.col("finished"), F.lit(1))).alias("finished"),
        F.avg(minutes("tasksend")).alias("send_minutes"),
        F.avg(minutes("taskbegin")).alias("begin_minutes"),
        F.avg(minutes("taskend")).alias("end_minutes"),
    )


LEDGER_LATENCY_SQL = """
WITH st AS (""" + LEDGER_STATE_SQL + """)
SELECT nid, filetime, count(*) AS files, count(*) FILTER (WHERE finished) AS finished,
       avg(epoch(tasksend) - epoch(filetime)) / 60.0 AS send_minutes,
       avg(epoch(taskbegin) - epoch(filetime)) / 60.0 AS begin_minutes,
       avg(epoch(taskend) - epoch(filetime)) / 60.0 AS end_minutes
FROM st GROUP BY nid, filetime
"""
