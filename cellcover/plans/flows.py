"""End-to-end jobs that read inputs, write their tables and return results.

Each flow writes its stages as tables in an output folder the caller names
(on a cluster, a shared folder), reads them back for the next stage, and is
safe to run again: batches and days are overwritten, never appended twice.
Written stages also cut lineage, so a lost executor recomputes one stage,
not the whole chain from the raw archives.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcover import schemas
from cellcover.functions import files
from cellcover.operators import assemble, counters, manifest, reports, samples
from cellcover.plans.context import checkpoint_root
from cellcover.sinks import files as sinks
from cellcover.sinks import runs
from cellcover.sources import archives as arch
from cellcover.sources import mro_xml


def _join(folder: str, *parts: str) -> str:
    return "/".join([folder.rstrip("/"), *parts])


# -- archives to per-file counters --------------------------------------------

def starts_on(xml, days):
    """Whether a document's header says that it starts on one of the days, or
    doesn't say it in a form that can be read before parsing."""
    start = F.regexp_extract(xml.cast("string"), r"""startTime\s*=\s*["']\s*(\d{4}-\d\d-\d\d)[T ]""", 1)
    day = F.try_to_date(F.nullif(start, F.lit("")))
    return day.isNull() | day.isin(days)


def stage_documents(archives: DataFrame, out: str, days: list[dt.date] | None = None) -> tuple[DataFrame, DataFrame]:
    """Expand archives and parse their documents in one pass, keeping one
    table in a stage folder of this run (below ``out/_stages``): the parsed
    documents plus a row per archive or member that could not be opened.
    The inflated XML itself is never written. With ``days``, documents whose
    header starts on another day are dropped before they are parsed.

    Returns the parsed documents and the expansion's error rows.
    """
    spark = archives.sparkSession
    stage = _join(out, "_stages", uuid.uuid4().hex[:12], "parsed")
    expanded = arch.expand_archives(archives)
    if days is not None:
        expanded = expanded.where(F.col("error_kind").isNotNull() | starts_on(F.col("xml"), days))
    mro_xml.parse_documents(expanded, keep=("error_kind", "error")).write.parquet(stage)
    staged = spark.read.parquet(stage)
    return staged.where(F.col("error_kind").isNull()), staged.where(F.col("error_kind").isNotNull())


def stage_samples(parsed: DataFrame, expanded: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Assemble samples from the parsed documents; write samples and quarantine."""
    spark = parsed.sparkSession
    objs, _ = assemble.objects_from_parsed(parsed)
    assemble.assemble_samples(objs).write.mode("overwrite").parquet(_join(out, "samples"))
    assemble.quarantine_of(expanded, parsed).write.mode("overwrite").parquet(_join(out, "quarantine"))
    return spark.read.parquet(_join(out, "samples")), spark.read.parquet(_join(out, "quarantine"))


def counter_tables(sample_df: DataFrame, out: str, as_of: dt.date | None = None) -> dict[str, DataFrame]:
    """The five per-file counter tables of assembled samples (one row per
    sample key, so no counter deduplicates again).

    Both neighbour tables come from one aggregate, kept in a stage folder of
    this run, so the neighbour rows are exploded and shuffled once. Retention
    (``as_of``) applies to every table but the frequency counters, as it always
    has.
    """
    kept = samples.retention_filter(sample_df, as_of).drop("dw_end_date") if as_of else sample_df
    stage = _join(out, "_stages", uuid.uuid4().hex[:12], "relations")
    counters.relation_totals(kept, unique=True).write.parquet(stage)
    relations = sample_df.sparkSession.read.parquet(stage)
    return {
        "sccounter": counters.serving_counters(kept, unique=True),
        "nccounter": counters.closeness_of(relations),
        "cmpcounter": counters.competitor_counters(kept, unique=True),
        "nccmpcounter": counters.coverage_of(relations),
        "freqcounter": counters.frequency_coverage(sample_df, unique=True),
    }


TABLE_COLUMNS = {
    "sccounter": schemas.SCCOUNTER_COLUMNS,
    "nccounter": schemas.NCCOUNTER_COLUMNS,
    "cmpcounter": schemas.CMPCOUNTER_COLUMNS,
    "nccmpcounter": schemas.NCCMPCOUNTER_COLUMNS,
    "freqcounter": schemas.FREQCOUNTER_COLUMNS,
}


def publish_counter_csv(tables: dict[str, DataFrame], folder: str) -> None:
    """Publish counter tables as headerless ``*.<table>.csv`` files in their
    table column order (the per-file key is not a table column), NIL for
    NULL, each file visible only once complete."""
    for name, df in tables.items():
        sinks.publish_csv(df.select(*TABLE_COLUMNS[name]), folder, name)


def archive_to_counters(
    archives: DataFrame, watchlist: DataFrame, out: str, as_of: dt.date | None = None, csv_folder: str | None = None,
) -> DataFrame:
    """Landed archives to samples, the five counter tables, serving detail
    for watchlisted eNBs and the quarantine, all written under ``out`` (and,
    with ``csv_folder``, the counters also as CSV files for bulk loading).

    Returns one row per written table with its row count.
    """
    spark = archives.sparkSession
    parsed, expanded = stage_documents(archives, out)
    sample_df, _ = stage_samples(parsed, expanded, out)
    written = ["samples", "quarantine"]
    for name, df in counter_tables(sample_df, out, as_of).items():
        df.write.mode("overwrite").parquet(_join(out, name))
        written.append(name)
    if csv_folder:
        publish_counter_csv({t: spark.read.parquet(_join(out, t)) for t in TABLE_COLUMNS}, csv_folder)
    detail = samples.serving_detail(sample_df, watchlist)
    if as_of:
        detail = detail.where(F.col("dw_end_date") > F.lit(as_of))
    detail.write.mode("overwrite").parquet(_join(out, "scinfo"))
    written.append("scinfo")
    counts = [
        spark.read.parquet(_join(out, t)).groupBy().count().select(F.lit(t).alias("table"), F.col("count").alias("rows"))
        for t in written
    ]
    return sinks.union_counters(*counts)


# -- CSV counter files ---------------------------------------------------------

def counter_csv_write(sample_df: DataFrame, folder: str) -> DataFrame:
    """Serving counters as headerless ``*.sccounter.csv`` files, read back."""
    spark = sample_df.sparkSession
    rows = counters.serving_counters(sample_df).select(*schemas.SCCOUNTER_COLUMNS)
    sinks.publish_csv(rows, folder, "sccounter")
    return sinks.read_counter_csv(spark, folder, "sccounter", schemas.SCCOUNTER)


def counter_file_load(counter_df: DataFrame, folder: str, table_path: str, rows_per_file: int = 5_000_000) -> DataFrame:
    """Write counters as ``*.cmpcounter.csv`` files, then bulk-load every such
    file of the folder into the counter table; returns the table."""
    spark = counter_df.sparkSession
    sinks.publish_csv(counter_df.select(*schemas.CMPCOUNTER_COLUMNS), folder, "cmpcounter", rows_per_file)
    loaded = sinks.read_counter_csv(spark, folder, "cmpcounter", schemas.CMPCOUNTER)
    loaded.write.mode("append").parquet(table_path)
    return spark.read.parquet(table_path)


TABLE_SCHEMAS = {
    "sccounter": schemas.SCCOUNTER,
    "nccounter": schemas.NCCOUNTER,
    "cmpcounter": schemas.CMPCOUNTER,
    "nccmpcounter": schemas.NCCMPCOUNTER,
    "freqcounter": schemas.FREQCOUNTER,
}


LOADED_SCHEMAS = TABLE_SCHEMAS | {"scinfo": schemas.SCINFO}


def load_counter_files(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Append every new ``*.<table>.csv`` file of a folder to the table that its
    name says, below ``out``; other files are ignored.

    The names of loaded files are kept with the rows they gave, so a file is
    loaded once however often this runs or breaks off. Returns the tables with
    the number of rows loaded now; ``read_loaded`` reads a table.
    """
    names = [(f, f.split(".")[-2]) for f in sinks.list_files(spark, folder) if f.endswith(".csv") and f.count(".") > 1]
    listed = spark.createDataFrame([x for x in names if x[1] in LOADED_SCHEMAS], "file string, table string")
    new = listed.join(runs.read_runs(spark, out, "files", "file string, table string"), ["file", "table"], "left_anti").collect()
    run, counts = f"load-{uuid.uuid4().hex[:12]}", []
    for table, schema in LOADED_SCHEMAS.items():
        paths = [r["file"] for r in new if r["table"] == table]
        n = 0
        if paths:
            runs.write_tables({table: sinks.read_counter_csv(spark, paths, table, schema)}, out, run)
            n = spark.read.parquet(_join(out, table, f"run={run}")).count()
        counts.append((table, n))
    if new:
        runs.write_run({"files": spark.createDataFrame(new, "file string, table string")}, out, run)
    return spark.createDataFrame(counts, "table string, rows long")


def read_loaded(spark: SparkSession, out: str, table: str) -> DataFrame:
    """A table that ``load_counter_files`` fills."""
    return runs.read_runs(spark, out, table, LOADED_SCHEMAS[table])


def measure_rows(table: str, rows: DataFrame) -> DataFrame:
    """The rows of any counter table in one form: table_name, file_id if there
    is one, starttime, enbid, eci, earfcn, pci and the numbers that follow."""
    names = {"starttime": ("starttime", "timestamp"), "enbid": ("enbid", "enodebid"), "eci": ("eci", "id"),
             "earfcn": ("ltencearfcn", "freq"), "pci": ("ltencpci",)}
    types = {"starttime": "timestamp_ntz"}
    own = {k: next((c for c in options if c in rows.columns), None) for k, options in names.items()}
    after = max(rows.columns.index(c) for c in own.values() if c) + 1
    measures = [F.col(c).cast("double") for c, t in rows.dtypes[after:] if t in ("int", "bigint", "double")]
    keys = [(F.col(c) if c else F.lit(None)).cast(types.get(k, "int")).alias(k) for k, c in own.items()]
    return rows.select(F.lit(table).alias("table_name"), *[c for c in rows.columns if c == "file_id"], *keys, F.array(*measures).alias("measures"))


# -- index of stored documents -------------------------------------------------

def index_documents(archives: DataFrame, out: str) -> DataFrame:
    """Add the documents of archives that were not opened yet to the index
    below ``out``, and return it: each document with its header's period."""
    spark = archives.sparkSession
    new = archives.join(runs.read_runs(spark, out, "opened", "path string"), "path", "left_anti")
    paths = new.select("path", "modification_time")
    if not paths.isEmpty():
        documents = mro_xml.good_documents(mro_xml.parse_documents(arch.bundle_expand(new))).select(
            "path", "member", files.token(F.col("doc_name"), 4).try_cast("int").alias("enbid"), "starttime", "endtime")
        found = documents.join(paths, "path").select("path", "member", "enbid", "starttime", "endtime", F.col("modification_time").cast("timestamp_ntz"))
        runs.write_run({"documents": found, "opened": paths.select("path")}, out, f"index-{uuid.uuid4().hex[:12]}")
    return runs.read_runs(spark, out, "documents", schemas.DOCUMENT_INDEX)


def archives_of_days(archives: DataFrame, index: str, days: list[dt.date]) -> DataFrame:
    """The archives with a document on one of the days, by their index, and
    those that it doesn't know yet."""
    spark = archives.sparkSession
    wanted = runs.read_runs(spark, index, "documents", schemas.DOCUMENT_INDEX).where(F.to_date("starttime").isin(days) | F.col("starttime").isNull())
    others = runs.read_runs(spark, index, "opened", "path string").join(wanted, "path", "left_anti")
    return archives.join(others, "path", "left_anti")


# -- daily reports ---------------------------------------------------------------

def day_reports(counter_df: DataFrame, inventory: DataFrame, day: dt.date, out: str) -> dict[str, DataFrame]:
    """The cell report and both district reports of one day, over its rollup
    to cells, which is written to ``out`` once for all three."""
    daily_path = _join(out, "cmpcounter_d")
    sinks.overwrite_day(reports.daily_rollup(counter_df, day), daily_path, day)
    day_rows = counter_df.sparkSession.read.parquet(_join(daily_path, f"day={day.isoformat()}"))
    return {
        "cell_report": reports.cell_kpis(day_rows),
        "district_own": reports.district_own_report(day_rows, inventory),
        "district_competitor": reports.district_competitor_report(day_rows, inventory),
    }


def daily_report_build(counter_df: DataFrame, inventory: DataFrame, day: dt.date, out: str) -> DataFrame:
    """Roll one day of file counters up to cell-days, derive the cell report and
    both district reports, overwrite that day of each table and export them.

    Returns the day's cell report as written.
    """
    spark = counter_df.sparkSession
    for name, df in day_reports(counter_df, inventory, day, out).items():
        sinks.overwrite_day(df, _join(out, name), day)
        written = spark.read.parquet(_join(out, name, f"day={day.isoformat()}"))
        sinks.export_csv_gz(written, _join(out, "export"), day, name)
    return spark.read.parquet(_join(out, "cell_report", f"day={day.isoformat()}"))


def report_export(counter_df: DataFrame, inventory: DataFrame, day: dt.date, out: str) -> DataFrame:
    """Export one day's cell report and both district reports as gzip CSV files
    with a header; the cell report's export read back."""
    found = day_reports(counter_df, inventory, day, out)
    paths = {name: sinks.export_csv_gz(df, _join(out, "export"), day, name) for name, df in found.items()}
    return sinks.read_export(counter_df.sparkSession, paths["cell_report"], found["cell_report"].schema)


# -- discovery and ledger --------------------------------------------------------

def read_ledger(spark: SparkSession, base: DataFrame, appended_path: str) -> DataFrame:
    """The ledger: the stored rows plus every row appended by later runs."""
    if not sinks.exists(spark, appended_path):
        return base.select(*schemas.LEDGER_COLUMNS)
    extra = spark.read.schema(schemas.LEDGER).parquet(appended_path)
    return base.select(*schemas.LEDGER_COLUMNS).unionByName(extra.select(*schemas.LEDGER_COLUMNS))


def hourly_discovery(
    landing: DataFrame, sources: DataFrame, base_ledger: DataFrame, ledger_path: str, as_of: dt.datetime,
) -> DataFrame:
    """Find this hour's new files and record them in the ledger as sent.

    The run time (minute 20 of the hour) is the send time. Files stay
    'new' until a ledger row finishes them, so a rerun offers them again
    and records a second send.
    """
    spark = landing.sparkSession
    ledger = read_ledger(spark, base_ledger, ledger_path)
    found = manifest.hourly_discovery(landing, sources, ledger, as_of)
    run_at = as_of.replace(minute=20, second=0, microsecond=0)
    checkpoint_root(spark)
    found = found.checkpoint()  # what is sent doesn't change with the ledger
    manifest.ledger_rows(found, run_at).write.mode("append").parquet(ledger_path)
    return found


def ledger_append(landing: DataFrame, base_ledger: DataFrame, ledger_path: str, sent_at: dt.datetime) -> DataFrame:
    """Append ledger rows for listed files not yet finished; returns the ledger."""
    spark = landing.sparkSession
    ledger = read_ledger(spark, base_ledger, ledger_path)
    rows = manifest.ledger_append_rows(landing, ledger, sent_at)
    rows.write.mode("append").parquet(ledger_path)
    return read_ledger(spark, base_ledger, ledger_path)


# -- replay of past days ---------------------------------------------------------

def late_backfill(
    archives: DataFrame, days, out: str, ledger_path: str, replayed_at: dt.datetime, index: str | None = None,
) -> DataFrame:
    """Replay every document whose header period starts on one of ``days``,
    whatever its arrival time, and overwrite those days of the daily rollup.

    Days outside ``days`` are neither returned nor changed; a day without
    documents is cleared. The replayed archives are recorded in the ledger.
    With ``index``, the folder of ``index_documents``, only archives of these
    days and those not indexed yet are opened.
    """
    spark = archives.sparkSession
    days = sorted({d for d in days})
    if index:
        archives = archives_of_days(archives, index, days)
    parsed, expanded = stage_documents(archives, out, days)
    sample_df, _ = stage_samples(parsed, expanded, out)
    sample_df = sample_df.where(F.to_date("starttime").isin(days))
    per_file = counters.competitor_counters(sample_df, unique=True, with_sets=False)
    day_ts = F.date_trunc("day", F.col("starttime")).cast("timestamp_ntz")
    daily = per_file.groupBy(day_ts.alias("starttime"), "enbid", "eci").agg(
        *[F.sum(m).alias(m) for m in schemas.CMP_MEASURES]
    ).select(
        "starttime", "enbid", "eci", *schemas.CMP_MEASURES,
        F.lit(None).cast("string").alias("arfcn_str"), F.lit(None).cast("double").alias("rsrp_maxavg_cmcc"),
        F.to_date("starttime").alias("day"),
    )
    staged = _join(out, "backfill_rollup")
    daily.write.mode("overwrite").partitionBy("day").parquet(staged)
    table = _join(out, "cmpcounter_d")
    for d in days:
        part = spark.read.schema(schemas.CMPCOUNTER + ", day date").parquet(staged).where(F.col("day") == F.lit(d))
        sinks.overwrite_day(part, table, d)
    doc_ids = parsed.select("path", "file_id")
    replayed = doc_ids.join(sample_df.select("file_id").distinct(), "file_id", "left_semi").select(
        F.get(F.split("path", "/"), 1).try_cast("int").alias("nid"), files.base_name(F.col("path")).alias("filename")
    ).distinct()
    rows = replayed.select(
        "nid", "filename", files.file_hour(F.col("filename")).alias("filetime"),
        files.vendor_route(files.vendor_token(F.col("filename"))).alias("route"),
    )
    rows = manifest.ledger_rows(rows, replayed_at)
    if sinks.exists(spark, ledger_path):  # a replay run again is recorded once
        recorded = spark.read.schema(schemas.LEDGER).parquet(ledger_path).select("nid", "filename", "tasksend")
        rows = rows.join(recorded, ["nid", "filename", "tasksend"], "left_anti")
    rows.select(*schemas.LEDGER_COLUMNS).write.mode("append").parquet(ledger_path)
    result = spark.read.schema(schemas.CMPCOUNTER + ", day date").parquet(table)
    return result.where(F.col("day").isin(days)).drop("day")


# ---------------------------------------------------------------------------
# What the flows return, stated in plain SQL (DuckDB dialect) over the stored
# tables, for the flows that start from stored tables.

COUNTER_CSV_WRITE_SQL = (
    "SELECT " + ", ".join(schemas.SCCOUNTER_COLUMNS) + " FROM (" + counters.SERVING_COUNTERS_SQL + ")"
)

COUNTER_FILE_LOAD_SQL = "SELECT " + ", ".join(schemas.CMPCOUNTER_COLUMNS) + " FROM cell_counters"

REPORT_EXPORT_SQL = reports.CELL_KPIS_SQL

DAILY_REPORT_BUILD_SQL = reports.CELL_KPIS_SQL


# -- the hourly run ----------------------------------------------------------------

def read_status_events(spark: SparkSession, events_path: str) -> DataFrame:
    return spark.read.schema("nid int, filename string, kind string, at timestamp_ntz, batch_id string").parquet(
        events_path
    )


def ledger_view(spark: SparkSession, base_ledger: DataFrame, ledger_path: str, events_path: str) -> DataFrame:
    """The ledger as it stands: stored rows plus appended sends, with the
    begin and end times of every recorded processing event applied."""
    ledger = read_ledger(spark, base_ledger, ledger_path)
    if not sinks.exists(spark, events_path):
        return ledger
    events = read_status_events(spark, events_path).drop("batch_id")
    applied = manifest.apply_status_events(ledger, events)
    return applied.select(*schemas.LEDGER_COLUMNS[:6], F.lit(None).cast("string").alias("status"), "route")


def hourly_run(
    landing: DataFrame, sources: DataFrame, base_ledger: DataFrame, archives: DataFrame | None, watchlist: DataFrame,
    ledger_path: str, events_path: str, out: str, as_of: dt.datetime, landing_root: str | None = None,
) -> DataFrame:
    """One hourly cycle: discover the hour's new files and record them as
    sent, turn exactly those archives into counters, then record begin and
    end events for them, so the next run sees them as finished.

    ``archives`` holds the landed files' contents (a stored copy); with
    ``landing_root`` instead, only the discovered files are read from the
    landing folder. A file without stored content stays unfinished, so later
    runs find it again. Each run writes its tables to a folder of its own and
    records it with the files' events, so neither a rerun nor the next hour
    changes earlier results; ``hourly_table`` reads those of all runs that
    ended. Returns the row counts of the tables written now.
    """
    spark = landing.sparkSession
    ledger = ledger_view(spark, base_ledger, ledger_path, events_path)
    found = hourly_discovery(landing, sources, ledger, ledger_path, as_of)
    began = dt.datetime.now().replace(microsecond=0)
    if landing_root:
        picked = read_found_files(spark, landing_root, found)
    else:
        picked = archives.join(found.select("path"), "path", "left_semi")
    run = f"{as_of:%Y%m%d%H}-{uuid.uuid4().hex[:12]}"
    summary = archive_to_counters(picked, watchlist, _join(out, "runs", run)).collect()
    ended = dt.datetime.now().replace(microsecond=0)
    found = found.join(picked.select("path").distinct(), "path", "left_semi")
    begin = found.select("nid", "filename", F.lit("begin").alias("kind"), F.lit(began).cast("timestamp_ntz").alias("at"))
    end = found.select("nid", "filename", F.lit("end").alias("kind"), F.lit(ended).cast("timestamp_ntz").alias("at"))
    sinks.append_batch(begin.unionByName(end), events_path, run)
    return spark.createDataFrame(summary, "table string, rows long")


def hourly_table(spark: SparkSession, out: str, events_path: str, table: str) -> DataFrame:
    """One of the hourly runs' tables, over all runs whose files are finished;
    what a run left that broke off is not among them."""
    ended = [r["batch_id"] for r in read_status_events(spark, events_path).select("batch_id").distinct().collect()]
    return spark.read.parquet(*[_join(out, "runs", run, table) for run in sorted(ended)])


def read_found_files(spark: SparkSession, root: str, found: DataFrame) -> DataFrame:
    """The contents of the discovered files only, read with the binary file
    source from the landing folder ``root``.

    The hour's discovered paths are a bounded list (one listing hour of
    files), so they are handed to the reader directly and nothing else in
    the landing tree is listed or read.
    """
    paths = [f"{root.rstrip('/')}/{r['path']}" for r in found.select("path").distinct().collect()]
    if not paths:
        return spark.createDataFrame([], "path string, modification_time timestamp_ntz, length bigint, content binary")
    df = spark.read.format("binaryFile").load(paths)
    rel = F.expr(f"substring(path, instr(path, '{root.rstrip('/')}/') + {len(root.rstrip('/')) + 1})")
    return df.select(rel.alias("path"), F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"),
                     "length", "content")
