"""Incremental processing with Structured Streaming.

Landed files arrive continuously; each hourly run (a scheduler starts it at
minute 20, or a processing-time trigger keeps it running) processes only the
files it has not seen. The file source's checkpoint remembers which files
were read, so a stopped and restarted query resumes where it left off.

Both streams write through ``foreachBatch`` with the micro-batch id as the
key of everything they write, so a batch that is replayed after a failure
overwrites its own output instead of adding to it.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellcover import config
from cellcover.functions import radio
from cellcover.functions.files import base_name, hour_of
from cellcover.operators.samples import sample_dedup, serving_detail
from cellcover.plans import flows
from cellcover.sinks import files as sinks
from cellcover.sinks import runs
from cellcover.sources import mro_xml
from cellcover.sources.tables import table_path

ARCHIVE_SCHEMA = "path string, modification_time timestamp_ntz, length bigint, content binary"
HOURLY = {"processingTime": "1 hour"}  # Spark starts it on the full hour
ONCE = {"availableNow": True}


def _join(folder: str, *parts: str) -> str:
    return "/".join([folder.rstrip("/"), *parts])


def archive_stream(
    spark: SparkSession, folder: str, glob: str = "*.parquet", max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stored archive rows (path, modification_time, length, content) as a
    stream over the Parquet files of ``folder`` that match ``glob``."""
    return sample_stream(spark, folder, ARCHIVE_SCHEMA, glob, max_files_per_trigger)


def table_stream(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    """A stored table of a data folder as a stream, be it one file or a folder
    of files; files that wait together are read together."""
    # The stream source takes a single file only if a pattern names it.
    return sample_stream(spark, table_path(folder, f"{{{name}}}"), schema, "*")


def landed_file_stream(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """Landed files under a folder tree as a stream, as the binary file source reads them."""
    df = (
        spark.readStream.format("binaryFile").option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob).load(root)
    )
    return df.select("path", F.col("modificationTime").alias("modification_time"), "length", "content")


FILES = "path string, nid int, filename string, begun timestamp_ntz, ended timestamp_ntz"
DAY_TOTALS = "day date, enbid int, eci int, samples bigint, sc_count bigint, weak bigint, sc_sum bigint"
LATE = "path string, member string, day date"


def new_files(batch: DataFrame, out: str) -> DataFrame:
    """The batch's archives under paths that no finished batch has seen.

    The seen set grows with every batch while a batch's paths are few: only
    these are looked up in it.
    """
    paths = batch.select("path").distinct()
    seen = runs.read_runs(batch.sparkSession, out, "files", FILES).select("path").join(paths, "path", "left_semi").distinct()
    return batch.join(seen, "path", "left_anti").dropDuplicates(["path"])


def _once(out: str, work_on):
    """A batch function that does nothing for a batch that has ended before,
    and removes the work folder it made."""
    def run(batch: DataFrame, batch_id: int) -> None:
        spark, name = batch.sparkSession, f"batch-{batch_id}"
        if name in runs.finished_runs(spark, out):
            return
        work = _join(out, "_work", f"{name}-{uuid.uuid4().hex[:12]}")
        new_files(batch, out).write.parquet(_join(work, "archives"))
        work_on(spark.read.schema(ARCHIVE_SCHEMA).parquet(_join(work, "archives")), batch_id, name, work)
        sinks.remove_made_here(spark, work)

    return run


def _files_done(archives: DataFrame, begun: dt.datetime) -> DataFrame:
    """The archives with their source and the times of their processing."""
    times = [F.lit(t).cast("timestamp_ntz").alias(c) for t, c in ((begun, "begun"), (dt.datetime.now(), "ended"))]
    return archives.select("path", F.get(F.split("path", "/"), 1).try_cast("int").alias("nid"), base_name(F.col("path")).alias("filename"), *times)


def _ingest_batch(out: str, watchlist: DataFrame | None):
    def work_on(archives: DataFrame, _: int, name: str, work: str) -> None:
        begun = dt.datetime.now()
        samples, quarantine = flows.stage_samples(*flows.stage_documents(archives, work), work)
        tables = {**flows.counter_tables(samples, work), "quarantine": quarantine}
        if watchlist is not None:
            tables["scinfo"] = serving_detail(samples, watchlist)
        runs.write_tables(tables, out, name)
        runs.write_run({"files": _files_done(archives, begun)}, out, name)

    return _once(out, work_on)


def start_incremental_ingest(
    stream: DataFrame, out: str, trigger: dict | None = None, watchlist: DataFrame | None = None,
) -> StreamingQuery:
    """Keep the five per-file counter tables of every landed archive current,
    with the quarantine, the files' processing times and, given a watchlist,
    the serving detail of its eNBs.

    A path seen in an earlier batch is not counted again. All tables of a batch
    appear together: one that breaks off in between is done again, and one that
    is replayed after it ended changes nothing.
    """
    return (
        stream.writeStream.foreachBatch(_ingest_batch(out, watchlist))
        .option("checkpointLocation", _join(out, "_checkpoint"))
        .trigger(**(trigger or ONCE))
        .start()
    )


def read_ingested(spark: SparkSession, out: str, table: str | None = None) -> DataFrame:
    """One of the kept counter tables; by default the serving counters without
    their retention date."""
    if table:
        return runs.read_runs(spark, out, table, "file_id string, " + flows.TABLE_SCHEMAS[table])
    return read_ingested(spark, out, "sccounter").drop("dw_end_date")


def status_events(spark: SparkSession, out: str) -> DataFrame:
    """Begin and end events of the ingested files, as the ledger takes them."""
    files = runs.read_runs(spark, out, "files", FILES)
    return files.select("nid", "filename", F.explode(F.create_map(F.lit("begin"), "begun", F.lit("end"), "ended")).alias("kind", "at"))


def _closing_batch(out: str, hours: int):
    def work_on(archives: DataFrame, batch_id: int, name: str, work: str) -> None:
        spark, begun = archives.sparkSession, dt.datetime.now()
        parsed, errors = flows.stage_documents(archives, work)
        samples, _ = flows.stage_samples(parsed, errors, work)

        def first_open(latest: dt.datetime | None) -> dt.date:
            return (latest - dt.timedelta(hours=hours)).date() if latest else dt.date(1970, 1, 1)

        before = runs.read_runs(spark, out, "clock", "latest timestamp_ntz").agg(F.max("latest")).first()[0]
        now = max(filter(None, [before, archives.agg(F.max("modification_time")).first()[0]]), default=None)
        day = F.to_date("starttime")
        hours_late = F.timestamp_diff("HOUR", hour_of(F.col("starttime")), hour_of(F.col("modification_time")))
        documents = mro_xml.good_documents(parsed).join(archives.select("path", "modification_time"), "path").select(
            "path", "member", "file_id", day.alias("day"), ((hours_late > hours) | (day < F.lit(first_open(before)))).alias("late"))
        in_time = documents.where("not late").select("file_id")
        totals = daily_serving_totals(file_serving_totals(samples.join(in_time, "file_id", "left_semi")))
        # Two folders take turns, so that a batch done again finds what it began with.
        slots = [_join(out, "open_days", f"slot={(batch_id + i) % 2}") for i in (1, 0)]
        if batch_id and sinks.exists(spark, slots[0]):
            totals = daily_serving_totals(totals.unionByName(spark.read.schema(DAY_TOTALS).parquet(slots[0])))
        totals.write.parquet(_join(work, "totals"))
        totals, closed = spark.read.schema(DAY_TOTALS).parquet(_join(work, "totals")), F.col("day") < F.lit(first_open(now))
        totals.where(~closed).write.mode("overwrite").parquet(slots[1])
        runs.write_run({
            "days": totals.where(closed), "late": documents.where("late").select("path", "member", "day"),
            "clock": spark.createDataFrame([(now,)], "latest timestamp_ntz"), "files": _files_done(archives, begun)}, out, name)

    return _once(out, work_on)


def start_closing_days(stream: DataFrame, out: str, hours: int = config.LOOKBACK_HOURS - 1, trigger: dict | None = None) -> StreamingQuery:
    """Daily serving totals per cell that are final once the day has closed.

    Archives arrive in order of their modification time. A day closes when one
    arrives `hours` after its end or later; until then its totals are the only
    thing kept of it. A document that arrives more than `hours` after its own
    hour, or whose day has closed, changes no total: `read_late` lists it for
    the backfill.
    """
    return (
        stream.writeStream.foreachBatch(_closing_batch(out, hours))
        .option("checkpointLocation", _join(out, "_checkpoint"))
        .trigger(**(trigger or ONCE))
        .start()
    )


def read_closed_days(spark: SparkSession, out: str) -> DataFrame:
    return runs.read_runs(spark, out, "days", DAY_TOTALS)


def read_late(spark: SparkSession, out: str) -> DataFrame:
    return runs.read_runs(spark, out, "late", LATE)


SAMPLE_COLUMNS = ("file_id", "ue_id", "ts", "eci", "object_pos", "starttime", "enbid", "serving.rsrp")


def sample_stream(
    spark: SparkSession, folder: str, schema: str, glob: str = "*.parquet", max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Staged sample rows as a stream over the Parquet files of ``folder``."""
    r = spark.readStream.schema(schema).option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(folder)


FILE_TOTAL_KEYS = ("file_id", "day", "enbid", "eci")


def file_serving_totals(staged: DataFrame) -> DataFrame:
    """Per file, day, eNB and cell: samples, samples with a serving level,
    weak samples and the level sum, each sample in its file header's day."""
    s = sample_dedup(staged, {"starttime": F.col("starttime"), "enbid": F.col("enbid"), "sc": radio.sc_dbm()})
    s = s.select("file_id", F.to_date("starttime").alias("day"), "enbid", "eci", "sc")
    sc = F.col("sc")
    return s.groupBy(*FILE_TOTAL_KEYS).agg(
        F.count(F.lit(1)).alias("samples"),
        F.count(sc).alias("sc_count"),
        radio.count_true0(sc < config.WEAK_DBM).alias("weak"),
        F.sum(sc).cast("long").alias("sc_sum"),
    )


def daily_serving_totals(file_totals: DataFrame) -> DataFrame:
    """Per-file totals summed to one row per day, eNB and cell."""
    return file_totals.groupBy("day", "enbid", "eci").agg(
        F.sum("samples").alias("samples"), F.sum("sc_count").alias("sc_count"),
        F.sum("weak").alias("weak"), F.sum("sc_sum").alias("sc_sum"),
    )


def _rollup_batch(out: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        staged, partials = _join(out, "staged"), _join(out, "file_totals")
        rows = batch.select(*SAMPLE_COLUMNS[:-1], F.struct(F.col("serving.rsrp").alias("rsrp")).alias("serving"))
        rows = rows.withColumn("day", F.to_date("starttime"))
        mine = _join(staged, f"batch_id={batch_id}")
        rows.write.mode("overwrite").partitionBy("day").parquet(mine)
        rows = spark.read.schema(rows.schema).parquet(mine)  # the source is read once
        # The days and files this batch touched: a handful of days, bounded
        # by the time span of one batch.
        days = [r["day"] for r in rows.select("day").distinct().collect()]
        if not days:
            return
        touched = rows.select("file_id").distinct()
        history = spark.read.parquet(staged).where(F.col("day").isin(days)).drop("batch_id", "day")
        # Each touched file's totals over all of its staged samples so far.
        totals = file_serving_totals(history.join(touched, "file_id", "left_semi"))
        totals.write.mode("overwrite").partitionBy("day").parquet(_join(partials, f"batch_id={batch_id}"))
        # A file's latest totals replace its earlier ones; the touched days
        # are then the sum over their files.
        t = spark.read.parquet(partials).where(F.col("day").isin(days))
        latest = t.groupBy("file_id").agg(F.max("batch_id").alias("batch_id"))
        current = t.join(latest, ["file_id", "batch_id"], "left_semi")
        (
            daily_serving_totals(current).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("day").parquet(_join(out, "daily"))
        )

    return run


def start_tumbling_rollup(stream: DataFrame, out: str, trigger: dict | None = None) -> StreamingQuery:
    """Daily serving totals per cell, kept current as samples stream in.

    Each batch is staged under its id and by day. For every file the batch
    touched, totals are recomputed from all of that file's staged samples
    (so repeated keys across batches still count once), the latest totals of
    each file replace its earlier ones, and the touched days are summed from
    those per-file totals. The result does not depend on batching, arrival
    order or replays, and a batch rereads only its own files' samples. A
    closed day can also be rebuilt wholesale by the backfill.
    """
    return (
        stream.writeStream.foreachBatch(_rollup_batch(out))
        .option("checkpointLocation", _join(out, "_checkpoint"))
        .trigger(**(trigger or ONCE))
        .start()
    )


def read_rollup(spark: SparkSession, out: str) -> DataFrame:
    """The daily totals; none before the first samples have arrived."""
    if not sinks.exists(spark, _join(out, "daily")):
        return spark.createDataFrame([], DAY_TOTALS)
    return spark.read.parquet(_join(out, "daily")).select(
        "day", "enbid", "eci", "samples", "sc_count", "weak", "sc_sum"
    )


TUMBLING_ROLLUP_SQL = """
WITH s AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY file_id, ue_id, ts, eci ORDER BY object_pos) AS rn
    FROM mr_samples) WHERE rn = 1),
d AS (SELECT CAST(starttime AS DATE) AS day, enbid, eci,
             CASE WHEN serving.rsrp <> 141 THEN serving.rsrp - 141 END AS sc FROM s)
SELECT day, enbid, eci, count(*) AS samples, count(sc) AS sc_count,
       count(*) FILTER (WHERE sc < -110) AS weak, CAST(sum(sc) AS BIGINT) AS sc_sum
FROM d GROUP BY day, enbid, eci
"""
