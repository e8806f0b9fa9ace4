"""Writers of counter and report tables.

Every writer is a plain DataFrame write, made safe to repeat:

* CSV counter files are written to a staging folder and published by
  renaming each finished file into place, so a reader that globs
  ``*.<table>.csv`` never sees a partial file;
* appends are keyed by a batch id, so a replayed batch replaces itself;
* a day of a report table is overwritten at that day's own partition path,
  so other days stay untouched and an empty result clears the day.

Files are moved through the Hadoop FileSystem of the target path, so the
same code works on a local folder, HDFS or an object store.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CSV_TIMESTAMP = "yyyy-MM-dd HH:mm:ss"
CSV_DATE = "yyyy-MM-dd"
NIL = "NIL"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _path(spark: SparkSession, *parts: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(*parts)


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def publish_csv(
    df: DataFrame, folder: str, table: str, max_records_per_file: int | None = None, header: bool = False,
) -> list[str]:
    """Write ``df`` as headerless CSV files named ``*.<table>.csv`` in ``folder``.

    NULL is written as NIL and timestamps as 'yyyy-MM-dd HH:mm:ss'. Spark
    writes into a staging folder of this run; each completed file is then
    renamed into ``folder`` and the staging folder (made here) is removed.
    """
    spark = df.sparkSession
    run = uuid.uuid4().hex[:12]
    staging = f"{folder.rstrip('/')}/_staging-{table}-{run}"
    w = (
        df.write.mode("overwrite")
        .option("header", str(header).lower())
        .option("nullValue", NIL)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("timestampNTZFormat", CSV_TIMESTAMP)
        .option("timestampFormat", CSV_TIMESTAMP)
        .option("dateFormat", CSV_DATE)
    )
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", max_records_per_file)
    w.csv(staging)
    fs, stage_path = _fs(spark, staging)
    published = []
    for status in fs.listStatus(stage_path):
        name = status.getPath().getName()
        if not name.startswith("part-"):
            continue
        target = f"{name.split('.')[0]}-{run}.{table}.csv"
        dest = _path(spark, folder, target)
        if not fs.rename(status.getPath(), dest):
            raise OSError(f"could not publish {name} to {folder}")
        published.append(target)
    fs.delete(stage_path, True)
    return published


def read_counter_csv(spark: SparkSession, folder: str | list[str], table: str, schema: str) -> DataFrame:
    """Read every ``*.<table>.csv`` file of a folder (or of a list of files),
    NIL as NULL; other files are ignored."""
    return (
        spark.read.schema(schema)
        .option("header", "false")
        .option("nullValue", NIL)
        .option("timestampNTZFormat", CSV_TIMESTAMP)
        .option("dateFormat", CSV_DATE)
        .option("pathGlobFilter", f"*.{table}.csv")
        .option("mode", "FAILFAST")
        .csv(folder)
    )


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """The full names of a folder's own files."""
    fs, path = _fs(spark, folder)
    return [x.getPath().toString() for x in fs.listStatus(path) if x.isFile()]


def remove_made_here(spark: SparkSession, folder: str) -> None:
    """Remove a work folder that the calling run has made itself."""
    fs, path = _fs(spark, folder)
    fs.delete(path, True)


def append_batch(df: DataFrame, table_path: str, batch_id: int | str) -> None:
    """Append a batch of rows to a Parquet table, keyed by batch id.

    The batch lands in its own ``batch_id=<id>`` partition, written with
    overwrite, so replaying the same batch replaces it instead of adding
    rows twice.
    """
    df.write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/batch_id={batch_id}")


def read_batches(spark: SparkSession, table_path: str, schema: str | None = None) -> DataFrame:
    r = spark.read
    if schema:
        r = r.schema(schema)
    return r.parquet(table_path)


def overwrite_day(df: DataFrame, table_path: str, day: dt.date, day_column: str = "day") -> None:
    """Replace one day of a day-partitioned table.

    The day's rows are written over that day's own partition folder, so no
    other day is touched and an empty result leaves the day empty.
    """
    df.drop(day_column).write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/{day_column}={day.isoformat()}")


def export_csv_gz(df: DataFrame, folder: str, day: dt.date, name: str) -> str:
    """Export a report as gzip-compressed CSV with a header, in a dated folder."""
    out = f"{folder.rstrip('/')}/{day.isoformat()}/{name}"
    (
        df.write.mode("overwrite")
        .option("header", "true")
        .option("compression", "gzip")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("timestampNTZFormat", CSV_TIMESTAMP)
        .option("dateFormat", CSV_DATE)
        .csv(out)
    )
    return out


def read_export(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    return (
        spark.read.schema(schema).option("header", "true")
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
        .option("timestampNTZFormat", CSV_TIMESTAMP).option("dateFormat", CSV_DATE).csv(path)
    )


def compact(spark: SparkSession, source: str, target: str, max_rows_per_file: int, time_column: str = "starttime") -> DataFrame:
    """Merge many small Parquet outputs into few files per day.

    Rows are range-partitioned by day, time and their own hash into about
    rows / max_rows tasks: a busy day, or one busy period, spreads over several
    writers, while each covers a contiguous stretch of a day. Each day gets its
    own folder with at most ``max_rows_per_file`` rows per file. Returns the
    compacted table.
    """
    df = spark.read.parquet(source).withColumn("day", F.to_date(F.col(time_column)))
    rows = df.count()
    tasks = max(1, -(-rows // max_rows_per_file))
    (
        df.repartitionByRange(tasks, "day", time_column, F.xxhash64(*df.columns)).write.mode("overwrite").partitionBy("day")
        .option("maxRecordsPerFile", max_rows_per_file).parquet(target)
    )
    return spark.read.parquet(target)


@contextmanager
def kept_together(df: DataFrame, key: str, path: str, buckets: int) -> Iterator[DataFrame]:
    """The rows, written to ``path`` in buckets of a key: whatever is then
    aggregated by this key, alone or with others, moves no row again.

    The bucketing is known only inside the ``with`` block; the files stay.
    """
    spark, table = df.sparkSession, f"kept_together_{uuid.uuid4().hex}"
    df.write.option("path", path).bucketBy(buckets, key).saveAsTable(table)
    try:
        yield spark.table(table)
    finally:
        spark.sql(f"DROP TABLE {table}")


def union_counters(*parts: DataFrame) -> DataFrame:
    """Bag union of one counter table's parts, by column name; repeats stay."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
