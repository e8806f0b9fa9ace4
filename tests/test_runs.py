"""Jobs that write several tables at once: broken off, run again and replayed."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cellcover.plans import flows, jobs
from cellcover.plans.flows import index_documents
from cellcover.sinks import files as sinks
from cellcover.sources.tables import read_table
from cellcover.streaming import ingest

from .oracle import bag


@pytest.fixture(scope="module")
def archives(spark, small_dir):
    return read_table(spark, small_dir, "mr_archives")


@pytest.fixture(scope="module")
def samples(spark, small_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("samples"))
    jobs.sample_assemble(spark, small_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def test_closed_days_are_final_however_the_archives_are_batched(spark, archives, samples, tmp_path):
    index = index_documents(archives, str(tmp_path / "index"))
    hours = F.timestamp_diff("HOUR", F.date_trunc("hour", "starttime"), F.date_trunc("hour", "modification_time"))
    file_id = F.concat_ws("/", "path", "member")
    late = {(r.path, r.member) for r in index.where(hours > 3).collect()}
    in_time = samples.join(index.where(hours <= 3).select(file_id.alias("file_id")), "file_id", "left_semi")
    latest = archives.agg(F.max("modification_time")).first()[0]
    closed = F.col("day") < F.lit((latest - dt.timedelta(hours=3)).date())
    expected = bag(ingest.daily_serving_totals(ingest.file_serving_totals(in_time)).where(closed).collect())
    assert expected and late
    rows = archives.orderBy("modification_time").select("path").collect()
    for parts in (1, 3):
        out = str(tmp_path / f"out{parts}")
        for i in range(parts):
            paths = [r.path for r in rows[i * len(rows) // parts : (i + 1) * len(rows) // parts]]
            archives.where(F.col("path").isin(paths)).coalesce(1).write.parquet(f"{out}-landed/{i}")
            ingest.start_closing_days(ingest.archive_stream(spark, f"{out}-landed"), out).awaitTermination()
        assert bag(ingest.read_closed_days(spark, out).collect()) == expected
        assert {(r.path, r.member) for r in ingest.read_late(spark, out).collect()} == late
        kept = spark.read.parquet(f"{out}/open_days/slot={(parts - 1) % 2}")
        assert kept.where(closed).count() == 0


def test_counter_files_are_loaded_once(spark, tmp_path):
    folder, out = str(tmp_path / "files"), str(tmp_path / "tables")
    rows = spark.createDataFrame([(dt.datetime(2026, 10, 1), 1, 257, 'a, "b"', 2.0)], "starttime timestamp_ntz, enbid int, eci int, arfcn_str string, rsrp_maxavg_cmcc double")
    rows = rows.select("starttime", "enbid", "eci", *[F.lit(1.5).alias(m) for m in flows.schemas.CMP_MEASURES], "arfcn_str", "rsrp_maxavg_cmcc")
    for n in (1, 1, 2):
        if n == 2 or not tmp_path.joinpath("files").exists():
            sinks.publish_csv(rows, folder, "cmpcounter")
            sinks.publish_csv(rows, folder, "other")
        flows.load_counter_files(spark, folder, out)
        loaded = flows.measure_rows("cmpcounter", flows.read_loaded(spark, out, "cmpcounter")).collect()
        assert [r.measures for r in loaded] == [[1.5] * 14 + [2.0]] * n
