"""Round trips and replays of the writers, the ledger and the streams."""

import datetime as dt
import glob
import gzip
import io
import os
import zipfile

from pyspark.sql import functions as F

from cellcover import schemas
from cellcover.operators import counters, manifest
from cellcover.plans import flows, jobs
from cellcover.sinks import files as sinks
from cellcover.sources.tables import read_table
from cellcover.streaming import ingest

from .oracle import assert_same, bag
from .test_golden import _containers

T0 = dt.datetime(2026, 10, 1, 0, 15)


def _odd_counters(spark):
    # Made-up counter rows: NULLs, text with commas and quotes, a repeat.
    rows = [
        (T0, 1, 257, -100.0, 2.0, None, None, None, None, None, None, None, None, None, None, None, None,
         "{'0': {38400, 3660}, '1': {None}}", None),
        (T0, 1, 257, -100.0, 2.0, None, None, None, None, None, None, None, None, None, None, None, None,
         "{'0': {38400, 3660}, '1': {None}}", None),
        (T0 + dt.timedelta(days=1), 2, 513, None, None, -90.0, None, 1.0, None, 1.0, 0.0, None, None, None,
         None, None, None, 'say "NIL", ok', -50.5),
        (T0, 3, 769, 0.0, 0.0, None, None, None, None, None, None, None, None, None, None, None, None, "", None),
    ]
    return spark.createDataFrame(rows, schemas.CMPCOUNTER)


def test_csv_publish_round_trip_ignores_other_files(spark, tmp_path):
    df = _odd_counters(spark)
    folder = str(tmp_path / "csv")
    names = sinks.publish_csv(df, folder, "cmpcounter", max_records_per_file=1)
    sinks.publish_csv(df.select("eci"), folder, "sccounter")
    assert len(names) >= 3 and all(n.endswith(".cmpcounter.csv") for n in names)
    assert not [p for p in os.listdir(folder) if p.startswith("_staging")]
    back = sinks.read_counter_csv(spark, folder, "cmpcounter", schemas.CMPCOUNTER)
    assert bag(back.collect()) == bag(df.collect())
    text = "".join(open(p).read() for p in glob.glob(folder + "/*.cmpcounter.csv"))
    assert "NIL" in text and "2026-10-01 00:15:00" in text


def test_counter_file_load_appends_every_row(spark, tmp_path):
    df = _odd_counters(spark)
    out = flows.counter_file_load(df, str(tmp_path / "files"), str(tmp_path / "table"), rows_per_file=1)
    assert bag(out.collect()) == bag(df.collect())


def test_append_batch_replay_adds_nothing(spark, tmp_path):
    df = _odd_counters(spark)
    table = str(tmp_path / "t")
    sinks.append_batch(df, table, 7)
    sinks.append_batch(df, table, 7)
    sinks.append_batch(df.limit(1), table, 8)
    back = sinks.read_batches(spark, table)
    assert back.where("batch_id = 7").count() == 4 and back.count() == 5


def test_overwrite_day_replaces_only_that_day(spark, tmp_path):
    df = _odd_counters(spark).withColumn("day", F.to_date("starttime"))
    table = str(tmp_path / "days")
    df.write.partitionBy("day").parquet(table)
    d1, d2 = dt.date(2026, 10, 1), dt.date(2026, 10, 2)
    sinks.overwrite_day(df.where(F.col("eci") == 769), table, d1)
    sinks.overwrite_day(df.where(F.lit(False)), table, d2)
    back = spark.read.parquet(table)
    assert sorted(r.eci for r in back.collect()) == [769]


def test_export_is_gzip_csv_with_header(spark, tmp_path):
    df = _odd_counters(spark).select("starttime", "enbid", "eci", "rsrp_count_cmcc", "arfcn_str")
    path = sinks.export_csv_gz(df, str(tmp_path), dt.date(2026, 10, 1), "cells")
    files = glob.glob(path + "/*.csv.gz")
    assert files
    first = gzip.open(files[0], "rt").readline().strip()
    assert first == "starttime,enbid,eci,rsrp_count_cmcc,arfcn_str"
    back = sinks.read_export(spark, path, "starttime timestamp_ntz, enbid int, eci int, rsrp_count_cmcc double, arfcn_str string")
    assert bag(r[:4] for r in back.collect()) == bag(r[:4] for r in df.collect())


def test_compact_keeps_rows_and_caps_files(spark, tmp_path, odd_dir):
    sc = counters.serving_counters(read_table(spark, odd_dir, "mr_samples")).drop("dw_end_date")
    sc.repartition(50).write.parquet(str(tmp_path / "small"))
    out = sinks.compact(spark, str(tmp_path / "small"), str(tmp_path / "big"), max_rows_per_file=40)
    assert bag(out.drop("day").select(*sc.columns).collect()) == bag(sc.collect())
    for f in glob.glob(str(tmp_path / "big" / "day=*" / "*.parquet")):
        assert spark.read.parquet(f).count() <= 40
    days = {os.path.basename(p) for p in glob.glob(str(tmp_path / "big" / "day=*"))}
    assert days == {f"day={r.d}" for r in sc.select(F.to_date("starttime").alias("d")).distinct().collect()}


def test_status_events_replay_is_idempotent(spark, odd_dir):
    ledger = read_table(spark, odd_dir, "mr_ledger")
    ev = ledger.where("taskend IS NOT NULL").select("nid", "filename", F.lit("end").alias("kind"), F.col("taskend").alias("at"))
    once = manifest.apply_status_events(ledger, ev)
    twice = manifest.apply_status_events(once, ev.unionByName(ev))
    assert bag(once.collect()) == bag(twice.collect())
    assert once.count() == ledger.count()


def test_ledger_append_twice_adds_nothing(spark, odd_dir, tmp_path):
    path = str(tmp_path / "ledger")
    a = jobs.ledger_append(spark, odd_dir, sent_at="2026-10-09T01:20:00", ledger_path=path).count()
    b = jobs.ledger_append(spark, odd_dir, sent_at="2026-10-09T01:20:00", ledger_path=path).count()
    assert a == b > read_table(spark, odd_dir, "mr_ledger").count()


def test_hourly_discovery_rerun_offers_unfinished_files_again(spark, sf_dir, tmp_path):
    path = str(tmp_path / "ledger")
    a = bag(jobs.hourly_discovery(spark, sf_dir, ledger_path=path).collect())
    b = bag(jobs.hourly_discovery(spark, sf_dir, ledger_path=path).collect())
    assert a == b and a
    rows = spark.read.parquet(path).collect()
    assert len(rows) == 2 * len(a) and all(r.tasksend.minute == 20 for r in rows)


def test_daily_report_build_is_rerunnable(spark, sf_dir, tmp_path):
    out = str(tmp_path / "reports")
    a = bag(jobs.daily_report_build(spark, sf_dir, out=out).collect())
    b = bag(jobs.daily_report_build(spark, sf_dir, out=out).collect())
    assert a == b and a
    assert len(glob.glob(out + "/export/*/*/*.csv.gz")) >= 3


def test_incremental_ingest_counts_each_file_once_across_restarts(spark, tmp_path):
    rows = [(p, T0, len(c), c) for p, c in _containers()]
    src = tmp_path / "landed"
    first = spark.createDataFrame(rows[:3], ingest.ARCHIVE_SCHEMA)
    first.coalesce(1).write.parquet(str(src / "a"))
    out = str(tmp_path / "out")
    q = ingest.start_incremental_ingest(ingest.archive_stream(spark, str(src), "*.parquet").where("true"), out)
    q.awaitTermination()
    # The second arrival repeats the first path and adds the rest.
    second = spark.createDataFrame(rows[:1] + rows[3:], ingest.ARCHIVE_SCHEMA)
    second.coalesce(1).write.parquet(str(src / "b"))
    q = ingest.start_incremental_ingest(ingest.archive_stream(spark, str(src), "*.parquet"), out)
    q.awaitTermination()
    got = ingest.read_ingested(spark, out)
    from cellcover.operators import assemble
    from cellcover.sources import archives
    want = counters.serving_counters(
        assemble.sample_assemble(archives.bundle_expand(spark.createDataFrame(rows, ingest.ARCHIVE_SCHEMA)))
    ).drop("dw_end_date")
    assert bag(got.collect()) == bag(want.collect())
    assert got.count() == 5
    samples = assemble.sample_assemble(archives.bundle_expand(spark.createDataFrame(rows, ingest.ARCHIVE_SCHEMA)))
    for table, want in flows.counter_tables(samples, str(tmp_path / "counters")).items():
        assert bag(ingest.read_ingested(spark, out, table).select(*want.columns).collect()) == bag(want.collect()), table


def test_a_large_bundle_is_inflated_by_many_tasks(spark):
    from cellcover.sources import archives

    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as z:
        for i in range(200):
            z.writestr(f"{i}.xml.gz", gzip.compress(b"<r>%d</r>" % i))
    one = spark.createDataFrame([("1/2/bundle.zip", bytearray(packed.getvalue()))], "path string, content binary")
    found = archives.bundle_expand(one).withColumn("task", F.spark_partition_id())
    rows = found.collect()
    assert {(r.member, bytes(r.xml)) for r in rows} == {(f"{i}.xml.gz", b"<r>%d</r>" % i) for i in range(200)}
    assert len(rows) == 200 and len({r.task for r in rows}) > 1


def test_one_busy_period_compacts_in_several_files(spark, tmp_path):
    rows = spark.range(1000).select(F.lit(T0).cast("timestamp_ntz").alias("starttime"), "id")
    rows.write.parquet(str(tmp_path / "small"))
    out = sinks.compact(spark, str(tmp_path / "small"), str(tmp_path / "big"), max_rows_per_file=250)
    assert sorted(r.id for r in out.collect()) == list(range(1000))
    names = {os.path.basename(f).split("-")[1] for f in glob.glob(str(tmp_path / "big" / "day=*" / "*.parquet"))}
    assert len(names) > 1  # written by several tasks


def test_rows_kept_together_are_counted_without_a_shuffle(spark, odd_dir, tmp_path):
    samples = read_table(spark, odd_dir, "mr_samples")
    with sinks.kept_together(samples, "file_id", str(tmp_path / "kept"), 4) as kept:
        found = counters.serving_counters(kept)
        assert bag(found.collect()) == bag(counters.serving_counters(samples).collect())
        assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("kept_together")]
    assert spark.read.parquet(str(tmp_path / "kept")).count() == samples.count()


def test_report_export_writes_three_reports(spark, sf_dir, tmp_path):
    got = jobs.report_export(spark, sf_dir, out=str(tmp_path))
    assert bag(got.collect()) == bag(jobs.cell_kpis(spark, sf_dir).collect())
    assert {os.path.basename(p) for p in glob.glob(str(tmp_path / "export" / "*" / "*"))} == {
        "cell_report", "district_own", "district_competitor"}


def test_tumbling_rollup_equals_batch_across_batches(spark, odd_dir, tmp_path):
    s = read_table(spark, odd_dir, "mr_samples")
    src = tmp_path / "samples"
    s.where("object_pos % 2 = 0").write.parquet(str(src / "a"))
    out = str(tmp_path / "out")
    ingest.start_tumbling_rollup(ingest.sample_stream(spark, str(src), schemas.SAMPLES, "*.parquet"), out).awaitTermination()
    s.where("object_pos % 2 = 1").write.parquet(str(src / "b"))
    ingest.start_tumbling_rollup(ingest.sample_stream(spark, str(src), schemas.SAMPLES, "*.parquet"), out).awaitTermination()
    assert_same(ingest.read_rollup(spark, out), odd_dir, ingest.TUMBLING_ROLLUP_SQL)


def test_streams_read_tables_of_one_or_many_files(spark, odd_dir, small_dir, tmp_path):
    read_table(spark, odd_dir, "mr_samples").repartition(3).write.parquet(str(tmp_path / "mr_samples.parquet"))
    read_table(spark, small_dir, "mr_archives").repartition(3).write.parquet(str(tmp_path / "mr_archives.parquet"))
    assert_same(jobs.tumbling_rollup(spark, str(tmp_path)), odd_dir, ingest.TUMBLING_ROLLUP_SQL)
    assert_same(jobs.tumbling_rollup(spark, odd_dir), odd_dir, ingest.TUMBLING_ROLLUP_SQL)
    ingested = bag(jobs.incremental_ingest(spark, str(tmp_path)).collect())
    assert ingested and ingested == bag(jobs.incremental_ingest(spark, small_dir).collect())


def test_rollup_of_no_samples_is_empty(spark, odd_dir, tmp_path):
    read_table(spark, odd_dir, "mr_samples").limit(0).write.parquet(str(tmp_path / "mr_samples.parquet"))
    assert jobs.tumbling_rollup(spark, str(tmp_path)).collect() == []


def test_archive_flow_publishes_five_counter_tables(spark, odd_dir, tmp_path):
    out, csv = str(tmp_path / "out"), str(tmp_path / "csv")
    summary = {r.table: r.rows for r in flows.archive_to_counters(
        read_table(spark, odd_dir, "mr_archives"), read_table(spark, odd_dir, "enb_watchlist"), out, csv_folder=csv
    ).collect()}
    assert summary["samples"] > 0 and summary["quarantine"] > 0
    loaded = {r.table: r.rows for r in flows.load_counter_files(spark, csv, str(tmp_path / "loaded")).collect()}
    for table, cols in flows.TABLE_COLUMNS.items():
        written = spark.read.parquet(out + "/" + table).select(*cols)
        back = flows.read_loaded(spark, str(tmp_path / "loaded"), table)
        assert back.dtypes == written.dtypes
        assert bag(back.collect()) == bag(written.collect()), table
        assert loaded[table] == summary[table]


def test_hourly_run_marks_processed_files_finished(spark, sf_dir, tmp_path):
    out = str(tmp_path / "run")
    summary = {r.table: r.rows for r in jobs.hourly_run(spark, sf_dir, out=out).collect()}
    assert summary["samples"] > 0
    landing, sources = read_table(spark, sf_dir, "mr_landing"), read_table(spark, sf_dir, "mr_sources")
    base = read_table(spark, sf_dir, "mr_ledger")
    view = flows.ledger_view(spark, base, out + "/ledger", out + "/events")
    finished = {r.filename for r in view.where("taskend IS NOT NULL").collect()}
    events = flows.read_status_events(spark, out + "/events")
    processed = {r.filename for r in events.where("kind = 'end'").collect()}
    assert processed and processed <= finished
    as_of = max(r.filetime for r in spark.read.parquet(out + "/ledger").collect())
    again = manifest.hourly_discovery(landing, sources, view, as_of)
    assert not ({r.filename for r in again.collect()} & processed)
    stored = {r.path.rsplit("/", 1)[-1] for r in read_table(spark, sf_dir, "mr_archives", "path").collect()}
    assert processed <= stored  # a file without content stays unfinished


def test_a_repeated_hourly_run_keeps_earlier_results(spark, sf_dir, tmp_path):
    out = str(tmp_path / "run")
    first = {r.table: r.rows for r in jobs.hourly_run(spark, sf_dir, out=out).collect()}
    as_of = max(r.filetime for r in spark.read.parquet(out + "/ledger").collect())
    for hour in (as_of, as_of + dt.timedelta(hours=1)):
        jobs.hourly_run(spark, sf_dir, as_of=hour, out=out).collect()
    kept = flows.hourly_table(spark, out, out + "/events", "samples")
    assert kept.count() >= first["samples"] > 0
    assert kept.groupBy("file_id", "object_pos").count().where("count > 1").count() == 0


def test_found_files_are_read_from_the_landing_folder(spark, tmp_path):
    root = tmp_path / "landing"
    rows = []
    for rel, data in _containers()[:3]:
        p = root / rel
        p.parent.mkdir(parents=True, exist_ok=True)
        p.write_bytes(data)
        rows.append((rel,))
    found = spark.createDataFrame(rows[:2], "path string")
    got = flows.read_found_files(spark, str(root), found)
    assert sorted(r.path for r in got.collect()) == sorted(r[0] for r in rows[:2])
    assert all(r.length > 0 for r in got.collect())
