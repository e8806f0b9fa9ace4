"""Trend, reach and feed reports against plain versions of the same rules."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from cellcover import schemas
from cellcover.operators import feeds, manifest, sites, trends
from cellcover.plans import jobs
from cellcover.sources.tables import read_table

from .oracle import assert_same, bag


@pytest.mark.parametrize("name,sql", [
    ("weak_cell_streaks", trends.WEAK_CELL_STREAKS_SQL),
    ("overlap_report", trends.OVERLAP_REPORT_SQL),
    ("voice_loss_report", trends.VOICE_LOSS_REPORT_SQL),
    ("district_carrier_report", trends.DISTRICT_CARRIER_REPORT_SQL),
    ("overshoot_cells", sites.OVERSHOOT_CELLS_SQL),
    ("feed_gaps", feeds.FEED_GAPS_SQL),
], ids=lambda x: x if x.islower() else "")
@pytest.mark.parametrize("folder", ["odd_dir", "sf_dir"])
def test_report_matches_sql(spark, request, folder, name, sql):
    d = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, d), d, sql)


def test_days_without_samples_neither_end_nor_lengthen_a_run(spark):
    days = {1: (10, 5), 2: (10, 2), 3: (10, 3), 5: (None, 4), 6: (0, 0), 8: (100, 21), 9: (10, None), 10: (1, 1)}  # made up: samples, weak
    rows = [(dt.datetime(2026, 10, d, 1), 1, 257, float(n) if n is not None else None, float(w) if w is not None else None) for d, (n, w) in days.items()]
    frame = spark.createDataFrame(rows, "starttime timestamp_ntz, enbid int, eci int, rsrp_count_cmcc double, rsrp_weak_cmcc double")
    found = sorted((r.first_day.day, r.last_day.day, r.weak_days, r.ongoing) for r in trends.weak_cell_streaks(frame).collect())
    assert found == [(1, 1, 1, False), (3, 8, 2, False), (10, 10, 1, True)]


def test_quantiles_from_file_summaries_stay_within_one_per_cent(spark, tmp_path, sf_dir):
    got = jobs.cell_level_distribution(spark, sf_dir, str(tmp_path)).collect()
    levels = {}
    samples = trends.sample_dedup(read_table(spark, sf_dir, "mr_samples"), {"starttime": F.col("starttime"), "enbid": F.col("enbid"), "sc": trends.radio.sc_dbm()})
    for r in samples.where("sc is not null").collect():
        levels.setdefault((r.starttime.date(), r.enbid, r.eci), []).append(r.sc)
    assert len(got) == len(levels)
    for r in got:
        own = levels[r.starttime.date(), r.enbid, r.eci]
        assert (r.sc_count, r.level_min, r.level_max) == (len(own), min(own), max(own))
        for name, p in trends.LEVEL_SHARES.items():
            assert r[name] in own
            assert sum(x < r[name] for x in own) <= (p + 0.01) * len(own) and sum(x <= r[name] for x in own) >= (p - 0.01) * len(own)


def test_next_site_equals_comparing_all_sites(spark):
    rng = random.Random(1)
    points = [(rng.gauss(0, 50), rng.gauss(0, 50)) for _ in range(150)] + [(rng.uniform(-1e5, 1e5), rng.uniform(-1e5, 1e5)) for _ in range(60)]
    points += [points[0], points[0], (None, 1.0), (1.0, None), (math.nan, 1.0), (0.0, -0.0)]
    frame = spark.createDataFrame([(i, *p) for i, p in enumerate(points)], "enbid int, x double, y double")
    placed = {i: p for i, p in enumerate(points) if None not in p and not math.isnan(p[0])}
    expected = {i: min(math.dist(p, q) for q in placed.values() if q != p) for i, p in placed.items()}
    found = {r.enbid: r.next_site_m for r in sites.next_sites(frame).collect()}
    assert found.keys() == expected.keys() and all(math.isclose(found[i], expected[i], rel_tol=1e-9) for i in found)
    assert sites.next_sites(frame.where("enbid in (0, 210)")).count() == 0


def flood_fill(squares):
    left, areas = set(squares), []
    while left:
        todo, area = [left.pop()], []
        while todo:
            x, y = todo.pop()
            area.append((x, y))
            near = {(x + 1, y), (x - 1, y), (x, y + 1), (x, y - 1)} & left
            left -= near
            todo += near
        areas.append(area)
    return areas


def test_weak_areas_equal_a_flood_fill(spark):
    rng = random.Random(2)
    rows, n = [], 30
    for x in range(-n, n):
        for y in range(-n, n):
            if x == 0 or y == 0:
                continue  # these squares are twice as wide
            weak = rng.random() < 0.55 or (y == 7 and x > 0)
            rows += [(x * 100 + math.copysign(50, x), y * 100 + math.copysign(50, y), 20 if weak else 60, rng.choice([None, -114, -100]), -113)] * 2
    located = spark.createDataFrame(rows, "x double, y double, rsrp int, chun int, chte int").withColumn("serving", F.struct("rsrp"))
    found = sites.coverage_holes(located, (0.0, 0.0)).collect()
    weak = {(int(x / 100), int(y / 100)): [] for x, y, rsrp, *_ in rows if rsrp == 20}
    for x, y, rsrp, chun, _ in rows:
        if rsrp == 20:
            weak[int(x / 100), int(y / 100)].append(chun)
    expected = []
    for area in flood_fill(weak):
        chun = [c for s in area for c in weak[s] if c is not None]
        expected.append((*min(area), len(area), 2 * len(area), 0.0, sum(c >= -113 for c in chun) / len(chun) if chun else None, 1.0))
    key = lambda r: r[:2]
    assert sorted(((r.gx, r.gy, r.squares, r.samples, r.coverage_rate, r.coverage_rate_chun_113, r.coverage_rate_chte_113) for r in found), key=key) == sorted(expected, key=key)


def test_stored_weak_squares_lie_in_one_area_each(spark, sf_dir):
    weak = jobs.grid_coverage_map(spark, sf_dir).where("try_divide(weak, sc_count) > 0.2").collect()
    areas = flood_fill({(r.gx, r.gy) for r in weak})
    assert bag((r.gx, r.gy, r.squares) for r in jobs.coverage_holes(spark, sf_dir).collect()) == bag((*min(a), len(a)) for a in areas)


def test_every_landed_file_has_one_state(spark, odd_dir):
    found = jobs.landed_file_audit(spark, odd_dir)
    listed = manifest.manifest_scan(read_table(spark, odd_dir, "mr_landing")).where("contains(filename, 'MRO')")
    rows = found.collect()
    assert bag((r.path,) for r in rows) == bag((r.path,) for r in listed.select("path").collect())
    assert {r.state for r in rows} <= {"not sent", "unfinished", "no content", "no samples", "partial", "complete"}
    samples = {r.file_id: r["count"] for r in jobs.sample_assemble(spark, odd_dir).groupBy("file_id").count().collect()}
    for r in rows:
        assert r.samples == sum(n for f, n in samples.items() if f == r.path or f.startswith(r.path + "/"))
        assert (r.state == "not sent") == (r.sends == 0)


def test_corrected_district_report_reads_missing_counts_as_zero(spark, tmp_path):
    measures = {m: None for m in schemas.CMP_MEASURES} | {"rsrp_count_cmcc": 10.0, "rsrp_count_chun": 5.0, "rsrp_weak_chun_113": 1.0}
    row = (dt.datetime(2026, 10, 1), 1, 257, *measures.values(), None, None)
    spark.createDataFrame([row], schemas.CMPCOUNTER).write.parquet(f"{tmp_path}/cell_counters.parquet")
    spark.createDataFrame([(257, "A ", "b", None, None)], "eci int, city string, country string, cover_type string, atu_database boolean").write.parquet(
        f"{tmp_path}/cell_inventory.parquet")
    r = jobs.district_competitor_report_corrected(spark, str(tmp_path)).first()
    assert (r.sta_rsrp_coverage_rate_cmcc, r.sta_rsrp_coverage_rate_chun_113, r.sta_rsrp_coverage_rate_chte_113) == (1.0, 0.8, None)
    assert math.isclose(r.opponent_coverage_113_min, 0.2) and r.sum_rsrp_count_chte == 0.0
    jobs.report_export(spark, str(tmp_path), out=f"{tmp_path}/out")
    exported = spark.read.option("header", "true").csv(f"{tmp_path}/out/export/*/district_competitor")
    assert exported.first().city == "A "
