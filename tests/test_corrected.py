"""The corrected reading of counters and reports, on rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from cellcover import schemas
from cellcover.operators import assemble, counters, reports
from cellcover.sources import archives

from .test_golden import GOLDEN, NAME

DAY = dt.date(2026, 10, 1)
T = dt.datetime(2026, 10, 1, 8, 0)


def _golden_samples(spark):
    df = spark.createDataFrame([("a/" + NAME, GOLDEN)], "path string, content binary")
    return assemble.sample_assemble(archives.bundle_expand(df))


def test_missing_serving_level_leaves_no_difference(spark):
    s = _golden_samples(spark)
    ref = {(r.ltencearfcn, r.ltencpci): r for r in counters.neighbour_counters(s).collect()}
    cor = {(r.ltencearfcn, r.ltencpci): r for r in counters.neighbour_counters(s, mode="corrected").collect()}
    # Phone 4 has no serving level; its row on (1650, 3) no longer adds 0 - nc.
    assert ref[(1650, 3)].nc_rsrpdiff_numerator == 117 and cor[(1650, 3)].nc_rsrpdiff_numerator == 17
    assert ref[(1650, 5)].nc_rsrp_diff3_counter is None and cor[(1650, 5)].nc_rsrp_diff3_counter == 0


def test_counts_of_nothing_are_zero(spark):
    s = _golden_samples(spark).where("ue_id IN (3, 4)")
    ref = counters.serving_counters(s).first()
    cor = counters.serving_counters(s, mode="corrected").first()
    assert ref.sc_overlapcoverage_counter is None and cor.sc_overlapcoverage_counter == 0
    assert ref.sc_rsrp_valid_counter is None and cor.sc_rsrp_valid_counter == 0


def _cells(spark):
    # Made-up cell-day counters: a cell with no weak sample at all, and one
    # whose two competitors lead by different margins.
    m = {c: None for c in schemas.CMP_MEASURES}
    a = dict(m, rsrp_avg_cmcc=-9000.0, rsrp_count_cmcc=100.0, rsrp_count_chun=50.0, rsrp_weak_chun_110=5.0,
             rsrp_weak_chun_113=1.0, rsrp_count_chte=40.0, rsrp_weak_chte_110=4.0, rsrp_weak_chte_113=2.0)
    b = dict(m, rsrp_avg_cmcc=-9000.0, rsrp_count_cmcc=100.0, rsrp_weak_cmcc=30.0, rsrp_count_chun=50.0,
             rsrp_weak_chun_110=5.0, rsrp_weak_chun_113=20.0, rsrp_count_chte=40.0, rsrp_weak_chte_110=4.0,
             rsrp_weak_chte_113=2.0)
    rows = [(T, 1, 257, *[a[c] for c in schemas.CMP_MEASURES], None, -8000.0),
            (T, 1, 258, *[b[c] for c in schemas.CMP_MEASURES], None, -7000.0)]
    return spark.createDataFrame(rows, schemas.CMPCOUNTER)


def test_rates_without_weak_samples_are_one(spark):
    daily = reports.daily_rollup(_cells(spark), DAY)
    ref = {r.eci: r for r in reports.cell_kpis(daily).collect()}
    cor = {r.eci: r for r in reports.cell_kpis(daily, mode="corrected").collect()}
    assert ref[257].rsrp_coverage_rate_cmcc is None and cor[257].rsrp_coverage_rate_cmcc == 1.0
    assert ref[258].rsrp_coverage_rate_cmcc == cor[258].rsrp_coverage_rate_cmcc == 0.7


def test_smallest_lead_is_the_least_gap(spark):
    daily = reports.daily_rollup(_cells(spark), DAY)
    ref = {r.eci: r.opponent_coverage_rate_min for r in reports.min_advantage(daily).collect()}
    cor = {r.eci: r.opponent_coverage_rate_min for r in reports.min_advantage(daily, mode="corrected").collect()}
    r, rchun, rchte = 0.7, 1 - 20 / 50, 1 - 2 / 40
    assert abs(ref[258] - (r - rchun)) < 1e-12
    assert abs(cor[258] - min(r - rchun, r - rchte)) < 1e-12


def test_corrected_daily_fill_sums_own_best(spark):
    ref = reports.daily_rollup(_cells(spark), DAY).agg(F.sum("rsrp_maxavg_cmcc")).first()[0]
    cor = reports.daily_rollup(_cells(spark), DAY, mode="corrected").agg(F.sum("rsrp_maxavg_cmcc")).first()[0]
    assert ref is None and cor == -15000.0


def test_corrected_cell_report_matches_sql(spark, sf_dir, odd_dir):
    from cellcover.plans import jobs

    from .oracle import assert_same

    for d in (sf_dir, odd_dir):
        assert_same(jobs.cell_kpis_corrected(spark, d), d, reports.CELL_KPIS_CORRECTED_SQL)


def test_corrected_daily_fill_merges_printed_sets(spark):
    m = [None] * len(schemas.CMP_MEASURES)
    rows = [
        (T, 1, 257, *m, "{'0': {38400, 3660}}", None),
        (T + dt.timedelta(hours=1), 1, 257, *m, "{'1': {None}, '0': {3660}, None: {9999}}", None),
        (T + dt.timedelta(hours=2), 1, 257, *m, "{'None': {75, 2500}, '2': {NIL}}", None),
        (T, 1, 258, *m, None, None),
    ]
    cc = spark.createDataFrame(rows, schemas.CMPCOUNTER)
    got = {r.eci: r.arfcn_str for r in reports.daily_rollup(cc, DAY, mode="corrected").collect()}
    assert got == {257: '{"0":[3660,38400],"unknown":[75,2500]}', 258: None}
