import pytest

from cellcover.operators import reports
from cellcover.plans import jobs

from .oracle import assert_same

CASES = [
    ("daily_rollup", reports.DAILY_ROLLUP_SQL),
    ("monthly_rollup", reports.MONTHLY_ROLLUP_SQL),
    ("cell_rates", reports.CELL_RATES_SQL),
    ("cell_flags", reports.CELL_FLAGS_SQL),
    ("opponent_levels", reports.OPPONENT_LEVELS_SQL),
    ("min_advantage", reports.MIN_ADVANTAGE_SQL),
    ("cell_kpis", reports.CELL_KPIS_SQL),
    ("weak_cell_competitor_check", reports.WEAK_CELL_COMPETITOR_CHECK_SQL),
    ("cell_id_decode", reports.CELL_ID_DECODE_SQL),
    ("cell_inventory_join_atu", reports.CELL_INVENTORY_JOIN_ATU_SQL),
    ("cell_inventory_join", reports.CELL_INVENTORY_JOIN_SQL),
    ("district_base_count", reports.DISTRICT_BASE_COUNT_SQL),
    ("district_own_report", reports.DISTRICT_OWN_REPORT_SQL),
    ("district_competitor_report", reports.DISTRICT_COMPETITOR_REPORT_SQL),
    ("district_rates", reports.DISTRICT_RATES_SQL),
    ("district_gaps", reports.DISTRICT_GAPS_SQL),
    ("district_opponent_cells", reports.DISTRICT_OPPONENT_CELLS_SQL),
    ("district_base_join", reports.DISTRICT_BASE_JOIN_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["odd_dir", "sf_dir"])
def test_report_matches_sql(spark, request, folder, name, sql):
    d = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, d), d, sql)


@pytest.mark.parametrize("folder", ["odd_dir", "sf_dir"])
def test_cell_report_from_samples(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_same(jobs.sample_cell_kpis(spark, d), d, reports.SAMPLE_CELL_KPIS_SQL)
