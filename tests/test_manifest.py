import pytest

from cellcover.operators import manifest
from cellcover.plans import jobs

from .oracle import assert_same

CASES = [
    ("source_config_scan", manifest.SOURCE_CONFIG_SCAN_SQL),
    ("manifest_scan", manifest.MANIFEST_SCAN_SQL),
    ("filename_metadata", manifest.FILENAME_METADATA_SQL),
    ("valid_file_filter", manifest.VALID_FILE_FILTER_SQL),
    ("vendor_route", manifest.VENDOR_ROUTE_SQL),
    ("source_filter", manifest.SOURCE_FILTER_SQL),
    ("source_hour_plan", manifest.SOURCE_HOUR_PLAN_SQL),
    ("new_file_anti_join", manifest.NEW_FILE_ANTI_JOIN_SQL),
    ("lookback_filter", manifest.LOOKBACK_FILTER_SQL),
    ("ledger_state", manifest.LEDGER_STATE_SQL),
    ("backfill_scan", manifest.BACKFILL_SCAN_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["odd_dir", "sf_dir"])
def test_manifest_matches_sql(spark, request, folder, name, sql):
    d = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, d), d, sql)
