import pytest

from cellcover.operators import counters, samples
from cellcover.sources.tables import read_table

from .oracle import assert_same

CASES = [
    ("sample_dedup", samples.sample_dedup, samples.SAMPLE_DEDUP_SQL),
    ("serving_counters", counters.serving_counters, counters.SERVING_COUNTERS_SQL),
    ("overlap_coverage", counters.overlap_coverage, counters.OVERLAP_COVERAGE_SQL),
    ("neighbour_counters", counters.neighbour_counters, counters.NEIGHBOUR_COUNTERS_SQL),
    ("neighbour_coverage", counters.neighbour_coverage, counters.NEIGHBOUR_COVERAGE_SQL),
    ("frequency_coverage", counters.frequency_coverage, counters.FREQUENCY_COVERAGE_SQL),
    ("earfcn_sets", counters.earfcn_sets, counters.EARFCN_SETS_SQL),
    ("best_per_operator", samples.best_per_operator, counters.BEST_PER_OPERATOR_SQL),
    ("competitor_counters", counters.competitor_counters, counters.COMPETITOR_COUNTERS_SQL),
    ("competitor_counters_corrected", counters.competitor_counters_corrected,
     counters.COMPETITOR_COUNTERS_CORRECTED_SQL),
    ("operator_classify", counters.operator_classify, counters.OPERATOR_CLASSIFY_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["odd_dir", "sf_dir"])
def test_counter_matches_sql(spark, request, folder, name, fn, sql):
    d = request.getfixturevalue(folder)
    assert_same(fn(read_table(spark, d, "mr_samples")), d, sql)
