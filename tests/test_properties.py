"""Laws the counters obey, and invariance under input layout."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cellcover.operators import assemble, counters
from cellcover.sources import archives
from cellcover.sources.tables import read_table

from .oracle import bag
from .test_golden import GOLDEN, NAME


def test_serving_laws(spark, sf_dir):
    s = read_table(spark, sf_dir, "mr_samples")
    sc = counters.serving_counters(s)
    bad = sc.where(
        F.coalesce(F.col("sc_rsrp_valid_counter"), F.lit(0)) + F.coalesce(F.col("sc_rsrp_invalid_counter"), F.lit(0))
        > F.col("sc_rsrp_counter")
    )
    assert bad.count() == 0
    per_file = sc.groupBy().agg(F.sum("sc_rsrp_counter")).first()[0]
    keys = s.select("file_id", "ue_id", "ts", "eci").distinct().count()
    assert per_file == keys


def test_neighbour_thresholds_nest(spark, sf_dir):
    nc = counters.neighbour_counters(read_table(spark, sf_dir, "mr_samples")).na.fill(0)
    bad = nc.where(
        (F.col("nc_rsrp_diff3_counter") > F.col("nc_rsrp_diff6_counter"))
        | (F.col("nc_rsrp_diff6_counter") > F.col("nc_rsrp_diff10_counter"))
        | (F.col("nc_rsrp_diff10_counter") > F.col("nc_rsrp_diff12_counter"))
        | (F.col("nc_rsrp_diff6_valid_counter") > F.col("nc_rsrp_diff6_counter"))
    )
    assert bad.count() == 0


def test_competitor_weak_counts_nest(spark, sf_dir):
    c = counters.competitor_counters(read_table(spark, sf_dir, "mr_samples")).na.fill(0)
    bad = c.where(
        (F.col("rsrp_weak_chun_113") > F.col("rsrp_weak_chun_110"))
        | (F.col("rsrp_weak_chte_113") > F.col("rsrp_weak_chte_110"))
        | (F.col("rsrp_weak_chun_110") > F.col("rsrp_count_chun"))
        | (F.col("rsrp_count_inter_cmcc") > F.col("rsrp_count_cmcc"))
    )
    assert bad.count() == 0


def test_partitioning_changes_nothing(spark, odd_dir):
    s = read_table(spark, odd_dir, "mr_samples")
    a = counters.competitor_counters(s).collect()
    b = counters.competitor_counters(s.repartition(13, "eci")).collect()
    c = counters.competitor_counters(s.orderBy(F.rand(3)).coalesce(1)).collect()
    assert bag(a) == bag(b) == bag(c)


def _reorder(doc: bytes, order: list[int]) -> bytes:
    """The golden report with its primary header (and every value row)
    put in another column order."""
    text = doc.decode()
    lines = text.split("\n")
    out, in_primary = [], False
    for line in lines:
        stripped = line.strip()
        if stripped.startswith("<smr>MR.LteScRSRP"):
            names = stripped[len("<smr>"):-len("</smr>")].split(" ")
            line = line.replace(stripped, "<smr>" + " ".join(names[i] for i in order) + "</smr>")
            in_primary = True
        elif stripped.startswith("<smr>"):
            in_primary = False
        elif in_primary and stripped.startswith("<v>"):
            vals = stripped[len("<v>"):-len("</v>")].split(" ")
            line = line.replace(stripped, "<v>" + " ".join(vals[i] for i in order) + "</v>")
        out.append(line)
    return "\n".join(out).encode()


@settings(max_examples=4, deadline=None)
@given(st.permutations(list(range(7))))
def test_header_order_changes_nothing(spark, order):
    base = spark.createDataFrame([("a/" + NAME, GOLDEN)], "path string, content binary")
    moved = spark.createDataFrame([("a/" + NAME, _reorder(GOLDEN, list(order)))], "path string, content binary")

    def counters_of(df):
        s = assemble.sample_assemble(archives.bundle_expand(df))
        return bag(counters.competitor_counters(s).collect()) + bag(counters.neighbour_counters(s).collect())

    assert counters_of(base) == counters_of(moved)


def test_repeated_header_name_keeps_first_position(spark):
    # A made-up report whose header names LteScRSRP twice.
    doc = GOLDEN.replace(b"MR.LteScAOA MR.LteNcRSRP", b"MR.LteScRSRP MR.LteNcRSRP", 1)
    df = spark.createDataFrame([("a/" + NAME, doc)], "path string, content binary")
    s = {r.ue_id: r for r in assemble.sample_assemble(archives.bundle_expand(df)).collect()}
    assert s[1].serving.rsrp == 51 and s[1].serving.aoa is None


def test_assembled_samples_need_no_second_dedup(spark, odd_dir):
    s = assemble.sample_assemble(archives.bundle_expand(read_table(spark, odd_dir, "mr_archives")))
    s = s.checkpoint()
    for fn in (counters.serving_counters, counters.neighbour_counters, counters.competitor_counters,
               counters.neighbour_coverage, counters.frequency_coverage):
        assert bag(fn(s, unique=True).collect()) == bag(fn(s).collect()), fn.__name__


def test_competitor_counters_without_sets_differ_only_in_sets(spark, odd_dir):
    s = read_table(spark, odd_dir, "mr_samples")
    full = counters.competitor_counters(s).drop("arfcn_str")
    lean = counters.competitor_counters(s, with_sets=False)
    assert lean.where("arfcn_str IS NOT NULL").count() == 0
    assert bag(full.collect()) == bag(lean.drop("arfcn_str").collect())
