"""Per-file counters: what each measurement file says about each cell.

Every counter is grouped by ``file_id`` first, because a file is the unit the
network delivers and reloads; two files for one cell and period give two rows.
Each counter is one hash aggregate over the deduplicated samples (exploded to
neighbour rows where needed), so the partial aggregate runs map-side and a
hot cell ships one partial row per task, not its raw samples.

``n(p)`` counts are NULL, not 0, when nothing qualifies, as the stored tables
have always held them (``radio.count_true``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcover import config
from cellcover.functions import radio
from cellcover.operators.samples import (
    best_levels, sample_dedup, with_decoded_neighbours, with_win, zipped_neighbours,
)

FILE_CELL = ("file_id", "eci")

# "established" keeps the established reading (a counter that never fired is
# NULL; a missing serving level acts as 0 dBm in differences); "corrected"
# counts nothing as 0 and leaves the difference of such a row out.
MODES = ("established", "corrected")


def _n(mode: str):
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    return radio.count_true if mode == "established" else radio.count_true0


def _file_cols(**extra: F.Column) -> dict[str, F.Column]:
    return {"starttime": F.col("starttime"), "enbid": F.col("enbid"), **extra}


def _overlap(mode: str = "established") -> F.Column:
    return radio.overlap_flag(radio.sc_dbm(), zipped_neighbours("rsrp"), missing_sc_as_zero=(mode == "established"))


def serving_counters(samples: DataFrame, unique: bool = False, mode: str = "established") -> DataFrame:
    """Per file and serving cell: samples, covered, weak, level sum, overlap."""
    n = _n(mode)
    s = sample_dedup(samples, _file_cols(sc=radio.sc_dbm(), overlap=_overlap(mode)), unique)
    agg = s.groupBy(*FILE_CELL).agg(
        F.min("starttime").alias("starttime"),
        F.min("enbid").alias("enodebid"),
        n(F.col("sc") >= config.WEAK_DBM).cast("int").alias("sc_rsrp_valid_counter"),
        F.count(F.lit(1)).cast("int").alias("sc_rsrp_counter"),
        F.sum("sc").cast("double").alias("sc_rsrp_numerator"),
        n(F.col("overlap")).cast("int").alias("sc_overlapcoverage_counter"),
        n(F.col("sc") < config.WEAK_DBM).cast("int").alias("sc_rsrp_invalid_counter"),
    )
    return agg.select(
        "file_id",
        radio.dw_end_date(F.col("starttime")).alias("dw_end_date"),
        "starttime",
        "enodebid",
        F.col("eci").alias("id"),
        "sc_rsrp_valid_counter",
        "sc_rsrp_counter",
        "sc_rsrp_numerator",
        "sc_overlapcoverage_counter",
        "sc_rsrp_invalid_counter",
    )


def overlap_coverage(samples: DataFrame, unique: bool = False, mode: str = "established") -> DataFrame:
    """Per file and cell: samples and samples with more than 3 close neighbours."""
    n = _n(mode)
    s = sample_dedup(samples, {"overlap": _overlap(mode)}, unique)
    return s.groupBy(*FILE_CELL).agg(
        F.count(F.lit(1)).alias("samples"), n(F.col("overlap")).cast("long").alias("overlap")
    )


def _neighbour_rows(samples: DataFrame, unique: bool = False) -> DataFrame:
    s = sample_dedup(samples, _file_cols(serving=F.struct(F.col("serving.rsrp").alias("rsrp")),
                                          neighbours=zipped_neighbours("rsrp", "earfcn", "pci")), unique)
    return s.select(
        "file_id", "eci", "starttime", "enbid",
        radio.sc_dbm().alias("sc"),
        F.explode("neighbours").alias("n"),
    ).select(
        "file_id", "eci", "starttime", "enbid", "sc",
        F.col("n.earfcn").alias("earfcn"),
        F.col("n.pci").alias("pci"),
        radio.decode_rsrp(F.col("n.rsrp")).alias("nc"),
    )


def relation_totals(
    samples: DataFrame, unique: bool = False, mode: str = "established", with_levels: bool = False,
) -> DataFrame:
    """Per file, cell and neighbour relation (EARFCN, PCI), everything that the
    two neighbour tables hold, in one aggregate over the neighbour rows.

    ``diff = coalesce(sc, 0) - nc`` is signed, so a stronger neighbour passes
    every threshold; a missing serving level acts as 0 dBm. With
    ``with_levels``, rows that lack a level are dropped first: enough for
    ``coverage_of``.
    """
    n = _n(mode)
    sc = F.coalesce(F.col("sc"), F.lit(0)) if mode == "established" else F.col("sc")
    r = _neighbour_rows(samples, unique).withColumn("diff", sc - F.col("nc"))
    d, nc, both = F.col("diff"), F.col("nc"), F.col("sc").isNotNull() & F.col("nc").isNotNull()
    return (r.where(both) if with_levels else r).groupBy("file_id", "eci", "earfcn", "pci").agg(
        F.min("starttime").alias("starttime"),
        F.min("enbid").alias("enbid"),
        F.sum("nc").cast("double").alias("nc_rsrp_numerator"),
        F.count(F.lit(1)).cast("int").alias("nc_rsrp_counter"),
        F.sum("diff").cast("double").alias("nc_rsrpdiff_numerator"),
        n(d <= 3).cast("int").alias("nc_rsrp_diff3_counter"),
        n(d <= 6).cast("int").alias("nc_rsrp_diff6_counter"),
        n(d <= 12).cast("int").alias("nc_rsrp_diff12_counter"),
        n((d <= 6) & (F.col("sc") > config.WEAK_DBM)).cast("int").alias("nc_rsrp_diff6_valid_counter"),
        n(d <= 10).cast("int").alias("nc_rsrp_diff10_counter"),
        F.min(F.when(both, F.col("starttime"))).alias("both_starttime"),
        F.min(F.when(both, F.col("enbid"))).alias("both_enbid"),
        F.count_if(both).cast("double").alias("nc_rsrp_count"),
        F.sum(F.when(both, nc)).cast("double").alias("nc_rsrp_accumulate"),
        n(both & (nc < config.WEAK_DBM)).cast("double").alias("nc_weakcount_110"),
        n(both & (nc < config.WEAK_DBM_STRICT)).cast("double").alias("nc_weakcount_113"),
    )


def closeness_of(relations: DataFrame) -> DataFrame:
    """The neighbour counters among the totals of ``relation_totals``."""
    return relations.select(
        "file_id",
        radio.dw_end_date(F.col("starttime")).alias("dw_end_date"),
        "starttime",
        F.col("enbid").alias("enodebid"),
        F.col("eci").alias("id"),
        F.col("earfcn").alias("ltencearfcn"),
        F.col("pci").alias("ltencpci"),
        "nc_rsrp_numerator",
        "nc_rsrp_counter",
        "nc_rsrpdiff_numerator",
        "nc_rsrp_diff3_counter",
        "nc_rsrp_diff6_counter",
        "nc_rsrp_diff12_counter",
        "nc_rsrp_diff6_valid_counter",
        "nc_rsrp_diff10_counter",
    )


def coverage_of(relations: DataFrame) -> DataFrame:
    """The neighbour coverage among the totals of ``relation_totals``: relations
    with a row that has both levels."""
    return relations.where("nc_rsrp_count > 0").select(
        "file_id", F.col("both_starttime").alias("starttime"), F.col("both_enbid").alias("enbid"), "eci",
        F.col("earfcn").alias("ltencearfcn"),
        F.col("pci").alias("ltencpci"),
        "nc_rsrp_count", "nc_rsrp_accumulate", "nc_weakcount_110", "nc_weakcount_113",
        radio.operator_code(F.col("earfcn")).cast("string").alias("nc_operator"),
    )


def neighbour_counters(samples: DataFrame, unique: bool = False, mode: str = "established") -> DataFrame:
    """Per file, cell and neighbour relation: level sums and counts of rows
    within 3, 6, 10 and 12 dB of the serving level."""
    return closeness_of(relation_totals(samples, unique, mode))


def neighbour_coverage(samples: DataFrame, unique: bool = False, mode: str = "established") -> DataFrame:
    """Per file, cell and relation, over rows where both levels are present."""
    return coverage_of(relation_totals(samples, unique, mode, with_levels=True))


def frequency_coverage(samples: DataFrame, unique: bool = False, mode: str = "established") -> DataFrame:
    """Per file, cell and neighbour EARFCN: the best neighbour level of each
    sample on that frequency, counted and summed.

    The per-sample best per frequency is computed inside the sample row with
    array functions, so there is a single shuffle (on file, cell, frequency)
    after deduplication. A NULL EARFCN is a frequency of its own.
    """
    n = _n(mode)
    s = sample_dedup(samples, _file_cols(sc=radio.sc_dbm(), neighbours=zipped_neighbours("rsrp", "earfcn")), unique)
    s = s.where(F.col("sc").isNotNull())
    present = F.filter(
        F.transform(F.col("neighbours"), lambda n: F.struct(n["earfcn"].alias("earfcn"), radio.decode_rsrp(n["rsrp"]).alias("nc"))),
        lambda x: x["nc"].isNotNull(),
    )
    best = F.transform(
        F.array_distinct(F.transform(present, lambda x: x["earfcn"])),
        lambda e: F.struct(
            e.alias("freq"),
            F.array_max(F.transform(F.filter(present, lambda x: x["earfcn"].eqNullSafe(e)), lambda x: x["nc"])).alias("best"),
        ),
    )
    r = s.select("file_id", "eci", "starttime", "enbid", F.explode(best).alias("b")).select(
        "file_id", "eci", "starttime", "enbid", F.col("b.freq").alias("freq"), F.col("b.best").alias("best")
    )
    b = F.col("best")
    agg = r.groupBy("file_id", "eci", "freq").agg(
        F.min("starttime").alias("starttime"),
        F.min("enbid").alias("enbid"),
        F.count(b).cast("double").alias("freq_rsrp_count"),
        F.sum(b).cast("double").alias("freq_rsrp_accumulate"),
        n(b < config.WEAK_DBM).cast("double").alias("freq_weakcount_110"),
        n(b < config.WEAK_DBM_STRICT).cast("double").alias("freq_weakcount_113"),
    )
    return agg.select(
        "file_id", "starttime", "enbid", "eci", "freq",
        "freq_rsrp_count", "freq_rsrp_accumulate", "freq_weakcount_110", "freq_weakcount_113",
        radio.operator_code(F.col("freq")).cast("double").alias("nc_operator"),
    )


def _earfcn_entry(earfcn) -> F.Column:
    op = radio.operator_code(earfcn)
    key = F.coalesce(op.cast("string"), F.lit("unknown"))
    return F.when(earfcn.isNotNull(), F.struct(key.alias("op"), earfcn.alias("earfcn")))


def _sample_entries(decoded: F.Column | None = None) -> F.Column:
    """Distinct (operator key, EARFCN) pairs of one sample's neighbour rows."""
    if decoded is None:
        e = F.filter(F.col("neighbours.earfcn"), lambda x: x.isNotNull())
        return F.array_distinct(F.transform(e, _earfcn_entry))
    e = F.filter(decoded, lambda x: x["earfcn"].isNotNull())
    return F.array_distinct(F.transform(e, lambda x: F.struct(
        F.coalesce(x["op"].cast("string"), F.lit("unknown")).alias("op"), x["earfcn"].alias("earfcn")
    )))


def format_earfcn_sets(entries) -> F.Column:
    """JSON object of operator key to ascending distinct EARFCNs.

    Keys appear in the order '0', '1', '2', 'unknown' (their text order), and
    an empty set gives NULL.
    """
    s = F.array_sort(entries)
    keys = F.array_distinct(F.transform(s, lambda x: x["op"]))
    m = F.map_from_entries(
        F.transform(
            keys,
            lambda k: F.struct(k.alias("key"), F.transform(F.filter(s, lambda x: x["op"] == k), lambda x: x["earfcn"]).alias("value")),
        )
    )
    return F.when(F.size(entries) > 0, F.to_json(m))


def earfcn_sets(samples: DataFrame, unique: bool = False) -> DataFrame:
    """Per file and cell, the distinct neighbour EARFCNs grouped by operator."""
    s = sample_dedup(samples, {"e": _sample_entries()}, unique)
    r = s.select("file_id", "eci", F.explode("e").alias("x"))
    agg = r.groupBy(*FILE_CELL).agg(F.collect_set("x").alias("e"))
    return agg.select("file_id", "eci", format_earfcn_sets(F.col("e")).alias("arfcn_str"))


def competitor_counters(samples: DataFrame, unique: bool = False, with_sets: bool = True) -> DataFrame:
    """Per file and cell: own and competitor level sums, counts and weak
    counts, own-better-than-both counts, and the EARFCN sets.

    One aggregate does it all: each deduplicated sample is exploded to its
    distinct EARFCN entries (kept once when it has none); sample-level
    measures are taken from the first row only, while the EARFCN set uses
    every row. ``with_sets=False`` leaves ``arfcn_str`` NULL and skips the
    sets altogether, for consumers that never read them.
    """
    d = with_decoded_neighbours(samples)
    if not with_sets:
        # Without the EARFCN sets every carried value is a scalar, so the
        # deduplication is a hash aggregate and no row is exploded.
        s = with_win(sample_dedup(d, _file_cols(**best_levels(F.col("decoded"))), unique))
        r = s.select("*", F.lit(None).cast("int").alias("pos"),
                     F.lit(None).cast("struct<op:string,earfcn:int>").alias("x"))
    else:
        s = with_win(sample_dedup(d, _file_cols(**best_levels(F.col("decoded")), e=_sample_entries(F.col("decoded"))), unique))
        r = s.select(
            "file_id", "eci", "starttime", "enbid", "sc", "own", "chun", "chte", "win",
            F.posexplode_outer("e").alias("pos", "x"),
        )
    first = F.col("pos").isNull() | (F.col("pos") == 0)

    def on_first(c):
        return F.when(first, c)

    sc, own, chun, chte, win = (F.col(c) for c in ("sc", "own", "chun", "chte", "win"))
    agg = r.groupBy(*FILE_CELL).agg(
        F.min("starttime").alias("starttime"),
        F.min("enbid").alias("enbid"),
        F.sum(on_first(sc)).cast("double").alias("rsrp_avg_cmcc"),
        radio.count_true(first & sc.isNotNull()).cast("double").alias("rsrp_count_cmcc"),
        F.sum(on_first(chun)).cast("double").alias("rsrp_avg_chun_nume"),
        F.sum(on_first(chte)).cast("double").alias("rsrp_avg_chte_nume"),
        radio.count_true(first & chun.isNotNull()).cast("double").alias("rsrp_count_chun"),
        radio.count_true(first & chte.isNotNull()).cast("double").alias("rsrp_count_chte"),
        radio.count_true(first & (sc < config.WEAK_DBM)).cast("double").alias("rsrp_weak_cmcc"),
        radio.count_true(first & (chun < config.WEAK_DBM)).cast("double").alias("rsrp_weak_chun_110"),
        radio.count_true(first & (chte < config.WEAK_DBM)).cast("double").alias("rsrp_weak_chte_110"),
        radio.count_true(first & (chun < config.WEAK_DBM_STRICT)).cast("double").alias("rsrp_weak_chun_113"),
        radio.count_true(first & (chte < config.WEAK_DBM_STRICT)).cast("double").alias("rsrp_weak_chte_113"),
        F.sum(on_first(F.when(win, own))).cast("double").alias("rsrp_avg_inter_cmcc_nume"),
        radio.count_true(first & win).cast("double").alias("rsrp_count_inter_cmcc"),
        radio.count_true(first & win & (own < config.WEAK_DBM)).cast("double").alias("rsrp_weak_inter_cmcc"),
        F.collect_set("x").alias("e"),
        F.sum(on_first(own)).cast("double").alias("rsrp_maxavg_cmcc"),
    )
    return agg.select(
        "file_id", "starttime", "enbid", "eci",
        "rsrp_avg_cmcc", "rsrp_count_cmcc", "rsrp_avg_chun_nume", "rsrp_avg_chte_nume",
        "rsrp_count_chun", "rsrp_count_chte", "rsrp_weak_cmcc", "rsrp_weak_chun_110",
        "rsrp_weak_chte_110", "rsrp_weak_chun_113", "rsrp_weak_chte_113",
        "rsrp_avg_inter_cmcc_nume", "rsrp_count_inter_cmcc", "rsrp_weak_inter_cmcc",
        format_earfcn_sets(F.col("e")).alias("arfcn_str"),
        "rsrp_maxavg_cmcc",
    )


def competitor_counters_corrected(samples: DataFrame, unique: bool = False) -> DataFrame:
    """Competitor counters with the evident intent of the formulas.

    Plain maxima (a missing level is skipped, not a reset), an absent
    competitor loses, and counts of nothing are 0 rather than NULL.
    """
    nb = zipped_neighbours("rsrp", "earfcn")
    sc = radio.sc_dbm()
    s = sample_dedup(samples, {
        "sc": sc,
        "own": F.greatest(sc, radio.plain_best(nb, 0)),
        "chun": radio.plain_best(nb, 1),
        "chte": radio.plain_best(nb, 2),
    }, unique)
    own, chun, chte = F.col("own"), F.col("chun"), F.col("chte")
    win = own.isNotNull() & (chun.isNull() | (own > chun)) & (chte.isNull() | (own > chte))
    s = s.withColumn("win", win)
    c0 = radio.count_true0
    return s.groupBy(*FILE_CELL).agg(
        c0(F.col("sc").isNotNull()).alias("count_cmcc"),
        c0(F.col("sc") < config.WEAK_DBM).alias("weak_cmcc"),
        F.sum("sc").cast("long").alias("sum_cmcc"),
        F.sum("own").cast("long").alias("sum_own"),
        c0(chun.isNotNull()).alias("count_chun"),
        F.sum(chun).cast("long").alias("sum_chun"),
        c0(chun < config.WEAK_DBM).alias("weak_chun_110"),
        c0(chun < config.WEAK_DBM_STRICT).alias("weak_chun_113"),
        c0(chte.isNotNull()).alias("count_chte"),
        F.sum(chte).cast("long").alias("sum_chte"),
        c0(chte < config.WEAK_DBM).alias("weak_chte_110"),
        c0(chte < config.WEAK_DBM_STRICT).alias("weak_chte_113"),
        c0(F.col("win")).alias("count_inter"),
        F.sum(F.when(F.col("win"), own)).cast("long").alias("sum_inter"),
        c0(F.col("win") & (own < config.WEAK_DBM)).alias("weak_inter"),
    )


def operator_classify(samples: DataFrame) -> DataFrame:
    """Every neighbour EARFCN seen, its operator and how many rows carry it.

    Counts all neighbour rows of all samples, repeats included.
    """
    r = samples.select(F.explode(F.col("neighbours.earfcn")).alias("earfcn")).where(F.col("earfcn").isNotNull())
    return r.groupBy("earfcn").agg(F.count(F.lit(1)).alias("rows")).select(
        "earfcn", radio.operator_code(F.col("earfcn")).alias("nc_operator"), "rows"
    )


__all__ = [
    "serving_counters", "overlap_coverage", "neighbour_counters", "neighbour_coverage",
    "frequency_coverage", "earfcn_sets", "competitor_counters", "competitor_counters_corrected",
    "operator_classify",
]


# ---------------------------------------------------------------------------
# The same results stated in plain SQL (DuckDB dialect) over the stored
# samples table, used by the tests as an independent statement of each
# counter.

def _op_case(e: str) -> str:
    return (
        f"CASE WHEN {e} IN {config.OWN_EARFCNS} THEN 0 WHEN {e} IN {config.CHUN_EARFCNS} THEN 1 "
        f"WHEN {e} IN {config.CHTE_EARFCNS} THEN 2 END"
    )


DEDUPED_SAMPLES_SQL = """s AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY file_id, ue_id, ts, eci ORDER BY object_pos) AS rn
    FROM mr_samples) WHERE rn = 1)"""

NEIGHBOUR_ROWS_SQL = DEDUPED_SAMPLES_SQL + """,
nr0 AS (
  SELECT file_id, ue_id, ts, eci, starttime, enbid,
         CASE WHEN serving.rsrp <> 141 THEN serving.rsrp - 141 END AS sc,
         unnest(neighbours) AS n, unnest(range(1, len(neighbours) + 1)) AS pos
  FROM s),
nr AS (
  SELECT *, n.earfcn AS earfcn, n.pci AS pci,
         CASE WHEN n.rsrp <> 141 THEN n.rsrp - 141 END AS nc,
         """ + _op_case("n.earfcn") + """ AS op
  FROM nr0)"""

SERVING_COUNTERS_SQL = "WITH " + NEIGHBOUR_ROWS_SQL + """,
ov AS (
  SELECT file_id, ue_id, ts, eci,
         count(*) FILTER (WHERE nc IS NOT NULL AND coalesce(sc, 0) - nc <= 6) > 3 AS overlap
  FROM nr GROUP BY file_id, ue_id, ts, eci),
ss AS (
  SELECT s.*, CASE WHEN serving.rsrp <> 141 THEN serving.rsrp - 141 END AS sc,
         coalesce(ov.overlap, false) AS overlap
  FROM s LEFT JOIN ov USING (file_id, ue_id, ts, eci))
SELECT file_id, CAST(min(starttime) AS DATE) + 93 AS dw_end_date, min(starttime) AS starttime,
       min(enbid) AS enodebid, eci AS id,
       CAST(sum(CASE WHEN sc >= -110 THEN 1 END) AS INTEGER) AS sc_rsrp_valid_counter,
       CAST(count(*) AS INTEGER) AS sc_rsrp_counter,
       CAST(sum(sc) AS DOUBLE) AS sc_rsrp_numerator,
       CAST(sum(CASE WHEN overlap THEN 1 END) AS INTEGER) AS sc_overlapcoverage_counter,
       CAST(sum(CASE WHEN sc < -110 THEN 1 END) AS INTEGER) AS sc_rsrp_invalid_counter
FROM ss GROUP BY file_id, eci
"""

OVERLAP_COVERAGE_SQL = "WITH " + NEIGHBOUR_ROWS_SQL + """,
ov AS (
  SELECT file_id, ue_id, ts, eci,
         count(*) FILTER (WHERE nc IS NOT NULL AND coalesce(sc, 0) - nc <= 6) > 3 AS overlap
  FROM nr GROUP BY file_id, ue_id, ts, eci)
SELECT file_id, eci, count(*) AS samples,
       CAST(sum(CASE WHEN ov.overlap THEN 1 END) AS BIGINT) AS overlap
FROM s LEFT JOIN ov USING (file_id, ue_id, ts, eci) GROUP BY file_id, eci
"""

NEIGHBOUR_COUNTERS_SQL = "WITH " + NEIGHBOUR_ROWS_SQL + """,
d AS (SELECT *, coalesce(sc, 0) - nc AS diff FROM nr)
SELECT file_id, CAST(min(starttime) AS DATE) + 93 AS dw_end_date, min(starttime) AS starttime,
       min(enbid) AS enodebid, eci AS id, earfcn AS ltencearfcn, pci AS ltencpci,
       CAST(sum(nc) AS DOUBLE) AS nc_rsrp_numerator,
       CAST(count(*) AS INTEGER) AS nc_rsrp_counter,
       CAST(sum(diff) AS DOUBLE) AS nc_rsrpdiff_numerator,
       CAST(sum(CASE WHEN diff <= 3 THEN 1 END) AS INTEGER) AS nc_rsrp_diff3_counter,
       CAST(sum(CASE WHEN diff <= 6 THEN 1 END) AS INTEGER) AS nc_rsrp_diff6_counter,
       CAST(sum(CASE WHEN diff <= 12 THEN 1 END) AS INTEGER) AS nc_rsrp_diff12_counter,
       CAST(sum(CASE WHEN diff <= 6 AND sc > -110 THEN 1 END) AS INTEGER) AS nc_rsrp_diff6_valid_counter,
       CAST(sum(CASE WHEN diff <= 10 THEN 1 END) AS INTEGER) AS nc_rsrp_diff10_counter
FROM d GROUP BY file_id, eci, earfcn, pci
"""

NEIGHBOUR_COVERAGE_SQL = "WITH " + NEIGHBOUR_ROWS_SQL + """
SELECT file_id, min(starttime) AS starttime, min(enbid) AS enbid, eci,
       earfcn AS ltencearfcn, pci AS ltencpci,
       CAST(count(*) AS DOUBLE) AS nc_rsrp_count,
       CAST(sum(nc) AS DOUBLE) AS nc_rsrp_accumulate,
       CAST(sum(CASE WHEN nc < -110 THEN 1 END) AS DOUBLE) AS nc_weakcount_110,
       CAST(sum(CASE WHEN nc < -113 THEN 1 END) AS DOUBLE) AS nc_weakcount_113,
       CAST(min(op) AS VARCHAR) AS nc_operator
FROM nr WHERE sc IS NOT NULL AND nc IS NOT NULL
GROUP BY file_id, eci, earfcn, pci
"""

FREQUENCY_COVERAGE_SQL = "WITH " + NEIGHBOUR_ROWS_SQL + """,
best AS (
  SELECT file_id, ue_id, ts, eci, earfcn, min(starttime) AS starttime, min(enbid) AS enbid,
         max(nc) AS best, min(op) AS op
  FROM nr WHERE sc IS NOT NULL AND nc IS NOT NULL
  GROUP BY file_id, ue_id, ts, eci, earfcn)
SELECT file_id, min(starttime) AS starttime, min(enbid) AS enbid, eci, earfcn AS freq,
       CAST(count(best) AS DOUBLE) AS freq_rsrp_count,
       CAST(sum(best) AS DOUBLE) AS freq_rsrp_accumulate,
       CAST(sum(CASE WHEN best < -110 THEN 1 END) AS DOUBLE) AS freq_weakcount_110,
       CAST(sum(CASE WHEN best < -113 THEN 1 END) AS DOUBLE) AS freq_weakcount_113,
       CAST(min(op) AS DOUBLE) AS nc_operator
FROM best GROUP BY file_id, eci, earfcn
"""

_EARFCN_JSON_SQL = """
ops AS (
  SELECT DISTINCT file_id, eci, coalesce(CAST(op AS VARCHAR), 'unknown') AS k, earfcn
  FROM nr WHERE earfcn IS NOT NULL),
per_op AS (
  SELECT file_id, eci, k,
         '"' || k || '":[' || string_agg(CAST(earfcn AS VARCHAR), ',' ORDER BY earfcn) || ']' AS part
  FROM ops GROUP BY file_id, eci, k),
sets AS (
  SELECT file_id, eci, '{' || string_agg(part, ',' ORDER BY k) || '}' AS arfcn_str
  FROM per_op GROUP BY file_id, eci)"""

EARFCN_SETS_SQL = "WITH " + NEIGHBOUR_ROWS_SQL + "," + _EARFCN_JSON_SQL + """
SELECT file_id, eci, arfcn_str FROM sets
"""

BEST_LEVELS_SQL = NEIGHBOUR_ROWS_SQL + """,
lastnull AS (
  SELECT file_id, ue_id, ts, eci,
         max(CASE WHEN op = 1 AND nc IS NULL THEN pos END) AS ln1,
         max(CASE WHEN op = 2 AND nc IS NULL THEN pos END) AS ln2,
         bool_or(op = 0 AND nc IS NULL) AS own_missing,
         max(CASE WHEN op = 0 THEN nc END) AS own_nc
  FROM nr GROUP BY file_id, ue_id, ts, eci),
comp AS (
  SELECT nr.file_id, nr.ue_id, nr.ts, nr.eci,
         max(CASE WHEN op = 1 AND pos > coalesce(ln1, 0) THEN nc END) AS chun,
         max(CASE WHEN op = 2 AND pos > coalesce(ln2, 0) THEN nc END) AS chte
  FROM nr JOIN lastnull USING (file_id, ue_id, ts, eci)
  GROUP BY nr.file_id, nr.ue_id, nr.ts, nr.eci),
lv AS (
  SELECT s.file_id, s.ue_id, s.ts, s.eci, s.starttime, s.enbid,
         CASE WHEN serving.rsrp <> 141 THEN serving.rsrp - 141 END AS sc,
         l.own_missing, l.own_nc, c.chun, c.chte
  FROM s LEFT JOIN lastnull l USING (file_id, ue_id, ts, eci)
         LEFT JOIN comp c USING (file_id, ue_id, ts, eci)),
best AS (
  SELECT file_id, ue_id, ts, eci, starttime, enbid, sc,
         CASE WHEN sc IS NULL OR coalesce(own_missing, false) THEN NULL
              WHEN own_nc IS NULL OR sc >= own_nc THEN sc ELSE own_nc END AS own,
         chun, chte
  FROM lv),
bw AS (
  SELECT *, coalesce(own > chun AND own > chte, false) AS win FROM best)"""

BEST_PER_OPERATOR_SQL = "WITH " + BEST_LEVELS_SQL + """
SELECT file_id, ue_id, ts, eci, sc, own, chun, chte, win FROM bw
"""

COMPETITOR_COUNTERS_CTES = BEST_LEVELS_SQL + "," + _EARFCN_JSON_SQL + """,
agg AS (
  SELECT file_id, eci, min(starttime) AS starttime, min(enbid) AS enbid,
         CAST(sum(sc) AS DOUBLE) AS rsrp_avg_cmcc,
         CAST(sum(CASE WHEN sc IS NOT NULL THEN 1 END) AS DOUBLE) AS rsrp_count_cmcc,
         CAST(sum(chun) AS DOUBLE) AS rsrp_avg_chun_nume,
         CAST(sum(chte) AS DOUBLE) AS rsrp_avg_chte_nume,
         CAST(sum(CASE WHEN chun IS NOT NULL THEN 1 END) AS DOUBLE) AS rsrp_count_chun,
         CAST(sum(CASE WHEN chte IS NOT NULL THEN 1 END) AS DOUBLE) AS rsrp_count_chte,
         CAST(sum(CASE WHEN sc < -110 THEN 1 END) AS DOUBLE) AS rsrp_weak_cmcc,
         CAST(sum(CASE WHEN chun < -110 THEN 1 END) AS DOUBLE) AS rsrp_weak_chun_110,
         CAST(sum(CASE WHEN chte < -110 THEN 1 END) AS DOUBLE) AS rsrp_weak_chte_110,
         CAST(sum(CASE WHEN chun < -113 THEN 1 END) AS DOUBLE) AS rsrp_weak_chun_113,
         CAST(sum(CASE WHEN chte < -113 THEN 1 END) AS DOUBLE) AS rsrp_weak_chte_113,
         CAST(sum(CASE WHEN win THEN own END) AS DOUBLE) AS rsrp_avg_inter_cmcc_nume,
         CAST(sum(CASE WHEN win THEN 1 END) AS DOUBLE) AS rsrp_count_inter_cmcc,
         CAST(sum(CASE WHEN win AND own < -110 THEN 1 END) AS DOUBLE) AS rsrp_weak_inter_cmcc,
         CAST(sum(own) AS DOUBLE) AS rsrp_maxavg_cmcc
  FROM bw GROUP BY file_id, eci)"""

COMPETITOR_COUNTERS_SELECT = """
SELECT agg.file_id, starttime, enbid, agg.eci, rsrp_avg_cmcc, rsrp_count_cmcc, rsrp_avg_chun_nume,
       rsrp_avg_chte_nume, rsrp_count_chun, rsrp_count_chte, rsrp_weak_cmcc, rsrp_weak_chun_110,
       rsrp_weak_chte_110, rsrp_weak_chun_113, rsrp_weak_chte_113, rsrp_avg_inter_cmcc_nume,
       rsrp_count_inter_cmcc, rsrp_weak_inter_cmcc, sets.arfcn_str, rsrp_maxavg_cmcc
FROM agg LEFT JOIN sets USING (file_id, eci)
"""

COMPETITOR_COUNTERS_SQL = "WITH " + COMPETITOR_COUNTERS_CTES + "\n" + COMPETITOR_COUNTERS_SELECT

COMPETITOR_COUNTERS_CORRECTED_SQL = "WITH " + NEIGHBOUR_ROWS_SQL + """,
pb AS (
  SELECT file_id, ue_id, ts, eci,
         max(CASE WHEN op = 0 THEN nc END) AS own_nc,
         max(CASE WHEN op = 1 THEN nc END) AS chun,
         max(CASE WHEN op = 2 THEN nc END) AS chte
  FROM nr GROUP BY file_id, ue_id, ts, eci),
b AS (
  SELECT s.file_id, s.eci, CASE WHEN serving.rsrp <> 141 THEN serving.rsrp - 141 END AS sc,
         pb.own_nc, pb.chun, pb.chte
  FROM s LEFT JOIN pb USING (file_id, ue_id, ts, eci)),
o AS (
  SELECT *, CASE WHEN sc IS NULL THEN own_nc WHEN own_nc IS NULL THEN sc
                 WHEN sc >= own_nc THEN sc ELSE own_nc END AS own FROM b),
w AS (
  SELECT *, own IS NOT NULL AND (chun IS NULL OR own > chun) AND (chte IS NULL OR own > chte) AS win
  FROM o)
SELECT file_id, eci,
       count(sc) AS count_cmcc, count(*) FILTER (WHERE sc < -110) AS weak_cmcc,
       CAST(sum(sc) AS BIGINT) AS sum_cmcc, CAST(sum(own) AS BIGINT) AS sum_own,
       count(chun) AS count_chun, CAST(sum(chun) AS BIGINT) AS sum_chun,
       count(*) FILTER (WHERE chun < -110) AS weak_chun_110,
       count(*) FILTER (WHERE chun < -113) AS weak_chun_113,
       count(chte) AS count_chte, CAST(sum(chte) AS BIGINT) AS sum_chte,
       count(*) FILTER (WHERE chte < -110) AS weak_chte_110,
       count(*) FILTER (WHERE chte < -113) AS weak_chte_113,
       count(*) FILTER (WHERE win) AS count_inter,
       CAST(sum(CASE WHEN win THEN own END) AS BIGINT) AS sum_inter,
       count(*) FILTER (WHERE win AND own < -110) AS weak_inter
FROM w GROUP BY file_id, eci
"""

OPERATOR_CLASSIFY_SQL = """
WITH e AS (SELECT unnest(neighbours).earfcn AS earfcn FROM mr_samples)
SELECT earfcn, """ + _op_case("earfcn") + """ AS nc_operator, count(*) AS rows
FROM e WHERE earfcn IS NOT NULL GROUP BY earfcn
"""
