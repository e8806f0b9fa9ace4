"""Daily cell and district coverage reports built from per-file counters.

The chain is: per-file competitor counters -> ``daily_rollup`` (one row per
cell and day, measures kept additive) -> cell KPIs (means, rates, flags,
opponent levels) -> district reports joined with the cell inventory.
Measures stay sums and counts until the last select; rates are always ratios
of sums, never averages of averages.

Joins with the cell inventory are plain equi-joins: the inventory is a
dimension, so Catalyst broadcasts it when its measured size is under the
broadcast threshold and falls back to a sort-merge join otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellcover import config, schemas
from cellcover.functions import radio
from cellcover.functions.rates import rate, rate_filled, safe_div

CELL = ("enbid", "eci")
DISTRICT = ("city", "country")


def _midnight(day: dt.date) -> Column:
    return F.lit(dt.datetime.combine(day, dt.time())).cast("timestamp_ntz")


def _sum_measures(measures=schemas.CMP_MEASURES) -> list[Column]:
    return [F.sum(m).alias(m) for m in measures]


def printed_sets(text: Column) -> Column:
    """The (operator key, EARFCN) entries of a stored ``arfcn_str``.

    Stored sets are printed text such as ``{'0': {38400, 3660}, '2': {2446}}``
    in any order, possibly holding 'None' or 'NIL' entries, or the JSON that the
    counters write now; non-integer
    entries are dropped and the key 'None' becomes 'unknown'.
    """
    groups = F.regexp_extract_all(text, F.lit(r"""['"][^'"]*['"]\s*:\s*[{\[][^}\]]*[}\]]"""), 0)

    def entries(g: Column) -> Column:
        key = F.regexp_extract(g, r"""['"]([^'"]*)['"]""", 1)
        key = F.when(key == "None", F.lit("unknown")).otherwise(key)
        values = F.split(F.regexp_extract(g, r"[{\[]([^}\]]*)[}\]]", 1), r"\s*,\s*")
        return F.transform(
            F.filter(values, lambda x: x.try_cast("int").isNotNull()),
            lambda x: F.struct(key.alias("op"), x.try_cast("int").alias("earfcn")),
        )

    return F.coalesce(F.flatten(F.transform(groups, entries)), F.array().cast("array<struct<op:string,earfcn:int>>"))


def daily_rollup(counters: DataFrame, day: dt.date, mode: str = "established") -> DataFrame:
    """One row per eNB and cell for one day: the 14 measures summed.

    Rows with starttime in [day, day + 1) count, repeats each time (the
    filter reaches the Parquet scan). As the daily table has always been
    filled, ``arfcn_str`` and ``rsrp_maxavg_cmcc`` stay NULL; the corrected
    reading sums ``rsrp_maxavg_cmcc`` too and merges the day's EARFCN sets.
    """
    start = _midnight(day)
    end = _midnight(day + dt.timedelta(days=1))
    d = counters.where((F.col("starttime") >= start) & (F.col("starttime") < end))
    if mode != "corrected":
        agg = d.groupBy(*CELL).agg(*_sum_measures())
        return agg.select(
            start.alias("starttime"), *CELL, *schemas.CMP_MEASURES,
            F.lit(None).cast("string").alias("arfcn_str"),
            F.lit(None).cast("double").alias("rsrp_maxavg_cmcc"),
        )
    # A cell has one counter row per file and period, so a day's sets per
    # cell are few and their union stays small.
    from cellcover.operators.counters import format_earfcn_sets

    agg = d.groupBy(*CELL).agg(
        *_sum_measures(), F.sum("rsrp_maxavg_cmcc").alias("maxavg"),
        F.array_distinct(F.flatten(F.collect_list(printed_sets(F.col("arfcn_str"))))).alias("sets"),
    )
    return agg.select(
        start.alias("starttime"), *CELL, *schemas.CMP_MEASURES,
        format_earfcn_sets(F.col("sets")).alias("arfcn_str"),
        F.col("maxavg").alias("rsrp_maxavg_cmcc"),
    )


def period_rollup(counters: DataFrame, grain: str = "day") -> DataFrame:
    """Counter sums per cell for every day or calendar month of the table.

    Unlike the daily table fill, ``rsrp_maxavg_cmcc`` is summed too.
    """
    period = F.date_trunc(grain, F.col("starttime")).cast("timestamp_ntz")
    agg = counters.groupBy(period.alias("starttime"), *CELL).agg(
        *_sum_measures(), F.sum("rsrp_maxavg_cmcc").alias("rsrp_maxavg_cmcc")
    )
    return agg.select(
        "starttime", *CELL, *schemas.CMP_MEASURES,
        F.lit(None).cast("string").alias("arfcn_str"), "rsrp_maxavg_cmcc",
    )


def monthly_rollup(counters: DataFrame) -> DataFrame:
    return period_rollup(counters, "month")


def _rates(mode: str = "established") -> dict[str, Column]:
    """Own and competitor coverage rates of a cell-day (or of district sums).

    The corrected reading takes a missing weak count as 0, so a cell without
    weak samples covers at 1.0 instead of NULL.
    """
    fn = rate if mode == "established" else rate_filled
    c = F.col
    out = {"r": fn(c("rsrp_weak_cmcc"), c("rsrp_count_cmcc")),
           "r_inter": fn(c("rsrp_weak_inter_cmcc"), c("rsrp_count_inter_cmcc"))}
    for x in ("chun", "chte"):
        for t in ("110", "113"):
            out[f"r{x}_{t}"] = fn(c(f"rsrp_weak_{x}_{t}"), c(f"rsrp_count_{x}"))
    return out


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def _opponent_level(r: Column, competitors: list[Column]) -> Column:
    trail = F.lit(False)
    lead = F.lit(False)
    for rx in competitors:
        trail = trail | _true(rx > config.WEAK_CELL_RATE)
        lead = lead | _true((rx - r) > config.OPPONENT_MARGIN)
    return (
        F.when(_true(r < config.WEAK_CELL_RATE) & trail, F.lit(1))
        .when(_true(r > config.WEAK_CELL_RATE) & lead, F.lit(2))
        .otherwise(F.lit(0))
    )


def _smaller_lead(r: Column, rt: dict[str, Column], mode: str) -> Column:
    """The smaller own lead over a competitor at -113 dBm.

    The established report compares a weak count with a rate (so it picks
    competitor 1 whenever both rates exist); the corrected reading takes the
    least of the two leads.
    """
    if mode == "corrected":
        return F.least(r - rt["rchun_113"], r - rt["rchte_113"])
    return F.when(
        _true((r - F.col("rsrp_weak_chun_113")) < (r - rt["rchte_113"])), r - rt["rchun_113"]
    ).otherwise(r - rt["rchte_113"])


def cell_metrics(daily: DataFrame, mode: str = "established") -> DataFrame:
    """All derived per-cell-day columns of the daily cell report."""
    rt = _rates(mode)
    r = rt["r"]
    c = F.col
    m = daily.select(
        "*",
        safe_div(c("rsrp_avg_cmcc"), c("rsrp_count_cmcc")).alias("rsrp_avg"),
        safe_div(c("rsrp_avg_chun_nume"), c("rsrp_count_chun")).alias("rsrp_avg_chun"),
        safe_div(c("rsrp_avg_chte_nume"), c("rsrp_count_chte")).alias("rsrp_avg_chte"),
        safe_div(c("rsrp_avg_inter_cmcc_nume"), c("rsrp_count_inter_cmcc")).alias("rsrp_avg_inter_cmcc"),
        r.alias("rsrp_coverage_rate_cmcc"),
        rt["r_inter"].alias("rsrp_coverage_rate_inter_cmcc"),
        rt["rchun_110"].alias("rsrp_coverage_rate_chun_110"),
        rt["rchte_110"].alias("rsrp_coverage_rate_chte_110"),
        rt["rchun_113"].alias("rsrp_coverage_rate_chun_113"),
        rt["rchte_113"].alias("rsrp_coverage_rate_chte_113"),
        F.when(_true(c("rsrp_count_cmcc") > config.EFFECTIVE_CELL_SAMPLES), 1).otherwise(0).alias("efct_cell_cmcc"),
        _true(c("rsrp_count_chun") > config.EFFECTIVE_CELL_SAMPLES).alias("efct_cell_chun"),
        _true(c("rsrp_count_chte") > config.EFFECTIVE_CELL_SAMPLES).alias("efct_cell_chte"),
        _true(r < config.WEAK_CELL_RATE).alias("weak_cell_cmcc"),
        _opponent_level(r, [rt["rchun_110"], rt["rchte_110"]]).alias("opponent_level_110"),
        _opponent_level(r, [rt["rchun_113"], rt["rchte_113"]]).alias("opponent_level_113"),
        _opponent_level(r, [rt["rchun_113"]]).alias("opponent_level_113_chun"),
        _opponent_level(r, [rt["rchte_113"]]).alias("opponent_level_113_chte"),
        _smaller_lead(r, rt, mode).alias("opponent_coverage_rate_min"),
        radio.coverage_group(c("eci")).alias("cell_coverage_id"),
    )
    return m


def cell_rates(daily: DataFrame, mode: str = "established") -> DataFrame:
    return cell_metrics(daily, mode).select(
        "starttime", *CELL, "rsrp_avg", "rsrp_avg_chun", "rsrp_avg_chte", "rsrp_avg_inter_cmcc",
        "rsrp_coverage_rate_cmcc", "rsrp_coverage_rate_inter_cmcc",
        "rsrp_coverage_rate_chun_110", "rsrp_coverage_rate_chte_110",
        "rsrp_coverage_rate_chun_113", "rsrp_coverage_rate_chte_113", "cell_coverage_id",
    )


def cell_flags(daily: DataFrame, mode: str = "established") -> DataFrame:
    return cell_metrics(daily, mode).select(
        "starttime", *CELL, "efct_cell_cmcc", "efct_cell_chun", "efct_cell_chte", "weak_cell_cmcc"
    )


def opponent_levels(daily: DataFrame, mode: str = "established") -> DataFrame:
    return cell_metrics(daily, mode).select(
        "starttime", *CELL, "opponent_level_110", "opponent_level_113",
        "opponent_level_113_chun", "opponent_level_113_chte",
    )


def min_advantage(daily: DataFrame, mode: str = "established") -> DataFrame:
    return cell_metrics(daily, mode).select("starttime", *CELL, "opponent_coverage_rate_min")


def cell_kpis(daily: DataFrame, mode: str = "established") -> DataFrame:
    """The 31-column daily cell report."""
    return cell_metrics(daily, mode).select(*schemas.CELL_REPORT_COLUMNS)


def weak_cell_competitor_check(daily: DataFrame, mode: str = "established") -> DataFrame:
    """Cells whose own coverage is weak, and whether a competitor covers them
    better (its -113 dBm coverage rate above 0.8)."""
    m = cell_metrics(daily, mode).where(F.col("weak_cell_cmcc"))
    return m.select(
        F.to_date("starttime").alias("day"), *CELL, "rsrp_count_cmcc",
        "rsrp_coverage_rate_cmcc", "rsrp_coverage_rate_chun_113", "rsrp_coverage_rate_chte_113",
        _true(F.col("rsrp_coverage_rate_chun_113") > config.WEAK_CELL_RATE).alias("better_chun"),
        _true(F.col("rsrp_coverage_rate_chte_113") > config.WEAK_CELL_RATE).alias("better_chte"),
    )


def cell_id_decode(counters: DataFrame) -> DataFrame:
    """Sector, co-coverage group and eNB of every cell id seen."""
    e = counters.select("eci").distinct()
    return e.select(
        "eci", radio.sector(F.col("eci")).alias("sector"),
        radio.coverage_group(F.col("eci")).alias("cell_coverage_id"),
        F.floor(F.col("eci") / 256).cast("int").alias("enb_from_eci"),
    )


# -- inventory joins ---------------------------------------------------------

def cell_inventory_join_atu(daily: DataFrame, inventory: DataFrame) -> DataFrame:
    """Cell-days paired with inventory rows flagged for the own-network report."""
    inv = inventory.where(F.col("atu_database").eqNullSafe(True)).select(
        "eci", "city", "country", "cover_type"
    )
    j = daily.join(inv, "eci")
    return j.select("starttime", *CELL, "city", "country", "cover_type", "rsrp_count_cmcc", "rsrp_weak_cmcc")


def cell_inventory_join(daily: DataFrame, inventory: DataFrame) -> DataFrame:
    """Cell-days paired with every inventory row of the same cell."""
    j = daily.join(inventory.select("eci", "city", "country", "atu_database"), "eci")
    return j.select(
        "starttime", *CELL, "city", "country", "atu_database",
        "rsrp_count_cmcc", "rsrp_count_chun", "rsrp_count_chte",
    )


def district_base_count(inventory: DataFrame) -> DataFrame:
    """Inventory rows per city and district (NULL keys form groups)."""
    return inventory.groupBy(*DISTRICT).agg(F.count(F.lit(1)).alias("sum_base_cell_cmcc"))


def _district_cells(daily: DataFrame, inventory: DataFrame, mode: str = "established") -> DataFrame:
    m = cell_metrics(daily, mode)
    return m.join(inventory.select("eci", "city", "country", "cover_type", "atu_database"), "eci")


def _count_if(pred: Column) -> Column:
    return F.count(F.when(pred, F.lit(1)))


def _district_measures(j: DataFrame, day_col: Column) -> DataFrame:
    """Per-district sums of the joined cell rows; keys may still be NULL."""
    return j.groupBy(*DISTRICT).agg(
        F.max(day_col).alias("starttime"),
        F.count(F.lit(1)).alias("sum_mro_cell_cmcc"),
        *[F.sum(m).alias(m) for m in (
            "rsrp_count_cmcc", "rsrp_weak_cmcc", "rsrp_count_chun", "rsrp_count_chte",
            "rsrp_weak_chun_110", "rsrp_weak_chte_110", "rsrp_weak_chun_113", "rsrp_weak_chte_113",
        )],
        _count_if(F.col("opponent_level_113") > 0).alias("opponent_level_113_cell_num"),
        _count_if(F.col("opponent_level_113_chun") > 0).alias("opponent_level_113_chun_cell_num"),
        _count_if(F.col("opponent_level_113_chte") > 0).alias("opponent_level_113_chte_cell_num"),
    )


def _district_competitor_all(daily: DataFrame, inventory: DataFrame, mode: str = "established") -> DataFrame:
    """Every column of the district competitor report, before selection.

    Districts with a NULL city or district drop out at the equi-join with
    the inventory counts, as the report has always dropped them.
    """
    j = _district_cells(daily, inventory, mode)
    d = _district_measures(j, F.col("starttime")).join(district_base_count(inventory), list(DISTRICT))
    rt = _rates(mode)
    c = F.col
    cells = c("sum_mro_cell_cmcc")
    out = d.select(
        "*",
        safe_div(cells, c("sum_base_cell_cmcc")).alias("cell_base_num_proportion"),
        rt["r"].alias("sta_rsrp_coverage_rate_cmcc"),
        rt["rchun_110"].alias("sta_rsrp_coverage_rate_chun_110"),
        rt["rchte_110"].alias("sta_rsrp_coverage_rate_chte_110"),
        rt["rchun_113"].alias("sta_rsrp_coverage_rate_chun_113"),
        rt["rchte_113"].alias("sta_rsrp_coverage_rate_chte_113"),
        safe_div(c("opponent_level_113_cell_num"), cells).alias("opponent_level_113_cell_proportion"),
        safe_div(c("opponent_level_113_chun_cell_num"), cells).alias("opponent_level_113_chun_cell_proportion"),
        safe_div(c("opponent_level_113_chte_cell_num"), cells).alias("opponent_level_113_chte_cell_proportion"),
        c("rsrp_count_cmcc").alias("sum_rsrp_count_cmcc"),
        c("rsrp_count_chun").alias("sum_rsrp_count_chun"),
        c("rsrp_count_chte").alias("sum_rsrp_count_chte"),
    )
    for t in ("110", "113"):
        chun = c("sta_rsrp_coverage_rate_cmcc") - c(f"sta_rsrp_coverage_rate_chun_{t}")
        chte = c("sta_rsrp_coverage_rate_cmcc") - c(f"sta_rsrp_coverage_rate_chte_{t}")
        out = out.withColumn(f"dif_sta_rsrp_coverage_rate_cmcc_chun_{t}", chun)
        out = out.withColumn(f"dif_sta_rsrp_coverage_rate_cmcc_chte_{t}", chte)
        a, b = c(f"dif_sta_rsrp_coverage_rate_cmcc_chun_{t}"), c(f"dif_sta_rsrp_coverage_rate_cmcc_chte_{t}")
        # Established: CASE a < b THEN a ELSE b, so a NULL side yields the
        # competitor-2 gap; corrected: the least gap, skipping a NULL one.
        smaller = F.least(a, b) if mode == "corrected" else F.when(_true(a < b), a).otherwise(b)
        out = out.withColumn(f"opponent_coverage_{t}_min", smaller)
    out = out.withColumn(
        "opponent_level_113_cell_proportion_min",
        F.when(_true(c("opponent_level_113_chun_cell_num") < c("opponent_level_113_chte_cell_num")),
               c("opponent_level_113_chun_cell_proportion"))
        .otherwise(c("opponent_level_113_chte_cell_proportion")),
    )
    return out


def district_competitor_report(daily: DataFrame, inventory: DataFrame, mode: str = "established") -> DataFrame:
    """The 27-column district report comparing own coverage with competitors."""
    return _district_competitor_all(daily, inventory, mode).select(*schemas.DISTRICT_COMPETITOR_COLUMNS)


def district_rates(daily: DataFrame, inventory: DataFrame, mode: str = "established") -> DataFrame:
    return _district_competitor_all(daily, inventory, mode).select(
        "starttime", *DISTRICT, "sta_rsrp_coverage_rate_cmcc", "sta_rsrp_coverage_rate_chun_110",
        "sta_rsrp_coverage_rate_chte_110", "sta_rsrp_coverage_rate_chun_113",
        "sta_rsrp_coverage_rate_chte_113", "sum_rsrp_count_cmcc", "sum_rsrp_count_chun",
        "sum_rsrp_count_chte",
    )


def district_gaps(daily: DataFrame, inventory: DataFrame, mode: str = "established") -> DataFrame:
    return _district_competitor_all(daily, inventory, mode).select(
        "starttime", *DISTRICT,
        "dif_sta_rsrp_coverage_rate_cmcc_chun_110", "dif_sta_rsrp_coverage_rate_cmcc_chte_110",
        "opponent_coverage_110_min",
        "dif_sta_rsrp_coverage_rate_cmcc_chun_113", "dif_sta_rsrp_coverage_rate_cmcc_chte_113",
        "opponent_coverage_113_min",
    )


def district_opponent_cells(daily: DataFrame, inventory: DataFrame, mode: str = "established") -> DataFrame:
    return _district_competitor_all(daily, inventory, mode).select(
        "starttime", *DISTRICT, "sum_mro_cell_cmcc", "opponent_level_113_cell_num",
        "opponent_level_113_chun_cell_num", "opponent_level_113_chte_cell_num",
        "opponent_level_113_cell_proportion", "opponent_level_113_chun_cell_proportion",
        "opponent_level_113_chte_cell_proportion", "opponent_level_113_cell_proportion_min",
    )


def district_base_join(daily: DataFrame, inventory: DataFrame, mode: str = "established") -> DataFrame:
    return _district_competitor_all(daily, inventory, mode).select(
        "starttime", *DISTRICT, "sum_base_cell_cmcc", "sum_mro_cell_cmcc", "cell_base_num_proportion"
    )


def district_own_report(daily: DataFrame, inventory: DataFrame, mode: str = "established") -> DataFrame:
    """Per city and district: own samples, weak samples, reporting and
    effective cells, coverage rate and weak outdoor cells.

    Only inventory rows flagged ``atu_database`` take part; NULL keys form
    groups of their own here.
    """
    m = cell_metrics(daily, mode)
    inv = inventory.where(F.col("atu_database").eqNullSafe(True)).select("eci", "city", "country", "cover_type")
    j = m.join(inv, "eci")
    agg = j.groupBy(*DISTRICT).agg(
        F.max("starttime").alias("starttime"),
        F.sum("rsrp_count_cmcc").alias("sum_rsrp_count_cmcc"),
        F.sum("rsrp_weak_cmcc").alias("sum_rsrp_weak_cmcc"),
        F.count(F.lit(1)).alias("sum_mro_cell_cmcc"),
        F.sum("efct_cell_cmcc").cast("long").alias("sum_efct_cell_cmcc"),
        _count_if((F.col("cover_type") == config.OUTDOOR) & _true(F.col("rsrp_coverage_rate_cmcc") < config.WEAK_CELL_RATE))
        .alias("sum_weak_cell_cmcc"),
    )
    return agg.select(
        "starttime", *DISTRICT, "sum_rsrp_count_cmcc", "sum_rsrp_weak_cmcc", "sum_mro_cell_cmcc",
        "sum_efct_cell_cmcc",
        (rate if mode == "established" else rate_filled)(F.col("sum_rsrp_weak_cmcc"), F.col("sum_rsrp_count_cmcc"))
        .alias("sta_rsrp_coverage_rate_cmcc"),
        "sum_weak_cell_cmcc",
    )


# ---------------------------------------------------------------------------
# The same reports stated in plain SQL (DuckDB dialect) over the stored
# cell_counters and cell_inventory tables, for the latest day of counters.

_MEASURE_SUMS = ",\n         ".join(f"sum({m}) AS {m}" for m in schemas.CMP_MEASURES)

DAILY_CELLS_SQL = """dd AS (SELECT CAST(CAST(max(starttime) AS DATE) AS TIMESTAMP) AS d FROM cell_counters),
daily AS (
  SELECT (SELECT d FROM dd) AS starttime, enbid, eci,
         """ + _MEASURE_SUMS + """,
         CAST(NULL AS VARCHAR) AS arfcn_str, CAST(NULL AS DOUBLE) AS rsrp_maxavg_cmcc
  FROM cell_counters
  WHERE starttime >= (SELECT d FROM dd) AND starttime < (SELECT d FROM dd) + INTERVAL 1 DAY
  GROUP BY enbid, eci),
m AS (
  SELECT *,
    CASE WHEN rsrp_count_cmcc <> 0 THEN rsrp_avg_cmcc / rsrp_count_cmcc END AS rsrp_avg,
    CASE WHEN rsrp_count_chun <> 0 THEN rsrp_avg_chun_nume / rsrp_count_chun END AS rsrp_avg_chun,
    CASE WHEN rsrp_count_chte <> 0 THEN rsrp_avg_chte_nume / rsrp_count_chte END AS rsrp_avg_chte,
    CASE WHEN rsrp_count_inter_cmcc <> 0 THEN rsrp_avg_inter_cmcc_nume / rsrp_count_inter_cmcc END AS rsrp_avg_inter_cmcc,
    1 - CASE WHEN rsrp_count_cmcc <> 0 THEN rsrp_weak_cmcc / rsrp_count_cmcc END AS r,
    1 - CASE WHEN rsrp_count_inter_cmcc <> 0 THEN rsrp_weak_inter_cmcc / rsrp_count_inter_cmcc END AS r_inter,
    1 - CASE WHEN rsrp_count_chun <> 0 THEN rsrp_weak_chun_110 / rsrp_count_chun END AS rchun_110,
    1 - CASE WHEN rsrp_count_chte <> 0 THEN rsrp_weak_chte_110 / rsrp_count_chte END AS rchte_110,
    1 - CASE WHEN rsrp_count_chun <> 0 THEN rsrp_weak_chun_113 / rsrp_count_chun END AS rchun_113,
    1 - CASE WHEN rsrp_count_chte <> 0 THEN rsrp_weak_chte_113 / rsrp_count_chte END AS rchte_113
  FROM daily),
k AS (
  SELECT *,
    CASE WHEN rsrp_count_cmcc > 300 THEN 1 ELSE 0 END AS efct_cell_cmcc,
    coalesce(rsrp_count_chun > 300, false) AS efct_cell_chun,
    coalesce(rsrp_count_chte > 300, false) AS efct_cell_chte,
    coalesce(r < 0.8, false) AS weak_cell_cmcc,
    CASE WHEN r < 0.8 AND (rchun_110 > 0.8 OR rchte_110 > 0.8) THEN 1
         WHEN r > 0.8 AND (rchun_110 - r > 0.05 OR rchte_110 - r > 0.05) THEN 2 ELSE 0 END AS opponent_level_110,
    CASE WHEN r < 0.8 AND (rchun_113 > 0.8 OR rchte_113 > 0.8) THEN 1
         WHEN r > 0.8 AND (rchun_113 - r > 0.05 OR rchte_113 - r > 0.05) THEN 2 ELSE 0 END AS opponent_level_113,
    CASE WHEN r < 0.8 AND rchun_113 > 0.8 THEN 1
         WHEN r > 0.8 AND rchun_113 - r > 0.05 THEN 2 ELSE 0 END AS opponent_level_113_chun,
    CASE WHEN r < 0.8 AND rchte_113 > 0.8 THEN 1
         WHEN r > 0.8 AND rchte_113 - r > 0.05 THEN 2 ELSE 0 END AS opponent_level_113_chte,
    CASE WHEN (r - rsrp_weak_chun_113) < (r - rchte_113) THEN r - rchun_113 ELSE r - rchte_113 END
      AS opponent_coverage_rate_min,
    CAST(eci % 256 % 3 AS INTEGER) AS cell_coverage_id
  FROM m)"""

DAILY_ROLLUP_SQL = "WITH " + DAILY_CELLS_SQL + """
SELECT starttime, enbid, eci, """ + ", ".join(schemas.CMP_MEASURES) + """, arfcn_str, rsrp_maxavg_cmcc
FROM daily
"""

CELL_RATES_SQL = "WITH " + DAILY_CELLS_SQL + """
SELECT starttime, enbid, eci, rsrp_avg, rsrp_avg_chun, rsrp_avg_chte, rsrp_avg_inter_cmcc,
       r AS rsrp_coverage_rate_cmcc, r_inter AS rsrp_coverage_rate_inter_cmcc,
       rchun_110 AS rsrp_coverage_rate_chun_110, rchte_110 AS rsrp_coverage_rate_chte_110,
       rchun_113 AS rsrp_coverage_rate_chun_113, rchte_113 AS rsrp_coverage_rate_chte_113,
       CAST(eci % 256 % 3 AS INTEGER) AS cell_coverage_id
FROM m
"""

CELL_FLAGS_SQL = "WITH " + DAILY_CELLS_SQL + """
SELECT starttime, enbid, eci, efct_cell_cmcc, efct_cell_chun, efct_cell_chte, weak_cell_cmcc FROM k
"""

OPPONENT_LEVELS_SQL = "WITH " + DAILY_CELLS_SQL + """
SELECT starttime, enbid, eci, opponent_level_110, opponent_level_113, opponent_level_113_chun,
       opponent_level_113_chte FROM k
"""

MIN_ADVANTAGE_SQL = "WITH " + DAILY_CELLS_SQL + """
SELECT starttime, enbid, eci, opponent_coverage_rate_min FROM k
"""

CELL_KPIS_SQL = "WITH " + DAILY_CELLS_SQL + """
SELECT starttime, enbid, eci, rsrp_count_cmcc, efct_cell_cmcc, rsrp_avg, r AS rsrp_coverage_rate_cmcc,
       rsrp_weak_cmcc, weak_cell_cmcc, rsrp_avg_chun, rsrp_avg_chte, rsrp_avg_inter_cmcc, efct_cell_chte,
       efct_cell_chun, rsrp_count_chun, rsrp_count_chte, rsrp_weak_chun_110, rsrp_weak_chte_110,
       rsrp_weak_chun_113, rsrp_weak_chte_113, r_inter AS rsrp_coverage_rate_inter_cmcc,
       rchun_110 AS rsrp_coverage_rate_chun_110, rchte_110 AS rsrp_coverage_rate_chte_110,
       rchun_113 AS rsrp_coverage_rate_chun_113, rchte_113 AS rsrp_coverage_rate_chte_113,
       opponent_level_110, opponent_level_113, opponent_level_113_chun, opponent_level_113_chte,
       opponent_coverage_rate_min, cell_coverage_id
FROM k
"""

WEAK_CELL_COMPETITOR_CHECK_SQL = "WITH " + DAILY_CELLS_SQL + """
SELECT CAST(starttime AS DATE) AS day, enbid, eci, rsrp_count_cmcc, r AS rsrp_coverage_rate_cmcc,
       rchun_113 AS rsrp_coverage_rate_chun_113, rchte_113 AS rsrp_coverage_rate_chte_113,
       coalesce(rchun_113 > 0.8, false) AS better_chun, coalesce(rchte_113 > 0.8, false) AS better_chte
FROM m WHERE r < 0.8
"""

CELL_ID_DECODE_SQL = """
SELECT eci, CAST(eci % 256 AS INTEGER) AS sector, CAST(eci % 256 % 3 AS INTEGER) AS cell_coverage_id,
       CAST(eci // 256 AS INTEGER) AS enb_from_eci
FROM (SELECT DISTINCT eci FROM cell_counters)
"""

MONTHLY_ROLLUP_SQL = """
SELECT CAST(date_trunc('month', starttime) AS TIMESTAMP) AS starttime, enbid, eci,
       """ + _MEASURE_SUMS + """,
       CAST(NULL AS VARCHAR) AS arfcn_str, sum(rsrp_maxavg_cmcc) AS rsrp_maxavg_cmcc
FROM cell_counters GROUP BY 1, enbid, eci
"""

CELL_INVENTORY_JOIN_ATU_SQL = "WITH " + DAILY_CELLS_SQL + """
SELECT d.starttime, d.enbid, d.eci, i.city, i.country, i.cover_type, d.rsrp_count_cmcc, d.rsrp_weak_cmcc
FROM daily d JOIN cell_inventory i ON d.eci = i.eci WHERE i.atu_database IS TRUE
"""

CELL_INVENTORY_JOIN_SQL = "WITH " + DAILY_CELLS_SQL + """
SELECT d.starttime, d.enbid, d.eci, i.city, i.country, i.atu_database, d.rsrp_count_cmcc,
       d.rsrp_count_chun, d.rsrp_count_chte
FROM daily d JOIN cell_inventory i ON d.eci = i.eci
"""

DISTRICT_BASE_COUNT_SQL = """
SELECT city, country, count(*) AS sum_base_cell_cmcc FROM cell_inventory GROUP BY city, country
"""

DISTRICT_OWN_REPORT_SQL = "WITH " + DAILY_CELLS_SQL + """
SELECT max(k.starttime) AS starttime, i.city, i.country,
       sum(rsrp_count_cmcc) AS sum_rsrp_count_cmcc, sum(rsrp_weak_cmcc) AS sum_rsrp_weak_cmcc,
       count(*) AS sum_mro_cell_cmcc, CAST(sum(efct_cell_cmcc) AS BIGINT) AS sum_efct_cell_cmcc,
       1 - CASE WHEN sum(rsrp_count_cmcc) <> 0 THEN sum(rsrp_weak_cmcc) / sum(rsrp_count_cmcc) END
         AS sta_rsrp_coverage_rate_cmcc,
       count(*) FILTER (WHERE i.cover_type = '""" + config.OUTDOOR + """' AND r < 0.8) AS sum_weak_cell_cmcc
FROM k JOIN cell_inventory i ON k.eci = i.eci WHERE i.atu_database IS TRUE
GROUP BY i.city, i.country
"""

DISTRICT_ALL_SQL = DAILY_CELLS_SQL + """,
j AS (SELECT k.*, i.city, i.country FROM k JOIN cell_inventory i ON k.eci = i.eci),
g AS (
  SELECT city, country, max(starttime) AS starttime, count(*) AS sum_mro_cell_cmcc,
         sum(rsrp_count_cmcc) AS c0, sum(rsrp_weak_cmcc) AS w0,
         sum(rsrp_count_chun) AS c1, sum(rsrp_count_chte) AS c2,
         sum(rsrp_weak_chun_110) AS w1_110, sum(rsrp_weak_chte_110) AS w2_110,
         sum(rsrp_weak_chun_113) AS w1_113, sum(rsrp_weak_chte_113) AS w2_113,
         count(*) FILTER (WHERE opponent_level_113 > 0) AS n0,
         count(*) FILTER (WHERE opponent_level_113_chun > 0) AS n1,
         count(*) FILTER (WHERE opponent_level_113_chte > 0) AS n2
  FROM j GROUP BY city, country),
b AS (SELECT city, country, count(*) AS sum_base_cell_cmcc FROM cell_inventory GROUP BY city, country),
gb AS (
  SELECT g.*, b.sum_base_cell_cmcc,
         1 - CASE WHEN c0 <> 0 THEN w0 / c0 END AS R,
         1 - CASE WHEN c1 <> 0 THEN w1_110 / c1 END AS R1_110,
         1 - CASE WHEN c2 <> 0 THEN w2_110 / c2 END AS R2_110,
         1 - CASE WHEN c1 <> 0 THEN w1_113 / c1 END AS R1_113,
         1 - CASE WHEN c2 <> 0 THEN w2_113 / c2 END AS R2_113
  FROM g JOIN b ON g.city = b.city AND g.country = b.country),
dg AS (
  SELECT *, R - R1_110 AS d1_110, R - R2_110 AS d2_110, R - R1_113 AS d1_113, R - R2_113 AS d2_113
  FROM gb)"""

DISTRICT_COMPETITOR_REPORT_SQL = "WITH " + DISTRICT_ALL_SQL + """
SELECT starttime, city, country, sum_base_cell_cmcc, sum_mro_cell_cmcc,
       CASE WHEN sum_base_cell_cmcc <> 0 THEN sum_mro_cell_cmcc / sum_base_cell_cmcc END AS cell_base_num_proportion,
       R AS sta_rsrp_coverage_rate_cmcc, R1_110 AS sta_rsrp_coverage_rate_chun_110,
       R2_110 AS sta_rsrp_coverage_rate_chte_110, R1_113 AS sta_rsrp_coverage_rate_chun_113,
       R2_113 AS sta_rsrp_coverage_rate_chte_113,
       d1_110 AS dif_sta_rsrp_coverage_rate_cmcc_chun_110, d2_110 AS dif_sta_rsrp_coverage_rate_cmcc_chte_110,
       CASE WHEN d1_110 < d2_110 THEN d1_110 ELSE d2_110 END AS opponent_coverage_110_min,
       d1_113 AS dif_sta_rsrp_coverage_rate_cmcc_chun_113, d2_113 AS dif_sta_rsrp_coverage_rate_cmcc_chte_113,
       CASE WHEN d1_113 < d2_113 THEN d1_113 ELSE d2_113 END AS opponent_coverage_113_min,
       n0 / sum_mro_cell_cmcc AS opponent_level_113_cell_proportion,
       n1 / sum_mro_cell_cmcc AS opponent_level_113_chun_cell_proportion,
       n2 / sum_mro_cell_cmcc AS opponent_level_113_chte_cell_proportion,
       CASE WHEN n1 < n2 THEN n1 / sum_mro_cell_cmcc ELSE n2 / sum_mro_cell_cmcc END
         AS opponent_level_113_cell_proportion_min,
       n0 AS opponent_level_113_cell_num, n1 AS opponent_level_113_chun_cell_num,
       n2 AS opponent_level_113_chte_cell_num,
       c0 AS sum_rsrp_count_cmcc, c1 AS sum_rsrp_count_chun, c2 AS sum_rsrp_count_chte
FROM dg
"""

DISTRICT_RATES_SQL = "WITH " + DISTRICT_ALL_SQL + """
SELECT starttime, city, country, R AS sta_rsrp_coverage_rate_cmcc, R1_110 AS sta_rsrp_coverage_rate_chun_110,
       R2_110 AS sta_rsrp_coverage_rate_chte_110, R1_113 AS sta_rsrp_coverage_rate_chun_113,
       R2_113 AS sta_rsrp_coverage_rate_chte_113, c0 AS sum_rsrp_count_cmcc, c1 AS sum_rsrp_count_chun,
       c2 AS sum_rsrp_count_chte
FROM dg
"""

DISTRICT_GAPS_SQL = "WITH " + DISTRICT_ALL_SQL + """
SELECT starttime, city, country,
       d1_110 AS dif_sta_rsrp_coverage_rate_cmcc_chun_110, d2_110 AS dif_sta_rsrp_coverage_rate_cmcc_chte_110,
       CASE WHEN d1_110 < d2_110 THEN d1_110 ELSE d2_110 END AS opponent_coverage_110_min,
       d1_113 AS dif_sta_rsrp_coverage_rate_cmcc_chun_113, d2_113 AS dif_sta_rsrp_coverage_rate_cmcc_chte_113,
       CASE WHEN d1_113 < d2_113 THEN d1_113 ELSE d2_113 END AS opponent_coverage_113_min
FROM dg
"""

DISTRICT_OPPONENT_CELLS_SQL = "WITH " + DISTRICT_ALL_SQL + """
SELECT starttime, city, country, sum_mro_cell_cmcc, n0 AS opponent_level_113_cell_num,
       n1 AS opponent_level_113_chun_cell_num, n2 AS opponent_level_113_chte_cell_num,
       n0 / sum_mro_cell_cmcc AS opponent_level_113_cell_proportion,
       n1 / sum_mro_cell_cmcc AS opponent_level_113_chun_cell_proportion,
       n2 / sum_mro_cell_cmcc AS opponent_level_113_chte_cell_proportion,
       CASE WHEN n1 < n2 THEN n1 / sum_mro_cell_cmcc ELSE n2 / sum_mro_cell_cmcc END
         AS opponent_level_113_cell_proportion_min
FROM dg
"""

DISTRICT_BASE_JOIN_SQL = "WITH " + DISTRICT_ALL_SQL + """
SELECT starttime, city, country, sum_base_cell_cmcc, sum_mro_cell_cmcc,
       CASE WHEN sum_base_cell_cmcc <> 0 THEN sum_mro_cell_cmcc / sum_base_cell_cmcc END AS cell_base_num_proportion
FROM dg
"""


def _from_samples(sql: str) -> str:
    """A statement over cell_counters, run instead over the per-file
    competitor counters computed from the samples."""
    from cellcover.operators import counters

    return (
        "WITH " + counters.COMPETITOR_COUNTERS_CTES + ",\nper_file AS (" + counters.COMPETITOR_COUNTERS_SELECT
        + "),\n" + sql.strip()[len("WITH "):].replace("FROM cell_counters", "FROM per_file")
    )


SAMPLE_CELL_KPIS_SQL = _from_samples(CELL_KPIS_SQL)


def _corrected(sql: str) -> str:
    """A daily-cell statement in the corrected reading: weak counts missing
    as 0 in every rate, and the least lead over a competitor."""
    out = sql
    for weak in ("rsrp_weak_cmcc", "rsrp_weak_inter_cmcc", "rsrp_weak_chun_110", "rsrp_weak_chte_110",
                 "rsrp_weak_chun_113", "rsrp_weak_chte_113"):
        out = out.replace(f"THEN {weak} / ", f"THEN coalesce({weak}, 0) / ")
    old = ("CASE WHEN (r - rsrp_weak_chun_113) < (r - rchte_113) THEN r - rchun_113 ELSE r - rchte_113 END")
    assert old in out
    return out.replace(old, "least(r - rchun_113, r - rchte_113)")


CELL_KPIS_CORRECTED_SQL = _corrected(CELL_KPIS_SQL)
