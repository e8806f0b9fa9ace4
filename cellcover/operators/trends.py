"""What a single day's report can't show: runs of weak days per cell, the spread
of its levels, its main interferer and its voice quality.

All of it starts from the stored per-file counters or from samples, and adds up
per file and cell before anything is ranked or compared over days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellcover import config
from cellcover.functions import radio
from cellcover.functions.rates import rate_filled
from cellcover.operators import counters
from cellcover.operators.samples import sample_dedup

CELL = ("enbid", "eci")
#: Size of a level sketch; its rank error stays well below 1 %.
SKETCH_SIZE = 2000
LEVEL_SHARES = {"level_p05": 0.05, "level_p25": 0.25, "level_p50": 0.5, "level_p75": 0.75, "level_p95": 0.95}


def midnight(time: str = "starttime") -> Column:
    return F.to_date(time).cast("timestamp_ntz")


def weak_cell_streaks(cell_counters: DataFrame) -> DataFrame:
    """Every unbroken run of days on which a cell's own coverage was weak.

    A day without own samples neither ends nor lengthens a run. `ongoing` says
    that no later day with samples has ended it.
    """
    days = cell_counters.groupBy(*CELL, F.to_date("starttime").alias("day")).agg(
        F.sum("rsrp_count_cmcc").alias("samples"), F.coalesce(F.sum("rsrp_weak_cmcc"), F.lit(0.0)).alias("weak"),
    ).where("samples > 0")
    covered = rate_filled(F.col("weak"), F.col("samples"))
    by_day = Window.partitionBy(*CELL).orderBy("day")
    marked = days.withColumn("_weak", covered < config.WEAK_CELL_RATE).select(
        "*", F.count_if(~F.col("_weak")).over(by_day).alias("_run"), F.max("day").over(Window.partitionBy(*CELL)).alias("_latest"))
    runs = marked.where("_weak").groupBy(*CELL, "_run", "_latest").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count("*").alias("weak_days"),
        F.sum("samples").alias("rsrp_count_cmcc"), F.sum("weak").alias("rsrp_weak_cmcc"))
    return runs.select(
        *CELL, "first_day", "last_day", "weak_days", "rsrp_count_cmcc", "rsrp_weak_cmcc",
        rate_filled(F.col("rsrp_weak_cmcc"), F.col("rsrp_count_cmcc")).alias("rsrp_coverage_rate_cmcc"),
        (F.col("last_day") == F.col("_latest")).alias("ongoing"))


def level_summaries(samples: DataFrame) -> DataFrame:
    """One summary of the serving levels per file and cell: their number, least
    and greatest, and a quantile sketch. Summaries combine in any order."""
    levels = sample_dedup(samples, {"starttime": F.col("starttime"), "enbid": F.col("enbid"), "sc": radio.sc_dbm()}).where("sc is not null")
    return levels.groupBy("file_id", "enbid", "eci").agg(
        F.min("starttime").alias("starttime"), F.count("*").alias("sc_count"), F.min("sc").alias("level_min"), F.max("sc").alias("level_max"),
        F.kll_sketch_agg_bigint(F.col("sc").cast("long"), F.lit(SKETCH_SIZE)).alias("sketch"))


def cell_level_distribution(summaries: DataFrame) -> DataFrame:
    """How the serving level of each cell and day is distributed, from the
    summaries of its files alone."""
    days = summaries.groupBy(midnight().alias("starttime"), *CELL).agg(
        F.sum("sc_count").alias("sc_count"), F.min("level_min").alias("level_min"), F.max("level_max").alias("level_max"),
        F.kll_merge_agg_bigint("sketch", F.lit(SKETCH_SIZE)).alias("_all"))
    shares = [F.kll_sketch_get_quantile_bigint("_all", F.lit(p)).cast("int").alias(name) for name, p in LEVEL_SHARES.items()]
    return days.select("starttime", *CELL, "sc_count", "level_min", *shares, "level_max")


def overlap_report(samples: DataFrame) -> DataFrame:
    """Per day and cell, the samples that hear too many strong neighbours, and
    the neighbour that is within 6 dB of the serving cell most often."""
    cell = (midnight().alias("starttime"), F.col("enodebid").alias("enbid"), F.col("id").alias("eci"))
    totals = counters.serving_counters(samples).groupBy(*cell).agg(
        F.sum("sc_rsrp_counter").alias("samples"), F.coalesce(F.sum("sc_overlapcoverage_counter"), F.lit(0)).alias("overlap_samples"))
    relations = counters.neighbour_counters(samples).where("ltencearfcn is not null and ltencpci is not null").groupBy(
        *cell, "ltencearfcn", "ltencpci").agg(F.sum("nc_rsrp_diff6_counter").alias("close")).where("close > 0")
    top = relations.groupBy("starttime", *CELL).agg(F.max_by(
        F.struct("ltencearfcn", "ltencpci", "close"), F.struct("close", -F.col("ltencearfcn"), -F.col("ltencpci"))).alias("_top"))
    return totals.join(top, ["starttime", *CELL], "left").select(
        "starttime", *CELL, "samples", "overlap_samples", (F.col("overlap_samples") / F.col("samples")).alias("overlap_rate"),
        F.col("_top.ltencearfcn").alias("top_earfcn"), F.col("_top.ltencpci").alias("top_pci"), F.col("_top.close").alias("top_diff6"))


def voice_loss_report(samples: DataFrame) -> DataFrame:
    """Per day and cell, the mean packet-loss code of voice calls in both
    directions: over all samples, over weak ones and over covered ones."""
    loss = {"ul": "plr_ul_qci1", "dl": "plr_dl_qci1"}
    first = sample_dedup(samples, {
        "starttime": F.col("starttime"), "enbid": F.col("enbid"), "sc": radio.sc_dbm(), **{k: F.col(f"serving.{c}") for k, c in loss.items()}})
    weak, covered = F.col("sc") < config.WEAK_DBM, F.col("sc") >= config.WEAK_DBM
    found = first.where("ul is not null or dl is not null").groupBy(midnight().alias("starttime"), *CELL).agg(
        *[F.count(k).alias(f"{k}_samples") for k in loss], *[F.avg(k).alias(f"{k}_loss") for k in loss],
        *[F.avg(F.when(weak, F.col(k))).alias(f"{k}_loss_weak") for k in loss],
        *[F.avg(F.when(covered, F.col(k))).alias(f"{k}_loss_covered") for k in loss])
    return found


def district_carrier_report(samples: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per day, district and carrier, how strongly and how completely phones
    receive it. Cells that the inventory repeats count each time."""
    sums = {"freq_rsrp_count": "freq_rsrp_count", "freq_rsrp_accumulate": "freq_rsrp_accumulate", "weak_110": "freq_weakcount_110", "weak_113": "freq_weakcount_113"}
    cells = counters.frequency_coverage(samples).where("freq is not null").groupBy(midnight().alias("starttime"), "eci", "freq").agg(
        F.first("nc_operator").alias("nc_operator"), *[F.coalesce(F.sum(c), F.lit(0.0)).alias(k) for k, c in sums.items()])
    districts = inventory.select("eci", "city", "country").where("city is not null and country is not null")
    found = cells.join(districts, "eci").groupBy("starttime", "city", "country", "freq").agg(
        F.first("nc_operator").alias("nc_operator"), F.countDistinct("eci").alias("cells"), *[F.sum(k).alias(k) for k in sums])
    return found.select(
        "starttime", "city", "country", "freq", "nc_operator", "cells", "freq_rsrp_count", "freq_rsrp_accumulate",
        (F.col("freq_rsrp_accumulate") / F.col("freq_rsrp_count")).alias("rsrp_avg"),
        *[rate_filled(F.col(f"weak_{t}"), F.col("freq_rsrp_count")).alias(f"coverage_rate_{t}") for t in (110, 113)])


# ---------------------------------------------------------------------------
# The same reports in plain SQL (DuckDB dialect) over the stored tables.

WEAK_CELL_STREAKS_SQL = """
WITH d AS (
  SELECT enbid, eci, CAST(starttime AS DATE) AS day, sum(rsrp_count_cmcc) AS n, coalesce(sum(rsrp_weak_cmcc), 0) AS w
  FROM cell_counters GROUP BY ALL HAVING sum(rsrp_count_cmcc) > 0),
m AS (SELECT *, 1 - w / n < 0.8 AS weak FROM d),
r AS (
  SELECT *, (SELECT count(*) FROM m o WHERE o.enbid = m.enbid AND o.eci = m.eci AND NOT o.weak AND o.day < m.day) AS run,
         (SELECT max(day) FROM m o WHERE o.enbid = m.enbid AND o.eci = m.eci) AS latest FROM m)
SELECT enbid, eci, min(day) AS first_day, max(day) AS last_day, count(*) AS weak_days, sum(n) AS rsrp_count_cmcc,
       sum(w) AS rsrp_weak_cmcc, 1 - sum(w) / sum(n) AS rsrp_coverage_rate_cmcc, max(day) = max(latest) AS ongoing
FROM r WHERE weak GROUP BY enbid, eci, run
"""

OVERLAP_REPORT_SQL = """
WITH sc AS (""" + counters.SERVING_COUNTERS_SQL + """),
nc AS (""" + counters.NEIGHBOUR_COUNTERS_SQL + """),
t AS (
  SELECT CAST(CAST(starttime AS DATE) AS TIMESTAMP) AS starttime, enodebid AS enbid, id AS eci,
         CAST(sum(sc_rsrp_counter) AS BIGINT) AS samples, CAST(coalesce(sum(sc_overlapcoverage_counter), 0) AS BIGINT) AS overlap_samples
  FROM sc GROUP BY ALL),
n AS (
  SELECT CAST(CAST(starttime AS DATE) AS TIMESTAMP) AS starttime, enodebid AS enbid, id AS eci, ltencearfcn, ltencpci,
         CAST(sum(nc_rsrp_diff6_counter) AS BIGINT) AS close
  FROM nc WHERE ltencearfcn IS NOT NULL AND ltencpci IS NOT NULL
  GROUP BY CAST(CAST(starttime AS DATE) AS TIMESTAMP), enodebid, id, ltencearfcn, ltencpci HAVING sum(nc_rsrp_diff6_counter) > 0
  QUALIFY row_number() OVER (PARTITION BY CAST(CAST(starttime AS DATE) AS TIMESTAMP), enodebid, id ORDER BY close DESC, ltencearfcn, ltencpci) = 1)
SELECT starttime, enbid, eci, samples, overlap_samples, overlap_samples / samples AS overlap_rate,
       ltencearfcn AS top_earfcn, ltencpci AS top_pci, close AS top_diff6
FROM t LEFT JOIN n USING (starttime, enbid, eci)
"""

VOICE_LOSS_REPORT_SQL = """
WITH s AS (
  SELECT CAST(CAST(starttime AS DATE) AS TIMESTAMP) AS starttime, enbid, eci, serving.plr_ul_qci1 AS ul, serving.plr_dl_qci1 AS dl,
         CASE WHEN serving.rsrp <> 141 THEN serving.rsrp - 141 END AS sc
  FROM mr_samples QUALIFY row_number() OVER (PARTITION BY file_id, ue_id, ts, mr_samples.eci ORDER BY object_pos) = 1)
SELECT starttime, enbid, eci, count(ul) AS ul_samples, count(dl) AS dl_samples, avg(ul) AS ul_loss, avg(dl) AS dl_loss,
       avg(ul) FILTER (WHERE sc < -110) AS ul_loss_weak, avg(dl) FILTER (WHERE sc < -110) AS dl_loss_weak,
       avg(ul) FILTER (WHERE sc >= -110) AS ul_loss_covered, avg(dl) FILTER (WHERE sc >= -110) AS dl_loss_covered
FROM s WHERE ul IS NOT NULL OR dl IS NOT NULL GROUP BY starttime, enbid, eci
"""

DISTRICT_CARRIER_REPORT_SQL = """
WITH f AS (""" + counters.FREQUENCY_COVERAGE_SQL + """)
SELECT CAST(CAST(starttime AS DATE) AS TIMESTAMP) AS starttime, city, country, freq, min(nc_operator) AS nc_operator,
       count(DISTINCT f.eci) AS cells, sum(freq_rsrp_count) AS freq_rsrp_count, sum(freq_rsrp_accumulate) AS freq_rsrp_accumulate,
       sum(freq_rsrp_accumulate) / sum(freq_rsrp_count) AS rsrp_avg,
       1 - coalesce(sum(freq_weakcount_110), 0) / sum(freq_rsrp_count) AS coverage_rate_110,
       1 - coalesce(sum(freq_weakcount_113), 0) / sum(freq_rsrp_count) AS coverage_rate_113
FROM f JOIN cell_inventory i ON f.eci = i.eci
WHERE freq IS NOT NULL AND city IS NOT NULL AND country IS NOT NULL GROUP BY 1, city, country, freq
"""
