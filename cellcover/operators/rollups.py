"""Rollups of per-file counters computed from samples: by day, by month and
the busiest neighbour relations of each cell-day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellcover import schemas
from cellcover.operators import counters

NC_MEASURES = ("nc_rsrp_count", "nc_rsrp_accumulate", "nc_weakcount_110", "nc_weakcount_113")


def neighbour_rollup(samples: DataFrame, grain: str = "day") -> DataFrame:
    """Neighbour-relation coverage summed per day or calendar month."""
    per_file = counters.neighbour_coverage(samples)
    period = F.date_trunc(grain, F.col("starttime")).cast("timestamp_ntz")
    keys = ["enbid", "eci", "ltencearfcn", "ltencpci", "nc_operator"]
    agg = per_file.groupBy(period.alias("starttime"), *keys).agg(*[F.sum(m).alias(m) for m in NC_MEASURES])
    return agg.select("starttime", "enbid", "eci", "ltencearfcn", "ltencpci", *NC_MEASURES, "nc_operator")


def top_neighbours(samples: DataFrame, k: int = 10) -> DataFrame:
    """Per day and cell, the k relations reported most often.

    Ranks by row count, then EARFCN and PCI ascending (NULLs last). The
    window partitions are cell-days of already aggregated relations, so each
    holds at most one row per relation of that cell.
    """
    daily = neighbour_rollup(samples, "day")
    w = Window.partitionBy("starttime", "eci").orderBy(
        F.col("nc_rsrp_count").desc_nulls_last(), F.col("ltencearfcn").asc_nulls_last(), F.col("ltencpci").asc_nulls_last()
    )
    return daily.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def sample_daily_rollup(samples: DataFrame) -> DataFrame:
    """Per-file competitor counters summed to one row per day, eNB and cell."""
    per_file = counters.competitor_counters(samples, with_sets=False)
    day = F.date_trunc("day", F.col("starttime")).cast("timestamp_ntz")
    agg = per_file.groupBy(day.alias("starttime"), "enbid", "eci").agg(
        *[F.sum(m).alias(m) for m in schemas.CMP_MEASURES]
    )
    return agg.select(
        "starttime", "enbid", "eci", *schemas.CMP_MEASURES,
        F.lit(None).cast("string").alias("arfcn_str"), F.lit(None).cast("double").alias("rsrp_maxavg_cmcc"),
    )


# ---------------------------------------------------------------------------
# The same results stated in plain SQL (DuckDB dialect).

NEIGHBOUR_ROLLUP_SQL = "WITH " + counters.NEIGHBOUR_ROWS_SQL + """,
pf AS (
  SELECT file_id, min(starttime) AS starttime, min(enbid) AS enbid, eci, earfcn, pci,
         CAST(count(*) AS DOUBLE) AS c, CAST(sum(nc) AS DOUBLE) AS a,
         CAST(sum(CASE WHEN nc < -110 THEN 1 END) AS DOUBLE) AS w110,
         CAST(sum(CASE WHEN nc < -113 THEN 1 END) AS DOUBLE) AS w113,
         CAST(min(op) AS VARCHAR) AS op
  FROM nr WHERE sc IS NOT NULL AND nc IS NOT NULL GROUP BY file_id, eci, earfcn, pci),
r AS (
  SELECT CAST(date_trunc('day', starttime) AS TIMESTAMP) AS starttime, enbid, eci, earfcn AS ltencearfcn,
         pci AS ltencpci, sum(c) AS nc_rsrp_count, sum(a) AS nc_rsrp_accumulate, sum(w110) AS nc_weakcount_110,
         sum(w113) AS nc_weakcount_113, op AS nc_operator
  FROM pf GROUP BY 1, enbid, eci, earfcn, pci, op)"""

NEIGHBOUR_ROLLUP_DAY_SQL = "WITH " + NEIGHBOUR_ROLLUP_SQL[len("WITH "):] + """
SELECT * FROM r
"""

TOP_NEIGHBOURS_SQL = "WITH " + NEIGHBOUR_ROLLUP_SQL[len("WITH "):] + """
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY starttime, eci
            ORDER BY nc_rsrp_count DESC NULLS LAST, ltencearfcn ASC NULLS LAST, ltencpci ASC NULLS LAST) AS INTEGER) AS rank
  FROM r) WHERE rank <= 10
"""

SAMPLE_DAILY_ROLLUP_SQL = "WITH " + counters.BEST_LEVELS_SQL + """
SELECT CAST(date_trunc('day', starttime) AS TIMESTAMP) AS starttime, enbid, eci,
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
       CAST(NULL AS VARCHAR) AS arfcn_str, CAST(NULL AS DOUBLE) AS rsrp_maxavg_cmcc
FROM bw GROUP BY 1, enbid, eci
"""
