"""Whether the measurement files arrive, and how far each one got."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellcover.functions import files
from cellcover.operators import manifest


def feed_gaps(landing: DataFrame, sources: DataFrame) -> DataFrame:
    """Every longest stretch of hours in which a configured source delivered no
    file, within the hours that any source delivered."""
    known = manifest.known_sources(sources).select("nid")
    hour = files.file_hour(F.col("filename"))
    delivered = manifest.valid_files(landing, sources).select("nid", hour.alias("hour")).where("hour is not null").join(
        known, "nid", "left_semi").distinct()
    one = F.expr("interval 1 hour")
    span = delivered.agg((F.min("hour") - one).alias("before"), (F.max("hour") + one).alias("after")).first()
    before, after = (F.lit(x).cast("timestamp_ntz") for x in span)
    # The hours around the span stand for every source's neighbours of a gap.
    edges = known.select("nid", F.explode(F.array(before, after)).alias("hour")).where("hour is not null")
    following = F.lead("hour").over(Window.partitionBy("nid").orderBy("hour"))
    gaps = delivered.union(edges).select("nid", "hour", following.alias("next")).where(F.col("next") > F.col("hour") + one)
    last = F.col("next") - one
    hours = F.timestamp_diff("HOUR", F.col("hour"), F.col("next")) - 1
    return gaps.select(
        "nid", (F.col("hour") + one).alias("first_hour"), last.alias("last_hour"), hours.cast("long").alias("hours"), (F.col("next") == after).alias("ongoing"))


def landed_file_audit(
    landing: DataFrame, ledger: DataFrame, archives: DataFrame, parsed: DataFrame, samples: DataFrame, problems: DataFrame,
) -> DataFrame:
    """Each landed MRO file's way through ledger, archive store and parser, and
    the step at which it stopped.

    `parsed`, `samples` and `problems` are the documents, samples and quarantine
    made from `archives`.
    """
    name = F.col("filename")
    listed = manifest.manifest_scan(landing).where(name.contains("MRO")).select("nid", "path", "filename", files.file_hour(name).alias("file_hour"))
    sent = ledger.groupBy("nid", "filename").agg(F.count("*").alias("sends"), F.max(F.col("taskend").isNotNull()).alias("finished"))
    stored = archives.select("path").distinct().withColumn("stored", F.lit(True))
    documents = parsed.groupBy("path").agg(F.count("*").alias("documents"))
    built = samples.groupBy("file_id").agg(F.count("*").alias("samples")).join(parsed.select("file_id", "path"), "file_id")
    built = built.groupBy("path").agg(F.sum("samples").alias("samples"))
    partial = problems.select("path").distinct().withColumn("partial", F.lit(True))
    found = listed.join(sent, ["nid", "filename"], "left")
    for more in (stored, documents, built, partial):
        found = found.join(more, "path", "left")
    found = found.fillna({"sends": 0, "finished": False, "stored": False, "documents": 0, "samples": 0, "partial": False})
    state = (
        F.when(F.col("sends") == 0, "not sent").when(~F.col("finished"), "unfinished").when(~F.col("stored"), "no content")
        .when(F.col("samples") == 0, "no samples").when(F.col("partial"), "partial").otherwise("complete"))
    return found.select("nid", "path", "filename", "file_hour", "sends", "finished", "stored", "documents", "samples", state.alias("state"))


#: The gaps in plain SQL (DuckDB dialect), hour by hour.
FEED_GAPS_SQL = "WITH " + manifest.SOURCES_SQL + """,
known AS (SELECT DISTINCT nid FROM src WHERE vendor IN ('HUAWEI', 'ZTE', 'POTEVO', 'ERICSSON', 'NSN', 'DATANG')),
d AS (SELECT DISTINCT nid, """ + manifest._file_hour_sql("filename") + """ AS hour FROM valid JOIN known USING (nid)),
hours AS (SELECT unnest(generate_series((SELECT min(hour) FROM d), (SELECT max(hour) FROM d), INTERVAL 1 HOUR)) AS hour),
missing AS (
  SELECT nid, hour, row_number() OVER (PARTITION BY nid ORDER BY hour) AS i
  FROM known CROSS JOIN hours WHERE (nid, hour) NOT IN (SELECT (nid, hour) FROM d WHERE hour IS NOT NULL))
SELECT nid, min(hour) AS first_hour, max(hour) AS last_hour, count(*) AS hours, max(hour) = (SELECT max(hour) FROM d) AS ongoing
FROM missing GROUP BY nid, hour - to_hours(i)
"""
