"""Where cells reach too far, and where nobody is covered well.

Sites are compared within squares that double in size until each site has found
its closest one, so no site is ever compared with all others. Weak squares of
the coverage map that share a side are joined to areas.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellcover import config
from cellcover.functions import radio
from cellcover.functions.rates import rate_filled
from cellcover.operators.geo import grid_index, locate, site_azimuth_join
from cellcover.operators.samples import best_levels, sample_dedup, with_decoded_neighbours
from cellcover.plans.context import checkpoint_root


def next_sites(sites: DataFrame) -> DataFrame:
    """enbid and next_site_m: how far the closest site at another position is.

    Sites without a finite position don't count. Around each site the nine
    squares that touch its own are searched; what lies outside is farther away
    than a square is wide, so a closer find is final. Sites without one go on
    with squares of twice the width.
    """
    checkpoint_root(sites.sparkSession)
    finite = (F.abs("x") < float("inf")) & (F.abs("y") < float("inf"))
    placed = sites.where(finite).select("enbid", F.col("x") + 0.0, F.col("y") + 0.0).toDF("enbid", "x", "y")
    points = placed.select("x", "y").distinct().checkpoint()
    span = points.agg(F.count("*").alias("n"), F.greatest(F.max("x") - F.min("x"), F.max("y") - F.min("y")).alias("width")).first()
    found, left, size = points.select("x", "y", F.lit(None).cast("double").alias("next_site_m")).where("false"), points, 0.0
    while span["n"] > 1 and not left.isEmpty():
        size = 2 * size or span["width"] / span["n"] ** 0.5
        column, row = (F.floor(F.col(c) / size) for c in ("x", "y"))
        ring = F.explode(F.array(*[F.struct((column + i).alias("column"), (row + j).alias("row")) for i in (-1, 0, 1) for j in (-1, 0, 1)]))
        others = points.select(F.struct(column.alias("column"), row.alias("row")).alias("square"), F.col("x").alias("x2"), F.col("y").alias("y2"))
        near = left.select("x", "y", ring.alias("square")).join(others, "square").where("x <> x2 or y <> y2")
        closest = near.groupBy("x", "y").agg(F.min(F.hypot(F.col("x") - F.col("x2"), F.col("y") - F.col("y2"))).alias("next_site_m"))
        final = closest.where(F.lit(size > span["width"]) | (F.col("next_site_m") <= size)).checkpoint()
        found, left = found.union(final), left.join(final, ["x", "y"], "left_anti").checkpoint()
    return placed.join(found, ["x", "y"]).select("enbid", "next_site_m")


def overshoot_cells(samples: DataFrame, sites: DataFrame) -> DataFrame:
    """Per cell, the samples served from farther away than the next site."""
    step = F.lit(config.TA_STEP_METRES)
    first = sample_dedup(samples, {"enbid": F.col("enbid"), "tadv": F.col("serving.tadv")}).where("tadv is not null")
    # A cell has few distinct distances: count each once before joining.
    steps = first.groupBy("enbid", "eci", "tadv").agg(F.count("*").alias("n"))
    far = F.coalesce(F.sum(F.when(step * F.col("tadv") > F.col("next_site_m"), F.col("n"))), F.lit(0))
    cells = steps.join(next_sites(sites), "enbid").groupBy("enbid", "eci").agg(
        F.sum("n").alias("samples"), (step * F.sum(F.col("n") * F.col("tadv")) / F.sum("n")).alias("mean_distance_m"),
        F.first("next_site_m").alias("next_site_m"), far.alias("beyond_samples"))
    return cells.withColumn("beyond_rate", F.col("beyond_samples") / F.col("samples"))


def connected(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """node and area, the smallest node that links lead to.

    Each round a node takes the smallest area among its neighbours, then the
    area of that one, so distances double until nothing changes.
    """
    checkpoint_root(nodes.sparkSession)
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    areas, before = nodes.select("node", F.col("node").alias("area")).checkpoint(), None
    while True:
        around = both.join(areas, F.col("b") == F.col("node")).groupBy("a").agg(F.min("area").alias("_near"))
        nearer = areas.join(around, F.col("node") == F.col("a"), "left").select("node", F.least("area", "_near").alias("area")).checkpoint()
        further = nearer.select(F.col("node").alias("area"), F.col("area").alias("_next"))
        areas = nearer.join(further, "area").select("node", F.col("_next").alias("area")).checkpoint()
        now = areas.agg(F.sum(F.col("area").cast("decimal(38,0)"))).first()
        if now == before:
            return areas
        before = now


def located_levels(samples: DataFrame, sites: DataFrame, azimuths: DataFrame) -> DataFrame:
    """Located samples with the best level of each competitor."""
    decoded = with_decoded_neighbours(samples)
    levels = best_levels(F.col("decoded"))
    return locate(site_azimuth_join(decoded, sites, azimuths, {k: levels[k] for k in ("chun", "chte")}))


def coverage_holes(located: DataFrame, origin: tuple[float, float], size: float = config.GRID_SIZE_METRES) -> DataFrame:
    """Areas of weak squares that share a side, with the competitors' coverage.

    `located` is what `located_levels` returns. An area is named by its square
    with the smallest gx, then gy.
    """
    def covered(c: str) -> Column:
        return F.count_if(F.col(c) >= config.WEAK_DBM_STRICT)

    competitors = ("chun", "chte")
    squares = located.where("x is not null and y is not null").groupBy(
        grid_index(F.col("x"), origin[0], size).alias("gx"), grid_index(F.col("y"), origin[1], size).alias("gy"),
    ).agg(
        F.count("*").alias("samples"), F.count(radio.sc_dbm()).alias("sc_count"), F.count_if(radio.sc_dbm() < config.WEAK_DBM).alias("weak"),
        *[F.count(c).alias(c) for c in competitors], *[covered(c).alias(f"{c}_covered") for c in competitors])
    checkpoint_root(located.sparkSession)
    node = (F.col("gx").cast("long") * 2**32 + F.col("gy")).alias("node")
    weak = squares.where(rate_filled(F.col("weak"), F.col("sc_count")) < config.WEAK_CELL_RATE).select("*", node).checkpoint()
    sides = [weak.select("node", (F.col("node") + step).alias("b")) for step in (1, 2**32)]
    links = sides[0].union(sides[1]).join(weak.select(F.col("node").alias("b")), "b", "left_semi").withColumnRenamed("node", "a")
    sums = ["samples", "sc_count", "weak", *competitors, *[f"{c}_covered" for c in competitors]]
    areas = weak.join(connected(weak, links), "node").groupBy("area").agg(
        F.min(F.struct("gx", "gy")).alias("first"), F.count("*").alias("squares"), *[F.sum(c).alias(c) for c in sums])
    return areas.select(
        "first.gx", "first.gy", "squares", "samples", "sc_count", "weak", (1 - F.col("weak") / F.col("sc_count")).alias("coverage_rate"),
        *[F.try_divide(f"{c}_covered", c).alias(f"coverage_rate_{c}_113") for c in competitors])


#: The same in plain SQL (DuckDB dialect), comparing every site with every other.
OVERSHOOT_CELLS_SQL = """
WITH s AS (
  SELECT enbid, eci, 78.07095260416666 * serving.tadv AS far FROM mr_samples
  QUALIFY row_number() OVER (PARTITION BY file_id, ue_id, ts, eci ORDER BY object_pos) = 1),
n AS (
  SELECT a.enbid, min(sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2)) AS next_site_m
  FROM site_positions a JOIN site_positions b ON a.x <> b.x OR a.y <> b.y
  WHERE a.x IS NOT NULL AND a.y IS NOT NULL AND b.x IS NOT NULL AND b.y IS NOT NULL GROUP BY a.enbid)
SELECT enbid, eci, count(*) AS samples, avg(far) AS mean_distance_m, min(next_site_m) AS next_site_m,
       count(*) FILTER (WHERE far > next_site_m) AS beyond_samples, count(*) FILTER (WHERE far > next_site_m) / count(*) AS beyond_rate
FROM s JOIN n USING (enbid) WHERE far IS NOT NULL GROUP BY enbid, eci
"""
