"""House values compared with those of the nearest blocks.

Blocks at one point have the same distance to every other block, so the search runs on distinct
points with their numbers and sums of values, however many blocks share a point. Points look into
the tiles around them; those that find too few blocks there try again with larger tiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerframe.plans.housing import COORDINATES, KEY, LABEL, housing
from ledgerframe.session import stored

NEAREST = 10
WIDER = 4


def _within_tiles(wanted: DataFrame, points: DataFrame, width: int, nearest: int) -> DataFrame:
    """``x, y, reach, found, total`` for the wanted points: blocks up to the distance of the nearest-th other one.

    Looks into the tile of ``width`` of each point and the eight around it, which hold all that is
    no further away than ``width``. ``reach`` is the squared distance; it is null if too few were found.
    """
    tile = lambda c, by=0: (F.floor(F.col(c) / width) + by).cast("long")
    around = F.explode(F.array(*(F.struct(tile("x", i).alias("tx"), tile("y", j).alias("ty"))
                                 for i in (-1, 0, 1) for j in (-1, 0, 1)))).alias("tile")
    near = points.select(tile("x").alias("tx"), tile("y").alias("ty"), F.col("x").alias("px"), F.col("y").alias("py"),
                         "blocks", "value")
    dx, dy = F.col("x") - F.col("px"), F.col("y") - F.col("py")
    rings = (wanted.select("x", "y", around).select("x", "y", "tile.*").join(near, ["tx", "ty"])
             .groupBy("x", "y", (dx * dx + dy * dy).alias("d"))
             .agg(F.sum("blocks").alias("blocks"), F.sum("value").alias("value")))
    upto = Window.partitionBy("x", "y").orderBy("d")
    sums = rings.select("x", "y", "d", F.sum("blocks").over(upto).alias("found"), F.sum("value").over(upto).alias("total"))
    # The block itself is among those found.
    enough = F.col("found") > nearest
    return sums.groupBy("x", "y").agg(
        F.min(F.when(enough, F.col("d"))).alias("reach"),
        F.coalesce(F.min(F.when(enough, F.col("found"))), F.max("found")).alias("found"),
        F.coalesce(F.min_by(F.when(enough, F.col("total")), F.when(enough, F.col("d"))),
                   F.max_by("total", "d")).alias("total"))


def compare_nearby(blocks: DataFrame, nearest: int = NEAREST) -> DataFrame:
    """Adds ``comparables`` and ``comparable_value`` to blocks with whole coordinates ``x``, ``y`` and a ``value``.

    The comparables are the ``nearest`` other blocks and all that are exactly as far away as the last
    of them, or all others if there are fewer; their mean value is null if there are none.
    """
    points = stored(blocks.groupBy("x", "y").agg(F.count("*").alias("blocks"), F.sum("value").alias("value")), "points")
    low_x, high_x, low_y, high_y = points.agg(F.min("x"), F.max("x"), F.min("y"), F.max("y")).first()
    extent = 0 if low_x is None else max(high_x - low_x, high_y - low_y)
    wanted, width, done = points, 1, []
    while True:
        found = stored(_within_tiles(wanted, points, width, nearest), "nearby")
        if width >= extent:  # every tile around a point together hold all points
            done.append(found)
            break
        near_enough = F.coalesce(F.col("reach") <= width * width, F.lit(False))
        done.append(found.where(near_enough))
        wanted, width = found.where(~near_enough), width * WIDER
        if wanted.isEmpty():
            break
    circles = done[0]
    for more in done[1:]:
        circles = circles.unionByName(more)
    others = F.col("found") - 1
    return blocks.join(circles, ["x", "y"]).withColumns({
        "comparables": others, "comparable_value": F.when(others > 0, (F.col("total") - F.col("value")) / others)}
    ).drop("reach", "found", "total")


def comparable_house_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each block's house value beside the mean of the ten blocks nearest to it (more if equally far).

    Coordinates count in whole hundredths of a degree.
    """
    rows = housing(spark, source_dir).dropDuplicates([KEY])
    for c in (*COORDINATES, LABEL):
        rows = rows.where(F.abs(c) < float("inf"))
    blocks = rows.select(KEY, F.col(LABEL).alias("value"),
                         *(F.round(F.round(c, 2) * 100).cast("long").alias(to) for c, to in zip(COORDINATES, "xy")))
    return compare_nearby(blocks).select(KEY, F.col("value").alias(LABEL), "comparables", "comparable_value")


COMPARABLE_HOUSE_VALUES_SQL = """
WITH b AS (
  SELECT DISTINCT house_id, median_house_value AS v, CAST(round(longitude * 100) AS BIGINT) AS x,
         CAST(round(latitude * 100) AS BIGINT) AS y
  FROM housing WHERE isfinite(longitude) AND isfinite(latitude) AND isfinite(median_house_value)
), pairs AS (
  SELECT a.house_id, o.v, rank() OVER (PARTITION BY a.house_id ORDER BY (a.x - o.x) ** 2 + (a.y - o.y) ** 2) AS place
  FROM b a JOIN b o ON a.house_id <> o.house_id)
SELECT b.house_id, any_value(b.v) AS median_house_value, count(p.v) AS comparables, avg(p.v) AS comparable_value
FROM b LEFT JOIN pairs p ON p.house_id = b.house_id AND p.place <= 10 GROUP BY b.house_id
"""
