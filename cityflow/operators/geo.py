"""Point-in-box joins between located rows and bounding boxes.

Spark has no range join. Each box is cut at a grid whose cells are at least as
large as the box, so it lies in at most four cells whatever its size, and
points meet only the boxes of their own cell in a hash join. Grids double in
size from one to the next; a point has one cell in each grid that some box uses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SMALLEST_CELL = -7  # power of two, in degrees: about 900 m


def valid_boxes(boxes: DataFrame) -> DataFrame:
    """Boxes with west <= east and south <= north (a point box is valid)."""
    return boxes.where((F.col("west") <= F.col("east")) & (F.col("south") <= F.col("north")))


def _cell(x: Column, grid: Column) -> Column:
    return F.floor(x / F.pow(F.lit(2.0), grid))


def points_in_boxes(points: DataFrame, boxes: DataFrame, lon: str = "lon", lat: str = "lat") -> DataFrame:
    """One row per (point, box) with the point inside the box, edges included.

    ``boxes`` must carry ``west, south, east, north`` plus any payload
    columns; null coordinates never match. The grids in use are looked up
    first: there are few, as each is twice as wide as the one before.
    """
    longest = F.greatest(F.col("east") - F.col("west"), F.col("north") - F.col("south"), F.lit(2.0 ** SMALLEST_CELL))
    placed = boxes.withColumn("__grid", F.ceil(F.log2(longest)))
    grids = [r[0] for r in placed.select("__grid").distinct().collect() if r[0] is not None]
    for axis, low, high in (("__cx", "west", "east"), ("__cy", "south", "north")):
        placed = placed.withColumn(axis, F.explode(F.sequence(_cell(F.col(low), F.col("__grid")),
                                                              _cell(F.col(high), F.col("__grid")))))
    located = (points.where(F.col(lon).isNotNull() & F.col(lat).isNotNull())
               .withColumn("__grid", F.explode(F.array(*map(F.lit, grids)).cast("array<long>")))
               .withColumn("__cx", _cell(F.col(lon), F.col("__grid"))).withColumn("__cy", _cell(F.col(lat), F.col("__grid"))))
    inside = F.col(lon).between(F.col("west"), F.col("east")) & F.col(lat).between(F.col("south"), F.col("north"))
    return located.join(placed, ["__grid", "__cx", "__cy"]).where(inside).drop("__grid", "__cx", "__cy")
