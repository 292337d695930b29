"""Exact medians of groups too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_medians(rows: DataFrame, keys: list[str], value: str, step: int) -> DataFrame:
    """The exact median of the whole numbers in ``value`` for each group, as column ``median`` (a double).

    ``percentile`` gathers all different values of a group in one task. Here equal
    values are counted first. The counts of ranges ``step`` wide then tell which
    range holds the middle, and only that range is put in order. Keys and values
    must not be null. With an even number of rows the median is the mean of the
    middle two.
    """
    counts = rows.groupBy(*keys, F.col(value).alias("__value")).agg(F.count(F.lit(1)).alias("__n")).withColumn(
        "__range", F.floor(F.col("__value") / step))
    whole, so_far = Window.partitionBy(*keys), Window.partitionBy(*keys).orderBy("__range")
    ranges = counts.groupBy(*keys, "__range").agg(F.sum("__n").alias("__n")).select(
        *keys, "__range", (F.sum("__n").over(so_far) - F.col("__n")).alias("__before"), F.sum("__n").over(so_far).alias("__upto"),
        F.sum("__n").over(whole).alias("__all"))
    # Places of the middle rows, from 1; the same one twice if the number of rows is odd.
    lower, upper = F.expr("(__all + 1) div 2"), F.expr("(__all + 2) div 2")
    middle = ranges.where((F.col("__before") < upper) & (F.col("__upto") >= lower)).drop("__upto")
    in_order = Window.partitionBy(*keys, "__range").orderBy("__value")
    placed = counts.join(middle, [*keys, "__range"]).withColumn("__upto", F.col("__before") + F.sum("__n").over(in_order))

    def at(place):
        return F.min(F.when(F.col("__upto") >= place, F.col("__value")))

    return placed.groupBy(*keys).agg(((at(lower) + at(upper)) / 2).alias("median"))
