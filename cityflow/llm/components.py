"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityflow.session import fresh_path


def _written(links: DataFrame) -> tuple[DataFrame, tuple]:
    path = fresh_path(links.sparkSession, "links")
    links.write.parquet(path)
    links = links.sparkSession.read.schema("a long, b long").parquet(path)
    state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return links, tuple(state)


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node other than its component's smallest, the root.

    ``links`` has two long columns, the ends of each link. A round first links
    each node's larger neighbours, then its smaller ones, to the smallest node
    near it, until only stars are left; the number of rounds grows with the
    logarithm of the table. Minima are combined before the shuffle and joined
    back, so a node with very many links is no single task. Each round is
    written to the session's shared work folder.
    """
    a, b = links.columns
    ends = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    links, state = _written(ends)
    while state[0]:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a > b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least.select("a", "m")).distinct())
        links, after = _written(small)
        if after == state:
            break
        state = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
