"""Group totals without sending a whole group to one task.

An analytic window ``sum(x) OVER (PARTITION BY g)`` shuffles every row of a
group to one task; with a hot key (one town holding a tenth of all rows) that
task dominates the stage. The operators here aggregate first — Spark combines
partial aggregates map-side, so only one row per group and task is shuffled —
and then bring the (small) totals back to the rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def null_safe_key_join(rows: DataFrame, totals: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join ``totals`` (one row per key) onto ``rows``; null keys match null keys.

    Totals are written to the work folder first. Spark then knows their size:
    it broadcasts small ones, so that ``rows`` is never shuffled by the key, and
    splits the skewed partitions of a shuffle join otherwise.
    """
    from cityflow.session import fresh_path
    from cityflow.sources.tables import read_written

    path = fresh_path(rows.sparkSession, "group_totals")
    totals.write.parquet(path)
    t = read_written(rows.sparkSession, path, totals.schema)
    renamed = {k: f"__key_{i}" for i, k in enumerate(keys)}
    for k, r in renamed.items():
        t = t.withColumnRenamed(k, r)
    cond = reduce(lambda a, b: a & b, [rows[k].eqNullSafe(t[r]) for k, r in renamed.items()])
    return rows.join(t, cond, how).drop(*renamed.values())


def add_group_totals(rows: DataFrame, keys: list[str], aggs: list[Column]) -> DataFrame:
    """Every row of ``rows`` plus its group's aggregates ``aggs``.

    Equivalent to ``agg OVER (PARTITION BY keys)`` but aggregates first and
    joins the totals back, so a hot group is never one task.
    """
    totals = rows.groupBy(*keys).agg(*aggs)
    return null_safe_key_join(rows, totals, keys)


def shuffle_parallelism(spark: SparkSession) -> int:
    """The session's shuffle partition count, or the cluster's cores when it is not a number."""
    value = spark.conf.get("spark.sql.shuffle.partitions", "200")
    try:
        return max(1, int(value))
    except ValueError:
        return spark.sparkContext.defaultParallelism


def replicate_rows(spark: SparkSession, df: DataFrame, count_col: str,
                   chunk_rows: int = 100_000, parallelism: int | None = None) -> DataFrame:
    """Emit each row of ``df`` ``count_col`` times (the column is dropped).

    Used when a per-row result is identical across a group, so the rows can
    be regenerated from the group's totals instead of re-reading and joining
    the source. A row with a huge count is first cut into chunks of at most
    ``chunk_rows`` copies, and the chunk descriptors are spread round-robin
    over ``parallelism`` tasks, so no single task generates a hot group.
    """
    if parallelism is None:
        parallelism = shuffle_parallelism(spark)
    n = F.col(count_col)
    chunks = (
        df.where(n > 0)
        .withColumn("__chunk", F.explode(F.sequence(F.lit(0).cast("long"),
                                                     F.floor((n - 1) / chunk_rows).cast("long"))))
        .withColumn("__size", F.least(F.lit(chunk_rows).cast("long"), n - F.col("__chunk") * chunk_rows))
        .repartition(parallelism)
    )
    return chunks.withColumn("__i", F.explode(F.sequence(F.lit(1).cast("long"), F.col("__size")))).drop(
        "__chunk", "__size", "__i", count_col)


def top_k_per_group(df: DataFrame, keys: list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (row_number semantics).

    Spark plans the rank filter as a group limit that is applied before the
    shuffle as well as after it, so each task keeps at most k rows per group.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def spread_for_iterations(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Spread ``df`` over all cores when its scan yields fewer partitions.

    Meant for small derived rows (model features) that iterative algorithms
    read many times: a large input already has many partitions and is left
    as it is, so the raw data is never shuffled just for parallelism.
    """
    try:
        cores = spark.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without direct access to the cluster context keep the scan's partitioning.
        return df
    if partitions < cores:
        return df.repartition(cores)
    return df
