"""A join for rows that may share one key in very large numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityflow.llm.stored import stored

# A key is hot when it holds more than this part of all rows, so fewer than 1,000 keys ever are.
HOT_PART = 1000


def join_by_hot_key(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """``rows`` with the columns of ``table``, which has at most one row for each ``key``; null where it has none.

    Rows of hot keys stay where they are and meet a broadcast of the few table
    rows they need; only the others are shuffled by the key.
    """
    sizes = rows.groupBy(key).agg(F.count("*").alias("n"))
    limit = rows.count() // HOT_PART
    hot = stored(sizes.where(F.col("n") > F.lit(max(limit, 1))).select(key).join(table, key, "left"), "hot-keys")
    columns = [*rows.columns, *(c for c in table.columns if c != key)]
    return (rows.join(F.broadcast(hot), key).select(columns)
            .union(rows.join(F.broadcast(hot.select(key)), key, "left_anti").join(table, key, "left").select(columns)))
