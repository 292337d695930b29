"""Reproducible shuffle of a corpus into shards with equal row counts.

Rows get global numbers from a distributed sort. A Feistel permutation keyed
by a seed maps each number to a place in the shuffled corpus, and the place
gives shard and slot by arithmetic: any row's position can be computed without
looking at other rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.session import fresh_path
from cityflow.sources.tables import read_table

ROUNDS = 6
WALK_STEPS = 32


def permuted(number: Column, n: int, seed: int) -> Column:
    """Pseudo-random bijection of 0..n-1, as a column expression.

    The Feistel rounds permute an a x b grid that holds at least n cells and
    fewer than n + a. A value that leaves 0..n-1 is permuted again until it is
    back inside (cycle walking). At most a - 1 cells lie outside, so 32 steps
    always suffice up to about n = 1,000; beyond that a step stays outside with
    a chance below 1/b, and 32 in a row do not occur.
    """
    a = max(1, int(n ** 0.5))
    b = max(1, -(-n // a))

    def once(x: Column) -> Column:
        state = F.struct(F.pmod(x, F.lit(a)).cast("long").alias("l"),
                         F.call_function("div", x, F.lit(a)).cast("long").alias("r"))
        rounds = F.sequence(F.lit(1), F.lit(ROUNDS))

        def step(s: Column, i: Column) -> Column:
            moved = F.pmod(s["l"] + F.pmod(F.xxhash64(F.lit(seed), i, s["r"]), F.lit(a)), F.lit(a))
            return F.struct(moved.cast("long").alias("l"),
                            F.pmod(s["r"] + F.pmod(F.xxhash64(F.lit(~seed), i, moved), F.lit(b)), F.lit(b))
                            .cast("long").alias("r"))

        return F.aggregate(rounds, state, step, lambda s: s["r"] * F.lit(a) + s["l"])

    walk = F.sequence(F.lit(2), F.lit(WALK_STEPS))
    return F.aggregate(walk, once(number), lambda x, _: F.when(x < F.lit(n), x).otherwise(once(x)))


def number_rows(spark: SparkSession, rows: DataFrame, order: list[str]) -> tuple[DataFrame, int]:
    """``rows`` with a gapless ``row_number`` from 0 in ``order``, and their count.

    The sorted rows are written once; each row keeps its partition and its
    place there, and the partitions' sizes (one small row each) give the
    offsets. Equal rows may swap numbers among themselves.
    """
    path = fresh_path(spark, "numbered-rows")
    (rows.orderBy(*order, F.monotonically_increasing_id())
     .withColumn("_place", F.monotonically_increasing_id()).write.parquet(path))
    placed = spark.read.parquet(path).withColumn("_part", F.shiftright("_place", 33))
    sizes = {r["_part"]: r["count"] for r in placed.groupBy("_part").count().collect()}
    offsets, n = [], 0
    for part in sorted(sizes):
        offsets.append((part, n))
        n += sizes[part]
    small = spark.createDataFrame(offsets, "_part long, _offset long")  # one row per written partition
    numbered = placed.join(F.broadcast(small), "_part").withColumn(
        "row_number", F.col("_offset") + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1)))
    return numbered.drop("_part", "_offset", "_place"), n


def shuffled_shards(spark: SparkSession, rows: DataFrame, order: list[str], shards: int,
                    seed: int = 20260302) -> DataFrame:
    """``rows`` with ``shard`` (0..shards-1) and ``slot`` (gapless from 0 in its shard).

    Shards differ by one row at most. An empty table stays empty; rows that
    are equal in every ``order`` column are interchangeable; nulls sort first.
    """
    numbered, n = number_rows(spark, rows, order)
    place = permuted(F.col("row_number"), max(n, 1), seed)
    return (numbered.withColumn("_shuffled", place)
            .withColumn("shard", F.pmod("_shuffled", F.lit(shards)).cast("int"))
            .withColumn("slot", F.call_function("div", "_shuffled", F.lit(shards)).cast("long"))
            .drop("_shuffled", "row_number"))


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """Shard and slot of every document, with its stored size and text checksum."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = shuffled_shards(spark, docs, ["doc_id", "text_crc32", "size"], shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
