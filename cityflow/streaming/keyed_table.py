"""An append-only table whose readers see one row per key.

Streaming aggregations in update mode emit, per micro-batch, the new totals
of the keys that changed. Each micro-batch is written into its own
``epoch=<batch id>`` partition with dynamic partition overwrite, so a
replayed batch replaces exactly its own rows and never duplicates them. A
reader keeps, per key, the row written last, also when a lost checkpoint made
the epochs start again. Writes are plain parallel Parquet appends.
:func:`compacted` copies the current rows once the history has grown long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

EPOCH, WRITTEN_AT = "epoch", "written_at"


def write_epoch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as the partition ``epoch=batch_id``, replacing it."""
    (df.withColumn(WRITTEN_AT, F.current_timestamp()).withColumn(EPOCH, F.lit(int(batch_id)).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(EPOCH).parquet(path))


def read_latest(spark: SparkSession, path: str, keys: list[str], columns: list[str],
                schema: T.StructType | str | None = None, before_epoch: int | None = None) -> DataFrame:
    """Current content: the row of each key that was written last.

    Null key values are one key. Rows of a key meet in a partial aggregation
    before the shuffle, so a long history stays where it is. With
    ``before_epoch`` the content is that before this micro-batch.
    """
    from cityflow.sources.tables import read_written

    if schema is None:
        raw = spark.read.parquet(path)
    else:
        struct = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
        raw = read_written(spark, path, T.StructType([*struct.fields, T.StructField(WRITTEN_AT, T.TimestampType()),
                                                      T.StructField(EPOCH, T.LongType())]))
    if before_epoch is not None:
        raw = raw.where(F.col(EPOCH) < before_epoch)
    last = F.max_by(F.struct(*columns), F.struct(WRITTEN_AT, EPOCH)).alias("__last")
    return raw.groupBy(*[F.col(k).alias(f"__{k}") for k in keys]).agg(last).select("__last.*")


def compacted(spark: SparkSession, path: str, new_path: str, keys: list[str], columns: list[str],
              schema: T.StructType | str | None = None) -> None:
    """Write the current rows of the table at ``path`` to a new table at ``new_path``.

    Run it while the stream is stopped, then restart the stream on the new
    table with its old checkpoint. The old table is left as it is.
    """
    write_epoch(read_latest(spark, path, keys, columns, schema), new_path, -1)
