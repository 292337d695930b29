"""Streaming message de-duplication by message id.

Each distinct non-null id is kept once, with the time it first arrived, how
many copies came and the City of a message that arrived first. The state is
one small row per id; it is checkpointed, so restarts neither lose nor
repeat ids. For unbounded id spaces run it with the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cityflow.functions.messages import messages
from cityflow.streaming.city_kpis import start_keyed_totals
from cityflow.streaming.keyed_table import read_latest

DEDUP_COLUMNS = ["id", "city", "first_arrived_at", "copies"]


def id_totals(records: DataFrame) -> DataFrame:
    m = messages(records, fields=["id", "City"], keep=["timestamp"]).where(F.col("id").isNotNull())
    return m.groupBy("id").agg(
        F.min_by("City", "timestamp").alias("city"),
        F.min("timestamp").alias("first_arrived_at"),
        F.count(F.lit(1)).alias("copies"))


def start_message_dedup(records: DataFrame, table_path: str, checkpoint: str,
                        trigger_seconds: int | None = None, available_now: bool = False) -> StreamingQuery:
    return start_keyed_totals(id_totals(records), table_path, checkpoint, trigger_seconds, available_now)


DEDUP_SCHEMA = "id string, city string, first_arrived_at timestamp, copies long"


def read_message_dedup(spark: SparkSession, table_path: str) -> DataFrame:
    return read_latest(spark, table_path, ["id"], DEDUP_COLUMNS, DEDUP_SCHEMA)
