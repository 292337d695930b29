"""Streaming delivery audits: every record's envelope, and per-batch offset counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cityflow.plans.records import audit


def record_audit_stream(records: DataFrame) -> DataFrame:
    """The audit table of a record stream (topic, partition, offset, time, key, value)."""
    return audit(records)


def start_record_audit(records: DataFrame, path: str, checkpoint: str, trigger_seconds: int = 300,
                       available_now: bool = False) -> StreamingQuery:
    """Append every arriving record's envelope, key and value text to the Parquet table at ``path``.

    The file sink commits each micro-batch together with the checkpoint, so
    a restart neither loses nor repeats audit rows.
    """
    w = (record_audit_stream(records).writeStream.format("parquet").option("path", path)
         .option("checkpointLocation", checkpoint).outputMode("append"))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=f"{trigger_seconds} seconds")
    return w.start()


def batch_counts(batch: DataFrame, batch_id: int) -> DataFrame:
    """Records per topic and partition in one micro-batch, with the offsets spanned."""
    return batch.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"), F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset")).withColumn("batch_id", F.lit(int(batch_id)).cast("long"))


def start_batch_counts(records: DataFrame, path: str, checkpoint: str,
                       trigger_seconds: int = 300, available_now: bool = False) -> StreamingQuery:
    """Append each micro-batch's per-partition counts to the Parquet table at ``path``.

    Each batch writes its own ``batch_id`` partition with overwrite, so a
    replayed batch replaces its rows.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        (batch_counts(batch, batch_id).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(path))

    w = records.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=f"{trigger_seconds} seconds")
    return w.start()
