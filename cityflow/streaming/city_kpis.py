"""Streaming city KPIs over topic-layout records.

Batches are 300-second arrival intervals aligned to the Unix epoch: a
record's batch is the interval holding its arrival timestamp. Records whose
value is null, empty or not a JSON object are left out; City is kept exactly
as parsed and null City is a city of its own.

Three jobs:

* :func:`start_city_kpi_stream` appends, for every message, its batch and
  city counts (the dashboard feed). Every row carries ``batch_id``. When more
  messages of an interval and city arrive later, all its rows are appended
  again with the new counts; those of the highest ``batch_id`` are current.
  Into a database (JDBC) delivery is at-least-once: a failure between the write
  and the checkpoint commit repeats a batch. Into files,
  :func:`batch_partitioned_parquet` makes a repeat replace its own rows, and
  :func:`read_city_kpi_feed` gives the current ones.
* :func:`start_city_kpi_upsert` keeps per (batch, city) totals in a keyed
  table; replays and restarts leave its content unchanged.
* :func:`start_city_window_counts` keeps per (ten-minute window, city)
  totals, updated as records arrive, however late.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cityflow.functions.dates import epoch_bucket
from cityflow.functions.messages import messages
from cityflow.operators.grouping import replicate_rows
from cityflow.plans.messages import city_kpi_totals
from cityflow.streaming.keyed_table import read_latest, write_epoch

# Length of an arrival batch (and the default trigger interval), in seconds.
BATCH_SECONDS = 300
KPI_FIELDS = ["id", "retweetCount", "City"]


def _trigger(writer, trigger_seconds: int | None, available_now: bool):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=f"{trigger_seconds or BATCH_SECONDS} seconds")


def batch_city_totals(records: DataFrame, batch_seconds: int = BATCH_SECONDS) -> DataFrame:
    """Per arrival batch and City: messages, messages with an id, retweeted messages."""
    m = messages(records, fields=KPI_FIELDS, keep=["timestamp"])
    m = m.withColumn("batch_start", epoch_bucket("timestamp", batch_seconds))
    return city_kpi_totals(m, keys=("batch_start",))


# --- Per-message append ---------------------------------------------------------------

KPI_STREAM_COLUMNS = ["batch_start", "city", "tweet_count", "retweeted_count", "computed_at"]


def kpi_rows(spark: SparkSession, totals: DataFrame, computed_at: _dt.datetime) -> DataFrame:
    """One row per message of ``totals`` (per batch and city), stamped ``computed_at``."""
    rows = replicate_rows(spark, totals, "message_count")
    return rows.select("batch_start", "city", "tweet_count", "retweeted_count",
                       F.lit(computed_at).cast("timestamp").alias("computed_at"))


def append_parquet(path: str):
    """A batch writer appending to a Parquet table at ``path`` (a replayed batch is appended again)."""
    def write(df: DataFrame) -> None:
        df.write.mode("append").parquet(path)
    return write


def batch_partitioned_parquet(path: str):
    """A batch writer that stores each batch in its own ``batch_id`` partition.

    The partition is overwritten, so a batch replayed after a failure
    replaces its own rows: no duplicates in the file table.
    """
    def write(df: DataFrame) -> None:
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(path))
    return write


def start_city_kpi_stream(records: DataFrame, write, checkpoint: str, trigger_seconds: int = BATCH_SECONDS,
                          available_now: bool = False) -> StreamingQuery:
    """Start the per-message KPI feed.

    ``records`` is a streaming DataFrame in topic layout; ``write`` receives the
    rows of each micro-batch (for example :func:`append_parquet` or
    :func:`cityflow.sinks.jdbc.jdbc_append_writer`). The counts of an interval
    are kept as state, so they are whole even when several micro-batches bring
    its messages. Micro-batches without messages write nothing, but their
    progress is still committed.
    """
    def run_batch(totals: DataFrame, batch_id: int) -> None:
        computed_at = _dt.datetime.now(_dt.timezone.utc)
        # A state aggregation must run once per micro-batch, also when nothing is written.
        totals = totals.persist()
        try:
            if totals.isEmpty():
                return
            rows = kpi_rows(totals.sparkSession, totals, computed_at)
            write(rows.withColumn("batch_id", F.lit(int(batch_id)).cast("long")))
        finally:
            totals.unpersist()

    writer = (batch_city_totals(records).writeStream.outputMode("update").foreachBatch(run_batch)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger_seconds, available_now).start()


def read_city_kpi_feed(feed: DataFrame) -> DataFrame:
    """The current rows of a per-message feed: those written last for each interval and city.

    Rows of one write are alike, so they are counted, and only the counts are
    compared and spread out again.
    """
    keys, values = ["batch_start", "city"], ["tweet_count", "retweeted_count", "computed_at"]
    written = feed.groupBy(*keys, "batch_id", *values).agg(F.count(F.lit(1)).alias("messages"))
    last = written.groupBy(*keys).agg(F.max_by(F.struct(*values, "messages"), "batch_id").alias("last"))
    return replicate_rows(feed.sparkSession, last.select(*keys, "last.*"), "messages")


# --- Keyed upserts ----------------------------------------------------------------------

UPSERT_KEYS = ["batch_start", "city"]
UPSERT_COLUMNS = ["batch_start", "city", "message_count", "tweet_count", "retweeted_count"]


def start_keyed_totals(totals: DataFrame, table_path: str, checkpoint: str,
                       trigger_seconds: int | None = None, available_now: bool = False) -> StreamingQuery:
    """Write a streaming aggregation's updated rows into a keyed table."""
    def run_batch(batch: DataFrame, batch_id: int) -> None:
        write_epoch(batch, table_path, batch_id)

    writer = (totals.writeStream.outputMode("update").foreachBatch(run_batch)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger_seconds, available_now).start()


def start_city_kpi_upsert(records: DataFrame, table_path: str, checkpoint: str,
                          trigger_seconds: int = BATCH_SECONDS, available_now: bool = False,
                          watermark: str | None = None) -> StreamingQuery:
    """Keep per (300-second batch, City) totals in the keyed table at ``table_path``.

    The aggregation is stateful, so a batch interval whose records span
    several micro-batches still ends with its full totals. ``watermark``
    (for example ``'1 hour'``) lets Spark drop the state of closed intervals;
    records arriving later than that behind the newest are then ignored, so
    leave it unset when every record must count.
    """
    src = records.withWatermark("timestamp", watermark) if watermark else records
    totals = batch_city_totals(src)
    return start_keyed_totals(totals, table_path, checkpoint, trigger_seconds, available_now)


UPSERT_SCHEMA = ("batch_start timestamp, city string, message_count long, tweet_count long, "
                 "retweeted_count long")
WINDOW_SCHEMA = ("window_start timestamp, window_end timestamp, city string, message_count long, "
                 "tweet_count long, retweeted_count long")


def read_city_kpi_upsert(spark: SparkSession, table_path: str) -> DataFrame:
    return read_latest(spark, table_path, UPSERT_KEYS, UPSERT_COLUMNS, UPSERT_SCHEMA)


WINDOW_KEYS = ["window_start", "city"]
WINDOW_COLUMNS = ["window_start", "window_end", "city", "message_count", "tweet_count", "retweeted_count"]


def window_city_totals(records: DataFrame, window: str = "10 minutes") -> DataFrame:
    """Per tumbling window of record time and City: the same three counts."""
    m = messages(records, fields=KPI_FIELDS, keep=["timestamp"]).withColumn("w", F.window("timestamp", window))
    return city_kpi_totals(m, keys=("w",)).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "city",
        "message_count", "tweet_count", "retweeted_count")


def start_city_window_counts(records: DataFrame, table_path: str, checkpoint: str, window: str = "10 minutes",
                             trigger_seconds: int | None = None, available_now: bool = False,
                             watermark: str | None = None) -> StreamingQuery:
    """Keep per (window, City) totals in the keyed table at ``table_path``.

    Without ``watermark`` every record counts however late it comes, and the
    state keeps one small row per window and city ever seen. With a
    watermark (for example ``'2 hours'``) Spark drops the state of windows
    that closed longer ago, and ignores records that arrive later than that.
    """
    src = records.withWatermark("timestamp", watermark) if watermark else records
    return start_keyed_totals(window_city_totals(src, window), table_path, checkpoint,
                              trigger_seconds, available_now)


def read_city_window_counts(spark: SparkSession, table_path: str) -> DataFrame:
    return read_latest(spark, table_path, WINDOW_KEYS, WINDOW_COLUMNS, WINDOW_SCHEMA)
