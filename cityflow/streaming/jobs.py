"""Stream jobs replayed over a landed record table.

Each function streams a table of a tables folder (``tweet_records`` unless stated) with
``availableNow`` (every record present at start, then stop), writes its
table and checkpoint under a fresh folder of the session's work root, and
returns the written table read back. Pointing the same ``start_*``
functions at :func:`cityflow.sources.topics.broker_record_stream` runs them
on a live topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cityflow.functions.messages import messages
from cityflow.session import fresh_path, use_utc
from cityflow.sources.tables import read_written
from cityflow.sources.topics import file_record_stream, table_stream_path
from cityflow.streaming.city_kpis import (KPI_STREAM_COLUMNS, batch_partitioned_parquet, read_city_kpi_feed,
                                          read_city_kpi_upsert,
                                          read_city_window_counts, start_city_kpi_stream,
                                          start_city_kpi_upsert, start_city_window_counts)
from cityflow.streaming.audit import start_batch_counts, start_record_audit
from cityflow.streaming.dedup import read_message_dedup, start_message_dedup
from cityflow.streaming.hashtags import read_popular_hashtags, start_popular_hashtags
from cityflow.streaming.status_store import read_standing, start_status_store, store_merged
from cityflow.streaming.statuses import start_status_ingest, status_line_stream
from cityflow.streaming.surges import read_surges, start_town_hours

RECORDS = "tweet_records"
AUDIT_SCHEMA = ("topic string, partition int, offset long, arrived_at timestamp, key_text string, "
                "value_text string")
BATCH_COUNTS_SCHEMA = ("topic string, partition int, records long, min_offset long, max_offset long, "
                       "batch_id long")

KPI_STREAM_SCHEMA = T.StructType([
    T.StructField("batch_start", T.TimestampType()), T.StructField("city", T.StringType()),
    T.StructField("tweet_count", T.LongType()), T.StructField("retweeted_count", T.LongType()),
    T.StructField("computed_at", T.TimestampType()), T.StructField("batch_id", T.LongType()),
])


def _replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return file_record_stream(spark, table_stream_path(tables_dir, RECORDS))


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def city_kpi_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append per-message city KPIs for each 300-second arrival batch to a table."""
    base = out_dir or fresh_path(spark, "city_kpi_stream")
    table = f"{base}/table"
    _run(start_city_kpi_stream(_replay(spark, tables_dir), batch_partitioned_parquet(table),
                               f"{base}/checkpoint", available_now=True))
    return read_city_kpi_feed(read_written(spark, table, KPI_STREAM_SCHEMA)).select(*KPI_STREAM_COLUMNS)


def city_kpi_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-city KPIs for each 300-second arrival batch, kept in a table keyed by batch and city."""
    base = out_dir or fresh_path(spark, "city_kpi_upsert")
    _run(start_city_kpi_upsert(_replay(spark, tables_dir), f"{base}/table", f"{base}/checkpoint",
                               available_now=True))
    return read_city_kpi_upsert(spark, f"{base}/table")


def city_window_counts_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """City KPIs over ten-minute windows of record time, kept updated as records arrive."""
    base = out_dir or fresh_path(spark, "city_window_counts")
    _run(start_city_window_counts(_replay(spark, tables_dir), f"{base}/table", f"{base}/checkpoint",
                                  available_now=True))
    return read_city_window_counts(spark, f"{base}/table")


def message_dedup_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each message id once, with its first arrival, its city and the number of copies."""
    base = out_dir or fresh_path(spark, "message_dedup")
    _run(start_message_dedup(_replay(spark, tables_dir), f"{base}/table", f"{base}/checkpoint",
                             available_now=True))
    return read_message_dedup(spark, f"{base}/table")


def record_audit_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Audit every record as it arrives: envelope plus key and value text, appended exactly once."""
    base = out_dir or fresh_path(spark, "record_audit_stream")
    _run(start_record_audit(_replay(spark, tables_dir), f"{base}/table", f"{base}/checkpoint",
                            available_now=True))
    return read_written(spark, f"{base}/table", AUDIT_SCHEMA)


def record_batch_counts_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per micro-batch, topic and partition: records received and the offsets they span."""
    base = out_dir or fresh_path(spark, "record_batch_counts")
    _run(start_batch_counts(_replay(spark, tables_dir), f"{base}/table", f"{base}/checkpoint",
                            available_now=True))
    out = read_written(spark, f"{base}/table", BATCH_COUNTS_SCHEMA)
    return out.select("batch_id", "topic", "partition", "records", "min_offset", "max_offset")


def popular_hashtags_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ten most used hashtags of every hour, a new hour starting every ten minutes."""
    base = out_dir or fresh_path(spark, "popular_hashtags")
    _run(start_popular_hashtags(_replay(spark, tables_dir), f"{base}/table", f"{base}/checkpoint", available_now=True))
    return read_popular_hashtags(spark, f"{base}/table")


def status_feed_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None, topic: str = "geo_messages",
                       servers: str | None = None) -> DataFrame:
    """Flatten the live status feed (``raw_statuses``) and publish it to the topic that the KPI jobs read.

    Without ``servers`` the records land as files. Returns the landed records as
    the KPI jobs parse them; with ``servers``, the topic has to be read instead.
    """
    use_utc(spark)
    base = out_dir or fresh_path(spark, "status_feed")
    lines = status_line_stream(spark, table_stream_path(tables_dir, "raw_statuses"))
    _run(start_status_ingest(lines, topic, f"{base}/checkpoint", servers, f"{base}/records", available_now=True))
    return messages(read_written(spark, f"{base}/records", "key string, value string, topic string"), keep=[])


def status_store_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The statuses of the live feed (``raw_statuses``) that still stand, each in its newest version."""
    use_utc(spark)
    base = out_dir or fresh_path(spark, "status_store")
    lines = status_line_stream(spark, table_stream_path(tables_dir, "raw_statuses"))
    _run(start_status_store(lines, f"{base}/changes", f"{base}/checkpoint", available_now=True))
    store_merged(spark, f"{base}/changes", f"{base}/table")
    return read_standing(spark, f"{base}/table")


def city_surge_alerts_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None, factor: float = 3,
                             min_messages: int = 5) -> DataFrame:
    """Hours in which a town sent far more messages than in the 24 hours before."""
    base = out_dir or fresh_path(spark, "city_surges")
    _run(start_town_hours(_replay(spark, tables_dir), f"{base}/table", f"{base}/checkpoint", available_now=True))
    return read_surges(spark, f"{base}/table", factor, min_messages)
