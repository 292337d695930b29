"""Alerts for towns that suddenly send far more messages than usual.

The stream keeps one number for each town and hour. Alerts are worked out from
these when they are read: a record that comes late changes its own hour and what
was usual in the 24 hours after, and both are then right without a repair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cityflow.functions.dates import epoch_bucket
from cityflow.functions.messages import messages
from cityflow.plans.movements import RECORD_KEY, town_of
from cityflow.streaming.city_kpis import _trigger
from cityflow.streaming.keyed_table import read_latest, write_epoch

COUNT_KEYS = ["town", "hour_start"]
COUNTS_SCHEMA = "town string, hour_start timestamp, message_count long"
USUAL_HOURS = 24
HOUR = 3600


def town_hours(records: DataFrame, watermark: str | None = None) -> DataFrame:
    """Messages per town and full UTC hour, redelivered copies once. Works on streams and on tables.

    Messages without a town are counted under null: they tell when the stream began.
    """
    records = records.withWatermark("timestamp", watermark) if watermark else records
    posts = messages(records, fields=["City"], keep=[*RECORD_KEY, "timestamp"]).select(*RECORD_KEY, "timestamp", town_of().alias("town"))
    once = posts.dropDuplicatesWithinWatermark(RECORD_KEY) if watermark else posts.dropDuplicates(RECORD_KEY)
    return once.groupBy("town", epoch_bucket("timestamp", HOUR).alias("hour_start")).agg(F.count(F.lit(1)).alias("message_count"))


def surges(counts: DataFrame, factor: float, min_messages: int) -> DataFrame:
    """Hours in which a town sent ``min_messages`` or more, and ``factor`` times its usual number or more.

    Usual is the average of the 24 hours before, in which hours without messages
    count as 0. The first 24 hours of the stream have no such average and give no rows.
    """
    begin = counts.agg(F.min("hour_start").alias("begin"))
    hour = F.unix_seconds("hour_start")
    before = Window.partitionBy("town").orderBy("hour").rangeBetween(-USUAL_HOURS * HOUR, -HOUR)
    usual = F.coalesce(F.sum("message_count").over(before), F.lit(0))
    towns = counts.where("town is not null").withColumn("hour", hour).withColumn("earlier", usual)
    # The beginning is a single row.
    return towns.join(F.broadcast(begin), F.col("hour") >= F.unix_seconds("begin") + USUAL_HOURS * HOUR).where(
        (F.col("message_count") >= min_messages) & (F.col("message_count") * USUAL_HOURS >= factor * F.col("earlier"))).select(
        "town", "hour_start", "message_count", (F.col("earlier") / USUAL_HOURS).alias("usual_count"))


def start_town_hours(records: DataFrame, table_path: str, checkpoint: str, trigger_seconds: int | None = None,
                     available_now: bool = False, watermark: str | None = None) -> StreamingQuery:
    """Keep the hourly counts at ``table_path`` up to date with a stream of records.

    Without ``watermark`` every record counts, however late, and the state keeps
    every record's position. With one, Spark drops older state and ignores records
    that come later than that.
    """
    writer = (town_hours(records, watermark).writeStream.outputMode("update")
              .foreachBatch(lambda batch, batch_id: write_epoch(batch, table_path, batch_id))
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger_seconds, available_now).start()


def read_surges(spark: SparkSession, table_path: str, factor: float = 3, min_messages: int = 5) -> DataFrame:
    """The alerts as of the records that the stream has counted so far."""
    counts = read_latest(spark, table_path, COUNT_KEYS, ["town", "hour_start", "message_count"], COUNTS_SCHEMA)
    return surges(counts, factor, min_messages)
