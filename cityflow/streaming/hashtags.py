"""The most used hashtags of the last hour, every ten minutes, on a stream of messages.

The stream keeps three things. Which records have come, so redelivered copies
count once; for each window and hashtag the number of messages; and each window's
ranking. As counts only grow, a window's new ranking is made of its old one and
the hashtags that the micro-batch has counted up, so rankings are never
worked out from all hashtags again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cityflow.functions.messages import messages
from cityflow.operators.grouping import top_k_per_group
from cityflow.streaming.city_kpis import _trigger
from cityflow.streaming.keyed_table import read_latest, write_epoch

# '#' and the letters, marks, decimal digits and underscores right after it.
HASHTAG = r"#([\p{L}\p{M}\p{Nd}_]+)"
WINDOW, EVERY = "60 minutes", "10 minutes"
LISTED = 10
RECORD_KEY = ["topic", "partition", "offset"]
RANKING_SCHEMA = "window_start timestamp, ranking array<struct<hashtag string, message_count long>>"


def hashtags(text: str = "text") -> Column:
    """The different hashtags of a text, in lower case and without '#'."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(HASHTAG), 1), F.lower))


def hashtag_counts(records: DataFrame, watermark: str | None = None) -> DataFrame:
    """Per window and hashtag, the number of messages that use it. Works on streams and on tables."""
    records = records.withWatermark("timestamp", watermark) if watermark else records
    tagged = messages(records, fields=["text"], keep=[*RECORD_KEY, "timestamp"]).select(
        *RECORD_KEY, "timestamp", hashtags().alias("hashtags")).where(F.size("hashtags") > 0)
    once = tagged.dropDuplicatesWithinWatermark(RECORD_KEY) if watermark else tagged.dropDuplicates(RECORD_KEY)
    used = once.select("timestamp", F.explode("hashtags").alias("hashtag"))
    counts = used.groupBy(F.window("timestamp", WINDOW, EVERY).alias("w"), "hashtag").agg(F.count(F.lit(1)).alias("message_count"))
    return counts.select(F.col("w.start").alias("window_start"), "hashtag", "message_count")


def rank_hashtags(counts: DataFrame, listed: int = LISTED) -> DataFrame:
    """The ``listed`` hashtags with the most messages in each window, ties by code point."""
    return top_k_per_group(counts, ["window_start"], [F.col("message_count").desc(), F.col("hashtag").asc()], listed, "hashtag_rank")


def update_rankings(spark: SparkSession, counted: DataFrame, table_path: str, batch_id: int, listed: int = LISTED) -> None:
    """Merge a micro-batch's new counts into the rankings. A repeated micro-batch gives the same table again."""
    before = read_latest(spark, table_path, ["window_start"], ["window_start", "ranking"], RANKING_SCHEMA, before_epoch=batch_id)
    before = before.join(counted.select("window_start").distinct(), "window_start", "left_semi").select(
        "window_start", F.inline("ranking"))
    merged = counted.union(before).groupBy("window_start", "hashtag").agg(F.max("message_count").alias("message_count"))
    place = F.struct("hashtag_rank", "hashtag", "message_count")
    lists = rank_hashtags(merged, listed).groupBy("window_start").agg(F.sort_array(F.collect_list(place)).alias("places"))
    ranking = F.transform("places", lambda p: F.struct(p["hashtag"].alias("hashtag"), p["message_count"].alias("message_count")))
    write_epoch(lists.select("window_start", ranking.alias("ranking")), table_path, batch_id)


def start_popular_hashtags(records: DataFrame, table_path: str, checkpoint: str, listed: int = LISTED,
                           trigger_seconds: int | None = None, available_now: bool = False,
                           watermark: str | None = None) -> StreamingQuery:
    """Keep the rankings at ``table_path`` up to date with a stream of records.

    Without ``watermark`` every record counts, however late, and the state keeps
    every record's position. With one (for example ``'2 hours'``) Spark drops
    state older than that, and records that come later are ignored.
    """
    def run_batch(batch: DataFrame, batch_id: int) -> None:
        # A state aggregation must run once per micro-batch, and its counts are used twice.
        counted = batch.persist()
        try:
            update_rankings(batch.sparkSession, counted, table_path, batch_id, listed)
        finally:
            counted.unpersist()

    writer = (hashtag_counts(records, watermark).writeStream.outputMode("update").foreachBatch(run_batch)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger_seconds, available_now).start()


def read_popular_hashtags(spark: SparkSession, table_path: str) -> DataFrame:
    """One row per window and place in its ranking."""
    rankings = read_latest(spark, table_path, ["window_start"], ["window_start", "ranking"], RANKING_SCHEMA)
    placed = rankings.select("window_start", F.posexplode("ranking").alias("place", "entry"))
    return placed.select("window_start", (F.col("place") + 1).alias("hashtag_rank"), "entry.*")
