"""Location jobs: messages inside town bounding boxes.

Coordinates are the undeclared ``lon``/``lat`` number keys of a message;
missing or non-numeric values are null and such messages fall in no box.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.functions.messages import COORDINATE_FIELDS, messages
from cityflow.operators.geo import points_in_boxes, valid_boxes
from cityflow.session import use_utc
from cityflow.sources.tables import read_table

RECORDS = "tweet_records"
BOXES = "geo_boxes"


def _located(spark: SparkSession, tables_dir: str, fields: list[str], keep: list[str],
             parsed: DataFrame | None = None) -> DataFrame:
    """Messages with coordinates, from a parsed messages table when given."""
    use_utc(spark)
    if parsed is not None:
        return parsed.select(*keep, *fields, "lon", "lat")
    return messages(read_table(spark, tables_dir, RECORDS), fields=fields, extra=COORDINATE_FIELDS, keep=keep)


def _box(spark: SparkSession, tables_dir: str, box_id: int) -> DataFrame:
    # box_id is unique in the box table, so this side has at most one row.
    return valid_boxes(read_table(spark, tables_dir, BOXES).where(F.col("box_id") == box_id))


def messages_in_box(spark: SparkSession, tables_dir: str, box_id: int = 1,
                    parsed: DataFrame | None = None) -> DataFrame:
    """Messages whose coordinates lie inside one box, edges included."""
    m = _located(spark, tables_dir, ["id", "City"], keep=["timestamp"], parsed=parsed)
    box = _box(spark, tables_dir, box_id).select("west", "south", "east", "north")
    hits = points_in_boxes(m, box)
    return hits.select("id", F.col("City").alias("city"), "lon", "lat", F.col("timestamp").alias("arrived_at"))


def messages_by_box(spark: SparkSession, tables_dir: str, parsed: DataFrame | None = None) -> DataFrame:
    """For every valid box: messages and distinct users located inside it."""
    m = _located(spark, tables_dir, ["userid"], keep=[], parsed=parsed)
    boxes = valid_boxes(read_table(spark, tables_dir, BOXES)).select("box_id", "town", "west", "south", "east", "north")
    hits = points_in_boxes(m, boxes)
    counts = hits.groupBy("box_id").agg(F.count(F.lit(1)).alias("message_count"),
                                        F.count_distinct("userid").alias("users"))
    out = boxes.select("box_id", "town").join(counts, "box_id", "left")
    return out.select("box_id", "town", F.coalesce("message_count", F.lit(0)).alias("message_count"),
                      F.coalesce("users", F.lit(0)).alias("users"))


def ingest_records(spark: SparkSession, tables_dir: str, box_id: int = 1,
                   topic: str = "town_messages") -> DataFrame:
    """Outgoing topic records for the messages located in one town's box.

    key is the box's town, value the original message text, unchanged.
    """
    m = _located(spark, tables_dir, [], keep=["value"])
    box = _box(spark, tables_dir, box_id).select("town", "west", "south", "east", "north")
    hits = points_in_boxes(m, box)
    return hits.select(F.col("town").alias("key"), F.col("value").cast("string").alias("value"),
                       F.lit(topic).alias("topic"))


def message_ingest_publish(spark: SparkSession, tables_dir: str, box_id: int = 1,
                           topic: str = "town_messages", servers: str | None = None) -> DataFrame:
    """Forward the messages located in a town's box to an outgoing topic, keyed by town.

    With ``servers`` the records are written to the brokers, acknowledged by
    all replicas. Returns the records.
    """
    from cityflow.sinks.topics import publish

    records = ingest_records(spark, tables_dir, box_id, topic)
    if servers:
        publish(records, servers)
    return records
