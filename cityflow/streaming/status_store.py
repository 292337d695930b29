"""A table of the statuses that still stand, kept from the live feed.

Each micro-batch adds what it says about a status: a version of it, a notice to
delete it, or both. What is known of a status is its newest version and whether
any notice names it, so neither the order of arrival nor a repeated micro-batch
changes the table. Storing a new copy of the table removes deleted texts from disk
and keeps only the ids, for statuses that come after their notice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cityflow.functions.messages import STRICT, is_json_object
from cityflow.sources.tables import read_written
from cityflow.streaming.city_kpis import _trigger
from cityflow.streaming.keyed_table import write_epoch
from cityflow.streaming.statuses import NESTED, count_of, status_text, text_of

CONTENT = {"text": "string", "userid": "string", "City": "string", "retweetCount": "int", "favoriteCount": "int",
           "delivery_id": "long", "received_at": "timestamp"}
STORE_SCHEMA = "id string, version struct<" + ", ".join(f"{c}: {t}" for c, t in CONTENT.items()) + ">, deleted boolean"
WITH_NOTICES = f"{NESTED}, `delete` struct<status struct<id_str variant>>"


def status_changes(lines: DataFrame) -> DataFrame:
    """What the feed's lines say about statuses: one row per version and per delete notice."""
    parsed = lines.where(F.col("body").contains("id_str")).select(
        "delivery_id", "received_at", "body", F.from_json("body", WITH_NOTICES, STRICT).alias("s"))
    values = {"text": status_text(), "userid": text_of("user.id_str"), "City": text_of("place.name"),
              "retweetCount": count_of("retweet_count"), "favoriteCount": count_of("favorite_count"),
              "delivery_id": F.col("delivery_id"), "received_at": F.col("received_at")}
    version = F.struct(*[values[c].alias(c) for c in CONTENT])
    status = F.struct(text_of("id_str").alias("id"), version.alias("version"), F.lit(False).alias("deleted"))
    notice = F.struct(text_of("delete.status.id_str").alias("id"), F.when(F.lit(False), version).alias("version"), F.lit(True).alias("deleted"))
    # Through a generator, no filter is pushed below the parse to run it again.
    return parsed.select(F.inline(F.when(is_json_object(F.col("body")), F.array(status, notice)))).where("id is not null")


def merged(changes: DataFrame) -> DataFrame:
    """One row per status: its newest version, or none if a notice names it."""
    known = changes.groupBy("id").agg(F.max_by("version", F.col("version.delivery_id")).alias("version"), F.max("deleted").alias("deleted"))
    return known.select("id", F.when(~F.col("deleted"), F.col("version")).alias("version"), "deleted")


def start_status_store(lines: DataFrame, table_path: str, checkpoint: str, trigger_seconds: int | None = None,
                       available_now: bool = False) -> StreamingQuery:
    """Add the changes in a stream of the feed's ``lines`` to the table at ``table_path``."""
    writer = (lines.writeStream.foreachBatch(lambda batch, batch_id: write_epoch(merged(status_changes(batch)), table_path, batch_id))
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger_seconds, available_now).start()


def store_merged(spark: SparkSession, table_path: str, new_path: str) -> None:
    """Write the table anew at ``new_path``, one row per status and without the content of deleted ones.

    Run it while the stream is stopped, then go on with the new table and the old
    checkpoint. The old table is left for the caller to remove.
    """
    write_epoch(merged(read_written(spark, table_path, STORE_SCHEMA)), new_path, -1)


def read_standing(spark: SparkSession, table_path: str) -> DataFrame:
    """The statuses that still stand, in their newest version."""
    known = merged(read_written(spark, table_path, STORE_SCHEMA)).where(~F.col("deleted"))
    return known.select("id", *[F.col(f"version.{c}").alias(c) for c in CONTENT])
