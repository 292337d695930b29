"""Ingest of the live status feed: nested statuses become flat messages on a topic.

A line of the feed is a status when it is one JSON object with a text ``id_str``;
notices, keep-alives and cut-off lines are left out. The messages have the fields
that the KPI jobs read, and are keyed by City.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cityflow.functions.messages import CORRUPT, STRICT, is_json_object
from cityflow.schemas import MESSAGE_FIELDS
from cityflow.sinks.topics import producer_options, topic_records

STATUS_SCHEMA = "delivery_id long, received_at timestamp, body string"
# Where each message field lies in a status, texts and counts apart.
TEXTS = {"id": "id_str", "lang": "lang", "userid": "user.id_str", "name": "user.name", "screenName": "user.screen_name",
         "location": "user.location", "Zipcode": "place.postal_code", "ZipCodeType": "place.postal_code_type",
         "City": "place.name", "State": "place.region"}
COUNTS = {"followersCount": "user.followers_count", "retweetCount": "retweet_count", "favoriteCount": "favorite_count"}
# Values are read as variants, which remember the JSON type they had.
NESTED = (f"id_str variant, created_at variant, text variant, lang variant, retweet_count variant, favorite_count variant, "
          f"extended_tweet struct<full_text variant>, user struct<id_str variant, name variant, screen_name variant, "
          f"location variant, followers_count variant>, place struct<postal_code variant, postal_code_type variant, "
          f"name variant, region variant>, {CORRUPT} string")
CREATED_AT = (r"\A(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (\d{2}) "
              r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d \+0000 (\d{4})\z")


def text_of(path: str) -> Column:
    """The value at ``path`` of a parsed status if it is a JSON text, else null."""
    value = F.col(f"s.{path}")
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def count_of(path: str) -> Column:
    """The value at ``path`` if it is a JSON whole number of at most 32 bits, else null."""
    value = F.col(f"s.{path}")
    return F.when(F.schema_of_variant(value) == "BIGINT", F.try_variant_get(value, "$", "int"))


def status_text() -> Column:
    """The whole text of a parsed status, also if ``text`` holds only its start."""
    return F.coalesce(text_of("extended_tweet.full_text"), text_of("text"))


def flat_statuses(lines: DataFrame) -> DataFrame:
    """One message, in the declared fields, for every status among the feed's lines (column ``body``)."""
    parsed = lines.where(F.col("body").contains("id_str")).select("body", F.from_json("body", NESTED, STRICT).alias("s"))
    created = text_of("created_at")
    day = F.when(created.rlike(CREATED_AT), F.try_to_date(F.regexp_replace(created, CREATED_AT, "$3 $1 $2"), "yyyy MMM dd"))
    fields = {"event_date": day, "text": status_text()}
    fields |= {name: text_of(path) for name, path in TEXTS.items()} | {name: count_of(path) for name, path in COUNTS.items()}
    # Through a generator, no filter is pushed below the parse to run it again.
    status = fields["id"].isNotNull() & is_json_object(F.col("body"))
    row = F.struct(*[fields[name].alias(name) for name in MESSAGE_FIELDS])
    return parsed.select(F.inline(F.when(status, F.array(row))))


def status_records(lines: DataFrame, topic: str) -> DataFrame:
    """The feed's statuses as topic records: a flat JSON object with all declared keys, keyed by City."""
    value = F.to_json(F.struct(*MESSAGE_FIELDS), {"ignoreNullFields": "false"})
    return topic_records(flat_statuses(lines), value, topic, key="City")


def status_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the feed's lines from landed Parquet files (a folder or a glob)."""
    reader = spark.readStream.schema(STATUS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def start_status_ingest(lines: DataFrame, topic: str, checkpoint: str, servers: str | None = None, path: str | None = None,
                        trigger_seconds: int = 60, available_now: bool = False) -> StreamingQuery:
    """Publish the statuses of the feed's ``lines`` as they come.

    With ``servers`` they go to the brokers and are acknowledged by all replicas; a
    repeated micro-batch may publish records again. Otherwise they land as files
    below ``path``, each exactly once. The checkpoint keeps the progress.
    """
    records = status_records(lines, topic)
    if servers:
        writer = records.writeStream.format("kafka").options(**producer_options(servers))
    elif path:
        writer = records.writeStream.format("parquet").option("path", path)
    else:
        raise ValueError("give the brokers' servers or a path for landed records")
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()
