"""Delivery audits over landed topic records (``tweet_records``).

These jobs look at the record envelope — topic, partition, offset, arrival
time — and treat the value as opaque bytes, except for the quarantine of
values that cannot be parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.functions.dates import epoch_bucket
from cityflow.functions.messages import is_json_object, parse_records, value_text
from cityflow.session import use_utc
from cityflow.sources.tables import read_table

RECORDS = "tweet_records"
# Length of an arrival batch, in seconds.
BATCH_SECONDS = 300


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, RECORDS)


def audit(records: DataFrame) -> DataFrame:
    """Every record with key and value decoded as UTF-8 text."""
    return records.select(
        "topic", "partition", "offset", F.col("timestamp").alias("arrived_at"),
        value_text("key").alias("key_text"), value_text("value").alias("value_text"))


def record_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List every record with its envelope and its key and value as text."""
    return audit(_records(spark, tables_dir))


def latest_records_preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` most recently arrived records, in a repeatable order.

    ``orderBy().limit()`` is planned as a top-n (each task keeps n rows),
    never a full sort.
    """
    r = _records(spark, tables_dir)
    return audit(r.orderBy(F.col("timestamp").desc(), F.col("topic").desc(),
                           F.col("partition").desc(), F.col("offset").desc()).limit(n))


def body_fingerprint(cols: list[str]) -> list[F.Column]:
    """Two independent 64-bit hashes of the given columns, null markers included.

    Used to tell whether rows agree without moving their (large) bodies
    through a shuffle: differing fingerprints prove rows differ; equal
    128-bit fingerprints of different rows are vanishingly unlikely.
    """
    nulls = [F.col(c).isNull() for c in cols]
    h1 = F.xxhash64(*[F.col(c) for c in cols], *nulls)
    h2 = F.xxhash64(F.lit("cityflow"), *nulls, *[F.col(c) for c in reversed(cols)])
    return [h1, h2]


def redelivered(records: DataFrame) -> DataFrame:
    """Positions (topic, partition, offset) present in more than one row.

    One hash aggregation over the envelope: only fixed-width values (counts,
    times and body fingerprints) cross the shuffle, never the record bodies.
    ``identical`` holds when the smallest and largest fingerprints agree.
    """
    h1, h2 = body_fingerprint(["key", "value", "timestamp"])
    g = (records.select("topic", "partition", "offset", "timestamp", h1.alias("h1"), h2.alias("h2"))
         .groupBy("topic", "partition", "offset")
         .agg(F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("first_arrived_at"),
              F.min("h1").alias("lo1"), F.max("h1").alias("hi1"),
              F.min("h2").alias("lo2"), F.max("h2").alias("hi2"))
         .where(F.col("copies") > 1))
    identical = (F.col("lo1") == F.col("hi1")) & (F.col("lo2") == F.col("hi2"))
    return g.select("topic", "partition", "offset", "copies", identical.alias("identical"), "first_arrived_at")


def redelivered_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find records delivered more than once, and whether the copies agree."""
    return redelivered(_records(spark, tables_dir))


def offset_ranges(records: DataFrame, batch_seconds: int = BATCH_SECONDS) -> DataFrame:
    """Per arrival batch, topic and partition: record count and offset span."""
    return (
        records.select(epoch_bucket("timestamp", batch_seconds).alias("batch_start"),
                       "topic", "partition", "offset")
        .groupBy("batch_start", "topic", "partition")
        .agg(F.count(F.lit(1)).alias("record_count"),
             F.count_distinct("offset").alias("distinct_offsets"),
             F.min("offset").alias("min_offset"),
             F.max("offset").alias("max_offset"))
    )


def batch_offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 300-second arrival batch, topic and partition: records and offsets."""
    return offset_ranges(_records(spark, tables_dir))


QUARANTINE_SCHEMA = ("topic string, partition int, offset long, arrived_at timestamp, raw_value string, "
                     "reason string")


def quarantine(records: DataFrame) -> DataFrame:
    """Records whose value is null, empty or not a JSON object, with a reason.

    One pass over the records; rows leave through a generator so the JSON
    check is not repeated in a pushed-down filter.
    """
    text = value_text("value")
    reason = (F.when(F.col("value").isNull(), F.lit("null"))
              .when(F.length("value") == 0, F.lit("empty"))
              .when(~is_json_object(text), F.lit("malformed")))
    row = F.struct(F.col("topic").alias("topic"), F.col("partition").alias("partition"),
                   F.col("offset").alias("offset"), F.col("timestamp").alias("arrived_at"),
                   text.alias("raw_value"), reason.alias("reason"))
    return records.select(F.inline(F.when(reason.isNotNull(), F.array(row))))


def malformed_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine the records that cannot be parsed: null, empty or not JSON objects.

    The quarantined rows are written to their own table (``out_dir``, a
    fresh folder by default), apart from the parsed messages, and read back.
    """
    from cityflow.session import fresh_path
    from cityflow.sources.tables import read_written

    out_dir = out_dir or fresh_path(spark, "record_quarantine")
    quarantine(_records(spark, tables_dir)).write.mode("overwrite").parquet(out_dir)
    return read_written(spark, out_dir, QUARANTINE_SCHEMA)


def message_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed message rows by the declared schema, flagging non-object values."""
    parsed = parse_records(_records(spark, tables_dir), keep=["topic", "partition", "offset", "timestamp"])
    return parsed.withColumnRenamed("timestamp", "arrived_at").drop("_text")


def record_quality_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC arrival day: records, null, empty and malformed values, messages,
    messages without a City, and redelivered extra copies.

    Copies of a delivery position (topic, partition, offset) beyond its first
    are extra, also when they arrive on a later day. Records are moved once, by
    position, and reduced to counts there.
    """
    from pyspark.sql import Window

    from cityflow.functions.dates import utc_date

    position = ["topic", "partition", "offset"]
    r = _records(spark, tables_dir)
    parsed = parse_records(r, fields=["City"], keep=[*position, "timestamp"])
    blank = r.where(F.col("value").isNull() | (F.length("value") == 0))
    rows = parsed.select(utc_date("timestamp").alias("day"), *position, F.col("City").isNull().alias("no_city"),
                         F.when(F.col("malformed"), "malformed").otherwise("message").alias("status"))
    rows = rows.unionByName(blank.select(utc_date("timestamp").alias("day"), *position, F.lit(True).alias("no_city"),
                                         F.when(F.col("value").isNull(), "null").otherwise("empty").alias("status")))

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0))

    per_position = rows.repartition(*position).groupBy("day", *position).agg(
        F.count(F.lit(1)).alias("n"),
        n(F.col("status") == "null").alias("nulls"), n(F.col("status") == "empty").alias("empties"),
        n(F.col("status") == "malformed").alias("malformed"), n(F.col("status") == "message").alias("msgs"),
        n((F.col("status") == "message") & F.col("no_city")).alias("no_city"))
    first = (F.min("day").over(Window.partitionBy(*position)).eqNullSafe(F.col("day"))).cast("int")
    return per_position.withColumn("first", first).groupBy("day").agg(
        F.sum("n").cast("long").alias("records"),
        F.sum("nulls").cast("long").alias("null_values"),
        F.sum("empties").cast("long").alias("empty_values"),
        F.sum("malformed").cast("long").alias("malformed_values"),
        F.sum("msgs").cast("long").alias("messages"),
        F.sum("no_city").cast("long").alias("messages_without_city"),
        F.sum(F.col("n") - F.col("first")).cast("long").alias("extra_copies"))
