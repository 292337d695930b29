"""Message analytics over landed topic records.

Messages are the records whose value is a JSON object, read by the declared
15-field schema. Each job parses only the fields it uses. City is kept
exactly as written (case and padding matter) and a null City is a city of
its own, as in the KPI job that feeds the city dashboards. Redelivered copies
count each time: the jobs describe what was delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cityflow.functions.dates import as_of_timestamp, epoch_bucket, utc_date
from cityflow.functions.messages import messages, retweeted
from cityflow.functions.text import strip_white_space, white_space_words
from cityflow.operators.grouping import replicate_rows
from cityflow.session import use_utc
from cityflow.sources.tables import read_table

RECORDS = "tweet_records"
# The busiest town, sampled more thinly (2% instead of 20%).
HOT_TOWN = "Vaudrelle"


def _messages(spark: SparkSession, tables_dir: str, fields: list[str], keep=("timestamp",),
              parsed: DataFrame | None = None) -> DataFrame:
    """Messages with ``keep`` record columns and ``fields``.

    From ``parsed`` — a typed messages table written by
    :func:`write_messages_table` — when given (a columnar read of just those
    columns, no JSON), else parsed from the raw records.
    """
    use_utc(spark)
    if parsed is not None:
        return parsed.select(*keep, *fields)
    return messages(read_table(spark, tables_dir, RECORDS), fields=fields, keep=list(keep))


PARSED_KEEP = ["topic", "partition", "offset", "timestamp"]


def write_messages_table(spark: SparkSession, tables_dir: str, out_path: str) -> DataFrame:
    """Parse every message once into a typed Parquet table, partitioned by UTC arrival day.

    Reports given this table (their ``parsed`` argument) read only the
    columns they use and no JSON; filters on ``arrival_day`` prune whole
    days. Returns the written table.
    """
    from cityflow.functions.messages import COORDINATE_FIELDS

    use_utc(spark)
    m = messages(read_table(spark, tables_dir, RECORDS), extra=COORDINATE_FIELDS, keep=PARSED_KEEP)
    by_day = m.withColumn("arrival_day", utc_date("timestamp"))
    by_day.write.mode("overwrite").partitionBy("arrival_day").parquet(out_path)
    return spark.read.parquet(out_path)


# --- City KPIs ---------------------------------------------------------------

def city_kpi_totals(msgs: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Per ``keys`` and City: messages, messages with an id, retweeted messages."""
    return msgs.groupBy(*keys, F.col("City").alias("city")).agg(
        F.count(F.lit(1)).alias("message_count"),
        F.count("id").alias("tweet_count"),
        F.sum(retweeted()).cast("long").alias("retweeted_count"),
    )


def city_kpis(msgs: DataFrame, as_of=None) -> DataFrame:
    """One row per City with message, id and retweeted counts."""
    t = city_kpi_totals(msgs)
    return t.select(as_of_timestamp(as_of).alias("computed_at"), "city", "message_count",
                    "tweet_count", "retweeted_count")


def city_kpis_by_city(spark: SparkSession, tables_dir: str, as_of=None,
        parsed: DataFrame | None = None) -> DataFrame:
    """Per city: messages, messages with an id, and retweeted messages.

    ``as_of`` stamps ``computed_at``; by default the query's processing time.
    """
    return city_kpis(_messages(spark, tables_dir, ["id", "retweetCount", "City"], keep=(), parsed=parsed), as_of)


def city_kpis_per_message(spark: SparkSession, msgs: DataFrame, as_of=None) -> DataFrame:
    """One row per message carrying its city's counts (the dashboard's grain).

    Rows of one city are identical, so instead of joining the city totals
    back to every message (a second parse of every record) the rows are
    regenerated from the totals, spread over tasks in bounded chunks.
    """
    t = city_kpi_totals(msgs)
    out = replicate_rows(spark, t, "message_count")
    return out.select(as_of_timestamp(as_of).alias("computed_at"), "city", "tweet_count", "retweeted_count")


def city_kpis_by_message(spark: SparkSession, tables_dir: str, as_of=None,
        parsed: DataFrame | None = None) -> DataFrame:
    """Every message with its city's message count and retweeted-message count."""
    msgs = _messages(spark, tables_dir, ["id", "retweetCount", "City"], keep=(), parsed=parsed)
    return city_kpis_per_message(spark, msgs, as_of)


# --- Breakdown reports ---------------------------------------------------------

def lang_by_city(spark: SparkSession, tables_dir: str,
        parsed: DataFrame | None = None) -> DataFrame:
    """Messages per city and language with the language's share of the city."""
    m = _messages(spark, tables_dir, ["lang", "City"], keep=(), parsed=parsed)
    pairs = m.groupBy(F.col("City").alias("city"), "lang").agg(F.count(F.lit(1)).alias("message_count"))
    # The share's denominator is summed over the aggregated pairs (a handful
    # of languages per city), so the window never holds raw messages.
    city_total = F.sum("message_count").over(Window.partitionBy("city"))
    return pairs.select("city", "lang", "message_count", (F.col("message_count") / city_total).alias("share"))


def city_hourly_trend(spark: SparkSession, tables_dir: str,
        parsed: DataFrame | None = None) -> DataFrame:
    """Messages per city and arrival hour, with the hour before and the change."""
    m = _messages(spark, tables_dir, ["City"], parsed=parsed)
    hourly = m.groupBy(F.col("City").alias("city"), epoch_bucket("timestamp", 3600).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("message_count"))
    # The window runs over at most one row per city and hour.
    w = Window.partitionBy("city").orderBy("hour_start")
    prev_hour = F.lag("hour_start").over(w)
    prev_count = F.lag("message_count").over(w)
    previous = F.when(prev_hour == F.col("hour_start") - F.expr("INTERVAL 1 HOUR"), prev_count).otherwise(F.lit(0))
    out = hourly.withColumn("previous_count", previous.cast("long"))
    return out.select("city", "hour_start", "message_count", "previous_count",
                      (F.col("message_count") - F.col("previous_count")).alias("change"))


def city_spelling_variants(spark: SparkSession, tables_dir: str,
        parsed: DataFrame | None = None) -> DataFrame:
    """Cities arriving under several spellings that differ in case or padding."""
    m = _messages(spark, tables_dir, ["City"], keep=(), parsed=parsed).where(F.col("City").isNotNull())
    per_raw = m.groupBy("City").agg(F.count(F.lit(1)).alias("n"))
    normal = F.lower(strip_white_space("City"))
    grouped = per_raw.groupBy(normal.alias("normal_city")).agg(
        F.sort_array(F.collect_list("City")).alias("variants"),
        F.sum("n").alias("message_count"))
    return grouped.where(F.size("variants") >= 2)


def retweet_rate_by_city_day(spark: SparkSession, tables_dir: str,
        parsed: DataFrame | None = None) -> DataFrame:
    """Daily share of retweeted messages per city, by UTC arrival day."""
    m = _messages(spark, tables_dir, ["retweetCount", "City"], parsed=parsed)
    out = m.groupBy(F.col("City").alias("city"), utc_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("message_count"), F.sum(retweeted()).cast("long").alias("retweeted_count"))
    return out.withColumn("retweet_rate", F.col("retweeted_count") / F.col("message_count"))


def city_daily_activity(spark: SparkSession, tables_dir: str,
        parsed: DataFrame | None = None) -> DataFrame:
    """Per city and UTC arrival day: messages, messages with an id, retweeted
    messages and distinct users — the daily roll-up behind the city dashboards.

    Distinct users are counted exactly with two aggregation levels (per city,
    day and user first), so a hot user or town only ever contributes one row
    per task to the shuffle.
    """
    m = _messages(spark, tables_dir, ["id", "userid", "retweetCount", "City"], parsed=parsed)
    per_user = m.groupBy(F.col("City").alias("city"), utc_date("timestamp").alias("day"), "userid").agg(
        F.count(F.lit(1)).alias("__n"), F.count("id").alias("__ids"), F.sum(retweeted()).alias("__rt"))
    return per_user.groupBy("city", "day").agg(
        F.sum("__n").cast("long").alias("message_count"),
        F.sum("__ids").cast("long").alias("tweet_count"),
        F.sum("__rt").cast("long").alias("retweeted_count"),
        F.count("userid").alias("users"))


def late_messages(spark: SparkSession, tables_dir: str,
        parsed: DataFrame | None = None) -> DataFrame:
    """Messages whose event date precedes their arrival day, per city and delay."""
    m = _messages(spark, tables_dir, ["event_date", "userid", "City"], parsed=parsed)
    late = m.select("City", "userid",
                    F.datediff(utc_date("timestamp"), F.col("event_date")).alias("days_late"))
    late = late.where(F.col("days_late") >= 1)
    return late.groupBy(F.col("City").alias("city"), "days_late").agg(
        F.count(F.lit(1)).alias("message_count"), F.count_distinct("userid").alias("users"))


def user_activity(spark: SparkSession, tables_dir: str,
        parsed: DataFrame | None = None) -> DataFrame:
    """Per user: messages, retweeted messages, top follower count, first and last arrival."""
    m = _messages(spark, tables_dir, ["userid", "followersCount", "retweetCount"], parsed=parsed)
    return m.where(F.col("userid").isNotNull()).groupBy("userid").agg(
        F.count(F.lit(1)).alias("message_count"),
        F.sum(retweeted()).cast("long").alias("retweeted_messages"),
        F.max("followersCount").alias("max_followers"),
        F.min("timestamp").alias("first_arrived_at"),
        F.max("timestamp").alias("last_arrived_at"))


# --- Words ---------------------------------------------------------------------

def message_words(spark: SparkSession, tables_dir: str,
        parsed: DataFrame | None = None) -> DataFrame:
    m = _messages(spark, tables_dir, ["text"], keep=(), parsed=parsed)
    return m.select(F.explode(white_space_words("text")).alias("word"))


def message_word_count(spark: SparkSession, tables_dir: str,
        parsed: DataFrame | None = None) -> DataFrame:
    """Occurrences of every white-space-delimited word over all message texts."""
    return message_words(spark, tables_dir, parsed=parsed).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def approx_top_words(spark: SparkSession, tables_dir: str, k: int = 50,
        parsed: DataFrame | None = None) -> DataFrame:
    """The ``k`` most frequent message words with their counts.

    Counts are combined map-side (one row per word and task crosses the
    shuffle) and the top ``k`` are taken with a bounded top-n rather than a
    sort, so the reported counts are exact — within any approximation bound.
    """
    counts = message_word_count(spark, tables_dir, parsed=parsed)
    return counts.orderBy(F.col("count").desc(), F.col("word")).limit(k).select(
        "word", F.col("count").alias("approx_count"))


# --- Sketches and samples ------------------------------------------------------------

def approx_distinct_users_by_city(spark: SparkSession, tables_dir: str, lg_config_k: int = 14,
        parsed: DataFrame | None = None) -> DataFrame:
    """Estimated distinct users per city from a mergeable HyperLogLog sketch.

    Each task builds one sketch per city and the sketches are unioned after
    the shuffle, so memory per city is fixed (2^lg_config_k registers)
    whatever the number of users. With ``lg_config_k=14`` the relative
    standard error is about 0.8%; small cities are counted in the sketch's
    exact list mode. The sketch ignores empty text, so ids carry a prefix.
    """
    m = _messages(spark, tables_dir, ["userid", "City"], keep=(), parsed=parsed)
    out = m.groupBy(F.col("City").alias("city")).agg(F.hll_sketch_agg(F.concat(F.lit("u"), "userid"), lg_config_k).alias("__sketch"))
    return out.select("city", F.hll_sketch_estimate("__sketch").alias("approx_users"))


def followers_quantiles_by_city(spark: SparkSession, tables_dir: str, accuracy: int = 1000,
        parsed: DataFrame | None = None) -> DataFrame:
    """Approximate median, 90th and 99th percentile of follower counts per city.

    ``percentile_approx`` keeps a bounded summary per group and task; its rank
    error is at most ``1/accuracy`` of the group size.
    """
    m = _messages(spark, tables_dir, ["followersCount", "City"], keep=(), parsed=parsed)
    m = m.where(F.col("followersCount").isNotNull())
    q = F.percentile_approx("followersCount", [0.5, 0.9, 0.99], accuracy)
    out = m.groupBy(F.col("City").alias("city")).agg(F.count(F.lit(1)).alias("message_count"), q.alias("q"))
    return out.select("city", "message_count", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def message_sample_by_city(spark: SparkSession, tables_dir: str, seed: int = 7,
                           hot_town: str = HOT_TOWN, hot_fraction: float = 0.02,
                           fraction: float = 0.2,
        parsed: DataFrame | None = None) -> DataFrame:
    """A per-city Bernoulli sample of messages, thinner for the busiest town.

    Each message is kept with its city's fraction, redelivered copies
    independently of one another. The draw is a hash of the seed and the row's
    place in its file, so the same seed gives the same rows however the input is split.
    """
    use_utc(spark)
    source = read_table(spark, tables_dir, RECORDS) if parsed is None else parsed
    draw = F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index")
    placed = source.withColumn("__draw", F.shiftrightunsigned(draw, 11) / F.lit(float(1 << 53)))
    keep, fields = ["timestamp", "__draw"], ["id", "City"]
    m = messages(placed, fields=fields, keep=keep) if parsed is None else placed.select(*keep, *fields)
    p = F.when(F.col("City") == hot_town, F.lit(hot_fraction)).otherwise(F.lit(fraction))
    return m.where(F.col("__draw") < p).select("id", F.col("City").alias("city"), F.col("timestamp").alias("arrived_at"))
