"""How people move between towns, seen from where they post."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cityflow.functions.messages import messages
from cityflow.functions.text import strip_white_space
from cityflow.operators.medians import exact_medians
from cityflow.session import use_utc
from cityflow.sources.tables import read_table, write_and_read

RECORD_KEY = ["topic", "partition", "offset"]
HOUR = 3_600_000_000
ROUTE = ["from_town", "to_town"]


def town_of(city: str = "City"):
    """A city without white space at both ends and in lower case; null if nothing is left."""
    return F.nullif(F.lower(strip_white_space(city)), F.lit(""))


def moves_of_users(posts: DataFrame) -> DataFrame:
    """Every move: two posts of a user in a row (``at`` in microseconds) from different towns.

    A user's posts are put in order day by day, and the last post of a day is
    followed by the first of the user's next one. So a user with very many posts
    fills one task a day, not one task.
    """
    posts = posts.withColumn("day", F.floor(F.col("at") / (24 * HOUR)))
    order = ["at", *RECORD_KEY]
    within = Window.partitionBy("userid", "day").orderBy(*order)
    same_day = posts.select("userid", F.lag("town").over(within).alias("from_town"), F.col("town").alias("to_town"),
                            (F.col("at") - F.lag("at").over(within)).alias("gap"))
    post = F.struct(*order, "town")
    days = posts.groupBy("userid", "day").agg(F.min(post).alias("first"), F.max(post).alias("last"))
    before = F.lag("last").over(Window.partitionBy("userid").orderBy("day"))
    next_day = days.select("userid", "first", before.alias("before")).select(
        "userid", F.col("before.town").alias("from_town"), F.col("first.town").alias("to_town"), (F.col("first.at") - F.col("before.at")).alias("gap"))
    return same_day.union(next_day).where(F.col("from_town") != F.col("to_town"))


def route_summary(moves: DataFrame) -> DataFrame:
    """Per route: moves, different users and the exact median of the hours between the two posts."""
    per_user = moves.groupBy(*ROUTE, "userid").agg(F.count(F.lit(1)).alias("moves"))
    totals = per_user.groupBy(*ROUTE).agg(F.sum("moves").alias("moves"), F.count(F.lit(1)).alias("users"))
    medians = exact_medians(moves, ROUTE, "gap", HOUR // 60)
    return totals.join(medians, ROUTE).select(*ROUTE, "moves", "users", (F.col("median") / HOUR).alias("median_hours"))


def town_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who posts in one town and next in another, and how long that takes."""
    use_utc(spark)
    posts = messages(read_table(spark, tables_dir, "tweet_records"), fields=["userid", "City"], keep=[*RECORD_KEY, "timestamp"])
    posts = posts.select(*RECORD_KEY, "userid", town_of().alias("town"), F.unix_micros("timestamp").alias("at")).where(
        "userid is not null and town is not null").dropDuplicates(RECORD_KEY)
    return route_summary(write_and_read(moves_of_users(write_and_read(posts, "posts")), "moves"))
