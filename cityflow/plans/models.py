"""Models over messages, trained and applied with Spark ML.

Training runs as distributed aggregations over the messages (Spark ML's
tree aggregation); only model coefficients and cluster centres — a few
numbers, independent of data size — reach the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.functions.messages import COORDINATE_FIELDS, messages
from cityflow.functions.text import word_count, words_starting_with
from cityflow.operators.grouping import spread_for_iterations
from cityflow.session import use_utc
from cityflow.sources.tables import read_table

RECORDS = "tweet_records"
FEATURE_FIELDS = ["id", "text", "lang", "followersCount", "favoriteCount", "retweetCount", "City"]
NUMERIC_FEATURES = ["log_followers", "log_favorites", "words", "hashtags", "mentions", "is_reply_share",
                    "hour_sin", "hour_cos"]


def message_features(msgs: DataFrame) -> DataFrame:
    """Numeric and categorical features of a message, and its label.

    ``label`` is 1.0 when the message was retweeted (retweetCount > 0), 0.0
    when not, null when the count is unknown.
    """
    hour = F.hour("timestamp").cast("double")
    return msgs.select(
        "id", "City", "timestamp",
        F.log1p(F.greatest(F.coalesce("followersCount", F.lit(0)), F.lit(0))).alias("log_followers"),
        F.log1p(F.greatest(F.coalesce("favoriteCount", F.lit(0)), F.lit(0))).alias("log_favorites"),
        F.coalesce(word_count("text"), F.lit(0)).cast("double").alias("words"),
        F.coalesce(words_starting_with("text", "#"), F.lit(0)).cast("double").alias("hashtags"),
        F.coalesce(words_starting_with("text", "@"), F.lit(0)).cast("double").alias("mentions"),
        F.coalesce(F.col("text").startswith("RT @").cast("double"), F.lit(0.0)).alias("is_reply_share"),
        F.sin(hour * 3.141592653589793 / 12).alias("hour_sin"),
        F.cos(hour * 3.141592653589793 / 12).alias("hour_cos"),
        F.coalesce("lang", F.lit("none")).alias("lang_key"),
        F.when(F.col("retweetCount").isNotNull(), (F.col("retweetCount") > 0).cast("double")).alias("label"),
    )


def retweet_pipeline(reg_param: float = 0.01, max_iter: int = 30, language_slots: int = 1 << 14) -> Pipeline:
    """Hashed language, numeric features, logistic regression.

    Each language has its own slot by its hash, however rare it is, so no
    vocabulary is gathered and new languages need no special case.
    """
    return Pipeline(stages=[
        FeatureHasher(inputCols=["lang_key"], outputCol="lang_vec", numFeatures=language_slots),
        VectorAssembler(inputCols=NUMERIC_FEATURES + ["lang_vec"], outputCol="features"),
        # Features are standardised inside the fit (coefficients are
        # reported on the original scale), so no separate scaling pass.
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter,
                           standardization=True),
    ])


def split_by_arrival(features: DataFrame, cutoff) -> tuple[DataFrame, DataFrame]:
    """Messages arrived before ``cutoff`` train; later messages are scored as new."""
    c = F.lit(cutoff).cast("timestamp")
    return features.where(F.col("timestamp") < c), features.where(F.col("timestamp") >= c)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    out = model.transform(features)
    return out.select("id", F.col("City").alias("city"), F.col("timestamp").alias("arrived_at"),
                      F.col("label"), vector_to_array("probability")[1].alias("retweet_probability"),
                      F.col("prediction"))


def retweet_classifier(spark: SparkSession, tables_dir: str, train_fraction: float = 0.8) -> DataFrame:
    """Learn whether a message will be retweeted and score the newest messages.

    Messages are ordered in time: the first ``train_fraction`` of the arrival
    span (by timestamp) trains a logistic regression; the messages after it
    are scored. Returns the scored messages with their known label.
    """
    use_utc(spark)
    records = read_table(spark, tables_dir, RECORDS)

    def features(rows: DataFrame) -> DataFrame:
        return message_features(messages(rows, fields=FEATURE_FIELDS, keep=["timestamp"]))

    # The feature rows (a dozen numbers each) are kept while the pipeline's
    # stages make their passes, so the JSON is parsed once for training.
    cached = spread_for_iterations(spark, features(records)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        span = cached.agg(F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi")).first()
        if span["lo"] is None:
            return score_schema_only(spark)
        cutoff = span["lo"] + (span["hi"] - span["lo"]) * train_fraction
        if cutoff <= span["lo"]:
            # Every message arrived at the same instant: train on all of them.
            cutoff = span["hi"] + dt.timedelta(microseconds=1)
        train, _ = split_by_arrival(cached, cutoff)
        labelled = train.where(F.col("label").isNotNull())
        if labelled.limit(1).count() == 0:
            return score_schema_only(spark)
        model = retweet_pipeline().fit(labelled)
    finally:
        cached.unpersist()
    # Records are filtered before parsing, so older ones are not parsed again.
    new = records if cutoff > span["hi"] else split_by_arrival(records, cutoff)[1]
    return score(model, features(new))


def score_schema_only(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "id string, city string, arrived_at timestamp, label double, "
                                     "retweet_probability double, prediction double")


def message_location_clusters(spark: SparkSession, tables_dir: str, k: int = 8, seed: int = 11) -> DataFrame:
    """Group message coordinates into ``k`` clusters: centre and size of each.

    k-means (k-means|| initialisation) over (lon, lat) of the messages that
    carry both coordinates.
    """
    use_utc(spark)
    m = messages(read_table(spark, tables_dir, RECORDS), fields=[], extra=COORDINATE_FIELDS, keep=[])
    pts = m.where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    vec = VectorAssembler(inputCols=["lon", "lat"], outputCol="features").transform(pts).select("features")
    cached = spread_for_iterations(spark, vec).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if cached.limit(1).count() == 0:
            return spark.createDataFrame([], "cluster int, centre_lon double, centre_lat double, messages bigint")
        model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(cached)
        sizes = model.summary.clusterSizes
    finally:
        cached.unpersist()
    return spark.createDataFrame(
        [(i, float(c[0]), float(c[1]), int(n)) for i, (c, n) in enumerate(zip(model.clusterCenters(), sizes, strict=True))],
        "cluster int, centre_lon double, centre_lat double, messages bigint")
