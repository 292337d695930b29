"""City KPI semantics on a handful of message records built here."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from cityflow.functions.messages import parse_records
from cityflow.plans.messages import city_kpis, city_kpis_per_message
from cityflow.schemas import TOPIC_RECORD_SCHEMA


def record(value, offset, ts=dt.datetime(2026, 3, 2, 10, 0), key=None, topic="geo_messages", partition=0):
    raw = None if value is None else (value if isinstance(value, bytes) else value.encode("utf-8"))
    return (key, raw, topic, partition, offset, ts, 0)


def msg(city, id_, rt, **extra):
    # Made-up message payloads for the test.
    body = {"id": id_, "City": city, "retweetCount": rt, "userid": "u1"}
    body.update(extra)
    return json.dumps(body)


def kpi_records(spark):
    rows = [
        record(msg("Lille", "1", 3), 1),
        record(msg("Lille", "2", 0), 2),
        record(msg("Lille", None, 5), 3),
        record(msg("Paris", "4", None), 4),
        record(msg(None, "5", 1), 5),
        record(msg("Paris", "6", "3"), 6),          # retweet count written as text: not retweeted
        record(' {"id": "7", "City": "lille "}', 7),  # case and padding make another city
        record(b"", 8),
        record(None, 9),
        record('{"id": "8", "City": "Lille"', 10),  # truncated: malformed
        record("[1, 2]", 11),                       # not an object
        record('{"city": "Lille", "id": "9"}', 12),  # wrong key case: City is null
    ]
    return spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)


def test_city_grain(spark):
    recs = kpi_records(spark)
    m = parse_records(recs).where(~F.col("malformed"))
    got = {r.city: (r.message_count, r.tweet_count, r.retweeted_count) for r in city_kpis(m, "2026-03-20").collect()}
    assert got == {"Lille": (3, 2, 2), "Paris": (2, 2, 0), None: (2, 2, 1), "lille ": (1, 1, 0)}


def test_message_grain_repeats_city_rows(spark):
    recs = kpi_records(spark)
    m = parse_records(recs).where(~F.col("malformed"))
    rows = city_kpis_per_message(spark, m, "2026-03-20").collect()
    assert len(rows) == 8
    lille = [(r.tweet_count, r.retweeted_count) for r in rows if r.city == "Lille"]
    assert lille == [(2, 2)] * 3
    assert {r.computed_at for r in rows} == {dt.datetime(2026, 3, 20)}


def test_parse_flags_and_fields(spark):
    parsed = {r.offset: r for r in parse_records(kpi_records(spark)).collect()}
    assert 8 not in parsed and 9 not in parsed          # empty and null values are not parsed
    assert parsed[10].malformed and parsed[11].malformed
    assert not parsed[12].malformed and parsed[12].City is None
    assert parsed[6].retweetCount is None and parsed[6].id == "6"
    assert parsed[7].City == "lille "


def test_replicate_rows_spreads_large_groups(spark):
    from cityflow.operators.grouping import replicate_rows

    df = spark.createDataFrame([("a", 2500), ("b", 1), ("c", 0)], "k string, n long")
    out = replicate_rows(spark, df, "n", chunk_rows=1000, parallelism=4)
    counts = {r.k: r.c for r in out.groupBy("k").agg(F.count("*").alias("c")).collect()}
    assert counts == {"a": 2500, "b": 1}
    # The 2500 copies of 'a' are generated by more than one task.
    per_task = out.where("k = 'a'").groupBy(F.spark_partition_id()).count().count()
    assert per_task >= 2
