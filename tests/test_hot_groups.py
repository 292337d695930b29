"""Hot and repeated groups built in the test: results stay whole and exact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cityflow.plans.orders import split_conflicts
from cityflow.plans.records import redelivered
from cityflow.schemas import ORDER_SCHEMA, TOPIC_RECORD_SCHEMA

T0 = dt.datetime(2025, 1, 2, 1, 50, 26)


def order(oid, price, city="Lille"):
    return (oid, 7, None, T0, city, "Nord", "59000", "CB", price, 2, 3)


def test_hot_repeated_order_is_kept_once_and_conflicts_quarantined(spark):
    rows = [order(1, 10.0)] * 3000 + [order(2, 5.0)] * 2000 + [order(2, 6.0)] + [order(3, None), order(3, None)]
    rows += [order(4, 1.0, None), order(4, 1.0, None)]
    df = spark.createDataFrame(rows, ORDER_SCHEMA).repartition(8)
    kept, quarantined = split_conflicts(df)
    assert sorted(r.orderid for r in kept.collect()) == [1, 3, 4]
    q = quarantined.groupBy("orderid").count().collect()
    assert [(r.orderid, r["count"]) for r in q] == [(2, 2001)]


def test_redelivery_fingerprints_see_nulls(spark):
    ts = dt.datetime(2026, 3, 2)
    rows = [(None, b"v", "t", 0, 1, ts, 0), (b"v", None, "t", 0, 1, ts, 0),      # swapped null: differ
            (b"k", b"v", "t", 0, 2, ts, 0)] + [(b"k", b"v", "t", 0, 2, ts, 0)] * 500  # hot exact copies
    out = {r.offset: (r.copies, r.identical) for r in redelivered(spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)).collect()}
    assert out == {1: (2, False), 2: (501, True)}


def test_hot_city_totals_match_plain_counts(spark):
    from cityflow.plans.messages import city_kpis_per_message
    import json

    # Made-up messages: one town holds a third of them.
    msgs = []
    for i in range(900):
        city = "Hot" if i % 3 == 0 else f"C{i % 7}"
        msgs.append((None, json.dumps({"id": str(i), "City": city, "retweetCount": i % 2}).encode(),
                     "t", 0, i, dt.datetime(2026, 3, 2), 0))
    recs = spark.createDataFrame(msgs, TOPIC_RECORD_SCHEMA)
    from cityflow.functions.messages import messages

    m = messages(recs, fields=["id", "retweetCount", "City"])
    rows = city_kpis_per_message(spark, m, "2026-03-03").groupBy("city", "tweet_count", "retweeted_count").agg(
        F.count("*").alias("n")).collect()
    hot = [r for r in rows if r.city == "Hot"]
    assert [(r.tweet_count, r.retweeted_count, r.n) for r in hot] == [(300, 150, 300)]
    assert sum(r.n for r in rows) == 900


def test_boxes_of_any_width_match_plain_comparison(spark):
    import random

    from cityflow.operators.geo import points_in_boxes

    rng = random.Random(5)
    boxes = [(i, w, s, w + 10 ** rng.uniform(-4, 2.5), s + 10 ** rng.uniform(-4, 2.2))
             for i in range(90) for w, s in [(rng.uniform(-180, 170), rng.uniform(-90, 80))]]
    boxes += [(90, -1e12, -1e12, 1e12, 1e12), (91, 2.0, 3.0, 2.0, 3.0), (92, 0.0, 0.0, 0.0, 5.0)]
    points = [(i, rng.uniform(-180, 180), rng.uniform(-90, 90)) for i in range(300)] + [(300, 2.0, 3.0), (301, 0.0, 5.0)]
    got = points_in_boxes(spark.createDataFrame([*points, (302, None, 1.0)], "id int, lon double, lat double"),
                          spark.createDataFrame(boxes, "box int, west double, south double, east double, north double"))
    want = sorted((p, b) for p, x, y in points for b, w, s, e, n in boxes if w <= x <= e and s <= y <= n)
    assert sorted((r.id, r.box) for r in got.select("id", "box").collect()) == want
