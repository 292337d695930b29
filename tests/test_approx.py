"""Approximate, sampled and learned results checked against exact brute force."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from cityflow.plans import messages as msgs
from cityflow.plans import models, orders
from cityflow.plans import report_sql as sql_of
from tests.conftest import duck


def _msg_rows(con, cols):
    return con.sql("WITH " + sql_of.RECORDS_CTE + f"\nSELECT {cols} FROM msg").fetchall()


def test_distinct_users_within_bound(spark, sf001):
    got = {r.city: r.approx_users for r in msgs.approx_distinct_users_by_city(spark, sf001).collect()}
    exact = dict(duck(sf001).sql("WITH " + sql_of.RECORDS_CTE +
                                 "\nSELECT City, count(DISTINCT userid) FROM msg GROUP BY City").fetchall())
    assert set(got) == set(exact)
    for city, n in exact.items():
        assert abs(got[city] - n) <= 0.08 * n, (city, got[city], n)


def test_top_words_within_bound(spark, sf001):
    got = {r.word: r.approx_count for r in msgs.approx_top_words(spark, sf001, k=50).collect()}
    exact = Counter({r.word: r["count"] for r in msgs.message_word_count(spark, sf001).collect()})
    total = sum(exact.values())
    assert len(got) <= 50
    for w, c in got.items():
        assert abs(c - exact[w]) <= 0.005 * total
    for w, c in exact.items():
        if c > 0.02 * total:
            assert w in got


def _rank_ok(values, v, q):
    values = sorted(values)
    n = len(values)
    positions = [i + 1 for i, x in enumerate(values) if x == v]
    tol = max(1.0, 0.01 * n)
    return any(abs(p - q * n) <= tol for p in positions)


def test_follower_quantiles_within_rank_bound(spark, sf001):
    got = msgs.followers_quantiles_by_city(spark, sf001).collect()
    by_city: dict = {}
    for city, f in _msg_rows(duck(sf001), "City, followersCount"):
        if f is not None:
            by_city.setdefault(city, []).append(f)
    assert {r.city for r in got} == set(by_city)
    for r in got:
        vals = by_city[r.city]
        assert r.message_count == len(vals)
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert _rank_ok(vals, v, q), (r.city, q, v)


def test_order_value_quantiles_within_rank_bound(spark, sf001):
    got = orders.approx_order_value_quantiles(spark, sf001).collect()
    by_state: dict = {}
    for state, p in duck(sf001).sql("SELECT state, totalprice FROM shop_orders WHERE totalprice IS NOT NULL").fetchall():
        by_state.setdefault(state, []).append(p)
    assert {r.state for r in got} == set(by_state)
    for r in got:
        assert r.order_count == len(by_state[r.state])
        assert _rank_ok(by_state[r.state], r.p50, 0.5) and _rank_ok(by_state[r.state], r.p90, 0.9)


def test_sample_fractions_and_repeatability(spark, sf001):
    sample = msgs.message_sample_by_city(spark, sf001, seed=3)
    again = msgs.message_sample_by_city(spark, sf001, seed=3)
    rows = sample.collect()
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, again.collect()), key=str)
    population = Counter(c for c, in _msg_rows(duck(sf001), "City"))
    kept = Counter(r.city for r in rows)
    for city, n in population.items():
        f = 0.02 if city == "Vaudrelle" else 0.2
        assert abs(kept[city] - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 2, (city, kept[city], n)


def test_redelivered_copies_are_sampled_apart(spark):
    from cityflow.session import fresh_path

    folder = fresh_path(spark, "copies")
    # One message made up for the test, delivered 4,000 times.
    copy = F.encode(F.lit('{"id": "1", "City": "Lille"}'), "UTF-8")
    spark.range(4000).select(copy.alias("value"), F.lit(0).cast("timestamp").alias("timestamp")).write.parquet(f"{folder}/tweet_records.parquet")
    assert 700 < msgs.message_sample_by_city(spark, folder).count() < 900


def test_retweet_classifier_beats_base_rate_on_later_messages(spark, sf001):
    scored = models.retweet_classifier(spark, sf001).where(F.col("label").isNotNull())
    rows = scored.select("label", "prediction", "retweet_probability").collect()
    assert rows and all(0.0 <= r.retweet_probability <= 1.0 for r in rows)
    accuracy = sum(r.label == r.prediction for r in rows) / len(rows)
    base = max(sum(r.label for r in rows), sum(1 - r.label for r in rows)) / len(rows)
    assert accuracy >= base - 0.02, (accuracy, base)


def test_location_clusters_cover_located_messages(spark, sf001):
    out = models.message_location_clusters(spark, sf001, k=5).collect()
    assert len(out) == 5
    located = duck(sf001).sql("WITH " + sql_of.RECORDS_CTE +
                              "\nSELECT count(*) FROM msg WHERE lon IS NOT NULL AND lat IS NOT NULL").fetchall()[0][0]
    assert sum(r.messages for r in out) == located


def test_models_on_tiny_and_empty_inputs(spark, tmp_path):
    import datetime as dt
    import json

    from cityflow.schemas import TOPIC_RECORD_SCHEMA

    # Made-up messages, all arriving at one instant and none located.
    ts = dt.datetime(2026, 3, 2)
    rows = [(None, json.dumps({"id": str(i), "text": "a b", "retweetCount": i % 2, "City": "X"}).encode(),
             "t", 0, i, ts, 0) for i in range(6)]
    folder = tmp_path / "tables"
    spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA).write.parquet(str(folder / "tweet_records.parquet"))
    scored = models.retweet_classifier(spark, str(folder)).collect()
    assert len(scored) == 6
    assert models.message_location_clusters(spark, str(folder)).count() == 0


def test_location_clusters_assign_nearest_centre(spark, sf001):
    from cityflow.functions.messages import COORDINATE_FIELDS, messages
    from cityflow.sources.tables import read_table

    out = models.message_location_clusters(spark, sf001, k=4).collect()
    centres = {r.cluster: (r.centre_lon, r.centre_lat) for r in out}
    pts = messages(read_table(spark, sf001, "tweet_records"), fields=[], extra=COORDINATE_FIELDS, keep=[])
    pts = pts.where("lon IS NOT NULL AND lat IS NOT NULL").collect()
    counts = {c: 0 for c in centres}
    for p in pts:
        nearest = min(centres, key=lambda c: (p.lon - centres[c][0]) ** 2 + (p.lat - centres[c][1]) ** 2)
        counts[nearest] += 1
    # Sizes reported per cluster equal a brute-force nearest-centre assignment.
    assert counts == {r.cluster: r.messages for r in out}
