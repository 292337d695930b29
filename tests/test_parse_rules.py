"""Message parsing against a plain-Python model of the typing rules.

Messages are generated here with random field types (made up for the test):
text, numbers in and out of 32-bit range, decimals, booleans, nulls, nested
values, missing keys, wrongly cased keys and truncated documents.
"""

from __future__ import annotations

import datetime as dt
import json
import random

from cityflow.functions.messages import parse_records
from cityflow.schemas import TOPIC_RECORD_SCHEMA

INT_FIELDS = ["followersCount", "retweetCount", "favoriteCount"]
TEXT_FIELDS = ["id", "text", "lang", "userid", "City"]


def random_value(rng: random.Random):
    kind = rng.choice(["str", "int", "big", "float", "bool", "null", "list", "date", "baddate"])
    return {
        "str": lambda: rng.choice(["Lille", " a b ", "", "é x", "12"]),
        "int": lambda: rng.randint(-5, 10_000),
        "big": lambda: 2**31 + rng.randint(0, 100),
        "float": lambda: rng.choice([1.5, 3.0, -0.25]),
        "bool": lambda: rng.choice([True, False]),
        "null": lambda: None,
        "list": lambda: [1, "x"],
        "date": lambda: "2026-03-0" + str(rng.randint(1, 9)),
        "baddate": lambda: rng.choice(["02/03/2026", "2026-3-2", "2026-02-30"]),
    }[kind]()


def expected(doc: dict, key: str):
    """What the parsed column should hold for ``key``."""
    if key not in doc:
        return None
    v = doc[key]
    if key in INT_FIELDS:
        ok = isinstance(v, int) and not isinstance(v, bool) and -2**31 <= v < 2**31
        return v if ok else None
    if key == "event_date":
        if isinstance(v, str) and len(v) == 10 and v[4] == "-" and v[7] == "-":
            try:
                return dt.date.fromisoformat(v)
            except ValueError:
                return None
        return None
    return v if isinstance(v, str) else None


def test_random_messages_follow_the_typing_rules(spark):
    rng = random.Random(20260302)
    docs, rows = [], []
    for i in range(500):
        doc = {k: random_value(rng) for k in INT_FIELDS + TEXT_FIELDS + ["event_date"] if rng.random() < 0.85}
        if rng.random() < 0.05:
            doc["city"] = "wrong case"
        text = json.dumps(doc)
        truncated = rng.random() < 0.05 and len(text) > 4
        if truncated:
            text = text[: len(text) // 2]
        docs.append((doc, truncated))
        rows.append((None, text.encode(), "t", 0, i, dt.datetime(2026, 3, 2), 0))
    parsed = {r.offset: r for r in parse_records(spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)).collect()}
    assert len(parsed) == 500
    for i, (doc, truncated) in enumerate(docs):
        r = parsed[i]
        assert r.malformed == truncated, (doc, r)
        if truncated:
            assert all(r[k] is None for k in INT_FIELDS + TEXT_FIELDS + ["event_date"])
            continue
        for key in INT_FIELDS + ["event_date"] + TEXT_FIELDS:
            want = expected(doc, key)
            assert r[key] == want, (key, doc.get(key), r[key])


def test_only_single_json_objects_are_messages(spark):
    from cityflow.plans.records import quarantine

    # Made-up values: first messages, then others.
    good = ['{"id":"1"}', ' {"id":"1"} \n', "{}", '{"id":"1","id":"2"}', '{"id":5,"City":[7]}', '{"a":{"b":"}"},"retweetCount":"x"}']
    bad = ['{"id":"1"} xyz', '{"id":"1"}{"id":"2"}', '{"id":"1"},{"id":"2"}', "{'id':'1'}", '[{"id":"1"}]', "5", "null",
           '"{}"', '{"id":"1"', "   ", '{"id":"1"}}']
    rows = [(None, v.encode(), "t", 0, i, dt.datetime(2026, 3, 2), 0) for i, v in enumerate(good + bad)]
    records = spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)
    for fields in (None, ["id"], ["retweetCount"], []):
        flags = {r.offset: r.malformed for r in parse_records(records, fields).collect()}
        assert [v for i, v in enumerate(good + bad) if flags[i] != (i >= len(good))] == [], fields
    assert sorted(r.offset for r in quarantine(records).collect()) == list(range(len(good), len(rows)))
