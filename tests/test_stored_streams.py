"""Surge alerts and the store of statuses against plain Python, over restarts, with messages and statuses made up for the test."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest

from cityflow.schemas import TOPIC_RECORD_SCHEMA
from cityflow.session import fresh_path
from cityflow.sources.topics import file_record_stream
from cityflow.streaming import jobs, status_store, statuses, surges
from tests.conftest import data_root
from tests.test_buying_and_moves import posts_of, town_of

HOUR = dt.timedelta(hours=1)


def alerts(rows, factor=3, least=5):
    posts = [(at.replace(minute=0, second=0, microsecond=0), town_of(m)) for _, at, m in posts_of(rows)]
    counts, begin = Counter(posts), min(at for at, _ in posts)
    found = set()
    for (at, town), n in counts.items():
        usual = sum(counts[at - i * HOUR, town] for i in range(1, 25)) / 24
        if town and at >= begin + 24 * HOUR and n >= least and n >= factor * usual:
            found.add((town, at, n, round(usual, 9)))
    return found


def shown(frame):
    rows = frame.collect()
    assert len({r[:2] for r in rows}) == len(rows)
    return {(*r[:3], round(r[3], 9)) for r in rows}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_surges_match_brute_force(spark, folder):
    tables = str(data_root() / folder)
    rows = spark.read.parquet(f"{tables}/tweet_records.parquet").select("topic", "partition", "offset", "timestamp", "value").collect()
    want = alerts([tuple(r) for r in rows])
    assert shown(jobs.city_surge_alerts_stream(spark, tables)) == want and want


def test_surges_over_restarts(spark):
    at = lambda hours: dt.datetime(2026, 3, 2) + dt.timedelta(hours=hours)
    cities = [(None, 0.5)] + [("Aix", 3 + i / 60) for i in range(9)] + [(" AIX", 25 + i / 60) for i in range(6)] + [("Bex", 24.5)] * 5
    rows = [("t", 0, i, at(h), json.dumps({"City": c}).encode()) for i, (c, h) in enumerate(cities)]
    late = [("t", 1, i, at(10), b'{"City": "aix"}') for i in range(60)] + [("t", 2, 0, at(-3), b"{}"), ("t", 2, 1, at(-90), b"[]")]
    folder, out = fresh_path(spark, "records"), fresh_path(spark, "surges")
    sizes = []
    for n, part in enumerate(files := [rows, rows[10:14] + late[-2:], late]):
        table = spark.createDataFrame([(None, v, t, p, o, ts, 0) for t, p, o, ts, v in part], TOPIC_RECORD_SCHEMA)
        table.coalesce(1).write.mode("append").parquet(folder)
        surges.start_town_hours(file_record_stream(spark, folder), f"{out}/table", f"{out}/checkpoint", available_now=True).awaitTermination()
        want = alerts([r for f in files[:n + 1] for r in f])
        assert shown(surges.read_surges(spark, f"{out}/table")) == want
        sizes.append(len(want))
    assert sizes == [2, 2, 1]


def standing(lines):
    """Brute force over (delivery_id, received_at, body) rows."""
    newest, gone = {}, set()
    for delivery, received, body in sorted(lines, key=lambda r: r[0]):
        try:
            status = json.loads(body or "")
        except ValueError:
            continue
        if not isinstance(status, dict):
            continue
        inside = lambda source, key: source.get(key) if isinstance(source, dict) else None
        text = lambda source, key: v if isinstance(v := inside(source, key), str) else None
        number = lambda key: status.get(key) if type(status.get(key)) is int and -2 ** 31 <= status[key] < 2 ** 31 else None
        gone.add(text(inside(inside(status, "delete"), "status"), "id_str"))
        full = text(status.get("extended_tweet"), "full_text")
        if text(status, "id_str") is not None:
            newest[status["id_str"]] = (text(status, "text") if full is None else full, text(status.get("user"), "id_str"),
                                        text(status.get("place"), "name"), number("retweet_count"), number("favorite_count"), delivery, received)
    return {(i, *row) for i, row in newest.items() if i not in gone}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_standing_statuses_match_brute_force(spark, folder):
    tables = str(data_root() / folder)
    lines = [tuple(r) for r in spark.read.parquet(f"{tables}/raw_statuses.parquet").select("delivery_id", "received_at", "body").collect()]
    got = jobs.status_store_stream(spark, tables).collect()
    want = standing(lines)
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 0


def test_statuses_in_any_order_and_after_a_restart(spark):
    notice = lambda i: {"delete": {"status": {"id_str": i, "id": 1}}}
    bodies = [{"id_str": "1", "text": "old"}, notice("2"), {"id_str": "3", "text": "x", "delete": {"status": {"id_str": "4"}}}, notice(5),
              {"id_str": "2", "text": "after its notice"}, {"id_str": "1", "text": "new", "user": {"id_str": "u"}}, {"id_str": "4"},
              {"id_str": "5", "delete": "no notice"}, {"id_str": "6", "text": "secret words"}, notice("6"), {"delete": None, "id_str": "7 "}, notice("7")]
    lines = [(i, dt.datetime(2026, 3, 2, 0, i), json.dumps(b)) for i, b in enumerate(bodies)] + [(90, None, '{"id_str": "1", "te'), (91, None, None)]
    want = standing(lines)
    assert {r[0] for r in want} == {"1", "3", "5", "7 "}
    for order in (lines, lines[::-1]):
        folder, out = fresh_path(spark, "lines"), fresh_path(spark, "store")
        for part in (order[:5], order[5:9], order[9:]):
            spark.createDataFrame(part, statuses.STATUS_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
            status_store.start_status_store(statuses.status_line_stream(spark, folder), f"{out}/table", f"{out}/checkpoint",
                                            available_now=True).awaitTermination()
        assert {tuple(r) for r in status_store.read_standing(spark, f"{out}/table").collect()} == want
        status_store.store_merged(spark, f"{out}/table", f"{out}/new")
        assert {tuple(r) for r in status_store.read_standing(spark, f"{out}/new").collect()} == want
        stored = spark.read.parquet(f"{out}/new").where("deleted").collect()
        assert {r.id for r in stored} == {"2", "4", "6", "7"} and all(r.version is None for r in stored)
