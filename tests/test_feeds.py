"""Popular hashtags and the status feed against plain Python, over restarts and odd lines made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import re
import unicodedata
from collections import Counter, defaultdict

import pytest

from cityflow.schemas import MESSAGE_FIELDS, TOPIC_RECORD_SCHEMA
from cityflow.session import fresh_path
from cityflow.sources.topics import file_record_stream
from cityflow.streaming import hashtags, jobs, statuses
from tests.conftest import data_root


def used_hashtags(text):
    found, tag = set(), None
    for c in text + "\n":
        if tag is not None and (c == "_" or unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd"):
            tag += c
            continue
        found |= {tag.lower()} if tag else set()
        tag = "" if c == "#" else None
    return found


def popular(records, listed=10):
    """Brute force over (topic, partition, offset, timestamp, value) tuples."""
    counts = defaultdict(Counter)
    for *_, at, value in {r[:3]: r for r in records}.values():
        try:
            message = json.loads(value) if value else None
        except ValueError:
            continue
        text = message.get("text") if isinstance(message, dict) else None
        for tag in used_hashtags(text) if isinstance(text, str) else ():
            last = at.replace(minute=at.minute // 10 * 10, second=0, microsecond=0)
            for back in range(6):
                counts[last - dt.timedelta(minutes=10 * back)][tag] += 1
    return {(start, i + 1, tag, n) for start, tags in counts.items()
            for i, (tag, n) in enumerate(sorted(tags.items(), key=lambda x: (-x[1], x[0]))[:listed])}


def record_rows(spark, tables):
    rows = spark.read.parquet(f"{tables}/tweet_records.parquet").select("topic", "partition", "offset", "timestamp", "value")
    return [(*r[:4], bytes(r[4]).decode("utf-8", "replace") if r[4] is not None else None) for r in rows.collect()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_popular_hashtags_match_brute_force(spark, folder):
    tables = str(data_root() / folder)
    got = jobs.popular_hashtags_stream(spark, tables).collect()
    want = popular(record_rows(spark, tables))
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 0


def test_popular_hashtags_over_restarts_and_repeated_batches(spark):
    at = lambda minute: dt.datetime(2026, 3, 2, 12, 0) + dt.timedelta(minutes=minute)
    # Messages made up for the test; the second file brings redelivered copies and a late message.
    texts = ["#Été #été ##a-b", "#b #c", "#c_1 x#b", "no tags # here", "#c"]
    rows = [("t", 0, i, at(7 * i), json.dumps({"text": t})) for i, t in enumerate(texts)]
    files = [rows, [rows[0], rows[3], ("t", 1, 0, at(-30), json.dumps({"text": "#b #ete"})), ("t", 1, 1, at(3), "[1]")], rows[1:2]]
    folder, out = fresh_path(spark, "records"), fresh_path(spark, "hashtags")
    for n, part in enumerate(files):
        table = spark.createDataFrame([(None, v.encode(), t, p, o, ts, 0) for t, p, o, ts, v in part], TOPIC_RECORD_SCHEMA)
        table.coalesce(1).write.mode("append").parquet(folder)
        query = hashtags.start_popular_hashtags(file_record_stream(spark, folder), f"{out}/table", f"{out}/checkpoint",
                                                listed=2, available_now=True)
        query.awaitTermination()
        got = {tuple(r) for r in hashtags.read_popular_hashtags(spark, f"{out}/table").collect()}
        assert got == popular([r for f in files[:n + 1] for r in f], 2)


def test_rankings_of_a_repeated_batch_stay(spark):
    start, path = dt.datetime(2026, 3, 2), fresh_path(spark, "rankings")
    batch = lambda rows: spark.createDataFrame([(start, *r) for r in rows], "window_start timestamp, hashtag string, message_count long")
    for epoch, rows in [(0, [("a", 3), ("b", 2), ("c", 1)]), (1, [("c", 4)]), (1, [("c", 4)]), (2, [("b", 4)])]:
        hashtags.update_rankings(spark, batch(rows), path, epoch, listed=2)
    assert [tuple(r)[1:] for r in hashtags.read_popular_hashtags(spark, path).orderBy("hashtag_rank").collect()] == [
        (1, "b", 4), (2, "c", 4)]


MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()


def flattened(body):
    """A status as the tuple of declared fields; None for other lines."""
    try:
        status = json.loads(body or "")
    except ValueError:
        return None
    if not isinstance(status, dict) or not isinstance(status.get("id_str"), str):
        return None
    part = lambda key: status[key] if isinstance(status.get(key), dict) else {}
    text = lambda source, key: source.get(key) if isinstance(source.get(key), str) else None
    number = lambda source, key: source.get(key) if type(source.get(key)) is int and abs(source[key]) < 1 << 31 else None
    user, place = part("user"), part("place")
    made = re.fullmatch(r"(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun) ([A-Z][a-z]{2}) (\d\d) \d\d:\d\d:\d\d \+0000 (\d{4})", text(status, "created_at") or "")
    full = text(part("extended_tweet"), "full_text")
    return (made and dt.date(int(made[3]), MONTHS.index(made[1]) + 1, int(made[2])), status["id_str"],
            text(status, "text") if full is None else full, text(status, "lang"), text(user, "id_str"), text(user, "name"),
            text(user, "screen_name"), text(user, "location"), number(user, "followers_count"), number(status, "retweet_count"),
            number(status, "favorite_count"), text(place, "postal_code"), text(place, "postal_code_type"), text(place, "name"),
            text(place, "region"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_status_feed_matches_plain_json(spark, folder):
    tables = str(data_root() / folder)
    out = fresh_path(spark, "feed")
    got = jobs.status_feed_ingest(spark, tables, out)
    bodies = [r.body for r in spark.read.parquet(f"{tables}/raw_statuses.parquet").select("body").collect()]
    want = Counter(map(flattened, bodies))
    del want[None]
    assert got.columns == MESSAGE_FIELDS and Counter(tuple(r) for r in got.collect()) == want and want
    for r in spark.read.parquet(f"{out}/records").collect():
        value = json.loads(r.value)
        assert list(value) == MESSAGE_FIELDS and value["City"] == r.key and r.topic == "geo_messages"


def test_status_feed_restarts_and_odd_lines(spark):
    user = {"id_str": "7", "name": "N", "followers_count": 5}
    # Statuses made up for the test.
    lines = [{"id_str": "1", "user": user, "text": "cut", "extended_tweet": {"full_text": "whole \u00e9\n\"text\""}, "retweet_count": 1 << 31,
              "created_at": "Mon Mar 02 14:03:11 +0000 2026", "place": {"name": "X", "postal_code": 75001}},
             {"id_str": "2", "user": "none", "text": ["a"], "extended_tweet": None, "retweet_count": "3", "favorite_count": -2,
              "created_at": "2026-03-02", "place": None, "lang": 5},
             {"id_str": 3, "text": "x"}, {"ID_STR": "4"}, {"delete": {"status": {"id_str": "5"}}}, [{"id_str": "6"}],
             {"id_str": "8", "retweet_count": 3.0, "created_at": "Mon Feb 30 14:03:11 +0000 2026"}]
    bodies = [json.dumps(x) for x in lines] + [None, "", "\r\n", '{"id_str": "9", "te', '{"id_str": "10"} {}', '{"id_str": "11"}', '{"id_str": "11"}']
    folder, out = fresh_path(spark, "lines"), fresh_path(spark, "feed")
    for part in (bodies[:5], bodies[5:]):
        spark.createDataFrame([(i, None, b) for i, b in enumerate(part)], statuses.STATUS_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        statuses.start_status_ingest(statuses.status_line_stream(spark, folder), "t", f"{out}/checkpoint", path=f"{out}/records",
                                     available_now=True).awaitTermination()
    got = [json.loads(r.value) for r in spark.read.parquet(f"{out}/records").collect()]
    assert sorted(r["id"] for r in got) == ["1", "11", "11", "2", "8"]
    first, second, last = (next(r for r in got if r["id"] == i) for i in ("1", "2", "8"))
    assert first["text"] == 'whole é\n"text"' and first["retweetCount"] is None and first["Zipcode"] is None and first["City"] == "X"
    assert first["event_date"] == "2026-03-02" and first["followersCount"] == 5 and first["userid"] == "7"
    assert {k for k, v in second.items() if v is not None} == {"id", "favoriteCount"}
    assert {k for k, v in last.items() if v is not None} == {"id"}
    with pytest.raises(ValueError, match="servers or a path"):
        statuses.start_status_ingest(statuses.status_line_stream(spark, folder), "t", out)
