"""Returns, forecasts, segments, town moves and keywords against plain Python, on whole tables and on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
import statistics
import unicodedata
from collections import Counter, defaultdict

import pytest

from cityflow.operators.medians import exact_medians
from cityflow.plans import clients, forecast, movements, returns, text
from cityflow.schemas import TOPIC_RECORD_SCHEMA
from tests.conftest import data_root

INVOICE = "_c0 string, InvoiceNo string, StockCode string, Quantity string, InvoiceDate string, UnitPrice string, Country string"
FOLDERS = pytest.mark.parametrize("folder", ["sf0.01", "odd"])


def read_time(text):
    try:
        return dt.datetime.strptime(text or "", "%Y-%m-%d %H:%M:%S") if re.fullmatch(r"[\d: -]{19}", text or "") else None
    except ValueError:
        return None


def sales_behind(lines):
    """Each cancellation looks through all sales, in the order in which cancellations choose."""
    rows = [(c, no, code, read_time(at), int(q) if re.fullmatch(r" *[+-]?[0-9]+ *", q or "") else None)
            for c, no, code, q, at in lines if no is not None]
    sales = [[at, no, q, c, code] for c, no, code, at, q in rows if not no.startswith("C") and None not in (c, code, at, q)]
    found = []
    cancelled = [r for r in rows if r[1].startswith("C")]
    for c, no, code, at, q in sorted(cancelled, key=lambda r: (r[3] or dt.datetime.max, r[1], -abs(r[4] or 0))):
        fit = [] if None in (c, code, at, q) else [s for s in sales if s[3:] == [c, code] and s[0] <= at and s[2] >= abs(q)]
        sale = max(fit, default=None, key=lambda s: s[:3])
        if sale:
            sale[2] -= abs(q)
        found.append((no, c, code, at, sale and sale[1], sale and sale[0]))
    return Counter(found)


@FOLDERS
def test_cancellations_match_brute_force(spark, folder):
    tables = str(data_root() / folder)
    lines = spark.read.parquet(f"{tables}/invoice_lines.parquet").select("_c0", "InvoiceNo", "StockCode", "Quantity", "InvoiceDate")
    want = sales_behind([tuple(r) for r in lines.collect()])
    assert Counter(tuple(r) for r in returns.cancellation_matching(spark, tables).collect()) == want and want


def test_cancellations_share_sales(spark):
    import random

    rng = random.Random(5)
    lines = []
    for _ in range(600):
        cancelled = rng.random() < 0.45
        quantity = rng.choice([-6, -3, -2, -1, 0, 1]) if cancelled else rng.choice([-1, 0, 1, 2, 3, 6, 12])
        lines.append((rng.choice(["a", "b", "b", "b", None]), ("C" if cancelled else "") + str(rng.randrange(40)), rng.choice(["x", "x", "y", None]),
                      rng.choice([str(quantity)] * 9 + ["", " 2", "1.5"]),
                      f"2026-01-{rng.randrange(1, 9):02} 10:00:0{rng.randrange(3)}" if rng.random() < 0.95 else "1/2/2026 10:00"))
    lines.append(("a", None, "x", "5", "2026-01-01 10:00:00"))
    frame = spark.createDataFrame(lines, "_c0 string, InvoiceNo string, StockCode string, Quantity string, InvoiceDate string")
    assert Counter(tuple(r) for r in returns.match_cancellations(frame).collect()) == sales_behind(lines)
    assert returns.match_cancellations(frame.limit(0)).count() == 0


def test_forecast_follows_trend_and_weekday(spark):
    begin, by_weekday = dt.date(2026, 1, 1), [0.5, 1.5, 0.8, 1.0, 1.2, 0.6, 1.4]
    rule = lambda day: 1000 * (1 + 0.5 * (day - begin).days / 84) * by_weekday[day.weekday()]
    days = [begin + dt.timedelta(days=i) for i in range(84)]
    rows = [("A", d, rule(d)) for d in days] + [(None, d, -rule(d)) for d in days] + [("once", days[-1], 70.0), ("B", days[2], 5.0)]
    got = forecast.forecast_revenue(spark.createDataFrame(rows, "country string, day date, revenue double"), days[-1]).collect()
    assert Counter(r.country for r in got) == {"A": 14, None: 14, "once": 14, "B": 14}
    assert {r.day for r in got} == {days[-1] + dt.timedelta(days=i) for i in range(1, 15)}
    assert all(abs(r.forecast / rule(r.day) - 1) < 0.001 for r in got if r.country == "A")
    assert all(math.isfinite(r.forecast) for r in got)
    assert all(abs(r.forecast - 70) < 1e-6 for r in got if r.country == "once")


def test_forecast_beats_the_average_on_later_days(spark):
    """Two weeks held out: trend and weekday must not add more error than they take away."""
    import random

    rng, begin = random.Random(3), dt.date(2026, 1, 1)
    days = [begin + dt.timedelta(days=i) for i in range(98)]
    true = {(c, d): (100 + c) * (1 + c % 3 * 0.004 * i) * (1.6 if d.weekday() == c % 7 else 1) * rng.uniform(0.5, 1.5)
            for c in range(40) for i, d in enumerate(days)}
    seen = [(str(c), d, y) for (c, d), y in true.items() if d <= days[83]]
    got = forecast.forecast_revenue(spark.createDataFrame(seen, "country string, day date, revenue double"), days[83]).collect()
    average = {c: statistics.mean(y for k, _, y in seen if k == c) for c in {r.country for r in got}}
    error = sum(abs(r.forecast - true[int(r.country), r.day]) for r in got)
    assert error < 0.9 * sum(abs(average[r.country] - true[int(r.country), r.day]) for r in got)


@FOLDERS
def test_every_country_gets_a_finite_forecast(spark, folder):
    got = forecast.sales_forecast(spark, str(data_root() / folder)).collect()
    assert got and all(r.forecast is not None and math.isfinite(r.forecast) for r in got)
    assert set(Counter(r.country for r in got).values()) == {14}


def test_segments_are_the_planted_groups(spark):
    lines = []
    for n in range(400):
        late, often = n % 2, n // 2 % 2
        for i in range(20 + n % 3 if often else 1 + n // 4 % 2):
            day = dt.date(2026, 3, 1) - dt.timedelta(days=(80 if late else 0) + n // 4 % 6)
            lines.append((f"c{n}", f"{n}-{i}", "x", "5", f"{day} 10:00:00", "10.00", None))
    lines += [("c0", "C1", "x", "-5", "2026-03-09 10:00:00", "10", None), (None, "7", "x", "1", "2026-03-09 10:00:00", "1", None)]
    measures = clients.buying_measures(spark.createDataFrame(lines, INVOICE))
    got = {int(r.client_id[1:]): r for r in clients.segment_clients(measures).collect()}
    assert len(got) == 400 and got[0].recency_days == 0 and got[1].recency_days == 80 and got[0].spend == 50.0 * got[0].invoices
    groups = defaultdict(set)
    for n, row in got.items():
        groups[row.segment].add(n % 4)
    assert sorted(map(sorted, groups.values())) == [[0], [1], [2], [3]] and set(groups) == {1, 2, 3, 4}
    assert clients.segment_clients(measures.limit(0)).count() == 0


@pytest.mark.parametrize("different", [1, 2, 3])
def test_fewer_different_clients_than_segments(spark, different):
    rows = [(f"c{i}", i % different * 9, 1 + i % different, 10.0) for i in range(50)]
    got = clients.segment_clients(spark.createDataFrame(rows, "client_id string, recency_days int, invoices long, spend double")).collect()
    assert len(got) == 50 and {r.segment for r in got} <= {1, 2, 3, 4}
    assert len({r.segment for r in got}) == len({(r.recency_days, r.segment) for r in got}) == different


def test_exact_medians(spark):
    groups = {"a": [5], "b": [1, 2], "c": [7, 7, 7, 900], "d": [0, 10, 20, 1000, 1000], "e": [-30, -1, 4, 5], "f": list(range(0, 500, 7))}
    rows = spark.createDataFrame([(k, v) for k, values in groups.items() for v in values], "k string, v long")
    for step in (1, 10, 10_000):
        assert {r.k: r.median for r in exact_medians(rows, ["k"], "v", step).collect()} == {k: statistics.median(v) for k, v in groups.items()}


def posts_of(rows):
    """(record key, time, message) of every record whose value is a JSON object, copies once."""
    for (*key, at, value) in {r[:3]: r for r in rows}.values():
        try:
            message = json.loads(bytes(value).decode()) if value else None
        except ValueError:
            continue
        if isinstance(message, dict):
            yield tuple(key), at, message


def town_of(message):
    return message["City"].strip().lower() if isinstance(message.get("City"), str) else ""


def moves_between(rows):
    by_user = defaultdict(list)
    for key, at, message in posts_of(rows):
        if isinstance(message.get("userid"), str) and town_of(message):
            by_user[message["userid"]].append((at, key, town_of(message)))
    routes = defaultdict(list)
    for user, posts in by_user.items():
        posts.sort()
        for (a, _, start), (b, _, end) in zip(posts, posts[1:]):
            if start != end:
                routes[start, end].append((user, (b - a) // dt.timedelta(microseconds=1)))
    return {(*route, len(m), len({u for u, _ in m}), statistics.median(gap for _, gap in m) / 3.6e9) for route, m in routes.items()}


@FOLDERS
def test_town_moves_match_brute_force(spark, folder):
    tables = str(data_root() / folder)
    rows = spark.read.parquet(f"{tables}/tweet_records.parquet").select("topic", "partition", "offset", "timestamp", "value").collect()
    want = moves_between([tuple(r) for r in rows])
    got = movements.town_moves(spark, tables).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 0


def test_moves_across_days_and_ties(spark, tmp_path):
    at = lambda hours: dt.datetime(2026, 3, 2) + dt.timedelta(hours=hours)
    # Messages made up for the test.
    posts = [("u", " Aix ", 1), ("u", "AIX", 23), ("u", "Bex", 25), ("u", "Bex", 100), ("u", None, 101), ("u", "Aix", 130), ("v", "Aix", 5),
             ("v", "Bex", 5), ("v", " ", 6), (None, "Bex", 7), ("w", "Bex", 8)]
    rows = [(None, json.dumps({"userid": u, "City": c}).encode(), "t", 0, i, at(h), 0) for i, (u, c, h) in enumerate(posts)]
    spark.createDataFrame(rows + rows[2:4], TOPIC_RECORD_SCHEMA).write.parquet(f"{tmp_path}/tweet_records.parquet")
    got = {tuple(r) for r in movements.town_moves(spark, str(tmp_path)).collect()}
    assert got == {("aix", "bex", 2, 2, 1.0), ("bex", "aix", 1, 1, 30.0)}


def keywords(lines, listed=10):
    files = defaultdict(Counter)
    for path, line in lines:
        files[path].update(w.lower() for w in "".join(
            c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " " for c in line).split(" ") if w)
    holders = Counter(w for words in files.values() for w in words)
    score = lambda n, w: math.floor(n * math.log(len(files) / holders[w]) * 1e6 + 0.5) / 1e6
    return {(path, i + 1, w, n, round(s, 5)) for path, words in files.items() for i, (s, w, n) in enumerate(
        sorted(((score(n, w), w, n) for w, n in words.items()), key=lambda x: (-x[0], x[1]))[:listed])}


@FOLDERS
def test_file_keywords_match_brute_force(spark, folder):
    tables = str(data_root() / folder)
    want = keywords([tuple(r) for r in spark.read.parquet(f"{tables}/text_lines.parquet").select("path", "value").collect()])
    got = text.text_file_keywords(spark, tables).collect()
    assert {(*r[:4], round(r[4], 5)) for r in got} == want and len(got) == len(want)


def test_file_keywords_of_odd_lines(spark):
    lines = [("a", "Été, ÉTÉ! éte x_1"), ("a", ""), ("b", "x-1 1"), ("c", " ...  "), ("d", "x")]
    got = text.file_keywords(spark.createDataFrame(lines, "path string, value string"), 3).collect()
    assert {(*r[:4], round(r[4], 5)) for r in got} == keywords(lines, 3)
    assert {r.path for r in got} == {"a", "b", "d"}
