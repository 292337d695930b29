"""Reports stamped with an as-of time, checked with that time given."""

from __future__ import annotations

import json

import pytest

from cityflow.plans import invoices, messages, orders
from cityflow.plans import report_sql as sql_of
from tests.compare import assert_same
from tests.conftest import duck

AS_OF = "2026-04-01 00:00:00"


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request):
    from tests.conftest import data_root

    return str(data_root() / request.param)


@pytest.mark.parametrize("job,sql", [
    (messages.city_kpis_by_city, sql_of.CITY_KPIS_BY_CITY_AT_SQL),
    (messages.city_kpis_by_message, sql_of.CITY_KPIS_BY_MESSAGE_AT_SQL),
    (invoices.invoice_enrichment, sql_of.INVOICE_ENRICHMENT_AT_SQL),
    (invoices.invoice_undiscounted, sql_of.INVOICE_UNDISCOUNTED_AT_SQL),
], ids=["city_kpis_by_city", "city_kpis_by_message", "invoice_enrichment", "invoice_undiscounted"])
def test_stamped_reports(spark, tables, job, sql):
    assert_same(job(spark, tables, as_of=AS_OF), duck(tables), sql.replace("{as_of}", AS_OF))


def test_recency_and_calendar_with_given_date(spark, tables):
    con = duck(tables)
    got = {r.client_id: r.recency_days for r in invoices.customer_invoice_recency(spark, tables, as_of="2026-04-01").collect()}
    pinned = sql_of.CUSTOMER_INVOICE_RECENCY_SQL.replace("current_date", "DATE '2026-04-01'")
    want = {r[0]: r[2] for r in con.sql(pinned).fetchall()}
    assert got == want
    cal = invoices.invoice_calendar(spark, tables, as_of="2026-04-01")
    assert_same(cal, con, sql_of.INVOICE_CALENDAR_SQL.replace("current_date", "DATE '2026-04-01'"))


def test_order_json_parses_back_to_the_row(spark, tables):
    rows = orders.orders_json_encode(spark, tables).collect()
    src = {}
    for r in orders._orders(spark, tables).collect():
        src.setdefault(r.orderid, []).append(r)
    keys = ["orderid", "customerid", "campaignid", "orderdate", "city", "state", "zipcode", "paymenttype",
            "totalprice", "numorderlines", "numunit"]
    for r in rows:
        obj = json.loads(r.value)
        assert list(obj) == keys
        candidates = src[r.orderid]
        match = False
        for o in candidates:
            stamp = None if o.orderdate is None else o.orderdate.strftime("%Y-%m-%dT%H:%M:%S.") + \
                f"{o.orderdate.microsecond // 1000:03d}Z"
            expected = {k: getattr(o, k) for k in keys}
            expected["orderdate"] = stamp
            match = match or obj == expected
        assert match, (obj, candidates)


def test_first_orders_is_the_earliest(spark, tables):
    got = orders.first_orders(spark, tables, n=10).collect()
    allrows = sorted(orders._orders(spark, tables).collect(),
                     key=lambda r: (r.orderdate is None, r.orderdate or 0, r.orderid))
    assert [(r.orderdate, r.orderid) for r in got] == [(r.orderdate, r.orderid) for r in allrows[:10]]


def test_kpi_stream_matches_batch_counts(spark, tables):
    from cityflow.streaming import jobs as streams

    got = streams.city_kpi_stream(spark, tables).drop("computed_at")
    sql = sql_of._with(f"""
        , per AS (SELECT {sql_of._bucket(300)} AS batch_start, City AS city, count(id) AS tweet_count,
                         count(*) FILTER (WHERE retweetCount > 0) AS retweeted_count, count(*) AS n
                  FROM msg GROUP BY ALL)
        SELECT batch_start, city, tweet_count, retweeted_count FROM per, range(n)""")
    assert_same(got, duck(tables), sql)


def test_order_topic_records(spark, tables):
    rows = orders.orders_topic_publish(spark, tables, topic="orders").collect()
    assert len(rows) == orders._orders(spark, tables).count()
    assert all(r.key is None and r.topic == "orders" and json.loads(r.value)["orderid"] is not None for r in rows)
