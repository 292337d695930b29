"""Order checks, cohorts and customer profiles: their SQL over whole tables, and cases made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from cityflow.plans import clients, orders
from cityflow.plans import report_sql as sql_of
from cityflow.schemas import ORDER_LINE_FIELDS
from tests.compare import assert_same
from tests.conftest import data_root, duck

REPORTS = {
    "client_cohort_retention": (clients.client_cohort_retention, sql_of.CLIENT_COHORT_RETENTION_SQL),
    "customer_profile": (clients.customer_profile, sql_of.CUSTOMER_PROFILE_SQL),
    "order_reconciliation": (orders.order_reconciliation, sql_of.ORDER_RECONCILIATION_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REPORTS))
def test_matches_report_sql(spark, name, folder):
    tables = str(data_root() / folder)
    job, sql = REPORTS[name]
    assert_same(job(spark, tables), duck(tables), sql)


def test_everyone_is_active_in_the_first_month(spark):
    month = lambda m: dt.date(2025 + m // 12, m % 12 + 1, 1)
    rows = [("a", month(10)), ("a", month(13)), ("b", month(10)), ("b", month(10)), ("c", month(13)), ("a", month(11))]
    got = clients.cohort_retention(spark.createDataFrame(rows, "client string, month date")).collect()
    assert {tuple(r) for r in got} == {(month(10), 0, 2, 2, 1.0), (month(10), 1, 1, 2, 0.5), (month(10), 3, 1, 2, 0.5),
                                       (month(13), 0, 1, 1, 1.0)}
    assert all(r.clients == r.cohort_size for r in got if r.months_later == 0)


def test_repeated_orders_missing_lines_and_null_totals(spark):
    declared = spark.createDataFrame(
        [(1, 2, 5, 10.0), (1, 2, 5, 10.0), (2, 0, None, None), (3, 1, 1, 2.5), (4, 1, 3, 0.1), (5, 1, 1, 1.005)],
        "orderid long, numorderlines int, numunit int, totalprice double")
    line = lambda n, order, units, total: (str(n), order, "p", None, None, None, units, total)
    lines = spark.createDataFrame(
        [line(1, " 1", "2", "4"), line(1, " 1", "2", "4"), line(2, "+01", "3", "6.004999"), line(3, "3", "n/a", ""),
         line(4, "4", "3", "0.105"), line(5, "5", "1", "1"), line(6, "x", "1", "1"), line(7, None, "1", "1")],
        ", ".join(f"{c} string" for c in ORDER_LINE_FIELDS))
    got = sorted(tuple(r) for r in orders.reconcile(declared, lines).collect())
    assert got == [(1, 2, 2, True, 5, 5, True, 10.0, 10.004999, True)] * 2 + [
        (2, 0, 0, True, None, None, False, None, None, False), (3, 1, 1, True, 1, None, False, 2.5, None, False),
        (4, 1, 1, True, 3, 3, True, 0.1, 0.105, False), (5, 1, 1, True, 1, 1, True, 1.005, 1.0, False)]


def test_profiles_keep_customers_of_a_single_source(spark):
    at = lambda day: dt.datetime(2026, 1, day)
    bought = spark.createDataFrame([(1, 7, 2.0, at(1)), (1, 7, 2.0, at(1)), (1, 8, None, None)],
                                   "customerid long, orderid long, totalprice double, orderdate timestamp")
    lines = spark.createDataFrame([(" 2", "5", "3", "1.005"), ("+2", "C5", "-1", "1"), ("x", "6", "1", "1"), (None, "7", "1", "1")],
                                  "_c0 string, InvoiceNo string, Quantity string, UnitPrice string")
    # Phone numbers made up for the test.
    phones = [(1, 3, "0111111111", at(2)), (2, 3, "\t0222222222 ", at(3)), (4, 3, "0333333333\n", at(3)), (5, 3, "12", at(9)),
              (6, 4, None, at(1))]
    contacts = spark.createDataFrame(phones, "contactid long, customerid long, phone_number string, updated_at timestamp")
    got = sorted(tuple(r) for r in clients.customer_profiles(bought, lines, contacts).collect())
    assert got == [(1, 2, 4.0, at(1), 0, None, None), (2, 0, None, None, 1, 2.02, None),
                   (3, 0, None, None, 0, None, "0333333333"), (4, 0, None, None, 0, None, None)]
