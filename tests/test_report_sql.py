"""Every report with an exact definition matches its SQL statement.

Runs each Spark job on the 0.01 scale tables and on the small table set with
nulls, repeated rows and repeated keys, and compares the rows (as a
multiset) with that statement run by DuckDB on the same files.
"""

from __future__ import annotations

import pytest

from cityflow.plans import  invoices, records, text
from cityflow.plans import report_sql as sql_of
from tests.compare import assert_same
from tests.conftest import duck


def test_order_quarantine_holds_every_row_of_conflicting_ids(spark, odd):
    import glob

    from cityflow.plans.orders import orders_clean_load
    from cityflow.session import fresh_path

    out = fresh_path(spark, "clean-load-test")
    kept = orders_clean_load(spark, odd, out_dir=out)
    quarantined = spark.read.parquet(f"{out}/status=quarantined")
    con = duck(odd)
    want = con.sql("""
        WITH bad AS (SELECT orderid FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY orderid HAVING count(*) > 1)
        SELECT count(*), count(DISTINCT orderid) FROM shop_orders WHERE orderid IN (SELECT orderid FROM bad)""").fetchall()[0]
    assert (quarantined.count(), quarantined.select("orderid").distinct().count()) == want
    assert want[1] > 0
    assert kept.join(quarantined, "orderid", "left_semi").count() == 0
    assert glob.glob(f"{out}/status=kept/*.parquet")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_record_quality_by_day(spark, folder):
    from tests.conftest import data_root

    tables = str(data_root() / folder)
    assert_same(records.record_quality_by_day(spark, tables), duck(tables), sql_of.RECORD_QUALITY_BY_DAY_SQL)
