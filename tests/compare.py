"""Order-insensitive comparison of Spark and DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, bytes | bytearray):
        return bytes(v)
    return v


def rows_multiset(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def assert_same(spark_df, con, sql: str) -> None:
    got_cols = spark_df.columns
    rel = con.sql(sql)
    want_cols = rel.columns
    assert [c.lower() for c in got_cols] == [c.lower() for c in want_cols], (got_cols, want_cols)
    got = rows_multiset(spark_df.collect())
    want = rows_multiset(rel.fetchall())
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"rows differ: {sum(got.values())} vs {sum(want.values())}\n"
                             f"only in Spark: {extra}\nonly in the SQL statement: {missing}")
