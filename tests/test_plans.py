"""Physical-plan checks: native expressions only, pruned scans, no all-pairs joins."""

from __future__ import annotations

import pytest

from cityflow.plans import  invoices, messages, records, text

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_record_scan_reads_only_the_value(spark, sf001):
    plan = executed_plan(messages.city_kpis_by_city(spark, sf001))
    assert "ReadSchema: struct<value:binary>" in plan
    # One parse for the wanted fields, not repeated inside filters; the others check odd records only.
    assert plan.count("from_json(StructField(id,StringType") == 1, plan
