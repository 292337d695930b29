"""Run one job from the command line and write its result as Parquet.

    python -m cityflow <job> <tables_dir> <output_path> [--mode overwrite]
    spark-submit --py-files cityflow.zip -m cityflow ...   (or the file path)

``<job>`` is a job function name from ``cityflow.plans`` or
``cityflow.streaming.jobs`` (for example ``city_kpis_by_city``,
``sales_report``, ``city_kpi_upsert``); ``python -m cityflow --list`` prints
them. The session comes from ``SparkSession.builder.getOrCreate()``, so
cluster settings are given to spark-submit as usual.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

MODULES = ["cityflow.plans.messages", "cityflow.plans.records", "cityflow.plans.geo", "cityflow.plans.sales",
           "cityflow.plans.orders", "cityflow.plans.invoices", "cityflow.plans.cleaning", "cityflow.plans.text",
           "cityflow.plans.models", "cityflow.plans.clients", "cityflow.plans.recommendations",
           "cityflow.streaming.jobs"]


def jobs() -> dict:
    """Job functions: public functions whose first two parameters are (spark, tables_dir)."""
    found = {}
    for name in MODULES:
        mod = importlib.import_module(name)
        for fname, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != name or fname.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params]
            rest_have_defaults = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if names[:2] == ["spark", "tables_dir"] and rest_have_defaults:
                found[fname] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cityflow", description="Run a cityflow job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--mode", default="errorifexists", choices=["overwrite", "errorifexists", "append"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.tables_dir or not args.output:
        parser.error("give a known job, the tables folder and the output path")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"cityflow-{args.job}").getOrCreate()
    available[args.job](spark, args.tables_dir).write.mode(args.mode).parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
