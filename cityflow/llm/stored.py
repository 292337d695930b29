"""Intermediate tables on the session's shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cityflow.session import fresh_path


def stored(df: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """``df`` written once and read back: later jobs and lost executors do not compute it again."""
    path = fresh_path(df.sparkSession, label)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
