"""Parquet tables stored one file (or folder) per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``.

    Parquet keeps the scan columnar: later ``select`` and ``where`` calls are
    pruned and pushed into the reader by the optimizer.
    """
    return spark.read.parquet(table_path(tables_dir, name))


def read_written(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read back a Parquet table a job wrote, with its known schema.

    A job whose input was empty may leave a folder without data files, or no
    folder at all; both read as an empty table instead of failing.
    """
    from pyspark.errors import AnalysisException

    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def write_and_read(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the work folder and read back.

    Later jobs and lost executors do not compute it again, and Spark knows its size.
    """
    from cityflow.session import fresh_path

    path = fresh_path(df.sparkSession, label)
    df.write.parquet(path)
    return read_written(df.sparkSession, path, df.schema)
