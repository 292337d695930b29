"""Appending tables to relational databases over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame


def jdbc_options(url: str, table: str, user: str | None = None, password: str | None = None,
                 driver: str | None = None, batch_size: int = 1000,
                 isolation_level: str = "READ_COMMITTED") -> dict[str, str]:
    opts = {"url": url, "dbtable": table, "batchsize": str(batch_size), "isolationLevel": isolation_level}
    if user is not None:
        opts["user"] = user
    if password is not None:
        opts["password"] = password
    if driver:
        opts["driver"] = driver
    return opts


def jdbc_append(df: DataFrame, url: str, table: str, connections: int | None = None, **kwargs) -> None:
    """Append ``df`` to ``table``; each task writes its rows over its own connection.

    ``connections`` caps the number of concurrent connections (by coalescing
    the rows into that many tasks) so a large cluster cannot overload the
    database.
    """
    out = df.coalesce(connections) if connections else df
    out.write.format("jdbc").options(**jdbc_options(url, table, **kwargs)).mode("append").save()


def jdbc_append_writer(url: str, table: str, **kwargs):
    """A batch writer for streaming jobs that appends each batch over JDBC."""
    def write(df: DataFrame) -> None:
        jdbc_append(df, url, table, **kwargs)
    return write


def jdbc_read(spark, url: str, table: str, **kwargs) -> DataFrame:
    return spark.read.format("jdbc").options(**jdbc_options(url, table, **kwargs)).load()
