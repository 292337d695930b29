"""Topic-layout record sources: a message broker, or landed record files.

Both produce Spark's topic source columns (key, value, topic, partition,
offset, timestamp, timestampType), so every job downstream runs unchanged
on a live topic or on a replay of landed records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cityflow.schemas import TOPIC_RECORD_SCHEMA


def broker_source_options(servers: str, topics: list[str] | str, starting_offsets: str = "latest",
                          max_offsets_per_trigger: int | None = None, security_protocol: str | None = None,
                          sasl_mechanism: str | None = None, kerberos_service_name: str | None = None,
                          fail_on_data_loss: bool = True, extra: dict[str, str] | None = None) -> dict[str, str]:
    """Options for ``readStream.format('kafka')``, all as strings.

    ``starting_offsets`` applies to a fresh checkpoint only; on restart the
    stream resumes from its checkpoint. ``max_offsets_per_trigger`` bounds a
    micro-batch so a backlog is processed in steady slices.
    """
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topics if isinstance(topics, str) else ",".join(topics),
        "startingOffsets": starting_offsets,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if max_offsets_per_trigger is not None:
        opts["maxOffsetsPerTrigger"] = str(int(max_offsets_per_trigger))
    if security_protocol:
        opts["kafka.security.protocol"] = security_protocol
    if sasl_mechanism:
        opts["kafka.sasl.mechanism"] = sasl_mechanism
    if kerberos_service_name:
        opts["kafka.sasl.kerberos.service.name"] = kerberos_service_name
    opts.update(extra or {})
    return opts


def broker_record_stream(spark: SparkSession, **options) -> DataFrame:
    """A streaming DataFrame of topic records read from the brokers.

    Needs the Spark Kafka connector on the classpath.
    """
    return spark.readStream.format("kafka").options(**broker_source_options(**options)).load()


def broker_records(spark: SparkSession, servers: str, topics, starting_offsets: str = "earliest",
                   ending_offsets: str = "latest") -> DataFrame:
    """A bounded read of topic records, for audits and backfills."""
    return (spark.read.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", topics if isinstance(topics, str) else ",".join(topics))
            .option("startingOffsets", starting_offsets).option("endingOffsets", ending_offsets).load())


def file_record_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                       fmt: str = "parquet") -> DataFrame:
    """A streaming DataFrame over landed record files (a folder or a glob).

    New files appearing under ``path`` become new micro-batches; the
    checkpoint remembers which files were processed.
    """
    reader = spark.readStream.schema(TOPIC_RECORD_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(path)


def table_stream_path(tables_dir: str, name: str) -> str:
    """Path pattern for streaming one table of a tables folder.

    A file source needs a folder or a glob; the one-character class matches
    the table whether it is stored as a single file or as a folder.
    """
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"
