"""Publishing tables and streams to message topics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def producer_options(servers: str, idempotent: bool = False, retries: int = 3,
                     max_in_flight: int = 3, extra: dict[str, str] | None = None) -> dict[str, str]:
    """Options for the topic sink: acknowledgement by all replicas, and optionally
    producer idempotence with bounded retries and requests in flight.

    Idempotence removes duplicates from a producer's own retries; a failed
    Spark task that is re-run still publishes its records again, so delivery
    stays at-least-once.
    """
    opts = {"kafka.bootstrap.servers": servers, "kafka.acks": "all"}
    if idempotent:
        opts.update({
            "kafka.enable.idempotence": "true",
            "kafka.retries": str(retries),
            "kafka.max.in.flight.requests.per.connection": str(max_in_flight),
        })
    opts.update(extra or {})
    return opts


def topic_records(df: DataFrame, value, topic: str, key=None) -> DataFrame:
    """Shape rows as topic records: (key, value, topic) with text key and value."""
    k = F.lit(None).cast("string") if key is None else (F.col(key) if isinstance(key, str) else key)
    v = F.col(value) if isinstance(value, str) else value
    return df.select(k.cast("string").alias("key"), v.cast("string").alias("value"), F.lit(topic).alias("topic"))


def publish(records: DataFrame, servers: str, idempotent: bool = False, **kwargs) -> None:
    """Write topic records (key, value, topic) to the brokers. Needs the Kafka connector."""
    records.write.format("kafka").options(**producer_options(servers, idempotent, **kwargs)).save()


def publish_stream(records: DataFrame, servers: str, checkpoint: str, idempotent: bool = False, **kwargs):
    """Continuously publish a streaming DataFrame of topic records."""
    return (records.writeStream.format("kafka").options(**producer_options(servers, idempotent, **kwargs))
            .option("checkpointLocation", checkpoint).start())
