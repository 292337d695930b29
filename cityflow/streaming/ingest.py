"""Streaming ingest: forward messages located in a town's box to an outgoing topic.

Each arriving message whose coordinates fall inside the box (edges
included) becomes an outgoing record keyed by the box's town, with the
original message text as its value. The box table is static and small
(its size is checked before it is broadcast); the stream is joined to it
record by record, without shuffling the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cityflow.functions.messages import COORDINATE_FIELDS, messages
from cityflow.operators.geo import points_in_boxes, valid_boxes


def located_records(records: DataFrame, boxes: DataFrame, topic: str) -> DataFrame:
    """Outgoing topic records (key = town, value = message text, topic) for messages inside ``boxes``."""
    m = messages(records, fields=[], extra=COORDINATE_FIELDS, keep=["value"])
    b = valid_boxes(boxes).select("town", "west", "south", "east", "north")
    hits = points_in_boxes(m, b)
    return hits.select(F.col("town").alias("key"), F.col("value").cast("string").alias("value"),
                       F.lit(topic).alias("topic"))


def start_ingest(records: DataFrame, boxes: DataFrame, topic: str, checkpoint: str, write=None,
                 servers: str | None = None, trigger_seconds: int = 60,
                 available_now: bool = False) -> StreamingQuery:
    """Start forwarding located messages.

    With ``servers`` the records go to the brokers (acknowledged by all
    replicas); otherwise ``write`` receives each micro-batch's records.
    """
    out = located_records(records, boxes, topic)
    if servers:
        from cityflow.sinks.topics import producer_options

        w = (out.writeStream.format("kafka").options(**producer_options(servers))
             .option("checkpointLocation", checkpoint))
    else:
        w = out.writeStream.foreachBatch(lambda df, _: write(df)).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=f"{trigger_seconds} seconds")
    return w.start()
