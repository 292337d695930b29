"""Returns: which sale does a cancelled invoice line reverse?"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.functions.dates import strict_timestamp
from cityflow.functions.numbers import integer_text
from cityflow.plans.invoices import INVOICES, is_cancellation
from cityflow.session import use_utc
from cityflow.sources.tables import read_table

PAIR = ["client_id", "stock_code"]
MATCHED = "client_id string, stock_code string, cancelled_at long, cancelled_invoice string, sale_invoice string, sold_at long"


def _take_latest_sales(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match cancellations to sales in rows sorted by pair and time, where sales precede cancellations of the same time.

    ``open_sales`` files the pair's sales by the quantity they have left, the newest
    on top, so only the top sale of each quantity is looked at.
    """
    pair, open_sales, place, last = None, {}, 0, None
    for batch in batches:
        rows = []
        for client, stock, at, cancelled, invoice, quantity in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            if (client, stock) != pair:
                pair, open_sales, place, last = (client, stock), {}, 0, None
            if not cancelled:
                # Lines of one invoice and time share a place; among them the one with the most left goes first.
                place -= (at, invoice) != last
                last = (at, invoice)
                heappush(open_sales.setdefault(quantity, []), (place, at, invoice))
                continue
            found = min(((sales[0][0], -left) for left, sales in open_sales.items() if left >= quantity), default=None)
            sold_at = sale = None
            if found:
                left = -found[1]
                taken = heappop(open_sales[left])
                if not open_sales[left]:
                    del open_sales[left]
                heappush(open_sales.setdefault(left - quantity, []), taken)
                _, sold_at, sale = taken
            rows.append((client, stock, at, invoice, sale, sold_at))
        columns = list(zip(*rows, strict=True)) or [()] * 6
        types = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                         ["client_id", "stock_code", "cancelled_at", "cancelled_invoice", "sale_invoice", "sold_at"])


def match_cancellations(lines: DataFrame) -> DataFrame:
    """One row per cancelled line with the sale it reverses, null if there is none.

    Cancellations choose in order of time, invoice number, then larger quantity
    first. Each takes the latest earlier sale of the same client and product that
    still has its quantity left, so no sale gives back more than it sold. Lines
    without client, product, readable time or quantity match nothing.

    Each choice depends on those before it, so one client's lines of one product
    stay in order in one task. They pass through it as a stream: only the open
    sales are held. Sales of pairs without a cancellation are left out before.
    """
    rows = lines.where(F.col("InvoiceNo").isNotNull()).select(
        F.col("_c0").alias("client_id"), F.col("StockCode").alias("stock_code"),
        F.unix_micros(strict_timestamp("InvoiceDate")).alias("at"), is_cancellation().alias("cancelled"),
        F.col("InvoiceNo").alias("invoice"), integer_text("Quantity").cast("long").alias("quantity"))
    complete = F.col("client_id").isNotNull() & F.col("stock_code").isNotNull() & F.col("at").isNotNull() & F.col("quantity").isNotNull()
    cancelled, usable = rows.where("cancelled"), rows.where(complete)
    returned = usable.where("cancelled").select(*PAIR).distinct()
    size = F.when(F.col("cancelled"), F.abs("quantity")).otherwise(F.col("quantity"))
    ordered = (usable.join(returned, PAIR, "left_semi").select(*PAIR, "at", "cancelled", "invoice", size.alias("quantity"))
               .repartition(*PAIR).sortWithinPartitions(*PAIR, "at", "cancelled", "invoice", F.col("quantity").desc()))
    matched = ordered.mapInArrow(_take_latest_sales, MATCHED)
    unusable = cancelled.where(~complete).select(*PAIR, F.col("at").alias("cancelled_at"), F.col("invoice").alias("cancelled_invoice"),
                                                 F.lit(None).cast("string").alias("sale_invoice"), F.lit(None).cast("long").alias("sold_at"))
    return matched.unionByName(unusable).select("cancelled_invoice", *PAIR, F.timestamp_micros("cancelled_at").alias("cancelled_at"),
                                                "sale_invoice", F.timestamp_micros("sold_at").alias("sold_at"))


def cancellation_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sale behind each cancelled invoice line, to charge returns to the right invoice and day."""
    use_utc(spark)
    return match_cancellations(read_table(spark, tables_dir, INVOICES))
