"""Order reports, checks, loads and exports over typed orders (``shop_orders``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.functions.numbers import MONEY, decimal_text, integer_text, truncated_ratio
from cityflow.schemas import ORDER_FIELDS
from cityflow.session import fresh_path, use_utc
from cityflow.sources.tables import read_table

ORDERS = "shop_orders"


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, ORDERS)


def first_orders(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` earliest orders (nulls last, then by order id), all columns.

    Planned as a top-n: each task keeps ``n`` rows, no global sort.
    """
    o = _orders(spark, tables_dir).select(*ORDER_FIELDS)
    return o.orderBy(F.col("orderdate").asc_nulls_last(), F.col("orderid").asc()).limit(n)


def approx_order_value_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of order value per state."""
    o = _orders(spark, tables_dir).where(F.col("totalprice").isNotNull())
    q = F.percentile_approx("totalprice", [0.5, 0.9], accuracy)
    out = o.groupBy("state").agg(F.count(F.lit(1)).alias("order_count"), q.alias("q"))
    return out.select("state", "order_count", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def revenue_by_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order rows, distinct orders, order value and customers per campaign."""
    o = _orders(spark, tables_dir)
    return o.groupBy("campaignid").agg(
        F.count(F.lit(1)).alias("order_rows"), F.count_distinct("orderid").alias("orders"),
        F.sum("totalprice").alias("order_value"), F.count_distinct("customerid").alias("customers"))


def revenue_by_payment_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order rows, order value and average value per payment type and UTC month."""
    o = _orders(spark, tables_dir).where(F.col("orderdate").isNotNull())
    month = F.trunc(F.to_date("orderdate"), "month")
    out = o.groupBy("paymenttype", month.alias("month")).agg(
        F.count(F.lit(1)).alias("order_rows"), F.sum("totalprice").alias("order_value"),
        F.count("totalprice").alias("__priced"))
    return out.select("paymenttype", "month", "order_rows", "order_value",
                      (F.col("order_value") / F.col("__priced")).alias("avg_value"))


def customer_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: order rows, distinct orders, total value, first and last order."""
    o = _orders(spark, tables_dir)
    return o.groupBy("customerid").agg(
        F.count(F.lit(1)).alias("order_rows"), F.count_distinct("orderid").alias("orders"),
        F.sum("totalprice").alias("total_value"), F.min("orderdate").alias("first_order_at"),
        F.max("orderdate").alias("last_order_at"))


def order_zipcode_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag orders whose zip code, spaces trimmed, is not exactly five ASCII digits."""
    o = _orders(spark, tables_dir)
    ok = F.coalesce(F.trim("zipcode").rlike(r"\A[0-9]{5}\z"), F.lit(False))
    return o.select("orderid", "zipcode", ok.alias("zipcode_ok"))


def order_units_per_line(spark: SparkSession, tables_dir: str, on_zero: str = "default") -> DataFrame:
    """Units per order line as a truncated ratio; a zero divisor gives 0.0 by default."""
    o = _orders(spark, tables_dir)
    return o.select("orderid", truncated_ratio("numunit", "numorderlines", on_zero).alias("units_per_line"))


def order_ten_minute_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label every dated order with its ten-minute window [start, end), without aggregating."""
    o = _orders(spark, tables_dir).where(F.col("orderdate").isNotNull())
    w = F.window("orderdate", "10 minutes")
    return o.select("orderid", "orderdate", w.start.alias("window_start"), w.end.alias("window_end"))


# --- Reconciliation ----------------------------------------------------------------

# Totals that differ by less than this are the same amount of money.
SAME_TOTAL = 0.005


def line_totals(lines: DataFrame) -> DataFrame:
    """Per order id: recorded lines, units and total. Lines equal in every column count once.

    ``units`` and ``total`` are null where no line has a readable value.
    """
    orderid = integer_text("orderid", "bigint")
    return lines.distinct().where(orderid.isNotNull()).groupBy(orderid.alias("orderid")).agg(
        F.count(F.lit(1)).alias("found_lines"), F.sum(integer_text("numunits", "int")).alias("found_units"),
        F.sum(decimal_text("totalprice")).alias("found_total"))


def reconcile(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Every order row with what its lines add up to, and whether that is what the order declares.

    Lines are added up per order first, so orders repeated in the export do not
    multiply them. A null on either side is no match.
    """
    o = orders.select("orderid", "numorderlines", "numunit", "totalprice")
    both = o.join(line_totals(lines), "orderid", "left").withColumn("found_lines", F.coalesce("found_lines", F.lit(0)))
    apart = F.abs(F.col("totalprice").try_cast(MONEY) - F.col("found_total"))
    same = {"lines_match": F.col("numorderlines") == F.col("found_lines"),
            "units_match": F.col("numunit") == F.col("found_units"), "total_match": apart < F.lit(SAME_TOTAL).cast(MONEY)}
    match = {k: F.coalesce(v, F.lit(False)).alias(k) for k, v in same.items()}
    return both.select("orderid", "numorderlines", "found_lines", match["lines_match"], "numunit", "found_units",
                       match["units_match"], "totalprice", F.col("found_total").cast("double").alias("found_total"),
                       match["total_match"])


def order_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the lines, units and total that every order declares against its recorded lines."""
    return reconcile(_orders(spark, tables_dir), read_table(spark, tables_dir, "order_lines"))


# --- Clean load -------------------------------------------------------------------

def split_conflicts(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split orders into (kept, quarantined).

    An order id is kept, once, when all its rows are equal in every column
    (nulls equal to nulls); otherwise every row of that id is quarantined.

    Exact copies collapse map-side in the ``distinct`` (partial aggregation),
    and distinct variants are counted per id with another partial
    aggregation, so an id repeated any number of times never sends its
    copies to a single task. Only the rows of conflicting ids are joined
    back, and adaptive execution splits a skewed id across tasks there.
    """
    rows = orders.select(*ORDER_FIELDS)
    variants = rows.distinct()
    per_id = variants.groupBy("orderid").agg(F.count(F.lit(1)).alias("__variants"))
    kept = variants.join(per_id.where(F.col("__variants") == 1).select("orderid"), "orderid", "left_semi")
    bad_ids = per_id.where(F.col("__variants") > 1).select("orderid")
    quarantined = rows.join(bad_ids, "orderid", "left_semi")
    return kept.select(*ORDER_FIELDS), quarantined.select(*ORDER_FIELDS)


def orders_clean_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per order id, quarantining ids whose rows disagree.

    Writes ``out_dir`` (a fresh folder by default) in one job as two tables,
    ``status=kept`` and ``status=quarantined`` (conflicting rows with their
    orderid), and returns the kept orders read back.
    """
    out_dir = out_dir or fresh_path(spark, "orders_clean_load")
    kept, quarantined = split_conflicts(_orders(spark, tables_dir))
    both = kept.withColumn("status", F.lit("kept")).unionByName(quarantined.withColumn("status", F.lit("quarantined")))
    both.write.mode("overwrite").partitionBy("status").parquet(out_dir)
    from cityflow.schemas import ORDER_SCHEMA
    from cityflow.sources.tables import read_written

    return read_written(spark, f"{out_dir}/status=kept", ORDER_SCHEMA)


# --- Encodings and exports ---------------------------------------------------------

JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"}


def order_json() -> F.Column:
    """The order as one JSON object with the 11 declared keys, nulls kept."""
    return F.to_json(F.struct(*[F.col(c) for c in ORDER_FIELDS]), JSON_OPTIONS)


def orders_json_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order row encoded as a JSON object with the declared eleven fields."""
    o = _orders(spark, tables_dir)
    return o.select("orderid", order_json().alias("value"))


def order_topic_records(orders: DataFrame, topic: str) -> DataFrame:
    """Unkeyed topic records carrying each order as JSON."""
    return orders.select(F.lit(None).cast("string").alias("key"), order_json().alias("value"),
                         F.lit(topic).alias("topic"))


def orders_topic_publish(spark: SparkSession, tables_dir: str, topic: str = "orders",
                         servers: str | None = None) -> DataFrame:
    """Publish every order as an unkeyed JSON record and return the records.

    With ``servers`` they are written to the brokers with producer idempotence,
    3 retries, 3 requests in flight and acks from all replicas. There is no
    transaction, so a task retry may publish twice.
    """
    from cityflow.sinks.topics import publish

    records = order_topic_records(_orders(spark, tables_dir), topic)
    if servers:
        publish(records, servers, idempotent=True)
    return records


def orders_orc_export(spark: SparkSession, tables_dir: str, path: str | None = None, files: int | None = None,
                      dictionary_key_threshold: float = 1.0, direct_columns=("zipcode",)) -> DataFrame:
    """Write the orders as ORC tuned for lookups by order and customer id.

    Bloom filters on ``orderid`` and ``customerid``; each file holds a sorted
    range of order ids. Returns the written files read back.
    """
    from cityflow.sinks.files import orc_lookup_options, write_orc

    path = path or fresh_path(spark, "orders_orc")
    opts = orc_lookup_options(["orderid", "customerid"], dictionary_key_threshold, direct_columns)
    write_orc(_orders(spark, tables_dir).select(*ORDER_FIELDS), path, opts, files=files, sort_within=["orderid"])
    return spark.read.orc(path)
