"""Clients over time and over all sources: retention by cohort, buying segments, and one profile per customer."""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.functions.dates import strict_timestamp
from cityflow.functions.numbers import integer_text
from cityflow.functions.phones import valid_phone
from cityflow.functions.text import trim_control
from cityflow.operators.grouping import spread_for_iterations
from cityflow.plans.invoices import INVOICES, is_cancellation, line_amount
from cityflow.session import use_utc
from cityflow.sources.tables import read_table, write_and_read


# --- Cohorts --------------------------------------------------------------------------

def cohort_retention(active: DataFrame) -> DataFrame:
    """Clients of each cohort that are active again in each later month.

    ``active`` has the columns client and month (a month's first day); repeats
    change nothing. A client's cohort is the first month. First months are
    aggregated and joined back, so a client with very many rows is no single task.
    """
    months = write_and_read(active.select("client", "month").distinct(), "active-months")
    first = months.groupBy("client").agg(F.min("month").alias("cohort_month"))
    later = F.months_between("month", "cohort_month").cast("int")
    counts = months.join(first, "client").groupBy("cohort_month", later.alias("months_later")).agg(
        F.count(F.lit(1)).alias("clients"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, "cohort_month").select("cohort_month", "months_later", "clients", "cohort_size",
                                                     (F.col("clients") / F.col("cohort_size")).alias("retention"))


def client_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month in which clients first bought, how many of them buy again in each later month."""
    use_utc(spark)
    lines = read_table(spark, tables_dir, INVOICES).where(
        F.col("_c0").isNotNull() & F.col("InvoiceNo").isNotNull() & ~is_cancellation())
    month = F.trunc(F.to_date(strict_timestamp("InvoiceDate")), "month")
    return cohort_retention(lines.select(F.col("_c0").alias("client"), month.alias("month")).where("month is not null"))


# --- Segments ---------------------------------------------------------------------------

def buying_measures(lines: DataFrame) -> DataFrame:
    """Per client: days from the last purchase to the latest of all clients, invoices, and money spent."""
    at = strict_timestamp("InvoiceDate")
    bought = lines.where(F.col("_c0").isNotNull() & F.col("InvoiceNo").isNotNull() & ~is_cancellation() & at.isNotNull())
    # Invoices first, so a client with very many lines is no single task.
    invoices = bought.groupBy(F.col("_c0").alias("client_id"), "InvoiceNo").agg(F.max(F.to_date(at)).alias("day"), F.sum(line_amount()).alias("amount"))
    clients = write_and_read(invoices.groupBy("client_id").agg(
        F.max("day").alias("day"), F.count(F.lit(1)).alias("invoices"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("spend")), "buying-measures")
    latest = clients.agg(F.max("day")).first()[0]
    return clients.select("client_id", F.datediff(F.lit(latest).cast("date"), "day").alias("recency_days"), "invoices", "spend")


def segment_clients(clients: DataFrame, k: int = 4, seeds: int = 5) -> DataFrame:
    """Put clients into ``k`` segments by k-means over recency, invoices and spend.

    Invoices and spend count by their order of magnitude, so a few very large
    clients are no segment of their own, and all three measures weigh the same. Of
    ``seeds`` runs the tightest segments are kept. Fewer different clients than
    ``k`` give fewer segments.
    """
    measures = {"recency_days": F.col("recency_days").cast("double"), "invoices": F.log1p("invoices"),
                "spend": F.signum("spend") * F.log1p(F.abs("spend"))}
    spreads = clients.agg(*[F.stddev_pop(m).alias(name) for name, m in measures.items()]).first()
    if spreads["invoices"] is None:
        return clients.withColumn("segment", F.lit(None).cast("int"))
    scaled = clients.withColumns({f"__{name}": m / F.lit(spreads[name] or 1.0) for name, m in measures.items()})
    points = VectorAssembler(inputCols=[f"__{name}" for name in measures], outputCol="__point").transform(scaled)
    kept = spread_for_iterations(clients.sparkSession, points.select("__point")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        models = [KMeans(k=k, seed=seed, featuresCol="__point", predictionCol="__segment", solver="row").fit(kept) for seed in range(1, seeds + 1)]
        best = min(models, key=lambda model: model.summary.trainingCost)
    finally:
        kept.unpersist()
    return best.transform(points).select(*clients.columns, (F.col("__segment") + 1).alias("segment"))


def customer_segments(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Segments of clients by how recently, how often and for how much they buy."""
    use_utc(spark)
    return segment_clients(buying_measures(read_table(spark, tables_dir, INVOICES)), k)


# --- Profiles ---------------------------------------------------------------------------

def order_profile(orders: DataFrame) -> DataFrame:
    """Per customer: distinct orders, their value and the latest one."""
    per_order = orders.groupBy("customerid", "orderid").agg(F.sum("totalprice").alias("value"), F.max("orderdate").alias("at"))
    return per_order.groupBy("customerid").agg(F.count("orderid").alias("orders"), F.sum("value").alias("order_value"),
                                               F.max("at").alias("last_order_at"))


def invoice_profile(lines: DataFrame) -> DataFrame:
    """Per customer: distinct invoices without cancellations, and the amount spent, cancellations taken off."""
    customer = integer_text("_c0", "bigint")
    per_invoice = lines.where(customer.isNotNull()).groupBy(customer.alias("customerid"), "InvoiceNo").agg(
        F.sum(line_amount()).alias("amount"))
    return per_invoice.groupBy("customerid").agg(
        F.count(F.when(~is_cancellation(), F.col("InvoiceNo"))).alias("invoices"),
        F.sum("amount").cast("double").alias("invoice_spend"))


def contact_profile(contacts: DataFrame) -> DataFrame:
    """Per customer: the valid phone number that was updated last, ties going to the greatest contact id."""
    number = F.when(valid_phone("phone_number"), trim_control("phone_number"))
    return contacts.groupBy("customerid").agg(
        F.max(F.when(number.isNotNull(), F.struct("updated_at", "contactid", number.alias("number")))).alias("last")).select(
        "customerid", F.col("last.number").alias("phone_number"))


def customer_profiles(orders: DataFrame, lines: DataFrame, contacts: DataFrame) -> DataFrame:
    """One row per customer of any of the three sources.

    Each source is brought down to one row per customer first; the rows are then
    stacked and merged, which keeps customers that only one source knows.
    """
    parts = [order_profile(orders), invoice_profile(lines), contact_profile(contacts)]
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    values = [c for c in every.columns if c != "customerid"]
    merged = every.where(F.col("customerid").isNotNull()).groupBy("customerid").agg(*[F.max(c).alias(c) for c in values])
    return merged.fillna(0, ["orders", "invoices"]).select(
        "customerid", "orders", "order_value", "last_order_at", "invoices", "invoice_spend", "phone_number")


def customer_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each customer ordered and spent, and the phone number to reach them on."""
    use_utc(spark)
    return customer_profiles(*[read_table(spark, tables_dir, t) for t in ("shop_orders", INVOICES, "contacts")])
