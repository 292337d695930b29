"""Invoice jobs over daily invoice files (``invoice_lines``, all text).

Numbers arrive as text with padding, blanks, commas and ``3.0``; a line's
amount is ``Quantity * UnitPrice`` read as decimal text after trimming spaces,
multiplied exactly and rounded half-up to 2 decimals, null when either part
is not a number. Invoice numbers starting with ``C`` are cancellations, whose
negative quantities reduce revenue. Invoice times count only in the form
``yyyy-MM-dd HH:mm:ss`` (UTC).

Reports that need both line totals and distinct invoices aggregate twice —
first per (group, invoice), then per group — instead of using distinct
aggregates, so Spark shuffles partial aggregates only and never expands rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.functions.dates import as_of_date, as_of_timestamp, strict_timestamp
from cityflow.functions.numbers import decimal_text, exact_amount, integer_text
from cityflow.session import use_utc
from cityflow.sources.tables import read_table

INVOICES = "invoice_lines"
# Countries whose undiscounted lines are reported.
UNDISCOUNTED_COUNTRIES = ["United Kingdom", "France", "USA"]
# The constant column added to every enriched line.
CONSTANT_VALUE = 50
# Threshold flag: amounts above 15 are flagged with 3, all others with 0.
THRESHOLD, THRESHOLD_HIT = 15, 3
# The last date in a path, as parent folders may be dated too.
FILE_DATE_PATTERN = r"(?s)\A.*(\d{4}-\d{2}-\d{2})"


def _invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, INVOICES)


def line_amount() -> Column:
    """Exact line amount (decimal), rounded half-up to 2 places; null if unreadable."""
    return exact_amount(decimal_text("Quantity"), decimal_text("UnitPrice"), 2)


def is_cancellation() -> Column:
    return F.coalesce(F.col("InvoiceNo").startswith("C"), F.lit(False))


def discount_tier(amount: Column) -> Column:
    """0 below 15, 3 from 15 to 20 inclusive, 4 above 20, null for null."""
    return (F.when(amount < 15, F.lit(0)).when(amount.between(15, 20), F.lit(3))
            .when(amount > 20, F.lit(4)))


def file_date(c: str = "source_file") -> Column:
    """The date named in a daily file's path, such as ``invoices/2025-12-01.csv``."""
    return F.try_to_date(F.regexp_extract(F.col(c), FILE_DATE_PATTERN, 1), "yyyy-MM-dd")


# --- Enrichment -----------------------------------------------------------------

def enrich(invoices: DataFrame, as_of=None) -> DataFrame:
    """Order key, constant, line amount, load time, threshold flag, discount, net amount."""
    amount = line_amount()
    discount = discount_tier(amount)
    return invoices.select(
        F.col("InvoiceNo").alias("invoice_no"),
        F.col("_c0").alias("client_id"),
        integer_text("StockCode", "int", trim=False).alias("stock_code_int"),
        F.lit(CONSTANT_VALUE).alias("constant_value"),
        F.concat_ws("|", "InvoiceNo", "_c0").alias("order_key"),
        amount.cast("double").alias("total_amount"),
        as_of_timestamp(as_of).alias("created_at"),
        F.when(amount > THRESHOLD, F.lit(THRESHOLD_HIT)).otherwise(F.lit(0)).alias("threshold_flag"),
        discount.alias("discount"),
        (amount - discount).cast("double").alias("net_amount"),
        F.col("Country").alias("country"),
    )


def invoice_enrichment(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Every invoice line with order key, constant, amount, load time, flag, discount and net."""
    return enrich(_invoices(spark, tables_dir), as_of)


def undiscounted(enriched: DataFrame, countries=tuple(UNDISCOUNTED_COUNTRIES)) -> DataFrame:
    return enriched.where((F.col("discount") == 0) & F.col("country").isin(*countries))


def invoice_undiscounted(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Enriched lines that earn no discount, from the United Kingdom, France or the USA."""
    inv = _invoices(spark, tables_dir).where(F.col("Country").isin(*UNDISCOUNTED_COUNTRIES))
    return undiscounted(enrich(inv, as_of))


# --- Calendar ---------------------------------------------------------------------

AS_OF_TEXT_FORMAT = "dd/MMMM/yyyy hh:mm:ss"


def calendar(invoices: DataFrame, as_of=None) -> DataFrame:
    """Shifted dates, age, quarter, epoch and formatted text of each line's date."""
    ts = strict_timestamp("InvoiceDate")
    d = F.to_date(ts)
    today = as_of_date(as_of)
    return invoices.select(
        F.col("InvoiceNo").alias("invoice_no"),
        ts.alias("invoice_ts"),
        d.alias("invoice_date"),
        F.add_months(d, 2).alias("plus_2_months"),
        F.date_add(d, 30).alias("plus_30_days"),
        F.date_sub(d, 25).alias("minus_25_days"),
        F.datediff(today, d).alias("age_days"),
        F.quarter(d).alias("quarter"),
        (F.unix_date(d).cast("long") * 86400).alias("epoch_seconds"),
        F.date_format(d, "dd-MM-yyyy").alias("date_text"),
        F.date_format(today, AS_OF_TEXT_FORMAT).alias("as_of_text"),
    )


def invoice_calendar(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Calendar columns for each invoice line; ``as_of`` defaults to the current date."""
    return calendar(_invoices(spark, tables_dir), as_of)


# --- Reports ----------------------------------------------------------------------

def _per_invoice(df: DataFrame, keys: list[str]) -> DataFrame:
    """First aggregation level: one row per ``keys`` and invoice number."""
    return df.groupBy(*keys, "InvoiceNo").agg(
        F.count(F.lit(1)).alias("__lines"), F.sum(line_amount()).alias("__amount"))


def invoice_country_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices, lines and revenue per country, cancellations netted in."""
    per = _per_invoice(_invoices(spark, tables_dir), ["Country"])
    return per.groupBy(F.col("Country").alias("country")).agg(
        F.sum("__lines").cast("long").alias("lines"),
        F.count("InvoiceNo").alias("invoices"),
        F.count(F.when(is_cancellation(), F.col("InvoiceNo"))).alias("cancelled_invoices"),
        F.sum("__amount").cast("double").alias("revenue"))


def invoice_cancellations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client: cancelled invoices, cancelled lines and their amount."""
    inv = _invoices(spark, tables_dir).where(is_cancellation() & F.col("_c0").isNotNull())
    per = _per_invoice(inv, ["_c0"])
    return per.groupBy(F.col("_c0").alias("client_id")).agg(
        F.count("InvoiceNo").alias("cancelled_invoices"),
        F.sum("__lines").cast("long").alias("cancelled_lines"),
        F.sum("__amount").cast("double").alias("cancelled_amount"))


def customer_invoice_recency(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Per client: last invoice date, days since it, invoices and net spend."""
    inv = _invoices(spark, tables_dir).where(F.col("_c0").isNotNull())
    per = inv.groupBy("_c0", "InvoiceNo").agg(
        F.max(F.to_date(strict_timestamp("InvoiceDate"))).alias("__last"),
        F.sum(line_amount()).alias("__amount"))
    out = per.groupBy(F.col("_c0").alias("client_id")).agg(
        F.max("__last").alias("last_invoice_date"),
        F.count(F.when(~is_cancellation(), F.col("InvoiceNo"))).alias("invoices"),
        F.sum("__amount").cast("double").alias("spend"))
    return out.select("client_id", "last_invoice_date",
                      F.datediff(as_of_date(as_of), F.col("last_invoice_date")).alias("recency_days"),
                      "invoices", "spend")


def invoice_discount_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and amounts per country and discount tier."""
    amount = line_amount()
    inv = _invoices(spark, tables_dir).select("Country", amount.alias("__amount"))
    return inv.groupBy(F.col("Country").alias("country"), discount_tier(F.col("__amount")).alias("discount")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("__amount").cast("double").alias("amount"))


def invoice_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per daily file: lines, invoices, revenue and lines with unreadable dates."""
    inv = _invoices(spark, tables_dir).withColumn("__bad_date", strict_timestamp("InvoiceDate").isNull())
    per = inv.groupBy(file_date().alias("file_date"), "InvoiceNo").agg(
        F.count(F.lit(1)).alias("__lines"), F.sum(line_amount()).alias("__amount"),
        F.sum(F.col("__bad_date").cast("int")).alias("__bad"))
    return per.groupBy("file_date").agg(
        F.sum("__lines").cast("long").alias("lines"), F.count("InvoiceNo").alias("invoices"),
        F.sum("__amount").cast("double").alias("revenue"), F.sum("__bad").cast("long").alias("unreadable_dates"))


# --- Loads --------------------------------------------------------------------------

def type_invoice_lines(raw: DataFrame) -> DataFrame:
    """Typed invoice lines: text converted strictly, everything else copied.

    ``raw`` has the invoice text columns plus ``source_file`` naming the
    daily file each line came from.
    """
    return raw.select(
        integer_text("_c0", "bigint").alias("client_id"),
        F.col("InvoiceNo").alias("invoice_no"),
        is_cancellation().alias("cancelled"),
        F.col("StockCode").alias("stock_code"),
        F.col("Description").alias("description"),
        integer_text("Quantity", "int").alias("quantity"),
        strict_timestamp(F.trim("InvoiceDate")).alias("invoice_ts"),
        decimal_text("UnitPrice", "double").alias("unit_price"),
        F.col("Country").alias("country"),
        file_date().alias("file_date"),
    )


def read_daily_files(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """All daily invoice CSV files under ``path`` as one text table.

    Every file is read with its header line skipped and all columns as text,
    named ``columns`` (the invoice columns by default) by position, so files
    are stacked by column position and repeated lines are kept.
    ``source_file`` is each line's file path.
    """
    from pyspark.sql import types as T

    from cityflow.schemas import INVOICE_FIELDS
    from cityflow.sources.files import read_exact_csv

    use_utc(spark)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in (columns or INVOICE_FIELDS)])
    return read_exact_csv(spark, path, schema).withColumn("source_file", F.col("_metadata.file_path"))


def load_daily_files(spark: SparkSession, path: str, out_path: str) -> DataFrame:
    """Load the daily files under ``path`` into one typed Parquet table at ``out_path``."""
    type_invoice_lines(read_daily_files(spark, path)).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)
