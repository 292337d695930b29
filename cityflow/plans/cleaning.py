"""Data-quality jobs for the product catalogue, contacts and text columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.functions.phones import register_valid_phone, valid_phone
from cityflow.functions.text import trim_control
from cityflow.schemas import PRODUCT_FIELDS
from cityflow.session import use_utc
from cityflow.sources.tables import read_table

PRODUCTS, CONTACTS, LINES = "products", "contacts", "order_lines"
FIVE_DIGITS = "[0-9]{5}"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, name)


# --- Products ---------------------------------------------------------------------

def clean_id_filter(c: str = "PRODUCTID"):
    """The trimmed id equals the first five-digit run in it (or is empty when none)."""
    return F.col(c).isNotNull() & (F.trim(F.col(c)) == F.regexp_extract(F.col(c), FIVE_DIGITS, 0))


def no_five_digit_run(c: str = "PRODUCTID"):
    """The id holds no five consecutive ASCII digits anywhere."""
    return F.col(c).isNotNull() & ~F.col(c).rlike(FIVE_DIGITS)


def product_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group substring, group-name length, id-and-stock key and lower-case group code
    for products with a clean five-digit id."""
    p = _table(spark, tables_dir, PRODUCTS).where(clean_id_filter())
    return p.select(
        F.col("PRODUCTID").alias("productid"),
        F.substring("PRODUCTGROUPNAME", 2, 2).alias("group_part"),
        F.length("PRODUCTGROUPNAME").alias("group_name_length"),
        F.concat_ws("|", "PRODUCTID", "INSTOCKFLAG").alias("id_stock_key"),
        F.lower("PRODUCTGROUPCODE").alias("group_code_lower"),
    )


def product_ids_without_five_digits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products whose id contains no run of five digits anywhere."""
    return _table(spark, tables_dir, PRODUCTS).where(no_five_digit_run()).select(*PRODUCT_FIELDS)


def product_catalog_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product ids that are missing, not five digits, or carried by disagreeing rows.

    Distinct rows are counted by grouping on all six columns first (nulls
    equal) and then per trimmed id; both steps combine partial aggregates.
    """
    p = _table(spark, tables_dir, PRODUCTS)
    per_row = p.groupBy(*PRODUCT_FIELDS).agg(F.count(F.lit(1)).alias("__n"))
    per_id = per_row.groupBy(F.trim("PRODUCTID").alias("productid")).agg(
        F.sum("__n").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    well_formed = F.coalesce(F.col("productid").rlike(r"\A[0-9]{5}\z"), F.lit(False))
    out = per_id.select("productid", "rows", "distinct_rows", well_formed.alias("well_formed"),
                        (F.col("distinct_rows") > 1).alias("conflicting"))
    return out.where(F.col("productid").isNull() | ~F.col("well_formed") | F.col("conflicting"))


# --- Contacts -----------------------------------------------------------------------

def phone_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag each contact's phone as valid when it is '0' followed by exactly nine digits."""
    c = _table(spark, tables_dir, CONTACTS)
    return c.select("contactid", "phone_number", valid_phone("phone_number").alias("valid"))


PHONE_SQL = "SELECT contactid, valid_phone(phone_number) AS valid_phone FROM {view}"


def phone_validation_sql(spark: SparkSession, tables_dir: str, view: str = "contacts_view") -> DataFrame:
    """Register ``valid_phone`` as a session SQL function and apply it through SQL."""
    register_valid_phone(spark)
    _table(spark, tables_dir, CONTACTS).createOrReplaceTempView(view)
    return spark.sql(PHONE_SQL.format(view=view))


def contact_phone_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country: contacts with a valid, invalid or missing phone, and distinct customers."""
    c = _table(spark, tables_dir, CONTACTS)
    trimmed = trim_control("phone_number")
    missing = F.col("phone_number").isNull() | (trimmed == "")
    valid = valid_phone("phone_number")
    return c.groupBy("country").agg(
        F.count(F.lit(1)).alias("contacts"),
        F.count(F.when(valid, 1)).alias("valid_phones"),
        F.count(F.when(~valid & ~missing, 1)).alias("invalid_phones"),
        F.count(F.when(missing, 1)).alias("missing_phones"),
        F.count_distinct("customerid").alias("customers"))


# --- Integer repair -------------------------------------------------------------------

def repair_integer(df: DataFrame, column: str) -> DataFrame:
    """Add ``<column>_int`` (0 when unreadable) and ``<column>_defaulted``.

    Readable means exactly an optional sign and ASCII digits, no spaces,
    within 32 bits.
    """
    value = F.when(F.col(column).rlike(r"\A[+-]?[0-9]+\z"), F.col(column).try_cast("int"))
    return df.withColumn(f"{column}_int", F.coalesce(value, F.lit(0))).withColumn(
        f"{column}_defaulted", value.isNull())


def repair_integers(df: DataFrame, columns: list[str]) -> DataFrame:
    """:func:`repair_integer` for several text columns of one table."""
    for c in columns:
        df = repair_integer(df, c)
    return df


def trimmed_lengths(df: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``<column>_trimmed_length``: code points after trimming U+0000..U+0020."""
    return df.withColumns({f"{c}_trimmed_length": F.length(trim_control(c)) for c in columns})


def ratio_columns(df: DataFrame, pairs: dict[str, tuple[str, str]], on_zero: str = "default") -> DataFrame:
    """Add truncated ratio columns ``{name: (numerator, denominator)}``.

    ``on_zero='default'`` gives 0.0 for a zero divisor; ``'raise'`` fails the job.
    """
    from cityflow.functions.numbers import truncated_ratio

    return df.withColumns({name: truncated_ratio(n, d, on_zero) for name, (n, d) in pairs.items()})


def repair_integer_columns(spark: SparkSession, tables_dir: str, column: str = "numunits") -> DataFrame:
    """Turn the order lines' unit counts into integers, defaulting unreadable text to 0."""
    ln = _table(spark, tables_dir, LINES).select("orderlineid", column)
    return repair_integer(ln, column)
