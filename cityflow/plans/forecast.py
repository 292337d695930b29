"""Forecasts of daily revenue from trend and weekday.

A country's revenue on a day is taken as ``level[weekday] * (1 + growth * days)``.
Each weekday's days lie on a straight line then, so levels and growth follow from
one regression per country and weekday, which Spark's aggregates give in one pass.
Both are drawn towards "no growth" and "all weekdays alike" as far as the days
scatter around those lines: pure noise is not carried into the future.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.functions.dates import strict_timestamp
from cityflow.functions.numbers import decimal_text, double_amount
from cityflow.plans.invoices import INVOICES
from cityflow.session import use_utc
from cityflow.sources.tables import read_table, write_and_read

DAYS_AHEAD = 14
SCHEMA = "country string, day date, forecast double"


def ratio(a: Column, b: Column, default: float = 0.0) -> Column:
    """``a / b``, or ``default`` where b is zero or either is missing."""
    return F.coalesce(F.try_divide(a, b), F.lit(default))


def signal_share(noise: Column, size: Column) -> Column:
    """The share of a squared size that noise does not explain, between 0 and 1."""
    return F.greatest(F.lit(0.0), 1 - ratio(noise, size, 1.0))


def forecast_revenue(daily: DataFrame, last: dt.date, days_ahead: int = DAYS_AHEAD) -> DataFrame:
    """Expected revenue of each country for the ``days_ahead`` days after ``last``.

    ``daily`` has one row per country, day and part of its revenue; days without
    rows since the country's first day count as 0. A trend needs three weeks of
    days. A weekday that a country has not seen yet gets the average day.
    """
    idle = daily.groupBy("country").agg(F.min("day").alias("first")).select(
        "country", F.explode(F.sequence("first", F.lit(last))).alias("day"), F.lit(0.0).alias("revenue"))
    days = daily.select("country", "day", "revenue").union(idle).groupBy("country", "day").agg(F.sum("revenue").alias("y"))
    days = days.withColumns({"t": F.datediff("day", F.lit(last)).cast("double"), "weekday": F.weekday("day")})

    lines = days.groupBy("country", "weekday").agg(
        F.count(F.lit(1)).alias("n"), F.avg("y").alias("mean"), F.avg("t").alias("middle"),
        F.regr_slope("y", "t").alias("slope"), F.regr_sxx("y", "t").alias("sxx"), F.regr_syy("y", "t").alias("syy"))
    # Variance of a single day around its weekday's line.
    lines = lines.withColumn("scatter", F.when(F.col("n") > 2, F.greatest(
        F.lit(0.0), F.col("syy") - F.col("slope") * F.col("slope") * F.col("sxx")) / (F.col("n") - 2)))

    trended = F.col("scatter").isNotNull()
    total = lines.groupBy("country").agg(
        (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("average"),
        (F.sum(F.col("n") * F.col("middle")) / F.sum("n")).alias("origin"),
        F.sum(F.when(trended, F.col("slope"))).alias("slopes"),
        F.sum(F.when(trended, F.col("scatter") / F.col("sxx"))).alias("slope_noise"),
        F.sum(F.when(trended, F.col("mean") - F.col("slope") * F.col("middle"))).alias("ends"),
        F.avg(F.col("scatter") / F.col("n")).alias("level_noise"),
        F.collect_list(F.struct("weekday", "mean", "middle")).alias("weekdays"))  # seven at most
    level = F.col("ends") + F.col("slopes") * F.col("origin")
    growth = F.when(level > 0, ratio(F.col("slopes"), level) * signal_share(F.col("slope_noise"), F.col("slopes") * F.col("slopes")))
    total = total.withColumn("growth", F.coalesce(growth, F.lit(0.0)))

    def factor(t: Column) -> Column:
        return F.greatest(F.lit(0.0), 1 + F.col("growth") * (t - F.col("origin")))

    levels = F.transform("weekdays", lambda w: F.struct(w["weekday"].alias("weekday"), F.coalesce(
        F.try_divide(w["mean"], factor(w["middle"])), w["mean"]).alias("level")))
    total = total.withColumn("levels", levels)
    spread = F.aggregate("levels", F.lit(0.0), lambda s, w: s + F.pow(w["level"] - F.col("average"), F.lit(2.0))) / F.size("levels")
    total = total.withColumns({"by_weekday": F.map_from_entries("levels"), "told_apart": signal_share(F.col("level_noise"), spread)})

    ahead = total.withColumn("t", F.explode(F.sequence(F.lit(1), F.lit(days_ahead)))).withColumn("day", F.date_add(F.lit(last), F.col("t")))
    own = F.coalesce(F.try_element_at("by_weekday", F.weekday("day")), F.col("average"))
    expected = (F.col("average") + F.col("told_apart") * (own - F.col("average"))) * factor(F.col("t"))
    return ahead.select("country", "day", expected.alias("forecast"))


def sales_forecast(spark: SparkSession, tables_dir: str, days_ahead: int = DAYS_AHEAD) -> DataFrame:
    """Each country's daily revenue for the two weeks after the last invoice, cancellations taken off."""
    use_utc(spark)
    revenue = double_amount(decimal_text("Quantity"), decimal_text("UnitPrice"))
    lines = read_table(spark, tables_dir, INVOICES).select(
        F.col("Country").alias("country"), F.to_date(strict_timestamp("InvoiceDate")).alias("day"), revenue.alias("revenue"))
    daily = write_and_read(lines.where("day is not null and revenue is not null").groupBy("country", "day").agg(
        F.sum("revenue").alias("revenue")), "daily-revenue")
    last = daily.agg(F.max("day")).first()[0]
    return forecast_revenue(daily, last, days_ahead) if last else spark.createDataFrame([], SCHEMA)
