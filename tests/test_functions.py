"""Edge cases of the column expressions, on rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cityflow.functions.dates import epoch_bucket, strict_timestamp, utc_date
from cityflow.functions.numbers import decimal_text, exact_amount, integer_text, truncated_ratio
from cityflow.functions.phones import register_valid_phone, valid_phone
from cityflow.functions.text import (capitalize_first, count_suffix, split_single_space, trim_control,
                                     white_space_words)
from cityflow.plans.cleaning import clean_id_filter, no_five_digit_run, repair_integer
from cityflow.plans.invoices import calendar, discount_tier


def one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_phone_validation_cases(spark):
    # Made-up phone numbers for the test.
    cases = {"0612345678": True, " 0612345678\n": True, "0655512034": True, "+33612345678": False,
             "06123O5678": False, "06123456789": False, "": False, None: False, "06 12 34 56 78": False,
             "０６１２３４５６７８": False, "\t0655598107\n": True, "061234567": False}
    df = one_col(spark, list(cases)).select("v", valid_phone("v").alias("ok"))
    got = {r.v: r.ok for r in df.collect()}
    assert got == cases


def test_phone_sql_function(spark):
    register_valid_phone(spark, "valid_phone")
    rows = spark.sql("SELECT valid_phone(' 0612345678 ') a, valid_phone(NULL) b, valid_phone('+33612345678') c").first()
    assert (rows.a, rows.b, rows.c) == (True, False, False)


def test_integer_repair(spark):
    cases = {"15": (15, False), "+7": (7, False), "-3": (-3, False), " 15 ": (0, True), "1.5": (0, True),
             "2147483648": (0, True), "": (0, True), "n/a": (0, True), None: (0, True)}
    df = repair_integer(one_col(spark, list(cases)), "v")
    got = {r.v: (r.v_int, r.v_defaulted) for r in df.collect()}
    assert got == cases


def test_text_numbers(spark):
    df = one_col(spark, [" 3", "3.0", "3,5", "", None, "-2.50", "abc", "99999999999999999999"])
    rows = df.select("v", integer_text("v").alias("i"), decimal_text("v").cast("double").alias("d")).collect()
    got = {r.v: (r.i, r.d) for r in rows}
    assert got[" 3"] == (3, 3.0)
    assert got["3.0"] == (None, 3.0)
    assert got["3,5"] == (None, None)
    assert got[""] == (None, None)
    assert got[None] == (None, None)
    assert got["-2.50"] == (None, -2.5)
    assert got["99999999999999999999"] == (None, 1e20)


def test_exact_amount_rounds_half_up(spark):
    df = spark.createDataFrame([("1.005", "1"), ("-1.005", "1"), ("10.40", "1"), ("2", "0.125"),
                                ("1", "12345678901.505")], "q string, p string")
    got = [r.a for r in df.select(exact_amount(decimal_text("q"), decimal_text("p"), 2).cast("double").alias("a")).collect()]
    assert got == [1.01, -1.01, 10.4, 0.25, 12345678901.51]


def test_amounts_of_many_digits_are_rounded_once(spark):
    from decimal import ROUND_HALF_UP, Decimal, getcontext

    getcontext().prec = 90
    factors = ["1", "0.0004999999", "-0.0005", "0.000499999999", "0.999999999999", "-123456789012.123456789012", "3.000000000001",
               "0", "98765432109876543210.5", "0.000000000001", "1000.0005"]
    df = spark.createDataFrame([(a, b) for a in factors for b in factors], "q string, p string")
    for r in df.select("q", "p", exact_amount(decimal_text("q"), decimal_text("p"), 3).alias("a")).collect():
        want = (Decimal(r.q) * Decimal(r.p)).quantize(Decimal("0.001"), ROUND_HALF_UP)
        assert r.a == want or abs(want) >= Decimal(10) ** 24, (r.q, r.p, r.a, want)


def test_truncated_ratio(spark):
    df = spark.createDataFrame([(10, 2), (20, 2), (20, 8), (-7, 2), (12, 0), (None, 3), (3, None)], "a int, b int")
    got = [r.x for r in df.select(truncated_ratio("a", "b").alias("x")).collect()]
    assert got == [5.0, 10.0, 2.0, -3.0, 0.0, None, None]


def test_truncated_ratio_can_fail(spark):
    import pytest

    df = spark.createDataFrame([(20, 0)], "a int, b int")
    with pytest.raises(Exception):
        df.select(truncated_ratio("a", "b", on_zero="raise")).collect()


def test_trim_control_and_length(spark):
    df = one_col(spark, ["deux lignes, un café", "", "\ta ", "crème brûlée", None, "  x  "])
    got = [r.n for r in df.select(F.length(trim_control("v")).alias("n")).collect()]
    # A no-break space is not trimmed: only U+0000..U+0020 are.
    assert got == [20, 0, 1, 12, None, 3]


def test_single_space_tokens(spark):
    df = one_col(spark, ["a  b ", "", "  ", " a", "x\ty z"])
    got = [r.t for r in df.select(split_single_space("v").alias("t")).collect()]
    assert got == [["a", "", "b"], [""], [], ["", "a"], ["x\ty", "z"]]


def test_white_space_words(spark):
    df = one_col(spark, [" Ba  ba\tbä #x 　y ", "", None])
    got = [r.w for r in df.select(white_space_words("v").alias("w")).collect()]
    assert got == [["Ba", "ba", "bä", "#x", "y"], [], None]


def test_capitalize_and_suffix(spark):
    df = spark.createDataFrame([(["ab cD", "", "élan", "rides"],)], "t array<string>")
    r = df.select(F.transform("t", capitalize_first).alias("c"), count_suffix("t", "s").alias("n")).first()
    assert r.c == ["Ab cD", "", "Élan", "Rides"]
    assert r.n == 1


def test_product_id_filters(spark):
    ids = ["12345", " 12345 ", "123456", "1234", "", None]
    df = spark.createDataFrame([(i,) for i in ids], "PRODUCTID string")
    kept = [r.PRODUCTID for r in df.where(clean_id_filter()).collect()]
    assert kept == ["12345", " 12345 ", ""]
    none = [r.PRODUCTID for r in df.where(no_five_digit_run()).collect()]
    assert none == ["1234", ""]


def test_discount_tiers_and_threshold(spark):
    df = spark.createDataFrame([(x,) for x in [-5.0, 14.99, 15.0, 20.0, 20.01, None]], "a double")
    got = [r.d for r in df.select(discount_tier(F.col("a")).alias("d")).collect()]
    assert got == [0, 0, 3, 3, 4, None]


def test_calendar_columns(spark):
    df = spark.createDataFrame([("X1", "2010-12-06 00:00:00"), ("X2", "12/6/2010 8:26"), ("X3", None)],
                               "InvoiceNo string, InvoiceDate string")
    rows = {r.invoice_no: r for r in calendar(df, as_of="2011-01-01").collect()}
    r = rows["X1"]
    assert r.invoice_date == dt.date(2010, 12, 6)
    assert (r.plus_2_months, r.plus_30_days, r.minus_25_days) == (dt.date(2011, 2, 6), dt.date(2011, 1, 5),
                                                                    dt.date(2010, 11, 11))
    assert (r.age_days, r.quarter, r.epoch_seconds, r.date_text) == (26, 4, 1291593600, "06-12-2010")
    assert rows["X2"].invoice_date is None and rows["X2"].age_days is None
    text = calendar(df, as_of="2010-12-06").first().as_of_text
    assert text == "06/December/2010 12:00:00"
    feb = spark.createDataFrame([("F", "2011-02-28 10:00:00")], "InvoiceNo string, InvoiceDate string")
    assert calendar(feb, as_of="2011-03-01").first().plus_2_months == dt.date(2011, 4, 28)


def test_strict_timestamp_and_buckets(spark):
    df = one_col(spark, ["2026-03-02 00:10:00", "2026-03-02 00:09:59", "2026-3-2 00:10:00", None])
    rows = df.select(strict_timestamp("v").alias("t")).select(
        "t", epoch_bucket("t", 600).alias("w"), utc_date("t").alias("d")).collect()
    assert rows[0].w == dt.datetime(2026, 3, 2, 0, 10)
    assert rows[1].w == dt.datetime(2026, 3, 2, 0, 0)
    assert rows[2].t is None and rows[3].t is None
    assert rows[0].d == dt.date(2026, 3, 2)


def test_array_helpers(spark):
    from cityflow.functions.text import keep_above, keep_suffix

    r = spark.range(1).select(keep_above(F.array(*[F.lit(n) for n in (40, 3, 12, 11, 12)]), 11).alias("a"),
                              keep_suffix(F.array(F.lit("rides"), F.lit("ride"), F.lit("")), "s").alias("b")).first()
    assert r.a == [40, 12, 12]
    assert r.b == ["rides"]


def test_column_list_helpers(spark):
    from cityflow.plans.cleaning import ratio_columns, repair_integers, trimmed_lengths

    df = spark.createDataFrame([(" 15 ", "+7", "\ta ", 20, 8), ("x", "", "", -7, 0)],
                               "a string, b string, t string, n int, d int")
    out = ratio_columns(trimmed_lengths(repair_integers(df, ["a", "b"]), ["t"]), {"r": ("n", "d")}).collect()
    assert [(r.a_int, r.a_defaulted, r.b_int, r.t_trimmed_length, r.r) for r in out] == [
        (0, True, 7, 1, 2.0), (0, True, 0, 0, 0.0)]


def test_checks_reject_a_trailing_line_end(spark):
    from cityflow.functions.numbers import decimal_text, integer_text
    from cityflow.functions.phones import register_valid_phone, valid_phone

    register_valid_phone(spark)
    for end in ("\n", "\u0085", "\u2028"):
        df = spark.createDataFrame([("15" + end, "0612345678" + end)], "n string, phone string")
        r = df.select(integer_text("n").alias("i"), decimal_text("n").alias("d"), valid_phone("phone").alias("p"),
                      F.expr("valid_phone(phone)").alias("s")).first()
        # A line feed around a phone number is trimmed; the other two are part of it.
        assert (r.i, r.d, r.p, r.s) == (None, None, end == "\n", end == "\n")
