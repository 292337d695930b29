"""Invariants that tie reports to each other and to their inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cityflow.plans import cleaning, messages, records
from cityflow.sources.tables import read_table


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request):
    from tests.conftest import data_root

    return str(data_root() / request.param)


def test_quarantine_and_messages_cover_every_record_once(spark, tables):
    total = read_table(spark, tables, "tweet_records").count()
    bad = records.malformed_records(spark, tables).count()
    good = records.message_parse(spark, tables).where(~F.col("malformed")).count()
    assert bad + good == total


def test_city_message_counts_add_up_to_messages(spark, tables):
    parsed = records.message_parse(spark, tables).where(~F.col("malformed")).count()
    kpis = messages.city_kpis_by_city(spark, tables, as_of="2026-04-01 00:00:00")
    assert kpis.agg(F.sum("message_count")).first()[0] == parsed
    assert kpis.select("computed_at").distinct().count() == 1
    per_message = messages.city_kpis_by_message(spark, tables, as_of="2026-04-01 00:00:00")
    assert per_message.count() == parsed
    # Rows of one city are identical and carry that city's totals.
    joined = per_message.distinct().join(kpis, per_message.distinct()["city"].eqNullSafe(kpis["city"]))
    assert joined.where((per_message["tweet_count"] != kpis["tweet_count"]) |
                        (per_message["retweeted_count"] != kpis["retweeted_count"])).count() == 0


def test_language_shares_sum_to_one(spark, tables):
    sums = messages.lang_by_city(spark, tables).groupBy("city").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-9 for r in sums)


def test_phone_classes_add_up(spark, tables):
    rows = cleaning.contact_phone_report(spark, tables).collect()
    assert all(r.valid_phones + r.invalid_phones + r.missing_phones == r.contacts for r in rows)
    assert sum(r.contacts for r in rows) == read_table(spark, tables, "contacts").count()


def test_hourly_trend_previous_counts(spark, tables):
    t = messages.city_hourly_trend(spark, tables)
    prev = t.select("city", (F.col("hour_start") + F.expr("INTERVAL 1 HOUR")).alias("hour_start"),
                    F.col("message_count").alias("expected"))
    j = t.join(prev, [t["city"].eqNullSafe(prev["city"]), t["hour_start"] == prev["hour_start"]], "left")
    assert j.where(F.coalesce("expected", F.lit(0)) != F.col("previous_count")).count() == 0


def test_reports_from_the_parsed_messages_table(spark, tables, tmp_path):
    from tests.compare import rows_multiset

    parsed = messages.write_messages_table(spark, tables, str(tmp_path / "messages"))
    from cityflow.plans import geo

    for job in [messages.lang_by_city, messages.city_hourly_trend, messages.user_activity,
                messages.message_word_count, messages.late_messages, messages.city_daily_activity,
                geo.messages_by_box, geo.messages_in_box]:
        assert rows_multiset(job(spark, tables, parsed=parsed).collect()) == \
            rows_multiset(job(spark, tables).collect()), job.__name__
    plan = messages.lang_by_city(spark, tables, parsed=parsed)
    plan.write.format("noop").mode("overwrite").save()
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "from_json" not in text and "ReadSchema: struct<lang:string,City:string>" in text
