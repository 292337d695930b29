"""Sources and sinks: round trips through files, catalog tables and JDBC."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pytest

from cityflow.plans.text import read_saved_counts, save_counts_as_text
from cityflow.sinks.jdbc import jdbc_append, jdbc_read
from cityflow.sinks.topics import producer_options, topic_records
from cityflow.sources.topics import broker_source_options


def test_jdbc_append_in_memory_database(spark):
    # An embedded in-memory database: no server, no port.
    url = "jdbc:derby:memory:cityflow_test;create=true"
    df = spark.createDataFrame([("Lille", 2, 1), ("Paris", 1, 0)], "city string, tweet_count long, retweeted long")
    jdbc_append(df, url, "CITY_KPIS", connections=2)
    jdbc_append(df.limit(1), url, "CITY_KPIS")
    back = jdbc_read(spark, url, "CITY_KPIS").collect()
    assert sorted((r.city, r.tweet_count) for r in back) == [("Lille", 2), ("Lille", 2), ("Paris", 1)]


def test_topic_option_mappings(spark):
    src = broker_source_options("b1:9092,b2:9092", ["geo_messages", "geo_messages_retry"],
                                max_offsets_per_trigger=1000, security_protocol="SASL_SSL",
                                kerberos_service_name="kafka")
    assert src["subscribe"] == "geo_messages,geo_messages_retry"
    assert src["startingOffsets"] == "latest" and src["maxOffsetsPerTrigger"] == "1000"
    assert src["kafka.security.protocol"] == "SASL_SSL"
    sink = producer_options("b1:9092", idempotent=True)
    assert sink["kafka.acks"] == "all" and sink["kafka.enable.idempotence"] == "true"
    assert sink["kafka.retries"] == "3" and sink["kafka.max.in.flight.requests.per.connection"] == "3"
    recs = topic_records(spark.createDataFrame([("Lille", "{}")], "t string, v string"), "v", "out", key="t")
    assert recs.columns == ["key", "value", "topic"] and recs.first().key == "Lille"


def test_invoice_files_keep_line_breaks_empty_texts_and_their_own_date(spark, tmp_path):
    from cityflow.plans.invoices import load_daily_files

    # Made-up invoice lines in a folder whose name holds another date.
    folder = tmp_path / "2020-01-01" / "in"
    folder.mkdir(parents=True)
    (folder / "2025-12-03.csv").write_text(
        ',InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,Country\n'
        '7,A1,1,"red\nlamp",2,2025-12-03 10:00:00,1.5,France\n,A2,1,"",1,,2,\n')
    rows = load_daily_files(spark, str(tmp_path / "2020-01-01" / "in"), str(tmp_path / "out")).collect()
    assert {(r.invoice_no, r.description, str(r.file_date), r.country) for r in rows} == {
        ("A1", "red\nlamp", "2025-12-03", "France"), ("A2", "", "2025-12-03", None)}


def test_word_counts_survive_unusual_white_space(spark, tmp_path):
    from cityflow.plans.text import word_count_files

    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.txt").write_bytes("a\rb c\u2028,d c\u2028,d\n".encode())
    counts = word_count_files(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()
    assert {(r.word, r["count"]) for r in counts} == {("a\rb", 1), ("c\u2028,d", 2)}


def test_publishing_needs_only_a_server_list(spark, sf001, monkeypatch):
    from cityflow.plans.geo import message_ingest_publish
    from cityflow.plans.orders import orders_topic_publish
    from cityflow.sinks import topics

    sent = []
    monkeypatch.setattr(topics, "publish", lambda records, servers, idempotent=False: sent.append((servers, idempotent)))
    for job in (message_ingest_publish, orders_topic_publish):
        job(spark, sf001)
        job(spark, sf001, servers="b1:9092")
    assert sent == [("b1:9092", False), ("b1:9092", True)]


def test_saved_counts_are_one_file(spark, tmp_path):
    counts = spark.range(100).selectExpr("concat('w,', id) AS word", "id AS count").repartition(4)
    save_counts_as_text(counts, str(tmp_path / "counts"))
    assert len(list((tmp_path / "counts").glob("part-*"))) == 1
    assert {tuple(r) for r in read_saved_counts(spark, str(tmp_path / "counts")).collect()} == {(f"w,{i}", i) for i in range(100)}
