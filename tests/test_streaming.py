"""Stream jobs over landed record files: several batches, empty batches,
restarts and replays."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F

from cityflow.schemas import TOPIC_RECORD_SCHEMA
from cityflow.sources.topics import file_record_stream
from cityflow.streaming.city_kpis import (append_parquet, read_city_kpi_upsert, read_city_window_counts,
                                          start_city_kpi_stream, start_city_kpi_upsert, start_city_window_counts)
from cityflow.streaming.dedup import read_message_dedup, start_message_dedup
from cityflow.streaming.keyed_table import compacted, read_latest, write_epoch

T0 = dt.datetime(2026, 3, 2, 10, 0, 0)


def rec(offset, city, id_, rt, seconds):
    # Made-up message payloads for the test.
    value = json.dumps({"id": id_, "City": city, "retweetCount": rt}).encode()
    return (None, value, "geo_messages", 0, offset, T0 + dt.timedelta(seconds=seconds), 0)


def write_slice(spark, folder, name, rows):
    spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_kpi_stream_batches_restart_and_empty(spark):
    base = tempfile.mkdtemp(prefix="kpi-stream-")
    src, out, cp = f"{base}/in", f"{base}/out", f"{base}/cp"
    # Slice 1: batch 10:00-10:05, Lille x2 (one retweeted), Paris x1.
    write_slice(spark, src, "s1", [rec(1, "Lille", "1", 2, 10), rec(2, "Lille", "2", 0, 20),
                                   rec(3, "Paris", "3", 1, 30)])
    # Slice 2: nothing parseable, so its micro-batch writes nothing.
    write_slice(spark, src, "s2", [(None, b"", "geo_messages", 0, 4, T0, 0),
                                   (None, None, "geo_messages", 0, 5, T0, 0)])
    stream = file_record_stream(spark, f"{src}/*", max_files_per_trigger=1)
    run(start_city_kpi_stream(stream, append_parquet(out), cp, available_now=True))
    first = spark.read.parquet(out)
    assert first.count() == 3
    assert first.select("batch_id").distinct().count() == 1
    lille = first.where("city = 'Lille'").select("tweet_count", "retweeted_count").distinct().collect()
    assert [(r.tweet_count, r.retweeted_count) for r in lille] == [(2, 1)]

    # Restart on the same checkpoint: only the new slice is processed.
    write_slice(spark, src, "s3", [rec(6, "Lille", None, 5, 400)])
    stream = file_record_stream(spark, f"{src}/*", max_files_per_trigger=1)
    run(start_city_kpi_stream(stream, append_parquet(out), cp, available_now=True))
    after = spark.read.parquet(out)
    assert after.count() == 4
    new = after.where(F.col("batch_start") == F.lit(T0 + dt.timedelta(seconds=300))).collect()
    assert [(r.city, r.tweet_count, r.retweeted_count) for r in new] == [("Lille", 0, 1)]


def test_kpi_feed_counts_whole_intervals(spark):
    from cityflow.streaming.city_kpis import batch_partitioned_parquet, read_city_kpi_feed

    base = tempfile.mkdtemp(prefix="kpi-split-")
    write_slice(spark, f"{base}/in", "a", [rec(1, "Lille", "1", 1, 10), rec(2, "Lille", None, 0, 20), rec(3, None, "3", 0, 5)])
    write_slice(spark, f"{base}/in", "b", [rec(4, "Lille", "4", 0, 30)])
    stream = file_record_stream(spark, f"{base}/in/*", max_files_per_trigger=1)
    run(start_city_kpi_stream(stream, batch_partitioned_parquet(f"{base}/out"), f"{base}/cp", available_now=True))
    rows = read_city_kpi_feed(spark.read.parquet(f"{base}/out")).collect()
    assert sorted((str(r.city), r.tweet_count, r.retweeted_count) for r in rows) == [
        ("Lille", 2, 1)] * 3 + [("None", 1, 0)]


def test_upsert_and_windows_across_micro_batches(spark):
    base = tempfile.mkdtemp(prefix="kpi-upsert-")
    src = f"{base}/in"
    # The same batch interval and city is split over three files.
    write_slice(spark, src, "a", [rec(1, "Lille", "1", 1, 10), rec(2, None, "2", 0, 20)])
    write_slice(spark, src, "b", [rec(3, "Lille", "3", 0, 30), rec(4, "Lille", None, 0, 700)])
    write_slice(spark, src, "c", [rec(5, "Lille", "5", 4, 40)])
    for start, read, keys in [(start_city_kpi_upsert, read_city_kpi_upsert, "batch_start"),
                              (start_city_window_counts, read_city_window_counts, "window_start")]:
        table, cp = f"{base}/{keys}/t", f"{base}/{keys}/cp"
        stream = file_record_stream(spark, f"{src}/*", max_files_per_trigger=1)
        run(start(stream, table, cp, available_now=True))
        got = {(r[keys], r.city): (r.message_count, r.tweet_count, r.retweeted_count)
               for r in read(spark, table).collect()}
        first = T0 if keys == "batch_start" else T0
        assert got[(first, "Lille")] == (3, 3, 2)
        assert got[(first, None)] == (1, 1, 0)
        late = T0 + dt.timedelta(seconds=600 if keys == "batch_start" else 600)
        assert got[(late, "Lille")] == (1, 0, 0)
        assert len(got) == 3


def test_dedup_stream_counts_copies_across_batches(spark):
    base = tempfile.mkdtemp(prefix="dedup-")
    src = f"{base}/in"
    write_slice(spark, src, "a", [rec(1, "Lille", "1", 0, 50), rec(2, "Paris", "2", 0, 60)])
    write_slice(spark, src, "b", [rec(1, "Lille", "1", 0, 10), rec(3, None, None, 0, 5)])
    stream = file_record_stream(spark, f"{src}/*", max_files_per_trigger=1)
    run(start_message_dedup(stream, f"{base}/t", f"{base}/cp", available_now=True))
    got = {r.id: (r.city, r.first_arrived_at, r.copies) for r in read_message_dedup(spark, f"{base}/t").collect()}
    assert got == {"1": ("Lille", T0 + dt.timedelta(seconds=10), 2), "2": ("Paris", T0 + dt.timedelta(seconds=60), 1)}


def test_keyed_table_replay_is_idempotent(spark):
    path = tempfile.mkdtemp(prefix="keyed-") + "/t"
    b0 = spark.createDataFrame([("a", 1), ("b", 1)], "k string, n long")
    b1 = spark.createDataFrame([("a", 5)], "k string, n long")
    write_epoch(b0, path, 0)
    write_epoch(b1, path, 1)
    write_epoch(b1, path, 1)  # the same batch replayed
    got = {r.k: r.n for r in read_latest(spark, path, ["k"], ["k", "n"]).collect()}
    assert got == {"a": 5, "b": 1}
    assert spark.read.parquet(path).count() == 3
    # A lost checkpoint starts again at batch 0; what it writes is newer.
    write_epoch(spark.createDataFrame([("a", 9)], "k string, n long"), path, 0)
    compacted(spark, path, path + "-small", ["k"], ["k", "n"])
    assert [tuple(r) for r in read_latest(spark, path + "-small", ["k"], ["k", "n"]).collect()] == [("a", 9)]


def test_batch_counts_stream_per_micro_batch(spark):
    from cityflow.streaming.audit import start_batch_counts

    base = tempfile.mkdtemp(prefix="counts-")
    src = f"{base}/in"
    write_slice(spark, src, "a", [rec(1, "Lille", "1", 0, 5), rec(2, "Lille", "2", 0, 6)])
    write_slice(spark, src, "b", [rec(7, "Lille", "3", 0, 7)])
    stream = file_record_stream(spark, f"{src}/*", max_files_per_trigger=1)
    run(start_batch_counts(stream, f"{base}/t", f"{base}/cp", available_now=True))
    got = sorted((r.records, r.min_offset, r.max_offset) for r in spark.read.parquet(f"{base}/t").collect())
    assert got == [(1, 7, 7), (2, 1, 2)]


def test_kpi_stream_appends_to_jdbc_table(spark):
    from cityflow.sinks.jdbc import jdbc_append_writer, jdbc_read

    # An embedded in-memory database inside this process: no server, no port.
    url = "jdbc:derby:memory:kpi_stream_test;create=true"
    base = tempfile.mkdtemp(prefix="kpi-jdbc-")
    write_slice(spark, f"{base}/in", "a", [rec(1, "Lille", "1", 2, 10), rec(2, "Paris", None, 0, 20)])
    stream = file_record_stream(spark, f"{base}/in/*")
    run(start_city_kpi_stream(stream, jdbc_append_writer(url, "CITY_KPI_FEED"), f"{base}/cp", available_now=True))
    rows = jdbc_read(spark, url, "CITY_KPI_FEED").collect()
    assert sorted((r.city, r.tweet_count, r.retweeted_count) for r in rows) == [("Lille", 1, 1), ("Paris", 0, 0)]


def test_ingest_stream_forwards_located_messages(spark):
    from cityflow.streaming.city_kpis import append_parquet
    from cityflow.streaming.ingest import start_ingest

    base = tempfile.mkdtemp(prefix="ingest-")

    def located(offset, lon, lat):
        # Made-up message payloads for the test.
        body = {"id": str(offset), "City": "X"}
        if lon is not None:
            body.update(lon=lon, lat=lat)
        return (None, json.dumps(body).encode(), "geo_messages", 0, offset, T0, 0)

    write_slice(spark, f"{base}/in", "a", [located(1, 1.0, 2.0), located(2, 0.5, 2.0), located(3, 3.0, 2.0),
                                           located(4, None, None)])
    boxes = spark.createDataFrame([(1, "Town", 1.0, 1.0, 2.0, 3.0), (2, "Bad", 2.0, 1.0, 1.0, 3.0)],
                                  "box_id int, town string, west double, south double, east double, north double")
    stream = file_record_stream(spark, f"{base}/in/*")
    run(start_ingest(stream, boxes, "town_messages", f"{base}/cp", write=append_parquet(f"{base}/out"),
                     available_now=True))
    out = spark.read.parquet(f"{base}/out").collect()
    assert [(r.key, json.loads(r.value)["id"], r.topic) for r in out] == [("Town", "1", "town_messages")]


def test_batch_partitioned_writer_replaces_a_replayed_batch(spark):
    from cityflow.streaming.city_kpis import batch_partitioned_parquet

    path = tempfile.mkdtemp(prefix="feed-") + "/t"
    write = batch_partitioned_parquet(path)
    b0 = spark.createDataFrame([("Lille", 2, 0), ("Paris", 1, 0)], "city string, tweet_count long, batch_id long")
    b1 = spark.createDataFrame([("Lille", 1, 1)], "city string, tweet_count long, batch_id long")
    write(b0)
    write(b1)
    write(b1)  # the same batch written again after a failure
    assert sorted((r.city, r.batch_id) for r in spark.read.parquet(path).collect()) == [
        ("Lille", 0), ("Lille", 1), ("Paris", 0)]


def test_failure_after_write_replays_without_duplicates(spark):
    import pytest

    from cityflow.streaming.city_kpis import batch_partitioned_parquet

    base = tempfile.mkdtemp(prefix="kpi-fail-")
    out, cp = f"{base}/out", f"{base}/cp"
    write_slice(spark, f"{base}/in", "a", [rec(1, "Lille", "1", 2, 10), rec(2, "Lille", "2", 0, 20)])
    calls = {"n": 0}

    def write_then_fail(df):
        batch_partitioned_parquet(out)(df)
        calls["n"] += 1
        if calls["n"] == 1:
            raise RuntimeError("made-up failure after the write, for the test")

    q = start_city_kpi_stream(file_record_stream(spark, f"{base}/in/*"), write_then_fail, cp, available_now=True)
    with pytest.raises(Exception):
        q.awaitTermination()
    assert spark.read.parquet(out).count() == 2  # written, but the batch was not committed
    # The restart replays the uncommitted batch under the same id; its partition is replaced.
    run(start_city_kpi_stream(file_record_stream(spark, f"{base}/in/*"), batch_partitioned_parquet(out), cp,
                              available_now=True))
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 2 and {r.batch_id for r in rows} == {0}
