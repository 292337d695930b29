"""Substring deduplication: passages of 20 or more words stay only where they occur first.

Every window of 20 words has a Rabin-Karp hash of 128 bits. Spark finds the first place of
each window that may repeat, and all other places merge into the longest
possible removals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.llm.anchors import PICKS, keyed_texts, listed, pick_batch, picks, repeated_anchors, smallest
from cityflow.llm.hashing import STEP, PrefixHash, Words, mixed, signed, text_blocks
from cityflow.llm.stored import stored
from cityflow.sources.tables import read_table

WINDOW = 20
ANCHOR = 6  # words of the short substrings that windows pick from
TAG_BITS = 31


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, bounds in text_blocks(batch.column("text")):
            words = Words(data, bounds)
            if len(words.starts) < WINDOW:
                continue
            values, places = smallest(mixed(PrefixHash(words.hashes).windows(ANCHOR)), WINDOW - ANCHOR + 1)
            owner = np.repeat(np.arange(len(bounds) - 1), np.diff(words.first))
            inside = owner[:len(values)] == owner[WINDOW - 1:]
            rows, values, places = picks(values[inside], places[inside], owner[:len(values)][inside])
            yield pick_batch(batch, first + rows, values, places)


def _candidates(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, Words, int, int, np.ndarray, np.ndarray]]:
    """For each text: (row, bytes, words, first word, end, starts of windows that may repeat, their hashes)."""
    anchors = listed(batch, "anchors")
    for first, data, bounds in text_blocks(batch.column("text")):
        words = Words(data, bounds)
        prefix = PrefixHash(words.hashes)
        picked = smallest(mixed(prefix.windows(ANCHOR)), WINDOW - ANCHOR + 1)[0] if len(words.starts) >= WINDOW else words.hashes
        for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
            shared = next(anchors)
            starts = np.flatnonzero(np.isin(signed(picked[a:max(a, b - WINDOW + 1)]), shared)) if len(shared) else np.zeros(0, np.int64)
            yield first + i, data, words, a, b, starts, mixed(prefix.of(a + starts, WINDOW))


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        docs, tags = batch.column("doc").to_numpy(), batch.column("key1").to_numpy() & ((1 << TAG_BITS) - 1)
        for row, _, words, a, _, starts, hashes in _candidates(batch):
            hashes, at = np.unique(hashes, return_index=True)
            # The second half of the hash is made of the words' hashes in another way.
            last = int(starts.max(initial=0)) + WINDOW
            checks = PrefixHash(mixed(words.hashes[a:a + last] + STEP)).of(starts[at], WINDOW) if len(at) else hashes
            yield pa.RecordBatch.from_arrays(
                [pa.array(signed(hashes)), pa.array(signed(checks)), pa.array(np.full(len(at), docs[row])), pa.array(starts[at] << TAG_BITS | tags[row])],
                ["window", "check", "doc", "place"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        copies, kept = batch.column("copy").to_pylist(), listed(batch, "firsts")
        rows = []
        for row, data, words, a, b, starts, _ in _candidates(batch):
            cut, keep = np.zeros(b - a + 1, np.int64), next(kept)
            if copies[row] and b - a >= WINDOW:
                gone = np.ones(b - a, bool)
            else:
                again = np.setdiff1d(starts, keep, assume_unique=True)
                cut[again] += 1
                np.subtract.at(cut, again + WINDOW, 1)
                gone = np.cumsum(cut[:-1]) > 0
            left = a + np.flatnonzero(~gone)
            text = b" ".join([data[s:e].tobytes() for s, e in zip(words.starts[left].tolist(), words.stops[left].tolist(), strict=True)])
            rows.append((text, b - a, int(gone.sum())))
        texts, n, removed = zip(*rows, strict=True) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc"), pa.array(texts, pa.binary()), pa.array(n, pa.int64()), pa.array(removed, pa.int64())],
            ["doc", "text", "n_words", "n_removed"])


def without_repeated_windows(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, text, n_words, n_removed): texts without passages that occur earlier.

    Earlier means a smaller id, or an earlier start in the same document;
    documents without an id come last. All windows are judged on the input.
    Kept words are joined by one space. Null, empty and short texts lose
    nothing; equal rows count as one document, so neither removes the other.
    """
    texts = keyed_texts(docs, id_column, text_column)
    copies = texts.groupBy("key1", "key2").agg(F.min("doc").alias("first_doc"))
    info = copies.join(repeated_anchors(texts.select("text", "key1", "key2").mapInArrow(_anchors, PICKS)), ["key1", "key2"], "left")
    none = F.array().cast("array<long>")
    info = stored(info.withColumn("anchors", F.coalesce("anchors", none)), "repeated-anchors")

    places = (texts.join(info, ["key1", "key2"]).where((F.col("doc") <= F.col("first_doc")) & (F.size("anchors") > 0))
              .select("doc", "text", "key1", "anchors").mapInArrow(_windows, "window long, check long, doc long, place long"))
    firsts = places.groupBy("window", "check").agg(F.min(F.struct("doc", "place")).alias("first")).select("first.*")
    firsts = (firsts.select(F.col("doc").alias("first_doc"), F.col("place").bitwiseAND(F.lit((1 << TAG_BITS) - 1)).alias("tag"),
                            F.shiftright("place", TAG_BITS).alias("start"))
              .groupBy("first_doc", "tag").agg(F.collect_list("start").alias("firsts")))
    info = (info.withColumn("tag", F.col("key1").bitwiseAND(F.lit((1 << TAG_BITS) - 1)))
            .join(firsts, ["first_doc", "tag"], "left").withColumn("firsts", F.coalesce("firsts", none)))
    cut = (texts.join(info, ["key1", "key2"])
           .select("doc", "text", (F.col("doc") > F.col("first_doc")).alias("copy"), "anchors", "firsts")
           .mapInArrow(_cut, "doc long, text binary, n_words long, n_removed long"))
    return cut.select(F.when(F.col("doc") < (1 << 63) - 1, F.col("doc")).alias(id_column),
                      F.col("text").cast("string").alias(text_column), "n_words", "n_removed")


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words removed from every document, with a digest of those that stay."""
    docs = without_repeated_windows(read_table(spark, tables_dir, "documents"))
    return docs.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
