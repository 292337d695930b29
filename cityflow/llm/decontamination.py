"""Benchmark decontamination that also finds re-parameterised questions.

Numbers, units and names become typed placeholders. A document that shares a
window of 13 such template tokens with a benchmark item contains it, provided
the placeholders were filled consistently: one value in the item always stands
for one value in the document, and the other way round. A shorter item must be
there as a whole. Windows with few plain words match by equal words only.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.llm.hashing import PrefixHash, mixed, signed, text_blocks
from cityflow.sources.tables import read_table

WINDOW = 13
LEAST_WORDS = 7  # of a window that are no placeholders
HASHES_AT_ONCE = 2_000_000

# Units of measure and currency that become one placeholder.
UNITS = frozenset("""mm cm m km in ft yd mi mg g kg t oz lb lbs ml cl l s sec min h hr hrs ms kb mb gb tb hz khz mhz ghz
w kw mw v a c f k % $ € £ ¥ usd eur gbp degrees percent dollars euros pounds cents metres meters kilometres kilometers
centimetres centimeters miles feet inches grams kilograms litres liters seconds minutes hours days weeks months years""".split())

NUMBER = re.compile(r"[+-]?[$€£]?[0-9][0-9.,:/]*(st|nd|rd|th)?[%$€£]?\Z")
KINDS = {"word": 0, "number": 1, "unit": 2, "name": 3}


class Template(dict):
    """Template token of each word: a hash, bit 2 for the end of a sentence, bits 0 and 1 for the kind.

    The hash of a word that is only punctuation is 0.
    """

    def __missing__(self, word: bytes) -> int:
        text = word.decode("utf-8", "replace")
        bare = re.sub(r"\A[^\w$€£%]+|[^\w$€£%]+\Z", "", text)
        low = bare.lower()
        kind = "number" if NUMBER.match(low) else "unit" if low in UNITS else "name" if bare[:1].isupper() else "word"
        value = int.from_bytes(hashlib.blake2b(low.encode(), digest_size=8).digest(), "little") | 8 if low else 0
        ends = text.rstrip("\"')»”")[-1:] in (".", "!", "?", ":")
        if len(self) > 500_000:
            self.clear()
        self[word] = found = value & ~7 | ends << 2 | KINDS[kind]
        return found


class TemplateWords:
    """The words of a block of texts, and the ways to read them as templates.

    A capital at the start of a sentence may make a name or not, so there are
    three readings with more and more placeholders: words only, names within
    sentences, and names at their start as well. Equal templates have equal
    hashes in whatever reading.
    """

    def __init__(self, texts: list[list[bytes]], template: Template):
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        codes = np.fromiter(map(template.__getitem__, chain.from_iterable(texts)), np.uint64, int(sizes.sum()))
        first = np.cumsum(sizes) - sizes
        starts_sentence = np.ones(len(codes), bool)
        starts_sentence[1:] = (codes[:-1] & np.uint64(4)) > 0
        starts_sentence[first[sizes > 0]] = True
        values = codes & ~np.uint64(7)
        at = np.flatnonzero(values)
        kinds, self.values = codes[at] & np.uint64(3), values[at]
        self.text = np.repeat(np.arange(len(texts)), sizes)[at]
        self.position = at - first[self.text]
        self.sizes = np.bincount(self.text, minlength=len(texts))
        slots = kinds != KINDS["word"]
        self.slots = [np.zeros(len(at), bool), slots & ~((kinds == KINDS["name"]) & starts_sentence[at]), slots]
        self.hashes = [PrefixHash(mixed(np.where(s, kinds, self.values))) for s in self.slots]
        self.filled = [np.concatenate([[0], np.cumsum(s)]) for s in self.slots]

    def windows(self, length: int) -> np.ndarray:
        """Hashes of all windows of ``length`` words, one row per reading.

        They are 0 where a window runs into the next text, where a reading
        adds no placeholder to the one before, and where it has placeholders
        and fewer than 7 plain words. Such windows match by equal words only.
        """
        n = max(0, len(self.values) - length + 1)
        found = np.zeros((len(self.slots), n), np.uint64)
        inside = self.text[:n] == self.text[length - 1:]
        before = np.full(n, -1)
        for row, hashes, filled in zip(found, self.hashes, self.filled, strict=True):
            slots = filled[length:] - filled[:n]
            good = inside & (slots > before) & ((slots == 0) | (length - slots >= LEAST_WORDS))
            row[good] = mixed(hashes.windows(length) + np.uint64(length))[good]
            before = slots
        return found


class KnownHashes:
    """A set of hashes. One look into a table rules out most others."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.sort(hashes)
        bits = min(25, max(10, (16 * len(hashes)).bit_length()))
        self.shift = np.uint64(64 - bits)
        self.seen = np.zeros(1 << bits, bool)
        self.seen[hashes >> self.shift] = True

    def places(self, x: np.ndarray) -> np.ndarray:
        """Where ``x`` has a hash of the set."""
        maybe = np.flatnonzero(self.seen[x >> self.shift])
        nearest = np.minimum(np.searchsorted(self.hashes, x[maybe]), len(self.hashes) - 1)
        return maybe[self.hashes[nearest] == x[maybe]]


WINDOW_COLUMNS = "window long, length int, start long, slots array<long>, readings array<long>"


def _windows_of(rest: list[str], known: np.ndarray | None = None, lengths: Sequence[int] = range(1, WINDOW + 1)):
    """Task function: the windows of each text.

    With ``known``, they are all windows of ``lengths`` whose hash is among
    them. Without, they have 13 words, or all words of a shorter text.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template = Template()
        wanted = None if known is None else KnownHashes(known)
        for batch in batches:
            rows, hashes, sizes, starts, slots, readings = [], [], [], [], [], []
            for first, data, bounds in text_blocks(batch.column("text")):
                words = TemplateWords([data[a:b].tobytes().split() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], template)
                for length in lengths:
                    found = words.windows(length)
                    if wanted is None and length < WINDOW:
                        found[:, words.sizes[words.text[:found.shape[1]]] != length] = 0
                    for reading, slot in zip(found, words.slots, strict=True):
                        places = np.flatnonzero(reading) if wanted is None else wanted.places(reading)
                        rows.append(first + words.text[places])
                        hashes.append(reading[places])
                        sizes.append(np.full(len(places), length, np.int32))
                        starts.append(words.position[places])
                        for w in places:
                            inside = slice(w, w + length)
                            slots.append(signed(words.values[inside][slot[inside]]))
                            readings.append(signed(found[:, w][found[:, w] != 0]))
            joined = lambda parts, kind: np.concatenate([np.zeros(0, kind), *parts])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(pa.array(joined(rows, np.int64))) for c in rest), pa.array(signed(joined(hashes, np.uint64))),
                 pa.array(joined(sizes, np.int32)), pa.array(joined(starts, np.int64)), pa.array(slots, pa.list_(pa.int64())),
                 pa.array(readings, pa.list_(pa.int64()))], [*rest, "window", "length", "start", "slots", "readings"])

    return find


def consistent(slots: Column, item_slots: Column) -> Column:
    """Whether equal values on one side always meet equal values on the other."""
    pairs = F.size(F.array_distinct(F.arrays_zip(slots.alias("a"), item_slots.alias("b"))))
    return (pairs == F.size(F.array_distinct(slots))) & (pairs == F.size(F.array_distinct(item_slots)))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """(doc_id, text_key, item_id, n_windows, first_word): items that documents contain.

    Tasks drop windows that no item has, so that only possible matches are
    shuffled to the join. They hold the items' hashes in blocks of a fixed
    size; a larger benchmark takes more passes. ``text_key`` tells documents
    with a repeated id apart. Null and empty texts match nothing; equal items
    each match; repeated documents count their windows together. An item of one
    or two words is in every document that has them: leave such items out of
    ``benchmark`` if they say nothing.
    """
    as_bytes = lambda c: F.coalesce(F.col(c), F.lit("")).cast("binary").alias("text")
    items = benchmark.select("item_id", as_bytes("text")).mapInArrow(
        _windows_of(["item_id"]), f"item_id long, {WINDOW_COLUMNS}")
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.xxhash64(text_column).alias("text_key"),
                        as_bytes(text_column))
    windows = items.select("window").distinct()
    lengths = sorted(r.length for r in items.select("length").distinct().collect())  # 13 at most
    passes = max(1, -(-windows.count() // HASHES_AT_ONCE))
    hits = None
    for k in range(passes):
        block = windows.where(F.pmod(F.xxhash64("window"), F.lit(passes)) == k).toPandas()["window"]
        known = np.sort(block.to_numpy(np.int64).view(np.uint64))
        found = texts.mapInArrow(_windows_of(["doc_id", "text_key"], known, lengths),
                                 f"doc_id long, text_key long, {WINDOW_COLUMNS}")
        hits = found if hits is None else hits.union(found)
    items = items.select("item_id", "window", F.col("slots").alias("item_slots"), F.col("readings").alias("item_readings"))
    # Two windows that match in several readings count once, in the one with the fewest placeholders.
    once = F.array_intersect("readings", "item_readings")[0] == F.col("window")
    return (hits.join(items, "window").where(once & consistent(F.col("slots"), F.col("item_slots")))
            .groupBy("doc_id", "text_key", "item_id")
            .agg(F.count("*").alias("n_windows"), F.min("start").alias("first_word")))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; columns stay as they are."""
    found = benchmark_matches(docs, benchmark, id_column, text_column).select(
        F.col("doc_id").alias("_doc_id"), F.col("text_key").alias("_text_key")).distinct()
    same = docs[id_column].eqNullSafe(found["_doc_id"]) & (F.xxhash64(docs[text_column]) == found["_text_key"])
    return docs.join(found, same, "left_anti")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of document and benchmark item that the document contains."""
    matches = benchmark_matches(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return matches.select("doc_id", "item_id", "n_windows", "first_word")
