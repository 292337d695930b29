"""Near-duplicate documents: similarity sketches, banding and exact verification.

Two documents are linked when their sets of 5-word shingles have a Jaccard
similarity of 0.75 or more; linked documents form groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.llm.components import components
from cityflow.llm.hashing import STEP, PrefixHash, Words, mixed, powers, signed, text_blocks
from cityflow.llm.stored import stored
from cityflow.sources.tables import read_table

SHINGLE = 5
PERCENT = 75
# A pair at the threshold shares none of 56 bands of 5 values once in four million.
BANDS, BAND_VALUES = 56, 5
# Of the sketch's 1,120 values, nodes keep 4 bits each. Pairs at the threshold
# agree in 857 of them on average; 793 is four and a half standard deviations less.
SKETCH, LEAST_AGREEING = 1120, 793


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    for _, data, bounds in text_blocks(column):
        words = Words(data, bounds, lower=True)
        prefix = PrefixHash(words.hashes)
        hashes = mixed(prefix.windows(SHINGLE))
        for start, stop in zip(words.first[:-1], words.first[1:], strict=True):
            n = stop - start
            if 0 < n < SHINGLE:
                yield mixed(prefix.of(np.array([start]), n) + np.uint64(n))
            else:
                yield np.unique(hashes[start:max(start, stop - SHINGLE + 1)])


def similarity_sketch(keys: np.ndarray, size: int) -> np.ndarray:
    """Fast similarity sketch: two sets agree in a value with their Jaccard similarity.

    In each of the first ``size`` rounds every key falls into a random bin; in
    the next ``size`` rounds all keys fall into one bin after the other, so no
    bin stays empty. A bin keeps its smallest value, and earlier rounds have
    smaller values. Enough rounds to fill all bins are computed at once.
    """
    bins = np.full(size, np.iinfo(np.uint64).max, np.uint64)
    at_once, done = int(size * (np.log(size) + 2) / len(keys)) + 1, 0
    while done < 2 * size and bins.max() == np.iinfo(np.uint64).max:
        rounds = np.arange(done, min(done + at_once, 2 * size), dtype=np.uint64)[:, None]
        hashes = mixed(keys[None, :] + (rounds + np.uint64(1)) * STEP)
        random = ((hashes & np.uint64(0xFFFFFF)) * np.uint64(size)) >> np.uint64(24)
        at = np.where(rounds < size, random, rounds - np.uint64(size))
        np.minimum.at(bins, at.astype(np.int64).ravel(), ((rounds << np.uint64(52)) | (hashes >> np.uint64(24))).ravel())
        done += at_once
    return bins


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """One hash for each band of the sketch."""
    bands = sketch[:BANDS * BAND_VALUES].reshape(BANDS, BAND_VALUES)
    return mixed((mixed(bands) * powers(int(STEP), BAND_VALUES)).sum(axis=1, dtype=np.uint64)
                 + np.arange(BANDS, dtype=np.uint64) * STEP)


def signature(sketch: np.ndarray) -> np.ndarray:
    """4 bits of each value, 16 values in a 64-bit number."""
    bits = (mixed(sketch) >> np.uint64(60)).reshape(-1, 16) << np.arange(0, 64, 4, dtype=np.uint64)
    return bits.sum(axis=1, dtype=np.uint64)


def may_be_similar(n: Column, other_n: Column, marks: Column, other_marks: Column) -> Column:
    """Whether set sizes and signatures allow a similarity at the threshold."""
    def differing(total: Column, x: Column) -> Column:
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2)).bitwiseAND(F.lit(0x1111111111111111))
        return total + F.bit_count(x)

    apart = F.aggregate(F.zip_with(marks, other_marks, lambda x, y: x.bitwiseXOR(y)), F.lit(0), differing)
    sizes = 100 * F.least(n, other_n) >= PERCENT * F.greatest(n, other_n)
    return sizes & (apart <= SKETCH - LEAST_AGREEING)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for keys in shingle_sets(batch.column("text")):
            sums = (x.sum(dtype=np.uint64).astype(np.int64) for x in (keys, mixed(keys ^ STEP)))
            sketch = similarity_sketch(keys, SKETCH) if len(keys) else None
            rows.append((len(keys), *sums, *((signed(band_keys(sketch)), signed(signature(sketch)))
                                             if len(keys) else ([], []))))
        n, set1, set2, bands, marks = zip(*rows, strict=True) if rows else ((), (), (), (), ())
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("doc_id", "key1", "key2")), pa.array(n, pa.int64()), pa.array(set1, pa.int64()),
             pa.array(set2, pa.int64()), pa.array(bands, pa.list_(pa.int64())), pa.array(marks, pa.list_(pa.int64()))],
            ["doc_id", "key1", "key2", "n_shingles", "set1", "set2", "bands", "marks"])


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(shingle_sets(batch.column("text_a")), shingle_sets(batch.column("text_b")), strict=True)
        shared = [(len(np.intersect1d(a, b, assume_unique=True)), len(a) + len(b)) for a, b in pairs]
        linked = pa.array([100 * both >= PERCENT * (total - both) for both, total in shared], pa.bool_())
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(linked)


def _verified(pairs: DataFrame, nodes: DataFrame, rows: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough.

    Only texts of nodes in a pair are kept, one for each node, so repeated
    equal rows do not multiply the pairs.
    """
    ends = pairs.select("a").distinct().union(pairs.select("b").distinct()).toDF("node").distinct()
    wanted = nodes.select("node", "key1", "key2").join(ends, "node")
    texts = stored(rows.join(wanted, ["key1", "key2"]).groupBy("node").agg(F.first("text").alias("text")), "texts")
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return stored(both.select("a", "b", "text_a", "text_b").mapInArrow(_similar, "a long, b long"), "similar")


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, row keys, ``n_shingles``, ``component_id`` and ``first``.

    Documents with equal shingle sets form one node. Nodes that share a band
    are compared with the smallest node of that band; then, where a band still
    spans several groups, the nodes of different groups are compared with one
    another, so no link between groups is lost. Every link is confirmed on the
    full shingle sets.

    A document without words has no shingles and stays alone. Null ids are
    allowed; ``component_id`` is the smallest id of the group, null if it has
    none. ``first`` marks the row that stands for its group (repeated equal
    rows carry the same mark). ``key1`` and ``key2`` identify id and text.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.xxhash64(F.lit(1), id_column, text).alias("key1"),
                       F.xxhash64(F.lit(2), text, id_column).alias("key2"), text.cast("binary").alias("text"))
    sketches = stored(rows.mapInArrow(
        _sketches, "doc_id long, key1 long, key2 long, n_shingles long, set1 long, set2 long, bands array<long>, "
        "marks array<long>"),
        "sketches")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key1", "key2")
    nodes = stored(sketches.where("n_shingles > 0").groupBy("set1", "set2").agg(
        F.min(place).alias("place"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"),
        F.first("marks").alias("marks"))
        .select(F.monotonically_increasing_id().alias("node"), "set1", "set2", "place", "n", "bands", "marks",
                "place.key1", "place.key2"), "nodes")

    banded = nodes.select("node", F.explode("bands").alias("band"))
    leaders = banded.groupBy("band").agg(F.min("node").alias("leader"), F.count("*").alias("size")).where("size > 1")
    shared = stored(banded.join(leaders.drop("size"), "band"), "shared-bands")
    traits = nodes.select("node", "n", "marks")
    others = traits.toDF("other", "other_n", "other_marks")
    similar = may_be_similar(*[F.col(c) for c in ("n", "other_n", "marks", "other_marks")])
    pairs = (shared.where("node > leader").select("node", F.col("leader").alias("other")).distinct()
             .join(traits, "node").join(others, "other").where(similar)
             .select(F.col("node").alias("a"), F.col("other").alias("b")))
    texts = rows.select("key1", "key2", "text")
    links = _verified(stored(pairs, "pairs"), nodes, texts)
    roots = components(links)

    grouped = shared.join(roots, "node", "left").select("band", "node", F.coalesce("root", "node").alias("root"))
    split = grouped.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    open_nodes = grouped.join(split.select("band"), "band").groupBy("node").agg(
        F.first("root").alias("root"), F.collect_list("band").alias("bands"))
    open_nodes = stored(open_nodes.join(traits, "node"), "open-nodes").withColumn("band", F.explode("bands"))
    others = open_nodes.select("band", *[F.col(c).alias(f"other_{c}") for c in ("node", "n", "marks", "root", "bands")])
    # A pair comes from the smallest of the bands that it shares, not from each of them.
    first_shared = F.col("band") == F.array_min(F.array_intersect("bands", "other_bands"))
    rest = (open_nodes.join(others, "band").where((F.col("root") < F.col("other_root")) & similar & first_shared)
            .select(F.col("node").alias("a"), F.col("other_node").alias("b")).distinct())
    rest = stored(rest, "pairs")
    if not rest.isEmpty():
        roots = components(links.union(_verified(rest, nodes, texts)))

    placed = nodes.join(roots, "node", "left").select("set1", "set2", F.coalesce("root", "node").alias("root"), "place")
    heads = placed.groupBy("root").agg(F.min("place").alias("head"))
    groups = placed.drop("place").join(heads, "root").select("set1", "set2", "head")
    alone = F.col("n_shingles") == 0
    return (sketches.drop("bands").join(groups, ["set1", "set2"], "left")
            .select("doc_id", "key1", "key2", "n_shingles",
                    F.when(alone, F.col("doc_id")).otherwise(F.col("head.doc_id")).alias("component_id"),
                    (alone | ((F.col("key1") == F.col("head.key1")) & (F.col("key2") == F.col("head.key2"))))
                    .alias("first")))


def without_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    All its columns stay as they are. Documents without words are never
    duplicates, except for repeated equal rows, of which one stays.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    firsts = near_duplicate_groups(docs, id_column, text_column).where("first").select(
        F.col("key1").alias("_key1"), F.col("key2").alias("_key2")).distinct()
    keyed = docs.withColumns({"_key1": F.xxhash64(F.lit(1), id_column, text),
                              "_key2": F.xxhash64(F.lit(2), text, id_column)})
    return (keyed.join(firsts, ["_key1", "_key2"], "left_semi").dropDuplicates(["_key1", "_key2"])
            .drop("_key1", "_key2"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document, and whether the document is the one to keep."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id",
                         F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
