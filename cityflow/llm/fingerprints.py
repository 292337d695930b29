"""Near-duplicate documents by 64-bit fingerprints of their word sequences.

Each bit of a fingerprint is the majority of that bit in the hashes of all
3-word shingles, so documents with nearly the same shingles differ in few bits.
Documents whose fingerprints differ in at most two bits are linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.llm.components import components
from cityflow.llm.hashing import signed
from cityflow.llm.skew import join_by_hot_key
from cityflow.llm.stored import stored
from cityflow.sources.tables import read_table

SHINGLE = 3
SEED = 42
RADIUS = 2
BYTES = 8
AT_ONCE = 1 << 20  # shingles
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes) -> int:
    """The bits that are set in over half of the shingles' hashes; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(SHINGLE, len(words))
    starts, ends = starts[:len(words) - size + 1], ends[size - 1:]
    line, times = b" ".join(words), np.zeros((8, 256), np.int64)
    for i in range(0, len(starts), AT_ONCE):
        pairs = zip(starts[i:i + AT_ONCE].tolist(), ends[i:i + AT_ONCE].tolist(), strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in pairs], "<u8")
        times += [np.bincount(byte, minlength=256) for byte in hashes.view(np.uint8).reshape(-1, 8).T]
    ones = (times @ BITS).ravel()
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.array([fingerprint(t.as_buffer().to_pybytes()) for t in batch.column("text")], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(signed(prints))], ["doc_id", "fingerprint"])


def lanes(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Groups of values laid out for comparison, 64 of a group side by side in each word.

    Gives the bit planes (one word holds one bit of 64 values), the lanes in
    use, the index of each word's first value, and the number of words from
    each word to the end of its group.
    """
    sizes = np.diff(bounds)
    words = -(-sizes // 64)
    last = np.cumsum(words)
    place = np.arange(last[-1]) - np.repeat(last - words, words)
    first = np.repeat(bounds[:-1], words) + 64 * place
    lane = np.uint64(1) << ((np.arange(len(values)) - np.repeat(bounds[:-1], sizes)) % 64).astype(np.uint64)
    varied = np.bitwise_or.reduce(values ^ np.repeat(values[bounds[:-1]], sizes))
    planes = [np.add.reduceat(np.where(values >> np.uint64(p) & np.uint64(1), lane, np.uint64(0)), first)
              for p in range(64) if int(varied) >> p & 1]
    return np.array(planes), np.add.reduceat(lane, first), first, np.repeat(words, words) - place


def within_radius(planes: np.ndarray, a: np.ndarray, b: np.ndarray, lane: int, used: np.ndarray) -> np.ndarray:
    """For each pair of words, the lanes of ``b`` whose value differs from one value of ``a`` in few bits.

    All 64 distances of a word grow together, one bit plane after the other,
    in counters that are themselves stored bit by bit. Counters start so high
    that they overflow just beyond the radius. Words whose lanes have all
    overflowed are given up early.
    """
    digits = RADIUS.bit_length()
    start = (1 << digits) - 1 - RADIUS
    found = np.zeros(len(b), np.uint64)
    rows, counters = np.arange(len(b)), [np.full(len(b), ALL if start >> d & 1 else 0, np.uint64) for d in range(digits)]
    over = ~used[b]
    for i, plane in enumerate(planes):
        carry = plane[b] ^ (np.uint64(0) - (plane[a] >> np.uint64(lane) & np.uint64(1)))
        for d in range(digits):
            counters[d], carry = counters[d] ^ carry, counters[d] & carry
        over |= carry
        if i % 4 == 3:
            open_words = over != ALL
            if 2 * np.count_nonzero(open_words) < len(open_words):
                a, b, rows, over = a[open_words], b[open_words], rows[open_words], over[open_words]
                counters = [c[open_words] for c in counters]
    found[rows] = ~over
    return found


def close_pairs(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of all pairs within the radius in the same group; values of a group are distinct."""
    planes, used, first, following = lanes(values, bounds)
    pairs = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for step in range(int(following.max(initial=0))):
        near = np.flatnonzero(following > step)
        for lane in range(64):
            a = near[(used[near] >> np.uint64(lane) & np.uint64(1)).astype(bool)]
            if not len(a):
                break
            found = within_radius(planes, a, a + step, lane, used)
            if not step:
                found &= ALL << np.uint64(lane) << np.uint64(1) if lane < 63 else np.uint64(0)
            hit = np.flatnonzero(found)
            bits = np.unpackbits(found[hit].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            word, other = np.nonzero(bits)
            pairs.append((first[a[hit[word]]] + lane, first[a[hit[word]] + step] + other))
    return tuple(np.concatenate(x) for x in zip(*pairs, strict=True))


def smallest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` points, the smallest index that the pairs (a, b) connect it to."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        if (least == root[a]).all() and (least == root[b]).all():
            return root
        np.minimum.at(root, root[a], least)
        np.minimum.at(root, root[b], least)
        root = root[root]


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = batch.column("members")
        values = members.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        if not len(values):
            continue
        bounds = np.concatenate(([0], np.cumsum(members.value_lengths().to_numpy())))
        root = smallest_linked(len(values), *close_pairs(values, bounds))
        at = np.flatnonzero(root < np.arange(len(root)))
        yield pa.RecordBatch.from_arrays([pa.array(signed(values[at])), pa.array(signed(values[root[at]]))], ["a", "b"])


def fingerprint_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, ``fingerprint`` (long) and ``component_id``, the smallest id of its group.

    Equal fingerprints are compared once. Two fingerprints within the radius
    agree in at least six of their eight bytes, so each is filed under every
    choice of six bytes, and compared with those that share them. Such a group
    has at most 65,536 members, as only two bytes are free. It reports one link
    for each member, not its pairs.

    Texts that are null, empty or without words have fingerprint 0 and are
    linked like any other. Null ids are allowed; ``component_id`` is null if the
    whole group has none. Repeated rows stay.
    """
    text = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    rows = stored(docs.select(F.col(id_column).cast("long").alias("doc_id"), text.alias("text"))
                  .mapInArrow(_fingerprints, "doc_id long, fingerprint long"), "fingerprints")
    distinct = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    masks = [signed(np.array([sum(0xFF << 8 * b for b in kept)], np.uint64))[0].item()
             for kept in combinations(range(BYTES), BYTES - RADIUS)]
    filed = distinct.select("fingerprint", F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])))
    groups = filed.groupBy("pos", "col").agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1)
    roots = components(groups.select("members").mapInArrow(_links, "a long, b long")).toDF("fingerprint", "root")

    placed = stored(distinct.join(roots, "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")), "placed-fingerprints")
    heads = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_print = join_by_hot_key(placed.drop("first_id"), heads, "root").select("fingerprint", "component_id")
    return join_by_hot_key(rows, by_print, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document as 16 hexadecimal digits, and its near-duplicate group."""
    groups = fingerprint_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
