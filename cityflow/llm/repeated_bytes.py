"""Suffix-sorted deduplication: every 400-byte string that occurs twice is removed everywhere.

Places where a repeat is possible are grouped by a shared anchor. Their
suffixes are merge-sorted; prefix hashes and binary search find how far two
suffixes agree, so a comparison takes a logarithmic number of steps. Equal
strings are neighbours in that order, and neighbours are compared byte by byte.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.llm.anchors import PICKS, keyed_texts, listed, pick_batch, picks, repeated_anchors, smallest
from cityflow.llm.hashing import BYTE_VALUES, PrefixHash, mixed, signed, text_blocks
from cityflow.llm.stored import stored
from cityflow.sources.tables import read_table

LENGTH = 400
ANCHOR = 32  # bytes of the short substrings that windows pick from


def _picked(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(starts of all windows, their texts, picked hashes, picked places) of a block."""
    if len(data) < LENGTH:
        none = np.zeros(0, np.int64)
        return none, none, none.astype(np.uint64), none
    values, places = smallest(mixed(PrefixHash(BYTE_VALUES[data]).windows(ANCHOR)), LENGTH - ANCHOR + 1)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    at = np.flatnonzero(owner[:len(values)] == owner[LENGTH - 1:])
    return at, owner[at], values[at], places[at]


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, bounds in text_blocks(batch.column("text")):
            _, owner, values, places = _picked(data, bounds)
            rows, values, places = picks(values, places, owner)
            yield pick_batch(batch, first + rows, values, places)


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each repeated anchor's place: the bytes of all windows that picked it.

    Places with equal bytes in one block repeat for certain. They leave as
    merged spans (``bytes`` null, ``most`` the end) and one row of bytes, so a
    line repeated through a long text does not become a row for each repeat.
    """
    for batch in batches:
        keys, anchors = [batch.column(c).to_numpy() for c in ("key1", "key2")], listed(batch, "anchors")
        for first, data, bounds in text_blocks(batch.column("text")):
            at, owner, values, places = _picked(data, bounds)
            ends = np.searchsorted(owner, np.arange(len(bounds)))
            found = []
            for i, (a, b) in enumerate(zip(ends[:-1], ends[1:], strict=True)):
                good = a + np.flatnonzero(np.isin(signed(values[a:b]), next(anchors)))
                heads = good[np.flatnonzero(np.diff(places[good], prepend=-1))]
                tails = good[np.flatnonzero(np.diff(places[good], append=-1))]
                found += zip(np.full(len(heads), first + i).tolist(), signed(values[heads]).tolist(), (at[heads] - bounds[i]).tolist(),
                             (places[heads] - at[heads]).tolist(), (places[heads] - at[tails]).tolist(),
                             [data[s:e + LENGTH].tobytes() for s, e in zip(at[heads], at[tails], strict=True)], strict=True)
            times = Counter(f[3:] for f in found)
            rows, sent = [], set()
            for row, anchor, start, most, least, text in found:
                same = (most, least, text)
                if times[same] > 1:
                    last = rows[-1] if rows and rows[-1][5] is None else None
                    if last and last[0] == row and last[3] >= start:
                        last[3] = max(last[3], start + len(text))
                    else:
                        rows.append([row, anchor, start, start + len(text), 0, None])
                    if same in sent:
                        continue
                    sent.add(same)
                    rows.insert(-1, [row, anchor, start, most, least, text])
                else:
                    rows.append([row, anchor, start, most, least, text])
            if rows:
                row, anchor, start, most, least, texts = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor, pa.int64()), *(pa.array(k[list(row)]) for k in keys),
                     *(pa.array(x, pa.int64()) for x in (start, most, least)), pa.array(texts, pa.binary())],
                    ["anchor", "key1", "key2", "start", "most", "least", "bytes"])


def compared(prefix: PrefixHash, data: np.ndarray, x: np.ndarray, y: np.ndarray, x_end: np.ndarray, y_end: np.ndarray) -> np.ndarray:
    """-1, 0 or 1 for each pair of suffixes, by binary search for their common extension."""
    low, high = np.zeros(len(x), np.int64), np.minimum(x_end - x, y_end - y)
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = prefix.of(x, middle) == prefix.of(y, middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    ended = (x + low >= x_end) | (y + low >= y_end)
    last = len(data) - 1
    by_byte = np.sign(data[np.minimum(x + low, last)].astype(np.int64) - data[np.minimum(y + low, last)])
    return np.where(ended, np.sign((x_end - x) - (y_end - y)), by_byte)


def suffix_order(prefix: PrefixHash, data: np.ndarray, at: np.ndarray, end: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Order of the suffixes data[at:end] within each group (``group`` is sorted): a merge sort.

    All merges of one run length happen together: every suffix finds its place
    in the neighbouring run by binary search.
    """
    n = len(at)
    order = np.arange(n)
    group_start = np.searchsorted(group, group)
    group_end = np.searchsorted(group, group, "right")
    width, biggest = 1, int((group_end - group_start).max(initial=0))
    while width < biggest:
        place = np.arange(n) - group_start
        run = place // width
        low = np.minimum(group_start + (run ^ 1) * width, group_end)
        high = np.minimum(low + width, group_end)
        other, right = low.copy(), run % 2 == 1
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) // 2
            x, y = order[open_], order[middle]
            sign = compared(prefix, data, at[y], at[x], end[y], end[x])
            before = (sign < 0) | ((sign == 0) & right[open_])
            low[open_] = np.where(before, middle + 1, low[open_])
            high[open_] = np.where(before, high[open_], middle)
        merged = np.empty(n, np.int64)
        merged[group_start + run // 2 * 2 * width + place % width + (low - other)] = order
        order, width = merged, width * 2
    return order


def repeated_windows(data: np.ndarray, at: np.ndarray, end: np.ndarray, least: np.ndarray, most: np.ndarray,
                     group: np.ndarray) -> np.ndarray:
    """marks[i, o]: whether the window o bytes before anchor i occurs at another anchor of its group.

    The order of the suffixes one byte earlier follows from the order at hand
    by a stable sort on that byte, so the suffixes are compared only once.
    """
    prefix = PrefixHash(BYTE_VALUES[data])
    order = suffix_order(prefix, data, at, end, group)
    marks = np.zeros((len(at), LENGTH), bool)
    partner = np.full(len(at), -1)
    for o in range(int(most.max(initial=-1)) + 1):
        if o:
            order = order[np.argsort(group[order] * 256 + data[np.maximum(at[order] - o, 0)], kind="stable")]
        live = order[(least[order] <= o) & (o <= most[order])]
        hashes = prefix.of(at[live] - o, LENGTH)
        pair = np.flatnonzero((hashes[1:] == hashes[:-1]) & (group[live[1:]] == group[live[:-1]]))
        x, y = live[pair], live[pair + 1]
        # A pair that was equal one byte later differs in no byte but the first, by which it was sorted.
        fresh = np.flatnonzero(partner[x] != y)
        sure = np.ones(len(x), bool)
        for part in np.array_split(fresh, len(fresh) // 10_000 + 1):
            reach = np.arange(LENGTH) - o
            sure[part] = (data[at[x[part]][:, None] + reach] == data[at[y[part]][:, None] + reach]).all(axis=1)
        x, y = x[sure], y[sure]
        partner[:] = -1
        partner[x] = y
        marks[x, o] = marks[y, o] = True
    return marks


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Removed spans from contexts sorted by anchor; whole groups are judged together."""
    names = ["key1", "key2", "start", "stop"]

    def judged(table: pa.Table) -> Iterator[pa.RecordBatch]:
        certain = pc.is_null(table.column("bytes"))
        for batch in table.filter(certain).select(["key1", "key2", "start", "most"]).to_batches():
            yield pa.RecordBatch.from_arrays(batch.columns, names)
        table = table.filter(pc.invert(certain))
        anchors, starts, most, least = (table.column(c).to_numpy() for c in ("anchor", "start", "most", "least"))
        texts = table.column("bytes").to_pylist()
        ends = np.cumsum([len(t) for t in texts])
        at = ends - np.array([len(t) for t in texts]) + most
        group = np.cumsum(np.diff(anchors, prepend=anchors[:1]) != 0)
        marks = repeated_windows(np.frombuffer(b"".join(texts), np.uint8), at, ends, least, most, group)
        edges = np.diff(np.pad(marks, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        (rows, near), (_, far) = np.nonzero(edges == 1), np.nonzero(edges == -1)
        anchor_at = (starts + most)[rows]
        yield pa.RecordBatch.from_arrays(
            [pa.array(table.column(c).to_numpy()[rows]) for c in ("key1", "key2")]
            + [pa.array(anchor_at - far + 1), pa.array(anchor_at - near + LENGTH)], names)

    def portions(table: pa.Table) -> Iterator[pa.Table]:
        """Runs of whole groups of some 1,000 rows, or one larger group."""
        anchors, start = table.column("anchor").to_numpy(), 0
        while start < len(anchors):
            stop = int(np.searchsorted(anchors, anchors[min(start + 1000, len(anchors) - 1)]))
            if stop <= start:
                stop = int(np.searchsorted(anchors, anchors[start], "right"))
            elif start + 1000 >= len(anchors):
                stop = len(anchors)
            yield table.slice(start, stop - start)
            start = stop

    held = []
    for batch in batches:
        if not batch.num_rows:
            continue
        anchors = batch.column("anchor").to_numpy()
        last = int(np.searchsorted(anchors, anchors[-1]))
        if held and anchors[0] != held[-1].column("anchor")[-1].as_py() or last:
            yield from chain.from_iterable(map(judged, portions(pa.Table.from_batches([*held, batch.slice(0, last)]))))
            held = []
        held.append(batch.slice(last))
    if held:
        yield from chain.from_iterable(map(judged, portions(pa.Table.from_batches(held))))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans, copied = zip(listed(batch, "starts"), listed(batch, "stops"), strict=True), batch.column("copied").to_pylist()
        rows = []
        for first, data, bounds in text_blocks(batch.column("text")):
            for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                starts, stops = next(spans)
                if copied[first + i] and b - a >= LENGTH:
                    starts, stops = np.array([0]), np.array([b - a])
                cut = np.zeros(b - a + 1, np.int64)
                np.add.at(cut, starts, 1)
                np.subtract.at(cut, stops, 1)
                gone = np.cumsum(cut[:-1]) > 0
                rows.append((data[a:b][~gone].tobytes(), b - a, int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())))
        texts, n, removed, count = zip(*rows, strict=True) if rows else ((), (), (), ())
        yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(texts, pa.binary()), *(pa.array(x, pa.int64()) for x in (n, removed, count))],
                                         ["doc", "text", "n_bytes", "n_removed", "n_spans"])


def without_repeated_bytes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, text, n_bytes, n_removed, n_spans): texts without any 400-byte string that occurs twice.

    ``text`` is binary: a removal may cut a character. Repeats count within a
    document too, may overlap, and go everywhere, the first place included.
    Null, empty and short texts lose nothing. Copies of a text of 400 or more
    bytes, repeated rows included, are removed whole.
    """
    texts = keyed_texts(docs, id_column, text_column)
    keys = ["key1", "key2"]
    copies = texts.groupBy(*keys).agg(F.min("doc").alias("first_doc"), (F.count("*") > 1).alias("copied"))
    none = F.array().cast("array<long>")
    info = copies.join(repeated_anchors(texts.select("text", *keys).mapInArrow(_anchors, PICKS)), keys, "left")
    info = stored(info.withColumn("anchors", F.coalesce("anchors", none)), "repeated-anchors")
    contexts = (texts.join(info, keys).where((F.col("doc") <= F.col("first_doc")) & (F.size("anchors") > 0))
                .select("text", *keys, "anchors")
                .mapInArrow(_contexts, "anchor long, key1 long, key2 long, start long, most long, least long, bytes binary"))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spans = (contexts.repartition(partitions, "anchor").sortWithinPartitions("anchor")
             .mapInArrow(_spans, "key1 long, key2 long, start long, stop long").groupBy(*keys)
             .agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
             .select(*keys, F.col("spans.start").alias("starts"), F.col("spans.stop").alias("stops")))
    info = info.join(spans, keys, "left")
    cut = (texts.join(info, keys).select("doc", "text", "copied", F.coalesce("starts", none).alias("starts"), F.coalesce("stops", none).alias("stops"))
           .mapInArrow(_cut, "doc long, text binary, n_bytes long, n_removed long, n_spans long"))
    return cut.select(F.when(F.col("doc") < (1 << 63) - 1, F.col("doc")).alias(id_column), F.col("text").alias(text_column),
                      "n_bytes", "n_removed", "n_spans")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes removed from every document, with a digest of those that stay."""
    docs = without_repeated_bytes(read_table(spark, tables_dir, "documents"))
    return docs.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))
