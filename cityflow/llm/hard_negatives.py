"""Hard negatives for training embeddings: rows of another label that score nearly as high as a positive.

Anchors are compared with all rows, a block of anchors at a time. The anchors
of a block form a spanning tree of near neighbours: a row's score at an anchor
differs from its score at the parent anchor by at most the distance of the two
anchors times the row's norm. Only rows whose bounds reach into the wanted range
of scores are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.operators.grouping import top_k_per_group
from cityflow.session import fresh_path
from cityflow.sources.tables import read_table, read_written

SCALE = 256
POSITIVES = NEGATIVES = 5
LOWEST_PERCENT = 80
ANCHORS_AT_ONCE = 4096
SCORES_AT_ONCE = 1 << 22
EXACT = 2.0 ** 53  # sums of doubles are exact below
LONGEST = 2.0 ** 31  # scores of vectors up to this norm fit 64 bits
RESULT = "anchor_id long, place int, positive_id long, positive_score long, id long, score long"


class Anchors(NamedTuple):
    """A block of anchors in tree order, parents first; the first is its own parent."""
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    parents: np.ndarray
    edges: np.ndarray


def quantised(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(rows, vectors): each component x as floor(256 * x), short vectors filled up with zeros.

    Left out are rows that are null or have a null or non-finite component, or
    are too long for their scores to fit 64 bits.
    """
    column = column.filter(column.is_valid()) if column.null_count else column
    sizes = column.value_lengths().to_numpy()
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out = np.zeros((len(sizes), int(sizes.max(initial=0))))
    out[row, place] = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(float) * SCALE)
    with np.errstate(invalid="ignore", over="ignore"):
        fits = np.linalg.norm(out, axis=1) < LONGEST
    return np.flatnonzero(fits), out[fits]


def taking_part(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors of the rows that can be compared."""
    batch = batch.filter(pa.array(~np.logical_or.reduce(
        [np.asarray(c.is_null()) for c in batch.columns])))
    rows, vectors = quantised(batch.column("vector"))
    return batch.column("id").to_numpy()[rows], batch.column("label").to_numpy()[rows], vectors


def in_tree_order(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Anchors:
    """The minimum spanning tree of the vectors, grown from the first one."""
    n = len(ids)
    order, parents, edges = np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n)
    distance, nearest, place = np.full(n, np.inf), np.zeros(n, np.int64), np.zeros(n, np.int64)
    at = 0
    for i in range(n):
        order[i], place[at] = at, i
        parents[i], edges[i] = place[nearest[at]], distance[at] if i else 0
        step = np.linalg.norm(vectors - vectors[at], axis=1)
        closer = (step < distance) & ~np.isneginf(distance)
        distance[closer], nearest[closer] = step[closer], at
        distance[at] = -np.inf
        at = int(np.argmin(np.where(np.isneginf(distance), np.inf, distance)))
    return Anchors(ids[order], labels[order], vectors[order], parents, edges)


def scored(anchors: Anchors, vectors: np.ndarray, wanted) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor, the rows that may lie in its range, and their scores.

    ``wanted(i)`` gives the lowest and highest score and the rows allowed for
    anchor ``i``.
    """
    width = max(vectors.shape[1], anchors.vectors.shape[1])
    a, x = (np.pad(v, ((0, 0), (0, width - v.shape[1]))) for v in (anchors.vectors, vectors))
    norms, sizes = np.linalg.norm(x, axis=1), np.linalg.norm(a, axis=1)
    if norms.max(initial=0) * sizes.max(initial=0) >= EXACT:
        a, x = a.astype(np.int64), x.astype(np.int64)
    low, high = np.empty((len(a), len(x))), np.empty((len(a), len(x)))
    for i, parent in enumerate(anchors.parents):
        reach = norms * sizes[i] + 1  # one more than needed covers rounding
        if i:
            change = norms * anchors.edges[i] + 1
            low[i], high[i] = np.maximum(low[parent] - change, -reach), np.minimum(high[parent] + change, reach)
        else:
            low[i], high[i] = -reach, reach
        least, most, allowed = wanted(i)
        rows = np.flatnonzero(allowed & (high[i] >= least) & (low[i] <= most))
        exact = (x if len(rows) == len(x) else x[rows]) @ a[i]
        low[i, rows] = high[i, rows] = exact
        inside = (exact >= least) & (exact <= most)
        yield i, rows[inside], exact[inside].astype(np.int64)


def first_of(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the highest scores, ties by smaller id."""
    if len(scores) > 8 * count:
        near = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
        return near[np.lexsort((ids[near], -scores[near]))[:count]]
    return np.lexsort((ids, -scores))[:count]


def _parts(batches: Iterator[pa.RecordBatch], anchors: Anchors):
    at_once = max(1, SCORES_AT_ONCE // len(anchors.ids))
    for batch in batches:
        ids, labels, vectors = taking_part(batch)
        for i in range(0, len(ids), at_once):
            yield ids[i:i + at_once], labels[i:i + at_once], vectors[i:i + at_once]


def _rows(found: dict, key) -> pa.RecordBatch:
    """Rows of RESULT from {place: (scores, ids)}, ``key(place)`` giving the first four columns."""
    rows = [(*key(at), i, s) for at, (scores, ids) in found.items() for s, i in zip(scores.tolist(), ids.tolist(), strict=True)]
    columns = zip(*rows, strict=True) if rows else [[]] * 6
    names = ["anchor_id", "place", "positive_id", "positive_score", "id", "score"]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if n == "place" else pa.int64())
                                       for n, c in zip(names, columns, strict=True)], names)


def _merge(found: dict, at, scores: np.ndarray, ids: np.ndarray, count: int) -> None:
    if at in found:
        scores, ids = np.concatenate((found[at][0], scores)), np.concatenate((found[at][1], ids))
    best = first_of(scores, ids, count)
    found[at] = scores[best], ids[best]


def best_positives(anchors: Anchors, count: int):
    """A task's best rows with each anchor's label, the anchor itself left out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict = {}
        for ids, labels, vectors in _parts(batches, anchors):
            def wanted(i, ids=ids, labels=labels):
                scores = found.get(i, ((),))[0]
                least = scores[-1] if len(scores) == count else -np.inf
                return least, np.inf, (labels == anchors.labels[i]) & (ids != anchors.ids[i])
            for i, rows, scores in scored(anchors, vectors, wanted):
                if len(rows):
                    _merge(found, i, scores, ids[rows], count)
        yield _rows(found, lambda i: (anchors.ids[i].item(), 0, None, None))
    return run


def best_negatives(anchors: Anchors, positives: dict, count: int, lowest_percent: int):
    """A task's best rows of other labels in the range below each positive's score."""
    def ranges(i):
        return [(-(-lowest_percent * score // 100), score) for _, _, score in positives.get(anchors.ids[i].item(), ())]

    bounds = [ranges(i) for i in range(len(anchors.ids))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict = {}
        for ids, labels, vectors in _parts(batches, anchors):
            def wanted(i, labels=labels):
                least, most = (f([b[at] for b in bounds[i]], default=0) for at, f in ((0, min), (1, max)))
                return least, most, (labels != anchors.labels[i]) & bool(bounds[i])
            for i, rows, scores in scored(anchors, vectors, wanted):
                for place, (least, most) in enumerate(bounds[i] if len(rows) else ()):
                    inside = (scores >= least) & (scores <= most)
                    if inside.any():
                        _merge(found, (i, place), scores[inside], ids[rows[inside]], count)
        yield _rows(found, lambda at: (anchors.ids[at[0]].item(), *positives[anchors.ids[at[0]].item()][at[1]]))
    return run


def hard_negatives(rows: DataFrame, anchor: Column, id_column: str = "vec_id", label_column: str = "label",
                   vector_column: str = "embedding", positives: int = POSITIVES, negatives: int = NEGATIVES,
                   lowest_percent: int = LOWEST_PERCENT) -> DataFrame:
    """For each anchor and each of its best ``positives``, up to ``negatives`` rows of another label.

    A score is the inner product of two vectors whose components x became
    floor(256 * x). Positives are the highest-scoring other rows with the
    anchor's label. Negatives score between ``lowest_percent`` of the positive's
    score and that score, the highest first. Ties go to the smaller id.

    ``anchor`` selects the anchors. Rows take no part if their id, label or
    vector is null, or a component is null or not finite, or the vector is so
    long (beyond 2^31) that its scores might not fit 64 bits. A short vector
    counts as filled up with zeros. Repeated rows can each be chosen; of
    anchors with the same id, only the least counts.

    Blocks of about 4,096 anchors pass through the driver, one after the other.
    Every task keeps its own best rows for each anchor, so the size of a label or
    of a group of equal vectors does not matter.
    """
    spark = rows.sparkSession
    vector = F.col(vector_column).cast("array<double>")
    table = rows.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"),
                        vector.alias("vector"), anchor.alias("anchor"))
    chosen = table.where("anchor and label is not null and vector is not null").drop("anchor")
    blocks = -(-chosen.count() // ANCHORS_AT_ONCE)
    best_first = [F.col("score").desc(), F.col("id").asc()]
    path = fresh_path(spark, "hard-negatives")
    table = table.drop("anchor")
    for block in range(blocks):
        part = chosen.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).groupBy("id").agg(
            F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*").toArrow().combine_chunks()
        ids, labels, vectors = taking_part(part.to_batches()[0]) if len(part) else ((), (), ())
        if not len(ids):
            continue
        anchors = in_tree_order(ids, labels, vectors)
        near = top_k_per_group(table.mapInArrow(best_positives(anchors, positives), RESULT),
                               ["anchor_id"], best_first, positives)
        known: dict = {}
        for r in near.select("anchor_id", "rank", "id", "score").collect():
            known.setdefault(r.anchor_id, []).append((r.rank, r.id, r.score))
        top_k_per_group(table.mapInArrow(best_negatives(anchors, known, negatives, lowest_percent), RESULT),
                        ["anchor_id", "place"], best_first, negatives).write.parquet(f"{path}/block={block}")
    found = read_written(spark, path, f"{RESULT}, rank int")
    return found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                        F.col("score").alias("negative_score"))


def embedding_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding; every seventh label is moved on by one of the ten labels."""
    rows = read_table(spark, tables_dir, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(rows.withColumn("label", moved), F.col("vec_id") % 100 == 0)
