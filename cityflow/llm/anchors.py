"""Anchors: a small, content-defined choice of positions that finds every repeated window.

Each window of a text picks the smallest hash among the short substrings in
it. Equal windows pick the same one, so a window whose pick occurs once in the
corpus occurs once itself. Only the picks are shuffled, about one for every
half window, not every window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityflow.llm.hashing import signed


def smallest(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For each run of ``width`` neighbours, the smallest value and the first place that has it."""
    values, places = hashes, np.arange(len(hashes))
    done = 1
    while done < width:
        step = min(done, width - done)
        right = values[step:] < values[:-step]
        places = np.where(right, places[step:], places[:-step])
        values = np.where(right, values[step:], values[:-step])
        done += step
    return values, places


def picks(values: np.ndarray, places: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(owner, value, number of places) for the distinct picks of each text."""
    fresh = np.ones(len(places), bool)
    fresh[1:] = (places[1:] != places[:-1]) | (owner[1:] != owner[:-1])
    owner, values = owner[fresh], values[fresh]
    order = np.lexsort((values, owner))
    owner, values = owner[order], values[order]
    first = np.ones(len(owner), bool)
    first[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(first)
    return owner[at], values[at], np.diff(np.append(at, len(owner)))


def pick_batch(batch: pa.RecordBatch, rows: np.ndarray, values: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [batch.column("key1").take(pa.array(rows)), batch.column("key2").take(pa.array(rows)), pa.array(signed(values)),
         pa.array(places > 1)], ["key1", "key2", "anchor", "again"])


PICKS = "key1 long, key2 long, anchor long, again boolean"


def repeated_anchors(found: DataFrame) -> DataFrame:
    """(key1, key2, anchors): each text's anchors that another place or another text has too.

    Counts are combined before the shuffle, so an anchor that most texts share
    is a few rows. Copies of a text count once.
    """
    shared = (found.groupBy("anchor").agg(F.min("key1").alias("low"), F.max("key1").alias("high"), F.max("again").alias("again"))
              .where("low < high or again").select("anchor"))
    return found.join(shared, "anchor").groupBy("key1", "key2").agg(F.collect_set("anchor").alias("anchors"))


def keyed_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """(doc, text, key1, key2): text as bytes, null as empty; the keys identify equal texts.

    Rows without an id come last in the order of ``doc``.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    return docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit((1 << 63) - 1)).alias("doc"), text.cast("binary").alias("text"),
                       F.xxhash64(F.lit(1), text).alias("key1"), F.xxhash64(F.lit(2), text).alias("key2"))


def listed(batch: pa.RecordBatch, name: str) -> Iterator[np.ndarray]:
    """The lists of a column of long arrays; null is empty."""
    column = batch.column(name)
    flat, offsets = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
    for a, b in zip(offsets[:-1], offsets[1:], strict=True):
        yield flat[a:b]
