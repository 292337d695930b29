"""Phrases whose words occur together far more often than apart.

The words of a language form a weighted graph: nodes are the word sequences one
shorter than the longest phrases, and an edge joins two that overlap in an
occurrence. Only edges are counted in the texts. A shorter phrase occurs as
often as its node is left, over an edge or because the text piece ends there.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.llm.hashing import LOWER, text_blocks
from cityflow.llm.stored import stored
from cityflow.operators.grouping import top_k_per_group
from cityflow.sources.tables import read_table

LONGEST = 3
LEAST_TIMES = 10
INSIDE_PERCENT = 50
PHRASES = 2000
NO_LANGUAGE = "und"
ONE = 1_000_000
ROWS_AT_ONCE = 50_000

# Pieces end at these characters and at U+000A to U+000D; words also at space and tab.
ENDS = np.zeros(256, bool)
ENDS[[*b".,;:!?", *range(10, 14)]] = True
BETWEEN = ENDS.copy()
BETWEEN[[9, 32]] = True


def longest_grams(data: np.ndarray, bounds: np.ndarray, longest: int) -> pa.Array:
    """From each word on, the longest sequence of up to ``longest`` words within its piece, joined by single spaces."""
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = ~BETWEEN[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    starts = np.flatnonzero(solid[1:] & (edge | ~solid[:-1]))
    stops = np.flatnonzero(solid[:-1] & (edge | ~solid[1:]))
    if not len(starts):
        return pa.array([], pa.binary())
    piece = np.cumsum(ENDS[data] | edge[:-1])[starts]
    last = np.arange(len(starts))
    for step in range(1, longest):
        last[:-step] += piece[step:] == piece[:-step]
    # One byte of white space stays after each word.
    kept = solid[1:-1] | solid[:-2]
    place = np.cumsum(kept) - 1
    line = np.where(solid[1:-1], LOWER[data], 32).astype(np.uint8)[kept]
    first, sizes = place[starts], place[stops[last] - 1] + 1 - place[starts]
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    taken = line[np.arange(offsets[-1]) + np.repeat(first - offsets[:-1], sizes)]
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(taken)])


def _edges(longest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch.column("lang")
            for language in pc.unique(languages):
                texts = batch.column("text").filter(pc.equal(languages, language))
                # Counting a block of text at a time bounds the memory; Spark adds up the counts.
                for _, data, bounds in text_blocks(texts):
                    counts = pc.value_counts(longest_grams(data, bounds, longest))
                    # Small batches, as each is held by both this process and the executor.
                    for at in range(0, len(counts), ROWS_AT_ONCE):
                        rows = counts.slice(at, ROWS_AT_ONCE).flatten()
                        yield pa.RecordBatch.from_arrays([pa.repeat(language, len(rows[0])), rows[0].cast(pa.string()), rows[1]],
                                                         ["lang", "phrase", "n"])
    return run


def words_of(phrase: str = "phrase") -> Column:
    return F.length(phrase) - F.length(F.replace(F.col(phrase), F.lit(" "))) + 1


def gram_counts(docs: DataFrame, lang_column: str, text_column: str, longest: int, least: int) -> tuple[DataFrame, DataFrame]:
    """Occurrences of all word sequences that occur ``least`` times or more, and all words by language."""
    texts = docs.select(F.coalesce(F.col(lang_column).cast("string"), F.lit(NO_LANGUAGE)).alias("lang"),
                        F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text"))
    edges = stored(texts.mapInArrow(_edges(longest), "lang string, phrase string, n long")
                   .groupBy("lang", "phrase").agg(F.sum("n").alias("n")).withColumn("words", words_of()), "edges", "zstd")
    level = edges.where(F.col("words") == longest)
    levels = [level.where(F.col("n") >= least)]
    for words in range(longest - 1, 0, -1):
        left = level.union(edges.where(F.col("words") == words))
        level = stored(left.groupBy("lang", F.substring_index("phrase", " ", words).alias("phrase")).agg(
            F.sum("n").alias("n")).withColumn("words", F.lit(words)), "nodes", "zstd")
        levels.append(level.where(F.col("n") >= least))
    totals = level.groupBy("lang").agg(F.sum("n").alias("total"))
    return stored(reduce(DataFrame.union, levels), "phrase-counts"), totals


def part(phrase: str, first: Column, count: Column) -> Column:
    """Words ``first`` (from 1) to ``first + count - 1`` of a phrase."""
    return F.array_join(F.slice(F.split(phrase, " "), first, count), " ")


def collocations(docs: DataFrame, lang_column: str = "lang", text_column: str = "text", longest: int = LONGEST,
                 least: int = LEAST_TIMES, inside_percent: int = INSIDE_PERCENT, count: int = PHRASES) -> DataFrame:
    """The ``count`` strongest phrases of 2 to ``longest`` words for each language.

    A phrase that occurs ``a`` times is cut in two at its weakest place, whose
    parts occur ``l`` and ``r`` times; its score is a * a / (l * r) in
    millionths, rounded down. A phrase is left out if a longer one holds it in
    ``inside_percent`` of its occurrences or more: its path through the graph
    has no real branch there, so only the longer phrase is told.

    Case of A to Z is ignored. Null texts count as empty, and null languages as
    ``und``. Repeated rows count each time. Without phrases the result is empty.
    """
    counts, totals = gram_counts(docs, lang_column, text_column, longest, least)
    phrases = counts.where("words > 1")
    inner = phrases.where("words > 2").select("lang", F.col("n").alias("longer"), F.explode(F.expr(
        "flatten(transform(sequence(2, words - 1), size -> transform(sequence(1, words - size + 1), "
        "at -> array_join(slice(split(phrase, ' '), at, size), ' '))))")).alias("phrase"))
    inner = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    open_ends = phrases.join(inner, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < inside_percent * F.col("n")))

    cut = open_ends.select("lang", "phrase", F.col("n").alias("a"), "words",
                           F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cut = cut.withColumns({"left": part("phrase", F.lit(1), F.col("k")),
                           "right": part("phrase", F.col("k") + 1, F.col("words") - F.col("k"))})
    known = counts.select("lang", "phrase", "n")
    cut = (cut.join(known.toDF("lang", "left", "l"), ["lang", "left"]).join(known.toDF("lang", "right", "r"), ["lang", "right"]))
    exact = {c: F.col(c).cast("decimal(19,0)") for c in "alr"}
    score = F.call_function("div", F.lit(ONE).cast("decimal(7,0)") * (exact["a"] * exact["a"]).cast("decimal(31,0)"),
                            exact["l"] * exact["r"])
    weakest = cut.withColumn("score", score).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    ranked = top_k_per_group(weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"), ["lang"],
                             [F.col("score").desc(), F.col("a").desc(), F.col("phrase").asc()], count)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r",
                                              F.col("total").alias("n"), "score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language over all documents."""
    return collocations(read_table(spark, tables_dir, "documents"))
