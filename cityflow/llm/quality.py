"""Quality rules as a cascade that asks the most telling, cheapest rule first.

On a sample, each rule's running time and rejections are measured; rules then
run in order of rejections per second, and a document leaves at its first
failure. The order changes the work, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.llm.hashing import BYTE_VALUES, STEP, PrefixHash, Words, mixed, text_blocks
from cityflow.sources.tables import read_table

MIN_WORDS = 50
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

SYMBOLS = np.zeros(256, bool)
SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = True

# A rule sees the text and its counts and says whether the document fails.
Rule = Callable[[bytes, dict[str, int]], bool]


def mostly_symbols(text: bytes, counts: dict[str, int]) -> bool:
    """More than one symbol in five words: table residue, markup, line noise."""
    return 5 * counts["n_symbols"] > counts["n_words"]


def repeats_itself(text: bytes, counts: dict[str, int]) -> bool:
    """More than three words in ten lie in a repeated three-word window."""
    return 10 * counts["n_repeat_words"] > 3 * counts["n_words"]


def repeats_lines(text: bytes, counts: dict[str, int]) -> bool:
    """More than three lines in ten repeat an earlier line."""
    return 10 * counts["n_dup_lines"] > 3 * (text.count(b"\n") + 1)


def odd_word_length(text: bytes, counts: dict[str, int]) -> bool:
    """Words of under 2 or over 15 characters on average."""
    return not 2 * counts["n_words"] <= counts["word_chars"] <= 15 * counts["n_words"]


def mostly_capitals(text: bytes, counts: dict[str, int]) -> bool:
    """More than three words in ten are in capitals, single letters aside."""
    return 10 * sum(len(w) > 1 and w.isupper() for w in text.split()) > 3 * counts["n_words"]


def few_letters(text: bytes, counts: dict[str, int]) -> bool:
    """Fewer than six in ten non-space bytes belong to letters."""
    solid = b"".join(text.split())
    return 10 * len(solid.translate(None, bytes(b for b in range(128) if not chr(b).isalpha()))) < 6 * len(solid)


RULES: dict[str, Rule] = {r.__name__: r for r in (
    mostly_symbols, repeats_itself, repeats_lines, odd_word_length, mostly_capitals, few_letters)}


def text_counts(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """Word, character, symbol, line and repetition counts of each text in a block."""
    words, n = Words(data, bounds), len(bounds) - 1
    within = lambda marks: np.diff(np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])[bounds])
    in_words = np.zeros(len(data) + 1, np.int64)
    in_words[words.starts] += 1
    np.subtract.at(in_words, words.stops, 1)
    solid = np.cumsum(in_words[:-1]) > 0

    edges = np.union1d(np.flatnonzero(data == 10) + 1, bounds)
    starts, stops = edges[:-1], edges[1:]
    filled = np.searchsorted(words.starts, starts) < np.searchsorted(words.starts, stops)
    starts, stops = starts[filled], stops[filled]
    lengths = stops - starts - (data[stops - 1] == 10)
    owner = np.searchsorted(bounds, starts, "right") - 1
    lines = mixed(PrefixHash(BYTE_VALUES[data]).of(starts, lengths) + lengths.astype(np.uint64))
    _, first = np.unique(lines ^ mixed((owner.astype(np.uint64) + np.uint64(1)) * STEP), return_index=True)
    dup_lines = np.bincount(owner, minlength=n) - np.bincount(owner[first], minlength=n)

    windows = PrefixHash(words.hashes).windows(3)
    owner = np.repeat(np.arange(n), np.diff(words.first))
    at = np.flatnonzero(owner[:len(windows)] == owner[2:]) if len(windows) else np.zeros(0, np.int64)
    keys = mixed(windows[at]) ^ mixed((owner[at].astype(np.uint64) + np.uint64(1)) * STEP)
    _, which, found = np.unique(keys, return_inverse=True, return_counts=True)
    again = at[found[which] > 1]
    covered = np.zeros(len(words.starts), bool)
    for shift in range(3):
        covered[again + shift] = True
    return {"n_words": np.diff(words.first), "word_chars": within(solid & ((data & 0xC0) != 0x80)),
            "n_symbols": within(SYMBOLS[data]), "n_dup_lines": dup_lines,
            "n_repeat_words": np.bincount(owner[covered], minlength=n)}


def _documents(column: pa.Array) -> Iterator[tuple[bytes, dict[str, int]]]:
    for _, data, bounds in text_blocks(column):
        counts = text_counts(data, bounds)
        columns = [counts[c].tolist() for c in COUNTS]
        for i, values in enumerate(zip(*columns, strict=True)):
            yield data[bounds[i]:bounds[i + 1]].tobytes(), dict(zip(COUNTS, values, strict=True))


def rule_order(texts: DataFrame, rules: dict[str, Rule], sample_rows: int = 2000) -> list[str]:
    """Rule names by rejections per second over some ``sample_rows`` rows of ``texts`` (one column, ``text``)."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spent, failed = dict.fromkeys(rules, 1e-9), dict.fromkeys(rules, 0)
        for batch in batches:
            for text, counts in _documents(batch.column("text")):
                for name, rule in rules.items():
                    began = time.perf_counter()
                    failed[name] += counts["n_words"] > 0 and rule(text, counts)
                    spent[name] += time.perf_counter() - began
        yield pa.RecordBatch.from_pydict({"rule": list(rules), "s": list(spent.values()), "failed": list(failed.values())})

    share = min(1.0, sample_rows / max(texts.count(), 1))
    totals = texts.sample(share, seed=11).mapInArrow(measure, "rule string, s double, failed long").groupBy("rule").agg(
        (F.sum("failed") / F.sum("s")).alias("rate")).collect()
    rates = {r["rule"]: r["rate"] for r in totals}
    return sorted(rules, key=lambda name: (-rates.get(name, 0.0), name))


def quality_verdicts(docs: DataFrame, text_column: str = "text", rules: dict[str, Rule] = RULES,
                     sample_rows: int = 2000, verdict_column: str = "quality") -> DataFrame:
    """``docs`` plus ``verdict_column``: struct of the counts, ``base_failed`` and ``kept``.

    ``base_failed``: under 50 words, or over half of them in repeated windows;
    null, empty and blank texts fail. ``kept``: neither that nor any rule
    failed. Equal texts get equal verdicts.
    """
    text = F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text")
    order = rule_order(docs.select(text), rules, sample_rows)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, counts in _documents(batch.column("text")):
                few = counts["n_words"] < MIN_WORDS or 2 * counts["n_repeat_words"] > counts["n_words"]
                rows.append(counts | {"base_failed": few,
                                      "kept": not few and not any(rules[name](text, counts) for name in order)})
            found = pa.array(rows, pa.struct([*[(c, pa.int64()) for c in COUNTS], ("base_failed", pa.bool_()),
                                              ("kept", pa.bool_())]))
            yield pa.RecordBatch.from_arrays([batch.column("row"), found], ["row", "quality"])

    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    shape = docs.select(row).schema["row"].dataType.simpleString()
    counts = ", ".join(f"{c}: bigint" for c in COUNTS)
    judged = docs.select(row, text).mapInArrow(
        judge, f"row {shape}, quality struct<{counts}, base_failed: boolean, kept: boolean>")
    return judged.select("row.*", F.col("quality").alias(verdict_column))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and quality verdict of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return quality_verdicts(docs).select("doc_id", *[f"quality.{c}" for c in COUNTS], "quality.base_failed", "quality.kept")
