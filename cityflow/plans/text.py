"""Text statistics over lines of text files (``text_lines``: path, value).

Tokens follow the JVM ``split(" ")`` rule (see
:func:`cityflow.functions.text.split_single_space`); words, where named so,
are runs of non-white-space characters. Everything runs on native array and
string functions, so lines are tokenised inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.functions.text import (capitalize_first, count_suffix, is_blank_control,
                                     split_single_space, trim_control, word_count)
from cityflow.operators.grouping import top_k_per_group
from cityflow.session import use_utc
from cityflow.sinks.files import write_text_tuples
from cityflow.sources.files import text_scan
from cityflow.sources.tables import read_table, write_and_read

LINES = "text_lines"
# The word searched for in text lines by default.
NEEDLE = "banane"
# Runs of letters, marks and decimal digits.
WORD = r"[\p{L}\p{M}\p{Nd}]+"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, LINES)


def line_features(spark: SparkSession, tables_dir: str, needle: str = NEEDLE) -> DataFrame:
    """Each line lower- and upper-cased, its length, and whether it contains ``needle``."""
    t = _lines(spark, tables_dir)
    return t.select("path", F.lower("value").alias("lower_line"), F.upper("value").alias("upper_line"),
                    F.length("value").alias("length"), F.col("value").contains(needle).alias("has_needle"))


def tokens(df: DataFrame) -> DataFrame:
    """One row per token occurrence (path, token)."""
    return df.select("path", F.explode(split_single_space("value")).alias("token"))


def tokens_containing(spark: SparkSession, tables_dir: str, needle: str = NEEDLE) -> DataFrame:
    """Every token occurrence containing ``needle``, case-sensitively, with its path."""
    return tokens(_lines(spark, tables_dir)).where(F.col("token").contains(needle))


def line_token_filters(spark: SparkSession, tables_dir: str, suffix: str = "s") -> DataFrame:
    """Per line: token count, tokens ending with ``suffix``, and capitalised tokens."""
    t = _lines(spark, tables_dir).withColumn("__tokens", split_single_space("value"))
    return t.select("path", "value", F.size("__tokens").alias("token_count"),
                    count_suffix("__tokens", suffix).alias("suffix_count"),
                    F.transform("__tokens", capitalize_first).alias("capitalized"))


def first_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines counted by their first token; lines of only spaces have none."""
    t = _lines(spark, tables_dir).select(F.get(split_single_space("value"), 0).alias("first_token"))
    return t.where(F.col("first_token").isNotNull()).groupBy("first_token").agg(
        F.count(F.lit(1)).alias("lines"))


def text_length_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line with its length after trimming U+0000..U+0020 at both ends."""
    t = _lines(spark, tables_dir)
    return t.select("path", "value", F.length(trim_control("value")).alias("trimmed_length"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines occurring in more than one file (boilerplate), with file and row counts."""
    per_file = _lines(spark, tables_dir).groupBy("value", "path").agg(F.count(F.lit(1)).alias("__n"))
    out = per_file.groupBy("value").agg(F.count(F.lit(1)).alias("files"),
                                        F.sum("__n").cast("long").alias("occurrences"))
    return out.where(F.col("files") >= 2)


def text_file_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: lines, blank lines, words and characters."""
    t = _lines(spark, tables_dir)
    return t.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(is_blank_control("value"), 1)).alias("blank_lines"),
        F.sum(word_count("value")).cast("long").alias("words"),
        F.sum(F.length("value")).cast("long").alias("chars"))


# --- Word count over text files -------------------------------------------------------

def count_tokens(lines: DataFrame) -> DataFrame:
    """Occurrences of every single-space token (the empty token included)."""
    return lines.select(F.explode(split_single_space("value")).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("count"))


def read_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every text file under ``folder``, with the file's path."""
    return text_scan(spark, folder, with_path=True)


def save_counts_as_text(counts: DataFrame, out_dir: str) -> None:
    """Write ``(word,count)`` lines into one file in the new folder ``out_dir``; fails if ``out_dir`` exists.

    Counting stays parallel; only the finished counts pass through the task that writes the file.
    """
    write_text_tuples(counts.select("word", "count"), out_dir)


def read_saved_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Parse ``(word,count)`` lines back; the count follows the last comma."""
    t = text_scan(spark, out_dir)
    m = r"(?s)\A\((.*),([0-9]+)\)\z"
    return t.select(F.regexp_extract("value", m, 1).alias("word"),
                    F.regexp_extract("value", m, 2).cast("long").alias("count"))


def word_count_files(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Count the tokens of all text files under ``folder`` and save them under ``out_dir``.

    The input and output folders must be distinct: the output is never read
    as input. Returns the saved counts read back.
    """
    if out_dir.rstrip("/").startswith(folder.rstrip("/") + "/") or out_dir.rstrip("/") == folder.rstrip("/"):
        raise ValueError("the output folder must lie outside the input folder")
    save_counts_as_text(count_tokens(read_text_files(spark, folder)), out_dir)
    return read_saved_counts(spark, out_dir)


def file_keywords(lines: DataFrame, listed: int = 10) -> DataFrame:
    """The ``listed`` words of each file with the highest score, ties by code point.

    A word scores its occurrences in the file times the logarithm of all files over
    the files that have it, so a word of every file scores 0. Words are counted per
    file first; no task sees a file's text as a whole.
    """
    words = lines.select("path", F.explode(F.regexp_extract_all("value", F.lit(WORD), F.lit(0))).alias("word"))
    counts = write_and_read(words.groupBy("path", F.lower("word").alias("word")).agg(F.count(F.lit(1)).alias("occurrences")),
                            "file-words")
    files = lines.select("path").distinct().count()
    holders = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    score = F.round(F.col("occurrences") * F.log(F.lit(files) / F.col("files")), 6)
    scored = counts.join(holders, "word").select("path", "word", "occurrences", score.alias("score"))
    best = top_k_per_group(scored, ["path"], [F.col("score").desc(), F.col("word").asc()], listed, "keyword_rank")
    return best.select("path", "keyword_rank", "word", "occurrences", "score")


def text_file_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words that most set each text file apart from the others."""
    return file_keywords(_lines(spark, tables_dir))
