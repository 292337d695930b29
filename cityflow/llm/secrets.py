"""Secret scan: known credential forms, and strings that pass for random.

Known forms are found by pattern. Any other long run of code-like characters
takes a battery of randomness tests; a false-discovery control over the whole
corpus, separate for short and long runs, decides which of them are secrets.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.sources.tables import read_table

# Kind, pattern, the group whose length counts, and its least length.
KNOWN_FORMS = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    # Shorter runs would be dropped, and a run has one match either way.
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]

# Runs that the tests judge: 20 or more code-like characters with a letter and a digit. An assignment is
# passed over, and so is a run that ends with its name.
NAMES = "(?i:password|passwd|secret|token|api_?key)"
RUN = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}+"
CANDIDATE = f"""{NAMES}["']?\\x20*[:=]\\x20*["']?[A-Za-z0-9+/_.=-]+|({RUN})(?!(?<={NAMES})["']?\\x20*[:=])"""
KNOWN_RUN = "AKIA[A-Z0-9]{16}|[0-9a-f]{24}"

# Encoding, pattern, alphabet size, chance that two neighbours of a random
# string differ in character class, and sum of squared character shares in text.
ENCODINGS = [
    ("hex", r"\A([0-9a-f]+|[0-9A-F]+)\z", 16, 0.47, 0.10),
    ("base32", r"\A[A-Z2-7]+\z", 32, 0.30, 0.065),
    ("base36", r"\A([0-9a-z]+|[0-9A-Z]+)\z", 36, 0.40, 0.065),
    ("base64", r"", 64, 0.62, 0.065),
]

TEXT_CLASS_CHANGES = 0.08  # share of neighbours in ordinary words and numbers that differ in class
TEXT_CORRELATION = 0.75  # serial correlation of counters, alphabets and repeated characters
STEPS = 8  # histogram steps for each power of ten of a p-value
MOST_STEPS = 30 * STEPS


def bound(value: Column, use) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def pieces(text: Column, pattern: str, group: int) -> Column:
    """The text cut at the matches of ``pattern``: each ``gap``, the ``hit`` behind it, and the hit's ``group`` as ``value``.

    The last gap has no hit (null).
    """
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    valued = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else hits
    return F.arrays_zip(F.split(text, pattern, -1).alias("gap"), hits.alias("hit"), valued.alias("value"))


def running_totals(sizes: Column) -> Column:
    """Sums of all array elements up to each one.

    Every step adds the element 1, 2, 4, ... places before, so a long array
    takes few steps over all of it.
    """
    def add(totals: Column, step: Column) -> Column:
        back = F.least(F.pow(F.lit(2), step).cast("int"), F.size(totals))
        before = F.concat(F.array_repeat(F.lit(0), back), F.slice(totals, F.lit(1), F.size(totals) - back))
        return F.zip_with(totals, before, lambda x, y: x + y)

    steps = F.ceil(F.log2(F.greatest(F.size(sizes), F.lit(2)))).cast("int")
    return F.aggregate(F.sequence(F.lit(0), steps - 1), sizes, add)


def matches(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Spans (start, end, kind, value) of ``pattern``; positions count code points."""
    none = F.array().cast("array<struct<start:int,end:int,kind:string,value:string>>")

    def located(cut: Column) -> Column:
        ends = running_totals(F.transform(cut, lambda x: F.length(x["gap"]) + F.coalesce(F.length(x["hit"]), F.lit(0))))
        spans = F.zip_with(cut, ends, lambda x, end: F.struct(
            (end - F.length(x["hit"])).alias("start"), end.alias("end"), F.lit(kind).alias("kind"), x["value"].alias("value")))
        return F.filter(spans, lambda x: F.length(x["value"]) >= least)

    return F.when(text.rlike(pattern), bound(pieces(text, pattern, group), located)).otherwise(none)


def normal_cdf(z: Column) -> Column:
    """Lower tail of the standard normal distribution (Zelen and Severo's approximation)."""
    t = 1 / (1 + 0.2316419 * F.abs(z))
    series = t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
    tail = F.exp(-z * z / 2) / math.sqrt(2 * math.pi) * series
    return F.when(z > 0, 1 - tail).otherwise(tail)


# Words of a run end at hyphens, slashes and the like, and where a capital or digit follows small letters.
WORD_ENDS = r"[+/_-]+|(?<=[a-z]{2})(?=[A-Z0-9])|(?=[A-Z][a-z]{2})"


def text_chance(run: Column) -> Column:
    """How likely ordinary text is to look as random as ``run`` does.

    Paths, titles and names in code are words put together, so only what happens
    within a word counts. Chi-squared: text uses few characters of the inferred
    alphabet, so its statistic is large. Runs: words seldom change between digits,
    capitals and small letters. Serial correlation: counters and alphabets move
    steadily. The first two speak against words and are combined (Stouffer's
    method); the third speaks against counters. The less decisive verdict counts.
    """
    return bound(F.trim(F.regexp_replace(run, WORD_ENDS, " ")), lambda words: bound(
        F.replace(words, F.lit(" "), F.lit("")), lambda value: _text_chance(words, value)))


def _text_chance(words: Column, value: Column) -> Column:
    def by_encoding(i: int) -> Column:
        out = F.lit(float(ENCODINGS[-1][i]))
        for e in reversed(ENCODINGS[:-1]):
            out = F.when(value.rlike(e[1]), F.lit(float(e[i]))).otherwise(out)
        return out

    n = F.length(value).cast("double")
    size, squares = by_encoding(2), by_encoding(4)
    chars = F.split(value, "")
    same = F.aggregate(F.array_distinct(chars), F.lit(0.0), lambda a, c: a + F.pow(
        n - F.length(F.replace(value, c, F.lit(""))), F.lit(2.0)))
    excess = n * (size * squares - 1)
    chi = (size * same / n - n - (size - 1) - excess) / F.sqrt(2 * (size - 1) + 4 * excess)

    classes = words
    for pattern, mark in (("[A-Z]?[a-z]+", "a"), ("[A-Z]+", "A"), ("[0-9]+", "0")):
        classes = F.regexp_replace(classes, pattern, mark)
    n_words = F.regexp_count(words, F.lit(" +")) + 1
    changes = F.length(F.replace(classes, F.lit(" "), F.lit(""))) - n_words
    expected = F.greatest(n - n_words, F.lit(1.0)) * TEXT_CLASS_CHANGES
    runs = (changes - 0.5 - expected) / F.sqrt(expected * (1 - TEXT_CLASS_CHANGES))

    def correlation(codes: Column) -> Column:
        total = lambda xs: F.aggregate(xs, F.lit(0.0), lambda a, x: a + x)

        def centred(xs: Column) -> Column:
            next_ones = F.slice(xs, F.lit(2), F.greatest(F.size(xs) - 1, F.lit(0)))
            pairs = F.zip_with(xs, next_ones, lambda x, y: x * F.coalesce(y, F.lit(0.0)))
            return total(pairs) / F.greatest(total(F.transform(xs, lambda x: x * x)), F.lit(1e-9))

        return bound(total(codes) / n, lambda mean: bound(F.transform(codes, lambda x: x - mean), centred))

    r = bound(F.transform(chars, lambda c: F.ascii(c).cast("double")), correlation)
    serial = (F.atanh(F.least(F.abs(r), F.lit(0.999))) - math.atanh(TEXT_CORRELATION)) * F.sqrt(F.greatest(n - 3, F.lit(1.0)))
    return bound(F.greatest((chi - runs) / math.sqrt(2), serial), normal_cdf)


def length_class(value: Column) -> Column:
    """Runs of 20-31, 32-63 and 64 or more characters are controlled apart."""
    return F.when(F.length(value) < 32, 0).when(F.length(value) < 64, 1).otherwise(2)


def chance_step(value: Column) -> Column:
    """The text chance as a whole number of steps below 1."""
    chance = F.greatest(text_chance(value), F.lit(1e-30))
    return F.least(F.floor(-F.log10(chance) * STEPS), F.lit(MOST_STEPS)).cast("int")


def discovery_limits(docs: DataFrame, text_column: str = "text", false_share: float = 0.05) -> dict[int, int]:
    """For each length class, the step from which runs count as random.

    Benjamini and Hochberg's rule over a histogram of all runs: three length
    classes with 241 steps each reach the driver, whatever the corpus size.
    """
    runs = docs.where(F.col(text_column).rlike(RUN)).select(F.explode(
        F.regexp_extract_all(F.col(text_column), F.lit(CANDIDATE), F.lit(1))).alias("run")).where(judged(F.col("run")))
    counts = runs.select(length_class(F.col("run")).alias("length_class"), chance_step(F.col("run")).alias("step")
                         ).groupBy("length_class", "step").count().collect()
    limits = {}
    for length in {r["length_class"] for r in counts}:
        steps = {r["step"]: r["count"] for r in counts if r["length_class"] == length}
        total, so_far = sum(steps.values()), 0
        for step in sorted(steps, reverse=True):
            so_far += steps[step]
            if total * 10 ** (-step / STEPS) <= false_share * so_far:
                limits[length] = step
    return limits


def judged(run: Column) -> Column:
    """Whether a run is left to the tests: it was captured, and holds no known form."""
    return (F.length(run) > 0) & ~run.rlike(KNOWN_RUN)


def passes_for_random(run: Column, limits: dict[int, int]) -> Column:
    least = F.lit(MOST_STEPS + 1)
    for length, step in limits.items():
        least = F.when(length_class(run) == length, step).otherwise(least)
    return judged(run) & (chance_step(run) >= least)


def secret_spans(text: Column, limits: dict[int, int]) -> Column:
    """All spans by start, then kind; ``random`` ones only where no known form lies."""
    runs = F.filter(matches(text, "random", CANDIDATE, 1, 20), lambda x: passes_for_random(x["value"], limits))
    order = {kind: i for i, kind in enumerate([*[f[0] for f in KNOWN_FORMS], "random"])}
    rank = F.create_map(*[F.lit(v) for pair in order.items() for v in pair])
    ranked = F.transform(F.concat(*[matches(text, *form) for form in KNOWN_FORMS], runs), lambda x: F.struct(
        x["start"].alias("start"), rank[x["kind"]].alias("rank"), x["end"].alias("end"), x["kind"].alias("kind")))
    return F.array_sort(ranked)


def find_secrets(docs: DataFrame, text_column: str = "text", spans_column: str = "secret_spans") -> DataFrame:
    """``docs`` plus an array of spans (start, rank, end, kind), in order of start.

    A null or empty text has no spans. Overlapping known forms are all kept.
    """
    limits = discovery_limits(docs, text_column)
    return docs.withColumn(spans_column, secret_spans(F.coalesce(F.col(text_column), F.lit("")), limits))


def redact_secrets(docs: DataFrame, text_column: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in the text replaced by ``mark``; other columns stay as they are.

    Assignments are replaced first, then the other known forms, then random
    strings. Texts without secrets, null included, do not change.
    """
    def replaced(text: Column, pattern: str, group: int, is_secret) -> Column:
        marked = F.transform(pieces(text, pattern, group), lambda x: F.array(
            x["gap"], F.when(is_secret(x["value"]), F.lit(mark)).otherwise(x["hit"])))
        return F.when(text.rlike(pattern), F.array_join(F.flatten(marked), "")).otherwise(text)

    limits = discovery_limits(docs, text_column)
    for _, pattern, group, least in KNOWN_FORMS:
        long_enough = lambda value, least=least: F.length(value) >= least
        docs = docs.withColumn(text_column, replaced(F.col(text_column), pattern, group, long_enough))
    return docs.withColumn(text_column, replaced(F.col(text_column), CANDIDATE, 1, lambda value: passes_for_random(value, limits)))


def joined_spans(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, positions and a digest of the secrets in every document."""
    docs = find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    spans = F.col("secret_spans")
    count = lambda kind: F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    known = F.filter(spans, lambda x: x["kind"] != "random")
    return docs.select("doc_id", *[count(form[0]) for form in KNOWN_FORMS],
                       F.sha2(joined_spans(known), 256).alias("base_sha256"), joined_spans(spans).alias("spans"))
