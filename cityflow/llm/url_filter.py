"""URL filtering: an explicit rule list, and mined rules for the other pages.

Pages that the list judges are the labelled examples. FP-growth finds the URL
tokens that go with a verdict; rules with enough support and confidence judge
the pages that the list leaves open.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.session import fresh_path
from cityflow.sources.tables import read_table

# Verdict, host and path prefix of each listed rule.
LISTED_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """Adds ``host`` (A-Z lower-cased) and ``path``; both empty without ``://``."""
    rest = F.when(F.col(url).contains("://"), F.substring(F.col(url), F.instr(F.col(url), "://") + 3,
                                                         F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"\A[^/?#]*", 0), ascii_uppercase, ascii_lowercase)
    return pages.withColumns({"host": host, "path": F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)})


def listed_rule(rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits ``host`` and ``path``: struct (rule, verdict), or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        found = F.when(fits, F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))
                       ).otherwise(found)
    return found


def url_tokens(url: str = "url") -> Column:
    """Distinct tokens of a URL: host labels, path segments, query names; numbers become ``#``."""
    named = lambda kind, parts: F.transform(
        F.filter(parts, lambda x: x != ""),
        lambda x: F.concat(F.lit(kind), F.regexp_replace(x, r"[0-9]+", "#")))
    query = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"\?([^#]*)", 1)
    return F.array_distinct(F.concat(
        named("host:", F.split("host", r"\.")), named("path:", F.split("path", "/")),
        named("query:", F.transform(F.split(query, "&"), lambda x: F.substring_index(x, "=", 1)))))


def mined_rules(labelled: DataFrame, min_support: float = 0.005, min_confidence: float = 0.9,
                training_rows: int = 5_000_000) -> DataFrame:
    """Rules (tokens, verdict, confidence) mined from rows with ``tokens`` and ``verdict``.

    ``training_rows`` bounds the sample that FP-growth reads. A rule is dropped
    when some of its tokens alone already give the verdict as surely. The
    support threshold bounds the number of rules: a URL of t tokens holds 2^t
    token sets, and each frequent set takes a share ``min_support`` of the rows.
    """
    n = labelled.count()
    sample = labelled.sample(min(1.0, training_rows / n), seed=7) if n > training_rows else labelled
    items = sample.select(F.concat("tokens", F.array(F.concat(F.lit("verdict:"), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items)
    rules = model.associationRules.where(F.col("consequent")[0].startswith("verdict:")).select(
        F.array_sort("antecedent").alias("tokens"), F.substring(F.col("consequent")[0], 9, 99).alias("verdict"),
        "confidence")
    path = fresh_path(labelled.sparkSession, "url-rules")
    rules.write.parquet(path)
    rules = labelled.sparkSession.read.parquet(path)
    token = rules.select(F.col("tokens").alias("_wide"), "verdict", F.col("confidence").alias("_wide_confidence"),
                         F.explode("tokens").alias("_token"))
    narrower = rules.select("*", F.col("tokens")[0].alias("_token"))
    covered = token.join(narrower, ["_token", "verdict"]).where(
        (F.size("tokens") < F.size("_wide")) & (F.col("confidence") >= F.col("_wide_confidence"))
        & (F.size(F.array_except("tokens", "_wide")) == 0)).select(F.col("_wide").alias("tokens"), "verdict")
    return rules.join(covered, ["tokens", "verdict"], "left_anti")


def mined_verdicts(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The surest mined rule's verdict for each row (url, tokens) that a rule fits.

    An inverted index finds the rules: each is filed under its first token, so
    a URL meets only rules with which it shares that token.
    """
    index = rules.select(F.col("tokens")[0].alias("token"), F.col("tokens").alias("needed"), "verdict",
                         "confidence")
    return (urls.select("url", "tokens", F.explode("tokens").alias("token")).join(index, "token")
            .where(F.size(F.array_except("needed", "tokens")) == 0)
            .groupBy("url").agg(F.max(F.struct("confidence", "verdict")).alias("best"))
            .select("url", F.col("best.verdict").alias("_mined")))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = LISTED_RULES,
               default: str = "allow") -> DataFrame:
    """``pages`` (with ``url``) plus ``host``, ``path``, ``rule`` and ``verdict``.

    The listed rule decides where one fits, then the surest mined rule, then
    ``default``. Null, empty and malformed URLs have an empty host and path and
    get the default. Repeated URLs get equal verdicts; with no labelled page
    there are no mined rules. Columns of those four names are replaced.
    """
    judged = with_host_and_path(pages).withColumn("_listed", listed_rule(rules))
    urls = judged.select("url", "host", "path", "_listed")
    labelled = urls.where(F.col("_listed").isNotNull()).select(
        url_tokens().alias("tokens"), F.col("_listed.verdict").alias("verdict"))
    open_urls = (urls.where(F.col("_listed").isNull() & F.col("url").isNotNull())
                 .groupBy("url").agg(F.first("host").alias("host"), F.first("path").alias("path"))
                 .select("url", url_tokens().alias("tokens")))
    mined = mined_verdicts(open_urls, mined_rules(labelled))
    return (judged.join(mined, "url", "left")
            .withColumns({"rule": F.col("_listed.rule"),
                          "verdict": F.coalesce("_listed.verdict", "_mined", F.lit(default))})
            .drop("_listed", "_mined"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block for every crawled page, with the listed rule that decided."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")
