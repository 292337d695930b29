"""Fingerprint groups, phrases and hard negatives against brute force on small made-up rows, odd ones included."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from cityflow.llm import fingerprints, hard_negatives, phrases
from cityflow.llm.skew import join_by_hot_key

COLUMNS = "doc_id long, text string, lang string, fingerprint string, n string, key string"


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(11)
    vocabulary = ["".join(draw.choice("abcdé") for _ in range(draw.randint(1, 5))) for _ in range(40)] + ["x" * 5000]
    sentence = lambda n: " ".join(draw.choice(vocabulary) for _ in range(n))
    base = sentence(900)
    near = [base.replace(" ", "  ", 3) + " " + sentence(k) for k in range(25)]
    texts = [base, base.upper(), *near, *[f"New York! {sentence(6)}, new york\t{sentence(4)}\n" * 4 for _ in range(12)],
             "", None, " \t\n", "one", "One", "one two", ".,;", sentence(30_000), *[sentence(60) for _ in range(20)]]
    return [(i, t, [None, "en", "fr"][i % 3 if i % 5 else 1], "x", None, "y") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, COLUMNS)


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_fingerprint_groups_match_brute_force(spark, docs, rows):
    prints = {}
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0d]+", lower(text))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[j:j + 3]).encode(), seed=42)
                  for j in range(max(1, len(words) - 2))] if words else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for i in prints:
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2 and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    got = fingerprints.fingerprint_groups(docs).collect()
    assert {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in got} == {i: (prints[i], group[i]) for i in prints}
    assert len(got) == len(rows) and 1 < len(set(group.values())) < len(rows)


def test_fingerprint_groups_of_odd_rows(spark):
    odd = spark.createDataFrame([(None, "a b c d"), (None, None), (3, "a b c d"), (3, "a b c d"), (None, "e f g h i")],
                                "doc_id long, text string")
    got = Counter((r.doc_id, r.component_id) for r in fingerprints.fingerprint_groups(odd).collect())
    assert got == Counter({(3, 3): 2, (None, 3): 1, (None, None): 2})
    assert fingerprints.fingerprint_groups(odd.limit(0)).count() == 0


@pytest.mark.parametrize("sizes", [[2, 3, 1, 64, 65], [300, 2]])
def test_close_pairs_of_groups_beyond_one_word(sizes):
    draw = random.Random(3)
    groups = [draw.sample(range(1 << 11), n) for n in sizes]
    values = np.array([v << 30 for g in groups for v in g], np.uint64)
    bounds = np.cumsum([0, *sizes])
    want = {(i, j) for a, b in zip(bounds, bounds[1:]) for i in range(a, b) for j in range(a, i)
            if int(values[i] ^ values[j]).bit_count() <= 2}
    a, b = fingerprints.close_pairs(values, bounds)
    assert sorted(want) == sorted((int(max(p)), int(min(p))) for p in zip(a, b))


def expected_phrases(rows, longest, least, count):
    times, total, ranked = Counter(), Counter(), defaultdict(list)
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lower(text)):
            words, lang = re.findall(r"[^\x20\x09]+", piece), lang or "und"
            total[lang] += len(words)
            times.update((lang, *words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    kept = {g: a for g, a in times.items() if a >= least and len(g) > 2}
    inner = {(g[0], *g[i:i + k]) for g, a in kept.items() for k in range(2, len(g) - 1) for i in range(1, len(g) - k + 1)
             if 100 * a >= 50 * times[(g[0], *g[i:i + k])]}
    for g, a in kept.items():
        if g not in inner:
            parts = [(times[g[:k + 1]], times[(g[0], *g[k + 1:])]) for k in range(1, len(g) - 1)]
            score, _, (left, right) = min((10**6 * a * a // (x * y), k, (x, y)) for k, (x, y) in enumerate(parts))
            ranked[g[0]].append((-score, -a, " ".join(g[1:]).encode(), left, right))
    return {(lang, i + 1, p.decode(), -a, x, y, total[lang], -s) for lang, found in ranked.items()
            for i, (s, a, p, x, y) in enumerate(sorted(found)[:count])}


@pytest.mark.parametrize(("longest", "least", "count"), [(3, 10, 2000), (4, 3, 50), (2, 2, 7)])
def test_collocations_match_brute_force(docs, rows, longest, least, count):
    got = phrases.collocations(docs, longest=longest, least=least, count=count).collect()
    assert {tuple(r) for r in got} == expected_phrases(rows, longest, least, count) and got


def test_collocations_without_phrases(docs):
    assert phrases.collocations(docs.limit(0)).count() == 0
    assert phrases.collocations(docs.where("text is null")).count() == 0


def embeddings():
    """Clusters, equal vectors, ties, and vectors that are null, short, empty, not finite or huge."""
    draw = random.Random(7)
    centres = [[draw.gauss(0, 0.4) for _ in range(6)] for _ in range(4)]
    vectors = [[x + draw.gauss(0, 0.1) for x in draw.choice(centres)] for _ in range(300)]
    vectors += [centres[0]] * 80 + [None, [], [0.5], [math.nan] * 6, [math.inf] + [0.0] * 5, [0.1, None], [1e30] * 6]
    vectors += [[2.0**20] * 6, [2.0**20 + 1] * 6]
    return [(i, v, None if i % 41 == 40 else draw.randrange(3), "x") for i, v in enumerate(vectors)]


@pytest.mark.parametrize("block", [4096, 7])
def test_hard_negatives_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", block)
    rows = embeddings()
    whole = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, _ in rows if label is not None and v is not None
             and all(x is not None and math.isfinite(x) and abs(x) < 1e20 for x in v)]
    want = set()
    for anchor, a, label in whole:
        if anchor % 20 and anchor < 382:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v)), i, other == label) for i, v, other in whole if i != anchor)
        for p, positive, _ in [s for s in scored if s[2]][:5]:
            near = [s for s in scored if not s[2] and -80 * p <= -100 * s[0] <= -100 * p][:5]
            want |= {(anchor, positive, k + 1, i, -p, -n) for k, (n, i, _) in enumerate(near)}
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, score string").repartition(5)
    got = hard_negatives.hard_negatives(table, (F.col("vec_id") % 20 == 0) | (F.col("vec_id") >= 382)).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 100


def test_hard_negatives_without_anchors(spark):
    table = spark.createDataFrame(embeddings(), "vec_id long, embedding array<double>, label int, score string")
    assert hard_negatives.hard_negatives(table, F.lit(False)).count() == 0
    assert hard_negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert hard_negatives.hard_negatives(table.where("embedding is null"), F.lit(True)).count() == 0
    assert hard_negatives.hard_negatives(table, F.col("vec_id") == 383).count() == 0


def test_join_by_hot_key_keeps_every_row(spark):
    rows = spark.createDataFrame([(1, i) for i in range(3000)] + [(i, i) for i in range(500)] + [(None, 0)], "k long, v long")
    table = spark.createDataFrame([(i, f"t{i}") for i in range(400)], "k long, t string")
    got = join_by_hot_key(rows, table, "k")
    assert sorted(got.collect(), key=str) == sorted(rows.join(table, "k", "left").collect(), key=str)
