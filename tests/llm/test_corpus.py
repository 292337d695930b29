"""Corpus operators against brute force on small made-up rows, odd ones included."""

from __future__ import annotations

import base64
import hashlib
import random
import re
import string
import textwrap
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cityflow.llm import (decontamination, licenses, near_duplicates, packing, quality, repeated_bytes, repeated_windows,
                          secrets, sharding, url_filter)
from cityflow.session import fresh_path
from tests.conftest import data_root

COLUMNS = "doc_id long, text string, key1 string, n_shingles string"


def made_up_rows():
    """Copies, edited copies, shared passages, repeated lines, and odd rows."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 7)))
    text = lambda n: " ".join(word() for _ in range(n))
    base, passage = text(150), text(90)
    edited = base.split()
    edited[70] = "other"
    rows = [base, base.upper(), base, " ".join(edited), f"{text(60)} {passage} {text(30)}", f"{text(9)}\n{passage}\n{text(40)}",
            "same line here again\n" * 60, "ab " * 400, "", None, " \t\n", "one two", "one two", text(3000), *[text(80) for _ in range(6)]]
    return [(i, t, "x", None) for i, t in enumerate(rows)]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame([(None, "a b c"), (None, None), (3, "a b c"), (3, "a b c"), (3, "other words " * 60)],
                                 "doc_id long, text string")


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)


def words(text):
    return (text or "").encode().split()


def test_near_duplicates_match_brute_force(docs, odd_docs, no_docs, rows):
    def shingles(text):
        w = words((text or "").lower())
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets, group = [shingles(t) for _, t, *_ in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in range(len(rows))}
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(group)
    assert near_duplicates.without_near_duplicates(odd_docs).count() == 3
    assert near_duplicates.near_duplicate_groups(no_docs).count() == 0


def test_repeated_windows_match_brute_force(docs, odd_docs, no_docs, rows):
    seen, want = set(), {}
    for i, text, *_ in rows:
        w = words(text)
        gone = set()
        for j in range(len(w) - 19):
            window = tuple(w[j:j + 20])
            gone |= set(range(j, j + 20)) if window in seen else set()
            seen.add(window)
        want[i] = (len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode())
    got = repeated_windows.without_repeated_windows(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in got} == want
    assert repeated_windows.without_repeated_windows(odd_docs).count() == 5
    assert repeated_windows.without_repeated_windows(no_docs).count() == 0


def test_repeated_bytes_match_brute_force(docs, odd_docs, no_docs, rows):
    texts = {i: (t or "").encode() for i, t, *_ in rows}
    times = Counter(t[j:j + 400] for t in texts.values() for j in range(len(t) - 399))
    want = {}
    for i, t in texts.items():
        gone = {k for j in range(len(t) - 399) if times[t[j:j + 400]] > 1 for k in range(j, j + 400)}
        want[i] = (len(t), len(gone), sum(k - 1 not in gone for k in gone), bytes(b for k, b in enumerate(t) if k not in gone))
    got = repeated_bytes.without_repeated_bytes(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.text)) for r in got} == want
    assert repeated_bytes.without_repeated_bytes(odd_docs).count() == 5
    assert repeated_bytes.without_repeated_bytes(no_docs).count() == 0


def test_quality_verdicts(docs, no_docs):
    out = quality.quality_verdicts(docs)
    assert out.columns == [*docs.columns, "quality"]
    kept = {r.doc_id for r in out.where("quality.kept").collect()}
    assert {0, 2, 3, 4, 13} <= kept and not kept & {6, 7, 8, 9, 10, 11, 12} and 1 not in kept
    assert quality.quality_verdicts(no_docs).count() == 0


def test_packing_round_trip(docs, no_docs, rows):
    from tokenizers import Tokenizer

    source = packing.read_tokenizer()
    pieces = packing.packed_pieces(docs, source).collect()
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    in_order = sorted(pieces, key=lambda p: p.sequence_id)
    assert all(a.length <= b.length for a, b in zip(in_order, in_order[1:]) if a.sequence_id >> 33 == b.sequence_id >> 33)
    for i, text, *_ in rows:
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert all(p.length & (p.length - 1) == 0 and p.length <= 4096 for p in own)
        want = Tokenizer.from_str(source).encode(text or "", add_special_tokens=False).ids + [2]
        assert [t for p in own for t in p.tokens] == want
    assert packing.packed_pieces(no_docs, source).count() == 0


def test_decontamination_finds_changed_slots(spark):
    # Made-up questions: the second text changes a name and a number alike, the third mixes two names up.
    question = "if {0} has {1} red apples and gives half of them to a friend then how many apples does {2} keep"
    benchmark = spark.createDataFrame([(1, question.format("Anna", 12, "Anna")), (2, None)], "item_id long, text string")
    docs = spark.createDataFrame([(1, "some words before " + question.format("Anna", 12, "Anna")), (2, question.format("Omar", 30, "Omar")),
                                  (3, question.format("Omar", 30, "Lena")), (4, "nothing of that kind " * 9), (5, None), (None, "")],
                                 "doc_id long, text string")
    assert {r.doc_id for r in decontamination.benchmark_matches(docs, benchmark).collect()} >= {1, 2}
    left = decontamination.without_benchmark(docs, benchmark)
    assert left.columns == docs.columns and {4, 5, None} <= {r.doc_id for r in left.collect()} <= {3, 4, 5, None}


def matched(spark, items, texts):
    """(document, item) pairs by their places in the lists."""
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {(r.doc_id, r.item_id): r.n_windows for r in decontamination.benchmark_matches(docs, benchmark).collect()}


def test_decontamination_finds_short_items_in_long_documents(spark):
    # Made-up questions.
    items = ["Which planet is the largest one in our solar system?", "Name 3 noble gases."]
    texts = [f"{'some words before it ' * 5}{item} {'and others after it ' * 5}" for item in items]
    assert matched(spark, items, [*texts, "Which planet is the largest", "some words " * 20, "name 4 noble gases " * 5]) == {(0, 0): 1, (1, 1): 1}


def test_decontamination_finds_changed_names_at_sentence_starts(spark):
    # Made-up questions: the second text changes the names, the third gives two people one name.
    question = "{} has 5 red apples. {} has 7 green apples. {} has 3 apples. How many apples do they have together?"
    texts = [question.format(*names) for names in (("Tom", "Ben", "Sam"), ("Ann", "Eva", "Liz"), ("Ann", "Ann", "Ann"))]
    found = matched(spark, texts[:1], texts)
    assert found[0, 0] == found[1, 0] == 9 and found.get((2, 0), 0) < 9


def test_decontamination_finds_copies_with_few_plain_words(spark):
    # Made-up items: title case, capitals, names and numbers.
    items = ["The Old Man Who Sold His House To Buy A Very Small Boat And Sail",
             "WHICH OF THE FOLLOWING METALS IS LIQUID AT ROOM TEMPERATURE AND NORMAL PRESSURE ON EARTH",
             "Anna, Omar, Lena, Paul, Mia, Noah, Emma, Liam, Ava, Lucas, Ella, Hugo, Nora, Felix",
             "1 4 9 16 25 36 49 64 81 100 121 144 169 196 225"]
    texts = [f"{'some words before it ' * 5}{item} {'and others after it ' * 5}" for item in items]
    assert set(matched(spark, items, [*texts, items[1].lower(), "2 " * 15])) == {(0, 0), (1, 1), (2, 2), (3, 3), (4, 1)}


def test_secrets_and_redaction(spark, no_docs):
    # Credentials made up for this test.
    key = hashlib.sha256(b"made up").hexdigest()[:32]
    docs = spark.createDataFrame([(1, f"é token = abcdef9 and {key}."), (2, "token = abc"), (3, None), (4, "")], "doc_id long, text string")
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secret_spans] for r in secrets.find_secrets(docs).collect()}
    assert spans == {1: [("assign", 2, 17), ("hex", 22, 54)], 2: [], 3: [], 4: []}
    assert {r.doc_id: r.text for r in secrets.redact_secrets(docs).collect()} == {
        1: "é [secret] and [secret].", 2: "token = abc", 3: None, 4: ""}
    assert secrets.redact_secrets(no_docs).count() == 0


def keys_and_names(draw):
    """Random keys of several encodings, and paths, titles and names in code, all made up for the test."""
    words = "the best places visit summer guide house garden report update linux server parser stream window Main Index Read zone".split()
    some = lambda n: [draw.choice(words) for _ in range(n)]
    names = [make() for _ in range(120) for make in (
        lambda: "-".join(some(7)) + f"-{draw.randint(1, 2026)}", lambda: f"2026-03-{draw.randint(10, 30)}-" + "-".join(some(5)),
        lambda: "/".join(some(4)) + f"/v{draw.randint(1, 9)}/" + "_".join(some(3)),
        lambda: "".join(w.capitalize() for w in some(5)) + str(draw.randint(1, 99)), lambda: "ISO-8601-date-and-time-format")]
    keys = [make() for _ in range(60) for make in (
        lambda: base64.b64encode(draw.randbytes(27)).decode(), lambda: base64.urlsafe_b64encode(draw.randbytes(24)).decode(),
        lambda: "".join(draw.choices(string.ascii_lowercase + string.digits, k=36)))]
    return keys, names


def test_random_keys_are_told_from_names(spark):
    keys, names = keys_and_names(random.Random(4))
    for some_keys in (keys, []):
        docs = spark.createDataFrame([(i, f"see {x} for more") for i, x in enumerate(some_keys + names)], "doc_id long, text string")
        found = {r.doc_id for r in secrets.find_secrets(docs).where(F.size("secret_spans") > 0).collect()}
        assert len(found) >= 0.97 * len(some_keys) and all(i < len(some_keys) for i in found)
    kept = secrets.redact_secrets(docs)
    assert {r.text for r in kept.collect()} == {f"see {x} for more" for x in names}


def test_long_lists_of_checksums_take_seconds(spark):
    lines = "\n".join(f"{hashlib.sha1(str(i).encode()).hexdigest()}  é-{i}.tar.gz" for i in range(10_000))
    docs = spark.createDataFrame([(1, lines)], "doc_id long, text string")
    began = time.monotonic()
    spans = secrets.find_secrets(docs).first().secret_spans
    redacted = secrets.redact_secrets(docs).first().text
    assert time.monotonic() - began < 60
    assert [(s.start, s.end) for s in spans] == [m.span() for m in re.finditer("[0-9a-f]{40}", lines)]
    assert redacted == re.sub("[0-9a-f]{40}", "[secret]", lines)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_known_secrets_match_plain_patterns(spark, folder):
    tables = str(data_root() / folder)
    forms = [("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
             ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24)]
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    for r in secrets.document_secrets(spark, tables).collect():
        spans = sorted((m.start(), k, f"{kind}:{m.start()}:{m.end()}") for k, (kind, pattern, group, least) in enumerate(forms)
                       for m in re.finditer(pattern, texts[r.doc_id]) if len(m[group]) >= least)
        assert r.base_sha256 == hashlib.sha256(",".join(s[2] for s in spans).encode()).hexdigest()
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s[1] == k for s in spans) for k in range(3)]
        assert {s[2] for s in spans} <= set(r.spans.split(","))


def test_repeats_around_400_bytes_in_a_whole_table(spark, sf001):
    folder, draw = fresh_path(spark, "planted"), random.Random(6)
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    letters = lambda n: "".join(draw.choices(string.ascii_letters, k=n))
    planted = []
    for i, size in enumerate([399, 400, 401, 520]):
        passage = letters(size)
        planted += [(10**6 + 2 * i + j, f"{letters(300)} {passage} {letters(300)}") for j in range(2)]
    docs.union(spark.createDataFrame(planted, docs.schema)).write.parquet(f"{folder}/documents.parquet")
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    times = Counter(hash(t[j:j + 400]) for t in texts.values() for j in range(len(t) - 399))
    want = {}
    for i, t in texts.items():
        cut = np.zeros(len(t) + 1, np.int64)
        for j in range(len(t) - 399):
            if times[hash(t[j:j + 400])] > 1:
                cut[j] += 1
                cut[j + 400] -= 1
        gone = np.cumsum(cut)[:-1] > 0
        want[i] = (len(t), int(gone.sum()), hashlib.sha256(np.frombuffer(t, np.uint8)[~gone].tobytes()).hexdigest())
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.kept_sha256) for r in repeated_bytes.document_repeats(spark, folder).collect()}
    assert got == want
    # The spaces around a passage repeat as well.
    assert [want[10**6 + i][1] for i in range(8)] == [401, 401, 402, 402, 403, 403, 522, 522]


def test_long_patterned_words_are_told_apart(spark):
    """Words that follow the Thue-Morse sequence and its complement share every polynomial hash modulo 2^64."""
    bits = [i.bit_count() % 2 for i in range(4096)]
    one, other = ("".join(pair[b] for b in bits) for pair in ("ab", "ba"))
    passage = " ".join(f"w{i}" for i in range(19))
    docs = spark.createDataFrame([(1, f"{one} {passage}"), (2, f"{other} {passage}"), (3, f"{one} {passage}")], "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in repeated_windows.without_repeated_windows(docs).collect()} == {1: 0, 2: 0, 3: 20}


def test_licenses(spark):
    docs = spark.createDataFrame([(1, "text\n  RELEASED under the MIT licence!\nmore"), (2, "Copyright (c) 2020 Someone\n" + licenses.MIT),
                                  (3, "a licence to read"), (4, None)], "doc_id long, text string")
    assert {(r.doc_id, r.license, r.line) for r in licenses.find_licenses(docs).collect()} == {(1, "MIT", 1), (2, "MIT", None)}


def test_licenses_in_any_layout(spark):
    # Made-up copyright holders.
    notices = ["", "Copyright (c) 2020 Someone\n", "Copyright 2020 Some Firm Inc. All rights reserved.\n\n", "Copyright The Authors\n", "© 2019-2021 Someone "]
    texts = [(name, notice + (textwrap.fill(text, width) if width else " ".join(text.split())))
             for name, text in (("MIT", licenses.MIT), ("ISC", licenses.ISC)) for notice in notices for width in (0, *range(30, 121, 6))]
    texts += [("LicenseRef-All-Rights-Reserved", "Copyright (c) 2020 Someone. All rights reserved."),
              ("MIT", "(c) 2020 J. Someone. Licensed under the MIT License.")]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.license for r in licenses.find_licenses(docs).where("whole_text").collect()}
    assert [text for i, (name, text) in enumerate(texts) if found.get(i) != name] == []


def test_license_texts_above_other_content(spark):
    notice = ("Apache-2.0", "Licensed under the Apache License, Version 2.0.")
    known = [("MIT", licenses.MIT), ("ISC", licenses.ISC), notice, *licenses.full_texts()]
    filled = lambda text, width: "\n\n".join(textwrap.fill(x, width) for x in text.split("\n\n"))
    texts = [(name, f"first line\n\n{filled(text, width)}\n\nimport something\n") for name, text in known for width in (40, 76)]
    blocks = len(texts)
    texts += [(name, text) for name, text in licenses.full_texts()]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(texts)], "doc_id long, text string")
    found = Counter((r.doc_id, r.license, r.whole_text) for r in licenses.find_licenses(docs).collect())
    assert [(i, name, text[:60]) for i, (name, text) in enumerate(texts) if found[i, name, i >= blocks] != 1] == []


@pytest.mark.parametrize("n", [0, 1, 2, 7, 500])
def test_shards_are_even_and_gapless(spark, n):
    rows = sharding.shuffled_shards(spark, spark.range(n), ["id"], 5).collect()
    assert sorted(r.id for r in rows) == list(range(n))
    assert sorted(r.slot * 5 + r.shard for r in rows) == list(range(n))


def test_url_verdicts(spark):
    urls = ["http://a.example.com/en/1", "http://WWW.example.com/en/1", "https://x.net/fr/1?q=1", "https://x.net/de/1", "no url", None]
    pages = spark.createDataFrame([(u, "x") for u in urls], "url string, tokens string")
    got = {r.url: (r.host, r.path, r.rule) for r in url_filter.judge_urls(pages).collect()}
    assert got == {urls[0]: ("a.example.com", "/en/1", "example.com/en/"), urls[1]: ("www.example.com", "/en/1", "www.example.com/en/"),
                   urls[2]: ("x.net", "/fr/1", "net/fr/"), urls[3]: ("x.net", "/de/1", None), "no url": ("", "", None), None: ("", "", None)}


def test_pipeline_keeps_columns_until_the_last_stage(spark, sf001):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf001}/documents.parquet").withColumn("quality", F.lit("own"))
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = corpus_pipeline.stored(stage(spark, docs, sf001), "stage")
    assert docs.count() > 1000
