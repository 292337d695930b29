"""Licence scan: canonical text digests looked up in a table of known licences.

A document, or a run of its lines, is a licence text when its canonical form has
the digest of a known one. The canonical form ignores case, punctuation,
spacing, copyright notices and spelling variants.
"""

from __future__ import annotations

import hashlib
import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.sources.tables import read_table

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""


def full_texts(folder: Path = Path(__file__).with_name("license_texts")) -> list[tuple[str, str]]:
    """Identifier and text of each licence in ``folder``, a file each.

    Terms also count without the appendix after them and the title and notice
    above their preamble, and conditions without their numbers.
    """
    found = []
    for file in sorted(folder.glob("*.txt")):
        text = file.read_text(encoding="utf-8")
        terms = re.sub(r"(END OF TERMS AND CONDITIONS).*", r"\1", text, flags=re.S)
        forms = [text, terms, *(re.sub(r".*?\n(?=\s*Preamble\n)", "", x, count=1, flags=re.S) for x in (text, terms))]
        if file.stem.startswith("BSD"):
            forms.append(re.sub(r"(?m)^\s*[0-9]\. ", "", text))
        found += [(file.stem, form) for form in dict.fromkeys(forms)]
    return found


# Licence identifiers with the texts and notices that state them.
KNOWN_LICENSES = [
    *full_texts(),
    ("MIT", MIT), ("MIT", "MIT License\n" + MIT), ("MIT", "The MIT License (MIT)\n" + MIT),
    ("MIT", "Released under the MIT License."), ("MIT", "Licensed under the MIT License."),
    ("ISC", ISC), ("ISC", "ISC License\n" + ISC), ("ISC", "Licensed under the ISC License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."), ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."), ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."), ("CC0-1.0", "Licensed under CC0 1.0."),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
]

# Every known text holds one of these, so texts without them need no digest.
MARKERS = r"(?i)licen[cs]|permission|rights\s+reserved|redistribution\s+and\s+use"

# Spellings that count as the same word.
SPELLINGS = [
    (r"\blicen[cs]e(d|s|es)?\b", "license$1"), (r"\bsub ?licen[cs]e\b", "sublicense"),
    (r"\breleased under\b", "licensed under"), (r"\bv(er|ersion)? ?(?=[0-9])", "version "),
    (r"\bcreative commons attribution\b", "cc by"), (r"\bnon ?infringement\b", "noninfringement"),
    (r"\bcopyright owners?\b", "copyright holders"), (r"\b(this work is|this software is) licensed\b", "licensed"),
    (r"\bneither the name of (\S+ ){1,12}?nor the\b", "neither the name of the copyright holder nor the"),
]


# A copyright notice: its sign or year (or a capitalised holder at the start of a line), and the holder up to
# the end of the line or sentence or to the first words of a licence.
NOTICE = (
    r"(?m)(?:(?i:\bcopyright[ \t:]*(?:\(c\)|©|(?=[0-9]{4}))|\(c\)(?=[^\n]{0,100}\b(?:19|20)[0-9]{2}\b)|©)"
    r"|^[\s*#/;-]*Copyright[ \t]+(?!(?:Holder|Owner|Notice|Law|Act|License)s?\b)(?=\p{Lu}|the\b))"
    r"[^\n]*?(?:$|(?<!\b(?i:inc|ltd|corp|co|jr|sr|\p{L}))\.(?=\s)|(?i:(?=\b(?:all\s+rights\s+reserved|permission\s+(?:is|to)\b"
    r"|redistribution\s+and\s+use|everyone\s+is\s+permitted|this\s+(?:work|software)\s+is|(?:licen[cs]ed|released)\s+under))))")


def canonical_lines(text: Column) -> Column:
    """The canonical form, with a line break in place of the space where a line ends."""
    out = F.lower(F.regexp_replace(text, NOTICE, " "))
    out = F.regexp_replace(F.regexp_replace(out, r"[^\p{L}\p{N}\n]+", " "), r" ?\n[\n ]*", "\n")
    out = F.regexp_replace(out, r"^\s+|\s+$", "")
    out = F.regexp_replace(out, r"all\srights\sreserved\s(?=.)|(?<=.)\sall\srights\sreserved", "")
    for pattern, spelling in SPELLINGS:
        out = F.regexp_replace(out, pattern.replace(" ", r"\s"), spelling)
    return F.regexp_replace(F.regexp_replace(out, r" *\n[\n ]*| {2,}(?=\n)", "\n"), r"^\s+|\s+$| (?= )", "")


def canonical(text: Column) -> Column:
    """Lower case, no copyright notices, one space between words, one spelling per word.

    "All rights reserved" counts only where nothing else is said.
    """
    return F.translate(canonical_lines(text), "\n", " ")


def known_digests(spark: SparkSession, known: list[tuple[str, str]] = KNOWN_LICENSES) -> DataFrame:
    """Digest and identifier of each known licence text."""
    texts = spark.createDataFrame(known, "license string, text string")
    if not texts.where(~F.col("text").rlike(MARKERS)).isEmpty():
        raise ValueError("every known licence text must match MARKERS")
    return texts.select(F.sha2(canonical(F.col("text")), 256).alias("digest"), "license").distinct()


def opening(canonical_text: Column) -> Column:
    """The first three words."""
    return F.substring_index(canonical_text, " ", 3)


def line_runs(text: Column, texts: list[str]) -> Column:
    """(line, part, sizes) where a run of lines may be one of the canonical ``texts``.

    ``part`` starts at the line and is long enough for each text with the same
    first words, ``sizes`` are the lengths of those texts beyond that line.
    """
    # A text that ends with another, below a title, is found by that one.
    texts = [t for t in texts if not any(t.endswith(" " + x) for x in texts)]
    by_opening: dict[str, list[str]] = {}
    for t in texts:
        by_opening.setdefault(" ".join(t.split(" ")[:3]), []).append(t)
    sizes = F.create_map(*(F.lit(x) for k, v in by_opening.items() for x in (k, sorted({len(t) for t in v}))))
    most_lines = F.create_map(*(F.lit(x) for k, v in by_opening.items() for x in (k, 2 * max(t.count(" ") + 9 for t in v))))
    first_words = sorted({t.split(" ")[0] for t in texts} | {"this", "released", "licenced"})
    lines = F.split(text, "\n")
    may_start = r"(?i)(^|[^\p{L}\p{N}])(" + "|".join(first_words) + r")([^\p{L}\p{N}]|$)"
    at = F.filter(F.transform(lines, lambda x, i: F.when(x.rlike(may_start), F.struct(
        i.alias("line"), F.length(canonical(x)).alias("size"),
        opening(canonical(F.array_join(F.slice(lines, i + 1, 12), "\n"))).alias("opening")))),
        lambda s: s.isNotNull() & (s["size"] > 0) & F.map_contains_key(sizes, s["opening"]))
    return F.transform(at, lambda s: F.struct(
        s["line"].alias("line"), F.array_join(F.slice(lines, s["line"] + 1, most_lines[s["opening"]]), "\n").alias("part"),
        F.filter(sizes[s["opening"]], lambda n: n > s["size"]).alias("sizes")))


def find_licenses(docs: DataFrame, known: list[tuple[str, str]] = KNOWN_LICENSES, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """One row per licence text found: id, ``license``, ``line`` and ``whole_text``.

    ``line`` is where the text starts, from 0, and null when the whole document
    is the licence (``whole_text``). Null and empty texts have none; a notice
    that a document repeats counts each time, and repeated rows each give their
    own findings.
    """
    spark = docs.sparkSession
    digests = known_digests(spark, known)
    known_texts = spark.createDataFrame(known, "license string, text string").select(canonical(F.col("text"))).distinct()
    texts = [r[0] for r in known_texts.collect()]
    digest = lambda c: F.sha2(c.cast("binary"), 256)
    is_known = lambda c: c.isin([hashlib.sha256(t.encode()).hexdigest() for t in texts])
    marked = docs.select(F.col(id_column), F.col(text_column).alias("_text")).where(F.col("_text").rlike(MARKERS))
    lines = F.transform(F.split("_text", "\n"), lambda x, i: F.struct(i.alias("line"), x.alias("part")))
    whole = F.array(F.struct(F.lit(None).cast("int").alias("line"), F.col("_text").alias("part")))
    parts = marked.select(id_column, F.explode(F.when(F.col("_text").contains("\n"), F.concat(whole, lines))
                                               .otherwise(whole)).alias("_part"))
    single = (parts.where(F.col("_part.part").rlike(MARKERS))
              .select(id_column, F.col("_part.line").alias("line"), digest(canonical(F.col("_part.part"))).alias("digest")))
    # Of the known texts that start at a line and end with one, the shortest counts: the others add an appendix.
    ends = F.filter("sizes", lambda n: (F.length("_text") == n) | (F.substring(F.col("_text"), n + 1, F.lit(1)) == "\n"))
    found = F.filter(F.transform(ends, lambda n: digest(F.translate(F.substring(F.col("_text"), F.lit(1), n), "\n", " "))), is_known)
    runs = (marked.where(F.col("_text").contains("\n") & ~is_known(digest(canonical(F.col("_text")))))
            .select(id_column, F.explode(line_runs(F.col("_text"), texts)).alias("_run")).where(F.size("_run.sizes") > 0)
            .select(id_column, "_run.line", "_run.sizes", canonical_lines(F.col("_run.part")).alias("_text"))
            .select(id_column, "line", F.get(found, F.lit(0)).alias("digest")))
    return (single.union(runs).join(digests, "digest")
            .select(id_column, "license", "line", F.col("line").isNull().alias("whole_text")))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices and licence texts in all documents."""
    return find_licenses(read_table(spark, tables_dir, "documents"))
