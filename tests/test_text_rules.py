"""Text and number rules against plain-Python models, on generated strings."""

from __future__ import annotations

import random
import re
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from cityflow.functions.numbers import decimal_text, integer_text
from cityflow.functions.text import split_single_space, trim_control, white_space_words, word_count

ALPHABET = ["a", "B", "é", " ", " ", "\t", "\n", "\x01", " ", "　", "1", "0", "+", "-", ".", ","]


def java_split_space(s: str) -> list[str]:
    """The JVM String.split(" ") rule: split at every space, drop trailing empty tokens."""
    parts = s.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts if s != "" else [""]


def strip_control(s: str) -> str:
    return s.strip("".join(chr(c) for c in range(0x21)))


UNICODE_WS = "\t\n\x0b\x0c\r \x85\xa0 " + "".join(chr(c) for c in range(0x2000, 0x200B)) + "    　"


def ws_words(s: str) -> list[str]:
    return [w for w in re.split("[" + re.escape(UNICODE_WS) + "]+", s) if w]


def int_model(s: str, bits: int):
    t = s.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def dec_model(s: str):
    t = s.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t):
        return None
    # Money is held with 12 decimals: more digits are rounded half-up.
    return Decimal(t).quantize(Decimal("1e-12"), rounding=ROUND_HALF_UP)


def test_generated_strings_follow_the_rules(spark):
    rng = random.Random(7)
    values = ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 12))) for _ in range(1500)]
    values += ["", " ", "   ", "a  b ", " 15 ", "+7", "-0", "12.50", "1.", ".5", "2147483648", "99999999999",
               "0.1234567890125", "-0.000000005"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select("v", split_single_space("v").alias("tokens"), trim_control("v").alias("trimmed"),
                     white_space_words("v").alias("words"), word_count("v").alias("n_words"),
                     integer_text("v", "int").alias("i32"), integer_text("v", "bigint").alias("i64"),
                     decimal_text("v").alias("dec")).collect()
    for r in rows:
        v = r.v
        assert r.tokens == java_split_space(v), repr(v)
        assert r.trimmed == strip_control(v), repr(v)
        assert r.words == ws_words(v) and r.n_words == len(ws_words(v)), repr(v)
        assert r.i32 == int_model(v, 32) and r.i64 == int_model(v, 64), repr(v)
        want = dec_model(v)
        assert (r.dec is None and want is None) or (r.dec is not None and want is not None and r.dec == want), repr(v)
