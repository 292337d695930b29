"""Text expressions: control-character trimming, tokenisation, casing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020 (controls, tab, line breaks and space): the set
# a JVM ``String.trim`` removes, unlike Spark's ``trim`` which strips spaces.
CONTROL_EDGES = r"\A[\x00-\x20]+|[\x00-\x20]+\z"

# Unicode White_Space: U+0009..U+000D, U+0020, U+0085, U+00A0, U+1680,
# U+2000..U+200A, U+2028, U+2029, U+202F, U+205F, U+3000. In Java regular
# expressions with the UNICODE_CHARACTER_CLASS flag, \s is exactly this
# property, and it matches much faster than the same set written as ranges.
WHITE_SPACE = r"(?U)\s"
NON_WHITE_SPACE = r"(?U)\S"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_control(c) -> Column:
    """Remove every character from U+0000 to U+0020 at both ends."""
    return F.regexp_replace(_col(c), CONTROL_EDGES, "")


def is_blank_control(c) -> Column:
    """True when the text is empty or made only of U+0000..U+0020."""
    return _col(c).rlike(r"\A[\x00-\x20]*\z")


def split_single_space(c) -> Column:
    """Split at every single space, dropping trailing empty tokens.

    This is the JVM ``String.split(" ")`` rule: ``'a  b '`` gives
    ``['a', '', 'b']``, a line of only spaces gives ``[]`` and an empty line
    gives ``['']``. Tabs and other white space stay inside tokens.
    """
    s = _col(c)
    stripped = F.rtrim(s)
    return (
        F.when(s == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, " ", -1))
    )


def white_space_words(c) -> Column:
    """Maximal runs of characters that are not Unicode white space."""
    parts = F.split(_col(c), WHITE_SPACE + "+", -1)
    # array_remove is a native expression (code-generated); a lambda filter
    # would be interpreted row by row.
    return F.array_remove(parts, "")


def word_count(c) -> Column:
    """Number of white-space-delimited words, counted without building arrays."""
    return F.regexp_count(_col(c), F.lit(NON_WHITE_SPACE + "+"))


def words_starting_with(c, prefix_regex: str) -> Column:
    """Number of words whose first characters match ``prefix_regex``."""
    return F.regexp_count(_col(c), F.lit(rf"(?U)(?:^|\s){prefix_regex}"))


def capitalize_first(c) -> Column:
    """Upper-case only the first character; leave the rest unchanged."""
    s = _col(c)
    return F.concat(F.upper(F.substring(s, 1, 1)), F.substring(s, 2, 2147483647))


def count_suffix(tokens, suffix: str) -> Column:
    """Number of array elements that end with ``suffix`` (case-sensitive)."""
    return F.size(F.filter(_col(tokens), lambda t: t.endswith(suffix)))


def keep_above(values, threshold) -> Column:
    """Elements of a numeric array greater than ``threshold``."""
    return F.filter(_col(values), lambda v: v > threshold)


def keep_suffix(tokens, suffix: str) -> Column:
    """Elements of a string array that end with ``suffix`` (case-sensitive)."""
    return F.filter(_col(tokens), lambda t: t.endswith(suffix))


def strip_white_space(c) -> Column:
    """Remove Unicode white space at both ends."""
    return F.regexp_replace(_col(c), r"(?U)\A\s+|\s+\z", "")
