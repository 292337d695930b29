"""Strict parsing of numbers held as text, and exact money arithmetic.

Text columns from delimited files carry numbers as strings with padding,
blanks, commas or words. Spark's own casts are lenient (they trim white space
and accept ``'1.5'`` for some targets), so each conversion first checks the
text against an explicit pattern and only then casts with ``try_cast``,
which yields null instead of failing on overflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text: optional sign, ASCII digits only.
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"
# Decimal text: optional sign, digits, optional point followed by digits.
DECIMAL_TEXT = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
# Decimal type used for money: 26 integer digits and 12 decimals, of the 38
# digits that Spark's decimals hold.
MONEY = "decimal(38,12)"
# Usual amounts fit this type, whose products keep every digit.
SHORT_MONEY = "decimal(18,8)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def integer_text(c, kind: str = "int", trim: bool = True) -> Column:
    """Integer value of text, or null when it is not integer text or overflows."""
    s = F.trim(_col(c)) if trim else _col(c)
    return F.when(s.rlike(INTEGER_TEXT), s.try_cast(kind))


def decimal_text(c, kind: str = MONEY, trim: bool = True) -> Column:
    """Exact decimal value of text, or null when it is not decimal text."""
    s = F.trim(_col(c)) if trim else _col(c)
    return F.when(s.rlike(DECIMAL_TEXT), s.try_cast(kind))


def _long_product(a: Column, b: Column) -> Column:
    """``a * b`` cut off after twelve decimals, for factors of the money type.

    No decimal type holds all digits of such a product, so whole and fractional
    parts are multiplied apart. Half-up rounding looks at one digit only, so
    cutting off the digits behind it changes no rounded amount. Null beyond 24
    digits before the point.
    """
    def parts(x: Column) -> tuple[Column, Column]:
        size = F.abs(x).try_cast("decimal(36,12)")
        whole = F.floor(size).cast("decimal(24,0)")
        return whole, (size - whole).cast("decimal(12,12)")

    (whole_a, rest_a), (whole_b, rest_b) = parts(a), parts(b)
    crossed = (whole_a * rest_b + whole_b * rest_a).try_cast("decimal(36,12)")
    rests = F.floor(rest_a * rest_b, F.lit(12)).cast("decimal(12,12)")
    size = F.try_multiply(whole_a, whole_b).try_cast("decimal(24,0)") + (crossed + rests)
    return F.when((a < 0) != (b < 0), -size).otherwise(size)


def _by_length(a, b, finish) -> Column:
    """``finish(a * b)``. Usual factors fit the short type, whose products keep every digit."""
    a, b = _col(a), _col(b)
    short_a, short_b = a.try_cast(SHORT_MONEY), b.try_cast(SHORT_MONEY)
    long_a, long_b = a.cast(MONEY), b.cast(MONEY)
    return F.when((short_a == a) & (short_b == b), finish(short_a * short_b)).otherwise(
        F.coalesce(finish(_long_product(long_a, long_b)), finish(F.try_multiply(long_a, long_b))))


def exact_amount(a, b, scale: int) -> Column:
    """``a * b`` computed on decimals and rounded half-up to ``scale`` places.

    Rounding a double product differs from decimal rounding on values such
    as 1.005; decimals keep line amounts and their sums exact. Cast to double
    only for the final result.
    """
    return _by_length(a, b, lambda product: F.round(product, scale))


def double_amount(a, b) -> Column:
    """``a * b`` computed on decimals, then given as a double."""
    return _by_length(a, b, to_double)


def to_double(c) -> Column:
    return _col(c).cast("double")


def truncated_ratio(numerator, denominator, on_zero: str = "default", default: float = 0.0) -> Column:
    """``numerator / denominator`` truncated toward zero, returned as a double.

    ``20, 8`` gives 2.0 and ``-7, 2`` gives -3.0. A null operand gives null.
    ``on_zero='default'`` returns ``default`` for a zero divisor;
    ``on_zero='raise'`` fails the job with a division-by-zero error.
    """
    n, d = _col(numerator).cast("long"), _col(denominator).cast("long")
    # ``div`` is Spark's integral division, truncating toward zero.
    quotient = F.call_function("div", n, F.nullif(d, F.lit(0))).cast("double")
    if on_zero == "default":
        return F.when(d == 0, F.lit(float(default))).otherwise(quotient)
    if on_zero == "raise":
        return F.when(d == 0, F.raise_error(F.lit("division by zero"))).otherwise(quotient)
    raise ValueError("on_zero must be 'default' or 'raise'")
