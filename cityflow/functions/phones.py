"""Phone number checks."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cityflow.functions.text import trim_control

# A valid number: '0' followed by exactly nine ASCII digits.
PHONE_PATTERN = r"\A0[0-9]{9}\z"


def valid_phone(c) -> Column:
    """True when the trimmed text is '0' plus nine ASCII digits; false otherwise, null included."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(trim_control(col).rlike(PHONE_PATTERN), F.lit(False))


# The same check as a session SQL function. It is a SQL-bodied function, so
# Spark inlines it into the plan (no Python worker, whole-stage codegen kept).
VALID_PHONE_FUNCTION_SQL = r"""
CREATE OR REPLACE TEMPORARY FUNCTION {name}(phone STRING)
RETURNS BOOLEAN
RETURN coalesce(
  regexp_replace(phone, '\\A[\\x00-\\x20]+|[\\x00-\\x20]+\\z', '') RLIKE '\\A0[0-9]{{9}}\\z',
  false)
"""


def register_valid_phone(spark: SparkSession, name: str = "valid_phone") -> None:
    """Register the phone check as the session SQL function ``name``."""
    spark.sql(VALID_PHONE_FUNCTION_SQL.format(name=name))
