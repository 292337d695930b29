"""Date and time expressions with strict formats and UTC arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = "yyyy-MM-dd"
ISO_DATETIME = "yyyy-MM-dd HH:mm:ss"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_timestamp(c, pattern: str = ISO_DATETIME, regex: str = r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z") -> Column:
    """Timestamp of text in exactly ``pattern`` (read in the session zone), else null."""
    s = _col(c)
    return F.when(s.rlike(regex), F.try_to_timestamp(s, F.lit(pattern)))


def strict_date(c, pattern: str = ISO_DATE, regex: str = r"\A\d{4}-\d{2}-\d{2}\z") -> Column:
    """Date of text in exactly ``pattern``, else null."""
    s = _col(c)
    return F.when(s.rlike(regex), F.try_to_date(s, pattern))


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / 86_400_000_000).cast("int"))


def epoch_bucket(ts, seconds: int) -> Column:
    """Start of the ``seconds``-long interval, aligned to the Unix epoch, holding ``ts``."""
    micros = F.unix_micros(_col(ts))
    size = seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(size)))


def as_of_timestamp(as_of=None) -> Column:
    """The job's as-of time: a given value, or the query's processing time."""
    if as_of is None:
        return F.current_timestamp()
    return F.lit(as_of).cast("timestamp")


def as_of_date(as_of=None) -> Column:
    if as_of is None:
        return F.current_date()
    return F.lit(as_of).cast("date")
