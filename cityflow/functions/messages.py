"""Parsing of JSON messages carried in topic-layout records.

A record's ``value`` is UTF-8 JSON. Parsing uses ``from_json`` with only the
fields a job needs: the JSON reader then materialises just those fields,
which is the dominant cost on large record tables. A value is a message when
it is exactly one JSON object. Cheap tests of the text settle that, and the
types of its text fields, for most records; only the others are parsed again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cityflow.functions.dates import strict_date
from cityflow.schemas import MESSAGE_FIELDS, MESSAGE_SCHEMA

# Undeclared coordinate keys some producers add to messages.
COORDINATE_FIELDS = [T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())]


def value_text(c: str = "value") -> Column:
    """The record value decoded as UTF-8 text (null stays null)."""
    return F.col(c).cast("string")


CORRUPT = "_corrupt_record"
STRICT = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": CORRUPT}


def _parse_struct(fields: list[str], extra: list[T.StructField]) -> T.StructType:
    by_name = {f.name: f for f in MESSAGE_SCHEMA.fields}
    out = []
    for name in fields:
        f = by_name[name]
        # event_date is read as text and converted with a strict pattern.
        dtype = T.StringType() if name == "event_date" else f.dataType
        out.append(T.StructField(name, dtype))
    return T.StructType([*out, *extra, T.StructField(CORRUPT, T.StringType())])


def _nothing_follows(text: Column) -> Column:
    """Whether a text that starts with a JSON object ends with it."""
    only_brace_is_last = text.rlike(r"\A[^}]*\}\z")
    return only_brace_is_last | F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, F.lit(False))


def _clean(parsed: Column) -> Column:
    return parsed.isNotNull() & parsed[CORRUPT].isNull()


def is_json_object(text: Column) -> Column:
    """True when ``text`` is one JSON object and nothing else."""
    return F.coalesce(_clean(F.from_json(text, f"_ string, {CORRUPT} string", STRICT)) & _nothing_follows(text),
                      F.lit(False))


def _not_all_text(text: Column, names: list[str]) -> Column:
    """Whether one of the keys may hold something other than text or null."""
    return text.rlike(f'"(?:{"|".join(names)})"\\s*:\\s*[^\\s"n]')


def parse_records(records: DataFrame, fields: list[str] | None = None,
                  extra: list[T.StructField] | None = None,
                  keep: list[str] | None = None, only_messages: bool = False) -> DataFrame:
    """Parse every record whose value is neither null nor empty.

    Returns ``keep`` columns (default: all record columns), the requested
    message ``fields`` (default: all 15, in declared order), any ``extra``
    undeclared fields, ``malformed`` — true when the value is not a JSON
    object, in which case every field is null — and ``_text``, the value as
    text. With ``only_messages`` the malformed rows are dropped, and so are
    the ``malformed`` and ``_text`` columns.

    Each value is parsed once. Rows are emitted through a generator rather
    than filtered: a filter on parsed fields would be pushed below the parse
    by the optimizer and re-parse the value once per field it mentions.
    """
    fields = list(MESSAGE_FIELDS if fields is None else fields)
    extra = list(extra or [])
    keep = list(records.columns if keep is None else keep)
    schema = _parse_struct(fields, extra)
    names = fields + [f.name for f in extra]
    text = value_text("value")
    present = records.where(F.col("value").isNotNull() & (F.length("value") > 0))
    base = [F.col(c) for c in keep] + [text.alias("_text")]
    texts = [f.name for f in schema.fields if f.dataType == T.StringType() and f.name not in (CORRUPT, "event_date")]
    if names:
        # Numbers, lists and the like read as text lose their type, so texts that may hold some are read as variants too.
        kinds = F.when(_not_all_text(text, texts), F.from_json(text, ", ".join(f"`{n}` variant" for n in texts), STRICT)) \
            if texts else F.lit(None)
        parsed = present.select(*base, F.from_json(text, schema, STRICT).alias("_m"), kinds.alias("_kinds"))
        # A wrongly typed field marks the record as corrupt too, so a marked one is looked at again.
        message = F.when(_clean(F.col("_m")), _nothing_follows(F.col("_text"))).otherwise(is_json_object(F.col("_text")))
    else:
        parsed = present.select(*base)
        message = is_json_object(F.col("_text"))
    # Worked out once here, not again for every field that depends on it.
    parsed = parsed.withColumn("_is_message", message)
    message = F.col("_is_message")
    cols = [F.col(c).alias(c) for c in keep]
    for n in names:
        v = F.col("_m")[n]
        if n == "event_date":
            v = strict_date(v)
        elif n in texts:
            v = F.when(F.col("_kinds").isNull() | (F.schema_of_variant(F.col("_kinds")[n]) == "STRING"), v)
        cols.append((v if only_messages else F.when(message, v)).alias(n))
    if only_messages:
        rows = F.when(message, F.array(F.struct(*cols)))
    else:
        rows = F.array(F.struct(*cols, (~message).alias("malformed"), F.col("_text").alias("_text")))
    return parsed.select(F.inline(rows))


def messages(records: DataFrame, fields: list[str] | None = None,
             extra: list[T.StructField] | None = None,
             keep: list[str] | None = None) -> DataFrame:
    """Records whose value is a JSON object, with the requested fields parsed."""
    return parse_records(records, fields, extra, keep, only_messages=True)


def retweeted(c: str = "retweetCount") -> Column:
    """1 when the retweet count is above 0, else 0 (null included)."""
    return F.when(F.col(c) > 0, F.lit(1)).otherwise(F.lit(0))
