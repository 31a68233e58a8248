"""Validation of values against declared column types, and strict parsing of raw text."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    when,
)

from holdfast.schema import Field

# The only accepted format for each type. Spark's casts also accept whitespace, exponents and
# partial dates, which would let malformed values through.
_UUID_PATTERN = r"\A[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}\z"
_TYPE_PATTERNS = {
    "int": r"\A[+-]?[0-9]++\z",
    "date": r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    "decimal": r"\A[+-]?[0-9]++(?:\.[0-9]++)?\z",
}

# One CSV field: either quoted with inner quotes doubled, or free of quotes and commas. Possessive
# quantifiers keep matching time linear and stack usage constant for any field length.
_CSV_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_CSV_RECORD_PATTERN = rf"\A(?:{_CSV_FIELD_PATTERN})(?:,(?:{_CSV_FIELD_PATTERN}))*+\z"


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal, which is independent of the session time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'")


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none match."""
    return coalesce(
        *(when(condition, label) for label, condition in conditions.items())
    )


def is_limited(field: Field) -> bool:
    """Return whether the field has a UUID or length constraint beyond its Spark type."""
    return field.is_uuid or field.max_length is not None


def violates_field_type(expr: str, field: Field) -> Column:
    """Check whether the SQL expression `expr` is invalid for the field. Never true for nulls.

    Length is measured in code points. Extra decimal places are allowed and will be rounded.
    """
    if field.is_uuid:
        return F.expr(f"{expr} NOT RLIKE r'{_UUID_PATTERN}'")
    if field.type == "string":
        return F.expr(f"length({expr}) > {field.max_length or 'NULL'}")
    pattern = _TYPE_PATTERNS[field.type.partition("(")[0]]
    out_of_range = f"{expr} IS NOT NULL AND try_cast({expr} AS {field.type}) IS NULL"
    return F.expr(f"{expr} NOT RLIKE r'{pattern}' OR {out_of_range}")


def csv_fields(line: Column) -> Column:
    """Parse a CSV record into untrimmed fields, converting empty fields to null.

    Return null for malformed quoting. Such lines must be rejected, but Spark's `from_csv` would
    silently repair them.
    """
    tokens = regexp_extract_all(concat(line, lit(",")), lit(f"({_CSV_FIELD_PATTERN}),"))
    unquoted = transform(
        tokens, lambda token: regexp_replace(token, r'\A"|"(")|"\z', "$1")
    )
    fields = when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_CSV_RECORD_PATTERN), unquoted
    )
    return transform(fields, lambda value: when(value != "", value))


def arrived_within(
    column: str, since: datetime | None, until: datetime | None
) -> Column:
    """Check whether a timestamp is in [`since`, `until`). Nulls count as later than any value."""
    timestamp = col(column)
    meets_start = (
        (timestamp.isNull() | (timestamp >= timestamp_ntz_literal(since)))
        if since
        else lit(True)
    )
    return (
        meets_start & (timestamp < timestamp_ntz_literal(until))
        if until
        else meets_start
    )
