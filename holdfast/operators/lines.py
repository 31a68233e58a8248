"""Parse raw CSV lines into typed rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    lower,
    substring_index,
    when,
)

from holdfast.feeds import Feed
from holdfast.functions.values import (
    any_of,
    csv_fields,
    first_matching_label,
    violates_field_type,
)
from holdfast.operators.conform import BAD_TYPE, DUPLICATE_KEY
from holdfast.operators.skew import SaltedFrame

STAGED = "staged"
SKIPPED = "skipped"
MALFORMED = "malformed"
MISSING_KEY = "missing_key"


def parse_lines(lines: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Parse and validate each line independently, adding `fields` and `outcome`.

    Blank lines, headers and lines from feeds not in `feeds` are marked as skipped.
    """
    outcome = coalesce(_case_by_feed(feeds, _line_outcome), lit(SKIPPED))
    return lines.withColumn("fields", csv_fields(col("line"))).withColumn(
        "outcome", outcome
    )


def reject_duplicate_keys(parsed_lines: DataFrame, staged_keys: DataFrame) -> DataFrame:
    """Stage only the first valid line per feed and key, rejecting keys that are already staged.

    `staged_keys` holds the `feed` and `record_id` of lines staged by earlier runs.
    """
    is_candidate = f"outcome = '{STAGED}'"
    # A valid line starts with its UUID, optionally quoted, so the shuffle key can be extracted
    # without parsing the line. Invalid lines may share a key, but they rank last.
    first_field = btrim(substring_index("line", ",", 1), lit('"'))
    keyed_lines = parsed_lines.withColumn(
        "_key", concat_ws(":", "feed", lower(first_field))
    )
    existing_keys = staged_keys.selectExpr(
        "concat(feed, ':', record_id) AS _key", "true AS _taken"
    )
    is_duplicate = f"{is_candidate} AND (_taken OR NOT _first)"
    return (
        SaltedFrame.of(keyed_lines, "_key")
        .join(existing_keys)
        .flag_first([expr(is_candidate).desc(), "line_id"], "_first")
        .rows()
        .withColumn("outcome", expr(f"IF({is_duplicate}, '{DUPLICATE_KEY}', outcome)"))
        .drop("_key", "_taken", "_first")
    )


def to_staging_rows(parsed_lines: DataFrame, feed: Feed) -> DataFrame:
    """Convert the feed's staged lines to its staging table schema, lowercasing UUIDs."""
    column_exprs = [
        (
            f"lower(get(fields, {index})) AS {field.name}"
            if field.is_uuid
            else f"try_cast(get(fields, {index}) AS {field.type}) AS {field.name}"
        )
        for index, field in enumerate(feed.delivered)
    ]
    staged_lines = parsed_lines.where(f"feed = '{feed.name}' AND outcome = '{STAGED}'")
    return staged_lines.selectExpr(
        "line_id", *column_exprs, "received_at AS created_at"
    )


def filter_rejected_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the lines that were neither staged nor skipped."""
    return parsed_lines.where(f"outcome NOT IN ('{STAGED}', '{SKIPPED}')").drop(
        "fields"
    )


def with_record_metadata(parsed_lines: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Add `record_id`, `customer_id` and `record_date` to each staged line."""

    def build_metadata_struct(feed: Feed) -> Column:
        field_names = [field.name for field in feed.delivered]
        return expr(
            f"""struct(lower(get(fields, 0)) AS record_id,
                       lower(get(fields, {field_names.index("customer_id")})) AS customer_id,
                       try_cast(get(fields, {field_names.index(feed.date)}) AS date) AS record_date)"""
        )

    metadata = when(
        col("outcome") == STAGED, _case_by_feed(feeds, build_metadata_struct)
    )
    return parsed_lines.withColumn("record", metadata).select(
        *parsed_lines.columns, "record.*"
    )


def _case_by_feed(
    feeds: Sequence[Feed], build_expr: Callable[[Feed], Column]
) -> Column:
    return coalesce(
        *(when(expr(f"feed = '{feed.name}'"), build_expr(feed)) for feed in feeds)
    )


def _line_outcome(feed: Feed) -> Column:
    header = ", ".join(repr(field.name) for field in feed.delivered)
    type_errors = [
        violates_field_type(f"get(fields, {index})", field)
        for index, field in enumerate(feed.delivered)
    ]
    return first_matching_label(
        {
            SKIPPED: expr(f"line = '' OR fields = array({header})"),
            MALFORMED: expr(f"fields IS NULL OR size(fields) != {len(feed.delivered)}"),
            BAD_TYPE: any_of(type_errors),
            MISSING_KEY: expr("get(fields, 0) IS NULL"),
            STAGED: lit(True),
        }
    )
