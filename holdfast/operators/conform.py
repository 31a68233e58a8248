"""Row-level validation and deduplication of feeds.

Every row gets exactly one `outcome`: its first rejection reason, or 'loaded' if there is none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, expr, isnotnull, lower

from holdfast.feeds import Feed
from holdfast.functions.values import (
    any_of,
    first_matching_label,
    is_limited,
    violates_field_type,
)
from holdfast.operators.constraints import range_rules
from holdfast.operators.skew import SaltedFrame, join_lookup
from holdfast.settings import Run

LOADED = "loaded"
MISSING_VALUE = "missing_value"
BAD_TYPE = "bad_type"
UNKNOWN_CUSTOMER = "unknown_customer"
ALREADY_STORED = "already_stored"
DUPLICATE_KEY = "duplicate_key"
DELIVERY_REFUSED = "delivery_refused"

IS_LOADED = f"outcome = '{LOADED}'"


def validate(df: DataFrame, feed: Feed, run: Run) -> DataFrame:
    """Lowercase UUID columns and set `outcome` to the first failed row-level check, or null."""
    fields = feed.raw.fields
    rules = range_rules(run)
    missing_conditions = [
        *(f"{name} IS NULL" for name in feed.required),
        f"({feed.incomplete_when})",
    ]
    violations = {
        MISSING_VALUE: expr(" OR ".join(missing_conditions)),
        BAD_TYPE: any_of(
            violates_field_type(field.name, field)
            for field in filter(is_limited, fields)
        ),
        **{name: rules[name].broken() for name in feed.ranges},
    }
    normalized_uuids = {
        field.name: lower(field.name) for field in fields if field.is_uuid
    }
    return df.withColumns(normalized_uuids).withColumn(
        "outcome", first_matching_label(violations)
    )


def settle_keys(
    validated_df: DataFrame,
    feed: Feed,
    existing_df: DataFrame,
    customers: DataFrame | None = None,
) -> DataFrame:
    """Mark the first valid row per new key as loaded, and other valid rows as duplicate or stored.

    If `customers` is given, rows with no matching customer are rejected first. Only `existing_df`
    rows whose key is in the feed matter, so pass a large table through `bloom_prefilter` first.
    """
    df = (
        validated_df
        if customers is None
        else _reject_unknown_customers(validated_df, customers)
    )
    salted = SaltedFrame.of(df, feed.key, sized_by=validated_df)
    existing_keys = (
        existing_df.select(feed.key).distinct().selectExpr("*", "true AS _stored")
    )
    valid_first_order = [isnotnull("outcome"), *_arrival_order(feed)]
    ranked_df = (
        salted.join(existing_keys).flag_first(valid_first_order, "_first").rows()
    )
    outcome_expr = f"""CASE WHEN _stored THEN '{ALREADY_STORED}'
                       WHEN _first THEN '{LOADED}'
                       ELSE '{DUPLICATE_KEY}' END"""
    return _fill_outcome(ranked_df, outcome_expr).drop("_stored", "_first")


def resolve_delivery_outcomes(validated_df: DataFrame) -> DataFrame:
    """Mark valid rows as loaded, or reject them if their delivery contains an invalid row.

    A delivery is a batch of rows with the same `created_at`; null values form a single delivery.
    """
    df = validated_df.withColumn(
        "_delivery", expr("coalesce(CAST(created_at AS string), '')")
    )
    invalid_deliveries = df.where("outcome IS NOT NULL").selectExpr(
        "_delivery", "true AS _spoiled"
    )
    joined_df = join_lookup(df, invalid_deliveries.distinct(), ["_delivery"])
    outcome_expr = f"IF(_spoiled, '{DELIVERY_REFUSED}', '{LOADED}')"
    return _fill_outcome(joined_df, outcome_expr).drop("_delivery", "_spoiled")


def _arrival_order(feed: Feed) -> list[Column]:
    """Return the sort order within a key: arrival time, then values as deterministic tiebreakers."""
    tiebreak_cols = [field.name for field in feed.delivered if field.name != feed.key]
    return [asc_nulls_last(name) for name in ("created_at", *tiebreak_cols)]


def _reject_unknown_customers(
    validated_df: DataFrame, customers: DataFrame
) -> DataFrame:
    known_customers = customers.selectExpr("customer_id", "true AS _known")
    joined_df = join_lookup(validated_df, known_customers, ["customer_id"])
    return _fill_outcome(joined_df, f"IF(_known, NULL, '{UNKNOWN_CUSTOMER}')").drop(
        "_known"
    )


def _fill_outcome(df: DataFrame, outcome_expr: str) -> DataFrame:
    return df.withColumn("outcome", expr(f"coalesce(outcome, {outcome_expr})"))
