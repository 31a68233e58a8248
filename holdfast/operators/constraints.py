"""Database-style insert constraints, implemented as queries that return the violations."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    inline,
    isnull,
    lit,
    struct,
    trunc,
    when,
)

from holdfast import labels
from holdfast.frames import bloom_prefilter, union
from holdfast.functions.values import (
    any_of,
    is_limited,
    timestamp_ntz_literal,
    violates_field_type,
)
from holdfast.schema import Table
from holdfast.settings import Period, Run

MINIMUM_AGE = 18

# Allowed values for each categorical column.
DOMAINS = {
    "intervention_priority": labels.ACTION_PRIORITIES,
    "intervention_status": labels.ACTION_STATUSES,
    "payment_status": labels.PAYMENT_STATUSES,
    "subscription_type": labels.SUBSCRIPTIONS,
    "priority_level": labels.TICKET_PRIORITIES,
}


@dataclass(frozen=True)
class RangeRule:
    """Inclusive lower and upper bounds for a column; None means unbounded.

    Nulls are valid, as are dates in the months listed (by first day) in `also_months`.
    """

    column: str
    low: int | date | None = None
    high: int | date | None = None
    also_months: tuple[date, ...] = ()

    @property
    def on_dates(self) -> bool:
        return isinstance(self.low, date) or isinstance(self.high, date)

    def broken(self) -> Column:
        value = col(self.column)
        too_low = [value < self.low] if self.low is not None else []
        too_high = [value > self.high] if self.high is not None else []
        out_of_range = any_of(too_low + too_high)
        if self.also_months:
            return out_of_range & ~trunc(value, "month").isin(*self.also_months)
        return out_of_range


def calendar_rule(calendar: Period, added_months: tuple[date, ...] = ()) -> RangeRule:
    """Return the range rule for valid payment dates."""
    return RangeRule("transaction_date", calendar.first, calendar.last, added_months)


def range_rules(run: Run) -> dict[str, RangeRule]:
    """Return the range rules, keyed by violation name."""
    return {
        "under_age": RangeRule("age", low=MINIMUM_AGE),
        "negative_amount": RangeRule("amount", low=0),
        "out_of_calendar": calendar_rule(run.calendar, run.added_months),
        "future_session": RangeRule("activity_date", high=run.as_of),
    }


def with_defaults(df: DataFrame, table: Table, now: datetime) -> DataFrame:
    """Add table columns missing from `df` with their defaults. Explicit nulls are preserved."""
    existing_columns = set(df.columns)
    defaults = {
        field.name: (
            timestamp_ntz_literal(now)
            if field.stamped
            else lit(field.default).cast(field.type)
        )
        for field in table.fields
        if field.name not in existing_columns
        and field.name != table.serial
        and not field.derived
    }
    return df.withColumns(defaults)


def null_violations(df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Return one row per null in a required column, identified by `column_name`."""
    return _explode_violations(
        df,
        [
            (isnull(name), struct(lit(name).alias("column_name")))
            for name in required_columns
        ],
    )


def type_violations(df: DataFrame, table: Table) -> DataFrame:
    """Return one row per malformed UUID or string that exceeds its maximum length."""
    checks = [
        (
            violates_field_type(field.name, field),
            expr(f"""struct('{field.name}' AS column_name,
                           '{"uuid" if field.is_uuid else "length"}' AS rule,
                           length({field.name}) AS value_length)"""),
        )
        for field in table.fields
        if is_limited(field)
    ]
    return _explode_violations(df, checks)


def range_violations(df: DataFrame, rules: Mapping[str, RangeRule]) -> DataFrame:
    """Return one row per range violation. Rules for columns missing from `df` are skipped."""

    def build_violation_struct(name: str, rule: RangeRule) -> Column:
        number_expr, date_expr = (
            ("NULL", rule.column) if rule.on_dates else (rule.column, "NULL")
        )
        return expr(f"""struct('{name}' AS rule,
                       CAST({number_expr} AS decimal(12,2)) AS bad_number,
                       CAST({date_expr} AS date) AS bad_date)""")

    applicable_rules = {
        name: rule for name, rule in rules.items() if rule.column in df.columns
    }
    return _explode_violations(
        df,
        [
            (rule.broken(), build_violation_struct(name, rule))
            for name, rule in applicable_rules.items()
        ],
    )


def domain_violations(
    df: DataFrame, domains: Mapping[str, Sequence[str]] = DOMAINS
) -> DataFrame:
    """Return row and customer counts for each value outside its column's allowed set."""
    checks = [
        (
            ~col(name).isin(*allowed_values),
            expr(f"struct('{name}' AS column_name, {name} AS bad_value)"),
        )
        for name, allowed_values in domains.items()
        if name in df.columns
    ]
    return (
        _explode_violations(df, checks)
        .groupBy("column_name", "bad_value")
        .agg(
            expr("count(*) AS row_count"),
            expr("count(DISTINCT customer_id) AS customers"),
        )
    )


def key_violations(new_df: DataFrame, existing_df: DataFrame, key: str) -> DataFrame:
    """Return new keys that are duplicated in `new_df` or already exist, ignoring case."""

    def select_keys(df: DataFrame, is_new: bool) -> DataFrame:
        non_null_df = df.where(f"{key} IS NOT NULL")
        return non_null_df.selectExpr(
            f"lower({key}) AS record_id", f"{is_new} AS is_new"
        )

    new_keys = select_keys(new_df, True)
    return (
        union(
            [
                new_keys,
                bloom_prefilter(select_keys(existing_df, False), new_keys, "record_id"),
            ]
        )
        .groupBy("record_id")
        .agg(
            expr("count_if(is_new) AS feed_rows"),
            expr("count_if(NOT is_new) AS stored_rows"),
        )
        .where("feed_rows > 0 AND feed_rows + stored_rows > 1")
    )


def _explode_violations(
    df: DataFrame, checks: Iterable[tuple[Column, Column]]
) -> DataFrame:
    """Return each input row once per matching condition, with that condition's struct fields."""
    conditions, details = zip(*checks)
    violations = array_compact(array(*map(when, conditions, details)))
    return df.where(any_of(conditions)).select("*", inline(violations))
