"""Summary metrics computed without sorting or shuffling the underlying rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, explode, expr, lit, percentile_approx

from holdfast import labels
from holdfast.frames import union_with_label
from holdfast.operators.calendar import build_day_calendar, in_period
from holdfast.operators.signals import SIGNALS
from holdfast.settings import Period

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_REGISTER_BITS = 14
# Limits a percentile's rank error to 1 / 2,000 of the group size.
_RANK_ACCURACY = 2_000


def active_customers(
    sessions: DataFrame, period: Period, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Return session counts and approximate distinct customers per day and trailing window.

    Sessions are scanned once into daily HyperLogLog sketches, which are merged for each window.
    """
    scan_period = Period(
        period.first - timedelta(days=max(window_days) - 1), period.last
    )
    exploded_windows = explode(lit(list(window_days)))
    window_totals = (
        sessions.where(in_period("activity_date", scan_period))
        .where("customer_id IS NOT NULL")
        .groupBy("activity_date")
        .agg(
            expr("count(*) AS sessions"),
            expr(
                f"hll_sketch_agg(xxhash64(customer_id), {_REGISTER_BITS}) AS customers"
            ),
        )
        .withColumn("span_days", exploded_windows)
        .withColumn("ahead", expr("explode(sequence(0, span_days - 1))"))
        .groupBy(expr("date_add(activity_date, ahead) AS report_date"), "span_days")
        .agg(
            expr("sum(sessions) AS sessions"),
            expr("hll_union_agg(customers) AS customers"),
        )
    )
    # A sketch's estimate depends on insertion order, unless the sketch is the result of a union of
    # full sketches. Union it with itself to make the estimate deterministic.
    estimate = "hll_sketch_estimate(hll_union(customers, customers))"
    return (
        build_day_calendar(sessions.sparkSession, period)
        .select(expr("day AS report_date"), exploded_windows.alias("span_days"))
        .join(
            window_totals.selectExpr(
                "* EXCEPT (customers)", f"{estimate} AS active_customers"
            ),
            ["report_date", "span_days"],
            "left",
        )
        .fillna(0)
    )


def signal_percentiles(
    features: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Return approximate percentiles of each signal per risk band."""
    quantiles = [percentile / 100 for percentile in percentiles]
    band_percentiles = features.groupBy("risk_level").agg(
        expr("count(*) AS customers"),
        *(
            percentile_approx(signal, quantiles, _RANK_ACCURACY)
            .cast("array<decimal(18,2)>")
            .alias(signal)
            for signal in SIGNALS
        ),
    )
    return (
        band_percentiles.unpivot(
            ["risk_level", "customers"], list(SIGNALS), "signal", "estimate"
        )
        .withColumn("percentile", lit(list(percentiles)))
        .selectExpr(
            "risk_level",
            "signal",
            "customers",
            "inline(arrays_zip(percentile, estimate))",
        )
        .select("risk_level", "signal", "percentile", "customers", "estimate")
    )


def resolution_time_percentiles(tickets: DataFrame) -> DataFrame:
    """Return the approximate median and p95 resolution hours by month and priority."""
    is_resolved = f"resolution_status = '{labels.RESOLVED}' AND resolution_hours >= 0"
    return (
        tickets.where("ticket_date IS NOT NULL")
        .withColumn("hours", expr(f"IF({is_resolved}, resolution_hours, NULL)"))
        .groupBy(expr("trunc(ticket_date, 'month') AS ticket_month"), "priority_level")
        .agg(
            expr("count(*) AS tickets"),
            expr("count(hours) AS resolved"),
            percentile_approx("hours", [0.5, 0.95], _RANK_ACCURACY).alias("hours"),
        )
        .selectExpr(
            "* EXCEPT (hours)", "hours[0] AS median_hours", "hours[1] AS p95_hours"
        )
    )


def find_skewed_customers(
    facts: Mapping[str, DataFrame], min_share: Decimal = Decimal("0.002")
) -> DataFrame:
    """Return the customer ids that account for at least `min_share` of a table's rows.

    Partial aggregation before the shuffle makes exact counts as cheap as a sketch.
    """
    counts = (
        union_with_label({name: df.select("customer_id") for name, df in facts.items()})
        .where("customer_id IS NOT NULL")
        .groupBy("table_name", "customer_id")
        .agg(expr("count(*) AS estimated_rows"))
    )
    table_totals = counts.groupBy("table_name").agg(
        expr("sum(estimated_rows) AS total_rows")
    )
    return counts.join(broadcast(table_totals), "table_name").where(
        f"estimated_rows >= total_rows * {min_share}BD"
    )
