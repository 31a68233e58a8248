"""Daily and monthly calendar DataFrames, and helpers for payments partitioned by month."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from holdfast.functions.money import money_sum
from holdfast.operators.constraints import calendar_rule
from holdfast.settings import Period


def in_period(column: str, period: Period) -> Column:
    return expr(
        f"{column} >= DATE '{period.first}' AND {column} <= DATE '{period.last}'"
    )


def month_ends(period: Period) -> list[date]:
    """Return the month-end dates within the period."""
    days = (period.first + timedelta(days=offset) for offset in range(period.days))
    return [day for day in days if (day + timedelta(days=1)).day == 1]


def build_day_calendar(spark: SparkSession, period: Period) -> DataFrame:
    """Build a date spine with one row per `day` in the period."""
    offsets = spark.range(0, period.days, numPartitions=1)
    return offsets.selectExpr(
        f"date_add(DATE '{period.first}', CAST(id AS int)) AS day"
    )


def build_month_calendar(spark: SparkSession, period: Period) -> DataFrame:
    """Build one row per month overlapping the period. `month_end` is the next month's first day."""
    days = build_day_calendar(spark, Period(period.first.replace(day=1), period.last))
    return days.where("dayofmonth(day) = 1").selectExpr(
        "date_format(day, 'yyyy_MM') AS month_label",
        "day AS month_start",
        "add_months(day, 1) AS month_end",
    )


def find_payments_outside_calendar(
    payments: DataFrame, calendar: Period, added_months: tuple[date, ...] = ()
) -> DataFrame:
    """Return payments that fall outside the calendar's months and `added_months`."""
    return payments.where(calendar_rule(calendar, added_months).broken())


def filter_payments_between(payments: DataFrame, start: date, end: date) -> DataFrame:
    """Return payments from `start` (inclusive) to `end` (exclusive).

    The `transaction_month` predicate is logically redundant but enables partition pruning.
    """
    return payments.where(
        f"transaction_month >= DATE '{start.replace(day=1)}' AND transaction_month < DATE '{end}'"
        f" AND transaction_date >= DATE '{start}' AND transaction_date < DATE '{end}'"
    )


def aggregate_payments_by_month(payments: DataFrame, calendar: Period) -> DataFrame:
    """Return the payment count and total amount per calendar month, including empty months."""
    monthly_totals = payments.groupBy(
        col("transaction_month").alias("month_start")
    ).agg(expr("count(*) AS payment_count"), money_sum("amount").alias("total_amount"))
    months = build_month_calendar(payments.sparkSession, calendar)
    return (
        months.join(monthly_totals, "month_start", "left")
        .select(*months.columns, "payment_count", "total_amount")
        .fillna(0)
    )
