"""Customer cohort analysis: retention, survival and revenue movement."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, explode, expr, greatest, lit, product

from holdfast.frames import union
from holdfast.functions.conditions import IS_PAID
from holdfast.functions.money import money_sum
from holdfast.operators.calendar import build_month_calendar, in_period
from holdfast.operators.signals import session_rollup
from holdfast.settings import Period


def sample_systematically(customers: DataFrame, steps: Sequence[int]) -> DataFrame:
    """For each `step`, sample the customers whose surrogate key is a multiple of it."""
    candidates = customers.withColumn("step", explode(lit(list(steps))))
    return candidates.where("customer_sk % step = 0")


def cohort_retention(
    customers: DataFrame, sessions: DataFrame, payments: DataFrame, period: Period
) -> DataFrame:
    """Compute monthly retention and active and paying customer counts per signup-month cohort."""
    cohort_members = customers.where("signup_date IS NOT NULL").selectExpr(
        "customer_id", "trunc(signup_date, 'month') AS cohort_month"
    )
    session_activity = sessions.where(in_period("activity_date", period)).selectExpr(
        "customer_id",
        "trunc(activity_date, 'month') AS activity_month",
        "true AS active",
    )
    payment_activity = (
        payments.where(in_period("transaction_date", period))
        .where(IS_PAID)
        .selectExpr(
            "customer_id", "transaction_month AS activity_month", "true AS paying"
        )
    )
    activity_counts = (
        union([session_activity, payment_activity])
        .groupBy("customer_id", "activity_month")
        .agg(expr("max(active) AS active"), expr("max(paying) AS paying"))
        .join(cohort_members, "customer_id")
        .groupBy("cohort_month", "activity_month")
        .agg(expr("count(active) AS active"), expr("count(paying) AS paying"))
    )
    first_month, last_month = (
        f"DATE '{day.replace(day=1)}'" for day in (period.first, period.last)
    )
    activity_months = f"sequence(greatest(cohort_month, {first_month}), {last_month}, INTERVAL 1 MONTH)"
    return (
        cohort_members.where(f"cohort_month <= {last_month}")
        .groupBy("cohort_month")
        .agg(expr("count(*) AS cohort_size"))
        .selectExpr("*", f"explode({activity_months}) AS activity_month")
        .join(activity_counts, ["cohort_month", "activity_month"], "left")
        .fillna(0)
        .selectExpr(
            "cohort_month",
            "activity_month",
            "CAST(months_between(activity_month, cohort_month) AS int) AS months_since",
            "cohort_size",
            "active AS active_customers",
            "paying AS paying_customers",
            "active / cohort_size AS retention",
        )
    )


def revenue_movement(payments: DataFrame, period: Period) -> DataFrame:
    """Split the monthly change in collected revenue into started, expanded, contracted and lost.

    Each payment is emitted as `now` in its own month and as `before` in the next, so a single
    aggregation yields each customer's current and previous month revenue.
    """
    month_rows_expr = """inline(array(
        named_struct('revenue_month', transaction_month, 'now', amount, 'before', 0.00),
        named_struct('revenue_month', add_months(transaction_month, 1), 'now', 0.00,
                     'before', amount)))"""
    monthly_movement = (
        payments.where(f"{IS_PAID} AND amount > 0")
        .selectExpr("customer_id", month_rows_expr)
        .groupBy("customer_id", "revenue_month")
        .agg(expr("sum(now) AS now"), expr("sum(before) AS before"))
        .groupBy("revenue_month")
        .agg(
            money_sum("now").alias("revenue"),
            money_sum("before").alias("previous_revenue"),
            money_sum("now", where="before = 0").alias("started"),
            money_sum("now - before", where="now > before AND before > 0").alias(
                "expanded"
            ),
            money_sum("before - now", where="before > now AND now > 0").alias(
                "contracted"
            ),
            money_sum("before", where="now = 0").alias("lost"),
            expr("count_if(now = 0) AS lost_customers"),
        )
    )
    months = build_month_calendar(payments.sparkSession, period)
    return (
        months.selectExpr("month_start AS revenue_month")
        .join(monthly_movement, "revenue_month", "left")
        .fillna(0)
    )


def tenure_survival(
    customers: DataFrame,
    sessions: DataFrame,
    as_of: date,
    churned_after_days: int = 90,
    period_days: int = 30,
) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve over customer tenure for each acquisition channel.

    Customers inactive for at least `churned_after_days` count as churned on their last-seen date;
    all others are right-censored.
    """
    session_stats = session_rollup(sessions.where(f"activity_date <= DATE '{as_of}'"))
    tenure_days = f"datediff(IF(gone, last_seen, DATE '{as_of}'), signup_date)"
    tenure_counts = (
        customers.where(f"signup_date <= DATE '{as_of}'")
        .join(session_stats, "customer_id", "left")
        .withColumn("last_seen", greatest("signup_date", "last_activity_date"))
        .withColumn(
            "gone", expr(f"datediff(DATE '{as_of}', last_seen) >= {churned_after_days}")
        )
        .withColumn(
            "tenure_period", expr(f"CAST({tenure_days} DIV {period_days} AS int)")
        )
        .groupBy("acquisition_channel", "tenure_period")
        .agg(expr("count(*) AS ending"), expr("count_if(gone) AS churned"))
    )
    channel_window = Window.partitionBy("acquisition_channel")
    survival = product(expr("1 - churned / exposed")).over(
        channel_window.orderBy("tenure_period")
    )
    return tenure_counts.select(
        "acquisition_channel",
        "tenure_period",
        F.sum("ending")
        .over(channel_window.orderBy(desc("tenure_period")))
        .alias("exposed"),
        "churned",
    ).withColumn("survival", survival)
