"""Pattern detection for the three signals: payment failure streaks, dormancy and ticket bursts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, datediff, expr, lit

from holdfast import labels
from holdfast.frames import union
from holdfast.functions.conditions import IS_FAILED, IS_URGENT
from holdfast.functions.money import money_sum
from holdfast.operators.skew import SkewSplit
from holdfast.operators.timelines import SkewAwareWindow


def find_failure_streaks(payments: DataFrame) -> DataFrame:
    """Return each streak of consecutive failed payments with its recovery date, if any.

    Payments that neither failed nor succeeded do not extend or break a streak.
    """
    attempts = payments.where(
        col("payment_status").isin(*labels.PAYMENT_STATUSES)
    ).selectExpr(
        "customer_id",
        "transaction_date",
        "transaction_sk",
        "amount",
        f"{IS_FAILED} AS failed",
    )
    is_streak_start = "failed AND after_failure IS NOT TRUE"
    return (
        SkewAwareWindow.of(
            SkewSplit.of(attempts, "customer_id"),
            ["transaction_date", "transaction_sk"],
        )
        .with_previous("after_failure", col("failed"))
        .where("failed OR after_failure")
        .with_earlier_count("earlier_streaks", expr(is_streak_start))
        .rows()
        .groupBy(
            "customer_id",
            expr(f"earlier_streaks + IF({is_streak_start}, 1, 0) AS streak_no"),
        )
        .agg(
            expr("min(transaction_date) AS first_failure_date"),
            expr("max(transaction_date) FILTER (WHERE failed) AS last_failure_date"),
            expr("count_if(failed) AS failures"),
            money_sum("amount", where="failed").alias("failed_amount"),
            expr("max(transaction_date) FILTER (WHERE NOT failed) AS recovered_on"),
        )
    )


def count_daily_sessions(sessions: DataFrame) -> DataFrame:
    """Count sessions per customer and day.

    The result has at most one row per customer per day, which keeps window partitions small.
    """
    valid_sessions = sessions.where(
        "customer_id IS NOT NULL AND activity_date IS NOT NULL"
    )
    return valid_sessions.groupBy("customer_id", "activity_date").agg(
        expr("count(*) AS sessions")
    )


def find_dormancy_periods(
    sessions: DataFrame, as_of: date, idle_days: int = 30
) -> DataFrame:
    """Find gaps of at least `idle_days` after an active day, with the reactivation date, if any."""
    date_window = "OVER (PARTITION BY customer_id ORDER BY activity_date)"
    return (
        count_daily_sessions(sessions.where(f"activity_date <= DATE '{as_of}'"))
        .withColumn("returned_on", expr(f"lead(activity_date) {date_window}"))
        .withColumn(
            "gap", datediff(coalesce("returned_on", lit(as_of)), "activity_date")
        )
        .where(f"gap >= {idle_days}")
        .selectExpr(
            "customer_id",
            "activity_date AS last_active_date",
            f"row_number() {date_window} AS spell_no",
            "returned_on",
            "gap AS idle_days",
        )
    )


def merge_activity_runs(
    runs: DataFrame, sessions: DataFrame, idle_days: int = 30
) -> DataFrame:
    """Merge sessions, including late arrivals, into activity runs split by `idle_days` of inactivity.

    A run's first date, last date and session count are the only state needed: new sessions can
    extend a run, merge adjacent runs or start a new one, but never split one. `alert_date` is the
    date the inactivity threshold is reached and may be in the future.
    """
    single_day_runs = count_daily_sessions(sessions).selectExpr(
        "customer_id",
        "activity_date AS first_active_date",
        "activity_date AS last_active_date",
        "sessions AS sessions_in_run",
    )
    window_spec = "PARTITION BY customer_id ORDER BY first_active_date"
    preceding_window = f"{window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    gap_expr = (
        f"datediff(first_active_date, max(last_active_date) OVER ({preceding_window}))"
    )
    return (
        union([runs, single_day_runs])
        .withColumn("gap", expr(gap_expr))
        .withColumn("run", expr(f"count_if(gap > {idle_days}) OVER ({window_spec})"))
        .groupBy("customer_id", "run")
        .agg(
            expr(f"date_add(max(last_active_date), {idle_days}) AS alert_date"),
            expr("min(first_active_date) AS first_active_date"),
            expr("max(last_active_date) AS last_active_date"),
            expr("sum(sessions_in_run) AS sessions_in_run"),
        )
        .drop("run")
    )


def find_ticket_bursts(
    tickets: DataFrame, min_tickets: int = 5, window_days: int = 60
) -> DataFrame:
    """Return the peak window of each customer with at least `min_tickets` within `window_days`."""
    rolling_window = f"OVER (PARTITION BY customer_id ORDER BY ticket_date RANGE {window_days - 1} PRECEDING)"
    peak_expr = "max(struct(tickets, -unix_date(ticket_date) AS earliness, ticket_date, urgent))"
    return (
        tickets.where("customer_id IS NOT NULL AND ticket_date IS NOT NULL")
        .groupBy("customer_id", "ticket_date")
        .agg(
            expr("count(*) AS opened"), expr(f"count_if({IS_URGENT}) AS opened_urgent")
        )
        .selectExpr(
            "customer_id",
            "ticket_date",
            f"sum(opened) {rolling_window} AS tickets",
            f"sum(opened_urgent) {rolling_window} AS urgent",
        )
        .where(f"tickets >= {min_tickets}")
        .groupBy("customer_id")
        .agg(expr(f"{peak_expr} AS peak"), expr("min(ticket_date) AS first_flood_date"))
        .selectExpr(
            "customer_id",
            "peak.ticket_date AS peak_end",
            "peak.tickets AS peak_tickets",
            "peak.urgent AS high_tickets",
            "first_flood_date",
        )
    )
