"""Evaluate retention actions using historical outcomes and randomized experiments."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, expr

from holdfast import labels
from holdfast.frames import bloom_prefilter, union
from holdfast.functions.conditions import IS_PAID
from holdfast.functions.money import money_sum
from holdfast.operators.behaviour import count_daily_sessions
from holdfast.operators.scoring import filter_at_risk
from holdfast.operators.skew import join_lookup

FOLLOW_UP_DAYS = 30
ACTION_DAY = ["customer_id", "action_date"]

# Fixed so that arm assignment does not depend on cluster size.
_RANDOMIZATION_BUCKETS = 4096


def join_action_window(
    actions: DataFrame, daily_df: DataFrame, min_offset: int, max_offset: int
) -> DataFrame:
    """Return daily rows `min_offset` to `max_offset` days from an action, with their `offset`.

    `daily_df` must already be aggregated to a fixed number of rows per `customer_id` and `day`.
    This is a binned range join: days are grouped into bins as wide as the range, and each action
    date joins to the one or two bins its range overlaps. This bounds the rows matched per action,
    regardless of the length of the customer's history.
    """
    bin_size = max_offset - min_offset + 1

    def bin_expr(date_column: str, offset: int = 0) -> str:
        return f"floor((unix_date({date_column}) + {offset}) / {bin_size})"

    bins = f"sequence({bin_expr('action_date', min_offset)}, {bin_expr('action_date', max_offset)})"
    action_bins = (
        actions.select(ACTION_DAY)
        .distinct()
        .selectExpr("*", f"explode({bins}) AS slot")
    )
    return (
        daily_df.selectExpr("*", f"{bin_expr('day')} AS slot")
        .join(action_bins, ["customer_id", "slot"])
        .withColumn("offset", datediff("day", "action_date"))
        .where(f"offset BETWEEN {min_offset} AND {max_offset}")
    )


def compute_action_outcomes(
    queue: DataFrame,
    sessions: DataFrame,
    payments: DataFrame,
    as_of: date,
    window_days: int = FOLLOW_UP_DAYS,
) -> DataFrame:
    """Return the customer's sessions before and after each dated action, and spend after it."""
    actions = queue.where("created_at IS NOT NULL").selectExpr(
        "intervention_id", "customer_id", "CAST(created_at AS date) AS action_date"
    )
    daily_payments = (
        bloom_prefilter(payments, actions, "customer_id")
        .where(IS_PAID)
        .groupBy("customer_id", expr("transaction_date AS day"))
        .agg(expr("sum(amount) AS paid"))
    )
    daily_df = union([_daily_sessions(sessions, actions), daily_payments])
    metrics = {
        "sessions_before": expr("sum(sessions) FILTER (WHERE offset < 0)"),
        "sessions_after": expr("sum(sessions) FILTER (WHERE offset > 0)"),
        "first_session_after": expr(
            "min(day) FILTER (WHERE offset > 0 AND sessions > 0)"
        ),
        "paid_after": money_sum("paid", where="offset > 0"),
    }
    outcomes = (
        join_action_window(actions, daily_df, -window_days, window_days)
        .groupBy(ACTION_DAY)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    complete_expr = (
        f"datediff(DATE '{as_of}', action_date) >= {window_days} AS complete"
    )
    return (
        join_lookup(actions, outcomes, ACTION_DAY)
        .selectExpr(*actions.columns, *metrics, complete_expr)
        .fillna(0)
    )


def build_historical_trials(
    queue: DataFrame,
    sessions: DataFrame,
    as_of: date,
    window_days: int = FOLLOW_UP_DAYS,
) -> DataFrame:
    """Return the first closed (`treated`) or dismissed action per customer and action type.

    `returned` indicates whether a session followed within `window_days`. Actions with an
    incomplete follow-up window are excluded.
    """
    cutoff_date = as_of - timedelta(days=window_days - 1)
    first_action = (
        "min(struct(created_at, intervention_id, intervention_status)) AS first"
    )
    decided_actions = queue.where(
        col("intervention_status").isin(labels.CLOSED, labels.DISMISSED)
    )
    trials = (
        decided_actions.where("intervention_type IS NOT NULL")
        .where(f"created_at < TIMESTAMP_NTZ '{cutoff_date}'")
        .groupBy("customer_id", "intervention_type")
        .agg(expr(first_action))
        .selectExpr(
            "customer_id",
            "intervention_type",
            "CAST(first.created_at AS date) AS action_date",
            f"first.intervention_status = '{labels.CLOSED}' AS treated",
        )
    )
    return _with_returned(
        trials, _daily_sessions(sessions, decided_actions), window_days
    )


def build_arm_trials(
    arms: DataFrame, sessions: DataFrame, window_days: int = FOLLOW_UP_DAYS
) -> DataFrame:
    """Flag whether each assigned customer was `treated` and `returned` within `window_days`."""
    trials = arms.selectExpr(
        "*", "assigned_on AS action_date", "arm = 'offer' AS treated"
    )
    return _with_returned(trials, _daily_sessions(sessions, arms), window_days)


def compute_offer_lift(trials: DataFrame, by: str = "intervention_type") -> DataFrame:
    """Compute the return-rate lift over control per value of `by`, with a pooled z-test."""
    lift = (
        "try_divide(treated_returned, treated) - try_divide(control_returned, control)"
    )
    pooled_rate = "((treated_returned + control_returned) / (treated + control))"
    variance = f"{pooled_rate} * (1 - {pooled_rate}) * (try_divide(1, treated) + try_divide(1, control))"
    return (
        trials.groupBy(by)
        .agg(
            expr("count_if(treated) AS treated"),
            expr("count_if(treated AND returned) AS treated_returned"),
            expr("count_if(NOT treated) AS control"),
            expr("count_if(NOT treated AND returned) AS control_returned"),
        )
        .selectExpr("*", f"{lift} AS lift")
        .selectExpr("*", f"try_divide(lift, sqrt({variance})) AS z_score")
    )


def assign_arms(features: DataFrame, seed: int = 0) -> DataFrame:
    """Randomize at-risk customers into 'offer' and 'control', stratified by band and country.

    A seeded hash splits each stratum into buckets and orders their rows, which alternate between
    arms. Only the unpaired customers from odd-sized buckets are regrouped and paired again, so no
    task processes a whole stratum and arm sizes differ by at most one per stratum.
    """
    bucket_window = (
        "PARTITION BY risk_level, country, draw_group ORDER BY draw, customer_id"
    )
    row_number = f"row_number() OVER ({bucket_window})"
    is_unpaired = (
        f"{row_number} % 2 = 1 AND lead(customer_id) OVER ({bucket_window}) IS NULL"
    )
    offer_parity = f"pmod(xxhash64({seed}, risk_level, country, draw_group), 2)"
    return (
        filter_at_risk(features)
        .select("customer_id", "risk_level", "country")
        .withColumn("draw", expr(f"xxhash64({seed}, customer_id)"))
        .withColumn("draw_group", expr(f"pmod(draw, {_RANDOMIZATION_BUCKETS})"))
        .withColumn("draw_group", expr(f"IF({is_unpaired}, -1, draw_group)"))
        .selectExpr(
            "customer_id",
            "risk_level",
            "country",
            f"IF({row_number} % 2 = {offer_parity}, 'offer', 'control') AS arm",
        )
    )


def _with_returned(
    trials: DataFrame, daily_sessions: DataFrame, window_days: int
) -> DataFrame:
    return_counts = (
        join_action_window(trials, daily_sessions, 1, window_days)
        .groupBy(ACTION_DAY)
        .count()
    )
    joined_df = trials.join(return_counts, ACTION_DAY, "left")
    return joined_df.selectExpr(*trials.columns, "count IS NOT NULL AS returned")


def _daily_sessions(sessions: DataFrame, actions: DataFrame) -> DataFrame:
    daily_counts = count_daily_sessions(
        bloom_prefilter(sessions, actions, "customer_id")
    )
    return daily_counts.withColumnRenamed("activity_date", "day")
