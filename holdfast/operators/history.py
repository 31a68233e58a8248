"""Month-end score snapshots, risk band transitions and band size forecasts."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from holdfast import labels
from holdfast.frames import from_records, union
from holdfast.functions.conditions import IS_AT_RISK
from holdfast.functions.money import MONEY_TOTAL, money_sum
from holdfast.functions.scoring import STORED_SCORE
from holdfast.operators.calendar import month_ends
from holdfast.operators.scoring import with_score
from holdfast.operators.signals import (
    SCORE_SIGNALS,
    Facts,
    add_up,
    running_totals,
    score_signals,
)
from holdfast.settings import Period, ScoreModel

NEW = "NEW"
_CUSTOMER_WINDOW = "OVER (PARTITION BY customer_id ORDER BY snapshot_date)"


def score_history(
    customers: DataFrame, facts: Facts, period: Period, model: ScoreModel
) -> DataFrame:
    """Return each customer's month-end signals, score and band in the period, from signup on.

    Each snapshot includes only facts dated on or before it, regardless of arrival time.
    """
    events = _score_contributions(facts, period).selectExpr(
        "*", _snapshot_date_expr("event_date", period)
    )
    return _monthly_scores(customers, add_up(events, "snapshot_date"), period, model)


def band_migration(history: DataFrame) -> DataFrame:
    """Count customers per band transition between consecutive month ends."""
    return (
        history.selectExpr(
            "snapshot_date",
            f"coalesce(lag(risk_level) {_CUSTOMER_WINDOW}, '{NEW}') AS from_level",
            "risk_level AS to_level",
            f"churn_risk_score - lag(churn_risk_score) {_CUSTOMER_WINDOW} AS score_change",
        )
        .groupBy("snapshot_date", "from_level", "to_level")
        .agg(expr("count(*) AS customers"), expr("sum(score_change) AS score_change"))
        .selectExpr(
            "snapshot_date",
            "from_level",
            "to_level",
            "customers",
            "customers / sum(customers) OVER (PARTITION BY snapshot_date, from_level) AS share",
            f"CAST(score_change AS {MONEY_TOTAL})",
        )
    )


def band_revisions(
    customers: DataFrame, facts: Facts, period: Period, model: ScoreModel
) -> DataFrame:
    """Count customers per month end by their band before and after late-arriving facts.

    The revised history counts each fact from its event date, while the `as_known` history counts
    it only once it has also arrived. Both share a single scan of the facts and the same shuffle.
    """
    as_known_expr = "explode(array(true, false)) AS as_known"
    effective_date = (
        "IF(as_known, greatest(event_date, CAST(created_at AS date)), event_date)"
    )
    events = _score_contributions(facts, period).selectExpr("*", as_known_expr)
    events = events.selectExpr("*", _snapshot_date_expr(effective_date, period))
    monthly_totals = add_up(events, "as_known", "snapshot_date")
    return (
        _monthly_scores(
            customers.selectExpr("*", as_known_expr),
            monthly_totals,
            period,
            model,
            "as_known",
        )
        .groupBy("customer_id", "snapshot_date")
        .agg(
            expr("max(risk_level) FILTER (WHERE as_known) AS known_level"),
            expr("max(risk_level) FILTER (WHERE NOT as_known) AS revised_level"),
            expr("sum(IF(as_known, -churn_risk_score, churn_risk_score)) AS change"),
        )
        .groupBy("snapshot_date", "known_level", "revised_level")
        .agg(expr("count(*) AS customers"), money_sum("change").alias("score_change"))
    )


def warning_lead_times(history: DataFrame, churned_customers: DataFrame) -> DataFrame:
    """Aggregate churned customers and their lost monthly spend by warning lead time.

    `months_of_warning` is the number of consecutive month ends at which a customer was at risk,
    counted back from their `last_activity_date`. Zero means they churned without warning. Null
    means they churned before their first snapshot, so no warning was possible.
    """
    churned_df = churned_customers.selectExpr(
        "customer_id AS leaver", "last_activity_date", "avg_monthly_spend"
    )
    join_condition = expr(
        "customer_id = leaver AND snapshot_date <= last_activity_date"
    )
    last_not_at_risk_date = (
        f"max(IF({IS_AT_RISK}, NULL, snapshot_date)) OVER (PARTITION BY leaver)"
    )
    warning_months = "count_if(last_calm IS NULL OR snapshot_date > last_calm)"
    return (
        churned_df.join(history, join_condition, "left")
        .withColumn("last_calm", expr(last_not_at_risk_date))
        .groupBy("leaver", "avg_monthly_spend")
        .agg(
            expr(
                f"IF(count(snapshot_date) = 0, NULL, int({warning_months})) AS months_of_warning"
            )
        )
        .groupBy("months_of_warning")
        .agg(
            expr("count(*) AS customers"),
            money_sum("avg_monthly_spend").alias("lost_spend"),
        )
    )


def band_forecast(
    migration: DataFrame, start_date: date, months: int = 12
) -> DataFrame:
    """Forecast monthly band sizes from the `start_date` snapshot using historical transitions.

    Transitions are modelled as a Markov chain. Spark aggregates them, and only the counts per band
    pair are collected. A band with no observed transitions from it is an absorbing state.
    """
    level_index = {level: position for position, level in enumerate(labels.RISK_LEVELS)}
    transitions = migration.groupBy("from_level", "to_level").agg(
        expr("sum(customers) AS moved"),
        expr(f"sum(IF(snapshot_date = DATE '{start_date}', customers, 0)) AS present"),
    )
    band_sizes = np.zeros(len(level_index))
    transition_counts = np.zeros((len(level_index), len(level_index)))
    for row in transitions.collect():
        band_sizes[level_index[row.to_level]] += row.present
        if row.from_level != NEW:
            transition_counts[
                level_index[row.from_level], level_index[row.to_level]
            ] = row.moved
    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    transition_matrix = transition_counts / transition_counts.sum(axis=1, keepdims=True)

    forecast = [
        {"months_ahead": step, "risk_level": level, "expected_customers": float(size)}
        for step in range(months + 1)
        for level, size in zip(
            level_index, band_sizes @ np.linalg.matrix_power(transition_matrix, step)
        )
    ]
    schema = "months_ahead int, risk_level string, expected_customers double"
    return from_records(migration.sparkSession, forecast, schema)


def _first_and_last_snapshot(period: Period) -> tuple[date, date]:
    snapshots = month_ends(period)
    if not snapshots:
        raise ValueError(f"no month ends between {period.first} and {period.last}")
    return snapshots[0], snapshots[-1]


def _score_contributions(facts: Facts, period: Period) -> DataFrame:
    _, last_snapshot = _first_and_last_snapshot(period)
    return union(facts.for_score().dated_through(last_snapshot).contributions())


def _snapshot_date_expr(date_expr: str, period: Period) -> str:
    first_snapshot, _ = _first_and_last_snapshot(period)
    return f"greatest(last_day({date_expr}), DATE '{first_snapshot}') AS snapshot_date"


def _monthly_scores(
    customers: DataFrame,
    monthly_totals: DataFrame,
    period: Period,
    model: ScoreModel,
    *group_columns: str,
) -> DataFrame:
    """Compute month-end scores per customer and `group_columns` from monthly totals.

    Running totals are computed over months with activity, then forward-filled across the
    inactive months that follow.
    """
    last_snapshot = f"DATE '{_first_and_last_snapshot(period)[1]}'"
    signups = customers.selectExpr(
        "customer_id",
        *group_columns,
        _snapshot_date_expr("signup_date", period),
        "true AS signed_up",
    )
    active_months = union([monthly_totals, signups]).where(
        f"snapshot_date <= {last_snapshot}"
    )
    window = f"OVER (PARTITION BY {', '.join(['customer_id', *group_columns])} ORDER BY snapshot_date)"
    totals = running_totals(
        active_months.repartition("customer_id"), "snapshot_date", *group_columns
    )
    intervals = totals.withColumns(
        {
            "signed_up": expr(f"max(signed_up) {window}"),
            "next_snapshot": expr(f"lead(snapshot_date) {window}"),
        }
    )
    end_date = f"coalesce(next_snapshot, add_months({last_snapshot}, 1))"
    num_months = f"12 * (year({end_date}) - year(snapshot_date)) + month({end_date}) - month(snapshot_date)"
    monthly_signals = (
        intervals.withColumn("months", expr(num_months))
        .where("signed_up AND months > 0")
        .withColumn("ahead", expr("explode(sequence(0, months - 1))"))
        .withColumn("snapshot_date", expr("last_day(add_months(snapshot_date, ahead))"))
        .withColumns(score_signals(col("snapshot_date"), model))
    )
    return with_score(monthly_signals, model).selectExpr(
        "customer_id",
        *group_columns,
        "snapshot_date",
        *SCORE_SIGNALS,
        f"CAST(churn_risk_score AS {STORED_SCORE})",
        "risk_level",
    )
