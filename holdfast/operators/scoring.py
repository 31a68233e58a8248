"""Churn scoring, revenue at risk, score explanations and alternative scoring methods."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    greatest,
    inline,
    lit,
    struct,
)

from holdfast.functions import scoring
from holdfast.functions.conditions import IS_AT_RISK
from holdfast.functions.money import money_sum
from holdfast.functions.values import first_matching_label
from holdfast.operators.calendar import build_day_calendar, in_period
from holdfast.operators.signals import (
    Facts,
    risk_summary,
    score_signals,
    session_rollup,
    summarize,
)
from holdfast.settings import Run, ScoreModel
from holdfast.sources.extract import TableSource
from holdfast.tables import CUSTOMERS

_POINTS = "decimal(18,2)"


def with_score(summary: DataFrame, model: ScoreModel) -> DataFrame:
    """Add `churn_risk_score` and `risk_level`, computed from the signal columns."""
    scored = summary.withColumn("churn_risk_score", scoring.churn_score(model))
    return scored.withColumn(
        "risk_level", scoring.risk_level(col("churn_risk_score"), model)
    )


def with_revenue_at_risk(features: DataFrame) -> DataFrame:
    """Add the churn probability and the expected monthly loss to scored rows."""
    score = col("churn_risk_score")
    loss = scoring.monthly_loss(col("avg_monthly_spend"), score)
    return features.withColumns(
        {
            "predicted_churn_probability": scoring.churn_probability(score),
            "estimated_monthly_revenue_loss": loss,
        }
    )


def score_totals(totals: DataFrame, run: Run) -> DataFrame:
    """Add the scoring signals, score and risk level to `totals`, as of the run date."""
    return with_score(
        totals.withColumns(score_signals(run.as_of, run.model)), run.model
    )


def score_customers(tables: TableSource, run: Run) -> DataFrame:
    """Score all customers from the facts, returning attributes, signals, score and risk level."""
    return with_score(summarize(tables, run), run.model)


def score_customers_as_of(tables: TableSource, run: Run) -> DataFrame:
    """Compute point-in-time scores, using only facts dated on or before the run date."""
    facts = Facts.read(tables).dated_through(run.as_of)
    return with_score(risk_summary(tables.read(CUSTOMERS), facts, run), run.model)


def filter_at_risk(features: DataFrame) -> DataFrame:
    """Return customers above the lowest risk level. Rows with a null risk level are dropped."""
    return features.where(IS_AT_RISK)


def explain_scores(features: DataFrame, model: ScoreModel) -> DataFrame:
    """Break down each at-risk customer's score by signal and identify the top contributor."""
    # Dict order breaks ties for the main signal: the first entry takes precedence.
    points = {
        "payments": scoring.signal_points("failed_payments", model),
        "inactivity": scoring.signal_points("inactivity_days", model),
        "tickets": scoring.signal_points("support_ticket_count", model),
    }
    total = points["payments"] + points["inactivity"] + points["tickets"]
    max_points = greatest(*points.values())
    main_signal = first_matching_label(
        {signal: term == max_points for signal, term in points.items()}
    )
    return filter_at_risk(features).select(
        "customer_id",
        col("churn_risk_score").cast(scoring.STORED_SCORE),
        points["inactivity"].cast(_POINTS).alias("inactivity_points"),
        points["payments"].cast(_POINTS).alias("payment_points"),
        points["tickets"].cast(_POINTS).alias("ticket_points"),
        greatest(total - model.cap, lit(0)).cast(_POINTS).alias("points_over_cap"),
        main_signal.alias("main_signal"),
        (total - max_points >= model.medium_from).alias("at_risk_without_main"),
    )


def compare_models(
    features: DataFrame, candidates: Mapping[str, ScoreModel]
) -> DataFrame:
    """Return the customer count and spend per risk level transition for each candidate model."""
    scenarios = [
        struct(
            lit(name).alias("scenario"),
            scoring.risk_level(scoring.churn_score(model), model).alias("new_level"),
        )
        for name, model in candidates.items()
    ]
    return (
        features.select("risk_level", "avg_monthly_spend", inline(array(*scenarios)))
        .groupBy("scenario", expr("risk_level AS current_level"), "new_level")
        .agg(
            expr("count(*) AS customers"),
            money_sum("avg_monthly_spend").alias("monthly_exposure"),
        )
    )


def time_weighted_scores(
    customers: DataFrame, facts: Facts, run: Run, half_life_days: int = 90
) -> DataFrame:
    """Score customers with failed payment and ticket weights that halve every `half_life_days`.

    Events with a null or future date keep their full weight. The result is not rounded.
    """

    def sum_decayed_weights(
        events: DataFrame, date_col: str, output_col: str
    ) -> DataFrame:
        age_days = f"greatest(datediff(DATE '{run.as_of}', {date_col}), 0)"
        weight = f"pow(0.5D, {age_days} / {half_life_days})"
        return events.groupBy("customer_id").agg(expr(f"sum({weight}) AS {output_col}"))

    model = run.model
    failures = facts.for_score().payments
    inactivity = scoring.inactivity_days("last_activity_date", run.as_of, model)
    points = (
        f"{model.inactivity_weight}BD * inactivity_days"
        f" + {model.failure_weight}BD * weighted_failures"
        f" + {model.ticket_weight}BD * weighted_tickets"
    )
    return (
        customers.join(session_rollup(facts.sessions), "customer_id", "left")
        .join(
            sum_decayed_weights(failures, "transaction_date", "weighted_failures"),
            "customer_id",
            "left",
        )
        .join(
            sum_decayed_weights(facts.tickets, "ticket_date", "weighted_tickets"),
            "customer_id",
            "left",
        )
        .withColumn("inactivity_days", inactivity)
        .select(
            "customer_id", "inactivity_days", "weighted_failures", "weighted_tickets"
        )
        .fillna(0)
        .selectExpr("*", f"least({points}, {model.cap}D) AS weighted_score")
    )


def season_adjusted_inactivity(
    customers: DataFrame, sessions: DataFrame, run: Run
) -> DataFrame:
    """Compute inactivity with each inactive day weighted by its month's seasonal activity index."""
    period = run.history
    sessions = sessions.where(in_period("activity_date", period))
    monthly_counts = sessions.groupBy(expr("month(activity_date) AS month")).count()

    # The calendar has one row per day of the period, which bounds the window and broadcast sizes.
    daily_index = (
        build_day_calendar(sessions.sparkSession, period)
        .selectExpr("day", "month(day) AS month")
        .join(monthly_counts, "month", "left")
        .selectExpr(
            "day", "coalesce(count, 0) / count(*) OVER (PARTITION BY month) AS rate"
        )
        .selectExpr("day", "try_divide(rate, avg(rate) OVER ()) AS season_index")
    )
    later_days_window = Window.orderBy(desc("day")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    inactivity_lookup = daily_index.select(
        expr("day AS last_activity_date"),
        coalesce(F.sum("season_index").over(later_days_window), lit(0.0)).alias(
            "adjusted"
        ),
    )
    return (
        customers.join(session_rollup(sessions), "customer_id", "left")
        .join(broadcast(inactivity_lookup), "last_activity_date", "left")
        .withColumn(
            "idle", scoring.inactivity_days("last_activity_date", run.as_of, run.model)
        )
        .selectExpr(
            "customer_id",
            "last_activity_date",
            "idle AS inactivity_days",
            "coalesce(adjusted, idle) AS adjusted_inactivity_days",
        )
    )
