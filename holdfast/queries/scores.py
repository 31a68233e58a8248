"""Queries for churn score explanations, variants and history."""

from __future__ import annotations

from dataclasses import replace
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from holdfast.learning.outcomes import get_latest_cutoff
from holdfast.operators import history, scoring, signals
from holdfast.operators.calendar import month_ends
from holdfast.operators.estimates import signal_percentiles
from holdfast.operators.signals import Facts
from holdfast.plans.backfill import backfill_scores
from holdfast.queries.context import (
    DEFAULT_RUN,
    compute_scores,
    create_scratch_warehouse,
)
from holdfast.settings import Run
from holdfast.sources.extract import TableSource
from holdfast.sources.warehouse import open_tables
from holdfast.tables import CUSTOMERS, PAYMENTS, RISK_SUMMARY, SESSIONS, TICKETS


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest session date and mean session length per customer ID."""
    return signals.session_rollup(open_tables(spark, data_dir).read(SESSIONS))


def payment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed payment count and mean payment amount per customer ID."""
    return signals.payment_rollup(open_tables(spark, data_dir).read(PAYMENTS))


def ticket_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count support tickets per customer ID."""
    return signals.ticket_rollup(open_tables(spark, data_dir).read(TICKETS))


def risk_summary(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Compute each customer's five current risk signals without storing them."""
    summary = signals.summarize(open_tables(spark, data_dir), run)
    return summary.select(RISK_SUMMARY.columns).drop("customer_sk")


def score_explanation(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Break down each at-risk customer's score by signal and identify the main driver."""
    return scoring.explain_scores(compute_scores(spark, data_dir, run), run.model)


def rescore_with_new_weights(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Report risk band changes under a higher inactivity or failure weight, or lower ticket weight."""
    candidates = {
        "inactivity": replace(run.model, inactivity_weight=Decimal("0.50")),
        "payments": replace(run.model, failure_weight=Decimal(25)),
        "tickets": replace(run.model, ticket_weight=Decimal(5)),
    }
    return scoring.compare_models(compute_scores(spark, data_dir, run), candidates)


def time_weighted_score(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Compute scores that decay failed payments and tickets with a 90-day half-life."""
    tables = open_tables(spark, data_dir)
    return scoring.time_weighted_scores(tables.read(CUSTOMERS), Facts.read(tables), run)


def season_adjusted_inactivity(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Compute each customer's inactivity, down-weighting inactive days in low-activity months."""
    tables = open_tables(spark, data_dir)
    return scoring.season_adjusted_inactivity(
        tables.read(CUSTOMERS), tables.read(SESSIONS), run
    )


def approx_signal_percentiles(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Compute approximate signal percentiles per risk band, for tuning weights and thresholds."""
    return signal_percentiles(compute_scores(spark, data_dir, run))


def score_history(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Backfill and store every customer's signals, score and risk band at each month end."""
    return backfill_scores(
        create_scratch_warehouse(spark, data_dir), run.history, run.model
    )


def risk_band_migration(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Report customer transitions between risk bands across consecutive month ends."""
    return history.band_migration(_score_history(open_tables(spark, data_dir), run))


def risk_band_forecast(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Forecast the risk band distribution of current customers over the next twelve months."""
    migration = risk_band_migration(spark, data_dir, run)
    return history.band_forecast(migration, month_ends(run.history)[-1])


def late_fact_revisions(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Count customers in the wrong risk band at each month end due to late-arriving facts."""
    tables = open_tables(spark, data_dir)
    customers = tables.read(CUSTOMERS)
    facts = Facts.read(tables)
    return history.band_revisions(customers, facts, run.history, run.model)


def churn_warning_time(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Report how many months in advance the score flagged churned customers."""
    tables = open_tables(spark, data_dir)
    churn_filter = f"last_activity_date <= DATE '{get_latest_cutoff(run.as_of)}'"
    churned_customers = signals.summarize(tables, run).where(churn_filter)
    return history.warning_lead_times(_score_history(tables, run), churned_customers)


def _score_history(tables: TableSource, run: Run) -> DataFrame:
    customers = tables.read(CUSTOMERS)
    facts = Facts.read(tables)
    return history.score_history(customers, facts, run.history, run.model)
