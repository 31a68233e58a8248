"""Queries on the retention queue and the outcomes of its actions."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.values import arrived_within
from holdfast.operators import experiments, interventions, statuses
from holdfast.operators.scoring import score_customers_as_of
from holdfast.plans.experiments import experiment_results, start_experiment
from holdfast.plans.queue import read_queue
from holdfast.plans.statuses import update_statuses
from holdfast.queries.context import (
    DEFAULT_RUN,
    compute_scores,
    create_scratch_warehouse,
)
from holdfast.settings import Period, Run
from holdfast.sources.warehouse import open_tables
from holdfast.tables import ACTION_COLUMNS, PAYMENTS, SESSIONS, STATUS_CHANGES, TICKETS


def active_interventions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pending actions, which block new offers to the same customer."""
    return interventions.filter_pending(
        read_queue(open_tables(spark, data_dir))
    ).select(ACTION_COLUMNS)


def support_escalations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an escalation for each stored high-priority ticket, without queueing it."""
    return interventions.build_escalations(
        open_tables(spark, data_dir).read(TICKETS)
    ).drop("created_at")


def interventions_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and pending actions by origin (batch or event-driven)."""
    return interventions.count_by_origin(read_queue(open_tables(spark, data_dir)))


def queue_review(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Flag pending actions that are obsolete or block an action the customer now needs."""
    queue = read_queue(open_tables(spark, data_dir))
    return interventions.review_queue(queue, compute_scores(spark, data_dir, run), run)


def update_action_statuses(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Apply staff status changes in two loads split at mid-month and report each action's status."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    initial_snapshot = warehouse.snapshot()
    cutoff = datetime.combine(run.as_of.replace(day=16), time())
    for since, until in ((None, cutoff), (cutoff, None)):
        in_load_window = arrived_within("received_at", since, until)
        update_statuses(
            warehouse, initial_snapshot.read(STATUS_CHANGES).where(in_load_window)
        )
    return statuses.status_report(
        read_queue(initial_snapshot), read_queue(warehouse.snapshot())
    )


def queue_backlog_history(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Count pending, in-progress and finished actions for each day of the run's month."""
    tables = open_tables(spark, data_dir)
    month = Period(run.as_of.replace(day=1), run.as_of)
    return statuses.backlog_history(
        read_queue(tables), tables.read(STATUS_CHANGES), month
    )


def intervention_outcomes(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Compare customer activity in the 30 days before and after each action."""
    tables = open_tables(spark, data_dir)
    return experiments.compute_action_outcomes(
        read_queue(tables), tables.read(SESSIONS), tables.read(PAYMENTS), run.as_of
    )


def retention_offer_lift(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Compare the return rates of treated and untreated customers for each action type."""
    tables = open_tables(spark, data_dir)
    trials = experiments.build_historical_trials(
        read_queue(tables), tables.read(SESSIONS), run.as_of
    )
    return experiments.compute_offer_lift(trials)


def assign_test_arms(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Assign at-risk customers to balanced offer and control arms and store the assignments."""
    name = f"retention offers {run.as_of}"
    assignments = start_experiment(
        create_scratch_warehouse(spark), name, compute_scores(spark, data_dir, run), run
    )
    return assignments.select("customer_id", "risk_level", "country", "arm")


def placebo_experiment(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Run an A/A test: assign arms as of 30 days ago, when no offer was made, and compare them.

    Any measured lift is noise, which indicates how large a real effect must be to be detectable.
    """
    warehouse = create_scratch_warehouse(spark, data_dir)
    backdated_run = replace(
        run, as_of=run.as_of - timedelta(days=experiments.FOLLOW_UP_DAYS)
    )
    signup_filter = (
        f"signup_date IS NULL OR signup_date <= DATE '{backdated_run.as_of}'"
    )
    features = score_customers_as_of(warehouse.snapshot(), backdated_run).where(
        signup_filter
    )
    start_experiment(warehouse, "placebo", features, backdated_run)
    return experiment_results(warehouse.snapshot(), "placebo")
