"""Queries that run the nightly job, end to end or one stage at a time."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, time, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from holdfast.frames import run_concurrently, row_counts, union
from holdfast.operators.scoring import filter_at_risk
from holdfast.operators.signals import Facts, summarize
from holdfast.plans import gate, incremental, nightly
from holdfast.plans.monitoring import stage_times
from holdfast.plans.queue import queue_offers, read_queue
from holdfast.queries.context import (
    DEFAULT_RUN,
    compute_scores,
    create_scratch_warehouse,
)
from holdfast.settings import Run
from holdfast.sources.warehouse import open_tables
from holdfast.sources.workspace import materialize
from holdfast.tables import (
    ACTION_COLUMNS,
    FEATURES,
    REVENUE_AT_RISK,
    RISK_SUMMARY,
    STAGE_LOG,
)

_SUMMARY_COLUMNS = [name for name in RISK_SUMMARY.columns if name != "customer_sk"]


def nightly_churn_run(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Run all four stages and return each customer's score, expected loss and new offer."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    nightly.run_nightly(warehouse, run)
    return nightly.read_nightly_results(warehouse.snapshot())


def refresh_risk_summary(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Rebuild the summary table of each customer's five risk signals."""
    with create_scratch_warehouse(spark, data_dir).change() as txn:
        return nightly.refresh_summary(txn, run).select(_SUMMARY_COLUMNS)


def churn_features(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Overwrite the feature table with new scores and risk bands, failing on a negative score."""
    with create_scratch_warehouse(spark, data_dir).change() as txn:
        return txn.replace(
            FEATURES, nightly.build_feature_rows(summarize(txn, run), run)
        )


def revenue_at_risk(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Overwrite the table of each customer's churn probability and expected monthly loss."""
    with create_scratch_warehouse(spark, data_dir).change() as txn:
        features = nightly.build_feature_rows(summarize(txn, run), run)
        return txn.replace(REVENUE_AT_RISK, nightly.build_revenue_rows(features, run))


def generate_interventions(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Queue one offer per at-risk customer with no pending action and return the new rows."""
    with create_scratch_warehouse(spark, data_dir).change() as txn:
        offers = queue_offers(txn, compute_scores(spark, data_dir, run), run)
    return offers.select(ACTION_COLUMNS).selectExpr(
        "customer_id", "* EXCEPT (customer_id)"
    )


def nightly_run_restart(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Simulate recovery: stop a run midway, resume it, rerun it, then run a week later.

    Returns one row per attempt with each table's committed row count after that attempt.
    """
    warehouse = create_scratch_warehouse(spark, data_dir)
    scenarios = (
        (run, {"stop_after": "churn_features"}),
        (run, {"resume": True}),
        (run, {}),
        (replace(run, as_of=run.as_of + timedelta(weeks=1)), {}),
    )
    attempts = []
    for attempt_number, (settings, options) in enumerate(scenarios, 1):
        nightly.run_nightly(warehouse, settings, **options)
        snapshot = warehouse.snapshot()
        counts = row_counts(
            summary_rows=snapshot.read(RISK_SUMMARY),
            feature_rows=snapshot.read(FEATURES),
            revenue_rows=snapshot.read(REVENUE_AT_RISK),
            at_risk_customers=filter_at_risk(snapshot.read(FEATURES)),
            queue_rows=read_queue(snapshot),
        )
        attempts.append(counts.selectExpr(f"{attempt_number} AS attempt", "*"))
    return union(attempts)


def quality_gated_run(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Run the quality-gated job with and without quarantining invalid rows."""
    usage = materialize(
        Facts.read(open_tables(spark, data_dir)).usage_totals(), "usage"
    )

    def run_attempt(name: str, repair: bool) -> DataFrame:
        warehouse = create_scratch_warehouse(spark, data_dir)
        result = gate.run_gated(warehouse, run, repair=repair, usage=usage)
        snapshot = warehouse.snapshot()
        quarantine_tables = (gate.QUARANTINED_PAYMENTS, gate.QUARANTINED_ACTIONS)
        return row_counts(
            set_aside_rows=union(map(snapshot.read, quarantine_tables)),
            feature_rows=snapshot.read(FEATURES),
            at_risk_customers=filter_at_risk(snapshot.read(FEATURES)),
            new_actions=nightly.latest_offers(snapshot),
        ).select(
            lit(name).alias("attempt"),
            "set_aside_rows",
            lit(result.failure and result.failure.check_id)
            .cast("int")
            .alias("first_failed_check"),
            lit(result.published).alias("published"),
            "feature_rows",
            "at_risk_customers",
            "new_actions",
        )

    return union(
        run_concurrently(
            spark,
            lambda: run_attempt("as_is", False),
            lambda: run_attempt("repaired", True),
        )
    )


def stage_timing_report(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN, repeats: int = 3
) -> DataFrame:
    """Repeat the nightly job and report each stage's typical, maximum and latest duration."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    for _ in range(repeats):
        nightly.run_nightly(warehouse, run)
    return stage_times(warehouse.read(STAGE_LOG))


def incremental_risk_summary(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Build the summary in three incremental loads: history, then each half of the run's month."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    facts = Facts.read(warehouse.snapshot())
    cutoffs = [datetime.combine(run.as_of.replace(day=day), time()) for day in (1, 16)]
    for load_number, (start, end) in enumerate(pairwise([None, *cutoffs, None]), 1):
        incremental.merge_load(
            warehouse,
            load_number,
            incremental.filter_by_arrival_time(facts, start, end),
        )
    summary = incremental.summary_from_totals(warehouse.snapshot(), run)
    return summary.select(*_SUMMARY_COLUMNS, "last_load")
