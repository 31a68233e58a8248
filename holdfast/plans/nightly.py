"""Nightly job: refresh the risk summary, score churn, estimate revenue at risk and queue offers.

Each stage reads the output of earlier stages and commits in its own transaction, together with
its progress checkpoint. A failed stage leaves its previous output in place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from holdfast.operators.constraints import with_defaults
from holdfast.operators.scoring import with_revenue_at_risk, with_score
from holdfast.operators.signals import AggregatedFacts, summarize
from holdfast.plans import dashboard
from holdfast.plans.monitoring import stage_timer
from holdfast.plans.queue import queue_offers
from holdfast.settings import Run
from holdfast.sources.warehouse import Transaction, Snapshot, Warehouse
from holdfast.tables import ACTIONS, FEATURES, REVENUE_AT_RISK, RISK_SUMMARY

_PROGRESS_KEY = "nightly/progress"
_OFFERS_WATERMARK_KEY = "nightly/offers_after"


def build_feature_rows(summary: DataFrame, run: Run) -> DataFrame:
    """Build unvalidated feature table rows. A customer's feature ID is stable across runs."""
    features = with_score(summary, run.model).withColumnRenamed(
        "customer_sk", "feature_id"
    )
    return with_defaults(features, FEATURES, run.time)


def build_revenue_rows(features: DataFrame, run: Run) -> DataFrame:
    """Build unvalidated revenue-at-risk table rows."""
    revenue = with_revenue_at_risk(features).withColumnRenamed("feature_id", "risk_id")
    return with_defaults(revenue, REVENUE_AT_RISK, run.time)


def refresh_summary(
    change: Transaction, run: Run, totals: AggregatedFacts | None = None
) -> DataFrame:
    summary = summarize(change, run, totals)
    return change.replace(RISK_SUMMARY, summary)


def store_features(change: Transaction, run: Run) -> DataFrame:
    features = change.replace(
        FEATURES, build_feature_rows(change.read(RISK_SUMMARY), run)
    )
    dashboard.refresh_dashboard(change, features)
    return features


def store_revenue_at_risk(change: Transaction, run: Run) -> DataFrame:
    return change.replace(
        REVENUE_AT_RISK, build_revenue_rows(change.read(FEATURES), run)
    )


def store_offers(change: Transaction, run: Run) -> DataFrame:
    change.set_mark(_OFFERS_WATERMARK_KEY, change.last_key(ACTIONS))
    return queue_offers(change, change.read(FEATURES), run)


STAGES: dict[str, Callable[[Transaction, Run], DataFrame]] = {
    "risk_summary": refresh_summary,
    "churn_features": store_features,
    "revenue_at_risk": store_revenue_at_risk,
    "retention_offers": store_offers,
}


def run_nightly(
    warehouse: Warehouse,
    run: Run,
    *,
    resume: bool = False,
    stop_after: str | None = None,
) -> list[str]:
    """Run the stages in order, log their durations and return the names of those that ran.

    With `resume`, skip stages that the previous attempt completed with the same settings.
    """
    if stop_after is not None and stop_after not in STAGES:
        raise ValueError(
            f"unknown stage {stop_after!r}; the stages are {', '.join(STAGES)}"
        )
    checkpoint = warehouse.snapshot().mark(_PROGRESS_KEY) if resume else None
    skipped = (
        checkpoint["finished"]
        if checkpoint and checkpoint["settings"] == repr(run)
        else []
    )
    end_index = list(STAGES).index(stop_after) + 1 if stop_after else len(STAGES)
    if skipped:
        dashboard.announce(warehouse)

    executed = []
    with stage_timer(warehouse) as time_stage:
        for name in list(STAGES)[len(skipped) : end_index]:
            with time_stage(name), warehouse.change() as txn:
                STAGES[name](txn, run)
                finished = [*skipped, *executed, name]
                txn.set_mark(
                    _PROGRESS_KEY, {"settings": repr(run), "finished": finished}
                )
            executed.append(name)
    return executed


def latest_offers(snapshot: Snapshot) -> DataFrame:
    """Return the offers queued by the last completed run."""
    watermark = snapshot.mark(_OFFERS_WATERMARK_KEY)
    predicate = "false" if watermark is None else f"intervention_id > {watermark}"
    return snapshot.read(ACTIONS).where(predicate)


def read_nightly_results(snapshot: Snapshot) -> DataFrame:
    """Return each customer's stored score, expected loss and any offer queued by the last run."""
    return (
        snapshot.read(FEATURES)
        .join(snapshot.read(REVENUE_AT_RISK), "customer_id", "left")
        .join(latest_offers(snapshot), "customer_id", "left")
        .selectExpr(
            "customer_id",
            "churn_risk_score",
            "risk_level",
            "predicted_churn_probability",
            "estimated_monthly_revenue_loss",
            "intervention_type",
            "intervention_priority",
        )
    )
