"""Labelled training data: point-in-time customer signals and subsequent churn outcomes."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame

from holdfast.functions.scoring import STORED_SCORE
from holdfast.operators.calendar import in_period
from holdfast.operators.scoring import with_score
from holdfast.operators.signals import SIGNALS, Facts, summary_with_followup
from holdfast.settings import Period, Run
from holdfast.sources.extract import TableSource
from holdfast.tables import CUSTOMERS

# A customer is considered churned after this many days without a session.
CHURN_DAYS = 90


def get_latest_cutoff(as_of: date) -> date:
    """Return the latest cutoff date whose outcomes are fully observed by `as_of`."""
    return as_of - timedelta(days=CHURN_DAYS)


def build_churn_outcomes(source: TableSource, cutoff: date, run: Run) -> DataFrame:
    """Return customers active at `cutoff` with their point-in-time signals, score and churn label.

    Only the `churned` label uses facts dated after the cutoff.
    """
    cutoff_run = replace(run, as_of=cutoff)
    horizon = cutoff + timedelta(days=CHURN_DAYS)
    summary = summary_with_followup(
        source.read(CUSTOMERS), Facts.read(source), cutoff_run, horizon
    )
    return (
        with_score(summary, run.model)
        .where(in_period("last_activity_date", Period.ending(cutoff, CHURN_DAYS)))
        .selectExpr(
            "customer_id",
            *SIGNALS,
            f"CAST(churn_risk_score AS {STORED_SCORE})",
            "later_sessions = 0 AS churned",
        )
    )
