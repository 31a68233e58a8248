"""Temporary views for SQL users: one per stored table, plus the executive dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame

from holdfast import tables
from holdfast.feeds import FEEDS
from holdfast.operators.reports import executive_dashboard
from holdfast.plans import (
    backfill,
    experiments,
    gate,
    payments,
    staging,
    statuses,
    training,
)
from holdfast.plans.dashboard import DASHBOARD_VIEW
from holdfast.plans.intake import get_ledger_table
from holdfast.plans.queue import read_queue
from holdfast.plans.replay import get_released_table
from holdfast.settings import Run
from holdfast.sources.warehouse import Snapshot
from holdfast.streaming.payments import RETRY_ALERTS, open_retry_alerts
from holdfast.streaming.scores import LIVE_SCORES, current_scores
from holdfast.streaming.sessions import (
    DAILY_ENGAGEMENT,
    DORMANCY_ALERTS,
    get_due_dormancy_alerts,
)
from holdfast.streaming.tickets import TICKETS_WITHOUT_CUSTOMER

_PASSTHROUGH_TABLES = (
    tables.CUSTOMERS,
    *tables.FACT_TABLES,
    tables.RISK_SUMMARY,
    tables.FEATURES,
    tables.REVENUE_AT_RISK,
    tables.AUDIT_LOG,
    tables.STAGE_LOG,
    *(table for feed in FEEDS for table in (feed.staging, feed.quarantine)),
    *(
        table
        for feed in FEEDS
        for table in (get_ledger_table(feed.raw), get_released_table(feed))
    ),
    staging.LINE_LEDGER,
    staging.REJECTED_LINES,
    statuses.REJECTED_STATUS_CHANGES,
    payments.ADDED_MONTHS,
    payments.MISDATED_PAYMENTS,
    payments.RESTATEMENTS,
    gate.QUALITY_REPORTS,
    gate.QUARANTINED_PAYMENTS,
    gate.QUARANTINED_ACTIONS,
    backfill.SCORE_HISTORY,
    experiments.EXPERIMENT_ARMS,
    training.SCORE_WEIGHTS,
    training.LEARNED_REVENUE_AT_RISK,
    training.RECOMMENDED_OFFERS,
    DAILY_ENGAGEMENT,
    TICKETS_WITHOUT_CUSTOMER,
)


def create_dashboard_view(features: DataFrame) -> DataFrame:
    """Build the dashboard from `features`, register it as a temporary view, and return it."""
    dashboard = executive_dashboard(features)
    dashboard.createOrReplaceTempView(DASHBOARD_VIEW)
    return dashboard


def create_views(snapshot: Snapshot, run: Run) -> None:
    """Register a snapshot's tables as temporary views. Live tables expose their current rows."""
    views = {
        **snapshot.read_each(*_PASSTHROUGH_TABLES),
        tables.ACTIONS.name: read_queue(snapshot),
        LIVE_SCORES.name: current_scores(snapshot, run),
        DORMANCY_ALERTS.name: get_due_dormancy_alerts(snapshot, run.as_of),
        RETRY_ALERTS.name: open_retry_alerts(snapshot),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    create_dashboard_view(views[tables.FEATURES.name])
