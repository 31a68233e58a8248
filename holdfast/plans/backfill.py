"""Backfill the month-end score history table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from holdfast.operators.calendar import month_ends
from holdfast.operators.history import score_history
from holdfast.operators.signals import Facts
from holdfast.schema import Field, Table, text, uuid
from holdfast.settings import Period, ScoreModel
from holdfast.sources.warehouse import Warehouse
from holdfast.tables import CUSTOMERS, SCORE_IN_RANGE

SCORE_HISTORY = Table(
    "score_history",
    (
        uuid("customer_id"),
        Field("snapshot_date", "date"),
        Field("inactivity_days", "int"),
        Field("failed_payments", "bigint"),
        Field("support_ticket_count", "bigint"),
        Field("churn_risk_score", "decimal(5,2)"),
        text("risk_level", 50),
    ),
    checks=(SCORE_IN_RANGE,),
    partition_by="snapshot_date",
)


def backfill_scores(
    warehouse: Warehouse, period: Period, model: ScoreModel
) -> DataFrame:
    """Write and return the period's month-end snapshots, overwriting only their partitions."""
    with warehouse.change() as txn:
        history = score_history(txn.read(CUSTOMERS), Facts.read(txn), period, model)
        return txn.replace_partitions(SCORE_HISTORY, history, month_ends(period))
