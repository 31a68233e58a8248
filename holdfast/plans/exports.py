"""Export the three CSV reports, each to a new directory. Existing output is never overwritten."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    lit,
)

from holdfast import labels
from holdfast.operators.interventions import filter_pending
from holdfast.operators.reports import executive_dashboard
from holdfast.operators.scoring import filter_at_risk
from holdfast.plans.queue import read_queue
from holdfast.schema import Field, Table, text, uuid
from holdfast.sources.csv_report import write_report
from holdfast.sources.extract import TableSource
from holdfast.tables import ACTION_FIELDS, FEATURES

EXECUTIVE_SUMMARY = Table(
    "executive_summary",
    (
        text("risk_level"),
        Field("customers", "bigint"),
        Field("avg_score", "decimal(12,2)"),
        Field("monthly_exposure", "decimal(22,2)"),
        Field("annual_exposure", "decimal(22,2)"),
    ),
)
AT_RISK_CUSTOMERS = Table(
    "at_risk_customers",
    (
        uuid("customer_id"),
        text("risk_level"),
        Field("churn_risk_score", "decimal(5,2)"),
        Field("inactivity_days", "int"),
        Field("failed_payments", "int"),
        Field("support_ticket_count", "int"),
        Field("avg_monthly_spend", "decimal(12,2)"),
    ),
)
WORK_LIST = Table(
    "intervention_queue",
    tuple(field for field in ACTION_FIELDS if field.name != "generated_reason"),
)


def export_reports(tables: TableSource, output_dir: str) -> None:
    """Export each report from the stored features and queue to a subdirectory named after it."""
    features = tables.read(FEATURES)
    export_executive_summary(features, f"{output_dir}/{EXECUTIVE_SUMMARY.name}")
    export_at_risk_customers(features, f"{output_dir}/{AT_RISK_CUSTOMERS.name}")
    export_work_list(read_queue(tables), f"{output_dir}/{WORK_LIST.name}")


def export_executive_summary(features: DataFrame, path: str) -> None:
    """Export revenue exposure per risk band, largest first."""
    summary = executive_dashboard(features).toDF(*EXECUTIVE_SUMMARY.columns)
    sort_cols = [desc("annual_exposure"), "risk_level"]
    write_report(summary, EXECUTIVE_SUMMARY, sort_cols, path)


def export_at_risk_customers(features: DataFrame, path: str) -> None:
    """Export medium- and high-risk customers with their signals, highest score first."""
    sort_cols = [desc("churn_risk_score"), "customer_id"]
    write_report(filter_at_risk(features), AT_RISK_CUSTOMERS, sort_cols, path)


def export_work_list(queue: DataFrame, path: str) -> None:
    """Export pending actions, highest priority first, then oldest. Unknown priorities sort last."""
    priorities = lit(list(reversed(labels.ACTION_PRIORITIES)))
    priority_rank = coalesce(
        array_position(priorities, col("intervention_priority")), lit(0)
    )
    sort_cols = [priority_rank.desc(), asc_nulls_last("created_at"), "intervention_id"]
    write_report(filter_pending(queue), WORK_LIST, sort_cols, path)
