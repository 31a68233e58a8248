"""Streaming views of product usage. Late sessions update stored results and are never dropped."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from holdfast.frames import union
from holdfast.operators.behaviour import merge_activity_runs
from holdfast.schema import ID_BUCKET, Field, Table, text, uuid
from holdfast.sources.partitions import AffectedPartitions, upsert
from holdfast.sources.warehouse import Transaction, Snapshot
from holdfast.streaming.sink import Sink

DORMANCY_ALERTS = Table(
    "dormancy_alerts",
    (
        uuid("customer_id"),
        Field("alert_date", "date"),
        Field("first_active_date", "date"),
        Field("last_active_date", "date"),
        Field("sessions_in_run", "bigint"),
    ),
).bucketed_by("customer_id")

DAILY_ENGAGEMENT = Table(
    "daily_engagement",
    (
        Field("activity_date", "date"),
        text("feature_used", 255),
        Field("sessions", "bigint"),
        Field("active_customers", "bigint"),
        Field("total_minutes", "bigint"),
        Field("total_logins", "bigint"),
        Field("activity_month", "date", derived="trunc(activity_date, 'month')"),
    ),
    partition_by="activity_month",
)
_USAGE_KEY = ("activity_date", "feature_used")


def start_dormancy_alerts(
    sessions_df: DataFrame, sink: Sink, idle_days: int = 30
) -> StreamingQuery:
    """Maintain an alert for each session followed by `idle_days` of inactivity.

    Each micro-batch recomputes the alerts in the affected id buckets, retracting any invalidated
    by a late session. The alert for a customer's last session is stored in advance, so it becomes
    due even if no further events arrive.
    """

    def recompute_alerts(txn: Transaction, batch_df: DataFrame, _: int) -> None:
        partitions = AffectedPartitions.by(batch_df, DORMANCY_ALERTS)
        runs_df = merge_activity_runs(
            partitions.read(txn, DORMANCY_ALERTS), batch_df, idle_days
        )
        partitions.replace(txn, DORMANCY_ALERTS, runs_df)

    activity_df = sessions_df.select("customer_id", "activity_date")
    return sink.start("dormancy_alerts", activity_df, recompute_alerts)


def get_due_dormancy_alerts(snapshot: Snapshot, as_of: date) -> DataFrame:
    """Return the dormancy alerts due on or before `as_of`."""
    alerts_df = snapshot.read(DORMANCY_ALERTS).drop("first_active_date", ID_BUCKET)
    return alerts_df.where(f"alert_date <= DATE '{as_of}'")


def start_daily_engagement(sessions_df: DataFrame, sink: Sink) -> StreamingQuery:
    """Maintain exact usage metrics per day and product feature.

    The state store holds the metrics and the customers already counted for each group. A
    micro-batch rewrites only the monthly partitions in which a metric changed.
    """

    def upsert_batch(txn: Transaction, batch_df: DataFrame, _: int) -> None:
        upsert(txn, DAILY_ENGAGEMENT, batch_df, _USAGE_KEY)

    valid_df = sessions_df.where("activity_date IS NOT NULL")
    usage_df = valid_df.selectExpr(
        *_USAGE_KEY, "session_duration_minutes", "login_count", "1 AS session"
    )
    distinct_customers_df = valid_df.select(*_USAGE_KEY, "customer_id").dropDuplicates()
    metrics_df = (
        union([usage_df, distinct_customers_df])
        .groupBy(*_USAGE_KEY)
        .agg(
            expr("count(session) AS sessions"),
            expr("count(customer_id) AS active_customers"),
            expr("coalesce(sum(session_duration_minutes), 0) AS total_minutes"),
            expr("coalesce(sum(login_count), 0) AS total_logins"),
        )
    )
    return sink.start("daily_engagement", metrics_df, upsert_batch, mode="update")


def read_daily_engagement(snapshot: Snapshot) -> DataFrame:
    """Read the stored daily usage metrics."""
    return snapshot.read(DAILY_ENGAGEMENT).drop(DAILY_ENGAGEMENT.partition_by)
