"""Queries that run each streaming job until it has processed all available input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.feeds import PAYMENT_FEED
from holdfast.operators.changes import ATTRIBUTE_COLUMNS
from holdfast.operators.interventions import with_origin
from holdfast.operators.signals import Facts
from holdfast.plans.queue import queue_offers, read_queue, with_escalated
from holdfast.queries.context import (
    DEFAULT_RUN,
    compute_scores,
    create_scratch_warehouse,
)
from holdfast.settings import Run
from holdfast.sources.extract import Extract
from holdfast.streaming import customers, payments, sessions, tickets
from holdfast.streaming.scores import current_scores, start_scoring
from holdfast.streaming.sink import Sink
from holdfast.tables import (
    AUDIT_LOG,
    CUSTOMER_CHANGES,
    CUSTOMERS,
    ESCALATIONS,
    FACT_TABLES,
    FEED_LINES,
    PAYMENTS,
    SESSIONS,
    TICKETS,
)

_ACTION_COLUMNS = (
    "customer_id",
    "intervention_type",
    "intervention_priority",
    "intervention_status",
    "generated_reason",
)


def stream_escalations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Escalate each stored high-priority ticket into an empty queue and return the escalations."""
    warehouse = create_scratch_warehouse(spark)
    stream = Extract(spark, data_dir).stream(TICKETS)
    tickets.start_escalations(stream, Sink(warehouse)).awaitTermination()
    return warehouse.read(ESCALATIONS).select(
        "support_sk", "intervention_id", *_ACTION_COLUMNS
    )


def unified_queue(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Populate an empty queue with streaming escalations, then with nightly offers."""
    warehouse = create_scratch_warehouse(spark)
    stream = Extract(spark, data_dir).stream(TICKETS)
    tickets.start_escalations(stream, Sink(warehouse)).awaitTermination()
    with warehouse.change() as txn:
        queue_offers(txn, compute_scores(spark, data_dir, run), run)
    queue = with_origin(read_queue(warehouse.snapshot()))
    return queue.select("intervention_id", "origin", *_ACTION_COLUMNS)


def stream_load_tickets(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Stream and deduplicate the raw ticket feed and return the newly loaded tickets."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    last_key = warehouse.snapshot().last_key(TICKETS)
    tickets.start_ticket_load(
        Extract(spark, data_dir), Sink(warehouse), run
    ).awaitTermination()
    snapshot = warehouse.snapshot()
    loaded = with_escalated(
        snapshot.read(TICKETS).where(f"support_sk > {last_key}"), snapshot
    )
    return loaded.select(
        "ticket_id", "customer_id", "ticket_date", "priority_level", "escalated"
    )


def stream_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each customer change exactly once to an empty audit log and return the entries."""
    warehouse = create_scratch_warehouse(spark)
    stream = Extract(spark, data_dir).stream(CUSTOMER_CHANGES)
    customers.start_audit(stream, Sink(warehouse)).awaitTermination()
    return warehouse.read(AUDIT_LOG).selectExpr("change_seq", "* EXCEPT (change_seq)")


def stream_customer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the CDC stream to the customer dimension and return its final state."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    stream = Extract(spark, data_dir).stream(CUSTOMER_CHANGES)
    customers.start_dimension_updates(stream, Sink(warehouse)).awaitTermination()
    dimension = warehouse.read(CUSTOMERS)
    return dimension.select("customer_id", *ATTRIBUTE_COLUMNS, "last_change_seq")


def stream_payment_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage payment CSV lines as their files arrive and return the typed rows."""
    warehouse = create_scratch_warehouse(spark)
    stream = Extract(spark, data_dir).stream(FEED_LINES)
    payments.start_payment_staging(stream, Sink(warehouse)).awaitTermination()
    return warehouse.read(PAYMENT_FEED.staging)


def stream_payment_retry_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag customers for a retry campaign on their second failed payment and return the alerts."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    stream = Extract(spark, data_dir).stream(PAYMENTS)
    payments.start_retry_alerts(stream, Sink(warehouse)).awaitTermination()
    return payments.open_retry_alerts(warehouse.snapshot())


def stream_risk_scores(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Score customers incrementally from the three fact streams and return the final scores."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    streams = Facts(*map(Extract(spark, data_dir).stream, FACT_TABLES))
    start_scoring(streams, Sink(warehouse), run).awaitTermination()
    return current_scores(warehouse.snapshot(), run)


def stream_dormancy_alerts(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Alert whenever a customer's inactivity reaches 30 days and return the alerts still valid."""
    warehouse = create_scratch_warehouse(spark)
    stream = Extract(spark, data_dir).stream(SESSIONS)
    sessions.start_dormancy_alerts(stream, Sink(warehouse)).awaitTermination()
    return sessions.get_due_dormancy_alerts(warehouse.snapshot(), run.as_of)


def stream_daily_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily usage metrics per product feature and return the final table."""
    warehouse = create_scratch_warehouse(spark)
    stream = Extract(spark, data_dir).stream(SESSIONS)
    sessions.start_daily_engagement(stream, Sink(warehouse)).awaitTermination()
    return sessions.read_daily_engagement(warehouse.snapshot())
