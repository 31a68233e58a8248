"""Queries that ingest CSV lines and raw feeds into the warehouse."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from holdfast.feeds import CUSTOMER_FEED, PAYMENT_FEED, SESSION_FEED, TICKET_FEED, Feed
from holdfast.operators.calendar import (
    filter_payments_between,
    aggregate_payments_by_month,
)
from holdfast.operators.keys import keys_for_new_ids
from holdfast.plans import end_to_end, loading, payments, tickets
from holdfast.plans.queue import with_escalated
from holdfast.plans.replay import replay_quarantine
from holdfast.plans.staging import stage_lines
from holdfast.queries.context import DEFAULT_RUN, create_scratch_warehouse
from holdfast.schema import ID_BUCKET
from holdfast.settings import Run
from holdfast.sources.extract import Extract
from holdfast.sources.warehouse import Snapshot, Warehouse, open_tables
from holdfast.tables import (
    FEED_LINES,
    FOLLOWUP_LINES,
    PAYMENTS,
    RAW_PAYMENTS,
    RAW_SESSIONS,
    SESSIONS,
)


def staging_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all four feeds' CSV lines into typed staging tables and return each line's outcome."""
    raw_lines = open_tables(spark, data_dir).read(FEED_LINES)
    return stage_lines(create_scratch_warehouse(spark), raw_lines).drop("file_name")


def stage_followup_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage a second delivery that reuses line numbers and file names, and return its outcomes."""
    warehouse = create_scratch_warehouse(spark)
    tables = open_tables(spark, data_dir)
    stage_lines(warehouse, tables.read(FEED_LINES))
    return stage_lines(warehouse, tables.read(FOLLOWUP_LINES)).drop("file_name")


def conform_staging(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Stage the CSV lines, load them into the warehouse and return row counts by outcome."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    stage_lines(warehouse, open_tables(spark, data_dir).read(FEED_LINES))
    loads = loading.load_warehouse(warehouse, None, run)
    return loading.load_report(warehouse.snapshot(), loads.values())


def load_customers(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Append and audit new customers, returning each feed row with its outcome and key."""
    outcomes = _load_feed_outcomes(
        create_scratch_warehouse(spark, data_dir), data_dir, CUSTOMER_FEED, run
    )
    return outcomes.select(
        *CUSTOMER_FEED.raw.columns, "outcome", "customer_status", "customer_sk"
    )


def load_transactions(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Append new payments to month partitions, returning each feed row with its outcome and key."""
    outcomes = _load_feed_outcomes(
        create_scratch_warehouse(spark, data_dir), data_dir, PAYMENT_FEED, run
    )
    return outcomes.select(
        *RAW_PAYMENTS.columns, "outcome", "transaction_month", "transaction_sk"
    )


def load_activity(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Append new sessions, returning each feed row with its outcome and key."""
    outcomes = _load_feed_outcomes(
        create_scratch_warehouse(spark, data_dir), data_dir, SESSION_FEED, run
    )
    return outcomes.select(*RAW_SESSIONS.columns, "outcome", "activity_sk")


def load_tickets(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Append and escalate new tickets, returning each feed row with its outcome and key."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    outcomes = with_escalated(
        _load_feed_outcomes(warehouse, data_dir, TICKET_FEED, run), warehouse.snapshot()
    )
    return outcomes.select(
        *TICKET_FEED.raw.columns, "outcome", "escalated", "support_sk"
    )


def warehouse_load(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Load all four feeds, customers first, and return row counts by outcome."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    loads = loading.load_warehouse(warehouse, Extract(spark, data_dir), run)
    return loading.load_report(warehouse.snapshot(), loads.values())


def load_and_score(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Run end to end: load feeds, score customers, estimate revenue at risk and queue offers."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    return end_to_end.load_and_score(warehouse, Extract(spark, data_dir), run)


def load_payment_deliveries(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Load each payment delivery atomically and return a per-delivery load report."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    load = loading.load_deliveries(warehouse, Extract(spark, data_dir), run)
    return loading.delivery_report(load.outcomes(warehouse.snapshot()))


def replay_refused_payments(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Replay quarantined payments after loading customers and extending the calendar.

    Payments are loaded before customers, and the calendar is extended by one month at each end.
    """
    warehouse = create_scratch_warehouse(spark, data_dir)
    for feed in (PAYMENT_FEED, CUSTOMER_FEED):
        loading.load_feed(warehouse, Extract(spark, data_dir), feed, run)
    one_day = timedelta(days=1)
    payments.add_months(
        warehouse, [run.calendar.first - one_day, run.calendar.last + one_day]
    )
    return replay_quarantine(warehouse, PAYMENT_FEED, run).select(
        *RAW_PAYMENTS.columns,
        "first_outcome",
        "outcome",
        "transaction_month",
        "transaction_sk",
    )


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign gapless surrogate keys to new session IDs, starting after the highest existing key."""
    tables = open_tables(spark, data_dir)
    return keys_for_new_ids(
        tables.read(RAW_SESSIONS),
        tables.read(SESSIONS),
        SESSION_FEED.key,
        SESSIONS.serial,
    )


def store_payments_by_month(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Write payments partitioned by month and return aggregates for each calendar month."""
    stored = payments.store_by_month(
        create_scratch_warehouse(spark, data_dir), run.calendar
    )
    return aggregate_payments_by_month(stored, run.calendar)


def transactions_between(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2026, 1, 1),
    end: date = date(2026, 4, 1),
) -> DataFrame:
    """Return payments in a date range, using partition pruning to skip other months.

    Unpartitioned source files are first partitioned by month in a scratch warehouse.
    """
    tables = open_tables(spark, data_dir)
    if isinstance(tables, Snapshot) and not tables.reads_source(PAYMENTS):
        return filter_payments_between(tables.read(PAYMENTS), start, end)
    return filter_payments_between(
        payments.store_by_month(create_scratch_warehouse(spark, data_dir)), start, end
    )


def restate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply corrected amounts and statuses to existing payments and return the changed rows."""
    updates = open_tables(spark, data_dir).read(RAW_PAYMENTS)
    return payments.restate_payments(create_scratch_warehouse(spark, data_dir), updates)


def upsert_tickets(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Upsert the feed into the tickets table and return every ticket with its merge result."""
    merged = tickets.upsert_tickets(
        create_scratch_warehouse(spark, data_dir), Extract(spark, data_dir), run
    )
    return merged.drop("support_sk", "issue_category", "created_at", ID_BUCKET)


def _load_feed_outcomes(
    warehouse: Warehouse, data_dir: str, feed: Feed, run: Run
) -> DataFrame:
    load = loading.load_feed(warehouse, Extract(warehouse.spark, data_dir), feed, run)
    return load.outcomes(warehouse.snapshot())
