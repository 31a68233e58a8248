"""Data quality checks for the feeds and the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.feeds import CUSTOMER_FEED, FACT_FEEDS, FEEDS, PAYMENT_FEED, SESSION_FEED
from holdfast.frames import union_with_label
from holdfast.operators import constraints, integrity
from holdfast.operators.calendar import find_payments_outside_calendar
from holdfast.operators.quality import quality_report
from holdfast.operators.signals import SCORE_SIGNALS, summarize
from holdfast.plans.gate import build_planned_run_inputs
from holdfast.plans.queue import read_queue
from holdfast.queries.context import DEFAULT_RUN
from holdfast.settings import Run
from holdfast.sources.warehouse import open_tables
from holdfast.sources.workspace import materialize
from holdfast.tables import (
    ACTIONS,
    AUDIT_LOG,
    CUSTOMERS,
    FACT_TABLES,
    PAYMENTS,
    TICKETS,
)


def quality_suite(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Run the ten quality checks on the tables and on the outputs that a run would produce."""
    tables = open_tables(spark, data_dir)
    required_columns = (
        "customer_sk",
        "customer_id",
        *SCORE_SIGNALS,
        "avg_monthly_spend",
    )
    summary = materialize(summarize(tables, run).select(*required_columns), "summary")
    return quality_report(build_planned_run_inputs(tables, summary, run))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nulls in required feed columns, returning one row per violation."""
    tables = open_tables(spark, data_dir)
    return union_with_label(
        {
            feed.name: constraints.null_violations(
                tables.read(feed.raw), feed.required
            ).selectExpr(
                "column_name", f"{feed.key} AS record_id", "customer_id", "created_at"
            )
            for feed in FEEDS
        }
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that are duplicated within a feed or already exist in its target table."""
    read = open_tables(spark, data_dir).read
    return union_with_label(
        {
            feed.name: constraints.key_violations(
                read(feed.raw), read(feed.target), feed.key
            )
            for feed in FEEDS
        }
    )


def check_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed values that violate the warehouse schema: malformed UUIDs and oversized strings."""
    tables = open_tables(spark, data_dir)
    return union_with_label(
        {
            feed.name: constraints.type_violations(
                tables.read(feed.raw), feed.raw
            ).selectExpr(
                "column_name", "rule", f"{feed.key} AS record_id", "value_length"
            )
            for feed in FEEDS
        }
    )


def check_ranges(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Find existing and incoming rows with an out-of-range age, amount or date."""
    tables = open_tables(spark, data_dir)
    rules = constraints.range_rules(run)
    return union_with_label(
        {
            table.name: constraints.range_violations(
                tables.read(table), rules
            ).selectExpr("rule", f"{feed.key} AS record_id", "bad_number", "bad_date")
            for feed in (CUSTOMER_FEED, PAYMENT_FEED, SESSION_FEED)
            for table in (feed.target, feed.raw)
        }
    )


def check_calendar_range(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the full rows of incoming payments that fall outside the payment calendar."""
    return find_payments_outside_calendar(
        open_tables(spark, data_dir).read(PAYMENT_FEED.raw), run.calendar
    )


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid categorical values, which scoring, escalation and blocking silently ignore."""
    tables = open_tables(spark, data_dir)
    dfs_by_table = {
        ACTIONS.name: read_queue(tables),
        **tables.read_each(PAYMENTS, TICKETS),
    }
    return union_with_label(
        {name: constraints.domain_violations(df) for name, df in dfs_by_table.items()}
    )


def orphan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facts and actions with no matching customer, flagging those the audit log explains."""
    tables = open_tables(spark, data_dir)
    child_tables = {**tables.read_each(*FACT_TABLES), ACTIONS.name: read_queue(tables)}
    return integrity.find_orphan_keys(
        child_tables, tables.read(CUSTOMERS), tables.read(AUDIT_LOG)
    )


def repeated_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate stored payments and count the extra failures they add to scores."""
    return integrity.repeated_payments(open_tables(spark, data_dir).read(PAYMENTS))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fact arrival lag by month, to show what a nightly score can miss."""
    tables = open_tables(spark, data_dir)
    return union_with_label(
        {
            feed.target.name: integrity.arrival_lags(
                tables.read(feed.target), feed.date
            )
            for feed in FACT_FEEDS
        }
    )
