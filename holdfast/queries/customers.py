"""Queries on customer dimension changes and their audit trail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.frames import union
from holdfast.operators import audit, changes
from holdfast.operators.relinking import score_relinked_customers
from holdfast.operators.signals import Facts
from holdfast.plans.dimension import apply_changes
from holdfast.queries.context import DEFAULT_RUN, create_scratch_warehouse
from holdfast.settings import Run
from holdfast.sources.warehouse import open_tables
from holdfast.tables import AUDIT_LOG, CUSTOMER_CHANGES, CUSTOMERS


def apply_customer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed, audit each change and return the updated customer dimension."""
    change_feed = open_tables(spark, data_dir).read(CUSTOMER_CHANGES)
    merged = apply_changes(create_scratch_warehouse(spark, data_dir), change_feed)
    return merged.select(
        "customer_id", *changes.ATTRIBUTE_COLUMNS, "last_change_seq", "customer_sk"
    )


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each customer with its validity period (SCD Type 2)."""
    tables = open_tables(spark, data_dir)
    return changes.build_customer_history(
        tables.read(CUSTOMERS), tables.read(CUSTOMER_CHANGES)
    )


def follow_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each existing customer's final ID so that historical facts can be relinked."""
    tables = open_tables(spark, data_dir)
    return changes.resolve_customer_ids(
        tables.read(CUSTOMERS), tables.read(CUSTOMER_CHANGES)
    )


def rescore_after_id_changes(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Score customers after applying changes, with and without facts from their previous IDs."""
    tables = open_tables(spark, data_dir)
    change_feed = tables.read(CUSTOMER_CHANGES)
    return score_relinked_customers(
        tables.read(CUSTOMERS), change_feed, Facts.read(tables), run
    )


def audit_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the audit entry for each pending change without writing to the audit log."""
    return audit.build_change_entries(
        open_tables(spark, data_dir).read(CUSTOMER_CHANGES)
    )


def audit_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs that are inconsistent between the audit log and the customer dimension."""
    tables = open_tables(spark, data_dir)
    return audit.find_coverage_gaps(tables.read(CUSTOMERS), tables.read(AUDIT_LOG))


def audit_activity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer changes by month, user and operation, including pending changes."""
    tables = open_tables(spark, data_dir)
    pending_entries = audit.build_change_entries(tables.read(CUSTOMER_CHANGES))
    return audit.activity_by_month(union([tables.read(AUDIT_LOG), pending_entries]))
