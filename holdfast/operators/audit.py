"""Audit log for the customer dimension: entries, coverage checks and user activity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from holdfast.frames import hint_shuffle_if_large
from holdfast.labels import DELETE, INSERT
from holdfast.tables import CUSTOMERS


def build_change_entries(changes: DataFrame) -> DataFrame:
    """Build one audit entry per distinct change, using the old id for deletes, else the new id."""
    return changes.selectExpr(
        "change_seq",
        f"'{CUSTOMERS.name}' AS table_name",
        "operation_type",
        "changed_by",
        "changed_at",
        f"IF(operation_type = '{DELETE}', old_customer_id, customer_id) AS record_reference",
    ).distinct()


def build_insert_entries(customers: DataFrame) -> DataFrame:
    """Build one audit entry per newly loaded customer, attributed to the user running the job."""
    return customers.selectExpr(
        f"'{CUSTOMERS.name}' AS table_name",
        f"'{INSERT}' AS operation_type",
        "current_user() AS changed_by",
        "customer_id AS record_reference",
    )


def find_unlogged_entries(changes: DataFrame, audit_log: DataFrame) -> DataFrame:
    """Return audit entries for changes that are not yet in the audit log."""
    logged_seqs = hint_shuffle_if_large(
        audit_log.where("change_seq IS NOT NULL").select("change_seq")
    )
    return build_change_entries(changes).join(logged_seqs, "change_seq", "left_anti")


def find_coverage_gaps(customers: DataFrame, audit_log: DataFrame) -> DataFrame:
    """Reconcile the audit log with the customer dimension and return the mismatched ids."""
    audit_summary = (
        audit_log.where("record_reference IS NOT NULL")
        .groupBy(expr("record_reference AS customer_id"))
        .agg(
            expr("count(*) AS entries"),
            expr(f"bool_or(operation_type = '{INSERT}') AS inserted"),
            expr("max_by(struct(operation_type, changed_at), audit_id) AS last"),
        )
    )
    is_deleted = f"last.operation_type <=> '{DELETE}'"
    return (
        customers.selectExpr("customer_id", "true AS present")
        .join(audit_summary, "customer_id", "full")
        .selectExpr(
            "customer_id",
            f"""CASE WHEN present AND inserted IS NOT TRUE THEN 'no_insert_entry'
                     WHEN present AND {is_deleted} THEN 'deleted_but_present'
                     WHEN present IS NULL AND NOT {is_deleted} THEN 'gone_without_delete'
                END AS finding""",
            "coalesce(entries, 0) AS entries",
            "last.operation_type AS last_operation",
            "last.changed_at AS last_changed_at",
        )
        .where("finding IS NOT NULL")
    )


def activity_by_month(audit_log: DataFrame) -> DataFrame:
    """Summarize audit entries and affected customers by month, user and operation type."""
    month = expr("trunc(CAST(changed_at AS date), 'month') AS change_month")
    return audit_log.groupBy(month, "changed_by", "operation_type").agg(
        expr("count(*) AS entries"),
        expr("count(DISTINCT record_reference) AS customers"),
        expr("min(changed_at) AS first_change_at"),
        expr("max(changed_at) AS last_change_at"),
    )
