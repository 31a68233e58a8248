"""Apply the CDC feed to the customer dimension and its audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame

from holdfast.frames import run_concurrently, hint_shuffle_if_large, union
from holdfast.operators.audit import find_unlogged_entries
from holdfast.operators.changes import (
    apply_cdc_events,
    to_cdc_events,
    get_latest_cdc_events,
)
from holdfast.operators.keys import with_unique_keys
from holdfast.schema import Field, Table, uuid
from holdfast.sources.partitions import AffectedPartitions
from holdfast.sources.warehouse import Transaction, Warehouse
from holdfast.sources.workspace import scratch_table
from holdfast.tables import AUDIT_LOG, CUSTOMERS

# Tombstones prevent an older, late-arriving event from re-creating a deleted customer.
CUSTOMER_TOMBSTONES = Table(
    "removed_customers", (uuid("customer_id"), Field("change_seq", "bigint"))
).bucketed_by("customer_id")


def apply_changes(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Merge and audit changes in a single transaction, and return the updated dimension."""
    with warehouse.change() as txn:
        run_concurrently(
            warehouse.spark,
            lambda: merge_changes(txn, changes),
            lambda: log_changes(txn, changes, txn.read(AUDIT_LOG)),
        )
    return txn.read(CUSTOMERS)


def log_changes(
    txn: Transaction, changes: DataFrame, audit_log: DataFrame
) -> DataFrame:
    """Append an audit entry for each change missing from `audit_log` and return the new entries."""
    entries = find_unlogged_entries(changes, audit_log)
    keyed_entries = with_unique_keys(
        entries, AUDIT_LOG.serial, txn.last_key(AUDIT_LOG), "change_seq"
    )
    return txn.append(AUDIT_LOG, keyed_entries)


def merge_changes(txn: Transaction, changes: DataFrame) -> None:
    """Merge changes into the dimension, reading and rewriting only the affected ID buckets."""
    incoming_events = to_cdc_events(changes).selectExpr("*", "false AS settled")
    partitions = AffectedPartitions.by(incoming_events, CUSTOMERS)
    customers = partitions.read(txn, CUSTOMERS)
    tombstones = partitions.read(txn, CUSTOMER_TOMBSTONES)
    applied_deletes = tombstones.selectExpr(
        "customer_id", "change_seq", "true AS removed", "true AS settled"
    )
    last_key = txn.last_key(CUSTOMERS)
    with scratch_table(
        get_latest_cdc_events(union([incoming_events, applied_deletes]), "settled"),
        "effects",
    ) as latest_events:
        new_events = latest_events.where("NOT settled")
        existing_ids = hint_shuffle_if_large(customers.select("customer_id"))
        inserts = new_events.where("NOT removed").join(
            existing_ids, "customer_id", "left_anti"
        )
        new_keys = with_unique_keys(
            inserts.select("customer_id"), "new_sk", last_key, "customer_id"
        )
        merged = (
            apply_cdc_events(customers, new_events)
            .join(hint_shuffle_if_large(new_keys), "customer_id", "left")
            .selectExpr(
                "coalesce(customer_sk, new_sk) AS customer_sk", "* EXCEPT (customer_sk)"
            )
        )
        run_concurrently(
            txn.spark,
            lambda: partitions.replace(txn, CUSTOMERS, merged),
            lambda: partitions.replace(
                txn, CUSTOMER_TOMBSTONES, latest_events.where("removed")
            ),
        )
