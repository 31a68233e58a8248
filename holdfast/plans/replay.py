"""Reprocess quarantined rows after their customer is loaded or their month is added."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from holdfast.feeds import Feed
from holdfast.frames import run_concurrently, union
from holdfast.operators.conform import IS_LOADED
from holdfast.operators.keys import with_unique_keys
from holdfast.plans.loading import classify_rows, insert
from holdfast.schema import Table, text
from holdfast.settings import Run
from holdfast.sources.warehouse import Warehouse
from holdfast.sources.workspace import scratch_table

_ORIGINAL_OUTCOME = text("first_outcome")


def get_released_table(feed: Feed) -> Table:
    """Return the table for rows released from quarantine, with their original rejection reason."""
    target = feed.target
    generated = [
        field for field in target.fields if field.name == target.serial or field.derived
    ]
    return Table(
        f"released_{feed.name}",
        (*feed.quarantine.fields, _ORIGINAL_OUTCOME, *generated),
    )


def replay_quarantine(warehouse: Warehouse, feed: Feed, run: Run) -> DataFrame:
    """Revalidate the feed's quarantined rows as one batch against the current warehouse state.

    Accepted rows are inserted and removed from quarantine atomically, so replays are idempotent.
    Rejected rows stay quarantined with their current rejection reason. Returns both sets of rows,
    with `first_outcome` and `outcome`.
    """
    quarantine = feed.quarantine.extended(_ORIGINAL_OUTCOME)
    target = feed.target
    with warehouse.change() as txn:
        pending = txn.read(quarantine)
        pending = pending.withColumn(
            "first_outcome", coalesce("first_outcome", "outcome")
        )
        with scratch_table(
            classify_rows(txn, feed, pending, run), "replayed"
        ) as classified:
            last_key = txn.last_key(target)
            keyed = with_unique_keys(
                classified.where(IS_LOADED), target.serial, last_key, feed.key
            )
            accepted, rejected = run_concurrently(
                warehouse.spark,
                lambda: txn.append(get_released_table(feed), keyed),
                lambda: txn.replace(quarantine, classified.where(f"NOT {IS_LOADED}")),
            )
        insert(txn, target, accepted, run)
    return union([accepted, rejected])
