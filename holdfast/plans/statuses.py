"""Apply staff status changes to the queue so that finished actions no longer block new offers."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from holdfast.frames import run_concurrently, hint_shuffle_if_large
from holdfast.operators.statuses import (
    latest_changes,
    apply_status_changes,
    validate_status_changes,
)
from holdfast.plans.queue import read_queue
from holdfast.schema import Table, text
from holdfast.sources.warehouse import Transaction, Warehouse
from holdfast.sources.workspace import scratch_table
from holdfast.tables import ACTIONS, ESCALATIONS, STATUS_CHANGES

REJECTED_STATUS_CHANGES = Table(
    "refused_status_changes", (*STATUS_CHANGES.fields, text("outcome"))
)


def update_statuses(
    warehouse: Warehouse, changes: DataFrame, last_id: int | None = None
) -> None:
    """Atomically apply the latest status change to each offer and escalation.

    Changes with an unknown action or invalid status are quarantined and never retried, so
    reapplying a batch is idempotent. If `last_id` is given, actions with higher IDs are treated
    as unknown: staff working from an earlier queue export cannot have been referring to them.
    """
    with warehouse.change() as txn:
        queue = read_queue(txn)
        if last_id is not None:
            queue = queue.where(f"intervention_id <= {last_id}")
        rejected_ids = hint_shuffle_if_large(
            txn.read(REJECTED_STATUS_CHANGES).select("change_id")
        )
        pending = changes.distinct().join(rejected_ids, "change_id", "left_anti")
        with scratch_table(
            validate_status_changes(pending, queue), "status-changes"
        ) as validated:
            latest = latest_changes(validated.where("outcome IS NULL"))
            run_concurrently(
                warehouse.spark,
                partial(
                    txn.append,
                    REJECTED_STATUS_CHANGES,
                    validated.where("outcome IS NOT NULL"),
                ),
                *(
                    partial(_update_queue_table, txn, table, latest)
                    for table in (ACTIONS, ESCALATIONS)
                ),
            )


def _update_queue_table(change: Transaction, table: Table, latest: DataFrame) -> None:
    """Apply status changes to one queue table, skipping the rewrite if no rows match."""
    actions = change.read(table)
    ids = hint_shuffle_if_large(actions.select("intervention_id"))
    if (
        change.has(table)
        and not latest.join(ids, "intervention_id", "left_semi").isEmpty()
    ):
        change.replace(table.unchecked(), apply_status_changes(actions, latest))
