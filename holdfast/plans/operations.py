"""Run one full daily cycle incrementally against a warehouse that holds all previous runs."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from holdfast.frames import hint_shuffle_if_large
from holdfast.functions.conditions import IS_WAITING
from holdfast.functions.values import arrived_within
from holdfast.plans.dimension import apply_changes
from holdfast.plans.intake import read_pending_batch
from holdfast.plans.loading import load_warehouse
from holdfast.plans.nightly import run_nightly
from holdfast.plans.queue import max_action_id, read_queue
from holdfast.plans.statuses import update_statuses
from holdfast.schema import Table
from holdfast.settings import Run
from holdfast.sources.extract import Extract
from holdfast.sources.warehouse import Snapshot, Warehouse
from holdfast.tables import CUSTOMER_CHANGES, FEATURES, STATUS_CHANGES

_NIGHT_KEY = "operations/night"


def run_night(
    warehouse: Warehouse,
    source: Extract,
    run: Run,
    until: datetime | None = None,
    last_exported_id: int | None = None,
) -> DataFrame:
    """Apply customer changes, load the feeds, apply status changes, then score and queue offers.

    Reads the unprocessed rows in `source`, limited to those before `until` if set. Every step is
    idempotent, so an interrupted run can be retried. See `update_statuses` for `last_exported_id`.
    Returns the run's results per customer.
    """
    with warehouse.change() as txn:
        run_state = txn.mark(_NIGHT_KEY)
        if not run_state or run_state["date"] != run.as_of.isoformat():
            run_state = {
                "date": run.as_of.isoformat(),
                "actions_after": max_action_id(txn),
            }
            txn.set_mark(_NIGHT_KEY, run_state)

    def process_feed(
        feed: Table, apply_batch: Callable[[DataFrame], object], **read_kwargs: Callable
    ) -> None:
        # Record the batch after applying it, since replaying changes after an interruption is safe.
        if batch := read_pending_batch(
            warehouse.snapshot(), source, feed, _NIGHT_KEY, until, **read_kwargs
        ):
            apply_batch(batch.rows)
            with warehouse.change() as ledger_txn:
                batch.record(ledger_txn, feed)

    sequence_filter = partial(
        _due_changes, everything=source.read(CUSTOMER_CHANGES), until=until
    )
    process_feed(
        CUSTOMER_CHANGES, partial(apply_changes, warehouse), due_from=sequence_filter
    )
    load_warehouse(warehouse, source, run, until)
    process_feed(
        STATUS_CHANGES, partial(update_statuses, warehouse, last_id=last_exported_id)
    )
    run_nightly(warehouse, run)
    return _night_report(warehouse.snapshot(), run, run_state["actions_after"])


def _due_changes(
    changes: DataFrame,
    since: datetime | None,
    everything: DataFrame,
    until: datetime | None,
) -> DataFrame:
    """Return the changes that become due in `[since, until)`.

    A change is due once it, or any change with a higher `change_seq`, has occurred.
    """

    def is_due(events: DataFrame, cutoff: datetime) -> Column:
        prior_events = events.where(arrived_within("changed_at", None, cutoff))
        return (
            col("change_seq") <= prior_events.agg(F.max("change_seq")).first()[0]
        ).eqNullSafe(True)

    if since:
        changes = changes.where(~is_due(changes, since))
    return changes.where(is_due(everything, until)) if until else changes


def _night_report(snapshot: Snapshot, run: Run, actions_after: int) -> DataFrame:
    is_new = f"intervention_id > {actions_after}"
    queue_by_customer = (
        read_queue(snapshot).where(f"{is_new} OR {IS_WAITING}").groupBy("customer_id")
    )
    action_summary = queue_by_customer.agg(
        expr(f"count_if({is_new} AND support_sk IS NOT NULL) AS escalations"),
        expr(
            f"max(intervention_type) FILTER (WHERE {is_new} AND support_sk IS NULL) AS offer"
        ),
        expr(f"count_if({IS_WAITING}) AS waiting"),
    )
    return (
        snapshot.read(FEATURES)
        .join(hint_shuffle_if_large(action_summary), "customer_id", "left")
        .selectExpr(
            f"DATE '{run.as_of}' AS run_date",
            "customer_id",
            "churn_risk_score",
            "coalesce(escalations, 0) AS new_escalations",
            "offer AS intervention_type",
            "coalesce(waiting, 0) AS waiting_actions",
        )
    )
