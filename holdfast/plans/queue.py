"""The persisted retention queue and its two writers: nightly offers and ticket escalations.

Offers use even IDs and escalations use odd IDs, so they never collide, even when both writers
run concurrently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from holdfast.frames import union
from holdfast.operators.constraints import with_defaults
from holdfast.operators.interventions import build_escalations, new_offers
from holdfast.operators.keys import with_unique_keys
from holdfast.operators.skew import join_lookup
from holdfast.settings import Run
from holdfast.sources.extract import TableSource
from holdfast.sources.warehouse import Transaction, Snapshot
from holdfast.tables import ACTIONS, ESCALATIONS, LAST_STATUS_CHANGE_FIELDS


def read_queue(tables: TableSource) -> DataFrame:
    """Return the union of the offer and escalation tables."""
    return union([tables.read(ACTIONS), tables.read(ESCALATIONS)])


def max_action_id(snapshot: Snapshot) -> int:
    """Return the highest ID assigned by either writer. All later actions get a higher ID."""
    return max(snapshot.last_key(ACTIONS), snapshot.last_key(ESCALATIONS))


def queue_offers(txn: Transaction, features: DataFrame, run: Run) -> DataFrame:
    """Queue an offer for each at-risk customer with no pending action and return the new rows."""
    offers = with_defaults(
        new_offers(features, read_queue(txn), run.model), ACTIONS, run.time
    )
    return txn.append(ACTIONS, _with_ids(txn, offers, "customer_id", parity=0))


def queue_escalations(txn: Transaction, new_tickets: DataFrame) -> DataFrame:
    """Queue an escalation for each new high-priority ticket and return the new rows."""
    escalations = _with_ids(txn, build_escalations(new_tickets), "support_sk", parity=1)
    null_status_columns = {field.name: lit(None) for field in LAST_STATUS_CHANGE_FIELDS}
    return txn.append(ESCALATIONS, escalations.withColumns(null_status_columns))


def with_escalated(tickets: DataFrame, tables: TableSource) -> DataFrame:
    """Add an `escalated` flag: true if an escalation exists for the ticket's `support_sk`."""
    escalations = tables.read(ESCALATIONS).selectExpr("support_sk", "true AS escalated")
    return join_lookup(tickets, escalations, ["support_sk"]).fillna(
        {"escalated": False}
    )


def _with_ids(
    txn: Transaction, df: DataFrame, key_column: str, parity: int
) -> DataFrame:
    keyed = with_unique_keys(df, "intervention_id", max_action_id(txn) // 2, key_column)
    return keyed.withColumn("intervention_id", expr(f"2 * intervention_id + {parity}"))
