"""Apply ticket and payment corrections to existing rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lower, struct

from holdfast.frames import bloom_prefilter, union
from holdfast.functions.conditions import IS_URGENT
from holdfast.operators.skew import join_lookup

_TICKET_STATE = ("priority_level", "resolution_status", "resolution_hours")
_PAYMENT_STATE = ("amount", "payment_status")
_PAYMENT_KEY = ["transaction_sk", "transaction_date"]


def merge_tickets(
    existing_df: DataFrame, new_df: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Merge existing and new tickets, applying the latest priority and resolution per ticket id.

    `action` is 'inserted', 'updated' or 'unchanged'. `escalated` flags high-priority inserts.
    """
    tickets = union(
        [
            existing_df.selectExpr("*", "false AS is_new", "false AS escalated"),
            new_df.selectExpr("*", "true AS is_new", f"{IS_URGENT} AS escalated"),
        ]
    )
    action_expr = f"""CASE WHEN is_new THEN 'inserted'
                      WHEN {_differs(_TICKET_STATE)} THEN 'updated'
                      ELSE 'unchanged' END"""
    updates = {
        name: expr(f"IF(latest IS NULL, {name}, latest.{name})")
        for name in _TICKET_STATE
    }
    return (
        join_lookup(
            tickets, _latest(corrections, "ticket_id", _TICKET_STATE), ["ticket_id"]
        )
        .withColumns({"action": expr(action_expr), **updates})
        .drop("is_new", "latest")
    )


def payment_restatements(payments: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the old and new values of payments changed by their latest correction.

    Corrections with a negative amount are ignored.
    """
    valid_df = corrections.where(
        "transaction_id IS NOT NULL AND (amount IS NULL OR amount >= 0)"
    )
    normalized_df = valid_df.withColumn("transaction_id", lower("transaction_id"))
    latest_corrections = _latest(normalized_df, "transaction_id", _PAYMENT_STATE)
    candidates = bloom_prefilter(payments, normalized_df, "transaction_id")
    return (
        join_lookup(candidates, latest_corrections, ["transaction_id"], "inner")
        .where(_differs(_PAYMENT_STATE))
        .selectExpr(
            *_PAYMENT_KEY,
            "transaction_id",
            "customer_id",
            "amount AS old_amount",
            "latest.amount AS new_amount",
            "payment_status AS old_status",
            "latest.payment_status AS new_status",
        )
    )


def apply_restatements(payments: DataFrame, restatements: DataFrame) -> DataFrame:
    """Update payments with their restated amounts and statuses."""
    new_values = restatements.selectExpr(
        *_PAYMENT_KEY,
        "struct(new_amount AS amount, new_status AS payment_status) AS latest",
    )
    updates = {
        name: expr(f"IF(latest IS NULL, {name}, latest.{name})")
        for name in _PAYMENT_STATE
    }
    return (
        payments.join(new_values, _PAYMENT_KEY, "left")
        .withColumns(updates)
        .drop("latest")
    )


def _latest(corrections: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return the latest values per key. Ties go to the greatest values, with nulls lowest."""
    return corrections.groupBy(key).agg(
        F.max(struct("created_at", *columns)).alias("latest")
    )


def _differs(columns: Sequence[str]) -> str:
    has_changes = " OR ".join(
        f"{name} IS DISTINCT FROM latest.{name}" for name in columns
    )
    return f"latest IS NOT NULL AND ({has_changes})"
