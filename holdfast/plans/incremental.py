"""Update the risk summary incrementally from newly arrived facts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from holdfast.frames import union
from holdfast.functions.money import MONEY_TOTAL
from holdfast.functions.values import timestamp_ntz_literal
from holdfast.operators.signals import Facts, add_up, with_signals
from holdfast.schema import Field, Table, uuid
from holdfast.settings import Run
from holdfast.sources.extract import TableSource
from holdfast.sources.warehouse import Warehouse
from holdfast.tables import CUSTOMERS

# Totals are kept for every ID that has facts, because its dimension row may arrive late.
CUSTOMER_TOTALS = Table(
    "customer_totals",
    (
        uuid("customer_id"),
        Field("last_activity_date", "date"),
        Field("session_minutes", "bigint"),
        Field("timed_sessions", "bigint"),
        Field("failed_payments", "bigint"),
        Field("payment_amount", MONEY_TOTAL),
        Field("priced_payments", "bigint"),
        Field("support_ticket_count", "bigint"),
        Field("last_load", "int"),
    ),
)


def filter_by_arrival_time(
    facts: Facts, start: datetime | None, end: datetime | None
) -> Facts:
    """Return the facts that arrived in `[start, end)`. Null timestamps count as oldest."""
    arrival_time = col("created_at")
    if start:
        facts = facts.where(arrival_time >= timestamp_ntz_literal(start))
    if end:
        facts = facts.where(
            arrival_time.isNull() | (arrival_time < timestamp_ntz_literal(end))
        )
    return facts


def merge_load(warehouse: Warehouse, load_number: int, facts: Facts) -> bool:
    """Merge one load's facts into the stored totals. Return False if it was already merged."""
    state_key = f"totals/{load_number}"
    with warehouse.change() as txn:
        if txn.mark(state_key):
            return False
        new_totals = union(map(add_up, facts.contributions())).withColumn(
            "last_load", lit(load_number)
        )
        combined = union([txn.read(CUSTOMER_TOTALS), new_totals])
        txn.replace(
            CUSTOMER_TOTALS,
            add_up(combined, also=(expr("max(last_load) AS last_load"),)),
        )
        txn.set_mark(state_key, True)
    return True


def summary_from_totals(tables: TableSource, run: Run) -> DataFrame:
    """Compute the same customer signals as a full refresh, without scanning the fact tables."""
    totals = tables.read(CUSTOMERS).join(
        tables.read(CUSTOMER_TOTALS), "customer_id", "left"
    )
    return with_signals(totals, run.as_of, run.model)
