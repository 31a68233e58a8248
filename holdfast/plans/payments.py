"""Maintain the payments table, partitioned so each month can be read or overwritten separately."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, trunc

from holdfast.frames import run_concurrently, from_records
from holdfast.operators.constraints import calendar_rule
from holdfast.operators.corrections import apply_restatements, payment_restatements
from holdfast.schema import Field, Table, text, uuid
from holdfast.settings import Period, Run
from holdfast.sources.extract import TableSource
from holdfast.sources.warehouse import Warehouse
from holdfast.tables import PAYMENTS

ADDED_MONTHS = Table("added_months", (Field("month_start", "date"),))
MISDATED_PAYMENTS = Table("misdated_transactions", PAYMENTS.fields)
RESTATEMENTS = Table(
    "payment_restatements",
    (
        Field("transaction_sk", "bigint"),
        Field("transaction_date", "date"),
        uuid("transaction_id"),
        uuid("customer_id"),
        Field("old_amount", "decimal(12,2)"),
        Field("new_amount", "decimal(12,2)"),
        text("old_status", 50),
        text("new_status", 50),
    ),
)


def add_months(warehouse: Warehouse, days: Iterable[date]) -> None:
    """Add the months containing `days` to the calendar so later jobs accept payments in them."""
    with warehouse.change() as txn:
        if new_months := {day.replace(day=1) for day in days} - set(added_months(txn)):
            records = [{"month_start": month} for month in sorted(new_months)]
            txn.append(
                ADDED_MONTHS, from_records(warehouse.spark, records, ADDED_MONTHS.ddl)
            )


def added_months(tables: TableSource) -> tuple[date, ...]:
    """Return the sorted start dates of the months added to the calendar."""
    rows = tables.read(ADDED_MONTHS).collect() if tables.has(ADDED_MONTHS) else []
    return tuple(sorted(month for (month,) in rows))


def with_added_months(run: Run, tables: TableSource) -> Run:
    """Return a copy of `run` with the stored months added to its calendar."""
    return replace(run, added_months=run.added_months + added_months(tables))


def store_by_month(warehouse: Warehouse, calendar: Period | None = None) -> DataFrame:
    """Rewrite the payments table partitioned by month and return it.

    If `calendar` is given, payments dated outside it and the added months are quarantined.
    """
    with warehouse.change() as txn:
        payments = txn.read(PAYMENTS)
        if calendar is None:
            return txn.replace(PAYMENTS, payments)
        is_misdated = calendar_rule(calendar, added_months(txn)).broken()
        stored, _ = run_concurrently(
            warehouse.spark,
            lambda: txn.replace(PAYMENTS, payments.where(~is_misdated)),
            lambda: txn.append(MISDATED_PAYMENTS, payments.where(is_misdated)),
        )
    return stored


def restate_payments(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Apply corrected amounts and statuses, overwriting only the affected month partitions.

    Each change is logged with its old and new values, and this run's log rows are returned.
    """
    if warehouse.snapshot().reads_source(PAYMENTS):
        store_by_month(warehouse)
    with warehouse.change() as txn:
        payments = txn.read(PAYMENTS)
        restatements = txn.append(RESTATEMENTS, payment_restatements(payments, updates))
        # Safe to collect: at most one row per calendar month, however many payments change.
        affected_months = restatements.select(
            trunc("transaction_date", "month")
        ).distinct()
        if months := [month for (month,) in affected_months.collect()]:
            existing = payments.where(col("transaction_month").isin(months))
            txn.replace_partitions(
                PAYMENTS, apply_restatements(existing, restatements), months
            )
    return restatements
