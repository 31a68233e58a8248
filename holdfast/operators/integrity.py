"""Detect orphan keys, duplicates and late rows, which the warehouse allows but distort scores."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from holdfast import labels
from holdfast.frames import bloom_prefilter, union_with_label
from holdfast.functions.conditions import IS_FAILED
from holdfast.functions.money import MONEY_TOTAL

# Arrival lag thresholds: a fact is on time up to ON_TIME_DAYS and very late beyond VERY_LATE_DAYS.
ON_TIME_DAYS = 1
VERY_LATE_DAYS = 30


def find_orphan_keys(
    tables: Mapping[str, DataFrame], customers: DataFrame, audit_log: DataFrame
) -> DataFrame:
    """Return each table's customer ids missing from the dimension, flagging logged deletes."""
    deletions = (
        audit_log.where(f"operation_type = '{labels.DELETE}'")
        .selectExpr("record_reference AS customer_id", "true AS deletion_logged")
        .distinct()
    )
    return (
        union_with_label(
            {
                name: df.select("customer_id", "created_at")
                for name, df in tables.items()
            }
        )
        .where("customer_id IS NOT NULL")
        .groupBy("table_name", "customer_id")
        .agg(expr("count(*) AS row_count"), expr("max(created_at) AS last_arrival"))
        .join(customers, "customer_id", "left_anti")
        .join(deletions, "customer_id", "left")
        .select(
            "table_name", "customer_id", "row_count", "last_arrival", "deletion_logged"
        )
        .fillna(False)
    )


def repeated_payments(payments: DataFrame) -> DataFrame:
    """Return duplicated transaction ids with the failures and amount added by the extra rows.

    Ids are counted first to prefilter the payments, so very few non-duplicate rows are sorted.
    """
    duplicate_ids = payments.groupBy("transaction_id").count().where("count > 1")
    payload = "struct(customer_id, transaction_date, amount, payment_status, subscription_type)"
    first_record = (
        "min(struct(transaction_sk, transaction_date, customer_id, amount, failed))"
    )
    extra_amount = "coalesce(amount, 0) - coalesce(first.amount, 0)"
    return (
        bloom_prefilter(payments, duplicate_ids, "transaction_id")
        .withColumn("failed", expr(f"IF({IS_FAILED}, 1, 0)"))
        .groupBy("transaction_id")
        .agg(
            expr("count(*) AS copies"),
            expr(f"{first_record} AS first"),
            expr(f"min({payload}) != max({payload}) AS conflicting"),
            expr("sum(failed) AS failures"),
            expr("sum(amount) AS amount"),
        )
        .where("copies > 1")
        .selectExpr(
            "transaction_id",
            "copies",
            "first.transaction_sk AS first_sk",
            "first.customer_id",
            "conflicting",
            "failures - first.failed AS extra_failures",
            f"CAST({extra_amount} AS {MONEY_TOTAL}) AS extra_amount",
        )
    )


def arrival_lags(facts: DataFrame, date_column: str) -> DataFrame:
    """Summarize the lag between `date_column` and arrival for each event month."""
    return (
        facts.where(f"{date_column} IS NOT NULL AND created_at IS NOT NULL")
        .selectExpr(
            f"trunc({date_column}, 'month') AS event_month",
            f"datediff(CAST(created_at AS date), {date_column}) AS lag",
        )
        .groupBy("event_month")
        .agg(
            expr("count(*) AS row_count"),
            expr("count_if(lag < 0) AS early_rows"),
            expr(f"count_if(lag >= 0 AND lag <= {ON_TIME_DAYS}) AS on_time_rows"),
            expr(
                f"count_if(lag > {ON_TIME_DAYS} AND lag <= {VERY_LATE_DAYS}) AS late_rows"
            ),
            expr(f"count_if(lag > {VERY_LATE_DAYS}) AS very_late_rows"),
            expr("max(lag) AS max_lag_days"),
        )
    )
