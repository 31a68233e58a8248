"""Stage incoming payment files and alert on repeated payment failures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, rand
from pyspark.sql.streaming import StreamingQuery

from holdfast.feeds import PAYMENT_FEED
from holdfast.frames import run_concurrently
from holdfast.functions.conditions import IS_FAILED
from holdfast.functions.money import MONEY_TOTAL, money_sum
from holdfast.operators.interventions import without_pending_action
from holdfast.operators.lines import parse_lines, filter_rejected_lines, to_staging_rows
from holdfast.plans.queue import read_queue
from holdfast.plans.staging import REJECTED_LINES
from holdfast.schema import ID_BUCKET, Field, Table, uuid
from holdfast.sources.partitions import upsert
from holdfast.sources.warehouse import Transaction, Snapshot
from holdfast.sources.workspace import scratch_table
from holdfast.streaming.sink import Sink
from holdfast.tables import CUSTOMERS

# All customer ids with at least two failures, including those `open_retry_alerts` filters out.
RETRY_ALERTS = Table(
    "payment_retry_alerts",
    (
        uuid("customer_id"),
        Field("failed_payments", "bigint"),
        Field("second_failure_date", "date"),
        Field("failed_amount", MONEY_TOTAL),
    ),
).bucketed_by("customer_id")


def start_payment_staging(lines_df: DataFrame, sink: Sink) -> StreamingQuery:
    """Parse payment CSV lines into staging and quarantine invalid ones. Duplicate ids are kept."""

    def stage_batch(txn: Transaction, batch_df: DataFrame, _: int) -> None:
        with scratch_table(parse_lines(batch_df, [PAYMENT_FEED]), "lines") as parsed_df:
            run_concurrently(
                txn.spark,
                lambda: txn.append(
                    PAYMENT_FEED.staging, to_staging_rows(parsed_df, PAYMENT_FEED)
                ),
                lambda: txn.append(REJECTED_LINES, filter_rejected_lines(parsed_df)),
            )

    feed_df = lines_df.where(f"feed = '{PAYMENT_FEED.name}'")
    return sink.start(
        "payment_staging", feed_df, stage_batch, [PAYMENT_FEED.staging, REJECTED_LINES]
    )


def start_retry_alerts(payments_df: DataFrame, sink: Sink) -> StreamingQuery:
    """Count failures in the state store and upsert alerts for customers with two or more."""

    def upsert_batch(txn: Transaction, batch_df: DataFrame, _: int) -> None:
        upsert(txn, RETRY_ALERTS, batch_df, ["customer_id"])

    repeated_failures_df = _aggregate_failures(payments_df).where(
        "failed_payments >= 2"
    )
    return sink.start("retry_alerts", repeated_failures_df, upsert_batch, mode="update")


def open_retry_alerts(snapshot: Snapshot) -> DataFrame:
    """Return alerts for customers who exist in the dimension and have no pending action.

    Both conditions are checked at read time because they can change without a new payment.
    """
    alerts_df = snapshot.read(RETRY_ALERTS).drop(ID_BUCKET)
    matched_df = alerts_df.join(snapshot.read(CUSTOMERS), "customer_id", "left_semi")
    return without_pending_action(matched_df, read_queue(snapshot))


def _aggregate_failures(payments_df: DataFrame) -> DataFrame:
    """Aggregate failed payments per customer, storing only distinct dates to bound the state.

    A set of dates cannot show whether the first day had multiple failures, so each row gets a
    random number. If that day's minimum and maximum differ, it had at least two failures.
    """
    return (
        payments_df.where(IS_FAILED)
        .select("customer_id", "transaction_date", "amount", rand().alias("draw"))
        .groupBy("customer_id")
        .agg(
            expr("count(*) AS failed_payments"),
            expr("sort_array(collect_set(transaction_date)) AS days"),
            expr("min(struct(transaction_date, draw)).draw AS least_draw"),
            expr("-min(struct(transaction_date, -draw AS draw)).draw AS greatest_draw"),
            money_sum("amount").alias("failed_amount"),
        )
        .selectExpr(
            "customer_id",
            "failed_payments",
            "get(days, IF(least_draw < greatest_draw, 0, 1)) AS second_failure_date",
            "failed_amount",
        )
    )
