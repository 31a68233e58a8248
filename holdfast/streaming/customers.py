"""Audit and apply customer change events, which may be late, out of order or duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from holdfast.plans.dimension import log_changes, merge_changes
from holdfast.sources.warehouse import Transaction
from holdfast.streaming.sink import Sink
from holdfast.tables import AUDIT_LOG


def start_audit(changes_df: DataFrame, sink: Sink) -> StreamingQuery:
    """Append one audit entry per change, deduplicating against the existing audit log."""

    def audit_batch(txn: Transaction, batch_df: DataFrame, _: int) -> None:
        audit_log_df = txn.read(AUDIT_LOG)
        if txn.has(AUDIT_LOG):
            # This filter lets the scan skip older audit entries using Parquet statistics.
            min_change_seq = batch_df.agg(F.min("change_seq")).first()[0]
            audit_log_df = audit_log_df.where(col("change_seq") >= min_change_seq)
        log_changes(txn, batch_df, audit_log_df)

    return sink.start("audit", changes_df, audit_batch, [AUDIT_LOG])


def start_dimension_updates(changes_df: DataFrame, sink: Sink) -> StreamingQuery:
    """Merge each micro-batch into the customer dimension, making it visible to all other jobs."""
    return sink.start(
        "dimension_updates", changes_df, lambda txn, df, _: merge_changes(txn, df)
    )
