"""Load feeds into the warehouse.

A load atomically commits its accepted rows, their side effects (audit entries for customers,
escalations for tickets), its rejected rows and its file ledger entries. It can therefore be
interrupted or retried, and its input directory can grow, without losing or duplicating rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from holdfast.feeds import CUSTOMER_FEED, FACT_FEEDS, PAYMENT_FEED, Feed
from holdfast.frames import run_concurrently, bloom_prefilter, union_with_label, union
from holdfast.functions.money import money_sum
from holdfast.operators import conform
from holdfast.operators.audit import build_insert_entries
from holdfast.operators.constraints import with_defaults
from holdfast.operators.keys import with_unique_keys
from holdfast.plans.intake import read_pending_batch
from holdfast.plans.payments import with_added_months
from holdfast.plans.queue import queue_escalations
from holdfast.schema import ID_BUCKET, Table
from holdfast.settings import Run
from holdfast.sources.extract import Extract, TableSource
from holdfast.sources.partitions import AffectedPartitions
from holdfast.sources.warehouse import LOOSE_PARTS, Transaction, Snapshot, Warehouse
from holdfast.sources.workspace import ScratchSpace, scratch_table
from holdfast.tables import AUDIT_LOG, CUSTOMERS, ESCALATIONS, TICKETS

_BY_ROW, _BY_DELIVERY = "load", "load-deliveries"
# Payment feed validated only against the table's hard constraints.
_DELIVERY_FEED = Feed(
    PAYMENT_FEED.raw,
    PAYMENT_FEED.target,
    PAYMENT_FEED.also_required,
    ranges=("out_of_calendar",),
)


@dataclass(frozen=True)
class LoadResult:
    """Result of a completed load, whose rows have surrogate keys in `(after, through]`."""

    feed: Feed
    load_id: str
    after: int
    through: int

    def added(self, key: str) -> str:
        """Return a SQL predicate that checks whether column `key` is in this load's key range."""
        return f"{key} > {self.after} AND {key} <= {self.through}"

    def outcomes(self, tables: TableSource) -> DataFrame:
        """Read this load's rows with their `outcome` from the target and quarantine tables."""
        target = self.feed.target
        loaded_df = tables.read(target).where(self.added(target.serial))
        rejected_df = tables.read(self.feed.quarantine).where(
            f"load_id = '{self.load_id}'"
        )
        return union(
            [
                rejected_df.drop("load_id"),
                loaded_df.withColumn("outcome", lit(conform.LOADED)),
            ]
        )


def insert(
    change: Transaction,
    table: Table,
    keyed: DataFrame,
    run: Run,
    rivals: DataFrame | None = None,
) -> None:
    """Append rows with assigned keys, auditing new customers and escalating urgent tickets."""
    inserted_df = change.append(table, with_defaults(keyed, table, run.time), rivals)
    if table is CUSTOMERS:
        entries = with_defaults(build_insert_entries(inserted_df), AUDIT_LOG, run.time)
        last_key = change.last_key(AUDIT_LOG)
        change.append(
            AUDIT_LOG,
            with_unique_keys(entries, "audit_id", last_key, "record_reference"),
        )
        change.compact(AUDIT_LOG, LOOSE_PARTS)
    elif table is TICKETS:
        queue_escalations(change, inserted_df)
        change.compact(ESCALATIONS, LOOSE_PARTS)


def classify_rows(
    snapshot: Snapshot,
    feed: Feed,
    df: DataFrame,
    run: Run,
    rivals: DataFrame | None = None,
) -> DataFrame:
    """Validate feed rows against the warehouse snapshot and assign each an `outcome`.

    `rivals` holds the existing keys that the rows may duplicate, if already looked up.
    """
    customers = snapshot.read(CUSTOMERS) if feed.needs_known_customer else None
    validated_df = conform.validate(df, feed, with_added_months(run, snapshot))
    if rivals is None:
        rivals = _find_existing_keys(snapshot, feed, validated_df)
    return conform.settle_keys(validated_df, feed, rivals, customers)


def load_rows(
    change: Transaction, feed: Feed, df: DataFrame, load_id: str, run: Run
) -> LoadResult:
    """Classify feed rows, append the accepted ones and quarantine the rest."""
    df = df.select(feed.raw.columns)
    existing_keys = None
    with ScratchSpace() as scratch:
        if feed.target.unique == feed.key:
            # Reuse one table scan for both classification and the uniqueness check on write.
            existing_keys = scratch.table(
                _find_existing_keys(change, feed, conform.validate(df, feed, run)),
                "keys",
            )
        classified_df = classify_rows(change, feed, df, run, existing_keys)
        return _write_classified_rows(
            change,
            feed,
            classified_df,
            load_id,
            run,
            identity=feed.key,
            rivals=existing_keys,
        )


def load_feed(
    warehouse: Warehouse,
    feeds: Extract,
    feed: Feed,
    run: Run,
    until: datetime | None = None,
) -> LoadResult:
    """Load unprocessed rows from a feed's files, limited to those created before `until` if set.

    If there is no new data, return the result of the previous load.
    """

    def load_batch(change: Transaction, df: DataFrame, load_id: str) -> LoadResult:
        return load_rows(change, feed, df, load_id, run)

    return _load_idempotently(warehouse, feeds, feed, _BY_ROW, load_batch, until=until)


def load_staged(warehouse: Warehouse, feed: Feed, run: Run) -> LoadResult:
    """Load the rows in a feed's staging table, then truncate it."""
    with warehouse.change() as txn:
        result = load_rows(txn, feed, txn.read(feed.staging), uuid4().hex, run)
        txn.clear(feed.staging)
    return result


def load_deliveries(warehouse: Warehouse, feeds: Extract, run: Run) -> LoadResult:
    """Load new payment files by delivery, rejecting a whole delivery if any row is invalid.

    This mode allows duplicate IDs, so it also skips data already processed by `load_feed`.
    `load_feed` can be run afterwards to recover the valid rows from rejected deliveries.
    """

    def load_batch(change: Transaction, df: DataFrame, load_id: str) -> LoadResult:
        validated_df = conform.validate(
            df, _DELIVERY_FEED, with_added_months(run, change)
        )
        return _write_classified_rows(
            change,
            _DELIVERY_FEED,
            conform.resolve_delivery_outcomes(validated_df),
            load_id,
            run,
        )

    return _load_idempotently(
        warehouse, feeds, _DELIVERY_FEED, _BY_DELIVERY, load_batch, also_by=[_BY_ROW]
    )


def load_warehouse(
    warehouse: Warehouse, feeds: Extract | None, run: Run, until: datetime | None = None
) -> dict[Feed, LoadResult]:
    """Load all four feeds from `feeds`, or from the staging tables if `feeds` is None.

    Customers load first because payments may reference them. The fact feeds then load concurrently.
    """

    def load(feed: Feed) -> LoadResult:
        if feeds is None:
            return load_staged(warehouse, feed, run)
        return load_feed(warehouse, feeds, feed, run, until)

    customer_result = load(CUSTOMER_FEED)
    fact_results = run_concurrently(
        warehouse.spark, *(partial(load, feed) for feed in FACT_FEEDS)
    )
    return {result.feed: result for result in (customer_result, *fact_results)}


def load_report(tables: TableSource, loads: Iterable[LoadResult]) -> DataFrame:
    """Return row counts by feed and outcome, with the total row count of each target table."""
    loads = {load.feed.name: load for load in loads}
    outcomes = {
        name: load.outcomes(tables).select("outcome") for name, load in loads.items()
    }
    targets = {
        name: tables.read(load.feed.target).select() for name, load in loads.items()
    }
    outcome_counts = (
        union_with_label(outcomes, "feed")
        .groupBy("feed", "outcome")
        .agg(expr("count(*) AS row_count"))
    )
    target_counts = (
        union_with_label(targets, "feed")
        .groupBy("feed")
        .agg(expr("count(*) AS stored_rows"))
    )
    return outcome_counts.join(target_counts, "feed")


def delivery_report(outcomes: DataFrame) -> DataFrame:
    """Summarize invalid rows, appended rows and appended amount for each payment delivery."""
    valid_row_outcomes = f"'{conform.LOADED}', '{conform.DELIVERY_REFUSED}'"
    return outcomes.groupBy("created_at").agg(
        expr("count(*) AS row_count"),
        expr(f"count_if(outcome NOT IN ({valid_row_outcomes})) AS bad_rows"),
        expr(f"every({conform.IS_LOADED}) AS loaded"),
        expr(f"count_if({conform.IS_LOADED}) AS appended_rows"),
        money_sum("amount", where=conform.IS_LOADED).alias("appended_amount"),
    )


def _load_idempotently(
    warehouse: Warehouse,
    feeds: Extract,
    feed: Feed,
    job: str,
    perform: Callable[[Transaction, DataFrame, str], LoadResult],
    until: datetime | None = None,
    also_by: Sequence[str] = (),
) -> LoadResult:
    last_load_key = f"{job}/{feed.name}"
    with warehouse.change() as txn:
        batch = read_pending_batch(txn, feeds, feed.raw, job, until, also_by)
        if batch is None:
            return LoadResult(feed, *txn.mark(last_load_key) or ("none", 0, 0))
        result, _ = run_concurrently(
            warehouse.spark,
            lambda: perform(txn, batch.rows, batch.name),
            lambda: batch.record(txn, feed.raw),
        )
        txn.set_mark(last_load_key, [result.load_id, result.after, result.through])
    return result


def _find_existing_keys(
    snapshot: Snapshot, feed: Feed, validated_df: DataFrame
) -> DataFrame:
    """Return existing keys that match incoming rows, plus any Bloom filter false positives."""
    target = feed.target
    if target.partition_by == ID_BUCKET and snapshot.folder_count(target):
        existing_df = AffectedPartitions.by(validated_df, target).read(snapshot, target)
    else:
        existing_df = snapshot.read(target)
    return bloom_prefilter(existing_df, validated_df, feed.key).select(feed.key)


def _write_classified_rows(
    change: Transaction,
    feed: Feed,
    classified_df: DataFrame,
    load_id: str,
    run: Run,
    identity: str | None = None,
    rivals: DataFrame | None = None,
) -> LoadResult:
    target = feed.target
    previous_last_key = change.last_key(target)
    with scratch_table(classified_df, feed.name) as df:
        accepted_df = with_unique_keys(
            df.where(conform.IS_LOADED), target.serial, previous_last_key, identity
        )
        rejected_df = df.where(f"NOT {conform.IS_LOADED}").withColumn(
            "load_id", lit(load_id)
        )
        run_concurrently(
            change.spark,
            lambda: insert(change, target, accepted_df, run, rivals),
            lambda: change.append(feed.quarantine, rejected_df),
        )
    for table in (target, feed.quarantine):
        change.compact(table, LOOSE_PARTS)
    return LoadResult(feed, load_id, previous_last_key, change.last_key(target))
