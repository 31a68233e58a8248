"""Operational scenarios: consecutive nightly runs, external readers and unique key enforcement."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime, time, timedelta
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from holdfast.feeds import CUSTOMER_FEED, SESSION_FEED, TICKET_FEED, Feed
from holdfast.frames import (
    run_concurrently,
    from_records,
    bloom_prefilter,
    row_counts,
    union,
)
from holdfast.operators import conform
from holdfast.operators.calendar import month_ends
from holdfast.operators.constraints import with_defaults
from holdfast.operators.keys import with_unique_keys
from holdfast.operators.signals import (
    Facts,
    AggregatedFacts,
    customer_totals,
    risk_summary,
)
from holdfast.operators.skew import join_lookup
from holdfast.plans import dashboard, nightly
from holdfast.plans.operations import run_night
from holdfast.plans.queue import max_action_id
from holdfast.queries.context import DEFAULT_RUN, create_scratch_warehouse
from holdfast.schema import Table
from holdfast.settings import Period, Run
from holdfast.sources.checked_write import DuplicateKeyError, find_conflicting_keys
from holdfast.sources.extract import Extract
from holdfast.sources.warehouse import Transaction
from holdfast.sources.workspace import materialize
from holdfast.tables import CUSTOMERS, RISK_SUMMARY


def nightly_operations(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Run and summarize three consecutive nightly jobs, each on a third of the month's data."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    extract = Extract(spark, data_dir)
    last_exported_id = max_action_id(warehouse.snapshot())
    cutoffs = [datetime.combine(run.as_of.replace(day=day), time()) for day in (11, 21)]
    nightly_runs = [
        replace(run, as_of=run.as_of + timedelta(days=days)) for days in range(3)
    ]
    return union(
        run_night(warehouse, extract, nightly_run, until, last_exported_id)
        for nightly_run, until in zip(nightly_runs, [*cutoffs, None])
    )


def publish_dashboard(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Query the dashboard view from a new session after each of three runs, the last aborted."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    view_name = f"{dashboard.DASHBOARD_VIEW}_{uuid4().hex}"
    future_period = Period(
        run.as_of + timedelta(days=1), run.as_of + timedelta(days=62)
    )
    second_run, third_run, *_ = (
        replace(run, as_of=day) for day in month_ends(future_period)
    )
    rows = []

    def collect_view(read_number: int) -> str:
        """Append the view's rows, one per risk band, to `rows` and return their DDL schema."""
        view_df = spark.newSession().sql(
            f"SELECT {read_number} AS reading, * FROM {view_name}"
        )
        rows.extend(row.asDict() for row in view_df.collect())
        return ", ".join(map(" ".join, view_df.dtypes))

    nightly.run_nightly(warehouse, run)
    dashboard.set_up_dashboard(warehouse, view_name)
    try:
        collect_view(1)
        nightly.run_nightly(warehouse, second_run)
        collect_view(2)
        nightly.run_nightly(warehouse, third_run, stop_after="risk_summary")
        with warehouse.change() as aborted_txn:
            nightly.store_features(aborted_txn, third_run)
            aborted_txn.discard()
        schema = collect_view(3)
    finally:
        spark.sql(f"DROP VIEW {view_name}")
    return from_records(spark, rows, schema)


def enforce_unique_keys(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Report which writes commit when feeds bypass the loaders, with and without key conflicts."""
    writes = [
        (feed.target, feed) for feed in (CUSTOMER_FEED, SESSION_FEED, TICKET_FEED)
    ]
    attempts = [
        partial(_run_write_attempts, spark, data_dir, run, table, feed)
        for table, feed in [*writes, (RISK_SUMMARY, CUSTOMER_FEED)]
    ]
    return union(run_concurrently(spark, *attempts))


@dataclass(frozen=True)
class _Baseline:
    """The initial data and precomputed values shared by both write attempts on a table."""

    folder: str
    last_key: int | None = None
    totals: AggregatedFacts | None = None


def _run_write_attempts(
    spark: SparkSession, data_dir: str, run: Run, table: Table, feed: Feed
) -> DataFrame:
    warehouse = create_scratch_warehouse(spark, data_dir)
    if table is RISK_SUMMARY:
        with warehouse.change() as txn:
            totals = AggregatedFacts(
                [materialize(customer_totals(Facts.read(txn)), "totals")]
            )
            nightly.refresh_summary(txn, run, totals)
        baseline = _Baseline(warehouse.root, totals=totals)
    else:
        baseline = _Baseline(data_dir, last_key=warehouse.snapshot().last_key(table))
    batch = conform.validate(warehouse.read(feed.raw), feed, run).where(
        "outcome IS NULL"
    )
    run_attempt = partial(
        _attempt_write, baseline, run, table, feed, materialize(batch, "batch")
    )
    return union([run_attempt(repaired=False), run_attempt(repaired=True)])


def _attempt_write(
    start: _Baseline,
    run: Run,
    table: Table,
    feed: Feed,
    batch: DataFrame,
    repaired: bool,
) -> DataFrame:
    warehouse = create_scratch_warehouse(batch.sparkSession, start.folder)
    candidate_keys = None
    try:
        with warehouse.change() as txn:
            if repaired:
                existing_keys = txn.read(table).select(feed.key)
                candidate_keys = materialize(
                    bloom_prefilter(existing_keys, batch, feed.key), "keys"
                )
                conflicts = find_conflicting_keys(
                    feed.key, batch, candidate_keys, appended=True
                )
                batch = join_lookup(batch, conflicts, [feed.key], "left_anti")
            batch = _write_directly(txn, table, batch, run, start, candidate_keys)
        conflict_count = 0
    except DuplicateKeyError as error:
        conflict_count = error.clashing
    return row_counts(offered_rows=batch, stored_rows=warehouse.read(table)).selectExpr(
        f"'{'risk_summary' if table is RISK_SUMMARY else table.name}' AS table_name",
        f"'{'repaired' if repaired else 'as_is'}' AS attempt",
        "offered_rows",
        f"{conflict_count}L AS clashing_keys",
        f"{not conflict_count} AS published",
        "stored_rows",
    )


def _write_directly(
    txn: Transaction,
    table: Table,
    batch: DataFrame,
    run: Run,
    start: _Baseline,
    rivals: DataFrame | None,
) -> DataFrame:
    """Write the batch, bypassing the loaders, and return it.

    An appended batch is returned as stored, so counting it does not recompute any joins.
    """
    if table is RISK_SUMMARY:
        customers = union([txn.read(CUSTOMERS), batch])
        txn.replace(table, risk_summary(customers, start.totals, run))
        return batch
    keyed_batch = with_unique_keys(batch, table.serial, start.last_key)
    return txn.append(table, with_defaults(keyed_batch, table, run.time), rivals)
