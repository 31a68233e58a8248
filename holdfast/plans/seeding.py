"""Seed an empty warehouse with sample data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from holdfast.feeds import CUSTOMER_FEED, PAYMENT_FEED, SESSION_FEED, TICKET_FEED, Feed
from holdfast.frames import run_concurrently, union
from holdfast.operators.keys import with_unique_keys
from holdfast.plans.loading import insert
from holdfast.settings import Run
from holdfast.sources import sample_data
from holdfast.sources.warehouse import Transaction, Warehouse

# All customers get routine facts; a few also get churn signals so that some score as at risk.
_FACT_SPECS = {
    PAYMENT_FEED: (sample_data.ROUTINE_PAYMENTS, sample_data.FAILED_PAYMENTS),
    SESSION_FEED: (sample_data.ROUTINE_SESSIONS, sample_data.STALE_SESSIONS),
    TICKET_FEED: (sample_data.ROUTINE_TICKETS, sample_data.HIGH_VOLUME_TICKETS),
}


def seed_warehouse(
    warehouse: Warehouse, customers: int, run: Run, seed: int = 0
) -> None:
    """Insert synthetic customers and facts, with the resulting audit entries and escalations."""
    with warehouse.change() as txn:
        if any(txn.has(feed.target) for feed in (CUSTOMER_FEED, *_FACT_SPECS)):
            raise ValueError(
                "sample data goes only into a warehouse without customers or facts"
            )
        customers_df = sample_data.generate_customers(
            warehouse.spark, customers, run.as_of, seed
        )
        run_concurrently(
            warehouse.spark,
            partial(insert, txn, CUSTOMER_FEED.target, customers_df, run),
            *(
                partial(_insert_facts, txn, feed, customers_df, run)
                for feed in _FACT_SPECS
            ),
        )


def _insert_facts(
    change: Transaction, feed: Feed, customers: DataFrame, run: Run
) -> None:
    facts = union(
        sample_data.generate_facts(customers, spec, feed.key, feed.date, run.as_of)
        for spec in _FACT_SPECS[feed]
    )
    insert(
        change,
        feed.target,
        with_unique_keys(facts, feed.target.serial, 0, feed.key),
        run,
    )
