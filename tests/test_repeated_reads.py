"""Tests that jobs avoid redundant table scans and still handle edge-case rows correctly."""

import pytest
from pyspark.sql.functions import lit

from holdfast import Extract, Warehouse
from holdfast.feeds import CUSTOMER_FEED, SESSION_FEED, TICKET_FEED
from holdfast.operators import conform
from holdfast.operators.signals import (
    Facts,
    AggregatedFacts,
    customer_totals,
    summarize,
)
from holdfast.plans.loading import load_rows
from holdfast.queries.catalog import QUERIES
from holdfast.sources.checked_write import DuplicateKeyError
from holdfast.tables import FACT_TABLES, PAYMENTS, RISK_SUMMARY
from tests.builders import (
    RUN,
    create_df,
    collect_sorted_rows,
    uid,
    collect_sorted_values,
    write_table,
)

KEYED_FEEDS = (CUSTOMER_FEED, SESSION_FEED, TICKET_FEED)


def make_rows_with_keys(feed, *keys):
    return [{feed.key: key} for key in keys]


def create_warehouse_with_keys(spark, source_dir, feed, *keys):
    write_table(source_dir, feed.target, make_rows_with_keys(feed, *keys))
    return Warehouse(spark, str(source_dir / "warehouse"), str(source_dir))


def load(warehouse, feed, *keys):
    df = create_df(warehouse.spark, feed.raw, make_rows_with_keys(feed, *keys))
    with warehouse.change() as txn:
        return load_rows(txn, feed, df, f"{len(keys)} rows", RUN).outcomes(txn)


@pytest.mark.parametrize("feed", KEYED_FEEDS, ids=lambda feed: feed.name)
def test_load_scans_target_once_for_ids_and_once_for_surrogate_keys(
    spark, tmp_path, scanned, feed
):
    warehouse = create_warehouse_with_keys(
        spark, tmp_path, feed, uid(1), uid(1), uid(3), None
    )
    outcomes = load(warehouse, feed, uid(1).upper(), uid(2), uid(2), None)
    assert scanned.count(feed.target.name) == 2
    assert collect_sorted_rows(outcomes, feed.key, "outcome") == [
        (uid(1), "already_stored"),
        (uid(2), "duplicate_key"),
        (uid(2), "loaded"),
        (None, "missing_value"),
    ]
    assert load(warehouse, feed).isEmpty()


def test_write_rejects_duplicate_keys_missed_by_deduplication(
    spark, tmp_path, monkeypatch
):
    def accept_all(validated_df, *_):
        return validated_df.withColumn("outcome", lit(conform.LOADED))

    monkeypatch.setattr(conform, "settle_keys", accept_all)
    warehouse = create_warehouse_with_keys(spark, tmp_path, SESSION_FEED, uid(1))
    with pytest.raises(DuplicateKeyError) as exc_info:
        load(warehouse, SESSION_FEED, uid(1).upper(), uid(2), uid(2), uid(3))
    assert exc_info.value.clashing == 2
    assert collect_sorted_values(
        warehouse.read(SESSION_FEED.target), SESSION_FEED.key
    ) == [uid(1)]


def test_preaggregated_and_raw_facts_produce_the_same_summary(spark, odd_dir):
    extract = Extract(spark, odd_dir)
    preaggregated_df = summarize(
        extract, RUN, AggregatedFacts([customer_totals(Facts.read(extract))])
    )
    expected = collect_sorted_rows(summarize(extract, RUN), *RISK_SUMMARY.columns)
    assert collect_sorted_rows(preaggregated_df, *RISK_SUMMARY.columns) == expected
    facts = Facts.read(extract)
    partly_preaggregated_df = summarize(
        extract, RUN, facts.with_usage(facts.usage_totals())
    )
    assert (
        collect_sorted_rows(partly_preaggregated_df, *RISK_SUMMARY.columns) == expected
    )


def test_direct_writes_aggregate_facts_and_validate_each_batch_once(
    spark, tmp_path, scanned
):
    write_table(tmp_path, PAYMENTS, [])
    # Incoming customers have no key conflicts, sessions do, and all tickets are invalid.
    for feed, existing_keys, incoming_keys in (
        (CUSTOMER_FEED, [uid(1)], [uid(2), None]),
        (
            SESSION_FEED,
            [uid(1), uid(1), None],
            [uid(1).upper(), uid(2), uid(2), uid(3), None],
        ),
        (TICKET_FEED, [uid(1), uid(1), None], [None, "malformed"]),
    ):
        write_table(tmp_path, feed.target, make_rows_with_keys(feed, *existing_keys))
        write_table(tmp_path, feed.raw, make_rows_with_keys(feed, *incoming_keys))
    result_df = QUERIES["enforce_unique_keys"](spark, str(tmp_path))
    assert collect_sorted_rows(result_df) == [
        ("dim_customers", "as_is", 1, 0, True, 2),
        ("dim_customers", "repaired", 1, 0, True, 2),
        ("fact_customer_activity", "as_is", 4, 2, False, 3),
        ("fact_customer_activity", "repaired", 1, 0, True, 4),
        ("fact_support_interactions", "as_is", 0, 0, True, 3),
        ("fact_support_interactions", "repaired", 0, 0, True, 3),
        ("risk_summary", "as_is", 1, 0, True, 2),
        ("risk_summary", "repaired", 1, 0, True, 2),
    ]
    assert [
        scanned.count(source.name) for source in (PAYMENTS, SESSION_FEED, TICKET_FEED)
    ] == [1, 1, 1]
