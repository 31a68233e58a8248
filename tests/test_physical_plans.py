"""Tests for physical plan properties that determine whether jobs scale to large tables."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from holdfast import Extract, frames
from holdfast.feeds import PAYMENT_FEED
from holdfast.operators.skew import join_lookup
from holdfast.plans.loading import classify_rows
from holdfast.plans.operations import run_night
from holdfast.queries.catalog import QUERIES
from holdfast.tables import CUSTOMERS, FACT_TABLES, PAYMENTS
from tests.builders import RUN

# Queries that return their whole computation as one lazy plan rather than a materialized result.
LAZY_QUERIES = """
    executive_dashboard headline_kpis risk_by_segment top_revenue_at_risk score_explanation
    rescore_with_new_weights time_weighted_score season_adjusted_inactivity risk_band_migration
    approx_signal_percentiles approx_active_customers approx_resolution_times
    approx_heavy_customers queue_review intervention_outcomes retention_offer_lift
    payment_failure_streaks dormancy_spells ticket_floods cohort_retention tenure_survival
    monthly_revenue_movement customer_history audit_coverage_gaps audit_activity_report
    quality_suite check_unique check_domains orphan_records repeated_payments late_arrivals
    historical_churn_outcomes rule_score_backtest score_threshold_curve queue_backlog_history
    late_fact_revisions churn_warning_time
""".split()


@pytest.fixture
def plan(spark, data_dir, session_settings, capsys):
    """Return a function that captures a query's physical plan with auto-broadcast disabled."""

    def explain(name):
        settings = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
        with session_settings(settings):
            QUERIES[name](spark, data_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_plan_has_no_python_udfs_cross_joins_or_collect_aggregates(plan, name):
    assert not re.search(
        "Python|Cartesian|NestedLoop|collect_list|collect_set", plan(name)
    )


def test_summary_shuffles_each_table_once_and_preaggregates_facts(plan):
    lines = plan("risk_summary").splitlines()
    shuffle_inputs = [
        child for line, child in zip(lines, lines[1:]) if "Exchange" in line
    ]
    assert len(shuffle_inputs) == 4
    assert sum("partial_" in child for child in shuffle_inputs) == 3


def test_dashboard_prunes_unused_columns(plan):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan("executive_dashboard"))
    assert sorted(re.findall(r"(\w+):", schema) for schema in schemas) == [
        ["customer_id"],
        ["customer_id"],
        ["customer_id", "activity_date"],
        ["customer_id", "amount", "payment_status"],
    ]


def test_date_range_uses_partition_pruning_and_predicate_pushdown(plan):
    plan_text = plan("transactions_between")
    assert re.search(
        r"PartitionFilters: \[.*month#\d+ >= 2026-01-01.*month#\d+ < 2026-04-01",
        plan_text,
    )
    assert "GreaterThanOrEqual(transaction_date,2026-01-01)" in plan_text


@pytest.mark.parametrize("name", ["check_not_null", "check_ranges", "check_types"])
def test_row_level_checks_need_no_shuffle(plan, name):
    assert "Exchange" not in plan(name)


def count_table_scans(plan_text):
    return Counter(
        re.findall(r"InMemoryFileIndex\S* paths\)\[\S*/(\w+)\.parquet\]", plan_text)
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name",
    [
        "queue_review",
        "intervention_outcomes",
        "late_fact_revisions",
        "historical_churn_outcomes",
    ],
)
def test_each_fact_table_is_scanned_once_even_with_hot_keys(plan, name):
    scan_counts = count_table_scans(plan(name))
    assert max(scan_counts[table.name] for table in FACT_TABLES) == 1


@pytest.mark.usefixtures("as_if_large")
def test_payment_load_scans_warehouse_tables_once(
    odd_warehouse, session_settings, capsys
):
    snapshot = odd_warehouse.snapshot()
    with session_settings({"spark.sql.maxMetadataStringLength": "1000"}):
        classify_rows(
            snapshot, PAYMENT_FEED, snapshot.read(PAYMENT_FEED.raw), RUN
        ).explain()
    scan_counts = count_table_scans(capsys.readouterr().out)
    assert scan_counts[PAYMENTS.name] == scan_counts[CUSTOMERS.name] == 1


def test_duplicate_payment_candidates_are_filtered_before_sorting(plan):
    above_join, below_join = plan("repeated_payments").split("BroadcastHashJoin")
    assert "Sort" in above_join and "Sort" not in below_join


@pytest.mark.parametrize(
    ("size", "join"), [(100, "BroadcastHashJoin"), (150_000, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_when_small(spark, tmp_path, capsys, size, join):
    ids = spark.range(size).selectExpr("md5(string(id)) AS customer_id")
    ids.write.parquet(f"{tmp_path}/ids")
    join_lookup(ids, spark.read.parquet(f"{tmp_path}/ids"), ["customer_id"]).explain()
    assert re.findall(r"\w+Join", capsys.readouterr().out) == [join]


def test_nightly_run_on_large_tables_broadcasts_only_bloom_filters(
    odd_warehouse, odd_dir, monkeypatch, capsys
):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **options):
        writer._df.explain()
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    monkeypatch.setattr(frames, "estimated_bytes", lambda df: 5_000_000)
    run_night(odd_warehouse, Extract(odd_warehouse.spark, odd_dir), RUN).explain()
    joins = re.findall(r"Broadcast\w+Join.*", capsys.readouterr().out)
    assert joins and [join for join in joins if "_word" not in join] == []
