"""Test that the nightly job can fail, stop, resume and rerun without data loss or duplicates."""

from dataclasses import replace
from decimal import Decimal

import pytest

from holdfast import Period, ScoreModel, Warehouse, labels
from holdfast.frames import from_records
from holdfast.operators.scoring import with_score
from holdfast.operators.signals import SIGNALS, Facts, summarize
from holdfast.plans import incremental, nightly
from holdfast.plans.backfill import SCORE_HISTORY, backfill_scores
from holdfast.plans.monitoring import stage_times
from holdfast.plans.queue import queue_escalations, queue_offers, read_queue
from holdfast.queries.catalog import QUERIES
from holdfast.sources.checked_write import ConstraintViolation
from holdfast.tables import (
    ACTIONS,
    CUSTOMERS,
    FEATURES,
    REVENUE_AT_RISK,
    RISK_SUMMARY,
    SESSIONS,
    STAGE_LOG,
    TICKETS,
)
from holdfast.views import create_views
from tests.builders import (
    RUN,
    days_ago,
    create_df,
    collect_sorted_rows,
    collect_sorted_values,
    write_table,
)
from tests.odd_tables import write_input_tables

OUTPUT_TABLES = (RISK_SUMMARY, FEATURES, REVENUE_AT_RISK, ACTIONS)


def collect_outputs(warehouse, tables=OUTPUT_TABLES):
    return [collect_sorted_rows(warehouse.read(table)) for table in tables]


def write_inputs_with_future_session(input_dir, days):
    sessions = [{"customer_id": "early", "activity_date": days_ago(-days)}]
    customers = [{"customer_id": "early"}, {"customer_id": "idle"}]
    return write_input_tables(input_dir, {CUSTOMERS: customers, SESSIONS: sessions})


def test_nightly_run_is_idempotent(odd_warehouse):
    existing_actions = collect_sorted_rows(odd_warehouse.read(ACTIONS))
    nightly.run_nightly(odd_warehouse, RUN)
    first_run_outputs = collect_outputs(odd_warehouse)
    queued_offers = collect_sorted_rows(nightly.latest_offers(odd_warehouse.snapshot()))
    assert queued_offers and first_run_outputs[-1] == existing_actions + queued_offers

    nightly.run_nightly(odd_warehouse, RUN)
    assert collect_outputs(odd_warehouse) == first_run_outputs
    assert nightly.latest_offers(odd_warehouse.snapshot()).isEmpty()
    log_entries = collect_sorted_rows(
        odd_warehouse.read(STAGE_LOG), "log_id", "query_name"
    )
    assert log_entries == list(enumerate([*nightly.STAGES] * 2, 1))


def test_resume_skips_only_stages_completed_with_same_config(odd_warehouse):
    stages = list(nightly.STAGES)
    assert nightly.run_nightly(odd_warehouse, RUN, stop_after=stages[1]) == stages[:2]
    assert nightly.run_nightly(odd_warehouse, RUN, resume=True) == stages[2:]
    assert nightly.run_nightly(odd_warehouse, RUN, resume=True) == []
    reweighted_run = replace(RUN, model=ScoreModel(inactivity_weight=Decimal(5)))
    assert nightly.run_nightly(odd_warehouse, reweighted_run, resume=True) == stages
    ids = collect_sorted_values(read_queue(odd_warehouse.snapshot()), "intervention_id")
    assert len(ids) == len(set(ids))


def test_negative_score_fails_run_and_preserves_previous_outputs(spark, tmp_path):
    input_dir = write_inputs_with_future_session(tmp_path, days=0)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), input_dir)
    nightly.run_nightly(warehouse, RUN)
    previous_outputs = collect_outputs(warehouse, OUTPUT_TABLES[1:])

    write_table(
        tmp_path, SESSIONS, [{"customer_id": "early", "activity_date": days_ago(-10)}]
    )
    with pytest.raises(ConstraintViolation, match="churn_risk_score"):
        nightly.run_nightly(warehouse, RUN)
    assert collect_outputs(warehouse, OUTPUT_TABLES[1:]) == previous_outputs
    assert collect_sorted_values(warehouse.read(RISK_SUMMARY), "inactivity_days") == [
        -10,
        999,
    ]
    assert warehouse.read(STAGE_LOG).count() == 5


@pytest.mark.parametrize("name", ["churn_features", "revenue_at_risk"])
def test_negative_score_is_rejected_even_if_probability_rounds_to_zero(
    spark, tmp_path, name
):
    with pytest.raises(ConstraintViolation):
        QUERIES[name](spark, write_inputs_with_future_session(tmp_path, days=1))


def create_high_risk_df(spark, customer_ids):
    signals = {"inactivity_days": 999, "failed_payments": 0, "support_ticket_count": 0}
    rows = [{"customer_id": customer_id, **signals} for customer_id in customer_ids]
    return with_score(create_df(spark, RISK_SUMMARY, rows), RUN.model)


def test_only_pending_and_open_actions_block_an_offer(spark, warehouse):
    statuses = [*labels.ACTION_STATUSES, "pending", None]
    existing_actions = [
        {"customer_id": str(status), "intervention_status": status}
        for status in statuses
    ]
    with warehouse.change() as txn:
        txn.append(ACTIONS.unchecked(), create_df(spark, ACTIONS, existing_actions))
        offers_df = queue_offers(
            txn, create_high_risk_df(spark, map(str, statuses)), RUN
        )
    unblocked_ids = ["CLOSED", "DISMISSED", "IN_PROGRESS", "None", "pending"]
    assert collect_sorted_values(offers_df, "customer_id") == unblocked_ids
    assert min(collect_sorted_values(offers_df, "intervention_id")) > len(
        existing_actions
    )


def test_concurrent_queue_writers_generate_unique_ids(spark, warehouse):
    customer_ids = [str(number) for number in range(200)]
    tickets = [
        {"customer_id": customer_id, "priority_level": "HIGH"}
        for customer_id in customer_ids
    ]
    with warehouse.change() as offers_txn, warehouse.change() as escalations_txn:
        queue_offers(offers_txn, create_high_risk_df(spark, customer_ids), RUN)
        queue_escalations(escalations_txn, create_df(spark, TICKETS, tickets))
    assert (
        len(
            set(
                collect_sorted_values(
                    read_queue(warehouse.snapshot()), "intervention_id"
                )
            )
        )
        == 400
    )


def test_sql_views_expose_tables_and_dashboard(spark, odd_warehouse):
    nightly.run_nightly(odd_warehouse, RUN)
    create_views(odd_warehouse.snapshot(), RUN)
    totals_df = spark.sql(
        """SELECT (SELECT sum(customer_count) FROM executive_churn_dashboard),
                  (SELECT count(*) FROM revenue_at_risk JOIN dim_customers USING (customer_id))"""
    )
    assert tuple(totals_df.first()) == (60, 60)


def test_stage_times_report_median_max_and_latest(spark):
    log_entries = [
        {
            "log_id": log_id,
            "query_name": "risk_summary",
            "execution_time_ms": elapsed_ms,
        }
        for log_id, elapsed_ms in enumerate([100, 900, 120, 110, 240])
    ]
    report_df = stage_times(from_records(spark, log_entries, STAGE_LOG.ddl)).drop(
        "latest_at"
    )
    assert collect_sorted_rows(report_df) == [("risk_summary", 5, 120, 900, 240, 2.0)]


def test_timing_report_covers_every_stage_of_every_run(spark, odd_dir):
    report = QUERIES["stage_timing_report"](spark, odd_dir, repeats=2).collect()
    assert {row.stage: row.runs for row in report} == dict.fromkeys(nightly.STAGES, 2)
    assert all(0 < row.median_ms <= row.worst_ms >= row.latest_ms for row in report)


def test_merge_load_is_order_independent_and_idempotent(odd_warehouse):
    snapshot = odd_warehouse.snapshot()
    loads = {
        load_id: Facts.read(snapshot).where(f"pmod(hash(*), 3) = {load_id}")
        for load_id in range(3)
    }
    merge_results = [
        incremental.merge_load(odd_warehouse, load_id, loads[load_id])
        for load_id in (2, 0, 2, 1, 0)
    ]
    assert merge_results == [True, True, False, True, False]
    summary_df = incremental.summary_from_totals(odd_warehouse.snapshot(), RUN)
    columns = ("customer_id", *SIGNALS)
    assert collect_sorted_rows(summary_df, *columns) == collect_sorted_rows(
        summarize(snapshot, RUN), *columns
    )
    assert not any("/fact_" in path for path in summary_df.inputFiles())


def test_backfill_rerun_overwrites_only_the_requested_date(odd_warehouse):
    quarter_rows = collect_sorted_rows(
        backfill_scores(odd_warehouse, Period.ending(RUN.as_of, 90), RUN.model)
    )
    rerun_period = Period(days_ago(30), days_ago(30))
    rerun_rows = collect_sorted_rows(
        backfill_scores(
            odd_warehouse, rerun_period, ScoreModel(ticket_weight=Decimal(1))
        )
    )

    unchanged_rows = [row for row in quarter_rows if row[1] != rerun_period.last]
    assert len(unchanged_rows) + len(rerun_rows) == len(quarter_rows)
    assert (
        collect_sorted_rows(odd_warehouse.read(SCORE_HISTORY))
        == sorted(unchanged_rows + rerun_rows)
        != quarter_rows
    )
