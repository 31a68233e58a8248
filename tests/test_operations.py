"""Integration tests that run several jobs in sequence against the same warehouse."""

import json
from datetime import date, datetime
from pathlib import Path

import duckdb
import pytest

from holdfast import Extract, Warehouse
from holdfast.feeds import FEEDS, PAYMENT_FEED
from holdfast.plans import dashboard, gate, loading, operations
from holdfast.plans.nightly import latest_offers, run_nightly
from holdfast.plans.payments import store_by_month
from holdfast.plans.queue import queue_escalations, read_queue
from holdfast.plans.statuses import REJECTED_STATUS_CHANGES, update_statuses
from holdfast.queries import sql
from holdfast.queries.catalog import QUERIES
from holdfast.sources.checked_write import DuplicateKeyError
from holdfast.streaming.catalog import STREAMS
from holdfast.streaming.payments import open_retry_alerts
from holdfast.streaming.scores import current_scores
from holdfast.streaming.sink import Sink
from holdfast.tables import (
    ACTION_COLUMNS,
    ACTIONS,
    AUDIT_LOG,
    CUSTOMER_CHANGES,
    CUSTOMERS,
    ESCALATIONS,
    FACT_TABLES,
    FEATURES,
    PAYMENTS,
    RAW_PAYMENTS,
    STATUS_CHANGES,
    TICKETS,
)
from tests.builders import (
    RUN,
    days_ago,
    create_df,
    collect_sorted_rows,
    uid,
    collect_sorted_values,
    write_table,
)
from tests.comparison import assert_same_rows
from tests.odd_tables import INPUT_TABLES

LOAD_STATEMENTS = [
    f"{kind}_load_outcomes" for kind in ("customer", "payment", "session", "ticket")
]
# Prefixes of queries that process input file by file and therefore need a directory of files.
FILE_BASED_PREFIXES = (
    "stream_",
    "load_",
    "warehouse_",
    "unified_",
    "upsert_",
    "replay_",
    "nightly_op",
)


def run_nightly_reference_sql(data_dir):
    """Simulate three nightly runs on mutable DuckDB tables using each job's reference SQL."""
    conn = duckdb.connect()
    for table in INPUT_TABLES:
        path = Path(data_dir, f"{table.name}.parquet")
        files = f"{path}/*.parquet" if path.is_dir() else path
        conn.sql(f"CREATE VIEW given_{table.name} AS FROM '{files}'")
        conn.sql(f"CREATE TABLE {table.name} AS FROM given_{table.name}")
    timestamp_exprs = {
        feed.name: "ifnull(created_at, '9000-01-01')" for feed in FEEDS
    } | {CUSTOMER_CHANGES.name: "min(changed_at) OVER (ORDER BY change_seq DESC)"}
    cutoffs = ["0001-01-01", "2026-06-11", "2026-06-21", "9999-01-01"]
    results = []
    for day, since, until in zip(
        ["2026-06-30", "2026-07-01", "2026-07-02"], cutoffs, cutoffs[1:]
    ):
        for name, timestamp_expr in timestamp_exprs.items():
            conn.sql(f"""CREATE OR REPLACE TABLE {name} AS SELECT * EXCLUDE (timed)
                    FROM (SELECT *, {timestamp_expr} AS timed FROM given_{name})
                    WHERE timed >= '{since}' AND timed < '{until}'""")
        conn.sql(f"""CREATE OR REPLACE TABLE dim_customers AS
                SELECT * EXCLUDE (last_change_seq), NULL::TIMESTAMP AS created_at
                FROM ({sql.statement("stream_customer_changes")})""")
        for feed, statement in zip(FEEDS, LOAD_STATEMENTS):
            loaded_sql = f"FROM ({sql.statement(statement)}) WHERE outcome = 'loaded'"
            conn.sql(f"CREATE OR REPLACE TABLE loaded AS {loaded_sql}")
            columns = ", ".join(feed.raw.columns)
            conn.sql(
                f"INSERT INTO {feed.target.name} BY NAME SELECT {columns} FROM loaded"
            )
        scored_sql, offers_sql = (
            sql.statement(name).replace("2026-06-30", day)
            for name in ("scored_customers", "new_offers")
        )
        results += conn.sql(
            f"""INSERT INTO retention_interventions BY NAME
                SELECT customer_id, 'OPEN' AS intervention_status FROM loaded WHERE escalated;
                CREATE OR REPLACE TABLE intervention_status_changes AS
                FROM given_intervention_status_changes WHERE received_at < '{until}';
                UPDATE retention_interventions queue
                SET intervention_status = new.intervention_status
                FROM ({sql.statement("update_action_statuses")}) new
                WHERE new.intervention_id = queue.intervention_id;
                CREATE OR REPLACE TABLE offers AS {offers_sql};
                INSERT INTO retention_interventions BY NAME FROM offers;
                SELECT DATE '{day}', customer_id, score,
                       (SELECT count(*) FROM loaded
                        WHERE escalated AND customer_id = s.customer_id),
                       intervention_type,
                       (SELECT count(*) FROM ({sql.statement("active_interventions")})
                        WHERE customer_id = s.customer_id)
                FROM ({scored_sql}) s LEFT JOIN offers USING (customer_id)"""
        ).fetchall()
    return results


def test_three_nightly_runs_match_reference_sql(spark, data_dir):
    result_df = QUERIES["nightly_operations"](spark, data_dir)
    assert_same_rows(
        list(map(tuple, result_df.collect())), run_nightly_reference_sql(data_dir)
    )


def test_nightly_run_recovers_from_failure_and_is_idempotent(
    odd_warehouse, odd_dir, monkeypatch
):
    def run_and_collect():
        extract = Extract(odd_warehouse.spark, odd_dir)
        report = operations.run_night(
            odd_warehouse, extract, RUN, datetime(2026, 6, 11)
        )
        tables = (
            CUSTOMERS,
            *FACT_TABLES,
            AUDIT_LOG,
            ACTIONS,
            ESCALATIONS,
            REJECTED_STATUS_CHANGES,
        )
        stored_rows = [
            collect_sorted_rows(odd_warehouse.read(t))
            for t in (*tables, *(f.quarantine for f in FEEDS))
        ]
        return collect_sorted_rows(report), stored_rows

    def interrupt(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(operations, "update_statuses", interrupt)
        run_and_collect()
    report, stored_rows = run_and_collect()
    assert_same_rows(
        report,
        [row for row in run_nightly_reference_sql(odd_dir) if row[0] == RUN.as_of],
    )
    assert run_and_collect() == (report, stored_rows)


def test_streamed_insert_delete_and_key_update_reach_all_jobs(spark, warehouse, inbox):
    with warehouse.change() as txn:
        txn.append(
            CUSTOMERS,
            create_df(spark, CUSTOMERS, [{"customer_id": uid(n)} for n in (1, 2)]),
        )
    cdc_events = [
        ("INSERT", None, uid(3)),
        ("DELETE", uid(1), None),
        ("UPDATE", uid(2), uid(4)),
    ]
    for seq, values in enumerate(cdc_events):
        row = dict(zip(("operation_type", "old_customer_id", "customer_id"), values))
        write_table(inbox.folder, CUSTOMER_CHANGES, [{"change_seq": seq, **row}])
        STREAMS["dimension"](inbox, Sink(warehouse), RUN).awaitTermination()
    failure_fields = {"transaction_date": days_ago(1), "payment_status": "FAILED"}
    failed_payments = [
        {"transaction_id": uid(n), "customer_id": uid(n // 2), **failure_fields}
        for n in range(10)
    ]
    for table in (RAW_PAYMENTS, PAYMENTS):
        write_table(inbox.folder, table, failed_payments)

    loading.load_feed(warehouse, inbox, PAYMENT_FEED, RUN)
    for stream in ("retry-alerts", "scores"):
        STREAMS[stream](inbox, Sink(warehouse), RUN).awaitTermination()
    alerts = open_retry_alerts(warehouse.snapshot())
    run_nightly(warehouse, RUN)
    snapshot = warehouse.snapshot()
    customers = gate.get_stored_run_inputs(snapshot, RUN).customers
    scores = current_scores(snapshot, RUN)
    for df in (
        snapshot.read(PAYMENTS),
        alerts,
        scores,
        latest_offers(snapshot),
        customers,
    ):
        assert set(collect_sorted_values(df, "customer_id")) == {uid(3), uid(4)}


def test_customers_with_closed_or_dismissed_actions_get_new_offers(spark, warehouse):
    ticket = {"customer_id": "a", "priority_level": "HIGH"}
    with warehouse.change() as txn:
        txn.append(
            CUSTOMERS,
            create_df(
                spark,
                CUSTOMERS,
                [{"customer_id": customer_id} for customer_id in "abc"],
            ),
        )
        queue_escalations(txn, create_df(spark, TICKETS, [ticket]))
    run_nightly(warehouse, RUN)
    queue_before = read_queue(warehouse.snapshot())
    action_ids = dict(
        collect_sorted_rows(queue_before, "customer_id", "intervention_id")
    )

    def apply_status_changes(*changes):
        rows = [
            dict(
                zip(
                    STATUS_CHANGES.columns,
                    (change_id, action_id, status, "staff", datetime(2026, 7, day)),
                )
            )
            for change_id, action_id, status, day in changes
        ]
        update_statuses(warehouse, create_df(spark, STATUS_CHANGES, rows))

    for _ in range(2):
        apply_status_changes(
            (1, action_ids["a"], "CLOSED", 5),
            (2, action_ids["b"], "DISMISSED", 5),
            (3, -1, "OPEN", 5),
        )
        apply_status_changes(
            (4, action_ids["a"], "OPEN", 4), *[(5, action_ids["c"], "closed", 6)] * 2
        )
    queue_after = read_queue(warehouse.snapshot())
    assert collect_sorted_values(queue_after, "intervention_status") == [
        "CLOSED",
        "DISMISSED",
        "PENDING",
    ]
    other_columns = [name for name in ACTION_COLUMNS if name != "intervention_status"]
    assert collect_sorted_rows(queue_after, *other_columns) == collect_sorted_rows(
        queue_before, *other_columns
    )
    rejected_rows = collect_sorted_rows(
        warehouse.read(REJECTED_STATUS_CHANGES), "change_id", "outcome"
    )
    assert rejected_rows == [(3, "unknown_action"), (5, "unknown_status")]
    run_nightly(warehouse, RUN)
    assert collect_sorted_values(
        latest_offers(warehouse.snapshot()), "customer_id"
    ) == ["a", "b"]


def test_duplicate_customer_fails_nightly_job_before_writing_features(
    spark, inbox, tmp_path
):
    for table in (CUSTOMERS, *FACT_TABLES):
        write_table(inbox.folder, table, [{"customer_id": "a"}] * 2)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), inbox.folder)
    with pytest.raises(DuplicateKeyError, match="customer_risk_summary.*customer_id"):
        run_nightly(warehouse, RUN)
    assert not warehouse.snapshot().has(FEATURES)


def test_resumed_run_refreshes_dashboard_for_other_sessions(
    spark, warehouse, monkeypatch
):
    def interrupt(_):
        raise InterruptedError

    def read_customer_counts():
        return collect_sorted_values(
            spark.newSession().table("lasting_dashboard"), "customer_count"
        )

    dashboard.set_up_dashboard(warehouse, "lasting_dashboard")
    with warehouse.change() as txn:
        txn.append(CUSTOMERS, create_df(spark, CUSTOMERS, [{"customer_id": "a"}]))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(dashboard, "announce", interrupt)
        run_nightly(warehouse, RUN)
    assert read_customer_counts() == []
    run_nightly(warehouse, RUN, resume=True)
    assert read_customer_counts() == [1]
    latest_file = max(
        Path(dashboard.dashboard_folder(warehouse).removeprefix("file:")).glob("*.json")
    )
    assert [
        band["risk_level"] for band in json.loads(latest_file.read_text())["bands"]
    ] == ["HIGH RISK"]


@pytest.fixture(scope="module")
def self_contained(spark, tmp_path_factory, odd_dir):
    """Return a warehouse that stores all edge-case tables and has no source directory."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("stored")))
    with warehouse.change() as txn:
        for table in INPUT_TABLES:
            txn.replace(table.unchecked(), Extract(spark, odd_dir).read(table))
    return warehouse


def test_orphan_escalation_is_reported(spark, warehouse):
    ticket = {"customer_id": "nobody", "priority_level": "HIGH"}
    with warehouse.change() as txn:
        queue_escalations(txn, create_df(spark, TICKETS, [ticket]))
    orphans = QUERIES["orphan_records"](spark, warehouse.root)
    assert collect_sorted_rows(orphans, "table_name", "customer_id") == [
        (ACTIONS.name, "nobody")
    ]


def test_quarter_query_scans_three_monthly_partitions_in_place(spark, odd_warehouse):
    store_by_month(odd_warehouse)
    quarter_df = QUERIES["transactions_between"](spark, odd_warehouse.root)
    assert set(quarter_df.inputFiles()) == set(
        odd_warehouse.read(PAYMENTS).inputFiles()
    )
    assert {row.transaction_month for row in quarter_df.collect()} == {
        date(2026, month, 1) for month in (1, 2, 3)
    }
    scan = quarter_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numPartitions").value() == 3
