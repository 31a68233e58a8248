"""Streaming results match batch results regardless of arrival order, batching and failures."""

import os
import random
from dataclasses import replace
from datetime import datetime
from itertools import groupby
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from pyspark.errors import StreamingQueryException

from holdfast.feeds import PAYMENT_FEED, TICKET_FEED
from holdfast.operators.changes import ATTRIBUTE_COLUMNS
from holdfast.operators.scoring import score_customers
from holdfast.plans.queue import queue_escalations, queue_offers, with_escalated
from holdfast.plans.staging import REJECTED_LINES
from holdfast.queries import sql
from holdfast.streaming.catalog import STREAMS
from holdfast.streaming.payments import RETRY_ALERTS, open_retry_alerts
from holdfast.streaming.scores import LIVE_SCORES, current_scores
from holdfast.streaming.sessions import (
    DAILY_ENGAGEMENT,
    DORMANCY_ALERTS,
    read_daily_engagement,
    get_due_dormancy_alerts,
)
from holdfast.streaming.sink import Sink
from holdfast.streaming.tickets import TICKETS_WITHOUT_CUSTOMER
from holdfast.tables import (
    AUDIT_LOG,
    CUSTOMER_CHANGES,
    CUSTOMERS,
    ESCALATIONS,
    FACT_TABLES,
    FEED_LINES,
    PAYMENTS,
    RAW_TICKETS,
    SESSIONS,
    TICKETS,
)
from tests.builders import (
    RUN,
    days_ago,
    create_df,
    collect_sorted_rows,
    uid,
    write_table,
)
from tests.comparison import assert_matches_reference_sql, run_sql


@pytest.fixture
def endure(inbox, odd_rows, monkeypatch):
    """Run a stream over the edge-case tables in three shuffled batches, injecting two failures.

    The second batch fails after its rows are written but before they are published. The third
    fails after they are published but before Spark commits the checkpoint, so it is replayed.
    """

    def shuffle_and_split(rows):
        rows = random.Random(5).sample(rows, len(rows))
        return [rows[offset::3] for offset in range(3)]

    def run_with_failures(start_stream, warehouse, *tables, split=shuffle_and_split):
        sink = Sink(warehouse, compact_every=2)
        original_publish = warehouse._publish

        def fail_before_publish(*_):
            raise InterruptedError

        def fail_after_publish(*manifests):
            original_publish(*manifests)
            raise InterruptedError

        batches = {table: split(odd_rows[table]) for table in tables}
        for batch_index, failure in enumerate(
            [None, fail_before_publish, fail_after_publish]
        ):
            for table in tables:
                write_table(inbox.folder, table, batches[table][batch_index])
            if failure:
                with monkeypatch.context() as patch:
                    patch.setattr(warehouse, "_publish", failure)
                    with pytest.raises(
                        StreamingQueryException, match="InterruptedError"
                    ):
                        start_stream(inbox, sink, RUN).awaitTermination()
            start_stream(inbox, sink, RUN).awaitTermination()
        return warehouse.snapshot()

    return run_with_failures


def count(statement, condition, data_dir):
    _, rows = run_sql(f"FROM ({sql.statement(statement)}) WHERE {condition}", data_dir)
    return len(rows)


def test_escalations(endure, warehouse, odd_dir, odd_rows):
    snapshot = endure(STREAMS["escalations"], warehouse, TICKETS)
    escalations = snapshot.read(ESCALATIONS).drop(
        "created_at", "last_change_id", "status_changed_at"
    )
    reordered = escalations.selectExpr("support_sk", "* EXCEPT (support_sk)")
    assert_matches_reference_sql("stream_escalations", reordered, odd_dir)
    high_priority = [
        ticket for ticket in odd_rows[TICKETS] if ticket["priority_level"] == "HIGH"
    ]
    assert (
        snapshot.read(TICKETS_WITHOUT_CUSTOMER).count()
        == len(high_priority) - escalations.count()
        > 0
    )


def test_ticket_load(endure, odd_warehouse, odd_dir):
    def split_by_arrival_time(rows):
        def get_arrival_time(row):
            return row["created_at"] or datetime.max

        groups = [
            list(group)
            for _, group in groupby(
                sorted(rows, key=get_arrival_time), get_arrival_time
            )
        ]
        return [sum(batch, []) for batch in (groups[:8], groups[8:16], groups[16:])]

    last_key = odd_warehouse.snapshot().last_key(TICKETS)
    snapshot = endure(
        STREAMS["ticket-load"], odd_warehouse, RAW_TICKETS, split=split_by_arrival_time
    )
    loaded = with_escalated(
        snapshot.read(TICKETS).where(f"support_sk > {last_key}"), snapshot
    )
    columns = ("ticket_id", "customer_id", "ticket_date", "priority_level", "escalated")
    assert_matches_reference_sql(
        "stream_load_tickets", loaded.select(*columns), odd_dir
    )
    assert snapshot.read(ESCALATIONS).count() == count(
        "stream_load_tickets", "escalated", odd_dir
    )
    rejected_count = count("ticket_load_outcomes", "outcome <> 'loaded'", odd_dir)
    assert snapshot.read(TICKET_FEED.quarantine).count() == rejected_count


def test_rate_limited_out_of_order_backlog_matches_batch_ticket_load(
    inbox, odd_warehouse, odd_rows, odd_dir
):
    newest_first = sorted(
        odd_rows[RAW_TICKETS], key=lambda row: str(row["created_at"])
    )[::-1]
    for start in range(0, len(newest_first), 40):
        write_table(inbox.folder, RAW_TICKETS, newest_first[start : start + 40])
    last_key = odd_warehouse.snapshot().last_key(TICKETS)
    rate_limited_inbox = replace(inbox, files_per_batch=1)
    STREAMS["ticket-load"](
        rate_limited_inbox, Sink(odd_warehouse), RUN
    ).awaitTermination()
    snapshot = odd_warehouse.snapshot()
    loaded = with_escalated(
        snapshot.read(TICKETS).where(f"support_sk > {last_key}"), snapshot
    )
    columns = ("ticket_id", "customer_id", "ticket_date", "priority_level", "escalated")
    assert_matches_reference_sql(
        "stream_load_tickets", loaded.select(*columns), odd_dir
    )


def test_audit(endure, warehouse, odd_dir):
    audit_log = endure(STREAMS["audit"], warehouse, CUSTOMER_CHANGES).read(AUDIT_LOG)
    reordered = audit_log.selectExpr("change_seq", "* EXCEPT (change_seq)")
    assert_matches_reference_sql("stream_audit", reordered, odd_dir)


def test_dimension_updates(endure, odd_warehouse, odd_dir):
    customers = endure(STREAMS["dimension"], odd_warehouse, CUSTOMER_CHANGES).read(
        CUSTOMERS
    )
    columns = ("customer_id", *ATTRIBUTE_COLUMNS, "last_change_seq")
    assert_matches_reference_sql(
        "stream_customer_changes", customers.select(*columns), odd_dir
    )


def test_payment_files(endure, warehouse, odd_dir):
    snapshot = endure(STREAMS["payment-files"], warehouse, FEED_LINES)
    assert_matches_reference_sql(
        "stream_payment_files", snapshot.read(PAYMENT_FEED.staging), odd_dir
    )
    rejected_count = count(
        "inspected_lines", "feed = 'raw_transactions' AND fault <> 'skipped'", odd_dir
    )
    assert snapshot.read(REJECTED_LINES).count() == rejected_count


def test_retry_alerts(endure, odd_warehouse, odd_dir):
    alerts = open_retry_alerts(endure(STREAMS["retry-alerts"], odd_warehouse, PAYMENTS))
    assert_matches_reference_sql("stream_payment_retry_alerts", alerts, odd_dir)


def test_retry_alert_opens_on_second_failure_and_closes_on_offer(
    spark, inbox, warehouse
):
    def ingest_failed_payment(age_days):
        payment = {"customer_id": "a", "payment_status": "FAILED"}
        write_table(
            inbox.folder,
            PAYMENTS,
            [{"transaction_date": days_ago(age_days), **payment}],
        )
        STREAMS["retry-alerts"](inbox, Sink(warehouse), RUN).awaitTermination()
        return collect_sorted_rows(open_retry_alerts(warehouse.snapshot()))

    with warehouse.change() as change:
        change.append(CUSTOMERS, create_df(spark, CUSTOMERS, [{"customer_id": "a"}]))
    assert ingest_failed_payment(5) == []
    assert ingest_failed_payment(3) == [("a", 2, days_ago(3), 0)]
    assert ingest_failed_payment(9) == [("a", 3, days_ago(5), 0)]
    assert ingest_failed_payment(9) == [("a", 4, days_ago(9), 0)]
    with warehouse.change() as change:
        queue_offers(change, score_customers(change, RUN), RUN)
    assert open_retry_alerts(warehouse.snapshot()).isEmpty()


def test_scores(endure, odd_warehouse, odd_dir, inbox):
    snapshot = endure(STREAMS["scores"], odd_warehouse, *FACT_TABLES)
    assert_matches_reference_sql(
        "stream_risk_scores", current_scores(snapshot, RUN), odd_dir
    )

    # The state must also survive the replay, which can only be verified by running another batch.
    before = collect_sorted_rows(
        current_scores(snapshot, RUN), "customer_id", "support_ticket_count"
    )
    write_table(
        inbox.folder,
        TICKETS,
        [{"customer_id": customer_id} for customer_id, _ in before],
    )
    STREAMS["scores"](inbox, Sink(odd_warehouse), RUN).awaitTermination()
    after = current_scores(odd_warehouse.snapshot(), RUN)
    expected = [(customer_id, ticket_count + 1) for customer_id, ticket_count in before]
    assert collect_sorted_rows(after, "customer_id", "support_ticket_count") == expected


def test_dormancy_alerts(endure, warehouse, odd_dir):
    alerts = get_due_dormancy_alerts(
        endure(STREAMS["dormancy-alerts"], warehouse, SESSIONS), RUN.as_of
    )
    assert_matches_reference_sql("stream_dormancy_alerts", alerts, odd_dir)


def test_daily_engagement(endure, warehouse, odd_dir):
    metrics = read_daily_engagement(endure(STREAMS["engagement"], warehouse, SESSIONS))
    assert_matches_reference_sql("stream_daily_engagement", metrics, odd_dir)


def test_dormancy_alert_fires_without_new_events_and_late_session_retracts_it(
    inbox, warehouse
):
    def ingest_session(age_days):
        write_table(
            inbox.folder,
            SESSIONS,
            [{"customer_id": "a", "activity_date": days_ago(age_days)}],
        )
        STREAMS["dormancy-alerts"](inbox, Sink(warehouse), RUN).awaitTermination()

    def collect_alerts(as_of):
        return collect_sorted_rows(
            get_due_dormancy_alerts(warehouse.snapshot(), as_of),
            "alert_date",
            "sessions_in_run",
        )

    ingest_session(40)
    assert collect_alerts(days_ago(11)) == []
    assert collect_alerts(days_ago(10)) == [(days_ago(10), 1)]
    ingest_session(10)
    assert collect_alerts(days_ago(0)) == []
    assert collect_alerts(days_ago(-20)) == [(days_ago(-20), 2)]


def test_running_stream_picks_up_new_files(inbox, warehouse):
    ticket = {"customer_id": "a", "priority_level": "HIGH"}
    query = STREAMS["escalations"](
        inbox, Sink(warehouse, interval="100 milliseconds"), RUN
    )
    try:
        for key in (1, 2):
            write_table(inbox.folder, TICKETS, [{"support_sk": key, **ticket}])
            query.processAllAvailable()
            assert warehouse.read(ESCALATIONS).count() == key
    finally:
        query.stop()


def test_backlog_is_processed_in_batches_and_old_files_are_not_skipped(
    inbox, warehouse
):
    def write_ticket(key):
        ticket = {"support_sk": key, "customer_id": "a", "priority_level": "HIGH"}
        return write_table(inbox.folder, TICKETS, [ticket])

    def process_backlog():
        rate_limited_inbox = replace(inbox, files_per_batch=1)
        STREAMS["escalations"](
            rate_limited_inbox, Sink(warehouse), RUN
        ).awaitTermination()
        return warehouse.snapshot().mark("stream/escalations")["batch"] + 1

    write_ticket(1)
    write_ticket(2)
    assert process_backlog() == 2
    os.utime(write_ticket(3), (10**9, 10**9))
    assert process_backlog() == warehouse.read(ESCALATIONS).count() == 3


def test_batch_is_retried_after_concurrent_write_conflict(spark, inbox, warehouse):
    ticket = {"customer_id": "a", "priority_level": "HIGH"}
    write_table(inbox.folder, TICKETS, [{"support_sk": 1, **ticket}])

    def escalate_with_conflict(change, tickets, _):
        queue_escalations(change, tickets)
        if not warehouse.snapshot().has(ESCALATIONS):
            with warehouse.change() as concurrent_change:
                queue_escalations(
                    concurrent_change,
                    create_df(spark, TICKETS, [{"support_sk": 2, **ticket}]),
                )

    Sink(warehouse).start(
        "overtaken", inbox.stream(TICKETS), escalate_with_conflict
    ).awaitTermination()
    queued = collect_sorted_rows(
        warehouse.read(ESCALATIONS), "intervention_id", "support_sk"
    )
    assert [ticket_key for _, ticket_key in queued] == [2, 1]


def test_stream_fails_on_checkpoint_mismatch(inbox, warehouse):
    with warehouse.change() as change:
        change.set_mark("stream/escalations", {"query": "an earlier one", "batch": 7})
    write_table(inbox.folder, TICKETS, [{"customer_id": "a", "priority_level": "HIGH"}])
    with pytest.raises(StreamingQueryException, match="checkpoint"):
        STREAMS["escalations"](inbox, Sink(warehouse), RUN).awaitTermination()


@pytest.mark.parametrize(
    ("stream", "source", "stored"),
    [
        ("dimension", CUSTOMER_CHANGES, CUSTOMERS),
        ("ticket-load", RAW_TICKETS, TICKETS),
        ("retry-alerts", PAYMENTS, RETRY_ALERTS),
        ("scores", SESSIONS, LIVE_SCORES),
        ("dormancy-alerts", SESSIONS, DORMANCY_ALERTS),
        ("engagement", SESSIONS, DAILY_ENGAGEMENT),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_single_row_batch_reads_only_one_partition(
    inbox, warehouse, stream, source, stored
):
    def ingest_batch(change_seq, *seeds):
        defaults = {
            "operation_type": "INSERT",
            "payment_status": "FAILED",
            "change_seq": change_seq,
        }
        factories = {"string": uid, "date": days_ago}
        generated_fields = [
            field for field in source.fields if field.is_uuid or field.type == "date"
        ]
        constants = {
            name: value for name, value in defaults.items() if name in source.columns
        }
        rows = [
            {field.name: factories[field.type](n) for field in generated_fields}
            | constants
            for n in seeds
        ]
        write_table(inbox.folder, source, rows)
        STREAMS[stream](inbox, Sink(warehouse), RUN).awaitTermination()
        return {
            Path(unquote(urlparse(file).path))
            for file in warehouse.read(stored).inputFiles()
        }

    (target_partition,) = {file.parent.name for file in ingest_batch(1, 0, 0)}
    files = ingest_batch(2, *range(1, 900), *range(1, 900))
    other_partition_files = {
        file for file in files if file.parent.name != target_partition
    }
    assert len(other_partition_files) >= 29
    for file in other_partition_files:
        # Deliberately corrupt the file so that the batch fails if it opens it.
        file.write_bytes(b"not Parquet")
    assert other_partition_files < ingest_batch(3, 0)
