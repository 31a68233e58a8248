"""Test that loads account for every input row and are resumable and idempotent."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from holdfast import Extract, Warehouse
from holdfast.feeds import CUSTOMER_FEED, FEEDS, PAYMENT_FEED, TICKET_FEED
from holdfast.operators.constraints import with_defaults
from holdfast.plans import loading
from holdfast.plans.end_to_end import load_and_score
from holdfast.plans.payments import (
    MISDATED_PAYMENTS,
    add_months,
    added_months,
    restate_payments,
    store_by_month,
)
from holdfast.plans.replay import replay_quarantine
from holdfast.plans.tickets import upsert_tickets
from holdfast.tables import (
    ACTIONS,
    AUDIT_LOG,
    CUSTOMERS,
    ESCALATIONS,
    PAYMENTS,
    RAW_PAYMENTS,
    TICKETS,
)
from tests.builders import (
    RUN,
    create_df,
    collect_sorted_rows,
    uid,
    collect_sorted_values,
    write_table,
)
from tests.odd_tables import write_input_tables

APPENDED_TABLES = (*(feed.target for feed in FEEDS), AUDIT_LOG, ESCALATIONS, ACTIONS)
WRITTEN_TABLES = (*APPENDED_TABLES, *(feed.quarantine for feed in FEEDS))


@pytest.fixture
def feeds(spark, odd_dir):
    return Extract(spark, odd_dir)


@pytest.fixture
def resent_feeds(spark, tmp_path, odd_rows):
    """Return an extract with the same rows as `feeds`, redelivered in different files."""
    return Extract(spark, write_input_tables(tmp_path / "resent", odd_rows))


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory, odd_dir):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("loaded")), odd_dir)
    return warehouse, loading.load_warehouse(warehouse, Extract(spark, odd_dir), RUN)


def collect_table_rows(warehouse, tables=WRITTEN_TABLES):
    return {table.name: collect_sorted_rows(warehouse.read(table)) for table in tables}


def make_payment(payment_number, payment_date, **overrides):
    return {
        "transaction_id": uid(payment_number),
        "customer_id": uid(1),
        "transaction_date": payment_date,
        **overrides,
    }


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_every_row_is_appended_or_quarantined(loaded, feeds, feed):
    warehouse, _ = loaded
    before = collect_sorted_rows(feeds.read(feed.target))
    after = collect_sorted_rows(warehouse.read(feed.target))
    assert len(after) > len(before) and after[: len(before)] == before
    assert len({row[0] for row in after}) == len(after)
    quarantined_count = (
        warehouse.read(feed.quarantine).where("outcome IS NOT NULL").count()
    )
    assert len(after) - len(before) + quarantined_count == feeds.read(feed.raw).count()


def test_each_new_customer_gets_an_audit_entry(loaded, feeds):
    warehouse, loads = loaded
    new_customers_df = warehouse.read(CUSTOMERS).where(
        loads[CUSTOMER_FEED].added("customer_sk")
    )
    new_entries_df = warehouse.read(AUDIT_LOG).exceptAll(feeds.read(AUDIT_LOG))
    assert collect_sorted_rows(
        new_entries_df, "record_reference", "operation_type", "table_name", "changed_at"
    ) == [
        (customer_id, "INSERT", "dim_customers", RUN.time)
        for customer_id in collect_sorted_values(new_customers_df, "customer_id")
    ]


def test_each_new_high_priority_ticket_gets_an_escalation(loaded):
    warehouse, loads = loaded
    new_tickets_df = warehouse.read(TICKETS).where(
        loads[TICKET_FEED].added("support_sk")
    )
    high_priority = collect_sorted_rows(
        new_tickets_df.where("priority_level = 'HIGH'"), "support_sk", "ticket_date"
    )
    assert high_priority and collect_sorted_rows(
        warehouse.read(ESCALATIONS), "support_sk", "generated_reason"
    ) == [
        (key, ticket_date and f"High-priority support ticket detected on {ticket_date}")
        for key, ticket_date in high_priority
    ]


def test_resumed_load_matches_uninterrupted_load(
    loaded, odd_warehouse, feeds, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(loading, "queue_escalations", raise_interrupted)
        loading.load_warehouse(odd_warehouse, feeds, RUN)
    assert collect_sorted_rows(odd_warehouse.read(TICKETS)) == collect_sorted_rows(
        feeds.read(TICKETS)
    )

    loading.load_warehouse(odd_warehouse, feeds, RUN)
    assert collect_table_rows(odd_warehouse) == collect_table_rows(loaded[0])


def test_load_and_score_is_idempotent(odd_warehouse, feeds, resent_feeds):
    load_and_score(odd_warehouse, feeds, RUN)
    first_run_rows = collect_table_rows(odd_warehouse)
    load_and_score(odd_warehouse, feeds, RUN)
    assert collect_table_rows(odd_warehouse) == first_run_rows
    load_and_score(odd_warehouse, resent_feeds, RUN)
    assert (
        collect_table_rows(odd_warehouse, APPENDED_TABLES).items()
        <= first_run_rows.items()
    )


def test_defaults_fill_omitted_columns_but_not_explicit_nulls(spark):
    explicit_nulls_df = create_df(spark, CUSTOMERS, [{"customer_id": uid(1)}])
    omitted_columns_df = explicit_nulls_df.select("customer_id")
    columns = ("customer_status", "created_at", "age")
    assert collect_sorted_rows(
        with_defaults(explicit_nulls_df, CUSTOMERS, RUN.time), *columns
    ) == [(None, None, None)]
    filled_rows = collect_sorted_rows(
        with_defaults(omitted_columns_df, CUSTOMERS, RUN.time), *columns
    )
    assert filled_rows == [("ACTIVE", RUN.time, None)]


def test_delivery_with_one_invalid_row_is_fully_rejected(spark, tmp_path, warehouse):
    valid_delivery_ts = datetime(2026, 6, 1)
    invalid_delivery_ts = datetime(2026, 6, 2)
    rows = [
        *[
            make_payment(
                1,
                date(2024, 1, 1),
                created_at=valid_delivery_ts,
                transaction_id=uid(1).upper(),
            )
        ]
        * 2,
        make_payment(2, date(2027, 12, 31), created_at=invalid_delivery_ts),
        make_payment(3, date(2028, 1, 1), created_at=invalid_delivery_ts),
    ]
    write_table(tmp_path, RAW_PAYMENTS, rows)
    for _ in range(2):
        loading.load_deliveries(warehouse, Extract(spark, str(tmp_path)), RUN)
    payments_df = warehouse.read(PAYMENTS)
    assert collect_sorted_values(payments_df, "transaction_id") == [uid(1), uid(1)]
    assert len(set(collect_sorted_values(payments_df, "transaction_sk"))) == 2
    quarantined_rows = collect_sorted_rows(
        warehouse.read(PAYMENT_FEED.quarantine), "transaction_id", "outcome"
    )
    assert quarantined_rows == [
        (uid(2), "delivery_refused"),
        (uid(3), "out_of_calendar"),
    ]


def test_store_by_month_quarantines_out_of_range_dates_once(spark, tmp_path):
    dates = [date(2023, 12, 31), date(2024, 1, 1), date(2027, 12, 31), date(2028, 1, 1)]
    write_table(tmp_path, PAYMENTS, [make_payment(1, day) for day in dates])
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), str(tmp_path))
    for _ in range(2):
        payments_df = store_by_month(warehouse, RUN.calendar)
    assert collect_sorted_values(payments_df, "transaction_date") == dates[1:3]
    partition_dirs = sorted(path.split("/")[-2] for path in payments_df.inputFiles())
    assert partition_dirs == [
        "transaction_month=2024-01-01",
        "transaction_month=2027-12-01",
    ]
    assert (
        collect_sorted_values(warehouse.read(MISDATED_PAYMENTS), "transaction_date")
        == dates[::3]
    )


def test_restate_payments_rewrites_only_changed_partitions(spark, warehouse):
    payments = [
        make_payment(month, date(2026, month, 9), amount=Decimal(10))
        for month in (1, 2, 3)
    ]
    payments.append(make_payment(9, date(2026, 2, 20), amount=Decimal(10)))
    with warehouse.change() as txn:
        before_df = txn.replace(PAYMENTS, create_df(spark, PAYMENTS, payments))
    resent_df = create_df(
        spark, RAW_PAYMENTS, [payments[0], {**payments[1], "amount": Decimal(25)}]
    )

    assert collect_sorted_rows(
        restate_payments(warehouse, resent_df), "old_amount", "new_amount"
    ) == [(10, 25)]
    after_df = warehouse.read(PAYMENTS)
    assert collect_sorted_rows(after_df, "transaction_sk", "amount") == [
        (1, 10),
        (2, 25),
        (3, 10),
        (4, 10),
    ]
    rewritten_files = set(before_df.inputFiles()) ^ set(after_df.inputFiles())
    assert {path.split("/")[-2] for path in rewritten_files} == {
        "transaction_month=2026-02-01"
    }

    assert restate_payments(warehouse, resent_df).isEmpty()
    assert set(warehouse.read(PAYMENTS).inputFiles()) == set(after_df.inputFiles())


def test_upsert_preserves_existing_keys_and_escalates_once(
    odd_warehouse, feeds, resent_feeds
):
    merged_df = upsert_tickets(odd_warehouse, feeds, RUN)
    immutable_columns = (
        "support_sk",
        "ticket_id",
        "customer_id",
        "issue_category",
        "created_at",
    )
    assert collect_sorted_rows(
        merged_df.where("action != 'inserted'"), *immutable_columns
    ) == collect_sorted_rows(feeds.read(TICKETS), *immutable_columns)
    assert max(Counter(collect_sorted_values(merged_df, "support_sk")).values()) == 1
    escalated_keys = collect_sorted_values(merged_df.where("escalated"), "support_sk")
    assert (
        escalated_keys
        and collect_sorted_values(odd_warehouse.read(ESCALATIONS), "support_sk")
        == escalated_keys
    )
    rejection_reasons = collect_sorted_values(
        odd_warehouse.read(TICKET_FEED.quarantine), "outcome"
    )
    assert set(rejection_reasons) == {"missing_value", "bad_type"}

    first_run_rows = collect_table_rows(odd_warehouse)
    upsert_tickets(odd_warehouse, feeds, RUN)
    assert collect_table_rows(odd_warehouse) == first_run_rows
    rerun_df = upsert_tickets(odd_warehouse, resent_feeds, RUN)
    assert set(collect_sorted_values(rerun_df, "action")) == {"unchanged"}
    assert (
        collect_table_rows(odd_warehouse, APPENDED_TABLES).items()
        <= first_run_rows.items()
    )


@pytest.fixture
def one_customer(spark, warehouse):
    with warehouse.change() as txn:
        txn.append(CUSTOMERS, create_df(spark, CUSTOMERS, [{"customer_id": uid(1)}]))
    return warehouse


def load_by_row(warehouse, files, run):
    return loading.load_feed(warehouse, files, PAYMENT_FEED, run)


@pytest.mark.parametrize("load", [load_by_row, loading.load_deliveries])
def test_incremental_load_skips_processed_files(one_customer, inbox, load):
    for number in (1, 2):
        undated_payment = make_payment(
            10 + number, None, created_at=datetime(2026, 6, number)
        )
        write_table(
            inbox.folder,
            RAW_PAYMENTS,
            [make_payment(number, date(2026, 6, 1)), undated_payment],
        )
        load_result = load(one_customer, inbox, RUN)
        assert load(one_customer, inbox, RUN) == load_result
    assert collect_sorted_values(one_customer.read(PAYMENTS), "transaction_id") == [
        uid(1),
        uid(2),
    ]
    quarantined_df = one_customer.read(PAYMENT_FEED.quarantine)
    assert collect_sorted_values(quarantined_df, "transaction_id") == [uid(11), uid(12)]


def test_alternating_payment_loaders_store_each_valid_row_once(one_customer, inbox):
    write_table(
        inbox.folder,
        RAW_PAYMENTS,
        [make_payment(1, date(2026, 6, 1)), make_payment(2, None)],
    )
    loading.load_deliveries(one_customer, inbox, RUN)
    write_table(inbox.folder, RAW_PAYMENTS, [make_payment(3, date(2026, 6, 1))])
    outcomes_df = load_by_row(one_customer, inbox, RUN).outcomes(
        one_customer.snapshot()
    )
    assert collect_sorted_values(outcomes_df, "outcome") == [
        "loaded",
        "loaded",
        "missing_value",
    ]
    loading.load_deliveries(one_customer, inbox, RUN)
    assert collect_sorted_values(one_customer.read(PAYMENTS), "transaction_id") == [
        uid(1),
        uid(3),
    ]


def test_overwritten_file_is_reloaded_and_metadata_stays_bounded(
    one_customer, inbox, tmp_path, monkeypatch
):
    monkeypatch.setattr(loading, "LOOSE_PARTS", 2)
    input_file = write_table(inbox.folder, RAW_PAYMENTS, [])
    for number in range(4):
        replacement_file = write_table(
            tmp_path, RAW_PAYMENTS, [make_payment(number, date(2026, 6, 1))]
        )
        input_file.write_bytes(replacement_file.read_bytes())
        load_by_row(one_customer, inbox, RUN)
    snapshot = one_customer.snapshot()
    assert snapshot.read(PAYMENTS).count() == 4 and snapshot.folder_count(PAYMENTS) == 2
    assert len(snapshot._manifest.marks) == 1


def test_quarantine_replay_stores_each_recovered_payment_once(one_customer, inbox):
    orphan_payment = make_payment(1, date(2026, 6, 1), customer_id=uid(2))
    december_payment = make_payment(2, date(2023, 12, 5))
    november_payment = make_payment(3, date(2023, 11, 5))
    write_table(
        inbox.folder,
        RAW_PAYMENTS,
        [orphan_payment, orphan_payment, december_payment, november_payment],
    )
    write_table(inbox.folder, CUSTOMER_FEED.raw, [{"customer_id": uid(2)}])
    for feed in (PAYMENT_FEED, CUSTOMER_FEED):
        loading.load_feed(one_customer, inbox, feed, RUN)
    for _ in range(2):
        add_months(one_customer, [date(2023, 12, 31)])
        replay_quarantine(one_customer, PAYMENT_FEED, RUN)
    assert added_months(one_customer.snapshot()) == (date(2023, 12, 1),)
    payments_df = store_by_month(one_customer, RUN.calendar)
    assert collect_sorted_values(payments_df, "transaction_id") == [uid(1), uid(2)]
    assert collect_sorted_rows(
        one_customer.read(PAYMENT_FEED.quarantine), "transaction_id", "outcome"
    ) == [
        (uid(1), "already_stored"),
        (uid(3), "out_of_calendar"),
    ]
