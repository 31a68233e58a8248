"""Tests for applying the customer change feed and resolving customer ID changes."""

import random
from datetime import datetime
from decimal import Decimal

import pytest

from holdfast import Extract
from holdfast.feeds import CUSTOMER_FEED
from holdfast.operators.changes import resolve_customer_ids
from holdfast.operators.relinking import score_relinked_customers
from holdfast.operators.signals import Facts
from holdfast.plans.dimension import apply_changes
from holdfast.plans.loading import load_rows
from holdfast.tables import (
    AUDIT_LOG,
    CUSTOMER_CHANGES,
    CUSTOMERS,
    PAYMENTS,
    RAW_CUSTOMERS,
    SESSIONS,
    TICKETS,
)
from tests.builders import (
    RUN,
    days_ago,
    create_df,
    collect_sorted_rows,
    uid,
    collect_sorted_values,
)
from tests.comparison import assert_matches_reference_sql


def feed(spark, events, first_seq=1):
    """Build a change feed DataFrame from ordered (operation, old ID, new ID) tuples."""
    rows = [
        {
            "change_seq": seq,
            "operation_type": operation,
            "old_customer_id": old_id,
            "customer_id": new_id,
            "changed_by": "test",
            "changed_at": datetime(2026, 6, 1),
        }
        for seq, (operation, old_id, new_id) in enumerate(events, first_seq)
    ]
    return create_df(spark, CUSTOMER_CHANGES, rows)


def simulate_customer_changes(customer_id, events):
    current_id, num_changes = customer_id, 0
    for operation, old_id, new_id in events:
        if old_id == current_id and operation == "DELETE":
            return customer_id, current_id, num_changes, True
        if (
            old_id == current_id
            and operation == "UPDATE"
            and new_id not in (None, current_id)
        ):
            current_id, num_changes = new_id, num_changes + 1
    return customer_id, current_id, num_changes, False


def test_audits_all_changes_even_with_no_net_effect(spark, warehouse):
    events = [
        ("INSERT", None, "A"),
        ("UPDATE", "A", "A"),
        ("UPDATE", "A", "B"),
        ("DELETE", "B", None),
    ]
    assert apply_changes(warehouse, feed(spark, events)).isEmpty()
    audit_rows = collect_sorted_rows(
        warehouse.read(AUDIT_LOG), "change_seq", "record_reference"
    )
    assert audit_rows == list(enumerate("AABB", 1))


def test_apply_changes_is_idempotent(spark, odd_warehouse, odd_dir):
    changes_df = Extract(spark, odd_dir).read(CUSTOMER_CHANGES)
    existing_keys = dict(
        collect_sorted_rows(odd_warehouse.read(CUSTOMERS), "customer_id", "customer_sk")
    )
    first_result = collect_sorted_rows(apply_changes(odd_warehouse, changes_df))
    for customer_sk, customer_id, *_ in first_result:
        assert customer_sk == existing_keys.get(customer_id) or customer_sk > max(
            existing_keys.values()
        )

    assert collect_sorted_rows(apply_changes(odd_warehouse, changes_df)) == first_result
    audit_df = odd_warehouse.read(AUDIT_LOG).where("change_seq IS NOT NULL")
    reordered_df = audit_df.selectExpr("change_seq", "* EXCEPT (change_seq)")
    assert_matches_reference_sql("stream_audit", reordered_df, odd_dir)


def test_delete_blocks_late_arriving_changes_but_allows_reload(spark, warehouse):
    delete_df = feed(spark, [("DELETE", uid(1), None)], first_seq=10)
    apply_changes(warehouse, delete_df)
    assert apply_changes(
        warehouse, feed(spark, [("INSERT", None, uid(1))], first_seq=5)
    ).isEmpty()

    with warehouse.change() as txn:
        signup_df = create_df(spark, RAW_CUSTOMERS, [{"customer_id": uid(1)}])
        load_rows(txn, CUSTOMER_FEED, signup_df, "signup", RUN)
    assert collect_sorted_values(
        apply_changes(warehouse, delete_df), "customer_id"
    ) == [uid(1)]


@pytest.mark.parametrize("plans", ["small", "large"])
def test_resolves_long_overlapping_and_cyclic_id_chains(spark, request, plans):
    if plans == "large":
        request.getfixturevalue("as_if_large")
    rng = random.Random(3)
    events = [("UPDATE", "AB"[i % 2], "BA"[i % 2]) for i in range(70)]
    for _ in range(120):
        operation = rng.choice([*["UPDATE"] * 8, "DELETE", "INSERT"])
        event = (
            operation,
            rng.choice("CDEFGHIJKLMN"),
            rng.choice(["A", *"CDEFGHIJKLMN", None]),
        )
        events.insert(rng.randrange(len(events)), event)

    customer_ids = "ABCDEFGHIJKLZ"
    customers_df = create_df(
        spark, CUSTOMERS, [{"customer_id": customer_id} for customer_id in customer_ids]
    )
    expected = [
        simulate_customer_changes(customer_id, events) for customer_id in customer_ids
    ]
    assert (
        collect_sorted_rows(resolve_customer_ids(customers_df, feed(spark, events)))
        == expected
    )


def test_relinks_facts_to_merged_customer_id(spark):
    events = [("UPDATE", "A", "N"), ("UPDATE", "B", "N"), ("DELETE", "C", None)]
    customers_df = create_df(
        spark, CUSTOMERS, [{"customer_id": customer_id} for customer_id in "ABC"]
    )
    facts = Facts(
        create_df(spark, PAYMENTS, [{"customer_id": "B", "payment_status": "SUCCESS"}]),
        create_df(
            spark, SESSIONS, [{"customer_id": "A", "activity_date": days_ago(20)}]
        ),
        create_df(spark, TICKETS, [{"customer_id": "C"}, {"customer_id": "N"}]),
    )
    scores_df = score_relinked_customers(customers_df, feed(spark, events), facts, RUN)
    assert collect_sorted_rows(scores_df) == [("N", 2, 17, "LOW RISK", 100)]


def test_relinks_facts_with_intermediate_or_newly_inserted_ids(spark):
    events = [("UPDATE", "S", "M"), ("UPDATE", "M", "Z")]
    events += [("INSERT", None, "X"), ("UPDATE", "X", "Y")]
    sessions = [
        {"customer_id": old_id, "activity_date": days_ago(1)} for old_id in "MX"
    ]
    empty_payments_df = create_df(spark, PAYMENTS, [])
    empty_tickets_df = create_df(spark, TICKETS, [])
    facts = Facts(
        empty_payments_df, create_df(spark, SESSIONS, sessions), empty_tickets_df
    )
    customers_df = create_df(spark, CUSTOMERS, [{"customer_id": "S"}])
    scores_df = score_relinked_customers(customers_df, feed(spark, events), facts, RUN)
    assert collect_sorted_rows(scores_df) == [
        (final_id, 1, Decimal("0.35"), "LOW RISK", 100) for final_id in "YZ"
    ]
