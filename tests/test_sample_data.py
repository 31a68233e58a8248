"""Tests that sample data is deterministic and has the expected sizes and distributions."""

from decimal import Decimal

import pytest

from holdfast import Warehouse
from holdfast.feeds import FEEDS
from holdfast.operators.conform import validate
from holdfast.operators.reports import headline_kpis
from holdfast.operators.scoring import score_customers
from holdfast.plans.seeding import seed_warehouse
from holdfast.sources.sample_data import (
    ROUTINE_PAYMENTS,
    generate_customers,
    generate_facts,
)
from holdfast.tables import (
    AUDIT_LOG,
    CUSTOMERS,
    ESCALATIONS,
    FACT_TABLES,
    PAYMENTS,
    TICKETS,
)
from tests.builders import RUN, days_ago, collect_sorted_rows, collect_sorted_values


@pytest.fixture(scope="module")
def seeded(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("seeded")))
    seed_warehouse(warehouse, 500, RUN)
    return warehouse


def test_table_sizes_and_side_effects(seeded):
    row_counts = [
        seeded.read(table).count() for table in (CUSTOMERS, *FACT_TABLES, AUDIT_LOG)
    ]
    assert row_counts == [500, 2_748, 4_062, 1_270, 500]
    high_priority_keys = collect_sorted_values(
        seeded.read(TICKETS).where("priority_level = 'HIGH'"), "support_sk"
    )
    assert (
        280 < len(high_priority_keys) < 390
        and collect_sorted_values(seeded.read(ESCALATIONS), "support_sk")
        == high_priority_keys
    )


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.target.name)
def test_all_rows_are_valid_and_have_unique_keys(seeded, feed):
    validated_df = validate(seeded.read(feed.target), feed, RUN)
    assert set(collect_sorted_values(validated_df, "outcome")) == {None}
    assert validated_df.select(feed.key).distinct().count() == validated_df.count()


def test_routine_payments_match_expected_distribution(seeded):
    routine_payments = seeded.read(PAYMENTS).where("amount != 49.99")
    amounts = collect_sorted_values(routine_payments, "amount")
    dates = collect_sorted_values(routine_payments, "transaction_date")
    assert 10 <= amounts[0] < 11 and 209 < amounts[-1] <= 210
    assert (dates[0], dates[-1]) == (days_ago(180), days_ago(0))
    assert (
        0.10
        < collect_sorted_values(routine_payments, "payment_status").count("FAILED")
        / len(dates)
        < 0.14
    )


def test_about_a_fifth_of_customers_are_high_risk(seeded):
    kpis = headline_kpis(score_customers(seeded.snapshot(), RUN)).first()
    assert (
        Decimal(18) < kpis.high_risk_pct < 24 and Decimal(6) < kpis.medium_risk_pct < 15
    )


def test_data_depends_on_seed_and_not_on_partitioning(spark):
    def generate_payments(seed, num_partitions):
        customers = generate_customers(spark, 30, RUN.as_of, seed).repartition(
            num_partitions
        )
        return collect_sorted_rows(
            generate_facts(customers, ROUTINE_PAYMENTS, "id", "day", RUN.as_of)
        )

    assert generate_payments(1, 1) == generate_payments(1, 5) != generate_payments(2, 1)


def test_seeding_rejects_populated_warehouse(seeded):
    with pytest.raises(ValueError, match="without customers"):
        seed_warehouse(seeded, 10, RUN)
