"""Tests for the data quality checks on valid and invalid data, and the gate that enforces them."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from holdfast import Period, Warehouse
from holdfast.operators.quality import QualityCheckError, first_failure, quality_report
from holdfast.plans import gate
from holdfast.plans.nightly import run_nightly
from holdfast.plans.queue import read_queue
from holdfast.plans.seeding import seed_warehouse
from holdfast.tables import (
    ACTIONS,
    CUSTOMERS,
    FEATURES,
    PAYMENTS,
    REVENUE_AT_RISK,
    RISK_SUMMARY,
)
from tests.builders import RUN, create_df, collect_sorted_rows, collect_sorted_values

# The sample payments go back half a year.
SHORT_CALENDAR_RUN = replace(RUN, calendar=Period(date(2026, 1, 1), date(2026, 12, 31)))


def overwrite_column(column, value):
    return lambda df: df.withColumn(column, lit(value))


# check ID -> (table, transform that injects the fault, expected violation count)
FAULTS = {
    1: ("features", lambda df: df.where("feature_id > 3"), 3),
    2: ("features", overwrite_column("churn_risk_score", Decimal("100.01")), 40),
    3: (
        "revenue",
        overwrite_column("predicted_churn_probability", Decimal("-0.01")),
        40,
    ),
    4: ("features", overwrite_column("risk_level", "low risk"), 40),
    5: (
        "queue",
        lambda df: overwrite_column("intervention_priority", "URGENT")(df.limit(2)),
        2,
    ),
    6: ("features", lambda df: df.union(df).union(df), 40),
    7: ("payments", overwrite_column("customer_id", "stranger"), 220),
    8: ("payments", overwrite_column("amount", Decimal("-0.01")), 220),
    9: ("trail", lambda df: df.limit(15), 25),
    10: ("payments", lambda df: df.where("month(transaction_date) NOT IN (2, 3)"), 2),
}


@pytest.fixture(scope="module")
def sound(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("sound")))
    seed_warehouse(warehouse, 40, SHORT_CALENDAR_RUN)
    run_nightly(warehouse, SHORT_CALENDAR_RUN)
    return warehouse


@pytest.fixture
def spoiled(spark, tmp_path, sound):
    """Extend the valid warehouse with a negative orphan payment and an invalid-priority action."""
    warehouse = Warehouse(spark, str(tmp_path), source=sound.root)
    payment = {
        "transaction_id": "t",
        "transaction_date": RUN.as_of,
        "amount": Decimal(-1),
    }
    action = {"intervention_id": -1, "intervention_priority": "URGENT"}
    with warehouse.change() as txn:
        txn.append(
            PAYMENTS, create_df(spark, PAYMENTS, [{"customer_id": "x", **payment}])
        )
        txn.append(
            ACTIONS.unchecked(),
            create_df(spark, ACTIONS, [{"customer_id": "x", **action}]),
        )
    return warehouse


def failures(report):
    return collect_sorted_rows(report.where("NOT passed"), "check_id", "violations")


def test_valid_run_passes_all_checks(sound):
    report = gate.check_stored_run(sound, SHORT_CALENDAR_RUN, strict=True)
    expected = [(check_id, 0, True) for check_id in range(1, 11)]
    assert collect_sorted_rows(report, "check_id", "violations", "passed") == expected
    assert first_failure(report) is None


@pytest.mark.parametrize("check_id", FAULTS)
def test_injected_fault_fails_only_the_matching_check(sound, check_id):
    inputs = gate.get_stored_run_inputs(sound.snapshot(), SHORT_CALENDAR_RUN)
    table, inject_fault, violations = FAULTS[check_id]
    invalid_inputs = replace(inputs, **{table: inject_fault(getattr(inputs, table))})
    assert failures(quality_report(invalid_inputs)) == [(check_id, violations)]


def test_nulls_are_not_violations_but_range_checks_require_a_value(sound):
    inputs = gate.get_stored_run_inputs(sound.snapshot(), SHORT_CALENDAR_RUN)
    null_columns = {name: lit(None) for name in ("churn_risk_score", "risk_level")}
    features = inputs.features.withColumns(null_columns)
    report = quality_report(
        replace(inputs, features=features, revenue=inputs.revenue.limit(0))
    )
    assert failures(report) == [(2, 0), (3, 0)]


def test_null_ids_never_match_and_duplicate_ids_count_per_row(spark, sound):
    def create_ids_df(*values):
        return create_df(spark, PAYMENTS, [{"customer_id": value} for value in values])

    inputs = replace(
        gate.get_stored_run_inputs(sound.snapshot(), SHORT_CALENDAR_RUN),
        customers=create_ids_df("a", "a", "b", "b", None),
        features=create_df(
            spark, FEATURES, [{"customer_id": value} for value in ("a", None, None)]
        ),
        payments=create_ids_df("a", "c", "c", None, None).selectExpr(
            "*", "date(NULL) AS transaction_month"
        ),
        trail=create_ids_df("a"),
    )
    assert failures(quality_report(inputs)) == [
        (1, 3),
        (2, 0),
        (6, 1),
        (7, 4),
        (9, 4),
        (10, 6),
    ]


def test_checks_scan_payments_and_customers_once(sound, session_settings, capsys):
    with session_settings({"spark.sql.maxMetadataStringLength": "1000"}):
        quality_report(
            gate.get_stored_run_inputs(sound.snapshot(), SHORT_CALENDAR_RUN)
        ).explain()
    scans = [
        line for line in capsys.readouterr().out.splitlines() if "FileScan" in line
    ]
    for table in (PAYMENTS, CUSTOMERS):
        assert sum(f"/{table.name}/" in scan for scan in scans) == 1


def test_strict_mode_raises_for_lowest_failing_check_id(spoiled):
    assert failures(gate.check_stored_run(spoiled, SHORT_CALENDAR_RUN)) == [
        (5, 1),
        (7, 1),
        (8, 1),
    ]
    with pytest.raises(QualityCheckError, match="check 5 .* action priorities"):
        gate.check_stored_run(spoiled, SHORT_CALENDAR_RUN, strict=True)


def test_rejected_run_writes_only_its_quality_report(spoiled):
    def read_published_tables():
        tables = (RISK_SUMMARY, FEATURES, REVENUE_AT_RISK, ACTIONS)
        return [collect_sorted_rows(spoiled.read(table)) for table in tables]

    before = read_published_tables()
    attempt = gate.run_gated(
        spoiled, replace(SHORT_CALENDAR_RUN, as_of=date(2026, 12, 1))
    )
    assert not attempt.published and attempt.failure.check_id == 5
    assert read_published_tables() == before
    reports = spoiled.read(gate.QUALITY_REPORTS)
    assert reports.where(f"attempt_id = {attempt.attempt_id}").count() == 10


def test_repaired_run_quarantines_invalid_rows_and_is_published(spoiled):
    reweighted_run = replace(
        SHORT_CALENDAR_RUN, model=replace(RUN.model, ticket_weight=Decimal(40))
    )
    assert gate.run_gated(spoiled, reweighted_run, repair=True).published
    assert set(collect_sorted_values(spoiled.read(FEATURES), "risk_level")) == {
        "HIGH RISK"
    }
    assert collect_sorted_values(
        spoiled.read(gate.QUARANTINED_PAYMENTS), "transaction_id"
    ) == ["t"]
    assert collect_sorted_values(
        spoiled.read(gate.QUARANTINED_ACTIONS), "intervention_id"
    ) == [-1]
    assert -1 not in collect_sorted_values(
        read_queue(spoiled.snapshot()), "intervention_id"
    )
