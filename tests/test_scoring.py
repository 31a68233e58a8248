"""Tests for risk signals, churn scores and derived values, using manually verified cases."""

from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from holdfast import Period, ScoreModel
from holdfast.frames import create_empty_df, from_records
from holdfast.functions.scoring import offer_priority
from holdfast.labels import (
    HIGH_RISK,
    LOW_RISK,
    LOYALTY_OFFER,
    MEDIUM_RISK,
    PAYMENT_RETRY,
    PRIORITY_SUPPORT,
    RE_ENGAGEMENT,
)
from holdfast.operators.interventions import new_offers
from holdfast.operators.scoring import filter_at_risk, with_revenue_at_risk, with_score
from holdfast.operators.signals import SCORE_SIGNALS, SIGNALS, Facts, risk_summary
from holdfast.tables import (
    ACTIONS,
    CUSTOMERS,
    PAYMENTS,
    RISK_SUMMARY,
    SESSIONS,
    TICKETS,
)
from tests.builders import (
    RUN,
    days_ago,
    create_df,
    collect_sorted_rows,
    collect_sorted_values,
)

# (inactivity days, failed payments, tickets, spend) -> (score, band, probability, loss, offer)
SCORING_CASES = {
    (0, 0, 0, "100.00"): ("0.00", LOW_RISK, "0.00", "0.00", None),
    (999, 0, 0, "0.00"): ("100.00", HIGH_RISK, "1.00", "0.00", RE_ENGAGEMENT),
    (0, 2, 0, "100.00"): ("30.00", LOW_RISK, "0.30", "30.00", None),
    (57, 2, 0, "100.00"): ("49.95", LOW_RISK, "0.50", "49.95", None),
    (0, 0, 5, "0.05"): ("50.00", MEDIUM_RISK, "0.50", "0.03", PRIORITY_SUPPORT),
    (0, 0, 5, "-0.05"): ("50.00", MEDIUM_RISK, "0.50", "-0.03", PRIORITY_SUPPORT),
    (57, 4, 0, "100.00"): ("79.95", MEDIUM_RISK, "0.80", "79.95", PAYMENT_RETRY),
    (0, 2, 5, "100.00"): ("80.00", HIGH_RISK, "0.80", "80.00", PAYMENT_RETRY),
    (29, 1, 4, "100.00"): ("65.15", MEDIUM_RISK, "0.65", "65.15", LOYALTY_OFFER),
    (30, 0, 5, "100.00"): ("60.50", MEDIUM_RISK, "0.61", "60.50", RE_ENGAGEMENT),
    (13, 1, 8, "86.21"): ("99.55", HIGH_RISK, "1.00", "85.82", PRIORITY_SUPPORT),
    (17, 10**12, 2, "9999999999.99"): (
        "100.00",
        HIGH_RISK,
        "1.00",
        "9999999999.99",
        PAYMENT_RETRY,
    ),
    (-10, 0, 0, "100.00"): ("-3.50", LOW_RISK, "-0.04", "-3.50", None),
    (-2_000_000, 0, 0, "1.00"): ("-700000.00", LOW_RISK, "-7000.00", "-7000.00", None),
}


def create_scored_df(spark, signals, model=RUN.model):
    records = [
        {"customer_id": f"{index:04d}", **dict(zip(SIGNALS, values))}
        for index, values in enumerate(signals)
    ]
    return with_score(from_records(spark, records, RISK_SUMMARY.ddl), model)


def compute_customer_signals(spark, payments=(), sessions=(), tickets=()):
    """Return the risk summary row for customer 'a'. Fact rows default to that customer ID."""
    facts = (
        create_df(spark, table, [{"customer_id": "a", **row} for row in rows])
        for table, rows in (
            (PAYMENTS, payments),
            (SESSIONS, sessions),
            (TICKETS, tickets),
        )
    )
    customers = create_df(spark, CUSTOMERS, [{"customer_id": "a"}])
    (summary,) = risk_summary(customers, Facts(*facts), RUN).collect()
    return summary


def test_score_band_loss_and_offer_at_every_boundary(spark):
    features = with_revenue_at_risk(create_scored_df(spark, SCORING_CASES))
    offers = new_offers(features, create_empty_df(spark, ACTIONS), RUN.model)
    rows = features.join(offers, "customer_id", "left").orderBy("customer_id").collect()
    actual = [
        (
            str(row.churn_risk_score),
            row.risk_level,
            str(row.predicted_churn_probability),
            str(row.estimated_monthly_revenue_loss),
            row.intervention_type,
        )
        for row in rows
    ]
    assert actual == list(SCORING_CASES.values())


def test_risk_band_determines_offer_priority(spark):
    bands = spark.createDataFrame(
        [(HIGH_RISK,), (MEDIUM_RISK,), (LOW_RISK,), (None,)], ["band"]
    )
    priorities = bands.select(offer_priority(bands.band)).collect()
    assert [priority for (priority,) in priorities] == [
        "CRITICAL",
        "HIGH",
        "NORMAL",
        "NORMAL",
    ]
    assert collect_sorted_values(
        filter_at_risk(bands.toDF("risk_level")), "risk_level"
    ) == [HIGH_RISK, MEDIUM_RISK]


@settings(max_examples=15, deadline=None, database=None)
@given(
    weights=st.tuples(*[st.decimals(0, 30, places=6)] * 3),
    signals=st.lists(
        st.tuples(st.integers(-400, 999), st.integers(0, 9), st.integers(0, 12)),
        max_size=30,
    ),
)
def test_score_matches_decimal_arithmetic_for_any_weights(spark, weights, signals):
    def compute_expected_score(values):
        weighted_sum = sum(weight * value for weight, value in zip(weights, values))
        return min(weighted_sum, Decimal(100)).quantize(Decimal("0.01"), ROUND_HALF_UP)

    scored_df = create_scored_df(spark, signals, ScoreModel(*weights))
    expected = sorted((*values, compute_expected_score(values)) for values in signals)
    assert (
        collect_sorted_rows(scored_df, *SCORE_SIGNALS, "churn_risk_score") == expected
    )


def test_fact_table_joins_do_not_fan_out(spark):
    summary = compute_customer_signals(
        spark,
        payments=[{"payment_status": "FAILED"}, {}, {}, {}],
        sessions=[{"activity_date": days_ago(age)} for age in (3, 9, 20)],
        tickets=[{}, {}, {"customer_id": "stranger"}, {"customer_id": None}],
    )
    assert [summary[name] for name in SCORE_SIGNALS] == [3, 1, 2]


def test_customer_without_facts_gets_default_signals(spark):
    summary = compute_customer_signals(spark)
    assert [summary[name] for name in SIGNALS] == [999, 0, 0, 0, 0]


def test_null_date_sessions_count_toward_mean_duration_but_not_activity(spark):
    summary = compute_customer_signals(
        spark, sessions=[{"session_duration_minutes": m} for m in (10, 20, None)]
    )
    assert (summary.inactivity_days, summary.avg_session_duration) == (999, 15)


@pytest.mark.parametrize(
    ("amounts", "mean"),
    [
        (["10.00", "20.01"], "15.01"),
        (["-10.00", "-20.01"], "-15.01"),
        (["100.00", *["0"] * 20_000], "0.00"),
        (["9999999999.99"] * 3, "9999999999.99"),
    ],
    ids=["half up", "half away from zero", "rounded once", "largest amounts"],
)
def test_means_are_exact(spark, amounts, mean):
    summary = compute_customer_signals(
        spark, payments=[{"amount": Decimal(amount)} for amount in amounts]
    )
    assert str(summary.avg_monthly_spend) == mean


def test_mean_raises_on_decimal_overflow(spark):
    with pytest.raises(PySparkException, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        compute_customer_signals(
            spark, sessions=[{"session_duration_minutes": 2**31 - 1}]
        )


def test_invalid_config_is_rejected():
    with pytest.raises(TypeError):
        ScoreModel(inactivity_weight=0.35)
    for overrides in (
        {"ticket_weight": -1},
        {"ticket_weight": Decimal(1) / 3},
        {"high_from": 40},
    ):
        with pytest.raises(ValueError):
            ScoreModel(**overrides)
    with pytest.raises(ValueError):
        Period(days_ago(0), days_ago(1))
