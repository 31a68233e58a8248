"""Test the ML models against exact results where possible, and for accuracy on held-out data."""

import random
from datetime import date

import numpy as np
import pytest

from holdfast import Warehouse, labels
from holdfast.frames import from_records
from holdfast.learning import offers, regression
from holdfast.learning.evaluation import compute_auc_and_brier
from holdfast.learning.outcomes import get_latest_cutoff
from holdfast.learning.weights import TERMS, fit_weights
from holdfast.operators.experiments import build_historical_trials
from holdfast.operators.signals import SCORE_SIGNALS, Facts
from holdfast.plans import training
from holdfast.plans.queue import read_queue
from holdfast.queries import sql
from holdfast.queries.catalog import QUERIES
from holdfast.tables import CUSTOMERS, PAYMENTS, SESSIONS, TICKETS
from tests.builders import RUN, days_ago, collect_sorted_rows, collect_sorted_values
from tests.comparison import assert_same_rows, run_sql
from tests.odd_tables import write_input_tables
from tests.odd_tables import write_input_tables


def compute_pairwise_auc(scores, churned):
    scores = np.array(scores, dtype=float)
    churned = np.array(churned)
    score_diffs = scores[churned][:, None] - scores[~churned][None, :]
    return ((score_diffs > 0) + (score_diffs == 0) / 2).mean()


def build_feature_matrix(signals):
    return np.array(
        [
            (
                1.0,
                max(inactivity_days, 0),
                min(failed_payments, 7),
                min(ticket_count, 10),
            )
            for inactivity_days, failed_payments, ticket_count in signals
        ]
    )


def extract_weights(weights_df):
    weights_by_term = dict(collect_sorted_rows(weights_df, "term", "weight"))
    return np.array([weights_by_term[term] for term in TERMS])


def test_auc_and_brier_match_numpy_reference(spark):
    rng = random.Random(4)
    scores = [
        rng.choice([0, 0.5, 1, rng.random(), rng.random() / 1e6]) for _ in range(500)
    ]
    churned = [rng.random() < 0.2 + score / 2 for score in scores]
    records = [{"probability": p, "churned": c} for p, c in zip(scores, churned)]
    predictions_df = from_records(
        spark, records, "rater string, probability double, churned boolean"
    )
    result = compute_auc_and_brier(predictions_df).first()
    assert (result.customers, result.churned_customers) == (500, sum(churned))
    assert result.auc == pytest.approx(compute_pairwise_auc(scores, churned), rel=1e-12)
    assert result.brier == pytest.approx(
        np.mean((np.array(scores) - churned) ** 2), rel=1e-12
    )


@pytest.mark.parametrize("tables", ["odd_dir", "large_data_dir"])
def test_refitted_weights_minimize_loss(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    _, outcomes = run_sql(sql.statement("historical_churn_outcomes"), input_dir)
    features = build_feature_matrix(row[1:4] for row in outcomes)
    churned = [row[-1] for row in outcomes]
    weights = extract_weights(QUERIES["refit_score_weights"](spark, input_dir))
    gradient = features.T @ (1 / (1 + np.exp(-features @ weights)) - churned) + [
        0,
        *weights[1:],
    ]
    assert np.abs(gradient).max() < 1e-7


def test_weights_stay_finite_under_perfect_separation(spark):
    outcomes_df = spark.range(100_000).selectExpr(
        "id % 90 AS inactivity_days",
        "0 AS failed_payments",
        "0 AS support_ticket_count",
        "id % 90 > 80 AS churned",
    )
    weights = fit_weights(outcomes_df)
    assert 80 < -weights["intercept"] / weights["inactivity_days"] < 81
    assert fit_weights(outcomes_df.where("churned")) == {}


def test_learned_revenue_at_risk_is_consistent_with_stored_weights(
    odd_warehouse, odd_dir
):
    for _ in range(2):
        training.store_learned_revenue_at_risk(odd_warehouse, RUN)
    weights_df = odd_warehouse.read(training.SCORE_WEIGHTS)
    assert collect_sorted_values(weights_df, "cutoff") == [days_ago(90)] * len(TERMS)

    _, active_customers = run_sql(
        f"""SELECT customer_id, avg_monthly_spend, {", ".join(SCORE_SIGNALS)}
            FROM ({sql.statement("risk_summary")}) WHERE inactivity_days < 90""",
        odd_dir,
    )
    probabilities = 1 / (
        1
        + np.exp(
            -build_feature_matrix(row[2:] for row in active_customers)
            @ extract_weights(weights_df)
        )
    )
    expected = [
        (*row[:2], p, p * float(row[1]))
        for row, p in zip(active_customers, probabilities)
    ]
    assert_same_rows(
        collect_sorted_rows(odd_warehouse.read(training.LEARNED_REVENUE_AT_RISK)),
        expected,
    )


def test_regression_outperforms_rule_based_score_out_of_time(spark, large_data_dir):
    predictions = collect_sorted_rows(
        QUERIES["churn_logistic_regression"](spark, large_data_dir)
    )
    _, outcomes = run_sql(sql.statement("historical_churn_outcomes"), large_data_dir)
    customer_ids, scores, probabilities, churned = zip(*predictions)
    assert list(zip(customer_ids, scores, churned)) == sorted(
        (row[0], *row[-2:]) for row in outcomes
    )
    assert compute_pairwise_auc(probabilities, churned) > compute_pairwise_auc(
        scores, churned
    )
    assert 0 <= min(probabilities) and max(probabilities) <= 1
    assert abs(np.mean(probabilities) - np.mean(churned)) < 0.06


def test_facts_after_the_cutoff_do_not_leak_into_predictions(
    spark, tmp_path, odd_dir, odd_rows
):
    cutoff = get_latest_cutoff(RUN.as_of)
    date_cols = {
        PAYMENTS: "transaction_date",
        SESSIONS: "activity_date",
        TICKETS: "ticket_date",
    }
    rows_as_of_cutoff = {
        table: [
            row for row in odd_rows[table] if row[date_col] and row[date_col] <= cutoff
        ]
        for table, date_col in date_cols.items()
    }
    with_future, without_future = (
        collect_sorted_rows(
            QUERIES["churn_logistic_regression"](spark, input_dir).drop("churned")
        )
        for input_dir in (
            odd_dir,
            write_input_tables(tmp_path, odd_rows | rows_as_of_cutoff),
        )
    )
    assert None not in with_future[0]
    assert_same_rows(with_future, without_future)


def test_no_model_is_stored_for_single_class_training_data(spark, tmp_path):
    sessions = [
        {"customer_id": "a", "activity_date": days_ago(days)}
        for days in range(0, 300, 20)
    ]
    input_dir = write_input_tables(
        tmp_path, {CUSTOMERS: [{"customer_id": "a"}], SESSIONS: sessions}
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), input_dir)
    assert not training.train_churn_model(warehouse, days_ago(90), RUN)
    for name in ("churn_logistic_regression", "learned_revenue_at_risk"):
        assert collect_sorted_values(
            QUERIES[name](spark, input_dir), "churn_probability"
        ) == [None]


def test_cross_validated_model_outperforms_rule_based_score(spark, large_data_dir):
    _, outcomes = run_sql(sql.statement("historical_churn_outcomes"), large_data_dir)
    rule_scores = np.array([float(row[-2]) / 100 for row in outcomes])
    churned = [row[-1] for row in outcomes]
    (result,) = QUERIES["model_versus_rule"](spark, large_data_dir).collect()
    assert (result.customers, result.churned_customers) == (len(churned), sum(churned))
    assert result.rule_auc == pytest.approx(
        compute_pairwise_auc(rule_scores, churned), rel=1e-12
    )
    assert result.rule_brier == pytest.approx(
        np.mean((rule_scores - churned) ** 2), rel=1e-12
    )
    assert result.model_auc > result.rule_auc and result.model_brier < result.rule_brier


def test_out_of_fold_prediction_is_independent_of_own_label(spark, data_dir):
    outcomes_df = QUERIES["historical_churn_outcomes"](spark, data_dir)
    customer_filter = f"customer_id = '{outcomes_df.first().customer_id}'"
    flipped_df = outcomes_df.selectExpr(
        "* EXCEPT (churned)", f"churned != ({customer_filter}) AS churned"
    )
    before, after = (
        regression.cross_validate(df).where(customer_filter).first().churn_probability
        for df in (outcomes_df, flipped_df)
    )
    assert after == pytest.approx(before, rel=1e-6)


def test_offer_examples_use_point_in_time_signals(odd_warehouse, odd_rows):
    snapshot = odd_warehouse.snapshot()
    facts = Facts.read(snapshot)
    trials_df = build_historical_trials(read_queue(snapshot), facts.sessions, RUN.as_of)
    examples = offers.with_signals_at_action(trials_df, facts, RUN.model).collect()
    assert (
        len(examples)
        == trials_df.where(trials_df.intervention_type.isin(*labels.OFFERS)).count()
        > 0
    )

    for example in examples:

        def get_rows_as_of_action(table, date_col, example=example):
            customer_rows = (
                row
                for row in odd_rows[table]
                if row["customer_id"] == example.customer_id
            )
            return [
                row
                for row in customer_rows
                if row[date_col] and row[date_col] <= example.action_date
            ]

        activity_dates = [
            row["activity_date"]
            for row in get_rows_as_of_action(SESSIONS, "activity_date")
        ]
        statuses = [
            row["payment_status"]
            for row in get_rows_as_of_action(PAYMENTS, "transaction_date")
        ]
        assert example.inactivity_days == (
            (example.action_date - max(activity_dates)).days if activity_dates else 999
        )
        assert example.failed_payments == statuses.count("FAILED")
        assert example.support_ticket_count == len(
            get_rows_as_of_action(TICKETS, "ticket_date")
        )


def test_offer_model_recovers_synthetic_treatment_effects_on_holdout(spark):
    # Synthetic trials: retries help customers with failed payments, and priority support helps
    # those with many tickets. The loyalty offer group has a high base return rate but no uplift.
    def create_trials_df(start_id, count):
        return spark.range(start_id, start_id + count).selectExpr(
            "string(id) AS customer_id",
            "int(pmod(hash(id, 1), 60)) AS inactivity_days",
            "IF(id % 2 = 0, 4 + pmod(hash(id, 2), 3), 0) AS failed_payments",
            "IF(id % 2 = 1, 5 + pmod(hash(id, 3), 3), 0) AS support_ticket_count",
            f"IF(id % 2 = 0, '{labels.PAYMENT_RETRY}', '{labels.PRIORITY_SUPPORT}') AS helpful",
            f"array{labels.OFFERS}[pmod(hash(id, 4), 4)] AS intervention_type",
            "pmod(hash(id, 5), 2) = 0 AS treated",
            f"""pmod(hash(id, 6), 100) < IF(intervention_type = '{labels.LOYALTY_OFFER}', 80, 30)
                + IF(treated AND intervention_type = helpful, 35, 0) AS returned""",
            "'HIGH RISK' AS risk_level",
            "10.00 AS avg_monthly_spend",
        )

    holdout_df = create_trials_df(20_000, 1_000)
    recommendations_df = offers.select_best_offers(
        offers.train(create_trials_df(0, 20_000)), holdout_df, RUN.model
    )
    accuracy, uplift = (
        recommendations_df.join(holdout_df, "customer_id")
        .selectExpr("avg(int(best_offer = helpful))", "avg(uplift)")
        .first()
    )
    assert accuracy > 0.95 and uplift == pytest.approx(0.35, abs=0.06)


def test_every_at_risk_customer_is_recommended_an_offer(spark, odd_dir):
    recommendations_df = QUERIES["best_offer_model"](spark, odd_dir)
    _, due_offers = run_sql(sql.statement("due_offers"), odd_dir)
    assert collect_sorted_rows(
        recommendations_df, "customer_id", "rule_offer"
    ) == sorted(row[:2] for row in due_offers)
    for row in recommendations_df.collect():
        assert (
            row.best_offer in labels.OFFERS and 0 < row.return_chance - row.uplift < 1
        )


def test_offer_model_is_persisted(odd_warehouse):
    assert training.load_offer_model(odd_warehouse) is None
    training.recommend_offers(odd_warehouse, RUN)
    assert training.load_offer_model(odd_warehouse).numFeatures == 3 + 5 * len(
        labels.OFFERS
    )


def test_offer_model_outperforms_base_rate_on_holdout(spark, large_data_dir):
    results = QUERIES["offer_model_backtest"](spark, large_data_dir).collect()
    assert {row.intervention_type for row in results} == set(labels.OFFERS)
    assert (
        sum((r.baseline_brier - r.brier) * (r.treated + r.control) for r in results) > 0
    )


def test_warning_time_is_null_for_churned_customers_never_scored(spark, inbox):
    # "brief" churned in the signup month, "calm" without being flagged as at risk, and "warned"
    # after being at risk at two month ends.
    last_activity = {
        "brief": date(2026, 1, 20),
        "calm": date(2026, 3, 5),
        "warned": date(2026, 3, 5),
    }
    signup_date = date(2026, 1, 10)
    sessions = [
        {"customer_id": customer_id, "activity_date": day}
        for customer_id, day in last_activity.items()
    ]
    rows_by_table = {
        CUSTOMERS: [
            {"customer_id": customer_id, "signup_date": signup_date}
            for customer_id in last_activity
        ],
        SESSIONS: sessions
        + [{**session, "activity_date": signup_date} for session in sessions],
        TICKETS: [{"customer_id": "warned", "ticket_date": signup_date}] * 5,
    }
    result_df = QUERIES["churn_warning_time"](
        spark, write_input_tables(inbox.folder, rows_by_table)
    )
    assert collect_sorted_rows(result_df, "months_of_warning", "customers") == [
        (0, 1),
        (2, 1),
        (None, 1),
    ]
