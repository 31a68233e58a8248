"""Queries that backtest the rule-based score and train models on observed churn."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.learning import evaluation, offers, regression
from holdfast.learning.outcomes import build_churn_outcomes, get_latest_cutoff
from holdfast.learning.weights import fit_weights, weights_to_df
from holdfast.plans import training
from holdfast.queries.context import DEFAULT_RUN, create_scratch_warehouse
from holdfast.settings import Run
from holdfast.sources.warehouse import open_tables
from holdfast.sources.workspace import materialize


def historical_churn_outcomes(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return active customers' signals and scores 90 days before the run, with churn labels."""
    return build_churn_outcomes(
        open_tables(spark, data_dir), get_latest_cutoff(run.as_of), run
    )


def rule_score_backtest(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Compare predicted and actual churn and revenue loss for each risk band."""
    return evaluation.backtest_bands(
        historical_churn_outcomes(spark, data_dir, run), run.model
    )


def score_threshold_curve(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Count the customers flagged and the churners identified at every score threshold."""
    return evaluation.compute_threshold_curve(
        historical_churn_outcomes(spark, data_dir, run)
    )


def churn_logistic_regression(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Train and save a churn model on one period and return its predictions for the next."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    training.train_churn_model(
        warehouse, get_latest_cutoff(get_latest_cutoff(run.as_of)), run
    )
    holdout = historical_churn_outcomes(spark, data_dir, run)
    predictions = regression.predict(training.load_churn_model(warehouse), holdout)
    return predictions.select(
        "customer_id", "churn_risk_score", "churn_probability", "churned"
    )


def model_versus_rule(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Compare a cross-validated regression with the rule-based score on AUC and Brier score."""
    outcomes = materialize(historical_churn_outcomes(spark, data_dir, run), "outcomes")
    return evaluation.compare_with_rule(regression.cross_validate(outcomes))


def refit_score_weights(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Fit the weights of the score's three signals on historical churn."""
    return weights_to_df(
        spark, fit_weights(historical_churn_outcomes(spark, data_dir, run))
    )


def learned_revenue_at_risk(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Estimate current revenue at risk from predicted churn probabilities instead of the score."""
    return training.store_learned_revenue_at_risk(
        create_scratch_warehouse(spark, data_dir), run
    )


def best_offer_model(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Recommend the best offer for each at-risk customer based on past actions."""
    return training.recommend_offers(create_scratch_warehouse(spark, data_dir), run)


def offer_model_backtest(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return each offer's predicted and observed uplift and model error on held-out customers."""
    trials = training.offer_trials(open_tables(spark, data_dir), run)
    return offers.cross_validate_offers(materialize(trials, "trials"))
