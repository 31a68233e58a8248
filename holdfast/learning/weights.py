"""Learn the weights of the score's three signals from historical churn."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from holdfast.frames import from_records
from holdfast.learning.outcomes import CHURN_DAYS
from holdfast.learning.regression import NULL_PROBABILITY, logistic_sql

# Model terms as SQL. Each count is capped where it alone would max out the default rule score.
TERMS = {
    "intercept": "1",
    "inactivity_days": "greatest(inactivity_days, 0)",
    "failed_payments": "least(failed_payments, 7)",
    "support_ticket_count": "least(support_ticket_count, 10)",
}
_MAX_STEPS = 100


def fit_weights(outcomes: DataFrame) -> dict[str, float]:
    """Fit the log-odds weight of each term. Return an empty dict if either class is missing.

    The weights minimise the summed log loss plus an L2 penalty of half their squares, excluding
    the intercept. Customers with identical features are interchangeable, so Spark aggregates them
    into counts per feature combination. Only those counts are collected to the driver: at most
    90 x 8 x 11 rows, regardless of the number of customers.
    """
    grouped_rows = (
        outcomes.selectExpr(
            "churned", *(f"double({sql}) AS {term}" for term, sql in TERMS.items())
        )
        .groupBy(*TERMS)
        .agg(expr("count(*)"), expr("count_if(churned)"))
        .collect()
    )
    matrix = np.array(grouped_rows, dtype=float).reshape(-1, len(TERMS) + 2)
    features = matrix[:, :-2]
    n_customers = matrix[:, -2]
    n_churned = matrix[:, -1]
    if not 0 < n_churned.sum() < n_customers.sum():
        return {}
    return dict(
        zip(TERMS, _minimise_log_loss(features, n_customers, n_churned).tolist())
    )


def weights_to_df(spark: SparkSession, weights: dict[str, float]) -> DataFrame:
    """Convert fitted weights to a DataFrame with one row per term."""
    records = [{"term": term, "weight": weight} for term, weight in weights.items()]
    return from_records(spark, records, "term string, weight double")


def predict_expected_loss(summary: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Predict churn probability and expected monthly loss for customers who have not churned."""
    probability = (
        logistic_sql(0, weights.values(), map(TERMS.get, weights))
        if weights
        else NULL_PROBABILITY
    )
    return (
        summary.where(f"inactivity_days < {CHURN_DAYS}")
        .selectExpr(
            "customer_id", "avg_monthly_spend", f"{probability} AS churn_probability"
        )
        .selectExpr(
            "*", "avg_monthly_spend * churn_probability AS expected_monthly_loss"
        )
    )


def _minimise_log_loss(
    features: np.ndarray, n_customers: np.ndarray, n_churned: np.ndarray
) -> np.ndarray:
    """Minimise the L2-regularised log loss using Newton's method with step halving."""
    penalty_mask = np.array([term != "intercept" for term in TERMS], dtype=float)

    def compute_loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        log_loss = n_customers @ np.logaddexp(0, log_odds) - n_churned @ log_odds
        return log_loss + penalty_mask @ weights**2 / 2

    weights = np.zeros(len(TERMS))
    for _ in range(_MAX_STEPS):
        probs = np.exp(-np.logaddexp(0, -features @ weights))
        gradient = (
            features.T @ (n_customers * probs - n_churned) + penalty_mask * weights
        )
        hessian = (
            features.T * (n_customers * probs * (1 - probs))
        ) @ features + np.diag(penalty_mask)
        step = np.linalg.solve(hessian, gradient)
        while compute_loss(weights - step) > compute_loss(weights) * (1 + 1e-12):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-11:
            break
    return weights
