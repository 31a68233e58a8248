"""Uplift modelling to find the retention offer that most increases a customer's return probability.

A single logistic regression is fitted to past actions, both treated (carried out) and control
(withheld). Its features are the customer's signals as of the action date, the action type, and
treatment interaction terms. An offer's uplift is the difference between the predictions with and
without those terms. Staff chose which actions to withhold, so this is an observational estimate;
`holdfast.operators.experiments.assign_arms` sets up an experiment to validate it.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from holdfast import labels
from holdfast.frames import run_concurrently, union
from holdfast.functions.scoring import offer_type
from holdfast.learning.regression import NULL_PROBABILITY, fit_logistic, logistic_sql
from holdfast.operators.scoring import filter_at_risk
from holdfast.operators.signals import (
    SCORE_SIGNALS,
    Facts,
    add_up,
    running_totals,
    score_signals,
)
from holdfast.settings import ScoreModel

_SCALED_SIGNAL_EXPRS = {
    f"scaled_{signal}": f"log1p(greatest({signal}, 0))" for signal in SCORE_SIGNALS
}
# Regularization shrinks the effect of offers with few past trials towards zero.
_REG_PARAM = 0.01


def with_signals_at_action(
    trials: DataFrame, facts: Facts, score_model: ScoreModel
) -> DataFrame:
    """Filter trials to nightly offers and add each customer's signals as of the action date."""
    offers = trials.where(col("intervention_type").isin(*labels.OFFERS))
    events = union(facts.for_score().contributions())
    daily_totals = add_up(events.where("event_date IS NOT NULL"), "event_date")
    timeline = union(
        [offers, daily_totals.withColumnRenamed("event_date", "action_date")]
    )
    return (
        running_totals(timeline, "action_date")
        .where("intervention_type IS NOT NULL")
        .withColumns(score_signals(col("action_date"), score_model))
        .select(*trials.columns, *SCORE_SIGNALS)
    )


def train(examples: DataFrame) -> LogisticRegressionModel | None:
    """Fit the return probability model, or return None if either class is missing.

    The features are the signals followed by, for each offer: an offer indicator, a treatment
    indicator, and the interaction of that treatment with each signal.
    """
    feature_exprs = list(_SCALED_SIGNAL_EXPRS)
    for offer in labels.OFFERS:
        is_offer = f"intervention_type = '{offer}'"
        feature_exprs.append(f"IF({is_offer}, 1, 0)")
        feature_exprs += [
            f"IF({is_offer} AND treated, {value}, 0)"
            for value in ("1", *_SCALED_SIGNAL_EXPRS)
        ]
    return fit_logistic(
        _with_scaled_signals(examples), "returned", feature_exprs, _REG_PARAM
    )


def select_best_offers(
    uplift_model: LogisticRegressionModel | None,
    features: DataFrame,
    score_model: ScoreModel,
) -> DataFrame:
    """Return the highest-uplift offer and the rule-based offer for each at-risk customer.

    An uplift of zero or less means that no offer is expected to help. If `uplift_model` is None,
    fall back to the rule-based offer with null estimates.
    """
    candidates = ", ".join(
        f"struct({p_treated} - {p_control} AS uplift, {p_treated} AS return_chance, '{offer}' AS offer)"
        for offer, (p_treated, p_control) in _return_probability_exprs(
            uplift_model
        ).items()
    )
    return (
        _with_scaled_signals(filter_at_risk(features))
        .withColumns(
            {
                "rule_offer": offer_type(score_model),
                "best": expr(f"greatest({candidates})"),
            }
        )
        .selectExpr(
            "customer_id",
            "risk_level",
            "rule_offer",
            "IF(best.uplift IS NULL, rule_offer, best.offer) AS best_offer",
            "best.return_chance",
            "best.uplift",
            "best.uplift * avg_monthly_spend AS expected_monthly_gain",
        )
    )


def cross_validate_offers(examples: DataFrame, num_folds: int = 3) -> DataFrame:
    """Compare out-of-fold predictions with observed outcomes per offer, splitting by customer.

    The Brier score is the mean squared error of the predicted return probability. A useful model
    scores below `baseline_brier`, the score from always predicting the offer's mean return rate.
    """
    fold = expr(f"pmod(xxhash64('fold', customer_id), {num_folds})")
    models = run_concurrently(
        examples.sparkSession,
        *(partial(train, examples.where(fold != i)) for i in range(num_folds)),
    )

    def predict(model: LogisticRegressionModel | None, trials: DataFrame) -> DataFrame:
        when_clauses = " ".join(
            f"WHEN '{offer}' THEN struct({p_treated} AS made, {p_control} AS withheld)"
            for offer, (p_treated, p_control) in _return_probability_exprs(
                model
            ).items()
        )
        probabilities = expr(f"CASE intervention_type {when_clauses} END")
        return _with_scaled_signals(trials).withColumn("chance", probabilities)

    rate = "avg(double(returned))"
    error = "IF(treated, chance.made, chance.withheld) - double(returned)"
    return (
        union(
            predict(model, examples.where(fold == i)) for i, model in enumerate(models)
        )
        .groupBy("intervention_type")
        .agg(
            expr("count_if(treated) AS treated"),
            expr("count_if(NOT treated) AS control"),
            expr("avg(chance.made - chance.withheld) AS predicted_uplift"),
            expr(
                f"{rate} FILTER (WHERE treated) - {rate} FILTER (WHERE NOT treated) AS uplift"
            ),
            expr(f"avg(pow({error}, 2)) AS brier"),
            expr(f"{rate} * (1 - {rate}) AS baseline_brier"),
        )
    )


def _with_scaled_signals(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in _SCALED_SIGNAL_EXPRS.items())
    )


def _return_probability_exprs(
    model: LogisticRegressionModel | None,
) -> dict[str, tuple[str, str]]:
    """Map each offer to SQL expressions for its (treated, control) return probabilities."""
    if model is None:
        return dict.fromkeys(labels.OFFERS, (NULL_PROBABILITY, NULL_PROBABILITY))
    shared_weights, offer_weights = np.split(
        model.coefficients.toArray(), [len(_SCALED_SIGNAL_EXPRS)]
    )
    exprs = {}
    for offer, weights in zip(
        labels.OFFERS, offer_weights.reshape(len(labels.OFFERS), -1)
    ):
        intercept = model.intercept + weights[0]
        exprs[offer] = (
            logistic_sql(
                intercept + weights[1],
                shared_weights + weights[2:],
                _SCALED_SIGNAL_EXPRS,
            ),
            logistic_sql(intercept, shared_weights, _SCALED_SIGNAL_EXPRS),
        )
    return exprs
