"""A logistic regression of churn on the five signals, trained with Spark MLlib."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.frames import run_concurrently, union
from holdfast.operators.signals import SIGNALS

# Log-scale every signal except inactivity. Otherwise a single outlier, such as a shared account
# with thousands of tickets or one huge payment, would dominate that signal's weight.
SCALED_SIGNALS = (
    "inactivity_days",
    *(f"signum({signal}) * log1p(abs({signal}))" for signal in SIGNALS[1:]),
)
# SQL expression for the probability when no model is available.
NULL_PROBABILITY = "double(NULL)"

_REG_PARAM = 1e-3


def fit_logistic(
    df: DataFrame, label_col: str, feature_exprs: Sequence[str], reg_param: float
) -> LogisticRegressionModel | None:
    """Fit a logistic regression on a boolean label. Return None if either class is missing."""
    if not df.selectExpr(f"bool_or({label_col}) AND bool_or(NOT {label_col})").first()[
        0
    ]:
        return None
    features = array_to_vector(
        F.expr(f"CAST(array({', '.join(feature_exprs)}) AS array<double>)")
    )
    training_df = df.select(
        features.alias("features"), F.expr(f"double({label_col}) AS label")
    )
    return LogisticRegression(regParam=reg_param).fit(training_df)


def logistic_sql(
    intercept: float, weights: Iterable[float], feature_exprs: Iterable[str]
) -> str:
    """Return a fitted model's probability as SQL, avoiding the UDF that `transform` uses."""
    terms = (
        f"{float(weight)!r}D * {expr}"
        for weight, expr in zip(weights, feature_exprs, strict=True)
    )
    return f"1 / (1 + exp(-({float(intercept)!r}D + {' + '.join(terms)})))"


def train(outcomes: DataFrame) -> LogisticRegressionModel | None:
    """Train the churn model. Return None if either class is missing from `outcomes`."""
    return fit_logistic(outcomes, "churned", SCALED_SIGNALS, _REG_PARAM)


def predict(model: LogisticRegressionModel | None, customers: DataFrame) -> DataFrame:
    """Add `churn_probability`, computed from the five signals, or null if `model` is None."""
    probability = NULL_PROBABILITY
    if model is not None:
        probability = logistic_sql(
            model.intercept, model.coefficients.toArray(), SCALED_SIGNALS
        )
    return customers.withColumn("churn_probability", F.expr(probability))


def cross_validate(outcomes: DataFrame, num_folds: int = 5) -> DataFrame:
    """Add an out-of-fold `churn_probability` to each row.

    `outcomes` is read several times per fold, so it should be materialized first.
    """
    fold_expr = f"pmod(xxhash64('fold', customer_id), {num_folds})"
    models = run_concurrently(
        outcomes.sparkSession,
        *(
            partial(train, outcomes.where(f"{fold_expr} != {fold}"))
            for fold in range(num_folds)
        ),
    )
    return union(
        predict(model, outcomes.where(f"{fold_expr} = {fold}"))
        for fold, model in enumerate(models)
    )
