"""Evaluate rule-based scores and model predictions against observed churn."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from holdfast.functions.money import MONEY_TOTAL, money_sum
from holdfast.functions.scoring import risk_level
from holdfast.operators.scoring import with_revenue_at_risk
from holdfast.settings import ScoreModel

# Number of buckets over [0, 1]. Probabilities are ranked within each bucket, then across buckets.
_AUC_BUCKETS = 10_000


def backtest_bands(outcomes: DataFrame, model: ScoreModel) -> DataFrame:
    """Compare predicted and actual churn and revenue loss for each risk band."""
    return (
        with_revenue_at_risk(outcomes)
        .groupBy(risk_level(col("churn_risk_score"), model).alias("risk_level"))
        .agg(
            expr("count(*) AS customers"),
            expr("count_if(churned) AS churned_customers"),
            expr("count_if(churned) / count(*) AS churn_rate"),
            expr("double(sum(churn_risk_score)) / count(*) / 100 AS predicted_rate"),
            money_sum("estimated_monthly_revenue_loss").alias("predicted_loss"),
            money_sum("avg_monthly_spend", where="churned").alias("actual_loss"),
        )
    )


def compute_threshold_curve(outcomes: DataFrame) -> DataFrame:
    """Compute precision (`hit_rate`), recall and captured spend at each distinct score threshold.

    Scores from 0 to 100 with two decimal places have at most 10,001 distinct values, which bounds
    the size of the unpartitioned window.
    """
    cumulative_window = "OVER (ORDER BY threshold DESC)"
    return (
        outcomes.groupBy(expr("churn_risk_score AS threshold"))
        .agg(
            expr("count(*) AS customers"),
            expr("count_if(churned) AS churners"),
            money_sum("avg_monthly_spend", where="churned").alias("spend"),
        )
        .selectExpr(
            "threshold",
            f"sum(customers) {cumulative_window} AS flagged",
            f"sum(churners) {cumulative_window} AS caught",
            f"CAST(sum(spend) {cumulative_window} AS {MONEY_TOTAL}) AS caught_spend",
        )
        .selectExpr(
            "*",
            "caught / flagged AS hit_rate",
            "try_divide(caught, max(caught) OVER ()) AS recall",
        )
    )


def compute_auc_and_brier(predictions: DataFrame) -> DataFrame:
    """Compute the exact AUC and Brier score of `probability` against `churned` for each `rater`.

    AUC is the fraction of (churned, retained) customer pairs in which the churned customer scores
    higher, with ties counting as half. Pairs are counted with cumulative sums, never materialized.
    """
    per_probability = (
        predictions.groupBy("rater", "probability")
        .agg(
            expr("double(count_if(churned)) AS lost"),
            expr("double(count_if(NOT churned)) AS kept"),
        )
        .withColumn("slice", expr(f"floor(probability * {_AUC_BUCKETS})"))
    )
    cumulative_retained = (
        "sum(kept) OVER (PARTITION BY rater, slice ORDER BY probability)"
    )
    per_bucket = (
        per_probability.withColumn(
            "won", expr(f"lost * ({cumulative_retained} - kept / 2)")
        )
        .withColumn(
            "error", expr("lost * pow(1 - probability, 2) + kept * pow(probability, 2)")
        )
        .groupBy("rater", "slice")
        .agg(
            *(
                expr(f"sum({name}) AS {name}")
                for name in ("lost", "kept", "won", "error")
            )
        )
    )
    retained_in_lower_buckets = (
        "sum(kept) OVER (PARTITION BY rater ORDER BY slice) - kept"
    )
    return (
        per_bucket.where("slice IS NOT NULL")
        .withColumn("won", expr(f"won + lost * ({retained_in_lower_buckets})"))
        .groupBy("rater")
        .agg(
            expr("bigint(sum(lost + kept)) AS customers"),
            expr("bigint(sum(lost)) AS churned_customers"),
            expr("try_divide(sum(won), sum(lost) * sum(kept)) AS auc"),
            expr("sum(error) / sum(lost + kept) AS brier"),
        )
    )


def compare_with_rule(predictions: DataFrame) -> DataFrame:
    """Return one row of AUC and Brier scores for the rule and a model's `churn_probability`."""
    unpivoted = predictions.selectExpr(
        "churned",
        """stack(2, 'rule', double(churn_risk_score) / 100, 'model', churn_probability)
           AS (rater, probability)""",
    )
    return compute_auc_and_brier(unpivoted).selectExpr(
        "coalesce(max(customers), 0) AS customers",
        "coalesce(max(churned_customers), 0) AS churned_customers",
        *(
            f"max({metric}) FILTER (WHERE rater = '{predictor}') AS {predictor}_{metric}"
            for predictor in ("rule", "model")
            for metric in ("auc", "brier")
        ),
    )
