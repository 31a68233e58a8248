"""Management reports on scored customers. Exposure is total spend, not weighted by risk."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, grouping_id

from holdfast import labels
from holdfast.functions.conditions import IS_AT_RISK
from holdfast.functions.money import MONEY_TOTAL, annualize, exact_ratio, money_sum
from holdfast.functions.scoring import STORED_SCORE, WIDE_SCORE
from holdfast.operators.scoring import filter_at_risk, with_revenue_at_risk
from holdfast.operators.skew import top_per_group

_HIGH_RISK_COUNT = f"count_if(risk_level = '{labels.HIGH_RISK}')"
_MEDIUM_RISK_COUNT = f"count_if(risk_level = '{labels.MEDIUM_RISK}')"
_SEGMENTS = ("country", "acquisition_channel", "tenure_years")


def executive_dashboard(features: DataFrame) -> DataFrame:
    """Return customer count, mean score and monthly/annual exposure per non-empty risk level."""
    exposure = money_sum("avg_monthly_spend")
    mean_score = exact_ratio(
        "sum(churn_risk_score)", "count(churn_risk_score)", WIDE_SCORE
    )
    return features.groupBy("risk_level").agg(
        expr("count(*) AS customer_count"),
        mean_score.alias("avg_risk_score"),
        exposure.alias("monthly_revenue_exposure"),
        annualize(exposure).alias("annual_revenue_exposure"),
    )


def headline_kpis(features: DataFrame) -> DataFrame:
    """Return one row with the high- and medium-risk customer counts and their annual exposure."""
    exposure = money_sum("avg_monthly_spend", where=IS_AT_RISK)
    return features.agg(
        expr("count(*) AS customers_scored"),
        expr(f"{_HIGH_RISK_COUNT} AS high_risk_customers"),
        exact_ratio(f"100 * {_HIGH_RISK_COUNT}", "count(*)", "decimal(4,1)").alias(
            "high_risk_pct"
        ),
        expr(f"{_MEDIUM_RISK_COUNT} AS medium_risk_customers"),
        exact_ratio(f"100 * {_MEDIUM_RISK_COUNT}", "count(*)", "decimal(4,1)").alias(
            "medium_risk_pct"
        ),
        annualize(exposure).alias("annual_revenue_exposure"),
    )


def risk_by_segment(features: DataFrame, as_of: date) -> DataFrame:
    """Aggregate risk and exposure by country, channel and years of tenure, with all subtotals.

    `rolled_up` is the grouping id bitmask, which distinguishes subtotals from null dimension
    values. The cube runs on pre-aggregated segments rather than on customer rows.
    """
    tenure_days = f"datediff(DATE '{as_of}', signup_date)"
    segment_totals = (
        with_revenue_at_risk(features)
        .withColumn(
            "tenure_years",
            expr(f"IF({tenure_days} >= 0, int({tenure_days} DIV 365), NULL)"),
        )
        .groupBy(*_SEGMENTS)
        .agg(
            expr("count(*) AS customers"),
            expr(f"{_HIGH_RISK_COUNT} AS high"),
            expr(f"{_MEDIUM_RISK_COUNT} AS medium"),
            expr("sum(avg_monthly_spend) AS spend"),
            expr("sum(estimated_monthly_revenue_loss) AS loss"),
        )
    )
    metrics = {
        "customers": F.sum("customers"),
        "high_risk_customers": F.sum("high"),
        "medium_risk_customers": F.sum("medium"),
        "monthly_exposure": money_sum("spend"),
        "expected_monthly_loss": money_sum("loss"),
    }
    return (
        segment_totals.cube(*_SEGMENTS)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .select("rolled_up", *_SEGMENTS, *metrics)
    )


def top_revenue_at_risk(features: DataFrame, top_n: int = 100) -> DataFrame:
    """Return each country's `top_n` at-risk customers by expected loss, with the country total."""
    loss_col = "estimated_monthly_revenue_loss"
    at_risk = with_revenue_at_risk(filter_at_risk(features)).select(
        "customer_id", "country", "churn_risk_score", loss_col
    )
    ranked = top_per_group(
        at_risk, "country", [desc(loss_col), "customer_id"], top_n, loss_col
    )
    return ranked.selectExpr(
        "customer_id",
        "country",
        "place AS loss_rank",
        f"CAST(churn_risk_score AS {STORED_SCORE})",
        f"CAST({loss_col} AS decimal(12,2))",
        f"CAST(total AS {MONEY_TOTAL}) AS country_loss",
    )
