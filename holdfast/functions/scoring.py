"""Column expressions for the churn score and its derived values.

The expressions read the signal columns `inactivity_days`, `failed_payments` and
`support_ticket_count`. Result types are wide enough for any input, since a future-dated session
can produce a large negative score. Values are range-checked and downcast on write.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, datediff, expr, lit, when

from holdfast import labels
from holdfast.functions.money import MONEY_TOTAL
from holdfast.settings import ScoreModel

WIDE_SCORE = "decimal(12,2)"
STORED_SCORE = "decimal(5,2)"
_ONE_PERCENT = Decimal("0.01")


def inactivity_days(
    last_activity: Column | str, as_of: Column | date, model: ScoreModel
) -> Column:
    """Return days since the last activity: negative if future-dated, the model default if null."""
    return coalesce(datediff(lit(as_of), last_activity), lit(model.never_active_days))


def signal_points(signal: str, model: ScoreModel) -> Column:
    """Return a signal's weighted contribution to the score, before capping."""
    return expr(f"{signal} * {model.weights[signal]}BD")


def churn_score(model: ScoreModel) -> Column:
    """Return the weighted sum of the signals, capped and rounded to two decimal places.

    There is no lower bound. The sum uses fixed-point integers at the scale of the weights, which
    is as exact as decimal arithmetic and several times faster.
    """
    unit = Decimal(1).scaleb(-model.decimal_places)
    scaled_sum = " + ".join(
        f"{name} * {int(weight / unit)}L" for name, weight in model.weights.items()
    )
    return expr(
        f"CAST(least({scaled_sum}, {int(model.cap / unit)}L) * {unit:f}BD AS {WIDE_SCORE})"
    )


def risk_level(score: Column, model: ScoreModel) -> Column:
    """Map a score to its risk band. Lower bounds are inclusive."""
    return (
        when(score >= model.high_from, labels.HIGH_RISK)
        .when(score >= model.medium_from, labels.MEDIUM_RISK)
        .otherwise(labels.LOW_RISK)
    )


def churn_probability(score: Column) -> Column:
    return (score * _ONE_PERCENT).cast(WIDE_SCORE)


def monthly_loss(spend: Column, score: Column) -> Column:
    """Return spend weighted by the unrounded churn probability, rounded to cents."""
    return (spend * score * _ONE_PERCENT).cast(MONEY_TOTAL)


def offer_type(model: ScoreModel) -> Column:
    """Select the offer for the first signal that meets its threshold, or else the loyalty offer."""
    rules = (
        ("failed_payments", model.retry_from_failures, labels.PAYMENT_RETRY),
        ("inactivity_days", model.re_engage_from_days, labels.RE_ENGAGEMENT),
        ("support_ticket_count", model.support_from_tickets, labels.PRIORITY_SUPPORT),
    )
    offers = [
        when(expr(f"{signal} >= {threshold}"), offer)
        for signal, threshold, offer in rules
    ]
    return coalesce(*offers, lit(labels.LOYALTY_OFFER))


def offer_priority(risk_band: Column) -> Column:
    """Map a customer's risk band to an offer priority."""
    return (
        when(risk_band == labels.HIGH_RISK, labels.CRITICAL)
        .when(risk_band == labels.MEDIUM_RISK, labels.HIGH)
        .otherwise(labels.NORMAL)
    )
