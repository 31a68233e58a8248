"""Generate actions for the retention queue and review the pending ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from holdfast import labels
from holdfast.frames import hint_shuffle_if_large
from holdfast.functions.conditions import IS_AT_RISK, IS_URGENT, IS_WAITING
from holdfast.functions.scoring import offer_priority, offer_type
from holdfast.operators.scoring import filter_at_risk
from holdfast.operators.skew import join_lookup
from holdfast.settings import Run, ScoreModel


def filter_pending(queue: DataFrame) -> DataFrame:
    """Return the actions that are still pending."""
    return queue.where(IS_WAITING)


def without_pending_action(customers: DataFrame, queue: DataFrame) -> DataFrame:
    """Return customers with no pending action of any type or age."""
    pending_ids = filter_pending(queue).select("customer_id").distinct()
    return customers.join(
        hint_shuffle_if_large(pending_ids), "customer_id", "left_anti"
    )


def new_offers(features: DataFrame, queue: DataFrame, model: ScoreModel) -> DataFrame:
    """Build one offer for each at-risk customer with no pending action."""
    return without_pending_action(filter_at_risk(features), queue).select(
        "customer_id",
        offer_type(model).alias("intervention_type"),
        offer_priority(col("risk_level")).alias("intervention_priority"),
        lit(labels.PENDING).alias("intervention_status"),
        lit(labels.OFFER_REASON).alias("generated_reason"),
    )


def build_escalations(tickets: DataFrame) -> DataFrame:
    """Build one critical action per high-priority ticket, regardless of score or queued actions."""
    return tickets.where(f"{IS_URGENT} AND customer_id IS NOT NULL").selectExpr(
        "support_sk",
        "customer_id",
        f"'{labels.ESCALATION}' AS intervention_type",
        f"'{labels.CRITICAL}' AS intervention_priority",
        f"'{labels.OPEN}' AS intervention_status",
        f"concat('{labels.ESCALATION_REASON}', CAST(ticket_date AS string)) AS generated_reason",
        "created_at",
    )


def find_unroutable_tickets(tickets: DataFrame) -> DataFrame:
    """Return high-priority tickets that cannot be escalated because `customer_id` is null."""
    return tickets.where(f"{IS_URGENT} AND customer_id IS NULL")


def with_origin(queue: DataFrame) -> DataFrame:
    """Add `origin`: 'event' for ticket escalations and 'batch' for every other action."""
    origin = f"IF(intervention_type = '{labels.ESCALATION}', 'event', 'batch')"
    return queue.withColumn("origin", expr(origin))


def count_by_origin(queue: DataFrame) -> DataFrame:
    """Return the queue size and backlog for each origin."""
    return (
        with_origin(queue)
        .groupBy("origin")
        .agg(
            expr("count(*) AS interventions"),
            expr("count(DISTINCT customer_id) AS customers"),
            expr(f"count_if({IS_WAITING}) AS waiting"),
            expr(f"min(IF({IS_WAITING}, created_at, NULL)) AS oldest_waiting_at"),
        )
    )


def review_queue(queue: DataFrame, features: DataFrame, run: Run) -> DataFrame:
    """Compare each pending action with the offer currently recommended for its customer."""
    recommended_type = when(expr(IS_AT_RISK), offer_type(run.model))
    recommendations = features.select(
        "customer_id", recommended_type.alias("needed_type"), expr("true AS known")
    )
    return join_lookup(
        filter_pending(queue), recommendations, ["customer_id"]
    ).selectExpr(
        "intervention_id",
        "customer_id",
        "intervention_type",
        f"datediff(DATE '{run.as_of}', CAST(created_at AS date)) AS age_days",
        "needed_type",
        """CASE WHEN known IS NULL THEN 'unknown_customer'
                WHEN needed_type IS NULL THEN 'not_at_risk'
                WHEN needed_type = intervention_type THEN 'still_fits'
                ELSE 'blocks_other_action' END AS finding""",
    )
