"""Score customers whose ids have changed.

Fact rows keep their original customer id. Without relinking, a customer with a new id appears to
have no activity and would be scored as churned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from holdfast.operators.changes import (
    apply_cdc_events,
    to_cdc_events,
    build_final_id_mapping,
    get_latest_cdc_events,
)
from holdfast.operators.scoring import score_totals
from holdfast.operators.signals import Facts, add_up, customer_totals
from holdfast.settings import Run


def score_relinked_customers(
    customers: DataFrame, changes: DataFrame, facts: Facts, run: Run
) -> DataFrame:
    """Apply `changes` and score each customer on the facts of their current and former ids.

    `former_ids` counts the former ids that have facts, and `unlinked_score` is the score for the
    current id alone. An id's facts are assigned to the first customer to vacate it, whether that
    customer already existed, was inserted or held it as an intermediate id. Facts of deleted
    customers are dropped.
    """
    current_ids = apply_cdc_events(
        customers, get_latest_cdc_events(to_cdc_events(changes))
    ).select("customer_id")
    totals = customer_totals(facts)
    remapped = (
        totals.join(build_final_id_mapping(changes), "customer_id", "left")
        .where("deleted IS NOT TRUE")
        .withColumns(
            {
                "is_former": expr("final_id != customer_id"),
                "customer_id": coalesce("final_id", "customer_id"),
            }
        )
    )
    linked_totals = add_up(remapped, also=(expr("count_if(is_former) AS former_ids"),))
    unlinked_scores = score_totals(
        current_ids.join(totals, "customer_id", "left"), run
    ).selectExpr("customer_id", "churn_risk_score AS unlinked_score")
    return score_totals(
        unlinked_scores.join(linked_totals, "customer_id", "left"), run
    ).selectExpr(
        "customer_id",
        "coalesce(former_ids, 0) AS former_ids",
        "churn_risk_score",
        "risk_level",
        "unlinked_score",
    )
