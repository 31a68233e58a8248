"""End-to-end pipeline from raw feeds to retention decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from holdfast.feeds import CUSTOMER_FEED, TICKET_FEED
from holdfast.plans.loading import load_warehouse
from holdfast.plans.nightly import read_nightly_results, run_nightly
from holdfast.settings import Run
from holdfast.sources.extract import Extract
from holdfast.sources.warehouse import Warehouse
from holdfast.tables import CUSTOMERS, ESCALATIONS


def load_and_score(warehouse: Warehouse, feeds: Extract | None, run: Run) -> DataFrame:
    """Load the feeds, run the nightly job, and return the combined results per customer.

    Escalations from the load are queued first, so they suppress offers for those customers.
    """
    load_results = load_warehouse(warehouse, feeds, run)
    run_nightly(warehouse, run)

    snapshot = warehouse.snapshot()
    new_customers = snapshot.read(CUSTOMERS).where(
        load_results[CUSTOMER_FEED].added("customer_sk")
    )
    new_escalations = snapshot.read(ESCALATIONS).where(
        load_results[TICKET_FEED].added("support_sk")
    )
    return (
        read_nightly_results(snapshot)
        .join(new_customers, "customer_id", "left")
        .join(new_escalations.groupBy("customer_id").count(), "customer_id", "left")
        .selectExpr(
            "customer_id",
            "customer_sk IS NOT NULL AS is_new",
            "churn_risk_score",
            "risk_level",
            "estimated_monthly_revenue_loss",
            "coalesce(count, 0) AS new_escalations",
            "intervention_type",
        )
    )
