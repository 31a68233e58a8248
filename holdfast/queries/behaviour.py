"""Queries on customer product usage, payments and support tickets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import behaviour, cohorts, estimates
from holdfast.queries.context import DEFAULT_RUN
from holdfast.settings import Run
from holdfast.sources.warehouse import open_tables
from holdfast.tables import CUSTOMERS, FACT_TABLES, PAYMENTS, SESSIONS, TICKETS


def payment_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streak of failed payments and whether a later payment recovered it."""
    return behaviour.find_failure_streaks(open_tables(spark, data_dir).read(PAYMENTS))


def dormancy_spells(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return each period of 30 or more days without a session and whether the customer returned."""
    return behaviour.find_dormancy_periods(
        open_tables(spark, data_dir).read(SESSIONS), run.as_of
    )


def ticket_floods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers who opened five or more tickets within 60 days, with their peak window."""
    return behaviour.find_ticket_bursts(open_tables(spark, data_dir).read(TICKETS))


def every_nth_customer(
    spark: SparkSession, data_dir: str, steps: Sequence[int] = (8, 11)
) -> DataFrame:
    """Return systematic samples by surrogate key (by default, every 8th and 11th customer)."""
    samples = cohorts.sample_systematically(
        open_tables(spark, data_dir).read(CUSTOMERS), steps
    )
    return samples.select("step", "customer_sk", "customer_id")


def cohort_retention(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the active and paying shares of each monthly signup cohort in later months."""
    tables = open_tables(spark, data_dir)
    return cohorts.cohort_retention(
        tables.read(CUSTOMERS),
        tables.read(SESSIONS),
        tables.read(PAYMENTS),
        run.history,
    )


def monthly_revenue_movement(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Split monthly changes in collected revenue into new, expansion, contraction and churn."""
    return cohorts.revenue_movement(
        open_tables(spark, data_dir).read(PAYMENTS), run.history
    )


def tenure_survival(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the customer survival curve by tenure for each acquisition channel."""
    tables = open_tables(spark, data_dir)
    return cohorts.tenure_survival(
        tables.read(CUSTOMERS), tables.read(SESSIONS), run.as_of
    )


def approx_active_customers(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Estimate each day's active customer count over trailing 1-, 7- and 30-day windows."""
    return estimates.active_customers(
        open_tables(spark, data_dir).read(SESSIONS), run.history
    )


def approx_resolution_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and 95th percentile of ticket resolution time by month and priority."""
    return estimates.resolution_time_percentiles(
        open_tables(spark, data_dir).read(TICKETS)
    )


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with a disproportionate share of a fact table's rows, such as shared logins."""
    return estimates.find_skewed_customers(
        open_tables(spark, data_dir).read_each(*FACT_TABLES)
    )
