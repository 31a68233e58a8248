"""Dashboards and CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import reports
from holdfast.plans import exports
from holdfast.plans.queue import read_queue
from holdfast.queries.context import DEFAULT_RUN, compute_scores
from holdfast.settings import Run
from holdfast.sources.csv_report import read_report
from holdfast.sources.warehouse import open_tables
from holdfast.sources.workspace import new_folder
from holdfast.views import create_dashboard_view


def executive_dashboard(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """The customers and revenue in each risk band, also as the view `executive_churn_dashboard`."""
    return create_dashboard_view(compute_scores(spark, data_dir, run))


def headline_kpis(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the count, share and annual revenue of high- and medium-risk customers."""
    return reports.headline_kpis(compute_scores(spark, data_dir, run))


def risk_by_segment(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Aggregate risk and exposure by country, acquisition channel and tenure, with all subtotals."""
    return reports.risk_by_segment(compute_scores(spark, data_dir, run), run.as_of)


def top_revenue_at_risk(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the top 100 at-risk customers per country by expected monthly loss."""
    return reports.top_revenue_at_risk(compute_scores(spark, data_dir, run))


def export_executive_summary(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Export revenue exposure by risk band to CSV and read the report back."""
    path = new_folder(spark, "report")
    exports.export_executive_summary(compute_scores(spark, data_dir, run), path)
    return read_report(spark, exports.EXECUTIVE_SUMMARY, path)


def export_at_risk_customers(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Export medium- and high-risk customers to CSV and read the report back."""
    path = new_folder(spark, "report")
    exports.export_at_risk_customers(compute_scores(spark, data_dir, run), path)
    return read_report(spark, exports.AT_RISK_CUSTOMERS, path)


def export_intervention_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export pending actions to a CSV work list and read the report back."""
    path = new_folder(spark, "report")
    exports.export_work_list(read_queue(open_tables(spark, data_dir)), path)
    return read_report(spark, exports.WORK_LIST, path)
