"""Shared query helpers: default run settings, scratch warehouses and customer scoring."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.scoring import score_customers
from holdfast.settings import Run
from holdfast.sources.warehouse import Warehouse, open_tables
from holdfast.sources.workspace import new_folder

# Default run settings for queries. The SQL statements assume these same settings.
DEFAULT_RUN = Run(date(2026, 6, 30))


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str | None = None
) -> Warehouse:
    """Create a warehouse initialized from the tables in `data_dir`, or empty if it is omitted."""
    return Warehouse(spark, new_folder(spark, "warehouse"), source=data_dir)


def compute_scores(spark: SparkSession, data_dir: str, run: Run) -> DataFrame:
    """Return the customers in `data_dir` with their signals, risk score and risk band."""
    return score_customers(open_tables(spark, data_dir), run)
