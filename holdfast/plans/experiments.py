"""Start and evaluate A/B tests of retention offers."""

from __future__ import annotations

from zlib import crc32

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from holdfast.operators.experiments import (
    build_arm_trials,
    assign_arms,
    compute_offer_lift,
)
from holdfast.schema import Field, Table, text, uuid
from holdfast.settings import Run
from holdfast.sources.extract import TableSource
from holdfast.sources.warehouse import Warehouse
from holdfast.tables import SESSIONS

EXPERIMENT_ARMS = Table(
    "test_arms",
    (
        text("experiment"),
        Field("assigned_on", "date"),
        uuid("customer_id"),
        text("risk_level", 50),
        text("country", 100),
        text("arm"),
    ),
)


def start_experiment(
    warehouse: Warehouse, name: str, features: DataFrame, run: Run
) -> DataFrame:
    """Assign customers to the arms of experiment `name`, then store and return the assignments.

    The name seeds the randomization. An existing experiment keeps its original assignments, even
    if scores have changed since it started.
    """
    state_key = f"experiment/{name}"
    with warehouse.change() as txn:
        if not txn.mark(state_key):
            metadata_cols = {"experiment": lit(name), "assigned_on": lit(run.as_of)}
            assignments = assign_arms(features, seed=crc32(name.encode()))
            txn.append(EXPERIMENT_ARMS, assignments.withColumns(metadata_cols))
            txn.set_mark(state_key, True)
        return txn.read(EXPERIMENT_ARMS).where(col("experiment") == name)


def experiment_results(tables: TableSource, name: str) -> DataFrame:
    """Compute the offer arm's return-rate lift per risk band over the 30 days after assignment."""
    assignments = tables.read(EXPERIMENT_ARMS).where(col("experiment") == name)
    return compute_offer_lift(
        build_arm_trials(assignments, tables.read(SESSIONS)), by="risk_level"
    )
