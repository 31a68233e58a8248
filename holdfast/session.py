"""SparkSession creation and the configuration that the jobs expect."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Keep streaming state on disk, since it has a row for every customer.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # A load or micro-batch generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of a column expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def create_session(
    name: str = "holdfast", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Master, memory and parallelism are left to `spark-submit`."""
    builder = SparkSession.builder.appName(name).config(
        map={**SETTINGS, **(overrides or {})}
    )
    return builder.getOrCreate()
