"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from holdfast.sources.files import FileSystem


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="holdfast-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{_application_folder(spark)}/{purpose}-{uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write `rows` to the shared directory and read them back.

    This truncates the lineage and keeps the values stable even if an executor is lost.
    """
    return _written(rows, new_folder(rows.sparkSession, purpose))


@contextmanager
def scratch_table(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialize `rows` in a temporary directory that is deleted on exit."""
    app_dir = _application_folder(rows.sparkSession)
    with FileSystem(rows.sparkSession, app_dir).temporary_folder(
        app_dir, purpose
    ) as temp_dir:
        yield _written(rows, temp_dir)


class ScratchSpace(ExitStack):
    """Context manager for multiple scratch tables, all of which are deleted on exit."""

    def table(self, rows: DataFrame, purpose: str) -> DataFrame:
        return self.enter_context(scratch_table(rows, purpose))


def _application_folder(spark: SparkSession) -> str:
    return f"{shared_folder(spark)}/holdfast-{spark.sparkContext.applicationId}"


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
