"""Read-only input: a directory with one file or subdirectory per table (`audit_log.parquet`)."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from holdfast.frames import create_empty_df
from holdfast.schema import Table
from holdfast.sources.files import FileSystem, escape_glob

# Reader options for each supported format. Records that do not match the schema fail the read;
# files that may contain malformed records go through `holdfast.plans.staging` instead.
FORMATS = {
    "parquet": {},
    "orc": {},
    "json": {"mode": "FAILFAST"},
    "csv": {
        "mode": "FAILFAST",
        "header": "true",
        "enforceSchema": "false",
        "multiLine": "true",
        "escape": '"',
    },
}


class TableSource(ABC):
    """A source of declared tables: an extract or a warehouse snapshot."""

    @abstractmethod
    def read(self, table: Table) -> DataFrame:
        """Read the table with its declared schema. The result is empty if no data is stored."""

    @abstractmethod
    def has(self, table: Table) -> bool:
        """Return whether this source may contain rows for the table."""

    def read_each(self, *tables: Table) -> dict[str, DataFrame]:
        return {table.name: self.read(table) for table in tables}


@dataclass(frozen=True)
class Extract(TableSource):
    """The tables in `folder`, always read with their declared schemas.

    `files_per_batch` limits the number of files a stream processes per micro-batch.
    """

    spark: SparkSession
    folder: str
    format: str = "parquet"
    files_per_batch: int | None = None

    def path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.{self.format}"

    def has(self, table: Table) -> bool:
        # Assume an essential table exists, so that the read fails if it is missing.
        return table.essential or FileSystem(self.spark, self.folder).exists(
            self.path(table)
        )

    def read(self, table: Table, files: Sequence[str] = ()) -> DataFrame:
        """Read the whole table, or only the given `files`."""
        if not self.has(table):
            return create_empty_df(self.spark, table)
        options = FORMATS[self.format]
        if files and not files[0].endswith(f"/{table.name}.{self.format}"):
            options = {**options, "basePath": self.path(table)}
        paths = [*map(escape_glob, files)] or self.path(table)
        df = self.spark.read.load(paths, self.format, table.input_ddl, **options)
        return with_derived_columns(df, table)

    def stream(self, table: Table) -> DataFrame:
        """Stream the table's existing files, followed by new files as they arrive."""
        # By default Spark ignores a new file whose timestamp is over a week older than the latest.
        options = {**FORMATS[self.format], "maxFileAge": "36500d"}
        if self.files_per_batch:
            options["maxFilesPerTrigger"] = str(self.files_per_batch)
        # A literal streaming path must be a directory, but a glob can also match a single file.
        pattern = f"{escape_glob(self.folder)}/{{{table.name}.{self.format}}}"
        df = self.spark.readStream.load(
            pattern, self.format, table.input_ddl, **options
        )
        return with_derived_columns(df, table)

    def files(self, table: Table) -> DataFrame:
        """List each file's `path` and a `version` that changes when the file is rewritten."""
        files_df = self.spark.read.format("binaryFile").load(self.path(table))
        version_expr = "concat(length, '@', unix_millis(modificationTime)) AS version"
        return files_df.selectExpr("path", version_expr)


def with_derived_columns(df: DataFrame, table: Table) -> DataFrame:
    derived_cols = {
        field.name: expr(field.derived) for field in table.fields if field.derived
    }
    return df.withColumns(derived_cols) if derived_cols else df
