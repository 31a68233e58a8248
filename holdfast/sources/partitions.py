"""Read and overwrite only the table partitions affected by incoming rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from holdfast.frames import union
from holdfast.schema import Table
from holdfast.sources.extract import TableSource, with_derived_columns
from holdfast.sources.warehouse import Transaction
from holdfast.sources.workspace import scratch_table


@dataclass(frozen=True)
class AffectedPartitions:
    """Distinct partition values, at most one per id bucket or calendar month."""

    values: tuple

    @classmethod
    def by(cls, df: DataFrame, table: Table) -> AffectedPartitions:
        """Return the partitions of `table` that the rows in `df` belong to."""
        partitions_df = (
            with_derived_columns(df, table).select(table.partition_by).distinct()
        )
        return cls(tuple(value for (value,) in partitions_df.collect()))

    def read(self, source: TableSource, table: Table) -> DataFrame:
        return source.read(table).where(col(table.partition_by).isin(*self.values))

    def replace(self, txn: Transaction, table: Table, df: DataFrame) -> None:
        """Overwrite these partitions with `df`.

        A table still backed by the source directory has no partitions yet and is written in full.
        """
        if not self.values:
            return
        if txn.reads_source(table):
            unaffected_df = txn.read(table).where(
                ~col(table.partition_by).isin(*self.values)
            )
            txn.replace(table, union([unaffected_df, df]))
        else:
            txn.replace_partitions(table, df, self.values)


def upsert(
    txn: Transaction, table: Table, df: DataFrame, key_cols: Sequence[str]
) -> None:
    """Upsert `df` into the table, matching on `key_cols` with null-safe equality."""
    join_key = struct(*key_cols).alias("_key")
    with scratch_table(df, table.name) as updates_df:
        partitions = AffectedPartitions.by(updates_df, table)
        existing_df = partitions.read(txn, table).select("*", join_key)
        unmatched_df = existing_df.join(
            updates_df.select(join_key), "_key", "left_anti"
        )
        partitions.replace(txn, table, union([unmatched_df.drop("_key"), updates_df]))
