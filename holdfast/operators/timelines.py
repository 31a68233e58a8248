"""Skew-aware window functions over each key's preceding and following events."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    last,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from holdfast.frames import get_shuffle_partitions
from holdfast.operators.skew import SkewSplit
from holdfast.sources.workspace import materialize

_BLOCKS_PER_TASK = 4
_BLOCK = "_block"
_CARRIED = "_carried"


@dataclass(frozen=True)
class SkewAwareWindow:
    """A per-key window sorted by the `order` columns, which must uniquely identify a key's rows.

    Ordinary keys use a standard window. Hot-key rows are range-partitioned into blocks that are
    processed separately, then combined with the aggregates carried over from the other blocks.
    """

    split: SkewSplit
    order: Sequence[str]

    @classmethod
    def of(cls, split: SkewSplit, order: Sequence[str]) -> SkewAwareWindow:
        """Create a window partitioned by the split's key, which must not be null."""

        def assign_blocks(df: DataFrame) -> DataFrame:
            # Materialize, because Spark resamples the range boundaries each time the plan runs.
            partitioned = df.repartitionByRange(_block_count(df), split.key, *order)
            return materialize(
                partitioned.withColumn(_BLOCK, spark_partition_id()), "blocks"
            )

        return cls(split.each(lambda df: df, assign_blocks), order)

    def rows(self) -> DataFrame:
        return self.split.each(lambda df: df, lambda df: df.drop(_BLOCK)).rows()

    def where(self, condition: str) -> SkewAwareWindow:
        """Filter rows by `condition`. Subsequent window operations see only the matching rows."""

        def apply_filter(df: DataFrame) -> DataFrame:
            return df.where(condition)

        return SkewAwareWindow(self.split.each(apply_filter, apply_filter), self.order)

    def with_previous(self, name: str, value: Column) -> SkewAwareWindow:
        """Add the nearest non-null `value` from the key's preceding rows."""
        return self._with_nearest(name, value, asc, max_by)

    def with_next(self, name: str, value: Column) -> SkewAwareWindow:
        """Add the nearest non-null `value` from the key's following rows."""
        return self._with_nearest(name, value, desc, min_by)

    def with_earlier_count(self, name: str, condition: Column) -> SkewAwareWindow:
        """Add a count of the key's preceding rows that match `condition`."""
        count = count_if(condition)
        return self._scan(
            name,
            asc,
            over_rows=count,
            per_block=count,
            over_blocks=F.sum(_CARRIED),
            combine=lambda local_count, offset: local_count + coalesce(offset, lit(0)),
        )

    def _with_nearest(
        self, name: str, value: Column, sort_fn: Callable, agg_fn: Callable
    ) -> SkewAwareWindow:
        return self._scan(
            name,
            sort_fn,
            over_rows=last(value, ignorenulls=True),
            per_block=agg_fn(value, when(value.isNotNull(), struct(*self.order))),
            over_blocks=last(_CARRIED, ignorenulls=True),
            combine=coalesce,
        )

    def _scan(
        self,
        name: str,
        sort_fn: Callable[[str], Column],
        over_rows: Column,
        per_block: Column,
        over_blocks: Column,
        combine: Callable[[Column, Column], Column],
    ) -> SkewAwareWindow:
        key = self.split.key

        def preceding_window(
            partition_cols: Sequence[str], order: Sequence[str]
        ) -> WindowSpec:
            window = Window.partitionBy(*partition_cols).orderBy(*map(sort_fn, order))
            return window.rowsBetween(Window.unboundedPreceding, -1)

        def scan_by_key(df: DataFrame) -> DataFrame:
            return df.withColumn(
                name, over_rows.over(preceding_window([key], self.order))
            )

        def scan_by_block(df: DataFrame) -> DataFrame:
            # One row per block and hot key: bounded by the number of tasks, so safe to broadcast.
            carryover = (
                df.groupBy(key, _BLOCK)
                .agg(per_block.alias(_CARRIED))
                .withColumn(
                    _CARRIED, over_blocks.over(preceding_window([key], [_BLOCK]))
                )
            )
            local_result = over_rows.over(preceding_window([key, _BLOCK], self.order))
            # Repartition explicitly: a key's rows compress so well that Spark would coalesce blocks.
            return (
                df.repartition(_block_count(df), key, _BLOCK)
                .join(broadcast(carryover), [key, _BLOCK])
                .withColumn(name, combine(local_result, col(_CARRIED)))
                .drop(_CARRIED)
            )

        return SkewAwareWindow(self.split.each(scan_by_key, scan_by_block), self.order)


def _block_count(df: DataFrame) -> int:
    return _BLOCKS_PER_TASK * get_shuffle_partitions(df)
