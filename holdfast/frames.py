"""Small helpers for building and combining DataFrames."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_or, broadcast, expr, from_json, inline, lit

from holdfast.schema import Table

T = TypeVar("T")
# The Bloom filter has a fixed size of 2^20 64-bit words, regardless of the number of keys.
_BLOOM_WORD_BITS = 20
# Maximum estimated size for broadcasting a table that grows with data volume.
_BROADCAST_THRESHOLD_BYTES = 1 << 20


def union(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(
    dfs: Mapping[str, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Union DataFrames, prepending a column that identifies each row's source."""
    return union(df.select(lit(name).alias(label_col), "*") for name, df in dfs.items())


def row_counts(**dfs: DataFrame) -> DataFrame:
    """Return one row with each DataFrame's row count, in a column named after its keyword."""
    labelled = union_with_label(
        {name: df.select() for name, df in dfs.items()}, "counted"
    )
    return labelled.selectExpr(
        [f"count_if(counted = '{name}') AS {name}" for name in dfs]
    )


def create_empty_df(spark: SparkSession, table: Table) -> DataFrame:
    """Create an empty DataFrame with the table's schema."""
    columns = ", ".join(
        f"CAST(NULL AS {field.type}) AS {field.name}" for field in table.fields
    )
    return spark.sql(f"SELECT {columns} WHERE false")


def from_records(
    spark: SparkSession, records: list[Mapping[str, Any]], ddl: str
) -> DataFrame:
    """Create a DataFrame from a small list of records without starting Python workers."""
    payload = lit(json.dumps(records, default=str))
    parsed = from_json(payload, f"array<struct<{ddl}>>", {"mode": "FAILFAST"})
    return spark.range(0, 1, numPartitions=1).select(inline(parsed))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for the DataFrame without triggering a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def hint_shuffle_if_large(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint if the DataFrame has grown too large to broadcast.

    Spark estimates table size from compressed files, scaled down to the selected columns. Without
    the hint, it can broadcast an id column that is dozens of times its threshold in memory.
    """
    return df.hint("merge") if estimated_bytes(df) > _BROADCAST_THRESHOLD_BYTES else df


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Drop most rows whose `key` is not in `keys_df` to reduce a downstream shuffle.

    The Bloom filter allows false positives, increasingly so beyond about ten million keys, so
    the caller must still join on the key itself.
    """
    return _bloom_join(df, keys_df, key, "left_semi")


def bloom_anti_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return exactly the rows that `bloom_prefilter` drops."""
    return _bloom_join(df, keys_df, key, "left_anti")


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, waiting for all before raising any error."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _bloom_join(df: DataFrame, keys_df: DataFrame, key: str, how: str) -> DataFrame:
    """Join against a broadcast Bloom filter built from `keys_df`.

    Each key sets four bits in one word. The broadcast has at most one row per word.
    """
    key_hash = f"xxhash64({key})"
    word_index = expr(f"shiftrightunsigned({key_hash}, {64 - _BLOOM_WORD_BITS})")
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in (0, 6, 12, 18)
        )
    )
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (bloom_df["_word"] == word_index) & (
        bloom_df["_bits"].bitwiseAND(mask) == mask
    )
    return df.join(broadcast(bloom_df), might_contain, how)
