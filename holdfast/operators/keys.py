"""Generate surrogate keys without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, expr, lit, lower

from holdfast.frames import bloom_prefilter, get_shuffle_partitions
from holdfast.operators.skew import salt
from holdfast.sources.workspace import materialize

_BUCKETS_PER_TASK = 8
# Number of low bits `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33


def with_unique_keys(
    df: DataFrame, key_column: str, last_key: int, id_column: str | None = None
) -> DataFrame:
    """Add unique keys greater than `last_key`, in one pass and with few gaps.

    Rows are hashed into n buckets, and bucket i uses offsets i, i + n, i + 2n and so on. The
    optional `id_column` uniquely identifies each row and makes the keys deterministic.
    """
    num_buckets = _BUCKETS_PER_TASK * get_shuffle_partitions(df)
    bucket = (
        expr(f"pmod(xxhash64({id_column}), {num_buckets})")
        if id_column
        else salt(df, num_buckets)
    )
    row_number = f"row_number() OVER (PARTITION BY _lane ORDER BY {id_column or ', '.join(df.columns)})"
    key = expr(f"{last_key}L + 1 + _lane + ({row_number} - 1L) * {num_buckets}")
    return df.withColumn("_lane", bucket).withColumn(key_column, key).drop("_lane")


def with_gapless_keys(
    df: DataFrame, key_column: str, last_key: int, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add consecutive keys starting at `last_key` + 1, ordered by `order_by`.

    The sorted rows are materialized because Spark resamples range partition bounds whenever a
    plan runs. Each key is then derived from the in-partition row number and the partition offset.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).selectExpr(
            "*",
            "spark_partition_id() AS _range",
            f"monotonically_increasing_id() % {1 << _ROW_BITS}L + 1 AS _place",
        ),
        "sorted",
    )
    offset_df = with_partition_offset(sorted_df, "_range", ["_range"], "_before")
    return offset_df.selectExpr(
        *df.columns, f"{last_key}L + _before + _place AS {key_column}"
    )


def keys_for_new_ids(
    new_df: DataFrame, existing_df: DataFrame, business_key: str, surrogate_key: str
) -> DataFrame:
    """Assign surrogate keys to new lowercased ids in id order, after the maximum existing key."""
    ids = new_df.where(f"{business_key} IS NOT NULL").select(
        lower(business_key).alias(business_key)
    )
    existing_ids = (
        bloom_prefilter(existing_df, ids, business_key).select(business_key).distinct()
    )
    new_ids = ids.distinct().join(existing_ids, business_key, "left_anti")
    last_key = existing_df.selectExpr(f"coalesce(max({surrogate_key}), 0)").first()[0]
    return with_gapless_keys(new_ids, surrogate_key, last_key, [business_key])


def with_partition_offset(
    df: DataFrame,
    partition_column: str,
    order_by: Sequence[Column | str],
    offset_column: str,
) -> DataFrame:
    """Add the total row count of all preceding partitions, each being one task's output.

    The running total and the broadcast hold one row per task, regardless of input size.
    """
    preceding_window = Window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset_expr = coalesce(F.sum("count").over(preceding_window), lit(0)).alias(
        offset_column
    )
    offsets = df.groupBy(partition_column).count().select(partition_column, offset_expr)
    return df.join(broadcast(offsets), partition_column)
