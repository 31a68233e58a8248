"""Grouped operations and joins that stay parallel under heavy key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, pmod, struct, xxhash64

from holdfast.frames import bloom_prefilter, bloom_anti_join
from holdfast.llm.batches import unique_column_name

# One salt per bit of a long, so a single bitmask records which salts a group uses.
_NUM_SALTS = 64
_NUM_BUCKETS = 1024


def with_group_totals(
    df: DataFrame,
    group_key: str,
    salt_by: str,
    *agg_exprs: Column,
    having: str = "true",
) -> DataFrame:
    """Add group aggregates to each row, keeping only the groups that satisfy `having`.

    Unlike a window function, this does not shuffle a whole group to one partition. Each task
    computes partial aggregates, and the results are joined back on a key salted by `salt_by`.
    """
    salted = _with_salt(df, salt_by)
    totals = salted.groupBy(group_key).agg(
        *agg_exprs, expr("bit_or(shiftleft(1L, _salt)) AS _salts")
    )
    used_salts = (
        f"filter(sequence(0, {_NUM_SALTS - 1}), salt -> getbit(_salts, salt) = 1)"
    )
    salted_totals = totals.where(having).withColumn("_salt", explode(expr(used_salts)))
    return salted.join(salted_totals, [group_key, "_salt"]).drop("_salt", "_salts")


def salted_left_join(
    df: DataFrame, lookup: DataFrame, join_key: str, salt_by: str
) -> DataFrame:
    """Left join to a `lookup` table with few rows per key, salting the key to avoid skew.

    Salts are derived from the `salt_by` column. Each lookup row is replicated once per salt that
    its key uses.
    """
    salted = _with_salt(df, salt_by)
    salted_lookup = salted.select(join_key, "_salt").distinct().join(lookup, join_key)
    return salted.join(salted_lookup, [join_key, "_salt"], "left").drop("_salt")


def with_group_row_number(
    df: DataFrame, group_key: str, id_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Number each group's rows consecutively from 0, in a pseudorandom order set by `id_cols`.

    Each group is hashed into buckets that are numbered independently. Only the group's bucket
    sizes are processed in a single task.
    """
    bucketed = df.withColumn("_lane", pmod(xxhash64(*id_cols), _NUM_BUCKETS))
    running_total = F.sum("count").over(Window.partitionBy(group_key).orderBy("_lane"))
    bucket_sizes = bucketed.groupBy(group_key, "_lane").count()
    bucket_offsets = bucket_sizes.select(
        group_key, "_lane", (running_total - col("count")).alias("_start")
    )
    row_number = F.row_number().over(
        Window.partitionBy(group_key, "_lane").orderBy(*id_cols)
    )
    return bucketed.join(bucket_offsets, [group_key, "_lane"]).select(
        *df.columns, (col("_start") + row_number - 1).alias(output_col)
    )


def row_key() -> Column:
    """Build a composite key that identifies a document even if its id is null or not unique."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("row_key")


def drop_by_row_key(
    docs: DataFrame, keys_to_drop: DataFrame, repeated: DataFrame | None = None
) -> DataFrame:
    """Drop documents whose `row_key` is in `keys_to_drop`, preserving all columns.

    If given, `repeated` must list every duplicated key, and each is deduplicated to one row.
    Only rows that match a Bloom filter of the keys are shuffled.
    """
    key_col = unique_column_name()
    keyed_docs = docs.withColumn(key_col, row_key())
    bloom_keys = keys_to_drop = keys_to_drop.select(col("row_key").alias(key_col))
    if repeated is not None:
        bloom_keys = keys_to_drop.union(repeated.select("row_key"))
    candidates = bloom_prefilter(keyed_docs, bloom_keys, key_col)
    if repeated is not None:
        candidates = candidates.dropDuplicates([key_col])
    retained_candidates = candidates.join(
        keys_to_drop, candidates[key_col] == keys_to_drop[key_col], "left_anti"
    )
    return (
        bloom_anti_join(keyed_docs, bloom_keys, key_col)
        .union(retained_candidates)
        .drop(key_col)
    )


def _with_salt(df: DataFrame, salt_by: str) -> DataFrame:
    return df.withColumn("_salt", pmod(F.hash(salt_by), _NUM_SALTS))
