"""Size-balanced sharding using longest-processing-time (LPT) scheduling.

Groups are assigned in descending size order to the least-loaded shard. LPT is sequential, but
equal-sized groups are interchangeable, so the heap only needs a histogram of group sizes. A corpus
of B bytes has fewer than sqrt(2B) distinct sizes. All per-group and per-row work runs in parallel.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    desc,
    expr,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from holdfast.llm.batches import ddl_to_arrow_schema
from holdfast.llm.groups import salted_left_join, with_group_row_number
from holdfast.sources.workspace import ScratchSpace, materialize

ROW_OVERHEAD_BYTES = 16
_ALLOCATIONS_SCHEMA = "weight long, shard int, first_turn long, turns long"


def stored_size(text_col: str = "text") -> Column:
    """Return a document's size in bytes, including row overhead. Null text counts as empty."""
    return coalesce(octet_length(text_col), lit(0)).cast("long") + ROW_OVERHEAD_BYTES


def assign_shards(
    df: DataFrame, num_shards: int, size: Column, together: Column
) -> DataFrame:
    """Add a zero-based `shard` id and a zero-based `slot` (row index within the shard).

    Rows with the same `together` value, including null, go to the same shard even if that causes
    skew. A null `size` counts as 0. Ties are broken by hash for groups and by id for shards, so the
    result does not depend on input order or partitioning. Duplicate rows each get their own slot.
    Existing `shard` and `slot` columns are replaced, and empty input returns an empty result.
    All columns are shuffled, so drop large text columns that are not needed downstream.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    packed_df = df.select(
        struct("*").dropFields("shard", "slot").alias("row"),
        xxhash64(together).alias("group"),
        coalesce(size.cast("long"), lit(0)).alias("size"),
    ).withColumn("id", expr("xxhash64(string(row))"))
    with ScratchSpace() as scratch:
        packed_df = scratch.table(packed_df, "sized")
        groups = scratch.table(
            packed_df.groupBy("group").agg(F.sum("size").alias("weight")), "groups"
        )
        ranked_groups = with_group_row_number(groups, "weight", ["group"], "turn")
        group_shards = (
            salted_left_join(
                ranked_groups,
                _plan_shard_allocations(groups, num_shards),
                "weight",
                "group",
            )
            .where("turn >= first_turn AND turn < first_turn + turns")
            .select("group", "shard")
        )
        sharded_df = salted_left_join(packed_df, group_shards, "group", "id").select(
            "row", "shard", "id"
        )
        sharded_df = materialize(sharded_df, "placed")
    return with_group_row_number(sharded_df, "shard", ["id"], "slot").select(
        "row.*", "shard", "slot"
    )


def write_shards(docs: DataFrame, num_shards: int, path: str) -> None:
    """Write documents as Parquet to a new directory, partitioned by `shard`.

    Identical texts share a shard. Reading a shard's files in name order yields rows in slot order.
    """
    sharded_df = assign_shards(
        docs, num_shards, stored_size(), coalesce("text", lit(""))
    )
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def allocate_groups(
    load_heap: list[tuple[int, int]], weight: int, count: int
) -> Counter[int]:
    """Allocate `count` equal-weight groups and return the number assigned to each shard.

    Updates the (load, shard) min-heap in place. Assigning groups one at a time would give the
    least-loaded shard at least an even share, so that share is assigned in a single step.
    """
    groups_per_shard: Counter[int] = Counter()
    while count:
        load, shard = load_heap[0]
        share = max(1, count // len(load_heap))
        heapq.heapreplace(load_heap, (load + share * weight, shard))
        groups_per_shard[shard] += share
        count -= share
    return groups_per_shard


def _plan_shard_allocations(groups: DataFrame, num_shards: int) -> DataFrame:
    """Return the range of group indices assigned to each shard, for each weight."""
    schema = ddl_to_arrow_schema(_ALLOCATIONS_SCHEMA)

    def schedule(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load_heap = [(0, shard) for shard in range(num_shards)]
        for batch in batches:
            allocations = []
            for weight, count in zip(*batch.to_pydict().values()):
                for shard, num_assigned in allocate_groups(
                    load_heap, weight, count
                ).items():
                    count -= num_assigned
                    allocations.append((weight, shard, count, num_assigned))
            yield pa.record_batch(list(zip(*allocations)), schema)

    histogram = groups.groupBy("weight").count().repartition(1)
    return histogram.sortWithinPartitions(desc("weight")).mapInArrow(
        schedule, _ALLOCATIONS_SCHEMA
    )
