"""Find and remove documents containing exact or fuzzy matches of benchmark passages.

The benchmark is split into blocks of bounded size. The tasks that read the documents load a block
from shared storage and index it, so the texts are scanned once per block and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    length,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from holdfast.frames import union
from holdfast.llm.batches import ddl_to_arrow_schema, map_text_batches, sanitize_text
from holdfast.llm.groups import row_key, drop_by_row_key
from holdfast.llm.qgrams import MatchConfig, PassageIndex
from holdfast.sources.workspace import materialize, scratch_table

BLOCK_CHARS = 1_000_000
_NUM_BUCKETS = 1024


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    match_config: MatchConfig = MatchConfig(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return one row per document and benchmark item (`item_id`, `text`) with a matching passage.

    The columns are `doc_id`, `item_id`, `coverage` (the fraction of the item's passages matched),
    `edits` (the minimum edit distance of any match), `start` and `end` (spanning all matches,
    accurate to within the edit budget) and `row_key`.

    Null and empty texts match nothing, and long texts are searched in full. Rows with the same id
    and text count once in either input, and null ids are reported as null. Other columns are
    ignored. If either input is empty, so is the result.
    """
    texts = docs.select(row_key(), sanitize_text())
    items = benchmark.select("item_id", sanitize_text()).distinct()
    id_ddl = f"row_key {texts.dtypes[0][1]}, item_id {items.dtypes[0][1]}"
    leaks = []
    with scratch_table(_assign_blocks(items, block_chars), "items") as assigned_items:
        for block_id in [
            row.block for row in assigned_items.select("block").distinct().collect()
        ] or [0]:
            block_items = assigned_items.where(col("block") == block_id)
            packed_items = block_items.agg(
                collect_list(struct("item_id", "text")).alias("items")
            )
            with scratch_table(packed_items, "block") as block:
                leaks.append(
                    materialize(
                        _find_block_leaks(texts, block, id_ddl, match_config), "leaks"
                    )
                )
    return union(leaks)


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, match_config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each row's `doc_id`, a `contaminated` flag and the matched item count (`n_items`).

    `worst` describes the leak with the highest coverage, with ties broken by highest item id, and
    is null for clean rows. Duplicate rows are preserved. See `find_leaks` for other edge cases.
    """
    leak_struct = struct("coverage", "item_id", "edits", "start", "end")
    leaks_by_doc = find_leaks(docs, benchmark, match_config).groupBy("row_key")
    leak_stats = leaks_by_doc.agg(
        count("*").alias("n_items"), F.max(leak_struct).alias("worst")
    )
    return (
        docs.select(row_key())
        .join(leak_stats, "row_key", "left")
        .selectExpr(
            "row_key.doc_id AS doc_id",
            "n_items IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "worst",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, match_config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows matched by `find_leaks`, preserving all columns and any clean duplicates."""
    return drop_by_row_key(docs, find_leaks(docs, benchmark, match_config))


def _assign_blocks(items: DataFrame, block_chars: int) -> DataFrame:
    """Assign each item a `block` based on its start offset in the concatenated item texts.

    Items are hashed into buckets, each with its own running total. Only the bucket sizes go
    through a single-partition window.
    """
    size = length("text") + 1
    bucketed = items.withColumn("lane", pmod(xxhash64("item_id", "text"), _NUM_BUCKETS))
    bucket_sizes = bucketed.groupBy("lane").agg(F.sum(size).alias("size"))
    bucket_offsets = bucket_sizes.selectExpr(
        "lane", "sum(size) OVER (ORDER BY lane) - size AS start"
    )
    window = Window.partitionBy("lane").orderBy("item_id", "text")
    with_offsets = bucketed.join(bucket_offsets, "lane").withColumn(
        "offset", F.sum(size).over(window) - size
    )
    return with_offsets.selectExpr(
        "item_id", "text", f"(start + offset) DIV {block_chars} AS block"
    )


def _attach_block_items(block: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the single-row block's `items` to the first row of each partition, and null elsewhere.

    The Cartesian product lets each task read the block directly from any storage Spark can access.
    """
    # This merges no partitions, but stops Spark assigning ids to a local relation before it is split.
    partitioned = texts.coalesce((1 << 31) - 1)
    # The low 33 bits of this id are the row number within the partition.
    flagged = partitioned.withColumn(
        "is_first", monotonically_increasing_id() % (1 << 33) == 0
    )
    items_or_null = block.coalesce(1).selectExpr("explode(array(items, NULL)) AS items")
    join_condition = expr("if(is_first, items IS NOT NULL, items IS NULL)")
    return flagged.join(
        items_or_null.hint("shuffle_replicate_nl"), join_condition
    ).drop("is_first")


def _find_block_leaks(
    texts: DataFrame, block: DataFrame, id_ddl: str, match_config: MatchConfig
) -> DataFrame:
    ddl = f"{id_ddl}, item long, n_passages long, passage long, edits long, start long, end long"
    schema = ddl_to_arrow_schema(ddl)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = None
        for batch in batches:
            if index is None:
                items = batch["items"][0].values
                item_ids, item_texts = (
                    items if len(items) else pa.nulls(1, items.type)
                ).flatten()
                index = PassageIndex(item_texts.fill_null(""), match_config)
                n_passages = np.bincount(index.item_of)
            for text_idx, passage_idx, *match_cols in index.search(batch["text"]):
                item_idx = index.item_of[passage_idx]
                id_cols = batch["row_key"].take(text_idx), item_ids.take(item_idx)
                yield pa.record_batch(
                    [
                        *id_cols,
                        item_idx,
                        n_passages[item_idx],
                        passage_idx,
                        *match_cols,
                    ],
                    schema,
                )

    matches = map_text_batches(_attach_block_items(block, texts), search_partition, ddl)
    grouped_matches = matches.groupBy("row_key", "item_id", "item", "n_passages")
    return grouped_matches.agg(
        expr("size(collect_set(passage)) / n_passages AS coverage"),
        F.min("edits").alias("edits"),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
    ).select(
        "row_key.doc_id", "item_id", "coverage", "edits", "start", "end", "row_key"
    )
