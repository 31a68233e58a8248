"""Near-duplicate document detection using tensored MinHash LSH.

1. Collapse documents with identical shingle sets into one node.
2. Assign nodes to the same bucket when they share a left and a right half key.
3. Compare each bucket's members with its most representative member (the pivot), which connects
   a group of near duplicates in a linear number of comparisons.
4. Resolve buckets that still span several components with an exact search on rare shingles.

Every edge is verified against the full shingle sets. No step enumerates all pairs in a bucket or
caps its size, and only candidate texts are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    max_by,
    monotonically_increasing_id,
    row_number,
    struct,
    xxhash64,
)

from holdfast.frames import bloom_prefilter
from holdfast.llm.batches import map_text_batches, sanitize_text, with_arrow_columns
from holdfast.llm.components import connected_components
from holdfast.llm.groups import (
    salted_left_join,
    row_key,
    with_group_totals,
    drop_by_row_key,
)
from holdfast.llm.minhash import TensoredMinHash
from holdfast.sources.workspace import ScratchSpace, materialize

# A half key shared by more nodes than this is treated as a hot key.
_RARE_SHINGLE_THRESHOLD = 16
# Target pairs per salt value (`lane`) and maximum salt values per text. Once the maximum is
# reached, each salt value receives more pairs.
_LANE_PAIRS, _MOST_LANES = 64, 1 << 14


def find_near_duplicate_groups(
    docs: DataFrame, scheme: TensoredMinHash = TensoredMinHash()
) -> DataFrame:
    """Assign each document a `component_id`, the smallest id in its connected component.

    Returns `doc_id`, `n_shingles`, `component_id`, `kept` (the document has that id), `n_rows` and
    `row_key`; other input columns are ignored. Null texts and texts without words match nothing,
    and long texts are not truncated. Rows with the same id and text collapse into one document,
    with their count in `n_rows`. A document with a null id is matched normally, but is kept only
    if every id in its group is null. Empty input produces empty output.
    """
    with ScratchSpace() as scratch:
        signatures = scratch.table(_compute_signatures(docs, scheme), "signatures")
        members = scratch.table(_with_representative_node(signatures), "members")
        nodes = signatures.join(
            members.where("row = node").select("row"), "row", "left_semi"
        )
        buckets = _build_lsh_buckets(
            nodes.withColumnRenamed("row", "node"), scheme, scratch
        )
        keys = signatures.selectExpr("row AS node", "row_key")
        texts = docs.select(row_key(), sanitize_text())

        pivot_pairs = buckets.where("node != pivot").selectExpr(
            "node", "pivot AS other"
        )
        roots = connected_components(
            _confirmed(pivot_pairs, keys, texts, scheme, scratch), scratch
        )
        unresolved = _with_texts(
            _find_unresolved_nodes(buckets, roots), keys, texts, scratch
        )
        unresolved = scratch.table(unresolved, "unsettled")
        pairs = _find_rare_shingle_pairs(unresolved, scheme, scratch)
        extra_edges = _confirmed(
            pairs, keys, unresolved.select(texts.columns), scheme, scratch
        )
        roots = connected_components(roots.union(extra_edges), scratch)

        member_roots = salted_left_join(members, roots, "node", "row").withColumn(
            "root", _root_or_node()
        )
        min_doc_id = F.min("row_key.doc_id").alias("component_id")
        groups = with_group_totals(member_roots, "root", "row", min_doc_id).selectExpr(
            "row_key.doc_id AS doc_id",
            "n_shingles",
            "component_id",
            "row_key.doc_id <=> component_id AS kept",
            "n_rows",
            "row_key",
        )
        return materialize(groups, "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame, scheme: TensoredMinHash = TensoredMinHash()
) -> DataFrame:
    """Return one row, with all columns, per document kept by `find_near_duplicate_groups`."""
    groups = find_near_duplicate_groups(docs, scheme)
    return drop_by_row_key(
        docs, groups.where("NOT kept"), repeated=groups.where("n_rows > 1")
    )


def _compute_signatures(docs: DataFrame, scheme: TensoredMinHash) -> DataFrame:
    schema = "n_shingles long, set_digest binary, halves array<long>"
    signatures = with_arrow_columns(
        docs.select(row_key(), "text"), scheme.sign, schema, sanitize_text()
    )
    return signatures.drop("text").withColumn("row", monotonically_increasing_id())


def _with_representative_node(signatures: DataFrame) -> DataFrame:
    """Assign each document a `node`, the representative row for its shingle set."""
    documents = signatures.groupBy("row_key", "n_shingles", "set_digest").agg(
        F.min("row").alias("row"), count("*").alias("n_rows")
    )
    with_first_row = with_group_totals(
        documents, "set_digest", "row", F.min("row").alias("first_row")
    )
    return with_first_row.selectExpr(
        "row_key",
        "n_shingles",
        "n_rows",
        "row",
        "if(n_shingles > 0, first_row, row) AS node",
    )


def _build_lsh_buckets(
    nodes: DataFrame, scheme: TensoredMinHash, scratch: ScratchSpace
) -> DataFrame:
    """Return the members of every non-singleton LSH bucket, each with the bucket's `pivot`.

    Half keys are counted before pairing, since a unique key cannot produce a collision. Shared
    keys are replaced by a hash of their node set, which deduplicates buckets with the same members.
    All hot right half keys map to one value. This can only merge buckets, and puts a member of a
    large group in one bucket per left half key instead of one per table.

    The pivot is the member whose half keys have the highest total frequency.
    """
    half_keys = nodes.selectExpr("node", "posexplode(halves) AS (place, half)")
    shared_keys = with_group_totals(
        half_keys.selectExpr("node", "half", f"place < {scheme.halves} AS is_left"),
        "half",
        "node",
        count("*").alias("n_holders"),
        bit_xor(xxhash64("node")).alias("holders"),
        having="n_holders > 1",
    )
    right_key_expr = f"if(n_holders > {_RARE_SHINGLE_THRESHOLD}, 0, holders)"
    keys_by_node = shared_keys.groupBy("node").agg(
        expr("collect_set(holders) FILTER (WHERE is_left) AS lefts"),
        expr(f"collect_set({right_key_expr}) FILTER (WHERE NOT is_left) AS rights"),
        F.sum("n_holders").alias("typicality"),
    )
    bucket_keys = (
        scratch.table(keys_by_node, "shared-halves")
        .withColumn("left_half", explode("lefts"))
        .withColumn("right_half", explode("rights"))
        .select(
            "node", "typicality", xxhash64("left_half", "right_half").alias("bucket")
        )
    )
    buckets = with_group_totals(
        bucket_keys,
        "bucket",
        "node",
        count("*").alias("n_members"),
        max_by("node", struct("typicality", "node")).alias("pivot"),
        having="n_members > 1",
    )
    return scratch.table(buckets.select("bucket", "node", "pivot"), "buckets")


def _with_texts(
    df: DataFrame, keys: DataFrame, texts: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Add each node's `row_key` and `text`, using a Bloom filter to avoid shuffling other texts."""
    keyed_nodes = scratch.table(df.join(keys, "node"), "wanted")
    return (
        bloom_prefilter(texts, keyed_nodes, "row_key")
        .dropDuplicates(["row_key"])
        .join(keyed_nodes, "row_key")
    )


def _salt_pairs(pairs: DataFrame) -> DataFrame:
    """Assign each distinct pair a salt (`lane`) and add a self-pair of `other` per salt value.

    The pivot of a very large group gets many salt values, spreading its comparisons across tasks.
    """
    with_counts = with_group_totals(
        pairs.distinct(), "other", "node", count("*").alias("n_pairs")
    )
    n_salts = f"least(ceil(n_pairs / {_LANE_PAIRS}), {_MOST_LANES})"
    salted = with_counts.withColumn("lane", expr(f"pmod(xxhash64(node), {n_salts})"))
    return salted.selectExpr(
        "explode(array(node, other)) AS node", "other", "lane"
    ).distinct()


def _confirmed(
    pairs: DataFrame,
    keys: DataFrame,
    texts: DataFrame,
    scheme: TensoredMinHash,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the candidate pairs that meet the similarity threshold.

    The row for `other` sorts first in each salted group, so the remaining rows can be compared
    with it in one streaming pass.
    """

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_match = []
            for is_reference, shingles in zip(
                batch["leads"].to_pylist(), scheme.shingle_sets(batch["text"])
            ):
                if is_reference:
                    reference = shingles
                is_match.append(
                    not is_reference and scheme.are_similar(shingles, reference)
                )
            yield batch.select(["node", "other"]).filter(is_match)

    sorted_pairs = (
        _with_texts(_salt_pairs(pairs), keys, texts, scratch)
        .selectExpr("node", "other", "lane", "node = other AS leads", "text")
        .repartition("other", "lane")
        .sortWithinPartitions("other", "lane", desc("leads"))
    )
    return map_text_batches(sorted_pairs, verify_pairs, "node long, other long")


def _root_or_node() -> Column:
    return coalesce("root", "node")


def _find_unresolved_nodes(buckets: DataFrame, roots: DataFrame) -> DataFrame:
    """Return nodes that share a bucket with a not-yet-compared node from another component."""
    mixed_buckets = with_group_totals(
        buckets.where("node != pivot")
        .join(roots, "node", "left")
        .withColumn("root", _root_or_node()),
        "bucket",
        "node",
        expr("min(root) < max(root) AS is_divided"),
        having="is_divided",
    )
    nodes = mixed_buckets.select("node", "root").distinct()
    return with_group_totals(nodes, "root", "node", count("*").alias("group_size"))


def _find_rare_shingle_pairs(
    nodes: DataFrame, scheme: TensoredMinHash, scratch: ScratchSpace
) -> DataFrame:
    """Generate cross-component candidate pairs by prefix filtering, with no false negatives.

    With each set sorted rarest shingle first, a pair's overlap is bounded by the suffix starting
    at its first common shingle. This gives every shingle a `reach`: the size of the largest set
    that can still meet the threshold. A shingle's largest component is never joined with itself.
    """
    percent = scheme.similarity_percent
    shingle_sets = with_arrow_columns(
        nodes, scheme.shingle_lists, "shingles array<long>", col("text")
    )
    postings = scratch.table(
        shingle_sets.drop("row_key", "text"), "shingles"
    ).selectExpr(
        "node",
        "root",
        "group_size",
        "bigint(size(shingles)) AS size",
        "explode(shingles) shingle",
    )
    shared_shingles = with_group_totals(
        postings, "shingle", "node", count("*").alias("n_sets"), having="n_sets > 1"
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("n_sets"), "shingle")
    prefixes = (
        shared_shingles.withColumn(
            "rest", row_number().over(frequency_window).cast("long")
        )
        .where(f"100 * rest >= {percent} * size")
        .withColumn("reach", expr(f"rest * {100 + percent} DIV {percent} - size"))
    )
    candidates = with_group_totals(
        scratch.table(prefixes, "prefixes"),
        "shingle",
        "node",
        expr("min(root) < max(root) AS is_divided"),
        expr("max_by(root, (group_size, root)) AS main_root"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        having="is_divided AND least_size <= most_reach",
    ).where("least_size <= reach AND size <= most_reach")
    candidates = scratch.table(candidates, "contested")
    smaller_components = candidates.where("root != main_root").selectExpr(
        "shingle",
        "node AS other",
        "root AS its_root",
        "size AS its_size",
        "reach AS its_reach",
    )
    return (
        candidates.join(smaller_components, "shingle")
        .where("root = main_root OR root < its_root")
        .where("its_size <= reach AND size <= its_reach")
        .select("node", "other")
    )
