import heapq
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from holdfast.llm import queries
from holdfast.llm.sharding import (
    assign_shards,
    allocate_groups,
    stored_size,
    write_shards,
)
from tests.llm.corpora import EDGE_CASE_IDS, create_documents_df, sorted_ids, text


def compute_greedy_shard_loads(weights, num_shards):
    """Return per-shard loads after assigning groups, largest first, to the least-loaded shard."""
    loads = [(0, shard) for shard in range(num_shards)]
    for weight in sorted(weights, reverse=True):
        heapq.heapreplace(loads, (loads[0][0] + weight, loads[0][1]))
    return {shard: load for load, shard in loads}


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@given(
    st.dictionaries(st.integers(0, 500), st.integers(1, 200), max_size=8),
    st.integers(1, 7),
)
def test_batch_allocation_matches_sequential_allocation(histogram, num_shards):
    loads = [(0, shard) for shard in range(num_shards)]
    for weight in sorted(histogram, reverse=True):
        assert (
            allocate_groups(loads, weight, histogram[weight]).total()
            == histogram[weight]
        )
    expected = compute_greedy_shard_loads(Counter(histogram).elements(), num_shards)
    assert {shard: load for load, shard in loads} == expected


def test_shard_plan_loads_match_greedy_scheduling(spark, data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    texts = {
        doc_id: doc.encode() for doc_id, doc in zip(table["doc_id"], table["text"])
    }
    rows = queries.shard_plan(spark, data_dir).collect()
    loads, weights = Counter(), Counter()
    for row in rows:
        doc_bytes = texts[row.doc_id]
        assert (row.size, row.text_crc32, row.law) == (
            len(doc_bytes) + 16,
            zlib.crc32(doc_bytes),
            "bytes",
        )
        loads[row.shard] += row.size
        weights[doc_bytes, row.shard] += row.size
    assert len(rows) == len(texts) and len(weights) == len(set(texts.values()))
    assert loads == compute_greedy_shard_loads(weights.values(), queries.NUM_SHARDS)
    assert_contiguous_slots(rows)


def test_assignment_with_ties_and_skew_is_independent_of_partitioning(
    spark, as_if_large
):
    docs_df = create_documents_df(
        spark, ["hot"] * 300 + [f"{i:03}" for i in range(600)]
    )
    plans = [
        sorted(assign_shards(input_df, 4, stored_size(), col("text")).collect())
        for input_df in (docs_df, docs_df.repartition(5))
    ]
    assert plans[0] == plans[1]
    assert Counter(row.shard for row in plans[0]) == {0: 300, 1: 200, 2: 200, 3: 200}
    assert_contiguous_slots(plans[0])


def test_assigns_slots_to_all_edge_case_rows(odd_docs, no_docs):
    rows = assign_shards(odd_docs, 3, stored_size(), col("text")).collect()
    assert sorted_ids(rows) == EDGE_CASE_IDS
    assert len({row.shard for row in rows if row.doc_id == 5}) == 1
    assert {(row.size, row.row) for row in rows} == {("own size", "own row")}
    assert_contiguous_slots(rows)
    assert assign_shards(no_docs, 3, stored_size(), col("text")).collect() == []


def test_writes_all_documents_to_shards_in_slot_order(spark, tmp_path):
    texts = [text(i % 30, 5 + i % 30) for i in range(50)]
    write_shards(create_documents_df(spark, texts), 3, str(tmp_path / "shards"))
    written_texts = []
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert [row["slot"] for row in rows] == list(range(len(rows)))
        written_texts += [row["text"] for row in rows]
    assert sorted(written_texts) == sorted(texts)
