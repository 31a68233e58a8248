import os
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from holdfast.llm import qgrams, queries
from holdfast.llm.decontamination import (
    flag_contamination,
    drop_contaminated,
    find_leaks,
)
from holdfast.llm.qgrams import MatchConfig, PassageIndex
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_IDS,
    collect_by_doc_id,
    create_documents_df,
    create_df,
    sorted_ids,
    text,
)

ITEMS_SCHEMA = "item_id long, text string"


def compute_substring_edit_distance(passage, doc_text):
    """Return the minimum edit distance to any substring, using full dynamic programming."""
    costs = [0] * (len(doc_text) + 1)
    for row, passage_char in enumerate(passage, 1):
        prev_costs, costs = costs, [row]
        for column, doc_char in enumerate(doc_text):
            substitution_cost = prev_costs[column] + (passage_char != doc_char)
            costs.append(
                min(substitution_cost, prev_costs[column + 1] + 1, costs[-1] + 1)
            )
    return min(costs)


def corrupt_item(item, n_edits, rng):
    """Return a copy of `item` with random deletions, substitutions and insertions."""
    for _ in range(n_edits):
        pos = rng.randrange(len(item))
        item = (
            item[:pos] + rng.choice(["", "a", "c", item[pos] + "b"]) + item[pos + 1 :]
        )
    return item


@pytest.mark.parametrize("at_once", [1 << 13, 40])
def test_qgram_filter_matches_brute_force_alignment(monkeypatch, at_once):
    monkeypatch.setattr(qgrams, "_HITS_AT_ONCE", at_once)
    monkeypatch.setattr(qgrams, "_REGIONS_AT_ONCE", at_once)
    rng = random.Random(at_once)
    config = MatchConfig(passage_chars=24, edit_percent=17, q=3, min_chars=10)
    items = ["".join(rng.choices("abcd", k=size)) for size in (9, 12, 24, 37)] + [
        "ab" * 12
    ]
    passages = [
        item[pos : pos + 24]
        for item in items[1:]
        for pos in range(max(len(item) - 23, 1))
    ]
    noise = ["".join(rng.choices("abcd", k=rng.randrange(12))) for _ in range(151)]
    texts = [
        prefix + corrupt_item(rng.choice(items), rng.randrange(8), rng) + suffix
        for prefix, suffix in zip(noise, noise[1:])
    ]
    expected = {
        (text_idx, passage_idx): edits
        for text_idx, doc_text in enumerate(texts)
        for passage_idx, passage in enumerate(passages)
        if (edits := compute_substring_edit_distance(passage, doc_text))
        <= len(passage) * 17 // 100
    }
    actual = {}
    for matches in PassageIndex(pa.array(items), config).search(pa.array(texts)):
        for text_idx, passage_idx, edits in zip(
            matches.text, matches.passage, matches.edits
        ):
            actual[text_idx, passage_idx] = min(
                edits, actual.get((text_idx, passage_idx), edits)
            )
    assert actual == expected and len(expected) > 80


@pytest.mark.parametrize("edits", [8, 9])
def test_edit_distance_threshold_is_the_same_at_every_excerpt_offset(edits):
    item = text("excerpts", 40)
    # Synthetic excerpts, deliberately corrupted with a character that is not in the item.
    edit_positions = range(4, 4 + 9 * edits, 9)
    excerpts = [
        "".join(
            "x" if pos in edit_positions else item[start + pos] for pos in range(80)
        )
        for start in range(len(item) - 79)
    ]
    match_batches = PassageIndex(pa.array([item]), MatchConfig()).search(
        pa.array(excerpts)
    )
    matched_indices = {text_idx for batch in match_batches for text_idx in batch.text}
    assert matched_indices == (set(range(len(excerpts))) if edits == 8 else set())


@pytest.mark.parametrize("block_chars", [10**6, 1])
def test_finds_exact_partial_and_fuzzy_matches(spark, block_chars):
    item_a = text("one", 40)
    item_b = text("other", 40)
    texts = [
        f"😀  😀 {item_a} and more",
        f"{LONG_TEXT} {item_b}",
        item_a.upper().replace(" ", "!!\n"),
        f"{text(1)} {item_a[50:150]} {text(2)}",
        "".join("x" if pos % 15 == 7 else char for pos, char in enumerate(item_b)),
        f"{text(3)} {item_a[:50]}",
        item_a[50:100],
    ]
    benchmark = create_df(spark, [(10, item_a), (20, item_b)], ITEMS_SCHEMA)
    leaks = collect_by_doc_id(
        find_leaks(
            create_documents_df(spark, texts), benchmark, block_chars=block_chars
        )
    )
    assert {i: row.item_id for i, row in leaks.items()} == {
        0: 10,
        1: 20,
        2: 10,
        3: 10,
        4: 20,
    }
    assert [texts[i][leaks[i].start : leaks[i].end] for i in (0, 1)] == [item_a, item_b]
    assert [leaks[i].coverage == 1 for i in range(5)] == [True, True, True, False, True]
    assert (leaks[2].edits, leaks[4].edits) == (0, 5)


def test_benchmark_is_read_and_indexed_only_on_executors(spark, monkeypatch):
    items = [(item_id, text(item_id, 30)) for item_id in range(6)]
    docs = create_df(spark, items).repartition(4)
    benchmark = create_df(spark, items, ITEMS_SCHEMA)
    driver_pid = os.getpid()
    original_init = PassageIndex.__init__

    def init_on_executor_only(*args):
        if os.getpid() == driver_pid:
            raise AssertionError("the index was built outside a task")
        original_init(*args)

    # The library is pickled by value, so this patch also reaches the executors.
    monkeypatch.setattr(PassageIndex, "__init__", init_on_executor_only)
    monkeypatch.setattr(type(benchmark), "toLocalIterator", None)
    leaks = find_leaks(docs, benchmark, block_chars=500)
    actual = sorted((row.doc_id, row.item_id, row.coverage) for row in leaks.collect())
    assert actual == [(item_id, item_id, 1) for item_id, _ in items]


def test_query_flags_all_exact_matches_and_requires_a_long_overlap(spark, data_dir):
    def read_normalized_texts(table_name):
        ids, texts, *_ = (
            pq.read_table(f"{data_dir}/{table_name}.parquet").to_pydict().values()
        )
        return dict(
            zip(ids, (re.sub(r"\W+", " ", raw_text.lower()) for raw_text in texts))
        )

    docs = read_normalized_texts("documents")
    items = [item.strip() for item in read_normalized_texts("benchmark").values()]
    rows_by_id = collect_by_doc_id(queries.benchmark_contamination(spark, data_dir))
    flagged_ids = {doc_id for doc_id, row in rows_by_id.items() if row.contaminated}
    exact_match_ids = {
        doc_id
        for doc_id, doc_text in docs.items()
        if any(item in doc_text for item in items)
    }
    assert (
        len(rows_by_id) == len(docs)
        and exact_match_ids
        and exact_match_ids <= flagged_ids
    )
    shingles = {item[pos : pos + 40] for item in items for pos in range(len(item) - 39)}
    assert all(
        any(shingle in docs[doc_id] for shingle in shingles)
        for doc_id in flagged_ids - exact_match_ids
    )


def test_handles_edge_case_documents_and_items(spark, odd_docs):
    duplicate_item = (3, text("twice", 30))
    items = [
        (1, None),
        (2, ""),
        (2, "xxx"),
        duplicate_item,
        duplicate_item,
        (None, text("no id", 30)),
    ]
    benchmark = create_df(spark, items, ITEMS_SCHEMA).selectExpr(
        "*", "1 AS doc_id", "2 AS item"
    )
    rows = flag_contamination(odd_docs, benchmark).collect()
    assert sorted_ids(rows) == EDGE_CASE_IDS
    leaks = [
        (row.doc_id, row.n_items, row.worst.item_id) for row in rows if row.contaminated
    ]
    assert sorted(leaks, key=str) == [(5, 1, 3), (5, 1, 3), (None, 1, None)]
    clean_rows = drop_contaminated(odd_docs, benchmark).collect()
    assert sorted(clean_rows) == odd_docs.where("doc_id != 5").collect()


def test_handles_empty_tables(spark, odd_docs, no_docs):
    assert (
        sorted_ids(
            drop_contaminated(odd_docs, create_df(spark, [], ITEMS_SCHEMA)).collect()
        )
        == EDGE_CASE_IDS
    )
    assert (
        flag_contamination(
            no_docs, create_df(spark, [(1, text(1))], ITEMS_SCHEMA)
        ).collect()
        == []
    )
