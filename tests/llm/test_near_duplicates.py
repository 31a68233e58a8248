import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from holdfast.llm import near_duplicates, queries, statements
from holdfast.llm.minhash import TensoredMinHash
from holdfast.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpora import (
    collect_by_doc_id,
    create_documents_df,
    create_df,
    generate_words,
    sorted_ids,
    run_reference_sql,
    text,
)


def compute_brute_force_components(texts):
    words = [doc.encode().lower().split() for doc in texts]
    shingle_sets = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, bool(w)))} for w in words
    ]
    component_ids = list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            low, high = sorted((component_ids[left], component_ids[right]))
            component_ids = [low if root == high else root for root in component_ids]
    return [
        (len(shingles), root) for shingles, root in zip(shingle_sets, component_ids)
    ]


def compute_spark_components(spark, texts):
    rows_by_id = collect_by_doc_id(
        find_near_duplicate_groups(create_documents_df(spark, texts).repartition(3))
    )
    return [(row.n_shingles, row.component_id) for _, row in sorted(rows_by_id.items())]


def apply_random_edits(words, num_edits, rng):
    words = list(words)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.random()}"
    return words


def test_query_matches_reference_sql(spark, data_dir):
    actual = sorted(map(tuple, queries.near_duplicates(spark, data_dir).collect()))
    assert actual == run_reference_sql(statements.NEAR_DUPLICATES_SQL, data_dir)


def test_half_key_collision_rate_matches_theory():
    minhash = TensoredMinHash()
    pairs = [(text(seed, 79), text(seed, 104)) for seed in range(400)]
    left_keys, right_keys = (
        np.array(minhash.sign(pa.array(side))[2].to_pylist()) for side in zip(*pairs)
    )
    collisions = (left_keys == right_keys).sum(axis=1)
    assert collisions.mean() == pytest.approx(48 * 0.75**3, rel=0.03)
    assert collisions.var() == pytest.approx(48 * 0.75**3 * (1 - 0.75**3), rel=0.2)
    assert minhash.miss_probability(0.75) < 5e-6


def test_chains_and_clusters_near_threshold_match_brute_force(spark, as_if_large):
    rng = random.Random(5)
    chain = [generate_words("chain")]
    for _ in range(25):
        chain.append(apply_random_edits(chain[-1], 3, rng))
    cluster = [
        apply_random_edits(generate_words("crowd"), rng.randint(1, 4), rng)
        for _ in range(150)
    ]
    shared_prefix_docs = [
        generate_words("passage", 64) + generate_words(seed, rng.randint(7, 20))
        for seed in range(150)
    ]
    texts = [" ".join(words) for words in chain + cluster + shared_prefix_docs]
    texts += [text("at", 79), text("at", 104), text("below", 78), text("below", 104)]
    texts += [
        "One two",
        "one\tTWO ",
        "one two three",
        "É",
        "é",
        "a a a a a a",
        "a a a a a",
    ]
    rng.shuffle(texts)
    assert compute_spark_components(spark, texts) == compute_brute_force_components(
        texts
    )


def test_comparison_count_is_linear_in_group_size(spark, monkeypatch):
    rng = random.Random(6)
    texts = [text("copy")] * 500 + [text("near")]
    texts += [
        " ".join(apply_random_edits(generate_words("near"), 3, rng)) for _ in range(500)
    ]
    texts += [f"{text('passage', 60)} {text(seed, 15)}" for seed in range(500)]
    comparison_counts = []
    original_confirmed = near_duplicates._confirmed

    def count_and_confirm(pairs_df, *args):
        comparison_counts.append(pairs_df.distinct().count())
        return original_confirmed(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", count_and_confirm)
    roots = [root for _, root in compute_spark_components(spark, texts)]
    assert roots == [0] * 500 + [500] * 501 + list(range(1001, 1501))
    assert sum(comparison_counts) < 10 * len(texts)


def test_skewed_pivot_is_salted_and_replicated_to_each_bucket(spark):
    pairs_df = spark.range(2, 3002).selectExpr(
        "id AS node", "if(id < 3000, 0L, 1L) AS other"
    )
    salted_rows = near_duplicates._salt_pairs(pairs_df.union(pairs_df)).collect()
    candidates = [row for row in salted_rows if row.node != row.other]
    bucket_sizes = Counter((row.other, row.lane) for row in candidates)
    assert sorted(row[:2] for row in candidates) == sorted(pairs_df.collect())
    assert sorted(row[1:] for row in salted_rows if row.node == row.other) == sorted(
        bucket_sizes
    )
    assert max(bucket_sizes.values()) < 100 and bucket_sizes[1, 0] == 2


def test_deduplication_preserves_distinct_edge_case_rows_and_columns(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert sorted(deduplicated_df.collect(), key=str) == sorted(
        odd_docs.distinct().collect(), key=str
    )


def test_handles_null_and_duplicate_ids(spark):
    rows = [(None, text(1)), (9, text(1)), (9, text(2)), (3, text(2)), (None, text(3))]
    rows += [(4, None), (5, ""), (5, "")]
    groups = find_near_duplicate_groups(create_df(spark, rows)).collect()
    assert sorted_ids(row for row in groups if row.kept) == [3, 4, 5, 9, None]
    assert {(row.doc_id, row.component_id) for row in groups if not row.kept} == {
        (None, 9),
        (9, 3),
    }
    assert {(row.doc_id, row.n_rows) for row in groups if not row.n_shingles} == {
        (4, 1),
        (5, 2),
    }


def test_empty_input_returns_no_rows(no_docs):
    assert drop_near_duplicates(no_docs).collect() == []
