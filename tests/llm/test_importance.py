import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from holdfast.llm import importance, queries
from holdfast.llm.importance import (
    ImportanceModel,
    fit_importance,
    ngram_buckets,
    resample,
)
from tests.llm.corpora import (
    EDGE_CASE_IDS,
    collect_by_doc_id,
    create_documents_df,
    create_df,
    sorted_ids,
    text,
)

LABELS_SCHEMA = "doc_id long, quality int"


def get_ngram_buckets(doc_text, bits=14):
    return ngram_buckets(pa.array([doc_text]), bits)[0].ravel().tolist()


def test_weights_are_likelihood_ratios_and_top_sampling_keys_are_kept(spark):
    texts = [text(seed, 40) for seed in range(30)] + ["$$ buy ## now " * 9] * 10
    docs = create_documents_df(spark, texts).repartition(3)
    rows_by_id = collect_by_doc_id(
        resample(docs, fit_importance(docs.where("doc_id < 20"), docs), share=0.75)
    )
    target_counts, raw_counts = (
        Counter(b for doc_text in corpus for b in get_ngram_buckets(doc_text))
        for corpus in (texts[:20], texts)
    )
    scale = target_counts.total() / raw_counts.total()
    for doc_id, doc_text in enumerate(texts):
        expected = sum(
            math.log((target_counts[b] + 10) / (raw_counts[b] * scale + 10))
            for b in get_ngram_buckets(doc_text)
        )
        assert rows_by_id[doc_id].log_weight == pytest.approx(expected, abs=1e-3)
    ranked_rows = sorted(rows_by_id.values(), key=lambda row: -row.sampling_key)
    assert [row.kept for row in ranked_rows] == [True] * 30 + [False] * 10
    assert {row.doc_id for row in ranked_rows[:30]} == set(range(30))


def test_small_sample_is_proportional_to_weights(spark):
    log_ratios = np.zeros(1 << 14, np.int64)
    log_ratios[get_ngram_buckets("heavy")[0]] = round(math.log(3) * 2**20)
    docs = create_documents_df(spark, ["heavy", "light"] * 10_000)
    sampled_rows = (
        resample(docs, ImportanceModel(14, log_ratios), share=0.04)
        .where("kept")
        .collect()
    )
    assert len(sampled_rows) == 800
    assert sum(row.text == "heavy" for row in sampled_rows) / 800 == pytest.approx(
        0.75, abs=0.05
    )


def test_resampling_agrees_with_held_out_labels(spark, large_data_dir):
    docs, labels = (
        queries.read_table(spark, large_data_dir, t) for t in ("documents", "labels")
    )
    sample_df = importance.resample_by_labels(docs, labels.where("doc_id % 2 = 0"))
    holdout_df = sample_df.join(labels.where("doc_id % 2 = 1"), "doc_id")
    keep_rates = dict(
        holdout_df.groupBy("quality").agg(expr("avg(int(kept))")).collect()
    )
    assert keep_rates[1] > 0.97 and keep_rates[0] < 0.15


def test_query_sample_fraction_equals_positive_label_rate(spark, data_dir):
    positive_rate = (
        queries.read_table(spark, data_dir, "labels")
        .selectExpr("avg(quality)")
        .first()[0]
    )
    rows = queries.importance_sample(spark, data_dir).collect()
    assert sum(row.kept for row in rows) == round(positive_rate * len(rows))


def test_handles_edge_case_rows_and_labels(spark, odd_docs):
    labels = create_df(
        spark, [(4, 1), (5, 1), (6, 0), (7, None), (None, 0), (99, 0)], LABELS_SCHEMA
    )
    rows = importance.resample_by_labels(odd_docs, labels).collect()
    assert sorted_ids(rows) == EDGE_CASE_IDS and sum(row.kept for row in rows) in (6, 7)
    assert {row.log_weight for row in rows if row.doc_id in (1, 2, 3)} == {0}
    assert len({(row.sampling_key, row.kept) for row in rows if row.doc_id == 5}) == 1


def test_empty_labels_leave_documents_unchanged(spark, odd_docs, no_docs):
    empty_labels = create_df(spark, [], LABELS_SCHEMA)
    assert (
        importance.keep_good_documents(odd_docs, empty_labels).collect()
        == odd_docs.collect()
    )
    assert importance.keep_good_documents(no_docs, empty_labels).collect() == []
