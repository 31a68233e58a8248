import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from holdfast.llm import queries
from holdfast.llm.language_model import score_documents, train_language_model
from holdfast.llm.log_bilinear import Architecture, LogBilinear, RowAdagrad
from tests.llm.corpora import (
    EDGE_CASE_IDS,
    collect_by_doc_id,
    create_documents_df,
    generate_words,
    sorted_ids,
    text,
)

SMALL_ARCHITECTURE = Architecture(
    classes=4, class_size=4, minibatch=64, noise_samples=2
)


def tokenize(doc):
    return [*(doc or "").encode().lower().split(), None]


def assert_unigram_columns(rows_by_id, texts, train_texts):
    counts = Counter(token for doc in train_texts for token in tokenize(doc))
    total = counts.total() + 0.1 * (len(counts) + 1)
    assert len(rows_by_id) == len(texts)
    for doc_id, doc in texts.items():
        token_counts, row = [counts[token] for token in tokenize(doc)], rows_by_id[
            doc_id
        ]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 0.1) / total) for c in token_counts)
        )


def test_log_bilinear_learns_cyclic_sequence_and_stays_normalized():
    model = LogBilinear(np.ones(13), SMALL_ARCHITECTURE)
    symbols = np.arange(13_000) % 13
    contexts = model.contexts(symbols, np.array([0, len(symbols)]))
    assert model.log_probabilities(contexts, symbols) == pytest.approx(
        -math.log(13), abs=1e-5
    )
    model.learn(
        contexts, symbols, RowAdagrad(model.weights, 0.5), np.random.default_rng(0)
    )
    assert model.log_probabilities(contexts, symbols).mean() > -0.3
    for context in contexts[:15]:
        log_probs = model.log_probabilities(np.tile(context, (13, 1)), np.arange(13))
        assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-5)


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    texts = dict(zip(table["doc_id"], table["text"]))
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    train_texts = [doc for doc_id, doc in texts.items() if doc_id not in held_out_ids]
    rows_by_id = collect_by_doc_id(queries.language_model_scores(spark, data_dir))
    assert_unigram_columns(rows_by_id, texts, train_texts)
    assert {row.train_tokens for row in rows_by_id.values()} == {
        sum(len(tokenize(t)) for t in train_texts)
    }
    held_out_rows = [row for row in rows_by_id.values() if row.held_out]
    assert {row.doc_id for row in held_out_rows} == held_out_ids
    gain = sum(row.score - row.base_score for row in held_out_rows) / sum(
        row.n_tokens for row in held_out_rows
    )
    assert gain > 0.1


def test_scores_match_for_broadcast_and_joined_counts(spark):
    texts = [text(seed, 60) for seed in range(80)]
    docs_df = create_documents_df(spark, texts)
    train_df = docs_df.where("doc_id < 60").coalesce(1)
    broadcast_rows, joined_rows = (
        collect_by_doc_id(
            score_documents(
                docs_df,
                train_language_model(
                    train_df, SMALL_ARCHITECTURE, [(1, 0.3)], broadcast_limit
                ),
            )
        )
        for broadcast_limit in (100_000, 40)
    )
    assert_unigram_columns(joined_rows, dict(enumerate(texts)), texts[:60])
    assert [joined_rows[i].score for i in broadcast_rows] == pytest.approx(
        [row.score for row in broadcast_rows.values()]
    )


def test_training_with_parameter_averaging_learns_word_order(spark):
    ordered = [
        f"{word}{position}" for position, word in enumerate(generate_words("verse", 12))
    ] * 8
    model = train_language_model(
        create_documents_df(spark, [" ".join(ordered)] * 200).repartition(4),
        SMALL_ARCHITECTURE,
    )
    shuffled = random.Random(1).sample(ordered, len(ordered))
    rows_by_id = collect_by_doc_id(
        score_documents(
            create_documents_df(spark, map(" ".join, (ordered, shuffled))), model
        )
    )
    assert rows_by_id[0].base_score == pytest.approx(rows_by_id[1].base_score)
    assert rows_by_id[0].perplexity < 2 and rows_by_id[1].perplexity > 12


def test_edge_case_rows_have_finite_scores(odd_docs, no_docs):
    model = train_language_model(odd_docs, SMALL_ARCHITECTURE)
    rows = score_documents(odd_docs, model).collect()
    assert sorted_ids(rows) == EDGE_CASE_IDS and all(
        -math.inf < row.score < 0 for row in rows
    )
    assert [row.n_tokens for row in rows if row.doc_id in (1, 2, 3)] == [1, 1, 1]
    first, second = (row.score for row in rows if row.doc_id == 5)
    assert first == pytest.approx(second)
    assert score_documents(no_docs, model).collect() == []


def test_all_tokens_are_out_of_vocabulary_with_empty_training_set(spark, no_docs):
    [row] = score_documents(
        create_documents_df(spark, ["a b"]), train_language_model(no_docs)
    ).collect()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (3, 0, 0, 0)
