"""Train a log-bilinear language model on a full corpus and score documents with it.

Each text is tokenized into words, with A-Z lowercased, followed by an end token. The most frequent
tokens get their own symbols in the neural model. All others share one symbol, whose probability is
split by smoothed count, with one share reserved for unseen tokens. The full token counts are stored
in a table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from holdfast.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    map_text_batches,
    sanitize_text,
    with_arrow_columns,
)
from holdfast.llm.log_bilinear import Architecture, LogBilinear, RowAdagrad
from holdfast.llm.words import Tokens, tokenize_lowercase
from holdfast.sources.workspace import materialize

SMOOTHING = 0.1
# (percentage of documents, learning rate) for each training stage. The short first stage aligns
# the embedding space across tasks before they train independently for longer.
TRAINING_SCHEDULE = ((10, 0.5), (30, 0.3), (60, 0.1))

_END_TOKEN = 0
_RARE_SYMBOL = 0
_TOKEN_BUFFER_SIZE = 1 << 22


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent tokens and their counts, in descending order, plus corpus-wide totals."""

    common: pd.Index
    counts: np.ndarray
    n_symbols: int
    n_tokens: int
    n_distinct: int

    @property
    def smoothed_total(self) -> float:
        return self.n_tokens + SMOOTHING * (self.n_distinct + 1)

    def symbol_counts(self) -> np.ndarray:
        """Return the smoothed count of each symbol, starting with the shared rare-token symbol."""
        frequent_counts = self.counts[: self.n_symbols - 1]
        rare_count = (
            self.n_tokens
            - frequent_counts.sum()
            + SMOOTHING * (self.n_distinct + 1 - len(frequent_counts))
        )
        return np.concatenate([[rare_count], frequent_counts + SMOOTHING])

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's index in `common` (-1 if absent) and its symbol."""
        ranks = self.common.get_indexer(tokens)
        return ranks, np.where(ranks + 1 < self.n_symbols, ranks + 1, _RARE_SYMBOL)


@dataclass(frozen=True)
class LanguageModel:
    """The full (`token`, `count`) table, plus the bounded vocabulary and network sent to tasks."""

    token_counts: DataFrame
    vocabulary: Vocabulary
    network: LogBilinear


def train_language_model(
    docs_df: DataFrame,
    architecture: Architecture = Architecture(),
    schedule: Sequence[tuple[int, float]] = TRAINING_SCHEDULE,
    max_common_tokens: int = 1 << 19,
) -> LanguageModel:
    """Count all tokens in the corpus, then train for one epoch.

    In each stage of the schedule, all tasks start from the same weights and train on their own
    partition, and Spark averages the results. The weights, unlike the counts, therefore depend
    slightly on the input partitioning. `max_common_tokens` limits the counts sent to tasks; the
    rest are joined at scoring time. Null and empty texts contribute only the end token, and rows
    are not deduplicated. With empty input, every token is unseen and has probability 1.
    """
    texts_df = docs_df.select(sanitize_text())
    partial_counts_df = map_text_batches(
        texts_df, _count_tokens, "token long, count long"
    )
    counts_df = materialize(
        partial_counts_df.groupBy("token").agg(F.sum("count").alias("count")), "tokens"
    )
    vocabulary = _build_vocabulary(
        counts_df, architecture.classes * architecture.class_size, max_common_tokens
    )
    network = LogBilinear(vocabulary.symbol_counts(), architecture)
    stage_offsets = sizes_to_offsets(
        [percentage for percentage, _ in schedule]
    ).tolist()
    bucket = pmod(xxhash64("doc_id"), stage_offsets[-1])
    for stage, (_, learning_rate) in enumerate(schedule):
        stage_df = docs_df.where(
            (bucket >= stage_offsets[stage]) & (bucket < stage_offsets[stage + 1])
        ).select(sanitize_text())
        network.weights += _compute_mean_weight_update(
            stage_df, vocabulary, network, learning_rate, stage
        )
    return LanguageModel(counts_df, vocabulary, network)


def score_documents(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's log10 probability as `score`, and its unigram baseline as `base_score`.

    Also returns `doc_id`, `n_tokens`, `n_known` (seen in training) and `perplexity`; other columns
    are ignored. Null or empty texts are scored as just the end token, and long texts are not
    truncated. Rows are scored independently, so duplicates get equal scores, null ids are
    preserved, and empty input returns an empty DataFrame.
    """
    schema = "n_tokens long, base_score double, score double, uncommon array<long>"
    score_batch = partial(
        _compute_partial_scores, vocabulary=model.vocabulary, network=model.network
    )
    scored_df = with_arrow_columns(
        docs_df.select("doc_id", "text"), score_batch, schema, sanitize_text()
    )
    scored_df = scored_df.drop("text").withColumn("row", monotonically_increasing_id())
    scored_df = materialize(scored_df, "partial-scores")
    # Only tokens too rare for the vocabulary are joined, so no token seen in training is a hot key.
    corrections_df = (
        scored_df.select("row", explode("uncommon").alias("token"))
        .join(model.token_counts, "token")
        .groupBy("row")
        .agg(
            count("*").alias("n_seen"),
            expr(f"sum(log10(1 + count / {SMOOTHING}D)) AS gain"),
        )
    )
    corrected_df = scored_df.join(corrections_df, "row", "left").selectExpr(
        "doc_id",
        "n_tokens",
        "n_tokens - size(uncommon) + coalesce(n_seen, 0) AS n_known",
        "base_score + coalesce(gain, 0) AS base_score",
        "score + coalesce(gain, 0) AS score",
    )
    return corrected_df.withColumn("perplexity", expr("pow(10, -score / n_tokens)"))


def _tokenize(texts: pa.Array) -> Tokens:
    words, offsets = tokenize_lowercase(texts)
    tokens = np.insert(words.view(np.int64), offsets[1:], _END_TOKEN)
    return Tokens(tokens, offsets + np.arange(len(offsets)))


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def aggregate_counts(tokens: list[np.ndarray]) -> pa.RecordBatch:
        columns = np.unique(np.concatenate(tokens), return_counts=True)
        return pa.record_batch(list(columns), names=["token", "count"])

    buffer: list[np.ndarray] = []
    for batch in batches:
        buffer.append(_tokenize(batch["text"]).hashes)
        if sum(map(len, buffer)) >= _TOKEN_BUFFER_SIZE:
            yield aggregate_counts(buffer)
            buffer = []
    if buffer:
        yield aggregate_counts(buffer)


def _build_vocabulary(
    counts_df: DataFrame, n_symbols: int, max_common: int
) -> Vocabulary:
    """Build the vocabulary using the lowest count cutoff that keeps at most `max_common` tokens.

    The unpartitioned window runs over distinct counts, of which N tokens have fewer than sqrt(2N).
    """
    histogram_df = counts_df.groupBy("count").agg(count("*").alias("n"))
    cumulative_count = F.sum("n").over(Window.orderBy(desc("count")))
    n_tokens, n_distinct, count_cutoff = (
        histogram_df.withColumn("at_least", cumulative_count)
        .selectExpr(
            "coalesce(sum(count * n), 0)",
            "coalesce(sum(n), 0)",
            f"coalesce(max(count) FILTER (WHERE at_least > {max_common}), 0)",
        )
        .first()
    )
    common = counts_df.where(col("count") > count_cutoff).toArrow()
    common = common.sort_by([("count", "descending"), ("token", "ascending")])
    tokens = pd.Index(common["token"].to_numpy())
    return Vocabulary(
        tokens, common["count"].to_numpy(), n_symbols, n_tokens, n_distinct
    )


def _compute_mean_weight_update(
    texts: DataFrame,
    vocabulary: Vocabulary,
    network: LogBilinear,
    learning_rate: float,
    stage: int,
) -> np.ndarray:
    """Train on each partition of `texts` and average the weight deltas, weighted by token count."""
    dimension_cols = [f"d{i}" for i in range(network.shape.dimensions)]

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng([stage, TaskContext.get().partitionId()])
        initial_weights, network.weights = network.weights, network.weights.copy()
        optimizer = RowAdagrad(network.weights, learning_rate)
        n_tokens = 0
        for batch in batches:
            tokens, offsets = _tokenize(batch["text"])
            _, symbols = vocabulary.look_up(tokens)
            network.learn(network.contexts(symbols, offsets), symbols, optimizer, rng)
            n_tokens += len(tokens)
        if n_tokens:
            delta = np.ascontiguousarray((network.weights - initial_weights).T)
            row_metadata = {
                "row": np.arange(len(initial_weights)),
                "n": np.full(len(initial_weights), n_tokens),
            }
            yield pa.record_batch({**row_metadata, **dict(zip(dimension_cols, delta))})

    schema = ", ".join(
        ["row long, n long", *(f"{name} float" for name in dimension_cols)]
    )
    mean_exprs = [
        expr(f"sum({name} * n) / sum(n) AS {name}") for name in dimension_cols
    ]
    averaged = (
        map_text_batches(texts, train_partition, schema)
        .groupBy("row")
        .agg(*mean_exprs)
        .toArrow()
    )
    mean_delta = np.zeros_like(network.weights)
    mean_delta[averaged["row"].to_numpy()] = np.column_stack(
        averaged.select(dimension_cols).columns
    )
    return mean_delta


def _compute_partial_scores(
    texts: pa.Array, vocabulary: Vocabulary, network: LogBilinear
) -> tuple:
    """Score texts, treating out-of-vocabulary tokens as unseen, and also return those tokens."""
    tokens, offsets = _tokenize(texts)
    ranks, symbols = vocabulary.look_up(tokens)
    log_counts = np.log10(np.append(vocabulary.counts, 0)[ranks] + SMOOTHING)
    base_log_probs = log_counts - math.log10(vocabulary.smoothed_total)
    log_probs_given_rare = log_counts - math.log10(
        vocabulary.symbol_counts()[_RARE_SYMBOL]
    )
    neural_log_probs = network.log_probabilities(
        network.contexts(symbols, offsets), symbols
    ) / math.log(10)
    neural_log_probs += np.where(symbols == _RARE_SYMBOL, log_probs_given_rare, 0)
    scores = (
        np.add.reduceat(log_probs, offsets[:-1])
        for log_probs in (base_log_probs, neural_log_probs)
    )
    return (
        np.diff(offsets),
        *scores,
        to_list_array(tokens[ranks < 0], sizes_to_offsets(ranks < 0)[offsets]),
    )
