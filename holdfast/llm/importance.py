"""Data selection by importance resampling towards a target corpus (Xie et al., 2023).

A hashed bag-of-n-grams model is fitted to both the target and the raw corpus. A document's
importance weight is the ratio of its probabilities under the two. Taking the top k documents by log
weight plus Gumbel noise samples without replacement, in proportion to those weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    lit,
    log,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from holdfast.llm.batches import (
    map_text_batches,
    segment_sums,
    sanitize_text,
    with_arrow_columns,
)
from holdfast.llm.words import (
    HASH_MULTIPLIER,
    lag_within_text,
    tokenize_with_punctuation,
)
from holdfast.operators.keys import with_gapless_keys
from holdfast.sources.workspace import scratch_table

# Log ratios are quantized to multiples of this unit so their sums are deterministic across passes.
_LOG_WEIGHT_RESOLUTION = 2.0**-20
# Pseudocount added to every bucket of both models, which shrinks rare n-gram ratios towards 1.
_PRIOR_COUNT = 10
# Replaces any token equal to the previous one, so all consecutive repeats share their n-grams.
_REPEAT_MARKER = HASH_MULTIPLIER


@dataclass(frozen=True)
class ImportanceModel:
    """Log ratio of target probability to raw probability for each n-gram bucket."""

    bucket_bits: int
    log_ratios: np.ndarray

    def log_weights(self, texts: pa.Array) -> tuple[np.ndarray]:
        buckets, offsets = ngram_buckets(texts, self.bucket_bits)
        return (
            segment_sums(self.log_ratios[buckets].sum(axis=0), offsets)
            * _LOG_WEIGHT_RESOLUTION,
        )


def ngram_buckets(texts: pa.Array, bucket_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the unigram and bigram hash buckets (one row each) and each text's offsets in them."""
    tokens, offsets = tokenize_with_punctuation(texts)
    tokens[tokens == lag_within_text(tokens, offsets, 0)] = _REPEAT_MARKER
    ngrams = np.stack(
        [tokens, lag_within_text(tokens, offsets, 1) * HASH_MULTIPLIER + tokens]
    )
    ngrams >>= np.uint64(64 - bucket_bits)
    return ngrams.view(np.int64), offsets


def fit_importance(
    target_df: DataFrame, raw_df: DataFrame, bucket_bits: int = 14
) -> ImportanceModel:
    """Fit a model to the n-gram counts of both corpora. Without target text, all weights are 1."""
    target_counts = _count_ngram_buckets(target_df, bucket_bits)
    raw_counts = _count_ngram_buckets(raw_df, bucket_bits)
    expected_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    log_ratios = np.log(
        (target_counts + _PRIOR_COUNT) / (expected_counts + _PRIOR_COUNT)
    )
    return ImportanceModel(
        bucket_bits, np.rint(log_ratios / _LOG_WEIGHT_RESOLUTION).astype(np.int64)
    )


def resample(
    docs_df: DataFrame, model: ImportanceModel, share: float, seed: int = 0
) -> DataFrame:
    """Add `log_weight`, `sampling_key` and `kept`, which flags the top `share` of rows by key.

    Weights are computed once to find the k-th key and again when the result is read, so texts
    are never shuffled or persisted. Null or empty texts have log weight 0, and long texts are not
    truncated. The noise is derived from the id (even if null) and the text, so duplicate rows tie.
    All ties with the k-th key are kept. Existing columns with those three names are overwritten.
    Empty input returns an empty DataFrame.
    """
    weighted_df = with_arrow_columns(
        docs_df, model.log_weights, "log_weight double", sanitize_text()
    )
    keyed_df = weighted_df.withColumn(
        "sampling_key", col("log_weight") + _gumbel_noise(seed)
    )
    return keyed_df.withColumn(
        "kept", col("sampling_key") >= _find_sampling_threshold(keyed_df, share)
    )


def resample_by_labels(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_target_docs: int = 100_000,
    seed: int = 0,
) -> DataFrame:
    """Run `resample` with the positive documents (labelled `quality` 1) as the target.

    The sampling fraction is the positive rate among labelled documents, or 1 if none are labelled.
    Null labels are treated as missing. The target model is fitted on a hash-based sample of at most
    `max_target_docs` positive documents, which also limits the size of the id broadcast.
    """
    labelled_df = labels_df.where("quality IS NOT NULL").join(
        docs_df.select("doc_id"), "doc_id", "left_semi"
    )
    with scratch_table(
        labelled_df.selectExpr("doc_id", "quality = 1 AS is_good"), "labels"
    ) as labelled_df:
        positive_rate = labelled_df.selectExpr(
            "coalesce(avg(int(is_good)), 1)"
        ).first()[0]
        positive_ids_df = labelled_df.where("is_good").select("doc_id").distinct()
        sampled_ids_df = positive_ids_df.orderBy(xxhash64("doc_id", lit(seed))).limit(
            max_target_docs
        )
        model = fit_importance(
            docs_df.join(broadcast(sampled_ids_df), "doc_id", "left_semi"), docs_df
        )
    return resample(docs_df, model, positive_rate, seed)


def keep_good_documents(docs_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return the rows selected by `resample_by_labels`, preserving the input columns exactly."""
    wrapped_df = docs_df.select("doc_id", "text", struct("*").alias("row"))
    return resample_by_labels(wrapped_df, labels_df).where("kept").select("row.*")


def _count_ngram_buckets(docs_df: DataFrame, bucket_bits: int) -> np.ndarray:
    """Count n-grams per bucket, pre-aggregating to shuffle only one row per bucket and task."""
    n_buckets = 1 << bucket_bits

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for batch in batches:
            buckets, _ = ngram_buckets(batch["text"], bucket_bits)
            counts += np.bincount(buckets.ravel(), minlength=n_buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts_df = map_text_batches(
        docs_df.select(sanitize_text()), count_partition, "bucket long, n long"
    )
    totals = np.zeros(n_buckets, np.int64)
    for bucket, total in partial_counts_df.groupBy("bucket").sum("n").collect():
        totals[bucket] = total
    return totals


def _gumbel_noise(seed: int) -> Column:
    hash_bits = shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 12)
    return -log(-log((hash_bits + 0.5) / 2.0**52))


def _find_sampling_threshold(keyed_df: DataFrame, share: float) -> float:
    """Return the exact k-th largest sampling key, using a distributed sort of only the keys."""
    with scratch_table(keyed_df.select("sampling_key"), "sampling-keys") as keys_df:
        sample_size = round(min(share, 1) * keys_df.count())
        if sample_size < 1:
            return float("inf")
        ranked_df = with_gapless_keys(keys_df, "rank", 0, [desc("sampling_key")])
        return ranked_df.where(col("rank") == sample_size).collect()[0].sampling_key
