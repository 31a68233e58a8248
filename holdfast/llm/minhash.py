"""Batch computation of shingle sets and tensored MinHash signatures."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from holdfast.llm.batches import to_list_array, sizes_to_offsets
from holdfast.llm.words import HASH_MULTIPLIER, tokenize_lowercase, mix64


@dataclass(frozen=True)
class TensoredMinHash:
    """Jaccard similarity threshold and LSH scheme for near-duplicate detection.

    Each text has `halves` left and `halves` right half keys, each built from `rows` minhashes.
    Every (left, right) pair is the key of one LSH table, so the defaults give 576 tables of 6 rows
    from 144 minhashes, where independent bands would require 3,456.
    """

    shingle_words: int = 5
    similarity_percent: int = 75
    halves: int = 24
    rows: int = 3
    seed: int = 0

    def miss_probability(self, similarity: float) -> float:
        """Return the LSH false negative probability at this similarity (4e-6 at the defaults)."""
        return 1 - (1 - (1 - similarity**self.rows) ** self.halves) ** 2

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text.

        A text shorter than `shingle_words` yields one shingle, or none if it has no words.
        """
        word_hashes, bounds = tokenize_lowercase(texts)
        padding = self.shingle_words - 1
        padded = np.insert(word_hashes, np.repeat(bounds[1:], padding), 0)
        hashes = padded[: len(padded) - padding].copy()
        for offset in range(1, self.shingle_words):
            hashes *= HASH_MULTIPLIER
            hashes += padded[offset : offset + len(hashes)]
        hashes = mix64(hashes)
        n_words = np.diff(bounds)
        starts = bounds[:-1] + padding * np.arange(len(texts))
        stops = starts + np.maximum(n_words - padding, n_words > 0)
        return [
            _sorted_unique(hashes[start:stop]) for start, stop in zip(starts, stops)
        ]

    def shingle_lists(self, texts: pa.Array) -> tuple[pa.Array]:
        """Return the shingle sets as a single Arrow list column."""
        sets = self.shingle_sets(texts)
        return (
            to_list_array(
                np.concatenate(sets).view(np.int64), sizes_to_offsets([*map(len, sets)])
            ),
        )

    def sign(self, texts: pa.Array) -> tuple[np.ndarray, list[bytes], pa.Array]:
        """Return each shingle set's size, 128-bit digest and half keys (left, then right)."""
        sets = self.shingle_sets(texts)
        sizes = np.array([*map(len, sets)])
        minhashes = self._minhashes(
            np.concatenate(sets), sizes_to_offsets(sizes[sizes > 0])[:-1]
        )
        keys = np.arange(2 * self.halves, dtype=np.uint64)[:, None]
        for row in np.split(minhashes, self.rows):
            keys = mix64(keys * HASH_MULTIPLIER + row)
        half_keys = to_list_array(
            keys.T.ravel().view(np.int64), sizes_to_offsets((sizes > 0) * len(keys))
        )
        return (
            sizes,
            [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets],
            half_keys,
        )

    def are_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        union_size = len(_sorted_unique(np.concatenate([left, right])))
        intersection_size = len(left) + len(right) - union_size
        return 100 * intersection_size >= self.similarity_percent * union_size > 0

    def _minhashes(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the MinHash matrix, with one row per permutation and one column per set.

        Values and multipliers are forced odd, since odd multipliers permute the odd uint32 values.
        """
        rng = np.random.default_rng(self.seed)
        multipliers = rng.integers(
            1 << 32, size=2 * self.halves * self.rows, dtype=np.uint32
        )
        values = shingles.astype(np.uint32) | np.uint32(1)
        permuted = np.empty_like(values)
        return np.stack(
            [
                np.minimum.reduceat(
                    np.multiply(values, multiplier, out=permuted), starts
                )
                for multiplier in multipliers | np.uint32(1)
            ]
        )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]
