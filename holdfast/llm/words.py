"""Vectorized tokenization of text batches, representing each token as a 64-bit hash."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from holdfast.llm.batches import to_utf8_buffer

# Odd multiplier for combining hashes: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Byte class lookup tables. A token is a run of one class; class 0 (ASCII whitespace) is a delimiter.
_WORD_BYTE_CLASSES = bytes(chr(byte) not in string.whitespace for byte in range(256))
_WORD_PUNCT_BYTE_CLASSES = bytes(
    2 if chr(b) in string.punctuation else _WORD_BYTE_CLASSES[b] for b in range(256)
)
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Tokens(NamedTuple):
    """Token hashes for a batch. The tokens of text i are `hashes[bounds[i]:bounds[i + 1]]`."""

    hashes: np.ndarray
    bounds: np.ndarray


def tokenize_lowercase(texts: pa.Array) -> Tokens:
    """Lowercase ASCII letters and tokenize on ASCII whitespace."""
    data, offsets = to_utf8_buffer(texts)
    return _tokenize(data.lower(), offsets, _WORD_BYTE_CLASSES)


def tokenize_with_punctuation(texts: pa.Array) -> Tokens:
    """Tokenize into words and runs of ASCII punctuation, preserving case."""
    return _tokenize(*to_utf8_buffer(texts), _WORD_PUNCT_BYTE_CLASSES)


def lag_within_text(
    values: np.ndarray, offsets: np.ndarray, fill_value: int
) -> np.ndarray:
    """Lag `values` by one position, using `fill_value` at the start of each text."""
    lagged = np.roll(values, 1)
    lagged[offsets[offsets < len(values)]] = fill_value
    return lagged


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def _tokenize(data: bytes, offsets: np.ndarray, class_table: bytes) -> Tokens:
    byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
    is_boundary = np.empty(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    token_idx = np.flatnonzero(byte_classes[boundaries[:-1]] != 0)
    starts = boundaries[token_idx]
    return Tokens(
        _hash_tokens(data, starts, boundaries[1:][token_idx] - starts),
        np.searchsorted(starts, offsets),
    )


def _hash_tokens(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash all tokens in vectorized eight-byte steps until the longest token is consumed."""
    uint64_view = np.ndarray(len(data), "<u8", data + bytes(8), strides=1)
    hashes = lengths.astype(np.uint64) * HASH_MULTIPLIER
    active_idx = np.arange(len(starts))
    while len(active_idx):
        chunk = uint64_view[starts] & _BYTE_PREFIX_MASKS.take(lengths, mode="clip")
        hashes[active_idx] = mix64(hashes[active_idx] ^ chunk)
        remaining = np.flatnonzero(lengths > 8)
        active_idx = active_idx[remaining]
        starts = starts[remaining] + 8
        lengths = lengths[remaining] - 8
    return hashes
