"""Approximate passage matching using a q-gram filter followed by banded alignment.

By the q-gram lemma, a passage of m characters that matches with at most k edits shares at least
m + 1 - q(k + 1) q-grams with the matched text, all on k + 1 adjacent diagonals. Shared q-grams are
counted in overlapping bands, so that one band covers all those diagonals (Rasmussen et al.,
2006). The filter therefore has no false negatives.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from holdfast.llm.batches import sizes_to_offsets, ranges, runs, to_utf8_buffer

_SPACE = ord(" ")
# An odd multiplier for hashing q-grams: 2^32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B9)
_SLOTS_PER_GRAM = 8
_HITS_AT_ONCE, _REGIONS_AT_ONCE = 1 << 18, 1 << 13


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching text against benchmark items.

    Texts are lowercased, and each run of non-alphanumeric characters is collapsed to one space.
    An item's passages are its sliding windows of `passage_chars` characters, or the whole item if
    it is shorter. A match may differ in `edit_percent` of the passage's characters, capped so that
    at least one q-gram must be shared. Items shorter than `min_chars` would match by chance, so
    they produce no passages.
    """

    passage_chars: int = 80
    edit_percent: int = 10
    q: int = 7
    min_chars: int = 20

    def edit_budget(self, length: np.ndarray | int) -> np.ndarray:
        return np.minimum(length * self.edit_percent // 100, length // self.q - 1)


class PassageMatches(NamedTuple):
    """A batch of passage matches. `start` and `end` are code point offsets in the original text."""

    text: np.ndarray
    passage: np.ndarray
    edits: np.ndarray
    start: np.ndarray
    end: np.ndarray


def build_normalization_table() -> np.ndarray:
    """Build a lookup table from each code point to its normalised form.

    Higher Unicode planes hold only ideographs and are left unchanged.
    """
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    for code_point, character in enumerate(map(chr, range(0x20000))):
        is_word_char = unicodedata.category(character)[0] in "LMN"
        table[code_point] = ord(character.lower()[0]) if is_word_char else _SPACE
    return table


class PassageIndex:
    """Inverted q-gram index over the passages of benchmark items, concatenated into one array."""

    def __init__(self, items: pa.Array, config: MatchConfig) -> None:
        self._matching = config
        self._table = build_normalization_table()
        self._most_edits = int(config.edit_budget(config.passage_chars))
        # Bands start every `_step` diagonals and are twice as wide.
        self._step = max(self._most_edits, 1)
        self._codes, _, bounds = self._fold(items)
        self._place_bits = (len(self._codes) + config.passage_chars).bit_length()

        spans = [self._span(start, end) for start, end in zip(bounds, bounds[1:])]
        item_starts, item_lengths = np.array(spans, np.int64).reshape(-1, 2).T
        lengths = np.minimum(item_lengths, config.passage_chars)
        n_passages = np.where(
            item_lengths >= max(config.min_chars, config.q),
            item_lengths - lengths + 1,
            0,
        )
        self.item_of = np.repeat(np.arange(len(n_passages)), n_passages)
        self._starts, self._lengths = (
            ranges(item_starts, n_passages),
            lengths[self.item_of],
        )
        self._budgets = config.edit_budget(self._lengths)
        self._needed = self._lengths + 1 - config.q * (self._budgets + 1)

        # Store the minimum hit count at each q-gram; it is the same for all passages of an item.
        indexed_items = np.flatnonzero(n_passages)
        n_grams = item_lengths[indexed_items] - config.q + 1
        positions = ranges(item_starts[indexed_items], n_grams)
        self._least_needed = np.full(
            len(self._codes), config.passage_chars + 1, np.int32
        )
        self._least_needed[positions] = np.repeat(
            self._needed[sizes_to_offsets(n_passages)[indexed_items]], n_grams
        )

        self._slot_bits = (_SLOTS_PER_GRAM * len(positions) + 1).bit_length()
        slots = self._slots(self._codes)[positions]
        self._places = positions[np.argsort(slots, kind="stable")].astype(np.int32)
        sizes = np.bincount(slots, minlength=1 << self._slot_bits)
        self._is_used = sizes > 0
        self._first = sizes_to_offsets(sizes).astype(np.int32)

    def search(self, texts: pa.Array) -> Iterator[PassageMatches]:
        """Yield all passage matches within the edit budget, possibly with duplicates."""
        codes, source_offsets, bounds = self._fold(texts)
        for diagonals, passages in self._regions(codes):
            edits, last = self._align(codes, diagonals, passages)
            is_match = edits <= self._budgets[passages]
            passages, edits, last = passages[is_match], edits[is_match], last[is_match]
            first = last - self._lengths[passages] + 1
            text_idx = np.searchsorted(bounds, (first + last) // 2, "right") - 1
            start, end = (
                source_offsets[
                    np.clip(
                        pos,
                        bounds[text_idx],
                        bounds[text_idx + 1] - self._most_edits - 1,
                    )
                ]
                - source_offsets[bounds[text_idx]]
                for pos in (first, last + 1)
            )
            yield PassageMatches(text_idx, passages, edits, start, end)

    def _fold(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the normalised code points, their source offsets, and each text's start index.

        Each text is padded with enough zeros that no alignment can cross into the next text
        within the edit budget.
        """
        padding = self._most_edits + 1
        code_points = np.frombuffer(
            to_utf8_buffer(texts)[0].decode().encode("utf-32-le"), np.uint32
        )
        bounds = sizes_to_offsets(pc.utf8_length(texts).to_numpy())
        normalized = np.split(self._table.take(code_points), bounds[1:-1])
        zeros = np.zeros(padding, np.uint32)
        codes = np.concatenate([part for text in normalized for part in (text, zeros)])
        keep_mask = codes != _SPACE
        keep_mask[1:] |= keep_mask[:-1].copy()
        keep_mask[0] = True
        source_offsets = np.flatnonzero(keep_mask)
        starts = np.searchsorted(
            source_offsets, bounds + padding * np.arange(len(bounds))
        )
        return codes[source_offsets], source_offsets, starts

    def _span(self, start: int, end: int) -> tuple[int, int]:
        """Return the start and length of the item in this range, excluding surrounding spaces."""
        positions = start + np.flatnonzero(self._codes[start:end] > _SPACE)
        return (
            (positions[0], positions[-1] + 1 - positions[0])
            if len(positions)
            else (start, 0)
        )

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        """Return each q-gram's hash table slot. Collisions can only increase hit counts."""
        hashes = np.zeros(max(len(codes) - self._matching.q + 1, 0), np.uint32)
        for offset in range(self._matching.q):
            hashes += codes[offset : offset + len(hashes)]
            hashes *= _HASH_MULTIPLIER
        return (hashes >> np.uint32(32 - self._slot_bits)).astype(np.intp)

    def _regions(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of regions that pass the filter, as (band's first diagonal, passage)."""
        pending: list[np.ndarray] = []
        for text_positions, item_positions in self._hits(codes):
            bands = (text_positions - item_positions) // self._step
            # Each hit belongs to one even and one odd band.
            pending += [
                self._dense(band_ids, item_positions)
                for band_ids in (bands & ~1, (bands - 1) | 1)
            ]
            if sum(map(len, pending)) >= _REGIONS_AT_ONCE:
                yield from self._unpacked(pending)
                pending = []
        if pending:
            yield from self._unpacked(pending)

    def _unpacked(
        self, keys: list[np.ndarray]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        regions = np.concatenate(keys)
        for start in range(0, len(regions), _REGIONS_AT_ONCE):
            bands, passages = np.divmod(
                regions[start:][:_REGIONS_AT_ONCE], len(self._starts)
            )
            yield bands * self._step, passages

    def _hits(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text and item positions of shared q-grams, in overlapping batches."""
        slots = self._slots(codes)
        positions = np.flatnonzero(self._is_used[slots])
        slots = slots[positions]
        starts = self._first[slots]
        sizes = self._first[slots + 1] - starts
        overlap = self._matching.passage_chars + self._most_edits
        for run in runs(sizes, _HITS_AT_ONCE):
            batch = slice(run.start, run.stop + overlap)
            yield np.repeat(positions[batch], sizes[batch]), self._places[
                ranges(starts[batch], sizes[batch])
            ]

    def _dense(self, bands: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Return the (band, passage) pairs with enough shared q-grams, packed as integers."""
        span = self._matching.passage_chars - self._matching.q
        keys = np.sort((bands << self._place_bits) | places)
        position_mask = (1 << self._place_bits) - 1
        min_hits = int(self._needed.min())
        seeds = np.flatnonzero(
            keys[min_hits - 1 :] - keys[: max(len(keys) - min_hits + 1, 0)] <= span
        )
        end_keys = keys.take(
            seeds + self._least_needed[keys[seeds] & position_mask] - 1, mode="clip"
        )
        seeds = keys[seeds[end_keys - keys[seeds] <= span]]

        base = (seeds >> self._place_bits) * len(self._starts)
        low = base + np.searchsorted(self._starts, (seeds & position_mask) - span)
        high = base + np.searchsorted(self._starts, seeds & position_mask, "right")
        # Adjacent seed hits mostly fall in the same passages; trim the ranges to avoid duplicates.
        low[1:] = np.maximum(low[1:], high[:-1])
        regions = ranges(low, high - low)
        band, passage = np.divmod(regions, len(self._starts))
        first = (band << self._place_bits) + self._starts[passage]
        last = first + self._lengths[passage] - self._matching.q
        n_hits = np.searchsorted(keys, last, "right") - np.searchsorted(keys, first)
        return regions[n_hits >= self._needed[passage]]

    def _align(
        self, codes: np.ndarray, diagonals: np.ndarray, passages: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each band's minimum edit distance and the position of its last aligned character.

        `costs` has a row per diagonal and a column per region, to vectorise across regions.
        """
        width = 2 * self._step
        lengths = self._lengths[passages]
        starts = self._starts[passages]
        offsets = np.arange(lengths.max() + width)[:, None]
        positions = starts + diagonals + offsets
        text = np.where(positions < 0, 0, codes.take(positions, mode="clip"))
        pattern = self._codes.take(starts + offsets, mode="clip")
        shifts = [1 << power for power in range((width - 1).bit_length())]
        costs = np.zeros((width, len(passages)), np.int16)
        final_costs = costs.copy()
        distinct_lengths = set(lengths.tolist())
        for row in range(lengths.max()):
            next_costs = costs + (text[row : row + width] != pattern[row])
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            # Power-of-two shifts combine to cover insertions of any length.
            for shift in shifts:
                np.minimum(
                    next_costs[shift:],
                    next_costs[:-shift] + shift,
                    out=next_costs[shift:],
                )
            costs = next_costs
            if row + 1 in distinct_lengths:
                np.copyto(final_costs, costs, where=lengths == row + 1)
        return final_costs.min(axis=0).astype(np.int64), positions[
            0
        ] + lengths - 1 + final_costs.argmin(axis=0)
