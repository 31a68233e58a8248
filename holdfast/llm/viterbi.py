"""Streaming Viterbi segmentation over a vocabulary of subword pieces.

Each character boundary stores one backpointer: the last piece of the best path that ends there.
A later piece can only start within one maximum piece length of the latest boundary. Once the paths
from all boundaries in that window converge on a common ancestor, the prefix before it is final,
so its token ids are emitted and its backpointers are released.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from functools import lru_cache
from itertools import pairwise

import ahocorasick

# An out-of-vocabulary character is encoded in the output as UNKNOWN_ID - ord(character).
UNKNOWN_ID = -1
# SentencePiece scores an unknown character this far below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10
_PAIR_CACHE_SIZE = 1 << 18

# Backpointer: (path score, previous boundary, last piece, piece id).
_Step = tuple[float, int, str, int]


class StreamingViterbi:
    """Segments text according to a unigram or byte-pair encoding (BPE) model.

    In a unigram model, a path's score is the sum of its piece scores. BPE scores only set merge
    priority, and the BPE segmentation is the unique path on which re-encoding each adjacent pair
    of pieces reproduces that pair. With `by_merges`, only these transitions are allowed, so only
    that path survives.
    """

    def __init__(self, vocab: Mapping[str, tuple[int, float]], by_merges: bool) -> None:
        self.window = max(map(len, vocab))
        self._scores = {piece: score for piece, (_, score) in vocab.items()}
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        self._by_merges = by_merges
        self._may_follow = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)
        self._characters = {piece for piece in vocab if len(piece) == 1}
        self._ending_at = ahocorasick.Automaton()
        for piece, (piece_id, score) in vocab.items():
            self._ending_at.add_word(piece, (len(piece), piece, piece_id, score))
        self._ending_at.make_automaton()

    def commits(self, text: str) -> Iterator[list[int]]:
        """Yield the token ids of `text` in order, emitting each chunk as soon as it is final.

        A boundary is identified by the index of the preceding character, so the first is -1.
        """
        by_merges = self._by_merges
        is_valid_transition = self._may_follow
        backpointers: dict[int, _Step] = {-1: (0.0, -1, "", 0)}
        committed, next_check = -1, 2 * self.window
        for end, (length, piece, piece_id, score) in self._lattice(text):
            if end >= next_check:
                ancestor = self._meeting_point(backpointers, end - 1)
                if ancestor > committed:
                    yield _backtrack(backpointers, committed, ancestor)
                    for boundary in range(committed, ancestor):
                        del backpointers[boundary]
                    committed = ancestor
                next_check = end + len(backpointers)
            if by_merges:
                if end not in backpointers and is_valid_transition(
                    backpointers[end - length][2], piece
                ):
                    backpointers[end] = (0.0, end - length, piece, piece_id)
            else:
                score += backpointers[end - length][0]
                if end not in backpointers or score > backpointers[end][0]:
                    backpointers[end] = (score, end - length, piece, piece_id)
        yield _backtrack(backpointers, committed, len(text) - 1)

    def _lattice(self, text: str) -> Iterator[tuple[int, tuple[int, str, int, float]]]:
        """Return all piece matches, ordered by end position and then by descending length."""
        matches = self._ending_at.iter(text)
        return (
            matches
            if self._characters.issuperset(text)
            else self._with_unknown(text, matches)
        )

    def _with_unknown(self, text: str, matches: Iterator) -> Iterator:
        match = next(matches, None)
        for end, character in enumerate(text):
            while match and match[0] == end:
                yield match
                match = next(matches, None)
            if character not in self._characters:
                yield end, (
                    1,
                    character,
                    UNKNOWN_ID - ord(character),
                    self._unknown_score,
                )

    def _meeting_point(self, backpointers: Mapping[int, _Step], window_end: int) -> int:
        """Return the latest boundary shared by all best paths that end in the window."""
        frontier = set(range(window_end - self.window + 1, window_end + 1))
        while len(frontier) > 1:
            frontier.remove(latest := max(frontier))
            frontier.add(backpointers[latest][1])
        return frontier.pop()

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether BPE-encoding `left + right` reproduces the original pieces."""
        symbols = list(left + right)
        while len(symbols) > 1:
            scores = [self._scores.get(a + b, -math.inf) for a, b in pairwise(symbols)]
            idx = scores.index(best_score := max(scores))
            if best_score == -math.inf:
                break
            symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]
        return symbols == ([left, right] if left else [right])


def _backtrack(backpointers: Mapping[int, _Step], start: int, end: int) -> list[int]:
    ids = []
    while end > start:
        _, end, _, piece_id = backpointers[end]
        ids.append(piece_id)
    return ids[::-1]
