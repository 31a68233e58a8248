"""Detect credentials in text using pattern matching and proximity rules.

A credential has up to three parts: an identifier, a secret and an endpoint. Matches of strong
rules are always reported. A username, host or high-entropy string is inconclusive on its own, so
these weak matches are reported only when a complementary part is nearby in the same scope.
Scopes never cross documents, so the interval join runs locally on each text, without a shuffle.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, length

from holdfast.llm.batches import unique_column_name, sanitize_text, with_arrow_columns

ROLES = IDENTIFIER, SECRET, ENDPOINT = "identifier", "secret", "endpoint"
DEFAULT_MAX_DISTANCE = 200


@dataclass(frozen=True)
class CredentialRule:
    """A detection rule for one type of credential part.

    The reported span is the pattern's last capture group, or the whole match if it has none. A
    weak rule requires a nearby match with one of the roles in `needs`. Patterns must be
    compatible with both Python's `re` and RE2.
    """

    name: str
    role: str
    pattern: str
    min_length: int = 1
    min_entropy: float = 0
    needs: tuple[str, ...] = ()


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_PATTERN = r"""([^\s"',;<>\[\]{}]+)"""
_URL_PART_PATTERN = r"[^\s:/@\[\]]+"
_URL_SCHEME_PATTERN = (
    "postgres|postgresql|mysql|mongodb|redis|amqps?|s?ftp|ssh|smtps?|ldaps?"
)

CREDENTIAL_RULES = (
    CredentialRule(
        "assign",
        SECRET,
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        min_length=8,
    ),
    CredentialRule("access", IDENTIFIER, "AKIA[A-Z0-9]{12,}"),
    CredentialRule("hex", SECRET, "[0-9a-f]{32,}"),
    CredentialRule(
        "opaque",
        SECRET,
        "[A-Za-z0-9+/]{30,}={0,2}",
        min_entropy=4.2,
        needs=(IDENTIFIER,),
    ),
    CredentialRule(
        "password",
        SECRET,
        rf"(?i:password|passwd|passphrase|pwd|secret_key){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
        needs=(IDENTIFIER, ENDPOINT),
    ),
    CredentialRule(
        "url_password",
        SECRET,
        rf"://{_URL_PART_PATTERN}:({_URL_PART_PATTERN})@",
        needs=(IDENTIFIER,),
    ),
    CredentialRule(
        "account",
        IDENTIFIER,
        rf"(?i:user|user_?name|login|account|(?:client|account|key)_?id){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
        needs=(SECRET,),
    ),
    CredentialRule(
        "url_account",
        IDENTIFIER,
        rf"://({_URL_PART_PATTERN}):{_URL_PART_PATTERN}@",
        needs=(SECRET,),
    ),
    CredentialRule(
        "host",
        ENDPOINT,
        rf"(?i:host|hostname|server|endpoint){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
        needs=(SECRET,),
    ),
    CredentialRule(
        "service",
        ENDPOINT,
        rf"(?:{_URL_SCHEME_PATTERN})://(?:{_URL_PART_PATTERN}:{_URL_PART_PATTERN}@)?([\w.-]+(?::\d+)?)",
        needs=(SECRET,),
    ),
)
_RULE_ORDER = {rule.name: index for index, rule in enumerate(CREDENTIAL_RULES)}
_REQUIRED_ROLES = {rule.name: rule.needs for rule in CREDENTIAL_RULES}
# Every finding requires a strong match or a secret, so one RE2 pass filters out most texts.
_PREFILTER_PATTERN = "|".join(
    rule.pattern for rule in CREDENTIAL_RULES if rule.role == SECRET or not rule.needs
)
# A scope ends at a blank line, a [section] heading or a --- separator.
_SCOPE_BREAK_PATTERN = r"\n[ \t]*(?:\[[\w .-]+\]|---)?\r?(?=\n)"
_SPANS_SCHEMA = (
    "array<struct<kind: string, role: string, start: long, end: long, credential: int,"
    " match_start: long>>"
)


class Span(NamedTuple):
    """The location of a credential part, as code point offsets with an exclusive end.

    Parts of the same credential share a `credential` id. `match_start` is the start of the full
    regex match, which for a key-value pair is the key.
    """

    kind: str
    role: str
    start: int
    end: int
    credential: int = 0
    match_start: int = 0


def find_credentials(docs: DataFrame, reach: int = DEFAULT_MAX_DISTANCE) -> DataFrame:
    """Add a `spans` column of detected parts, sorted by start and then `CREDENTIAL_RULES` order.

    Parts are linked when they are at most `reach` characters apart. Null and empty texts have no
    spans, and long texts are scanned in full. Rows are scanned independently, so duplicate rows
    and nulls in other columns are preserved, and empty input produces empty output. An existing
    `spans` column is replaced.
    """
    return with_arrow_columns(
        docs,
        partial(_compute_spans_column, reach=reach),
        f"spans {_SPANS_SCHEMA}",
        sanitize_text(),
    )


def redact_credentials(
    docs: DataFrame, mask: str = "[REDACTED]", reach: int = DEFAULT_MAX_DISTANCE
) -> DataFrame:
    """Replace the spans detected by `find_credentials` with `mask`, keeping all rows.

    Overlapping spans are merged into one mask. Texts without credentials (including nulls) and all
    other columns are unchanged, except that an integer `n_chars` column is updated to the new
    length of each redacted text.
    """
    redacted_col = unique_column_name()
    redact = partial(_redact_batch, mask=mask, reach=reach)
    scanned_docs = with_arrow_columns(
        docs, redact, f"{redacted_col} string", sanitize_text()
    )
    updated_cols = {"text": coalesce(redacted_col, "text")}
    if dict(docs.dtypes).get("n_chars") in ("int", "bigint"):
        updated_cols["n_chars"] = coalesce(length(redacted_col), "n_chars")
    return scanned_docs.withColumns(updated_cols).drop(redacted_col)


def scan_text(text: str, reach: int = DEFAULT_MAX_DISTANCE) -> list[Span]:
    """Return the strong matches in `text`, plus weak matches confirmed by a nearby part."""
    scope_offsets = [
        0,
        *(match.end() for match in re.finditer(_SCOPE_BREAK_PATTERN, text)),
        len(text),
    ]

    def get_search_window(span: Span) -> tuple[int, int]:
        scope = bisect_right(scope_offsets, span.start)
        return max(span.start - reach, scope_offsets[scope - 1]), min(
            span.end + reach, scope_offsets[scope]
        )

    def filter_confirmed(spans: list[Span]) -> list[Span]:
        index_by_role = {
            role: _IntervalIndex([span for span in spans if span.role == role])
            for role in ROLES
        }
        return [
            span
            for span in spans
            if not _REQUIRED_ROLES[span.kind]
            or any(
                index_by_role[role].beside(span, *get_search_window(span))
                for role in _REQUIRED_ROLES[span.kind]
            )
        ]

    # Filter twice so that a host is not confirmed by a secret that is itself dropped.
    spans = filter_confirmed(filter_confirmed(_find_candidate_spans(text)))
    findings, credential_id, max_end = [], -1, -1
    for span in sorted(spans, key=lambda s: (s.start, _RULE_ORDER[s.kind])):
        credential_id += max_end < get_search_window(span)[0]
        max_end = max(max_end, span.end)
        findings.append(span._replace(credential=credential_id))
    return findings


class _IntervalIndex:
    """A sorted index of spans for interval joins, with O(log n) lookups."""

    def __init__(self, spans: Sequence[Span]) -> None:
        intervals = sorted((span.start, span.end) for span in spans)
        self._starts = [start for start, _ in intervals]
        self._ends = sorted(end for _, end in intervals)
        self._furthest = [0, *accumulate((end for _, end in intervals), max)]

    def beside(self, span: Span, low: int, high: int) -> bool:
        """Return whether an interval ends in `[low, span.start]` or starts in `[span.end, high]`."""
        n_before = bisect_right(self._ends, span.start) - bisect_left(self._ends, low)
        n_after = bisect_right(self._starts, high) - bisect_left(self._starts, span.end)
        return n_before > 0 or n_after > 0

    def cover(self, span: Span) -> bool:
        """Return whether any indexed interval contains `span`."""
        return self._furthest[bisect_right(self._starts, span.start)] >= span.end


def _find_candidate_spans(text: str) -> list[Span]:
    """Return all strong matches, plus weak matches that are not contained in a strong one."""
    strong_spans = [
        span
        for rule in CREDENTIAL_RULES
        if not rule.needs
        for span in _matches(rule, text)
    ]
    weak_spans = [
        span for rule in CREDENTIAL_RULES if rule.needs for span in _matches(rule, text)
    ]
    strong_index = _IntervalIndex(strong_spans)
    return strong_spans + [span for span in weak_spans if not strong_index.cover(span)]


def _matches(rule: CredentialRule, text: str) -> Iterator[Span]:
    for match in re.finditer(rule.pattern, text, re.ASCII):
        start, end = match.span(match.lastindex or 0)
        if (
            end - start >= rule.min_length
            and _entropy(text[start:end]) >= rule.min_entropy
        ):
            yield Span(rule.name, rule.role, start, end, match_start=match.start())


def _entropy(value: str) -> float:
    """Return the Shannon entropy in bits per character."""
    return sum(
        n / len(value) * math.log2(len(value) / n) for n in Counter(value).values()
    )


def _scan_batch(texts: pa.Array, reach: int) -> list[list[Span]]:
    candidate_flags = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    return [
        scan_text(text.as_py(), reach) if is_candidate else []
        for text, is_candidate in zip(texts, candidate_flags)
    ]


def _compute_spans_column(texts: pa.Array, reach: int) -> tuple[list[list[Span]]]:
    return (_scan_batch(texts, reach),)


def _redact_batch(texts: pa.Array, mask: str, reach: int) -> tuple[list[str | None]]:
    """Redact a batch, returning None for clean texts to avoid sending them back to the JVM."""
    texts_with_spans = zip(texts, _scan_batch(texts, reach))
    return (
        [
            _mask_spans(text.as_py(), spans, mask) if spans else None
            for text, spans in texts_with_spans
        ],
    )


def _mask_spans(text: str, spans: Sequence[Span], mask: str) -> str:
    unmasked_chunks, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            unmasked_chunks.append(text[cursor : span.start])
        cursor = max(cursor, span.end)
    return mask.join([*unmasked_chunks, text[cursor:]])
