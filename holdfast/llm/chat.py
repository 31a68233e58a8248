"""Format conversations with typed content parts as training text with a loss mask.

A turn consists of `<|im_start|>`, its role, a newline, its content, `<|im_end|>` and a newline. An
attachment becomes a placeholder such as `<|image_1|>`, numbered within its turn. Every special
token begins with `<|`, so content is escaped by adding a backslash between any `<` and `|`
separated by zero or more backslashes. Unescaping removes one backslash.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, asc_nulls_last, col, floor, lit, struct

from holdfast.frames import bloom_prefilter, bloom_anti_join
from holdfast.llm.batches import ddl_to_arrow_schema

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
PARTS_SCHEMA = (
    "array<struct<type: string, text: string, uri: string,"
    " width: int, height: int, seconds: double, pages: int>>"
)
_SEGMENTS_SCHEMA = (
    "block long, piece long, text string, loss_spans array<struct<start: long, end: long>>,"
    " attachments array<struct<turn: long, type: string, uri: string, start: long, end: long,"
    " n_tokens: long>>, attachment_tokens long"
)
_DIGESTS_SCHEMA = (
    "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
    " formatted_chars long, n_attachments long, attachment_tokens long"
)
_ROWS_PER_BATCH = 256

Record = dict[str, Any]


@dataclass(frozen=True)
class ChatFormat:
    """Settings for the roles to train on, attachment token costs and conversation splitting."""

    trained_roles: tuple[str, ...] = ("assistant",)
    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 258
    unmeasured_tokens: int = 256
    turns_per_block: int = 1024
    segment_chars: int = 1 << 18


def escape(text: str) -> str:
    """Escape special tokens in `text`. The inverse of `unescape`."""
    return re.sub(r"<(\\*\|)", r"<\\\1", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*\|)", r"<\1", text)


def text_parts(text: Column) -> Column:
    """Wrap a plain text column in a single-element `parts` array."""
    return array(struct(lit("text").alias("type"), text.alias("text")))


def format_conversations(
    turns: DataFrame, chat_format: ChatFormat = ChatFormat()
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `parts` (any subset of `PARTS_SCHEMA` fields).

    Returns `conv_id`, `block`, `piece`, `text`, `loss_spans`, `attachments` and their total
    `attachment_tokens`, with spans in code points. Most conversations produce one row. A very long
    one is split by turn number into blocks that are formatted in parallel. Within a block, a new
    piece starts once the current one reaches `segment_chars`. Turns are never split.

    Null turn numbers sort last, ties are broken by role and then parts, and duplicate rows become
    duplicate turns. A null role, text or parts array is treated as empty, and rows with a null id
    form one conversation. Other columns are ignored. Empty input produces empty output.
    """
    ddl = f"{_id_column_ddl(turns)}, {_SEGMENTS_SCHEMA}"
    schema = ddl_to_arrow_schema(ddl)
    blocks = turns.select(
        "conv_id", _block_id(chat_format), col("turn").cast("long"), "role", "parts"
    )
    sorted_turns = blocks.repartition("conv_id", "block").sortWithinPartitions(
        *map(asc_nulls_last, blocks.columns)
    )
    return sorted_turns.mapInArrow(
        lambda batches: _to_record_batches(
            _iter_segments(_iter_records(batches), chat_format), schema
        ),
        ddl,
    )


def parse_turns(formatted_text: str) -> Iterator[tuple[str, str]]:
    """Yield the role and content of each turn in a formatted text."""
    for turn in formatted_text.split(TURN_START)[1:]:
        role, _, content = turn.removesuffix(TURN_END).partition("\n")
        yield _unescape_role(role), unescape(content)


def compute_conversation_digests(segments: DataFrame) -> DataFrame:
    """Parse formatted conversations and hash their turns and the text in their loss spans.

    The digests are used to verify that formatting is lossless. SHA-256 is sequential, so each
    conversation's segments stream through a single task, one batch in memory at a time.
    """
    sort_cols = map(asc_nulls_last, ("conv_id", "block", "piece"))
    return _digest_within_partitions(
        segments.repartition("conv_id").sortWithinPartitions(*sort_cols)
    )


def format_and_digest(
    turns: DataFrame, chat_format: ChatFormat = ChatFormat()
) -> DataFrame:
    """Format conversations and compute their digests, shuffling most text only once.

    Equivalent to `format_conversations` followed by `compute_conversation_digests`. A conversation
    contained in block 0 is formatted and hashed in the same task. Only the rest are reshuffled.
    """
    overflow_turns = turns.where(~_block_id(chat_format).eqNullSafe(0))
    colocated_segments = format_conversations(
        bloom_anti_join(turns, overflow_turns, "conv_id"), chat_format
    )
    segments_to_shuffle = format_conversations(
        bloom_prefilter(turns, overflow_turns, "conv_id"), chat_format
    )
    return _digest_within_partitions(colocated_segments).union(
        compute_conversation_digests(segments_to_shuffle)
    )


class Transcript:
    """A visitor that flattens the parts of consecutive turns into one text."""

    def __init__(self, chat_format: ChatFormat) -> None:
        self.length = 0
        self._chat = chat_format
        self._written: list[str] = []
        self._loss_spans: list[tuple[int, int]] = []
        self._attachments: list[tuple] = []
        self._turn: Record = {}
        self._ordinal = 0
        # Escape adjacent text parts together so they cannot combine into a special token.
        self._pending: list[str] = []

    def add_turn(self, turn: Record) -> None:
        self._turn, self._ordinal = turn, 0
        self._write(f"{TURN_START}{_escape_role(turn['role'] or '')}\n")
        for part in filter(None, turn["parts"] or []):
            getattr(self, f"visit_{part.get('type') or 'text'}", self.visit_file)(part)
        self._write_pending()
        self._write(TURN_END)

    def visit_text(self, part: Record) -> None:
        self._pending.append(part.get("text") or "")

    def visit_image(self, part: Record) -> None:
        patch_size = self._chat.patch_pixels
        patch_cols, patch_rows = (
            _get_attachment_size(part, dim) / patch_size for dim in ("width", "height")
        )
        self._attach("image", part, math.ceil(patch_cols) * math.ceil(patch_rows))

    def visit_audio(self, part: Record) -> None:
        frames = _get_attachment_size(part, "seconds") * self._chat.tokens_per_second
        self._attach("audio", part, math.ceil(frames))

    def visit_document(self, part: Record) -> None:
        self._attach(
            "document",
            part,
            _get_attachment_size(part, "pages") * self._chat.tokens_per_page,
        )

    def visit_file(self, part: Record) -> None:
        """Handle any part type that has no dedicated visitor method."""
        self._attach("file", part, 0)

    def columns(self) -> tuple:
        n_tokens = sum(attachment[-1] for attachment in self._attachments)
        return "".join(self._written), self._loss_spans, self._attachments, n_tokens

    def _attach(self, part_type: str, part: Record, n_tokens: int) -> None:
        self._write_pending()
        self._ordinal += 1
        span = self._write(f"<|{part_type}_{self._ordinal}|>")
        n_tokens = n_tokens or self._chat.unmeasured_tokens
        self._attachments.append(
            (self._turn["turn"], part_type, part.get("uri"), *span, n_tokens)
        )

    def _write_pending(self) -> None:
        start, end = self._write(escape("".join(self._pending)))
        self._pending.clear()
        if end > start and self._turn["role"] in self._chat.trained_roles:
            self._loss_spans.append((start, end))

    def _write(self, text: str) -> tuple[int, int]:
        self._written.append(text)
        self.length += len(text)
        return self.length - len(text), self.length


def _get_attachment_size(part: Record, field: str) -> float:
    """Return an attachment's size field, or 0 if it is missing or out of range."""
    value = part.get(field) or 0
    return value if 0 < value < 2**31 else 0


def _escape_role(role: str) -> str:
    return escape(role.replace("%", "%25").replace("\n", "%0A"))


def _unescape_role(role: str) -> str:
    return unescape(role).replace("%0A", "\n").replace("%25", "%")


def _block_id(chat_format: ChatFormat) -> Column:
    return floor(col("turn").cast("long") / chat_format.turns_per_block).alias("block")


def _iter_segments(turns: Iterator[Record], chat_format: ChatFormat) -> Iterator[tuple]:
    for key, block in groupby(turns, itemgetter("conv_id", "block")):
        piece, transcript = 0, Transcript(chat_format)
        for turn in block:
            if transcript.length >= chat_format.segment_chars:
                yield *key, piece, *transcript.columns()
                piece = piece + 1
                transcript = Transcript(chat_format)
            transcript.add_turn(turn)
        yield *key, piece, *transcript.columns()


def _digest_within_partitions(segments: DataFrame) -> DataFrame:
    """Compute conversation digests without a shuffle.

    Each conversation's segments must be contiguous and sorted within a single partition.
    """
    ddl = f"{_id_column_ddl(segments)}, {_DIGESTS_SCHEMA}"
    schema = ddl_to_arrow_schema(ddl)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(_iter_records(batches), itemgetter("conv_id"))
        return _to_record_batches(
            (
                (conv_id, *_digest_conversation(group))
                for conv_id, group in conversations
            ),
            schema,
        )

    return segments.mapInArrow(digest_partition, ddl)


def _digest_conversation(segments: Iterable[Record]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_attachments = attachment_tokens = 0
    for segment in segments:
        text = segment["text"]
        for role, content in parse_turns(text):
            turns_hash.update(f"{role}\n{content}\n".encode())
            n_turns += 1
        for span in segment["loss_spans"]:
            loss_text = unescape(text[span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
        formatted_chars += len(text)
        n_attachments += len(segment["attachments"])
        attachment_tokens += segment["attachment_tokens"]
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        n_attachments,
        attachment_tokens,
    )


def _id_column_ddl(df: DataFrame) -> str:
    return f"conv_id {df.select('conv_id').dtypes[0][1]}"


def _iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*batch_rows)), schema)
