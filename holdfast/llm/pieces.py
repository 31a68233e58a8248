"""Encode documents to SentencePiece ids with a streaming Viterbi search, and decode them.

The `sentencepiece` package loads the model file and applies its normaliser. Segmentation is
implemented here, and produces the same ids as the package for unigram and BPE models without
user-defined symbols.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from holdfast.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    to_utf8_buffer,
    sanitize_text,
    with_arrow_columns,
)
from holdfast.llm.viterbi import UNKNOWN_ID, StreamingViterbi
from holdfast.llm.words import lag_within_text

_DEFAULT_MODEL = "piece_bpe_32k.model"
# SentencePiece's whitespace marker and the decoded text of the unknown piece.
_SPACE, _UNKNOWN_TEXT = "▁", " ⁇ "
# Limits of the per-task token id cache: number of entries, and segment length in bytes.
_REMEMBERED_STRETCHES, _SHORT_BYTES = 500_000, 48


def encode_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `lossless` (whether the ids decode to the original text).

    Encoding is lossless unless the model's normaliser changes the text, as all do for a literal
    `▁`. The model defaults to the one in `TOKENIZER_DIR`. Null or empty texts produce no
    ids, long texts are not truncated, and control piece names are treated as ordinary text. Ties
    between paths are broken by the longer last piece. Rows are encoded independently, so
    duplicates and nulls in other columns are preserved, and empty input produces empty output.
    Existing columns with the output names are replaced.
    """
    codec = SentencePieceCodec(read_model(docs.sparkSession, model_path))
    schema = "token_ids array<int>, n_tokens long, lossless boolean"
    return with_arrow_columns(docs, codec.encode_and_check, schema, sanitize_text())


def decode_documents(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode `token_ids` into a `text` column, replacing any existing column of that name.

    A null list decodes to an empty string, and control ids are skipped. Null or out-of-vocabulary
    ids decode as the unknown piece, and invalid UTF-8 bytes as U+FFFD.
    """
    codec = SentencePieceCodec(read_model(encoded.sparkSession, model_path))
    ids = col("token_ids").cast("array<long>")
    return with_arrow_columns(
        encoded, lambda id_lists: (codec.decode(id_lists),), "text string", ids
    )


def read_model(spark: SparkSession, path: str | None = None) -> bytes:
    """Read the model file from a local path or any URI that Spark supports."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], _DEFAULT_MODEL)
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).first().content)
    with open(path, "rb") as model_file:
        return model_file.read()


class SentencePieceCodec:
    """Batch text encoder and decoder. Each task rebuilds its own from the serialised model."""

    def __init__(self, model: bytes) -> None:
        self._model = model
        self._reader = processor = SentencePieceProcessor(model_proto=model)
        self._byte_ids: dict[int, int] = {}
        pieces, surfaces = {}, []
        for piece_id, piece in enumerate(
            processor.id_to_piece(list(range(len(processor))))
        ):
            if processor.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                self._byte_ids[surfaces[-1][0]] = piece_id
            elif processor.is_unknown(piece_id):
                surfaces.append(_UNKNOWN_TEXT.encode())
            elif processor.is_control(piece_id) or processor.is_unused(piece_id):
                surfaces.append(b"")
            else:
                piece = piece.replace(_SPACE, " ")
                pieces[piece] = (piece_id, processor.get_score(piece_id))
                surfaces.append(piece.encode())
        # BPE scores are integer merge ranks, whereas unigram scores are log probabilities.
        is_bpe = all(score.is_integer() for _, score in pieces.values())
        self._viterbi = StreamingViterbi(pieces, is_bpe)
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._prefix = " " if processor.normalize("a").startswith(_SPACE) else ""
        self._is_gap = _build_split_table(list(pieces))
        self._remembered: dict[bytes, bytes] = {}

    def __reduce__(self) -> tuple:
        return SentencePieceCodec, (self._model,)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text.

        All Viterbi paths converge between two bytes that no piece spans. Texts are split at these
        points, so the search runs once per distinct segment rather than once per occurrence.
        """
        normalized = [
            self._reader.normalize(text).replace(_SPACE, " ")
            for text in texts.to_pylist()
        ]
        data, bounds = to_utf8_buffer(pa.array(normalized, pa.large_string()))
        byte_pairs = np.ndarray(len(data) + 1, ">u2", b"\0" + data + b"\0", strides=1)
        is_split = self._is_gap[byte_pairs]
        is_split[bounds] = True
        splits = np.flatnonzero(is_split)
        buffers = [None, pa.py_buffer(splits), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(splits) - 1, buffers
        ).dictionary_encode()
        get_cached = self._remembered.get
        packed = [
            get_cached(segment) or self._search(segment)
            for segment in segments.dictionary.to_numpy(False)
        ]
        id_buffer, starts = to_utf8_buffer(
            pa.array(packed, pa.large_binary()).take(segments.indices)
        )
        ids = np.frombuffer(id_buffer, np.intc)
        bounds = starts[np.searchsorted(splits, bounds)] // 4
        if self._byte_ids:
            return to_list_array(ids, bounds)
        # Without byte fallback, consecutive unknown characters collapse into one unknown piece.
        is_known = ids != self._reader.unk_id()
        keep_mask = is_known | lag_within_text(is_known, bounds, True)
        return to_list_array(ids[keep_mask], sizes_to_offsets(keep_mask)[bounds])

    def decode(self, id_lists: pa.Array) -> list[str]:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._reader.unk_id()
        )
        data, starts = to_utf8_buffer(self._surfaces.take(ids))
        bounds = starts[
            sizes_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ]
        return [
            data[start:end].decode(errors="replace").removeprefix(self._prefix)
            for start, end in zip(bounds, bounds[1:])
        ]

    def encode_and_check(self, texts: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
        ids = self.encode(texts)
        decoded = pa.array(self.decode(ids), texts.type)
        return ids, pc.list_value_length(ids), pc.equal(decoded, texts)

    def _search(self, segment: bytes) -> bytes:
        """Encode one segment as packed 32-bit ids, caching the result if the segment is short."""
        ids = array("i")
        for piece_ids in self._viterbi.commits(segment.decode()):
            ids.extend(
                piece_ids if min(piece_ids) >= 0 else self._spelled_out(piece_ids)
            )
        packed = ids.tobytes()
        if len(segment) <= _SHORT_BYTES:
            if len(self._remembered) == _REMEMBERED_STRETCHES:
                self._remembered.clear()
            self._remembered[segment] = packed
        return packed

    def _spelled_out(self, piece_ids: Sequence[int]) -> list[int]:
        """Map each unknown character to byte pieces, or the unknown piece if the model has none."""
        ids = []
        for piece_id in piece_ids:
            if piece_id >= 0:
                ids.append(piece_id)
            elif self._byte_ids:
                ids.extend(
                    self._byte_ids[byte] for byte in chr(UNKNOWN_ID - piece_id).encode()
                )
            else:
                ids.append(self._reader.unk_id())
        return ids


def _build_split_table(pieces: Sequence[str]) -> np.ndarray:
    """Build a lookup table of the byte pairs that are safe to split.

    A pair qualifies if its second byte starts a character and no piece contains the pair.
    """
    can_split = np.ones((256, 256), bool)
    can_split[:, 0x80:0xC0] = False
    piece_bytes = np.frombuffer(
        b"\xff".join(piece.encode() for piece in pieces), np.uint8
    )
    can_split[piece_bytes[:-1], piece_bytes[1:]] = False
    return can_split.ravel()
