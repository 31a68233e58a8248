import struct

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from holdfast.llm import queries
from holdfast.llm.pieces import (
    SentencePieceCodec,
    decode_documents,
    encode_documents,
    read_model,
)
from holdfast.llm.viterbi import StreamingViterbi
from tests.llm.corpora import (
    EDGE_CASE_IDS,
    collect_by_doc_id,
    generate_words,
    sorted_ids,
)

UNIGRAMS = {
    "a": -2.5,
    "b": -2.25,
    "ab": -3.0,
    "ba": -3.5,
    "aab": -4.75,
    "bab": -6.0,
    "abab": -5.5,
}
FRAGMENTS = [
    "the",
    "in",
    "a",
    "e",
    " ",
    "    ",
    "\n",
    "\t",
    "=",
    "-",
    "7",
    "é",
    "梦",
    "😀",
    "\x00",
]


@pytest.fixture(scope="module")
def model(spark):
    return read_model(spark)


@pytest.fixture(scope="module")
def codec(model):
    return SentencePieceCodec(model)


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model)


def compute_best_segmentation_score(text):
    """Return the maximum score over all segmentations, keeping the full lattice in memory."""
    best_scores = [0.0]
    for end in range(1, len(text) + 1):
        candidates = [piece for piece in UNIGRAMS if text[:end].endswith(piece)]
        best_scores.append(
            max(best_scores[end - len(piece)] + UNIGRAMS[piece] for piece in candidates)
        )
    return best_scores[-1]


def create_unigram_viterbi():
    vocab = {
        piece: (piece_id, score)
        for piece_id, (piece, score) in enumerate(UNIGRAMS.items())
    }
    return StreamingViterbi(vocab, by_merges=False)


def build_unigram_model_file():
    """Serialize `UNIGRAMS` plus the space and unknown pieces as a SentencePiece model."""

    def encode_field(tag, payload):
        return bytes([tag, len(payload)]) + payload

    def encode_piece(text, score, piece_type=1):
        score_and_type = struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        return encode_field(0x0A, encode_field(0x0A, text.encode()) + score_and_type)

    return b"".join(
        [
            encode_piece("<unk>", 0, 2),
            encode_piece("▁", -1.5),
            *map(encode_piece, *zip(*UNIGRAMS.items())),
        ]
    )


@given(st.lists(st.text("aab é?", max_size=120), min_size=1))
def test_unigram_encoding_matches_sentencepiece(texts):
    model = build_unigram_model_file()
    expected = SentencePieceProcessor(model_proto=model).encode(texts)
    assert SentencePieceCodec(model).encode(pa.array(texts)).to_pylist() == expected


@given(st.text("ab", min_size=1, max_size=200))
def test_streaming_viterbi_finds_optimal_unigram_path(text):
    pieces = [
        [*UNIGRAMS][piece_id]
        for chunk in create_unigram_viterbi().commits(text)
        for piece_id in chunk
    ]
    assert "".join(pieces) == text
    assert sum(map(UNIGRAMS.get, pieces)) == compute_best_segmentation_score(text)


def test_streaming_viterbi_emits_ids_incrementally():
    chunks = list(create_unigram_viterbi().commits("abaabbab" * 2000))
    assert len(chunks) > 1000 and max(map(len, chunks)) < 20


@settings(max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text(), max_size=60).map("".join))
)
def test_encoding_matches_sentencepiece_for_arbitrary_text(codec, library, texts):
    texts = [*texts, "<s> <0x41> ▁x"]
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts)
    assert codec.decode(ids) == [text.replace("▁", " ") for text in texts]


def test_encoding_matches_sentencepiece_for_long_unbroken_text(codec, library):
    texts = [
        "".join(generate_words(1, 3000)),
        "=" * 3001,
        " " * 1003 + "a",
        "ab" * 999,
        "inter" * 500,
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_query_encodes_all_documents_losslessly(spark, data_dir, library):
    table = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    rows_by_id = collect_by_doc_id(queries.piece_encoding(spark, data_dir))
    assert [
        rows_by_id[doc_id].token_ids for doc_id in table["doc_id"]
    ] == library.encode(table["text"])
    assert all(
        row.lossless and row.n_tokens == len(row.token_ids)
        for row in rows_by_id.values()
    )


def test_edge_case_rows_round_trip(odd_docs, no_docs):
    encoded_df = encode_documents(odd_docs).withColumnRenamed("text", "original")
    rows = decode_documents(encoded_df).drop("token_ids").collect()
    assert sorted_ids(rows) == EDGE_CASE_IDS
    assert all(row.lossless and row.text == (row.original or "") for row in rows)
    assert decode_documents(encode_documents(no_docs)).collect() == []


def test_decode_handles_null_special_and_invalid_token_ids(spark, model, tmp_path):
    (tmp_path / "pieces.model").write_bytes(model)
    rows = [(None,), ([],), ([1, 2],), ([-5, None, 10**6],), ([3 + 0xC3],)]
    encoded_df = spark.createDataFrame(rows, "token_ids array<int>")
    decoded_df = decode_documents(encoded_df, (tmp_path / "pieces.model").as_uri())
    assert [row.text for row in decoded_df.collect()] == ["", "", "", "⁇  ⁇  ⁇ ", "�"]
