"""Tests for chat formatting. All conversations are synthetic."""

from hashlib import sha256

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from holdfast.llm import chat
from holdfast.llm.chat import (
    ChatFormat,
    Transcript,
    compute_conversation_digests,
    format_conversations,
)
from tests.llm.corpora import LONG_TEXT, create_df, with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from(
        ["<", "|", "\\", "\n", "%0A", "é", "im_end|>", chat.TURN_START, chat.TURN_END]
    )
).map("".join)


def create_text_turns_df(spark, rows):
    return create_df(spark, rows, TURNS_SCHEMA).withColumn(
        "parts", chat.text_parts(col("text"))
    )


def hash_texts(*texts):
    return sha256("".join(texts).encode()).hexdigest()


@given(
    st.lists(
        st.tuples(ADVERSARIAL_TEXT, st.lists(ADVERSARIAL_TEXT, max_size=3)), max_size=4
    )
)
def test_arbitrary_roles_and_texts_round_trip(turns):
    transcript = Transcript(ChatFormat())
    for role, texts in turns:
        parts = [{"type": "text", "text": text} for text in texts]
        transcript.add_turn({"turn": 0, "role": role, "parts": parts})
    formatted = transcript.columns()[0]
    assert formatted.count("<|") == 2 * len(turns)
    assert list(chat.parse_turns(formatted)) == [
        (role, "".join(texts)) for role, texts in turns
    ]


def test_attachments_become_placeholders_outside_the_loss_mask(spark):
    question = [
        {"type": "text", "text": "See "},
        {"type": "image", "uri": "a.png", "width": 56, "height": 57},
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
        None,
        {"type": "video", "uri": "c.mp4"},
    ]
    answer = [
        {"type": "text", "text": "Here <|image_1|>"},
        {"type": "document", "uri": "d.pdf", "pages": 2},
        {"type": "audio", "uri": "e.wav", "seconds": float("nan")},
        {"type": None, "text": "!"},
    ]
    rows = [
        ("c", 1, "assistant", answer),
        ("c", 0, "user", question),
        ("c", 2, "user", None),
    ]
    schema = f"conv_id string, turn int, role string, parts {chat.PARTS_SCHEMA}"
    [row] = format_conversations(spark.createDataFrame(rows, schema)).collect()
    assert row.text == (
        "<|im_start|>user\nSee <|image_1|><|audio_2|><|file_3|><|im_end|>\n"
        "<|im_start|>assistant\nHere <\\|image_1|><|document_1|><|audio_2|>!<|im_end|>\n"
        "<|im_start|>user\n<|im_end|>\n"
    )
    assert [
        (a.turn, a.uri, row.text[a.start : a.end], a.n_tokens) for a in row.attachments
    ] == [
        (0, "a.png", "<|image_1|>", 6),
        (0, "b.wav", "<|audio_2|>", 38),
        (0, "c.mp4", "<|file_3|>", 256),
        (1, "d.pdf", "<|document_1|>", 516),
        (1, "e.wav", "<|audio_2|>", 256),
    ]
    assert row.attachment_tokens == 1072
    assert [row.text[start:end] for start, end in row.loss_spans] == [
        "Here <\\|image_1|>",
        "!",
    ]


def test_long_conversation_splits_at_turn_boundaries_and_has_one_digest(spark):
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], f"😀 {turn}")
        for turn in range(-5, 300)
    ]
    chat_format = ChatFormat(turns_per_block=50, segment_chars=400)
    segments = format_conversations(
        create_text_turns_df(spark, rows[::-1]).repartition(3), chat_format
    )
    assert segments.selectExpr("max(length(text))").first()[0] < 450
    [digest] = compute_conversation_digests(segments).collect()
    answers = [text for _, _, role, text in rows if role == "assistant"]
    assert digest.turns_sha256 == hash_texts(
        *(f"{role}\n{text}\n" for _, _, role, text in rows)
    )
    assert (digest.loss_chars, digest.loss_sha256) == (
        sum(map(len, answers)),
        hash_texts(*answers),
    )


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (1, 1, "assistant", "z"),
        (1, 1, "assistant", "z"),
        (None, 0, "assistant", LONG_TEXT),
        (2, 0, "assistant", ""),
    ]
    turns = with_conflicting_columns(create_text_turns_df(spark, rows)).selectExpr(
        "*", "1 AS block", "2 AS piece"
    )
    digests = compute_conversation_digests(format_conversations(turns))
    digests_by_id = {row.conv_id: row for row in digests.collect()}
    expected_turns = ["\n\n", "assistant\nz\n" * 2, "user\na\nuser\nb\nuser\nlast\n"]
    assert (digests_by_id[1].n_turns, digests_by_id[1].turns_sha256) == (
        6,
        hash_texts(*expected_turns),
    )
    assert digests_by_id[None].loss_sha256 == hash_texts(LONG_TEXT)
    assert (digests_by_id[2].n_turns, digests_by_id[2].loss_chars) == (1, 0)


def test_format_and_digest_matches_separate_steps(spark):
    turn_numbers = {
        1: range(40),
        2: range(130),
        3: [-1, 0],
        4: [0, None],
        5: [70],
        None: [0, 0, 99],
    }
    rows = [
        (conv_id, turn, "assistant", f"<|{turn}")
        for conv_id in turn_numbers
        for turn in turn_numbers[conv_id]
    ]
    turns = with_conflicting_columns(create_text_turns_df(spark, rows)).repartition(3)
    chat_format = ChatFormat(turns_per_block=50, segment_chars=400)
    actual = chat.format_and_digest(turns, chat_format).collect()
    assert len(actual) == len(turn_numbers)
    assert set(actual) == set(
        compute_conversation_digests(format_conversations(turns, chat_format)).collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert chat.format_and_digest(create_text_turns_df(spark, [])).collect() == []
    assert (
        compute_conversation_digests(
            format_conversations(create_text_turns_df(spark, []))
        ).collect()
        == []
    )
