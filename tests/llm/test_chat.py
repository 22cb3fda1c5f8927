"""Tests for chat formatting. All conversations and attachment references are synthetic."""

from __future__ import annotations

import hashlib
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm import chat
from tests.llm.support import collect_by_id, with_clashing_columns
from tests.support import create_dataframe

CONTROL_STRINGS = ["<|", "<s>", "</s>", "[INST]", "[/INST]"]
PARTS_SCHEMA = "array<struct<type string, text string, uri string, width int, height int, seconds double, pages int>>"


def _make_text_turns(spark, rows):
    turns_df = create_dataframe(
        spark, "conv_id bigint, turn bigint, role string, text string", rows
    )
    return with_clashing_columns(turns_df).withColumn("parts", chat.text_parts("text"))


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([*CONTROL_STRINGS, *"<[\\|/ a\n", "s>", "INST]"])).map(
        "".join
    )
)
def test_escape_removes_control_strings_and_round_trips(text):
    escaped = chat.escape(text)
    assert not any(control in escaped for control in CONTROL_STRINGS)
    assert chat.unescape(escaped) == text


def test_escape_preserves_regular_markup_and_backslashes():
    text = r"if a[i] < b: print('\n<span>')"
    assert chat.escape(text) == text


def test_formats_attachments_as_ordered_placeholders_with_uris_and_token_counts(spark):
    user_parts = [
        {"type": "text", "text": "See "},
        {"type": "image", "uri": "cat.png", "width": 57, "height": 56},
        {"type": "audio", "uri": "purr.wav", "seconds": 2.01},
        None,
        {"text": "<"},
        {"text": "|image_9|>"},
    ]
    assistant_parts = [
        {"type": "text", "text": "🙂 Read "},
        {"type": "document", "uri": "care.pdf", "pages": 3},
        {"type": "text", "text": "!"},
        {"type": "video"},
        {"type": "audio", "seconds": float("nan")},
    ]
    rows = [
        (1, 1, "assistant", assistant_parts),
        (1, 0, "user", user_parts),
        (1, 2, "user", None),
    ]
    turns_df = spark.createDataFrame(
        rows, f"conv_id int, turn int, role string, parts {PARTS_SCHEMA}"
    )

    [row] = chat.format_chats(turns_df).collect()

    assert row.text == (
        "<|turn|>user<|body|>See <|image_1|><|audio_2|><\\|image_9|><|end|>\n"
        "<|turn|>assistant<|body|>🙂 Read <|document_3|>!<|document_4|><|audio_5|><|end|>\n"
        "<|turn|>user<|body|><|end|>\n"
    )
    assert [
        (row.text[attachment.start : attachment.end], attachment.uri, attachment.tokens)
        for attachment in row.attachments
    ] == [
        ("<|image_1|>", "cat.png", 6),
        ("<|audio_2|>", "purr.wav", 51),
        ("<|document_3|>", "care.pdf", 1536),
        ("<|document_4|>", None, 512),
        ("<|audio_5|>", None, 1),
    ]
    assert row.attachment_tokens == 2106
    assert [row.text[span.start : span.end] for span in row.loss_spans] == [
        "🙂 Read ",
        "!",
    ]


def test_turns_round_trip_in_order_with_nulls_ties_duplicates_and_long_text(spark):
    long_text = "<|end|>\n</s> " * 100_000
    ordered_turns = [
        (1, -1, None, "no role"),
        (1, 0, "assistant", None),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (1, 1, "<|body|>", ""),
        (1, 5000, "assistant", long_text),
        (1, None, "assistant", "last"),
    ]
    turns_df = _make_text_turns(
        spark, [*reversed(ordered_turns), (None, 0, "user", "nobody's")]
    )

    digests = collect_by_id(
        chat.compute_chat_digests(chat.format_chats(turns_df)), "conv_id"
    )

    assert {conv_id: row.n_turns for conv_id, row in digests.items()} == {1: 8, None: 1}
    assert digests[1].turns_sha256 == _sha256(
        "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in ordered_turns)
    )
    assert (digests[1].loss_chars, digests[1].loss_sha256) == (
        len(long_text) + 4,
        _sha256(long_text + "last"),
    )
    assert (digests[None].loss_chars, digests[None].loss_sha256) == (0, _sha256(""))


def test_splits_large_conversation_into_bounded_chunks_without_data_loss(spark):
    turns_df = _make_text_turns(
        spark, [(1, turn, "assistant", f"answer {turn}") for turn in range(300)]
    )

    chunks_df = chat.format_chats(
        turns_df, chat.ChatFormat(segment_turns=100, piece_chars=1000)
    )

    assert chunks_df.selectExpr(
        "count(DISTINCT segment)", "max(length(text)) < 1050"
    ).first() == (3, True)
    assert (
        chat.compute_chat_digests(chunks_df).collect()
        == chat.compute_chat_digests(chat.format_chats(turns_df)).collect()
    )


def test_is_whole_is_set_only_for_single_chunk_conversations(spark):
    turns_by_conv_id = {
        1: [0, 1],
        2: [0, 10],
        3: [0, None],
        4: [10],
        5: [0, 1, 2, 3],
        6: [-10, 0],
        None: [0, 10, 20],
    }
    turns_df = _make_text_turns(
        spark,
        [
            (conv_id, turn, "user", "hello")
            for conv_id, turns in turns_by_conv_id.items()
            for turn in turns
        ],
    )

    chunks_df = chat.format_chats(
        turns_df, chat.ChatFormat(segment_turns=10, piece_chars=60)
    )

    rows = chunks_df.collect()
    assert [row.conv_id for row in rows if row.is_whole] == [1]
    assert Counter(row.conv_id for row in rows) == {
        1: 1,
        2: 2,
        3: 2,
        4: 1,
        5: 2,
        6: 2,
        None: 3,
    }
    digests = chat.compute_chat_digests(
        chunks_df.repartition(3).selectExpr("*", "1 AS digests")
    ).collect()
    assert len(digests) == len(turns_by_conv_id)
    assert all(
        row.turns_sha256
        == _sha256("user\nhello\n" * len(turns_by_conv_id[row.conv_id]))
        for row in digests
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        chat.compute_chat_digests(
            chat.format_chats(_make_text_turns(spark, []))
        ).collect()
        == []
    )
