"""Parity tests between the converted tokenizer and the SentencePiece library."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import sentencepiece_model_pb2 as schema

from starsift.llm import piece_model, queries
from starsift.llm.sentence_pieces import PieceCodec, decode_documents, encode_documents
from starsift.llm.word_encoding import tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import read_input


@pytest.fixture(scope="module")
def model_path() -> str:
    return tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def original(model_path) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def codec(model_path) -> PieceCodec:
    return PieceCodec(Path(model_path).read_bytes())


def _make_unigram_model(*extra_pieces: str) -> schema.ModelProto:
    """Build a unigram model with synthetic pieces and scores."""
    proto = schema.ModelProto()
    piece_type = schema.ModelProto.SentencePiece
    proto.trainer_spec.model_type, proto.trainer_spec.byte_fallback = (
        schema.TrainerSpec.UNIGRAM,
        True,
    )
    proto.normalizer_spec.ParseFromString(
        sentencepiece.SentencePieceNormalizer(
            rule_name="nmt_nfkc"
        ).serialized_normalizer_spec()
    )
    spec = proto.normalizer_spec
    spec.add_dummy_prefix = spec.remove_extra_whitespaces = spec.escape_whitespaces = (
        True
    )
    proto.pieces.add(piece="<unk>", type=piece_type.UNKNOWN)
    proto.pieces.add(piece="<s>", type=piece_type.CONTROL)
    proto.pieces.add(piece="</s>", type=piece_type.CONTROL)
    for byte in range(256):
        proto.pieces.add(piece=f"<0x{byte:02X}>", type=piece_type.BYTE)
    for rank, piece in enumerate(
        [*extra_pieces, "bc", "▁a", "fi", *"▁abcs<>,", "▁ab", "▁abc"]
    ):
        proto.pieces.add(piece=piece, score=-1 - rank**1.1)
    return proto


def _encode(codec: PieceCodec, texts: list[str]) -> dict[str, list]:
    return pa.table(codec.encode(pa.array(texts, pa.string()))).to_pydict()


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.text(
            st.sampled_from("   \n\t▁,.!aeént1'漢🙂\xa0") | st.characters(codec="utf-8")
        )
    )
)
def test_token_ids_match_sentencepiece_for_arbitrary_text(codec, original, texts):
    actual = _encode(codec, texts)

    assert actual["token_ids"] == original.encode(texts, num_threads=1) and all(
        actual["parity"]
    )
    assert actual["round_trip"] == ["▁" not in text for text in texts]


@pytest.mark.parametrize(
    "more_pieces", [(), ("c▁a", "c,")], ids=["words", "pieces across words"]
)
def test_converts_unigram_model_with_normaliser(more_pieces):
    model = _make_unigram_model(*more_pieces).SerializeToString()
    texts = ["abc abc, cab", "  ａbc \t ﬁ  ", "<s> é<0x41>", "", "   "]

    actual = _encode(PieceCodec(model), texts)

    assert actual["token_ids"] == sentencepiece.SentencePieceProcessor(
        model_proto=model
    ).encode(texts)
    assert all(actual["parity"]) and actual["round_trip"] == [
        True,
        False,
        True,
        True,
        False,
    ]


def test_parity_check_flags_texts_affected_by_faulty_conversion(
    model_path, monkeypatch
):
    monkeypatch.setattr(piece_model, "_byte_pairs", piece_model._build_unigram_model)
    faulty_codec = PieceCodec(Path(model_path).read_bytes())
    assert _encode(faulty_codec, ["a", "a tokenization", ""])["parity"] == [
        True,
        False,
        True,
    ]


def test_rejects_unsupported_model_type():
    proto = _make_unigram_model()
    proto.trainer_spec.model_type = schema.TrainerSpec.WORD
    with pytest.raises(ValueError, match="unigram and BPE"):
        piece_model.parse_model(proto.SerializeToString())


def test_token_ids_match_sentencepiece_for_sample_documents(
    spark, small_data_dir, original
):
    actual = {
        row.doc_id: row[1:]
        for row in queries.piece_encodings(spark, small_data_dir).collect()
    }

    expected = {
        row["doc_id"]: original.encode(row["text"])
        for row in read_input(small_data_dir, "documents")
    }
    assert actual == {
        doc_id: (ids, len(ids), True, True) for doc_id, ids in expected.items()
    }


def test_round_trip_handles_nulls_duplicates_long_texts_and_extra_columns(
    spark, model_path, original
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "twice"),
        (None, "twice"),
        (100, None),
        (101, generate_text(0, 400_000)),
    ]

    encoded = encode_documents(
        with_clashing_columns(documents(spark, rows)), model_path
    )

    assert encoded.toArrow()["token_ids"].to_pylist() == original.encode(
        [text or "" for _, text in rows]
    )
    assert decode_documents(encoded, model_path).collect() == [
        (doc_id, text or "") for doc_id, text in rows
    ]


def test_decoding_skips_control_tokens_and_nulls_and_replaces_invalid_utf8(
    spark, model_path, original
):
    rows = [
        (1, [1, *original.encode("so far"), None, 2]),
        (2, None),
        (3, [original.piece_to_id("<0xC3>")]),
    ]
    encoded = spark.createDataFrame(
        rows, "doc_id bigint, token_ids array<int>"
    ).coalesce(1)
    assert decode_documents(encoded, model_path).collect() == [
        (1, "so far"),
        (2, ""),
        (3, "\ufffd"),
    ]


def test_empty_input_returns_no_rows(spark, model_path):
    assert encode_documents(documents(spark, []), model_path).collect() == []
