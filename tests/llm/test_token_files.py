"""Tests for the entropy coder, token file format and distributed writer. File corruption is simulated."""

from __future__ import annotations

import io
import itertools
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starsift.llm import queries, rans
from starsift.llm.token_files import build_encoder, read_token_files, write_token_files
from starsift.llm.token_format import CorruptTokenFileError, TokenFile, write_tokens
from starsift.llm.word_encoding import (
    TOKEN_IDS_TYPE,
    WordSplitter,
    WordEncoder,
    tokenizer_path,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import configured, read_input


@pytest.fixture(scope="module")
def definition() -> str:
    return tokenizer_path(queries.BYTE_PAIR_TOKENIZER)


@pytest.fixture(scope="module")
def tokenizer(definition) -> Tokenizer:
    return Tokenizer.from_file(definition)


@pytest.fixture(scope="module")
def encoder(definition) -> WordEncoder:
    return build_encoder(Path(definition).read_bytes())


def _encode_texts(tokenizer: Tokenizer, texts) -> list[list[int]]:
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def _serialise_tokens(tokens: np.ndarray) -> bytes:
    sink = io.BytesIO()
    write_tokens(
        sink, pa.array([7]), pa.array([tokens], TOKEN_IDS_TYPE), block_tokens=1000
    )
    return sink.getvalue()


@settings(max_examples=40, deadline=None, database=None)
@given(
    st.lists(st.integers(1, 700), min_size=1, max_size=4),
    st.sampled_from([1, 2, 256, 70_000]),
)
def test_blocks_decode_independently(lengths, vocab_size):
    blocks = [
        np.random.default_rng(length).integers(0, vocab_size, length)
        for length in lengths
    ]
    frequencies = rans.scale_frequencies(np.bincount(np.concatenate(blocks)))

    encoded = rans.encode_blocks(blocks, frequencies)

    for selection in (slice(None), slice(None, None, -2)):
        decoded = rans.decode_blocks(
            encoded[selection], lengths[selection], frequencies
        )
        assert [block.tolist() for block in decoded] == [
            block.tolist() for block in blocks[selection]
        ]


def test_encoded_size_is_close_to_entropy_bound():
    symbols = np.random.default_rng(0).geometric(0.02, 200_000)
    counts = np.bincount(symbols)

    [encoded] = rans.encode_blocks([symbols], rans.scale_frequencies(counts))

    assert 8 * len(encoded) == pytest.approx(
        -np.log2(counts[symbols] / len(symbols)).sum(), rel=0.005
    )


def test_corruption_is_detected_and_intact_blocks_stay_readable():
    tokens = np.random.default_rng(0).integers(0, 500, 3500)
    content = _serialise_tokens(tokens)

    def corrupt_byte(position: int) -> io.BytesIO:
        corrupted = bytearray(content)
        corrupted[position] ^= 0xFF
        return io.BytesIO(corrupted)

    assert (
        TokenFile(corrupt_byte(-300)).tokens(990, 2010).tolist()
        == tokens[990:2010].tolist()
    )
    for source in (
        *map(corrupt_byte, (0, 9, 26, 60, -300)),
        io.BytesIO(content[:-1]),
        io.BytesIO(),
    ):
        with pytest.raises(CorruptTokenFileError):
            TokenFile(source).tokens(0, len(tokens))


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.text(
            st.sampled_from("   \n\n\t,.!aést1'×\xa0\u2003")
            | st.characters(codec="utf-8")
        ),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, tokenizer, texts):
    assert encoder.encode(pa.array(texts, pa.string()))[0].to_pylist() == _encode_texts(
        tokenizer, texts
    )


def test_tokenizer_with_normaliser_uses_full_text_encoding():
    tokenizer_json = Path(tokenizer_path("word_bpe_49k.json")).read_bytes()
    actual, _, _ = build_encoder(tokenizer_json).encode(pa.array(EDGE_CASE_TEXTS))
    assert actual.to_pylist() == _encode_texts(
        Tokenizer.from_buffer(tokenizer_json), EDGE_CASE_TEXTS
    )


@pytest.mark.parametrize(
    ("memory_bytes", "calls"),
    [(1000, ["a", " bb", " c"]), (10, ["a", " bb", "a", " c"])],
)
def test_words_are_encoded_once_until_cache_is_full(memory_bytes, calls):
    cache_misses = []

    def encode(words):
        cache_misses.extend(words)
        return pa.record_batch(
            {"ids": pa.array([[len(word)] for word in words], TOKEN_IDS_TYPE)}
        )

    word_encoder = WordEncoder(WordSplitter([]), encode, memory_bytes)

    assert [
        word_encoder.encode(pa.array([text]))[0].to_pylist()
        for text in ("a bb bb", "a c")
    ] == [[[1, 3, 3]], [[1, 2]]]
    assert cache_misses == calls


def test_sample_documents_round_trip_with_token_offsets(
    spark, small_data_dir, tokenizer
):
    doc_ids, texts = zip(
        *sorted(
            (row["doc_id"], row["text"])
            for row in read_input(small_data_dir, "documents")
        )
    )
    token_ids = [
        np.array([*doc_tokens, queries.END_ID], "<u4")
        for doc_tokens in _encode_texts(tokenizer, texts)
    ]

    actual = sorted(queries.token_file_checksums(spark, small_data_dir).collect())

    offsets = itertools.accumulate(map(len, token_ids), initial=0)
    assert actual == list(
        zip(doc_ids, offsets, map(len, token_ids), map(zlib.crc32, token_ids))
    )


def test_handles_nulls_duplicates_long_texts_and_extra_columns_across_files(
    spark, definition, tokenizer, tmp_path
):
    duplicate_id_rows = spark.sql(
        "SELECT -1, text FROM VALUES 'a', 'a', 'b', 'c' AS tied(text) ORDER BY xxhash64(text)"
    ).collect()
    rows = [
        (None, "first"),
        (-5, None),
        *map(tuple, duplicate_id_rows),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    rows += [
        (100, generate_text(0, 50_000)),
        *((doc_id, generate_text(doc_id)) for doc_id in range(101, 140)),
    ]
    docs = with_clashing_columns(documents(spark, rows[::-1]))
    output_dir = str(tmp_path / "a folder é")

    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        manifest = write_token_files(
            docs, output_dir, definition, end_id=9, file_tokens=1000, block_tokens=256
        )
    actual = read_token_files(spark, output_dir, span_tokens=700).collect()

    token_ids = [
        [*doc_tokens, 9]
        for doc_tokens in _encode_texts(tokenizer, [text for _, text in rows])
    ]
    expected = zip(
        [doc_id for doc_id, _ in rows],
        itertools.accumulate(map(len, token_ids), initial=0),
        token_ids,
    )
    assert sorted(actual, key=lambda row: row.start) == list(expected)
    file_names = [row.file for row in manifest.orderBy("start").collect()]
    assert len(file_names) > 8 and file_names == sorted(file_names)


def test_skewed_doc_id_is_spread_across_write_tasks(spark, definition, tmp_path):
    docs = documents(spark, [(None, generate_text(seed, 12)) for seed in range(400)])
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        docs_per_file = [
            row.n_documents
            for row in write_token_files(
                docs, str(tmp_path), definition, end_id=2
            ).collect()
        ]
    assert sum(docs_per_file) == 400 and max(docs_per_file) < 100


def test_failed_write_preserves_corpus_and_empty_write_overwrites_it(
    spark, definition, tmp_path
):
    write_token_files(
        documents(spark, [(1, None)]), str(tmp_path), definition, end_id=2
    )
    failing_df = spark.range(9).selectExpr(
        "id AS doc_id", "if(id = 8, raise_error('stopped by the test'), 'a') AS text"
    )

    with pytest.raises(Exception, match="stopped by the test"):
        write_token_files(failing_df, str(tmp_path), definition, end_id=2)
    assert read_token_files(spark, str(tmp_path)).collect() == [(1, 0, [2])]

    write_token_files(documents(spark, []), str(tmp_path), definition, end_id=2)
    assert read_token_files(spark, str(tmp_path)).collect() == []
