"""SentencePiece encoding and decoding using the tokenizers library, with parity checks against SentencePiece itself.

No shuffle is needed. The model file is read once from any Hadoop file system and distributed to the workers.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from starsift.llm import piece_model
from starsift.llm.batches import (
    SLICE_BYTES,
    unflatten_bytes,
    flatten_bytes,
    cache_per_worker,
    split_batches,
)
from starsift.llm.keys import null_to_empty
from starsift.llm.word_encoding import (
    TOKEN_IDS_TYPE,
    SPACE_MARKER,
    WordSplitter,
    WordEncoder,
    encode_batch,
    set_tokenizer_threads,
)
from starsift.sources.files import read_bytes


class PieceCodec:
    """Per-worker SentencePiece encoder and decoder for Arrow batches."""

    def __init__(self, model: bytes, threads: int = 1) -> None:
        set_tokenizer_threads(threads)
        proto = piece_model.parse_model(model)
        self._has_prefix = proto.normalizer_spec.add_dummy_prefix
        self._normaliser = piece_model.build_normaliser(proto)
        self._tokenizer = piece_model.build_tokenizer(proto)
        self._surfaces = pa.array(
            piece_model.build_decode_table(proto, self._tokenizer), pa.large_binary()
        )
        self._original = SentencePieceProcessor(model_proto=model)
        self._original_words = SentencePieceProcessor(
            model_proto=piece_model.strip_normaliser(proto)
        )
        pieces = piece_model.pieces_of_type(proto, "NORMAL", "USER_DEFINED")
        self._encoder = WordEncoder(
            WordSplitter([piece.replace(SPACE_MARKER, " ") for piece in pieces]),
            self._words,
        )

    def encode(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Encode non-null texts and return the columns described in ``encode_documents``."""
        texts = texts.cast(pa.large_binary())
        normalised, normalisation_matches = self._normalise(texts)
        ids, words, word_offsets = self._encoder.encode(normalised)
        cumulative_mismatches = np.searchsorted(
            pc.indices_nonzero(words["differs"]).to_numpy(), word_offsets
        )
        return {
            "token_ids": ids,
            "n_tokens": ids.value_lengths().cast(pa.int64()),
            "parity": pa.array(
                normalisation_matches & (np.diff(cumulative_mismatches) == 0)
            ),
            "round_trip": pc.equal(self.decode(ids), texts),
        }

    def decode(self, ids: pa.ListArray) -> pa.LargeBinaryArray:
        """Decode each list of token ids to UTF-8 bytes."""
        data, offsets = flatten_bytes(self._surfaces.take(ids.flatten()))
        token_offsets = np.append(
            0, np.cumsum(ids.value_lengths().fill_null(0).to_numpy())
        )
        texts = unflatten_bytes(data, offsets[token_offsets])
        if not self._has_prefix:
            return texts
        return pc.if_else(
            pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, b""), texts
        )

    def _normalise(
        self, texts: pa.LargeBinaryArray
    ) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        if self._normaliser is None:
            return self._prefixed(texts), np.ones(len(texts), bool)
        decoded = [text.decode(errors="replace") for text in texts.to_pylist()]
        normalised = self._prefixed(
            pa.array(map(self._normaliser.normalize_str, decoded), pa.large_binary())
        )
        expected = pa.array(map(self._original.normalize, decoded), pa.large_binary())
        matches_reference = pc.equal(
            pc.replace_substring(normalised, " ", SPACE_MARKER), expected
        )
        return normalised, matches_reference.to_numpy(zero_copy_only=False)

    def _prefixed(self, texts: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        if not self._has_prefix:
            return texts
        return pc.if_else(
            pc.greater(pc.binary_length(texts), 0),
            pc.binary_replace_slice(texts, 0, 0, b" "),
            texts,
        )

    def _words(self, words: Sequence[str]) -> pa.RecordBatch:
        ids = encode_batch(self._tokenizer, words)
        expected_ids = (
            self._original_words.encode(list(words), num_threads=1) if words else []
        )
        differs = pa.array(
            [
                actual != expected
                for actual, expected in zip(ids, expected_ids, strict=True)
            ],
            pa.bool_(),
        )
        return pa.record_batch(
            {"ids": pa.array(ids, TOKEN_IDS_TYPE), "differs": differs}
        )


def _make_codec_loader(
    docs: DataFrame, model_path: str, threads: int
) -> Callable[[], PieceCodec]:
    spark = docs.sparkSession
    model = read_bytes(spark, model_path)
    piece_model.parse_model(model)
    return cache_per_worker(
        spark, functools.partial(PieceCodec, threads=threads), model
    )


def encode_documents(docs: DataFrame, model_path: str, threads: int = 2) -> DataFrame:
    """Tokenize each document and return ``doc_id``, ``token_ids``, ``n_tokens`` and two checks on the full text.

    ``parity`` is true if the SentencePiece library produces the same normalised text and the same token ids for every
    word. ``round_trip`` is true if the token ids decode to exactly the input, which is impossible when the model's
    normaliser changes the text or the text contains the space marker U+2581. Each task uses ``threads`` threads.

    Texts are never truncated, and control token strings are treated as plain text. Null or empty text produces no
    tokens. Rows are encoded independently, so ``doc_id`` may be null or duplicated. Extra columns are ignored, and
    empty input returns an empty result.
    """
    get_codec = _make_codec_loader(docs, model_path, threads)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", SLICE_BYTES // 2):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **get_codec().encode(batch["text"])}
            )

    schema = "doc_id bigint, token_ids array<int>, n_tokens bigint, parity boolean, round_trip boolean"
    return docs.select(
        docs["doc_id"].cast("bigint"), null_to_empty("text").alias("text")
    ).mapInArrow(encode_partition, schema)


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``token_ids`` and return ``doc_id`` and ``text``.

    Control tokens, null token ids and null lists decode to empty text, and invalid UTF-8 is replaced with U+FFFD. An
    out-of-vocabulary id fails the job, since it means the ids were produced by a different model.
    """
    get_codec = _make_codec_loader(encoded, model_path, threads=1)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (
                text.as_py().decode(errors="replace")
                for text in get_codec().decode(batch["token_ids"])
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": pa.array(texts, pa.string())}
            )

    tokens_df = encoded.select(encoded["doc_id"].cast("bigint"), "token_ids")
    return tokens_df.mapInArrow(decode_partition, "doc_id bigint, text string")
