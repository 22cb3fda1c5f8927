"""Per-task n-gram counting, so that Spark processes pre-aggregated counts instead of individual occurrences."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_schema

from starsift.settings import VocabularyLimits

MIN_TERM_WORD_LENGTH = 3

_DOCUMENT_BATCH_SIZE = 256
_PARTIAL_COUNTS_SCHEMA = pa.schema(
    {
        "term": pa.string(),
        "document_frequency": pa.int64(),
        "occurrence_count": pa.int64(),
    }
)
_SPARSE_COUNTS_SCHEMA = pa.schema(
    {"indices": pa.list_(pa.int32()), "values": pa.list_(pa.int64())}
)


def partial_term_counts(documents: DataFrame, limits: VocabularyLimits) -> DataFrame:
    """Compute partial document and occurrence counts from a single column of word arrays. Sum by ``term`` for totals."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_batch in (
            chunk
            for batch in batches
            for chunk in _iter_document_batches(batch.column(0))
        ):
            doc_ids, term_ids, terms = _extract_ngrams(doc_batch, limits)
            _, pair_term_ids, _ = _count_document_term_pairs(doc_ids, term_ids)
            yield pa.record_batch(
                [terms, np.bincount(pair_term_ids), np.bincount(term_ids)],
                schema=_PARTIAL_COUNTS_SCHEMA,
            )

    return documents.toDF("words").mapInArrow(
        count_terms, from_arrow_schema(_PARTIAL_COUNTS_SCHEMA)
    )


def vocabulary_term_counts(
    words: Column, vocabulary: Broadcast[pa.Array], limits: VocabularyLimits
) -> Column:
    """Count the ``vocabulary`` terms in a word array, as a sparse vector of ascending ``indices`` and their ``values``."""

    def build_sparse_counts(doc_batch: pa.ListArray) -> pa.StructArray:
        doc_ids, term_ids, terms = _extract_ngrams(doc_batch, limits)
        vocab_ids = (
            pc.index_in(terms, vocabulary.value.cast(pa.string()))
            .fill_null(-1)
            .to_numpy()[term_ids]
        )
        pair_doc_ids, indices, counts = _count_document_term_pairs(
            doc_ids[vocab_ids >= 0], vocab_ids[vocab_ids >= 0]
        )
        offsets = pair_doc_ids.searchsorted(np.arange(len(doc_batch) + 1))
        fields = [
            pa.ListArray.from_arrays(offsets, values)
            for values in (indices.astype(np.int32), counts)
        ]
        return pa.StructArray.from_arrays(fields, _SPARSE_COUNTS_SCHEMA.names)

    def count_vocabulary_terms(documents: pa.Array) -> pa.Array:
        chunks = [
            build_sparse_counts(doc_batch)
            for doc_batch in _iter_document_batches(documents)
        ]
        return pa.chunked_array(
            chunks, pa.struct(_SPARSE_COUNTS_SCHEMA)
        ).combine_chunks()

    return arrow_udf(count_vocabulary_terms, from_arrow_schema(_SPARSE_COUNTS_SCHEMA))(
        words
    )


def _iter_document_batches(documents: pa.ListArray) -> Iterator[pa.ListArray]:
    return (
        documents.slice(i, _DOCUMENT_BATCH_SIZE)
        for i in range(0, len(documents), _DOCUMENT_BATCH_SIZE)
    )


def _extract_ngrams(
    documents: pa.ListArray, limits: VocabularyLimits
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return batch-local document and term ids for every n-gram within the length ``limits``, plus the distinct terms.

    Words that are too short or start with a digit are skipped. N-grams are dictionary-encoded, so strings are only
    built for distinct ones.
    """
    encoded = documents.flatten().cast(pa.string()).fill_null("").dictionary_encode()
    words = encoded.dictionary
    codes = encoded.indices.to_numpy()
    is_short = pc.less(pc.utf8_length(words), MIN_TERM_WORD_LENGTH)
    is_eligible = ~pc.or_(is_short, pc.match_substring_regex(words, "^[0-9]")).to_numpy(
        zero_copy_only=False
    )[codes]
    word_doc_ids = np.repeat(
        np.arange(len(documents)), documents.value_lengths().fill_null(0).to_numpy()
    )[is_eligible]
    codes = codes[is_eligible]
    doc_ids, term_ids, terms = [], [], []
    ngram_ids, ngrams = codes, words
    for length in range(1, limits.longest + 1):
        if length > 1:
            encoded_ngrams = pa.array(
                ngram_ids[:-1].astype(np.int64) << 32 | codes[length - 1 :]
            ).dictionary_encode()
            ngram_ids = encoded_ngrams.indices.to_numpy()
            pairs = encoded_ngrams.dictionary.to_numpy()
            ngrams = pc.binary_join_element_wise(
                ngrams.take(pairs >> 32), words.take(pairs & 0xFFFF_FFFF), " "
            )
        if length >= limits.shortest:
            is_same_doc = word_doc_ids[: len(ngram_ids)] == word_doc_ids[length - 1 :]
            doc_ids.append(word_doc_ids[: len(ngram_ids)][is_same_doc])
            term_ids.append(ngram_ids[is_same_doc] + sum(map(len, terms)))
            terms.append(ngrams)
    all_term_ids = np.concatenate(term_ids)
    is_used = np.bincount(all_term_ids, minlength=sum(map(len, terms))) > 0
    # Deduplicate terms: a word containing a space can produce the same string as two separate words.
    distinct = pa.concat_arrays(terms).filter(is_used).dictionary_encode()
    return (
        np.concatenate(doc_ids),
        distinct.indices.to_numpy()[is_used.cumsum()[all_term_ids] - 1],
        distinct.dictionary,
    )


def _count_document_term_pairs(
    doc_ids: np.ndarray, term_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (document id, term id) pairs and their counts as three parallel arrays."""
    pairs, counts = np.unique(doc_ids << 32 | term_ids, return_counts=True)
    return pairs >> 32, pairs & 0xFFFF_FFFF, counts
