"""Tests for map-side n-gram counting. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter

from starsift.functions.term_counts import partial_term_counts
from starsift.operators.text import terms
from starsift.settings import Quota, VocabularyLimits

LIMITS = VocabularyLimits(2, 3, Quota(1), 100, 1000)


def test_ngram_counts_are_aggregated_map_side(spark):
    rng = random.Random(2)
    texts = [
        rng.choices(["fan", "hum", "café"], k=rng.randint(0, 12)) for _ in range(600)
    ]
    documents_df = spark.createDataFrame(
        enumerate(texts), "id int, tokens array<string>"
    ).coalesce(1)
    ngrams_by_doc = [
        [
            " ".join(tokens[i : i + n])
            for n in (2, 3)
            for i in range(len(tokens) - n + 1)
        ]
        for tokens in texts
    ]
    occurrences = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)

    vocabulary_df = terms.phrase_vocabulary(documents_df, LIMITS)

    assert (
        partial_term_counts(documents_df.select("tokens"), LIMITS).count()
        < occurrences.total() / 20
    )
    expected = {
        (ngram, sum(ngram in ngrams for ngrams in ngrams_by_doc), count)
        for ngram, count in occurrences.items()
    }
    assert set(vocabulary_df.collect()) == expected
    phrase_rows = (
        terms.explode_document_phrases(documents_df, vocabulary_df, LIMITS)
        .select("id", "phrase")
        .collect()
    )
    assert sorted(phrase_rows) == sorted(
        (doc_id, ngram)
        for doc_id, ngrams in enumerate(ngrams_by_doc)
        for ngram in set(ngrams)
    )


def test_documents_without_ngrams_yield_empty_vocabulary_and_phrases(spark):
    documents_df = spark.createDataFrame([([],), (["fan"],)], "tokens array<string>")
    vocabulary_df = terms.phrase_vocabulary(documents_df, LIMITS)
    assert (
        vocabulary_df.collect()
        == terms.explode_document_phrases(documents_df, vocabulary_df, LIMITS).collect()
        == []
    )


def test_partial_term_counts_skip_short_tokens_and_numbers(spark):
    texts = [
        ["fan", "tv", "4k60", "hum", "éé", "fan hum"],
        None,
        ["tv", None],
        ["fan", "hum", "fan", "hum"],
        ["²nd"],
    ]
    documents_df = spark.createDataFrame(
        [(tokens,) for tokens in texts], "tokens array<string>"
    ).coalesce(1)

    counts = partial_term_counts(
        documents_df, VocabularyLimits(1, 2, Quota(1), 100, 1000)
    ).collect()

    bigram_counts = [("fan hum", 2, 4), ("hum fan", 1, 1), ("hum fan hum", 1, 1)]
    assert sorted(counts) == sorted(
        [("fan", 2, 3), ("hum", 2, 3), ("²nd", 1, 1), *bigram_counts]
    )
