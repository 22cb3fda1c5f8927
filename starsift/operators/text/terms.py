"""Token and n-gram statistics: vocabularies, cohort lift and TF-IDF vectors.

Only partial term counts are shuffled, never the documents, and vectors are computed row by row. Input documents
are read several times, so they should be checkpointed or persisted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    broadcast,
    col,
    desc,
    explode,
    flatten,
    length,
    lit,
    ln,
    sqrt,
    transform,
    zip_with,
)

from starsift.domain import COHORTS
from starsift.functions.columns import (
    prevent_filter_pushdown,
    nested_literal,
    bind_once,
    lift,
    alias_columns,
    safe_divide,
)
from starsift.functions.term_counts import (
    MIN_TERM_WORD_LENGTH,
    vocabulary_term_counts,
    partial_term_counts,
)
from starsift.functions.text import starts_with_digit, word_ngrams
from starsift.operators.ordering import top_n_by_score
from starsift.operators.text.preparation import BROAD, TokenPolicy
from starsift.settings import CorpusSettings, VocabularyLimits


def _filter_term_tokens(tokens: Column | str) -> Column:
    """Keep tokens that meet the minimum word length for terms and do not start with a digit."""
    return F.filter(
        tokens,
        lambda token: (length(token) >= MIN_TERM_WORD_LENGTH)
        & ~starts_with_digit(token),
    )


def top_tokens(tokenised: DataFrame, settings: CorpusSettings) -> DataFrame:
    """Rank the most frequent tokens, breaking ties by token in ascending order."""
    top_token_counts = (
        tokenised.select(explode("tokens").alias("token"))
        .groupBy("token")
        .agg(F.count("*").alias("frequency"))
        .orderBy(desc("frequency"), "token")
        .limit(settings.top_token_count)
    )
    return (
        top_token_counts.selectExpr(
            "sort_array(collect_list(struct(-frequency AS rarity, token))) AS ranking"
        )
        .selectExpr("posexplode(ranking) AS (place, leader)")
        .selectExpr(
            "leader.token", "-leader.rarity AS frequency", "place + 1 AS token_rank"
        )
    )


def select_frequent_terms(
    documents: DataFrame, document_count: int, limits: VocabularyLimits
) -> DataFrame:
    """Return the most frequent terms within the document frequency bounds.

    Terms outside the bounds are too rare or too common to distinguish documents.
    """
    min_doc_freq = limits.min_documents.of(document_count)
    max_doc_freq = document_count * limits.max_document_percent // 100
    candidates = (
        partial_term_counts(documents.select("tokens"), limits)
        .groupBy("term")
        .agg(
            *alias_columns(
                {
                    name: f"sum({name})"
                    for name in ("document_frequency", "occurrence_count")
                }
            )
        )
        .filter(f"document_frequency BETWEEN {min_doc_freq} AND {max_doc_freq}")
    )
    return top_n_by_score(candidates, "occurrence_count", "term", limits.max_terms)


def phrase_vocabulary(tokenised: DataFrame, limits: VocabularyLimits) -> DataFrame:
    """Build a vocabulary of frequent phrases across both cohorts."""
    documents = tokenised.filter("size(tokens) > 0")
    return select_frequent_terms(
        documents, documents.count(), limits
    ).withColumnRenamed("term", "phrase")


def explode_document_phrases(
    documents: DataFrame, phrases: DataFrame, limits: VocabularyLimits
) -> DataFrame:
    """Return one row per document and matching vocabulary phrase, keeping the document's other columns."""
    vocabulary = phrases.select("phrase").toArrow()  # at most ``limits.max_terms`` rows
    indexed_vocabulary = vocabulary.append_column(
        "phrase_index", pa.array(range(len(vocabulary)), pa.int32())
    )
    return (
        _with_term_counts(documents, vocabulary["phrase"], limits)
        .withColumn("phrase_index", explode("counted.indices"))
        .join(
            broadcast(documents.sparkSession.createDataFrame(indexed_vocabulary)),
            "phrase_index",
        )
        .drop("counted", "phrase_index")
    )


def _with_term_counts(
    documents: DataFrame, terms: pa.ChunkedArray, limits: VocabularyLimits
) -> DataFrame:
    """Replace ``tokens`` with a ``counted`` column holding each document's sparse counts of ``terms``."""
    broadcast_terms = documents.sparkSession.sparkContext.broadcast(
        terms.combine_chunks()
    )
    tokenised = documents.withColumn("tokens", prevent_filter_pushdown(col("tokens")))
    return tokenised.withColumn(
        "counted",
        prevent_filter_pushdown(
            vocabulary_term_counts(col("tokens"), broadcast_terms, limits)
        ),
    ).drop("tokens")


def cohort_frequency_aggs() -> list[Column]:
    """Build aggregate expressions that count each cohort's rows as ``<cohort>_document_frequency``."""
    return alias_columns(
        {
            f"{c.lower()}_document_frequency": f"count_if(sentiment_cohort = '{c}')"
            for c in COHORTS
        }
    )


def term_lift(
    cleaned: DataFrame, policy: TokenPolicy, settings: CorpusSettings
) -> DataFrame:
    """Compute the document share lift of each unigram and bigram, dissatisfaction over satisfaction.

    Bigrams do not cross review boundaries.
    """
    cohort_sizes = dict(cleaned.groupBy("sentiment_cohort").count().collect())
    review_ngrams = transform(
        "reviews",
        lambda text: word_ngrams(_filter_term_tokens(policy.tokens(text, BROAD)), 1, 2),
    )
    ratio_columns = {
        f"{cohort.lower()}_ratio": safe_divide(
            f"{cohort.lower()}_document_frequency", lit(cohort_sizes.get(cohort, 0))
        )
        for cohort in COHORTS
    }
    comparison_columns = {
        "lift": lift("dissatisfaction_ratio", "satisfaction_ratio"),
        "ratio_gap": "dissatisfaction_ratio - satisfaction_ratio",
        "is_differential": (
            f"dissatisfaction_document_frequency >= {settings.differential_dissatisfied_documents} "
            f"AND satisfaction_document_frequency >= {settings.differential_satisfied_documents}"
        ),
    }
    total_doc_freq = (
        "dissatisfaction_document_frequency + satisfaction_document_frequency"
    )
    return (
        cleaned.select(
            "sentiment_cohort",
            explode(array_distinct(flatten(review_ngrams))).alias("term"),
        )
        .groupBy("term")
        .agg(*cohort_frequency_aggs())
        .filter(f"{total_doc_freq} >= {settings.lift_min_documents}")
        .select("*", *alias_columns(ratio_columns))
        .select("*", *alias_columns(comparison_columns))
    )


def fit_vocabulary(documents: DataFrame, limits: VocabularyLimits) -> DataFrame:
    """Fit a TF-IDF vocabulary with smoothed IDF weights, indexing terms in code point order."""
    document_count = documents.count()
    terms = (
        select_frequent_terms(documents, document_count, limits)
        .toArrow()
        .sort_by("term")
    )
    idf = 1 + np.log(
        (1 + document_count) / (1 + terms["document_frequency"].to_numpy())
    )
    vocabulary = terms.add_column(
        0, "term_index", pa.array(range(len(terms)), pa.int32())
    )
    vocabulary = vocabulary.append_column(
        "inverse_document_frequency", pa.array(idf, pa.float64())
    )
    return documents.sparkSession.createDataFrame(vocabulary)


def vectorise(
    documents: DataFrame, vocabulary: DataFrame, limits: VocabularyLimits
) -> DataFrame:
    """Replace each document's tokens with an L2-normalised TF-IDF vector.

    The vector is sparse: ``term_indices`` is sorted ascending, with ``term_counts`` and ``weights`` as parallel arrays.
    """
    vocab_table = vocabulary.toArrow().sort_by(
        "term_index"
    )  # at most ``limits.max_terms`` rows
    idf = nested_literal(
        vocab_table["inverse_document_frequency"].to_pylist(), "array<double>"
    )
    term_counts = col("counted")

    def l2_normalise(weights: Column) -> Column:
        l2_norm = sqrt(
            aggregate(weights, lit(0.0), lambda acc, weight: acc + weight * weight)
        )
        return bind_once(
            l2_norm, lambda norm: transform(weights, lambda weight: weight / norm)
        )

    raw_weights = zip_with(
        term_counts["indices"],
        term_counts["values"],
        lambda i, count: (1 + ln(count)) * idf[i],
    )
    vector_columns = {
        "term_indices": term_counts["indices"],
        "term_counts": term_counts["values"],
        # Spark fails if it inlines these nested lambdas into the argument of a Python UDF.
        "weights": prevent_filter_pushdown(bind_once(raw_weights, l2_normalise)),
    }
    return (
        _with_term_counts(documents, vocab_table["term"], limits)
        .withColumns(vector_columns)
        .drop("counted")
    )


def explode_vectors(vectors: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Explode sparse vectors into one row per document and term."""
    entries = vectors.selectExpr(
        "document_id",
        "sentiment_cohort",
        "inline(arrays_zip(term_indices, term_counts, weights)) AS (term_index, term_count, weight)",
    )
    return entries.join(broadcast(vocabulary), "term_index").select(
        "document_id",
        "term",
        "sentiment_cohort",
        "term_count",
        "document_frequency",
        "weight",
    )
