"""Prepare review text and select the reviews eligible for the dissatisfaction vs. satisfaction comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, regexp_count

from starsift.domain import DISSATISFACTION, NEUTRAL, SATISFACTION
from starsift.functions.columns import (
    prevent_filter_pushdown,
    first_matching_label,
    label_by_threshold,
)
from starsift.functions.text import plain_tokens, word_count
from starsift.settings import CorpusSettings

_BELOW_EVIDENCE_THRESHOLD = "Below product evidence threshold"
_ALPHABETIC_TOKEN = "[a-z]{2,}"

# Conditions that exclude a review from the comparison.
_IS_NEUTRAL = "rating = 3"
_IS_UNPRICED = "price_band IS NULL"
_IS_UNRANKED = f"issue_priority_level = '{_BELOW_EVIDENCE_THRESHOLD}'"
_HAS_INSUFFICIENT_TEXT = "NOT is_text_modeling_candidate"

_REVIEW_COLUMNS = [
    "parent_asin",
    "asin",
    "user_id",
    "review_timestamp_ms",
    "review_date",
    "rating",
    "helpful_vote_clean",
    "verified_purchase",
    "review_text_length",
    "product_title_clean",
    "review_text_for_modeling",
    "token_count",
    "alphabetic_token_count",
    "is_text_modeling_candidate",
    "sentiment_cohort",
    "price_band",
    "issue_priority_level",
]


def product_segments(products: DataFrame) -> DataFrame:
    """Return the title, price band and priority level of each reviewed product in a category."""
    return products.selectExpr(
        "parent_asin",
        "product_title AS product_title_clean",
        "price_band",
        f"coalesce(issue_priority_level, '{_BELOW_EVIDENCE_THRESHOLD}') AS issue_priority_level",
    )


def _tokenised(reviews: DataFrame, settings: CorpusSettings) -> DataFrame:
    tokens = col("review_text_for_modeling")
    # The regexes short-circuit at the minimum token count; counting tokens would scan the whole text.
    is_candidate = (
        expr(
            f"review_text_length >= {settings.min_review_length} AND NOT is_symbol_only_text"
        )
        & tokens.rlike(rf"\A(?> ?[^ ]+){{{settings.min_review_tokens}}}")
        & tokens.rlike(
            rf"\A(?>.*?{_ALPHABETIC_TOKEN}){{{settings.min_review_alphabetic_tokens}}}"
        )
    )
    derived_columns = {
        "token_count": word_count(tokens),
        "alphabetic_token_count": regexp_count(tokens, lit(_ALPHABETIC_TOKEN)),
        "is_text_modeling_candidate": is_candidate,
        "sentiment_cohort": label_by_threshold(
            "rating", {SATISFACTION: 4, NEUTRAL: 3}, DISSATISFACTION
        ),
    }
    return (
        reviews.withColumn(
            "review_text_for_modeling",
            prevent_filter_pushdown(plain_tokens("review_text_clean")),
        )
        .withColumns(derived_columns)
        .selectExpr(*_REVIEW_COLUMNS)
    )


def text_foundation(reviews: DataFrame, settings: CorpusSettings) -> DataFrame:
    """Tokenise deduplicated, segmented reviews and add their cohort and first matching exclusion reason, if any."""
    exclusion_rules = {
        "Not target sentiment cohort": _IS_NEUTRAL,
        "Price unavailable": _IS_UNPRICED,
        _BELOW_EVIDENCE_THRESHOLD: _IS_UNRANKED,
        "Not text-modeling eligible": _HAS_INSUFFICIENT_TEXT,
    }
    return _tokenised(reviews, settings).withColumn(
        "comparison_exclusion_reason", first_matching_label(exclusion_rules)
    )


def filter_comparison_scope(foundation: DataFrame) -> DataFrame:
    """Filter the output of ``text_foundation`` to the reviews eligible for comparison."""
    return foundation.filter("comparison_exclusion_reason IS NULL").drop(
        "comparison_exclusion_reason"
    )


def get_comparable_products(segments: DataFrame) -> DataFrame:
    """Return the segments of products that have a price band and meet the evidence threshold."""
    return segments.filter(f"NOT ({_IS_UNPRICED} OR {_IS_UNRANKED})")


def modeling_scope(reviews: DataFrame, settings: CorpusSettings) -> DataFrame:
    """Return the same rows as ``filter_comparison_scope(text_foundation(...))``.

    ``reviews`` must already be filtered to comparable products.
    """
    tokenised = _tokenised(reviews.filter(f"NOT {_IS_NEUTRAL}"), settings)
    flag_col = "is_text_modeling_candidate"
    return tokenised.withColumn(
        flag_col, prevent_filter_pushdown(col(flag_col))
    ).filter(flag_col)
