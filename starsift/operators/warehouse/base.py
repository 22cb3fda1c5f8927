"""Base tables for analysis: cleaned and flagged reviews and products, and the wide fact table that joins them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, expr, lit

from starsift.domain import PRODUCT_KEY
from starsift.functions import text
from starsift.functions.columns import fingerprint_columns, alias_columns
from starsift.operators.frames import (
    join_skewed,
    repartition_by_group,
    union_all,
    with_category_facts,
)
from starsift.operators.ordering import number_rows_skew_aware
from starsift.operators.percentiles import PercentileSpec, compute_percentile_cutoffs
from starsift.operators.warehouse.repeats import (
    REVIEW_EVENT_KEY,
    BLOOM_SLOT_COLUMN,
    DuplicateBloomFilter,
)
from starsift.settings import WarehouseSettings

# Duplicate reviews match on the deduplication key and are ranked by the columns in which they may differ.
_REVIEW_TEXT_COLUMNS = ["review_title_clean", "review_text_clean"]
_REVIEW_DEDUP_KEY = [*REVIEW_EVENT_KEY, "rating", *_REVIEW_TEXT_COLUMNS]
_DEDUP_ORDER = ["asin", "helpful_vote", "verified_purchase"]

_REVIEW_COLUMNS = [
    "category_name",
    "asin",
    "parent_asin",
    "user_id",
    "rating",
    "helpful_vote_clean",
    "had_negative_helpful_vote",
    "verified_purchase",
    "review_title_clean",
    "review_text_clean",
    "review_timestamp_ms",
    "review_date",
    "review_month",
    "review_text_length",
    "contains_url",
    "is_symbol_only_text",
    "is_text_analysis_ready",
]

USABLE_CONTENT_CONDITIONS = {
    "features": "coalesce(features_json NOT IN ('null', '[]'), false)",
    "description": "coalesce(description_json NOT IN ('null', '[]'), false)",
    "details": "coalesce(details_json NOT IN ('null', '{}'), false)",
}

_PRODUCT_NAME_COLUMNS = ["product_title_clean", "main_category_clean", "store_clean"]
_PRODUCT_JSON_COLUMNS = [
    "categories_json",
    "features_json",
    "description_json",
    "details_json",
]
_PRODUCT_FLAGS = [
    "has_usable_product_title",
    "has_usable_main_category",
    "has_usable_store",
    "has_usable_price",
    "has_non_positive_price",
    "price_above_p95_flag",
    "has_usable_features",
    "has_usable_description",
    "has_usable_details",
]


def clean_reviews(reviews: DataFrame, settings: WarehouseSettings) -> DataFrame:
    """Drop reviews with invalid ratings, round ratings to whole stars, clean the text and add text quality flags."""
    cleaned = reviews.filter("rating BETWEEN 1 AND 5").withColumns(
        {
            "rating": expr("floor(rating + 0.5D)"),
            "review_title_clean": text.tidy("review_title"),
            "review_text_clean": text.tidy("review_text"),
        }
    )
    body = col("review_text_clean")
    length = coalesce(F.length(body), lit(0))
    return cleaned.withColumns(
        {
            "review_text_length": length,
            "contains_url": coalesce(
                text.contains_any(body, text.URL_PREFIXES), lit(False)
            ),
            "is_symbol_only_text": text.is_symbols_only(body),
            "is_text_analysis_ready": (length >= settings.text_ready_length)
            & text.has_word(body),
        }
    )


def _with_clean_votes(reviews: DataFrame) -> DataFrame:
    return reviews.selectExpr(
        "*",
        "if(helpful_vote >= 0, helpful_vote, NULL) AS helpful_vote_clean",
        "helpful_vote < 0 AS had_negative_helpful_vote",
    )


def review_base(
    reviews: DataFrame,
    bloom_filter: DuplicateBloomFilter,
    settings: WarehouseSettings,
    cluster_by: Sequence[str] = (),
) -> DataFrame:
    """Clean reviews and rank them within each duplicate group, flagging the first as the primary record.

    Only duplicate candidates are shuffled and sorted, and then repartitioned by ``cluster_by``.
    """
    unique, candidates = (
        _with_clean_votes(clean_reviews(df, settings)).select(
            *_REVIEW_COLUMNS, "helpful_vote", BLOOM_SLOT_COLUMN
        )
        for df in bloom_filter.split(reviews)
    )
    ranked = number_rows_skew_aware(
        candidates,
        _REVIEW_DEDUP_KEY,
        _DEDUP_ORDER,
        {"duplicate_group_size": "1"},
        bloom_filter.crowded,
    )
    ranked = [repartition_by_group(df, cluster_by) for df in ranked]
    return union_all(
        [
            unique.selectExpr("*", "1L AS position", "1L AS duplicate_group_size"),
            *ranked,
        ]
    ).selectExpr(
        *_REVIEW_COLUMNS,
        "duplicate_group_size",
        "int(position) AS duplicate_record_rank",
        "position = 1 AS is_primary_duplicate_record",
    )


def get_primary_records(
    reviews: DataFrame, product_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the deduplicated reviews from an existing review base table, including the given ``product_columns``."""
    return reviews.filter("is_primary_duplicate_record").select(
        *_REVIEW_COLUMNS, *product_columns, "duplicate_group_size"
    )


def with_compact_dedup_key(cleaned_reviews: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return the reviews with text fingerprint columns added, and a deduplication key that uses them instead of text."""
    fingerprints = fingerprint_columns(*_REVIEW_TEXT_COLUMNS)
    return cleaned_reviews.withColumns(fingerprints), [
        *REVIEW_EVENT_KEY,
        "rating",
        *fingerprints,
    ]


def distinct_reviews(
    reviews: DataFrame,
    bloom_filter: DuplicateBloomFilter,
    settings: WarehouseSettings,
    product_columns: Sequence[str] = (),
) -> DataFrame:
    """Clean and deduplicate reviews, keeping the given ``product_columns``.

    Returns the same rows as ``get_primary_records(review_base(...))``. Only duplicate candidates are shuffled.
    Map-side aggregation combines duplicate groups of any size, and text is only shuffled if the caller selects it.
    """
    unique, candidates = (
        clean_reviews(df, settings) for df in bloom_filter.split(reviews)
    )
    candidates, dedup_key = with_compact_dedup_key(candidates)
    columns = [*_REVIEW_COLUMNS, *product_columns]
    dependent_columns = set(candidates.columns) - {*dedup_key, *_DEDUP_ORDER}
    aggs = {
        "copies": "count(*)",
        "first_copy": f"min(struct({', '.join(_DEDUP_ORDER)}))",
        **{name: f"first({name})" for name in columns if name in dependent_columns},
    }
    deduplicated = (
        candidates.groupBy(*dedup_key)
        .agg(*alias_columns(aggs))
        .selectExpr("*", "first_copy.*")
    )
    return union_all(
        _with_clean_votes(df).selectExpr(
            *columns, f"{group_size} AS duplicate_group_size"
        )
        for df, group_size in [(unique, "1L"), (deduplicated, "copies")]
    )


def clean_products(products: DataFrame) -> DataFrame:
    """Clean the product title, main category and store, and flag which fields are usable for analysis."""
    name_columns = ("product_title", "main_category", "store")
    flags = {
        **{f"has_usable_{name}": f"{name}_clean IS NOT NULL" for name in name_columns},
        "has_usable_price": "coalesce(price_amount > 0, false)",
        "has_non_positive_price": "price_amount <= 0",
        **{
            f"has_usable_{name}": condition
            for name, condition in USABLE_CONTENT_CONDITIONS.items()
        },
    }
    cleaned = products.withColumns(
        {f"{name}_clean": text.tidy(name) for name in name_columns}
    ).drop(*name_columns)
    return cleaned.select("*", *alias_columns(flags))


def product_base(products: DataFrame) -> DataFrame:
    """Build the product base table from cleaned products, flagging prices above the category's 95th percentile."""
    price_cutoffs = compute_percentile_cutoffs(
        products,
        ["category_name"],
        [PercentileSpec("price_amount", [95], where="has_usable_price")],
    )
    return (
        with_category_facts(products, price_cutoffs)
        .withColumn(
            "price_above_p95_flag",
            expr("coalesce(price_amount > price_amount_p95, false)"),
        )
        .select(
            *PRODUCT_KEY,
            *_PRODUCT_NAME_COLUMNS,
            "average_rating",
            "rating_number",
            "price_amount",
            *_PRODUCT_JSON_COLUMNS,
            *_PRODUCT_FLAGS,
        )
    )


def review_product_base(
    reviews: DataFrame,
    products: DataFrame,
    cluster_by: Sequence[str] = (),
    source: DataFrame | None = None,
) -> DataFrame:
    """Build the wide fact table by inner joining base reviews to their product's attributes and flags.

    Existing clustering on the ``cluster_by`` columns is preserved. If ``reviews`` is not materialised, pass its
    upstream DataFrame as ``source`` to avoid computing ``reviews`` more than once.
    """
    attributes = products.selectExpr(
        *PRODUCT_KEY,
        *_PRODUCT_NAME_COLUMNS,
        "average_rating AS product_average_rating",
        "rating_number AS product_rating_number",
        "price_amount",
        *_PRODUCT_FLAGS,
    )
    attribute_columns = [name for name in attributes.columns if name not in PRODUCT_KEY]
    fact = join_skewed(
        reviews, attributes, PRODUCT_KEY, together=cluster_by, source=source
    )
    return fact.selectExpr(*reviews.columns, *attribute_columns)


def product_display_name(title_column: str) -> Column:
    """Return the product title, falling back to the parent ASIN if it is null."""
    return coalesce(title_column, concat(lit("ASIN "), "parent_asin")).alias(
        "product_display_name"
    )


def store_display_name(store_column: str) -> Column:
    """Return the store name, falling back to a placeholder if it is null."""
    return coalesce(store_column, lit("Unknown store")).alias("store_display_name")


def _count_flags(
    df: DataFrame, total_column: str, conditions: dict[str, str]
) -> DataFrame:
    counts = {name: f"count_if({condition})" for name, condition in conditions.items()}
    return df.groupBy("category_name").agg(
        *alias_columns({total_column: "count(*)", **counts})
    )


def check_review_base(reviews: DataFrame) -> DataFrame:
    """Count rows, duplicates, text-ready rows and negative votes in the review base table, per category."""
    conditions = {
        "duplicate_candidate_count": "duplicate_group_size > 1",
        "redundant_copy_count": "NOT is_primary_duplicate_record",
        "text_analysis_ready_count": "is_text_analysis_ready",
        "negative_helpful_vote_count": "had_negative_helpful_vote",
    }
    return _count_flags(reviews, "review_count", conditions)


def product_base_check(products: DataFrame) -> DataFrame:
    """Count the rows with each flag set in the product base table, per category."""
    conditions = {
        f"{flag.removeprefix('has_').removesuffix('_flag')}_count": flag
        for flag in _PRODUCT_FLAGS
    }
    return _count_flags(products, "product_count", conditions)


def check_review_product_base(fact: DataFrame) -> DataFrame:
    """Count the fact table's reviews with a usable product title, price and text, per category."""
    conditions = {
        "usable_product_title_count": "has_usable_product_title",
        "usable_price_count": "has_usable_price",
        "text_analysis_ready_count": "is_text_analysis_ready",
    }
    return _count_flags(fact, "review_count", conditions)
