"""Additive review counters, from which every behavioural report is derived.

Reviews are pre-aggregated by product before the join to the product table. The join therefore processes one row
per product regardless of review volume, and reports roll up these small aggregates instead of scanning reviews.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from starsift.domain import PRODUCT_KEY
from starsift.functions.columns import alias_columns
from starsift.settings import WarehouseSettings

HAS_RICH_CONTENT = "(has_usable_features OR has_usable_description)"
HAS_ANY_CONTENT = f"({HAS_RICH_CONTENT} OR has_usable_details)"
SUPPORTS_CONTENT_ANALYSIS = f"(has_usable_product_title AND {HAS_ANY_CONTENT})"

_PRODUCT_ATTRIBUTES = [
    "product_title_clean AS product_title",
    "store_clean AS store_name",
    "price_amount",
    "has_usable_product_title",
    "has_usable_store",
    "has_usable_price",
    "has_usable_features",
    "has_usable_description",
    "has_usable_details",
]

# Counters prefixed with ``total_`` include duplicates; the others count deduplicated reviews.
_REVIEW_COUNTERS = {
    "review_count": "count(*)",
    "stars": "sum(rating)",
    "one_star_reviews": "count_if(rating = 1)",
    "five_star_reviews": "count_if(rating = 5)",
    "low_reviews": "count_if(rating <= 2)",
    "high_reviews": "count_if(rating >= 4)",
    "votes": "sum(double(coalesce(helpful_vote_clean, 0)))",
    "voted_reviews": "count_if(helpful_vote_clean > 0)",
    "characters": "sum(review_text_length)",
    "long_reviews": "count_if(review_text_length >= {long_review_length})",
    "verified_reviews": "count_if(verified_purchase)",
    "text_reviews": "count_if(is_text_analysis_ready)",
    "total_review_count": "sum(duplicate_group_size)",
    "total_blank_reviews": "sum(if(review_text_length = 0, duplicate_group_size, 0))",
    "total_text_reviews": "sum(if(is_text_analysis_ready, duplicate_group_size, 0))",
}
# Counters needed to derive a product's price band and priority. None of them reads the review text.
PEER_COMPARISON_COUNTERS = (
    "review_count",
    "stars",
    "one_star_reviews",
    "low_reviews",
    "voted_reviews",
)
_PRODUCT_COUNTERS = {
    "price_reviews": "if(has_usable_price, review_count, 0)",
    "content_reviews": f"if({SUPPORTS_CONTENT_ANALYSIS}, review_count, 0)",
}
# The only product columns that ``_PRODUCT_COUNTERS`` depends on.
COUNTED_FLAGS = [
    f"has_usable_{name}"
    for name in ("price", "product_title", "features", "description", "details")
]

# The numerator of each measure; the denominator is always ``review_count``.
_MEASURE_COUNTERS = {
    "average_rating": "stars",
    "extreme_rating_ratio": "(one_star_reviews + five_star_reviews)",
    "five_star_ratio": "five_star_reviews",
    "one_star_ratio": "one_star_reviews",
    "low_rating_ratio": "low_reviews",
    "high_rating_ratio": "high_reviews",
    "average_helpful_vote": "votes",
    "helpful_vote_presence_ratio": "voted_reviews",
    "average_review_text_length": "characters",
    "long_review_ratio": "long_reviews",
    "verified_purchase_ratio": "verified_reviews",
    "text_analysis_ready_ratio": "text_reviews",
}

ENGAGEMENT_MEASURES = (
    "average_helpful_vote",
    "helpful_vote_presence_ratio",
    "average_review_text_length",
    "long_review_ratio",
)


def counter_aggs(
    settings: WarehouseSettings, names: Sequence[str] = tuple(_REVIEW_COUNTERS)
) -> list[Column]:
    """Return aggregate expressions that compute the named counters over deduplicated reviews."""
    min_length = settings.long_review_length
    return alias_columns(
        {
            name: _REVIEW_COUNTERS[name].format(long_review_length=min_length)
            for name in names
        }
    )


def aggregate_review_counters(
    distinct_reviews: DataFrame,
    products: DataFrame | None,
    settings: WarehouseSettings,
    by: Sequence[str] = (),
    names: Sequence[str] = tuple(_REVIEW_COUNTERS),
) -> DataFrame:
    """Aggregate the named counters per cleaned product and ``by`` columns, then join the product attributes.

    ``products`` may be ``None`` if the reviews already have the ``COUNTED_FLAGS`` columns and the result is only
    used for rollups. Reviews are then grouped by category and those flags instead of by product.
    """
    group_keys = ["category_name", *COUNTED_FLAGS] if products is None else PRODUCT_KEY
    counters = distinct_reviews.groupBy(*group_keys, *by).agg(
        *counter_aggs(settings, names)
    )
    if products is not None:
        counters = counters.join(
            products.selectExpr(*PRODUCT_KEY, *_PRODUCT_ATTRIBUTES), PRODUCT_KEY
        )
    return counters.select("*", *alias_columns(_PRODUCT_COUNTERS))


def roll_up(tallies: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum the counters present in ``tallies`` per category and ``by`` columns."""
    counter_cols = [
        name
        for name in tallies.columns
        if name in _REVIEW_COUNTERS or name in _PRODUCT_COUNTERS
    ]
    return tallies.groupBy("category_name", *by).agg(
        *alias_columns({name: f"sum({name})" for name in counter_cols})
    )


def measure_columns(*names: str) -> list[Column]:
    """Return expressions that compute the named means and ratios from counters."""
    return alias_columns(
        {name: f"{_MEASURE_COUNTERS[name]} / review_count" for name in names}
    )


def with_all_measures(tallies: DataFrame) -> DataFrame:
    """Add every mean and ratio that can be computed from the counters in ``tallies``."""
    columns = set(tallies.columns)
    measures = [
        name
        for name, expr in _MEASURE_COUNTERS.items()
        if columns.issuperset(re.findall(r"\w+", expr))
    ]
    return tallies.select("*", *measure_columns(*measures))
