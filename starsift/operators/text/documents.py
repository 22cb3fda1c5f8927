"""Chunk the reviews of each product group into documents of bounded size."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.domain import PRODUCT_GROUP_KEY, REVIEW_SEPARATOR
from starsift.functions.columns import hash_sort_key, alias_columns
from starsift.operators.frames import union_all
from starsift.operators.ordering import number_rows_skew_aware
from starsift.operators.warehouse.base import product_display_name
from starsift.settings import CorpusSettings

# Review columns required to build documents.
SAMPLING_COLUMNS = [
    *PRODUCT_GROUP_KEY,
    "product_title_clean",
    "review_text_for_modeling",
    "draw",
]

# Maps each product group average to the per-review expression it is computed from.
GROUP_AVERAGES = {
    "average_rating": "rating",
    "average_helpful_vote": "double(coalesce(helpful_vote_clean, 0))",
    "average_review_text_length": "review_text_length",
}


def product_groups(reviews: DataFrame, settings: CorpusSettings) -> DataFrame:
    """Compute counts and averages per product, cohort and stratum. ``is_packable`` flags document eligibility."""
    aggregates = {
        "review_count": "count(*)",
        **{name: f"avg({expr})" for name, expr in GROUP_AVERAGES.items()},
        "is_packable": f"verified_purchase IS NOT NULL AND count(*) >= {settings.min_group_reviews}",
    }
    return reviews.groupBy(*PRODUCT_GROUP_KEY).agg(*alias_columns(aggregates))


def with_sampling_key(reviews: DataFrame) -> DataFrame:
    """Add ``draw``, a hexadecimal sort key that gives each group a deterministic pseudorandom order."""
    sampling_key = hash_sort_key(
        "parent_asin", "asin", "user_id", "review_date", "review_text_for_modeling"
    )
    return reviews.withColumn("draw", sampling_key)


def pack_documents(
    numbered: DataFrame, group_attributes: Mapping[str, str], settings: CorpusSettings
) -> DataFrame:
    """Chunk reviews into documents by ``position`` within each group, preserving group-level attributes."""
    chunk_number = F.expr(
        f"int((position - 1) div {settings.reviews_per_document} + 1) AS document_chunk_number"
    )
    ordered_texts = "sort_array(collect_list(struct(position, review_text_for_modeling AS text))).text"
    aggregates = {
        "sampled_review_count": "count(*)",
        "aggregated_text": f"array_join({ordered_texts}, '{REVIEW_SEPARATOR}')",
        **{name: f"max({expr})" for name, expr in group_attributes.items()},
    }
    group_key_sql = ", ".join(f"string({column})" for column in PRODUCT_GROUP_KEY)
    return (
        numbered.groupBy(
            *PRODUCT_GROUP_KEY,
            product_display_name("product_title_clean"),
            chunk_number,
        )
        .agg(*alias_columns(aggregates))
        .selectExpr(
            f"concat_ws('|', {group_key_sql}, 'chunk_' || document_chunk_number) AS document_id",
            "*",
        )
    )


def review_documents(
    reviews: DataFrame, is_skewed: Column | None, settings: CorpusSettings
) -> DataFrame:
    """Build documents from all reviews in eligible groups, each with its group's review count and averages.

    Large groups are never collected into one task: each document has a bounded number of reviews, and reviews
    of products matching ``is_skewed`` are sorted across multiple tasks.
    """
    keyed_reviews = with_sampling_key(
        reviews.filter("verified_purchase IS NOT NULL")
    ).select(*SAMPLING_COLUMNS, *alias_columns(GROUP_AVERAGES))
    sums = {"review_count": "1", **{f"{name}_sum": name for name in GROUP_AVERAGES}}
    group_attributes = {
        "review_count": "review_count",
        **{name: f"{name}_sum / review_count" for name in GROUP_AVERAGES},
    }
    return union_all(
        pack_documents(
            numbered.filter(f"review_count >= {settings.min_group_reviews}"),
            group_attributes,
            settings,
        )
        for numbered in number_rows_skew_aware(
            keyed_reviews, PRODUCT_GROUP_KEY, ["draw"], sums, is_skewed
        )
    )


def is_usable(settings: CorpusSettings) -> Column:
    """Check whether a document meets the minimum review count and text length for modelling."""
    return F.expr(
        f"sampled_review_count >= {settings.usable_document_reviews} "
        f"AND length(aggregated_text) >= {settings.usable_document_length}"
    )
