"""Score and rank products by customer dissatisfaction relative to their category peers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from starsift.domain import ACTIONABLE_PRIORITIES, PRODUCT_KEY
from starsift.functions.columns import first_matching_label, label_by_threshold
from starsift.operators.frames import with_category_facts
from starsift.operators.ordering import magnitude_bucket, with_running_totals
from starsift.operators.warehouse.base import product_display_name, store_display_name
from starsift.operators.warehouse.scopes import LIMITED
from starsift.operators.warehouse.standing import (
    PEER_PERCENTILES,
    IS_RISK_OUTLIER,
    is_peer,
)
from starsift.operators.warehouse.tallies import ENGAGEMENT_MEASURES, measure_columns
from starsift.settings import WarehouseSettings

WEAK_CATEGORY_CONTENT = f"content_analysis_coverage_level = '{LIMITED}'"

_SCORE_DECIMALS = 12


def compute_risk_signals(
    product_tallies: DataFrame, settings: WarehouseSettings
) -> DataFrame:
    """Compute dissatisfaction, helpfulness and text signals for products that meet the minimum review count."""
    sample_size_thresholds = {
        "Very high": settings.product_very_high_reviews,
        "High": settings.product_confident_reviews,
        "Moderate": settings.product_peer_reviews,
    }
    return product_tallies.filter(
        col("review_count") >= settings.product_signal_reviews
    ).select(
        *PRODUCT_KEY,
        "product_title",
        "store_name",
        "price_amount",
        "review_count",
        *measure_columns("average_rating", "low_rating_ratio", "one_star_ratio"),
        *measure_columns(
            *ENGAGEMENT_MEASURES, "verified_purchase_ratio", "text_analysis_ready_ratio"
        ),
        label_by_threshold("review_count", sample_size_thresholds, "Low").alias(
            "product_sample_size_band"
        ),
    )


def most_reviewed_products(
    signals: DataFrame, settings: WarehouseSettings
) -> DataFrame:
    """Return a preview of the signals: the first rows ordered by category and descending review count."""
    ordered = signals.orderBy("category_name", desc("review_count"), "parent_asin")
    return ordered.limit(settings.product_list_size)


def rank_products_by_risk(signals: DataFrame, settings: WarehouseSettings) -> DataFrame:
    """Compute a weighted risk score and its dense rank per category for products with enough reviews."""
    weights = settings.risk_weights
    score = (
        weights.low_rating * col("low_rating_ratio")
        + weights.one_star * col("one_star_ratio")
        + weights.helpful_votes * col("helpful_vote_presence_ratio")
        + weights.long_reviews * col("long_review_ratio")
        + weights.rating_shortfall * (1 - col("average_rating") / 5)
    )
    scored = signals.filter(is_peer(settings)).withColumns(
        {"product_risk_score": score, "compared_score": F.round(score, _SCORE_DECIMALS)}
    )
    rank_keys = ["category_name", "compared_score", "review_count"]
    ranks = with_running_totals(
        scored.select(*rank_keys).distinct(),
        ["category_name"],
        block=-magnitude_bucket("compared_score"),
        order=[desc("compared_score"), desc("review_count")],
    )
    return scored.join(ranks, rank_keys).selectExpr(
        *PRODUCT_KEY,
        "product_title",
        "review_count",
        "product_risk_score",
        "int(running_total) AS category_risk_rank",
        "running_total <= 25 AS is_top_25",
    )


def assign_issue_priority(
    products: DataFrame, content_coverage: DataFrame, settings: WarehouseSettings
) -> DataFrame:
    """Return the issue priority, confidence level and identification quality of products with enough reviews."""
    is_high_confidence = (
        f"review_count >= {settings.product_confident_reviews} AND product_title IS NOT NULL "
        f"AND text_analysis_ready_ratio >= {settings.confident_text_ready_ratio}"
    )
    identification = first_matching_label(
        {"Low": "product_title IS NULL", "Moderate": WEAK_CATEGORY_CONTENT}, "High"
    )
    return with_category_facts(
        products.filter(is_peer(settings)), content_coverage
    ).select(
        *PRODUCT_KEY,
        "product_title",
        "store_name",
        "review_count",
        "average_rating",
        "low_rating_ratio",
        "one_star_ratio",
        "helpful_vote_presence_ratio",
        "text_analysis_ready_ratio",
        "issue_priority_level",
        first_matching_label({"High": is_high_confidence}, "Moderate").alias(
            "evidence_confidence_level"
        ),
        identification.alias("product_identification_quality"),
    )


def explain_issue_priority(products: DataFrame) -> DataFrame:
    """Return each flagged product's measures, peer percentile cutoffs and the reason it was flagged."""
    comparison_columns = [
        column
        for measure, percentiles in PEER_PERCENTILES.items()
        for column in (
            measure,
            *[f"{measure}_p{percentile}" for percentile in percentiles],
        )
    ]
    reason = first_matching_label(
        {
            "Among the most reviewed, most disliked and most voted-on products of its category": IS_RISK_OUTLIER
        },
        "More low ratings and a lower average than three quarters of its category",
    )
    return products.filter(
        col("issue_priority_level").isin(*ACTIONABLE_PRIORITIES)
    ).select(
        *PRODUCT_KEY,
        product_display_name("product_title"),
        "issue_priority_level",
        *comparison_columns,
        reason.alias("business_basis"),
    )


def rank_actions(products: DataFrame, priority_column: str) -> DataFrame:
    """Keep actionable products and add ``category_priority_rank``, partitioned by category and ``priority_column``."""
    ranked = with_running_totals(
        products.filter(col(priority_column).isin(*ACTIONABLE_PRIORITIES)),
        ["category_name", priority_column],
        block=-magnitude_bucket("review_count"),
        order=[
            desc("review_count"),
            desc("low_rating_ratio"),
            "average_rating",
            "parent_asin",
        ],
    )
    return ranked.withColumn("category_priority_rank", col("running_total").cast("int"))


def rank_issue_actions(priorities: DataFrame, content_coverage: DataFrame) -> DataFrame:
    """Rank products flagged for dissatisfaction, adding display names and a data quality caveat."""
    caution = first_matching_label(
        {
            "Few products in this category are well described; read with care": WEAK_CATEGORY_CONTENT,
            "The product has no title; confirm what it is before acting": "product_title IS NULL",
        },
        "No limitation in identifying the product",
    )
    return with_category_facts(
        rank_actions(priorities, "issue_priority_level"), content_coverage
    ).select(
        *PRODUCT_KEY,
        product_display_name("product_title"),
        store_display_name("store_name"),
        "review_count",
        "average_rating",
        "low_rating_ratio",
        "issue_priority_level",
        "evidence_confidence_level",
        "product_identification_quality",
        "category_priority_rank",
        caution.alias("business_use_caution"),
    )


def get_top_actions(actions: DataFrame, settings: WarehouseSettings) -> DataFrame:
    """Return the top-ranked actions for each category and priority."""
    return actions.filter(col("category_priority_rank") <= settings.action_list_size)
