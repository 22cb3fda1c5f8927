"""Identify poorly rated products with incomplete listing content."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from starsift.domain import HIGHEST_PRIORITY, MONITOR, PRIORITY_REVIEW, PRODUCT_KEY
from starsift.functions.columns import (
    nested_literal,
    first_matching_label,
    alias_columns,
)
from starsift.operators.frames import with_category_facts
from starsift.operators.ordering import top_n_per_group
from starsift.operators.percentiles import compute_percentile_cutoffs
from starsift.operators.warehouse.base import product_display_name, store_display_name
from starsift.operators.warehouse.product_risk import (
    WEAK_CATEGORY_CONTENT,
    rank_actions,
)
from starsift.operators.warehouse.standing import (
    IS_RISK_OUTLIER,
    UNDERPERFORMS_PEERS,
    peer_percentile_specs,
)
from starsift.operators.warehouse.tallies import (
    HAS_ANY_CONTENT,
    HAS_RICH_CONTENT,
    SUPPORTS_CONTENT_ANALYSIS,
    with_all_measures,
)
from starsift.settings import WarehouseSettings

_USE_WITH_CAUTION = "Use with caution"

_MEASURES = (
    "average_rating",
    "low_rating_ratio",
    "helpful_vote_presence_ratio",
    "text_analysis_ready_ratio",
)
_CONTENT_FLAGS = [
    f"has_usable_{field}"
    for field in ("product_title", "store", "features", "description", "details")
]
_CATEGORY_BASELINE_COLUMNS = [
    "content_analysis_coverage_level",
    "rich_content_support_product_ratio",
]
_CUTOFF_COLUMNS = [
    "average_rating_p25",
    "low_rating_ratio_p75",
    "low_rating_ratio_p90",
    "helpful_vote_presence_ratio_p75",
]
_ASSESSMENT_COLUMNS = ["metadata_gap_type", "metadata_improvement_priority"]

_EXPLANATIONS = {
    "Weak category metadata": "Too few pages of this category have content for this one to be compared with them.",
    "Missing title": "The page has no title, so the product must be identified before anything else is judged.",
    "High volume with thin content": (
        "Many buyers are dissatisfied, and the page lacks the features or description that its peers have."
    ),
    "Minimum content missing": "Ratings trail the category, and the page has no features, description or details.",
    "Below category content standard": "Ratings trail the category, and the page says less than most of its peers.",
    "Monitor only": "Ratings and page content together give no reason to act now.",
}


def assess_content(
    product_tallies: DataFrame, readiness: DataFrame, settings: WarehouseSettings
) -> DataFrame:
    """Assign each reviewed product a content gap type, improvement priority and confidence level.

    A listing without features or description only counts as thin content if most of its category has them.
    """
    products = with_all_measures(product_tallies)
    cutoffs = compute_percentile_cutoffs(
        products, ["category_name"], peer_percentile_specs(peers="true")
    )
    baselines = readiness.select("category_name", *_CATEGORY_BASELINE_COLUMNS)
    is_thin = f"(NOT {HAS_RICH_CONTENT} AND rich_content_support_product_ratio >= {settings.rich_content_norm})"
    has_enough_reviews = (
        f"review_count >= {settings.product_peer_reviews} "
        f"AND text_analysis_ready_ratio >= {settings.confident_text_ready_ratio}"
    )
    gap_rules = {
        "Missing product title": "NOT has_usable_product_title",
        "Missing minimum content support": f"NOT {HAS_ANY_CONTENT}",
        "Missing rich content support": f"NOT {HAS_RICH_CONTENT}",
    }
    priority_rules = {
        _USE_WITH_CAUTION: f"NOT has_usable_product_title OR {WEAK_CATEGORY_CONTENT}",
        HIGHEST_PRIORITY: f"{is_thin} AND {has_enough_reviews} AND {IS_RISK_OUTLIER}",
        PRIORITY_REVIEW: (
            f"({is_thin} OR NOT {HAS_ANY_CONTENT}) "
            f"AND review_count >= {settings.product_signal_reviews} AND {UNDERPERFORMS_PEERS}"
        ),
    }
    confidence_rules = {
        "High": (
            f"NOT ({WEAK_CATEGORY_CONTENT}) AND {has_enough_reviews} "
            "AND helpful_vote_presence_ratio >= helpful_vote_presence_ratio_p75"
        ),
        "Moderate": f"NOT ({WEAK_CATEGORY_CONTENT}) AND review_count >= {settings.product_signal_reviews}",
    }
    return with_category_facts(products, baselines, cutoffs).select(
        *PRODUCT_KEY,
        "product_title",
        "store_name",
        "price_amount",
        "review_count",
        *_MEASURES,
        *_CONTENT_FLAGS,
        *_CATEGORY_BASELINE_COLUMNS,
        "review_count_p75",
        *_CUTOFF_COLUMNS,
        first_matching_label(gap_rules, "No major metadata gap").alias(
            "metadata_gap_type"
        ),
        first_matching_label(priority_rules, MONITOR).alias(
            "metadata_improvement_priority"
        ),
        first_matching_label(confidence_rules, "Low").alias(
            "evidence_confidence_level"
        ),
    )


def select_content_gaps(assessments: DataFrame) -> DataFrame:
    """Select each reviewed product's measures, gap type and improvement priority."""
    return assessments.select(
        *PRODUCT_KEY, "review_count", *_MEASURES, *_ASSESSMENT_COLUMNS
    )


def explain_content_priority(assessments: DataFrame) -> DataFrame:
    """Return each product's priority with its content flags, percentile cutoffs and a readable explanation.

    Cutoffs are null for categories with limited content coverage.
    """
    is_flagged = f"metadata_improvement_priority = '{PRIORITY_REVIEW}'"
    reason_rules = {
        "Weak category metadata": WEAK_CATEGORY_CONTENT,
        "Missing title": "NOT has_usable_product_title",
        "High volume with thin content": f"metadata_improvement_priority = '{HIGHEST_PRIORITY}'",
        "Minimum content missing": f"{is_flagged} AND NOT {SUPPORTS_CONTENT_ANALYSIS}",
        "Below category content standard": is_flagged,
    }
    cutoffs = {
        "review_count_p75": "bigint(review_count_p75)",
        **{name: name for name in _CUTOFF_COLUMNS},
    }
    return assessments.select(
        *PRODUCT_KEY,
        *alias_columns(
            {"product_title_clean": "product_title", "store_clean": "store_name"}
        ),
        "price_amount",
        "review_count",
        *_MEASURES,
        *_CONTENT_FLAGS,
        F.expr(f"{SUPPORTS_CONTENT_ANALYSIS} AS has_minimum_content_support"),
        F.expr(
            f"has_usable_product_title AND {HAS_RICH_CONTENT} AS has_rich_content_support"
        ),
        *_CATEGORY_BASELINE_COLUMNS,
        *alias_columns(
            {
                name: f"if({WEAK_CATEGORY_CONTENT}, NULL, {expr})"
                for name, expr in cutoffs.items()
            }
        ),
        *_ASSESSMENT_COLUMNS,
        "evidence_confidence_level",
        first_matching_label(reason_rules, "Monitor only").alias("basis_type"),
    ).withColumn(
        "business_basis",
        nested_literal(_EXPLANATIONS, "map<string, string>")[col("basis_type")],
    )


def content_gap_counts(gaps: DataFrame) -> DataFrame:
    """Count products by category, priority and gap type."""
    group_keys = ["category_name", "metadata_improvement_priority", "metadata_gap_type"]
    return gaps.groupBy(*group_keys).agg(count("*").alias("product_count"))


def get_caution_products(gaps: DataFrame, settings: WarehouseSettings) -> DataFrame:
    """Return each category's most reviewed products with insufficient metadata for an assessment."""
    caution_products = gaps.filter(
        col("metadata_improvement_priority") == _USE_WITH_CAUTION
    )
    order_by = [
        desc("review_count"),
        desc("low_rating_ratio"),
        "average_rating",
        "parent_asin",
    ]
    return top_n_per_group(
        caution_products,
        ["category_name"],
        order_by,
        settings.action_list_size,
        "category_rank",
    )


def rank_content_actions(assessments: DataFrame) -> DataFrame:
    """Rank the listings flagged for content improvement within each category and priority."""
    return rank_actions(assessments, "metadata_improvement_priority").select(
        *PRODUCT_KEY,
        product_display_name("product_title"),
        store_display_name("store_name"),
        "review_count",
        "average_rating",
        "low_rating_ratio",
        "metadata_gap_type",
        "metadata_improvement_priority",
        "evidence_confidence_level",
        "category_priority_rank",
    )
