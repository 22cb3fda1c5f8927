"""Customer rating and engagement metrics by category, month and purchase verification status."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_first, avg, col, count, when

from starsift.functions.columns import (
    first_matching_label,
    label_by_threshold,
    level,
    alias_columns,
)
from starsift.operators.frames import with_category_facts
from starsift.operators.warehouse.scopes import LIMITED, SCOPES
from starsift.operators.warehouse.tallies import (
    ENGAGEMENT_MEASURES,
    measure_columns,
    roll_up,
)
from starsift.settings import WarehouseSettings

_TREND_MEASURES = (
    "average_rating",
    "low_rating_ratio",
    "helpful_vote_presence_ratio",
    "long_review_ratio",
)
_TREND_MONTHS = 3


def category_overview(aggregates: DataFrame, coverage: DataFrame) -> DataFrame:
    """Summarise rating polarisation, engagement, verification and data coverage per category."""
    review_metrics = roll_up(aggregates).select(
        "category_name",
        col("review_count").alias("analysis_review_count"),
        *measure_columns(
            "average_rating",
            "extreme_rating_ratio",
            "five_star_ratio",
            "one_star_ratio",
            "low_rating_ratio",
            "high_rating_ratio",
            *ENGAGEMENT_MEASURES,
            "verified_purchase_ratio",
        ),
    )
    coverage_metrics = coverage.select(
        "category_name",
        *[
            f"{scope}_analysis_coverage_{suffix}"
            for suffix in ("ratio", "level")
            for scope in SCOPES
        ],
        "total_month_count",
        "eligible_month_count",
        "high_confidence_month_count",
    )
    return with_category_facts(review_metrics, coverage_metrics)


def compute_monthly_signals(
    monthly_aggregates: DataFrame, settings: WarehouseSettings
) -> DataFrame:
    """Compute volume, dissatisfaction and engagement per category and month, with a sample size band."""
    review_count = col("review_count")
    thresholds = settings.month_reviews
    size_bands = {
        "High": thresholds.top,
        "Moderate": thresholds.middle,
        "Low": settings.sparse_month_reviews,
    }
    return monthly_aggregates.select(
        "category_name",
        "review_month",
        "review_count",
        *measure_columns(
            "average_rating",
            "low_rating_ratio",
            "high_rating_ratio",
            "average_helpful_vote",
            "helpful_vote_presence_ratio",
            "long_review_ratio",
            "verified_purchase_ratio",
        ),
        label_by_threshold(review_count, size_bands, "Very low").alias(
            "monthly_sample_size_band"
        ),
        (review_count >= thresholds.middle).alias("is_trend_analysis_eligible"),
        (review_count >= thresholds.top).alias("is_high_confidence_trend_period"),
    )


def category_trends(
    monthly_signals: DataFrame, settings: WarehouseSettings
) -> DataFrame:
    """Compute moving averages over each category's eligible months. Ineligible months get null averages.

    Each window partition has at most one row per calendar month, regardless of review volume.
    """
    is_eligible = col("is_trend_analysis_eligible")
    trailing_window = (
        Window.partitionBy("category_name", is_eligible)
        .orderBy(asc_nulls_first("review_month"))
        .rowsBetween(1 - _TREND_MONTHS, Window.currentRow)
    )
    moving_averages = {
        f"{name}_{_TREND_MONTHS}_month_moving_average": when(
            is_eligible, avg(name).over(trailing_window)
        )
        for name in _TREND_MEASURES
    }
    return monthly_signals.select(
        "category_name",
        "review_month",
        "review_count",
        *_TREND_MEASURES,
        *alias_columns(moving_averages),
        level(
            "review_count", settings.month_reviews, ("High", "Moderate", "Low")
        ).alias("trend_evidence_level"),
    )


def trend_evidence_counts(trends: DataFrame) -> DataFrame:
    """Count months per category and evidence level."""
    return trends.groupBy("category_name", "trend_evidence_level").agg(
        count("*").alias("month_count")
    )


def verified_rating_behavior(rating_aggregates: DataFrame) -> DataFrame:
    """Compute engagement metrics per category, verification status and star rating."""
    return rating_aggregates.select(
        "category_name",
        "verified_purchase",
        "rating",
        "review_count",
        *measure_columns(*ENGAGEMENT_MEASURES),
    )


def review_trust_summary(
    rating_aggregates: DataFrame, settings: WarehouseSettings
) -> DataFrame:
    """Compute engagement metrics and an evidence level per category, verification status and rating group."""
    segment_columns = {
        "verified_purchase_label": first_matching_label(
            {
                "Verified purchase": "verified_purchase",
                "Non-verified purchase": "NOT verified_purchase",
            },
            "Unknown verification",
        ),
        "rating_group": label_by_threshold(
            "rating", {"High rating": 4, "Mid rating": 3}, "Low rating"
        ),
    }
    evidence_level = level(
        "review_count", settings.trust_segment_reviews, ("High", "Moderate", LIMITED)
    )
    return roll_up(
        rating_aggregates.withColumns(segment_columns), list(segment_columns)
    ).select(
        "category_name",
        *segment_columns,
        "review_count",
        *measure_columns(*ENGAGEMENT_MEASURES),
        evidence_level.alias("segment_evidence_level"),
    )
