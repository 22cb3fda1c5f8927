"""Queries for customer rating and review behaviour by category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.queries._plans import Data, warehouse


def category_overview(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Summarise polarisation, dissatisfaction, engagement, verification and coverage per category."""
    return warehouse(spark, data_dir).category_overview


def monthly_category_signals(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Return volume, dissatisfaction and engagement per category and month, with a sample size rating."""
    return warehouse(spark, data_dir).monthly_category_signals


def category_trends(
    spark: SparkSession, data_dir: Data, output_dir: str | None = None
) -> DataFrame:
    """Smooth monthly signals over reliable months and save them along with month counts per evidence level."""
    return warehouse(spark, data_dir).deliver(
        output_dir, "category_trends", "trend_evidence_counts"
    )


def verified_rating_behavior(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Return helpfulness and review detail metrics per category, verification status and star rating."""
    return warehouse(spark, data_dir).verified_rating_behavior


def review_trust_summary(
    spark: SparkSession, data_dir: Data, output_dir: str | None = None
) -> DataFrame:
    """Compare verified and other reviews by rating group and save the result along with a per-rating breakdown."""
    return warehouse(spark, data_dir).deliver(
        output_dir, "review_trust_summary", "verified_rating_behavior"
    )


def product_price_bands(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Assign each priced, reviewed product to one of five bands using its category's review-weighted percentiles."""
    return warehouse(spark, data_dir).product_price_bands


def price_band_behavior(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Return ratings and engagement per category and price band, with evidence strength based on price coverage."""
    return warehouse(spark, data_dir).price_band_behavior
