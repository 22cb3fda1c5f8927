"""Data quality profiles and audits."""

from __future__ import annotations

import dataclasses
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starsift.operators.warehouse import policy
from starsift.queries._plans import Data, inputs, source, warehouse
from starsift.sources.store import TableStore


def category_value_counts(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Count main categories and category elements in the raw metadata, as input for writing a category policy."""
    return policy.count_category_values(inputs(spark, data_dir)["raw_products"])


def policy_filter_audit(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Count products and reviews before and after the policy filter, and check the output for orphaned reviews."""
    return warehouse(spark, data_dir).policy_filter_audit


def review_match_profile(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Count reviews by product match status: matched, missing ID, missing metadata or excluded by the policy."""
    return warehouse(spark, data_dir).review_match_profile


def review_overview_profile(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Profile the date range, missing values, verification and averages of policy-filtered reviews per category."""
    return warehouse(spark, data_dir).review_overview_profile


def rating_distribution(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Count policy-filtered reviews per category and raw rating to expose invalid ratings."""
    return warehouse(spark, data_dir).rating_distribution


def review_text_profile(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Profile review text per category: lengths, blank text, text without words and text containing links."""
    return warehouse(spark, data_dir).review_text_profile


def review_value_profile(
    spark: SparkSession, data_dir: Data, today: date = date(2024, 1, 1)
) -> DataFrame:
    """Profile invalid ratings, invalid vote counts, and dates that are too early or after ``today``, per category.

    ``today`` defaults to a fixed date for reproducibility. ``settings.warehouse.today`` takes precedence if set.
    """
    data_source = source(data_dir)
    settings = data_source.settings.override(
        warehouse={"today": data_source.settings.warehouse.today or today}
    )
    return warehouse(
        spark, dataclasses.replace(data_source, settings=settings)
    ).review_value_profile


def duplicate_review_profile(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Count exact duplicates among policy-filtered reviews per category."""
    return warehouse(spark, data_dir).duplicate_review_profile


def product_quality_profile(
    spark: SparkSession, data_dir: Data, output_dir: str | None = None
) -> DataFrame:
    """Profile missing metadata and price issues per category, and save the result along with usable field counts."""
    return warehouse(spark, data_dir).deliver(
        output_dir, "product_quality_profile", "usable_metadata_profile"
    )


def price_distribution(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Return approximate percentiles of product prices per category."""
    return warehouse(spark, data_dir).price_distribution


def metadata_readiness(
    spark: SparkSession, data_dir: Data, output_dir: str | None = None
) -> DataFrame:
    """Return review-level and product-level metadata completeness per category, and save the underlying counts."""
    plan = warehouse(spark, data_dir)
    plan.save(TableStore.at(spark, output_dir), "metadata_readiness_counts")
    return plan.metadata_readiness


def category_coverage(
    spark: SparkSession, data_dir: Data, output_dir: str | None = None
) -> DataFrame:
    """Compute each category's data coverage per analysis type, and save it along with use-case readiness."""
    return warehouse(spark, data_dir).deliver(
        output_dir, "category_coverage", "use_case_readiness"
    )


def use_case_readiness(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Rate each category's readiness for general, text, price and content analysis as High, Moderate or Low."""
    return warehouse(spark, data_dir).use_case_readiness


def usable_metadata_profile(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Count products with a usable title, store, price and page content per category."""
    return warehouse(spark, data_dir).usable_metadata_profile
