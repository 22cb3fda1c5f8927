"""Queries for product risk, intervention priority and content gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.queries._plans import Data, warehouse


def product_risk_signals(
    spark: SparkSession, data_dir: Data, output_dir: str | None = None
) -> DataFrame:
    """Compute dissatisfaction and engagement for each product with enough reviews.

    Saves the result along with the most reviewed products.
    """
    return warehouse(spark, data_dir).deliver(
        output_dir, "product_risk_signals", "most_reviewed_products"
    )


def product_risk_ranking(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Rank products with enough reviews by dissatisfaction risk score within each category."""
    return warehouse(spark, data_dir).product_risk_ranking


def approx_category_cutoffs(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Return per-category percentile cutoffs for price bands and product priority, using sketches for the latter."""
    return warehouse(spark, data_dir).approx_category_cutoffs


def product_issue_priority(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Assign an intervention priority to each product with enough reviews, relative to its category peers."""
    return warehouse(spark, data_dir).product_issue_priority


def product_priority_basis(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Explain each flagged product's priority by listing its metrics alongside the peer cutoffs."""
    return warehouse(spark, data_dir).product_priority_basis


def product_issue_actions(
    spark: SparkSession, data_dir: Data, output_dir: str | None = None
) -> DataFrame:
    """Rank products flagged for dissatisfaction, and save the full rankings and their top entries."""
    return warehouse(spark, data_dir).deliver(
        output_dir, "product_issue_actions", "top_issue_actions"
    )


def product_content_gaps(
    spark: SparkSession, data_dir: Data, output_dir: str | None = None
) -> DataFrame:
    """Identify products where dissatisfaction coincides with weak page content.

    Saves the result along with product counts per priority and gap type, and the most reviewed products with
    insufficient metadata to assess.
    """
    plan = warehouse(spark, data_dir)
    return plan.deliver(
        output_dir,
        "product_content_gaps",
        "content_gap_counts",
        "content_caution_products",
    )


def product_content_basis(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Explain each product page's priority with its content flags, price, cutoffs, evidence level and reason."""
    return warehouse(spark, data_dir).product_content_basis


def product_content_actions(
    spark: SparkSession, data_dir: Data, output_dir: str | None = None
) -> DataFrame:
    """Rank product pages that need improvement, and save the full rankings and their top entries."""
    return warehouse(spark, data_dir).deliver(
        output_dir, "product_content_actions", "top_content_actions"
    )


def content_gap_counts(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Count products per category, improvement priority and content gap type."""
    return warehouse(spark, data_dir).content_gap_counts


def content_caution_products(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Return each category's most reviewed products with insufficient metadata to assess page content."""
    return warehouse(spark, data_dir).content_caution_products
