"""Queries for the warehouse layers, from core tables to analysis scopes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs import warehouse as warehouse_job
from starsift.jobs.refresh import refresh
from starsift.plans.warehouse import SCOPE_TABLES
from starsift.queries._plans import Data, warehouse
from starsift.sources import landing
from starsift.sources.scratch import new_scratch_folder
from starsift.sources.store import TableStore


def build_warehouse(
    spark: SparkSession, data_dir: Data, output_dir: str | None = None
) -> DataFrame:
    """Build and save every layer up to the seven dashboard tables, and return the row counts of the main tables."""
    return warehouse_job.build(
        warehouse(spark, data_dir), TableStore.at(spark, output_dir)
    )


def refresh_warehouse(
    spark: SparkSession, data_dir: Data, output_dir: str | None = None
) -> DataFrame:
    """Idempotently load the ``landing_lines`` batch into the warehouse and report changes per category and month.

    Builds the warehouse in ``output_dir`` first if it does not exist.
    """
    plan = warehouse(spark, data_dir)
    landing_dir = new_scratch_folder(spark)
    landing.lay_out(plan.inputs["landing_lines"], landing_dir)
    return refresh(plan, TableStore.at(spark, output_dir), landing_dir)


def core_reviews(
    spark: SparkSession, data_dir: Data, output_dir: str | None = None
) -> DataFrame:
    """Standardise raw review column names, add UTC time, date and month, and save the result partitioned by month."""
    return warehouse(spark, data_dir).deliver(output_dir, "core_reviews")


def core_products(
    spark: SparkSession, data_dir: Data, output_dir: str | None = None
) -> DataFrame:
    """Return one metadata record per product, with the price parsed from free text."""
    return warehouse(spark, data_dir).deliver(output_dir, "core_products")


def filtered_products(
    spark: SparkSession, data_dir: Data, output_dir: str | None = None
) -> DataFrame:
    """Return the products that pass the category policy, keeping only their allowed category elements."""
    return warehouse(spark, data_dir).deliver(output_dir, "filtered_products")


def filtered_reviews(
    spark: SparkSession, data_dir: Data, output_dir: str | None = None
) -> DataFrame:
    """Return the reviews of products that pass the category policy."""
    return warehouse(spark, data_dir).deliver(output_dir, "filtered_reviews")


def review_base(
    spark: SparkSession, data_dir: Data, output_dir: str | None = None
) -> DataFrame:
    """Clean and flag reviews with valid ratings, rank duplicates, and save the result with a flag validation table."""
    return warehouse(spark, data_dir).deliver(
        output_dir, "review_base", "review_base_check"
    )


def product_base(
    spark: SparkSession, data_dir: Data, output_dir: str | None = None
) -> DataFrame:
    """Flag policy-filtered products for usable metadata and price outliers; save them with a flag validation table."""
    return warehouse(spark, data_dir).deliver(
        output_dir, "product_base", "product_base_check"
    )


def review_product_base(
    spark: SparkSession, data_dir: Data, output_dir: str | None = None
) -> DataFrame:
    """Build the wide fact table of base reviews and product attributes, and save it with a flag validation table."""
    return warehouse(spark, data_dir).deliver(
        output_dir, "review_product_base", "review_product_base_check"
    )


def analysis_scopes(
    spark: SparkSession, data_dir: Data, output_dir: str | None = None
) -> DataFrame:
    """Count eligible reviews per category and analysis scope, and save the four main scope tables."""
    plan = warehouse(spark, data_dir)
    store = TableStore.at(spark, output_dir)
    plan.reused("clean_products")
    plan.save(store, "review_product_base", *SCOPE_TABLES)
    plan.save(store, "analysis_scopes")
    return plan.analysis_scopes


def scope_exclusions(
    spark: SparkSession, data_dir: Data, output_dir: str | None = None
) -> DataFrame:
    """Count excluded reviews per category and exclusion reason, and save a summary with one row per category."""
    plan = warehouse(spark, data_dir)
    plan.save(TableStore.at(spark, output_dir), "scope_exclusion_summary")
    return plan.scope_exclusions


def scope_exclusion_summary(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Return one row per category with review counts for each exclusion reason and each scope."""
    return warehouse(spark, data_dir).scope_exclusion_summary


def general_scope(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Return the wide fact table deduplicated to one row per review."""
    return warehouse(spark, data_dir).general_scope


def text_scope(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Return deduplicated reviews that are eligible for text analysis."""
    return warehouse(spark, data_dir).text_scope


def price_scope(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Return deduplicated reviews of products with a usable price."""
    return warehouse(spark, data_dir).price_scope


def content_scope(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Return deduplicated reviews of products with a title and some page content."""
    return warehouse(spark, data_dir).content_scope
