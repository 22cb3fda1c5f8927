"""Queries for ingesting JSON Lines source files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starsift.jobs import ingest
from starsift.queries._plans import Data, inputs, source
from starsift.sources import landing
from starsift.sources.store import TableStore


def ingest_to_core(
    spark: SparkSession, data_dir: Data, output_dir: str | None = None
) -> DataFrame:
    """Load and validate the review and metadata deliveries for all categories, then build the core tables.

    Returns one row per delivery with loaded and rejected line counts, validation status and core table row count.
    """
    store = TableStore.at(spark, output_dir)
    categories = source(data_dir).settings.warehouse.categories
    ingest.lay_out_deliveries(
        inputs(spark, data_dir)["landing_lines"], store.path("landing"), categories
    )
    return ingest.ingest(store.path("landing"), store, categories)


def read_review_files(
    spark: SparkSession, data_dir: Data, output_dir: str | None = None
) -> DataFrame:
    """Parse review files into typed raw reviews, saving malformed lines to ``rejected_lines``."""
    return _read_files(
        inputs(spark, data_dir)["landing_lines"],
        landing.REVIEW,
        TableStore.at(spark, output_dir),
    )


def read_product_files(
    spark: SparkSession, data_dir: Data, output_dir: str | None = None
) -> DataFrame:
    """Parse raw product records with nested fields as JSON strings, saving malformed lines to ``rejected_lines``."""
    return _read_files(
        inputs(spark, data_dir)["landing_lines"],
        landing.META,
        TableStore.at(spark, output_dir),
    )


def _read_files(
    lines: DataFrame, entity: landing.Entity, store: TableStore
) -> DataFrame:
    landing_dir = store.section("landing").path(landing.new_subfolder())
    landing.lay_out(lines.filter(col("entity_type") == entity.name), landing_dir)
    return ingest.read_deliveries(landing_dir, entity, store)
