"""Streaming backfills: replay a full input table as several micro-batches and return the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.queries._plans import Data, warehouse
from starsift.sources.landing import REVIEW
from starsift.sources.store import TableStore
from starsift.streaming.arrivals import replay_lines, replay_rows
from starsift.streaming.streams import (
    IssueCounts,
    MonthlySignals,
    ProductUpsert,
    ReviewIngest,
)


def stream_review_ingest(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Stream all review landing data and return the filtered review table."""
    plan = warehouse(spark, data_dir)
    store = TableStore.at(spark, None)
    source = replay_lines(plan.inputs["landing_lines"], REVIEW, store.path("arrivals"))
    return ReviewIngest(plan, store).run(source).result()


def stream_product_upsert(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Upsert all metadata records through a stream and return the core product table."""
    plan = warehouse(spark, data_dir)
    store = TableStore.at(spark, None)
    source = replay_rows(plan.inputs["raw_products"], store.path("arrivals"))
    return ProductUpsert(plan, store).run(source).result()


def stream_monthly_signals(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Stream and deduplicate all reviews, and return monthly ratings per category."""
    plan = warehouse(spark, data_dir)
    store = TableStore.at(spark, None)
    source = replay_rows(plan.inputs["raw_reviews"], store.path("arrivals"))
    return MonthlySignals(plan, store).run(source).result()


def stream_issue_counts(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Stream all reviews and return low-rated review counts per product and issue bucket."""
    plan = warehouse(spark, data_dir)
    store = TableStore.at(spark, None)
    source = replay_rows(plan.inputs["raw_reviews"], store.path("arrivals"))
    return IssueCounts(plan, store).run(source).result()
