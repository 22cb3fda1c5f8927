"""The four streaming jobs. None drops late data or depends on batch boundaries, arrival order or restarts."""

from __future__ import annotations

import contextlib
import functools
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, explode, expr, lower, struct
from pyspark.sql.streaming import StreamingQuery

from starsift.domain import PRODUCT_KEY
from starsift.functions.cleaning import clean_text
from starsift.functions.columns import bind_once, alias_columns
from starsift.operators.frames import Lookup
from starsift.operators.issues.rules import IssueRules
from starsift.operators.text.preparation import WordLists, read_rewrites, rule_text
from starsift.operators.warehouse import base, core, tallies
from starsift.plans.warehouse import REVIEW_LAYOUT, WarehousePlan
from starsift.sources import landing
from starsift.sources.inputs import INPUT_SCHEMAS
from starsift.sources.scratch import materialize
from starsift.sources.store import Layout, TableStore
from starsift.streaming.appended_table import AppendOnlyTable
from starsift.streaming.arrivals import FileStreamSource
from starsift.streaming.merged_table import UpsertTable

# Use RocksDB for state that exceeds memory, with changelog checkpointing to upload only each batch's changes.
_LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamingJob(ABC):
    """Base class for jobs that update tables in ``store``. Products and rules are read from ``warehouse`` at startup."""

    def __init__(self, warehouse: WarehousePlan, store: TableStore) -> None:
        self.warehouse = warehouse
        self.store = store

    @abstractmethod
    def start(self, source: FileStreamSource) -> StreamingQuery:
        """Start the query, resuming from the checkpoint in the store if one exists."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the output table."""

    def run(self, source: FileStreamSource) -> Self:
        """Start the query and block until the source is drained or the query fails."""
        query = self.start(source)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self


class ReviewIngest(StreamingJob):
    """Appends incoming reviews of eligible products to ``filtered_reviews`` exactly once.

    Malformed lines go to ``rejected_lines``. Each line is parsed once, and each batch is repartitioned by month.
    """

    def start(self, source: FileStreamSource) -> StreamingQuery:
        join_key = struct(*PRODUCT_KEY)
        eligible_products = Lookup(
            self.warehouse.filtered_products.select(join_key.alias("product"))
        )
        rejected_table = AppendOnlyTable(
            self.store, "rejected_lines", Layout(rebalance=True)
        )
        reviews_table = AppendOnlyTable(self.store, "filtered_reviews", REVIEW_LAYOUT)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            parsed_df = landing.parse(batch_df, landing.REVIEW).persist()
            try:
                reviews_df = eligible_products.join(
                    core.standardise_reviews(landing.typed_rows(parsed_df)),
                    join_key,
                    "left_semi",
                )
                rejected_table.append(landing.rejected_lines(parsed_df), batch_id)
                reviews_table.append(reviews_df, batch_id)
            finally:
                parsed_df.unpersist()

        checkpoint_dir = self.store.path("_checkpoint_filtered_reviews")
        return (
            source.writer(source.lines(landing.REVIEW), checkpoint_dir)
            .foreachBatch(process_batch)
            .start()
        )

    def result(self) -> DataFrame:
        if self.store.has("filtered_reviews"):
            return self.store.read("filtered_reviews")
        return core.standardise_reviews(
            self.store.spark.createDataFrame([], INPUT_SCHEMAS["raw_reviews"])
        )


class ProductUpsert(StreamingJob):
    """Upserts the highest-ranked metadata record for each product into ``core_products``."""

    @functools.cached_property
    def table(self) -> UpsertTable:
        return UpsertTable(
            self.store, "core_products", PRODUCT_KEY, core.winning_products
        )

    def start(self, source: FileStreamSource) -> StreamingQuery:
        products_df = core.standardise_products(source.rows("raw_products"))
        return (
            source.writer(products_df, self.table.checkpoint_dir)
            .foreachBatch(self.table.upsert)
            .start()
        )

    def result(self) -> DataFrame:
        return self.table.read()


class MonthlySignals(StreamingJob):
    """Aggregates deduplicated reviews into monthly rating metrics per category in ``live_monthly_tallies``.

    Detecting arbitrarily late duplicates requires keeping one small state entry per review indefinitely, so there
    is no watermark and the state is stored on disk.
    """

    _COUNTERS = ("review_count", "stars", "low_reviews", "high_reviews", "long_reviews")
    _MEASURES = (
        "average_rating",
        "low_rating_ratio",
        "high_rating_ratio",
        "long_review_ratio",
    )

    @functools.cached_property
    def table(self) -> UpsertTable:
        merge_counts = functools.partial(tallies.roll_up, by=["review_month"])
        return UpsertTable(
            self.store, "live_monthly_tallies", ["category_name"], merge_counts
        )

    def start(self, source: FileStreamSource) -> StreamingQuery:
        limits = self.warehouse.limits
        eligible_products_df = materialize(
            self.warehouse.filtered_products.select(*PRODUCT_KEY)
        )
        reviews_df = core.standardise_reviews(source.rows("raw_reviews"))
        cleaned_df, dedup_key = base.with_compact_dedup_key(
            base.clean_reviews(reviews_df, limits)
        )
        deduplicated_df = _deduplicate_stream(
            cleaned_df, [*dedup_key, "review_month", "review_text_length"]
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            counts_df = batch_df.groupBy(*PRODUCT_KEY, "review_month").agg(
                *tallies.counter_aggs(limits, self._COUNTERS)
            )
            self.table.upsert(
                counts_df.join(eligible_products_df, PRODUCT_KEY), batch_id
            )

        with _use_default_conf(self.store.spark, _LARGE_STATE_CONF):
            return (
                source.writer(deduplicated_df, self.table.checkpoint_dir)
                .outputMode("update")
                .foreachBatch(process_batch)
                .start()
            )

    def result(self) -> DataFrame:
        return self.table.read().select(
            "category_name",
            "review_month",
            "review_count",
            *tallies.measure_columns(*self._MEASURES),
        )


class IssueCounts(StreamingJob):
    """Maintains per-product counts of low-rated reviews matching each issue rule in ``issue_counts``."""

    _TOTALS = {
        "matched_review_count": "sum(matched_review_count)",
        "first_timestamp_ms": "min(first_timestamp_ms)",
        "last_timestamp_ms": "max(last_timestamp_ms)",
    }

    @functools.cached_property
    def table(self) -> UpsertTable:
        def merge_counts(counts_df: DataFrame) -> DataFrame:
            return counts_df.groupBy("parent_asin", "bucket_name").agg(
                *alias_columns(self._TOTALS)
            )

        return UpsertTable(self.store, "issue_counts", ["parent_asin"], merge_counts)

    def start(self, source: FileStreamSource) -> StreamingQuery:
        inputs = self.warehouse.inputs
        rules = IssueRules.read(inputs["issue_buckets"], inputs["issue_terms"])
        is_target_category = (
            col("category_name") == self.warehouse.settings.corpus.category
        )

        title_evidence = rules.title_evidence(
            lower(base.product_display_name("product_title_clean"))
        )
        titles_df = materialize(
            self.warehouse.clean_products.filter(is_target_category).select(
                "parent_asin", title_evidence.alias("title_evidence")
            )
        )
        cleaned_text = clean_text(col("text"), read_rewrites(inputs["text_rewrites"]))
        complaints_expr = bind_once(
            rule_text(cleaned_text, WordLists.read(inputs["token_lists"])),
            rules.complaints,
        )
        complaints_df = (
            source.rows("raw_reviews")
            .filter(is_target_category & expr("rating >= 1 AND rating < 2.5"))
            .select(
                "parent_asin",
                "timestamp_ms",
                explode(complaints_expr).alias("complaint"),
            )
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            agg_exprs = dict(
                zip(
                    self._TOTALS, ("count(*)", "min(timestamp_ms)", "max(timestamp_ms)")
                )
            )
            counts_df = (
                batch_df.groupBy("parent_asin", "complaint")
                .agg(*alias_columns(agg_exprs))
                .join(titles_df, "parent_asin")
            )
            matched_df = counts_df.filter(
                rules.applies(col("complaint"), col("title_evidence"))
            )
            self.table.upsert(
                matched_df.select("parent_asin", "complaint.bucket_name", *agg_exprs),
                batch_id,
            )

        return (
            source.writer(complaints_df, self.table.checkpoint_dir)
            .foreachBatch(process_batch)
            .start()
        )

    def result(self) -> DataFrame:
        return self.table.read()


def _deduplicate_stream(stream_df: DataFrame, key_columns: list[str]) -> DataFrame:
    """Emit each key once, in the micro-batch where it first appears. Requires update output mode.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a hot key does not overload
    a single task. The current timestamp is fixed per batch, even when the batch is replayed.
    """
    return (
        stream_df.withColumn("batch_time", current_timestamp())
        .groupBy(*key_columns)
        .agg(expr("min(batch_time) = max(batch_time) AS is_new"))
        .filter("is_new")
    )


@contextlib.contextmanager
def _use_default_conf(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Apply ``conf`` to queries started in this context, without overriding keys already set on the session."""
    unset_keys = [key for key in conf if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, conf[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
