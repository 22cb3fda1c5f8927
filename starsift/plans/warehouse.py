"""Warehouse plan defining all tables from raw ingestion to the category and product dashboards."""

from __future__ import annotations

import dataclasses
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starsift.domain import PRODUCT_KEY
from starsift.operators.frames import join_skewed
from starsift.operators.warehouse import (
    base,
    behavior,
    content_gaps,
    core,
    policy,
    pricing,
    product_risk,
    profiles,
    scopes,
    standing,
    tallies,
)
from starsift.operators.warehouse.repeats import DuplicateBloomFilter
from starsift.plans.tables import Tables, fingerprint_sources, table
from starsift.settings import Settings
from starsift.sources.inputs import Inputs
from starsift.sources.scratch import materialize
from starsift.sources.store import Layout, TableStore, is_clustered_by, sortable_splits

_REVIEW_ORDER = (*PRODUCT_KEY, "asin")
REVIEW_LAYOUT = Layout(
    partition_by=("review_month",), cluster_by=_REVIEW_ORDER, rebalance=True
)
PRODUCT_LAYOUT = Layout(cluster_by=tuple(PRODUCT_KEY))
# No rebalance needed: scopes are filtered from the stored wide fact table, which already has one month per file.
_SCOPE_LAYOUT = Layout(partition_by=("review_month",), cluster_by=_REVIEW_ORDER)
# The fact table's denormalised product attributes compress well on disk but expand to full size during a sort.
_FACT_SPLIT_SHARE = 0.5

SCOPE_TABLES = tuple(f"{scope}_scope" for scope in scopes.SCOPES)
# Tables containing review text, in lineage order up to the wide fact table.
_REVIEW_LAYERS = (
    "core_reviews",
    "filtered_reviews",
    "review_base",
    "review_product_base",
)


class WarehousePlan(Tables):
    """Builds the warehouse tables from ``raw_reviews``, ``raw_products`` and ``category_policy``.

    Each table is documented on the operator that builds it.
    """

    layouts = {
        **dict.fromkeys(
            ["core_reviews", "review_base", "review_product_base"], REVIEW_LAYOUT
        ),
        **dict.fromkeys(
            ["core_products", "filtered_products", "product_base"], PRODUCT_LAYOUT
        ),
        **dict.fromkeys(SCOPE_TABLES, _SCOPE_LAYOUT),
    }
    # Most reviews belong to all four scopes, so the scopes share data files. The wide fact table shares them too when
    # saved in the same call. This produces smaller files, which is worthwhile if the table is rarely read again.
    subsets = {
        "review_product_base": "true",
        **{
            f"{scope}_scope": scopes.scope_condition(scope)
            for scope in ("text", "price", "content", "general")
        },
    }
    wholes = ("review_product_base", "general_scope")

    def __init__(
        self,
        inputs: Inputs,
        settings: Settings = Settings(),
        category: str | None = None,
    ) -> None:
        super().__init__(inputs, settings)
        self.limits = settings.warehouse
        self.category = category
        self._together: tuple[str, ...] = ()
        self._kept_together: set[str] = set()

    def restricted_to(self, category: str) -> WarehousePlan:
        """Return a copy of this plan filtered to one category. No table has cross-category dependencies."""
        category_plan = WarehousePlan(self.inputs, self.settings, category)
        category_plan.stored.update(self.stored)
        return category_plan

    @property
    def basis(self) -> str:
        """Return a fingerprint of the inputs, stored table versions, warehouse settings and category."""
        listing = self.inputs.listing("raw_reviews", "raw_products", "category_policy")
        return fingerprint_sources(
            listing, self.stored_versions(), self.limits, self.category
        )

    def read_stored(self, name: str) -> DataFrame:
        return self._in_category(super().read_stored(name))

    def save(self, store: TableStore, *names: str, **facts: str) -> None:
        """Save the tables, skipping the per-layer rebalance if the source reviews are already clustered by month."""
        if set(names).isdisjoint(_REVIEW_LAYERS + SCOPE_TABLES):
            super().save(store, *names, **facts)
            return
        partition_cols = REVIEW_LAYOUT.partition_by
        sources = [self._source(name) for name in names if name in _REVIEW_LAYERS]
        with sortable_splits(self.spark, 1.0 if sources else _FACT_SPLIT_SHARE):
            unchecked_dfs = [
                getattr(self, source)
                for source in sources
                if source not in self._kept_together
            ]
            self._together = (
                partition_cols
                if sources
                and all(is_clustered_by(df, partition_cols) for df in unchecked_dfs)
                else ()
            )
            try:
                super().save(store, *names, **facts)
                if self._together:
                    # The policy filter may leave few reviews in a month, so its output needs a new clustering check.
                    self._kept_together |= set(names) - {"filtered_reviews"}
            finally:
                self._together = ()

    def layout(self, name: str) -> Layout:
        layout = super().layout(name)
        return (
            dataclasses.replace(layout, rebalance=False) if self._together else layout
        )

    def _source(self, layer: str) -> str:
        """Return the name of the nearest stored layer upstream of ``layer``, defaulting to ``core_reviews``."""
        stored_layers = [
            name
            for name in _REVIEW_LAYERS[: _REVIEW_LAYERS.index(layer)]
            if name in self.stored
        ]
        return stored_layers[-1] if stored_layers else "core_reviews"

    def _in_category(self, df: DataFrame) -> DataFrame:
        return (
            df
            if self.category is None
            else df.filter(col("category_name") == self.category)
        )

    # Core tables and the category policy

    @table
    def core_reviews(self) -> DataFrame:
        return core.standardise_reviews(self._in_category(self.inputs["raw_reviews"]))

    @table
    def core_products(self) -> DataFrame:
        return core.winning_products(
            core.standardise_products(self._in_category(self.inputs["raw_products"]))
        )

    @table
    def filtered_products(self) -> DataFrame:
        return policy.filter_products_by_policy(
            self.core_products, self.inputs["category_policy"]
        )

    @table
    def filtered_reviews(self) -> DataFrame:
        return policy.filter_reviews_by_products(
            self.core_reviews, self.filtered_products, self._together
        )

    @table
    def policy_filter_audit(self) -> DataFrame:
        return policy.policy_filter_audit(
            self.core_products,
            self.filtered_products,
            self.core_reviews,
            self.filtered_reviews,
            self._partials,
        )

    @table
    def review_match_profile(self) -> DataFrame:
        return policy.review_match_profile(
            self.core_reviews,
            self.core_products,
            self.filtered_products,
            self._partials,
        )

    # Data profiles. When computing several, call ``reused("profile_partials")`` first to share the partial aggregates.

    @table
    def profile_partials(self) -> DataFrame:
        return profiles.compute_partial_aggregates(self.core_reviews, self.limits)

    @property
    def _partials(self) -> DataFrame | None:
        return self.if_reused("profile_partials")

    @table
    def review_overview_profile(self) -> DataFrame:
        return profiles.profile_review_overview(
            self.core_reviews, self.filtered_products, self._partials
        )

    @table
    def rating_distribution(self) -> DataFrame:
        return profiles.rating_distribution(self.core_reviews, self.filtered_products)

    @table
    def review_text_profile(self) -> DataFrame:
        return profiles.review_text(
            self.core_reviews, self.filtered_products, self._partials
        )

    @table
    def review_value_profile(self) -> DataFrame:
        return profiles.profile_review_values(
            self.core_reviews, self.filtered_products, self.limits, self._partials
        )

    @table
    def duplicate_review_profile(self) -> DataFrame:
        return profiles.profile_duplicate_reviews(
            self.core_reviews, self.filtered_products, self.repeats, self._partials
        )

    @table
    def product_quality_profile(self) -> DataFrame:
        return profiles.profile_product_quality(self.filtered_products, self.limits)

    @table
    def usable_metadata_profile(self) -> DataFrame:
        return profiles.profile_usable_metadata(self.product_quality_profile)

    @table
    def price_distribution(self) -> DataFrame:
        return profiles.price_distribution(self.filtered_products)

    # Base tables and analysis scopes

    @cached_property
    def repeats(self) -> DuplicateBloomFilter:
        """Return a Bloom filter of candidate duplicates in the core reviews."""
        return DuplicateBloomFilter(self.core_reviews)

    def _filtered_repeats(self) -> DuplicateBloomFilter:
        """Return a duplicate Bloom filter for the stored filtered reviews, reusing their source's if it is cached."""
        is_same_store = (
            self.stored.get("core_reviews") == self.stored["filtered_reviews"]
        )
        if (
            is_same_store
            and "repeats" in vars(self)
            and self.repeats.reviews is self.core_reviews
        ):
            return self.repeats
        return DuplicateBloomFilter(self.filtered_reviews)

    @table
    def review_base(self) -> DataFrame:
        if "filtered_reviews" in self.stored:
            return base.review_base(
                self.filtered_reviews,
                self._filtered_repeats(),
                self.limits,
                self._together,
            )
        self.prepare("filtered_reviews", "repeats")
        return base.review_base(
            self.filtered_reviews, self.repeats, self.limits, self._together
        )

    @table
    def clean_products(self) -> DataFrame:
        if "product_base" in self.stored:
            return self.product_base
        return base.clean_products(self.filtered_products)

    @table
    def product_base(self) -> DataFrame:
        return base.product_base(self.clean_products)

    @table
    def review_product_base(self) -> DataFrame:
        if "review_base" in self.stored:
            return base.review_product_base(
                self.review_base, self.product_base, self._together
            )
        # The product join also applies the category policy, so no separate filtering join is needed.
        reviews = base.review_base(
            self.core_reviews, self.repeats, self.limits, self._together
        )
        return base.review_product_base(
            reviews, self.product_base, self._together, self.core_reviews
        )

    @table
    def review_base_check(self) -> DataFrame:
        return base.check_review_base(self.review_base)

    @table
    def product_base_check(self) -> DataFrame:
        return base.product_base_check(self.product_base)

    @table
    def review_product_base_check(self) -> DataFrame:
        return base.check_review_product_base(self.review_product_base)

    @table
    def general_scope(self) -> DataFrame:
        return scopes.filter_by_scope(self.review_product_base, "general")

    @table
    def text_scope(self) -> DataFrame:
        return scopes.filter_by_scope(self.review_product_base, "text")

    @table
    def price_scope(self) -> DataFrame:
        return scopes.filter_by_scope(self.review_product_base, "price")

    @table
    def content_scope(self) -> DataFrame:
        return scopes.filter_by_scope(self.review_product_base, "content")

    # Review aggregates: the last tables to read review-level data

    @table
    def distinct_reviews(self) -> DataFrame:
        """Return deduplicated reviews. May include products excluded by the policy, which aggregation drops later."""
        if "review_product_base" in self.stored:
            return base.get_primary_records(self.review_product_base)
        return base.distinct_reviews(self.core_reviews, self.repeats, self.limits)

    def keep_distinct_reviews(self) -> None:
        """Clean and deduplicate reviews once for downstream reuse, unless the fact table is already stored."""
        if "review_product_base" not in self.stored:
            self.reused("distinct_reviews", by_column=True)

    def distinct_reviews_of(self, products: DataFrame) -> DataFrame:
        """Return deduplicated reviews joined to ``products`` from one category, without processing other reviews."""
        if (
            "review_product_base" in self.stored
            or self.if_reused("distinct_reviews") is not None
        ):
            return join_skewed(self.distinct_reviews, products, ["parent_asin"])
        reviews = join_skewed(self.core_reviews, products, ["parent_asin"])
        return base.distinct_reviews(
            reviews, self.repeats, self.limits, products.drop("parent_asin").columns
        )

    @table
    def product_tallies(self) -> DataFrame:
        return tallies.aggregate_review_counters(
            self.distinct_reviews, self.clean_products, self.limits
        )

    @table
    def standing_tallies(self) -> DataFrame:
        """Return the ``product_tallies`` counters needed for peer comparison. Text is cleaned only to deduplicate."""
        if "product_tallies" in self.stored:
            return self.product_tallies
        reviews = self.distinct_reviews
        return materialize(
            tallies.aggregate_review_counters(
                reviews,
                self.clean_products,
                self.limits,
                names=tallies.PEER_COMPARISON_COUNTERS,
            )
        )

    @table
    def monthly_tallies(self) -> DataFrame:
        return self._category_tallies(["review_month"])

    @table
    def rating_tallies(self) -> DataFrame:
        return self._category_tallies(["verified_purchase", "rating"])

    @table
    def fact_tallies(self) -> DataFrame:
        """Pre-aggregate the wide fact table in a single pass for both the monthly and rating rollups."""
        reviews = base.get_primary_records(
            self.review_product_base, tallies.COUNTED_FLAGS
        )
        return tallies.aggregate_review_counters(
            reviews, None, self.limits, ["review_month", "verified_purchase", "rating"]
        )

    def _category_tallies(self, by: list[str]) -> DataFrame:
        if "review_product_base" in self.stored:
            return tallies.roll_up(self.reused("fact_tallies"), by)
        product_aggregates = tallies.aggregate_review_counters(
            self.distinct_reviews, self.clean_products, self.limits, by
        )
        return tallies.roll_up(product_aggregates, by)

    # Governance

    @table
    def analysis_scopes(self) -> DataFrame:
        return scopes.compute_scope_sizes(self.product_tallies)

    @table
    def scope_exclusion_summary(self) -> DataFrame:
        return scopes.summarise_exclusions(self.product_tallies)

    @table
    def scope_exclusions(self) -> DataFrame:
        return scopes.unpivot_exclusion_reasons(self.scope_exclusion_summary)

    @table
    def category_coverage(self) -> DataFrame:
        return scopes.category_coverage(self.monthly_tallies, self.limits)

    @table
    def content_coverage(self) -> DataFrame:
        return scopes.compute_scope_coverage(
            self.reused("product_tallies"), "content", self.limits
        )

    @table
    def use_case_readiness(self) -> DataFrame:
        return scopes.use_case_readiness(self.category_coverage, self.limits)

    @table
    def metadata_readiness_counts(self) -> DataFrame:
        return scopes.summarise_metadata_checks(
            self.reused("product_tallies"), self.clean_products
        )

    @table
    def metadata_readiness(self) -> DataFrame:
        return scopes.metadata_readiness(
            self.metadata_readiness_counts, self.content_coverage
        )

    # Category behaviour

    @table
    def category_overview(self) -> DataFrame:
        return behavior.category_overview(
            self.reused("monthly_tallies"), self.category_coverage
        )

    @table
    def monthly_category_signals(self) -> DataFrame:
        return behavior.compute_monthly_signals(self.monthly_tallies, self.limits)

    @table
    def category_trends(self) -> DataFrame:
        return behavior.category_trends(self.monthly_category_signals, self.limits)

    @table
    def trend_evidence_counts(self) -> DataFrame:
        return behavior.trend_evidence_counts(self.category_trends)

    @table
    def verified_rating_behavior(self) -> DataFrame:
        return behavior.verified_rating_behavior(self.rating_tallies)

    @table
    def review_trust_summary(self) -> DataFrame:
        return behavior.review_trust_summary(self.reused("rating_tallies"), self.limits)

    # Price bands

    @table
    def product_standing(self) -> DataFrame:
        return standing.product_standing(self.reused("product_tallies"), self.limits)

    @table
    def bands_and_priorities(self) -> DataFrame:
        """Return ``product_standing`` for consumers that only need the price band and priority metrics."""
        if "product_standing" in self.stored:
            return self.product_standing
        return standing.product_standing(self.standing_tallies, self.limits)

    @table
    def product_price_bands(self) -> DataFrame:
        return pricing.product_price_bands(self.product_standing)

    @table
    def price_band_behavior(self) -> DataFrame:
        coverage = scopes.compute_scope_coverage(
            self.reused("product_tallies"), "price", self.limits
        )
        return pricing.price_band_behavior(self.product_standing, coverage, self.limits)

    # Product risk

    @table
    def product_risk_signals(self) -> DataFrame:
        return product_risk.compute_risk_signals(
            self.reused("product_tallies"), self.limits
        )

    @table
    def most_reviewed_products(self) -> DataFrame:
        return product_risk.most_reviewed_products(
            self.product_risk_signals, self.limits
        )

    @table
    def product_risk_ranking(self) -> DataFrame:
        return product_risk.rank_products_by_risk(
            self.product_risk_signals, self.limits
        )

    @table
    def approx_category_cutoffs(self) -> DataFrame:
        return standing.compute_approximate_cutoffs(
            self.reused("product_tallies"), self.limits
        )

    @table
    def product_issue_priority(self) -> DataFrame:
        return product_risk.assign_issue_priority(
            self.product_standing, self.content_coverage, self.limits
        )

    @table
    def product_priority_basis(self) -> DataFrame:
        return product_risk.explain_issue_priority(self.product_standing)

    @table
    def product_issue_actions(self) -> DataFrame:
        return product_risk.rank_issue_actions(
            self.reused("product_issue_priority"), self.content_coverage
        )

    @table
    def top_issue_actions(self) -> DataFrame:
        return product_risk.get_top_actions(self.product_issue_actions, self.limits)

    # Product page content

    @table
    def content_assessment(self) -> DataFrame:
        return content_gaps.assess_content(
            self.reused("product_tallies"), self.metadata_readiness, self.limits
        )

    @table
    def product_content_gaps(self) -> DataFrame:
        return content_gaps.select_content_gaps(self.content_assessment)

    @table
    def product_content_basis(self) -> DataFrame:
        return content_gaps.explain_content_priority(self.content_assessment)

    @table
    def content_gap_counts(self) -> DataFrame:
        return content_gaps.content_gap_counts(self.product_content_gaps)

    @table
    def content_caution_products(self) -> DataFrame:
        return content_gaps.get_caution_products(self.product_content_gaps, self.limits)

    @table
    def product_content_actions(self) -> DataFrame:
        return content_gaps.rank_content_actions(self.reused("content_assessment"))

    @table
    def top_content_actions(self) -> DataFrame:
        return product_risk.get_top_actions(self.product_content_actions, self.limits)

    # Dashboard tables: results with sufficient supporting evidence

    @table
    def reporting_category_overview(self) -> DataFrame:
        return self.category_overview

    @table
    def reporting_category_price_behavior(self) -> DataFrame:
        return self.price_band_behavior.filter(
            col("price_interpretation_strength") != scopes.LIMITED
        )

    @table
    def reporting_category_review_trust(self) -> DataFrame:
        return self.review_trust_summary.filter(
            col("segment_evidence_level") != scopes.LIMITED
        )

    @table
    def reporting_product_issue_actions(self) -> DataFrame:
        return self.product_issue_actions

    @table
    def reporting_product_content_actions(self) -> DataFrame:
        return self.product_content_actions

    @table
    def reporting_category_metadata(self) -> DataFrame:
        return self.metadata_readiness

    @table
    def reporting_category_trends(self) -> DataFrame:
        return self.category_trends.filter(col("trend_evidence_level") != "Low")
