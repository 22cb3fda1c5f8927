"""Configurable analysis parameters and thresholds, grouped by pipeline layer."""

from __future__ import annotations

import dataclasses
import math
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from fractions import Fraction
from typing import Any, TypeVar

_Group = TypeVar("_Group")


@dataclass(frozen=True)
class LevelThresholds:
    """Thresholds for the top and middle levels of a three-level rating."""

    top: float
    middle: float


@dataclass(frozen=True)
class Quota:
    """A count that scales down for small inputs: the lesser of ``count`` and the input size divided by ``divisor``.

    A divisor of 0 disables scaling.
    """

    count: int
    divisor: int = 0

    def of(self, row_count: int) -> int:
        """Return the quota for an input of ``row_count`` rows, rounded up to an integer."""
        return (
            min(self.count, math.ceil(Fraction(row_count, self.divisor)))
            if self.divisor
            else self.count
        )


@dataclass(frozen=True)
class VocabularyLimits:
    """Vocabulary constraints: n-gram range (``shortest`` to ``longest``), document frequency and maximum size."""

    shortest: int
    longest: int
    min_documents: Quota
    max_document_percent: int
    max_terms: int


@dataclass(frozen=True)
class RiskWeights:
    """Weight of each signal in a product's risk score."""

    low_rating: float = 0.35
    one_star: float = 0.20
    helpful_votes: float = 0.15
    long_reviews: float = 0.15
    rating_shortfall: float = 0.15


@dataclass(frozen=True)
class WarehouseSettings:
    """Settings for data quality checks, evidence levels and product prioritisation."""

    # Categories for which ingestion expects both review and metadata landing files.
    categories: tuple[str, ...] = (
        "Home_and_Kitchen",
        "Beauty_and_Personal_Care",
        "Electronics",
        "Books",
        "Movies_and_TV",
    )
    # Review dates outside this range are reported as implausible. ``today`` defaults to the run date in UTC.
    today: date | None = None
    earliest_plausible_date: date = date(1995, 1, 1)
    high_price: float = 1000.0
    text_ready_length: int = 30
    long_review_length: int = 250

    # Thresholds on the fraction of a category's reviews usable for each type of analysis.
    general_coverage: LevelThresholds = LevelThresholds(0.98, 0.95)
    text_coverage: LevelThresholds = LevelThresholds(0.80, 0.65)
    price_coverage: LevelThresholds = LevelThresholds(0.70, 0.50)
    content_coverage: LevelThresholds = LevelThresholds(0.80, 0.50)

    # Minimum review counts for reliable metrics per month, verification segment or product.
    month_reviews: LevelThresholds = LevelThresholds(10_000, 1_000)
    sparse_month_reviews: int = 250
    trust_segment_reviews: LevelThresholds = LevelThresholds(100_000, 10_000)
    product_signal_reviews: int = 100
    product_peer_reviews: int = 250
    product_confident_reviews: int = 1_000
    product_very_high_reviews: int = 5_000

    confident_text_ready_ratio: float = 0.80
    rich_content_norm: float = 0.70
    risk_weights: RiskWeights = RiskWeights()
    product_list_size: int = 100
    action_list_size: int = 20


@dataclass(frozen=True)
class CorpusSettings:
    """Settings for review eligibility, document sampling, clipping and term counts."""

    category: str = "Electronics"
    min_review_length: int = 30
    min_review_tokens: int = 5
    min_review_alphabetic_tokens: int = 3
    min_group_reviews: int = 25
    reviews_per_document: int = 250

    # Per-cohort minimums for sampling a stratum, and the number of reviews to sample per cohort across all strata.
    stratum_groups: Quota = Quota(25, 10_000)
    stratum_capacity: Quota = Quota(50_000, 50)
    review_budget: Quota = Quota(2_000_000, 20)

    usable_document_length: int = 100
    usable_document_reviews: int = 25
    very_long_document_length: int = 100_000
    sample_size: int = 400
    sample_seed: int = 42

    # Documents over ``clip_above_reviews`` keep three blocks of ``clip_block_reviews`` reviews. 0 disables clipping.
    clip_above_reviews: int = 140
    clip_block_reviews: int = 40

    top_token_count: int = 100
    lift_min_documents: int = 10
    differential_dissatisfied_documents: int = 25
    differential_satisfied_documents: int = 5
    phrases: VocabularyLimits = VocabularyLimits(2, 3, Quota(20, 60), 20, 40_000)


@dataclass(frozen=True)
class TopicSettings:
    """Topic model hyperparameters and topic evaluation thresholds."""

    vocabulary: VocabularyLimits = VocabularyLimits(1, 2, Quota(25, 30), 35, 30_000)
    topic_count: int = 15
    swept_topic_counts: tuple[int, ...] = (10, 12, 15, 18)
    pilot_vocabulary: VocabularyLimits = VocabularyLimits(1, 2, Quota(15), 35, 20_000)
    pilot_topic_count: int = 12
    seed: int = 42
    max_iterations: int = 400
    # Convergence tolerance: stop when an iteration's relative gain in what the model explains falls below this.
    tolerance: float = 1e-4
    # Warn if a model explains less than this fraction of what the best unconstrained model of the same rank would.
    min_quality_ratio: float = 0.9

    top_term_count: int = 15
    representative_count: int = 5
    preview_length: int = 600
    core_strength: float = 0.06
    core_margin: float = 0.03
    low_margin: float = 0.015

    # Per-cohort minimums for reporting a segment, and thresholds for labelling a topic concentrated or broad.
    segment_documents: int = 25
    segment_reviews: int = 3_000
    concentrated_hhi: float = 0.25
    broad_segment_count: int = 6

    # Thresholds for selecting a topic's distinctive phrases.
    phrase_dissatisfied_documents: Quota = Quota(20, 60)
    phrase_documents: Quota = Quota(30, 40)
    phrase_gap: float = 0.015
    top_phrase_count: int = 12
    dominant_family_share: float = 0.40

    # Topic evaluation thresholds: signal, confidence, exposure, balance and candidate selection.
    document_lift: LevelThresholds = LevelThresholds(1.12, 1.05)
    weight_lift: LevelThresholds = LevelThresholds(1.08, 1.03)
    insight_lift: LevelThresholds = LevelThresholds(1.15, 1.08)
    margin: LevelThresholds = LevelThresholds(0.06, 0.04)
    low_margin_ratio: LevelThresholds = LevelThresholds(0.25, 0.35)
    core_ratio: LevelThresholds = LevelThresholds(0.60, 0.45)
    tilted_towards_lift: float = 1.08
    tilted_away_lift: float = 0.92
    root_cause_heavy_share: float = 0.60
    remedy_heavy_share: float = 0.40
    candidate_segment_ratio: float = 0.75
    candidate_documents: int = 800


@dataclass(frozen=True)
class IssueSettings:
    """Settings for issue classification, validation samples and dashboard labels."""

    min_matching_reviews: int = 2
    match_sample_size: int = 50
    miss_sample_size: int = 20
    sample_seed: int = 42
    top_dissatisfied_products: int = 10
    top_products: int = 20

    evidence_documents: LevelThresholds = LevelThresholds(1_000, 300)
    niche_documents: int = 100
    small_baseline_documents: int = 50
    separator_lift: LevelThresholds = LevelThresholds(8, 4)
    separator_ratio: float = 0.03
    broad_risk_ratio: float = 0.08


@dataclass(frozen=True)
class Settings:
    """Top-level configuration containing all settings groups."""

    warehouse: WarehouseSettings = WarehouseSettings()
    corpus: CorpusSettings = CorpusSettings()
    topics: TopicSettings = TopicSettings()
    issues: IssueSettings = IssueSettings()

    @classmethod
    def from_toml(cls, text: str) -> Settings:
        """Return the default settings, overridden by a TOML document with the same structure."""
        return cls().override(**tomllib.loads(text))

    def override(self, **overrides: Mapping[str, Any]) -> Settings:
        """Return a copy with the given overrides, e.g. ``override(corpus={"category": "Books"})``."""
        return _apply_overrides(self, overrides)


def _apply_overrides(group: _Group, overrides: Mapping[str, Any]) -> _Group:
    unknown_keys = set(overrides) - {field.name for field in dataclasses.fields(group)}
    if unknown_keys:
        raise ValueError(
            f"{type(group).__name__} has no setting named {', '.join(sorted(unknown_keys))}"
        )
    changes = dict(overrides)
    for name, value in overrides.items():
        if isinstance(value, Mapping):
            changes[name] = _apply_overrides(getattr(group, name), value)
        elif isinstance(value, list):
            changes[name] = tuple(value)
    return dataclasses.replace(group, **changes)
