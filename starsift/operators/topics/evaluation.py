"""Evaluate topics that have documents in the dissatisfaction cohort. All inputs have only a few rows per topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit

from starsift.domain import DISSATISFACTION, PRIORITY_REVIEW
from starsift.functions.columns import (
    first_matching_label,
    level,
    alias_columns,
    label_position,
)
from starsift.settings import LevelThresholds, TopicSettings

# Levels are ordered from best to worst.
_SIGNAL_LEVELS = ("Strong", "Moderate", "Weak")
_CONFIDENCE_LEVELS = ("High", "Moderate", "Watch")
_BREADTH_LEVELS = ("Broad", "Moderate", "Concentrated")

_REMEDY_FAMILY = "family_remedy"
_DELIVERY_FAMILY = "family_delivery"


def join_topic_metrics(topic_sizes: DataFrame, *reports: DataFrame) -> DataFrame:
    """Left-join the dissatisfaction rows of ``compute_topic_sizes`` to reports that have one row per topic."""
    metrics = topic_sizes.filter(col("sentiment_cohort") == DISSATISFACTION).drop(
        "sentiment_cohort"
    )
    for report in reports:
        metrics = metrics.join(broadcast(report), "topic_id", "left")
    return metrics


def compute_exposure_metrics(exposure: DataFrame, settings: TopicSettings) -> DataFrame:
    """Return each topic's premium and priority product shares by cohort, and classify its exposure by lift."""
    segment_filters = {
        "premium": "dimension = 'premium' AND segment = 'Premium'",
        "priority": f"dimension = 'issue_priority_level' AND segment = '{PRIORITY_REVIEW}'",
    }
    aggs = {
        f"{segment}_{metric}": f"max({metric}) FILTER (WHERE {condition})"
        for segment, condition in segment_filters.items()
        for metric in ("share_dissatisfaction", "share_satisfaction", "share_lift")
    }

    def classify_exposure(lift_col: str, high_label: str, low_label: str) -> Column:
        rules = {
            high_label: f"{lift_col} >= {settings.tilted_towards_lift}",
            low_label: f"{lift_col} <= {settings.tilted_away_lift}",
        }
        return first_matching_label(rules, "Balanced")

    exposure_columns = {
        "premium_exposure_type": classify_exposure(
            "premium_share_lift", "Premium-tilted", "Non-premium-tilted"
        ),
        "priority_exposure_type": classify_exposure(
            "priority_share_lift", "Priority-product-tilted", "Monitor-product-tilted"
        ),
    }
    return (
        exposure.groupBy("topic_id")
        .agg(*alias_columns(aggs))
        .withColumns(exposure_columns)
    )


def compute_family_metrics(families: DataFrame) -> DataFrame:
    """Return each topic's dominant phrase family and the cause share of its combined cause and remedy gap score."""
    cause_gap = f"sum(if(family_name IN ('{_REMEDY_FAMILY}', '{_DELIVERY_FAMILY}'), 0, gap_score))"
    remedy_gap = f"sum(if(family_name = '{_REMEDY_FAMILY}', gap_score, 0))"
    aggs = {
        "dominant_driver_family": "max(dominant_driver_family)",
        "largest_family_gap_share": "max(gap_share)",
        "root_cause_share": f"try_divide({cause_gap}, {cause_gap} + {remedy_gap})",
    }
    return families.groupBy("topic_id").agg(*alias_columns(aggs))


def _classify_by_thresholds(
    criteria: dict[str, LevelThresholds], labels: tuple[str, str, str]
) -> Column:
    """Return the highest of three labels for which every comparison (e.g. ``"core_ratio >="``) meets its threshold."""
    top, middle, bottom = labels
    rules = {
        top: " AND ".join(
            f"{comparison} {thresholds.top}"
            for comparison, thresholds in criteria.items()
        ),
        middle: " AND ".join(
            f"{comparison} {thresholds.middle}"
            for comparison, thresholds in criteria.items()
        ),
    }
    return first_matching_label(rules, bottom)


def _assignment_confidence(settings: TopicSettings) -> Column:
    criteria = {
        "average_topic_margin >=": settings.margin,
        "low_margin_ratio <=": settings.low_margin_ratio,
    }
    return _classify_by_thresholds(criteria, _CONFIDENCE_LEVELS)


def build_insight_table(metrics: DataFrame, settings: TopicSettings) -> DataFrame:
    """Add signal and confidence labels, level scores from 3 (best) to 1, and an overall rank to ``metrics``."""
    label_columns = {
        "signal_strength": level(
            "document_share_lift", settings.insight_lift, _SIGNAL_LEVELS
        ),
        "assignment_confidence": _assignment_confidence(settings),
    }
    score_columns = {
        "signal_strength_rank": label_position(_SIGNAL_LEVELS[::-1], "signal_strength"),
        "assignment_confidence_rank": label_position(
            _CONFIDENCE_LEVELS[::-1], "assignment_confidence"
        ),
        "breadth_rank": label_position(_BREADTH_LEVELS[::-1], "breadth_type"),
    }
    sort_keys = (
        "signal_strength_rank, eligible_segment_ratio, assignment_confidence_rank, "
        "document_share_lift, document_count, -topic_id"
    )
    return (
        metrics.withColumns(label_columns)
        .withColumns(score_columns)
        .selectExpr(
            f"sort_array(collect_list(struct({sort_keys}, struct(*) AS topic)), false).topic AS topics"
        )
        .selectExpr("posexplode(topics) AS (place, topic)")
        .selectExpr("topic.*", "place + 1 AS insight_rank")
    )


def evaluate_root_causes(metrics: DataFrame, settings: TopicSettings) -> DataFrame:
    """Classify topics to distinguish likely root causes of dissatisfaction from remedies such as refunds and returns."""
    signal_criteria = {
        "document_share_lift >=": settings.document_lift,
        "weight_share_lift >=": settings.weight_lift,
    }
    balance_rules = {
        "Root-cause heavy": f"root_cause_share >= {settings.root_cause_heavy_share}",
        "Remedy-heavy": f"root_cause_share <= {settings.remedy_heavy_share}",
    }
    label_columns = {
        "signal_strength": _classify_by_thresholds(signal_criteria, _SIGNAL_LEVELS),
        "assignment_confidence": _assignment_confidence(settings),
        "driver_balance_type": first_matching_label(balance_rules, "Mixed"),
    }
    is_candidate = (
        f"eligible_segment_ratio >= {settings.candidate_segment_ratio} "
        f"AND document_count >= {settings.candidate_documents} AND assignment_confidence != 'Watch'"
    )
    status_rules = {
        "Root-cause dominant candidate": "driver_balance_type = 'Root-cause heavy' AND signal_strength = 'Strong'",
        "Mixed candidate": "driver_balance_type = 'Mixed' AND signal_strength != 'Weak'",
        "Remedy-heavy candidate": "driver_balance_type = 'Remedy-heavy'",
    }
    status = first_matching_label(
        {
            label: f"{is_candidate} AND {condition}"
            for label, condition in status_rules.items()
        },
        "Watch / low-confidence candidate",
    )
    return metrics.select(
        "topic_id",
        "document_count",
        "average_topic_margin",
        "low_margin_ratio",
        "document_share_lift",
        "weight_share_lift",
        "eligible_segment_ratio",
        "root_cause_share",
        *alias_columns(label_columns),
    ).withColumn("driver_interpretation_status", status)


def build_verdict_report(insights: DataFrame, settings: TopicSettings) -> DataFrame:
    """Build a ranked report of each topic's verdict with its supporting terms, phrases, remedy share and exposure."""
    verdicts = evaluate_root_causes(insights, settings)
    verdicts = verdicts.select(
        "topic_id", "driver_interpretation_status", "driver_balance_type"
    )
    sort_keys = (
        "driver_interpretation_status, document_share_lift DESC, eligible_segment_ratio DESC, "
        "document_count_dissatisfaction DESC, topic_id"
    )
    return insights.join(broadcast(verdicts), "topic_id").selectExpr(
        "topic_id",
        f"row_number() OVER (ORDER BY {sort_keys}) AS report_order",
        "driver_interpretation_status",
        "top_terms",
        "top_phrases AS top_accepted_phrases",
        "document_count_dissatisfaction",
        "document_count_satisfaction",
        "document_share_lift",
        "weight_share_lift",
        "eligible_segment_ratio",
        "assignment_confidence",
        "breadth_type",
        "dominant_driver_family",
        "largest_family_gap_share AS dominant_driver_family_share",
        "root_cause_share",
        "1 - root_cause_share AS remedy_share",
        "driver_balance_type",
        "premium_share_lift",
        "priority_share_lift",
        "premium_exposure_type",
        "priority_exposure_type",
    )


def evaluate_cause_evidence(
    metrics: DataFrame, view: str, settings: TopicSettings
) -> DataFrame:
    """Return the signal strength, confidence, breadth and exposure of each topic in a cause view."""
    confidence_criteria = {
        "average_topic_margin >=": settings.margin,
        "core_ratio >=": settings.core_ratio,
    }
    return metrics.select(
        lit(view).alias("text_view"),
        "topic_id",
        "top_terms",
        "document_count",
        "average_topic_margin",
        "core_ratio",
        "document_share_lift",
        "eligible_segment_ratio",
        "premium_share_lift",
        "priority_share_lift",
        "breadth_type",
        level("document_share_lift", settings.document_lift, _SIGNAL_LEVELS).alias(
            "signal_strength"
        ),
        _classify_by_thresholds(confidence_criteria, _CONFIDENCE_LEVELS).alias(
            "confidence_level"
        ),
        "premium_exposure_type",
        "priority_exposure_type",
    )
