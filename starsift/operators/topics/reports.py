"""Reports on topic assignments: topic sizes, cohort comparisons, and distribution by price band and priority."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr, when

from starsift.domain import COHORTS, PREMIUM_BANDS, SEGMENT_KEY
from starsift.functions.columns import first_matching_label, lift, alias_columns
from starsift.operators.ordering import top_n_per_group
from starsift.operators.percentiles import compute_medians
from starsift.settings import TopicSettings

_COHORT_TOPIC_KEY = ["sentiment_cohort", "topic_id"]


def _per_cohort_aggs(templates: Mapping[str, str]) -> list[Column]:
    """Build a ``<name>_<cohort>`` column for each SQL template and cohort.

    ``{member}`` expands to the cohort's filter predicate and ``{cohort}`` to its lowercase name.
    """
    return alias_columns(
        {
            f"{name}_{cohort.lower()}": template.format(
                member=f"sentiment_cohort = '{cohort}'", cohort=cohort.lower()
            )
            for name, template in templates.items()
            for cohort in COHORTS
        }
    )


def _share(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0)"


def _cohort_lift(metric: str) -> Column:
    return lift(f"{metric}_dissatisfaction", f"{metric}_satisfaction")


_VOLUME_AGG_TEMPLATES = {
    "document_count": "count_if({member})",
    "sampled_reviews": "sum(if({member}, sampled_review_count, 0))",
}


def topic_assignments(assignments: DataFrame) -> DataFrame:
    """Select each document's segment, topic weights and dominant topic."""
    return assignments.selectExpr(
        "document_id",
        *SEGMENT_KEY,
        "sampled_review_count",
        "clipping_applied",
        "topic_weights",
        "topic_id",
        "topic_strength",
        "topic_margin",
        "is_core",
    )


def compute_topic_sizes(assignments: DataFrame, settings: TopicSettings) -> DataFrame:
    """Compute size, assignment confidence and clipping bias per cohort and topic."""
    aggs = {
        "document_count": "count(*)",
        "sampled_reviews": "sum(sampled_review_count)",
        "average_topic_strength": "avg(topic_strength)",
        "average_topic_margin": "avg(topic_margin)",
        "low_margin_ratio": f"count_if(topic_margin < {settings.low_margin}) / count(*)",
        "core_ratio": "count_if(is_core) / count(*)",
        "clipped_ratio": "count_if(clipping_applied) / count(*)",
        "average_rating": "avg(average_rating)",
        "average_helpful_vote": "avg(average_helpful_vote)",
    }
    return assignments.groupBy(*_COHORT_TOPIC_KEY).agg(*alias_columns(aggs))


def topic_summary(assignments: DataFrame, settings: TopicSettings) -> DataFrame:
    """Return the output of ``compute_topic_sizes`` with the exact median topic strength and margin."""
    medians = broadcast(
        compute_medians(
            assignments, _COHORT_TOPIC_KEY, ["topic_strength", "topic_margin"]
        )
    )
    return (
        compute_topic_sizes(assignments, settings)
        .join(medians, _COHORT_TOPIC_KEY)
        .selectExpr(
            *_COHORT_TOPIC_KEY,
            "document_count",
            "sampled_reviews",
            *[
                f"{stat}_topic_{measure}"
                for measure in ("strength", "margin")
                for stat in ("average", "median")
            ],
            "low_margin_ratio",
            "core_ratio",
            "clipped_ratio",
            "average_rating",
            "average_helpful_vote",
        )
    )


def compute_clipping_bias(assignments: DataFrame) -> DataFrame:
    """Compare clipped and unclipped documents per cohort and topic to show whether clipping biases a topic."""
    aggs = {
        "document_count": "count(*)",
        "sampled_reviews": "sum(sampled_review_count)",
        "average_topic_strength": "avg(topic_strength)",
    }
    topic_total = "sum(document_count) OVER (PARTITION BY sentiment_cohort, topic_id)"
    return (
        assignments.groupBy(*_COHORT_TOPIC_KEY, "clipping_applied")
        .agg(*alias_columns(aggs))
        .selectExpr(
            "*", f"document_count / {topic_total} AS document_share_within_topic"
        )
    )


def representative_documents(
    assignments: DataFrame, tokenised: DataFrame, settings: TopicSettings
) -> DataFrame:
    """Return the top documents by topic strength per cohort and topic, with a text preview for manual review."""
    order_by = [desc("topic_strength"), "document_id"]
    top_docs = top_n_per_group(
        assignments,
        _COHORT_TOPIC_KEY,
        order_by,
        settings.representative_count,
        "document_rank",
    )
    return (
        tokenised.select("document_id", "tokens")
        .join(broadcast(top_docs), "document_id")
        .selectExpr(
            "document_id",
            *_COHORT_TOPIC_KEY,
            "document_rank",
            "topic_strength",
            "price_band",
            "issue_priority_level",
            "sampled_review_count",
            "product_display_name",
            f"left(array_join(tokens, ' '), {settings.preview_length}) AS text_preview",
        )
    )


def compute_cohort_lift(assignments: DataFrame) -> DataFrame:
    """Compute each topic's share of each cohort's documents, reviews and topic weight, and the lift between cohorts.

    Documents are exploded to one row per topic, so cohort totals are available within each topic's group.
    """
    # Weight arrays are never empty. A non-outer explode would add a non-empty filter that evaluates the UDF again.
    exploded_weights = assignments.selectExpr(
        "sentiment_cohort",
        "sampled_review_count AS reviews",
        "topic_id AS strongest",
        "aggregate(topic_weights, 0D, (total, weight) -> total + weight) AS all_weights",
        "topic_weights",
    ).selectExpr("*", "posexplode_outer(topic_weights) AS (topic_id, weight)")
    is_assigned = "{member} AND strongest = topic_id"
    templates = {
        "document_count": f"count_if({is_assigned})",
        "document_share": _share(f"count_if({is_assigned})", "count_if({member})"),
        "review_share": _share(
            f"sum(if({is_assigned}, reviews, 0))", "sum(if({member}, reviews, 0))"
        ),
        "weight_share": _share(
            "sum(if({member}, weight, 0))", "sum(if({member}, all_weights, 0))"
        ),
    }
    has_both_cohorts = expr(
        "document_count_dissatisfaction > 0 AND document_count_satisfaction > 0"
    )
    lift_metrics = {
        "document_share_lift": when(has_both_cohorts, _cohort_lift("document_share")),
        "review_share_lift": when(has_both_cohorts, _cohort_lift("review_share")),
        "weight_share_lift": _cohort_lift("weight_share"),
        "document_share_gap": "document_share_dissatisfaction - document_share_satisfaction",
        "weight_share_gap": "weight_share_dissatisfaction - weight_share_satisfaction",
    }
    return (
        exploded_weights.groupBy("topic_id")
        .agg(*_per_cohort_aggs(templates))
        .select("*", *alias_columns(lift_metrics))
    )


def topic_segments(assignments: DataFrame, settings: TopicSettings) -> DataFrame:
    """Aggregate both cohorts by topic, price band and priority, and flag whether both are large enough to report."""
    templates = {
        **_VOLUME_AGG_TEMPLATES,
        "average_topic_strength": "avg(topic_strength) FILTER (WHERE {member})",
    }
    is_eligible = (
        f"least(document_count_dissatisfaction, document_count_satisfaction) >= {settings.segment_documents} AND "
        f"least(sampled_reviews_dissatisfaction, sampled_reviews_satisfaction) >= {settings.segment_reviews}"
    )
    return (
        assignments.groupBy("topic_id", "price_band", "issue_priority_level")
        .agg(*_per_cohort_aggs(templates))
        .selectExpr("*", f"{is_eligible} AS is_segment_reporting_eligible")
    )


def topic_breadth(segments: DataFrame, settings: TopicSettings) -> DataFrame:
    """Classify each topic by how concentrated its dissatisfaction documents are across segments."""
    count_column = "document_count_dissatisfaction"
    concentration_aggs = {
        "covered_segment_count": "count_if(share > 0)",
        "segment_count_above_05_share": "count_if(share >= 0.05)",
        "segment_count_above_10_share": "count_if(share >= 0.10)",
        "max_segment_share": "max(share)",
        # Sum whole numbers and divide once so that rounding error cannot push the HHI across a threshold.
        "concentration_hhi": f"sum(pow({count_column}, 2)) / pow(sum({count_column}), 2)",
    }
    breadth_conditions = {
        "Concentrated": f"{concentration_aggs['concentration_hhi']} >= {settings.concentrated_hhi}",
        "Broad": f"{concentration_aggs['segment_count_above_05_share']} >= {settings.broad_segment_count}",
    }
    summary_aggs = {
        "breadth_type": first_matching_label(breadth_conditions, "Moderate"),
        "eligible_segment_ratio": "count_if(is_segment_reporting_eligible) / count(*)",
    }
    return (
        segments.selectExpr(
            "*",
            f"try_divide({count_column}, sum({count_column}) OVER (PARTITION BY topic_id)) AS share",
        )
        .filter("share IS NOT NULL")
        .groupBy("topic_id")
        .agg(*alias_columns(concentration_aggs | summary_aggs))
    )


def topic_exposure(assignments: DataFrame) -> DataFrame:
    """Compute each cohort's distribution by price band, priority and premium status within each topic."""
    premium_label = first_matching_label(
        {"Premium": col("price_band").isin(*PREMIUM_BANDS)}, "Non-premium"
    )
    dimensions = ["price_band", "issue_priority_level", "premium"]
    count_template = "document_count_{cohort}"
    share_template = _share(
        count_template, f"sum({count_template}) OVER (PARTITION BY topic_id, dimension)"
    )
    return (
        assignments.withColumn("premium", premium_label)
        .unpivot(
            [*_COHORT_TOPIC_KEY, "sampled_review_count"],
            dimensions,
            "dimension",
            "segment",
        )
        .groupBy("topic_id", "dimension", "segment")
        .agg(*_per_cohort_aggs(_VOLUME_AGG_TEMPLATES))
        .select("*", *_per_cohort_aggs({"share": share_template}))
        .withColumn("share_lift", _cohort_lift("share"))
    )


def model_summary(
    documents: DataFrame, cohort_lift: DataFrame, text_view: str, vocabulary_size: int
) -> DataFrame:
    """Return a one-row summary of a text view's model: document counts, model size, and maximum and median lift."""
    cohort_sizes = dict(documents.groupBy("sentiment_cohort").count().collect())
    return cohort_lift.selectExpr(
        f"'{text_view}' AS text_view",
        *[
            f"{cohort_sizes.get(cohort, 0)}L AS {cohort.lower()}_document_count"
            for cohort in COHORTS
        ],
        f"{vocabulary_size} AS vocabulary_size",
        "int(count(*)) AS topic_count",
        "max(document_share_lift) AS top_signal_lift",
        "median(document_share_lift) AS median_signal_lift",
    )
