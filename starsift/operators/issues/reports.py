"""Reports on classified documents: coverage, exposure by cohort and segment, co-occurrence and top products."""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, desc, explode, inline

from starsift.domain import (
    COHORTS,
    DISSATISFACTION,
    HIGHEST_PRIORITY,
    MONITOR,
    PRICE_BANDS,
    PRIORITY_REVIEW,
)
from starsift.functions.columns import (
    nested_literal,
    first_matching_label,
    label_by_threshold,
    lift,
    alias_columns,
    label_position,
    safe_divide,
)
from starsift.operators.issues.rules import IssueRules
from starsift.operators.ordering import top_n_per_group
from starsift.settings import IssueSettings

_COHORT_FILTERS = {
    cohort.lower(): f"sentiment_cohort = '{cohort}'" for cohort in COHORTS
}
_PRIORITY_FILTERS = {
    "monitor": f"issue_priority_level = '{MONITOR}'",
    "priority_review": f"issue_priority_level = '{PRIORITY_REVIEW}'",
    "highest_priority": f"issue_priority_level = '{HIGHEST_PRIORITY}'",
}


def bucket_dictionary(issue_buckets: DataFrame) -> DataFrame:
    """Return a lookup table of each bucket's display order, label and dashboard description."""
    return issue_buckets.select(
        "bucket_name", "bucket_order", "business_label", "dashboard_description"
    )


def with_bucket_labels(df: DataFrame, bucket_lookup: DataFrame) -> DataFrame:
    """Add the display order and label for each bucket column in ``df``, unless already present."""
    label_cols_by_key = {
        "bucket_name": ("bucket_order", "business_label"),
        "bucket_a": ("bucket_a_order", "bucket_a_label"),
        "bucket_b": ("bucket_b_order", "bucket_b_label"),
    }
    for key, (order_col, label_col) in label_cols_by_key.items():
        missing = [name for name in (order_col, label_col) if name not in df.columns]
        if key in df.columns and missing:
            labels = bucket_lookup.select(
                "bucket_name", "bucket_order", "business_label"
            ).toDF(key, order_col, label_col)
            df = df.join(labels.select(key, *missing), key, "left").select(
                *df.columns, *missing
            )
    return df


def issue_coverage(documents: DataFrame, settings: IssueSettings) -> DataFrame:
    """Compute classification coverage per cohort, including documents excluded for having too few matching reviews."""
    has_too_few_reviews = f"rule_review_count < {settings.min_matching_reviews}"
    conditions = {
        "any_bucket": "has_any_bucket",
        "multi_bucket": "has_multiple_buckets",
        "unclassified": "NOT has_any_bucket",
        "any_review_match": "matched_review_count > 0",
        "review_match_but_no_bucket": "matched_review_count > 0 AND NOT has_any_bucket",
        "below_two_review": has_too_few_reviews,
        "lost_short_matched": f"{has_too_few_reviews} AND matched_review_count > 0",
    }
    counts = {
        f"{name}_count": f"count_if({condition})"
        for name, condition in conditions.items()
    }
    ratios = {
        f"{name}_ratio": f"count_if({conditions[name]}) / count(*)"
        for name in (
            "any_bucket",
            "multi_bucket",
            "unclassified",
            "review_match_but_no_bucket",
        )
    }
    return documents.groupBy("sentiment_cohort").agg(
        *alias_columns({"document_count": "count(*)", **counts, **ratios})
    )


def threshold_sensitivity(counts: DataFrame) -> DataFrame:
    """Count the documents per bucket that would qualify at a threshold of one, two or three matching reviews."""
    measures = {
        **{
            f"pairs_threshold_{threshold}": f"count_if(matched_review_count >= {threshold})"
            for threshold in (1, 2, 3)
        },
        "lost_pairs_from_threshold_2": "count_if(matched_review_count = 1)",
        "lost_pair_ratio_from_threshold_2": "count_if(matched_review_count = 1) / count(*)",
    }
    return counts.groupBy("bucket_name").agg(*alias_columns(measures))


def _compute_bucket_exposure(
    documents: DataFrame,
    rules: IssueRules,
    by: Sequence[str],
    group_filters: Mapping[str, str],
) -> DataFrame:
    """Compute the count and share of each comparison group's documents in each bucket, grouped by ``by``."""
    measures = {}
    for group, is_member in group_filters.items():
        exposed_count = (
            f"count_if({is_member} AND array_contains(bucket_names, bucket_name))"
        )
        measures[f"{group}_document_count"] = exposed_count
        measures[f"{group}_exposure_ratio"] = safe_divide(
            exposed_count, f"count_if({is_member})"
        )
    exploded_buckets = explode(nested_literal(rules.names, "array<string>"))
    return (
        documents.withColumn("bucket_name", exploded_buckets)
        .groupBy(*by, "bucket_name")
        .agg(*alias_columns(measures))
    )


def bucket_overview(
    documents: DataFrame,
    rules: IssueRules,
    bucket_lookup: DataFrame,
    settings: IssueSettings,
) -> DataFrame:
    """Report each bucket's exposure in both cohorts, with its signal type, evidence level and caveats."""
    exposure_metrics = {
        **{
            f"{cohort}_document_count": f"coalesce({cohort}_document_count, 0)"
            for cohort in _COHORT_FILTERS
        },
        **{
            f"{cohort}_ratio": f"coalesce({cohort}_exposure_ratio, 0)"
            for cohort in _COHORT_FILTERS
        },
    }
    comparisons = {
        "lift_vs_satisfaction": lift("dissatisfaction_ratio", "satisfaction_ratio"),
        "ratio_gap": "dissatisfaction_ratio - satisfaction_ratio",
    }
    is_niche = f"dissatisfaction_document_count < {settings.niche_documents}"
    lift_condition_prefix = f"dissatisfaction_ratio >= {settings.separator_ratio} AND lift_vs_satisfaction >="
    signal_conditions = {
        "Niche signal": is_niche,
        "Strong dissatisfaction separator": f"{lift_condition_prefix} {settings.separator_lift.top}",
        "Moderate dissatisfaction separator": f"{lift_condition_prefix} {settings.separator_lift.middle}",
        "Broad operational risk": f"dissatisfaction_ratio >= {settings.broad_risk_ratio}",
    }
    evidence_thresholds = {
        "High": settings.evidence_documents.top,
        "Moderate": settings.evidence_documents.middle,
        "Limited": settings.niche_documents,
    }
    caution_conditions = {
        "Low volume; use as niche signal": is_niche,
        "Small comparison baseline; interpret lift cautiously": (
            f"satisfaction_document_count < {settings.small_baseline_documents}"
        ),
    }
    label_cols = {
        "business_signal_type": first_matching_label(
            signal_conditions, "Supporting signal"
        ),
        "evidence_level": label_by_threshold(
            "dissatisfaction_document_count", evidence_thresholds, "Low"
        ),
        "interpretation_caution": first_matching_label(
            caution_conditions, "Suitable for business interpretation"
        ),
    }
    return (
        bucket_lookup.join(
            broadcast(_compute_bucket_exposure(documents, rules, [], _COHORT_FILTERS)),
            "bucket_name",
            "left",
        )
        .select(
            "bucket_name",
            "bucket_order",
            "business_label",
            *alias_columns(exposure_metrics),
        )
        .select("*", *alias_columns(comparisons))
        .withColumns(label_cols)
    )


def price_exposure(
    documents: DataFrame, rules: IssueRules, bucket_lookup: DataFrame
) -> DataFrame:
    """Compare both cohorts' exposure to each bucket within each price band."""
    exposed, baseline = (f"{cohort}_exposure_ratio" for cohort in _COHORT_FILTERS)
    return (
        _compute_bucket_exposure(documents, rules, ["price_band"], _COHORT_FILTERS)
        .join(bucket_lookup, "bucket_name")
        .select(
            "price_band",
            "bucket_name",
            label_position(PRICE_BANDS, "price_band").alias("price_band_order"),
            "business_label",
            exposed,
            baseline,
            *alias_columns(
                {
                    "lift_vs_satisfaction": lift(exposed, baseline),
                    "exposure_gap": f"{exposed} - {baseline}",
                }
            ),
        )
    )


def priority_exposure(
    documents: DataFrame, rules: IssueRules, bucket_lookup: DataFrame
) -> DataFrame:
    """Compute bucket exposure per cohort and priority level, comparing priority review with the monitor baseline."""
    baseline, exposed, highest = (
        f"{level}_exposure_ratio" for level in _PRIORITY_FILTERS
    )
    comparisons = {
        "priority_lift_vs_monitor": lift(exposed, baseline),
        "priority_gap_vs_monitor": f"{exposed} - {baseline}",
    }
    return (
        _compute_bucket_exposure(
            documents, rules, ["sentiment_cohort"], _PRIORITY_FILTERS
        )
        .join(bucket_lookup, "bucket_name")
        .select(
            "sentiment_cohort",
            "bucket_name",
            "business_label",
            baseline,
            exposed,
            highest,
            *alias_columns(comparisons),
        )
    )


def cooccurrence(documents: DataFrame, rules: IssueRules) -> DataFrame:
    """Count how often each pair of buckets co-occurs in a document, per cohort and overall ('All').

    Documents are pre-aggregated by bucket combination, so the fixed list of pairs is checked against
    those few combinations rather than against every document.
    """
    pairs = [
        {"bucket_a": a, "bucket_b": b}
        for a, b in itertools.combinations(rules.names, 2)
    ]
    has_a = "array_contains(bucket_names, bucket_a)"
    has_b = "array_contains(bucket_names, bucket_b)"
    counts = {
        "total_documents": "sum(count)",
        "bucket_a_count": f"sum(if({has_a}, count, 0))",
        "bucket_b_count": f"sum(if({has_b}, count, 0))",
        "both_document_count": f"sum(if({has_a} AND {has_b}, count, 0))",
    }
    ratios = {
        "cooccurrence_ratio_total": safe_divide(
            "both_document_count", "total_documents"
        ),
        "cooccurrence_ratio_with_bucket_a": safe_divide(
            "both_document_count", "bucket_a_count"
        ),
        "cooccurrence_ratio_with_bucket_b": safe_divide(
            "both_document_count", "bucket_b_count"
        ),
    }
    return (
        documents.groupBy("sentiment_cohort", "bucket_names")
        .count()
        .selectExpr("*", "explode(array(sentiment_cohort, 'All')) AS cohort")
        .select(
            "*",
            inline(
                nested_literal(
                    pairs, "array<struct<bucket_a: string, bucket_b: string>>"
                )
            ),
        )
        .groupBy("cohort", "bucket_a", "bucket_b")
        .agg(*alias_columns(counts))
        .withColumns(ratios)
    )


def multibucket_intensity(documents: DataFrame) -> DataFrame:
    """Compute each cohort's distribution of documents by number of matched buckets."""
    return (
        documents.groupBy("sentiment_cohort", "matched_bucket_count")
        .agg(count("*").alias("document_count"))
        .selectExpr(
            "*",
            "sum(document_count) OVER (PARTITION BY sentiment_cohort) AS cohort_document_count",
        )
        .selectExpr("*", "document_count / cohort_document_count AS document_ratio")
    )


def _top_products_per_bucket(
    documents: DataFrame, bucket_lookup: DataFrame, count_col: str, top_n: int
) -> DataFrame:
    attributes = ["product_display_name", "price_band", "issue_priority_level"]
    per_product = (
        documents.withColumn("bucket_name", explode("bucket_names"))
        .groupBy("bucket_name", "parent_asin", *attributes)
        .agg(count("*").alias(count_col))
    )
    return (
        top_n_per_group(
            per_product,
            ["bucket_name"],
            [desc(count_col), "parent_asin"],
            top_n,
            "bucket_product_rank",
        )
        .join(bucket_lookup, "bucket_name")
        .select(
            "bucket_name",
            "parent_asin",
            "business_label",
            *attributes,
            count_col,
            "bucket_product_rank",
        )
    )


def top_dissatisfied_products(
    documents: DataFrame, bucket_lookup: DataFrame, settings: IssueSettings
) -> DataFrame:
    """Return the top products per bucket by document count in the dissatisfaction cohort."""
    dissatisfied = documents.filter(col("sentiment_cohort") == DISSATISFACTION)
    top_n = settings.top_dissatisfied_products
    return _top_products_per_bucket(
        dissatisfied, bucket_lookup, "dissatisfaction_document_count", top_n
    )


def top_products(
    documents: DataFrame, bucket_lookup: DataFrame, settings: IssueSettings
) -> DataFrame:
    """Return the top products per bucket by document count across both cohorts."""
    return _top_products_per_bucket(
        documents, bucket_lookup, "document_count", settings.top_products
    )
