"""Apply the issue rules to every review in a category, without sampling or truncation, and report on the matches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    desc,
    explode,
    lit,
    lower,
    row_number,
    trunc,
    try_divide,
    when,
)

from starsift.domain import (
    COHORTS,
    DISSATISFACTION,
    HIGHEST_PRIORITY,
    MONITOR,
    PRIORITY_REVIEW,
)
from starsift.functions.cleaning import RewriteRule, clean_text
from starsift.functions.columns import (
    prevent_filter_pushdown,
    nested_literal,
    lift,
    alias_columns,
)
from starsift.operators.issues.rules import IssueRules
from starsift.operators.text.preparation import PRODUCT_CAUSE, WordLists
from starsift.operators.warehouse.base import product_display_name
from starsift.settings import Settings
from starsift.sources.scratch import materialize

_REVIEW_COLUMNS = [
    "parent_asin",
    "asin",
    "user_id",
    "review_timestamp_ms",
    "review_date",
    "rating",
    "verified_purchase",
    "sentiment_cohort",
    "price_band",
    "issue_priority_level",
    "comparison_exclusion_reason",
    "rule_text",
]
_IS_DISSATISFIED = f"sentiment_cohort = '{DISSATISFACTION}'"
_TREND_WINDOW_MONTHS = 3


def rule_title() -> Column:
    """Return the lowercased product display name used for rule matching."""
    return lower(product_display_name("product_title_clean"))


def with_rule_text(
    reviews: DataFrame, rewrites: Sequence[RewriteRule], word_lists: WordLists
) -> DataFrame:
    """Add ``rule_text``, the cleaned review text used for rule matching, to the text foundation table."""
    cleaned = clean_text(
        col("review_text_for_modeling"), rewrites, word_lists.left_out_of(PRODUCT_CAUSE)
    )
    return reviews.withColumn("rule_text", prevent_filter_pushdown(cleaned))


def match_reviews(reviews: DataFrame, rules: IssueRules) -> DataFrame:
    """Add the ``buckets`` that each individual review matches. Requires a ``rule_text`` column."""
    with_hits = reviews.withColumn(
        "term_hits",
        prevent_filter_pushdown(rules.term_hits(col("rule_text"), rule_title())),
    )
    matched = rules.matches_by_hits(col("term_hits"))
    buckets = when(col("rule_text") != "", matched).otherwise(
        nested_literal([], "array<string>")
    )
    return with_hits.withColumn("buckets", prevent_filter_pushdown(buckets)).drop(
        "term_hits"
    )


def flatten_review_matches(matched: DataFrame, rules: IssueRules) -> DataFrame:
    """Flatten the output of ``match_reviews`` and add the highest-precedence bucket."""
    return matched.select(*_REVIEW_COLUMNS, *rules.flattened("buckets"))


def monthly_trends(
    matched: DataFrame, rules: IssueRules, bucket_lookup: DataFrame, settings: Settings
) -> DataFrame:
    """Count matching dissatisfied reviews per month and bucket, with their share of all and of dissatisfied reviews.

    The moving average covers only months with enough reviews. Each window partition has one row per month.
    """
    counts = {
        "review_count": "sum(count)",
        "dissatisfaction_review_count": f"sum(if({_IS_DISSATISFIED}, count, 0))",
        "matched_review_count": f"sum(if({_IS_DISSATISFIED} AND array_contains(buckets, bucket_name), count, 0))",
    }
    rates = {
        "issue_rate": "matched_review_count / review_count",
        "share_of_dissatisfaction": "try_divide(matched_review_count, dissatisfaction_review_count)",
        "is_trend_analysis_eligible": f"review_count >= {settings.warehouse.month_reviews.middle}",
    }
    is_eligible = col("is_trend_analysis_eligible")
    trend_window = (
        Window.partitionBy("bucket_name", is_eligible)
        .orderBy("review_month")
        .rowsBetween(1 - _TREND_WINDOW_MONTHS, 0)
    )
    moving_average = when(is_eligible, avg("issue_rate").over(trend_window))
    return (
        matched.groupBy(
            trunc("review_date", "month").alias("review_month"),
            "sentiment_cohort",
            "buckets",
        )
        .count()
        .withColumn(
            "bucket_name", explode(nested_literal(rules.names, "array<string>"))
        )
        .groupBy("review_month", "bucket_name")
        .agg(*alias_columns(counts))
        .join(bucket_lookup, "bucket_name")
        .select(
            "review_month",
            "bucket_name",
            "business_label",
            *counts,
            *alias_columns(rates),
        )
        .withColumn(
            f"issue_rate_{_TREND_WINDOW_MONTHS}_month_moving_average", moving_average
        )
    )


def product_diagnosis(
    matched: DataFrame, rules: IssueRules, bucket_lookup: DataFrame, settings: Settings
) -> DataFrame:
    """Rank the recurring issues of each product with enough reviews, and compare them with all other such products."""
    product_cols = ["parent_asin", "product_title_clean", "issue_priority_level"]
    counts = {
        "matches": "sum(if(array_contains(buckets, bucket_name), count, 0))",
        "reviews": "sum(count)",
    }
    per_product = materialize(
        matched.filter(_IS_DISSATISFIED)
        .filter(
            col("issue_priority_level").isin(HIGHEST_PRIORITY, PRIORITY_REVIEW, MONITOR)
        )
        .groupBy(*product_cols, "buckets")
        .count()
        .withColumn(
            "bucket_name", explode(nested_literal(rules.names, "array<string>"))
        )
        .groupBy(*product_cols, "bucket_name")
        .agg(*alias_columns(counts))
    )
    per_bucket = per_product.groupBy("bucket_name").agg(
        *alias_columns({f"all_{name}": f"sum({name})" for name in counts})
    )
    issue_ratio = "matches / reviews"
    peer_ratio = "try_divide(all_matches - matches, all_reviews - reviews)"
    rank_window = Window.partitionBy("parent_asin").orderBy(
        desc("matches"), "bucket_name"
    )
    output_cols = {
        "product_title": "product_title_clean",
        "issue_priority_level": "issue_priority_level",
        "business_label": "business_label",
        "matched_review_count": "matches",
        "dissatisfaction_review_count": "reviews",
        "issue_ratio": issue_ratio,
        "peer_issue_ratio": peer_ratio,
        "lift_vs_peers": lift(issue_ratio, peer_ratio),
        "issue_rank": row_number().over(rank_window),
    }
    return (
        per_product.filter(f"matches >= {settings.issues.min_matching_reviews}")
        .join(broadcast(per_bucket.join(bucket_lookup, "bucket_name")), "bucket_name")
        .select("parent_asin", "bucket_name", *alias_columns(output_cols))
    )


def evidence_funnel(
    matched: DataFrame, cleaned: DataFrame, classified: DataFrame, settings: Settings
) -> DataFrame:
    """Count the reviews and matches remaining per cohort after each stage leading to the issue dashboard.

    ``matched`` has all reviews, ``cleaned`` the documents built from them, and ``classified`` the documents after
    rule matching.
    """
    has_too_few_reviews = f"rule_review_count < {settings.issues.min_matching_reviews}"
    review_aggs = {
        "review_count": "count(*)",
        "eligible_review_count": "count_if(comparison_exclusion_reason IS NULL)",
    }
    cleaning_aggs = {
        "sampled_review_count": "sum(sampled_review_count)",
        "clean_review_count": "sum(clean_review_count)",
        "kept_review_count": "sum(size(reviews))",
    }
    rule_aggs = {
        "rule_review_count": "sum(rule_review_count)",
        "matched_review_count": "sum(matched_review_count)",
    }
    match_aggs = {"all_matched_review_count": "count_if(size(buckets) > 0)"}
    document_aggs = {
        "document_count": "count(*)",
        "below_two_review_count": f"count_if({has_too_few_reviews})",
        "lost_short_matched_count": f"count_if({has_too_few_reviews} AND matched_review_count > 0)",
    }
    cohorts = matched.sparkSession.range(1).select(
        explode(lit(list(COHORTS))).alias("sentiment_cohort")
    )
    sources = [
        (matched, review_aggs | match_aggs),
        (cleaned, cleaning_aggs),
        (classified, rule_aggs | document_aggs),
    ]
    for df, aggs in sources:
        per_cohort = df.groupBy("sentiment_cohort").agg(*alias_columns(aggs))
        cohorts = cohorts.join(broadcast(per_cohort), "sentiment_cohort", "left")
    return cohorts.fillna(0).select(
        "sentiment_cohort",
        *(review_aggs | cleaning_aggs | rule_aggs | match_aggs),
        try_divide("rule_review_count", "review_count").alias("review_coverage_ratio"),
        try_divide("matched_review_count", "all_matched_review_count").alias(
            "match_coverage_ratio"
        ),
        *document_aggs,
        *alias_columns(threshold_exclusion_metrics(settings)),
    )


def threshold_exclusion_metrics(settings: Settings) -> dict[str, Column]:
    """Build columns for the ratios of documents with too few reviews to qualify for a bucket, plus a scope note."""
    scope = f"comparison-eligible {settings.corpus.category} NLP documents"
    return {
        "below_two_review_ratio": try_divide(
            "below_two_review_count", "document_count"
        ),
        "lost_short_matched_ratio": try_divide(
            "lost_short_matched_count", "document_count"
        ),
        "evidence_scope": lit(f"Validated rule-based issue buckets applied to {scope}"),
    }
