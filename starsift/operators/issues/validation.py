"""Issue rule validation: sample reviews for manual labelling and compute metrics from the labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    col,
    concat,
    count,
    explode,
    lit,
    lower,
)

from starsift.domain import SEGMENT_KEY
from starsift.functions.columns import (
    first_matching_label,
    hash_sort_key,
    alias_columns,
)
from starsift.functions.text import is_in_list
from starsift.operators.issues.rules import IssueRules
from starsift.operators.ordering import top_n_per_group
from starsift.settings import IssueSettings

# Columns that annotators fill in on each type of labelling sheet.
MATCH_LABEL_COLUMNS = ("is_valid_match", "error_type", "validation_note")
MISS_LABEL_COLUMNS = ("is_missed_match", "missed_bucket_name", "validation_note")


def sample_matched_reviews(
    reviews: DataFrame, rules: IssueRules, settings: IssueSettings
) -> DataFrame:
    """Deterministically sample matches per bucket shared by a review and its document, adding rule hit flags."""
    candidates = reviews.withColumn(
        "bucket_name", explode(array_intersect("buckets", "document_buckets"))
    )
    sampling_key = hash_sort_key(
        lit(settings.sample_seed), "bucket_name", "document_id", "review_index"
    )
    sample = top_n_per_group(
        candidates,
        ["bucket_name"],
        [sampling_key],
        settings.match_sample_size,
        "sample_rank",
    )

    bucket = col("bucket_name")
    text = col("review_text")
    title = lower("product_display_name")
    hits = {
        "title_hit": rules.hits("title", title),
        "review_hit": rules.hits("review", text),
        "failure_hit": rules.hits("failure", text),
        "exclude_hit": concat(
            rules.hits("exclude", text), rules.hits("exclude", title)
        ),
    }
    is_title_only = is_in_list(
        bucket, [rule.name for rule in rules.buckets if rule.title_only]
    )
    return sample.select(
        "bucket_name",
        "document_id",
        "review_index",
        "sample_rank",
        "price_band",
        "issue_priority_level",
        "product_display_name",
        "review_text",
        *[
            array_contains(buckets, bucket).alias(name)
            for name, buckets in hits.items()
        ],
    ).withColumn("object_gate", col("title_hit") | (col("review_hit") & ~is_title_only))


def sample_unmatched_reviews(reviews: DataFrame, settings: IssueSettings) -> DataFrame:
    """Deterministically sample unmatched reviews from unclassified documents in each segment."""
    candidates = reviews.filter("size(buckets) = 0 AND size(document_buckets) = 0")
    sampling_key = hash_sort_key(
        lit(settings.sample_seed), "document_id", "review_index"
    )
    return top_n_per_group(
        candidates,
        SEGMENT_KEY,
        [sampling_key],
        settings.miss_sample_size,
        "sample_rank",
    ).select(
        "document_id",
        "review_index",
        *SEGMENT_KEY,
        "sample_rank",
        "product_display_name",
        "review_text",
    )


def _filter_labelled_rows(labels: DataFrame, label_col: str) -> DataFrame:
    """Parse ``label_col`` into a boolean ``verdict``, keeping only TRUE or FALSE labels (case-insensitive)."""
    parsed_label = first_matching_label(
        {True: f"upper({label_col}) = 'TRUE'", False: f"upper({label_col}) = 'FALSE'"}
    )
    return labels.withColumn("verdict", parsed_label).filter("verdict IS NOT NULL")


def bucket_precision(match_labels: DataFrame, issue_buckets: DataFrame) -> DataFrame:
    """Compute each bucket's precision and check it against the target."""
    return (
        _filter_labelled_rows(match_labels, "is_valid_match")
        .groupBy("bucket_name")
        .agg(
            *alias_columns(
                {"reviewed_count": "count(*)", "valid_count": "count_if(verdict)"}
            )
        )
        .join(issue_buckets, "bucket_name", "left")
        .selectExpr(
            "bucket_name",
            "business_label",
            "reviewed_count",
            "valid_count",
            "valid_count / reviewed_count AS precision",
            "target_precision",
            "(valid_count / reviewed_count >= target_precision) IS TRUE AS passes",
        )
        .withColumn(
            "action", first_matching_label({"Keep as final": "passes"}, "Tighten rule")
        )
    )


def false_matches(match_labels: DataFrame) -> DataFrame:
    """Return the matches labelled invalid (false positives), with their validation notes."""
    false_positives = _filter_labelled_rows(match_labels, "is_valid_match").filter(
        "NOT verdict"
    )
    return false_positives.select(
        "bucket_name",
        "product_display_name",
        "review_text",
        "error_type",
        "validation_note",
    )


def false_match_counts(match_labels: DataFrame) -> DataFrame:
    """Count false positives per bucket and error type."""
    return (
        false_matches(match_labels)
        .groupBy("bucket_name", "error_type")
        .agg(count("*").alias("error_count"))
    )


def false_negative_rates(miss_labels: DataFrame) -> DataFrame:
    """Compute the fraction of labelled unmatched reviews in which an annotator found an issue, per cohort."""
    metrics = {
        "reviewed_count": "count(*)",
        "missed_match_count": "count_if(verdict)",
        "estimated_false_negative_rate": "count_if(verdict) / count(*)",
    }
    return (
        _filter_labelled_rows(miss_labels, "is_missed_match")
        .groupBy("cohort_role")
        .agg(*alias_columns(metrics))
    )


def missed_reviews(miss_labels: DataFrame) -> DataFrame:
    """Return the reviews with an issue the rules missed (false negatives), with their validation notes."""
    false_negatives = _filter_labelled_rows(miss_labels, "is_missed_match").filter(
        "verdict"
    )
    return false_negatives.select(
        "cohort_role",
        "product_display_name",
        "review_text",
        "missed_bucket_name",
        "validation_note",
    )


def missed_bucket_counts(miss_labels: DataFrame) -> DataFrame:
    """Count false negatives per expected bucket."""
    return (
        missed_reviews(miss_labels)
        .groupBy("missed_bucket_name")
        .agg(count("*").alias("missed_count"))
    )
