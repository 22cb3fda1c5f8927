"""Apply the issue rules to the reviews in cleaned documents.

Each document has a bounded number of reviews, so they are matched and counted within the document's row.
None of these transformations requires a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import flatten, lower, struct, transform

from starsift.domain import SEGMENT_KEY
from starsift.functions.columns import prevent_filter_pushdown, bind_once, alias_columns
from starsift.operators.issues.rules import IssueRules
from starsift.operators.text.preparation import WordLists, rule_text
from starsift.settings import IssueSettings

_DOCUMENT_COLUMNS = [
    "document_id",
    *SEGMENT_KEY,
    "parent_asin",
    "product_display_name",
    "sampled_review_count",
]


def matched_reviews(rules: IssueRules, word_lists: WordLists) -> Column:
    """Build an array with the index, text and buckets of each review in a document whose rule text is non-empty."""
    texts = transform("reviews", lambda review: rule_text(review, word_lists))

    def match_all(title_evidence: Column) -> Column:
        def match_review(text: Column, index: Column) -> Column:
            fields = {
                "review_index": index + 1,
                "review_text": text,
                "buckets": rules.matches(text, title_evidence),
            }
            return struct(*alias_columns(fields))

        return F.filter(
            transform(texts, match_review), lambda review: review["review_text"] != ""
        )

    return bind_once(rules.title_evidence(lower("product_display_name")), match_all)


def match_documents(
    documents: DataFrame, matches: Column, rules: IssueRules, settings: IssueSettings
) -> DataFrame:
    """Return cleaned documents with their ``matches`` (from ``matched_reviews``) and ``bucket_counts``.

    A single match may be incidental, so ``bucket_names`` lists only buckets that reach ``min_matching_reviews``.
    """
    counts = (
        "transform(seen, name -> struct(name AS bucket_name, "
        "bigint(size(filter(matches, review -> array_contains(review.buckets, name)))) AS matched_review_count))"
    )
    qualifying = f"filter(bucket_counts, bucket -> bucket.matched_review_count >= {settings.min_matching_reviews})"
    return (
        documents.withColumn("matches", prevent_filter_pushdown(matches))
        .withColumn("seen", rules.in_display_order(flatten("matches.buckets")))
        .selectExpr(
            *_DOCUMENT_COLUMNS,
            "size(reviews) AS review_total_count",
            "matches",
            f"{counts} AS bucket_counts",
        )
        .selectExpr("*", f"{qualifying}.bucket_name AS bucket_names")
    )


def review_matches(matched: DataFrame) -> DataFrame:
    """Explode to one row per review, with its ``buckets`` and its document's segment and ``document_buckets``."""
    return matched.selectExpr(
        "document_id",
        *SEGMENT_KEY,
        "product_display_name",
        "bucket_names AS document_buckets",
        "inline(matches)",
    )


def review_match_report(reviews: DataFrame, rules: IssueRules) -> DataFrame:
    """Flatten the output of ``review_matches`` and add the highest-precedence bucket."""
    return reviews.select(
        "document_id", "review_index", "review_text", *rules.flattened("buckets")
    )


def bucket_counts(matched: DataFrame) -> DataFrame:
    """Return the matching review count per document and bucket, and whether it meets the document threshold."""
    return matched.selectExpr("*", "inline(bucket_counts)").selectExpr(
        "document_id",
        "bucket_name",
        "sentiment_cohort",
        "matched_review_count",
        "review_total_count",
        "matched_review_count / review_total_count AS matched_review_ratio",
        "array_contains(bucket_names, bucket_name) AS passes_document_threshold",
    )


def document_matches(matched: DataFrame) -> DataFrame:
    """Return each document's buckets, as ``bucket_names`` and as flat columns, and its most frequently matched one."""
    top_bucket = "array_min(transform(bucket_counts, bucket -> struct(-bucket.matched_review_count, bucket.bucket_name)))"
    return matched.selectExpr(
        *_DOCUMENT_COLUMNS,
        "bucket_names",
        "array_join(bucket_names, ',') AS buckets",
        "size(bucket_names) AS matched_bucket_count",
        "size(bucket_names) >= 1 AS has_any_bucket",
        "size(bucket_names) >= 2 AS has_multiple_buckets",
        f"if(size(bucket_names) >= 1, {top_bucket}.bucket_name, NULL) AS primary_bucket",
        "bigint(size(matches)) AS rule_review_count",
        "bigint(size(filter(matches, review -> size(review.buckets) > 0))) AS matched_review_count",
    )
