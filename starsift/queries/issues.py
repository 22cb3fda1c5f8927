"""Queries for rule-based issue classification, rule validation and the issue dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs import dashboard
from starsift.jobs.issues import classify, write_sample_sheet
from starsift.plans.issues import IssuePlan, Labels
from starsift.queries._plans import Data, corpus, inputs
from starsift.sources.files import join_path
from starsift.sources.scratch import new_scratch_folder
from starsift.sources.sheets import write_sheet
from starsift.sources.store import TableStore


def classify_document_issues(
    spark: SparkSession, data_dir: Data, output_dir: str | None = None
) -> DataFrame:
    """Label each document with its issue themes, and checkpoint the matches and their summaries."""
    return classify(
        IssuePlan(corpus(spark, data_dir)), TableStore.at(spark, output_dir)
    )


def publish_issue_dashboard(
    spark: SparkSession,
    data_dir: Data,
    output_dir: str | None = None,
    match_sheet: str | None = None,
    miss_sheet: str | None = None,
) -> DataFrame:
    """Overwrite the ten issue dashboard tables and return their row counts.

    Validation metrics use the manual labels in the two CSV sheets. If a sheet is not provided, it is exported from the
    corresponding input table to a scratch directory.
    """
    plan = IssuePlan(corpus(spark, data_dir))
    store = TableStore.at(spark, output_dir)
    scratch_dir = new_scratch_folder(spark)
    sheet_paths = {
        name: path
        or write_sheet(plan.inputs[name], join_path(scratch_dir, f"{name}.csv"))
        for name, path in {
            "match_labels": match_sheet,
            "miss_labels": miss_sheet,
        }.items()
    }
    classify(plan, store)
    return dashboard.publish(plan, Labels(plan.inputs).use_sheets(**sheet_paths), store)


def classify_all_reviews(
    spark: SparkSession, data_dir: Data, output_dir: str | None = None
) -> DataFrame:
    """Label every deduplicated review in the category with its matching buckets, without sampling or truncation."""
    return IssuePlan(corpus(spark, data_dir)).deliver(
        output_dir, "classify_all_reviews"
    )


def monthly_issue_trends(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Return monthly complaint frequency per issue across all reviews, to identify growing issues."""
    return IssuePlan(corpus(spark, data_dir)).monthly_issue_trends


def product_issue_diagnosis(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Rank the recurring issues of each product with enough reviews and compare them against peer products."""
    return IssuePlan(corpus(spark, data_dir)).product_issue_diagnosis


def issue_term_impact(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Count review hits and dependent matches per rule term, to identify unused and overly broad terms."""
    return IssuePlan(corpus(spark, data_dir)).issue_term_impact


def issue_evidence_scope(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Count the reviews and matches per cohort at each stage of the issue dashboard pipeline."""
    return IssuePlan(corpus(spark, data_dir)).issue_evidence_scope


def review_issue_matches(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Return each review in the cleaned documents with its matching issue buckets."""
    return IssuePlan(corpus(spark, data_dir)).review_issue_matches


def document_bucket_counts(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Count matching reviews per document and bucket, and flag whether the count meets the threshold."""
    return IssuePlan(corpus(spark, data_dir)).document_bucket_counts


def issue_coverage(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Count classified documents and documents excluded by the match threshold, per cohort."""
    return IssuePlan(corpus(spark, data_dir)).issue_coverage


def threshold_sensitivity(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Count qualifying documents per bucket at thresholds of one, two and three matching reviews."""
    return IssuePlan(corpus(spark, data_dir)).threshold_sensitivity


def bucket_overview(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Return each bucket's prevalence in dissatisfied and satisfied documents, with the resulting signal type."""
    return IssuePlan(corpus(spark, data_dir)).bucket_overview


def bucket_price_exposure(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Return exposure per bucket and price band for both cohorts."""
    return IssuePlan(corpus(spark, data_dir)).bucket_price_exposure


def bucket_priority_exposure(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Return exposure per bucket and cohort for priority-review and monitored products."""
    return IssuePlan(corpus(spark, data_dir)).bucket_priority_exposure


def bucket_cooccurrence(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Return how often each pair of buckets co-occurs in a document, per cohort and overall."""
    return IssuePlan(corpus(spark, data_dir)).bucket_cooccurrence


def multibucket_intensity(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Return the distribution of bucket counts per document for each cohort."""
    return IssuePlan(corpus(spark, data_dir)).multibucket_intensity


def top_products_by_bucket(
    spark: SparkSession, data_dir: Data, output_dir: str | None = None
) -> DataFrame:
    """Save and return each bucket's top products by dissatisfied documents; also save a longer cross-cohort list."""
    plan = IssuePlan(corpus(spark, data_dir))
    plan.reused("document_matches")
    return plan.deliver(output_dir, "top_products_by_bucket", "most_affected_products")


def match_validation_sample(
    spark: SparkSession, data_dir: Data, output_dir: str | None = None
) -> DataFrame:
    """Write a CSV sample of matched reviews for manual labelling, including the rule conditions that matched."""
    store = TableStore.at(spark, output_dir)
    return write_sample_sheet(
        IssuePlan(corpus(spark, data_dir)), store, "match_validation_sample"
    )


def miss_validation_sample(
    spark: SparkSession, data_dir: Data, output_dir: str | None = None
) -> DataFrame:
    """Write a CSV sample of unmatched reviews to check manually for false negatives."""
    store = TableStore.at(spark, output_dir)
    return write_sample_sheet(
        IssuePlan(corpus(spark, data_dir)), store, "miss_validation_sample"
    )


def bucket_precision(
    spark: SparkSession,
    data_dir: Data,
    output_dir: str | None = None,
    sheet: str | None = None,
) -> DataFrame:
    """Compute per-rule precision from manual labels (CSV ``sheet`` if given) and save it with the false positives."""
    label_plan = Labels(inputs(spark, data_dir)).use_sheets(match_labels=sheet)
    return label_plan.deliver(
        output_dir, "bucket_precision", "false_match_counts", "false_matches"
    )


def false_negative_rates(
    spark: SparkSession,
    data_dir: Data,
    output_dir: str | None = None,
    sheet: str | None = None,
) -> DataFrame:
    """Compute false negative rates from manual labels (CSV ``sheet`` if given) and save them with missed reviews."""
    label_plan = Labels(inputs(spark, data_dir)).use_sheets(miss_labels=sheet)
    return label_plan.deliver(
        output_dir, "false_negative_rates", "missed_bucket_counts", "missed_reviews"
    )


def most_affected_products(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Return each bucket's top products by matching document count across both cohorts."""
    return IssuePlan(corpus(spark, data_dir)).most_affected_products
