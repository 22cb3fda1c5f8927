"""Job that publishes the issue dashboard tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starsift.operators.issues.all_reviews import threshold_exclusion_metrics
from starsift.operators.issues.reports import with_bucket_labels
from starsift.plans.issues import IssuePlan, Labels
from starsift.sources.store import TableStore


def publish(issues: IssuePlan, labels: Labels, target: TableStore) -> DataFrame:
    """Overwrite the ten dashboard tables in ``target`` in one all-or-nothing write, and return their row counts.

    ``issues`` should be loaded from a classification checkpoint, since every report reads the classification.
    """
    reports = {
        "bucket_dictionary": issues.bucket_dictionary,
        "scope_quality": issues.issue_coverage.withColumns(
            threshold_exclusion_metrics(issues.settings)
        ),
        "validation_quality": labels.bucket_precision,
        "false_negative_quality": labels.false_negative_rates,
        "bucket_overview": issues.bucket_overview,
        "price_bucket_exposure": issues.bucket_price_exposure,
        "priority_bucket_exposure": issues.bucket_priority_exposure,
        "bucket_cooccurrence": issues.bucket_cooccurrence.filter("cohort != 'All'"),
        "multibucket_intensity": issues.multibucket_intensity,
        "top_products_by_bucket": issues.top_products_by_bucket,
    }
    prefix = f"{issues.settings.corpus.category.lower()}_nlp_"
    tables = {
        prefix + name: with_bucket_labels(df, issues.bucket_dictionary)
        for name, df in reports.items()
    }
    target.write_all(tables)
    return target.row_counts(tables)
