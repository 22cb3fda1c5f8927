"""Jobs that classify documents by issue and export samples for manual labelling."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starsift.operators.issues.validation import MATCH_LABEL_COLUMNS, MISS_LABEL_COLUMNS
from starsift.plans.issues import IssuePlan
from starsift.sources.sheets import write_sheet
from starsift.sources.store import TableStore

MATCH_TABLES = ("review_matches", "document_bucket_counts", "document_matches")
SUMMARY_TABLES = ("issue_coverage", "threshold_sensitivity", "bucket_overview")

_LABEL_COLUMNS = {
    "match_validation_sample": MATCH_LABEL_COLUMNS,
    "miss_validation_sample": MISS_LABEL_COLUMNS,
}
SAMPLES = tuple(_LABEL_COLUMNS)


def classify(
    issues: IssuePlan, store: TableStore, overwrite: bool = False
) -> DataFrame:
    """Checkpoint the match and summary tables, and return each document with its issues.

    An existing checkpoint with the same inputs, rules and settings is reused unless ``overwrite`` is set.
    """
    issues.resume(
        store,
        *MATCH_TABLES,
        *SUMMARY_TABLES,
        built_on=issues.basis,
        overwrite=overwrite,
        shared=["matched_documents"],
        rules=issues.rules_version,
    )
    return issues.document_issues


def load_classification(issues: IssuePlan, store: TableStore) -> None:
    """Load the checkpoint in ``store`` regardless of its input reviews. It must match the current rules version."""
    if any(
        store.facts(name).get("rules") != issues.rules_version for name in MATCH_TABLES
    ):
        raise ValueError(
            f"{store.root} holds no classification by the current issue rules"
        )
    issues.load(store, *MATCH_TABLES, *SUMMARY_TABLES)


def write_sample_sheet(
    issues: IssuePlan, store: TableStore, sample_name: str
) -> DataFrame:
    """Write one of ``SAMPLES`` to CSV with empty label columns, and return the sample."""
    sample_df = issues.reused(sample_name)
    write_sheet(
        sample_df, store.path(f"{sample_name}.csv"), _LABEL_COLUMNS[sample_name]
    )
    return sample_df
