"""End-to-end tests for the batch jobs: CLI invocation, sequential runs and restarts after interruption."""

from __future__ import annotations

import shutil
import statistics
from pathlib import Path

import pytest
from starsift.queries import text as text_queries
from starsift.sources.inputs import INPUT_SCHEMAS
from tests.support import assert_same_rows, read_input, to_records, write_inputs

# Maps each dashboard table to its source report and the (column, value) of low-evidence rows to exclude.
REPORTS = {
    "reporting_category_overview": ("category_overview", None),
    "reporting_category_price_behavior": (
        "price_band_behavior",
        ("price_interpretation_strength", "Limited"),
    ),
    "reporting_category_review_trust": (
        "review_trust_summary",
        ("segment_evidence_level", "Limited"),
    ),
    "reporting_product_issue_actions": ("product_issue_actions", None),
    "reporting_product_content_actions": ("product_content_actions", None),
    "reporting_category_metadata": ("metadata_readiness", None),
    "reporting_category_trends": ("category_trends", ("trend_evidence_level", "Low")),
}


def _raise_failure(*_) -> None:
    raise RuntimeError("stopped by the test")


def _copy_inputs_with_overrides(
    source_dir: str, target_dir: Path, **overrides: list
) -> str:
    """Copy the input tables to ``target_dir``, replacing those given in ``overrides``."""
    return write_inputs(
        target_dir,
        **{name: read_input(source_dir, name) for name in INPUT_SCHEMAS} | overrides,
    )


@pytest.fixture(scope="module")
def rules_only(small_data_dir, tmp_path_factory) -> str:
    """Create inputs without reviews or products, for jobs that must read from persisted tables."""
    return _copy_inputs_with_overrides(
        small_data_dir,
        tmp_path_factory.mktemp("rules"),
        raw_reviews=[],
        raw_products=[],
    )


def test_cleaning_can_use_persisted_corpus_instead_of_all_documents(
    spark, data_dir, rules_only, stated, tmp_path
):
    balanced_rows = to_records(
        text_queries.build_text_corpus(spark, data_dir, str(tmp_path))
    )

    clipped_df = text_queries.clipped_documents(
        spark, rules_only, corpus_dir=str(tmp_path)
    )

    assert_same_rows(balanced_rows, stated["build_text_corpus"])
    usable_ids = {
        row["document_id"] for row in balanced_rows if row["sampled_review_count"] >= 25
    }
    assert (
        usable_ids
        and {row["document_id"] for row in to_records(clipped_df)} == usable_ids
    )
