"""Tests that each query returns the expected result and writes its tables to the requested output directory."""

from __future__ import annotations

import inspect
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest

from starsift.queries import Source, catalogue, sql
from starsift.sources.store import TableStore
from tests.support import assert_same_rows

# Queries in these layers read the stored warehouse to avoid recomputing it for each query.
_DOWNSTREAM_LAYERS = ("text", "topics", "issues")

STORED_TABLES = {
    "core_products": ["core_products"],
    "filtered_reviews": ["filtered_reviews"],
    "product_base": ["product_base", "product_base_check"],
    "scope_exclusions": ["scope_exclusion_summary"],
    "product_quality_profile": ["product_quality_profile", "usable_metadata_profile"],
    "category_coverage": ["category_coverage", "use_case_readiness"],
    "review_trust_summary": ["review_trust_summary", "verified_rating_behavior"],
    "product_content_gaps": [
        "product_content_gaps",
        "content_gap_counts",
        "content_caution_products",
    ],
    "modeling_texts": ["modeling_texts", "cause_text_quality"],
    "analysis_scopes": [
        "analysis_scopes",
        "review_product_base",
        *(f"{scope}_scope" for scope in ("general", "text", "price", "content")),
    ],
    "classify_all_reviews": ["classify_all_reviews"],
    "topic_model": ["topic_model", "vocabulary", "topic_fit"],
}
# The excluded queries are covered by dedicated tests.
NAMES = sorted(
    set(catalogue())
    - {
        "refresh_warehouse",
        "run_topic_study",
        "publish_issue_dashboard",
        "ingest_to_core",
    }
)


@pytest.fixture(scope="module")
def outputs(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("outputs")


@pytest.fixture(scope="module")
def answers(spark, small_data_dir, outputs) -> dict[str, Future[pa.Table]]:
    def run_query(name: str, warehouse_dir: str | None = None) -> pa.Table:
        query = catalogue()[name]
        options = (
            {"output_dir": str(outputs / name)}
            if "output_dir" in inspect.signature(query).parameters
            else {}
        )
        return query(
            spark, Source(small_data_dir, warehouse_dir=warehouse_dir), **options
        ).toArrow()

    downstream_names = [
        name
        for name in NAMES
        if catalogue()[name].__module__.endswith(_DOWNSTREAM_LAYERS)
    ]
    with ThreadPoolExecutor(6) as pool:
        upstream_futures = {
            name: pool.submit(run_query, name)
            for name in NAMES
            if name not in downstream_names
        }
        upstream_futures["build_warehouse"].result()
        return upstream_futures | {
            name: pool.submit(run_query, name, str(outputs / "build_warehouse"))
            for name in downstream_names
        }


@pytest.mark.parametrize("name", NAMES)
def test_query_returns_expected_result(answers, small, name):
    result = answers[name].result()
    assert result.num_columns > 1
    if sql.is_self_contained(name):
        assert_same_rows(result, small[name])


@pytest.mark.parametrize("name", STORED_TABLES)
def test_query_writes_expected_tables(spark, answers, outputs, small, name):
    answers[name].result()
    assert sorted(path.name for path in (outputs / name).iterdir()) == sorted(
        STORED_TABLES[name]
    )
    for table in filter(sql.is_self_contained, STORED_TABLES[name]):
        assert_same_rows(
            TableStore(spark, str(outputs / name)).read(table), small[table]
        )


def test_topic_model_covers_vocabulary_and_evidence_covers_both_cause_views(
    answers, small
):
    model = answers["topic_model"].result()
    terms = set(small["tfidf_vectors"]["term"].to_pylist())
    assert set(model["term"].to_pylist()) == terms and len(model) == len(terms) * len(
        model["topic_id"].unique()
    )
    assert set(answers["cause_topic_evidence"].result()["text_view"].to_pylist()) == {
        "root_cause",
        "product_cause",
    }


def test_every_query_has_a_docstring():
    assert all(query.__doc__ for query in catalogue().values())
