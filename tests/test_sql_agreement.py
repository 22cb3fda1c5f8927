"""Tests that every table expressible in SQL matches its DuckDB reference query on the sample data."""

from __future__ import annotations

from concurrent.futures import Future

import pyarrow as pa
import pytest

from starsift.plans.issues import Labels
from starsift.queries import quality, sql, streams
from tests.stated_tables import (
    CORPUS_TABLES,
    ISSUE_TABLES,
    LABEL_TABLES,
    TOPIC_TABLES,
    WAREHOUSE_TABLES,
)
from tests.support import SqlTables, assert_same_rows, compute_tables


@pytest.fixture(scope="module")
def stated_on_model(data_dir, topics) -> SqlTables:
    model_tables = {
        "topic_model": topics.topic_model.toArrow(),
        "topic_assignments": topics.topic_assignments.toArrow(),
    }
    return SqlTables(data_dir, **model_tables)


@pytest.fixture(scope="module")
def computed(warehouse, corpus, topics, issues) -> dict[str, Future[pa.Table]]:
    return (
        compute_tables(warehouse, WAREHOUSE_TABLES)
        | compute_tables(corpus, CORPUS_TABLES)
        | compute_tables(topics, TOPIC_TABLES)
        | compute_tables(issues, ISSUE_TABLES)
        | compute_tables(Labels(warehouse.inputs), LABEL_TABLES)
    )


def test_modeling_corpus(corpus, stated):
    assert_same_rows(corpus.modeling_corpus, stated["build_text_corpus"])


def test_document_issues(issues, stated):
    assert_same_rows(issues.document_issues, stated["classify_document_issues"])


@pytest.mark.parametrize(
    "query",
    [
        quality.category_value_counts,
        streams.stream_product_upsert,
        streams.stream_monthly_signals,
    ],
)
def test_query_matches_reference_sql(spark, data_dir, stated, query):
    assert_same_rows(query(spark, data_dir), stated[query.__name__])


def test_build_query_includes_all_dependencies(data_dir, stated):
    standalone_result = SqlTables(data_dir).connection.sql(
        sql.build_query("product_issue_priority")
    )
    assert_same_rows(pa.table(standalone_result), stated["product_issue_priority"])
    assert sql.is_self_contained("product_issue_priority")
    assert not sql.is_self_contained("topic_breadth")
