"""Tests that empty inputs produce empty results or only fixed rows, without raising errors."""

from __future__ import annotations

import pytest

from starsift.jobs import topic_study
from starsift.plans.corpus import CorpusPlan
from starsift.plans.topics import TopicPlan
from starsift.plans.warehouse import WarehousePlan
from starsift.queries import ingestion, streams
from starsift.sources.inputs import Inputs
from starsift.sources.store import TableStore
from tests.stated_tables import TOPIC_TABLES
from tests.support import compute_tables, write_inputs


@pytest.fixture(scope="module")
def nothing(spark, tmp_path_factory) -> CorpusPlan:
    plan = CorpusPlan(
        WarehousePlan(Inputs(spark, write_inputs(tmp_path_factory.mktemp("nothing"))))
    )
    plan.reused("review_documents")
    return plan


def test_topic_tables_handle_empty_input(nothing):
    topic_plan = TopicPlan(nothing)
    table_names = [
        *TOPIC_TABLES,
        "topic_model",
        "topic_assignments",
        "topic_insight_table",
        "cause_topic_evidence",
    ]
    assert [
        name
        for name, future in compute_tables(topic_plan, table_names).items()
        if len(future.result())
    ] == []
    assert sorted(map(tuple, topic_plan.topic_count_sweep.collect())) == [
        (k, 0, *[None] * 6) for k in (10, 12, 15, 18)
    ]


def test_topic_study_handles_empty_input(spark, nothing, tmp_path):
    summary = topic_study.run(nothing, TableStore(spark, str(tmp_path))).collect()
    assert [tuple(row)[1:] for row in summary] == [(0, 0, 0, 0, None, None)] * 3


@pytest.mark.parametrize(
    "query",
    [
        ingestion.read_review_files,
        streams.stream_review_ingest,
        streams.stream_product_upsert,
        streams.stream_monthly_signals,
        streams.stream_issue_counts,
    ],
)
def test_readers_and_streams_handle_empty_input(spark, nothing, query):
    assert query(spark, nothing.inputs.folder).collect() == []
