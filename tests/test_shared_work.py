"""Tests for how many times jobs scan and write reviews. All reviews and products are synthetic."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from starsift.jobs import warehouse as warehouse_job
from starsift.operators.frames import BROADCAST_BYTES_SETTING
from starsift.operators.issues.all_reviews import evidence_funnel
from starsift.operators.ordering import SKEW_THRESHOLD_SETTING
from starsift.plans.corpus import CorpusPlan
from starsift.plans.issues import IssuePlan
from starsift.plans.warehouse import SCOPE_TABLES, WarehousePlan
from starsift.queries import layers
from starsift.sources.inputs import Inputs
from starsift.sources.store import MIN_FILE_ROWS_SETTING, TableStore
from tests.support import (
    REFERENCE_SETTINGS,
    SqlTables,
    assert_same_rows,
    configured,
    write_inputs,
)

FACT_AND_SCOPE_TABLES = ("review_product_base", *SCOPE_TABLES)
REVIEW_PROFILES = (
    "policy_filter_audit",
    "review_match_profile",
    "review_overview_profile",
    "review_text_profile",
    "review_value_profile",
    "duplicate_review_profile",
)
TEXTS = [
    "The battery was dead after only two days of light use",
    "This lamp is bright and the switch feels very solid",
    "The  battery was dead after only two days of light use ",
    "refund refund please refund please refund now please",
    " ",
    "!!!",
    None,
]
PRODUCTS = [
    {
        "category_name": "Electronics",
        "parent_asin": f"P{n % 6}" if n < 7 else None,
        "rating_number": n,
    }
    | {
        "title": None if n == 4 else "Desk Lamp",
        "main_category": "Toys" if n == 5 else "Gear",
    }
    | {"price": "9.99" if n % 2 else None, "features": '["Bright"]' if n % 3 else None}
    for n in range(8)
]
DISTINCT_REVIEWS = [
    {
        "category_name": "Electronics" if n % 31 else "Books",
        "parent_asin": f"P{n % 8}" if n % 8 < 7 else None,
    }
    | {
        "user_id": f"U{n}" if n % 13 else None,
        "rating": float(n % 5 + 1) if n % 17 else None,
        "text": TEXTS[n % 7],
    }
    | {
        "timestamp_ms": n * 1_000_000 if n % 11 else None,
        "helpful_vote": n % 4 - 1 if n % 19 else None,
    }
    | {"verified_purchase": n % 3 > 0 if n % 23 else None}
    for n in range(3000)
]
REVIEWS = (
    DISTINCT_REVIEWS
    + DISTINCT_REVIEWS[::9]
    + [row | {"helpful_vote": 7} for row in DISTINCT_REVIEWS[::27]]
)


def _count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of rows it read from files."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    tracked_stage_ids = filter(tracker.getStageInfo, stage_ids)
    return sum(
        status_store.lastStageAttempt(stage_id).inputRecords()
        for stage_id in tracked_stage_ids
    )


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    """Write reviews with duplicates and nulls in every column for allowed, excluded, duplicate and unknown products."""
    return write_inputs(
        tmp_path_factory.mktemp("shop"),
        raw_reviews=REVIEWS,
        raw_products=PRODUCTS,
        category_policy=[("Electronics", "allow_main", "Gear")],
        token_lists=[("remedy", "refund")],
        issue_buckets=[("power", 1, 1, False, 0.85, "Power", "")],
        issue_terms=[
            ("power", "title", "lamp", None),
            ("power", "failure", "dead", None),
        ],
    )


@pytest.fixture(scope="module")
def built(spark, shop, tmp_path_factory) -> tuple[TableStore, dict[str, int]]:
    """Build the warehouse and return its store and the number of rows read per stage."""
    store = TableStore(spark, str(tmp_path_factory.mktemp("warehouse")))
    rows_read = {}
    build_stage = warehouse_job.build_stage

    def build_stage_with_metrics(
        plan: WarehousePlan, target_store: TableStore, stage: str
    ) -> None:
        rows_read[stage] = _count_rows_read(
            spark, lambda: build_stage(plan, target_store, stage)
        )

    with pytest.MonkeyPatch.context() as patch, configured(
        spark, {MIN_FILE_ROWS_SETTING: 20}
    ):
        patch.setattr(warehouse_job, "build_stage", build_stage_with_metrics)
        warehouse_job.build(
            WarehousePlan(Inputs(spark, shop), REFERENCE_SETTINGS), store
        )
    return store, rows_read


@pytest.mark.parametrize(
    "stage, source, passes",
    [
        ("filter", "core_reviews", 1),
        ("profile", "core_reviews", 5),
        ("base", "filtered_reviews", 5),
        ("scopes", "review_product_base", 2),
        ("tallies", "review_product_base", 2),
    ],
)
def test_stage_scans_reviews_expected_number_of_times(built, stage, source, passes):
    store, rows_read = built
    assert round(rows_read[stage] / store.read(source).count()) == passes


@pytest.mark.parametrize(
    "name",
    [
        *REVIEW_PROFILES,
        *FACT_AND_SCOPE_TABLES,
        "category_coverage",
        "monthly_category_signals",
        "verified_rating_behavior",
    ],
)
def test_shared_scans_do_not_change_stored_rows(built, shop, name):
    store, _ = built
    assert_same_rows(store.read(name), SqlTables(shop)[name])


@pytest.mark.parametrize("name", ["monthly_tallies", "rating_tallies"])
def test_fact_table_aggregates_match_per_product_aggregates(spark, built, shop, name):
    store, _ = built
    assert_same_rows(
        store.read(name), getattr(WarehousePlan(Inputs(spark, shop)), name).toArrow()
    )


@pytest.mark.parametrize(
    "names", [SCOPE_TABLES, ("text_scope", "price_scope"), ("content_scope",)]
)
def test_scopes_can_be_overwritten_independently(spark, built, shop, names):
    (store, _), plan, expected = (
        built,
        WarehousePlan(Inputs(spark, shop)),
        SqlTables(shop),
    )
    plan.load(store, "review_product_base")
    plan.save(store, *names)

    for name in SCOPE_TABLES:
        assert_same_rows(store.read(name), expected[name])


def test_stale_duplicate_filter_is_not_applied_to_loaded_reviews(
    spark, built, shop, tmp_path
):
    (store, _), plan = built, WarehousePlan(Inputs(spark, write_inputs(tmp_path)))
    plan.prepare("repeats")
    plan.load(store, "core_reviews", "filtered_reviews")

    assert_same_rows(plan.review_base, SqlTables(shop)["review_base"])


def test_empty_fact_table_produces_empty_scopes_with_same_columns(spark, tmp_path):
    plan = WarehousePlan(Inputs(spark, write_inputs(tmp_path / "in")))
    store = TableStore(spark, str(tmp_path / "out"))
    plan.save(store, *FACT_AND_SCOPE_TABLES)

    for name in FACT_AND_SCOPE_TABLES:
        assert (
            store.read(name).isEmpty()
            and store.read(name).columns == plan.review_product_base.columns
        )


@pytest.mark.parametrize("min_file_rows", [20, 10_000])
def test_scope_report_writes_and_ranks_each_review_once(
    spark, shop, tmp_path, min_file_rows
):
    store = TableStore(spark, str(tmp_path))
    expected = SqlTables(shop)
    with configured(
        spark, {BROADCAST_BYTES_SETTING: 1000, MIN_FILE_ROWS_SETTING: min_file_rows}
    ):
        rows_read = _count_rows_read(
            spark, lambda: layers.analysis_scopes(spark, shop, store.root)
        )

    part_files = [
        path
        for name in FACT_AND_SCOPE_TABLES
        for path in Path(store.path(name)).rglob("*.parquet")
    ]
    assert sum(pq.read_metadata(path).num_rows for path in part_files) == len(
        expected["review_product_base"]
    )
    assert rows_read < 7 * len(REVIEWS)
    for name in (*FACT_AND_SCOPE_TABLES, "analysis_scopes"):
        assert_same_rows(store.read(name), expected[name])


@pytest.mark.parametrize(
    "conf", [{}, {BROADCAST_BYTES_SETTING: 200, SKEW_THRESHOLD_SETTING: 50}]
)
def test_evidence_scope_computes_reviews_once_and_preserves_counts(spark, shop, conf):
    settings = REFERENCE_SETTINGS.override(
        corpus={"min_group_reviews": 2, "usable_document_reviews": 2}
    )
    shared_plan, baseline_plan = (
        IssuePlan(CorpusPlan(WarehousePlan(Inputs(spark, shop), settings)))
        for _ in range(2)
    )
    cleaned_df = baseline_plan.corpus.reused("cleaned_documents")
    expected = evidence_funnel(
        baseline_plan.all_matches, cleaned_df, baseline_plan.document_matches, settings
    ).toArrow()

    with configured(spark, conf):
        assert_same_rows(shared_plan.issue_evidence_scope, expected)

    assert sum(expected["matched_review_count"].to_pylist()) > 0
    match_files, scope_files = (
        set(df.inputFiles())
        for df in (shared_plan.all_matches, shared_plan.corpus.modeling_scope)
    )
    assert (
        match_files
        and match_files == scope_files
        and not any("raw_reviews" in path for path in match_files)
    )
