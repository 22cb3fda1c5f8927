"""Tests for physical plan properties and approximation accuracy that matter at scale."""

from __future__ import annotations

import re

import pytest

from starsift.operators.frames import BROADCAST_BYTES_SETTING
from starsift.operators.ordering import top_n_per_group
from starsift.operators.warehouse import policy
from starsift.plans.corpus import CorpusPlan
from starsift.plans.issues import IssuePlan
from starsift.plans.topics import TopicPlan
from starsift.plans.warehouse import WarehousePlan
from starsift.queries.text import clean_review_text
from starsift.sources.inputs import Inputs
from tests.sketch_checks import check_approximate_cutoffs, check_price_distribution
from tests.support import assert_same_rows, configured, get_executed_plan

UNTRUNCATED_PLAN_CONF = {
    "spark.sql.debug.maxToStringFields": 1000,
    "spark.sql.maxMetadataStringLength": 1000,
}


def _get_union_branches(plan: str) -> list[str]:
    """Return the child subtrees of the topmost Union node in a plan string."""
    indent, subtree = re.search(
        r"^([ :+-]*)Union\n((?s:.*))", plan, re.MULTILINE
    ).groups()
    return re.split(rf"^.{{{len(indent)}}}[:+]- ", subtree, flags=re.MULTILINE)[1:]


def test_price_sketch_rank_error_is_within_one_percent(warehouse, stated):
    check_price_distribution(warehouse, stated)


def test_approximate_cutoff_rank_error_is_within_one_percent(warehouse, stated):
    check_approximate_cutoffs(warehouse, stated)


def test_product_filter_uses_broadcast_join_when_small_and_skew_join_otherwise(spark):
    products_df = (
        spark.range(500)
        .selectExpr("'Books' AS category_name", "string(id) AS parent_asin")
        .distinct()
    )
    reviews_df = spark.range(0, 30_000, 1, 12).selectExpr(
        "'Books' AS category_name",
        "string(if(id % 3 = 0, 0, id % 1000)) AS parent_asin",
        "md5(string(id)) AS text",
    )
    assert "BroadcastHashJoin" in get_executed_plan(
        policy.filter_reviews_by_products(reviews_df, products_df)
    )

    skew_join_conf = {
        BROADCAST_BYTES_SETTING: 1000,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 3,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    with configured(spark, skew_join_conf):
        filtered_df = policy.filter_reviews_by_products(reviews_df, products_df)
        assert "skew=true" in get_executed_plan(filtered_df)
        assert "skew=true" in get_executed_plan(
            filtered_df.groupBy(*filtered_df.columns).count()
        )


def test_profile_prunes_columns_and_aggregates_before_joining(warehouse):
    plan = get_executed_plan(WarehousePlan(warehouse.inputs).rating_distribution)

    assert (
        "ReadSchema: struct<category_name:string,parent_asin:string,rating:double>"
        in plan
    )
    assert re.search(
        r"keys=\[category_name#\d+, parent_asin#\d+, .*rating.*partial_count", plan
    )


def test_expensive_text_expressions_run_once_per_row_in_the_jvm(spark, warehouse):
    with configured(spark, UNTRUNCATED_PLAN_CONF):
        plan = get_executed_plan(
            CorpusPlan(WarehousePlan(warehouse.inputs)).modeling_texts
        )

    assert "EqualTo(category_name,Electronics)" in plan
    assert plan.count(r"\P{Alnum}(?:") == plan.count("$1$1") == 1
    assert not re.search("Python|CartesianProduct|NestedLoop|SinglePartition", plan)


def test_plans_are_independent_of_input_file_count(spark, warehouse, tmp_path):
    def get_plan_operators(file_count: int) -> list[list[str]]:
        input_dir = tmp_path / str(file_count)
        reviews_df = warehouse.inputs["raw_reviews"].limit(500)
        reviews_df.repartition(file_count).write.parquet(
            f"{input_dir}/raw_reviews.parquet"
        )
        warehouse.inputs["text_rewrites"].write.parquet(
            f"{input_dir}/text_rewrites.parquet"
        )
        results = [
            clean_review_text(spark, str(input_dir)),
            WarehousePlan(Inputs(spark, str(input_dir))).distinct_reviews,
        ]
        return [
            re.findall(
                r"[:+]- (\w+)", df._jdf.queryExecution().executedPlan().toString()
            )
            for df in results
        ]

    assert get_plan_operators(1) == get_plan_operators(50)


def test_unique_reviews_are_neither_shuffled_nor_ranked(warehouse):
    plan = WarehousePlan(warehouse.inputs)

    unique_branch, duplicate_branch = _get_union_branches(
        get_executed_plan(plan.review_base)
    )

    assert "Window" in duplicate_branch and not re.search(
        "Window|hashpartitioning", unique_branch
    )
    assert (
        0
        < plan.repeats.split(plan.core_reviews)[1].count()
        < 0.06 * plan.core_reviews.count()
    )


def test_duplicate_filter_false_positives_do_not_change_results(
    spark, warehouse, stated
):
    with configured(spark, {BROADCAST_BYTES_SETTING: 1000}):
        plan = WarehousePlan(warehouse.inputs)
        unique_count, candidate_count = (
            df.count() for df in plan.repeats.split(plan.core_reviews)
        )
        assert unique_count > candidate_count > 0.1 * unique_count
        assert_same_rows(plan.review_base, stated["review_base"])


def test_comparable_product_filter_precedes_deduplication_shuffle(warehouse):
    unique_branch, duplicate_branch = _get_union_branches(
        get_executed_plan(CorpusPlan(WarehousePlan(warehouse.inputs)).modeling_scope)
    )

    assert "hashpartitioning" not in unique_branch
    assert (
        "BroadcastHashJoin [parent_asin"
        in duplicate_branch.split("Exchange hashpartitioning")[1]
    )


def test_issue_report_cleans_and_matches_once_without_checkpointing_text(
    spark, warehouse, monkeypatch
):
    checkpointed_columns = set()
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: checkpointed_columns.update(df.columns) or original_checkpoint(df),
    )

    with configured(spark, UNTRUNCATED_PLAN_CONF):
        plan = get_executed_plan(
            IssuePlan(CorpusPlan(WarehousePlan(warehouse.inputs))).bucket_overview
        )

    text_columns = {
        "review_text",
        "review_text_clean",
        "review_text_for_modeling",
        "aggregated_text",
        "reviews",
        "matches",
    }
    assert checkpointed_columns and not checkpointed_columns & text_columns
    assert plan.count("$1$1") == plan.count(r"\W+") == 1


@pytest.mark.parametrize(
    "report, is_checkpointed",
    [
        ("topic_assignments", False),
        ("topic_clipping_bias", False),
        ("representative_documents", False),
        ("topic_cohort_lift", False),
        ("topic_segments", False),
        ("topic_breadth", False),
        ("topic_exposure", False),
        ("topic_overview", False),
        ("topic_summary", True),
    ],
)
def test_topic_assignments_are_computed_once_and_checkpointed_only_when_reused(
    topics, report, is_checkpointed
):
    plan = TopicPlan(topics.corpus)
    plan.topic_matrix, plan.vocabulary, plan.vectors = (
        topics.topic_matrix,
        topics.vocabulary,
        topics.vectors,
    )

    optimized_plan = (
        getattr(plan, report)._jdf.queryExecution().optimizedPlan().toString()
    )

    assert optimized_plan.count("EvalPython") == (0 if is_checkpointed else 1)


def test_large_top_n_is_computed_per_subgroup_first(spark):
    df = spark.range(60_000).selectExpr(
        "if(id < 0, 'none', 'all') AS kind", "id * 7919 % 60000 AS value"
    )

    top_df = top_n_per_group(df, ["kind"], ["value"], 5_000, "place")

    assert re.search(r"hashpartitioning\(kind#\d+, _w0", get_executed_plan(top_df))
    assert sorted(top_df.collect()) == [
        ("all", value, value + 1) for value in range(5_000)
    ]
