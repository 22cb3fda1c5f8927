"""Tests for the shuffle and write volume of the stored review layers. All reviews are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from starsift.operators.frames import BROADCAST_BYTES_SETTING, join_skewed
from starsift.plans.warehouse import SCOPE_TABLES, WarehousePlan
from starsift.sources.inputs import Inputs
from starsift.sources.store import (
    MIN_FILE_ROWS_SETTING,
    Layout,
    TableStore,
    is_clustered_by,
)
from tests.support import (
    SqlTables,
    assert_same_rows,
    configured,
    get_executed_plan,
    create_dataframe,
    write_inputs,
)

LIMITED_BROADCAST_CONF = {
    BROADCAST_BYTES_SETTING: 1000,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def _count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute ``df`` and count the records written by shuffles whose schema includes ``column``."""

    def count_in_subtree(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return count_in_subtree(node.plan())
        shuffles_column = node.nodeName() == "Exchange" and column in list(
            node.schema().fieldNames()
        )
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_column
            else 0
        )
        return records_written + sum(
            count_in_subtree(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan().executedPlan())


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    """Write two months of reviews with a few duplicates. One product has half; the policy excludes some others."""
    defaults = {"category_name": "Books"}
    products = [
        defaults
        | {
            "parent_asin": f"P{n}",
            "title": "Atlas",
            "main_category": "Toys" if n % 7 == 1 else "Books",
        }
        for n in range(100)
    ]
    reviews = [
        defaults
        | {
            "parent_asin": f"P{n % 2 * n % 110}",
            "user_id": f"U{n}",
            "rating": 4.0,
            "timestamp_ms": n * 8_000_000,
        }
        | {"text": "The maps are clear and the binding is sturdy"}
        for n in range(600)
    ]
    tables = {"raw_reviews": reviews + reviews[::50], "raw_products": products}
    return write_inputs(
        tmp_path_factory.mktemp("shop"),
        category_policy=[("Books", "allow_main", "Books")],
        **tables,
    )


@pytest.fixture
def regrouped(spark, monkeypatch) -> Iterator[list[bool]]:
    """Record whether each table was rebalanced with a full shuffle before being written."""
    rebalance_flags = []
    original_arrange = Layout.arrange
    monkeypatch.setattr(
        Layout,
        "arrange",
        lambda layout, df: rebalance_flags.append(layout.rebalance)
        or original_arrange(layout, df),
    )
    with configured(spark, LIMITED_BROADCAST_CONF | {MIN_FILE_ROWS_SETTING: 20}):
        yield rebalance_flags


def test_layers_stay_clustered_by_month_without_rebalancing(
    spark, shop, regrouped, tmp_path
):
    plan = WarehousePlan(Inputs(spark, shop))
    store = TableStore(spark, str(tmp_path))
    max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")

    for name in (
        "core_reviews",
        "filtered_reviews",
        "review_base",
        "review_product_base",
    ):
        plan.save(store, name)
        assert_same_rows(store.read(name), SqlTables(shop)[name])

    assert regrouped == [False] * 4
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == max_partition_bytes


def test_is_clustered_by_distinguishes_clustered_and_unclustered_columns(spark):
    df = spark.range(0, 1000, 1, 10).selectExpr(
        "id div 100 AS grouped", "id % 10 AS scattered"
    )
    with configured(spark, {MIN_FILE_ROWS_SETTING: 50}):
        assert is_clustered_by(df, ["grouped"])
        assert not is_clustered_by(df, ["scattered"])


@pytest.mark.parametrize("how", ["inner", "left_semi"])
def test_skewed_join_matches_regular_join_with_null_and_duplicate_keys(spark, how):
    df = spark.range(900).selectExpr("nullif(id % 2 * id % 300, 7) AS key", "id")
    lookup_df = spark.range(400).selectExpr("nullif(id % 200, 9) AS key", "id AS value")
    with configured(spark, LIMITED_BROADCAST_CONF):
        assert_same_rows(
            join_skewed(df, lookup_df, ["key"], how),
            df.join(lookup_df, ["key"], how).toArrow(),
        )


def test_scopes_are_zstd_compressed_and_partitioned_by_month(spark, shop, tmp_path):
    plan = WarehousePlan(Inputs(spark, shop))
    store = TableStore(spark, str(tmp_path))
    plan.save(store, "review_product_base")
    plan.save(store, *SCOPE_TABLES)

    part_files = list(Path(store.path("text_scope")).glob("*/review_month=*/*.parquet"))
    assert [
        pq.read_metadata(path).row_group(0).column(0).compression for path in part_files
    ] == ["ZSTD"] * 2


def test_skewed_product_reviews_stay_distributed_across_partitions(spark, shop):
    with configured(spark, LIMITED_BROADCAST_CONF):
        plan = WarehousePlan(Inputs(spark, shop))
        plan.core_reviews = plan.core_reviews.repartition(6).localCheckpoint()
        reviews_df = plan.distinct_reviews_of(
            plan.core_products.select("parent_asin", "product_title")
        )
        partition_counts_df = reviews_df.groupBy(spark_partition_id()).agg(
            expr("count_if(parent_asin = 'P0')")
        )
        counts = [count for _, count in partition_counts_df.collect()]

    assert sum(counts) == 300 and max(counts) < 100


def test_writing_only_the_wide_fact_table_skips_rebalancing(
    spark, shop, regrouped, tmp_path
):
    fact_df = WarehousePlan(Inputs(spark, shop)).deliver(
        str(tmp_path), "review_product_base"
    )

    assert regrouped == [False]
    assert_same_rows(fact_df, SqlTables(shop)["review_product_base"])
    for path in tmp_path.rglob("*.parquet"):
        parent_asins = pq.ParquetFile(path).read()["parent_asin"].to_pylist()
        assert path.parent.name.startswith("review_month=") and parent_asins == sorted(
            parent_asins
        )


def test_duplicate_profile_shuffles_only_candidate_duplicates(spark, shop):
    profile_df = WarehousePlan(Inputs(spark, shop)).duplicate_review_profile

    assert 0 < _count_shuffled_rows(profile_df, "user_id") < 30
    assert_same_rows(profile_df, SqlTables(shop)["duplicate_review_profile"])


def test_stored_text_compresses_better_than_default_zstd(spark, tmp_path):
    rng = random.Random(5)
    sentences = [
        " ".join(f"word{rng.randrange(900)}" for _ in range(8)) for _ in range(8000)
    ]
    texts_df = create_dataframe(
        spark,
        "text string",
        [(". ".join(rng.choices(sentences, k=3)),) for _ in range(30_000)],
    ).coalesce(1)

    TableStore(spark, str(tmp_path)).write("stored", texts_df)
    texts_df.write.parquet(str(tmp_path / "plain"), compression="zstd")

    stored_bytes, baseline_bytes = (
        next((tmp_path / name).rglob("*.parquet")).stat().st_size
        for name in ("stored", "plain")
    )
    assert stored_bytes < 0.96 * baseline_bytes


def test_review_in_multiple_scopes_is_written_once(spark, tmp_path):
    defaults = {"category_name": "Books"}
    products = [
        defaults
        | {"parent_asin": f"P{n}", "title": "Atlas", "main_category": "Books"}
        | {
            "price": "9.99" if n % 2 else None,
            "features": '["Maps"]' if n // 2 else None,
        }
        for n in range(4)
    ]
    reviews = [
        defaults
        | {
            "parent_asin": f"P{n % 4}",
            "user_id": f"U{n}",
            "rating": 4.0,
            "timestamp_ms": n * 100_000_000 or None,
        }
        | {"text": "The maps are clear and the binding is sturdy" if n % 3 else None}
        for n in range(48)
    ]
    tables = {"raw_reviews": reviews + reviews[::7], "raw_products": products}
    input_dir = write_inputs(
        tmp_path / "in", category_policy=[("Books", "allow_main", "Books")], **tables
    )
    store = TableStore(spark, str(tmp_path / "out"))
    expected = SqlTables(input_dir)

    def save_and_verify(*names: str) -> None:
        plan = WarehousePlan(Inputs(spark, input_dir))
        plan.load(store, "review_product_base")
        plan.save(store, *names)
        for name in SCOPE_TABLES:
            assert_same_rows(store.read(name), expected[name])

    WarehousePlan(Inputs(spark, input_dir)).save(store, "review_product_base")
    save_and_verify(*SCOPE_TABLES)
    part_files = (tmp_path / "out").glob("*_scope/*/review_month=*/*.parquet")
    assert sum(pq.read_metadata(path).num_rows for path in part_files) == len(reviews)
    save_and_verify("text_scope", "general_scope")


def test_unmatched_skewed_key_is_not_shuffled(spark):
    df = spark.range(0, 3000, 1, 6).selectExpr(
        "if(id < 300, id, -1) AS key", "string(id) AS text"
    )
    lookup_df = spark.range(300).selectExpr("id AS key", "id AS value")
    with configured(spark, LIMITED_BROADCAST_CONF):
        joined_df = join_skewed(df, lookup_df, ["key"])
        assert _count_shuffled_rows(joined_df, "text") == joined_df.count() == 300


def test_rows_with_null_join_keys_are_not_shuffled(spark):
    df = spark.range(0, 3000, 1, 6).selectExpr(
        "if(id < 300, id, NULL) AS key", "string(id) AS text"
    )
    lookup_df = spark.range(301).selectExpr("nullif(id, 300) AS key", "id AS value")
    with configured(spark, LIMITED_BROADCAST_CONF):
        joined_df = join_skewed(df, lookup_df, ["key"])
        assert _count_shuffled_rows(joined_df, "text") == joined_df.count() == 300


@pytest.mark.parametrize("how", ["inner", "left_semi"])
def test_non_broadcast_rows_are_shuffled_once_and_stay_clustered_by_month(spark, how):
    df = spark.range(0, 900, 1, 4).selectExpr(
        "nullif(id % 300, 7) AS key", "nullif(id div 45, 3) AS month", "id"
    )
    lookup_df = spark.range(400).selectExpr(
        "nullif(id % 280, 9) AS key", "nullif(id, 5) AS value"
    )
    with configured(spark, LIMITED_BROADCAST_CONF):
        joined_df = join_skewed(df, lookup_df, ["key"], how, ["month"])

        assert len(re.findall(r"- Exchange ", get_executed_plan(joined_df))) == 1
        assert joined_df.select("month", spark_partition_id()).distinct().count() == 20
        assert_same_rows(joined_df, df.join(lookup_df, ["key"], how).toArrow())
