"""Tests for table storage, the checkpoint directory and settings."""

from __future__ import annotations

from datetime import date
from unittest import mock

import pyarrow.parquet as pq
import pytest

from starsift.plans.tables import Tables, table
from starsift.settings import LevelThresholds, Quota, Settings
from starsift.sources import inputs
from starsift.sources.scratch import get_checkpoint_folder
from starsift.sources.store import Layout, MissingTableError, TableStore
from tests.support import assert_same_rows, configured

PARITY_LAYOUT = Layout(partition_by=("parity",), cluster_by=("id",), rebalance=True)


def _numbers(spark, count: int):
    return spark.range(count).selectExpr("id % 2 AS parity", "-id AS id")


def test_write_overwrites_all_partitions_and_preserves_schema_when_empty(
    spark, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    store.write("numbers", _numbers(spark, 100), PARITY_LAYOUT)
    assert_same_rows(store.read("numbers"), _numbers(spark, 100))
    [odd_partition_file] = (tmp_path / "numbers").glob("*/parity=1/*.parquet")
    assert pq.read_table(odd_partition_file)["id"].to_pylist() == list(range(-99, 0, 2))

    with configured(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        store.write("numbers", _numbers(spark, 0), PARITY_LAYOUT)

    assert store.read("numbers").dtypes == [("parity", "bigint"), ("id", "bigint")]
    assert dict(store.row_counts(["numbers"]).collect()) == {"numbers": 0}


def test_failed_write_leaves_all_tables_unchanged(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.write_all({"numbers": _numbers(spark, 10), "others": _numbers(spark, 3)})
    failing_df = spark.range(100).selectExpr(
        "if(id = 99, raise_error('stopped by the test'), id) AS id"
    )

    with pytest.raises(Exception, match="stopped by the test"):
        store.write_all(
            {
                "others": _numbers(spark, 5),
                "numbers": failing_df,
                "new": _numbers(spark, 1),
            }
        )

    assert_same_rows(store.read("numbers"), _numbers(spark, 10))
    assert_same_rows(store.read("others"), _numbers(spark, 3))
    with pytest.raises(MissingTableError):
        store.read("new")


def test_truncated_manifest_is_skipped_and_previous_snapshot_stays_readable(
    spark, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    store.write("numbers", _numbers(spark, 10))
    (tmp_path / "numbers/_versions/000000000002.json").write_text(
        '{"id": "made up for the test", "sch'
    )
    snapshot_df = store.read("numbers")

    store.write("numbers", _numbers(spark, 4))

    assert (snapshot_df.count(), store.read("numbers").count()) == (10, 4)


class _RangePlan(Tables):
    @table
    def few(self):
        return self.spark.range(2)

    @table
    def more(self):
        return self.spark.range(3)


def test_resume_reuses_only_tables_committed_together_from_same_upstream_version(
    spark, tmp_path
):
    store = TableStore(spark, str(tmp_path))

    def resume(*names: str, built_on: str = "documents", **options) -> str:
        return _RangePlan(inputs.Inputs(spark, str(tmp_path))).resume(
            store, *names, built_on=built_on, **options
        )

    initial_id = resume("few", "more")
    assert resume("few", "more") == initial_id
    partial_rebuild_id = resume("few", overwrite=True)
    full_rebuild_id = resume("few", "more")
    assert (
        len(
            {
                initial_id,
                partial_rebuild_id,
                full_rebuild_id,
                resume("few", "more", built_on="newer documents"),
            }
        )
        == 4
    )


def test_plan_never_overwrites_a_table_it_reads(spark, tmp_path):
    plan = _RangePlan(inputs.Inputs(spark, str(tmp_path)))
    store = TableStore(spark, str(tmp_path))
    plan.save(store, "few")

    with pytest.raises(ValueError, match="new plan"):
        plan.save(store, "few")

    assert store.read("few").count() == 2


@pytest.mark.parametrize(
    ("conf", "folder"),
    [
        ({"spark.checkpoint.dir": "hdfs:///tmp"}, "hdfs:///tmp"),
        ({}, "hdfs:///sql/_checkpoints"),
    ],
)
def test_checkpoint_directory_is_on_shared_storage(conf, folder):
    sc = mock.Mock(getCheckpointDir=lambda: None)
    get_checkpoint_folder(
        mock.Mock(
            conf={"spark.sql.warehouse.dir": "hdfs:///sql", **conf}, sparkContext=sc
        )
    )
    sc.setCheckpointDir.assert_called_once_with(folder)


def test_oversized_rule_table_raises_instead_of_truncating(spark):
    with configured(spark, {inputs.MAX_RULES_SETTING: 5}):
        assert len(inputs.collect_rules(spark.range(5))) == 5
        with pytest.raises(ValueError, match="more than 5"):
            inputs.collect_rules(spark.range(6))


def test_settings_are_overridden_field_by_field():
    settings = Settings.from_toml(
        "[warehouse]\ntoday = 2030-05-01\nmonth_reviews.top = 7\n[topics]\nswept_topic_counts = [2]"
    )

    assert settings.warehouse.today == date(2030, 5, 1)
    assert settings.warehouse.month_reviews == LevelThresholds(7, 1_000)
    assert settings.topics.swept_topic_counts == (2,)
    assert settings.corpus == Settings().corpus
    with pytest.raises(ValueError, match="topic_cout"):
        Settings.from_toml("[topics]\ntopic_cout = 3")


def test_quota_scales_down_for_small_inputs():
    assert [Quota(25, 30).of(size) for size in (0, 30, 31, 750, 10**9)] == [
        0,
        1,
        2,
        25,
        25,
    ]
    assert Quota(15).of(30) == Quota(15).of(10**9) == 15
