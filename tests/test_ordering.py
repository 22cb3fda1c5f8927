"""Tests that compare row numbers, running totals and percentiles with in-memory sorted results."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import desc, spark_partition_id

from starsift.operators import ordering
from starsift.operators.frames import union_all
from starsift.operators.ordering import (
    SKEW_THRESHOLD_SETTING,
    detect_skewed_keys,
    magnitude_bucket,
    number_rows_skew_aware,
    with_running_totals,
    top_n_per_group,
)
from starsift.operators.percentiles import (
    PercentileSpec,
    compute_percentile_cutoffs,
    compute_interpolated_percentiles,
    compute_medians,
)
from tests.support import configured, get_executed_plan, create_dataframe, to_records


@pytest.fixture(scope="module")
def values() -> list[tuple[str | None, float | None, int]]:
    rng = random.Random(7)
    rows = [
        ("spread", rng.lognormvariate(0, 4) * rng.choice([-1, 1]), rng.randint(1, 9))
        for _ in range(300)
    ]
    rows += [("close", 1 + rng.random() * 1e-9, 1) for _ in range(100)]
    rows += [
        ("tied", rng.choice([0.0, 0.0, 0.0, 2.5]), rng.randint(1, 1000))
        for _ in range(20)
    ]
    return [
        *rows,
        (None, 4.0, 1),
        (None, 6.0, 1),
        ("single", 3.0, 1),
        ("single", None, 50),
    ]


def _get_sorted_group_values(rows, group):
    return sorted(
        (value, weight)
        for key, value, weight in rows
        if key == group and value is not None
    )


def test_running_totals_follow_sort_order_across_buckets(spark, values):
    rows = [
        (group, value, weight, index)
        for index, (group, value, weight) in enumerate(values)
        if value is not None
    ]
    rows += [("spread", math.inf, 2, -1), ("spread", -math.inf, 3, -2)]
    df = create_dataframe(spark, "g string, v double, w bigint, id bigint", rows)

    totals = to_records(
        with_running_totals(
            df, ["g"], -magnitude_bucket("v"), [desc("v"), "id"], "w", {"total": "w"}
        )
    )

    assert len(totals) == len(rows)
    for group in {row[0] for row in rows}:
        sorted_rows = sorted(
            (row for row in totals if row["g"] == group),
            key=lambda row: (-row["v"], row["id"]),
        )
        expected = list(itertools.accumulate(row["w"] for row in sorted_rows))
        assert [row["running_total"] for row in sorted_rows] == expected
        assert {row["total"] for row in sorted_rows} == {expected[-1]}


def test_cutoffs_match_weighted_nearest_rank_percentiles(spark, values):
    percentiles = (1, 10, 50, 75, 100)
    df = create_dataframe(spark, "g string, v double, w bigint", values)

    cutoffs = to_records(
        compute_percentile_cutoffs(
            df,
            ["g"],
            [
                PercentileSpec("v", percentiles, weight="w"),
                PercentileSpec("w", [50], where="false"),
            ],
        )
    )

    assert len(cutoffs) == 5
    for row in cutoffs:
        expanded = [
            value
            for value, weight in _get_sorted_group_values(values, row["g"])
            for _ in range(weight)
        ]
        assert [row[f"v_p{p}"] for p in percentiles] == [
            expanded[-(-p * len(expanded) // 100) - 1] for p in percentiles
        ]
        assert row["w_p50"] is None


def test_interpolated_percentiles_match_numpy(spark, values):
    df = create_dataframe(spark, "g string, v double, w bigint", values)
    medians = {
        row["g"]: row["median_v"]
        for row in to_records(compute_medians(df, ["g"], ["v"]))
    }

    for row in to_records(
        compute_interpolated_percentiles(df, ["g"], ["v"], [1, 25, 99])
    ):
        expected = np.percentile(
            [value for value, _ in _get_sorted_group_values(values, row["g"])],
            [1, 25, 50, 99],
        )
        assert [row["p01"], row["p25"], medians[row["g"]], row["p99"]] == pytest.approx(
            expected, rel=1e-12
        )


def test_skewed_group_of_identical_rows_is_numbered_across_partitions(spark):
    rows = (
        [(None, "same")] * 3000
        + [(None, "first"), (None, None)]
        + [(f"g{n % 400}", f"{n:04}") for n in range(3000)]
    )
    df = create_dataframe(spark, "g string, k string", rows)

    with configured(
        spark,
        {
            SKEW_THRESHOLD_SETTING: 100,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        numbered_dfs = number_rows_skew_aware(
            df, ["g"], ["k"], {"size": "1"}, detect_skewed_keys(df, ["g"])
        )
        numbered_rows = to_records(
            union_all(numbered_dfs).withColumn("task", spark_partition_id())
        )

    for group, size in Counter(group for group, _ in rows).items():
        group_rows = sorted(
            (row for row in numbered_rows if row["g"] == group),
            key=lambda row: row["position"],
        )
        assert [(row["position"], row["size"]) for row in group_rows] == [
            (n + 1, size) for n in range(size)
        ]
        assert [row["k"] or "" for row in group_rows] == sorted(
            row["k"] or "" for row in group_rows
        )
    assert (
        max(Counter(row["task"] for row in numbered_rows if row["g"] is None).values())
        < 2000
    )


def test_no_skew_is_detected_in_uniform_or_small_data(spark):
    assert detect_skewed_keys(spark.range(1000).selectExpr("1 AS key"), ["key"]) is None
    with configured(spark, {SKEW_THRESHOLD_SETTING: 1}):
        assert detect_skewed_keys(spark.range(10_000), ["id"]) is None
        assert detect_skewed_keys(spark.range(0), ["id"]) is None


def test_top_n_per_group_limits_rows_before_shuffle(spark):
    top_df = top_n_per_group(
        spark.range(1000).selectExpr("id", "id % 2 AS g"),
        ["g"],
        [desc("id")],
        2,
        "place",
    )

    assert "Partial" in get_executed_plan(top_df)
    assert sorted(map(tuple, top_df.collect())) == [
        (996, 0, 2),
        (997, 1, 2),
        (998, 0, 1),
        (999, 1, 1),
    ]


@pytest.mark.parametrize("size", [1, 150, 5000])
def test_histogram_prefilter_preserves_top_n_results(spark, monkeypatch, size):
    monkeypatch.setattr(ordering, "_MAX_MERGED_ROWS", 0)
    df = spark.range(2000).selectExpr("id", "id * id % 37 AS score")

    top_df = ordering.top_n_by_score(df, "score", "id", size)

    assert [row.id for row in top_df.collect()] == sorted(
        range(2000), key=lambda n: (-(n * n % 37), n)
    )[:size]
