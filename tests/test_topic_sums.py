"""Tests for the aggregates collected to the driver on each pass of topic model fitting."""

from __future__ import annotations

import numpy as np

from starsift.operators.topics.factorisation import factorise
from starsift.settings import TopicSettings


def test_each_pass_collects_one_row_regardless_of_partition_count(spark, monkeypatch):
    vectors_df = spark.range(0, 600, 1, 6).selectExpr(
        "array(int(sqrt(id % 9))) AS term_indices", "array(1D) AS weights"
    )
    (single_partition_fit,) = factorise(vectors_df.coalesce(1), 3, [2], TopicSettings())
    collected = []
    original_to_arrow = type(vectors_df).toArrow
    monkeypatch.setattr(
        type(vectors_df),
        "toArrow",
        lambda df: collected.append(original_to_arrow(df)) or collected[-1],
    )

    (multi_partition_fit,) = factorise(vectors_df, 3, [2], TopicSettings())

    assert {len(sums) for sums in collected} == {1}
    assert np.array_equal(multi_partition_fit.topics, single_partition_fit.topics)
