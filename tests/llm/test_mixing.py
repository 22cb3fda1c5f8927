"""Tests for source mixing with dependent rounding."""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict

import numpy as np
import pytest

from starsift.llm import mixing, queries
from tests.llm.support import NO_BROADCAST_CONF, documents, with_clashing_columns
from tests.support import configured, create_dataframe


def _assert_near_targets(rows) -> None:
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    for source_rows in rows_by_source.values():
        target, sampling_rate = (
            source_rows[0].target,
            source_rows[0].target / source_rows[0].source_size,
        )
        assert source_rows[0].source_size == sum(row.size for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        assert all(
            np.floor(sampling_rate) <= row.copies <= np.ceil(sampling_rate) <= 2
            for row in source_rows
        )


def _collect_source_targets(spark, sizes, weights, budget) -> dict:
    sizes_df = create_dataframe(
        spark, "source string, source_size bigint", list(sizes.items())
    )
    return dict(
        mixing.allocate_source_targets(sizes_df, weights, budget, 2)
        .select("source", "target")
        .collect()
    )


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(spark):
    sizes = {"a": 10, "b": 100, "c": 500, None: 390, "d": 7}
    weights = {"a": 5, "b": 1, "c": 2, None: 1, "absent": 9}
    assert _collect_source_targets(spark, sizes, weights, 1420) == {
        "a": 20,
        "b": 200,
        "c": 800,
        None: 400,
        "d": 0,
    }
    assert _collect_source_targets(spark, {"a": 10}, weights, 1000) == {"a": 20}


def test_sums_weights_per_source_and_treats_null_or_negative_weights_as_zero(spark):
    rows = [("a", 0.5), ("a", 0.25), (None, 0.25), ("b", None), ("c", -1.0)]
    weights_df = with_clashing_columns(
        create_dataframe(spark, "source string, weight double", rows)
    )
    assert _collect_source_targets(
        spark, dict.fromkeys([*"abc", None], 100), weights_df, 200
    ) == {"a": 150, None: 50, "b": 0, "c": 0}


def test_targets_match_sequential_allocation_for_many_sources(spark):
    sizes = {f"site{index}": 1 + index**2 % 97 for index in range(120_000)}
    docs_df = spark.range(len(sizes)).selectExpr(
        "id AS doc_id",
        "concat('site', id) AS source",
        "repeat('w ', int(1 + id * id % 97)) AS text",
    )

    with configured(
        spark,
        {**NO_BROADCAST_CONF, "spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        actual_targets = dict(
            mixing.plan_mix(docs_df, queries.assign_round_robin_weights(docs_df))
            .select("source", "target")
            .collect()
        )

    weights = dict(zip(sorted(sizes), itertools.cycle((5, 2, 1))))
    remaining_words = 1.5 * sum(sizes.values())
    remaining_weight = sum(weights.values())
    for source in sorted(sizes, key=lambda source: sizes[source] / weights[source]):
        expected_target = min(
            remaining_words * weights[source] / remaining_weight, 2 * sizes[source]
        )
        assert abs(actual_targets[source] - expected_target) < 1e-6
        remaining_words = remaining_words - expected_target
        remaining_weight = remaining_weight - weights[source]


@pytest.mark.parametrize(
    "pair",
    [(0.3, 10, 0.3, 10), (0.9, 5, 0.8, 7), (0.5, 1000, 0.25, 3), (0.1, 1, 0.99, 400)],
)
def test_pivotal_sampling_step_rounds_one_probability_and_preserves_word_count_and_marginals(
    pair,
):
    first_prob, first_words, second_prob, second_words = pair
    outcomes = np.array(
        [
            mixing.pivotal_sampling_step(*pair, draw)
            for draw in np.arange(10_000) / 10_000
        ]
    )

    assert np.isin(outcomes, (0, 1)).any(axis=1).all()
    assert outcomes @ (first_words, second_words) == pytest.approx(
        first_prob * first_words + second_prob * second_words
    )
    assert outcomes.mean(axis=0) == pytest.approx((first_prob, second_prob), abs=1e-3)


def test_sample_sources_are_within_half_a_document_of_their_targets(spark, data_dir):
    rows = queries.source_mix(spark, data_dir).collect()

    _assert_near_targets(rows)
    assert sum({row.source: row.target for row in rows}.values()) == pytest.approx(
        1.5 * sum(row.size for row in rows)
    )


def test_deep_sampling_tree_is_exact_unbiased_and_independent_of_partitioning_and_batch_size(
    spark,
):
    texts = ["word " * 3, "word " * 40]
    docs_df = documents(
        spark,
        [
            (doc_id, texts[doc_id % 2], None, "hot" if doc_id % 7 else "rare")
            for doc_id in range(3000)
        ],
    )
    weights = {"hot": 9, "rare": 1}
    mix_config = mixing.MixConfig(budget=1.25, fan_in=16)

    rows = mixing.plan_mix(docs_df, weights, mix_config).collect()
    with configured(
        spark, {**NO_BROADCAST_CONF, "spark.sql.execution.arrow.maxRecordsPerBatch": 7}
    ):
        repartitioned_rows = mixing.plan_mix(
            docs_df.repartition(5), weights, mix_config
        ).collect()

    assert sorted(rows) == sorted(repartitioned_rows)
    _assert_near_targets(rows)
    for size in (3, 40):
        group_rows = [row for row in rows if (row.source, row.size) == ("hot", size)]
        assert np.mean([row.copies for row in group_rows]) == pytest.approx(
            group_rows[0].target / group_rows[0].source_size, abs=0.04
        )


def test_handles_nulls_duplicates_long_text_and_extra_columns(spark):
    rows = [
        *[(1, "a\xa0b c", None, "B")] * 2,
        (None, "d\te\x0bf", None, "B"),
        (2, None, None, "B"),
        (3, "", None, "a"),
        (4, "w " * 300_000, None, None),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    weights_df = queries.assign_round_robin_weights(docs_df)

    plan_rows = mixing.plan_mix(docs_df, weights_df).collect()
    mixed_df = mixing.mix_documents(docs_df, weights_df)

    assert dict(weights_df.collect()) == {"B": 5, "a": 2, None: 1}
    assert Counter(row[:5] for row in plan_rows) == {
        (1, 2, 7, 14.0, 4): 2,
        (None, 3, 7, 14.0, 6): 1,
        (2, 0, 7, 14.0, 0): 1,
        (3, 0, 0, 0.0, 0): 1,
        (4, 300_000, 300_000, 449_996.5, 300_000): 1,
    }
    assert mixed_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == {
        1: 4,
        None: 2,
        2: 2,
        4: 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert mixing.plan_mix(documents(spark, []), {}).collect() == []
