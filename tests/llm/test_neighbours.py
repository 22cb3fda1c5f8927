"""Tests for vantage-point trees and sharded nearest-neighbour search."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from starsift.llm import neighbours, queries, sql
from starsift.llm.vantage_tree import TopKNeighbours, VantageTree
from starsift.llm.vector_regions import Regions
from starsift.operators.frames import BROADCAST_BYTES_SETTING
from tests.llm.support import run_reference_sql, with_clashing_columns
from tests.support import assert_same_rows, configured

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def _brute_force_knn(
    points: np.ndarray, query_ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    distances = np.sqrt(((points[query_ids, None] - points) ** 2).sum(axis=2))
    distances[np.arange(len(query_ids)), query_ids] = np.inf
    ids = distances.argsort(axis=1, kind="stable")[:, :k]
    return ids, np.take_along_axis(distances, ids, 1)


def _search_vantage_tree(
    points: np.ndarray, query_ids: np.ndarray, relaxation: float, leaf_size: int
) -> tuple[TopKNeighbours, int]:
    top_k = TopKNeighbours(query_ids, points[query_ids], 10)
    return top_k, VantageTree.build(np.arange(len(points)), points, leaf_size).search(
        top_k, relaxation
    )


@pytest.mark.parametrize("leaf_size", [1, 16, 1000])
@pytest.mark.parametrize("offset", [0.0, 1e7])
def test_relaxation_of_one_is_exact_with_ties_and_large_offsets(leaf_size, offset):
    points = np.random.default_rng(0).integers(0, 5, (700, 3)) / 10 + offset
    query_ids = np.arange(0, 700, 9)

    top_k, _ = _search_vantage_tree(points, query_ids, 1.0, leaf_size)

    exact_ids, exact_scores = _brute_force_knn(points, query_ids, 10)
    assert (top_k.ids == exact_ids).all() and (top_k.scores == exact_scores).all()


def test_higher_relaxation_visits_fewer_points_within_approximation_bound():
    points = np.random.default_rng(1).normal(size=(4000, 6))
    query_ids = np.arange(100)
    exact_ids, exact_scores = _brute_force_knn(points, query_ids, 10)

    results, visit_counts = zip(
        *(
            _search_vantage_tree(points, query_ids, factor, 16)
            for factor in (0.0, 1.0, queries.RELAXATION, 4.0)
        )
    )

    assert (
        400_000 == visit_counts[0] > visit_counts[1] > visit_counts[2] > visit_counts[3]
    )
    assert (
        np.mean(
            [
                np.isin(actual, expected)
                for actual, expected in zip(results[2].ids, exact_ids)
            ]
        )
        >= 0.9
    )
    assert (results[3].scores <= 4.0 * exact_scores).all() and (
        results[3].ids != exact_ids
    ).any()


def test_search_across_shards_and_blocks_is_exact_with_duplicate_vectors(spark):
    points = np.random.default_rng(2).normal(size=(900, 5))
    query_ids = np.arange(0, 900, 10)
    points[::3] = points[0]
    vectors = spark.createDataFrame(
        pa.table({"vec_id": range(900), "embedding": points.tolist()})
    )
    index = neighbours.build_index(vectors, shard_rows=200, leaf_size=8)

    actual = neighbours.search(
        index, vectors.filter("vec_id % 10 = 0"), block_rows=40
    ).collect()

    shard_sizes = [len(tree.ids) // 8 for tree in index.trees.collect()]
    assert (len(shard_sizes), sum(shard_sizes)) == (5, 900) and max(shard_sizes) < 250
    assert [row.vec_id for row in sorted(actual)] == _brute_force_knn(
        points, query_ids, 10
    )[0].ravel().tolist()
    assert (
        0.5
        < neighbours.recall_at_k(
            index, vectors.filter("vec_id % 10 = 1"), relaxation=30.0
        )
        < 1
    )


def _make_clustered_points(num_points: int, dimension: int) -> np.ndarray:
    rng = np.random.default_rng(4)
    return rng.normal(size=(8, dimension))[
        rng.integers(0, 8, num_points)
    ] * 30 + rng.normal(size=(num_points, dimension))


def _route_queries_to_shards(
    points: np.ndarray, query_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's shard and a query-by-shard mask of the shards each query probes."""
    ids = np.arange(len(points))
    regions = Regions(
        pa.table({"vec_id": ids[::10], "embedding": points[::10].tolist()}),
        len(points),
        shard_rows=100,
    )
    shards = regions.shards(points, ids)
    search_bounds = regions.horizons(points[query_ids], query_ids, 10)
    probe_mask = np.zeros((len(query_ids), shards.max() + 1), bool)
    for shard in np.unique(shards):
        probe_mask[regions.visitors(shard, points[query_ids], search_bounds), shard] = (
            True
        )
    return shards, probe_mask


def test_routing_prunes_most_shards_of_clustered_vectors_without_losing_neighbours():
    points = _make_clustered_points(20_000, 8)
    query_ids = np.arange(0, 20_000, 401)

    shards, probe_mask = _route_queries_to_shards(points, query_ids)

    assert np.take_along_axis(
        probe_mask, shards[_brute_force_knn(points, query_ids, 10)[0]], 1
    ).all()
    assert probe_mask.mean() < 0.3


@pytest.mark.parametrize("offset", [0.0, 1e7])
def test_routing_does_not_prune_regions_with_tied_neighbours(offset):
    points = np.random.default_rng(5).integers(0, 6, (6000, 3)) / 10 + offset
    query_ids = np.arange(0, 6000, 29)

    shards, probe_mask = _route_queries_to_shards(points, query_ids)

    assert np.take_along_axis(
        probe_mask, shards[_brute_force_knn(points, query_ids, 10)[0]], 1
    ).all()


@pytest.mark.parametrize("sample_bytes", [0, 4000, 2**20])
def test_region_partitioning_keeps_search_exact_and_handles_skew_for_any_sample_size(
    spark, sample_bytes
):
    points = _make_clustered_points(3000, 4)
    query_ids = np.arange(0, 3000, 20)
    points[::3] = points[0]
    low_dim_points = [[1.0], [3.0]]
    vectors = spark.createDataFrame(
        pa.table({"vec_id": range(3002), "embedding": points.tolist() + low_dim_points})
    )
    index = neighbours.build_index(
        vectors,
        shard_rows=100,
        leaf_size=16,
        region_rows=200,
        sample_bytes=sample_bytes,
    )

    actual = neighbours.search(index, vectors.filter("vec_id % 20 = 0")).collect()

    shard_sizes = [len(tree.ids) // 8 for tree in index.trees.collect()]
    assert sum(shard_sizes) == 3002 and max(shard_sizes) < 250
    assert [row.vec_id for row in sorted(actual)] == [
        *_brute_force_knn(points, query_ids, 10)[0].ravel().tolist(),
        3001,
    ]


def test_queries_over_broadcast_limit_are_batched_without_losing_results(
    spark, monkeypatch
):
    points = np.random.default_rng(3).normal(size=(600, 6))
    batch_sizes = []
    original_broadcast = spark.sparkContext.broadcast
    vectors = spark.createDataFrame(
        pa.table({"vec_id": range(600), "embedding": points.tolist()})
    )
    index = neighbours.build_index(vectors, shard_rows=30, leaf_size=8)
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda rows: batch_sizes.append(len(rows)) or original_broadcast(rows),
    )

    with configured(spark, {BROADCAST_BYTES_SETTING: 200 * 64}):
        actual = neighbours.search(index, vectors, block_rows=50).collect()

    assert (len(batch_sizes), sum(batch_sizes)) == (3, 600) and max(batch_sizes) < 250
    assert [row.vec_id for row in sorted(actual)] == _brute_force_knn(
        points, np.arange(600), 10
    )[0].ravel().tolist()


@pytest.mark.parametrize(
    "value, point_type", [(0.5, "float32"), (0.1, "float64"), (1e100, "float64")]
)
def test_points_are_stored_as_float32_only_when_lossless(spark, value, point_type):
    vectors = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, value])], VECTOR_SCHEMA)

    index = neighbours.build_index(vectors)

    assert index.trees.first().point_type == point_type
    assert [row.score for row in neighbours.search(index, vectors).collect()] == [
        value,
        value,
    ]


def test_sample_embeddings_match_reference_sql(spark, data_dir):
    expected = run_reference_sql(data_dir, sql.EXACT_NEIGHBOURS).select(
        ["query_id", "rank", "vec_id", "score"]
    )
    assert_same_rows(queries.nearest_neighbours(spark, data_dir), expected)


def test_ignores_invalid_vectors_and_returns_all_neighbours_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (1, [0.0, 1.0]),
        (1, [0.0, 1.0]),
        (2, [3.0, 5.0]),
        (2, [9.0, 9.0]),
        (3, [1.0]),
        (None, [0.0, 1.0]),
    ]
    vectors = with_clashing_columns(
        spark.createDataFrame([*rows, *enumerate(invalid_vectors, 10)], VECTOR_SCHEMA)
    )

    actual = neighbours.search(neighbours.build_index(vectors), vectors).collect()

    assert sorted(map(tuple, actual)) == [(1, 1, 2, 5.0), (2, 1, 1, 5.0)]


def test_empty_index_or_query_set_returns_no_rows(spark):
    empty_df = spark.createDataFrame([], VECTOR_SCHEMA)
    single_row_df = spark.createDataFrame([(1, [1.0])], VECTOR_SCHEMA)
    assert (
        neighbours.search(neighbours.build_index(empty_df), single_row_df).collect()
        == []
    )
    assert (
        neighbours.search(neighbours.build_index(single_row_df), empty_df).collect()
        == []
    )
