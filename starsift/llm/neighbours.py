"""Euclidean nearest-neighbour search with one vantage-point tree per shard.

The vector space is divided into regions, and each region is hash-partitioned by id into shards, so shards stay small
even when vectors are clustered or duplicated. Trees are never shuffled during a search; queries are broadcast in
passes of bounded size. Each task reads its trees sequentially, searches each with the queries that could have a
neighbour in its region, and keeps one top-k list per query. Only those lists are shuffled and merged.

Rows are skipped if the id or vector is null, or if the vector is empty, all zeros or has a null or non-finite element.
Duplicate ids are resolved by keeping the lexicographically smallest vector. Only vectors of the same dimension are
compared. Columns other than ``vec_id`` and ``embedding`` are ignored. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    exists,
    forall,
    isnotnull,
    lit,
    pmod,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from starsift.llm.batches import iter_rows
from starsift.llm.keys import deterministic_uniform
from starsift.llm.vantage_tree import TopKNeighbours, VantageTree
from starsift.llm.vector_regions import SAMPLES_PER_REGION, Regions, group_by_dimension
from starsift.operators.frames import get_broadcast_threshold, get_shuffle_partitions
from starsift.operators.ordering import top_n_per_group
from starsift.sources.scratch import materialize, new_scratch_folder

_TREES_SCHEMA = "dimension int, shard bigint, ids binary, points binary, vantages binary, radii binary, point_type string"
_CANDIDATES_SCHEMA = "query_id bigint, vec_id bigint, score double"
_NEIGHBOURS_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"


@dataclass(frozen=True)
class VectorIndex:
    """A sharded index: ``trees`` has one row per dimension and shard, and ``regions`` maps shards to regions."""

    trees: DataFrame
    regions: Broadcast[Regions]


def build_index(
    vectors: DataFrame,
    shard_rows: int = 8192,
    leaf_size: int = 128,
    region_rows: int = 16384,
    sample_bytes: int = 32 * 2**20,
) -> VectorIndex:
    """Index all valid vectors, with about ``shard_rows`` rows per shard and ``region_rows`` rows per region.

    Regions are fitted on a deterministic sample of at most ``sample_bytes``; reaching that cap gives larger regions.
    Points are stored as float32 when the conversion is lossless. Distances are always computed in float64.
    """
    n_rows, max_dimension = vectors.selectExpr(
        "count(*)", "coalesce(max(array_size(embedding)), 0)"
    ).first()
    n_samples = min(
        -(-n_rows * SAMPLES_PER_REGION // region_rows),
        sample_bytes // (8 * (max_dimension + 1)),
    )
    draw = deterministic_uniform("vec_id")
    sample = (
        _filter_valid_vectors(vectors)
        .where(draw * n_rows < n_samples)
        .orderBy(draw)
        .limit(n_samples)
        .toArrow()
    )
    regions = vectors.sparkSession.sparkContext.broadcast(
        Regions(sample, n_rows, shard_rows)
    )

    def assign_shards(points: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        return regions.value.shards(points, hashes)

    def build_tree(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        dimension, shard_id = (part.as_py() for part in key)
        _, points = next(group_by_dimension(shard["embedding"]))
        tree = _serialise_tree(
            VantageTree.build(shard["vec_id"].to_numpy(), points, leaf_size)
        )
        columns = {name: [value] for name, value in tree.items()}
        return pa.table(
            {
                "dimension": pa.array([dimension], pa.int32()),
                "shard": [shard_id],
                **columns,
            }
        )

    # These partitions set search parallelism. Byte size does not reflect search cost, so they must not be coalesced.
    trees = (
        _filter_valid_vectors(vectors)
        .withColumn(
            "shard", _map_vectors(assign_shards, xxhash64("vec_id"), pa.int64())
        )
        .repartition(
            min(max(-(-n_rows // shard_rows), 1), get_shuffle_partitions(vectors)),
            "dimension",
            "shard",
        )
        .groupBy("dimension", "shard")
        .applyInArrow(build_tree, _TREES_SCHEMA)
    )
    return VectorIndex(materialize(trees), regions)


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    relaxation: float = 1.0,
    block_rows: int = 4096,
) -> DataFrame:
    """Find each query's ``k`` nearest neighbours, excluding the row with the query's own id.

    Returns ``query_id``, ``rank``, ``vec_id`` and the exact ``score``. Ranks start at 1, and ties go to the smaller id.
    A query with fewer than ``k`` candidates returns all of them. A ``relaxation`` of 1 gives an exact search. Larger
    values prune more, and each returned distance is at most ``relaxation`` times the true distance at that rank.
    A value of 0 disables pruning, giving a brute-force search.

    Each tree is searched with ``block_rows`` queries at a time. Queries are split evenly into passes based on their
    total size. Each pass broadcasts up to about the session's broadcast threshold, or one block if that is larger.
    """
    spark = queries.sparkSession
    regions = index.regions

    def compute_bounds(points: np.ndarray, ids: np.ndarray) -> np.ndarray:
        return regions.value.horizons(points, ids, k)

    bound = (
        _map_vectors(compute_bounds, col("vec_id"), pa.float64())
        if relaxation
        else lit(float("inf"))
    )
    valid_queries = materialize(
        _filter_valid_vectors(queries).select(
            "vec_id", "embedding", bound.alias("horizon")
        )
    )
    n_rows, n_bytes = valid_queries.selectExpr(
        "count(*)", "coalesce(sum(8L * (size(embedding) + 2)), 0)"
    ).first()
    n_passes = max(
        min(
            -(-n_bytes // max(get_broadcast_threshold(valid_queries), 1)),
            -(-n_rows // block_rows),
        ),
        1,
    )
    path = new_scratch_folder(spark)
    for pass_id in range(n_passes):
        broadcast = spark.sparkContext.broadcast(
            valid_queries.where(_hash_partition_id(n_passes) == pass_id).toArrow()
        )
        candidates = _search_candidates(index, broadcast, k, relaxation, block_rows)
        top_n_per_group(
            candidates, ["query_id"], ["score", "vec_id"], k, "rank"
        ).write.parquet(path, mode="append")
        broadcast.destroy()
    return spark.read.schema(_NEIGHBOURS_SCHEMA).parquet(path)


def recall_at_k(
    index: VectorIndex, queries: DataFrame, k: int = 10, relaxation: float = 1.0
) -> float:
    """Return recall@k for the given ``relaxation`` against a brute-force search, or 1 if there are no neighbours."""
    retrieved = search(index, queries, k, relaxation).select(
        "query_id", "vec_id", lit(True).alias("is_found")
    )
    joined = search(index, queries, k, relaxation=0.0).join(
        retrieved, ["query_id", "vec_id"], "left"
    )
    hits, total = joined.agg(count("is_found"), count("*")).first()
    return hits / total if total else 1.0


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Drop invalid rows, deduplicate by id and add a ``dimension`` column."""
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    return (
        vectors.where(
            isnotnull("vec_id")
            & is_finite
            & exists("embedding", lambda value: value != 0)
        )
        .groupBy(col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
        .withColumn("dimension", size("embedding"))
    )


def _hash_partition_id(n_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_partitions))


def _map_vectors(
    func: Callable[[np.ndarray, np.ndarray], np.ndarray],
    arg_col: Column,
    dtype: pa.DataType,
) -> Column:
    """Apply ``func`` to the embeddings as an Arrow UDF.

    ``func`` takes a matrix of same-dimension vectors and their ``arg_col`` values, and returns one value per vector.
    """

    def map_batch(embeddings: pa.Array, arg_values: pa.Array) -> pa.Array:
        results = np.empty(len(embeddings), dtype.to_pandas_dtype())
        for indices, points in group_by_dimension(embeddings):
            results[indices] = func(points, arg_values.to_numpy()[indices])
        return pa.array(results, dtype)

    return arrow_udf(map_batch, from_arrow_type(dtype))("embedding", arg_col)


def _search_candidates(
    index: VectorIndex,
    queries: Broadcast[pa.Table],
    k: int,
    relaxation: float,
    block_rows: int,
) -> DataFrame:
    """Return each query's ``k`` nearest neighbours per task, using results from earlier trees to prune later ones."""
    regions = index.regions

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = list(_iter_query_blocks(queries.value, k, block_rows))
        for row in iter_rows(batches, at_once=1):
            tree = _deserialise_tree(row)
            for top_k, bounds in blocks:
                if top_k.queries.shape[1] == row["dimension"]:
                    tree.search(
                        top_k,
                        relaxation,
                        regions.value.visitors(row["shard"], top_k.queries, bounds),
                    )
        for top_k, _ in blocks:
            query_idx, rank_idx = np.nonzero(np.isfinite(top_k.scores))
            columns = [
                top_k.query_ids[query_idx],
                top_k.ids[query_idx, rank_idx],
                top_k.scores[query_idx, rank_idx],
            ]
            yield pa.record_batch(columns, ["query_id", "vec_id", "score"])

    return index.trees.mapInArrow(search_partition, _CANDIDATES_SCHEMA)


def _iter_query_blocks(
    queries: pa.Table, k: int, block_rows: int
) -> Iterator[tuple[TopKNeighbours, np.ndarray]]:
    """Yield empty top-k lists and distance bounds for each block of same-dimension queries."""
    ids = queries["vec_id"].to_numpy()
    bounds = queries["horizon"].to_numpy()
    for indices, points in group_by_dimension(queries["embedding"]):
        for start in range(0, len(indices), block_rows):
            block = slice(start, start + block_rows)
            yield TopKNeighbours(ids[indices[block]], points[block], k), bounds[
                indices[block]
            ]


def _serialise_tree(tree: VantageTree) -> dict[str, bytes | str]:
    with np.errstate(over="ignore"):
        points_f32 = tree.points.astype(np.float32)
    points = points_f32 if np.array_equal(points_f32, tree.points) else tree.points
    arrays = vars(tree) | {"points": points}
    return {name: array.tobytes() for name, array in arrays.items()} | {
        "point_type": points.dtype.name
    }


def _deserialise_tree(row: dict[str, Any]) -> VantageTree:
    points = (
        np.frombuffer(row["points"], row["point_type"])
        .astype(np.float64)
        .reshape(-1, row["dimension"])
    )
    vantage_points = np.frombuffer(row["vantages"]).reshape(-1, row["dimension"])
    return VantageTree(
        np.frombuffer(row["ids"], np.int64),
        points,
        vantage_points,
        np.frombuffer(row["radii"]),
    )
