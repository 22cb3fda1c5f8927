"""Partition a vector space into regions so that queries can skip distant shards.

The regions are the leaves of a vantage-point tree over a sample of the indexed rows. The sample affects only
performance: a region is pruned only if the triangle inequality proves that it contains none of a query's neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starsift.llm.vantage_tree import TopKNeighbours, VantageTree

SAMPLES_PER_REGION = 32


def group_by_dimension(
    embeddings: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group embeddings by dimension, yielding each group's row positions and its vectors as a float64 matrix."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    for dimension in np.unique(lengths):
        positions = np.flatnonzero(lengths == dimension)
        components = pc.list_flatten(embeddings.take(positions)).to_numpy()
        yield positions, components.astype(np.float64).reshape(-1, dimension)


class Regions:
    """Regions per vector dimension, built from a ``sample`` (``vec_id``, ``embedding``) of ``total_rows`` rows.

    Shards are allocated in proportion to a region's share of the sample, so duplicates of a frequent vector are spread
    across many shards. All vectors of a dimension missing from the sample share one region.
    """

    def __init__(self, sample: pa.Table, total_rows: int, shard_rows: int) -> None:
        def estimate_shard_counts(sample_counts: np.ndarray | int) -> np.ndarray:
            return -(
                -np.maximum(sample_counts, 1)
                * max(total_rows, 1)
                // (max(sample.num_rows, 1) * shard_rows)
            )

        self._trees: dict[int, VantageTree] = {}
        self._first_shards: dict[int, np.ndarray] = {}
        self._unsampled_shards = int(estimate_shard_counts(0))
        for positions, points in group_by_dimension(sample["embedding"]):
            tree = VantageTree.build(
                sample["vec_id"].to_numpy()[positions], points, SAMPLES_PER_REGION
            )
            sample_counts = np.bincount(tree.leaves(points), minlength=2**tree.depth)
            self._trees[points.shape[1]] = tree
            self._first_shards[points.shape[1]] = np.append(
                0, estimate_shard_counts(sample_counts).cumsum()
            )

    def shards(self, points: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Assign each point to a shard by hash partitioning within its region."""
        if (tree := self._trees.get(points.shape[1])) is None:
            return hashes % self._unsampled_shards
        regions = tree.leaves(points)
        shard_offsets = self._first_shards[points.shape[1]]
        return shard_offsets[regions] + hashes % np.diff(shard_offsets)[regions]

    def horizons(
        self, queries: np.ndarray, query_ids: np.ndarray, k: int
    ) -> np.ndarray:
        """Return a search radius per query that is known to contain ``k`` other rows, or infinity if none is known."""
        neighbours = TopKNeighbours(query_ids, queries, k)
        if (tree := self._trees.get(queries.shape[1])) is not None:
            tree.search(neighbours, relaxation=1.0)
        return neighbours.scores[:, -1]

    def visitors(
        self, shard: int, queries: np.ndarray, search_radii: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the queries whose search radius may include a row in ``shard``."""
        if (tree := self._trees.get(queries.shape[1])) is None:
            return np.arange(len(queries))
        region = (
            np.searchsorted(self._first_shards[queries.shape[1]], shard, side="right")
            - 1
        )
        return tree.reaching(int(region), queries, search_radii)
