"""Per-shard vantage-point tree with batched k-nearest-neighbour search."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Relative floating-point tolerance, so that neither pruning nor prefiltering drops an exact tie.
_DISTANCE_TOLERANCE = 1e-9
_PAIR_BATCH_SIZE = 4096
_SENTINEL_ID = np.iinfo(np.int64).max


def euclidean_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute row-wise Euclidean distances."""
    return np.sqrt(np.square(points - others).sum(axis=-1))


class TopKNeighbours:
    """Tracks each query's ``k`` nearest neighbours so far, ordered by distance and then by id."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> None:
        self.query_ids = query_ids
        self.queries = queries
        self.k = k
        self.ids = np.full((len(queries), k), _SENTINEL_ID)
        self.scores = np.full((len(queries), k), np.inf)

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, points: np.ndarray) -> None:
        """Merge candidate points into the top k of the queries at ``query_idx``, excluding self-matches.

        A matrix product prefilters the pairs; exact distances are computed only for those that pass.
        """
        queries = self.queries[query_idx]
        sq_norms = np.square(queries).sum(axis=1)[:, None] + np.square(points).sum(
            axis=1
        )
        mask = sq_norms * (
            1 - _DISTANCE_TOLERANCE
        ) - 2 * queries @ points.T <= np.square(self.scores[query_idx, -1:])
        mask &= self.query_ids[query_idx, None] != ids
        has_candidates = mask.any(axis=1)
        query_idx = query_idx[has_candidates]
        queries = queries[has_candidates]
        mask = mask[has_candidates]
        scores = np.full(mask.shape, np.inf)
        pairs = np.argwhere(mask)
        for start in range(0, len(pairs), _PAIR_BATCH_SIZE):
            rows, cols = pairs[start : start + _PAIR_BATCH_SIZE].T
            scores[rows, cols] = euclidean_distances(queries[rows], points[cols])
        scores = np.hstack([self.scores[query_idx], scores])
        merged_ids = np.hstack([self.ids[query_idx], np.broadcast_to(ids, mask.shape)])
        top_k = np.lexsort((merged_ids, scores))[:, : self.k]
        self.scores[query_idx], self.ids[query_idx] = np.take_along_axis(
            scores, top_k, 1
        ), np.take_along_axis(merged_ids, top_k, 1)


@dataclass(frozen=True)
class VantageTree:
    """An array-backed balanced tree. Node ``n`` has children ``2n + 1`` (inside) and ``2n + 2`` (outside).

    Each node covers a range of ``points``. The first half is within ``radii[n]`` of ``vantages[n]``, the rest beyond.
    """

    ids: np.ndarray
    points: np.ndarray
    vantages: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray, leaf_size: int) -> VantageTree:
        """Build a tree with at most ``leaf_size`` points per leaf. The result is independent of input order."""
        order = np.argsort(ids, kind="stable")
        num_nodes = 2 ** ((len(ids) - 1) // leaf_size).bit_length() - 1
        vantages = np.zeros((num_nodes, points.shape[1]))
        radii = np.zeros(num_nodes)
        ranges = [(0, len(ids))]
        for node in range(num_nodes):
            start, end = ranges[node]
            middle = (start + end) // 2
            point_idx = order[start:end]
            # The last point is the farthest from the parent's vantage point. Such extreme points give the best splits.
            vantages[node] = points[point_idx[-1]]
            distances = euclidean_distances(points[point_idx], vantages[node])
            ranking = np.argsort(distances, kind="stable")
            order[start:end], radii[node] = (
                point_idx[ranking],
                distances[ranking[middle - start]],
            )
            ranges += [(start, middle), (middle, end)]
        return cls(ids[order], points[order], vantages, radii)

    @property
    def depth(self) -> int:
        """The number of internal nodes on the path to each leaf."""
        return len(self.radii).bit_length()

    def leaves(self, points: np.ndarray) -> np.ndarray:
        """Return each point's zero-based leaf index. A point exactly on a radius goes to the outside child."""
        nodes = np.zeros(len(points), np.int64)
        for _ in range(self.depth):
            nodes = (
                2 * nodes
                + 1
                + (
                    euclidean_distances(points, self.vantages[nodes])
                    >= self.radii[nodes]
                )
            )
        return nodes - len(self.radii)

    def reaching(
        self, leaf: int, queries: np.ndarray, search_radii: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the queries whose search radius may include a point in ``leaf``."""
        query_idx, node = np.arange(len(queries)), 0
        for level in reversed(range(self.depth)):
            is_outside = leaf >> level & 1
            distances = euclidean_distances(queries[query_idx], self.vantages[node])
            radius = self.radii[node]
            bound = (
                radius - distances if is_outside else distances - radius
            ) - _DISTANCE_TOLERANCE * (distances + radius)
            query_idx = query_idx[~(bound > search_radii[query_idx])]
            node = 2 * node + 1 + is_outside
        return query_idx

    def search(
        self,
        neighbours: TopKNeighbours,
        relaxation: float,
        query_subset: np.ndarray | None = None,
    ) -> int:
        """Update ``neighbours`` for the indices in ``query_subset`` (default: all). Return the number of pairs checked.

        The triangle inequality gives a lower bound on the distance to any point in a subtree. The subtree is pruned if
        ``relaxation`` times that bound exceeds the query's current k-th nearest distance. Each query searches its own
        leaf first to tighten that distance.
        """
        selected = (
            np.arange(len(neighbours.queries)) if query_subset is None else query_subset
        )
        pairs_checked = 0
        for own_leaf_pass in (True, False):
            stack = [
                (
                    0,
                    0,
                    len(self.ids),
                    selected,
                    np.zeros(len(selected)),
                    np.ones(len(selected), bool),
                )
            ]
            while stack:
                node, start, end, query_idx, bound, in_subtree = stack.pop()
                active = (
                    in_subtree
                    if own_leaf_pass
                    else bound * relaxation <= neighbours.scores[query_idx, -1]
                )
                query_idx = query_idx[active]
                bound = bound[active]
                in_subtree = in_subtree[active]
                if not len(query_idx):
                    continue
                if node >= len(self.radii):
                    query_idx = query_idx[in_subtree == own_leaf_pass]
                    neighbours.offer(
                        query_idx, self.ids[start:end], self.points[start:end]
                    )
                    pairs_checked += len(query_idx) * (end - start)
                    continue
                distances = euclidean_distances(
                    neighbours.queries[query_idx], self.vantages[node]
                )
                radius = self.radii[node]
                far_bound = np.maximum(
                    bound,
                    np.abs(distances - radius)
                    - _DISTANCE_TOLERANCE * (distances + radius),
                )
                inside = distances < radius
                middle = (start + end) // 2
                stack.append(
                    (
                        2 * node + 2,
                        middle,
                        end,
                        query_idx,
                        np.where(inside, far_bound, bound),
                        in_subtree & ~inside,
                    )
                )
                stack.append(
                    (
                        2 * node + 1,
                        start,
                        middle,
                        query_idx,
                        np.where(inside, bound, far_bound),
                        in_subtree & inside,
                    )
                )
        return pairs_checked
