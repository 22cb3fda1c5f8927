"""Per-task linear algebra on batches of sparse document vectors.

Each document's result is independent of the rest of its batch, and sums over documents use fixed-point
arithmetic. Topic models are therefore bit-for-bit reproducible regardless of input partitioning.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Every summand is in [-1, 1], so 64-bit sums can cover eight billion documents without overflow.
FIXED_POINT_SCALE = 2.0**30

_MAX_SWEEPS = 100_000
_OPTIMALITY_TOLERANCE = 1e-9


def _to_fixed_point(values: np.ndarray) -> np.ndarray:
    return np.rint(values * FIXED_POINT_SCALE)


class SparseRows:
    """A batch of rows of the sparse document-term matrix X, in coordinate (COO) format."""

    def __init__(self, term_indices: pa.ListArray, weights: pa.ListArray) -> None:
        self.count = len(term_indices)
        self.rows = np.repeat(
            np.arange(self.count), term_indices.value_lengths().to_numpy()
        )
        self.columns = term_indices.flatten().to_numpy().astype(np.intp)
        self.values = weights.flatten().to_numpy()

    def project(self, directions: np.ndarray) -> np.ndarray:
        """Compute ``directions @ X.T``, with one column per document."""
        products = (direction[self.columns] * self.values for direction in directions)
        return np.array(
            [np.bincount(self.rows, product, self.count) for product in products],
            dtype=float,
        )

    def weighted_sums(self, weights: np.ndarray, term_count: int) -> np.ndarray:
        """Compute ``weights @ X`` in fixed point, with one column per term."""
        products = (_to_fixed_point(row[self.rows] * self.values) for row in weights)
        return np.array(
            [np.bincount(self.columns, product, term_count) for product in products],
            np.int64,
        )


def gram_matrix(weights: np.ndarray) -> np.ndarray:
    """Compute ``weights @ weights.T`` in fixed point."""
    return np.array(
        [_to_fixed_point(row * weights).sum(axis=1) for row in weights], np.int64
    )


def nonnegative_least_squares(gram: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """For each column b of ``targets``, find the x >= 0 that minimises ``x @ gram @ x / 2 - b @ x``.

    Runs coordinate descent on all columns at once. A column stops updating once it converges, meaning no coordinate
    step exceeds the tolerance. Raises ``ArithmeticError`` if any column fails to converge.
    """
    solution = np.zeros_like(targets)
    neg_gradients = targets.copy()
    unconverged = np.arange(targets.shape[1])
    coords = np.flatnonzero(gram.diagonal() > 0)
    for _ in range(_MAX_SWEEPS):
        x = solution[:, unconverged]
        neg_gradient = neg_gradients[:, unconverged]
        for coord in coords:
            step = np.maximum(neg_gradient[coord] / gram[coord, coord], -x[coord])
            x[coord] += step
            neg_gradient -= gram[:, coord, None] * step
        solution[:, unconverged], neg_gradients[:, unconverged] = x, neg_gradient
        feasible_steps = np.maximum(
            neg_gradient[coords] / gram.diagonal()[coords, None], -x[coords]
        )
        unconverged = unconverged[
            np.abs(feasible_steps).max(axis=0, initial=0) > _OPTIMALITY_TOLERANCE
        ]
        if not unconverged.size:
            return solution
    raise ArithmeticError(
        f"{unconverged.size} least-squares problems are not solved after {_MAX_SWEEPS} sweeps"
    )
