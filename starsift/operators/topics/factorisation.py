"""Distributed non-negative matrix factorisation, X ~ WH, by alternating least squares.

X (documents by terms) and W (documents by topics) grow with the data and stay on the executors. H
(topics by terms) is bounded by the vocabulary limit. Each pass broadcasts H, solves for the rows of W in each
partition, and tree-aggregates W'X and W'W. These two sums are sufficient to update H.

Passes over the data dominate the cost at scale. To need fewer, H is initialised from the leading singular vectors
of X (randomised subspace iteration, Halko et al. 2011), rotated for sparsity (varimax, Kaiser 1958).
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from starsift.functions.linalg import (
    FIXED_POINT_SCALE,
    SparseRows,
    gram_matrix,
    nonnegative_least_squares,
)
from starsift.settings import TopicSettings

_log = logging.getLogger(__name__)

_FAN_IN = 16
_MIN_TASK_ENTRIES_PER_TERM = 8
_PARTIAL_SUM_SCHEMA = StructType([StructField("cells", ArrayType(LongType()))])

_SKETCH_PASSES = 2
_MIN_SKETCH_WIDTH = 40
_NEGLIGIBLE_EIGENVALUE = 1e-6
_VARIMAX_STEPS = 100
_SPECTRUM_TOLERANCE = 0.002


@dataclass(frozen=True)
class Factorisation:
    """A fitted topic matrix H and its reconstruction error, the Frobenius norm of X - WH.

    Each row of H is scaled to have the same L2 norm as the corresponding column of W.
    ``has_converged`` is False if the fit reached the iteration limit without meeting the tolerance.
    """

    topics: np.ndarray
    error: float
    iterations: int
    has_converged: bool = True


class _DocumentMatrix:
    """The distributed matrix X, cached on the executors for the duration of a ``with`` block."""

    def __init__(self, vectors: DataFrame, term_count: int) -> None:
        self.term_count = term_count
        # Vectors are L2-normalised, so the squared Frobenius norm of X equals the number of non-empty rows.
        stats = vectors.selectExpr(
            "count(*)", "count_if(size(weights) > 0)", "sum(size(weights))"
        ).first()
        self.row_count, self.energy, entry_count = stats
        # Each task emits sums for every term regardless of its input size, so coalesce small partitions.
        max_partitions = math.ceil(
            entry_count / (_MIN_TASK_ENTRIES_PER_TERM * term_count)
        )
        self.partitions = min(max_partitions, vectors.rdd.getNumPartitions())
        self.vectors = vectors.select("term_indices", "weights").coalesce(
            self.partitions
        )

    def __enter__(self) -> Self:
        self.vectors.persist()
        return self

    def __exit__(self, *failure: object) -> None:
        self.vectors.unpersist()

    def sum_over_rows(
        self, statistic: Callable[[SparseRows, Any], np.ndarray], operand: Any
    ) -> np.ndarray:
        """Sum a fixed-point ``statistic`` over all row batches and return a flat array.

        The tree aggregation runs entirely on the executors, so the driver collects one sum regardless of task count.
        """
        broadcast_operand = self.vectors.sparkSession.sparkContext.broadcast(operand)

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _sum_partials(
                statistic(SparseRows(*batch.columns), broadcast_operand.value)
                for batch in batches
            )

        def merge_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _sum_partials(
                cells.values.to_numpy() for batch in batches for cells in batch["cells"]
            )

        partial_sums, partition_count = (
            self.vectors.mapInArrow(sum_partition, _PARTIAL_SUM_SCHEMA),
            self.partitions,
        )
        while partition_count > 1:
            partition_count = math.ceil(partition_count / _FAN_IN)
            partial_sums = partial_sums.repartition(partition_count).mapInArrow(
                merge_partial_sums, _PARTIAL_SUM_SCHEMA
            )
        total = sum(
            cells.values.to_numpy() for cells in partial_sums.toArrow()["cells"]
        )
        broadcast_operand.unpersist()
        return total / FIXED_POINT_SCALE


def _sum_partials(partials: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    total = sum(partials)
    if isinstance(total, np.ndarray):
        yield pa.record_batch(
            {"cells": pa.ListArray.from_arrays([0, total.size], total.ravel())}
        )


def _solve_topic_weights(rows: SparseRows, topics: np.ndarray) -> np.ndarray:
    """Solve for W by non-negative least squares with the topics fixed, returning one column per document."""
    return nonnegative_least_squares(
        np.einsum("it,jt->ij", topics, topics), rows.project(topics)
    )


def _gram_product(rows: SparseRows, directions: np.ndarray) -> np.ndarray:
    return rows.weighted_sums(rows.project(directions), directions.shape[1])


def _normal_equations(rows: SparseRows, models: Sequence[np.ndarray]) -> np.ndarray:
    """Compute [W'X | W'W] for each model and concatenate the results into a flat array."""
    equations = []
    for topics in models:
        weights = _solve_topic_weights(rows, topics)
        equations.append(
            np.hstack(
                [rows.weighted_sums(weights, topics.shape[1]), gram_matrix(weights)]
            )
        )
    return np.concatenate(equations, axis=None)


def _compute_principal_loadings(
    matrix: _DocumentMatrix, sketch_width: int, seed: int
) -> np.ndarray:
    """Return ``sketch_width`` approximate right singular vectors of X as columns, scaled by their singular values."""
    sketch = np.random.default_rng(seed).standard_normal(
        (matrix.term_count, sketch_width)
    )
    for _ in range(_SKETCH_PASSES):
        basis = np.linalg.qr(sketch).Q
        sketch = (
            matrix.sum_over_rows(_gram_product, basis.T.copy())
            .reshape(sketch_width, -1)
            .T
        )
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ sketch)
    is_significant = eigenvalues > _NEGLIGIBLE_EIGENVALUE * eigenvalues.max()
    gram_factor = (
        sketch @ eigenvectors / np.sqrt(np.where(is_significant, eigenvalues, np.inf))
    )
    singular_vectors, singular_values, _ = np.linalg.svd(
        gram_factor, full_matrices=False
    )
    return singular_vectors * singular_values


def _initialise_topics(loadings: np.ndarray) -> np.ndarray:
    """Apply a varimax rotation, flip each component so its dominant sign is positive, and clip negatives to zero."""
    rotated, objective = loadings, 0.0
    for _ in range(_VARIMAX_STEPS):
        squares = rotated * rotated
        u, singular_values, vt = np.linalg.svd(
            loadings.T @ (rotated * (squares - squares.mean(axis=0)))
        )
        if singular_values.sum() <= objective * (1 + 1e-8):
            break
        rotated = loadings @ (u @ vt)
        objective = singular_values.sum()
    signs = np.where((rotated * rotated * rotated).sum(axis=0) < 0, -1, 1)
    return np.maximum(rotated * signs, 0).T


def _normalise_rows(topics: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(topics, axis=1, keepdims=True)
    return np.divide(topics, norms, out=np.zeros(topics.shape), where=norms > 0)


class _FitState:
    """The state of one model across alternating least squares iterations."""

    def __init__(
        self, topics: np.ndarray, energy: float, settings: TopicSettings
    ) -> None:
        self.topics = _normalise_rows(topics)
        self.energy = energy
        self.settings = settings
        self.explained = 0.0
        self.iterations = 0
        self.result: Factorisation | None = None

    @property
    def equation_size(self) -> int:
        return self.topics.size + len(self.topics) ** 2

    def advance(self, equations: np.ndarray) -> None:
        """Update the topics from the normal equations, or set ``result`` on convergence or at the iteration limit."""
        term_sums, gram = np.hsplit(
            equations.reshape(len(self.topics), -1), [self.topics.shape[1]]
        )
        explained = 2 * np.sum(self.topics * term_sums) - np.sum(
            gram * (self.topics @ self.topics.T)
        )
        has_converged = (
            explained - self.explained <= self.settings.tolerance * explained
        )
        self.explained = explained
        self.iterations += 1
        if has_converged or self.iterations >= self.settings.max_iterations:
            rescaled = self.topics * gram.diagonal()[:, None] ** 0.25
            error = math.sqrt(max(self.energy - explained, 0))
            self.result = Factorisation(
                rescaled, error, self.iterations, bool(has_converged)
            )
            if not has_converged:
                _log.warning(
                    "The %d topics were still improving after %d iterations",
                    len(rescaled),
                    self.iterations,
                )
        else:
            self.topics = _normalise_rows(nonnegative_least_squares(gram, term_sums))


def factorise(
    vectors: DataFrame,
    term_count: int,
    topic_counts: Sequence[int],
    settings: TopicSettings,
) -> list[Factorisation]:
    """Fit one model per topic count, sharing each pass over the L2-normalised ``vectors``.

    Topic counts are capped at the smaller dimension of X, which may be zero.
    """
    if term_count == 0:
        return [Factorisation(np.zeros((0, 0)), 0.0, 0) for _ in topic_counts]
    with _DocumentMatrix(vectors, term_count) as matrix:
        return _fit_alternating_least_squares(matrix, topic_counts, settings)


def _fit_alternating_least_squares(
    matrix: _DocumentMatrix, topic_counts: Sequence[int], settings: TopicSettings
) -> list[Factorisation]:
    ranks = [min(count, matrix.row_count, matrix.term_count) for count in topic_counts]
    widths = {
        rank: min(max(_MIN_SKETCH_WIDTH, 2 * rank), matrix.term_count) for rank in ranks
    }
    loadings = {
        width: _compute_principal_loadings(matrix, width, settings.seed)
        for width in set(widths.values())
    }
    fits = {
        rank: _FitState(
            _initialise_topics(loadings[width][:, :rank]), matrix.energy, settings
        )
        for rank, width in widths.items()
    }
    while active_fits := [fit for fit in fits.values() if fit.result is None]:
        sums = matrix.sum_over_rows(
            _normal_equations, [fit.topics for fit in active_fits]
        )
        for fit, equations in zip(
            active_fits,
            np.split(sums, np.cumsum([fit.equation_size for fit in active_fits])),
        ):
            fit.advance(equations)
    return [fits[rank].result for rank in ranks]


def compute_quality_ratios(
    vectors: DataFrame, models: Sequence[Factorisation], settings: TopicSettings
) -> list[float | None]:
    """Return each model's explained sum of squares as a fraction of the upper bound for its rank.

    For k topics, the bound is the sum of the k largest squared singular values of X. It is estimated by subspace
    iteration, initialised from the topics and run to convergence. Ratios below ``settings.min_quality_ratio``
    log a warning. The ratio is None for a model without topics.
    """
    ranks = [len(model.topics) for model in models]
    max_rank_topics = max((model.topics for model in models), key=len)
    if not len(max_rank_topics):
        return [None] * len(models)
    noise = np.random.default_rng(settings.seed).standard_normal(
        (_MIN_SKETCH_WIDTH, max_rank_topics.shape[1])
    )
    sketch, bounds, is_improving = (
        np.vstack([max_rank_topics, noise]).T,
        np.zeros(len(models)),
        True,
    )
    with _DocumentMatrix(vectors, max_rank_topics.shape[1]) as matrix:
        while is_improving:
            basis = np.linalg.qr(sketch).Q
            sketch = (
                matrix.sum_over_rows(_gram_product, basis.T.copy())
                .reshape(basis.shape[1], -1)
                .T
            )
            previous_bounds, bounds = (
                bounds,
                np.cumsum(np.linalg.svd(sketch, compute_uv=False))[np.array(ranks) - 1],
            )
            is_improving = (bounds > previous_bounds * (1 + _SPECTRUM_TOLERANCE)).any()
    ratios = [
        float((matrix.energy - model.error**2) / bound)
        for model, bound in zip(models, bounds)
    ]
    for rank, ratio in zip(ranks, ratios):
        if ratio < settings.min_quality_ratio:
            _log.warning(
                "The %d topics explain only %.0f%% of what a model of that rank can",
                rank,
                100 * ratio,
            )
    return ratios


def topic_weights(vectors: DataFrame, topics: np.ndarray) -> Column:
    """Return a column of each vector's non-negative least squares weights for the fixed ``topics``."""
    broadcast_topics = vectors.sparkSession.sparkContext.broadcast(topics)

    def infer_weights(term_indices: pa.Array, term_weights: pa.Array) -> pa.Array:
        weights = _solve_topic_weights(
            SparseRows(term_indices, term_weights), broadcast_topics.value
        )
        return pa.ListArray.from_arrays(
            np.arange(0, weights.size + 1, len(weights)), weights.T.ravel()
        )

    return arrow_udf(infer_weights, ArrayType(DoubleType()))(
        vectors["term_indices"], vectors["weights"]
    )
