"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, xxhash64

from starsift.sources.scratch import scratch_table

EDGES_PER_TASK = 500_000


def relabel(df: DataFrame, column: str, labels_df: DataFrame) -> DataFrame:
    """Replace each value of ``column`` that matches a ``node`` in ``labels_df`` with that node's ``label``."""
    # Spark won't split a skewed key if a later step could reuse the partitioning. A struct join key prevents reuse.
    mapping_df = labels_df.select(
        struct(col("node").alias(column)).alias("_old"), col("label").alias("_new")
    )
    joined_df = df.join(mapping_df, struct(column) == col("_old"), "left")
    return joined_df.withColumn(column, coalesce("_new", column)).drop("_old", "_new")


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` and its component ``label`` for the edges given by columns ``left`` and ``right``.

    Each component is labelled with one of its nodes. Every iteration partitions the edges evenly and finds local
    components within each partition. Each node then takes its lowest-ranked candidate label, using a new hash order
    per iteration, and nodes with the same label are contracted. The graph shrinks by a constant factor in expectation,
    so even long chains converge in a logarithmic number of iterations.
    """
    edges_df, label_dfs = scratch_table(edges_df.select("left", "right")), []
    while num_tasks := -(-edges_df.count() // edges_per_task):
        ranked_df = edges_df.select(
            "*",
            *[
                xxhash64(c, lit(len(label_dfs))).alias(f"{c}_rank")
                for c in edges_df.columns
            ],
        )
        candidates_df = ranked_df.repartition(num_tasks).mapInArrow(
            _label_local_components, "node bigint, name bigint, rank bigint"
        )
        label_dfs.append(
            scratch_table(
                candidates_df.groupBy("node").agg(min_by("name", "rank").alias("label"))
            )
        )
        if num_tasks == 1:
            break
        contracted_df = relabel(
            relabel(edges_df, "left", label_dfs[-1]), "right", label_dfs[-1]
        ).filter("left <> right")
        canonical_df = contracted_df.selectExpr(
            "least(left, right) AS left", "greatest(left, right) AS right"
        )
        edges_df = scratch_table(canonical_df.distinct())
    labels_df = label_dfs.pop() if label_dfs else edges_df.toDF("node", "label")
    while label_dfs:
        labels_df = scratch_table(relabel(label_dfs.pop(), "label", labels_df))
    return labels_df


def _label_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label each node with the lowest-ranked node reachable through this partition's edges."""
    if not (batches := list(batches)):
        return
    left, right, left_ranks, right_ranks = (
        column.to_numpy() for column in pa.concat_batches(batches).columns
    )
    ranks, first_indices, edges = np.unique(
        np.concatenate([left_ranks, right_ranks]),
        return_index=True,
        return_inverse=True,
    )
    nodes = np.concatenate([left, right])[first_indices]
    edges = edges.reshape(2, -1)
    roots = np.arange(len(ranks))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    yield pa.record_batch({"node": nodes, "name": nodes[roots], "rank": ranks[roots]})
