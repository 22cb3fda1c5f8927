"""Mixing data sources to target weights using pivotal sampling (dependent rounding).

A source's target gives each of its documents an expected copy count, such as 1.4. The integer part is guaranteed, and
the fractional parts are rounded in pairs: a random, unbiased step shifts expected words between two documents until
one fraction is 0 or 1. The other is paired with the next document. Small groups are rounded independently, each passing
one unresolved document up a tree. Unlike independent sampling, this misses a target by at most half a document.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    least,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from starsift.llm.keys import (
    document_key,
    null_to_empty,
    deterministic_uniform,
    word_count,
)
from starsift.operators.frames import (
    Lookup,
    join_row_facts,
    union_all,
    unique_column_name,
)
from starsift.sources.scratch import materialize

# Per-source weights: a mapping, or a DataFrame of any size with ``source`` and ``weight`` columns.
Weights = Mapping[str | None, float] | DataFrame


@dataclass(frozen=True)
class MixConfig:
    """Mixing options. ``budget`` (total size) and ``max_epochs`` (per-source cap) are multiples of input word counts.

    ``fan_in`` is the approximate number of documents per node of the rounding tree.
    """

    budget: float = 1.5
    max_epochs: int = 2
    seed: int = 0
    fan_in: int = 128


def allocate_source_targets(
    sizes_df: DataFrame, weights: Weights, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate ``budget`` words by weight, adding a ``target`` column to rows of ``source`` and ``source_size``.

    Each source is capped at ``max_epochs`` times its size, and the excess is redistributed to the others. Each
    iteration caps all sources that have reached their limit in one aggregation, so the driver collects only totals.
    """
    weighted_df = join_row_facts(
        sizes_df,
        col("source"),
        _build_weight_table(sizes_df.sparkSession, weights),
        "left",
    )
    sources_df = materialize(
        weighted_df.withColumn("weight", coalesce("weight", lit(0)))
    )
    limit = max_epochs * col("source_size")
    target = lit(0.0)
    prev_num_capped = -1
    while True:
        is_capped = target >= limit
        num_capped, capped_words, remaining_weight = sources_df.agg(
            count_if(is_capped),
            F.sum(when(is_capped, limit)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not remaining_weight:
            return sources_df.withColumn("target", least(target, limit)).drop("weight")
        target = (
            float(budget - (capped_words or 0))
            * col("weight")
            / float(remaining_weight)
        )
        prev_num_capped = num_capped


def _build_weight_table(spark: SparkSession, weights: Weights) -> DataFrame:
    """Sum the positive weights per source, using decimals so that sums do not depend on row order."""
    if isinstance(weights, Mapping):
        columns = {
            "source": pa.array(weights, pa.string()),
            "weight": pa.array(weights.values(), pa.float64()),
        }
        weights = spark.createDataFrame(pa.table(columns))
    return (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(expr("sum(CAST(weight AS decimal(28, 12))) AS weight"))
    )


def plan_mix(
    docs_df: DataFrame, weights: Weights, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return the sampling plan for each input row: ``doc_id``, ``size`` in words, the source's ``source_size`` and
    ``target``, ``taken`` (words contributed), ``source`` and the number of ``copies``.

    The result depends on the rows and seed, not on row order or partitioning. A null source matches the key ``None``,
    and sources without a positive weight get no copies. Weights are rounded to twelve decimal places and summed per
    source. Texts are never truncated. Texts with no words, including nulls, use no budget and get the integer part of
    their source's sampling rate. Rows with the same id, source and text are rounded together as one long document.
    Other columns are ignored. Empty input produces empty output.
    """
    doc_sizes_df = materialize(_compute_document_sizes(docs_df))
    return join_row_facts(
        doc_sizes_df.select("document"),
        col("document"),
        _compute_copy_counts(doc_sizes_df, weights, config),
    ).select(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * col("copies")).alias("taken"),
        "document.source",
        "copies",
    )


def mix_documents(
    docs_df: DataFrame, weights: Weights, config: MixConfig = MixConfig()
) -> DataFrame:
    """Replicate each row by its ``plan_mix`` copy count, preserving all columns regardless of name."""
    copies_col = unique_column_name(docs_df, "_copies")
    sampled_df = _compute_copy_counts(
        _compute_document_sizes(docs_df), weights, config
    ).filter("copies > 0")
    joined_df = join_row_facts(
        docs_df,
        document_key("source"),
        sampled_df.select("document", col("copies").alias(copies_col)),
    )
    return joined_df.withColumn(copies_col, explode(sequence(lit(1), copies_col))).drop(
        copies_col
    )


def _compute_document_sizes(docs_df: DataFrame) -> DataFrame:
    return docs_df.select(
        document_key("source").alias("document"),
        word_count(null_to_empty("text")).alias("size"),
    )


def _compute_copy_counts(
    doc_sizes_df: DataFrame, weights: Weights, config: MixConfig
) -> DataFrame:
    """Compute copy counts, returning one row per distinct document."""
    if config.fan_in < 2:
        raise ValueError("At least two documents must meet in a node")
    unique_docs_df = materialize(
        doc_sizes_df.groupBy("document", "size").agg(F.sum("size").alias("words"))
    )
    source_lookup, num_nodes = _build_source_lookup(unique_docs_df, weights, config)
    sampling_rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    pending_df = source_lookup.join(unique_docs_df, col("document.source")).select(
        "document",
        "size",
        "source_size",
        "target",
        "words",
        floor(sampling_rate).alias("whole"),
        when(col("words") > 0, sampling_rate - floor(sampling_rate))
        .otherwise(0.0)
        .alias("chance"),
        pmod(xxhash64("document", lit(config.seed)), "leaves").alias("node"),
    )
    is_fractional = (col("chance") > 0) & (col("chance") < 1)
    resolved_dfs = []
    while num_nodes:
        resolved_dfs.append(pending_df.filter(~is_fractional))
        pending_df = materialize(
            _round_level(
                pending_df.filter(is_fractional), config.seed, len(resolved_dfs)
            )
        )
        pending_df = pending_df.withColumn("node", expr(f"node div {config.fan_in}"))
        num_nodes = -(-num_nodes // config.fan_in) if num_nodes > 1 else 0
    # At the root, at most one document per source is unresolved. Round it to nearest to stay closest to the target.
    copies = (col("whole") + F.round("chance")).cast("int").alias("copies")
    return union_all([*resolved_dfs, pending_df]).select(
        "document", "size", "source_size", "target", copies
    )


def _build_source_lookup(
    unique_docs_df: DataFrame, weights: Weights, config: MixConfig
) -> tuple[Lookup, int]:
    """Return a lookup of each source's size, target and leaf count, along with the maximum leaf count."""
    sizes_df = materialize(
        unique_docs_df.groupBy("document.source").agg(
            F.sum("words").alias("source_size"),
            ceil(count("*") / config.fan_in).alias("leaves"),
        )
    )
    total_words, max_leaves = sizes_df.agg(
        F.sum("source_size"), F.max("leaves")
    ).first()
    return (
        Lookup(
            allocate_source_targets(
                sizes_df, weights, config.budget * (total_words or 0), config.max_epochs
            )
        ),
        max_leaves or 0,
    )


def _round_level(pending_df: DataFrame, seed: int, level: int) -> DataFrame:
    """Run pivotal sampling on one tree level, leaving at most one fractional probability per node.

    Long documents go first so they are more likely to be resolved, since the unresolved one determines the final error.
    """
    sort_keys = [desc("words"), xxhash64(lit(seed), "document"), "document"]
    sorted_df = (
        pending_df.withColumn(
            "draw", deterministic_uniform("document", lit(seed), lit(level))
        )
        .repartition("document.source", "node")
        .sortWithinPartitions("node", "document.source", *sort_keys)
    )
    return sorted_df.mapInArrow(_round_nodes, sorted_df.schema).drop("draw")


def _round_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run pivotal sampling over batches sorted by node, carrying the current pivot row over to the next batch."""
    carryover: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*carryover, batch])
        node_keys = list(
            zip(
                batch["node"].to_pylist(), batch["document"].field("source").to_pylist()
            )
        )
        probs, word_counts, draws = (
            batch[name].to_pylist() for name in ("chance", "words", "draw")
        )
        pivot = 0
        for i in range(1, batch.num_rows):
            if node_keys[i] == node_keys[pivot]:
                updated_probs = pivotal_sampling_step(
                    probs[pivot], word_counts[pivot], probs[i], word_counts[i], draws[i]
                )
                probs[pivot], probs[i] = updated_probs
            if node_keys[i] != node_keys[pivot] or probs[pivot] in (0.0, 1.0):
                pivot = i
        field_index = batch.schema.get_field_index("chance")
        batch = batch.set_column(
            field_index, batch.schema.field(field_index), pa.array(probs, pa.float64())
        )
        carryover = [batch.take([pivot])]
        yield batch.filter([i != pivot for i in range(batch.num_rows)])
    yield from carryover


def pivotal_sampling_step(
    prob_a: float, words_a: int, prob_b: float, words_b: int, draw: float
) -> tuple[float, float]:
    """Update two inclusion probabilities so that at least one becomes 0 or 1.

    Preserves their sum weighted by word count, and the expected value of each over uniform draws.
    """
    total = prob_a * words_a + prob_b * words_b
    max_a_probs = (
        (1.0, (total - words_a) / words_b)
        if total >= words_a
        else (total / words_a, 0.0)
    )
    min_a_probs = (
        ((total - words_b) / words_a, 1.0)
        if total >= words_b
        else (0.0, total / words_b)
    )
    return (
        max_a_probs
        if draw * (max_a_probs[0] - min_a_probs[0]) < prob_a - min_a_probs[0]
        else min_a_probs
    )
