"""Term weights, document assignments and fit metrics of a fitted topic model, as DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, expr

from starsift.functions.columns import alias_columns
from starsift.operators.frames import union_all
from starsift.operators.ordering import top_n_per_group
from starsift.operators.percentiles import compute_medians
from starsift.operators.topics.factorisation import (
    Factorisation,
    compute_quality_ratios,
    topic_weights,
)
from starsift.settings import TopicSettings
from starsift.sources.scratch import materialize


def build_topic_term_table(topics: np.ndarray, vocabulary: DataFrame) -> DataFrame:
    """Convert the topic matrix H to one row per topic and term, including zero weights."""
    columns = {
        "term_index": pa.array(range(topics.shape[1]), pa.int32()),
        "term_weights": pa.array(list(topics.T), pa.list_(pa.float64())),
    }
    return (
        vocabulary.join(
            vocabulary.sparkSession.createDataFrame(pa.table(columns)), "term_index"
        )
        .selectExpr("term", "posexplode(term_weights) AS (topic_id, term_weight)")
        .select("topic_id", "term", "term_weight")
    )


def topic_matrix(topic_terms: DataFrame) -> np.ndarray:
    """Collect the output of ``build_topic_term_table`` into H. Its size is bounded by the vocabulary limit."""
    table = topic_terms.toArrow().sort_by(
        [("topic_id", "ascending"), ("term", "ascending")]
    )
    topic_count = len(table["topic_id"].unique())
    return (
        table["term_weight"]
        .to_numpy()
        .reshape(topic_count, len(table) // max(topic_count, 1))
    )


def build_fit_metrics(
    vectors: DataFrame, models: Sequence[Factorisation], settings: TopicSettings
) -> DataFrame:
    """Return each model's convergence status and goodness of fit on its training ``vectors``."""
    columns = {
        "topic_count": pa.array([len(model.topics) for model in models], pa.int32()),
        "iterations": pa.array([model.iterations for model in models], pa.int32()),
        "has_converged": [model.has_converged for model in models],
        "reconstruction_error": [model.error for model in models],
        "quality_ratio": pa.array(
            compute_quality_ratios(vectors, models, settings), pa.float64()
        ),
    }
    return vectors.sparkSession.createDataFrame(pa.table(columns))


def assign_topics(
    vectors: DataFrame, topics: np.ndarray, settings: TopicSettings
) -> DataFrame:
    """Add each document's topic weights, dominant topic and margin over the second-highest weight.

    Returns an empty DataFrame if there are no topics.
    """
    if len(topics):
        weighted = vectors.withColumn("topic_weights", topic_weights(vectors, topics))
    else:
        weighted = vectors.filter("false").withColumn(
            "topic_weights", expr("array(0D)")
        )
    strength = "array_max(topic_weights)"
    margin = f"{strength} - coalesce(get(sort_array(topic_weights, false), 1), 0)"
    return weighted.drop("term_indices", "term_counts", "weights").selectExpr(
        "*",
        f"int(array_position(topic_weights, {strength}) - 1) AS topic_id",
        f"{strength} AS topic_strength",
        f"{margin} AS topic_margin",
        f"{strength} >= {settings.core_strength} AND {margin} >= {settings.core_margin} AS is_core",
    )


def top_terms(
    topic_terms: DataFrame, topic_count: int, settings: TopicSettings
) -> DataFrame:
    """Return each topic's top terms and their maximum and mean Jaccard similarity to those of other topics.

    The self-join stays small because it uses only the top terms and only pairs topics that share one.
    """
    ranked = top_n_per_group(
        topic_terms,
        ["topic_id"],
        [desc("term_weight"), "term"],
        settings.top_term_count,
        "place",
    )
    labels = ranked.groupBy("topic_id").agg(
        expr(
            "array_join(sort_array(collect_list(struct(place, term))).term, ', ') AS top_terms"
        ),
        F.count("*").alias("size"),
    )
    shared_counts = (
        ranked.join(
            broadcast(ranked.selectExpr("term", "topic_id AS other_id")), "term"
        )
        .filter("topic_id != other_id")
        .groupBy("topic_id", "other_id")
        .agg(F.count("*").alias("shared"))
    )
    jaccard = "coalesce(shared / (2 * size - shared), 0)"
    aggs = {
        "max_top_term_jaccard_overlap": f"max({jaccard})",
        "mean_top_term_jaccard_overlap": f"sum({jaccard}) / {max(topic_count - 1, 1)}",
    }
    return (
        labels.join(broadcast(shared_counts), "topic_id", "left")
        .groupBy("topic_id", "top_terms")
        .agg(*alias_columns(aggs))
    )


def compare_topic_counts(
    vectors: DataFrame, models: Mapping[int, Factorisation], settings: TopicSettings
) -> DataFrame:
    """Compare fit and topic size balance on the training ``vectors``. ``models`` is keyed by requested topic count."""
    assignments = materialize(
        union_all(
            assign_topics(vectors, model.topics, settings).selectExpr(
                f"{count} AS topic_count",
                "topic_id",
                "topic_strength AS max_topic_strength",
            )
            for count, model in models.items()
        )
    )
    balance_aggs = {
        "mean_max_topic_strength": "sum(strength) / sum(documents)",
        "smallest_topic_document_count": "min(documents)",
        "largest_topic_document_count": "max(documents)",
    }
    balance_stats = (
        assignments.groupBy("topic_count", "topic_id")
        .agg(
            *alias_columns(
                {"documents": "count(*)", "strength": "sum(max_topic_strength)"}
            )
        )
        .groupBy("topic_count")
        .agg(*alias_columns(balance_aggs))
    )
    errors = [model.error if len(model.topics) else None for model in models.values()]
    fits = {
        "topic_count": pa.array(models.keys(), pa.int32()),
        "reconstruction_error": pa.array(errors, pa.float64()),
    }
    return (
        vectors.sparkSession.createDataFrame(pa.table(fits))
        .join(broadcast(balance_stats), "topic_count", "left")
        .join(
            broadcast(
                compute_medians(assignments, ["topic_count"], ["max_topic_strength"])
            ),
            "topic_count",
            "left",
        )
        .selectExpr(
            "topic_count",
            f"{vectors.count()}L AS document_count",
            "reconstruction_error",
            "mean_max_topic_strength",
            "median_max_topic_strength",
            "smallest_topic_document_count",
            "largest_topic_document_count",
            "largest_topic_document_count / smallest_topic_document_count AS topic_size_ratio_max_to_min",
        )
    )
