"""Document quality scoring from text features and host and path priors, using hierarchical empirical Bayes.

A logistic model maps text features to a log-likelihood ratio of good versus bad. This is combined with a prior: the
quality rate of the document's path, shrunk toward the host rate, which is in turn shrunk toward the corpus rate.
Shrinkage strength at each level is estimated from the variance between paths and between hosts. Sites with few
documents therefore fall back to the global prior, while large sites use their own rate.
"""

from __future__ import annotations

import math
import operator
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, least, lit, struct

from starsift.functions.columns import alias_columns
from starsift.llm.batches import map_texts
from starsift.llm.keys import document_key, deterministic_uniform
from starsift.llm.logistic import fit_logistic, logit, sigmoid
from starsift.operators.frames import Lookup, join_row_facts
from starsift.sources.scratch import materialize

# Character classes used for frequency features: uppercase letters, digits, spaces, newlines and each punctuation mark.
_CHARACTER_CLASSES = [
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    *string.punctuation,
]
_CHARACTER_CLASS_MASKS = np.array(
    [[chr(byte) in chars for byte in range(256)] for chars in _CHARACTER_CLASSES], float
)
_FEATURE_COUNT = len(_CHARACTER_CLASSES) + 5

# Bounds on prior strength in pseudo-counts, from one document to an effectively fixed prior.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 1.0, 1e9
# Clip site rates away from 0 and 1, so that a document's own text can always outweigh the prior.
_RATE_MARGIN = 0.01


def text_features(text: str) -> np.ndarray:
    """Extract language-agnostic features from the full text: character ratios, repetition, word and text length."""
    encoded = text.encode()
    words = encoded.split()
    lines = encoded.split(b"\n")
    n_words = max(len(words), 1)
    ratios = (
        _CHARACTER_CLASS_MASKS
        @ np.bincount(np.frombuffer(encoded, np.uint8), minlength=256)
        / max(len(encoded), 1)
    )
    repetition = [
        sum(map(operator.eq, words, words[1:])) / n_words,
        1 - len(set(words)) / n_words,
        1 - len(set(lines)) / len(lines),
    ]
    return np.concatenate(
        [np.sqrt(ratios), repetition, np.log1p([len(encoded) / n_words, len(words)])]
    )


@dataclass(frozen=True)
class DocumentModel:
    """A linear model of the log-odds that a text is good. ``base_rate`` is the positive rate of its training data."""

    slopes: np.ndarray
    intercept: float
    base_rate: float

    def log_odds(self, text: Column | str) -> Column:
        """Return the predicted log-odds for each text."""
        return map_texts(
            lambda value: text_features(value) @ self.slopes + self.intercept,
            pa.float64(),
            text,
        )


def fit_document_model(
    docs: DataFrame, labels: DataFrame, sample_size: int = 20_000, penalty: float = 3.0
) -> DocumentModel:
    """Fit the model on a deterministic sample of at most ``sample_size`` labelled documents.

    ``labels`` has an integer ``doc_id`` and a ``quality`` of 1 (good) or 0 (bad). Other rows are ignored, and multiple
    labels for one document are averaged. If the sample has fewer than two distinct targets, the result is a neutral
    model that gives every text zero log-odds, so every document is kept at the default threshold.
    """
    mean_labels = (
        labels.filter("quality IN (0, 1) AND doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(avg("quality"))
    )
    labelled = materialize(
        Lookup(mean_labels).join(docs.select("doc_id"), col("doc_id")).distinct()
    )
    draw = deterministic_uniform("doc_id")
    sampled_labels = dict(
        labelled.filter(draw * labelled.count() < sample_size)
        .orderBy(draw)
        .take(sample_size)
    )
    # A literal IN list is pushed down to the scan, which then skips row groups that contain none of the ids.
    rows = (
        docs.filter(
            f"doc_id IN ({', '.join(f'{doc_id:d}' for doc_id in sampled_labels) or 'NULL'})"
        )
        .select(
            "doc_id",
            map_texts(text_features, pa.list_(pa.float64()), "text").alias("features"),
        )
        .distinct()
        .orderBy(draw, "features")
        .take(sample_size)
    )
    targets = np.array([sampled_labels[row.doc_id] for row in rows])
    if len(set(targets)) < 2:
        return DocumentModel(np.zeros(_FEATURE_COUNT), 0.0, 0.5)
    slopes, intercept = fit_logistic(
        np.array([row.features for row in rows]), targets, penalty=penalty
    )
    return DocumentModel(slopes, intercept, float(targets.mean()))


def score_documents(
    docs: DataFrame,
    model: DocumentModel,
    host_col: str,
    path_col: str,
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, a ``kept`` flag and the quality probabilities for each row of ``docs``.

    ``host_col`` and ``path_col`` name the columns that identify a document's site and its section within that site.
    ``text_quality`` is the text-only prediction. ``host_quality`` is the host's posterior rate. ``path_quality`` is the
    path's leave-one-out posterior rate, so a document does not contribute to its own prior. ``quality`` combines
    ``path_quality`` with the text's log-likelihood ratio, and a document is kept if ``quality >= threshold``.

    Texts are never truncated, and null text is treated as empty. A null host or path forms its own group. Duplicate
    rows are each counted and get the same result. Other columns are ignored. Empty input produces empty output.
    """
    return _compute_posteriors(docs, model, host_col, path_col).select(
        "document.doc_id",
        (col("quality") >= threshold).alias("kept"),
        "quality",
        "text_quality",
        "path_quality",
        "host_quality",
    )


def filter_by_quality(
    docs: DataFrame,
    model: DocumentModel,
    host_col: str,
    path_col: str,
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows of ``docs`` that ``score_documents`` keeps, preserving all columns regardless of name."""
    rejected = _compute_posteriors(docs, model, host_col, path_col).filter(
        col("quality") < threshold
    )
    return join_row_facts(
        docs,
        _document_site_key(host_col, path_col),
        rejected.select("document").distinct(),
        "left_anti",
    )


def _document_site_key(host_col: str, path_col: str) -> Column:
    return (
        document_key().withField("host", col(host_col)).withField("path", col(path_col))
    )


def _compute_posteriors(
    docs: DataFrame, model: DocumentModel, host_col: str, path_col: str
) -> DataFrame:
    scores = docs.select(
        _document_site_key(host_col, path_col).alias("document"),
        model.log_odds("text").alias("log_odds"),
    )
    scores = materialize(scores).withColumn("text_quality", sigmoid(col("log_odds")))
    moments = {
        "n": "double(count(*))",
        "good": "sum(text_quality)",
        "scatter": "count(*) * var_pop(text_quality)",
    }
    path_stats = materialize(
        scores.groupBy("document.host", "document.path").agg(*alias_columns(moments))
    )
    path_rate = (col("posterior_good") - col("text_quality")) / (col("posterior_n") - 1)
    log_likelihood_ratio = col("log_odds") - math.log(
        model.base_rate / (1 - model.base_rate)
    )
    return (
        Lookup(_compute_path_posteriors(path_stats, _estimate_prior(path_stats)))
        .join(scores, struct("document.host", "document.path"))
        .withColumn(
            "path_quality",
            least(greatest(path_rate, lit(_RATE_MARGIN)), lit(1 - _RATE_MARGIN)),
        )
        .withColumn(
            "quality",
            F.round(sigmoid(log_likelihood_ratio + logit(col("path_quality"))), 9),
        )
    )


@dataclass(frozen=True)
class _Prior:
    """The corpus-wide quality rate and the host and path prior strengths, in document pseudo-counts."""

    rate: float
    host_strength: float
    path_strength: float


def _estimate_prior(path_stats: DataFrame) -> _Prior:
    """Estimate the prior by the method of moments, using a nested ANOVA of documents within paths within hosts."""
    host_aggs = {
        "paths": "count(*)",
        "n": "sum(n)",
        "good": "sum(good)",
        "scatter": "sum(scatter)",
        "path_squares": "sum(good * good / n)",
        "path_sizes": "sum(n * n)",
    }
    global_aggs = {name: f"sum({name})" for name in host_aggs} | {
        "hosts": "count(*)",
        "host_squares": "sum(good * good / n)",
        "host_sizes": "sum(n * n)",
        "nested_sizes": "sum(path_sizes / n)",
    }
    total = (
        path_stats.groupBy("host")
        .agg(*alias_columns(host_aggs))
        .agg(*alias_columns(global_aggs))
        .first()
    )
    if not total.hosts:
        return _Prior(0.5, _STRONGEST_PRIOR, _STRONGEST_PRIOR)
    rate = total.good / total.n

    def variance(sum_squares: float, weight: float) -> float:
        return max(sum_squares, 0.0) / weight if weight > 0 else 0.0

    residual_var = (
        variance(total.scatter, total.n - total.paths)
        if total.n > total.paths
        else rate * (1 - rate)
    )
    path_var = variance(
        total.path_squares
        - total.host_squares
        - (total.paths - total.hosts) * residual_var,
        total.n - total.nested_sizes,
    )
    explained = (total.hosts - 1) * residual_var + (
        total.nested_sizes - total.path_sizes / total.n
    ) * path_var
    host_var = variance(
        total.host_squares - total.good * rate - explained,
        total.n - total.host_sizes / total.n,
    )

    def prior_strength(group_var: float) -> float:
        return (
            min(max(residual_var / group_var, _WEAKEST_PRIOR), _STRONGEST_PRIOR)
            if group_var
            else _STRONGEST_PRIOR
        )

    return _Prior(rate, prior_strength(host_var), prior_strength(path_var))


def _compute_path_posteriors(path_stats: DataFrame, prior: _Prior) -> DataFrame:
    """Compute each path's beta posterior pseudo-counts and its host's posterior rate."""
    # A path's contribution to its host saturates at ``path_strength`` documents, regardless of the path's size.
    weight = col("n") * prior.path_strength / (col("n") + prior.path_strength)
    weighted_good = weight * col("good") / col("n")
    host_stats = path_stats.groupBy("host").agg(
        (F.sum(weight) + prior.host_strength).alias("host_n"),
        (F.sum(weighted_good) + prior.host_strength * prior.rate).alias("host_good"),
    )
    leave_one_out_n = col("host_n") - weight
    leave_one_out_rate = (col("host_good") - weighted_good) / leave_one_out_n
    prior_strength = 1 / (1 / leave_one_out_n + 1 / prior.path_strength)
    return (
        Lookup(host_stats)
        .join(path_stats, col("host"))
        .select(
            struct("host", "path").alias("section"),
            (col("good") + prior_strength * leave_one_out_rate).alias("posterior_good"),
            (col("n") + prior_strength).alias("posterior_n"),
            (col("host_good") / col("host_n")).alias("host_quality"),
        )
    )
