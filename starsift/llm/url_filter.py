"""Filtering URLs by rules, and by character language models where no rule fits, with SQL functions only.

The URLs that rules allow and block train one Markov model each. Both predict a character from the longest contexts
they have seen often enough, interpolated with the shorter ones by Witten-Bell smoothing. A URL's score is the
difference of the two log-likelihoods per character. Scores of held-out URLs calibrate it into a probability.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    get,
    isnotnull,
    left,
    length,
    lit,
    log,
    regexp_extract,
    regexp_extract_all,
    right,
    rint,
    sequence,
    sort_array,
    struct,
    when,
)

from starsift.functions.columns import prevent_filter_pushdown, nested_literal
from starsift.llm.keys import ascii_lower, digest, null_to_empty, deterministic_uniform
from starsift.llm.logistic import fit_logistic, sigmoid
from starsift.operators.frames import Lookup
from starsift.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_START, _END = "\x02", "\x03"
_UNSEEN_CHARACTER_PROBABILITY = 1 / 128
# Log-ratios are summed as whole numbers of this unit, so that a score does not depend on the order of the sum.
_UNITS_PER_NAT = 1e9
_CALIBRATION_DIGITS = 3

# Each model exists twice: counted over all its URLs, and over those that are not held out.
_TRAINING_FILTERS = {"full": "true", "partial": "NOT is_held_out"}
_MODEL_FILTERS = {
    f"{fit}_{verdict}": f"{rows} AND verdict = '{verdict}'"
    for fit, rows in _TRAINING_FILTERS.items()
    for verdict in (ALLOW, BLOCK)
}


class UrlRule(NamedTuple):
    """A verdict for a host and all its subdomains, on the paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """A context has up to ``order`` characters and is used once it was seen ``min_context_count`` times.

    ``held_out_share`` of the ruled URLs calibrate the score, and a URL is allowed from a probability of ``threshold``.
    """

    order: int = 4
    min_context_count: int = 2
    held_out_share: float = 0.2
    threshold: float = 0.5


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel = UrlModel()
) -> DataFrame:
    """For each row of ``pages``: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, and the models' ``score`` and
    ``allow_probability``.

    Of the rules that fit, the longest decides, and of equally long ones a blocking one. Without a rule the
    probability decides, and a tie allows. If the rules do not provide URLs of both kinds, there is nothing to compare:
    every score is 0 and every probability a half.

    URLs of any length are scored whole, and each distinct one is counted once. A null URL is the empty one; without
    ``://`` the host and the path are empty. Ids may be null or repeated. Other columns are ignored, and no rows give no
    rows.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"A rule's verdict is {ALLOW} or {BLOCK}")
    pages = pages.select("page_id", null_to_empty("url").alias("url"))
    urls = materialize(
        _apply_url_rules(pages.select("url").distinct(), rules).select(
            "url",
            "rule.verdict",
            (deterministic_uniform("url") < model.held_out_share).alias("is_held_out"),
        )
    )
    scores = Lookup(_score_urls(urls, model))
    slope, intercept = _fit_platt_scaling(scores.table)
    has_both_kinds = urls.agg(F.min("verdict") != F.max("verdict")).first()[0]
    score = col("full") if has_both_kinds else lit(0.0)
    probability = sigmoid(slope * score + intercept)
    return _apply_url_rules(scores.join(pages, digest(col("url"))), rules).select(
        "page_id",
        "host",
        "path",
        concat("rule.host", "rule.path").alias("rule"),
        coalesce(
            "rule.verdict", when(probability >= model.threshold, ALLOW).otherwise(BLOCK)
        ).alias("verdict"),
        score.alias("score"),
        probability.alias("allow_probability"),
    )


def _apply_url_rules(urls: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add ``host``, ``path`` and the deciding ``rule``, a struct or null."""
    ranked = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    )
    table = nested_literal(
        [rule._asdict() for rule in ranked],
        "array<struct<verdict: string, host: string, path: string>>",
    )

    def fits(rule: Column) -> Column:
        is_below = concat(lit("."), "host").endswith(concat(lit("."), rule["host"]))
        return is_below & col("path").startswith(rule["path"])

    host, path = (
        regexp_extract("url", _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    return (
        urls.withColumn("host", prevent_filter_pushdown(ascii_lower(host)))
        .withColumn("path", prevent_filter_pushdown(path))
        .withColumn("rule", get(F.filter(table, fits), 0))
    )


def _score_urls(urls: DataFrame, model: UrlModel) -> DataFrame:
    """Per URL digest, the mean log-ratio of its characters and its end, under the full and the partial models."""
    padded = concat(lit(_START * model.order), "url", lit(_END))
    windows = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{model.order + 1}}}))."))
    keyed = urls.withColumn("digest", digest(col("url")))
    grams = keyed.select(
        "digest", "verdict", "is_held_out", explode_outer(windows).alias("gram")
    )
    counts = grams.groupBy("gram").agg(
        *[count_if(expr(rows)).alias(name) for name, rows in _MODEL_FILTERS.items()]
    )
    return (
        Lookup(_compute_log_ratios(materialize(counts), model))
        .join(grams, col("gram"))
        .groupBy("digest", "verdict", "is_held_out")
        .agg(
            *[
                (F.sum(fit) / count("*") / _UNITS_PER_NAT).alias(fit)
                for fit in _TRAINING_FILTERS
            ]
        )
    )


def _compute_log_ratios(counts: DataFrame, model: UrlModel) -> DataFrame:
    """Per distinct window, the log-ratio of the probabilities of its last character."""
    lengths = explode(sequence(lit(1), lit(model.order + 1)))
    endings = counts.withColumn("length", lengths).withColumn(
        "ending", right("gram", col("length"))
    )
    seen = materialize(
        endings.groupBy("ending").agg(
            *[F.sum(name).alias(name) for name in _MODEL_FILTERS]
        )
    )
    context = left("ending", length("ending") - 1)
    contexts = seen.groupBy(context.alias("context")).agg(
        *[F.sum(name).alias(f"{name}_total") for name in _MODEL_FILTERS],
        *[count_if(col(name) > 0).alias(f"{name}_kinds") for name in _MODEL_FILTERS],
    )

    def step(name: str) -> Column:
        """An ending's own probability, and the share that its context leaves to the next shorter one."""
        total = col(f"{name}_total")
        kinds = col(f"{name}_kinds")
        is_known = total >= max(model.min_context_count, 1)
        own = when(is_known, col(name) / (total + kinds)).otherwise(0.0)
        escape = when(is_known, kinds / (total + kinds)).otherwise(1.0)
        return struct(own.alias("own"), escape.alias("escape")).alias(name)

    def probability(name: str) -> Column:
        return aggregate(
            "steps",
            lit(_UNSEEN_CHARACTER_PROBABILITY),
            lambda shorter, step: step[name]["own"] + step[name]["escape"] * shorter,
        )

    def log_ratio(fit: str) -> Column:
        nats = log(probability(f"{fit}_{ALLOW}") / probability(f"{fit}_{BLOCK}"))
        return rint(nats * _UNITS_PER_NAT).cast("bigint").alias(fit)

    steps = (
        Lookup(contexts)
        .join(seen, context)
        .select("ending", *map(step, _MODEL_FILTERS))
    )
    return (
        Lookup(steps)
        .join(endings.select("gram", "length", "ending"), col("ending"))
        .groupBy("gram")
        .agg(sort_array(collect_list(struct("length", *_MODEL_FILTERS))).alias("steps"))
        .select("gram", *map(log_ratio, _TRAINING_FILTERS))
    )


def _fit_platt_scaling(scores: DataFrame) -> tuple[float, float]:
    """Platt's slope and intercept, from a histogram of all held-out scores.

    Smoothing bounds the scores, and with them the histogram. If it lacks a kind or contradicts the models, the score
    itself serves as the log-odds.
    """
    histogram = (
        scores.filter(col("is_held_out") & isnotnull("verdict"))
        .groupBy(F.round("partial", _CALIBRATION_DIGITS), col("verdict") == ALLOW)
        .count()
        .collect()
    )
    values, is_allowed, counts = np.array(sorted(histogram), float).reshape(-1, 3).T
    if len(set(is_allowed)) == 2:
        (slope,), intercept = fit_logistic(values[:, None], is_allowed, counts)
        if slope > 0:
            return float(slope), intercept
    return 1.0, 0.0
