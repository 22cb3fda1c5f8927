"""General-purpose column expressions: labels, ratios, hashes and constants."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    explode,
    expr,
    from_json,
    lit,
    md5,
    transform,
    try_divide,
    when,
)

from starsift.settings import LevelThresholds

# Keeps lift finite when the baseline is zero.
LIFT_SMOOTHING = 0.000001


def to_column(value: Column | str) -> Column:
    """Convert a SQL expression string to a Column, or return a Column unchanged."""
    return expr(value) if isinstance(value, str) else value


def alias_columns(expressions: Mapping[str, Column | str]) -> list[Column]:
    """Alias each expression with its key, for use in ``select`` or ``agg``."""
    return [
        expr(f"{value} AS `{name}`") if isinstance(value, str) else value.alias(name)
        for name, value in expressions.items()
    ]


def nested_literal(value: Any, data_type: str) -> Column:
    """Build a nested constant, such as a rule table, that the optimiser folds into a single literal."""
    return from_json(lit(json.dumps(value)), data_type)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row however often ``func`` references it."""
    return transform(array(value), func)[0]


def prevent_filter_pushdown(value: Column) -> Column:
    """Wrap an expensive ``withColumn`` expression so that downstream filters do not re-evaluate it.

    The optimiser pushes a filter below a projection by inlining the projected expression at every reference.
    It does not do this for generator output.
    """
    return explode(array(value))


def first_matching_label(
    cases: Mapping[Any, Column | str], otherwise: Any = None
) -> Column:
    """Return the first label whose condition is true. Null conditions count as false."""
    (label, condition), *remaining_cases = cases.items()
    case_expr = when(to_column(condition), label)
    for label, condition in remaining_cases:
        case_expr = case_expr.when(to_column(condition), label)
    return case_expr.otherwise(otherwise)


def label_by_threshold(
    value: Column | str, thresholds: Mapping[str, float], otherwise: str
) -> Column:
    """Return the first label whose threshold ``value`` meets or exceeds."""
    value = to_column(value)
    return first_matching_label(
        {label: value >= threshold for label, threshold in thresholds.items()},
        otherwise,
    )


def level(
    value: Column | str, thresholds: LevelThresholds, labels: Sequence[str]
) -> Column:
    """Bucket ``value`` into one of three ``labels``, ordered top, middle, bottom."""
    top, middle, bottom = labels
    return label_by_threshold(
        value, {top: thresholds.top, middle: thresholds.middle}, bottom
    )


def label_position(labels: Sequence[str], value: Column | str) -> Column:
    """Return the 1-based position of ``value`` in ``labels``."""
    return array_position(
        nested_literal(labels, "array<string>"), to_column(value)
    ).cast("int")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if either is null or the denominator is zero."""
    return coalesce(try_divide(to_column(numerator), to_column(denominator)), lit(0.0))


def lift(ratio: Column | str, baseline: Column | str) -> Column:
    """Compute ``ratio / baseline`` with additive smoothing."""
    return (to_column(ratio) + LIFT_SMOOTHING) / (to_column(baseline) + LIFT_SMOOTHING)


def hash_sort_key(*parts: Column | str) -> Column:
    """Build a deterministic pseudo-random sort key: the MD5 digest of ``parts`` joined by ``|``."""
    return md5(
        array_join(array(*[to_column(part).cast("string") for part in parts]), "|", "")
    )


def fingerprint_columns(*column_names: str) -> dict[str, Column]:
    """Build two 64-bit hash columns to use in place of long texts in a grouping key.

    Spark's hash skips nulls, so each value is hashed together with a null indicator.
    """
    hash_args = ", ".join(f"`{name}` IS NULL, `{name}`" for name in column_names)
    return {
        f"fingerprint_{seed}": expr(f"xxhash64({seed}, {hash_args})") for seed in (1, 2)
    }
