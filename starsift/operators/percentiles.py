"""Exact percentiles for groups that are too large for one task.

Spark's exact ``percentile`` buffers all distinct values of a group in one task's memory. This module first
aggregates duplicate values, computes their cumulative weights using ``with_running_totals``, and then takes
each percentile as the minimum value whose cumulative weight reaches the target rank.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starsift.functions.columns import alias_columns
from starsift.operators.ordering import magnitude_bucket, with_running_totals

# For reports that use approximate percentiles: the relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


@dataclass(frozen=True)
class PercentileSpec:
    """The percentiles to compute for a column, with rows filtered by ``where`` and weighted by ``weight``."""

    column: str
    percents: Sequence[int]
    where: str = "true"
    weight: str = "1"


def unpivot_measures(
    df: DataFrame, group_cols: Sequence[str], specs: Iterable[PercentileSpec]
) -> DataFrame:
    """Unpivot to ``measure``, ``value`` and ``weight``, keeping non-null values that pass each spec's filter."""
    structs = ", ".join(
        f"struct('{spec.column}' AS measure, if({spec.where}, double({spec.column}), NULL) AS value, "
        f"bigint({spec.weight}) AS weight)"
        for spec in specs
    )
    return df.selectExpr(*group_cols, f"inline(array({structs}))").filter(
        "value IS NOT NULL"
    )


def _compute_cumulative_weights(
    df: DataFrame, group_cols: Sequence[str], specs: Iterable[PercentileSpec]
) -> DataFrame:
    partition_cols = [*group_cols, "measure"]
    value_weights = (
        unpivot_measures(df, group_cols, specs)
        .groupBy(*partition_cols, "value")
        .agg(expr("sum(weight) AS weight"))
    )
    return with_running_totals(
        value_weights,
        partition_cols,
        magnitude_bucket("value"),
        ["value"],
        "weight",
        {"group_total": "weight"},
    )


def compute_percentile_cutoffs(
    df: DataFrame, group_cols: Sequence[str], specs: Sequence[PercentileSpec]
) -> DataFrame:
    """Compute ``<column>_p<N>`` per group: the smallest value with at least N% of the weight at or below it."""
    cutoff_exprs = {
        f"{spec.column}_p{percent}": (
            f"min(if(measure = '{spec.column}' AND running_total * 100 >= group_total * {percent}, value, NULL))"
        )
        for spec in specs
        for percent in spec.percents
    }
    return (
        _compute_cumulative_weights(df, group_cols, specs)
        .groupBy(*group_cols)
        .agg(*alias_columns(cutoff_exprs))
    )


def compute_interpolated_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    measure_cols: Sequence[str],
    percents: Sequence[int],
) -> DataFrame:
    """Compute ``p<NN>`` per group and ``measure`` by linear interpolation at position (n - 1) * NN / 100."""

    def build_percentile_expr(percent: int) -> str:
        scaled_rank = f"(group_total - 1) * {percent}"
        lower = f"min(value) FILTER (WHERE running_total > {scaled_rank} div 100)"
        upper = (
            f"min(value) FILTER (WHERE running_total > ({scaled_rank} + 99) div 100)"
        )
        return f"{lower} + ({upper} - {lower}) * (max({scaled_rank} % 100) / 100)"

    return (
        _compute_cumulative_weights(
            df,
            group_cols,
            [PercentileSpec(column, percents) for column in measure_cols],
        )
        .groupBy(*group_cols, "measure")
        .agg(
            *alias_columns(
                {
                    f"p{percent:02d}": build_percentile_expr(percent)
                    for percent in percents
                }
            )
        )
    )


def compute_medians(
    df: DataFrame, group_cols: Sequence[str], measure_cols: Sequence[str]
) -> DataFrame:
    """Compute ``median_<measure>`` per group, averaging the two middle values when the count is even."""
    return (
        compute_interpolated_percentiles(df, group_cols, measure_cols, [50])
        .groupBy(*group_cols)
        .agg(
            *alias_columns(
                {
                    f"median_{name}": f"max(p50) FILTER (WHERE measure = '{name}')"
                    for name in measure_cols
                }
            )
        )
    )
