"""Exact, skew-aware row numbers and running totals within groups.

A standard window sorts each group in a single task. This module splits large groups into blocks along the
sort order. Each block is sorted independently and then offset by the total of the preceding blocks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from starsift.functions.columns import alias_columns
from starsift.operators.frames import get_shuffle_partitions
from starsift.sources.scratch import materialize

# Groups at or below this row count are too small to be worth splitting.
SKEW_THRESHOLD_SETTING = "spark.starsift.crowdedGroupRows"
_DEFAULT_SKEW_THRESHOLD_ROWS = 50_000

_HASH_BUCKETS_PER_TASK = 16
_MAX_HASH_BUCKETS = 2**18
_RANGES_PER_TASK = 4
_MERGE_FAN_IN = 32
_MAX_MERGED_ROWS = 2_000_000

SortOrder = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder, size: int, rank: str
) -> DataFrame:
    """Return the first ``size`` rows of each group, numbered from 1 in the column ``rank``.

    Up to ``spark.sql.optimizer.windowGroupLimitThreshold`` rows, Spark applies the limit in every map task before
    the shuffle, so a large group stays distributed. For larger limits, each group is salted by row hash and the
    partial results are merged in a tree reduction.
    """

    def take_top_n(candidates: DataFrame, *salt_cols: Column) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols, *salt_cols).orderBy(*order)
        )
        return candidates.withColumn(rank, row_number).filter(col(rank) <= size)

    if size > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        num_salts = get_shuffle_partitions(df) * _RANGES_PER_TASK
        while num_salts > 1:
            df = take_top_n(df, pmod(xxhash64(*df.columns), lit(num_salts))).drop(rank)
            num_salts //= _MERGE_FAN_IN
    return take_top_n(df)


def top_n_by_score(df: DataFrame, score: str, tie_breaker: str, size: int) -> DataFrame:
    """Return the ``size`` rows with the highest ``score``.

    Spark merges the top rows of every partition in one task. When that would be too many rows, the input is
    first filtered by a minimum score derived from a histogram.
    """
    if get_shuffle_partitions(df) * size > _MAX_MERGED_ROWS:
        df, cumulative_count = materialize(df), 0
        for bucket, count in sorted(
            df.groupBy(magnitude_bucket(score)).count().collect(), reverse=True
        ):
            cumulative_count += count
            if cumulative_count >= size:
                df = df.filter(magnitude_bucket(score) >= bucket)
                break
    return df.orderBy(desc(score), tie_breaker).limit(size)


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    block: Column,
    order: SortOrder,
    weight: str = "1",
    sums: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add ``running_total``, the inclusive cumulative sum of ``weight``, and the group totals named in ``sums``.

    ``block`` must be non-decreasing along ``order``. Each window partition contains either the rows of one block
    or one row per block of a group. ``df`` is scanned twice.
    """
    sums = sums or {}
    keyed = df.withColumn("_block", struct(*group_cols, block.alias("_step")))
    partition_clause = f"PARTITION BY {', '.join(group_cols)}"
    offsets = (
        keyed.groupBy("_block")
        .agg(
            *alias_columns(
                {
                    name: f"sum({expr})"
                    for name, expr in {"_size": weight, **sums}.items()
                }
            )
        )
        .selectExpr("*", "_block.*")
        .selectExpr(
            "_block",
            f"sum(_size) OVER ({partition_clause} ORDER BY _step) - _size AS _offset",
            *[f"sum({name}) OVER ({partition_clause}) AS {name}" for name in sums],
        )
    )
    running_window = (
        Window.partitionBy("_block")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_total = col("_offset") + F.expr(f"sum({weight})").over(running_window)
    return (
        keyed.join(offsets, "_block")
        .withColumn("running_total", running_total)
        .drop("_block", "_offset")
    )


def magnitude_bucket(column: str) -> Column:
    """Map a numeric column of any range to order-preserving, log-scale buckets about 0.2% wide."""
    return F.expr(f"rint(signum({column}) * log1p(abs({column})) * 512)")


def detect_skewed_keys(
    df: DataFrame, keys: Sequence[str], weight: str = "1"
) -> Column | None:
    """Return a predicate covering every key with more rows than both the per-task average and the skew threshold.

    Keys are counted in a bounded number of hash buckets, so only counts are shuffled. Returns ``None``
    if no key is skewed.
    """
    num_buckets = min(
        get_shuffle_partitions(df) * _HASH_BUCKETS_PER_TASK, _MAX_HASH_BUCKETS
    )
    hash_bucket = pmod(xxhash64(*keys), lit(num_buckets))
    bucket_sizes = dict(df.groupBy(hash_bucket).agg(F.expr(f"sum({weight})")).collect())
    rows_per_task = sum(bucket_sizes.values()) * _HASH_BUCKETS_PER_TASK / num_buckets
    threshold = max(
        rows_per_task,
        int(
            df.sparkSession.conf.get(
                SKEW_THRESHOLD_SETTING, str(_DEFAULT_SKEW_THRESHOLD_ROWS)
            )
        ),
    )
    skewed_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold
    ]
    return hash_bucket.isin(skewed_buckets) if skewed_buckets else None


def number_rows_skew_aware(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, str],
    is_skewed: Column | None,
) -> list[DataFrame]:
    """Add the row number ``position`` and the group totals named in ``sums``, handling skewed groups separately.

    Groups matching ``is_skewed`` are range-partitioned, while the rest use a standard window. Each returned
    DataFrame contains complete groups. They are not unioned, because that would lose the partitioning by group
    that downstream steps can reuse.
    """
    if is_skewed is None:
        return [_number_rows_with_window(df, group_cols, order, sums)]
    return [
        _number_rows_with_window(df.filter(~is_skewed), group_cols, order, sums),
        _number_rows_by_range(df.filter(is_skewed), group_cols, order, sums),
    ]


def _number_rows_with_window(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, str],
) -> DataFrame:
    ordered_window = f"PARTITION BY {', '.join(group_cols)} ORDER BY {', '.join(order)}"
    unbounded_window = (
        f"{ordered_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    return df.selectExpr(
        "*",
        f"bigint(row_number() OVER ({ordered_window})) AS position",
        *[
            f"sum({expr}) OVER ({unbounded_window}) AS {name}"
            for name, expr in sums.items()
        ],
    )


def _number_rows_by_range(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, str],
) -> DataFrame:
    # The tie-breaker lets even duplicate rows spread across range partitions. Both it and the sampled range
    # boundaries are non-deterministic across task retries, so both are checkpointed.
    with_tie_breaker = materialize(df.withColumn("_tie", monotonically_increasing_id()))
    partitioned = with_tie_breaker.repartitionByRange(
        get_shuffle_partitions(df) * _RANGES_PER_TASK, *group_cols, *order, "_tie"
    )
    with_partition_id = materialize(
        partitioned.withColumn("_range", spark_partition_id())
    )
    numbered = with_running_totals(
        with_partition_id, group_cols, col("_range"), [*order, "_tie"], sums=sums
    )
    return numbered.withColumnRenamed("running_total", "position").drop(
        "_tie", "_range"
    )
