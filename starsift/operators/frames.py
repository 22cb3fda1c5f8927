"""DataFrame unions and lookup joins that choose a join strategy based on table size."""

from __future__ import annotations

import functools
import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    floor,
    inline,
    lit,
    log2,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from starsift.sources.scratch import materialize

BROADCAST_BYTES_SETTING = "spark.starsift.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
_BROADCASTS_PER_HEAP = 128

_BYTES_PER_FIELD = 16
_STEPS_PER_DOUBLING = 16
_NUM_BANDS = 8
_MAX_SORT_ROWS = 250_000


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return functools.reduce(DataFrame.unionByName, dfs)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    while base_name.lower() in existing_names:
        base_name += "_"
    return base_name


def get_broadcast_threshold(df: DataFrame) -> int:
    """Return the maximum size in bytes that starsift may broadcast in this session.

    Broadcasts are built and held in the driver heap, often many at a time, so a small heap lowers the
    default.
    """
    spark = df.sparkSession
    heap_budget = (
        spark._jvm.java.lang.Runtime.getRuntime().maxMemory() // _BROADCASTS_PER_HEAP
    )
    return int(
        spark.conf.get(
            BROADCAST_BYTES_SETTING, str(min(heap_budget, _DEFAULT_BROADCAST_BYTES))
        )
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the estimated size of a checkpointed or stored table is within the broadcast threshold."""
    return (
        df.agg(F.sum(_estimate_row_bytes(df))).first()[0] or 0
    ) <= get_broadcast_threshold(df)


def _estimate_row_bytes(df: DataFrame) -> Column:
    return sum(
        _estimate_value_bytes(df[field.name], field.dataType) for field in df.schema
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    size = lit(_BYTES_PER_FIELD).cast("bigint")
    if isinstance(data_type, StringType | BinaryType):
        return size + coalesce(octet_length(value), lit(0))
    if isinstance(data_type, StructType):
        return size + sum(
            _estimate_value_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType):
        return coalesce(
            aggregate(
                value,
                size,
                lambda acc, item: acc
                + _estimate_value_bytes(item, data_type.elementType),
            ),
            size,
        )
    return size


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join to a smaller table that also grows with the data, such as reviews to products.

    The lookup must have no null keys. It is materialized once and broadcast if it is small enough, which avoids
    shuffling ``df``. Otherwise a shuffle join is used, and adaptive query execution splits the hot keys.
    """
    lookup = materialize(lookup)
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), keys, how)
    return _shuffle_join(df, lookup, keys, how)


def join_skewed(
    df: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str = "inner",
    together: Sequence[str] = (),
    source: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or semi ``join_lookup`` for wide, stored rows with skewed join keys.

    If the lookup is too large to broadcast, as many of the most frequent keys as fit are broadcast, whether or not
    they have a match. Their rows are joined without a shuffle, so no single task receives a whole hot key. The other
    rows are shuffled once, partitioned so that each task gets few distinct values of the ``together`` columns.

    If ``df`` is expensive to compute, key frequencies can be counted in ``source`` instead, which must contain every
    combination of ``keys`` and ``together`` in ``df``.
    """
    lookup = materialize(lookup)
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), keys, how)
    # Drop null keys: they never match, even in the broadcast join, and would all be shuffled to one task.
    keys_not_null = " AND ".join(f"`{key}` IS NOT NULL" for key in keys)
    df = df.filter(keys_not_null)
    source = df if source is None else source.filter(keys_not_null)
    band = (
        f"int(pmod(xxhash64({', '.join(together)}), {_NUM_BANDS}))" if together else "0"
    )
    key_stats = source.groupBy(*keys).agg(
        count("*").alias("_rows"), expr(f"bit_or(shiftleft(1, {band})) AS _bands")
    )
    entries = materialize(
        key_stats.join(lookup.withColumn("_is_entry", lit(True)), keys, "left")
    )
    is_hot = _is_hot_key(entries.select(*lookup.columns, "_rows"))
    hot_entries = entries.filter(is_hot)
    cold_df = df.join(broadcast(hot_entries.select(*keys)), keys, "left_anti")
    if together:
        value_cols = [name for name in lookup.columns if name not in keys]
        cold_joined = _join_in_bands(
            cold_df.withColumn("_band", expr(band)),
            entries.filter(~is_hot),
            keys,
            value_cols,
            how,
        )
    else:
        cold_joined = _shuffle_join(cold_df, lookup, keys, how)
    return df.join(
        broadcast(hot_entries.filter("_is_entry").select(*lookup.columns)), keys, how
    ).unionByName(cold_joined)


def _is_hot_key(entries: DataFrame) -> Column:
    """Build a predicate for the most frequent keys that fit in a broadcast, using a histogram of ``_rows``."""
    frequency_bin = floor(log2("_rows") * _STEPS_PER_DOUBLING)
    remaining_bytes = get_broadcast_threshold(entries)
    for bin_id, bin_bytes in sorted(
        entries.groupBy(frequency_bin)
        .agg(F.sum(_estimate_row_bytes(entries)))
        .collect(),
        reverse=True,
    ):
        remaining_bytes -= bin_bytes
        if remaining_bytes < 0:
            return frequency_bin > bin_id
    return lit(True)


def _join_in_bands(
    df: DataFrame, entries: DataFrame, keys: list[str], value_cols: list[str], how: str
) -> DataFrame:
    """Perform an inner or semi join that leaves one ``_band`` per partition, hash partitioned by key within each band.

    A regular join would mix the bands. Instead, each lookup entry is replicated to each of its ``_bands`` and shuffled
    with ``df``, and a window function attaches it to the rows with the same key.
    """
    row_count = entries.agg(F.sum("_rows")).first()[0] or 1
    partitions_per_band = math.ceil(row_count / (_NUM_BANDS * _MAX_SORT_ROWS))
    replicated = entries.filter("_is_entry").select(
        *keys,
        struct("_is_entry", *value_cols).alias("_entry"),
        expr(
            f"explode(filter(sequence(0, {_NUM_BANDS - 1}), band -> getbit(_bands, band) = 1)) AS _band"
        ),
    )
    partition_id = (
        col("_band") * partitions_per_band
        + pmod(xxhash64(*keys), lit(partitions_per_band))
    ).cast("int")
    joined = (
        df.unionByName(replicated, allowMissingColumns=True)
        .withColumn("_task", partition_id)
        .drop("_band")
        .repartitionById(_NUM_BANDS * partitions_per_band, "_task")
        .withColumn(
            "_entries", collect_list("_entry").over(Window.partitionBy("_task", *keys))
        )
        .filter("_entry IS NULL AND size(_entries) > 0")
    )
    if how == "inner":
        joined = joined.select("*", inline("_entries"))
    return joined.drop("_task", "_entry", "_entries", "_is_entry")


def repartition_by_group(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rebalance ``df`` by ``columns``, if any are given. Large groups are split across multiple partitions."""
    return df.hint("rebalance", *columns) if columns else df


def _shuffle_join(
    df: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    # Spark does not split a hot key if a later step could reuse the partitioning. A struct join key prevents reuse.
    join_key = struct(*keys)
    return df.join(
        lookup.withColumn("_key", join_key).drop(*keys), join_key == col("_key"), how
    ).drop("_key")


class Lookup:
    """A lookup table keyed by its first column, materialized and sized once, then joined like ``join_lookup``.

    The join key is an expression, so the input needs no key column. The join is null-safe: null keys match each other.
    """

    def __init__(self, table: DataFrame) -> None:
        self.table = materialize(table)

    @functools.cached_property
    def _is_small(self) -> bool:
        return fits_broadcast(self.table)

    def join(self, df: DataFrame, key: Column, how: str = "inner") -> DataFrame:
        """Join the lookup's value columns to ``df`` on ``key``. Semi and anti joins add no columns."""
        return _join_with_hint(
            df, key, self.table, how, "broadcast" if self._is_small else "merge"
        )


def join_row_facts(
    df: DataFrame, key: Column, facts: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join like ``Lookup.join``, for narrow ``facts`` about rows or small groups that grow in proportion to ``df``.

    Both sides are shuffled regardless of size. A shuffle hash join built on ``facts`` avoids sorting the wide rows.
    """
    return _join_with_hint(df, key, facts, how, "shuffle_hash")


def _join_with_hint(
    df: DataFrame, key: Column, lookup: DataFrame, how: str, strategy: str
) -> DataFrame:
    lookup_key, *value_cols = lookup.columns
    key_alias = unique_column_name(df, "_key")
    entries = lookup.select(
        struct(col(lookup_key).alias("key")).alias(key_alias), *value_cols
    )
    return df.join(
        entries.hint(strategy), struct(key.alias("key")) == col(key_alias), how
    ).drop(key_alias)


def with_category_facts(df: DataFrame, *facts: DataFrame) -> DataFrame:
    """Broadcast join tables with one row per category. The manually maintained category policy bounds their size."""
    for table in facts:
        df = df.join(broadcast(table), "category_name", "left")
    return df
