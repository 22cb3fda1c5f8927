"""A store of named, versioned Parquet tables with atomic replacement.

Each write stages its rows in a new folder (a part), then commits a small manifest listing the parts of the table.
Only the commit changes what readers see. Nothing is overwritten, so a failed or killed job leaves the table
unchanged, and a read that started before a replacement can still finish.
"""

from __future__ import annotations

import contextlib
import functools
import itertools
import math
import posixpath
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    concat,
    count,
    expr,
    lit,
    spark_partition_id,
    when,
)
from pyspark.sql.types import StructType

from starsift.session import run_concurrently
from starsift.sources import files
from starsift.sources.scratch import new_scratch_folder

_MANIFEST_FOLDER = "_versions"
_PART_COLUMN = "table_part"
_PART_PREFIX = f"{_PART_COLUMN}="

MIN_FILE_ROWS_SETTING = "spark.starsift.minFileRows"
_DEFAULT_MIN_FILE_ROWS = 10_000

# Compressed text expands to about 12x its size when sorted.
_SORTABLE_SPLIT_BYTES = 32 * 1024 * 1024
_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
# Parquet pages are compressed independently, so larger pages compress text better.
_FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 7,
    "parquet.block.size": _SORTABLE_SPLIT_BYTES // 2,
    "parquet.page.size": 4 * 1024 * 1024,
    "parquet.page.row.count.limit": 200_000,
}


class MissingTableError(LookupError):
    """Raised when a table has no committed version."""


@dataclass(frozen=True)
class Layout:
    """Physical table layout: partitioned by ``partition_by``, with each file sorted by ``cluster_by``.

    With ``rebalance``, rows are shuffled first so that large partitions are split across tasks and
    small ones are coalesced. Rows read from a table with the same layout do not need that shuffle.
    """

    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    rebalance: bool = False

    def arrange(self, df: DataFrame) -> DataFrame:
        """Rebalance and sort ``df`` for writing, as configured by this layout."""
        if self.rebalance:
            df = df.hint("rebalance", *self.partition_by)
        if self.cluster_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.cluster_by)
        return df


def is_clustered_by(df: DataFrame, columns: Sequence[str]) -> bool:
    """Return whether writing ``df`` partitioned by ``columns``, without a shuffle, averages enough rows per file."""
    min_file_rows = int(
        df.sparkSession.conf.get(MIN_FILE_ROWS_SETTING, str(_DEFAULT_MIN_FILE_ROWS))
    )
    rows_per_file_df = (
        df.select(spark_partition_id().alias("_task"), *columns)
        .groupBy("_task", *columns)
        .count()
    )
    return (rows_per_file_df.agg(avg("count")).first()[0] or 0) >= min_file_rows


@contextlib.contextmanager
def sortable_splits(spark: SparkSession, share: float = 1.0) -> Iterator[None]:
    """Temporarily cap the session's input split size so that each task can sort its split in memory.

    ``share`` scales the cap down for tables that compress better than text.
    """
    original_setting = spark.conf.get(_SPLIT_SETTING)
    current_bytes = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            original_setting
        )
    )
    target_bytes = math.ceil(min(current_bytes, _SORTABLE_SPLIT_BYTES) * share)
    if current_bytes <= target_bytes:
        yield
        return
    spark.conf.set(_SPLIT_SETTING, target_bytes)
    try:
        yield
    finally:
        spark.conf.set(_SPLIT_SETTING, original_setting)


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: its schema, data folders (``parts``) and writer metadata (``facts``)."""

    schema: StructType
    parts: tuple[str, ...]
    facts: Mapping[str, Any] = field(default_factory=dict)
    id: str = field(default_factory=lambda: uuid.uuid4().hex)

    def after(self, previous: TableVersion | None, **facts: Any) -> TableVersion:
        """Return a new version that appends these parts to ``previous`` and updates its metadata with ``facts``."""
        previous = previous or TableVersion(self.schema, ())
        return TableVersion(
            self.schema,
            tuple(dict.fromkeys(previous.parts + self.parts)),
            {**previous.facts, **facts},
        )

    def rows(self, spark: SparkSession) -> DataFrame:
        """Read this version, preserving the original column order."""
        parts_by_base_path = itertools.groupby(
            sorted(self.parts), lambda part: part.rpartition(f"/{_PART_COLUMN}")[0]
        )
        scans = [
            spark.read.schema(self.schema)
            .option("basePath", base_path)
            .parquet(*parts)
            .select(*self.schema.names)
            for base_path, parts in parts_by_base_path
        ]
        return (
            functools.reduce(DataFrame.union, scans)
            if scans
            else spark.read.schema(self.schema).parquet()
        )


@dataclass(frozen=True)
class TableStore:
    """Tables under ``root``, one folder each. Assumes one writer per table at a time; empty tables keep their schema."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> TableStore:
        """Return the store at ``root``, or a new one in shared scratch space if no root is given."""
        return cls(spark, root or new_scratch_folder(spark))

    def path(self, name: str) -> str:
        """Return the path of the table or folder ``name``."""
        return files.join_path(self.root, name)

    def section(self, name: str) -> TableStore:
        """Return a store rooted at the subfolder ``name``."""
        return TableStore(self.spark, self.path(name))

    # Reading

    def version(self, name: str) -> TableVersion | None:
        """Return the table's latest committed version, or ``None`` if there is none."""
        manifest = self._manifests(name).latest()
        if manifest is None:
            return None
        parts = tuple(
            files.join_path(self.path(name), part) for part in manifest["parts"]
        )
        return TableVersion(
            StructType.fromJson(manifest["schema"]),
            parts,
            manifest["facts"],
            manifest["id"],
        )

    def has(self, name: str) -> bool:
        """Return whether the table has a committed version."""
        return self.version(name) is not None

    def facts(self, name: str) -> Mapping[str, Any]:
        """Return the table's writer metadata, or an empty mapping if the table does not exist."""
        version = self.version(name)
        return version.facts if version else {}

    def read(self, name: str) -> DataFrame:
        """Read the table's current version, whether a batch job or a stream wrote it."""
        version = self.version(name)
        if version is None:
            raise MissingTableError(f"There is no finished table {name} in {self.root}")
        return version.rows(self.spark)

    def row_counts(self, names: Iterable[str]) -> DataFrame:
        """Return ``table_name`` and ``row_count`` for each named table, counted from its data files."""
        count_dfs = [
            self.read(name).agg(
                lit(name).alias("table_name"), count("*").alias("row_count")
            )
            for name in names
        ]
        return functools.reduce(DataFrame.unionByName, count_dfs)

    # Writing

    def write(self, name: str, df: DataFrame, layout: Layout = Layout()) -> None:
        """Atomically replace one table."""
        self.commit(name, self.stage(name, df, layout))

    def write_all(
        self,
        tables: Mapping[str, DataFrame],
        layouts: Mapping[str, Layout] | None = None,
        subset_filters: Mapping[str, str] | None = None,
        superset: str | None = None,
        **facts: Any,
    ) -> None:
        """Replace tables concurrently, committing only once all are staged. ``facts`` are saved with each table.

        ``subset_filters`` maps tables that share a layout and source rows to the predicates that define them.
        A row in several subsets is written once, under the first, and their manifests reference the same part.
        If ``superset`` names one that contains all the others, they are all written in a single pass over it.
        """
        table_layouts = dict.fromkeys(tables, Layout()) | dict(layouts or {})
        active_filters = {
            name: condition
            for name, condition in (subset_filters or {}).items()
            if name in tables
        }

        def stage_table(name: str) -> dict[str, list[str]]:
            if name not in active_filters or len(active_filters) == 1:
                return {
                    part: [name]
                    for part in self.stage(
                        name, tables[name], table_layouts[name]
                    ).parts
                }
            if superset and name != next(iter(active_filters)):
                return {}
            return self._stage_shared(
                name,
                tables[superset or name],
                table_layouts[superset or name],
                active_filters,
            )

        tables_by_part = {
            part: names
            for staged in run_concurrently(self.spark, stage_table, tables)
            for part, names in staged.items()
        }
        for name, df in tables.items():
            self.commit(
                name,
                TableVersion(
                    df.schema,
                    tuple(
                        part for part in tables_by_part if name in tables_by_part[part]
                    ),
                    facts,
                ),
            )

    def _stage_shared(
        self,
        name: str,
        df: DataFrame,
        layout: Layout,
        subset_filters: Mapping[str, str],
    ) -> dict[str, list[str]]:
        """Stage a subset's rows that are in no earlier subset, and map each new part to the subsets containing it."""
        # A unique column name keeps folders distinct, so the sort only carries a numeric mask with one digit per subset.
        mask_column = f"{_PART_COLUMN}_v{uuid.uuid4().hex}"
        names = list(subset_filters)
        predicates = [
            coalesce(expr(condition), lit(False))
            for condition in subset_filters.values()
        ]
        for in_earlier_subset in predicates[: names.index(name)]:
            df = df.filter(~in_earlier_subset)
        membership_mask = concat(
            *[when(predicate, "1").otherwise("0") for predicate in predicates]
        ).cast("bigint")
        split_layout = replace(layout, partition_by=(mask_column, *layout.partition_by))
        output_df = split_layout.arrange(df.withColumn(mask_column, membership_mask))
        output_df.write.mode("append").options(**_FILE_OPTIONS).partitionBy(
            *split_layout.partition_by
        ).parquet(self.path(name))

        def decode_membership(entry: str) -> list[str]:
            return list(
                itertools.compress(
                    names,
                    map(int, entry.removeprefix(f"{mask_column}=").zfill(len(names))),
                )
            )

        return {
            files.join_path(self.path(name), entry): decode_membership(entry)
            for entry in files.list_entries(self.spark, self.path(name))
            if entry.startswith(f"{mask_column}=")
        }

    def stage(
        self, name: str, df: DataFrame, layout: Layout = Layout()
    ) -> TableVersion:
        """Write ``df`` to a new part, which is invisible to readers until a version that includes it is committed."""
        part = files.join_path(self.path(name), f"{_PART_PREFIX}v{uuid.uuid4().hex}")
        layout.arrange(df).write.options(**_FILE_OPTIONS).partitionBy(
            *layout.partition_by
        ).parquet(part)
        return TableVersion(df.schema, (part,))

    def stage_split(
        self, name: str, df: DataFrame, by: str, rebalance: bool = False
    ) -> dict[str, str]:
        """Stage ``df`` in one pass, partitioned by column ``by``, and return the part path for each partition value."""
        (base_path,) = self.stage(
            name, df, Layout(partition_by=(by,), rebalance=rebalance)
        ).parts
        partition_dirs = [
            entry
            for entry in files.list_entries(self.spark, base_path)
            if entry.startswith(f"{by}=")
        ]
        return {
            entry.removeprefix(f"{by}="): files.join_path(base_path, entry)
            for entry in partition_dirs
        }

    def commit(self, name: str, version: TableVersion) -> str:
        """Commit ``version`` as the table's current version and return its manifest path."""
        manifest = {
            "id": version.id,
            "schema": version.schema.jsonValue(),
            "parts": [
                posixpath.relpath(part, self.path(name)) for part in version.parts
            ],
            "facts": dict(version.facts),
        }
        return self._manifests(name).add(manifest)

    def _manifests(self, name: str) -> files.Journal:
        return files.Journal(
            self.spark, files.join_path(self.path(name), _MANIFEST_FOLDER)
        )
