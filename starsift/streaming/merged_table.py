"""A keyed table maintained by streaming upserts."""

from __future__ import annotations

import posixpath
from collections import deque
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from starsift.operators.frames import get_shuffle_partitions
from starsift.sources import files
from starsift.sources.store import TableStore, TableVersion

_BUCKET_COLUMN = "key_bucket"


class UpsertTable:
    """A table reduced to one row per key by ``merge_fn``, whose result must not depend on how its input is batched.

    The data is stored as a regular table in ``store``, hash-bucketed by ``key_columns``. The bucket count is fixed to
    the session's shuffle partition count when the table is created. Each batch rewrites only the affected buckets.

    Files written by this instance are deleted ``retained_batches`` batches after being superseded, which gives readers
    time to finish. Files written by earlier runs are never deleted.
    """

    def __init__(
        self,
        store: TableStore,
        name: str,
        key_columns: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame],
        retained_batches: int = 5,
    ) -> None:
        self.store, self.name = store, name
        self._keys = key_columns
        self._merge = merge_fn
        self._retained_batches = retained_batches
        self._written: set[str] = set()
        self._superseded: deque[list[str]] = deque()
        self._manifest = ""

    @property
    def checkpoint_dir(self) -> str:
        """Checkpoint location of the query writing to this table. Batch IDs are only valid for this checkpoint."""
        return files.join_path(self.store.path(self.name), "_checkpoint")

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self.store.read(self.name)

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the table, unless it has already been committed."""
        updates_df = self._merge(batch_df).persist()
        try:
            self._apply(updates_df, batch_id)
        finally:
            updates_df.unpersist()

    def _apply(self, updates_df: DataFrame, batch_id: int) -> None:
        current_version = self.store.version(self.name) or TableVersion(
            updates_df.schema, ()
        )
        num_buckets = current_version.facts.get("buckets") or get_shuffle_partitions(
            updates_df
        )
        bucket_expr = pmod(xxhash64(*self._keys), lit(num_buckets))
        # Run this action even for a replayed batch, because evaluating the batch commits the stream's state.
        affected_buckets = {
            bucket_id
            for (bucket_id,) in updates_df.select(bucket_expr).distinct().collect()
        }
        if current_version.facts.get("batch", -1) >= batch_id:
            return
        unchanged_dirs = {
            f"{_BUCKET_COLUMN}={bucket_id}"
            for bucket_id in range(num_buckets)
            if bucket_id not in affected_buckets
        }
        unchanged_parts = [
            part
            for part in current_version.parts
            if posixpath.basename(part) in unchanged_dirs
        ]
        stale_parts = [
            part
            for part in current_version.parts
            if posixpath.basename(part) not in unchanged_dirs
        ]
        merged_df = updates_df
        if stale_parts:
            merged_df = self._merge(
                updates_df.unionByName(
                    TableVersion(current_version.schema, tuple(stale_parts)).rows(
                        self.store.spark
                    )
                )
            )
        new_parts = self.store.stage_split(
            self.name,
            merged_df.withColumn(_BUCKET_COLUMN, bucket_expr),
            _BUCKET_COLUMN,
            rebalance=True,
        ).values()
        metadata = {"batch": batch_id, "buckets": num_buckets}
        manifest_path = self.store.commit(
            self.name,
            TableVersion(updates_df.schema, (*unchanged_parts, *new_parts), metadata),
        )
        self._written.update([*new_parts, manifest_path])
        self._superseded.append([*stale_parts, self._manifest])
        self._manifest = manifest_path
        if len(self._superseded) > self._retained_batches:
            self._expire(self._written.intersection(self._superseded.popleft()))

    def _expire(self, paths: set[str]) -> None:
        self._written -= paths
        # Delete a batch's output directory when its last bucket expires.
        empty_dirs = set(map(posixpath.dirname, paths)) - set(
            map(posixpath.dirname, self._written)
        )
        for path in [*paths, *empty_dirs]:
            files.remove(self.store.spark, path)
