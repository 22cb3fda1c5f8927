"""Append-only table sink for streaming jobs."""

from __future__ import annotations

from collections import deque

from pyspark.sql import DataFrame

from starsift.sources import files
from starsift.sources.store import Layout, TableStore

_RETAINED_MANIFESTS = 5


class AppendOnlyTable:
    """Appends one part per micro-batch to a regular ``store`` table, retaining only the last few manifests it wrote."""

    def __init__(self, store: TableStore, name: str, layout: Layout) -> None:
        self._store = store
        self._name = name
        self._layout = layout
        self._manifests: deque[str] = deque()

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch idempotently, skipping it if it has already been committed."""
        current = self._store.version(self._name)
        if current and current.facts.get("batch", -1) >= batch_id:
            return
        staged = self._store.stage(self._name, batch_df, self._layout)
        self._manifests.append(
            self._store.commit(self._name, staged.after(current, batch=batch_id))
        )
        if len(self._manifests) > _RETAINED_MANIFESTS:
            files.remove(self._store.spark, self._manifests.popleft())
