"""Helpers for processing Arrow batches of text in Python with bounded memory."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

_Tool = TypeVar("_Tool")

SLICE_BYTES = 4 * 1024 * 1024


def map_texts(
    func: Callable[[str], Any], return_type: pa.DataType, text: Column | str
) -> Column:
    """Apply ``func`` to each full text in an Arrow UDF, treating null as empty. Texts are decoded one at a time."""

    def apply(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary())
        return pa.array(
            [func((item.as_py() or b"").decode(errors="replace")) for item in encoded],
            return_type,
        )

    return arrow_udf(apply, from_arrow_type(return_type))(text)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices holding about ``target_bytes`` bytes of ``column``."""
    for batch in batches:
        if batch.num_rows:
            end_offsets = np.cumsum(
                pc.binary_length(batch[column]).fill_null(0).to_numpy(), dtype=np.int64
            )
            split_indices = np.flatnonzero(np.diff(end_offsets // target_bytes)) + 1
            for start, end in itertools.pairwise(
                [0, *split_indices.tolist(), batch.num_rows]
            ):
                yield batch.slice(start, end - start)


def iter_rows(
    batches: Iterable[pa.RecordBatch], at_once: int = 64
) -> Iterator[dict[str, Any]]:
    """Yield rows as dictionaries, converting ``at_once`` rows at a time to bound memory use."""
    for batch in batches:
        for start in range(0, batch.num_rows, at_once):
            yield from batch.slice(start, at_once).to_pylist()


def to_batches(
    rows: Iterable[dict[str, Any]], schema: pa.Schema, at_once: int = 64
) -> Iterator[pa.RecordBatch]:
    """Group row dictionaries into record batches of up to ``at_once`` rows. Inverse of ``iter_rows``."""
    for chunk in itertools.batched(rows, at_once):
        yield pa.RecordBatch.from_pylist(list(chunk), schema)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their start offsets. The final offset is the total length."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array from bytes and offsets without copying the bytes. Inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def cache_per_worker(
    spark: SparkSession, factory: Callable[[bytes], _Tool], model: bytes
) -> Callable[[], _Tool]:
    """Return a getter for tasks that calls ``factory(model)`` once per Python worker and caches it for the job.

    ``model`` is broadcast. It is a vocabulary file of a few megabytes, regardless of the dataset size.
    """
    broadcast = spark.sparkContext.broadcast({"model": model})

    def get_resource() -> _Tool:
        worker_cache = broadcast.value
        if "tool" not in worker_cache:
            worker_cache["tool"] = factory(worker_cache["model"])
        return worker_cache["tool"]

    return get_resource
