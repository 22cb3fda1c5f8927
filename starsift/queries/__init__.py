"""Every result as one function of a session and a folder of input tables.

Each function starts from the inputs and shares nothing with other calls. In place of the folder it takes a ``Source``,
which adds settings or a stored warehouse. Those that take ``output_dir`` also store tables there; without it they use
a new folder in the cluster's shared checkpoint space. To compute several results from shared intermediate tables, use
``starsift.plans``.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starsift.queries import (
    behavior,
    ingestion,
    issues,
    layers,
    products,
    quality,
    streams,
    text,
    topics,
)
from starsift.queries._plans import Source

__all__ = ["Source", "catalogue"]


def catalogue() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every query by name."""
    return {
        name: query
        for module in (
            ingestion,
            layers,
            quality,
            behavior,
            products,
            text,
            topics,
            issues,
            streams,
        )
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
