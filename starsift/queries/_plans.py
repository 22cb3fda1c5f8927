"""Factory functions that create plans from a directory of input tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from starsift.jobs.warehouse import load_stages
from starsift.plans.corpus import CorpusPlan
from starsift.plans.warehouse import WarehousePlan
from starsift.settings import Settings
from starsift.sources.inputs import Inputs
from starsift.sources.store import TableStore


@dataclass(frozen=True)
class Source:
    """A directory of input tables, with optional custom settings and an optional stored warehouse to load."""

    folder: str
    settings: Settings = Settings()
    warehouse_dir: str | None = None


Data = str | Source


def source(data: Data) -> Source:
    """Return ``data`` as a ``Source``, using the defaults if it is a plain path."""
    return data if isinstance(data, Source) else Source(data)


def inputs(spark: SparkSession, data: Data) -> Inputs:
    """Return the input tables for ``data``."""
    return Inputs(spark, source(data).folder)


def warehouse(spark: SparkSession, data: Data) -> WarehousePlan:
    """Create a warehouse plan, loading stored stages if ``warehouse_dir`` is set."""
    plan = WarehousePlan(inputs(spark, data), source(data).settings)
    warehouse_dir = source(data).warehouse_dir
    if warehouse_dir:
        load_stages(plan, TableStore(spark, warehouse_dir))
    return plan


def corpus(spark: SparkSession, data: Data) -> CorpusPlan:
    """Create a corpus plan."""
    return CorpusPlan(warehouse(spark, data))
