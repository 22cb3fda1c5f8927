"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import contextlib
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date, datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession

from starsift.plans.tables import Tables
from starsift.queries import sql
from starsift.settings import Settings
from starsift.sources.inputs import INPUT_SCHEMAS

# The DuckDB reference queries use this as the current date.
REFERENCE_SETTINGS = Settings().override(warehouse={"today": date(2024, 1, 1)})

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
}


def write_inputs(input_dir: Path, **tables: Sequence[Mapping[str, Any] | tuple]) -> str:
    """Write all input tables to Parquet from dict or tuple rows. Omitted tables are written empty."""
    input_dir.mkdir(parents=True, exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            create_input_table(name, tables.get(name, [])),
            input_dir / f"{name}.parquet",
        )
    return str(input_dir)


def _create_arrow_table(
    schema_ddl: str, rows: Sequence[Mapping[str, Any] | tuple]
) -> pa.Table:
    fields = [column.split() for column in schema_ddl.split(", ")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_input_table(
    name: str, rows: Sequence[Mapping[str, Any] | tuple]
) -> pa.Table:
    return _create_arrow_table(INPUT_SCHEMAS[name], rows)


def create_dataframe(
    spark: SparkSession, schema_ddl: str, rows: Sequence[Mapping[str, Any] | tuple]
) -> DataFrame:
    return spark.createDataFrame(_create_arrow_table(schema_ddl, rows))


def get_modification_times(directory: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def read_input(input_dir: str, name: str) -> list[dict[str, Any]]:
    return pq.read_table(Path(input_dir) / f"{name}.parquet").to_pylist()


class SqlTables:
    """Runs the library's DuckDB reference queries on an input directory, materializing each table once."""

    def __init__(self, input_dir: str, **extra_tables: pa.Table) -> None:
        self.connection = duckdb.connect()
        for name in INPUT_SCHEMAS:
            self.connection.read_parquet(f"{input_dir}/{name}.parquet").create_view(
                name
            )
        for name, table in extra_tables.items():
            self.connection.register(name, table)

    def __getitem__(self, name: str) -> pa.Table:
        for table_name in sql.resolve_lineage(name):
            self.connection.execute(
                f"CREATE TABLE IF NOT EXISTS {table_name} AS {sql.get_definition(table_name)}"
            )
        return pa.table(self.connection.table(name))


def to_records(
    table: DataFrame | pa.Table | Sequence[Mapping[str, Any]],
) -> list[dict[str, Any]]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return (
        table.to_pylist()
        if isinstance(table, pa.Table)
        else [dict(row) for row in table]
    )


def compute_tables(plan: Tables, names: Sequence[str]) -> dict[str, Future[pa.Table]]:
    """Compute the named tables concurrently. Execution errors are raised by the failed table's ``result()``."""
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(getattr(plan, name).toArrow) for name in names}


def _are_identical(actual: pa.Table, expected: pa.Table) -> bool:
    """Check exact equality, ignoring row order. This is a fast path for large tables that need no float tolerance."""
    if actual.column_names != expected.column_names:
        return False
    sort_keys = [(name, "ascending") for name in actual.column_names]
    return all(
        left.equals(
            right.cast(left.type) if pa.types.is_timestamp(right.type) else right
        )
        for left, right in zip(
            actual.sort_by(sort_keys).columns, expected.sort_by(sort_keys).columns
        )
    )


def _normalize_nan(value: Any) -> Any:
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def _row_sort_key(row: Mapping[str, Any]) -> tuple:
    non_float_keys = [
        repr(value) for value in row.values() if not isinstance(value, float)
    ]
    return non_float_keys, [value for value in row.values() if isinstance(value, float)]


def _values_match(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return type(left) is type(right) and left == right


def assert_same_rows(actual: Any, expected: Any) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats with a tolerance."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    if (
        isinstance(actual, pa.Table)
        and isinstance(expected, pa.Table)
        and _are_identical(actual, expected)
    ):
        return
    actual_rows, expected_rows = (
        sorted(
            (
                {name: _normalize_nan(value) for name, value in row.items()}
                for row in to_records(table)
            ),
            key=_row_sort_key,
        )
        for table in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for left, right in zip(actual_rows, expected_rows):
        assert list(left) == list(
            right
        ), f"columns {list(left)} instead of {list(right)}"
        differences = {
            name: (left[name], right[name])
            for name in left
            if not _values_match(left[name], right[name])
        }
        assert not differences, f"{differences} in {left}"


def assert_column_mapping(
    spark: SparkSession,
    transform: Callable[[Column], Column],
    cases: Mapping[str | None, Any],
) -> None:
    """Assert that ``transform`` maps each input text in ``cases`` to its expected value."""
    df = create_dataframe(
        spark, "text string", [(text,) for text in cases]
    ).repartition(2)
    assert dict(df.select("text", transform(df["text"])).collect()) == cases


@contextlib.contextmanager
def configured(spark: SparkSession, conf: Mapping[str, Any]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
