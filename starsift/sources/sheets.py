"""Read and write CSV sheets for manual labelling in a spreadsheet application."""

from __future__ import annotations

import itertools
import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from starsift.sources import files

# Spreadsheet CSV conventions: a header row, doubled quotes, multiline cells and preserved whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_BYTE_ORDER_MARK = "\ufeff"
# Spreadsheet row limit, excluding the header.
_MAX_ROWS = 2**20 - 1


def write_sheet(df: DataFrame, path: str, blank_columns: Sequence[str] = ()) -> str:
    """Write ``df``, which must fit in a spreadsheet, to a folder with a single CSV file and return the folder path.

    An existing sheet may contain manual labels, so if ``path`` exists, the new sheet gets a numeric suffix.
    """
    if df.limit(_MAX_ROWS + 1).count() > _MAX_ROWS:
        raise ValueError(f"The sheet {path} would have more than {_MAX_ROWS} rows")
    stem, suffix = posixpath.splitext(path)
    candidate_paths = itertools.chain(
        [path], (f"{stem}-{number}{suffix}" for number in itertools.count(2))
    )
    output_path = next(
        candidate
        for candidate in candidate_paths
        if not files.exists(df.sparkSession, candidate)
    )
    sheet_df = df.select(
        "*", *[lit(None).cast("string").alias(name) for name in blank_columns]
    )
    sheet_df.repartition(1).write.options(**_CSV_OPTIONS).csv(output_path)
    return output_path


def read_sheet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the columns in ``schema`` from a sheet as strings, matching by header name and ignoring extra columns."""
    # Use a null marker that never occurs, so empty cells are read as null while quoted empty strings stay ''.
    sheet_df = spark.read.options(**_CSV_OPTIONS, multiLine=True, nullValue="\0").csv(
        path
    )
    sheet_df = sheet_df.toDF(
        *[name.lstrip(_BYTE_ORDER_MARK) for name in sheet_df.columns]
    )
    required_columns = StructType.fromDDL(schema).names
    if "cohort_role" not in sheet_df.columns:
        # Sheets exported directly from a sample use the documents' name for the cohort column.
        sheet_df = sheet_df.withColumnRenamed("sentiment_cohort", "cohort_role")
    missing_columns = [
        name for name in required_columns if name not in sheet_df.columns
    ]
    if missing_columns:
        raise ValueError(
            f"The sheet {path} has no column named {', '.join(missing_columns)}"
        )
    return sheet_df.select(*required_columns)
