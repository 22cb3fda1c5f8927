"""File stream sources, and helpers that replay a table through one as a backfill."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from starsift.sources import files, landing
from starsift.sources.inputs import INPUT_SCHEMAS
from starsift.sources.landing import Entity

_REPLAY_BATCHES = 3
_MAX_ROWS_PER_FILE = 1_000_000


@dataclass(frozen=True)
class FileStreamSource:
    """A streaming source that reads new files from a directory.

    ``files_per_batch`` limits the size of each micro-batch. If ``drain`` is true, the query stops after processing
    all available files and resumes from its checkpoint on restart. Otherwise, it keeps polling for new files.
    """

    spark: SparkSession
    folder: str
    files_per_batch: int = 1_000
    drain: bool = True

    def rows(self, table_name: str) -> DataFrame:
        """Stream incoming Parquet files using the schema of the given input table."""
        files.make_folder(self.spark, self.folder)
        return self._reader().schema(INPUT_SCHEMAS[table_name]).parquet(self.folder)

    def lines(self, entity: Entity) -> DataFrame:
        """Stream the raw lines of incoming ``entity`` files. The source must be a landing directory."""
        files.make_folder(self.spark, entity.folder(self.folder))
        return landing.read_lines(self._reader(), self.folder, entity)

    def writer(self, stream_df: DataFrame, checkpoint_dir: str) -> DataStreamWriter:
        """Create a writer for a stream from this source, checkpointed in ``checkpoint_dir``."""
        writer = stream_df.writeStream.option("checkpointLocation", checkpoint_dir)
        return writer.trigger(availableNow=True) if self.drain else writer

    def _reader(self) -> DataStreamReader:
        # By default, Spark ignores new files whose modification time is more than a week older than the latest file's.
        return self.spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge="36500d"
        )


def replay_rows(
    df: DataFrame, output_dir: str, num_batches: int = _REPLAY_BATCHES
) -> FileStreamSource:
    """Write ``df`` to a new ``output_dir`` and return a source that streams it in about ``num_batches`` batches."""
    spark = df.sparkSession
    file_count = num_batches * spark.sparkContext.defaultParallelism
    df.write.option(
        "maxRecordsPerFile", _compute_rows_per_file(df, file_count)
    ).parquet(output_dir)
    return _build_rate_limited_source(spark, output_dir, num_batches)


def replay_lines(
    landing_df: DataFrame,
    entity: Entity,
    landing_dir: str,
    num_batches: int = _REPLAY_BATCHES,
) -> FileStreamSource:
    """Write all lines of one entity type to ``landing_dir`` and return a source for them, like ``replay_rows``."""
    lines_df = landing_df.filter(col("entity_type") == entity.name)
    landing.lay_out(
        lines_df,
        landing_dir,
        lines_per_part=_compute_rows_per_file(lines_df, num_batches),
    )
    return _build_rate_limited_source(lines_df.sparkSession, landing_dir, num_batches)


def _compute_rows_per_file(df: DataFrame, file_count: int) -> int:
    return min(math.ceil(df.count() / file_count), _MAX_ROWS_PER_FILE)


def _build_rate_limited_source(
    spark: SparkSession, source_dir: str, num_batches: int
) -> FileStreamSource:
    input_files = (
        spark.read.option("recursiveFileLookup", True).text(source_dir).inputFiles()
    )
    return FileStreamSource(
        spark,
        source_dir,
        min(
            math.ceil(len(input_files) / num_batches) or 1,
            FileStreamSource.files_per_batch,
        ),
    )
