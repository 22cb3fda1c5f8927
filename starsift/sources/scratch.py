"""Store intermediate results in the cluster's shared checkpoint folder so they survive executor loss."""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from starsift.sources.files import join_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_checkpoint_folder_lock = threading.Lock()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Where that is unset, the folder lies in the SQL warehouse, which all executors share as well.
    """
    sc = spark.sparkContext
    with _checkpoint_folder_lock:
        if sc.getCheckpointDir() is None:
            fallback_path = join_path(
                spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints"
            )
            sc.setCheckpointDir(
                spark.conf.get(CHECKPOINT_SETTING, None) or fallback_path
            )
        return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique path in shared storage for tables with no explicit output location."""
    return join_path(get_checkpoint_folder(spark), f"tables-{uuid.uuid4().hex}")


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to a reliable checkpoint so it can be reused without recomputation."""
    get_checkpoint_folder(frame.sparkSession)
    return frame.checkpoint()


def scratch_table(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to Parquet and read it back. Use instead of ``materialize`` in iterative algorithms.

    A checkpoint inherits its plan's size estimate, which every join multiplies. After a few iterations, the estimates
    are so large that planning takes longer than execution. A Parquet table reports its actual size.
    """
    path = new_scratch_folder(frame.sparkSession)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
