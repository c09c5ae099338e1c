"""Scratch storage that is shared by all executors and survives executor loss."""

import functools
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from skyledger.session import is_local_mode

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


@functools.cache
def _local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary folder that is removed on exit."""
    return tempfile.TemporaryDirectory(prefix="skyledger-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> str:
    """Return the configured scratch folder. Only local mode falls back to a temporary folder."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _local_temp_folder().name


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path in shared scratch storage."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in shared scratch storage and truncate its lineage."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    return df.checkpoint()
