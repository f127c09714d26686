"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lapsewise.runtime.files import Files
from lapsewise.runtime.session import session_defaults

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = _create_temp_dir(spark, tempfile.gettempdir())
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory in shared storage that is deleted when the application exits."""
    return _create_temp_dir(spark, get_checkpoint_dir(spark))


@contextmanager
def working_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new, empty directory in shared storage and delete it when the context exits."""
    temp_dir = Files(spark).new_folder(get_checkpoint_dir(spark), "lapsewise")
    try:
        yield temp_dir.path
    finally:
        temp_dir.remove()


def materialize(df: DataFrame, free_shuffles: bool = False) -> DataFrame:
    """Checkpoint a DataFrame to shared storage to avoid recomputing it on each read.

    Spark retains upstream shuffle files until its next garbage collection. If they are much larger
    than the result, set ``free_shuffles`` to delete them as soon as the checkpoint is written.
    """
    spark = df.sparkSession
    get_checkpoint_dir(spark)
    if free_shuffles:
        # A DataFrame captures this setting at creation, so derive a new one.
        with session_defaults(spark, {_SHUFFLE_CLEANUP_KEY: "true"}):
            df = df.select("*")
    return df.checkpoint()


def materialize_with_size_stats(df: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back so Spark knows its size when planning joins.

    Otherwise, Spark only detects that a computed result is small enough to broadcast after it has
    started shuffling the other side of the join.
    """
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _create_temp_dir(spark: SparkSession, parent_dir: str) -> str:
    temp_dir = Files(spark).new_folder(parent_dir, "lapsewise")
    temp_dir.remove_at_exit()
    return temp_dir.path
