"""Intermediate results, stored in the cluster's shared directory to survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from meterlens.sources.filesystem import Location

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_shared_dir_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``.

    A temporary folder stands in for an unset one in local mode only, since executors on other
    machines could not see it. It is removed when the application ends.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    with _shared_dir_lock:
        current_dir = context.getCheckpointDir()
        if configured_dir:
            if not (
                current_dir
                and current_dir.startswith(Location(spark, configured_dir).uri())
            ):
                context.setCheckpointDir(configured_dir)
        elif not current_dir:
            if not context.master.startswith("local"):
                raise ValueError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
                )
            temp_dir = Location(
                spark, f"file://{tempfile.mkdtemp(prefix='meterlens-')}"
            )
            temp_dir.filesystem.deleteOnExit(temp_dir.hadoop_path)
            context.setCheckpointDir(temp_dir.path)
        return context.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a subdirectory of the shared directory that is deleted on application exit."""
    scratch_dir = Location(
        spark, f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"
    )
    scratch_dir.filesystem.mkdirs(scratch_dir.hadoop_path)
    scratch_dir.filesystem.deleteOnExit(scratch_dir.hadoop_path)
    return scratch_dir.path


@contextmanager
def scratch_space(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new scratch directory and delete it when the context exits."""
    scratch_dir = create_scratch_dir(spark, purpose)
    try:
        yield scratch_dir
    finally:
        Location(spark, scratch_dir).delete()


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and return it with its lineage truncated."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()
