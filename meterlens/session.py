"""SparkSession creation, configurable size limits and concurrent execution of actions."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

BROADCAST_BYTES_KEY = "spark.meterlens.broadcastBytes"
GROUP_ROWS_KEY = "spark.meterlens.groupRows"
TASK_ROWS_KEY = "spark.meterlens.taskRows"


def build_session(
    app_name: str = "meterlens",
    master: str | None = None,
    extra_conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a session for the CLI or a script. The library also works with any other session."""
    builder = SparkSession.builder.appName(app_name).config(
        map={
            "spark.ui.enabled": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            "spark.sql.codegen.cache.maxEntries": "1000",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(extra_conf or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(64 * 1024 * 1024)))


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of distinct values per group that a task may hold in memory."""
    return int(spark.conf.get(GROUP_ROWS_KEY, "500000"))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows per task for sorting and grouping."""
    return int(spark.conf.get(TASK_ROWS_KEY, "1000000"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    This uses executors that would otherwise be idle during low-parallelism stages. Actions inherit
    the caller's job group and scheduler pool. Errors are raised only after all actions finish.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        # Wrap each action separately: threads that share a wrapper also share job properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
