"""Repartitioning that scales the partition count with the row count to bound per-task memory.

Spark sizes a shuffle by a fixed setting and by compressed bytes. Readings compress so well that a
normally sized partition can expand to gigabytes during a sort or aggregation.
"""

from collections.abc import Mapping
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.session import get_rows_per_task

# Smaller partitions are not worth the task overhead, even if a core is idle.
_MIN_ROWS_PER_PARTITION = 20_000


def choose_num_partitions(spark: SparkSession, n_rows: float) -> int:
    """Return a partition count that respects the per-task row limit and keeps the cores busy."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, ceil(n_rows / _MIN_ROWS_PER_PARTITION)
    )
    return max(ceil(n_rows / get_rows_per_task(spark)), parallelism, 1)


def repartition_by_keys(
    df: DataFrame, *keys: Column | str, n_rows: int | None = None
) -> DataFrame:
    """Repartition by ``keys`` so that later aggregations and windows on them need no shuffle.

    Triggers a count unless ``n_rows`` provides an approximate upper bound on the row count.
    """
    n_rows = df.count() if n_rows is None else n_rows
    # Use at least two partitions: with only one, Spark discards the partitioning keys.
    return df.repartition(max(choose_num_partitions(df.sparkSession, n_rows), 2), *keys)


def repartition_by_file_size(
    df: DataFrame, file: str, row_counts: Mapping, salt: Column
) -> DataFrame:
    """Repartition by a new ``part`` column so a write by ``file`` yields few, evenly sized parts.

    ``row_counts`` maps each file to its approximate row count. A large file gets dedicated
    partitions, and the integer ``salt`` distributes its rows among them. Small and unlisted files
    share the remaining partitions. ``spark.sql.shuffle.partitions`` can raise the partition count,
    but not lower it.
    """
    spark = df.sparkSession
    n_rows = sum(row_counts.values())
    target_partitions = max(
        choose_num_partitions(spark, n_rows),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    rows_per_partition = max(n_rows / target_partitions, 1)
    n_partitions = max(
        ceil(
            sum(size for size in row_counts.values() if size <= rows_per_partition / 2)
            / rows_per_partition
        ),
        1,
    )
    shared_id = F.pmod(F.xxhash64(file), F.lit(n_partitions))
    dedicated_ids = []
    for name, size in row_counts.items():
        if size > rows_per_partition / 2:
            n_dedicated = ceil(size / rows_per_partition)
            dedicated_ids.append(
                F.when(
                    F.col(file).eqNullSafe(name),
                    F.pmod(salt, F.lit(n_dedicated)) + n_partitions,
                )
            )
            n_partitions += n_dedicated
    assigned_df = df.withColumn(
        "part", F.coalesce(*dedicated_ids, shared_id).cast("int")
    )
    return assigned_df.repartitionById(n_partitions, F.col("part"))


def repartition_for_write(df: DataFrame, file: str = "file_month") -> DataFrame:
    """Repartition for a write partitioned by ``file``, keeping all rows, including duplicates."""
    row_counts = dict(df.groupBy(file).count().collect())
    salt = F.xxhash64(F.spark_partition_id(), *df.columns)
    return repartition_by_file_size(df, file, row_counts, salt).drop("part")
