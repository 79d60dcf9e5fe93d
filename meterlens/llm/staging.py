"""Helpers to read corpus tables, materialize intermediate results and take size-bounded samples."""

import threading

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlens.sources.scratch import create_scratch_dir
from meterlens.sources.tables import get_table_path, write_parquet

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_conf_lock = threading.Lock()


def read(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """Read a Parquet table from a dataset directory without enforcing a schema."""
    return spark.read.parquet(get_table_path(data_dir, name))


def materialize(
    df: DataFrame,
    name: str,
    scratch_dir: str | None = None,
    compression: str = "snappy",
) -> DataFrame:
    """Write ``df`` to shared scratch storage and clean up the shuffle files it produced.

    Those files are never read again, but Spark would keep them until its next garbage collection,
    so several corpus-sized shuffles would have to fit on the executors' disks at once.
    The table lives as long as ``scratch_dir``, by default until the application ends.
    """
    conf = df.sparkSession.conf
    output_dir = scratch_dir or create_scratch_dir(df.sparkSession, name)
    with _conf_lock:
        previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
        conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            return write_parquet(
                df, get_table_path(output_dir, name), compression=compression
            )
        finally:
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def bounded_sample(
    docs: DataFrame, label: Column, max_bytes: int, max_labels: int = 1
) -> DataFrame:
    """Sample whole documents by id hash, returning ``(label, text)`` with up to ``max_bytes`` of text.

    The byte budget is split equally between labels, and a label under its budget is included in
    full. Documents with no label, no text, or more bytes than the per-label budget are excluded.
    """
    candidates = docs.select(
        label.cast("string").alias("label"),
        "text",
        F.octet_length("text").alias("size"),
        (F.xxhash64("doc_id", F.octet_length("text")) / 2.0**64 + 0.5).alias("draw"),
    ).filter("label IS NOT NULL AND size > 0")
    label_sizes = candidates.groupBy("label").agg(F.sum("size")).take(max_labels + 1)
    if len(label_sizes) > max_labels:
        raise ValueError(f"more than {max_labels} distinct labels")
    if not label_sizes:
        return candidates.select("label", "text").limit(0)

    # Oversample: barring duplicate rows, each label's task gets about twice its budget and trims it.
    budget = max_bytes // len(label_sizes)
    rates = F.create_map(
        *(F.lit(v) for name, size in label_sizes for v in (name, 2 * budget / size))
    )
    sampled = candidates.filter(
        (F.col("draw") <= rates[F.col("label")]) & (F.col("size") <= budget)
    )
    window_spec = Window.partitionBy("label").orderBy("draw", F.xxhash64("text"))
    running_bytes = F.sum("size").over(
        window_spec.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sampled.distinct()
        .withColumn("fits", running_bytes <= budget)
        .filter("fits")["label", "text"]
    )
