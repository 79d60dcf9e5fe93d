"""Ordering and merging of per-series time intervals, stored as ``(key, first, last)`` rows.

To avoid a window over an entire series, intervals are partitioned into 30-day blocks and processed
per block. Only the one or two boundary rows of each block are then compared across blocks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlens.constants import DAY
from meterlens.functions.clock import floor_to

BLOCK_SECONDS = 30 * DAY


def with_previous_end(intervals: DataFrame, key: str = "id") -> DataFrame:
    """Add ``previous_end``: the latest end of the series' earlier intervals, or null for the first."""
    block_window = Window.partitionBy(key, "block").orderBy("first", "last")
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    full_block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    exploded_df = _explode_by_block(intervals).withColumns(
        {
            "reached": F.max("last").over(preceding_window),
            "block_reach": F.max("last").over(full_block_window),
        }
    )
    block_unless_first_row = F.when(F.col("reached").isNotNull(), F.col("block"))
    cross_block_window = Window.partitionBy(key, block_unless_first_row).orderBy(
        "block"
    )
    previous_end = F.coalesce("reached", F.lag("block_reach").over(cross_block_window))
    return (
        exploded_df.withColumn("previous_end", previous_end)
        .filter(F.col("first") >= F.col("block"))
        .select(*intervals.columns, "previous_end")
    )


def merge_intervals(
    intervals: DataFrame, tolerance: int, sums: Sequence[str] = (), key: str = "id"
) -> DataFrame:
    """Merge intervals that overlap or are at most ``tolerance`` seconds apart.

    The columns listed in ``sums`` are summed over each merged interval.
    """
    starts_in_block = F.col("first") >= F.col("block")
    exploded_df = _explode_by_block(intervals).withColumns(
        {name: F.when(starts_in_block, F.col(name)) for name in sums}
    )
    is_interior = (F.col("first") - tolerance >= F.col("block")) & (
        F.col("last") + tolerance < F.col("block") + BLOCK_SECONDS
    )
    block_merged_df = _merge_per_block(exploded_df, tolerance, sums, key)
    regrouped_df = block_merged_df.withColumn(
        "block", F.when(is_interior, F.col("block"))
    )
    return _merge_per_block(regrouped_df, tolerance, sums, key).drop("block")


def _explode_by_block(intervals: DataFrame) -> DataFrame:
    """Explode each interval into one row per block it overlaps; ``block`` is the block's start."""
    block_starts = F.sequence(
        floor_to("first", BLOCK_SECONDS),
        floor_to("last", BLOCK_SECONDS),
        F.lit(BLOCK_SECONDS),
    )
    return intervals.withColumn("block", F.explode(block_starts))


def _merge_per_block(
    intervals: DataFrame, tolerance: int, sums: Sequence[str], key: str
) -> DataFrame:
    block_window = Window.partitionBy(key, "block").orderBy("first")
    previous_end = F.max("last").over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("opens", F.col("first") - previous_end > tolerance)
        .withColumn("number", F.count_if("opens").over(block_window))
        .groupBy(key, "block", "number")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            *(F.sum(name).alias(name) for name in sums),
        )
        .drop("number")
    )
