"""Detect and summarise gaps in time series.

A gap occurs when consecutive timestamps of a series are more than one step apart. Its length is
the full difference between the two timestamps.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlens.constants import DAY, MINUTE
from meterlens.functions.clock import count_intervals
from meterlens.operators.intervals import with_previous_end


def find_contiguous_intervals(
    readings: DataFrame, step: int = MINUTE, key: str = "id"
) -> DataFrame:
    """Return gap-free intervals as ``(key, first, last)``, split at UTC day boundaries.

    Each day's timestamps are shuffled as one set, whose size is bounded by the number of seconds
    in a day regardless of duplicate rows.
    """
    timestamps = F.col("instants")

    def find_boundaries(offset: int) -> Column:
        def is_boundary(timestamp: Column, position: Column) -> Column:
            distance = F.abs(timestamp - F.get(timestamps, position + offset))
            return F.coalesce(distance > step, F.lit(True))

        return F.filter(timestamps, is_boundary)

    return (
        readings.groupBy(key, count_intervals("datetime", DAY))
        .agg(F.sort_array(F.collect_set("datetime")).alias("instants"))
        .select(
            key,
            F.inline(F.arrays_zip(find_boundaries(-1), find_boundaries(1))).alias(
                "first", "last"
            ),
        )
    )


def find_gaps(intervals: DataFrame, step: int = MINUTE, key: str = "id") -> DataFrame:
    """Return ``(key, gap_start, gap_end, gap_seconds)`` between possibly overlapping intervals."""
    return (
        _with_preceding_gap(intervals, step, key)
        .filter(F.col("gap_seconds").isNotNull())
        .select(key, "previous_end", "first", "gap_seconds")
        .withColumnsRenamed({"previous_end": "gap_start", "first": "gap_end"})
    )


def gap_stats(readings: DataFrame, step: int = MINUTE, key: str = "id") -> DataFrame:
    """Compute the gap count, mean gap length and total time span in seconds per series."""
    intervals = _with_preceding_gap(
        find_contiguous_intervals(readings, step, key), step, key
    )
    return intervals.groupBy(key).agg(
        F.count("gap_seconds").alias("n_gaps"),
        F.avg("gap_seconds").alias("mean_gap_seconds"),
        (F.max("last") - F.min("first")).alias("span_seconds"),
    )


def gap_summary(
    readings: DataFrame, step: int = MINUTE, max_gap: int = 300 * DAY, key: str = "id"
) -> DataFrame:
    """Compute the count, minimum, maximum and mean of gap lengths at two aggregation levels.

    ``series_means`` uses the mean gap of each series that has gaps. ``single_gaps`` pools all gaps
    shorter than ``max_gap``; longer gaps indicate an out-of-service meter rather than data loss.
    """
    intervals = _with_preceding_gap(
        find_contiguous_intervals(readings, step, key), step, key
    )
    short_gap = F.when(
        F.col("gap_seconds") < max_gap, F.col("gap_seconds").cast("double")
    )
    series_stats = intervals.groupBy(key).agg(
        F.avg("gap_seconds").alias("mean"),
        F.count(short_gap).alias("n_short"),
        F.min(short_gap).alias("shortest"),
        F.max(short_gap).alias("longest"),
        F.sum(short_gap).alias("total"),
    )

    def summarise(
        basis: str, n: Column, min_col: str, max_col: str, sum_col: str
    ) -> Column:
        return F.struct(
            F.lit(basis).alias("basis"),
            F.coalesce(n, F.lit(0)).alias("n"),
            F.min(min_col).alias("min_seconds"),
            F.max(max_col).alias("max_seconds"),
            F.try_divide(F.sum(sum_col), n).alias("mean_seconds"),
        )

    summaries = F.array(
        summarise("series_means", F.count("mean"), "mean", "mean", "mean"),
        summarise("single_gaps", F.sum("n_short"), "shortest", "longest", "total"),
    )
    return series_stats.agg(summaries.alias("rows")).select(F.inline("rows"))


def _with_preceding_gap(intervals: DataFrame, step: int, key: str) -> DataFrame:
    elapsed = F.col("first") - F.col("previous_end")
    ordered = with_previous_end(intervals, key)
    return ordered.withColumn("gap_seconds", F.when(elapsed > step, elapsed))
