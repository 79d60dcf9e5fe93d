"""Resample irregular readings into regular time series.

A *grid* covers every step from a series' first reading to its last, with the schema
``(key, local_date, datetime, n_steps, *measures)``. Consecutive empty steps within a day are
run-length encoded in ``n_steps``, so a year-long gap takes hundreds of rows, not half a million.
Call :func:`expand_grid` after the last shuffle to get one row per step.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlens.constants import DAY, QUARTER_HOUR, TIME_ZONE
from meterlens.functions.clock import (
    ceil_to,
    day_start,
    floor_to,
    local_date,
    count_intervals,
)
from meterlens.operators.joins import union_all
from meterlens.operators.profiles import period_totals, pooled_profile
from meterlens.operators.steps import (
    Aggregate,
    aggregate_by_step,
    aggregate_by_step_with_date,
)
from meterlens.sources.scratch import checkpoint

TimeRange = tuple[int, int]


def resample_entities(
    readings: DataFrame,
    measures: Sequence[str],
    step: int,
    agg_func: Aggregate = F.avg,
    key: str = "id",
    tz: str = TIME_ZONE,
    ends: DataFrame | None = None,
) -> DataFrame:
    """Resample every series onto a grid, with null measures in empty steps.

    Placeholder steps are added on both sides of every midnight within a series, so each day
    contains its own first and last step and can be gap-filled independently. Pass rows with each
    series' first and last timestamp as ``ends`` to avoid a second scan of the readings.
    """
    spans = checkpoint(_get_spans(readings if ends is None else ends, step, [key]))
    dates = F.sequence(local_date("first", tz), local_date("last", tz))
    midnight = F.col("midnight")
    day_boundaries = (
        spans.withColumn("date", F.explode(dates))
        .withColumn("midnight", ceil_to(day_start("date", tz), step))
        .filter(midnight > F.col("first"))
        .select(key, F.explode(F.array(midnight - step, midnight)).alias("datetime"))
    )
    padded_df = union_all([readings.select(key, "datetime", *measures), day_boundaries])

    day_window = Window.partitionBy(key, "local_date").orderBy("datetime")
    n_empty = (
        count_intervals(F.lead("datetime").over(day_window) - F.col("datetime"), step)
        - 1
    )
    empty_flags = F.when(F.col("n_empty") > 0, F.lit([False, True])).otherwise(
        F.lit([False])
    )
    is_empty = F.col("empty")
    return (
        aggregate_by_step_with_date(
            padded_df, measures, step, agg_func, key, tz, _count_steps(spans, step)
        )
        .withColumn("n_empty", n_empty)
        .withColumn("empty", F.explode(empty_flags))
        .select(
            key,
            "local_date",
            (F.col("datetime") + F.when(is_empty, step).otherwise(0)).alias("datetime"),
            F.when(is_empty, F.col("n_empty")).otherwise(1).alias("n_steps"),
            *(F.when(~is_empty, F.col(name)).alias(name) for name in measures),
        )
    )


def count_grid_steps(ends: DataFrame, step: int, key: str = "id") -> int:
    """Count the steps in a grid, given rows that include each series' first and last timestamp."""
    return _count_steps(_get_spans(ends, step, [key]), step)


def expand_grid(grid: DataFrame, step: int) -> DataFrame:
    """Explode a run-length encoded grid into one row per step."""
    last_step_start = F.col("datetime") + (F.col("n_steps") - 1) * step
    step_starts = F.explode(F.sequence("datetime", last_step_start, F.lit(step)))
    return grid.withColumn("datetime", step_starts).drop("n_steps")


def zero_filled_totals(
    readings: DataFrame,
    measure: str,
    step: int,
    period: int,
    agg_func: Aggregate = F.avg,
    per_series: bool = False,
    within: TimeRange | None = None,
    key: str = "id",
    ends: DataFrame | None = None,
) -> DataFrame:
    """Compute ``(datetime, total, n)`` per period of a zero-filled grid without materializing it.

    Empty steps do not affect the sum, and their count is derived from each series' start and end.
    ``within`` limits the grid to steps that start in a time range. ``step`` must divide ``period``,
    and ``period`` must divide a day. See :func:`resample_entities` for ``ends``.
    """
    if period % step or DAY % period:
        raise ValueError(f"{step} s must divide {period} s, and that a day")
    by = [key] if per_series else []
    steps_df = aggregate_by_step(readings, [measure], step, agg_func, key)
    spans = _get_spans(readings if ends is None else ends, step, [key])
    if within is not None:
        start, end = (F.lit(timestamp).cast("long") for timestamp in within)
        steps_df = clip_to_range(steps_df, within)
        spans = _clip_spans(spans, ceil_to(start, step), floor_to(end, step))

    daily_spans = (
        _split_spans(spans, step, DAY)
        .groupBy(*by, "first", "last")
        .agg(F.count("*").alias("n_series"))
    )
    n_steps = count_intervals(F.col("last") - F.col("first"), step) + 1
    step_counts = _split_spans(daily_spans, step, period).select(
        *by, F.col("first").alias("datetime"), (n_steps * F.col("n_series")).alias("n")
    )
    return (
        union_all([steps_df.select(*by, "datetime", measure), step_counts])
        .groupBy(*by, floor_to("datetime", period).alias("datetime"))
        .agg(
            F.coalesce(F.sum(measure), F.lit(0.0)).alias("total"), F.sum("n").alias("n")
        )
    )


def resample_fleet(
    readings: DataFrame, measure: str, period: int = QUARTER_HOUR
) -> DataFrame:
    """Return ``(datetime, n, mean)`` across all series for every period from first to last."""
    totals = checkpoint(period_totals(readings, measure, period))
    chunks = _split_spans(
        _get_spans(totals, period, []), period, 1000 * period
    ).repartition("first")
    time_spine = _split_spans(chunks, period, period).select(
        F.col("first").alias("datetime")
    )
    return pooled_profile(
        union_all([totals, time_spine.withColumn("n", F.lit(0))]), "datetime"
    )


def common_time_range(*tables: DataFrame) -> TimeRange:
    """Return the intersection of the tables' time ranges, which is empty if any table is empty."""
    ranges = union_all(
        table.agg(F.min("datetime").alias("first"), F.max("datetime").alias("last"))
        for table in tables
    ).collect()
    if any(row.first is None for row in ranges):
        return (0, -1)
    return (max(row.first for row in ranges), min(row.last for row in ranges))


def clip_to_range(readings: DataFrame, within: TimeRange) -> DataFrame:
    """Filter readings to a time range, inclusive of both bounds."""
    return readings.filter(F.col("datetime").between(*within))


def _get_spans(readings: DataFrame, step: int, by: Sequence[str]) -> DataFrame:
    """Return the start timestamps of each group's first and last step."""
    return readings.groupBy(*by).agg(
        floor_to(F.min("datetime"), step).alias("first"),
        floor_to(F.max("datetime"), step).alias("last"),
    )


def _count_steps(spans: DataFrame, step: int) -> int:
    return (
        spans.agg(
            F.sum(count_intervals(F.col("last") - F.col("first"), step) + 1)
        ).first()[0]
        or 0
    )


def _clip_spans(
    spans: DataFrame, lower_bound: Column, upper_bound: Column
) -> DataFrame:
    clipped_spans = spans.withColumns(
        {
            "first": F.greatest("first", lower_bound),
            "last": F.least("last", upper_bound),
        }
    )
    return clipped_spans.filter(F.col("first") <= F.col("last"))


def _split_spans(spans: DataFrame, step: int, width: int) -> DataFrame:
    """Split spans at every multiple of ``width``."""
    bucket_starts = F.sequence(
        floor_to("first", width), floor_to("last", width), F.lit(width)
    )
    exploded_spans = spans.withColumn("start", F.explode(bucket_starts))
    return _clip_spans(
        exploded_spans, F.col("start"), F.col("start") + (width - step)
    ).drop("start")
