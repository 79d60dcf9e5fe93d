"""Imputation strategies for the empty steps of a grid (see :mod:`meterlens.operators.resample`)."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlens.constants import DAY
from meterlens.functions.clock import month_number, count_intervals
from meterlens.operators.layout import repartition_by_keys

_NEIGHBOUR_BLOCK_SECONDS = 7 * DAY


def flag_and_zero_fill(grid: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Flag steps with any null measure as ``reconstructed`` and replace those nulls with zero."""
    has_null_measure = reduce(
        Column.__or__, (F.col(name).isNull() for name in measures)
    )
    return grid.withColumn("reconstructed", has_null_measure).fillna(0, list(measures))


def fill_with_mean(
    grid: DataFrame, measure: str, key: str = "id", size: int | None = None
) -> DataFrame:
    """Add ``filled``, imputing reconstructed steps with the series' monthly mean, zeros included.

    Pass the number of steps in the grid as ``size`` to avoid counting its rows.
    """
    monthly_df = grid.withColumn("month", month_number("local_date"))
    month_window = Window.partitionBy(key, "month")
    mean = F.sum(F.col(measure) * F.col("n_steps")).over(month_window) / F.sum(
        "n_steps"
    ).over(month_window)
    return _with_filled_column(
        repartition_by_keys(monthly_df, key, "month", n_rows=size), measure, mean
    ).drop("month")


def fill_with_nominal(grid: DataFrame, measure: str, key: str = "id") -> DataFrame:
    """Add ``filled``, imputing reconstructed steps with the day's mean positive value, else null."""
    day_window = Window.partitionBy(key, "local_date")
    return _with_filled_column(
        grid,
        measure,
        F.avg(F.when(F.col(measure) > 0, F.col(measure))).over(day_window),
    )


def with_near_gap_flag(
    grid: DataFrame, step: int, key: str = "id", size: int | None = None
) -> DataFrame:
    """Add ``near_gap``, which is true if the current, previous or next step is reconstructed.

    Series are partitioned into one-week blocks. Boundary rows are replicated into the adjacent
    block so that lag and lead work across blocks. See :func:`fill_with_mean` for ``size``.
    """
    start = F.col("datetime")
    prev_step_block, current_block, next_step_block = (
        count_intervals(timestamp, _NEIGHBOUR_BLOCK_SECONDS)
        for timestamp in (start - step, start, start + F.col("n_steps") * step)
    )
    block_window = Window.partitionBy(key, "block").orderBy("datetime")
    flag = F.col("reconstructed")
    near_gap = (
        flag
        | F.lag(flag, 1, False).over(block_window)
        | F.lead(flag, 1, False).over(block_window)
    )
    replicated_df = grid.withColumn(
        "block", F.explode(F.sequence(prev_step_block, next_step_block))
    )
    return (
        repartition_by_keys(replicated_df, key, "block", n_rows=size)
        .withColumn("near_gap", near_gap)
        .filter(F.col("block") == current_block)
        .drop("block")
    )


def _with_filled_column(grid: DataFrame, measure: str, fill_value: Column) -> DataFrame:
    filled = F.when(F.col("reconstructed"), fill_value).otherwise(F.col(measure))
    return grid.withColumn("filled", filled)
