"""Aggregate readings to one value per series and time step.

Most steps contain a single reading, so grouping by step would shuffle about as many rows as the
input has. Adjacent steps are therefore aggregated into an array in a single row, a *pack*, which is
exploded only after the shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlens.constants import TIME_ZONE
from meterlens.functions.clock import floor_to, local_date, count_intervals
from meterlens.operators.layout import repartition_by_keys

Aggregate = Callable[[Column], Column]

STEPS_PER_PACK = 8


def aggregate_by_step(
    readings: DataFrame,
    measures: Sequence[str],
    step: int,
    agg_func: Aggregate = F.avg,
    key: str = "id",
) -> DataFrame:
    """Return ``(key, datetime, *measures)`` per non-empty step. ``agg_func`` must ignore nulls."""
    return _unpack_steps(
        _pack_steps(readings, measures, step, agg_func, [key]), step, [key]
    )


def aggregate_by_step_with_date(
    readings: DataFrame,
    measures: Sequence[str],
    step: int,
    agg_func: Aggregate = F.avg,
    key: str = "id",
    tz: str = TIME_ZONE,
    n_steps: int | None = None,
) -> DataFrame:
    """Like :func:`aggregate_by_step`, but add ``local_date`` and partition by series and day.

    One shuffle of the unpacked readings serves both the aggregation and downstream daily windows.
    The partition count is based on ``n_steps``, the estimated number of output rows; if it is
    omitted, the readings are counted.
    """
    step_start = floor_to("datetime", step)
    dated_df = readings.filter(step_start.isNotNull()).select(
        key,
        local_date(step_start, tz).alias("local_date"),
        step_start.alias("datetime"),
        *measures
    )
    return (
        repartition_by_keys(dated_df, key, "local_date", n_rows=n_steps)
        .groupBy(key, "local_date", "datetime")
        .agg(*(agg_func(F.col(name)).alias(name) for name in measures))
    )


def _pack_steps(
    readings: DataFrame,
    measures: Sequence[str],
    step: int,
    agg_func: Aggregate,
    by: list[str],
) -> DataFrame:
    pack_seconds = step * STEPS_PER_PACK
    position = F.col("position")
    step_aggs = (
        F.struct(
            *(
                agg_func(F.when(position == index, F.col(name))).alias(name)
                for name in measures
            )
        )
        for index in range(STEPS_PER_PACK)
    )
    return (
        readings.withColumn(
            "position",
            count_intervals(F.pmod("datetime", pack_seconds), step).cast("int"),
        )
        .groupBy(*by, floor_to("datetime", pack_seconds).alias("pack_start"))
        .agg(
            F.bit_or(F.call_function("shiftleft", F.lit(1), position)).alias(
                "occupied"
            ),
            F.array(*step_aggs).alias("steps"),
        )
    )


def _unpack_steps(packed_df: DataFrame, step: int, by: list[str]) -> DataFrame:
    step_start = F.col("pack_start") + F.col("position") * step
    return (
        packed_df.select("*", F.posexplode("steps").alias("position", "step"))
        .filter(F.getbit("occupied", "position") == 1)
        .select(*by, step_start.alias("datetime"), "step.*")
    )
