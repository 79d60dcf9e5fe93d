"""Daily and weekly load profiles.

Profiles are built from pre-aggregated *totals*: ``(datetime, total, n)`` rows with the sum and count
of values in each period. Totals are additive, so one scan of the readings serves every profile, and
time zone conversion runs per period instead of per reading.

:func:`slot_profile` is a mean of means that weights every day equally. The other profiles use the
pooled mean of all values.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlens.constants import DAY, MINUTE, QUARTER_HOUR, TIME_ZONE
from meterlens.functions import ColumnOrName
from meterlens.functions.clock import (
    floor_to,
    local_time_label,
    local_date,
    local_hour,
    local_minute,
    local_epoch_seconds,
    count_intervals,
)
from meterlens.functions.units import percent
from meterlens.operators.joins import full_outer_join_summaries


def period_totals(
    readings: DataFrame,
    measure: ColumnOrName,
    period: int = QUARTER_HOUR,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``(*by, datetime, total, n)`` for each non-empty period of ``period`` seconds."""
    grouped_by_period = readings.groupBy(
        *by, floor_to("datetime", period).alias("datetime")
    )
    return grouped_by_period.agg(
        F.sum(measure).alias("total"), F.count(measure).alias("n")
    )


def slot_profile(totals: DataFrame, tz: str = TIME_ZONE) -> DataFrame:
    """Average the period means by local time of day, returning ``(slot, n_days, n, mean, std)``."""
    period_mean = F.col("total") / F.col("n")
    return (
        totals.filter(F.col("n") > 0)
        .groupBy(local_time_label("datetime", tz).alias("slot"))
        .agg(
            F.count("*").alias("n_days"),
            F.sum("n").alias("n"),
            F.avg(period_mean).alias("mean"),
            F.stddev_samp(period_mean).alias("std"),
        )
    )


def pooled_profile(totals: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Return ``(*keys, n, mean)`` with the pooled mean of all underlying values in each group."""
    pooled_mean = F.try_divide(F.sum("total"), F.sum("n"))
    return totals.groupBy(*keys).agg(F.sum("n").alias("n"), pooled_mean.alias("mean"))


def hourly_profile(
    totals: DataFrame, by: Sequence[str] = (), tz: str = TIME_ZONE
) -> DataFrame:
    """Return ``(*by, hour, n, mean)`` per local hour of the day."""
    return pooled_profile(totals, *by, local_hour("datetime", tz).alias("hour"))


def weekday_profile(
    totals: DataFrame, by: Sequence[str] = (), tz: str = TIME_ZONE
) -> DataFrame:
    """Return ``(*by, weekday, n, mean)`` per local weekday, where Monday is 0."""
    return pooled_profile(
        totals, *by, F.weekday(local_date("datetime", tz)).alias("weekday")
    )


def minute_profile(
    totals: DataFrame, by: Sequence[str] = (), tz: str = TIME_ZONE
) -> DataFrame:
    """Return ``(*by, hour, minute, n, mean)`` per local minute of the day."""
    hour = local_hour("datetime", tz)
    minute = local_minute("datetime", tz)
    return pooled_profile(totals, *by, hour.alias("hour"), minute.alias("minute"))


def series_minute_profiles(
    readings: DataFrame, measure: str, key: str = "id", tz: str = TIME_ZONE
) -> DataFrame:
    """Return each series' mean per local minute of the day, with its first and last timestamps."""
    minute_of_day = count_intervals(
        F.pmod(local_epoch_seconds("datetime", tz), DAY), MINUTE
    )
    minute_stats = readings.groupBy(key, minute_of_day.cast("int").alias("of_day")).agg(
        F.count(measure).alias("n"),
        F.avg(measure).alias("mean"),
        F.min("datetime").alias("first"),
        F.max("datetime").alias("last"),
    )
    series_window = Window.partitionBy(key)
    return minute_stats.select(
        key,
        count_intervals("of_day", 60).cast("int").alias("hour"),
        (F.col("of_day") % 60).alias("minute"),
        "n",
        "mean",
        F.min("first").over(series_window).alias("first_datetime"),
        F.max("last").over(series_window).alias("last_datetime"),
    )


def compare_profiles(
    profile_fn: Callable[[DataFrame], DataFrame], **totals: DataFrame
) -> DataFrame:
    """Apply ``profile_fn`` to each input and join the results, with one mean column per keyword."""
    profiles = {name: profile_fn(totals_df) for name, totals_df in totals.items()}
    join_keys = next(iter(profiles.values())).drop("n_days", "n", "mean", "std").columns
    mean_dfs = (
        df.select(*join_keys, F.col("mean").alias(name))
        for name, df in profiles.items()
    )
    return full_outer_join_summaries(mean_dfs, join_keys)


def with_shares(
    profile_df: DataFrame, numerator_col: str, denominator_col: str
) -> DataFrame:
    """Add a per-row ``share_pct`` and its unweighted mean, ``mean_share_pct``, to a daily profile."""
    full_day_window = Window.partitionBy()
    shares_df = profile_df.withColumn(
        "share_pct", percent(numerator_col, denominator_col)
    )
    return shares_df.withColumn(
        "mean_share_pct", F.avg("share_pct").over(full_day_window)
    )
