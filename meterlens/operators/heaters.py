"""Water heater analysis: series cleaning, usage patterns and share of household load."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlens.constants import (
    HOUSEHOLD_OUTLIER_THRESHOLD_KWH,
    MINUTE,
    QUARTER_HOUR,
    TIME_ZONE,
)
from meterlens.functions.clock import local_date, count_intervals
from meterlens.functions.units import kwh_to_watts, watts_to_wh
from meterlens.operators.intervals import merge_intervals
from meterlens.operators.joins import join_lookup, labelled_union, union_all
from meterlens.operators.outliers import (
    Cleaning,
    filter_by_cap,
    filter_positive_readings,
    trim_entity_quantile,
)
from meterlens.operators.profiles import (
    compare_profiles,
    hourly_profile,
    period_totals,
    slot_profile,
    with_shares,
)
from meterlens.operators.refill import flag_and_zero_fill
from meterlens.operators.resample import (
    TimeRange,
    clip_to_range,
    common_time_range,
    expand_grid,
    resample_entities,
    zero_filled_totals,
)
from meterlens.operators.selection import top_k_rows
from meterlens.operators.steps import aggregate_by_step
from meterlens.sources.scratch import checkpoint

# A day counts as well-recorded if fewer than 10% of its minutes are reconstructed.
MAX_RECONSTRUCTED_MINUTES = 144

# Maximum gap, in seconds, between consecutive readings of the same heating cycle.
CYCLE_TOLERANCE = 120


def trim_heater_outliers(readings: DataFrame) -> DataFrame:
    """Drop outliers from heater readings, using a per-heater quantile bound."""
    return trim_entity_quantile(readings, "power")


def trim_household_outliers(
    readings: DataFrame, cutoff: float = HOUSEHOLD_OUTLIER_THRESHOLD_KWH
) -> DataFrame:
    """Drop household readings above ``cutoff``. Rows with a null value are kept."""
    return filter_by_cap(readings, "value", cutoff, keep_null=True)


def heater_grid(
    trimmed_df: DataFrame, tz: str = TIME_ZONE, ends: DataFrame | None = None
) -> DataFrame:
    """Resample trimmed heater readings to a minute grid, flagging and zero-filling gaps."""
    measures = ["power", "voltage"]
    grid = resample_entities(trimmed_df, measures, MINUTE, tz=tz, ends=ends)
    return flag_and_zero_fill(grid, measures)


def household_grid(
    trimmed_df: DataFrame, tz: str = TIME_ZONE, ends: DataFrame | None = None
) -> DataFrame:
    """Resample trimmed household readings to a quarter-hour grid, flagging and zero-filling gaps."""
    grid = resample_entities(trimmed_df, ["value"], QUARTER_HOUR, tz=tz, ends=ends)
    return flag_and_zero_fill(grid, ["value"])


def with_switch_on_flag(grid: DataFrame) -> DataFrame:
    """Add ``switches_on`` to a minute grid, if absent, to flag the start of each heating run.

    A run is a sequence of minutes with positive power; it ends at midnight or at an empty minute.
    A newly built grid is already partitioned by heater and day, so the window needs no shuffle.
    """
    if "switches_on" in grid.columns:
        return grid
    is_on = F.col("power") > 0
    day_window = Window.partitionBy("id", "local_date").orderBy("datetime")
    return grid.withColumn(
        "switches_on", is_on & ~F.lag(is_on, 1, False).over(day_window)
    )


def daily_usage(grid: DataFrame) -> DataFrame:
    """Aggregate minutes, watts, reconstructed minutes, heating runs and energy per heater and day."""
    total_w = F.sum(F.col("power") * F.col("n_steps"))
    return (
        with_switch_on_flag(grid)
        .groupBy("id", "local_date")
        .agg(
            F.sum("n_steps").alias("n_minutes"),
            total_w.alias("total_w"),
            F.sum(F.col("reconstructed").cast("int") * F.col("n_steps")).alias(
                "n_reconstructed"
            ),
            F.count_if("switches_on").alias("on_intervals"),
            watts_to_wh(total_w).alias("energy_wh"),
        )
    )


def mean_active_day_total(daily_df: DataFrame) -> float | None:
    """Return the mean ``total_w`` over days with positive consumption."""
    return (
        filter_positive_readings(daily_df, "total_w").agg(F.avg("total_w")).first()[0]
    )


def filter_single_use_days(
    daily_df: DataFrame,
    min_total: float = 100_000,
    max_reconstructed: int = MAX_RECONSTRUCTED_MINUTES,
) -> DataFrame:
    """Keep well-recorded days with exactly one heating run and ``total_w`` above ``min_total``."""
    return _filter_high_usage_days(daily_df, min_total, max_reconstructed).filter(
        F.col("on_intervals") == 1
    )


def filter_always_on_days(
    daily_df: DataFrame,
    min_intervals: int = 10,
    min_total: float = 159_052,
    max_reconstructed: int = MAX_RECONSTRUCTED_MINUTES,
) -> DataFrame:
    """Keep well-recorded days with over ``min_intervals`` runs and ``total_w`` above ``min_total``.

    The default ``min_total`` represents a typical active day. Pass the result of
    :func:`mean_active_day_total` to derive it from the data instead.
    """
    high_usage_days = _filter_high_usage_days(daily_df, min_total, max_reconstructed)
    return high_usage_days.filter(F.col("on_intervals") > min_intervals)


def usage_pattern_profiles(grid: DataFrame, tz: str = TIME_ZONE) -> DataFrame:
    """Return ``(pattern, hour, n, mean)``: mean power on ``single_use`` and ``always_on`` days."""
    daily_df = checkpoint(daily_usage(grid))
    days_by_pattern = {
        "single_use": filter_single_use_days(daily_df),
        "always_on": filter_always_on_days(daily_df),
    }
    labelled_days = labelled_union(days_by_pattern, "pattern").select(
        "id", "local_date", "pattern"
    )
    minutes_df = expand_grid(
        join_lookup(grid, labelled_days, ["id", "local_date"]), MINUTE
    )
    return hourly_profile(
        period_totals(minutes_df, "power", by=["pattern"]), ["pattern"], tz
    )


def most_complete_days(daily_df: DataFrame, month: int, k: int = 5) -> DataFrame:
    """Return the top ``k`` days of a month, in any year, by most minutes, then fewest reconstructed."""
    days_in_month = daily_df.filter(F.month("local_date") == month)
    return top_k_rows(
        days_in_month, k, F.desc("n_minutes"), "n_reconstructed", "id", "local_date"
    )


def find_heating_bursts(
    readings: DataFrame, tolerance: int = CYCLE_TOLERANCE
) -> DataFrame:
    """Aggregate positive readings into fixed time buckets as ``(id, first, last, n, total)``.

    A bucket is too short to contain a gap longer than ``tolerance``, so it never spans two cycles.
    """
    return (
        filter_positive_readings(readings, "power")
        .groupBy("id", count_intervals("datetime", tolerance + 1).alias("stretch"))
        .agg(
            F.min("datetime").alias("first"),
            F.max("datetime").alias("last"),
            F.count("*").alias("n"),
            F.sum("power").alias("total"),
        )
        .drop("stretch")
    )


def merge_heating_cycles(
    bursts: DataFrame, tolerance: int = CYCLE_TOLERANCE
) -> DataFrame:
    """Merge bursts, or previously merged cycles, that are at most ``tolerance`` seconds apart."""
    return merge_intervals(bursts, tolerance, sums=["n", "total"])


def describe_cycles(cycles: DataFrame) -> DataFrame:
    """Return ``(id, first_datetime, last_datetime, n_readings, mean_w)`` for each heating cycle."""
    return cycles.select(
        "id",
        F.col("first").alias("first_datetime"),
        F.col("last").alias("last_datetime"),
        F.col("n").alias("n_readings"),
        (F.col("total") / F.col("n")).alias("mean_w"),
    )


def measured_daily_energy(readings: DataFrame, tz: str = TIME_ZONE) -> DataFrame:
    """Return measured minutes and energy per heater and day, without trimming or gap filling."""
    minutes_df = aggregate_by_step(
        readings.filter(F.col("power").isNotNull()), ["power"], MINUTE
    )
    return minutes_df.groupBy("id", local_date("datetime", tz).alias("local_date")).agg(
        F.count("*").alias("n_minutes"), watts_to_wh(F.sum("power")).alias("energy_wh")
    )


def union_household_and_heater_readings(
    households: DataFrame,
    heaters: DataFrame,
    cutoff: float = HOUSEHOLD_OUTLIER_THRESHOLD_KWH,
) -> DataFrame:
    """Union household values up to ``cutoff`` with heater power as ``(id, datetime, value, power)``.

    Grouping the result aligns the two sources without a join, in both batch and streaming queries.
    """
    return union_all(
        [
            filter_by_cap(households, "value", cutoff).select(
                "id", "datetime", "value"
            ),
            heaters.filter(F.col("power").isNotNull()).select(
                "id", "datetime", "power"
            ),
        ]
    )


def household_load(
    households: DataFrame, cutoff: float = HOUSEHOLD_OUTLIER_THRESHOLD_KWH
) -> DataFrame:
    """Return ``(id, datetime, household_w)`` per quarter-hour, using only values up to ``cutoff``."""
    slots_df = aggregate_by_step(
        filter_by_cap(households, "value", cutoff), ["value"], QUARTER_HOUR
    )
    return slots_df.select("id", "datetime", kwh_to_watts("value").alias("household_w"))


def household_and_heater_load(households: DataFrame, heaters: DataFrame) -> DataFrame:
    """Return ``(id, datetime, household_w, heater_w)`` per quarter-hour with a household value.

    ``heater_w`` is null where the heater was not measured.
    """
    slots_df = aggregate_by_step(
        union_household_and_heater_readings(households, heaters),
        ["value", "power"],
        QUARTER_HOUR,
    )
    return slots_df.filter(F.col("value").isNotNull()).select(
        "id",
        "datetime",
        kwh_to_watts("value").alias("household_w"),
        F.col("power").alias("heater_w"),
    )


@dataclass(frozen=True)
class LoadComparison:
    """Comparison of heater and household load over the period covered by both raw tables."""

    heaters: DataFrame
    households: DataFrame
    period: TimeRange

    @classmethod
    def of(cls, heaters: DataFrame, households: DataFrame) -> "LoadComparison":
        return cls(heaters, households, common_time_range(heaters, households))

    def household_totals(self) -> DataFrame:
        """Return quarter-hour totals of the zero-filled household series, in watts."""
        trimmed_df = trim_household_outliers(self.households)
        kwh_totals = zero_filled_totals(
            trimmed_df, "value", QUARTER_HOUR, QUARTER_HOUR, within=self.period
        )
        return kwh_totals.withColumn("total", kwh_to_watts("total"))

    def heater_totals(self) -> DataFrame:
        """Return quarter-hour totals of the zero-filled heater series.

        This is the only method that needs the per-heater outlier bounds.
        """
        cleaning = Cleaning.trimmed(self.heaters, "power")
        return zero_filled_totals(
            cleaning.readings,
            "power",
            MINUTE,
            QUARTER_HOUR,
            within=self.period,
            ends=cleaning.ends(),
        )

    def raw_heater_totals(self) -> DataFrame:
        """Return quarter-hour totals of the raw heater readings."""
        return period_totals(clip_to_range(self.heaters, self.period), "power")


def heater_share(household_totals: DataFrame, heater_totals: DataFrame) -> DataFrame:
    """Compute ``(slot, household_w, heater_w, share_pct, mean_share_pct)`` from totals in watts."""
    profiles = compare_profiles(
        slot_profile, household_w=household_totals, heater_w=heater_totals
    )
    return with_shares(profiles, "heater_w", "household_w")


def _filter_high_usage_days(
    daily_df: DataFrame, min_total: float, max_reconstructed: int
) -> DataFrame:
    is_well_recorded = F.col("n_reconstructed") < max_reconstructed
    return daily_df.filter(is_well_recorded & (F.col("total_w") > min_total))
