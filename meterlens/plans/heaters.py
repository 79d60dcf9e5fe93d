"""Water heater analyses: coverage, gaps, gap filling, daily usage and share of household load."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.constants import MINUTE, QUARTER_HOUR
from meterlens.functions.parsing import recode_labels
from meterlens.functions.units import percent
from meterlens.operators import heaters, profiles, refill
from meterlens.operators.completeness import yearly_coverage
from meterlens.operators.curation import filter_cohort_readings
from meterlens.operators.devices import with_timer_customer
from meterlens.operators.gaps import gap_summary
from meterlens.operators.joins import semi_join_any
from meterlens.operators.outliers import Cleaning
from meterlens.operators.resample import (
    expand_grid,
    count_grid_steps,
    zero_filled_totals,
)
from meterlens.operators.selection import slice_series
from meterlens.sources.dataset import load_table
from meterlens.sources.scratch import checkpoint
from meterlens.sources.tables import write_scratch_table

# Default year for the daily usage pattern analyses.
USAGE_YEAR = 2019

# Optional customer id filter; all customers are included if no ids are given.
SeriesIds = Sequence[int] | None


def heater_yearly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last reading times and days' worth of records per heater and year."""
    return yearly_coverage(heaters.trim_heater_outliers(_readings(spark, data_dir)))


def heater_gap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max and mean recording gap, over per-heater means and individual gaps."""
    summary = gap_summary(_readings(spark, data_dir))
    return summary.withColumn(
        "basis", recode_labels("basis", {"series_means": "heater_means"})
    )


def heater_daily_usage(
    spark: SparkSession, data_dir: str, ids: SeriesIds = None, year: int = USAGE_YEAR
) -> DataFrame:
    """Compute energy, heating cycles and gap-filled minutes per heater and day."""
    return heaters.daily_usage(
        _build_heater_grid(spark, data_dir, ids).filter(F.year("local_date") == year)
    )


def heater_single_use_days(
    spark: SparkSession, data_dir: str, ids: SeriesIds = None, year: int = USAGE_YEAR
) -> DataFrame:
    """Return heater-days with good coverage, one heating cycle and significant consumption."""
    single_use_days = heaters.filter_single_use_days(
        heater_daily_usage(spark, data_dir, ids, year)
    )
    return single_use_days.select(
        "id", "local_date", "total_w", "n_reconstructed", "energy_wh"
    )


def heater_always_on_days(
    spark: SparkSession, data_dir: str, ids: SeriesIds = None, year: int = USAGE_YEAR
) -> DataFrame:
    """Return heater-days with good coverage and frequent reheating, plus the active-day mean."""
    daily_usage = checkpoint(heater_daily_usage(spark, data_dir, ids, year))
    mean_total_col = (
        F.lit(heaters.mean_active_day_total(daily_usage))
        .cast("double")
        .alias("mean_active_total_w")
    )
    always_on_days = heaters.filter_always_on_days(daily_usage)
    return always_on_days.select(
        "id", "local_date", "on_intervals", "total_w", "n_reconstructed", mean_total_col
    )


def heater_pattern_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean power per hour for single-use days and always-on days."""
    pattern_profiles = heaters.usage_pattern_profiles(
        write_scratch_table(_build_heater_grid(spark, data_dir), "heater-grid")
    )
    return pattern_profiles.withColumnsRenamed({"n": "n_minutes", "mean": "mean_w"})


def heater_most_complete_days(
    spark: SparkSession,
    data_dir: str,
    ids: SeriesIds = None,
    month: int = 8,
    k: int = 5,
) -> DataFrame:
    """Return the ``k`` most complete heater-days in the given month, across all years."""
    top_days = heaters.most_complete_days(
        heaters.daily_usage(_build_heater_grid(spark, data_dir, ids)), month, k
    )
    return top_days.select("place", "id", "local_date", "n_minutes", "n_reconstructed")


def heater_nominal_fill(
    spark: SparkSession, data_dir: str, ids: SeriesIds = None
) -> DataFrame:
    """Fill missing heater minutes with the day's nominal power and flag minutes near a gap."""
    trimmed = _load_trimmed_heaters(spark, data_dir, ids)
    grid = heaters.heater_grid(trimmed.readings, ends=trimmed.ends())
    filled = refill.fill_with_nominal(grid, "power")
    grid_size = count_grid_steps(trimmed.ends(), MINUTE)
    return expand_grid(
        refill.with_near_gap_flag(filled, MINUTE, size=grid_size), MINUTE
    ).select(
        "id",
        F.col("datetime").alias("minute_start"),
        "power",
        "reconstructed",
        F.col("filled").alias("filled_power"),
        "near_gap",
    )


def household_mean_fill(
    spark: SparkSession, data_dir: str, ids: SeriesIds = None
) -> DataFrame:
    """Return the heater cohort's quarter-hour household series, zero-filled and mean-filled.

    Mean filling uses the customer's monthly mean.
    """
    cohort_readings = slice_series(_load_cohort_readings(spark, data_dir), ids)
    trimmed = heaters.trim_household_outliers(cohort_readings)
    grid_size = count_grid_steps(trimmed, QUARTER_HOUR)
    filled = refill.fill_with_mean(
        heaters.household_grid(trimmed), "value", size=grid_size
    )
    flagged = refill.with_near_gap_flag(filled, QUARTER_HOUR, size=grid_size)
    return expand_grid(flagged, QUARTER_HOUR).select(
        "id",
        F.col("datetime").alias("slot_start"),
        "value",
        "reconstructed",
        F.col("filled").alias("filled_value"),
        "near_gap",
    )


def heater_raw_vs_refilled_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the quarter-hour heater profile before and after cleaning and gap filling."""
    comparison = _build_load_comparison(spark, data_dir)
    return profiles.compare_profiles(
        profiles.slot_profile,
        raw_w=comparison.raw_heater_totals(),
        refilled_w=comparison.heater_totals(),
    )


def heater_raw_share_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the heaters' share of household load per quarter-hour from raw heater readings."""
    comparison = _build_load_comparison(spark, data_dir)
    return heaters.heater_share(
        comparison.household_totals(), comparison.raw_heater_totals()
    )


def heater_vs_household_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean household and heater power per hour of the day over their common period."""
    comparison = _build_load_comparison(spark, data_dir)
    return profiles.compare_profiles(
        profiles.hourly_profile,
        household_w=comparison.household_totals(),
        heater_w=comparison.heater_totals(),
    )


def heater_minute_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean power per minute of the day from the zero-filled heater series."""
    trimmed = Cleaning.trimmed(_readings(spark, data_dir), "power")
    totals = zero_filled_totals(
        trimmed.readings, "power", MINUTE, MINUTE, ends=trimmed.ends()
    )
    return profiles.minute_profile(totals).withColumnsRenamed(
        {"n": "n_minutes", "mean": "mean_w"}
    )


def heater_share_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each heater's share of household load over quarter-hours where both have readings."""
    heater_readings = _readings(spark, data_dir)
    household_readings = semi_join_any(
        load_table(spark, data_dir, "household_readings"), heater_readings
    )
    return (
        heaters.household_and_heater_load(household_readings, heater_readings)
        .filter(F.col("heater_w").isNotNull())
        .groupBy("id")
        .agg(
            F.count("*").alias("n_slots"),
            F.avg("household_w").alias("household_w"),
            F.avg("heater_w").alias("heater_w"),
        )
        .withColumn("share_pct", percent("heater_w", "household_w"))
    )


def timer_energy_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each timer's daily energy to the customer linked to the timer on that day."""
    daily_energy = heaters.measured_daily_energy(
        load_table(spark, data_dir, "timer_readings")
    )
    timer_links = load_table(spark, data_dir, "timer_links")
    customer_energy = with_timer_customer(
        daily_energy.withColumnRenamed("id", "timer_id"), timer_links
    )
    return customer_energy.select(
        "timer_id", "local_date", "customer_id", "n_minutes", "energy_wh"
    )


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "heater_readings")


def _load_trimmed_heaters(
    spark: SparkSession, data_dir: str, ids: SeriesIds
) -> Cleaning:
    return Cleaning.trimmed(slice_series(_readings(spark, data_dir), ids), "power")


def _build_heater_grid(
    spark: SparkSession, data_dir: str, ids: SeriesIds = None
) -> DataFrame:
    trimmed = _load_trimmed_heaters(spark, data_dir, ids)
    return heaters.heater_grid(trimmed.readings, ends=trimmed.ends())


def _load_cohort_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    household_readings = load_table(spark, data_dir, "household_readings")
    return filter_cohort_readings(household_readings, _readings(spark, data_dir))


def _build_load_comparison(
    spark: SparkSession, data_dir: str
) -> heaters.LoadComparison:
    return heaters.LoadComparison.of(
        _readings(spark, data_dir), _load_cohort_readings(spark, data_dir)
    )
