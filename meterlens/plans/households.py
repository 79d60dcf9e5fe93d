"""Load profiles and completeness of the household readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.constants import HOUSEHOLD_CAP_KWH, SLOTS_PER_DAY
from meterlens.jobs.curation import clean_customer_file
from meterlens.jobs.household_validation import (
    check_plausibility,
    report_completeness,
    validate_households,
)
from meterlens.operators import completeness, profiles
from meterlens.operators.joins import labelled_union, union_all
from meterlens.operators.outliers import filter_by_cap, trim_global_quantile
from meterlens.operators.resample import resample_fleet
from meterlens.operators.selection import slice_series
from meterlens.operators.statistics import compute_histogram, equal_width_bin_edges
from meterlens.sources.dataset import load_table
from meterlens.sources.scratch import create_scratch_dir
from meterlens.sources.tables import get_table_path


def household_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the validation job and union its daily counts, slot profile and weekday profile."""
    readings_path = get_table_path(data_dir, "household_readings")
    tables = validate_households(
        spark, readings_path, create_scratch_dir(spark, "household-validation")
    )
    result_specs = {
        "daily_count": ("daily_counts", "local_date", "n_records"),
        "slot_mean": ("slot_profile", "slot", "mean"),
        "weekday_mean": ("weekday_profile", "weekday", "mean"),
    }
    return union_all(
        tables[table_name].withColumns(
            {
                "result": F.lit(result_name),
                "period": F.col(period_col).cast("string"),
                "value": F.col(value_col).cast("double"),
            }
        )
        for result_name, (table_name, period_col, value_col) in result_specs.items()
    ).select("result", "id", "period", "value")


def completeness_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build histograms of records per day and days per customer from the validation output."""
    results_dir = create_scratch_dir(spark, "completeness-report")
    validate_households(
        spark, get_table_path(data_dir, "household_readings"), results_dir
    )
    reports = report_completeness(spark, results_dir)
    histogram_names = (
        "records_per_day",
        "days_60",
        "complete_days_60",
        "days_365",
        "complete_days_365",
    )
    return labelled_union(
        {name: reports[name] for name in histogram_names}, "report"
    ).drop("bin")


def household_plausibility_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the plausibility job on the raw and trimmed readings.

    Reports the row count, maximum value, mean monthly energy and share of readings
    above contracted power for each variant.
    """
    scratch_dir = create_scratch_dir(spark, "plausibility")
    clean_customer_file(spark, data_dir, scratch_dir)
    readings_path = get_table_path(data_dir, "household_readings")
    return check_plausibility(
        spark, scratch_dir, f"{scratch_dir}/results", readings_path
    )["plausibility"]


def trimmed_slot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and standard deviation of load per quarter-hour slot, excluding outliers."""
    return _build_slot_profile(_load_trimmed_readings(spark, data_dir))


def household_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean household consumption per hour of the day, excluding outliers."""
    totals = profiles.period_totals(_load_trimmed_readings(spark, data_dir), "value")
    return _rename_to_kwh_columns(profiles.hourly_profile(totals))


def household_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean household consumption per weekday (Monday = 0), excluding outliers."""
    totals = profiles.period_totals(_load_trimmed_readings(spark, data_dir), "value")
    return _rename_to_kwh_columns(profiles.weekday_profile(totals))


def complete_day_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trimmed readings of customer-days that are at least 95% complete."""
    return completeness.filter_complete_days(
        _load_trimmed_readings(spark, data_dir), "value"
    )


def complete_day_slot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quarter-hour load profile from complete customer-days only."""
    return _build_slot_profile(complete_day_readings(spark, data_dir))


def customer_minute_profiles(
    spark: SparkSession, data_dir: str, ids: Sequence[int] | None = None
) -> DataFrame:
    """Compute each customer's mean daily load curve and time range, optionally filtered by id."""
    selected_readings = slice_series(_load_trimmed_readings(spark, data_dir), ids)
    return _rename_to_kwh_columns(
        profiles.series_minute_profiles(selected_readings, "value")
    )


def fleet_load_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the mean load of all households to a continuous quarter-hour series."""
    series = resample_fleet(_load_trimmed_readings(spark, data_dir), "value")
    return _rename_to_kwh_columns(series).withColumnRenamed("datetime", "slot_start")


def records_per_day_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer-days by their number of records."""
    return completeness.record_count_frequencies(_capped_daily_counts(spark, data_dir))


def records_per_day_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build histograms of records per customer-day with 10 left-closed and 20 right-closed bins."""
    daily_counts = completeness.daily_record_counts(
        _load_trimmed_readings(spark, data_dir), "value"
    )
    histograms = {
        n_bins: compute_histogram(
            daily_counts,
            "n_records",
            equal_width_bin_edges(0, SLOTS_PER_DAY, n_bins),
            closed,
            True,
        )
        for n_bins, closed in ((10, "left"), (20, "right"))
    }
    return (
        labelled_union(histograms, "n_bins")
        .drop("share_pct")
        .withColumnRenamed("n", "n_days")
    )


def customer_day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each customer's days with data and days that are at least 95% complete."""
    return completeness.count_days_per_series(_capped_daily_counts(spark, data_dir))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reporting customers per day, per month and overall."""
    non_null_readings = _readings(spark, data_dir).filter(F.col("value").isNotNull())
    active_counts = completeness.estimate_active_series(non_null_readings)
    return active_counts.withColumnRenamed("n_series", "n_customers")


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "household_readings").drop("file_month")


def _load_trimmed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return trim_global_quantile(_readings(spark, data_dir), "value")


def _capped_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    capped_readings = filter_by_cap(
        _readings(spark, data_dir), "value", HOUSEHOLD_CAP_KWH
    )
    return completeness.daily_record_counts(capped_readings, "value")


def _build_slot_profile(readings: DataFrame) -> DataFrame:
    return _rename_to_kwh_columns(
        profiles.slot_profile(profiles.period_totals(readings, "value")).drop("n")
    )


def _rename_to_kwh_columns(profile: DataFrame) -> DataFrame:
    return profile.withColumnsRenamed(
        {"n": "n_readings", "mean": "mean_kwh", "std": "std_kwh"}
    )
