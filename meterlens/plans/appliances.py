"""Appliance and house queries: gap statistics, resampling, hourly profiles and energy balance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.constants import WATER_HEATER_TYPE
from meterlens.operators import appliances
from meterlens.operators.gaps import gap_stats
from meterlens.operators.joins import semi_join_any
from meterlens.operators.outliers import Cleaning, summarise_zeroing_effect
from meterlens.operators.profiles import hourly_profile, period_totals
from meterlens.sources.dataset import load_table


def appliance_gap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap count, mean gap length and recorded time span per plug meter."""
    return gap_stats(_readings(spark, data_dir), key="meter_id")


def appliance_gaps_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank appliance types by the number of gaps in their readings."""
    gap_stats_df = appliance_gap_stats(spark, data_dir)
    return appliances.gap_stats_by_type(gap_stats_df, _load_appliances(spark, data_dir))


def appliance_cleaning_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each plug meter's outlier bound and peak and mean watts before and after zeroing."""
    return summarise_zeroing_effect(
        _readings(spark, data_dir), "apower", key="meter_id"
    )


def appliance_minute_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set outliers to zero and resample each plug meter to exactly one value per minute."""
    cleaned = _clean_readings(_load_raw_readings(spark, data_dir))
    return appliances.plug_minutes(cleaned.readings, cleaned.ends())


def water_heater_meter_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly demand profile of each plug-metered water heater."""
    heaters_df = _load_appliances(spark, data_dir).filter(
        F.col("appl_type") == WATER_HEATER_TYPE
    )
    raw = semi_join_any(_load_raw_readings(spark, data_dir), heaters_df, key="meter_id")
    return _build_meter_profiles(raw)


def appliance_type_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean demand of each appliance type by hour of day."""
    meter_profiles_df = _build_meter_profiles(_load_raw_readings(spark, data_dir))
    return appliances.type_hourly_profile(
        meter_profiles_df, _load_appliances(spark, data_dir)
    )


def house_total_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean main-meter energy of the monitored houses by hour of day."""
    totals_df = period_totals(load_table(spark, data_dir, "house_totals"), "aenergy")
    return hourly_profile(totals_df).withColumnsRenamed(
        {"n": "n_readings", "mean": "mean_aenergy"}
    )


def house_energy_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly main-meter and plug-meter energy for each monitored house."""
    totals_df = load_table(spark, data_dir, "house_totals")
    readings_df = _readings(spark, data_dir)
    return appliances.energy_balance(
        totals_df, readings_df, _load_appliances(spark, data_dir)
    )


def _load_raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "appliance_readings")


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return appliances.readable(_load_raw_readings(spark, data_dir))


def _clean_readings(raw: DataFrame) -> Cleaning:
    return Cleaning.zeroed(appliances.readable(raw), "apower", key="meter_id")


def _build_meter_profiles(raw: DataFrame) -> DataFrame:
    cleaned = _clean_readings(raw)
    return appliances.meter_hourly_profile(cleaned.readings, ends=cleaned.ends())


def _load_appliances(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "appliances")
