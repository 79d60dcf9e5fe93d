"""Streaming backfills. Each one processes a dataset's tables and writes to a scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from meterlens.sources.scratch import create_scratch_dir
from meterlens.streaming import heaters, households, ingest
from meterlens.streaming.base import PersistedStream, follow_dataset


def stream_household_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all delivered CSV files and return the valid, deduplicated readings."""
    return _run_backfill(ingest.HouseholdIngest, spark, data_dir)


def stream_daily_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records and distinct 15-minute slots per customer and day, including late data."""
    return _run_backfill(households.DailyCompleteness, spark, data_dir)


def stream_slot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the household load profile at 15-minute resolution."""
    return _run_backfill(households.SlotProfile, spark, data_dir)


def stream_contract_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per customer and day on which readings exceed the contracted power."""
    return _run_backfill(households.ContractAlerts, spark, data_dir)


def stream_fleet_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total load of all timer-controlled heaters per 15-minute interval."""
    return _run_backfill(heaters.FleetLoad, spark, data_dir)


def stream_heater_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each water heater's readings into heating cycles."""
    return _run_backfill(heaters.HeaterCycles, spark, data_dir)


def stream_timer_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps in each timer's readings."""
    return _run_backfill(heaters.TimerGaps, spark, data_dir)


def stream_heater_household_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the heater's share of household load per customer and 15-minute interval."""
    return _run_backfill(heaters.HeaterHouseholdMatch, spark, data_dir)


def _run_backfill(
    stream_cls: type[PersistedStream], spark: SparkSession, data_dir: str
) -> DataFrame:
    return follow_dataset(
        stream_cls, spark, data_dir, create_scratch_dir(spark, "stream")
    )
