"""Validation of the plug meter readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.operators.appliances import (
    gap_stats_by_type,
    hourly_profile_from_minutes,
    plug_minutes,
    type_daily_energy,
    type_hourly_profile,
    with_epoch_times,
)
from meterlens.operators.gaps import gap_stats
from meterlens.operators.outliers import Cleaning
from meterlens.session import run_concurrently
from meterlens.sources.dataset import load_table
from meterlens.sources.scratch import scratch_space
from meterlens.sources.tables import write_parquet, write_tables


def validate_appliances(
    spark: SparkSession, data_set: str, output: str, catalogue: str | None = None
) -> dict[str, DataFrame]:
    """Compute gap statistics, a cleaned minute series and energy per type from raw plug readings.

    ``data_set`` must contain ``appliance_readings``, and also ``appliances`` unless ``catalogue``
    points to another directory. Timestamps may be UTC strings or epoch seconds. They are parsed
    once into a scratch table, and rows that fail to parse are written to ``unreadable_rows``.
    """
    appliances, raw_readings = run_concurrently(
        spark,
        lambda: load_table(spark, catalogue or data_set, "appliances"),
        lambda: load_table(spark, data_set, "appliance_readings"),
    )
    is_malformed = F.col("datetime").isNull()
    parsed = with_epoch_times(
        raw_readings.withColumn("text", F.col("datetime").cast("string"))
    )
    parsed = parsed.withColumn("text", F.when(is_malformed, F.col("text")))
    with scratch_space(spark, "plugs") as scratch_dir:
        parsed = write_parquet(parsed, f"{scratch_dir}/plugs")
        readings = parsed.filter(~is_malformed).drop("text")
        malformed = (
            parsed.filter(is_malformed)
            .withColumn("datetime", F.col("text"))
            .drop("text")
        )
        reject_tables, gap_tables, load_tables = run_concurrently(
            spark,
            lambda: write_tables({"unreadable_rows": malformed}, output),
            lambda: _write_gap_stats(readings, appliances, output),
            lambda: _write_load_tables(readings, appliances, output),
        )
        return reject_tables | gap_tables | load_tables


def _write_gap_stats(
    readings: DataFrame, appliances: DataFrame, output: str
) -> dict[str, DataFrame]:
    tables = write_tables({"meter_gaps": gap_stats(readings, key="meter_id")}, output)
    type_gaps = gap_stats_by_type(tables["meter_gaps"], appliances)
    return tables | write_tables({"type_gaps": type_gaps}, output)


def _write_load_tables(
    readings: DataFrame, appliances: DataFrame, output: str
) -> dict[str, DataFrame]:
    """Write the minute series once, then derive each table from the previously written one."""
    cleaned = Cleaning.zeroed(readings, "apower", key="meter_id")
    tables = write_tables(
        {"plug_minutes": plug_minutes(cleaned.readings, cleaned.ends())}, output
    )
    profile = type_hourly_profile(
        hourly_profile_from_minutes(tables["plug_minutes"]), appliances
    )
    tables |= write_tables({"type_hourly_profile": profile}, output)
    daily_energy = type_daily_energy(tables["type_hourly_profile"])
    return tables | write_tables({"type_daily_energy": daily_energy}, output)
