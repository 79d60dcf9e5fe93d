"""Transformations for appliance-level plug meter readings and household totals."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlens.constants import HOUR, MINUTE, REPORTED_TYPE_NAMES, TIME_ZONE
from meterlens.functions.clock import local_hour
from meterlens.functions.parsing import iso_to_epoch, recode_labels
from meterlens.functions.units import percent, wh_to_watts
from meterlens.operators.outliers import zero_entity_outliers
from meterlens.operators.profiles import period_totals
from meterlens.operators.resample import (
    expand_grid,
    resample_entities,
    zero_filled_totals,
)
from meterlens.operators.steps import aggregate_by_step


def with_epoch_times(raw: DataFrame) -> DataFrame:
    """Parse the UTC timestamp strings of plug readings to epoch seconds, or null if invalid.

    Readings that are already converted are returned unchanged.
    """
    if dict(raw.dtypes)["datetime"] != "string":
        return raw
    # Explode blocks predicate pushdown, which would otherwise parse every timestamp twice.
    return raw.withColumn("datetime", F.explode(F.array(iso_to_epoch("datetime"))))


def readable(raw: DataFrame) -> DataFrame:
    """Convert timestamps to epoch seconds and drop plug readings without a valid timestamp."""
    return with_epoch_times(raw).filter(F.col("datetime").isNotNull())


def zero_plug_outliers(readings: DataFrame) -> DataFrame:
    """Replace per-meter outliers in plug readings with zero."""
    return zero_entity_outliers(readings, "apower", key="meter_id")


def plug_minutes(cleaned: DataFrame, ends: DataFrame | None = None) -> DataFrame:
    """Return ``(meter_id, minute_start, apower)`` with per-minute maxima and zero-filled gaps."""
    grid = resample_entities(
        cleaned, ["apower"], MINUTE, F.max, key="meter_id", ends=ends
    )
    minutes = expand_grid(grid.fillna(0, ["apower"]), MINUTE)
    return minutes.select("meter_id", F.col("datetime").alias("minute_start"), "apower")


def meter_hourly_profile(
    cleaned: DataFrame, tz: str = TIME_ZONE, ends: DataFrame | None = None
) -> DataFrame:
    """Average the hourly means of :func:`plug_minutes` into ``(meter_id, hour, n_hours, mean_w)``.

    Partial and complete hours are weighted equally.
    """
    hourly_totals = zero_filled_totals(
        cleaned,
        "apower",
        MINUTE,
        HOUR,
        F.max,
        per_series=True,
        key="meter_id",
        ends=ends,
    )
    return _average_by_hour(hourly_totals, tz)


def hourly_profile_from_minutes(minutes: DataFrame, tz: str = TIME_ZONE) -> DataFrame:
    """Compute :func:`meter_hourly_profile` from materialized :func:`plug_minutes` output."""
    readings = minutes.withColumnRenamed("minute_start", "datetime")
    return _average_by_hour(period_totals(readings, "apower", HOUR, ["meter_id"]), tz)


def with_appliance_type(
    meter_stats: DataFrame,
    appliances: DataFrame,
    type_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Join a per-meter summary to each of the meter's appliance types, dropping untyped meters."""
    appl_type = recode_labels("appl_type", type_names or {}).alias("appl_type")
    return meter_stats.join(
        appliances.select("meter_id", appl_type).dropna().distinct(), "meter_id"
    )


def type_hourly_profile(
    meter_profiles: DataFrame,
    appliances: DataFrame,
    type_names: Mapping[str, str] = REPORTED_TYPE_NAMES,
) -> DataFrame:
    """Return ``(appl_type, hour, n_meter_hours, mean_w)``, weighting all meter-hours equally."""
    weighted_sum = F.sum(F.col("mean_w") * F.col("n_hours"))
    return (
        with_appliance_type(meter_profiles, appliances, type_names)
        .groupBy("appl_type", "hour")
        .agg(
            F.sum("n_hours").alias("n_meter_hours"),
            (weighted_sum / F.sum("n_hours")).alias("mean_w"),
        )
    )


def type_daily_energy(type_profiles: DataFrame) -> DataFrame:
    """Return ``(appl_type, daily_wh, total_wh, place)``, ranked by mean daily energy use."""
    daily = type_profiles.groupBy("appl_type").agg(F.sum("mean_w").alias("daily_wh"))
    total = F.sum("daily_wh").over(Window.partitionBy())
    return daily.withColumns({"total_wh": total, "place": _rank_by("daily_wh")})


def gap_stats_by_type(meter_gaps: DataFrame, appliances: DataFrame) -> DataFrame:
    """Average per-meter gap statistics by appliance type, ranked by descending mean gap count."""
    type_stats = (
        with_appliance_type(meter_gaps, appliances)
        .groupBy("appl_type")
        .agg(
            F.count("*").alias("n_meters"),
            F.avg("n_gaps").alias("mean_gaps"),
            F.avg("mean_gap_seconds").alias("mean_gap_seconds"),
            F.avg("span_seconds").alias("mean_span_seconds"),
        )
    )
    return type_stats.withColumn("place", _rank_by("mean_gaps"))


def measured_plug_hours(readings: DataFrame) -> DataFrame:
    """Return hourly mean ``(meter_id, datetime, apower)``, with no outlier removal or gap fill."""
    measured = readings.filter(F.col("apower").isNotNull())
    return aggregate_by_step(measured, ["apower"], HOUR, key="meter_id")


def energy_balance(
    totals: DataFrame, readings: DataFrame, appliances: DataFrame
) -> DataFrame:
    """Return each household's hourly main meter load and the share explained by plug meters."""
    measured = totals.filter(F.col("aenergy").isNotNull())
    plug_totals = (
        measured_plug_hours(readings)
        .join(appliances.select("meter_id", "customer_id").distinct(), "meter_id")
        .groupBy("customer_id", "datetime")
        .agg(F.count("*").alias("n_meters"), F.sum("apower").alias("plugs_w"))
    )
    return (
        aggregate_by_step(measured, ["aenergy"], HOUR, key="customer_id")
        .join(plug_totals, ["customer_id", "datetime"], "left")
        .fillna(0, ["n_meters", "plugs_w"])
        .select(
            "customer_id",
            F.col("datetime").alias("hour_start"),
            wh_to_watts("aenergy").alias("total_w"),
            "n_meters",
            "plugs_w",
            percent("plugs_w", wh_to_watts("aenergy")).alias("explained_pct"),
        )
    )


def _average_by_hour(totals: DataFrame, tz: str) -> DataFrame:
    return totals.groupBy("meter_id", local_hour("datetime", tz).alias("hour")).agg(
        F.count("*").alias("n_hours"),
        F.avg(F.col("total") / F.col("n")).alias("mean_w"),
    )


def _rank_by(metric_col: str) -> Column:
    """Rank by ``metric_col`` descending. Expects one row per appliance type."""
    return F.row_number().over(Window.orderBy(F.desc(metric_col), "appl_type"))
