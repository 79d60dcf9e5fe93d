"""Data completeness metrics per day, customer and area."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlens.constants import (
    COMPLETE_DAY_RECORDS,
    MINUTES_PER_DAY,
    SLOTS_PER_DAY,
    TIME_ZONE,
)
from meterlens.functions.clock import local_date, month_label, month_number
from meterlens.functions.slot_sets import collect_slots, count_slots
from meterlens.functions.units import percent
from meterlens.operators.joins import Lookup, union_all
from meterlens.operators.statistics import compute_histogram
from meterlens.sources.scratch import checkpoint

# Records per day at 75%, 80%, 85%, 90%, 95% and 100% of a full day, rounded down.
RECORDS_PER_DAY_EDGES = (0, 72, 76, 81, 86, 91, 96)

# 2^14 HyperLogLog registers give a standard error of 0.8% on distinct counts.
_HLL_LG_CONFIG_K = 14


def daily_record_counts(
    readings: DataFrame,
    measure: str,
    *extra_aggs: Column,
    key: str = "id",
    tz: str = TIME_ZONE,
) -> DataFrame:
    """``(key, local_date, n_records, *extra)``: the values per series and day that has rows."""
    grouped = readings.groupBy(key, local_date("datetime", tz).alias("local_date"))
    return grouped.agg(F.count(measure).alias("n_records"), *extra_aggs)


def record_count_frequencies(daily_counts: DataFrame) -> DataFrame:
    """Return the frequency of each daily record count as ``(n_records, n_days)``."""
    return daily_counts.groupBy("n_records").agg(F.count("*").alias("n_days"))


def count_days_per_series(
    daily: DataFrame, min_records: int = COMPLETE_DAY_RECORDS, key: str = "id"
) -> DataFrame:
    """Count days with data and complete days per series; the latter is null if there are none."""
    n_complete = F.sum(F.when(F.col("n_records") >= min_records, 1))
    return daily.groupBy(key).agg(
        F.count("*").alias("n_days"), n_complete.alias("n_complete_days")
    )


def completeness_measures(
    daily_counts: DataFrame, day_counts: DataFrame
) -> dict[str, DataFrame]:
    """Select three completeness metrics from the daily record counts and per-series day counts."""
    return {
        "records_per_day": daily_counts.select("n_records"),
        "days_per_customer": day_counts.select("n_days"),
        "complete_days_per_customer": day_counts.select("n_complete_days"),
    }


def coverage_distributions(day_counts: DataFrame) -> dict[str, DataFrame]:
    """Build histograms of days covered per series, for all days and for complete days.

    The 60-day bins are right-closed and the 365-day bins are left-closed. All histograms extend to
    the bin containing the maximum day count, so they can be compared directly.
    """
    max_days = day_counts.agg(F.max("n_days")).first()[0] or 0
    histograms = {}
    for width, closed in ((60, "right"), (365, "left")):
        upper_bound = max_days + 1 if max_days and closed == "left" else max_days
        edges = range(0, upper_bound + width, width)
        for name in ("days", "complete_days"):
            histograms[f"{name}_{width}"] = compute_histogram(
                day_counts, f"n_{name}", edges, closed
            )
    return histograms


def filter_complete_days(
    readings: DataFrame,
    measure: str,
    min_records: int = COMPLETE_DAY_RECORDS,
    key: str = "id",
    tz: str = TIME_ZONE,
) -> DataFrame:
    """Keep readings from complete days and add the daily record count as ``records_of_day``."""
    n_rows = F.count("*").alias("n_rows")
    daily_counts = checkpoint(
        daily_record_counts(readings, measure, n_rows, key=key, tz=tz)
    )
    complete_days = daily_counts.filter(F.col("n_records") >= min_records).drop(
        "n_rows"
    )
    with_date = readings.withColumn("local_date", local_date("datetime", tz))
    filtered = Lookup.of(complete_days, [key, "local_date"]).join(
        with_date, counts=daily_counts
    )
    return filtered.select(
        *readings.columns, F.col("n_records").alias("records_of_day")
    )


def yearly_coverage(
    readings: DataFrame,
    per_day: int = MINUTES_PER_DAY,
    key: str = "id",
    tz: str = TIME_ZONE,
) -> DataFrame:
    """Return the time range, record count and full-day equivalent per series and local year."""
    return readings.groupBy(key, F.year(local_date("datetime", tz)).alias("year")).agg(
        F.min("datetime").alias("first_datetime"),
        F.max("datetime").alias("last_datetime"),
        F.count("*").alias("n_records"),
        (F.count("*") / per_day).alias("days_of_records"),
    )


def reporting_availability(
    readings: DataFrame,
    areas: DataFrame,
    by: Sequence[str],
    key: str = "id",
    tz: str = TIME_ZONE,
) -> DataFrame:
    """Count expected series, non-reporting series and reported 15-minute slots per area and day.

    A series is expected to report from its first to its last day. ``areas`` maps each key to the
    grouping columns in ``by``.
    """
    reported = readings.groupBy(key, local_date("datetime", tz).alias("local_date"))
    reported = reported.agg(*collect_slots("datetime")).join(areas, key)
    reported = checkpoint(
        reported.select(*by, key, "local_date", count_slots().alias("slots"))
    )
    expected = (
        reported.groupBy(*by, key)
        .agg(F.sequence(F.min("local_date"), F.max("local_date")).alias("dates"))
        .select(
            *by, F.explode("dates").alias("local_date"), F.lit(True).alias("expected")
        )
    )
    n_expected = F.count("expected")
    n_slots = F.coalesce(F.sum("slots"), F.lit(0))
    return (
        union_all([expected, reported])
        .groupBy(*by, "local_date")
        .agg(
            n_expected.alias("n_expected"),
            (n_expected - F.count("slots")).alias("n_silent"),
            n_slots.alias("n_slots"),
            percent(n_slots, n_expected * SLOTS_PER_DAY).alias("availability_pct"),
        )
    )


def estimate_active_series(
    readings: DataFrame, key: str = "id", tz: str = TIME_ZONE
) -> DataFrame:
    """Return ``(period, n_readings, n_series)`` per local day, per month and for ``'all'``.

    ``n_series`` is a HyperLogLog estimate. Daily sketches are built map-side, so only sketches are
    shuffled. Monthly and overall estimates are unions of the daily sketches.
    """
    daily_sketches = readings.groupBy(local_date("datetime", tz).alias("day")).agg(
        F.count("datetime").alias("n_readings"),
        F.hll_sketch_agg(key, _HLL_LG_CONFIG_K).alias("sketch"),
    )
    periods = F.array(
        F.col("day").cast("string"), month_label(month_number("day")), F.lit("all")
    )
    return (
        daily_sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("n_readings").alias("n_readings"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_series"),
        )
    )
