"""Jobs for inspecting the effect of the outlier rules and choosing the outlier threshold."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.constants import (
    COHORT_MONTHS,
    HOUSEHOLD_OUTLIER_THRESHOLD_KWH,
    MINUTE,
    OUTLIER_QUANTILE,
    QUARTER_HOUR,
)
from meterlens.functions.clock import day_start
from meterlens.functions.units import match_precision
from meterlens.operators.appliances import readable
from meterlens.operators.curation import filter_cohort_readings
from meterlens.operators.inspection import (
    compare_raw_and_cleaned,
    summarise_extremes_by_series,
    select_peak_outlier_days,
)
from meterlens.operators.joins import join_lookup, labelled_union
from meterlens.operators.outliers import EXTREME_QUANTILE, top_outliers_above
from meterlens.operators.quantiles import Distribution, quantile_curve
from meterlens.operators.statistics import describe_values
from meterlens.session import run_concurrently
from meterlens.sources.dataset import load_table
from meterlens.sources.tables import write_tables

# Series key column, value column and sampling interval for each source.
SOURCES = {
    "household": ("id", "value", QUARTER_HOUR),
    "heater": ("id", "power", MINUTE),
    "appliance": ("meter_id", "apower", MINUTE),
}


def inspect_cleaning(
    spark: SparkSession,
    data_set: str,
    source: str | None = None,
    ids: Sequence[str] | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Compare raw and cleaned ``household``, ``heater`` and ``appliance`` series per time step.

    By default, returns the day with the most outliers for each series that has any. If a date range
    is given (it may be open-ended), returns that range instead and includes series without
    outliers. Thresholds are always computed from the full history of a series.
    """
    if source not in (None, *SOURCES):
        raise ValueError(f"a source is one of {', '.join(SOURCES)}")

    def inspect_source(name: str) -> DataFrame:
        key, value_col, interval = SOURCES[name]
        value = F.col(value_col)
        is_outlier = F.col("is_outlier")
        readings = load_table(spark, data_set, f"{name}_readings").filter(
            value.isNotNull()
        )
        if ids is not None:
            key_type = readings.schema[key].dataType
            readings = readings.filter(
                F.col(key).isin(
                    *(F.lit(series_id).try_cast(key_type) for series_id in ids)
                )
            )
        flagged_df = _flag_outliers(readable(readings), name)
        if first_day:
            flagged_df = flagged_df.filter(
                F.col("datetime") >= day_start(F.lit(first_day))
            )
        if last_day:
            flagged_df = flagged_df.filter(
                F.col("datetime") < day_start(F.lit(last_day + timedelta(1)))
            )
        selected_df = (
            flagged_df
            if first_day or last_day
            else select_peak_outlier_days(flagged_df, key)
        )
        value_or_zero = F.when(is_outlier, 0.0).otherwise(value)
        value_or_null = F.when(~is_outlier, value)
        cleaned_agg = (
            F.max(value_or_zero) if name == "appliance" else F.avg(value_or_null)
        )
        comparison = compare_raw_and_cleaned(
            selected_df, value_col, interval, cleaned_agg, key
        )
        return comparison.select(
            F.col(key).cast("string").alias("series_id"), *comparison.columns[1:]
        )

    source_names = [source] if source else list(SOURCES)
    comparisons = run_concurrently(
        spark, *(partial(inspect_source, name) for name in source_names)
    )
    return labelled_union(dict(zip(source_names, comparisons)), "source")


def inspect_heater_cohort(
    spark: SparkSession,
    data_set: str,
    output: str,
    first_month: int = COHORT_MONTHS[0],
    last_month: int = COHORT_MONTHS[1],
    cut: float = HOUSEHOLD_OUTLIER_THRESHOLD_KWH,
) -> dict[str, DataFrame]:
    """Summarise the heater customers' household readings, used to choose the outlier threshold.

    Writes ``statistics``, ``quantile_curve`` (from the median up), ``top_outliers`` and
    ``customers`` (extreme values by customer). A single scan computes the value counts for every
    table except ``top_outliers``, which needs a second scan with the threshold pushed down.
    """
    load = partial(load_table, spark, data_set)
    readings = load("household_readings").filter(F.col("value").isNotNull())
    cohort = filter_cohort_readings(
        readings, load("heater_readings"), (first_month, last_month)
    )
    customer_distribution = Distribution.of(cohort, "value", ["id"])
    pooled_distribution = customer_distribution.pooled()
    threshold = pooled_distribution.bounds(EXTREME_QUANTILE).first().bound
    renames = {"max_value": "max_kwh", "others_max_value": "others_max_kwh"}
    tables = {
        "statistics": describe_values(pooled_distribution),
        "quantile_curve": quantile_curve(pooled_distribution, range(500, 1001)),
        "top_outliers": top_outliers_above(cohort, "value", threshold),
        "customers": summarise_extremes_by_series(
            customer_distribution, threshold, cut
        ).withColumnsRenamed(renames),
    }
    return write_tables(tables, output)


def _flag_outliers(readings: DataFrame, source: str) -> DataFrame:
    """Add an ``is_outlier`` column using the same rule as the source's validation job."""
    key, value_col, _ = SOURCES[source]
    value = F.col(value_col)
    threshold = F.col("bound")
    if source == "household":
        return readings.withColumn(
            "is_outlier",
            value > match_precision(value, HOUSEHOLD_OUTLIER_THRESHOLD_KWH),
        )
    distribution = Distribution.of(readings, value_col, [key])
    is_outlier = value >= threshold
    if source == "appliance":
        distribution = distribution.positive()
        is_outlier = value > threshold
    joined_df = join_lookup(
        readings, distribution.bounds(OUTLIER_QUANTILE), key, "left"
    )
    return joined_df.withColumn("is_outlier", F.coalesce(is_outlier, F.lit(False)))
