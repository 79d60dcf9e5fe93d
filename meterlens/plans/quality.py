"""Data quality profiling of the raw readings: coverage, distributions and outliers."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.constants import (
    HEATER_CAP_W,
    HOUSEHOLD_CAP_KWH,
    HOUSEHOLD_OUTLIER_THRESHOLD_KWH,
    MINUTES_PER_DAY,
    OUTLIER_QUANTILE,
    UPPER_PERMILLES,
)
from meterlens.functions.clock import calendar_parts
from meterlens.functions.units import match_precision
from meterlens.jobs.inspection import inspect_cleaning, inspect_heater_cohort
from meterlens.operators import outliers, quantiles, selection
from meterlens.operators.appliances import with_epoch_times
from meterlens.operators.completeness import (
    completeness_measures,
    daily_record_counts,
    count_days_per_series,
)
from meterlens.operators.curation import (
    find_conflicting_readings,
    filter_cohort_readings,
)
from meterlens.operators.joins import join_lookup, labelled_union, union_all
from meterlens.operators.quantiles import Distribution
from meterlens.operators.sigma_clipping import sigma_clip
from meterlens.operators.statistics import describe_tables, table_extent
from meterlens.session import run_concurrently
from meterlens.sources.dataset import load_table
from meterlens.sources.scratch import checkpoint, create_scratch_dir


def dataset_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, series count and time range of each readings table."""
    key_cols_by_table = {
        "household_readings": "id",
        "heater_readings": "id",
        "timer_readings": "id",
        "appliance_readings": "meter_id",
        "house_totals": "customer_id",
    }
    extents = {
        table_name: table_extent(
            with_epoch_times(load_table(spark, data_dir, table_name)), key_col
        )
        for table_name, key_col in key_cols_by_table.items()
    }
    return labelled_union(extents, "table_name")


def describe_measures(
    spark: SparkSession, data_dir: str, cohort: bool = False
) -> DataFrame:
    """Compute summary statistics for household energy, heater power and completeness counts.

    If ``cohort`` is true, only households in the heater cohort are included.
    """
    households_df = _load_household_readings(spark, data_dir, cohort)
    capped_df = outliers.filter_by_cap(households_df, "value", HOUSEHOLD_CAP_KWH)
    daily_counts_df = checkpoint(daily_record_counts(capped_df, "value"))
    measures = {
        "household_value": households_df.select("value"),
        "heater_power": load_table(spark, data_dir, "heater_readings").select("power"),
    }
    return describe_tables(
        measures
        | completeness_measures(daily_counts_df, count_days_per_series(daily_counts_df))
    )


def household_positive_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact upper quantiles of positive household readings, used to choose a cap."""
    distribution = Distribution.of(
        _load_positive_household_readings(spark, data_dir), "value"
    )
    return quantiles.quantile_curve(distribution, UPPER_PERMILLES).withColumnRenamed(
        "quantile", "kwh"
    )


def approx_household_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate upper quantiles per monthly file, and overall by merging the per-file sketches."""
    positive_df = _load_positive_household_readings(spark, data_dir)
    sketches_df = quantiles.build_quantile_sketches(
        positive_df, "value", ["file_month"]
    )
    scopes = F.array(F.col("file_month").cast("string"), F.lit("all"))
    scoped_df = sketches_df.withColumn("scope", F.explode(scopes))
    curve_df = quantiles.estimate_quantile_curve(scoped_df, UPPER_PERMILLES, ["scope"])
    return curve_df.select("scope", "permille", "n", F.col("quantile").alias("kwh"))


def quantile_curves(
    spark: SparkSession, data_dir: str, cohort: bool = False
) -> DataFrame:
    """Compute p50-p100 of household energy and heater power to show where outliers begin.

    If ``cohort`` is true, only households in the heater cohort are included.
    """

    def compute_curve(readings_df: DataFrame, value_col: str) -> DataFrame:
        return quantiles.quantile_curve(
            Distribution.of(readings_df, value_col), range(500, 1001)
        )

    household_curve_df, heater_curve_df = run_concurrently(
        spark,
        partial(
            compute_curve, _load_household_readings(spark, data_dir, cohort), "value"
        ),
        partial(compute_curve, load_table(spark, data_dir, "heater_readings"), "power"),
    )
    return labelled_union(
        {"household_value": household_curve_df, "heater_power": heater_curve_df},
        "measure",
    )


def outlier_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings that pass and fail each outlier rule, scanning each table once."""
    value, power, apower, bound = map(F.col, ("value", "power", "apower", "bound"))

    def audit_households() -> DataFrame:
        distribution = Distribution.of(
            load_table(spark, data_dir, "household_readings"), "value"
        )
        rules = {
            "household_cap": value <= match_precision(value, HOUSEHOLD_CAP_KWH),
            "household_cut": (
                value <= match_precision(value, HOUSEHOLD_OUTLIER_THRESHOLD_KWH)
            )
            | value.isNull(),
            "household_quantile": value
            <= distribution.positive().bounds(OUTLIER_QUANTILE).first().bound,
        }
        return outliers.audit_rules(distribution.counts, rules)

    def audit_heaters() -> DataFrame:
        distribution = Distribution.of(
            load_table(spark, data_dir, "heater_readings"), "power", ["id"]
        )
        with_bounds_df = join_lookup(
            distribution.counts, distribution.bounds(OUTLIER_QUANTILE), "id", "left"
        )
        rules = {"heater_cap": power < HEATER_CAP_W, "heater_quantile": power < bound}
        return outliers.audit_rules(with_bounds_df, rules)

    def audit_appliances() -> DataFrame:
        readings_df = load_table(spark, data_dir, "appliance_readings")
        distribution = Distribution.of(readings_df, "apower", ["meter_id"])
        bounds_df = distribution.positive().bounds(OUTLIER_QUANTILE)
        with_bounds_df = join_lookup(distribution.counts, bounds_df, "meter_id", "left")
        passes_rule = F.coalesce(apower <= bound, F.lit(True))
        return outliers.audit_rules(with_bounds_df, {"appliance_quantile": passes_rule})

    return union_all(
        run_concurrently(spark, audit_households, audit_heaters, audit_appliances)
    )


def top_outliers(
    spark: SparkSession, data_dir: str, k: int = 15, cohort: bool = False
) -> DataFrame:
    """Return the ``k`` largest extreme outliers in the household readings, with customer IDs.

    If ``cohort`` is true, only households in the heater cohort are included.
    """
    top_k_df = outliers.top_outliers(
        _load_household_readings(spark, data_dir, cohort), "value", k=k
    )
    return top_k_df.select("place", "id", "datetime", "value", "bound")


def cleaning_inspection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare raw and cleaned values on the day with the most outliers in each series.

    Covers every household, heater and plug series that has outliers.
    """
    return inspect_cleaning(spark, data_dir)


def heater_cohort_outlier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise extreme household readings per heater customer, to choose the outlier threshold."""
    return inspect_heater_cohort(spark, data_dir, create_scratch_dir(spark, "cohort"))[
        "customers"
    ]


def iterative_outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-customer outlier bounds by 3-sigma clipping until convergence."""
    distribution = Distribution.of(
        _load_positive_household_readings(spark, data_dir), "value", ["id"]
    )
    return sigma_clip(distribution).withColumnsRenamed(
        {"n_passes": "n_rounds", "mean": "mean_kwh", "largest": "max_kept_kwh"}
    )


def approx_heater_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each heater's and timer's outlier bound and how much data it would retain."""
    readings_by_source = {
        source: load_table(spark, data_dir, f"{source}_readings")
        for source in ("heater", "timer")
    }
    bounds_df = outliers.estimate_bounds(
        labelled_union(readings_by_source, "source"), "power", ["source", "id"]
    )
    return bounds_df.withColumnRenamed("bound", "bound_w")


def conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ``(id, datetime)`` keys with conflicting values, which deduplication does not remove."""
    return find_conflicting_readings(load_table(spark, data_dir, "household_readings"))


def slice_series(
    spark: SparkSession,
    data_dir: str,
    ids: Sequence[int] | None = None,
    year: int | None = None,
    month: int = 9,
    day: int | None = None,
) -> DataFrame:
    """Return the selected customers' readings for a month, with local calendar columns.

    Defaults to September of any year, for all customers with a value above the outlier threshold.
    """
    readings_df = load_table(spark, data_dir, "household_readings")
    outliers_df = readings_df.filter(
        F.col("value") > match_precision("value", HOUSEHOLD_OUTLIER_THRESHOLD_KWH)
    )
    return (
        selection.slice_series(
            readings_df, outliers_df if ids is None else ids, year, month, day
        )
        .withColumns(calendar_parts("datetime"))
        .select("id", "datetime", "value", "local_date", "weekday", "clock")
    )


def series_excerpt(
    spark: SparkSession,
    data_dir: str,
    ids: Sequence[int] | None = None,
    n: int = MINUTES_PER_DAY,
    offset: int = 0,
) -> DataFrame:
    """Return ``n`` raw readings per water heater from ``offset`` (default: first day's worth)."""
    readings_df = selection.slice_series(
        load_table(spark, data_dir, "heater_readings"), ids
    )
    return selection.series_excerpt(readings_df, n, offset)


def _load_household_readings(
    spark: SparkSession, data_dir: str, cohort: bool
) -> DataFrame:
    readings_df = load_table(spark, data_dir, "household_readings")
    if not cohort:
        return readings_df
    return filter_cohort_readings(
        readings_df, load_table(spark, data_dir, "heater_readings")
    )


def _load_positive_household_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.filter_positive_readings(
        load_table(spark, data_dir, "household_readings"), "value"
    )
