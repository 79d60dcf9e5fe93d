"""Validation of the household readings: counts and profiles, completeness, and plausibility."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.constants import HOUSEHOLD_CAP_KWH, SLOTS_PER_DAY
from meterlens.functions.clock import slot_label
from meterlens.operators.completeness import (
    RECORDS_PER_DAY_EDGES,
    record_count_frequencies,
    completeness_measures,
    coverage_distributions,
    daily_record_counts,
    count_days_per_series,
)
from meterlens.operators.customers import (
    filter_over_contract,
    plausibility,
    with_contracted_power,
)
from meterlens.operators.outliers import filter_by_cap, positive_quantile
from meterlens.operators.profiles import (
    hourly_profile,
    period_totals,
    slot_profile,
    weekday_profile,
)
from meterlens.operators.statistics import (
    compute_histogram,
    describe_tables,
    equal_width_bin_edges,
)
from meterlens.session import run_concurrently
from meterlens.sources.csv_files import read_csv, write_csv
from meterlens.sources.dataset import load_table, read_table
from meterlens.sources.scratch import checkpoint
from meterlens.sources.tables import get_table_path, write_parquet, write_tables

DAILY_COUNTS_FILE_SCHEMA = "id BIGINT, local_date DATE, n_records BIGINT"
SLOT_PROFILE_FILE_SCHEMA = "hour INT, minute INT, value DOUBLE"


def validate_households(
    spark: SparkSession, source: str, results: str, cap: float = HOUSEHOLD_CAP_KWH
) -> dict[str, DataFrame]:
    """Filter out outliers, then write daily record counts and quarter-hour and weekday profiles.

    ``source`` is the path to the readings, as Parquet or as published CSV files. Counts are written
    as both Parquet and CSV, and profiles as CSV with three decimals. The returned DataFrames keep
    full precision.
    """
    filtered_df = filter_by_cap(
        read_table(spark, source, "household_readings"), "value", cap
    )

    def write_counts() -> dict[str, DataFrame]:
        daily_counts = daily_record_counts(filtered_df, "value")
        daily_counts = write_parquet(
            daily_counts, get_table_path(results, "daily_counts")
        )
        write_csv(daily_counts, f"{results}/daily_counts.csv")
        return {"daily_counts": daily_counts}

    def write_profiles() -> dict[str, DataFrame]:
        totals = checkpoint(period_totals(filtered_df, "value"))
        slot_df = slot_profile(totals)
        weekday_df = weekday_profile(totals)
        time_parts = F.split("slot", ":").cast("array<int>")
        value = F.col("mean").alias("value")
        slot_csv_df = slot_df.select(
            time_parts[0].alias("hour"), time_parts[1].alias("minute"), value
        )
        run_concurrently(
            spark,
            lambda: _write_profile(slot_csv_df, f"{results}/slot_profile.csv"),
            lambda: _write_profile(
                weekday_df.select("weekday", value), f"{results}/weekday_profile.csv"
            ),
        )
        return {"slot_profile": slot_df, "weekday_profile": weekday_df}

    counts, profiles = run_concurrently(spark, write_counts, write_profiles)
    return counts | profiles


def report_completeness(spark: SparkSession, results: str) -> dict[str, DataFrame]:
    """Build the completeness tables from the counts saved by the validation job.

    Writes the distributions of records per day and days per customer, their summary statistics, the
    customer count, and the saved slot profile with ``HH:MM`` labels to ``results/completeness``.
    """
    daily_counts = read_csv(
        spark, f"{results}/daily_counts.csv", DAILY_COUNTS_FILE_SCHEMA
    )
    profile = read_csv(spark, f"{results}/slot_profile.csv", SLOT_PROFILE_FILE_SCHEMA)
    output_dir = f"{results}/completeness"

    def write_daily_tables() -> dict[str, DataFrame]:
        bin_edges = equal_width_bin_edges(0, SLOTS_PER_DAY, 10)
        tables = {
            "records_per_day": compute_histogram(
                daily_counts, "n_records", RECORDS_PER_DAY_EDGES
            ),
            "frequencies": record_count_frequencies(daily_counts),
            "histogram": compute_histogram(
                daily_counts, "n_records", bin_edges, "left", include_end=True
            ),
            "slot_profile": profile.select(
                slot_label("hour", "minute").alias("slot"), "value"
            ),
        }
        return write_tables(tables, output_dir)

    def write_customer_tables() -> dict[str, DataFrame]:
        day_counts = checkpoint(count_days_per_series(daily_counts))
        count_table = {
            "customer_count": day_counts.agg(F.count("*").alias("n_customers"))
        }
        measures = completeness_measures(daily_counts, day_counts)
        coverage, statistics = run_concurrently(
            spark,
            lambda: write_tables(
                count_table | coverage_distributions(day_counts), output_dir
            ),
            lambda: write_tables({"statistics": describe_tables(measures)}, output_dir),
        )
        return coverage | statistics

    daily_tables, customer_tables = run_concurrently(
        spark, write_daily_tables, write_customer_tables
    )
    return daily_tables | customer_tables


def check_plausibility(
    spark: SparkSession, data_set: str, output: str, store: str | None = None
) -> dict[str, DataFrame]:
    """Compare the household readings before and after trimming, and with the contracted power.

    ``customers`` is read from ``data_set``. Readings are read from ``store`` if given, otherwise
    from ``data_set``.
    """
    table_name = "household_readings"
    readings = (
        read_table(spark, store, table_name)
        if store
        else load_table(spark, data_set, table_name)
    )
    threshold, with_contract_df = run_concurrently(
        spark,
        lambda: positive_quantile(readings, "value"),
        lambda: with_contracted_power(
            readings, load_table(spark, data_set, "customers")
        ),
    )

    def write_summary() -> dict[str, DataFrame]:
        return write_tables(
            {"plausibility": plausibility(with_contract_df, threshold)}, output
        )

    def write_profiles() -> dict[str, DataFrame]:
        totals = checkpoint(
            period_totals(filter_by_cap(readings, "value", threshold), "value")
        )
        profiles = {
            "hourly_profile": hourly_profile(totals),
            "slot_profile": slot_profile(totals),
        }
        return write_tables(profiles, output)

    def write_over_contract() -> dict[str, DataFrame]:
        raw_tables = write_tables(
            {"over_contract_raw": filter_over_contract(with_contract_df, threshold)},
            output,
        )
        trimmed_df = raw_tables["over_contract_raw"].filter("survives_trim")
        return raw_tables | write_tables({"over_contract_trimmed": trimmed_df}, output)

    summary, profiles, over_contract = run_concurrently(
        spark, write_summary, write_profiles, write_over_contract
    )
    return summary | profiles | over_contract


def _write_profile(profile: DataFrame, path: str) -> None:
    """Write a profile (at most 96 rows) as a single sorted CSV file."""
    write_csv(
        profile.repartition(1).sortWithinPartitions(*profile.columns), path, decimals=3
    )
