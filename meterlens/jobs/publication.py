"""Publish the curated data set as CSV files, and analyse it using only those files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.constants import COHORT_MONTHS
from meterlens.jobs.appliance_validation import validate_appliances
from meterlens.jobs.curation import write_cohort
from meterlens.jobs.heater_validation import validate_heaters
from meterlens.jobs.household_validation import report_completeness, validate_households
from meterlens.operators.appliances import readable
from meterlens.operators.completeness import count_days_per_series
from meterlens.operators.curation import (
    clean_customers,
    customers_with_readings,
    distinct_by_file,
    distinct_long_series,
    filter_cohort_readings,
)
from meterlens.operators.customers import exceeds_contract, with_contracted_power
from meterlens.operators.joins import distinct_keys, full_outer_join_summaries
from meterlens.operators.statistics import series_extents
from meterlens.session import run_concurrently
from meterlens.sources.csv_files import write_csv
from meterlens.sources.dataset import load_table
from meterlens.sources.filesystem import require_no_path_overlap
from meterlens.sources.scratch import checkpoint, scratch_space
from meterlens.sources.tables import write_parquet, write_tables


def publish_dataset(
    spark: SparkSession, raw: str, published: str, compression: str | None = None
) -> dict[str, DataFrame]:
    """Write the curated readings, the appliances and the customers as CSV files with headers.

    Household readings are deduplicated and partitioned by file month, and the heater cohort
    extracts are derived from them. Heater readings are deduplicated and short series are dropped.
    Plug timestamps are converted to epoch time. The customers table has eight columns and includes
    only customers with household or heater readings.

    ``compression`` (e.g. ``gzip``) applies to the readings and their extracts, which are about ten
    times larger as plain text than as Parquet.
    """
    require_no_path_overlap(spark, raw, published)

    def publish_table(name: str, curate=lambda df: df, **options) -> DataFrame:
        return write_csv(
            curate(load_table(spark, raw, name)), f"{published}/{name}.csv", **options
        )

    compression_options = {"compression": compression}
    table_options = {
        "household_readings": compression_options
        | {"curate": distinct_by_file, "partition_by": ["file_month"]},
        "heater_readings": compression_options | {"curate": distinct_long_series},
        "appliance_readings": compression_options | {"curate": readable},
        "appliances": {},
    }
    written_dfs = run_concurrently(
        spark,
        *(
            partial(publish_table, name, **options)
            for name, options in table_options.items()
        ),
    )
    tables = dict(zip(table_options, written_dfs))

    household_readings = tables["household_readings"]
    heater_ids = checkpoint(distinct_keys(tables["heater_readings"]))
    customers = clean_customers(load_table(spark, raw, "customer_export"))
    tables["heater_cohort"], tables["customers"] = run_concurrently(
        spark,
        lambda: write_cohort(
            filter_cohort_readings(household_readings, heater_ids),
            published,
            compression,
        ),
        lambda: write_csv(
            customers_with_readings(customers, household_readings, heater_ids),
            f"{published}/customers.csv",
        ),
    )
    return tables


def analyse_published(
    spark: SparkSession, published: str, results: str
) -> dict[str, DataFrame]:
    """Run the three validation jobs on a published data set and build a per-customer summary.

    The jobs write to the ``households``, ``heaters`` and ``appliances`` subdirectories of
    ``results``. Returns their tables keyed by ``FOLDER/NAME``, plus ``customer_summary``.
    """

    def analyse_households() -> dict[str, DataFrame]:
        with scratch_space(spark, "households") as scratch_dir:
            staging_path = f"{scratch_dir}/readings"
            output_dir = f"{results}/households"
            readings = write_parquet(
                load_table(spark, published, "household_readings"), staging_path
            )
            tables = validate_households(spark, staging_path, output_dir)
            summary = _summarize_customers(published, readings, tables["daily_counts"])
            report, summary = run_concurrently(
                spark,
                lambda: report_completeness(spark, output_dir),
                lambda: write_tables({"customer_summary": summary}, results),
            )
        return (
            _prefix_table_names("households", tables)
            | _prefix_table_names("households/completeness", report)
            | summary
        )

    household_tables, heater_tables, appliance_tables = run_concurrently(
        spark,
        analyse_households,
        lambda: validate_heaters(spark, published, f"{results}/heaters"),
        lambda: validate_appliances(spark, published, f"{results}/appliances"),
    )
    return (
        household_tables
        | _prefix_table_names("heaters", heater_tables)
        | _prefix_table_names("appliances", appliance_tables)
    )


def _prefix_table_names(
    prefix: str, tables: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    return {f"{prefix}/{name}": table for name, table in tables.items()}


def _summarize_customers(
    published: str, readings: DataFrame, daily_counts: DataFrame
) -> DataFrame:
    """Return one row per published customer with household, heater and appliance metrics."""
    load = partial(load_table, readings.sparkSession, published)
    customers = load("customers")
    customer_key = F.col("customer_id").alias("id")
    meters = load("appliances").select(customer_key, "meter_id").distinct()
    plug_extents = series_extents(readable(load("appliance_readings")), key="meter_id")
    contracted_power = F.max("power").alias("contract_w")
    metric_dfs = [
        customers.groupBy(customer_key).agg(
            contracted_power, F.lit(True).alias("known")
        ),
        with_contracted_power(readings, customers)
        .groupBy("id")
        .agg(
            F.count("*").alias("n_household"),
            F.count_if(F.col("file_month").between(*COHORT_MONTHS)).alias(
                "n_in_months"
            ),
            F.count_if(exceeds_contract()).alias("n_over_contract"),
        ),
        count_days_per_series(daily_counts),
        load("heater_readings")
        .groupBy("id")
        .agg(F.avg("power").alias("heater_w"), F.lit(True).alias("has_heater")),
        plug_extents.join(meters, "meter_id")
        .groupBy("id")
        .agg(
            F.sum("n_rows").alias("n_plug_rows"),
            F.max("last_datetime").alias("last_plug"),
        ),
    ]
    summary = full_outer_join_summaries(metric_dfs, ["id"]).filter("known")
    return summary.select(
        F.col("id").alias("customer_id"),
        "contract_w",
        "n_household",
        F.when(F.col("has_heater"), F.col("n_in_months")).alias("n_cohort"),
        *("n_over_contract", "n_complete_days", "heater_w", "n_plug_rows"),
        F.col("last_plug").alias("last_plug_datetime"),
    ).fillna(
        0,
        [
            "n_household",
            "n_cohort",
            "n_over_contract",
            "n_complete_days",
            "n_plug_rows",
        ],
    )
