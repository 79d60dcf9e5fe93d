"""Standalone curation steps. Each reads a dataset directory and writes to an output directory.

:mod:`meterlens.jobs.prepare_dataset` chains the same operators to publish a consistent dataset.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.constants import COHORT_MONTHS, MINUTES_PER_DAY
from meterlens.operators.appliances import with_epoch_times
from meterlens.operators.curation import (
    STATUS_KEPT,
    STATUS_NO_CONSUMPTION,
    STATUS_UNKNOWN_CUSTOMER,
    classify_links,
    clean_customers,
    customers_with_readings,
    distinct_by_file,
    drop_short_series,
    filter_cohort_readings,
    count_records,
    normalise_meter_links,
)
from meterlens.operators.joins import semi_join_any, build_membership_flags
from meterlens.operators.selection import sample_entities
from meterlens.session import run_concurrently
from meterlens.sources.csv_files import rewrite_shards, write_csv
from meterlens.sources.dataset import load_table
from meterlens.sources.filesystem import require_no_path_overlap
from meterlens.sources.schemas import HOUSEHOLD_FILE_SCHEMA
from meterlens.sources.scratch import checkpoint
from meterlens.sources.tables import get_table_path, write_parquet


def clean_customer_file(spark: SparkSession, data_set: str, output: str) -> DataFrame:
    """Write the households in the raw export to ``customers.csv`` using the published schema."""
    customers = clean_customers(load_table(spark, data_set, "customer_export"))
    return write_csv(customers, f"{output}/customers.csv")


def curate_meter_links(spark: SparkSession, data_set: str, output: str) -> DataFrame:
    """Write valid and rejected customer-meter links, and return all links with their status."""
    require_no_path_overlap(spark, data_set, output)
    load = partial(load_table, spark, data_set)
    links = classify_links(
        normalise_meter_links(load("meter_links")),
        "customer_id",
        clean_customers(load("customer_export")),
        load("household_readings"),
    )
    return write_links(links, output, "meter_links")["all"]


def curate_timer_links(spark: SparkSession, data_set: str, output: str) -> DataFrame:
    """Write valid and rejected customer-timer links, and return all links with their status."""
    require_no_path_overlap(spark, data_set, output)
    load = partial(load_table, spark, data_set)
    customers = clean_customers(load("customer_export"))
    links = classify_links(
        load("timer_links"), "id", customers, load("heater_readings")
    )
    return write_links(links, output, "timer_links")["all"]


def write_links(
    classified_links: DataFrame, output: str, name: str
) -> dict[str, DataFrame]:
    """Write valid links to ``NAME.csv``, plus one CSV per rejection status and a count report.

    Returns the written tables keyed by status or ``report``, and all classified links as ``all``.
    """
    links = checkpoint(classified_links)
    statuses = (STATUS_KEPT, STATUS_UNKNOWN_CUSTOMER, STATUS_NO_CONSUMPTION)
    tables = {
        status: links.filter(F.col("status") == status).drop("status")
        for status in statuses
    }
    tables["report"] = links.agg(
        *(F.count_if(F.col("status") == s).alias(s) for s in statuses)
    )
    write_tasks = (
        partial(
            write_csv,
            df,
            f"{output}/{name}{'' if key == STATUS_KEPT else '_' + key}.csv",
        )
        for key, df in tables.items()
    )
    return dict(
        zip(tables, run_concurrently(links.sparkSession, *write_tasks)), all=links
    )


def list_consumers(spark: SparkSession, data_set: str, output: str) -> DataFrame:
    """Write the household and heater ids, and the customers with readings in either subset.

    Returns each id with its subset membership flags and its number of customer rows.
    """
    subsets = {
        name: load_table(spark, data_set, f"{name}_readings")
        for name in ("household", "heater")
    }
    consumers = checkpoint(build_membership_flags(subsets))
    customers = clean_customers(load_table(spark, data_set, "customer_export"))
    matched_customers, *_ = run_concurrently(
        spark,
        lambda: write_csv(
            customers_with_readings(customers, consumers), f"{output}/customers.csv"
        ),
        *(
            partial(
                write_csv,
                consumers.filter(f"in_{name}").select("id"),
                f"{output}/{name}_ids.csv",
            )
            for name in subsets
        ),
    )
    counts = matched_customers.groupBy("customer_id").agg(
        F.count("*").alias("n_customer_rows")
    )
    joined = consumers.withColumnRenamed("id", "customer_id").join(
        counts, "customer_id", "left"
    )
    return joined.fillna(0, ["n_customer_rows"])


def extract_heater_cohort(
    spark: SparkSession,
    data_set: str,
    output: str,
    first_month: int = COHORT_MONTHS[0],
    last_month: int = COHORT_MONTHS[1],
) -> DataFrame:
    """Write heater customers' household readings as headerless CSV, partitioned by file month."""
    load = partial(load_table, spark, data_set)
    months = (first_month, last_month)
    cohort = filter_cohort_readings(
        load("household_readings"), load("heater_readings"), months
    )
    return write_cohort(cohort, output)


def write_cohort(
    cohort: DataFrame, output: str, compression: str | None = None
) -> DataFrame:
    """Write household readings to the ``heater_cohort`` directory and return the written rows."""
    readings = cohort.select("datetime", "id", "value", "file_month")
    options = {
        "header": False,
        "partition_by": ["file_month"],
        "compression": compression,
    }
    return write_csv(readings, f"{output}/heater_cohort", **options).drop("file_month")


def sample_dataset(
    spark: SparkSession, data_set: str, output: str, size: int = 1000, seed: int = 42
) -> DataFrame:
    """Write a random sample of customer ids and all their readings, partitioned by file month."""
    require_no_path_overlap(spark, data_set, output)
    readings = load_table(spark, data_set, "household_readings")
    sampled_ids = write_csv(
        sample_entities(readings, size, seed), f"{output}/sampled_ids.csv"
    )
    sample = semi_join_any(readings, sampled_ids)
    return write_parquet(
        sample, get_table_path(output, "household_readings"), ["file_month"]
    )


def dedupe_csv_files(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Deduplicate each monthly household CSV file and write it to a directory of the same name."""
    require_no_path_overlap(spark, source, output)
    deduplicate = partial(distinct_by_file, file="shard")
    return rewrite_shards(spark, source, output, HOUSEHOLD_FILE_SCHEMA, deduplicate)


def remove_short_series(
    spark: SparkSession, data_set: str, output: str, min_records: int = MINUTES_PER_DAY
) -> dict[str, DataFrame]:
    """Write heater and timer record counts, and their readings with short series filtered out."""
    require_no_path_overlap(spark, data_set, output)

    def filter_source(source: str) -> DataFrame:
        readings = load_table(spark, data_set, f"{source}_readings")
        counts = write_csv(
            count_records(readings), f"{output}/{source}_record_counts.csv"
        )
        filtered = drop_short_series(readings, min_records, counts)
        return write_parquet(filtered, get_table_path(output, f"{source}_readings"))

    sources = ("heater", "timer")
    return dict(
        zip(
            sources,
            run_concurrently(
                spark, *(partial(filter_source, name) for name in sources)
            ),
        )
    )


def convert_appliance_times(
    spark: SparkSession, data_set: str, output: str
) -> DataFrame:
    """Write the plug readings as CSV, converting UTC timestamp strings to epoch seconds."""
    converted = with_epoch_times(load_table(spark, data_set, "appliance_readings"))
    return write_csv(converted, f"{output}/appliance_readings_epoch.csv")
