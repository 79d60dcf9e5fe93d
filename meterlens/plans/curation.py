"""Run the curation jobs against scratch directories and return their output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.jobs import curation, household_store
from meterlens.jobs.prepare_dataset import prepare_dataset
from meterlens.jobs.publication import analyse_published, publish_dataset
from meterlens.operators.joins import labelled_union, overlap_counts
from meterlens.operators.layout import repartition_for_write
from meterlens.operators.statistics import series_extents
from meterlens.sources.dataset import load_table
from meterlens.sources.scratch import create_scratch_dir
from meterlens.sources.tables import get_table_path, write_parquet


def prepare_dataset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the raw exports for publication; count input rows and retained rows and keys."""
    return prepare_dataset(spark, data_dir, create_scratch_dir(spark, "prepared"))


def published_dataset_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and analyse the dataset, returning a per-customer summary of the three subsets."""
    scratch_dir = create_scratch_dir(spark, "published")
    publish_dataset(spark, data_dir, f"{scratch_dir}/files", compression="gzip")
    return analyse_published(spark, f"{scratch_dir}/files", f"{scratch_dir}/results")[
        "customer_summary"
    ]


def curate_meter_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every customer-meter link with its published column names and a validity flag."""
    return curation.curate_meter_links(
        spark, data_dir, create_scratch_dir(spark, "meter-links")
    )


def curate_timer_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every customer-timer link with a validity flag."""
    return curation.curate_timer_links(
        spark, data_dir, create_scratch_dir(spark, "timer-links")
    )


def customers_with_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs with household or heater readings and the customer row count for each."""
    return curation.list_consumers(
        spark, data_dir, create_scratch_dir(spark, "consumers")
    )


def subset_overlap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the water heater customers that also have household totals, and vice versa."""
    subset_names = ("heater", "household")
    return overlap_counts(
        {name: load_table(spark, data_dir, f"{name}_readings") for name in subset_names}
    )


def extract_heater_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the heater customers' household readings from the July to November 2019 files."""
    return curation.extract_heater_cohort(
        spark, data_dir, create_scratch_dir(spark, "cohort")
    )


def sample_reduced_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a random sample of 1,000 customers; return each one's row and file count and time range."""
    sample_df = curation.sample_dataset(
        spark, data_dir, create_scratch_dir(spark, "sample")
    )
    return series_extents(sample_df, F.count_distinct("file_month").alias("n_files"))


def dedupe_monthly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a working copy of the monthly household files in place and return its rows."""
    working_copy_path = f"{create_scratch_dir(spark, 'working-copy')}/readings"
    readings = load_table(spark, data_dir, "household_readings")
    write_parquet(repartition_for_write(readings), working_copy_path, ["file_month"])
    deduplicated_df = household_store.dedupe_in_place(spark, working_copy_path)
    return deduplicated_df.select("file_month", "datetime", "id", "value")


def household_delivery_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered corrections and return row count and energy per customer and month."""
    scratch_dir = create_scratch_dir(spark, "corrected")
    store_path = f"{scratch_dir}/store"
    household_store.start_corrected_store(
        spark, get_table_path(data_dir, "household_readings"), store_path
    )
    csv_lines = load_table(spark, data_dir, "household_csv_lines")
    merged_df = household_store.upsert_delivery(
        csv_lines, store_path, f"{scratch_dir}/quarantine"
    )
    return household_store.summarize_by_month(merged_df)


def drop_short_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings of heaters and timers that have at least a day's worth of records."""
    filtered_tables = curation.remove_short_series(
        spark, data_dir, create_scratch_dir(spark, "long-series")
    )
    return labelled_union(filtered_tables, "source")


def appliance_time_to_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the plug readings' UTC timestamp strings to epoch seconds, or null if unparseable."""
    return curation.convert_appliance_times(
        spark, data_dir, create_scratch_dir(spark, "plug-times")
    )
