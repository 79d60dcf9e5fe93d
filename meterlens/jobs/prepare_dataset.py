"""Build a consistent, publishable data set from the raw exports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.jobs.curation import write_cohort, write_links
from meterlens.operators.appliances import readable
from meterlens.operators.curation import (
    STATUS_KEPT,
    classify_links,
    clean_customers,
    customers_with_readings,
    distinct_by_file,
    distinct_long_series,
    filter_cohort_readings,
    count_records,
    normalise_meter_links,
)
from meterlens.operators.joins import labelled_union, union_all
from meterlens.session import run_concurrently
from meterlens.sources.csv_files import write_csv
from meterlens.sources.dataset import load_table
from meterlens.sources.filesystem import require_no_path_overlap
from meterlens.sources.scratch import checkpoint
from meterlens.sources.tables import get_table_path, write_parquet

# Key column of each raw table. Its distinct count is reported after curation.
KEY_COLUMNS = {
    "household_readings": "id",
    "heater_readings": "id",
    "timer_readings": "id",
    "appliance_readings": "meter_id",
    "customer_export": "customer_id",
    "meter_links": "meter_id",
    "timer_links": "id_nodo",
}


def prepare_dataset(spark: SparkSession, raw: str, output: str) -> DataFrame:
    """Curate all raw exports into one data set and reconcile their row counts.

    Readings are written as Parquet after removing duplicates, short series and unparseable
    timestamps. Customers and links are filtered to those with curated readings and written as CSV,
    with rejected links written separately. The appliances table and the heater cohort extracts are
    included so that the analysis and validation jobs need no other input. Returns the
    ``row_account`` table: input rows, retained rows and retained keys for each export.
    """
    require_no_path_overlap(spark, raw, output)
    exports = {name: load_table(spark, raw, name) for name in KEY_COLUMNS}
    reading_counts = _write_readings(exports, output)

    def write_cohort_extracts() -> None:
        household_readings = load_table(spark, output, "household_readings")
        write_cohort(
            filter_cohort_readings(
                household_readings, reading_counts["heater_readings"]
            ),
            output,
        )

    customer_and_link_counts, *_ = run_concurrently(
        spark,
        lambda: _write_customers_and_links(exports, reading_counts, output),
        lambda: write_csv(
            load_table(spark, raw, "appliances"), f"{output}/appliances.csv"
        ),
        write_cohort_extracts,
    )
    return write_parquet(
        _reconcile_row_counts(exports, reading_counts | customer_and_link_counts),
        get_table_path(output, "row_account"),
    )


def _write_readings(exports: dict[str, DataFrame], output: str) -> dict[str, DataFrame]:
    """Curate and write the four readings tables, and return their row counts per key."""
    transforms = {
        "household_readings": distinct_by_file,
        "heater_readings": distinct_long_series,
        "timer_readings": distinct_long_series,
        "appliance_readings": readable,
    }

    def write_table(name: str) -> DataFrame:
        curated_df = transforms[name](exports[name])
        partition_cols = ["file_month"] if "file_month" in curated_df.columns else []
        written_df = write_parquet(
            curated_df, get_table_path(output, name), partition_cols
        )
        return checkpoint(count_records(written_df, KEY_COLUMNS[name]))

    spark = exports["household_readings"].sparkSession
    return dict(
        zip(
            transforms,
            run_concurrently(
                spark, *(partial(write_table, name) for name in transforms)
            ),
        )
    )


def _write_customers_and_links(
    exports: dict[str, DataFrame], series: dict[str, DataFrame], output: str
) -> dict[str, DataFrame]:
    """Write the customers and links of the curated series, and return their row counts per key."""
    households = series["household_readings"]
    heaters = series["heater_readings"]
    customers = clean_customers(exports["customer_export"])

    def write_customers() -> DataFrame:
        matched_customers = customers_with_readings(customers, households, heaters)
        return write_csv(matched_customers, f"{output}/customers.csv")

    def write_link_table(
        name: str, links: DataFrame, key: str, readings: DataFrame
    ) -> DataFrame:
        return write_links(
            classify_links(links, key, customers, readings), output, name
        )[STATUS_KEPT]

    meter_links = normalise_meter_links(exports["meter_links"])
    writers = {
        "customer_export": write_customers,
        "meter_links": lambda: write_link_table(
            "meter_links", meter_links, "customer_id", households
        ),
        "timer_links": lambda: write_link_table(
            "timer_links", exports["timer_links"], "id", heaters
        ),
    }
    written_dfs = run_concurrently(customers.sparkSession, *writers.values())
    return {
        name: count_records(df, KEY_COLUMNS[name])
        for name, df in zip(writers, written_dfs)
    }


def _reconcile_row_counts(
    exports: dict[str, DataFrame], counts_per_key: dict[str, DataFrame]
) -> DataFrame:
    input_counts = {
        name: df.agg(F.count("*").alias("rows_in")) for name, df in exports.items()
    }
    output_counts = {
        name: counts.select(
            "n_records", F.col(KEY_COLUMNS[name]).isNotNull().alias("is_key")
        )
        for name, counts in counts_per_key.items()
    }
    return (
        union_all(
            labelled_union(tables, "table_name")
            for tables in (input_counts, output_counts)
        )
        .groupBy("table_name")
        .agg(
            F.sum("rows_in").alias("rows_in"),
            F.coalesce(F.sum("n_records"), F.lit(0)).alias("rows_kept"),
            F.count_if("is_key").alias("keys_kept"),
        )
    )
