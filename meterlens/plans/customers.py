"""Consumption by customer, contracted power, tariff and area."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.constants import HOUSEHOLD_CAP_KWH, HOUSEHOLD_OUTLIER_THRESHOLD_KWH
from meterlens.jobs.curation import clean_customer_file
from meterlens.jobs.maps import map_heater_customers
from meterlens.operators import areas, customers
from meterlens.operators.completeness import reporting_availability
from meterlens.operators.curation import (
    clean_customers,
    customers_with_readings,
    normalise_meter_links,
)
from meterlens.operators.devices import group_customers_by_shared_devices
from meterlens.operators.outages import detect_outages
from meterlens.operators.outliers import filter_by_cap, positive_quantile
from meterlens.session import run_concurrently
from meterlens.sources.dataset import load_table
from meterlens.sources.scratch import create_scratch_dir
from meterlens.sources.tables import get_table_path


def customer_monthly_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly energy per customer, before and after trimming outliers."""
    readings = _readings(spark, data_dir)
    return customers.monthly_consumption(readings, positive_quantile(readings, "value"))


def monthly_mean_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean monthly energy per customer for the capital, other departments and overall."""
    monthly_totals = customer_monthly_consumption(spark, data_dir)
    customers_df = clean_customers(_load_customer_export(spark, data_dir))
    return customers.monthly_mean_by_area(monthly_totals, "trimmed_kwh", customers_df)


def over_contracted_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return household readings that exceed the customer's contracted power."""
    readings = _readings(spark, data_dir)
    readings_with_contract, outlier_bound = run_concurrently(
        spark,
        lambda: customers.with_contracted_power(
            readings, _load_customer_export(spark, data_dir)
        ),
        lambda: positive_quantile(readings, "value"),
    )
    return customers.filter_over_contract(readings_with_contract, outlier_bound)


def contract_power_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each customer's mean and peak demand with their contracted power."""
    utilisation = customers.power_utilisation(
        _readings(spark, data_dir), _load_customer_export(spark, data_dir)
    )
    return utilisation.withColumnRenamed("near_peak_w", "p99_w")


def tariff_load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly weekday and weekend load profiles per tariff."""
    capped_readings = filter_by_cap(
        _readings(spark, data_dir), "value", HOUSEHOLD_CAP_KWH
    )
    return customers.tariff_profiles(
        capped_readings, _load_customer_export(spark, data_dir)
    )


def department_peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak demand, peak time and load factor per department and month."""
    capped_readings = filter_by_cap(
        _readings(spark, data_dir), "value", HOUSEHOLD_OUTLIER_THRESHOLD_KWH
    )
    return customers.peak_demand(
        capped_readings, _load_customer_export(spark, data_dir)
    )


def department_reporting_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data availability and the number of non-reporting meters per department and day."""
    non_null_readings = _readings(spark, data_dir).filter(F.col("value").isNotNull())
    departments = customers.primary_departments(_load_customer_export(spark, data_dir))
    return reporting_availability(non_null_readings, departments, ["department"])


def area_outage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages: periods when most of a department's meters stop reporting at once."""
    non_null_readings = _readings(spark, data_dir).filter(F.col("value").isNotNull())
    departments = customers.primary_departments(_load_customer_export(spark, data_dir))
    return detect_outages(non_null_readings, departments, "department")


def customers_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count water heater customers per department, census section and segment."""
    heater_readings = load_table(spark, data_dir, "heater_readings")
    heater_customers = customers_with_readings(
        clean_customers(_load_customer_export(spark, data_dir)), heater_readings
    )
    sections = load_table(spark, data_dir, "census_sections")
    counts = areas.with_department_names(
        areas.count_customers_by_area(heater_customers), sections
    )
    return counts.select(
        "area_level", *areas.AREA_LEVELS, "department_name", "n_customers"
    )


def heater_customer_map_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the map job and return heater customer counts and label points per capital section."""
    scratch_dir = create_scratch_dir(spark, "heater-map")
    clean_customer_file(spark, data_dir, scratch_dir)
    tables = map_heater_customers(
        spark,
        f"{scratch_dir}/customers.csv",
        get_table_path(data_dir, "heater_readings"),
        get_table_path(data_dir, "census_sections"),
        scratch_dir,
    )
    return tables["section_map"].drop("rings")


def section_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area and centroid of each census section polygon."""
    sections = load_table(spark, data_dir, "census_sections")
    return areas.with_centroids(sections).drop("nombdepto", "rings")


def heater_voltage_by_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise supply quality per census section from water heater voltage readings."""
    heater_readings = load_table(spark, data_dir, "heater_readings")
    return areas.voltage_by_section(
        heater_readings, _load_customer_export(spark, data_dir)
    )


def customer_device_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer ids into connected components linked by shared meters or timers."""
    meter_links = normalise_meter_links(load_table(spark, data_dir, "meter_links"))
    return group_customers_by_shared_devices(
        meter_links, load_table(spark, data_dir, "timer_links")
    )


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "household_readings")


def _load_customer_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "customer_export")
