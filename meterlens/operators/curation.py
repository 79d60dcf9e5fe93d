"""Clean raw exports by filtering to known household customers and removing duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlens.constants import (
    COHORT_MONTHS,
    DAY,
    HOUSEHOLD_POWER_LIMIT_W,
    MINUTES_PER_DAY,
    QUARTER_HOUR,
)
from meterlens.functions.clock import floor_to, count_intervals
from meterlens.functions.parsing import normalize_id
from meterlens.operators.joins import (
    MAX_HOT_KEYS,
    join_lookup,
    semi_join_any,
    build_membership_flags,
)
from meterlens.operators.layout import repartition_by_keys, repartition_by_file_size
from meterlens.operators.steps import aggregate_by_step
from meterlens.sources.scratch import checkpoint
from meterlens.sources.tables import write_scratch_table

PUBLISHED_CUSTOMER_COLUMNS = (
    "customer_id",
    "tension",
    "tariff",
    "power",
    "department",
    "section",
    "segment",
    "zone",
)

# Status values for a customer-device link.
STATUS_KEPT = "kept"
STATUS_UNKNOWN_CUSTOMER = "unknown_customer"
STATUS_NO_CONSUMPTION = "no_consumption"

# Fraction of rows sampled to plan a shuffle. It affects partitioning only, never the result.
_SAMPLE_FRACTION = 0.002


def clean_customers(
    raw_customers: DataFrame, limit: float = HOUSEHOLD_POWER_LIMIT_W
) -> DataFrame:
    """Select the published columns for households, including customers with null power."""
    is_household = F.col("power").isNull() | (F.col("power") < limit)
    return raw_customers.filter(is_household).select(*PUBLISHED_CUSTOMER_COLUMNS)


def customers_with_readings(customers: DataFrame, *readings: DataFrame) -> DataFrame:
    """Keep customers whose id appears in any of the readings tables."""
    ids = (table.select(F.col("id").alias("customer_id")) for table in readings)
    return semi_join_any(customers, *ids, key="customer_id")


def normalise_meter_links(raw_links: DataFrame) -> DataFrame:
    """``(customer_id, meter_id)``, with the customer as a number and null where it is none."""
    return raw_links.select(
        normalize_id("cliente").alias("customer_id"), F.col("medidor").alias("meter_id")
    )


def classify_links(
    links: DataFrame, key: str, customers: DataFrame, readings: DataFrame
) -> DataFrame:
    """Add ``status``, indicating whether the customer in column ``key`` exists and has readings."""
    membership = build_membership_flags(
        {
            "customers": customers.select(F.col("customer_id").alias(key)),
            "readings": readings.select(F.col("id").alias(key)),
        },
        key,
    ).filter("in_customers")
    status = (
        F.when(F.col("in_customers").isNull(), STATUS_UNKNOWN_CUSTOMER)
        .when(F.col("in_readings"), STATUS_KEPT)
        .otherwise(STATUS_NO_CONSUMPTION)
    )
    return join_lookup(links, membership, key, "left").select(
        *links.columns, status.alias("status")
    )


def filter_cohort_readings(
    readings: DataFrame, cohort: DataFrame, months: tuple[int, int] = COHORT_MONTHS
) -> DataFrame:
    """Keep readings for the ids in ``cohort`` with ``file_month`` in the ``months`` range."""
    return semi_join_any(readings.filter(F.col("file_month").between(*months)), cohort)


def count_records(readings: DataFrame, key: str = "id") -> DataFrame:
    """Return the total row count of each series as ``(key, n_records)``."""
    return readings.groupBy(key).agg(F.count("*").alias("n_records"))


def drop_short_series(
    readings: DataFrame,
    min_records: int = MINUTES_PER_DAY,
    counts: DataFrame | None = None,
    key: str = "id",
) -> DataFrame:
    """Drop series with too few rows. Pass ``counts`` to reuse a :func:`count_records` result."""
    counts = count_records(readings, key) if counts is None else counts
    valid_keys = counts.filter(F.col("n_records") >= min_records).select(key)
    return join_lookup(readings, valid_keys, key, "left_semi").select(*readings.columns)


def distinct_by_file(readings: DataFrame, file: str = "file_month") -> DataFrame:
    """Deduplicate rows in a single shuffle that also prepares them for a partitioned write.

    Each monthly file gets a number of partitions based on its size, so the write produces about
    one part file per task instead of one per task and month. A sample is used to estimate sizes
    and find heavily duplicated rows, whose copies are dropped before the shuffle to avoid skew.
    """
    row = F.struct(*readings.columns)
    sample = checkpoint(
        readings.sample(_SAMPLE_FRACTION, seed=0).groupBy(row.alias("row")).count()
    )
    sizes = dict(
        sample.groupBy(f"row.{file}").agg(F.sum("count") / _SAMPLE_FRACTION).collect()
    )
    hot_rows = (
        sample.filter("count > 2").orderBy(F.desc("count"), "row").limit(MAX_HOT_KEYS)
    )

    other_rows = readings.join(
        F.broadcast(hot_rows), row == hot_rows["row"], "left_anti"
    )
    partitioned = repartition_by_file_size(
        other_rows.union(hot_rows.select("row.*")), file, sizes, F.xxhash64(row)
    )
    return partitioned.distinct().drop("part")


def distinct_long_series(
    readings: DataFrame, min_records: int = MINUTES_PER_DAY
) -> DataFrame:
    """Deduplicate readings, then drop series with fewer than ``min_records`` rows.

    Rows are shuffled once, by series and week. Counting and filtering read from a scratch table.
    """
    with_week = readings.withColumn("week", count_intervals("datetime", 7 * DAY))
    deduplicated = (
        repartition_by_keys(with_week.filter(F.col("id").isNotNull()), "id", "week")
        .distinct()
        .drop("week")
    )
    return drop_short_series(write_scratch_table(deduplicated, "distinct"), min_records)


def find_conflicting_readings(readings: DataFrame) -> DataFrame:
    """Find timestamps where a customer has conflicting values, with row, value and file counts.

    A min/max comparison finds candidate 15-minute slots; only their rows are checked in detail.
    """
    slot_flags = aggregate_by_step(
        readings, ["value"], QUARTER_HOUR, lambda kwh: F.min(kwh) < F.max(kwh)
    )
    candidate_slots = slot_flags.filter("value").select(
        "id", F.col("datetime").alias("slot")
    )
    with_slot = readings.withColumn("slot", floor_to("datetime", QUARTER_HOUR))
    return (
        join_lookup(with_slot, candidate_slots, ["id", "slot"], "left_semi")
        .groupBy("id", "datetime", "value", "file_month")
        .count()
        .groupBy("id", "datetime")
        .agg(
            F.sum("count").alias("n_rows"),
            F.count_distinct("value").alias("n_values"),
            F.min("value").alias("min_kwh"),
            F.max("value").alias("max_kwh"),
            F.count_distinct("file_month").alias("n_files"),
        )
        .filter(F.col("n_values") > 1)
    )
