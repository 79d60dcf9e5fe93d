"""Jobs that build and incrementally update the household Parquet store and its daily counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.constants import HOUSEHOLD_CAP_KWH
from meterlens.functions.clock import (
    epoch_to_local,
    local_date,
    local_month,
    month_label,
    month_number,
)
from meterlens.operators.curation import distinct_by_file
from meterlens.operators.deliveries import (
    is_well_formed,
    get_latest_readings,
    parse_line_fields,
    parse_lines,
    rejected_lines,
    upsert_readings,
)
from meterlens.operators.outliers import filter_by_cap
from meterlens.session import run_concurrently
from meterlens.sources.filesystem import Location, is_complete, mark_complete
from meterlens.sources.schemas import HOUSEHOLD_FILE_SCHEMA
from meterlens.sources.scratch import checkpoint
from meterlens.sources.store import PartitionedStore
from meterlens.sources.tables import read_parquet, get_table_path, write_parquet
from meterlens.sources.text_lines import add_line_numbers, read_lines, scan_with_headers

CONVERTED_READINGS_SCHEMA = (
    "file_name STRING, datetime BIGINT, ts TIMESTAMP_LTZ, local_time TIMESTAMP_NTZ, id BIGINT, "
    "value FLOAT, file_month INT"
)

# Sentinel partition value that temporarily holds headers and rejected lines during conversion.
_NO_READING = -1

# ``file_name`` is the delivery file a reading came from, or null for rows from the initial load.
CORRECTED_READINGS_SCHEMA = f"{HOUSEHOLD_FILE_SCHEMA}, file_name STRING, month INT"

DAILY_COUNTS_SCHEMA = (
    "id BIGINT, local_date DATE, n_records BIGINT, kwh DOUBLE, n_files BIGINT, "
    "last_file_month INT, month INT"
)


def convert_csv(
    spark: SparkSession, source: str, destination: str, pattern: str = "*.csv"
) -> DataFrame:
    """Convert monthly CSV files to a typed Parquet store, quarantining malformed lines.

    Writes ``household_readings`` and ``rejected_lines`` under ``destination``, unless a complete
    store already exists. The store is partitioned by the YYYYMM in each file name, falling back to
    the reading's month, and holds energy in single precision. Rejected lines include their source
    file name and path.

    The input is scanned once. Valid readings are written directly to the store, with their input
    split recorded in ``origin``. The same pass writes all other lines to a temporary partition,
    from which the rejected lines are then read and assigned line numbers.
    """
    store = get_table_path(destination, "household_readings")
    if not is_complete(spark, store):
        converted = _convert_lines(scan_with_headers(spark, source, pattern))
        written = write_parquet(converted, store, ["file_month"], mark_complete=False)
        rejects = written.filter(
            (F.col("file_month") == _NO_READING) & F.isnotnull("line_text")
        )
        columns = ("file_name", "line_no", "line_text", "origin.path")
        rejects = add_line_numbers(rejects, written).select(*columns)
        write_parquet(rejects, get_table_path(destination, "rejected_lines"))
        Location(spark, f"{store}/file_month={_NO_READING}").delete()
        mark_complete(spark, store)
    return spark.read.schema(CONVERTED_READINGS_SCHEMA).parquet(store)


def dedupe_in_place(spark: SparkSession, working_copy: str) -> DataFrame:
    """Deduplicate each ``file_month`` partition of a store in place.

    No file is replaced until all new data has been written. The old files are kept under
    ``_replaced``. Converted rows are compared regardless of their position in the source file.
    """
    store = PartitionedStore(spark, working_copy, partition="file_month")
    if store.partitions():
        store.replace(distinct_by_file(store.read().drop("origin", "line_text")))
        return store.read()
    unpartitioned = read_parquet(spark, working_copy, "household_readings")
    if not unpartitioned.isEmpty():
        raise ValueError(f"{working_copy} is not partitioned by file_month")
    return unpartitioned


def start_corrected_store(spark: SparkSession, source: str, store: str) -> None:
    """Initialize the corrected store for upserts, partitioned by local month, unless it exists."""
    corrected = PartitionedStore(spark, store, CORRECTED_READINGS_SCHEMA)
    if not corrected.partitions():
        readings = read_parquet(spark, source, "household_readings")
        null_file_name = F.lit(None).cast("string").alias("file_name")
        # Cast via string so that float 2.186 becomes double 2.186, without widening artifacts.
        is_float = dict(readings.dtypes)["value"] == "float"
        value = (
            F.col("value").cast("string").cast("double") if is_float else F.col("value")
        )
        corrected.replace(
            _with_month(readings.select("datetime", "id", value, null_file_name))
        )


def upsert_delivery(lines: DataFrame, store: str, quarantine: str) -> DataFrame:
    """Upsert delivered lines into the corrected store and return its contents.

    The latest valid line for each customer and timestamp replaces all stored rows with that key,
    unless they came from a later file. The upsert is therefore idempotent and independent of
    delivery order. Only month partitions with delivered readings are rewritten.
    """
    corrected = PartitionedStore(lines.sparkSession, store, CORRECTED_READINGS_SCHEMA)
    updates, _ = run_concurrently(
        lines.sparkSession,
        lambda: checkpoint(_with_month(get_latest_readings(parse_lines(lines)))),
        lambda: _quarantine_rejects(rejected_lines(lines), quarantine),
    )
    corrected.replace(
        upsert_readings(corrected.read(corrected.touched_by(updates)), updates)
    )
    return corrected.read()


def merge_delivered_files(
    spark: SparkSession, delivery: str, store: str, quarantine: str
) -> DataFrame:
    """Upsert a directory of new and corrected CSV readings into the corrected store."""
    return upsert_delivery(read_lines(spark, delivery), store, quarantine)


def summarize_by_month(corrected_readings: DataFrame) -> DataFrame:
    """Return the row count, delivered row count and total energy per customer and month."""
    monthly_totals = corrected_readings.groupBy("id", "month").agg(
        F.count("*").alias("n_rows"),
        F.count("file_name").alias("n_delivered"),
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("kwh"),
    )
    return monthly_totals.withColumn("month", month_label("month"))


def update_daily_counts(
    readings: DataFrame, table: str, cap: float = HOUSEHOLD_CAP_KWH
) -> DataFrame:
    """Merge unprocessed monthly files into the stored daily counts table and return it.

    The list of processed files is committed together with the counts, so no file is counted twice.
    It is also pushed down to the scan as a filter, so no file is read twice. Each file must be
    complete by the time it becomes visible.
    """
    counts_store = PartitionedStore(readings.sparkSession, table, DAILY_COUNTS_SCHEMA)
    processed_months = counts_store.progress or []
    new_readings = readings.filter(~F.col("file_month").isin(processed_months))
    per_file_counts = (
        filter_by_cap(new_readings, "value", cap)
        .groupBy("id", local_date("datetime").alias("local_date"), "file_month")
        .agg(F.count("*").alias("n_records"), F.sum("value").alias("kwh"))
        .withColumnRenamed("file_month", "last_file_month")
        .withColumns({"n_files": F.lit(1), "month": month_number("local_date")})
    )
    new_months, new_counts = run_concurrently(
        readings.sparkSession,
        lambda: [
            row.file_month
            for row in new_readings.select("file_month").distinct().collect()
        ],
        lambda: checkpoint(per_file_counts),
    )
    if new_months:
        merged = (
            counts_store.read(counts_store.touched_by(new_counts))
            .unionByName(new_counts)
            .groupBy("month", "id", "local_date")
            .agg(
                *(F.sum(name).alias(name) for name in ("n_records", "kwh", "n_files")),
                F.max("last_file_month").alias("last_file_month"),
            )
        )
        counts_store.replace(merged, progress=sorted(processed_months + new_months))
    return counts_store.read().drop("month")


def count_new_files(
    spark: SparkSession, source: str, table: str, cap: float = HOUSEHOLD_CAP_KWH
) -> DataFrame:
    """Incrementally update the stored daily counts from a store's new monthly files."""
    return update_daily_counts(spark.read.parquet(source), table, cap)


def _convert_lines(lines: DataFrame) -> DataFrame:
    """Convert raw lines to store rows, keeping the raw text only for rejected lines."""
    is_header = F.col("is_header")
    is_valid = F.col("is_valid")
    origin = F.col("origin")
    file_name_month = F.regexp_substr("file_name", F.lit("[0-9]{6}")).cast("int")
    month = F.coalesce(file_name_month, local_month("datetime"))
    valid_epoch = F.when(is_valid, F.col("datetime"))
    needs_position = F.col("opens_split") | ~is_valid
    return lines.select(
        "*", is_well_formed().alias("is_valid"), *parse_line_fields()
    ).select(
        "file_name",
        "datetime",
        F.timestamp_seconds(valid_epoch).alias("ts"),
        epoch_to_local(valid_epoch).alias("local_time"),
        "id",
        F.col("value").cast("float"),
        F.when(is_valid & ~is_header, month).otherwise(_NO_READING).alias("file_month"),
        F.when(~is_valid & ~is_header, F.col("line_text")).alias("line_text"),
        origin.withField("position", F.when(needs_position, origin.position)).alias(
            "origin"
        ),
    )


def _quarantine_rejects(rejects: DataFrame, path: str) -> None:
    """Append rejected lines to the quarantine table, skipping any that are already there."""
    if Location(rejects.sparkSession, path).exists():
        rejects = rejects.subtract(
            read_parquet(rejects.sparkSession, path, "household_csv_lines")
        )
    rejects.write.parquet(path, mode="append", compression="snappy")


def _with_month(readings: DataFrame) -> DataFrame:
    return readings.withColumn("month", local_month("datetime"))
