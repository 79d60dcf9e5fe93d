"""Streaming ingestion of household deliveries into a validated, deduplicated table."""

from pyspark.sql import DataFrame, SparkSession

from meterlens.functions.clock import local_date
from meterlens.operators.deliveries import parse_lines, rejected_lines
from meterlens.operators.joins import join_lookup
from meterlens.session import run_concurrently
from meterlens.sources.filesystem import escape_glob
from meterlens.sources.schemas import HOUSEHOLD_FILE_SCHEMA
from meterlens.sources.tables import get_table_path, write_parquet
from meterlens.sources.text_lines import read_lines
from meterlens.streaming.base import (
    MAX_FILES_PER_BATCH,
    PersistedStream,
    build_file_stream_reader,
)

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)


class HouseholdIngest(PersistedStream):
    """Appends new, valid readings from CSV deliveries and quarantines invalid lines.

    Replaying a batch is idempotent: its readings are deduplicated against the table, and its
    quarantine directory is overwritten.
    """

    inputs = ("household_csv_lines",)
    table = "readings"
    schema = HOUSEHOLD_FILE_SCHEMA

    def select(self, lines: DataFrame) -> DataFrame:
        return lines

    def process(self, batch: DataFrame, batch_id: int) -> None:
        quarantine_path = (
            f"{get_table_path(self.output, 'rejected_lines')}/batch={batch_id}"
        )
        run_concurrently(
            self.spark,
            lambda: write_parquet(rejected_lines(batch), quarantine_path),
            lambda: self._append(parse_lines(batch)),
        )

    def result(self) -> DataFrame:
        return self.store.read().drop("period")

    def _append(self, readings: DataFrame) -> None:
        period = self.period_of(local_date("datetime")).alias("period")
        new_df = readings.select("datetime", "id", "value", period).distinct()
        if self.store.partitions():
            # Only stored rows with a matching key can be duplicates, so compare against just those.
            join_keys = ["datetime", "id"]
            stored_df = self.store.read(self.touched_by(readings))
            matched_df = join_lookup(
                stored_df, new_df.select(*join_keys).distinct(), join_keys, "left_semi"
            )
            new_df = new_df.subtract(matched_df.select(*new_df.columns))
        self.store.append(new_df)


class CsvFileIngest(HouseholdIngest):
    """A :class:`HouseholdIngest` that streams file paths instead of lines.

    Lines cannot be numbered in a streaming query, so each micro-batch loads its own bounded set of
    files with a batch read.
    """

    def select(self, files: DataFrame) -> DataFrame:
        return files.select("path")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if paths := [escape_glob(row.path) for row in batch.collect()]:
            super().process(read_lines(self.spark, paths), batch_id)


def ingest_csv_files(
    spark: SparkSession,
    deliveries: str,
    output: str,
    every: str | None = None,
    period: str = "month",
    max_files: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Ingest new, valid readings from the CSV files that arrive in a directory."""
    reader = build_file_stream_reader(spark, _BINARY_FILE_SCHEMA, max_files).format(
        "binaryFile"
    )
    files = reader.load(deliveries, pathGlobFilter="*.csv")
    stream = CsvFileIngest(spark, output, period=period)
    stream.start(files, every=every).awaitTermination()
    return stream.result()
