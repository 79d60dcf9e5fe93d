"""Parquet I/O. A dataset is a directory with one ``NAME.parquet`` file or directory per table."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.session import run_concurrently
from meterlens.sources.schemas import TABLE_SCHEMAS
from meterlens.sources.scratch import create_scratch_dir

# Stored types vary: converted energy values are single precision, and published plug timestamps
# are epoch seconds.
_NATIVE_TYPE_TABLES = ("household_readings", "appliance_readings")


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table within a dataset."""
    return f"{data_dir}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the declared columns of the named table.

    Most tables use their declared schema, which avoids inferring it from Parquet footers. Tables
    whose stored types vary keep the types found in their files.
    """
    declared_df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
    if name in _NATIVE_TYPE_TABLES and declared_df.inputFiles():
        inferred_df = spark.read.parquet(path)
        missing = [
            field
            for field in declared_df.schema
            if field.name not in inferred_df.columns
        ]
        null_columns = {
            field.name: F.lit(None).cast(field.dataType) for field in missing
        }
        return inferred_df.withColumns(null_columns).select(declared_df.columns)
    return declared_df


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mark_complete: bool = True,
    compression: str = "snappy",
) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet and return a DataFrame that reads it back."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", mark_complete)
    writer.parquet(
        path, partitionBy=list(partition_by) or None, compression=compression
    )
    written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return written_df.select(*df.columns) if partition_by else written_df


def write_tables(
    tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write tables concurrently to ``output_dir/NAME.parquet`` and return the written tables."""
    spark = next(iter(tables.values())).sparkSession
    writes = [
        partial(write_parquet, df, get_table_path(output_dir, name))
        for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, *writes)))


def write_scratch_table(df: DataFrame, purpose: str) -> DataFrame:
    """Materialise ``df`` as Parquet in the shared directory for cheap columnar scans later."""
    return write_parquet(df, f"{create_scratch_dir(df.sparkSession, purpose)}/table")
