"""CSV readers and writers. A path may be a file, a glob or a directory of Spark part files."""

import csv
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Escape quotes by doubling them, as in RFC 4180, and preserve leading and trailing whitespace.
_CSV_DIALECT_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Compressed files are not splittable, so keep them small. Higher levels gain little on numbers.
_COMPRESSED_WRITE_OPTIONS = {
    "maxRecordsPerFile": 2_000_000,
    "zlib.compress.level": "FOUR",
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    header: bool = True,
    free_text: bool = False,
    line_sep: str | None = None,
) -> DataFrame:
    """Read CSV files into one DataFrame. Malformed fields and NaN become null.

    With a schema, columns are matched by position and the header is skipped without validation.
    Without one, names come from the header and types are inferred in an extra pass. ``free_text``
    allows line breaks in quoted fields, but makes files non-splittable. ``line_sep`` is
    auto-detected by default. A leading byte order mark (BOM) is ignored.
    """
    reader = spark.read.options(
        **_CSV_DIALECT_OPTIONS, header=header, multiLine=free_text
    )
    reader = reader.schema(schema) if schema else reader.option("inferSchema", True)
    # Use a null marker that never occurs in the data so quoted empty fields stay empty strings.
    df = reader.csv(path, nullValue="\0", lineSep=line_sep)
    return df.withColumns(
        {
            name: F.nanvl(df[name], F.lit(None).cast(dtype))
            for name, dtype in _get_float_columns(df)
        }
    )


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the lowercased column names from one file's header, then any partition columns."""
    lines_df = spark.read.text(path)
    first_row = lines_df.filter("value <> ''").head()
    header = next(csv.reader([first_row.value.lstrip("\ufeff")])) if first_row else []
    return [name.strip().lower() for name in header] + lines_df.columns[1:]


def align_schema_to_header(header: Sequence[str], schema: str) -> str:
    """Reorder the schema to match the header, typing extra columns as strings.

    The schema is returned unchanged if any of its columns is missing or duplicated in the header.
    """
    dtypes = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    if any(header.count(name) != 1 for name in dtypes):
        return schema
    return ", ".join(
        f"`{name}` {dtypes[name]}" if name in dtypes else f"_{position} STRING"
        for position, name in enumerate(header)
    )


def write_csv(
    df: DataFrame,
    path: str,
    header: bool = True,
    decimals: int | None = None,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> DataFrame:
    """Overwrite ``path`` with CSV part files and return the data read back from them.

    ``decimals`` sets the number of decimal places in floating-point columns. ``compression`` is a
    codec such as ``gzip``, which readers detect from the file extension.
    """
    schema = ", ".join(f"`{name}` {dtype}" for name, dtype in df.dtypes)
    has_string_cols = any(dtype == "string" for _, dtype in df.dtypes)
    if decimals is not None:
        decimal_type = f"decimal(38, {decimals})"
        df = df.withColumns(
            {
                name: F.bround(name, decimals).try_cast(decimal_type)
                for name, _ in _get_float_columns(df)
            }
        )
    writer = df.write.mode("overwrite").options(
        **_CSV_DIALECT_OPTIONS, partitionOverwriteMode="static"
    )
    if compression:
        writer = writer.options(**_COMPRESSED_WRITE_OPTIONS, compression=compression)
    writer.partitionBy(*partition_by).csv(path, header=header, lineSep="\n")
    return read_csv(
        df.sparkSession, path, schema, header, has_string_cols, "\n"
    ).select(*df.columns)


def rewrite_shards(
    spark: SparkSession,
    source_path: str,
    output_path: str,
    schema: str,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Filter or deduplicate CSV files as one DataFrame and write one partition per input file.

    ``transform`` receives each row's source file name in the ``shard`` column and must preserve it.
    """
    shards_df = read_csv(spark, source_path, schema).withColumn(
        "shard", F.col("_metadata.file_name")
    )
    return write_csv(transform(shards_df), output_path, partition_by=["shard"])


def _get_float_columns(df: DataFrame) -> list[tuple[str, str]]:
    return [(name, dtype) for name, dtype in df.dtypes if dtype in ("double", "float")]
