"""Read text files as numbered lines, for deliveries that are too malformed for the CSV reader.

Large files are split across tasks, so a scan only knows a line's position within its split. Line
numbers are derived from the line counts of the preceding splits, without shuffling the text.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlens.operators.joins import join_lookup


def scan_lines(
    spark: SparkSession, source: str | list[str], pattern: str = "*.csv"
) -> DataFrame:
    """Read text files as ``(file_name, line_text, origin)``, including blank lines.

    Directories are searched recursively. ``origin`` is a struct of the file's ``path``, the byte
    offset of the ``split``, and a ``position`` that increases consecutively within the split.
    """
    path = F.col("_metadata.file_path")
    origin = F.struct(
        path.alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("position"),
    )
    return spark.read.text(
        source, pathGlobFilter=pattern, recursiveFileLookup=True
    ).select(
        _decode_file_name(F.col("_metadata.file_name")).alias("file_name"),
        F.col("value").alias("line_text"),
        origin.alias("origin"),
    )


def scan_with_headers(
    spark: SparkSession, source: str, pattern: str = "*.csv"
) -> DataFrame:
    """Run :func:`scan_lines` and add ``opens_split`` and ``is_header`` flags in the same scan.

    Uses a separate session configured to read at most one split per task, so that a task's first
    line is also the first line of a split.
    """
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            session.conf.set(name, value)
    split_size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    session.conf.set("spark.sql.files.openCostInBytes", split_size)
    session.conf.unset("spark.sql.files.maxPartitionNum")
    # The upper bits of a position hold the partition ID; the lower 33 bits hold the row index.
    is_split_start = F.col("origin.position") % 2**33 == 0
    flags = {
        "opens_split": is_split_start,
        "is_header": is_split_start & (F.col("origin.split") == 0),
    }
    return scan_lines(session, source, pattern).withColumns(flags)


def add_line_numbers(lines: DataFrame, all_lines: DataFrame) -> DataFrame:
    """Add a 1-based, per-file ``line_no`` to ``lines``, a subset of the scan ``all_lines``."""
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("path").orderBy("split")
    )
    split_stats = (
        all_lines.groupBy("origin.path", "origin.split")
        .agg(
            F.min("origin.position").alias("first_position"),
            F.count("*").alias("n_lines"),
        )
        .withColumn("lines_before", cumulative_lines - F.col("n_lines"))
    )
    split_line_no = F.col("origin.position") - F.col("first_position") + 1
    line_no = F.when(
        split_line_no.between(1, F.col("n_lines")),
        F.col("lines_before") + split_line_no,
    ).otherwise(
        F.raise_error(
            "the files were split differently in two scans; run the job again"
        )
    )
    keyed_lines = lines.select("*", "origin.path", "origin.split")
    joined_df = join_lookup(keyed_lines, split_stats, ["path", "split"], "left")
    return joined_df.select(*lines.columns, line_no.alias("line_no"))


def read_lines(
    spark: SparkSession, source: str | list[str], pattern: str = "*.csv"
) -> DataFrame:
    """Read text files as ``(file_name, line_no, line_text)``.

    Counting the lines in each split requires an extra scan.
    """
    lines = scan_lines(spark, source, pattern)
    return add_line_numbers(lines, lines).select("file_name", "line_no", "line_text")


def _decode_file_name(encoded: Column) -> Column:
    """Percent-decode a file name from a URI, treating ``+`` as a literal rather than a space."""
    decoded = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    return F.when(encoded.contains("%"), decoded).otherwise(encoded)
