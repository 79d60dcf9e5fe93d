"""Parse and upsert household readings delivered as ``(file_name, line_no, line_text)`` rows.

Line 1 of each file is the header. Every other line is either parsed as a reading or rejected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlens.operators.joins import Lookup

# Line schema in field order: (name, data type, validation regex).
FIELDS = (
    ("datetime", "bigint", "[0-9]{1,10}"),
    ("id", "bigint", "[0-9]{1,18}"),
    ("value", "double", r"(?:-?[0-9]++(?:\.[0-9]++)?|NaN)?"),
)
_LINE_PATTERN = r"\A{}\z".format(
    ",".join(f" *+{pattern} *+" for _, _, pattern in FIELDS)
)


def is_well_formed() -> Column:
    """Return whether ``line_text`` matches the expected reading format."""
    return F.coalesce(F.col("line_text").rlike(_LINE_PATTERN), F.lit(False))


def parse_line_fields() -> list[Column]:
    """Parse ``datetime``, ``id`` and ``value`` from a well-formed ``line_text``.

    Empty and NaN values become null.
    """
    tokens = F.split("line_text", ",")
    return [
        F.nullif(F.trim(F.get(tokens, position)), F.lit("NaN"))
        .try_cast(data_type)
        .alias(name)
        for position, (name, data_type, _) in enumerate(FIELDS)
    ]


def parse_lines(lines: DataFrame) -> DataFrame:
    """``(file_name, line_no, datetime, id, value)`` of the valid lines."""
    valid_lines = lines.filter(_is_data_line() & is_well_formed())
    return valid_lines.select("file_name", "line_no", *parse_line_fields())


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return malformed lines unchanged, excluding headers."""
    return lines.filter(_is_data_line() & ~is_well_formed())


def get_latest_readings(parsed: DataFrame) -> DataFrame:
    """Return the latest reading per customer and timestamp, by file name and then line number."""
    latest = F.max(F.struct("file_name", "line_no", "value")).alias("latest")
    deduplicated = parsed.groupBy("datetime", "id").agg(latest)
    return deduplicated.select("datetime", "id", "latest.value", "latest.file_name")


def upsert_readings(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``existing``, replacing all rows with the same id and timestamp.

    Existing rows from a later file are retained, so the merge is idempotent and independent of
    delivery order.
    """
    keys = ["id", "datetime"]
    incoming = Lookup.of(
        updates.select(*keys, F.col("file_name").alias("new_file")), keys
    )
    is_newer = F.col("file_name") > F.col("new_file")
    retained = incoming.join(existing, "left").filter(
        F.col("new_file").isNull() | is_newer
    )
    newer_existing = incoming.join(
        existing.filter(F.col("file_name").isNotNull())
    ).filter(is_newer)
    return retained.drop("new_file").unionByName(
        updates.join(newer_existing, keys, "left_anti")
    )


def _is_data_line() -> Column:
    return F.col("line_no") > 1
