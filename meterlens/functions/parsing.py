"""Strict parsers for string fields. Malformed input returns null instead of failing the job."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlens.functions import ColumnOrName, as_column

_UTC_TIMESTAMP_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z\z"
)
_ID_PATTERN = r"\A *+[0-9]{1,18} *+\z"


def iso_to_epoch(text: ColumnOrName) -> Column:
    """Parse a valid timestamp in the exact format ``YYYY-MM-DD HH:MM:SSZ`` to epoch seconds."""
    text = as_column(text)
    return F.when(
        text.rlike(_UTC_TIMESTAMP_PATTERN), F.unix_seconds(text.try_cast("timestamp"))
    )


def normalize_id(text: ColumnOrName) -> Column:
    """Parse an id of 1 to 18 digits as a ``BIGINT``, e.g. ``' 007'`` becomes 7."""
    text = as_column(text)
    return F.when(text.rlike(_ID_PATTERN), F.trim(text).try_cast("bigint"))


def normalize_label(text: ColumnOrName) -> Column:
    """Trim and lowercase a category label, returning null if the result is empty."""
    return F.nullif(F.lower(F.trim(text)), F.lit(""))


def recode_labels(text: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Replace labels according to ``mapping``, leaving unmapped labels unchanged."""
    recoded = as_column(text)
    for old, new in mapping.items():
        recoded = F.when(as_column(text) == old, new).otherwise(recoded)
    return recoded
