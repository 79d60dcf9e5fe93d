"""Select rows and series by date, position, rank or random sampling."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlens.constants import HOUR, TIME_ZONE
from meterlens.functions import ColumnOrName
from meterlens.functions.clock import calendar_parts, day_start, floor_to
from meterlens.operators.joins import distinct_keys, join_lookup, semi_join_any

# Width of the time buckets used to prune rows before an excerpt is sorted.
_EXCERPT_BUCKET_SECONDS = 6 * HOUR
_EXCERPT_SALT_BUCKETS = 1024


def slice_series(
    readings: DataFrame,
    ids: DataFrame | Sequence | None = None,
    year: int | None = None,
    month: int | None = None,
    day: int | None = None,
    key: str = "id",
    tz: str = TIME_ZONE,
) -> DataFrame:
    """Filter readings by series ID and any combination of local year, month and day.

    A month without a year matches every year. When a year is given, a timestamp range predicate is
    also pushed down to the scan.
    """
    if year is not None:
        start_date = F.lit(date(year, month or 1, 1))
        end_date = F.add_months(start_date, 1 if month else 12)
        readings = readings.filter(
            (F.col("datetime") >= day_start(start_date, tz))
            & (F.col("datetime") < day_start(end_date, tz))
        )
    date_parts = calendar_parts("datetime", tz)
    for name, value in (("month", month), ("day", day)):
        if value is not None:
            readings = readings.filter(date_parts[name] == value)
    if isinstance(ids, DataFrame):
        return semi_join_any(readings, ids, key=key)
    return readings if ids is None else readings.filter(F.col(key).isin(*ids))


def series_excerpt(
    readings: DataFrame, n: int, offset: int = 0, key: str = "id"
) -> DataFrame:
    """Return rows ``offset + 1`` to ``offset + n`` of every series, numbered in ``place``.

    Rows are ordered by time and then by the remaining columns, nulls last. Row counts per time
    bucket give a cutoff for each series, so later rows are never shuffled. A single bucket can
    still be skewed, so rows are first ranked within salted partitions.
    """
    max_row_number = offset + n
    bucket_counts = readings.groupBy(
        key, floor_to("datetime", _EXCERPT_BUCKET_SECONDS).alias("start")
    ).count()
    rows_before = F.sum("count").over(Window.partitionBy(key).orderBy("start")) - F.col(
        "count"
    )
    cutoffs = (
        bucket_counts.withColumn("rows_before", rows_before)
        .filter(F.col("rows_before") < max_row_number)
        .groupBy(key)
        .agg((F.max("start") + _EXCERPT_BUCKET_SECONDS).alias("end"))
    )
    other_cols = [name for name in readings.columns if name not in (key, "datetime")]
    order = [F.asc_nulls_last(name) for name in ("datetime", *other_cols)]
    candidates = (
        join_lookup(readings, cutoffs, key)
        .filter(F.col("datetime") < F.col("end"))
        .withColumn("salt", F.spark_partition_id() % _EXCERPT_SALT_BUCKETS)
    )
    for partition_cols in ([key, "salt"], [key]):
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        candidates = candidates.withColumn("place", row_number).filter(
            F.col("place") <= max_row_number
        )
    return candidates.filter(F.col("place") > offset).select(
        key, "place", "datetime", *other_cols
    )


def top_k_rows(df: DataFrame, k: int, *order: ColumnOrName) -> DataFrame:
    """Return the top ``k`` rows by ``order``, numbered in ``place``. Each task emits at most ``k``."""
    row_number = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(k).select(row_number.alias("place"), "*")


def sample_entities(
    readings: DataFrame, n: int = 1000, seed: int = 42, key: str = "id"
) -> DataFrame:
    """Sample ``n`` distinct keys uniformly at random, regardless of their row counts.

    The sample depends only on the seed and the set of keys, not on row order or partitioning.
    """
    return (
        distinct_keys(readings, key=key)
        .orderBy(F.xxhash64(F.lit(seed), key), key)
        .limit(n)
    )
