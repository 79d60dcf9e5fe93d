"""Descriptive statistics and frequency tables."""

from collections.abc import Mapping, Sequence
from itertools import pairwise
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlens.functions.units import percent
from meterlens.operators.joins import labelled_union, full_outer_join_summaries
from meterlens.operators.quantiles import Distribution


def series_extents(
    readings: DataFrame, *extra_aggs: Column, key: str = "id"
) -> DataFrame:
    """Return each series' row count, first and last timestamp, and any extra aggregates."""
    return readings.groupBy(key).agg(
        F.count("*").alias("n_rows"),
        *extra_aggs,
        F.min("datetime").alias("first_datetime"),
        F.max("datetime").alias("last_datetime"),
    )


def table_extent(readings: DataFrame, key: str = "id") -> DataFrame:
    """Return one row with the table's row count, series count, and first and last timestamp."""
    return combine_series_extents(series_extents(readings, key=key), key)


def combine_series_extents(extents: DataFrame, key: str = "id") -> DataFrame:
    """Compute :func:`table_extent` from precomputed per-series extents."""
    return extents.agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        F.count(key).alias("n_ids"),
        F.min("first_datetime").alias("first_datetime"),
        F.max("last_datetime").alias("last_datetime"),
    )


def compute_moments(distribution: Distribution) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and positive-value mean per group."""
    value = F.col(distribution.measure).cast("double")
    weight = F.col("n")
    n, total = F.sum(weight), F.sum(value * weight)
    sum_sq_deviations = F.greatest(
        F.sum(value * value * weight) - total * total / n, F.lit(0.0)
    )
    sum_sq_deviations = F.when(F.min(value) == F.max(value), 0.0).otherwise(
        sum_sq_deviations
    )
    positive_weight = F.when(value > 0, weight)
    return (
        distribution.counts.filter(value.isNotNull())
        .groupBy(*distribution.by)
        .agg(
            F.coalesce(n, F.lit(0)).alias("n"),
            (total / n).alias("mean"),
            F.sqrt(F.try_divide(sum_sq_deviations, n - 1)).alias("std"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            (F.sum(value * positive_weight) / F.sum(positive_weight)).alias(
                "positive_mean"
            ),
        )
    )


def describe_values(distribution: Distribution) -> DataFrame:
    """Compute the moments, exact quartiles and exact median of the positive values per group."""
    by = distribution.by
    quartile_cols = ("p25", "p50", "p75")
    quartiles_df = distribution.quantiles([0.25, 0.5, 0.75]).select(
        *by,
        *(
            F.col("quantiles")[index].alias(name)
            for index, name in enumerate(quartile_cols)
        ),
    )
    positive_median_df = (
        distribution.positive()
        .bounds(0.5)
        .withColumnRenamed("bound", "positive_median")
    )
    five_number_cols = ("min_value", *quartile_cols, "max_value")
    return full_outer_join_summaries(
        [compute_moments(distribution), quartiles_df, positive_median_df], by
    ).select(
        *by, "n", "mean", "std", *five_number_cols, "positive_mean", "positive_median"
    )


def describe_tables(measures: Mapping[str, DataFrame]) -> DataFrame:
    """Apply :func:`describe_values` to single-column tables, returning one row per ``measure``."""
    values_df = labelled_union(
        {name: df.toDF("value") for name, df in measures.items()}, "measure"
    )
    stats_df = describe_values(Distribution.of(values_df, "value", ["measure"]))
    measure_names_df = values_df.sparkSession.tvf.explode(F.lit(list(measures))).toDF(
        "measure"
    )
    return measure_names_df.join(stats_df, "measure", "left").fillna(0, ["n"])


def equal_width_bin_edges(low: float, high: float, n_bins: int) -> list[float]:
    """Return the edges of ``n_bins`` equal-width bins from ``low`` to ``high``."""
    return [low + (high - low) * index / n_bins for index in range(n_bins + 1)]


def compute_histogram(
    df: DataFrame,
    measure: str,
    edges: Sequence[float],
    closed: Literal["left", "right"] = "right",
    include_end: bool = False,
) -> DataFrame:
    """Return ``(bin, low, high, n, share_pct)`` for every bin, including empty bins.

    With left-closed bins, ``include_end`` makes the last bin include its upper edge. Values outside
    all bins are excluded from both the counts and the percentages.
    """
    value = F.col(measure)

    def is_in_bin(low: float, high: float) -> Column:
        if closed == "right":
            return (value > low) & (value <= high)
        include_upper = include_end and high == edges[-1]
        return (value >= low) & (value <= high if include_upper else value < high)

    bin_counts = [F.count_if(is_in_bin(low, high)) for low, high in pairwise(edges)]
    total = F.aggregate("counts", F.lit(0).cast("long"), lambda acc, n: acc + n)
    edge_array = F.lit(list(edges))
    return (
        df.groupBy()
        .agg(F.array(*bin_counts).cast("array<bigint>").alias("counts"))
        .select(total.alias("total"), F.posexplode("counts").alias("bin", "n"))
        .select(
            "bin",
            F.get(edge_array, "bin").alias("low"),
            F.get(edge_array, F.col("bin") + 1).alias("high"),
            "n",
            percent("n", "total").alias("share_pct"),
        )
    )
