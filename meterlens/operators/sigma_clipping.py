"""Per-series outlier thresholds, computed by sigma clipping until convergence.

Each pass removes values above the mean plus a multiple of the sample standard deviation. The
retained values are always a prefix of the sorted values, so their maximum fully identifies them.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from meterlens.operators.joins import Lookup, join_lookup
from meterlens.operators.quantiles import Distribution
from meterlens.session import get_max_group_rows
from meterlens.sources.scratch import checkpoint

_RESULT_COLUMNS = ("n_values", "n_passes", "n_kept", "mean", "largest")


def sigma_clip(distribution: Distribution, n_sigma: float = 3.0) -> DataFrame:
    """Clip until convergence and return ``(*by, n_values, n_passes, n_kept, mean, largest)``.

    ``n_passes`` counts only passes that removed values. Series whose distinct values fit in one
    task need a single shuffle; larger series are clipped one distributed pass at a time.
    """
    by = list(distribution.by)
    counts = distribution.counts.select(
        *by, F.col(distribution.measure).alias("value"), "n"
    )
    counts = counts.filter(F.col("value").isNotNull())
    max_group_rows = get_max_group_rows(counts.sparkSession)
    if distribution.largest <= max_group_rows:
        return _clip_with_prefix_sums(counts, by, n_sigma)

    large_groups = Lookup.of(
        counts.groupBy(*by).count().filter(F.col("count") > max_group_rows), by
    )
    return _clip_with_prefix_sums(
        large_groups.join(counts, "left_anti"), by, n_sigma
    ).unionByName(
        _clip_iteratively(
            checkpoint(large_groups.join(counts, "left_semi")), by, n_sigma
        )
    )


def _clipping_aggregates(
    n_sigma: float, window: WindowSpec | None = None
) -> list[Column]:
    """Build the maximum, count, mean and next clipping threshold for a group or window frame.

    Values are shifted by the series' minimum, ``origin``, before summing, so that constant values
    have a variance of exactly zero with no floating-point error.
    """

    def apply_window(aggregate: Column) -> Column:
        return aggregate if window is None else aggregate.over(window)

    offset = F.col("value") - F.col("origin")
    n = apply_window(F.sum("n"))
    total = apply_window(F.sum(offset * F.col("n")))
    sum_squares = apply_window(F.sum(offset * offset * F.col("n")))
    variance = F.greatest(
        F.try_divide(sum_squares - total * total / n, n - 1), F.lit(0.0)
    )
    mean = apply_window(F.max("origin")) + total / n
    return [
        apply_window(F.max("value")).alias("largest"),
        n.alias("n_kept"),
        mean.alias("mean"),
        (mean + n_sigma * F.sqrt(variance)).alias("ceiling"),
    ]


def _clip_with_prefix_sums(
    counts: DataFrame, by: list[str], n_sigma: float
) -> DataFrame:
    """Compute running statistics per prefix, then fold over them, longest first, to apply each pass."""
    prefix_window = (
        Window.partitionBy(*by)
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_stats = (
        counts.withColumn("origin", F.first("value").over(prefix_window))
        .select(
            *by, F.struct(*_clipping_aggregates(n_sigma, prefix_window)).alias("prefix")
        )
        .groupBy(*by)
        .agg(F.sort_array(F.collect_list("prefix"), asc=False).alias("prefixes"))
    )

    def advance_state(state: Column, candidate: Column) -> Column:
        current = state.kept
        is_next_prefix = (current.largest > current.ceiling) & (
            candidate.largest <= current.ceiling
        )
        next_state = F.struct(
            candidate.alias("kept"), (state.n_passes + 1).alias("n_passes")
        )
        return F.when(is_next_prefix, next_state).otherwise(state)

    unclipped_stats = F.col("prefixes")[0]
    initial_state = F.struct(unclipped_stats.alias("kept"), F.lit(0).alias("n_passes"))
    final_state = F.aggregate("prefixes", initial_state, advance_state).alias("settled")
    return (
        prefix_stats.select(*by, unclipped_stats.n_kept.alias("n_values"), final_state)
        .select(*by, "n_values", "settled.n_passes", "settled.kept.*")
        .select(*by, *_RESULT_COLUMNS)
    )


def _clip_iteratively(counts: DataFrame, by: list[str], n_sigma: float) -> DataFrame:
    """Re-aggregate the values within each unconverged series' threshold until all converge."""
    series_stats = counts.groupBy(*by).agg(
        F.sum("n").alias("n_values"),
        F.min("value").alias("origin"),
        F.lit(-1).alias("n_passes"),
        F.lit(float("inf")).alias("largest"),
        F.max("value").alias("ceiling"),
    )
    needs_clipping = F.col("largest") > F.col("ceiling")
    while True:
        clipped_stats = (
            join_lookup(counts, series_stats.filter(needs_clipping), by)
            .filter(F.col("value") <= F.col("ceiling"))
            .groupBy(
                *by, "n_values", "origin", (F.col("n_passes") + 1).alias("n_passes")
            )
            .agg(*_clipping_aggregates(n_sigma))
        )
        series_stats = checkpoint(
            clipped_stats.unionByName(
                series_stats.filter(~needs_clipping), allowMissingColumns=True
            )
        )
        if series_stats.filter(needs_clipping).isEmpty():
            return series_stats.select(*by, *_RESULT_COLUMNS)
