"""Views for manual outlier review: raw versus cleaned series, and per-series outlier summaries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlens.constants import TIME_ZONE
from meterlens.functions.clock import floor_to, local_date
from meterlens.functions.units import match_precision, percent
from meterlens.operators.joins import join_lookup
from meterlens.operators.layout import repartition_by_keys
from meterlens.operators.quantiles import Distribution
from meterlens.operators.resample import expand_grid, resample_entities
from meterlens.sources.scratch import checkpoint
from meterlens.sources.tables import write_scratch_table


def select_peak_outlier_days(
    flagged_df: DataFrame, key: str = "id", tz: str = TIME_ZONE
) -> DataFrame:
    """Return each series' rows for its day with the most outliers, choosing the earliest on a tie."""
    dated_df = flagged_df.withColumn("local_date", local_date("datetime", tz))
    outlier_counts = dated_df.filter("is_outlier").groupBy(key, "local_date").count()
    peak_date = F.min_by("local_date", F.struct(-F.col("count"), "local_date")).alias(
        "local_date"
    )
    return join_lookup(
        dated_df,
        outlier_counts.groupBy(key).agg(peak_date),
        [key, "local_date"],
        "left_semi",
    )


def compare_raw_and_cleaned(
    flagged_df: DataFrame, measure: str, step: int, cleaned_agg: Column, key: str = "id"
) -> DataFrame:
    """Return ``(key, step_start, n_values, n_outliers, raw_max, cleaned)`` for each time step.

    Steps run from each series' first row to its last. ``cleaned_agg`` is the aggregate expression
    for a step's value after cleaning; steps without such a value get 0.
    """
    bucketed_df = write_scratch_table(
        flagged_df.withColumn("datetime", floor_to("datetime", step)), "shown"
    )
    grouped_by_step = repartition_by_keys(bucketed_df, key, "datetime").groupBy(
        key, "datetime"
    )
    step_stats = grouped_by_step.agg(
        F.count(measure).alias("n_values"),
        F.count_if("is_outlier").alias("n_outliers"),
        F.max(measure).cast("double").alias("raw_max"),
        cleaned_agg.alias("cleaned"),
    )
    metric_cols = step_stats.columns[2:]
    grid = resample_entities(
        step_stats, metric_cols, step, F.max, key, ends=bucketed_df
    )
    filled_df = expand_grid(grid.fillna(0, ["n_values", "n_outliers", "cleaned"]), step)
    return filled_df.select(key, F.col("datetime").alias("step_start"), *metric_cols)


def summarise_extremes_by_series(
    distribution: Distribution, bound: float | None, cutoff: float
) -> DataFrame:
    """Count each series' values above ``bound`` and above ``cutoff``.

    ``others_max_value`` is the maximum across all other series, which is where the cutoff would be
    set if only this series were faulty.
    """
    value = F.col(distribution.measure)
    bound_col = F.lit(bound).cast("double")

    def count_above(threshold: Column) -> Column:
        return F.sum(F.when(value > threshold, F.col("n")).otherwise(0))

    series_stats = distribution.counts.groupBy(*distribution.by).agg(
        F.sum("n").alias("n_values"),
        F.max(value).cast("double").alias("max_value"),
        bound_col.alias("bound"),
        count_above(bound_col).alias("n_extreme"),
        count_above(match_precision(value, cutoff)).alias("n_over_cut"),
    )
    series_stats = checkpoint(series_stats)
    top_maxima = [
        row.max_value for row in series_stats.orderBy(F.desc("max_value")).take(2)
    ]
    largest, second_largest = (
        F.lit(maximum).cast("double") for maximum in [*top_maxima, None, None][:2]
    )
    total_over_cutoff = F.lit(series_stats.agg(F.sum("n_over_cut")).first()[0] or 0)
    return series_stats.withColumns(
        {
            "cut_share_pct": percent("n_over_cut", total_over_cutoff),
            "others_max_value": F.when(
                F.col("max_value") == largest, second_largest
            ).otherwise(largest),
        }
    )
