"""Exact and approximate quantiles, overall or per group."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from math import inf, isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlens.session import get_max_group_rows
from meterlens.sources.scratch import checkpoint

# At this size a KLL sketch has a normalized rank error below 0.02% with 99% confidence.
_SKETCH_SIZE = 16384
_SKETCH_SALT_BUCKETS = 256


@dataclass(frozen=True)
class Distribution:
    """Frequency table of a measure per group, stored as rows ``(*by, measure, n)``.

    Meters report at a fixed resolution, so one scan with map-side aggregation reduces any number of
    readings to a small table. Exact quantiles, moments and outlier counts can be derived from it.
    """

    counts: DataFrame
    measure: str
    by: tuple[str, ...]
    largest: int
    """Upper bound on the number of rows per group in ``counts``."""

    @classmethod
    def of(
        cls,
        readings: DataFrame,
        measure: str,
        by: Sequence[str] = (),
        extra_aggs: Sequence[Column] = (),
    ) -> "Distribution":
        """Build the frequency table, computing any ``extra_aggs`` per group and distinct value."""
        counts = checkpoint(
            readings.groupBy(*by, measure).agg(F.count("*").alias("n"), *extra_aggs)
        )
        return cls(counts, measure, tuple(by), _max_group_size(counts, by))

    def pooled(self) -> "Distribution":
        """Merge all groups into a single distribution."""
        counts = checkpoint(
            self.counts.groupBy(self.measure).agg(F.sum("n").alias("n"))
        )
        return Distribution(counts, self.measure, (), counts.count())

    def positive(self) -> "Distribution":
        """Return the distribution filtered to strictly positive values."""
        return replace(self, counts=self.counts.filter(F.col(self.measure) > 0))

    def quantiles(self, probabilities: Sequence[float]) -> DataFrame:
        """Return exact quantiles as ``(*by, quantiles)``, interpolated at position ``q * (n - 1)``.

        Nulls are ignored. Groups with too many distinct values for a single task are first reduced
        to the values around the target ranks.
        """
        counts = self.counts.filter(F.col(self.measure).isNotNull())
        max_rows, prev_max_rows = self.largest, inf
        while get_max_group_rows(counts.sparkSession) < max_rows < prev_max_rows / 2:
            counts = self._narrow(counts, probabilities, max_rows)
            max_rows, prev_max_rows = _max_group_size(counts, self.by), max_rows
        probability_array = _literal_array(probabilities, "double")
        exact_quantiles = F.percentile(self.measure, probability_array, F.col("n"))
        return counts.groupBy(*self.by).agg(exact_quantiles.alias("quantiles"))

    def bounds(self, q: float) -> DataFrame:
        """Return the exact ``q`` quantile of each group as ``(*by, bound)``."""
        return self.quantiles([q]).select(
            *self.by, F.col("quantiles")[0].alias("bound")
        )

    def _narrow(
        self, counts: DataFrame, probabilities: Sequence[float], max_rows: int
    ) -> DataFrame:
        """Reduce the largest group to roughly the square root of its row count.

        The values are globally sorted and split into slices. Each slice without a target rank is
        collapsed into one row with the same total weight, which preserves all other values' ranks.
        """
        slice_size = max(2, isqrt(max_rows // (2 * len(probabilities))))
        sorted_counts = counts.orderBy(*self.by, self.measure)
        sliced_counts = checkpoint(
            sorted_counts.withColumn(
                "slice", F.expr(f"monotonically_increasing_id() div {slice_size}")
            )
        )
        slice_totals = sliced_counts.groupBy(*self.by, "slice").agg(
            F.min(self.measure).alias(self.measure), F.sum("n").alias("n")
        )
        group_window = Window.partitionBy(*self.by)
        ranked_slices = slice_totals.withColumns(
            {
                "end": F.sum("n").over(group_window.orderBy("slice")),
                "total": F.sum("n").over(group_window),
            }
        )

        def slice_contains_quantile(q: Column) -> Column:
            return (q * (F.col("total") - 1)).between(
                F.col("end") - F.col("n") - 1, F.col("end")
            )

        has_target_rank = F.exists(
            _literal_array(probabilities, "double"), slice_contains_quantile
        )
        target_slices = ranked_slices.filter(has_target_rank).select("slice").distinct()
        target_counts = sliced_counts.join(target_slices, "slice", "left_semi")
        collapsed_counts = slice_totals.join(target_slices, "slice", "left_anti")
        return checkpoint(target_counts.unionByName(collapsed_counts).drop("slice"))


def quantile_curve(distribution: Distribution, permilles: Sequence[int]) -> DataFrame:
    """Return exact quantiles as ``(*by, permille, quantile)``, null where there are no values."""
    quantiles_df = distribution.quantiles([permille / 1000 for permille in permilles])
    return _explode_quantiles(quantiles_df, permilles)


def build_quantile_sketches(
    readings: DataFrame, measure: str, by: Sequence[str]
) -> DataFrame:
    """Build bounded-size KLL sketches ``(*by, sketch)`` that can be stored and merged.

    Salting produces several sketches per group, so a hot key is not aggregated in a single task.
    """
    salted_df = readings.withColumn(
        "salt", F.spark_partition_id() % _SKETCH_SALT_BUCKETS
    )
    sketch = F.kll_sketch_agg_double(measure, _SKETCH_SIZE)
    return salted_df.groupBy(*by, "salt").agg(sketch.alias("sketch")).drop("salt")


def estimate_quantile_curve(
    sketches: DataFrame, permilles: Sequence[int], by: Sequence[str]
) -> DataFrame:
    """Merge each group's sketches and estimate ``(*by, n, permille, quantile)``. ``n`` is exact."""
    probability_array = _literal_array(
        [permille / 1000 for permille in permilles], "double"
    )
    merged_df = sketches.groupBy(*by).agg(
        F.kll_merge_agg_double("sketch", _SKETCH_SIZE).alias("all")
    )
    quantiles_df = merged_df.select(
        *by,
        F.kll_sketch_get_n_double("all").alias("n"),
        F.kll_sketch_get_quantile_double("all", probability_array).alias("quantiles"),
    )
    return _explode_quantiles(quantiles_df, permilles)


def _max_group_size(counts: DataFrame, by: Sequence[str]) -> int:
    return counts.groupBy(*by).count().agg(F.max("count")).first()[0] or 0


def _explode_quantiles(quantiles_df: DataFrame, permilles: Sequence[int]) -> DataFrame:
    exploded_permilles = F.posexplode(_literal_array(permilles, "int")).alias(
        "position", "permille"
    )
    return (
        quantiles_df.select("*", exploded_permilles)
        .withColumn("quantile", F.get("quantiles", "position"))
        .drop("quantiles", "position")
    )


def _literal_array(numbers: Sequence[float], sql_type: str) -> Column:
    return F.expr(
        "array({})".format(", ".join(f"{sql_type}('{number}')" for number in numbers))
    )
