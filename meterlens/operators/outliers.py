"""Outlier detection and cleaning rules.

The rules intentionally differ in how the bound is derived, whether it is inclusive, and whether
outliers are dropped or set to zero.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlens.constants import OUTLIER_QUANTILE
from meterlens.functions.units import match_precision
from meterlens.operators.joins import Lookup, join_lookup
from meterlens.operators.quantiles import Distribution
from meterlens.operators.selection import top_k_rows

# Values above this quantile are rare enough to review individually.
EXTREME_QUANTILE = 0.99999


def filter_positive_readings(readings: DataFrame, measure: str) -> DataFrame:
    """Keep readings where ``measure`` is greater than zero."""
    return readings.filter(F.col(measure) > 0)


def filter_by_cap(
    readings: DataFrame,
    measure: str,
    cap: float | None,
    inclusive: bool = True,
    keep_null: bool = False,
) -> DataFrame:
    """Drop readings above a fixed cap. The predicate is pushed down to Parquet scans.

    A single-precision measure is compared with the cap in single precision, since the float 2.186
    is greater than the double 2.186. If ``cap`` is ``None``, all non-null values are dropped.
    """
    is_float = dict(readings.dtypes)[measure] == "float"
    value = F.col(measure)
    cap_col = F.lit(cap).cast("float" if is_float else "double")
    is_valid = value <= cap_col if inclusive else value < cap_col
    return readings.filter(is_valid | value.isNull() if keep_null else is_valid)


def global_quantile(readings: DataFrame, measure: str, q: float) -> float | None:
    """Return the exact quantile of all values, or ``None`` if there are none."""
    return Distribution.of(readings, measure).bounds(q).first().bound


def positive_quantile(
    readings: DataFrame, measure: str, q: float = OUTLIER_QUANTILE
) -> float | None:
    """Return the exact quantile of all positive values, or ``None`` if there are none."""
    return global_quantile(filter_positive_readings(readings, measure), measure, q)


def trim_global_quantile(
    readings: DataFrame, measure: str, q: float = OUTLIER_QUANTILE
) -> DataFrame:
    """Keep readings up to the quantile of all positive values, including zeros and negatives."""
    return filter_by_cap(readings, measure, positive_quantile(readings, measure, q))


def trim_entity_quantile(
    readings: DataFrame, measure: str, q: float = OUTLIER_QUANTILE, key: str = "id"
) -> DataFrame:
    """Keep readings strictly below the per-series quantile of all values.

    A constant or single-row series has no values below its quantile and is dropped entirely.
    """
    return Cleaning.trimmed(readings, measure, q, key).readings


def zero_entity_outliers(
    readings: DataFrame, measure: str, q: float = OUTLIER_QUANTILE, key: str = "id"
) -> DataFrame:
    """Replace values above the per-series quantile of positive values with zero.

    No rows are dropped, and a series without positive values is left unchanged.
    """
    return Cleaning.zeroed(readings, measure, q, key).readings


@dataclass(frozen=True)
class Cleaning:
    """The result of applying an outlier rule: cleaned readings and per-series audit statistics.

    Quantile-based rules reuse the value counts behind their bounds, so the statistics need no
    extra scan.
    """

    readings: DataFrame
    series: DataFrame
    """``(key, n_rows, first_datetime, last_datetime, n_kept, kept_ends)``"""

    @classmethod
    def capped(
        cls, readings: DataFrame, measure: str, cap: float, key: str = "id"
    ) -> "Cleaning":
        """Apply :func:`filter_by_cap`, keeping rows with a null value."""
        is_valid = F.coalesce(
            F.col(measure) <= match_precision(measure, cap), F.lit(True)
        )
        timestamp = F.col("datetime")
        counts = readings.withColumns(
            {"n": F.lit(1), "first": timestamp, "last": timestamp}
        )
        valid_df = filter_by_cap(readings, measure, cap, keep_null=True)
        return cls(valid_df, _summarise_filter_counts(counts, key, is_valid))

    @classmethod
    def trimmed(
        cls,
        readings: DataFrame,
        measure: str,
        q: float = OUTLIER_QUANTILE,
        key: str = "id",
    ) -> "Cleaning":
        """Apply the rule described in :func:`trim_entity_quantile`."""
        distribution = _distribution_with_time_range(readings, measure, key)
        bounds = Lookup.of(distribution.bounds(q), key)
        is_valid = F.col(measure) < F.col("bound")
        valid_df = (
            bounds.join(readings, counts=_count_rows_per_group(distribution))
            .filter(is_valid)
            .select(*readings.columns)
        )
        return cls(
            valid_df,
            _summarise_filter_counts(
                bounds.join(distribution.counts, "left"), key, is_valid
            ),
        )

    @classmethod
    def zeroed(
        cls,
        readings: DataFrame,
        measure: str,
        q: float = OUTLIER_QUANTILE,
        key: str = "id",
    ) -> "Cleaning":
        """Apply the rule described in :func:`zero_entity_outliers`."""
        distribution = _distribution_with_time_range(readings, measure, key)
        bounds = Lookup.of(distribution.positive().bounds(q), key)
        joined_df = bounds.join(
            readings, "left", counts=_count_rows_per_group(distribution)
        )
        zeroed_df = joined_df.withColumn(measure, _zero_above_bound(measure)).select(
            *readings.columns
        )
        return cls(
            zeroed_df, _summarise_filter_counts(distribution.counts, key, F.lit(True))
        )

    def ends(self) -> DataFrame:
        """Return each series' first and last ``datetime`` after cleaning, as separate rows."""
        return self.series.withColumn(
            "datetime", F.explode(F.array_compact("kept_ends"))
        )

    def audit(self, table_name: str) -> DataFrame:
        """Return a single audit row ``(table_name, rows_before, rows_after)``."""
        rows_before, rows_after = (
            F.coalesce(F.sum(count_col), F.lit(0)) for count_col in ("n_rows", "n_kept")
        )
        return self.series.agg(
            F.lit(table_name).alias("table_name"),
            rows_before.alias("rows_before"),
            rows_after.alias("rows_after"),
        )


def summarise_zeroing_effect(
    readings: DataFrame, measure: str, q: float = OUTLIER_QUANTILE, key: str = "id"
) -> DataFrame:
    """Summarise how :func:`zero_entity_outliers` changes each series' values, maximum and mean."""
    distribution = Distribution.of(
        readings.filter(F.col(measure).isNotNull()), measure, [key]
    )
    raw_value, n = F.col(measure), F.col("n")
    cleaned_value = _zero_above_bound(measure)
    return (
        join_lookup(distribution.counts, distribution.positive().bounds(q), key, "left")
        .groupBy(key)
        .agg(
            F.max("bound").alias("bound"),
            F.sum(n).alias("n_values"),
            F.sum(F.when(raw_value != cleaned_value, n).otherwise(0)).alias("n_zeroed"),
            F.max(raw_value).alias("max_before"),
            F.max(cleaned_value).alias("max_after"),
            (F.sum(raw_value * n) / F.sum(n)).alias("mean_before"),
            (F.sum(cleaned_value * n) / F.sum(n)).alias("mean_after"),
        )
    )


def top_outliers(
    readings: DataFrame,
    measure: str,
    q: float = EXTREME_QUANTILE,
    k: int = 15,
    key: str = "id",
) -> DataFrame:
    """Return the ``k`` largest readings above a global quantile, with ``place`` and ``bound``."""
    return top_outliers_above(
        readings, measure, global_quantile(readings, measure, q), k, key
    )


def top_outliers_above(
    readings: DataFrame, measure: str, bound: float | None, k: int = 15, key: str = "id"
) -> DataFrame:
    """Return the ``k`` largest readings above a precomputed bound. See :func:`top_outliers`."""
    bound_col = F.lit(bound).cast("double")
    outliers_df = readings.filter(F.col(measure) > bound_col)
    return top_k_rows(outliers_df, k, F.desc(measure), key, "datetime").withColumn(
        "bound", bound_col
    )


def estimate_bounds(
    readings: DataFrame, measure: str, by: Sequence[str], q: float = OUTLIER_QUANTILE
) -> DataFrame:
    """Return ``(*by, n, bound, n_below)``: each series' approximate quantile and exact count below it.

    The approximation uses bounded memory per series and has a rank error of at most 0.05%.
    """
    non_null_df = readings.filter(F.col(measure).isNotNull())
    bounds = non_null_df.groupBy(*by).agg(
        F.percentile_approx(measure, q, 2000).alias("bound")
    )
    return (
        join_lookup(non_null_df, bounds, by)
        .groupBy(*by)
        .agg(
            F.count("*").alias("n"),
            F.max("bound").alias("bound"),
            F.count_if(F.col(measure) < F.col("bound")).alias("n_below"),
        )
    )


def audit_rules(counts: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Evaluate several rules in one pass, returning ``(rule, n_rows, n_passed, n_failed)``.

    ``counts`` has a weight ``n`` per row, as in :class:`Distribution`. A rule that evaluates to
    null counts as failed.
    """

    def weighted_count(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    audit_structs = [
        F.struct(
            F.lit(name).alias("rule"),
            weighted_count(F.lit(True)).alias("n_rows"),
            weighted_count(condition).alias("n_passed"),
        )
        for name, condition in rules.items()
    ]
    audit_df = counts.agg(F.array(*audit_structs).alias("rows")).select(
        F.inline("rows")
    )
    return audit_df.withColumn("n_failed", F.col("n_rows") - F.col("n_passed"))


def _distribution_with_time_range(
    readings: DataFrame, measure: str, key: str
) -> Distribution:
    time_range_aggs = [
        F.min("datetime").alias("first"),
        F.max("datetime").alias("last"),
    ]
    return Distribution.of(readings, measure, [key], time_range_aggs)


def _count_rows_per_group(distribution: Distribution) -> DataFrame:
    return distribution.counts.groupBy(*distribution.by).agg(F.sum("n").alias("n_rows"))


def _summarise_filter_counts(
    counts: DataFrame, key: str, is_valid: Column
) -> DataFrame:
    n_valid, first_valid, last_valid = (
        F.when(is_valid, F.col(name)) for name in ("n", "first", "last")
    )
    return counts.groupBy(key).agg(
        F.sum("n").alias("n_rows"),
        F.min("first").alias("first_datetime"),
        F.max("last").alias("last_datetime"),
        F.coalesce(F.sum(n_valid), F.lit(0)).alias("n_kept"),
        F.array(F.min(first_valid), F.max(last_valid)).alias("kept_ends"),
    )


def _zero_above_bound(measure: str) -> Column:
    return F.when(F.col(measure) > F.col("bound"), 0.0).otherwise(F.col(measure))
