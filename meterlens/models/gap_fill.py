"""Impute missing 15-minute household slots from neighboring slots and the hourly usage profile.

Each observed slot is a training example whose features come from the other slots. A holdout set is
excluded from both features and training to measure the error. Each day is stored as one array, so
neighbors are looked up by index without sorting rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlens.constants import (
    HOUR,
    HOUSEHOLD_OUTLIER_THRESHOLD_KWH,
    QUARTER_HOUR,
    SLOTS_PER_DAY,
)
from meterlens.functions.clock import day_start, count_intervals
from meterlens.models.ridge import RidgeRegression, rmse
from meterlens.operators.joins import join_lookup, union_all
from meterlens.operators.outliers import filter_by_cap
from meterlens.operators.steps import aggregate_by_step_with_date
from meterlens.sources.scratch import checkpoint
from meterlens.sources.tables import write_scratch_table, write_tables

# Hold out every 19th slot, so the holdout set cycles through all times of day.
HOLDOUT_INTERVAL = 19 * QUARTER_HOUR

# Offsets of the slots averaged into the "nearby" feature.
_NEIGHBOR_OFFSETS = (-4, -3, -2, -1, 1, 2, 3, 4)

_RIDGE = RidgeRegression(("before", "after", "lower", "nearby", "habit"), "seen")


def train(
    readings: DataFrame, output: str, min_known: int = SLOTS_PER_DAY // 2
) -> DataFrame:
    """Return ``(id, slot_start, actual_kwh, estimate_kwh)`` for held-out and missing slots.

    Only days with at least ``min_known`` known slots are imputed. These days are written in full
    to ``refilled_days``, with imputed values flagged as ``reconstructed``.
    """
    days = write_scratch_table(_build_daily_arrays(readings), "gap-fill")
    eligible_days = days.filter(F.col("n_known") >= min_known)
    slots = _slots(
        join_lookup(eligible_days, _compute_usage_profiles(_slots(days)), "id")
    )

    # Fit separate models for one and two observed neighbors. Readings with none are too rare to
    # train on, so inside a gap fall back to the average of the nearby mean and the hourly profile.
    group_cols = ["n_neighbours"]
    examples = _with_features(slots).filter(F.col("n_neighbours") > 0)
    models = _RIDGE.solve(_RIDGE.products(examples, group_cols), group_cols)
    fallback = (F.col("nearby") + F.col("habit")) / 2
    estimate = F.greatest(F.coalesce(_RIDGE.estimate(), fallback), F.lit(0.0))
    unobserved = join_lookup(
        _with_features(slots.filter(F.col("seen").isNull())), models, group_cols, "left"
    )
    estimates = checkpoint(
        unobserved.select(
            "id", "slot_start", "actual_kwh", estimate.alias("estimate_kwh"), "mean_kwh"
        )
    )

    is_missing = F.col("actual_kwh").isNull()
    filled = union_all(
        [_slots(eligible_days).filter(~is_missing), estimates.filter(is_missing)]
    )
    kwh = F.coalesce("actual_kwh", "estimate_kwh").alias("kwh")
    report = estimates.agg(
        F.count("actual_kwh").alias("n_hidden"),
        rmse("estimate_kwh", "actual_kwh").alias("rmse_kwh"),
        rmse("mean_kwh", "actual_kwh").alias("mean_fill_rmse_kwh"),
    )
    tables = {
        "refilled_days": filled.select(
            "id", "slot_start", kwh, is_missing.alias("reconstructed")
        ),
        "report": report,
    }
    write_tables(tables, output)
    return estimates.drop("mean_kwh")


def _build_daily_arrays(readings: DataFrame) -> DataFrame:
    """Return ``(id, midnight, n_known, kwh, seen_kwh)`` per day, with one array element per slot.

    Missing slots are null in both arrays. Held-out slots are also null in ``seen_kwh``.
    """
    valid_readings = filter_by_cap(readings, "value", HOUSEHOLD_OUTLIER_THRESHOLD_KWH)
    midnight = day_start("local_date")
    end = day_start(F.date_add("local_date", 1))

    def null_padding(start: Column, stop: Column) -> Column:
        n_slots = count_intervals(stop - start, QUARTER_HOUR).cast("int")
        return F.array_repeat(F.lit(None).cast("double"), n_slots)

    def pad_to_next_reading(reading: Column, index: Column) -> Column:
        next_time = F.coalesce(F.get("known", index + 1).datetime, "end")
        return F.array_prepend(
            null_padding(reading.datetime + QUARTER_HOUR, next_time), reading.value
        )

    def mask_holdout(kwh: Column, position: Column) -> Column:
        return F.when(
            (F.col("midnight") + position * QUARTER_HOUR) % HOLDOUT_INTERVAL != 0, kwh
        )

    leading_nulls = null_padding(F.col("midnight"), F.col("known")[0].datetime)
    kwh = F.concat(leading_nulls, F.flatten(F.transform("known", pad_to_next_reading)))
    return (
        aggregate_by_step_with_date(valid_readings, ["value"], QUARTER_HOUR)
        .groupBy("id", "local_date")
        .agg(F.sort_array(F.collect_list(F.struct("datetime", "value"))).alias("known"))
        .withColumns({"midnight": midnight, "end": end})
        .select("id", "midnight", F.size("known").alias("n_known"), kwh.alias("kwh"))
        .withColumn("seen_kwh", F.transform("kwh", mask_holdout))
    )


def _slots(days: DataFrame) -> DataFrame:
    """Explode days into one row per slot, keeping the daily arrays on each row."""
    elapsed = F.col("position") * QUARTER_HOUR
    return days.select(
        "*", F.posexplode("kwh").alias("position", "actual_kwh")
    ).withColumns(
        {
            "slot_start": F.col("midnight") + elapsed,
            "hour": count_intervals(elapsed, HOUR).cast("int"),
            "seen": _observed_at_offset(0),
        }
    )


def _observed_at_offset(offset: int) -> Column:
    """Return the value ``offset`` slots away on the same day, or null if missing or held out."""
    return F.get("seen_kwh", F.col("position") + offset)


def _compute_usage_profiles(slots: DataFrame) -> DataFrame:
    """Compute the overall mean and the hourly sum and count of each customer's observed values."""
    return (
        slots.groupBy("id", "hour")
        .agg(F.sum("seen").alias("total"), F.count("seen").alias("n"))
        .groupBy("id")
        .agg(
            F.try_divide(F.sum("total"), F.sum("n")).alias("mean_kwh"),
            F.sort_array(F.collect_list(F.struct("hour", "total", "n"))).alias("hours"),
        )
    )


def _with_features(slots: DataFrame) -> DataFrame:
    """Add features from observed values, excluding the slot's own value to avoid target leakage."""

    def sum_observed(offsets: tuple[int, ...]) -> Column:
        return sum(
            F.coalesce(_observed_at_offset(offset), F.lit(0.0)) for offset in offsets
        )

    def count_observed(offsets: tuple[int, ...]) -> Column:
        return sum(
            _observed_at_offset(offset).isNotNull().cast("int") for offset in offsets
        )

    hour_stats = F.get("hours", "hour")
    leave_one_out_mean = F.try_divide(
        hour_stats.total - sum_observed((0,)), hour_stats.n - count_observed((0,))
    )
    return (
        slots.withColumn("habit", F.coalesce(leave_one_out_mean, "mean_kwh"))
        .withColumn(
            "nearby",
            F.coalesce(
                F.try_divide(
                    sum_observed(_NEIGHBOR_OFFSETS), count_observed(_NEIGHBOR_OFFSETS)
                ),
                "habit",
            ),
        )
        .withColumn(
            "before",
            F.coalesce(_observed_at_offset(-1), _observed_at_offset(1), "nearby"),
        )
        .withColumn(
            "after",
            F.coalesce(_observed_at_offset(1), _observed_at_offset(-1), "nearby"),
        )
        .withColumn("lower", F.least("before", "after"))
        .withColumn("n_neighbours", count_observed((-1, 1)))
    )
