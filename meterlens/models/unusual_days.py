"""Detect anomalous days for each customer, such as meter faults, absences and tampering.

The baseline is the median load and median absolute deviation (MAD) in each part of the day, so it
is robust to the anomalies themselves. Loads are compared on an asinh scale, which is logarithmic
for large values: half the baseline load deviates as much as twice the baseline load.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlens.constants import SLOTS_PER_DAY, TIME_ZONE
from meterlens.functions.clock import (
    is_weekend,
    local_date,
    local_hour,
    count_intervals,
)
from meterlens.functions.slot_sets import SLOT_SET_COLUMNS, collect_slots, count_slots
from meterlens.functions.units import kwh_to_watts
from meterlens.sources.scratch import checkpoint

_HOURS_PER_PART = 4
_PARTS_PER_DAY = 24 // _HOURS_PER_PART

# Loads below this many watts are treated as approximately equal.
_NOISE_FLOOR_W = 20

# Lower bound on a baseline's relative spread, which a short history could underestimate.
_MIN_SPREAD = 0.25

# Lower bound on the spread of a meter's daily count of 15-minute slots.
_MIN_SLOT_SPREAD = 12

# Converts a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826


def detect_anomalous_days(
    readings: DataFrame,
    threshold: float = 3.0,
    min_days: int = 4,
    min_slots: int = SLOTS_PER_DAY // 2,
    tz: str = TIME_ZONE,
) -> DataFrame:
    """Score, rank and classify every date from each customer's first reading to the last.

    The minimums select the baseline days and do not filter the output. A day qualifies if its slot
    count reaches ``min_slots`` or the customer's median, and a baseline needs ``min_days`` such
    days. Weekends and weekdays get separate baselines where there is enough data. Customers with
    too little history fall back to the fleet-wide baseline.

    ``score`` combines two robust z-scores: the root mean square load deviation over the parts of
    the day that have values, and the shortfall in slot count. ``place`` is the score's rank among
    the customer's days. ``finding`` is null for a normal day, and otherwise one of ``silent_day``,
    ``only_null_values``, ``sparse_day``, ``negative_readings``, ``no_consumption``,
    ``stuck_meter``, ``far_below_habit``, ``far_above_habit`` and ``unusual_hours``.
    """
    customer_window = Window.partitionBy("id")
    n_slots = F.col("n_slots")
    nonzero_slots = F.nullif(n_slots, F.lit(0))
    median_slots = F.col("usual_slots")
    slot_spread = _MAD_TO_SIGMA * F.median(F.abs(nonzero_slots - median_slots)).over(
        customer_window
    )
    slot_shortfall = F.greatest(median_slots - n_slots, F.lit(0))
    days = checkpoint(
        _add_missing_days(_aggregate_day_parts(readings, tz))
        .withColumn(
            "usual_slots",
            F.coalesce(
                F.median(nonzero_slots).over(customer_window), F.lit(SLOTS_PER_DAY)
            ),
        )
        .withColumn(
            "lack",
            slot_shortfall
            / F.hypot(F.coalesce(slot_spread, F.lit(0)), _MIN_SLOT_SPREAD),
        )
        .withColumn("teaches", n_slots >= F.least(median_slots, F.lit(min_slots)))
    )
    day_parts = days.select("*", F.posexplode_outer("parts").alias("part", "watts"))
    scored = (
        _with_baseline_deviations(day_parts, min_days)
        .groupBy("id", "local_date", "n_rows", "n_slots", "lowest", "highest", "lack")
        .agg(
            F.avg("watts").alias("mean_w"),
            F.avg(F.when(F.isnotnull("watts"), F.sinh("usual") * _NOISE_FLOOR_W)).alias(
                "usual_w"
            ),
            F.coalesce(F.sqrt(F.avg(F.col("distance") ** 2)), F.lit(0.0)).alias(
                "distance"
            ),
        )
        .withColumn("score", F.hypot("distance", "lack"))
    )
    return scored.select(
        "id",
        "local_date",
        F.row_number()
        .over(customer_window.orderBy(F.desc("score"), "local_date"))
        .alias("place"),
        "score",
        _anomaly_reason(threshold, min_slots).alias("finding"),
        "n_slots",
        "mean_w",
        "usual_w",
    )


def _aggregate_day_parts(readings: DataFrame, tz: str) -> DataFrame:
    """Aggregate per customer and day: row and non-null slot counts, min, max and watts per part."""
    value = F.col("value")
    part_means = (
        F.avg(F.when(F.col("part") == part, value)) for part in range(_PARTS_PER_DAY)
    )
    return (
        readings.withColumn(
            "part", count_intervals(local_hour("datetime", tz), _HOURS_PER_PART)
        )
        .groupBy("id", local_date("datetime", tz).alias("local_date"))
        .agg(
            *collect_slots(F.when(value.isNotNull(), F.col("datetime"))),
            F.count("*").alias("n_rows"),
            F.min(value).alias("lowest"),
            F.max(value).alias("highest"),
            F.array(*map(kwh_to_watts, part_means)).alias("parts"),
        )
        .withColumn("n_slots", count_slots())
        .drop(*SLOT_SET_COLUMNS)
    )


def _add_missing_days(days: DataFrame) -> DataFrame:
    """Add a row for each missing date between a customer's first and last day."""
    next_date = F.lead("local_date").over(
        Window.partitionBy("id").orderBy("local_date")
    )
    dates = F.sequence("local_date", F.coalesce(F.date_sub(next_date, 1), "local_date"))
    is_original_date = F.col("date") == F.col("local_date")
    metrics = (
        F.when(is_original_date, F.col(name)).alias(name) for name in days.columns[2:]
    )
    return (
        days.withColumn("dates", dates)
        .withColumn("date", F.explode("dates"))
        .select("id", F.col("date").alias("local_date"), *metrics)
        .fillna(0, ["n_rows", "n_slots"])
    )


def _with_baseline_deviations(day_parts: DataFrame, min_days: int) -> DataFrame:
    """Add each day part's baseline level (``usual``) and robust z-score (``distance``)."""
    level = F.asinh(F.col("watts") / _NOISE_FLOOR_W)
    training_level = F.when(F.col("teaches"), level)
    # Rounding limits cardinality, which bounds the memory used by the exact fleet-wide quartiles.
    quartiles = (
        F.percentile(
            F.when(F.col("part") == part, F.round(training_level, 2)), [0.25, 0.5, 0.75]
        )
        for part in range(_PARTS_PER_DAY)
    )
    quartile_literals = (
        F.lit(values).cast("array<double>")
        for values in day_parts.agg(*quartiles).first()
    )
    fleet_quartiles = F.get(F.array(*quartile_literals), "part")

    part_window = Window.partitionBy("id", "part")
    day_type_window = Window.partitionBy("id", "part", is_weekend("local_date"))
    has_baseline, has_day_type_baseline = (
        F.count(training_level).over(w) >= min_days
        for w in (part_window, day_type_window)
    )
    baseline = (
        F.when(has_day_type_baseline, F.median(training_level).over(day_type_window))
        .when(has_baseline, F.median(training_level).over(part_window))
        .otherwise(fleet_quartiles[1])
    )
    customer_mad = F.median(F.abs(training_level - F.col("usual"))).over(part_window)
    mad = F.when(has_baseline, customer_mad).otherwise(
        (fleet_quartiles[2] - fleet_quartiles[0]) / 2
    )
    z_score = (level - F.col("usual")) / F.hypot(_MAD_TO_SIGMA * mad, _MIN_SPREAD)
    return (
        day_parts.repartition("id")
        .withColumn("usual", baseline)
        .withColumn("distance", z_score)
    )


def _anomaly_reason(threshold: float, min_slots: int) -> Column:
    """Classify the anomaly. Constant positive days are flagged at any score, unless typical."""
    min_value, max_value, mean_w, baseline_w = map(
        F.col, ("lowest", "highest", "mean_w", "usual_w")
    )
    is_constant = F.when(F.col("n_slots") >= min_slots, min_value == max_value)
    is_rarely_constant = (
        F.avg(is_constant.cast("double")).over(Window.partitionBy("id")) < 0.5
    )
    return (
        F.when(is_constant & is_rarely_constant & (max_value > 0), "stuck_meter")
        .when(F.col("score") < threshold, None)
        .when(F.col("n_rows") == 0, "silent_day")
        .when(F.col("n_slots") == 0, "only_null_values")
        .when(F.col("distance") < F.least("lack", F.lit(threshold)), "sparse_day")
        .when((min_value < 0) & (mean_w < baseline_w), "negative_readings")
        .when(max_value == 0, "no_consumption")
        .when(mean_w < baseline_w / 1.5, "far_below_habit")
        .when(mean_w > baseline_w * 1.5, "far_above_habit")
        .otherwise("unusual_hours")
    )
