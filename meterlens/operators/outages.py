"""Area outage detection: periods in which most meters in an area stop reporting at once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlens.constants import QUARTER_HOUR, SLOTS_PER_DAY, TIME_ZONE
from meterlens.functions.clock import day_start, local_date
from meterlens.functions.slot_sets import collect_slots, count_slots, has_slot
from meterlens.operators.intervals import merge_intervals
from meterlens.operators.joins import join_lookup
from meterlens.sources.scratch import checkpoint


def detect_outages(
    readings: DataFrame,
    areas: DataFrame,
    area_col: str,
    min_slots: int = SLOTS_PER_DAY // 2,
    min_expected: int = 3,
    min_missing_pct: int = 80,
    tz: str = TIME_ZONE,
) -> DataFrame:
    """Return ``(area_col, outage_start, outage_end, n_customers, n_lost_slots)`` per outage.

    ``areas`` maps each ``id`` to one area. A meter is expected to report all day on any day on
    which it has readings in at least ``min_slots`` quarter-hour slots. An outage is a run of
    consecutive slots in which an area has at least ``min_expected`` expected meters and at least
    ``min_missing_pct`` percent of them have no reading.

    Each meter-day is stored as one row with a bitset, and only its missing slots are exploded.
    """
    reported_days = readings.groupBy(
        "id", local_date("datetime", tz).alias("local_date")
    )
    reported_days = reported_days.agg(*collect_slots("datetime")).filter(
        count_slots() >= min_slots
    )
    meter_days = checkpoint(reported_days.join(areas, "id"))

    step = F.lit(QUARTER_HOUR)
    next_day_start = day_start(F.date_add("local_date", 1), tz)
    day_slots = F.sequence(day_start("local_date", tz), next_day_start - step, step)
    missing_slot = F.explode(F.filter(day_slots, lambda slot: ~has_slot(slot))).alias(
        "slot"
    )
    missing_slots_df = meter_days.select(area_col, "local_date", "id", missing_slot)

    n_missing = F.col("n_lost_slots")
    n_expected = F.col("count")
    outage_slots_df = (
        missing_slots_df.groupBy(area_col, "local_date", "slot")
        .agg(F.count("*").alias("n_lost_slots"))
        .join(
            meter_days.groupBy(area_col, "local_date").count(), [area_col, "local_date"]
        )
        .filter(
            (n_expected >= min_expected)
            & (100 * n_missing >= min_missing_pct * n_expected)
        )
        .select(
            area_col,
            F.col("slot").alias("first"),
            F.col("slot").alias("last"),
            n_missing,
        )
    )
    outages_df = merge_intervals(
        outage_slots_df, QUARTER_HOUR, ["n_lost_slots"], area_col
    )
    outage_lookup_df = outages_df.withColumn(
        "slot", F.explode(F.sequence("first", "last", step))
    )
    start = F.col("first").alias("outage_start")
    end = (F.col("last") + step).alias("outage_end")
    return (
        join_lookup(missing_slots_df, outage_lookup_df, [area_col, "slot"])
        .groupBy(area_col, start, end)
        .agg(
            F.count_distinct("id").alias("n_customers"),
            F.max(n_missing).alias("n_lost_slots"),
        )
    )
