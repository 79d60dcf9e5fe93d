"""Water heater streams: fleet load, share of household load, heating cycles and recording gaps."""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.constants import QUARTER_HOUR
from meterlens.functions import ColumnOrName
from meterlens.functions.clock import local_date
from meterlens.functions.units import kwh_to_watts, percent, watts_to_kw
from meterlens.operators.gaps import find_gaps, find_contiguous_intervals
from meterlens.operators.heaters import (
    CYCLE_TOLERANCE,
    union_household_and_heater_readings,
    describe_cycles,
    find_heating_bursts,
    merge_heating_cycles,
)
from meterlens.operators.intervals import with_previous_end
from meterlens.operators.outliers import filter_positive_readings
from meterlens.operators.steps import aggregate_by_step
from meterlens.streaming.base import MergingStream

# Reserved partition values: one for intervals that span multiple periods, and one for the first and
# last timestamp of each series. Both hold few rows per series, and any batch may modify them.
CROSS_PERIOD_PARTITION = 0
SERIES_BOUNDS_PARTITION = 1


class QuarterHourStream(MergingStream):
    """Maintains additive metrics per series and quarter-hour, and a report derived from them.

    The report is also materialised as a table, which is refreshed after each compaction.
    """

    report_table: str
    report_schema: str

    def __init__(self, spark: SparkSession, output: str, **options):
        super().__init__(spark, output, **options)
        self.reports = self.open_table(self.report_table, self.report_schema)

    @abstractmethod
    def figures(self) -> dict[str, Column]:
        """Map each metric name to the per-reading expression that is summed per quarter-hour."""

    @abstractmethod
    def report(self, slots: DataFrame) -> DataFrame:
        """Build the report from quarter-hour metrics. The result must include ``slot_start``."""

    def summarise(self, batch: DataFrame) -> DataFrame:
        return self._add_up(batch.withColumns(self.figures()))

    def merge(self, stored: DataFrame, partials: DataFrame) -> DataFrame:
        combined = stored.unionByName(partials).withColumnRenamed(
            "slot_start", "datetime"
        )
        return self._with_period(self._add_up(combined))

    def publish(self, periods: list[int] | None) -> None:
        self.reports.refresh(self._with_period(self.report(self.store.read(periods))))

    def result(self) -> DataFrame:
        return self.report(self.current())

    def _add_up(self, df: DataFrame) -> DataFrame:
        slots = aggregate_by_step(df, list(self.figures()), QUARTER_HOUR, F.sum)
        return slots.withColumnRenamed("datetime", "slot_start")

    def _with_period(self, slots: DataFrame) -> DataFrame:
        return slots.withColumn("period", self.period_of(local_date("slot_start")))


class FleetLoad(QuarterHourStream):
    """Computes the total load of all timer-controlled heaters per quarter-hour."""

    inputs = ("timer_readings",)
    table = "timer_slots"
    schema = "id BIGINT, slot_start BIGINT, total DOUBLE, n BIGINT, n_on BIGINT"
    report_table = "fleet_load"
    report_schema = (
        "slot_start BIGINT, n_timers BIGINT, n_heating BIGINT, fleet_kw DOUBLE"
    )

    def select(self, readings: DataFrame) -> DataFrame:
        return readings.select("id", "datetime", "power").filter(
            F.col("power").isNotNull()
        )

    def figures(self) -> dict[str, Column]:
        return {
            "total": F.col("power"),
            "n": F.lit(1),
            "n_on": (F.col("power") > 0).cast("int"),
        }

    def report(self, slots: DataFrame) -> DataFrame:
        return slots.groupBy("slot_start").agg(
            F.count("*").alias("n_timers"),
            F.count_if(F.col("n_on") > 0).alias("n_heating"),
            watts_to_kw(F.sum(F.col("total") / F.col("n"))).alias("fleet_kw"),
        )


class HeaterHouseholdMatch(QuarterHourStream):
    """Computes each customer's heater share of load for quarter-hours with data in both streams."""

    inputs = ("household_readings", "heater_readings")
    table = "customer_slots"
    schema = "id BIGINT, slot_start BIGINT, kwh DOUBLE, n_kwh BIGINT, watts DOUBLE, n_watts BIGINT"
    report_table = "heater_shares"
    report_schema = "id BIGINT, slot_start BIGINT, household_w DOUBLE, heater_w DOUBLE, share_pct DOUBLE"

    def select(self, households: DataFrame, heaters: DataFrame) -> DataFrame:
        return union_household_and_heater_readings(households, heaters)

    def figures(self) -> dict[str, Column]:
        return {
            "kwh": F.col("value"),
            "n_kwh": F.col("value").isNotNull().cast("int"),
            "watts": F.col("power"),
            "n_watts": F.col("power").isNotNull().cast("int"),
        }

    def report(self, slots: DataFrame) -> DataFrame:
        household_w = kwh_to_watts(F.try_divide("kwh", "n_kwh"))
        heater_w = F.try_divide("watts", "n_watts")
        return slots.filter((F.col("n_kwh") > 0) & (F.col("n_watts") > 0)).select(
            "id",
            "slot_start",
            household_w.alias("household_w"),
            heater_w.alias("heater_w"),
            F.when(household_w > 0, percent(heater_w, household_w)).alias("share_pct"),
        )


class HeaterCycles(MergingStream):
    """Tracks heating cycles per heater. Late readings can extend or merge stored cycles."""

    inputs = ("heater_readings",)
    table = "cycles"
    schema = "id BIGINT, first BIGINT, last BIGINT, n BIGINT, total DOUBLE"

    def select(self, readings: DataFrame) -> DataFrame:
        return filter_positive_readings(readings, "power").select(
            "id", "datetime", "power"
        )

    def affected(self, periods: list[int]) -> list[int]:
        return [CROSS_PERIOD_PARTITION, *periods]

    def summarise(self, batch: DataFrame) -> DataFrame:
        return find_heating_bursts(batch)

    def merge(self, stored: DataFrame, partials: DataFrame) -> DataFrame:
        cycles = merge_heating_cycles(stored.unionByName(partials))
        padded_bounds = (
            F.col("first") - CYCLE_TOLERANCE,
            F.col("last") + CYCLE_TOLERANCE,
        )
        return cycles.withColumn(
            "period", _get_interval_partition(self, *padded_bounds)
        )

    def result(self) -> DataFrame:
        return describe_cycles(self.current())


class TimerGaps(MergingStream):
    """Tracks recording gaps per timer. Late readings can shorten, split or remove stored gaps.

    Raw readings are not stored: the covered intervals are the complement of a timer's gaps between
    its first and last timestamp. During a merge, periods not affected by the batch are treated as
    fully covered, which leaves their stored gaps unchanged.
    """

    inputs = ("timer_readings",)
    table = "gaps"
    schema = "id BIGINT, gap_start BIGINT, gap_end BIGINT, gap_seconds BIGINT"

    def select(self, readings: DataFrame) -> DataFrame:
        return readings.select("id", "datetime")

    def affected(self, periods: list[int]) -> list[int]:
        return [CROSS_PERIOD_PARTITION, SERIES_BOUNDS_PARTITION, *periods]

    def summarise(self, batch: DataFrame) -> DataFrame:
        return find_contiguous_intervals(batch)

    def merge(self, stored: DataFrame, partials: DataFrame) -> DataFrame:
        stored_gaps = stored.withColumnsRenamed(
            {"gap_start": "first", "gap_end": "last"}
        )
        covered_intervals = (
            with_previous_end(stored_gaps)
            .select(
                "id", F.col("previous_end").alias("first"), F.col("first").alias("last")
            )
            .dropna()
            .unionByName(partials)
        )
        series_bounds = (
            covered_intervals.groupBy("id")
            .agg(F.array(F.min("first"), F.max("last")).alias("ends"))
            .select("id", F.explode("ends").alias("gap_start"))
            .withColumns(
                {
                    "gap_end": F.col("gap_start"),
                    "period": F.lit(SERIES_BOUNDS_PARTITION),
                }
            )
        )
        gaps = find_gaps(covered_intervals).withColumn(
            "period", _get_interval_partition(self, "gap_start", "gap_end")
        )
        return gaps.unionByName(series_bounds, allowMissingColumns=True)

    def result(self) -> DataFrame:
        return (
            self.current()
            .filter(F.col("period") != SERIES_BOUNDS_PARTITION)
            .drop("period")
        )


def _get_interval_partition(
    stream: MergingStream, start: ColumnOrName, end: ColumnOrName
) -> Column:
    start_period, end_period = (
        stream.period_of(local_date(bound)) for bound in (start, end)
    )
    return F.when(start_period == end_period, start_period).otherwise(
        CROSS_PERIOD_PARTITION
    )
