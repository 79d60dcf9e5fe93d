"""Household streams: daily completeness, load profile and contracted power alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.constants import COMPLETE_DAY_RECORDS, HOUSEHOLD_CAP_KWH
from meterlens.functions.clock import local_date
from meterlens.functions.slot_sets import SLOT_SET_COLUMNS, collect_slots, count_slots
from meterlens.functions.units import kwh_to_kw
from meterlens.operators.completeness import daily_record_counts
from meterlens.operators.customers import contracted_power, exceeds_contract
from meterlens.operators.joins import Lookup
from meterlens.operators.outliers import filter_by_cap
from meterlens.operators.profiles import period_totals, slot_profile
from meterlens.sources.tables import get_table_path, write_parquet
from meterlens.streaming.base import MergingStream


class DailyCompleteness(MergingStream):
    """Counts records and distinct quarter-hours per customer and day, and flags complete days."""

    inputs = ("household_readings",)
    table = "days"
    schema = "id BIGINT, local_date DATE, n_records BIGINT, slots_low BIGINT, slots_high BIGINT"

    def select(self, readings: DataFrame) -> DataFrame:
        return filter_by_cap(readings, "value", HOUSEHOLD_CAP_KWH).select(
            "id", "datetime"
        )

    def summarise(self, batch: DataFrame) -> DataFrame:
        return daily_record_counts(batch, "datetime", *collect_slots("datetime"))

    def merge(self, stored: DataFrame, partials: DataFrame) -> DataFrame:
        return (
            stored.unionByName(partials)
            .groupBy("id", "local_date")
            .agg(
                F.sum("n_records").alias("n_records"),
                *(F.bit_or(name).alias(name) for name in SLOT_SET_COLUMNS),
                self.period_of("local_date").alias("period"),
            )
        )

    def result(self) -> DataFrame:
        is_complete = (F.col("n_records") >= COMPLETE_DAY_RECORDS).alias("complete")
        return self.current().select(
            "id", "local_date", "n_records", count_slots().alias("n_slots"), is_complete
        )


class SlotProfile(MergingStream):
    """Maintains the quarter-hour load profile, recomputed from totals per date and quarter-hour."""

    inputs = ("household_readings",)
    table = "slot_totals"
    schema = "datetime BIGINT, total DOUBLE, n BIGINT"

    # The table size depends only on the date range, so compacting on every batch is cheap.
    compact_every = 1

    def select(self, readings: DataFrame) -> DataFrame:
        return filter_by_cap(readings, "value", HOUSEHOLD_CAP_KWH).select(
            "datetime", "value"
        )

    def summarise(self, batch: DataFrame) -> DataFrame:
        return period_totals(batch, "value")

    def merge(self, stored: DataFrame, partials: DataFrame) -> DataFrame:
        return (
            stored.unionByName(partials)
            .groupBy("datetime")
            .agg(
                F.sum("total").alias("total"),
                F.sum("n").alias("n"),
                self.period_of(local_date("datetime")).alias("period"),
            )
        )

    def publish(self, periods: list[int] | None) -> None:
        write_parquet(self.result(), get_table_path(self.output, "slot_profile"))

    def result(self) -> DataFrame:
        return slot_profile(self.current()).select(
            "slot",
            "n_days",
            F.col("n").alias("n_readings"),
            F.col("mean").alias("mean_kwh"),
        )


class ContractAlerts(MergingStream):
    """Maintains one alert per customer and day on which readings exceed the contracted power.

    Each alert stores its distinct timestamps so that duplicate readings have no effect. The array
    size is bounded by the number of seconds in a day.
    """

    inputs = ("household_readings",)
    static_inputs = ("customer_export",)
    table = "alerts"
    schema = "id BIGINT, local_date DATE, contract_w DOUBLE, instants ARRAY<BIGINT>, peak_kw DOUBLE"

    def __init__(
        self, spark: SparkSession, output: str, customers: DataFrame, **options
    ):
        super().__init__(spark, output, **options)
        self.contracts = Lookup.of(contracted_power(customers), "id")

    def select(self, readings: DataFrame) -> DataFrame:
        return readings.select("id", "datetime", "value")

    def summarise(self, batch: DataFrame) -> DataFrame:
        return (
            self.contracts.join(batch)
            .filter(exceeds_contract())
            .groupBy("id", local_date("datetime").alias("local_date"), "contract_w")
            .agg(
                F.collect_set("datetime").alias("instants"),
                kwh_to_kw(F.max("value")).alias("peak_kw"),
            )
        )

    def merge(self, stored: DataFrame, partials: DataFrame) -> DataFrame:
        return (
            stored.unionByName(partials)
            .groupBy("id", "local_date")
            .agg(
                F.max("contract_w").alias("contract_w"),
                F.array_distinct(F.flatten(F.collect_list("instants"))).alias(
                    "instants"
                ),
                F.max("peak_kw").alias("peak_kw"),
                self.period_of("local_date").alias("period"),
            )
        )

    def result(self) -> DataFrame:
        return self.current().select(
            "id",
            "local_date",
            "contract_w",
            F.size("instants").cast("long").alias("n_instants"),
            F.array_min("instants").alias("first_datetime"),
            "peak_kw",
        )
