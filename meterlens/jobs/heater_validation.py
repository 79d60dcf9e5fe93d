"""Validation of water heater readings, on their own and against household totals.

Text input is parsed once into a scratch table. Rows with an unparseable timestamp or id are written
to ``malformed_rows`` and excluded from all bounds and metrics.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.constants import HOUSEHOLD_OUTLIER_THRESHOLD_KWH, MINUTE, QUARTER_HOUR
from meterlens.functions.units import kwh_to_watts
from meterlens.operators.heaters import (
    daily_usage,
    heater_grid,
    heater_share,
    household_grid,
    with_switch_on_flag,
)
from meterlens.operators.joins import (
    labelled_union,
    overlap_counts,
    full_outer_join_summaries,
    union_all,
)
from meterlens.operators.outliers import Cleaning
from meterlens.operators.profiles import period_totals
from meterlens.operators.resample import clip_to_range, common_time_range, expand_grid
from meterlens.operators.statistics import combine_series_extents
from meterlens.session import run_concurrently
from meterlens.sources.csv_files import read_csv
from meterlens.sources.dataset import load_table, read_table
from meterlens.sources.schemas import HOUSEHOLD_FILE_SCHEMA
from meterlens.sources.scratch import checkpoint, scratch_space
from meterlens.sources.tables import get_table_path, write_parquet, write_tables


def clean_and_refill(
    spark: SparkSession, source: str, output: str
) -> dict[str, DataFrame]:
    """Remove each heater's outliers and resample its series to exactly one flagged row per minute.

    ``cleaning_audit`` reports the row counts before and after outlier removal.
    """
    with scratch_space(spark, "heaters") as scratch_dir:
        parsed = write_parquet(
            read_table(spark, source, "heater_readings"), f"{scratch_dir}/heaters"
        )
        heaters = Cleaning.trimmed(parsed.filter(~_is_malformed()), "power")
        tables = {
            "malformed_rows": _malformed_rows({"heater_readings": parsed}),
            "cleaning_audit": heaters.audit("heater_readings"),
            "heater_minutes": _get_heater_minutes(
                heater_grid(heaters.readings, ends=heaters.ends())
            ),
        }
        return write_tables(tables, output)


def validate_heaters(
    spark: SparkSession, data_set: str, output: str
) -> dict[str, DataFrame]:
    """Compute the heaters' share of household load per quarter-hour of the day from raw readings.

    ``data_set`` must contain ``heater_readings`` and a ``heater_cohort`` directory with headerless
    extracts of the same customers' household readings. Each gap-filled series is materialized once
    and reused to derive the daily usage and the shares.
    """
    with scratch_space(spark, "heaters") as scratch_dir:

        def resample_heaters() -> tuple[DataFrame, Cleaning, DataFrame]:
            readings = load_table(spark, data_set, "heater_readings")
            parsed = write_parquet(readings, f"{scratch_dir}/heaters")
            heaters = _materialize_series_stats(
                Cleaning.trimmed(parsed.filter(~_is_malformed()), "power")
            )
            grid = with_switch_on_flag(
                heater_grid(heaters.readings, ends=heaters.ends())
            )
            return parsed, heaters, write_parquet(grid, f"{scratch_dir}/grid")

        def resample_households() -> tuple[DataFrame, Cleaning, DataFrame]:
            cohort = read_csv(
                spark, f"{data_set}/heater_cohort", HOUSEHOLD_FILE_SCHEMA, header=False
            )
            parsed = write_parquet(
                cohort.select("datetime", "id", "value"), f"{scratch_dir}/cohort"
            )
            readings = parsed.filter(~_is_malformed())
            households = _materialize_series_stats(
                Cleaning.capped(readings, "value", HOUSEHOLD_OUTLIER_THRESHOLD_KWH)
            )
            grid = household_grid(households.readings, ends=households.ends()).drop(
                "local_date"
            )
            slots = expand_grid(grid, QUARTER_HOUR).withColumnRenamed(
                "datetime", "slot_start"
            )
            return (
                parsed,
                households,
                write_parquet(slots, get_table_path(output, "household_slots")),
            )

        (raw_heaters, heaters, grid), (cohort, households, slots) = run_concurrently(
            spark, resample_heaters, resample_households
        )
        tables = {
            "heater_minutes": _get_heater_minutes(grid),
            "daily_usage": daily_usage(grid),
            "overview": _summarize_subsets(
                {"heater": heaters.series, "household": households.series}
            ),
            "malformed_rows": _malformed_rows(
                {"heater_readings": raw_heaters, "heater_cohort": cohort}
            ),
            "cleaning_audit": union_all(
                [heaters.audit("heater_readings"), households.audit("heater_cohort")]
            ),
        }

        def write_shares() -> dict[str, DataFrame]:
            time_range = common_time_range(
                _get_raw_time_bounds(heaters), _get_raw_time_bounds(households)
            )

            def compute_totals(readings: DataFrame, watts: Column | str) -> DataFrame:
                return period_totals(clip_to_range(readings, time_range), watts)

            household_totals = compute_totals(
                slots.withColumnRenamed("slot_start", "datetime"), kwh_to_watts("value")
            )
            heater_totals = {
                "heater_share": compute_totals(expand_grid(grid, MINUTE), "power"),
                "raw_heater_share": compute_totals(
                    raw_heaters.filter(~_is_malformed()), "power"
                ),
            }
            shares = {
                name: heater_share(household_totals, df)
                for name, df in heater_totals.items()
            }
            return write_tables(shares, output)

        written_tables, shares = run_concurrently(
            spark, lambda: write_tables(tables, output), write_shares
        )
        return written_tables | shares | {"household_slots": slots}


def _is_malformed() -> Column:
    return F.col("datetime").isNull() | F.col("id").isNull()


def _malformed_rows(parsed_tables: dict[str, DataFrame]) -> DataFrame:
    return labelled_union(parsed_tables, "table_name").filter(_is_malformed())


def _materialize_series_stats(cleaning: Cleaning) -> Cleaning:
    """Checkpoint the per-series statistics so they are not recomputed for each report."""
    return replace(cleaning, series=checkpoint(cleaning.series))


def _get_raw_time_bounds(cleaning: Cleaning) -> DataFrame:
    bounds = F.explode(F.array("first_datetime", "last_datetime"))
    return cleaning.series.select(bounds.alias("datetime"))


def _get_heater_minutes(grid: DataFrame) -> DataFrame:
    minutes = expand_grid(grid.drop("local_date", "switches_on"), MINUTE)
    return minutes.withColumnRenamed("datetime", "minute_start")


def _summarize_subsets(series: dict[str, DataFrame]) -> DataFrame:
    """Return each subset's size, time range and number of ids shared with the other subset."""
    extents = labelled_union(
        {name: combine_series_extents(df) for name, df in series.items()}, "subset"
    )
    overlap = overlap_counts(series).select(
        "subset", F.col("n_in").alias("n_common_ids")
    )
    return full_outer_join_summaries([extents, overlap], ["subset"])
