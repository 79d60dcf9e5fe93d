"""Day-ahead forecast of each customer's hourly load.

Features use only earlier local dates. The backtest retrains at the start of each month on all
previous months (an expanding window), so no data leaks from the forecast day or later.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlens.constants import DAY, HOUR, HOUSEHOLD_CAP_KWH
from meterlens.functions.clock import day_start, local_date, local_hour, month_number
from meterlens.functions.units import kwh_to_watts
from meterlens.models.ridge import RidgeRegression, rmse
from meterlens.operators.joins import Lookup, union_all
from meterlens.operators.layout import repartition_by_keys
from meterlens.operators.outliers import filter_by_cap
from meterlens.operators.steps import aggregate_by_step
from meterlens.sources.tables import write_scratch_table, get_table_path, write_tables

BACKTEST_START = date(2019, 9, 1)

_HISTORY_DAYS = 28

# Sentinel month key for the final model, which is trained on all data.
_FUTURE_MONTH = 999912

_RIDGE = RidgeRegression(
    ("hour_yesterday", "hour_usually", "level_yesterday", "level_usually"), "actual_w"
)


def train(readings: DataFrame, output: str, start: date = BACKTEST_START) -> DataFrame:
    """Train and backtest the forecast, writing the final model and a report to ``output``.

    Returns ``(id, hour_start, actual_w, baseline_w, forecast_w)`` from ``start`` onward.
    The baseline is the load 24 hours earlier; hours without a baseline are not scored.
    """
    lag_24h_window = (
        Window.partitionBy("id").orderBy("hour_start").rangeBetween(-DAY, -DAY)
    )
    hourly = repartition_by_keys(_hourly_load(readings), "id", n_rows=readings.count())
    hourly = hourly.withColumn("baseline_w", F.max("actual_w").over(lag_24h_window))
    examples = _with_history_features(hourly).withColumn(
        "month", month_number("local_date")
    )
    examples = write_scratch_table(examples, "forecast")

    monthly_sums = _RIDGE.products(
        examples.filter(F.col("level_usually").isNotNull()), ["month"]
    )
    month_window = Window.partitionBy("i", "j").orderBy("month")
    next_month = F.lead("month", 1, _FUTURE_MONTH).over(month_window).alias("month")
    cumulative_sums = monthly_sums.select(
        next_month, "i", "j", F.sum("total").over(month_window).alias("total")
    )
    models = Lookup.of(_RIDGE.solve(cumulative_sums, ["month"]), "month")

    test_examples = examples.filter(
        F.col("baseline_w").isNotNull() & (F.col("local_date") >= start)
    )
    forecasts = models.join(test_examples, "left").select(
        "id", "hour_start", "actual_w", "baseline_w", _forecast()
    )
    report = forecasts.agg(
        F.count("*").alias("n_hours"),
        rmse("forecast_w", "actual_w").alias("forecast_rmse_w"),
        rmse("baseline_w", "actual_w").alias("baseline_rmse_w"),
    )
    write_tables(
        {
            "report": report,
            "model": models.table.filter(F.col("month") == _FUTURE_MONTH),
        },
        output,
    )
    return forecasts


def apply(readings: DataFrame, model_dir: str, day: date) -> DataFrame:
    """Return ``(id, hour_start, forecast_w)`` on ``day`` for customers with recent readings."""
    history_start, midnight, end = (
        day_start(F.lit(day) + offset) for offset in (-_HISTORY_DAYS, 0, 1)
    )
    recent = readings.filter(
        (F.col("datetime") >= history_start) & (F.col("datetime") < midnight)
    )
    history = _hourly_load(recent)
    hours = F.explode(F.sequence(midnight, end - HOUR, F.lit(HOUR))).alias("hour_start")
    target_hours = history.select("id").distinct().select("id", hours)
    all_hours = repartition_by_keys(
        union_all([history, target_hours]), "id", n_rows=recent.count()
    )
    examples = _with_history_features(all_hours).filter(F.col("local_date") == day)
    model = Lookup.of(
        readings.sparkSession.read.parquet(get_table_path(model_dir, "model")), "month"
    )
    with_weights = model.join(
        examples.withColumn("month", F.lit(_FUTURE_MONTH)), "left"
    )
    return with_weights.select("id", "hour_start", _forecast())


def _hourly_load(readings: DataFrame) -> DataFrame:
    hourly = aggregate_by_step(
        filter_by_cap(readings, "value", HOUSEHOLD_CAP_KWH), ["value"], HOUR
    )
    return hourly.select(
        "id",
        F.col("datetime").alias("hour_start"),
        kwh_to_watts("value").alias("actual_w"),
    )


def _with_history_features(hourly: DataFrame) -> DataFrame:
    """Add trailing-mean features. The input is pre-aggregated to one row per customer and hour."""

    def trailing_mean(n_days: int, *partition_cols: str) -> Column:
        date_window = Window.partitionBy("id", *partition_cols).orderBy("day_number")
        return F.avg("actual_w").over(date_window.rangeBetween(-n_days, -1))

    with_local_time = hourly.withColumns(
        {"local_date": local_date("hour_start"), "hour": local_hour("hour_start")}
    )
    return (
        with_local_time.withColumn("day_number", F.unix_date("local_date"))
        .withColumn("level_usually", trailing_mean(_HISTORY_DAYS))
        .withColumn("level_yesterday", F.coalesce(trailing_mean(1), "level_usually"))
        .withColumn(
            "hour_usually",
            F.coalesce(trailing_mean(_HISTORY_DAYS, "hour"), "level_usually"),
        )
        .withColumn(
            "hour_yesterday", F.coalesce(trailing_mean(1, "hour"), "hour_usually")
        )
    )


def _forecast() -> Column:
    """Return the non-negative prediction, or the hour's trailing mean if there is no model yet."""
    estimate = F.coalesce(_RIDGE.estimate(), "hour_usually")
    return F.greatest(estimate, F.lit(0.0)).alias("forecast_w")
