"""Estimate a house's hourly load per appliance type from its main meter.

Each type has a characteristic power draw, so the features are the fraction of each hour's minutes
spent in each power band above the day's base load. A separate model is fitted per appliance type.
"""

from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlens.constants import HOUR, MINUTE
from meterlens.functions.clock import floor_to
from meterlens.functions.units import wh_to_watts
from meterlens.models.folds import NO_FOLD, assign_fold
from meterlens.models.ridge import RidgeRegression, rmse
from meterlens.operators.appliances import measured_plug_hours
from meterlens.operators.joins import Lookup
from meterlens.operators.steps import aggregate_by_step_with_date
from meterlens.sources.tables import write_scratch_table, get_table_path, write_tables

_BAND_EDGES_W = (50, 150, 300, 500, 750, 1000, 1300, 1650, 2000, 2400, 3000, 4000, 6000)
_BANDS = {f"share_to_{high}": (low, high) for low, high in pairwise(_BAND_EDGES_W)}

_RIDGE = RidgeRegression(tuple(_BANDS), "actual_w")


def train(
    totals: DataFrame, readings: DataFrame, appliances: DataFrame, output_dir: str
) -> DataFrame:
    """Train per-type models and return out-of-fold predictions for hours with main and plug readings.

    The result has columns ``(customer_id, appl_type, hour_start, actual_w, predicted_w)``.
    """
    actual = (
        measured_plug_hours(readings)
        .join(_normalize_appliances(appliances), "meter_id")
        .groupBy("customer_id", "appl_type", F.col("datetime").alias("hour_start"))
        .agg(F.sum("apower").alias("actual_w"))
    )
    examples = actual.join(
        extract_hourly_features(totals), ["customer_id", "hour_start"]
    )
    examples = write_scratch_table(
        examples.withColumn("fold", assign_fold("customer_id")), "appliance-load"
    )
    models = _RIDGE.cross_fit(examples, ["appl_type"])
    predictions = _predict(examples, models, "actual_w")
    report = predictions.groupBy("appl_type").agg(
        F.count_distinct("customer_id").alias("n_houses"),
        F.count("*").alias("n_hours"),
        rmse("predicted_w", "actual_w").alias("rmse_w"),
        F.stddev_pop("actual_w").alias("actual_std_w"),
    )
    write_tables(
        {"report": report, "model": models.table.filter(F.col("fold") == NO_FOLD)},
        output_dir,
    )
    return predictions


def apply(totals: DataFrame, house_types: DataFrame, model_dir: str) -> DataFrame:
    """Return hourly ``predicted_w`` per ``(customer_id, appl_type)`` for houses without plug meters."""
    saved_models = totals.sparkSession.read.parquet(get_table_path(model_dir, "model"))
    types = _normalize_appliances(house_types.select("customer_id", "appl_type"))
    examples = (
        extract_hourly_features(totals)
        .join(types, "customer_id")
        .withColumn("fold", F.lit(NO_FOLD))
    )
    return _predict(examples, Lookup.of(saved_models, ["appl_type", "fold"]))


def extract_hourly_features(totals: DataFrame) -> DataFrame:
    """Return the fraction of minutes in each band above base load, per house and measured hour."""
    measured = totals.filter(F.col("aenergy").isNotNull())
    load = F.greatest(wh_to_watts("aenergy"), F.lit(0.0))
    base_load = F.min(load).over(Window.partitionBy("customer_id", "local_date"))
    excess = F.col("excess")
    band_shares = (
        F.avg(((excess > low) & (excess <= high)).cast("double")).alias(name)
        for name, (low, high) in _BANDS.items()
    )
    return (
        aggregate_by_step_with_date(measured, ["aenergy"], MINUTE, key="customer_id")
        .withColumn("excess", load - base_load)
        .groupBy("customer_id", floor_to("datetime", HOUR).alias("hour_start"))
        .agg(*band_shares)
    )


def _normalize_appliances(appliances: DataFrame) -> DataFrame:
    return (
        appliances.withColumn("appl_type", F.lower(F.trim("appl_type")))
        .dropna()
        .distinct()
    )


def _predict(examples: DataFrame, models: Lookup, *passthrough_cols: str) -> DataFrame:
    predicted = F.greatest(_RIDGE.estimate(), F.lit(0.0)).alias("predicted_w")
    joined = models.join(examples, "left")
    return joined.select(
        "customer_id", "appl_type", "hour_start", *passthrough_cols, predicted
    )
