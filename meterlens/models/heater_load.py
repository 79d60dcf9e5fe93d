"""Estimate the water heater load in each 15-minute slot from the total household load."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlens.constants import QUARTER_HOUR
from meterlens.functions.clock import local_month
from meterlens.models.folds import NO_FOLD, assign_fold
from meterlens.models.ridge import RidgeRegression, rmse
from meterlens.operators.heaters import household_and_heater_load, household_load
from meterlens.operators.joins import Lookup, semi_join_any
from meterlens.sources.tables import write_scratch_table, get_table_path, write_tables

# Knots for a piecewise linear response, since a heater is either off or draws 1 to 2 kW.
_KNOTS_W = (250, 500, 1000, 1500, 2000)
_CLIPPED_FEATURES = {
    f"{name}_to_{w}": (name, w) for name in ("household_w", "excess") for w in _KNOTS_W
}

_RIDGE = RidgeRegression(
    ("household_w", "before", "after", "floor", *_CLIPPED_FEATURES), "heater_w"
)


def train(households: DataFrame, heaters: DataFrame, output: str) -> DataFrame:
    """Return ``(id, slot_start, household_w, heater_w, predicted_w)`` where both loads exist."""
    load = household_and_heater_load(semi_join_any(households, heaters), heaters)
    labeled = _with_neighbor_features(load).filter(F.col("heater_w").isNotNull())
    examples = _with_piecewise_features(
        write_scratch_table(labeled, "heater-load")
    ).withColumn("fold", assign_fold("id"))
    models = _RIDGE.cross_fit(examples)
    predictions = _predict(examples, models, "heater_w")
    report = predictions.agg(
        F.count_distinct("id").alias("n_customers"),
        F.count("*").alias("n_slots"),
        rmse("predicted_w", "heater_w").alias("rmse_w"),
        F.stddev_pop("heater_w").alias("heater_std_w"),
    )
    write_tables(
        {"report": report, "model": models.table.filter(F.col("fold") == NO_FOLD)},
        output,
    )
    return predictions


def apply(households: DataFrame, model_dir: str) -> DataFrame:
    """Return ``(id, slot_start, household_w, predicted_w)`` for homes with an unmetered heater."""
    model = Lookup.of(
        households.sparkSession.read.parquet(get_table_path(model_dir, "model")), "fold"
    )
    examples = _with_piecewise_features(
        _with_neighbor_features(household_load(households))
    )
    return _predict(examples.withColumn("fold", F.lit(NO_FOLD)), model)


def _with_neighbor_features(load: DataFrame) -> DataFrame:
    """Add the load of the previous and next slots, and a centered rolling minimum."""
    month_window = Window.partitionBy("id", "month").orderBy("datetime")

    def rolling_min(start_offset: int, end_offset: int) -> Column:
        frame = month_window.rangeBetween(
            start_offset * QUARTER_HOUR, end_offset * QUARTER_HOUR
        )
        return F.coalesce(F.min("household_w").over(frame), "household_w")

    return load.withColumn("month", local_month("datetime")).withColumns(
        {
            "before": rolling_min(-1, -1),
            "after": rolling_min(1, 1),
            "floor": rolling_min(-3, 3),
        }
    )


def _with_piecewise_features(load: DataFrame) -> DataFrame:
    return load.withColumn("excess", F.col("household_w") - F.col("floor")).withColumns(
        {
            feature: F.least(name, F.lit(watts))
            for feature, (name, watts) in _CLIPPED_FEATURES.items()
        }
    )


def _predict(examples: DataFrame, models: Lookup, *extra_cols: str) -> DataFrame:
    return models.join(examples, "left").select(
        "id",
        F.col("datetime").alias("slot_start"),
        "household_w",
        *extra_cols,
        F.greatest(_RIDGE.estimate(), F.lit(0.0)).alias("predicted_w"),
    )
