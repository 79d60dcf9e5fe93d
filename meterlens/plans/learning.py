"""Model training jobs. Reports and models are written to ``output`` or a scratch directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.models import (
    appliance_load,
    appliance_types,
    forecast,
    gap_fill,
    heater_load,
    heater_owners,
    peers,
)
from meterlens.models.load_shapes import (
    cluster_shapes,
    compute_load_shapes,
    compute_principal_components,
)
from meterlens.models.unusual_days import detect_anomalous_days
from meterlens.operators.appliances import readable
from meterlens.sources.dataset import load_table
from meterlens.sources.scratch import create_scratch_dir


def load_shape_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group customers into five clusters by daily load shape."""
    return cluster_shapes(
        compute_load_shapes(_load_household_readings(spark, data_dir)),
        _resolve_output_dir(spark, output),
    )


def load_shape_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top three principal components of the customers' daily load shapes."""
    return compute_principal_components(
        compute_load_shapes(_load_household_readings(spark, data_dir))
    )


def similar_customers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Find each customer's ``k`` nearest neighbours by daily load shape, with their consumption."""
    return peers.find_similar_customers(
        compute_load_shapes(_load_household_readings(spark, data_dir)), k
    )


def heater_owner_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """How likely each home is to have an electric water heater, from its household readings."""
    heaters_df = load_table(spark, data_dir, "heater_readings")
    return heater_owners.train(
        _load_household_readings(spark, data_dir),
        heaters_df,
        _resolve_output_dir(spark, output),
    )


def heater_load_disaggregation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the water heater load per 15-minute interval from the household total."""
    heaters_df = load_table(spark, data_dir, "heater_readings")
    return heater_load.train(
        _load_household_readings(spark, data_dir),
        heaters_df,
        _resolve_output_dir(spark, output),
    )


def appliance_type_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each plug meter's appliance type from its readings, including unlabelled meters."""
    appliances_df = load_table(spark, data_dir, "appliances")
    return appliance_types.train(
        _load_plug_readings(spark, data_dir),
        appliances_df,
        _resolve_output_dir(spark, output),
    )


def appliance_load_disaggregation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate each house's hourly load per appliance type from its main meter."""
    return appliance_load.train(
        load_table(spark, data_dir, "house_totals"),
        _load_plug_readings(spark, data_dir),
        load_table(spark, data_dir, "appliances"),
        _resolve_output_dir(spark, output),
    )


def day_ahead_load_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backtest a day-ahead forecast of each customer's hourly load."""
    return forecast.train(
        _load_household_readings(spark, data_dir), _resolve_output_dir(spark, output)
    )


def learned_gap_fill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute missing 15-minute household readings, plus a sample masked for evaluation."""
    return gap_fill.train(
        _load_household_readings(spark, data_dir), _resolve_output_dir(spark, output)
    )


def unusual_consumption_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customer-days by anomaly score against each customer's baseline, highest first."""
    return detect_anomalous_days(_load_household_readings(spark, data_dir)).orderBy(
        F.desc("score"), "id", "local_date"
    )


def _load_household_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "household_readings")


def _load_plug_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return readable(load_table(spark, data_dir, "appliance_readings"))


def _resolve_output_dir(spark: SparkSession, output: str | None) -> str:
    return output or create_scratch_dir(spark, "training")
