"""Classify an appliance's type from its plug readings."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlens.constants import QUARTER_HOUR
from meterlens.functions.clock import count_intervals
from meterlens.functions.parsing import normalize_label
from meterlens.models.folds import cross_fit
from meterlens.operators.joins import union_all
from meterlens.session import run_concurrently
from meterlens.sources.scratch import checkpoint
from meterlens.sources.tables import write_tables

# An appliance drawing at most this many watts is considered off or on standby.
_STANDBY_W = 10


def train(readings: DataFrame, appliances: DataFrame, output_dir: str) -> DataFrame:
    """Train the classifier and return out-of-fold ``(meter_id, known_type, predicted_type)``.

    Only meters with at least an hour's worth of readings are included.
    """
    meters = extract_meter_features(readings)
    examples = checkpoint(meters.join(get_known_types(appliances), "meter_id", "left"))
    # Trees differ only by random feature selection, since bootstrap samples would depend on row order.
    forest = RandomForestClassifier(
        numTrees=20, maxDepth=7, featureSubsetStrategy="1", bootstrap=False, seed=1
    )
    indexer = StringIndexer(inputCol="known_type", outputCol="label")
    folds, final_model = cross_fit(
        Pipeline(stages=[indexer, forest]), examples, "meter_id", "known_type"
    )
    predictions = checkpoint(
        union_all(_predict_types(fold_df, model) for fold_df, model in folds)
    )

    is_correct = (F.col("known_type") == F.col("predicted_type")).cast("double")
    report = (
        predictions.filter(F.col("known_type").isNotNull())
        .rollup("known_type")
        .agg(F.count("*").alias("n_meters"), F.avg(is_correct).alias("accuracy"))
    )
    if final_model is not None:
        run_concurrently(
            readings.sparkSession,
            lambda: write_tables({"report": report}, output_dir),
            lambda: final_model.write().overwrite().save(f"{output_dir}/model"),
        )
    return predictions


def apply(readings: DataFrame, model_dir: str) -> DataFrame:
    """Return ``(meter_id, predicted_type)`` for new meters using the saved model."""
    return _predict_types(
        extract_meter_features(readings), PipelineModel.load(f"{model_dir}/model")
    )


def get_known_types(appliances: DataFrame) -> DataFrame:
    """Return ``(meter_id, known_type)`` for the meters listed under exactly one type."""
    label = normalize_label("appl_type")
    unique_type = F.when(F.min(label) == F.max(label), F.min(label))
    return appliances.groupBy("meter_id").agg(unique_type.alias("known_type")).dropna()


def extract_meter_features(readings: DataFrame, min_values: int = 60) -> DataFrame:
    """Return ``(meter_id, features)``: power levels and spread, duty cycle and run duration."""
    power = F.col("apower")
    slot = count_intervals("datetime", QUARTER_HOUR)
    is_on = power > _STANDBY_W
    meters = readings.groupBy("meter_id").agg(
        F.count(power).alias("n"),
        F.count_if(is_on).alias("n_on"),
        F.approx_count_distinct(F.when(is_on, slot)).alias("slots_on"),
        F.percentile_approx(F.when(is_on, power), [0.15, 0.5, 0.85]).alias("levels"),
        F.avg(F.when(power.between(0, _STANDBY_W), power)).alias("standby"),
    )
    p15, median, p85 = (F.col("levels")[i] for i in range(3))
    features = (
        p15,
        median,
        p85,
        p85 / p15,
        F.round("standby", 2),
        F.try_divide("n_on", "n"),
        F.try_divide("n_on", "slots_on"),
    )
    vector = array_to_vector(
        F.array(*(F.coalesce(feature, F.lit(0.0)) for feature in features))
    )
    return meters.filter(F.col("n") >= min_values).select(
        "meter_id", vector.alias("features")
    )


def _predict_types(meters: DataFrame, model: PipelineModel | None) -> DataFrame:
    passthrough_cols = meters.drop("features").columns
    if model is None:
        return meters.select(
            *passthrough_cols, F.lit(None).cast("string").alias("predicted_type")
        )
    predicted = F.get(F.lit(model.stages[0].labels), F.col("prediction").cast("int"))
    return (
        model.stages[1]
        .transform(meters)
        .select(*passthrough_cols, predicted.alias("predicted_type"))
    )
