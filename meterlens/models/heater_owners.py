"""Which homes have an electric water heater, judged from their household readings alone.

A heater shows as frequent jumps of about a kilowatt, so a home is described by how often its load,
and the change in its load, fall into each of some bands.
"""

from itertools import pairwise

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlens.constants import (
    HOUSEHOLD_OUTLIER_THRESHOLD_KWH,
    QUARTER_HOUR,
    SLOTS_PER_DAY,
)
from meterlens.functions.units import kwh_to_watts
from meterlens.models.folds import cross_fit
from meterlens.operators.joins import distinct_keys, union_all
from meterlens.operators.outliers import filter_by_cap
from meterlens.operators.steps import aggregate_by_step_with_date
from meterlens.session import run_concurrently
from meterlens.sources.scratch import checkpoint
from meterlens.sources.tables import write_tables

_BANDS_W = tuple(pairwise((100, 200, 400, 800, 1200, 2000, 9000)))


def train(households: DataFrame, heaters: DataFrame, output: str) -> DataFrame:
    """Return ``(id, n_readings, has_heater, score)`` for homes with at least a day of readings."""
    owners = distinct_keys(heaters).withColumn("label", F.lit(1.0))
    features_df = extract_household_features(households)
    examples = checkpoint(features_df.join(owners, "id", "left").fillna(0, ["label"]))
    estimator = LogisticRegression(family="binomial", regParam=0.01, maxIter=20)
    folds, final_model = cross_fit(estimator, examples, "id", "label")
    scored = checkpoint(union_all(_score(fold_df, model) for fold_df, model in folds))

    def write_report() -> None:
        auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(scored)
        report = scored.agg(
            F.count("*").alias("n_customers"),
            F.count_if(F.col("label") > 0).alias("n_owners"),
            F.when(F.min("label") < F.max("label"), auc).alias("auc"),
        )
        write_tables({"report": report}, output)

    if final_model is not None:
        save_model = final_model.write().overwrite().save
        run_concurrently(
            households.sparkSession, write_report, lambda: save_model(f"{output}/model")
        )
    return scored.select(
        "id", "n_readings", (F.col("label") > 0).alias("has_heater"), "score"
    )


def apply(households: DataFrame, model_dir: str) -> DataFrame:
    """Score new customers with the saved model and return ``(id, n_readings, score)``."""
    return _score(
        extract_household_features(households),
        LogisticRegressionModel.load(f"{model_dir}/model"),
    )


def extract_household_features(
    households: DataFrame, min_readings: int = SLOTS_PER_DAY
) -> DataFrame:
    """Return ``(id, n_readings, features)`` for homes with at least ``min_readings`` values."""
    valid_readings = filter_by_cap(households, "value", HOUSEHOLD_OUTLIER_THRESHOLD_KWH)
    load = kwh_to_watts("value")
    load_change = F.col("jump")
    day_window = Window.partitionBy("id", "local_date").orderBy("datetime")
    summary_stats = (F.avg(F.abs(load)), F.stddev_pop(load), F.avg(load_change))
    band_shares = [
        F.avg(((watts > low) & (watts <= high)).cast("double"))
        for watts in (load, load_change)
        for low, high in _BANDS_W
    ]
    features = [*map(F.log1p, summary_stats), *map(F.sqrt, band_shares)]
    features_df = (
        aggregate_by_step_with_date(valid_readings, ["value"], QUARTER_HOUR)
        .withColumn("jump", F.abs(load - F.lag(load).over(day_window)))
        .groupBy("id")
        .agg(
            F.array(*(F.coalesce(feature, F.lit(0.0)) for feature in features)).alias(
                "features"
            )
        )
    )
    default_features = F.array_repeat(F.lit(0.0), len(features))
    return (
        households.groupBy("id")
        .agg(F.count("value").alias("n_readings"))
        .filter(F.col("n_readings") >= min_readings)
        .join(features_df, "id", "left")
        .withColumn(
            "features", array_to_vector(F.coalesce("features", default_features))
        )
    )


def _score(features_df: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """Replace ``features`` with ``score``, the probability of a heater (0.5 without a model)."""
    log_odds = F.lit(0.0)
    if model is not None:
        weights = F.lit(model.coefficients.toArray().tolist())
        terms = F.zip_with(
            vector_to_array("features"), weights, lambda x, weight: x * weight
        )
        log_odds = F.aggregate(
            terms, F.lit(model.intercept), lambda acc, term: acc + term
        )
    return features_df.withColumn("score", 1 / (1 + F.exp(-log_odds))).drop("features")
