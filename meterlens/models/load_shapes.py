"""Daily load shapes of customers, with k-means clustering and principal component analysis.

A shape is a customer's 24 hourly means normalized to sum to one, so it captures when energy is used
rather than how much.
"""

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlens.constants import HOUSEHOLD_CAP_KWH, TIME_ZONE
from meterlens.functions.clock import local_hour
from meterlens.functions.units import match_precision, kwh_to_kw
from meterlens.operators.joins import join_lookup
from meterlens.operators.selection import top_k_rows
from meterlens.sources.scratch import checkpoint
from meterlens.sources.tables import get_table_path, write_parquet

_HOURS = 24

# Round shapes so that floating-point summation order cannot make identical shapes differ.
_DECIMALS = 13

_MAX_ATTEMPTS = 10


def compute_load_shapes(
    readings: DataFrame, cap: float = HOUSEHOLD_CAP_KWH, tz: str = TIME_ZONE
) -> DataFrame:
    """Return checkpointed ``(id, shape, daily_kwh)`` for customers with all 24 hours and usage."""
    sorted_means = F.sort_array(F.collect_list(F.struct("hour", "mean")))["mean"]
    shape = F.transform("means", lambda mean: F.round(mean / F.col("total"), _DECIMALS))
    return checkpoint(
        readings.filter(F.col("value").between(0, match_precision("value", cap)))
        .groupBy("id", local_hour("datetime", tz).alias("hour"))
        .agg(F.avg("value").alias("mean"))
        .groupBy("id")
        .agg(sorted_means.alias("means"), F.sum("mean").alias("total"))
        .filter((F.size("means") == _HOURS) & (F.col("total") > 0))
        .select("id", shape.alias("shape"), kwh_to_kw("total").alias("daily_kwh"))
    )


def cluster_shapes(
    shapes: DataFrame, output: str, k: int = 5, seed: int = 1
) -> DataFrame:
    """Return k-means ``(id, peak_share, cluster, distance)``; write cluster sizes and centroids."""
    assigned = _assign_clusters(shapes, k, seed)
    mean_shape = F.array(*(F.avg(F.col("shape")[hour]) for hour in range(_HOURS)))
    clusters = assigned.groupBy("cluster").agg(
        F.count("*").alias("n_customers"), mean_shape.alias("mean_shape")
    )
    clusters = write_parquet(clusters, get_table_path(output, "clusters"))
    return join_lookup(assigned, clusters, "cluster").select(
        "id",
        F.array_max("shape").alias("peak_share"),
        "cluster",
        _distance("shape", "mean_shape").alias("distance"),
    )


def compute_principal_components(shapes: DataFrame, k: int = 3) -> DataFrame:
    """Return ``(component, hour, loading, variance_share)`` for the top ``k`` components.

    Signs are normalized so that each component's largest absolute loading is positive. The result
    is empty if there are ``k`` or fewer distinct shapes.
    """
    loadings = np.empty((0, _HOURS))
    variance_shares = np.empty(0)
    if _distinct_count_exceeds(shapes, k):
        model = PCA(k=k, inputCol="features", outputCol="scores").fit(
            _with_feature_vector(shapes)
        )
        loadings = model.pc.toArray().T
        variance_shares = model.explainedVariance.toArray()
    max_indices = np.abs(loadings).round(10).argmax(axis=1, keepdims=True)
    component, hour = np.indices(loadings.shape, np.int32).reshape(2, -1)
    columns = {
        "component": component + 1,
        "hour": hour,
        "loading": (
            loadings * np.sign(np.take_along_axis(loadings, max_indices, axis=1))
        ).ravel(),
        "variance_share": variance_shares[component],
    }
    return shapes.sparkSession.createDataFrame(pa.table(columns))


def _assign_clusters(shapes: DataFrame, k: int, seed: int) -> DataFrame:
    """Add ``cluster``, using ``k`` clusters or one per distinct shape, whichever is fewer."""
    if not _distinct_count_exceeds(shapes, k):
        ranked_shapes = top_k_rows(shapes.select("shape").distinct(), k, "shape")
        return join_lookup(
            shapes, ranked_shapes.withColumn("cluster", F.col("place") - 1), "shape"
        )

    vectors = _with_feature_vector(shapes)
    weighted_vectors = _with_feature_vector(shapes.groupBy("shape").count())
    kmeans = KMeans(
        k=k, weightCol="count", predictionCol="cluster", maxIter=300, tol=1e-7
    )
    for attempt in range(_MAX_ATTEMPTS):
        init_mode = "random" if attempt else "k-means||"
        model = kmeans.setParams(initMode=init_mode, seed=seed + attempt).fit(
            weighted_vectors
        )
        if np.count_nonzero(model.summary.clusterSizes) == k:
            return model.transform(vectors)
    raise RuntimeError(
        f"k-means left a cluster empty in each of {_MAX_ATTEMPTS} attempts"
    )


def _distinct_count_exceeds(shapes: DataFrame, n: int) -> bool:
    return shapes.select("shape").distinct().limit(n + 1).count() > n


def _with_feature_vector(shapes: DataFrame) -> DataFrame:
    return shapes.withColumn("features", array_to_vector("shape"))


def _distance(a: str, b: str) -> Column:
    squared_diffs = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
