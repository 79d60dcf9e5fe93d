"""Tests for the models: row coverage, held-out accuracy and target leakage."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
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
from meterlens.models.ridge import RidgeRegression
from meterlens.models.unusual_days import detect_anomalous_days
from meterlens.operators.appliances import readable
from meterlens.plans import learning
from meterlens.plans.shared_sql import (
    CAPPED_CTE,
    LOCAL_DATE_EXPR,
    LOCAL_HOUR_EXPR,
    MATCHED_SLOTS_CTE,
    PLUGS_CTES,
    step_start_sql,
)
from meterlens.sources.dataset import load_table
from meterlens.sources.schemas import HOUSEHOLD_FILE_SCHEMA, TABLE_SCHEMAS
from tests.support import T0, assert_matches_sql, rows, run_sql

MODEL_ANALYSES = (
    learning.load_shape_clusters,
    learning.load_shape_components,
    learning.heater_owner_classifier,
    learning.heater_load_disaggregation,
    learning.appliance_type_classifier,
    learning.appliance_load_disaggregation,
    learning.day_ahead_load_forecast,
    learning.learned_gap_fill,
    learning.unusual_consumption_days,
)

# Reference SQL for the columns of each analysis that do not depend on a fitted model.
DETERMINISTIC_COLUMNS_SQL = {
    learning.heater_owner_classifier: """
        SELECT id, count(value) AS n_readings, id IN (SELECT id FROM heater_readings) AS has_heater
        FROM household_readings GROUP BY id HAVING n_readings >= 96""",
    learning.heater_load_disaggregation: f"WITH {MATCHED_SLOTS_CTE} FROM matched",
    learning.appliance_type_classifier: f"""
        WITH {PLUGS_CTES}, listed AS (SELECT meter_id, lower(trim(appl_type)) AS name FROM appliances)
        SELECT meter_id, (SELECT min(name) FROM listed WHERE listed.meter_id = plugs.meter_id
                          AND name <> '' HAVING count(DISTINCT name) = 1) AS known_type
        FROM plugs GROUP BY 1 HAVING count(apower) >= 60""",
    learning.appliance_load_disaggregation: f"""
        WITH {PLUGS_CTES}
        SELECT customer_id, appl_type, hour_start, sum(watts) AS actual_w
        FROM (SELECT meter_id, {step_start_sql(3600)} AS hour_start, avg(apower) AS watts
              FROM plugs WHERE apower IS NOT NULL GROUP BY 1, 2)
        JOIN (SELECT DISTINCT meter_id, lower(trim(appl_type)) AS appl_type, customer_id
              FROM appliances WHERE appl_type IS NOT NULL) USING (meter_id)
        SEMI JOIN (SELECT customer_id, {step_start_sql(3600)} AS hour_start FROM house_totals
                   WHERE aenergy IS NOT NULL) USING (customer_id, hour_start)
        GROUP BY 1, 2, 3""",
    learning.day_ahead_load_forecast: f"""
        WITH {CAPPED_CTE}, hours AS (
            SELECT id, {step_start_sql(3600)} AS hour_start, 4000 * avg(value) AS actual_w
            FROM capped GROUP BY 1, 2)
        SELECT now.*, past.actual_w AS baseline_w FROM hours now JOIN hours past
        ON now.id = past.id AND now.hour_start = past.hour_start + 86400
        WHERE now.hour_start >= epoch(TIMESTAMPTZ '2019-09-01 00:00:00-03')""",
    learning.learned_gap_fill: f"""
        WITH known AS (
            SELECT id, {step_start_sql(900)} AS datetime, avg(value) AS actual_kwh
            FROM household_readings WHERE value <= 2.186 GROUP BY 1, 2),
        around AS (
            SELECT id, {LOCAL_DATE_EXPR} AS day, unnest(
                       generate_series(min(datetime) - 90000, max(datetime) + 90000, 900)) AS slot
            FROM known GROUP BY 1, 2 HAVING count(*) >= 48)
        SELECT id, datetime AS slot_start, actual_kwh
        FROM (SELECT id, day, slot AS datetime FROM around) LEFT JOIN known USING (id, datetime)
        WHERE {LOCAL_DATE_EXPR} = day AND (actual_kwh IS NULL OR datetime % 17100 = 0)""",
}


def compute_rmse(predicted, actual) -> float:
    return float(np.sqrt(np.mean((predicted - actual) ** 2)))


def report(output_dir) -> pd.DataFrame:
    return pd.read_parquet(output_dir / "report.parquet")


def reference_load_shapes(data_dir: str) -> pd.DataFrame:
    query = f"""SELECT id, {LOCAL_HOUR_EXPR} AS hour, avg(value) AS mean FROM household_readings
                    WHERE value BETWEEN 0 AND 1.13 GROUP BY 1, 2"""
    means = run_sql(query, data_dir).to_pandas()
    means = means.pivot(index="id", columns="hour", values="mean").dropna()
    return means.div(means.sum(axis=1), axis=0).dropna()


def assert_same_estimates(left, right, keys: list[str], estimate_col: str) -> None:
    left, right = (
        df.toPandas().sort_values(keys)[estimate_col] for df in (left, right)
    )
    assert len(left) > 0
    np.testing.assert_allclose(left, right, rtol=1e-6, atol=1e-6)


@pytest.fixture
def table(spark, sample_data):
    return lambda name: load_table(spark, sample_data, name)


@pytest.mark.parametrize("run", MODEL_ANALYSES, ids=lambda run: run.__name__)
def test_empty_input_returns_no_rows(spark, empty_data, overlapped, run):
    assert overlapped(lambda run: run(spark, empty_data).count()) == 0


@pytest.mark.parametrize("run", DETERMINISTIC_COLUMNS_SQL, ids=lambda run: run.__name__)
@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_every_eligible_row_gets_a_finite_estimate(
    spark, data_sets, overlapped, data, run
):
    result_df = overlapped(lambda data, run: run(spark, data_sets[data]))
    assert_matches_sql(
        result_df.drop(result_df.columns[-1]),
        DETERMINISTIC_COLUMNS_SQL[run],
        data_sets[data],
    )
    result = result_df.toPandas()
    if "known_type" in result:
        n_other_labeled = result.known_type.count() - result.known_type.notna()
        assert (result.predicted_type.notna() == (n_other_labeled > 0)).all()
    else:
        assert result.iloc[:, -1].between(0, np.inf, inclusive="left").all()


def test_ridge_recovers_coefficients_and_ignores_constant_feature(spark):
    train_df = spark.range(2000).selectExpr(
        "id % 2 AS kind", "double(id % 7) AS a", "double(id % 11) AS b", "0.1D AS same"
    )
    ridge = RidgeRegression(("a", "b", "same"), "y", penalty=1e-6)
    products = ridge.products(
        train_df.withColumn("y", F.expr("kind + 2 * a - 3 * b")), ["kind"]
    )
    coefficients = rows(ridge.solve(products, ["kind"]))
    np.testing.assert_allclose(
        coefficients, [(0, 0, 2, -3, 0), (1, 1, 2, -3, 0)], atol=1e-6
    )


def test_clusters_converge_and_explain_shape_variance(spark, sample_data, tmp_path):
    result = learning.load_shape_clusters(spark, sample_data, str(tmp_path)).toPandas()
    shapes = reference_load_shapes(sample_data)
    result = result.set_index("id").sort_index()
    centroids = shapes.groupby(result.cluster).mean()
    distances = np.linalg.norm(
        shapes.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    np.testing.assert_allclose(result.peak_share, shapes.max(axis=1))
    np.testing.assert_allclose(
        result.distance, distances[range(len(result)), result.cluster], atol=1e-9
    )
    assert (distances.argmin(axis=1) == result.cluster).mean() >= 0.99
    assert (result.distance**2).sum() <= 0.7 * (
        (shapes - shapes.mean()) ** 2
    ).to_numpy().sum()
    saved_clusters = pd.read_parquet(tmp_path / "clusters.parquet").sort_values(
        "cluster"
    )
    np.testing.assert_allclose(
        np.stack(saved_clusters.mean_shape), centroids, atol=1e-9
    )
    assert saved_clusters.n_customers.sum() == len(shapes)


@pytest.mark.parametrize("n_distinct", [1, 3, 5, 6])
def test_identical_shapes_share_a_cluster_and_no_cluster_is_empty(
    spark, tmp_path, n_distinct
):
    readings = [
        (T0 + 3600 * hour, 10 * peak + scale, 0.07 * scale * (2 if hour == peak else 1))
        for peak in range(n_distinct)
        for scale in (1, 3, 7)
        for hour in range(24)
    ]
    shapes = compute_load_shapes(spark.createDataFrame(readings, HOUSEHOLD_FILE_SCHEMA))
    assignments = {
        (key // 10, c)
        for key, c in rows(cluster_shapes(shapes, str(tmp_path)), "id", "cluster")
    }
    assert len(assignments) == n_distinct
    assert {cluster for _, cluster in assignments} == set(range(min(n_distinct, 5)))
    assert compute_principal_components(shapes).count() == (
        72 if n_distinct >= 4 else 0
    )


def test_principal_components_match_numpy_svd(spark, sample_data):
    result = learning.load_shape_components(spark, sample_data).toPandas()
    shapes = reference_load_shapes(sample_data)
    _, singular_values, directions = np.linalg.svd(shapes - shapes.mean())
    for i, (_, component) in enumerate(result.sort_values("hour").groupby("component")):
        direction = directions[i]
        direction = direction * np.sign(direction[np.abs(direction).argmax()])
        np.testing.assert_allclose(component.loading, direction, atol=1e-8)
        np.testing.assert_allclose(
            component.variance_share, (singular_values**2 / sum(singular_values**2))[i]
        )
    assert len(result) == 72


def test_heater_owners_are_classified_without_label_leakage(table, tmp_path):
    households = table("household_readings")
    heaters = table("heater_readings")
    scores = heater_owners.train(households, heaters, str(tmp_path))
    result = scores.toPandas()
    pos_scores, neg_scores = (
        result.score[result.has_heater == label].to_numpy() for label in (True, False)
    )
    auc = np.mean(np.sign(pos_scores[:, None] - neg_scores) / 2 + 0.5)
    assert auc >= 0.75
    assert report(tmp_path).auc[0] == pytest.approx(auc)
    assert heater_owners.apply(households, str(tmp_path)).where(
        "score > 0"
    ).count() == len(result)

    is_target = F.col("id") == int(result.id[result.has_heater].min())
    retrained = heater_owners.train(
        households, heaters.where(~is_target), str(tmp_path)
    )
    assert_same_estimates(
        scores.where(is_target), retrained.where(is_target), ["id"], "score"
    )


def test_heater_load_is_estimated_without_target_leakage(table, tmp_path):
    households = table("household_readings")
    heaters = table("heater_readings")
    estimates = heater_load.train(households, heaters, str(tmp_path))
    result = estimates.toPandas()
    assert (
        compute_rmse(result.predicted_w, result.heater_w)
        <= 0.88 * result.heater_w.std()
    )
    assert report(tmp_path).rmse_w[0] == pytest.approx(
        compute_rmse(result.predicted_w, result.heater_w)
    )
    predictions = heater_load.apply(households, str(tmp_path)).toPandas()
    joined = predictions.merge(result[["id", "slot_start", "heater_w"]])
    assert len(predictions) > len(joined) == len(result)
    assert compute_rmse(joined.predicted_w, joined.heater_w) <= compute_rmse(
        result.predicted_w, result.heater_w
    )

    is_target = F.col("id") == int(result.id.min())
    perturbed = heaters.withColumn(
        "power", F.col("power") + F.when(is_target, 5000).otherwise(0)
    )
    retrained = heater_load.train(households, perturbed, str(tmp_path))
    assert_same_estimates(
        estimates.where(is_target),
        retrained.where(is_target),
        ["slot_start"],
        "predicted_w",
    )


def test_appliance_types_are_classified_without_label_leakage(table, tmp_path):
    readings = readable(table("appliance_readings"))
    appliances = table("appliances")
    result = appliance_types.train(readings, appliances, str(tmp_path)).toPandas()
    labeled = result.dropna()
    accuracy = (labeled.known_type == labeled.predicted_type).mean()
    assert len(labeled) >= 40 and accuracy >= 0.7
    assert report(tmp_path).query("known_type.isna()").accuracy.item() == pytest.approx(
        accuracy
    )
    assert appliance_types.apply(readings, str(tmp_path)).dropna().count() == len(
        result
    )

    meter = labeled.iloc[0]
    is_target = F.col("meter_id") == meter.meter_id
    relabeled = appliances.withColumn(
        "appl_type", F.when(is_target, "kiln").otherwise(F.col("appl_type"))
    )
    retrained = (
        appliance_types.train(readings, relabeled, str(tmp_path))
        .where(is_target)
        .first()
    )
    assert (retrained.known_type, retrained.predicted_type) == (
        "kiln",
        meter.predicted_type,
    )


@pytest.mark.parametrize(
    ("types", "predicted"),
    [(["fridge", None], [None, "fridge"]), (["fridge", "oven"], ["oven", "fridge"])],
)
def test_type_is_predicted_when_another_meter_is_labeled(
    spark, tmp_path, types, predicted
):
    readings = [
        (T0 + 60 * minute, meter, 100.0) for meter in "AB" for minute in range(60)
    ]
    readings = spark.createDataFrame(
        readings, "datetime BIGINT, meter_id STRING, apower DOUBLE"
    )
    appliances = spark.createDataFrame(
        list(zip("AB", types, (1, 1))), TABLE_SCHEMAS["appliances"]
    )
    result = appliance_types.train(readings, appliances, str(tmp_path))
    assert rows(result) == list(zip("AB", types, predicted))


def test_appliance_load_beats_mean_baseline_without_target_leakage(
    spark, data_root, tmp_path
):
    totals, raw_readings, appliances = (
        load_table(spark, str(data_root / "sf0.1"), name)
        for name in ("house_totals", "appliance_readings", "appliances")
    )
    estimates = appliance_load.train(
        totals, readable(raw_readings), appliances, str(tmp_path)
    )
    result = estimates.toPandas()
    means = result.groupby("appl_type").actual_w.transform("mean")
    assert compute_rmse(result.predicted_w, result.actual_w) <= 0.9 * compute_rmse(
        means, result.actual_w
    )
    assert set(report(tmp_path).appl_type) == set(result.appl_type)
    assert appliance_load.apply(totals, appliances, str(tmp_path)).count() >= len(
        result
    )

    is_target = F.col("customer_id") == int(result.customer_id.min())
    is_target_plug = F.col("meter_id").isin(
        [meter for (meter,) in rows(appliances.where(is_target), "meter_id")]
    )
    perturbed = raw_readings.withColumn(
        "apower", F.col("apower") + F.when(is_target_plug, 5000).otherwise(0)
    )
    retrained = appliance_load.train(
        totals, readable(perturbed), appliances, str(tmp_path)
    )
    keys = ["appl_type", "hour_start"]
    assert_same_estimates(
        estimates.where(is_target), retrained.where(is_target), keys, "predicted_w"
    )


def test_forecast_beats_previous_day_baseline_without_lookahead(table, tmp_path):
    readings = table("household_readings")
    forecasts = forecast.train(readings, str(tmp_path))
    result = forecasts.toPandas()
    errors = [
        compute_rmse(result[name], result.actual_w)
        for name in ("forecast_w", "baseline_w")
    ]
    assert errors[0] <= 0.95 * errors[1]
    np.testing.assert_allclose(
        report(tmp_path)[["forecast_rmse_w", "baseline_rmse_w"]], [errors]
    )
    day_ahead = forecast.apply(readings, str(tmp_path), date(2019, 9, 2)).toPandas()
    assert set(day_ahead.groupby("id").size()) == {24}
    joined = day_ahead.merge(result.drop(columns="forecast_w"))
    assert compute_rmse(joined.forecast_w, joined.actual_w) < compute_rmse(
        joined.baseline_w, joined.actual_w
    )

    cutoff = T0 + 32 * 86400
    should_perturb = F.when(
        F.col("datetime") >= cutoff, F.col("value") <= 1.13
    ).otherwise(False)
    perturbed = readings.withColumn(
        "value", F.when(should_perturb, 1.0).otherwise(F.col("value"))
    )
    within_horizon = F.col("hour_start") < cutoff + 86400
    retrained = forecast.train(perturbed, str(tmp_path))
    assert_same_estimates(
        forecasts.where(within_horizon),
        retrained.where(within_horizon),
        ["id", "hour_start"],
        "forecast_w",
    )


def test_gap_fill_beats_mean_baseline_without_holdout_leakage(table, tmp_path):
    readings = table("household_readings")
    estimates = gap_fill.train(readings, str(tmp_path))
    result = estimates.toPandas()
    metrics = report(tmp_path).iloc[0]
    assert metrics.rmse_kwh == pytest.approx(
        compute_rmse(result.estimate_kwh, result.actual_kwh)
    )
    assert metrics.rmse_kwh <= 0.9 * metrics.mean_fill_rmse_kwh
    filled_days = pd.read_parquet(tmp_path / "refilled_days.parquet")
    assert len(filled_days) % 96 == 0 and filled_days.kwh.notna().all()
    assert filled_days.reconstructed.sum() == result.actual_kwh.isna().sum()

    is_holdout = (F.col("datetime") % 17100 < 900) & (F.col("value") <= 2.186)
    perturbed = readings.withColumn(
        "value", F.when(is_holdout, 2.0).otherwise(F.col("value"))
    )
    retrained = gap_fill.train(perturbed, str(tmp_path))
    assert_same_estimates(estimates, retrained, ["id", "slot_start"], "estimate_kwh")


def test_gap_fill_beats_mean_baseline_on_multi_hour_gaps(table, tmp_path):
    readings = table("household_readings").where("value <= 2.186")
    in_gap = F.col("datetime") % (29 * 3600) < 4 * 3600
    ground_truth = readings.where(in_gap).groupBy(
        "id", F.col("datetime").alias("slot_start")
    )
    means = readings.where(~in_gap).groupBy("id").agg(F.avg("value").alias("mean_kwh"))
    result = (
        gap_fill.train(readings.where(~in_gap), str(tmp_path))
        .join(ground_truth.agg(F.avg("value").alias("true_kwh")), ["id", "slot_start"])
        .join(means, "id")
        .toPandas()
    )
    assert len(result) > 5000
    assert compute_rmse(result.estimate_kwh, result.true_kwh) <= 0.95 * compute_rmse(
        result.mean_kwh, result.true_kwh
    )


def habit(slot: int, day: int) -> float:
    return (0.5 if slot >= 64 else 0.05) * (1 + 0.02 * ((slot + 3 * day) % 5))


def test_injected_anomalies_rank_first_and_are_classified(spark):
    anomalies = {
        4: ("far_below_habit", lambda slot: 0.01 + 0.001 * (slot % 2)),
        7: ("far_above_habit", lambda slot: 2.0 + 0.1 * (slot % 2)),
        11: ("no_consumption", lambda slot: 0.0),
        13: ("stuck_meter", lambda slot: 0.2),
        18: ("negative_readings", lambda slot: -habit(slot, 0)),
        20: ("unusual_hours", lambda slot: habit(95 - slot, 0)),
    }
    readings = [
        (
            T0 + 86400 * day + 900 * slot,
            1,
            anomalies[day][1](slot) if day in anomalies else habit(slot, day),
        )
        for day in range(35)
        for slot in range(96)
    ]
    edge_cases = [(T0, 1, None), readings[0], (T0, 2, 50.0)]
    result = detect_anomalous_days(
        spark.createDataFrame(readings + edge_cases, HOUSEHOLD_FILE_SCHEMA)
    )
    *days, single_reading = result.orderBy("id").collect()
    assert (single_reading.id, single_reading.finding) == (2, "far_above_habit")
    findings = {
        (day.local_date - date(2019, 8, 1)).days: day.finding
        for day in days
        if day.finding
    }
    assert findings == {day: finding for day, (finding, _) in anomalies.items()}
    assert sorted(day.place for day in days if day.finding) == [1, 2, 3, 4, 5, 6]
    assert len(days) == 35


def test_meter_faults_are_detected_on_sparse_and_empty_days(spark):
    def make_day(customer_id: int, day: int, slots=range(96), kwh=habit) -> list[tuple]:
        return [
            (T0 + 86400 * day + 900 * slot, customer_id, kwh(slot, day))
            for slot in slots
        ]

    faults = {
        (1, 5, "silent_day"): [],
        (1, 9, "only_null_values"): make_day(1, 9, kwh=lambda slot, day: None),
        (1, 14, "far_above_habit"): make_day(1, 14, range(47), lambda slot, day: 50.0),
        (1, 21, "sparse_day"): make_day(1, 21, range(0, 96, 8)),
        (2, 1, "far_above_habit"): make_day(
            2, 1, kwh=lambda slot, day: 100 * habit(slot, day)
        ),
    }
    readings = [row for day_rows in faults.values() for row in day_rows]
    for day in range(35):
        readings += [] if day in (5, 9, 14, 21) else make_day(1, day)
        readings += make_day(2, day) if day in (0, 2) else []
        readings += make_day(3, day, range(day % 20, 96, 20)) if day != 7 else []

    result = detect_anomalous_days(
        spark.createDataFrame(readings, HOUSEHOLD_FILE_SCHEMA)
    )
    days = rows(
        result,
        "id",
        F.datediff("local_date", F.lit(date(2019, 8, 1))),
        "finding",
        "place",
    )
    n_days = {1: 35, 2: 3, 3: 35}
    assert [day[:2] for day in days] == [
        (customer, n) for customer in n_days for n in range(n_days[customer])
    ]
    assert [day[:3] for day in days if day[2]] == list(faults)
    assert sorted(rank for *_, finding, rank in days if finding) == [1, 1, 2, 3, 4]


def test_peers_approximate_nearest_neighbors_when_most_cells_are_pruned(spark):
    rng = np.random.default_rng(0)
    shapes = rng.dirichlet(np.ones(24), 8)[rng.integers(8, size=3000)]
    shapes = np.vstack(
        [shapes + rng.normal(0, 0.01, shapes.shape), *[shapes[:1]] * 1500]
    )
    records = [(n, shape, float(n)) for n, shape in enumerate(shapes.tolist())]
    shapes_df = spark.createDataFrame(
        records, "id BIGINT, shape ARRAY<DOUBLE>, daily_kwh DOUBLE"
    )
    result = (
        peers.find_similar_customers(shapes_df, cell_size=16)
        .toPandas()
        .sort_values(["id", "place"])
    )

    assert result.place.tolist() == list(range(1, 11)) * len(shapes)
    assert result.equals(result.sort_values(["id", "distance", "peer_id"]))
    assert (result.id != result.peer_id).all() and not result.duplicated(
        ["id", "peer_id"]
    ).any()
    assert (result.peer_daily_kwh == result.peer_id).all() and (
        result.daily_kwh == result.id
    ).all()
    distances = np.linalg.norm(shapes[result.id] - shapes[result.peer_id], axis=1)
    np.testing.assert_allclose(result.distance, distances, atol=1e-12)
    knn_distances = np.ravel(
        [np.sort(np.linalg.norm(shapes - shape, axis=1))[1:11] for shape in shapes]
    )
    assert np.mean(distances <= knn_distances + 1e-9) >= 0.95
    assert np.mean(distances <= 1.1 * knn_distances + 1e-9) >= 0.99


def test_peers_beyond_the_nearest_cells_are_found(spark):
    shapes = np.random.default_rng(0).dirichlet(np.ones(24), 1000)
    records = [(n, shape, 1.0) for n, shape in enumerate(shapes.tolist())]
    shapes_df = spark.createDataFrame(
        records, "id BIGINT, shape ARRAY<DOUBLE>, daily_kwh DOUBLE"
    )
    result = rows(
        peers.find_similar_customers(shapes_df, cell_size=4), "id", "place", "peer_id"
    )
    knn_ids = [
        np.argsort(np.linalg.norm(shapes - shape, axis=1))[1:11] for shape in shapes
    ]
    assert np.mean([peer for *_, peer in result] == np.ravel(knn_ids)) == 1


def test_all_customers_are_mutual_peers_in_a_small_dataset(spark, empty_data):
    records = [
        (T0 + 3600 * hour, customer, 0.25 * customer)
        for hour in range(24)
        for customer in (1, 2)
    ]
    shapes = compute_load_shapes(
        spark.createDataFrame([*records, (T0, 3, 0.5)], HOUSEHOLD_FILE_SCHEMA)
    )
    assert rows(peers.find_similar_customers(shapes)) == [
        (1, 1, 2, 0, 24, 48),
        (2, 1, 1, 0, 48, 24),
    ]
    assert learning.similar_customers(spark, empty_data).isEmpty()
