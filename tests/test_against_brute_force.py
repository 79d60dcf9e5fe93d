"""Tests for the distributed operators against brute-force implementations on random data."""

import math
import re
import statistics
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterlens.functions.clock import floor_to
from meterlens.operators.components import connected_components
from meterlens.operators.gaps import find_gaps
from meterlens.operators.intervals import BLOCK_SECONDS, merge_intervals
from meterlens.operators.joins import Lookup
from meterlens.operators.quantiles import Distribution
from meterlens.operators.sigma_clipping import sigma_clip
from meterlens.operators.steps import aggregate_by_step, aggregate_by_step_with_date
from meterlens.plans import curation, households, quality
from meterlens.plans.shared_sql import local
from meterlens.session import BROADCAST_BYTES_KEY
from tests.support import assert_matches_sql, rows, run_sql

fast_settings = settings(
    max_examples=12, deadline=None, derandomize=True, database=None
)

block_boundary_strategy = st.builds(
    lambda block, offset: block * BLOCK_SECONDS + offset,
    st.integers(-1, 3),
    st.one_of(st.integers(-130, 130), st.integers(0, BLOCK_SECONDS)),
)
interval_strategy = st.builds(
    lambda key, start, length: (key, start, start + length, 1),
    st.integers(1, 2),
    block_boundary_strategy,
    st.sampled_from([0, 0, 0, 1, 60, 100, BLOCK_SECONDS, 2 * BLOCK_SECONDS + 5]),
)


@pytest.fixture
def lopsided(spark):
    """Build skewed groups: one high-cardinality and heavy-tailed, one with many ties, two tiny."""
    rng = np.random.default_rng(3)
    groups = {
        "wide": [*rng.lognormal(0, 2, 3000), *rng.normal(0, 1e-9, 500), *[0.25] * 900],
        "tied": [*rng.integers(0, 4, 200).astype(float), 90.0],
        "constant": [0.1] * 7,
        "single": [5.0],
    }
    records = [
        (name, float(value)) for name, values in groups.items() for value in values
    ]
    return groups, spark.createDataFrame(
        [*records, ("wide", None)], "name STRING, v DOUBLE"
    )


@pytest.fixture(params=["small", "large"])
def either_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


def test_exact_quantiles(lopsided, either_size):
    groups, df = lopsided
    probabilities = [0, 0.001, 0.5, 0.99, 1]
    actual = dict(rows(Distribution.of(df, "v", ["name"]).quantiles(probabilities)))
    assert actual == {
        name: pytest.approx(np.quantile(v, probabilities), rel=1e-12)
        for name, v in groups.items()
    }
    global_bound = Distribution.of(df, "v").bounds(0.75).first().bound
    assert global_bound == pytest.approx(
        np.quantile(np.concatenate(list(groups.values())), 0.75)
    )


def test_sigma_clipping(lopsided, either_size):
    def brute_force_clip(values):
        inliers, n_passes = values, 0
        while len(inliers) > 1:
            upper_bound = statistics.mean(inliers) + 3 * statistics.stdev(inliers)
            if max(inliers) <= upper_bound:
                break
            inliers, n_passes = [
                value for value in inliers if value <= upper_bound
            ], n_passes + 1
        return (
            len(values),
            n_passes,
            len(inliers),
            statistics.mean(inliers),
            max(inliers),
        )

    groups, df = lopsided
    actual = {
        name: stats
        for name, *stats in rows(sigma_clip(Distribution.of(df, "v", ["name"])))
    }
    assert actual == {
        name: pytest.approx(brute_force_clip(values)) for name, values in groups.items()
    }
    assert actual["wide"][1] > 5


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, as_if_large, how):
    keys = [1] * 3000 + [None] * 2000 + [77] * 1000 + list(range(20))
    facts_df = spark.createDataFrame(
        [(key, "k", 1) for key in keys], "a INT, b STRING, v INT"
    )
    lookup_df = spark.createDataFrame(
        [(k, "k", 2) for k in [None, *range(10)]], "a INT, b STRING, w INT"
    )
    joined_df = Lookup.of(lookup_df, ["a", "b"]).join(facts_df, how, hot_keys=3)
    assert rows(joined_df) == rows(facts_df.join(lookup_df, ["a", "b"], how))


def test_large_lookup_join_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(BROADCAST_BYTES_KEY, 0)
    facts_df = session.range(60_000).selectExpr("if(id % 2 = 0, 0, id) AS a", "id AS v")
    joined_df = Lookup.of(session.range(60_000).toDF("a"), "a").join(facts_df)
    partition_sizes = rows(
        joined_df.selectExpr("spark_partition_id() AS task").groupBy("task").count(),
        "count",
    )
    assert max(partition_sizes) < (20_000,)


@fast_settings
@given(st.lists(interval_strategy, min_size=8, max_size=40))
def test_intervals_merge_across_blocks(spark, records):
    merged = []
    for key, start, end, n in sorted(records):
        if merged and merged[-1][0] == key and start - merged[-1][2] <= 60:
            _, start, prev_end, prev_n = merged.pop()
            end, n = max(end, prev_end), n + prev_n
        merged.append((key, start, end, n))
    gaps = [
        (a[0], a[2], b[1], b[1] - a[2]) for a, b in pairwise(merged) if a[0] == b[0]
    ]
    df = spark.createDataFrame(records, "id INT, first BIGINT, last BIGINT, n BIGINT")
    assert rows(merge_intervals(df, 60, ["n"])) == merged
    assert rows(find_gaps(df)) == gaps


@fast_settings
@given(
    st.lists(
        st.tuples(st.integers(-900, 900), st.none() | st.integers(-3, 3)), min_size=5
    )
)
def test_aggregate_by_step_matches_group_by(spark, records):
    readings_df = spark.createDataFrame(records, "datetime BIGINT, v INT").withColumn(
        "id", F.lit(1)
    )
    expected = rows(readings_df.groupBy("id", floor_to("datetime", 60)).avg("v"))
    assert rows(aggregate_by_step(readings_df, ["v"], 60)) == expected
    assert (
        rows(
            aggregate_by_step_with_date(readings_df, ["v"], 60, tz="+00:03").drop(
                "local_date"
            )
        )
        == expected
    )


def test_connected_components_on_path_star_and_random_graphs(
    spark, either_size, capsys
):
    rng = np.random.default_rng(5)
    edges = [
        *pairwise(rng.permutation(70).tolist()),
        *pairwise(range(100, 140)),
        *((299, node) for node in range(200, 260)),
        *map(tuple, rng.integers(300, 360, (45, 2)).tolist()),
        (10**18 + 1, 10**18),
        (400, 400),
    ]
    roots = {node: node for edge in edges for node in edge}
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        roots = {node: low if root == high else root for node, root in roots.items()}
    components_df = connected_components(
        spark.createDataFrame(edges, "a BIGINT, b BIGINT")
    )
    assert rows(components_df) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
    components_df.explain("cost")
    assert re.search(
        r"sizeInBytes=[\d.]+ (B|KiB)", capsys.readouterr().out
    ), "estimate inflated"


def assert_approx_quantile(estimate: float, values: pd.Series, q: float) -> None:
    sorted_values = np.sort(values)
    ranks = (
        math.floor((q - 0.001) * len(sorted_values)),
        math.ceil((q + 0.001) * len(sorted_values)) + 1,
    )
    low, high = sorted_values[np.clip(ranks, 1, len(sorted_values)) - 1]
    assert low <= estimate <= high


@pytest.fixture(params=["largest_sample", "awkward_data", "empty_data"])
def data_dir(request, data_root):
    if request.param == "largest_sample":
        return str(data_root / "sf0.1")
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    readings = run_sql("FROM household_readings WHERE value > 0", data_dir).to_pandas()
    values_by_scope = {
        str(month): group.value for month, group in readings.groupby("file_month")
    }
    values_by_scope |= {"all": readings.value} if values_by_scope else {}
    actual = rows(quality.approx_household_quantiles(spark, data_dir))
    assert len(actual) == 9 * len(values_by_scope)
    assert all(a[3] <= b[3] for a, b in pairwise(actual) if a[0] == b[0])
    for scope, permille, n, kwh in actual:
        assert n == len(values_by_scope[scope])
        assert_approx_quantile(kwh, values_by_scope[scope], permille / 1000)


def test_approx_bounds_are_within_rank_tolerance_with_exact_counts(spark, data_dir):
    series = {
        (source, key): power
        for source in ("heater", "timer")
        for key, power in run_sql(
            f"FROM {source}_readings WHERE power IS NOT NULL", data_dir
        )
        .to_pandas()
        .groupby("id")["power"]
    }
    actual = rows(quality.approx_heater_bounds(spark, data_dir))
    assert len(actual) == len(series)
    for source, key, n, bound, n_below in actual:
        power = series[source, key]
        assert (n, n_below) == (len(power), (power < bound).sum())
        assert_approx_quantile(bound, power, 0.99)


def test_approx_customer_counts_are_within_five_percent(spark, data_dir):
    query = f"""
        SELECT period, count(*) AS n_readings, count(DISTINCT id) AS n_customers
        FROM (SELECT id, unnest([day, day[:7], 'all']) AS period
              FROM (SELECT id, strftime({local()}, '%Y-%m-%d') AS day
                    FROM household_readings WHERE value IS NOT NULL))
        GROUP BY 1 ORDER BY 1"""
    expected = run_sql(query, data_dir).to_pylist()
    actual = rows(households.approx_active_customers(spark, data_dir))
    for (period, n_readings, n_customers), expected_row in zip(
        actual, expected, strict=True
    ):
        assert (period, n_readings) == (
            expected_row["period"],
            expected_row["n_readings"],
        )
        assert n_customers == pytest.approx(
            expected_row["n_customers"], rel=0.05, abs=2
        )


def test_sampled_customers_keep_all_their_rows(spark, data_dir):
    sample_df = curation.sample_reduced_dataset(spark, data_dir)
    sampled_ids = [key for (key,) in rows(sample_df, "id")]
    n_ids = run_sql("SELECT DISTINCT id FROM household_readings", data_dir).num_rows
    assert len(sampled_ids) == min(1000, n_ids)
    query = f"""
        SELECT id, count(*) AS n_rows, count(DISTINCT file_month) AS n_files,
               min(datetime) AS first_datetime, max(datetime) AS last_datetime
        FROM household_readings WHERE id IN (SELECT unnest({sampled_ids}::BIGINT[])) GROUP BY id"""
    assert_matches_sql(sample_df, query, data_dir)
