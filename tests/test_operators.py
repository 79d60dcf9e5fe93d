"""Unit tests for the operators, using small inputs and hand-computed expected results."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from meterlens.operators import (
    appliances,
    completeness,
    curation,
    customers,
    gaps,
    heaters,
    outliers,
    profiles,
    refill,
    resample,
    selection,
    statistics,
)
from meterlens.operators.quantiles import Distribution
from meterlens.sources.schemas import HEATER_FILE_SCHEMA, HOUSEHOLD_FILE_SCHEMA
from tests.support import T0, collect_column, rows


@pytest.fixture
def power(spark):
    """Three heaters: one with a gap and a trailing outlier, one always off, one with a single row."""
    first_heater = [
        (0, 0),
        (60, 1000),
        (90, 2000),
        (120, 1500),
        (300, 0),
        (360, 1200),
        (420, 9000),
    ]
    records = [
        (T0 + t, 1, float(watts), None if t == 120 else 230.0)
        for t, watts in first_heater
    ]
    records += [(T0 + t, 2, 0.0, 230.0) for t in (0, 60, 120)] + [(T0, 3, 500.0, 230.0)]
    return spark.createDataFrame(records, HEATER_FILE_SCHEMA)


@pytest.fixture
def grid(power):
    return heaters.heater_grid(heaters.trim_heater_outliers(power))


@pytest.fixture
def energy(spark):
    """Readings at Thursday 00:00, Thursday 23:45 (Friday in UTC) and Friday 00:00, local time."""
    records = [
        (0, 1, 0.2),
        (0, 2, 0.4),
        (85500, 1, 0.5),
        (86400, 1, 0.9),
        (86400, 2, 5.0),
    ]
    return spark.createDataFrame(
        [(T0 + t, key, kwh) for t, key, kwh in records], HOUSEHOLD_FILE_SCHEMA
    )


@pytest.fixture
def one_customer(spark):
    return spark.createDataFrame(
        [(1, 3000.0, 1)] * 2, "customer_id BIGINT, power DOUBLE, department INT"
    )


def collect_minute_values(grid, column: str) -> list:
    return collect_column(resample.expand_grid(grid, 60), column)


def test_interval_of_exactly_one_step_is_not_a_gap(power):
    assert rows(gaps.gap_stats(power)) == [
        (1, 1, 180, 420),
        (2, 0, None, 120),
        (3, 0, None, 0),
    ]


def test_quantile_trim_drops_constant_and_single_row_series(power):
    bounds = Distribution.of(power, "power", ["id"]).bounds(0.99)
    assert collect_column(bounds, "bound", "id") == pytest.approx([8580, 0, 500])
    trimmed = outliers.trim_entity_quantile(power, "power")
    assert collect_column(trimmed, "power") == [0, 1000, 2000, 1500, 0, 1200]
    assert rows(outliers.Cleaning.trimmed(power, "power").audit("heaters")) == [
        ("heaters", 11, 6)
    ]


def test_zeroing_outliers_preserves_rows_and_minutes(power):
    plugs = power.select(
        "datetime", F.col("id").alias("meter_id"), F.col("power").alias("apower")
    )
    cleaned = appliances.zero_plug_outliers(plugs)
    first_meter = appliances.plug_minutes(cleaned).filter("meter_id = 1")
    assert cleaned.count() == 11
    assert collect_column(first_meter, "apower", "minute_start") == [
        0,
        2000,
        1500,
        0,
        0,
        0,
        1200,
        0,
    ]


def test_step_with_any_missing_measure_is_flagged_as_reconstructed(grid):
    assert collect_minute_values(grid, "power") == [0, 1500, 1500, 0, 0, 0, 1200]
    assert collect_minute_values(grid, "reconstructed") == [
        False,
        False,
        True,
        True,
        True,
        False,
        False,
    ]


def test_fill_strategies_and_near_gap_flag(grid):
    mean_filled = refill.fill_with_mean(grid, "power")
    nominal_filled = refill.fill_with_nominal(grid, "power")
    assert collect_minute_values(mean_filled, "filled") == [
        0,
        1500,
        600,
        600,
        600,
        0,
        1200,
    ]
    assert collect_minute_values(nominal_filled, "filled") == [
        0,
        1500,
        1400,
        1400,
        1400,
        0,
        1200,
    ]
    assert collect_minute_values(refill.with_near_gap_flag(grid, 60), "near_gap") == [
        False
    ] + [True] * 5 + [False]


def test_daily_usage(grid):
    daily = heaters.daily_usage(grid)
    assert rows(daily) == [(1, date(2019, 8, 1), 7, 4200, 3, 2, 70)]
    assert heaters.mean_active_day_total(daily) == 4200
    assert (
        heaters.filter_always_on_days(daily, min_intervals=1, min_total=4199).count()
        == 1
    )
    assert (
        heaters.filter_always_on_days(daily, min_intervals=1, min_total=4200).count()
        == 0
    )


def test_year_long_gap_is_stored_as_a_few_rows_per_day(spark):
    readings = spark.createDataFrame(
        [(T0, 1, 1.0), (T0 + 365 * 86400, 1, 2.0)], HOUSEHOLD_FILE_SCHEMA
    )
    grid = resample.resample_entities(readings, ["value"], 60)
    assert grid.count() == 3 * 365 + 1
    assert (
        resample.expand_grid(grid, 60).select("datetime").distinct().count()
        == 365 * 1440 + 1
    )


@pytest.mark.parametrize("tz", ["UTC", "Asia/Kathmandu"])
@pytest.mark.parametrize("step", [7 * 60, 3600])
def test_grid_is_contiguous_when_a_step_spans_midnight(spark, tz, step):
    readings = spark.createDataFrame(
        [(T0, 1, 1.0), (T0 + 3 * 86400, 1, 2.0)], HOUSEHOLD_FILE_SCHEMA
    )
    steps = resample.expand_grid(
        resample.resample_entities(readings, ["value"], step, tz=tz), step
    )
    assert collect_column(steps, "datetime") == list(
        range(T0 - T0 % step, T0 + 3 * 86400 + 1, step)
    )


def test_period_must_be_a_multiple_of_the_step(energy):
    with pytest.raises(ValueError):
        resample.zero_filled_totals(energy, "value", 7 * 60, 3600)


def test_slot_profile_uses_mean_of_means_and_other_profiles_use_pooled_mean(energy):
    totals = profiles.period_totals(
        outliers.filter_by_cap(energy, "value", 1.13), "value"
    )
    first_slot, last_slot = rows(profiles.slot_profile(totals))
    assert first_slot == ("00:00", 2, 3, pytest.approx(0.6), pytest.approx(0.4242641))
    assert last_slot == ("23:45", 1, 1, 0.5, None)
    assert rows(profiles.hourly_profile(totals)) == [
        (0, 3, pytest.approx(0.5)),
        (23, 1, 0.5),
    ]
    assert rows(profiles.weekday_profile(totals)) == [
        (3, 3, pytest.approx(1.1 / 3)),
        (4, 1, 0.9),
    ]


def test_daily_counts_use_the_local_time_zone(energy):
    thursday = date(2019, 8, 1)
    friday = date(2019, 8, 2)
    local_counts = completeness.daily_record_counts(energy.filter("id = 1"), "value")
    assert rows(local_counts) == [(1, thursday, 2), (1, friday, 1)]
    utc_counts = completeness.daily_record_counts(
        energy.filter("id = 1"), "value", tz="UTC"
    )
    assert rows(utc_counts) == [(1, thursday, 1), (1, friday, 2)]


def test_filter_by_cap_handles_boundary_and_nulls(spark):
    df = spark.createDataFrame([(2.186,), (2.187,), (None,)], "v FLOAT")
    assert outliers.filter_by_cap(df, "v", 2.186).count() == 1
    assert outliers.filter_by_cap(df, "v", 2.186, keep_null=True).count() == 2
    assert outliers.filter_by_cap(df, "v", 2.186, inclusive=False).count() == 0
    assert outliers.filter_by_cap(df, "v", None).count() == 0


def test_unmatched_customers_never_exceed_contract_and_count_as_outside_capital(
    energy, one_customer
):
    over_contract = customers.filter_over_contract(
        customers.with_contracted_power(energy, one_customer), bound=0.5
    )
    assert rows(over_contract) == [(T0 + 86400, 1, 0.9, 3000, False, False)]
    monthly = customers.monthly_consumption(energy, None)
    by_area = customers.monthly_mean_by_area(monthly, "raw_kwh", one_customer)
    assert collect_column(by_area, "mean_kwh", "area") == pytest.approx([3.5, 1.6, 5.4])


def test_histogram_bin_edge_modes(spark):
    daily = spark.createDataFrame(
        [(n,) for n in (0, 48, 72, 73, 91, 92, 96, 97, None)], "n_records INT"
    )
    right_closed = statistics.compute_histogram(
        daily, "n_records", completeness.RECORDS_PER_DAY_EDGES
    )
    assert collect_column(right_closed, "n", "bin") == [2, 1, 0, 0, 1, 2]
    assert sum(collect_column(right_closed, "share_pct", "bin")) == pytest.approx(100)
    edges = statistics.equal_width_bin_edges(0, 96, 10)
    for include_end, last_bin_count in ((True, 3), (False, 2)):
        left_closed = statistics.compute_histogram(
            daily, "n_records", edges, "left", include_end
        )
        assert collect_column(left_closed, "n", "bin") == [
            1,
            0,
            0,
            0,
            0,
            1,
            0,
            2,
            0,
            last_bin_count,
        ]


@pytest.mark.parametrize(
    ("most", "n_60", "n_365"), [(60, 1, 1), (61, 2, 1), (365, 7, 2)]
)
def test_coverage_bins_end_at_the_maximum_day_count(spark, most, n_60, n_365):
    coverage = spark.createDataFrame(
        [(most, None)], "n_days BIGINT, n_complete_days BIGINT"
    )
    tables = completeness.coverage_distributions(coverage)
    assert collect_column(tables["days_60"], "n", "bin") == [0] * (n_60 - 1) + [1]
    assert collect_column(tables["days_365"], "n", "bin") == [0] * (n_365 - 1) + [1]
    assert rows(tables["complete_days_365"], "n", "share_pct") == [(0, None)] * n_365


def test_drops_series_with_less_than_a_day_of_records(spark):
    readings = spark.range(1439 + 1440).select(
        (F.col("id") >= 1439).cast("long").alias("id")
    )
    assert rows(curation.count_records(curation.drop_short_series(readings))) == [
        (1, 1440)
    ]


def test_slice_series_accepts_any_combination_of_date_parts(energy):
    def slice_values(**filters):
        return sorted(
            collect_column(selection.slice_series(energy, **filters), "value")
        )

    assert slice_values(ids=[1], day=1) == [0.2, 0.5]
    assert slice_values(year=2019, month=8, day=2) == [0.9, 5.0]
    assert slice_values(year=2019) == slice_values(month=8) == [0.2, 0.4, 0.5, 0.9, 5.0]
    assert slice_values(year=2019, month=7) == slice_values(year=2020) == []


def test_series_excerpt_applies_offset(power):
    excerpt = selection.series_excerpt(power.repartition(5), n=2, offset=2)
    assert rows(excerpt, "id", "place", "power") == [
        (1, 3, 2000),
        (1, 4, 1500),
        (2, 3, 0),
    ]


def test_entity_sample_depends_on_seed_and_not_on_row_distribution(spark):
    ids = spark.range(3000)
    skewed_ids = ids.union(spark.range(50_000).select(F.col("id") % 10)).repartition(7)
    sampled = rows(selection.sample_entities(ids, 1000, seed=5))
    assert sampled == rows(selection.sample_entities(skewed_ids, 1000, seed=5))
    assert sampled != rows(selection.sample_entities(ids, 1000, seed=6))
    assert len(sampled) == 1000 and 450 < sum(key < 1500 for (key,) in sampled) < 550
