"""Test analyses against hand-computed results on small inputs, covering boundaries and ties."""

from datetime import date, datetime, timezone

import pytest
from pytest import approx

from meterlens import cli
from meterlens.jobs.inspection import inspect_cleaning, inspect_heater_cohort
from meterlens.plans import (
    appliances,
    curation,
    customers,
    heaters,
    households,
    quality,
)
from tests.support import T0, rows, write_dataset

SECONDS_PER_DAY = 86400


@pytest.fixture
def given(tmp_path):
    """Return a function that writes the given tables as a dataset and returns its directory."""
    return lambda **tables: write_dataset(tmp_path / "data", **tables)


def kwh(
    customer_id: int, slot: int, value: float | None, file_month: int = 201908
) -> tuple:
    return (T0 + 900 * slot, customer_id, value, file_month)


def watts(heater_id: int, offset_seconds: int, power: float | None) -> tuple:
    return (T0 + offset_seconds, heater_id, power, 230.0)


def make_plug_reading(meter_id: str, offset_seconds: int, power: float | None) -> tuple:
    return (
        f"{datetime.fromtimestamp(T0 + offset_seconds, timezone.utc):%F %TZ}",
        meter_id,
        power,
    )


def make_customer_row(
    customer_id: int, *area_codes: int | None, tariff=None, power=3700.0
) -> tuple:
    return (customer_id, None, tariff, None, power, None, None, None, *area_codes)


def test_complete_day_requires_at_least_92_records(spark, given):
    readings = [
        kwh(n_records, slot, 0.5) for n_records in (91, 92) for slot in range(n_records)
    ]
    data_dir = given(
        household_readings=[*readings, kwh(91, 95, None), kwh(91, 96, 0.5)]
    )
    complete_df = households.complete_day_readings(spark, data_dir)
    assert rows(complete_df, "id", "records_of_day") == [(92, 92)] * 92


def test_meter_links_require_known_customer_with_readings(spark, given):
    data_dir = given(
        customer_export=[
            make_customer_row(1),
            make_customer_row(2),
            make_customer_row(3, power=40_000.0),
        ],
        household_readings=[kwh(1, 0, None), kwh(3, 0, 0.1), kwh(4, 0, 0.1)],
        meter_links=[(" 001", "a"), ("2", "b"), ("3", "c"), ("4", "d"), ("1x", "e")],
    )
    statuses = rows(curation.curate_meter_links(spark, data_dir), "meter_id", "status")
    assert statuses == list(
        zip("abcde", ["kept", "no_consumption", *["unknown_customer"] * 3])
    )


def test_common_period_bounds_are_inclusive(spark, given):
    # Households cover 00:15 to 01:00 and the heater 00:00 to 00:45. Its 9000 W at 00:16 is trimmed.
    data_dir = given(
        household_readings=[kwh(1, slot, 0.25 * slot) for slot in (1, 2, 3, 4)],
        heater_readings=[
            watts(1, *sample)
            for sample in ((0, 50), (900, 1500), (960, 9000), (2700, 600))
        ],
    )
    assert rows(heaters.heater_raw_vs_refilled_profile(spark, data_dir)) == [
        ("00:15", 5250, 1500 / 15),
        ("00:30", None, 0),
        ("00:45", 600, 600),
    ]
    assert rows(heaters.heater_raw_share_profile(spark, data_dir)) == [
        ("00:15", 1000, 5250, 525, 272.5),
        ("00:30", 2000, None, None, 272.5),
        ("00:45", 3000, 600, 20, 272.5),
    ]
    assert rows(heaters.heater_vs_household_hourly(spark, data_dir)) == [
        (0, 2000, approx(2100 / 31))
    ]


def test_gaps_exceed_one_minute_and_are_pooled_only_below_300_days(spark, given):
    gap_limit = 300 * SECONDS_PER_DAY
    offsets = {
        1: [0, 60, 121],
        2: [0, 0],
        3: [0, 300 * SECONDS_PER_DAY, 600 * SECONDS_PER_DAY - 1],
    }
    data_dir = given(
        heater_readings=[
            watts(heater_id, offset, 1)
            for heater_id in offsets
            for offset in offsets[heater_id]
        ]
    )
    assert rows(heaters.heater_gap_summary(spark, data_dir)) == [
        ("heater_means", 2, 61, gap_limit - 0.5, (61 + gap_limit - 0.5) / 2),
        ("single_gaps", 2, 61, gap_limit - 1, (61 + gap_limit - 1) / 2),
    ]


def test_single_use_day_power_and_refill_thresholds_are_exclusive(spark, given):
    def make_day_readings(
        heater_id: int, powers: list[int], n_missing: int
    ) -> list[tuple]:
        usage_readings = [
            watts(heater_id, 60 * minute, power) for minute, power in enumerate(powers)
        ]
        end_offset = 60 * (len(powers) + n_missing)
        return [
            *usage_readings,
            watts(heater_id, end_offset, 0),
            watts(heater_id, end_offset + 60, 1e9),
        ]

    data_dir = given(
        heater_readings=make_day_readings(1, [50_000, 50_001], 143)
        + make_day_readings(2, [50_000, 50_000], 143)
        + make_day_readings(3, [50_000, 50_001], 144)
        + make_day_readings(4, [50_000, 0, 50_001], 0)
    )
    single_use_df = heaters.heater_single_use_days(spark, data_dir)
    assert rows(single_use_df) == [
        (1, date(2019, 8, 1), 100_001, 143, approx(100_001 / 60))
    ]


def test_most_complete_days_rank_by_minutes_then_refills_then_id(spark, given):
    minutes = {1: [0, 2], 2: [0, 1], 3: [0, 1, 2], 4: [0, 1, 2], 5: [-9, -1]}
    readings = [
        watts(heater_id, 60 * minute, 1)
        for heater_id in minutes
        for minute in minutes[heater_id]
    ]
    data_dir = given(
        heater_readings=readings + [watts(heater_id, 0, 9000) for heater_id in minutes]
    )
    ranked_days = rows(
        heaters.heater_most_complete_days(spark, data_dir),
        "place",
        "id",
        "n_reconstructed",
    )
    assert ranked_days == [(1, 3, 0), (2, 4, 0), (3, 1, 1), (4, 2, 0)]
    assert rows(
        heaters.heater_most_complete_days(spark, data_dir, [1, 5], month=7), "id"
    ) == [(5,)]


def test_appliance_type_profile_weights_meter_hours_equally(spark, given):
    readings = [
        make_plug_reading("A", 0, 90),
        make_plug_reading("A", 120, 90),
        make_plug_reading("B", 0, 20),
        make_plug_reading("C", 0, 5),
    ]
    data_dir = given(
        appliance_readings=readings,
        appliances=[("A", "fridge", 1), ("A", "fridge", 1), ("B", "fridge", 2)],
    )
    assert rows(appliances.appliance_type_hourly_profile(spark, data_dir)) == [
        ("fridge", 0, 2, 40)
    ]


def test_house_energy_balance_counts_only_own_plugs_without_duplicates(spark, given):
    readings = [
        make_plug_reading("A", 0, 100),
        make_plug_reading("A", 9, 200),
        make_plug_reading("B", 0, 30),
        make_plug_reading("C", 0, 9),
    ]
    data_dir = given(
        house_totals=[
            (T0, 1, 5.0),
            (T0 + 3599, 1, 15.0),
            (T0 + 60, 1, None),
            (T0 + 3600, 1, 0.0),
        ],
        appliance_readings=readings,
        appliances=[
            ("A", "fridge", 1),
            ("A", "freezer", 1),
            ("B", None, 1),
            ("C", "oven", 2),
        ],
    )
    assert rows(appliances.house_energy_balance(spark, data_dir)) == [
        (1, T0, 600, 2, 180, 30),
        (1, T0 + 3600, 0, 0, 0, None),
    ]


def test_area_rollup_counts_distinct_heater_customers_with_non_null_codes(spark, given):
    customer_rows = [make_customer_row(1, 1, 2, 3)] * 2 + [
        make_customer_row(2, 1, 2),
        make_customer_row(3, 1, None, 3),
    ]
    data_dir = given(
        customer_export=[
            *customer_rows,
            make_customer_row(4),
            make_customer_row(5, 1, 2, 3),
        ],
        heater_readings=[watts(heater_id, 0, 1) for heater_id in (1, 1, 2, 3, 4)],
    )
    counts_df = customers.customers_by_area(spark, data_dir)
    assert rows(counts_df, "department", "section", "segment", "n_customers") == [
        (1, 2, 3, 1),
        (1, 2, None, 2),
        (1, None, None, 3),
    ]


def test_top_outliers_strictly_exceed_bound_and_break_ties_by_customer(spark, given):
    # Of 200,001 values, the bound is the third largest.
    readings = [kwh(1, 0, 0.1)] * 199_998 + [
        kwh(1, 0, 5.0),
        kwh(3, 1, 9.0),
        kwh(2, 2, 9.0),
    ]
    outliers_df = quality.top_outliers(spark, given(household_readings=readings))
    assert rows(outliers_df) == [
        (1, 2, T0 + 1800, 9, approx(5)),
        (2, 3, T0 + 900, 9, approx(5)),
    ]


def test_peak_demand_breaks_ties_by_earliest_timestamp(spark, given):
    readings = [
        kwh(1, 0, 0.25),
        kwh(1, 1, 0.5),
        kwh(1, 1, 0.5),
        kwh(2, 1, 0.5),
        kwh(1, 2, 1.0),
    ]
    data_dir = given(
        household_readings=[*readings, kwh(2, 3, 2.187)],
        customer_export=[
            make_customer_row(1, 4),
            make_customer_row(2, 4),
            make_customer_row(2, 9),
        ],
    )
    peaks_df = customers.department_peak_demand(spark, data_dir)
    assert rows(peaks_df) == [(4, "2019-08", 4, T0 + 900, 2, 3, 0.75)]


def test_availability_expects_meter_between_first_and_last_reporting_day(spark, given):
    readings = [kwh(1, slot, 0.1) for slot in [0, *range(48), 192]]
    data_dir = given(
        household_readings=[*readings, kwh(2, 96, 0.1), kwh(2, 192, None)],
        customer_export=[make_customer_row(1, 4), make_customer_row(2, 4)],
    )
    assert rows(customers.department_reporting_availability(spark, data_dir)) == [
        (4, date(2019, 8, 1), 1, 0, 48, 50),
        (4, date(2019, 8, 2), 2, 1, 1, approx(100 / 192)),
        (4, date(2019, 8, 3), 1, 0, 1, approx(100 / 96)),
    ]


def test_tariff_profiles_normalize_labels_and_start_weekend_at_local_midnight(
    spark, given
):
    tariffs = [(1, "Flat "), (1, "flat"), (1, "night"), (2, "FLAT"), (3, None)]
    readings = [kwh(1, 191, 0.25), kwh(2, 191, 0.75), kwh(3, 192, 1.13), kwh(3, 0, 1.2)]
    data_dir = given(
        household_readings=readings,
        customer_export=[
            make_customer_row(customer_id, tariff=tariff)
            for customer_id, tariff in tariffs
        ],
    )
    assert rows(customers.tariff_load_profiles(spark, data_dir)) == [
        ("flat", False, 23, 2, 2, 0.5),
        ("night", False, 23, 1, 1, 0.25),
        ("unknown", True, 0, 1, 1, 1.13),
    ]


def test_overlapping_timer_links_resolve_to_latest(spark, given):
    data_dir = given(
        timer_readings=[watts(7, day * SECONDS_PER_DAY, 600) for day in range(4)],
        timer_links=[
            (1, 7, None, date(2019, 8, 3)),
            (2, 7, date(2019, 8, 2), date(2019, 8, 2)),
        ],
    )
    daily_energy_df = heaters.timer_energy_by_customer(spark, data_dir)
    assert rows(daily_energy_df, "local_date", "customer_id", "energy_wh") == [
        (date(2019, 8, day), customer_id, 10)
        for day, customer_id in enumerate([1, 2, 1, None], 1)
    ]


def test_conflicts_require_different_values_at_same_timestamp(spark, given):
    conflicting = [
        kwh(1, 0, 0.1),
        kwh(1, 0, 0.1),
        kwh(1, 0, 0.3, 201909),
        kwh(1, 0, None),
    ]
    consistent = [
        kwh(2, 0, 0.1),
        kwh(2, 0, 0.1, 201909),
        kwh(2, 0, None),
        (T0 + 1, 2, 0.9, 201908),
    ]
    conflicts_df = quality.conflicting_readings(
        spark, given(household_readings=conflicting + consistent)
    )
    assert rows(conflicts_df) == [(1, T0, 4, 2, 0.1, 0.3, 2)]


def test_outage_requires_80_percent_of_meters_missing_and_spans_midnight(spark, given):
    missing_slots = {
        1: {10, 95, 96},
        2: {10, 95, 96},
        3: {10, 95, 96},
        4: {95, 96},
        5: {96},
    }
    missing_slots |= {6: set(range(47, 192)), 7: {5}, 8: {5}}
    readings = [
        kwh(customer_id, slot, 0.1)
        for customer_id in missing_slots
        for slot in set(range(192)) - missing_slots[customer_id]
    ]
    data_dir = given(
        household_readings=readings,
        customer_export=[
            make_customer_row(customer_id, 1 if customer_id < 7 else 2)
            for customer_id in missing_slots
        ],
    )
    outages_df = customers.area_outage_events(spark, data_dir)
    assert rows(outages_df) == [(1, T0 + 95 * 900, T0 + 97 * 900, 5, 9)]


def test_inspect_cleaning_returns_worst_day_or_requested_period(spark, given):
    readings = [
        kwh(1, 0, 3.0),
        kwh(1, 0, 0.5),
        kwh(1, 2, 2.186),
        kwh(1, 96, 9.0),
        kwh(2, 96, 0.1),
    ]
    heater_readings = [
        watts(1, 0, 100),
        watts(1, SECONDS_PER_DAY - 1, 200),
        watts(1, SECONDS_PER_DAY, 50),
    ]
    data_dir = given(household_readings=readings, heater_readings=heater_readings)
    assert rows(inspect_cleaning(spark, data_dir, "household").drop("source")) == [
        ("1", T0, 2, 1, 3, 0.5),
        ("1", T0 + 900, 0, 0, None, 0),
        ("1", T0 + 1800, 1, 0, 2.186, 2.186),
    ]
    second_day = date(2019, 8, 2)
    assert rows(
        inspect_cleaning(spark, data_dir, None, ["1", "2", "A"], second_day, second_day)
    ) == [
        ("heater", "1", T0 + SECONDS_PER_DAY, 1, 0, 50, 50),
        ("household", "1", T0 + SECONDS_PER_DAY, 1, 1, 9, 0),
        ("household", "2", T0 + SECONDS_PER_DAY, 1, 0, 0.1, 0.1),
    ]


def test_cohort_report_applies_month_range_and_cutoff(spark, given, tmp_path):
    readings = [
        kwh(1, 0, 4.0),
        kwh(1, 1, 0.0),
        kwh(2, 0, 2.0),
        kwh(2, 1, 1.0),
        kwh(2, 2, None),
    ]
    data_dir = given(
        household_readings=[*readings, kwh(1, 0, 9.0, 201909), kwh(3, 0, 9.0)],
        heater_readings=[watts(heater_id, 0, 1) for heater_id in (1, 1, 2)],
    )
    tables = inspect_heater_cohort(
        spark, data_dir, str(tmp_path), last_month=201908, cut=1.0
    )
    customers_df = tables["customers"].drop("bound")
    assert rows(customers_df) == [(1, 2, 4, 1, 1, 50, 2), (2, 2, 2, 0, 1, 50, 4)]
    statistics_df = tables["statistics"].drop("std")
    assert rows(statistics_df) == [(4, 1.75, 0, 0.75, 1.5, 2.5, 4, approx(7 / 3), 2)]
    assert rows(tables["quantile_curve"])[::250] == [(500, 1.5), (750, 2.5), (1000, 4)]
    assert rows(tables["top_outliers"], "id", "value") == [(1, 4)]


@pytest.mark.parametrize(
    ("command", "expected"),
    [
        ("slice_series --ids 2 3 --year 2019 --month 8 --day 2", [(2,)]),
        ("customer_minute_profiles --ids 1", [(1,), (1,)]),
        ("heater_daily_usage --ids 1 --year 2020", [(1,)]),
        ("series_excerpt --ids 1 --n 1 --offset 1", [(1,)]),
        ("top_outliers", [(2,)]),
        ("top_outliers --cohort", [(1,)]),
    ],
)
def test_cli_accepts_id_period_and_cohort_filters(
    spark, given, tmp_path, command, expected
):
    data_dir = given(
        household_readings=[
            kwh(1, 0, 0.1),
            kwh(1, 97, 0.2),
            kwh(2, 0, 0.3),
            kwh(2, 96, 0.4),
        ],
        heater_readings=[
            watts(heater_id, 200 * SECONDS_PER_DAY + n, n)
            for heater_id in (1, 9)
            for n in (1, 2)
        ],
    )
    analysis_name, *options = command.split()
    cli.main(
        [
            "analysis",
            analysis_name,
            data_dir,
            *options,
            "--save",
            str(tmp_path / "saved"),
        ]
    )
    assert rows(spark.read.parquet(str(tmp_path / "saved")), "id") == expected
