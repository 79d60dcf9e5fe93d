"""Unit tests for column expressions."""

from datetime import date, datetime
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from meterlens.functions import clock, parsing, units
from meterlens.functions.geometry import polygon_measures
from meterlens.functions.slot_sets import collect_slots, count_slots
from meterlens.sources.schemas import RINGS_TYPE
from tests.awkward_data import DST_END, DST_START
from tests.support import T0, rows


def evaluate(spark, column_fn, values: list, data_type: str) -> list:
    df = spark.createDataFrame(list(enumerate(values)), f"position INT, v {data_type}")
    return [
        result for _, result in sorted(df.select("position", column_fn("v")).collect())
    ]


@pytest.mark.parametrize(
    "tz", ["America/Montevideo", "Asia/Kathmandu", "Europe/Madrid"]
)
def test_calendar_fields_match_standard_library(spark, tz):
    timestamps = [-1, 0, T0 - 1, T0, DST_START - 1, DST_START, DST_END, 9_999_999_999]
    calendar_columns = {
        **clock.calendar_parts("t", tz),
        "wall": clock.epoch_to_local("t", tz),
    }
    df = spark.createDataFrame([(timestamp,) for timestamp in timestamps], "t BIGINT")
    for row in df.withColumns(calendar_columns).collect():
        expected = datetime.fromtimestamp(row.t, ZoneInfo(tz)).replace(tzinfo=None)
        assert (row.wall, row.local_date, row.weekday) == (
            expected,
            expected.date(),
            expected.weekday(),
        )
        assert (
            row.year,
            row.month,
            row.day,
            row.hour,
            row.minute,
        ) == expected.timetuple()[:5]
        assert row.clock == expected.strftime("%H:%M")


def test_floor_and_ceil_handle_boundaries_and_negative_timestamps(spark):
    timestamps = [-61, -60, 0, 59, 60]
    floors = evaluate(spark, lambda col: clock.floor_to(col, 60), timestamps, "BIGINT")
    ceilings = evaluate(spark, lambda col: clock.ceil_to(col, 60), timestamps, "BIGINT")
    assert (floors, ceilings) == ([-120, -60, 0, 0, 60], [-60, -60, 0, 60, 60])


def test_day_start_returns_local_midnight(spark):
    assert evaluate(spark, clock.day_start, [date(2019, 8, 1)], "DATE") == [T0]


def test_iso_to_epoch_parses_only_strict_utc_format(spark):
    invalid_inputs = [
        None,
        "",
        "2019-08-01 03:00:00",
        "2019-08-01T03:00:00Z",
        "2019-08-01 03:00:00Z\n",
        "2019-08-01 03:00:00+00",
        "2019-8-01 03:00:00Z",
        "2019-02-29 03:00:00Z",
        "2019-08-01 03:00:60Z",
        "２０１９-08-01 03:00:00Z",
    ]
    inputs = ["2019-08-01 03:00:00Z", "2020-02-29 00:00:00Z", *invalid_inputs]
    expected = [T0, 1582934400] + [None] * len(invalid_inputs)
    assert evaluate(spark, parsing.iso_to_epoch, inputs, "STRING") == expected


def test_normalize_id_returns_integer_or_null(spark):
    raw_ids = ["007", " 7  ", "9" * 18, "9" * 19, "", None, "id", "-7", "7.0", "\t7"]
    assert (
        evaluate(spark, parsing.normalize_id, raw_ids, "STRING")
        == [7, 7, 10**18 - 1] + [None] * 7
    )


def test_labels_are_recoded_once_and_normalized(spark):
    swapped = evaluate(
        spark,
        lambda col: parsing.recode_labels(col, {"a": "b", "b": "a"}),
        ["a", "b", "c", None],
        "STRING",
    )
    assert swapped == ["b", "a", "c", None]
    assert evaluate(spark, parsing.normalize_label, [" Flat ", " "], "STRING") == [
        "flat",
        None,
    ]


def test_unit_conversions(spark):
    one = F.lit(1.0)
    converted_df = spark.range(1).select(
        units.kwh_to_watts(one),
        units.kwh_to_kw(one),
        units.wh_to_watts(one),
        units.watts_to_wh(one * 120),
        units.watts_to_kw(one),
        units.percent(one, one * 4),
        units.percent(one, one * 0),
    )
    assert tuple(converted_df.first()) == (4000, 4, 60, 2, 0.001, 25, None)


def test_slot_counts_handle_dst_transitions(spark):
    timestamps_df = spark.range(DST_START - 7200, DST_END + 23 * 3600, 300)
    daily_slots_df = timestamps_df.groupBy(clock.local_date("id")).agg(
        *collect_slots("id")
    )
    assert rows(daily_slots_df.groupBy(count_slots()).count()) == [
        (92, 1),
        (96, 153),
        (100, 1),
    ]


def test_polygon_measures(spark):
    square = [(0.0, 0.0), (0.0, 4.0), (4.0, 4.0), (4.0, 0.0), (0.0, 0.0)]
    hole = [(0.5, 0.5), (1.5, 0.5), (1.5, 1.5), (0.5, 1.5), (0.5, 0.5)]
    small_offset_square = [
        (500_000.1 + x / 100, 6_100_000.3 + y / 100) for x, y in square
    ]
    collinear_ring = [(0.1, 0.3), (0.2, 0.6), (0.7, 2.1), (0.1, 0.3)]
    invalid_polygons = [
        None,
        [],
        [[]],
        [square, None],
        [[*square, None]],
        [[(None, 1.0), *square]],
    ]
    polygons = [
        [square, hole],
        [hole, square],
        [small_offset_square],
        [collinear_ring],
        *invalid_polygons,
    ]
    measures = [
        tuple(m) if m else None
        for m in evaluate(spark, polygon_measures, polygons, RINGS_TYPE)
    ]
    assert measures[0] == pytest.approx((15, 31 / 15, 31 / 15))
    assert measures[1] == pytest.approx(measures[0])
    assert measures[2] == pytest.approx((0.0016, 500_000.12, 6_100_000.32), abs=1e-8)
    assert measures[3:] == [(0, None, None)] + [None] * len(invalid_polygons)
