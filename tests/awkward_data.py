"""A small synthetic dataset that exercises the library's boundary conditions.

Readings cluster around midnight, month and year ends, the DST transitions of 2014 and 2015 and
the boundaries of the internal 30-day blocks. Values fall exactly on the thresholds, and rows
include duplicates, conflicts and missing fields. The malformed text is also synthetic.
"""

import random
from datetime import date, datetime, timezone

from meterlens.operators.intervals import BLOCK_SECONDS
from tests.support import T0

NEW_YEAR = T0 + 153 * 86400
BLOCK_BOUNDARY = T0 - T0 % BLOCK_SECONDS + BLOCK_SECONDS
DST_START = 1412485200
DST_END = 1425787200

ANCHOR_TIMESTAMPS = {
    1: (T0, T0 + 2 * 86400),
    2: (T0, BLOCK_BOUNDARY, T0 + 31 * 86400),
    3: (NEW_YEAR,),
    4: (DST_START - 86400, DST_START, DST_START + 86400),
    5: (DST_END - 86400, DST_END, DST_END + 86400),
    6: (T0 + 40 * 86400,),
}
KWH_VALUES = (None, -0.5, 0.0, 0.0, 0.1, 0.25, 0.75, 1.13, 1.131, 2.186, 2.187, 40.0)
WATT_VALUES = (None, -5.0, 0.0, 0.0, 0.0, 1200.0, 1500.0, 1500.0, 1999.0, 2000.0)
APPLIANCE_TYPES = (
    None,
    "",
    "fridge",
    "Fridge ",
    "electric water heater",
    "electric water heating appliance",
    'oven, "big"',
)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    household_readings = _generate_household_readings(rng)
    return {
        "household_readings": household_readings,
        "household_csv_lines": _generate_csv_lines(rng, household_readings),
        "heater_readings": _generate_heater_readings(rng),
        "timer_readings": _generate_heater_readings(rng),
        "appliance_readings": _generate_plug_readings(rng),
        "house_totals": [
            (t, key, power) for t, key, power, _ in _generate_heater_readings(rng)
        ],
        "appliances": [
            (
                rng.choice("Aa") + str(rng.randint(1, 9)),
                rng.choice(APPLIANCE_TYPES),
                _random_key_or_none(rng),
            )
            for _ in range(40)
        ],
        "customer_export": _generate_customers(rng),
        "meter_links": [
            (
                rng.choice(
                    [
                        None,
                        "",
                        "x",
                        "1 1",
                        "-2",
                        "1" * 19,
                        " 002 ",
                        *map(str, range(30)),
                    ]
                ),
                meter,
            )
            for meter in rng.choices(
                [None, "", " M", "m", "3", *"ABCDEFGHIJKLMNOPQRSTUV"], k=45
            )
        ],
        "timer_links": [
            (
                _random_key_or_none(rng),
                _random_key_or_none(rng),
                _random_date_or_none(rng),
                _random_date_or_none(rng),
            )
            for _ in range(30)
        ],
        "census_sections": _build_sections(),
    }


def _generate_timestamps(
    rng: random.Random, anchor: int, steps: tuple[int, ...], n: int
) -> list[int]:
    timestamps = [anchor - n // 2 * sum(steps) // len(steps)]
    while len(timestamps) < n:
        timestamps.append(timestamps[-1] + rng.choice(steps))
    return timestamps


def _generate_household_readings(rng: random.Random) -> list[tuple]:
    months = (201906, 201907, 201911, 201912)
    records = [
        (
            timestamp,
            key,
            rng.choice([*KWH_VALUES, *(rng.randint(1, 400) / 1000 for _ in range(30))]),
            month,
        )
        for key, anchors in ANCHOR_TIMESTAMPS.items()
        for anchor in anchors
        for timestamp in _generate_timestamps(
            rng, anchor, (0, 899, 900, 900, 900, 901, 1800), 230
        )
        for month in rng.choices(months, k=rng.choice([1, 1, 1, 1, 2]))
    ]
    records += [(T0, 7, None, 201908)] * 3 + [
        (T0, 8, 0.0, 201908),
        (T0, 99, 0.5, 201908),
    ]
    return records + rng.sample(records, 100)


def _generate_heater_readings(rng: random.Random) -> list[tuple]:
    records = [
        (
            timestamp,
            key,
            rng.choice(WATT_VALUES),
            rng.choice([None, 0.0, 206.0, 207.0, 253.0, 254.0]),
        )
        for key, anchors in ANCHOR_TIMESTAMPS.items()
        for anchor in anchors
        for timestamp in _generate_timestamps(
            rng, anchor, (0, 1, 30, 60, 60, 60, 61, 120, 121, 500), 80
        )
    ]
    full_day = [
        (T0 + 60 * minute, 9, 1500.0 * (minute // 60 % 2), 230.0)
        for minute in range(1440)
    ]
    single_run = [
        (T0 + 60 * minute, 10, 1500.0 * (minute > 20), 230.0) for minute in range(100)
    ]
    spikes = [(T0, key, 9000.0, 230.0) for key in (9, 10) for _ in range(20)]
    constant = [(T0 + 60 * minute, 7, 0.0, 230.0) for minute in range(3)] + [
        (T0, 8, 500.0, None)
    ]
    return records + rng.sample(records, 50) + full_day + single_run + spikes + constant


def _generate_plug_readings(rng: random.Random) -> list[tuple]:
    malformed = [
        None,
        "",
        "2019-02-30 00:00:00Z",
        "2019-08-01 24:00:00Z",
        " 2019-08-01 03:00:00Z",
    ]
    records = []
    for timestamp, key, power, _ in _generate_heater_readings(rng):
        text = datetime.fromtimestamp(timestamp, timezone.utc).strftime(
            "%Y-%m-%d %H:%M:%SZ"
        )
        text = (
            rng.choice([*malformed, text[:-1], text + " "])
            if rng.random() < 0.05
            else text
        )
        records.append((text, rng.choice("AAAAa") + str(key), power))
    return records


def _generate_csv_lines(
    rng: random.Random, household_readings: list[tuple]
) -> list[tuple]:
    edge_cases = [
        "",
        "  ",
        "datetime,id,value",
        "5,007,1",
        "9999999999,1,-0.0",
        "1,2",
        "1,2,3,",
        "1,2,.5",
    ]
    lines = []
    for file_name in (
        "consumption_data_201908_0001.csv",
        "consumption_data_201908_0002.csv",
    ):
        for line_number in range(1, 120):
            timestamp, key, _, _ = rng.choice(
                household_readings[:60] + household_readings[-30:]
            )
            value = rng.choice(["", "NaN", "nan", "0.5", "0.50", " -1.25 ", "1e3", "7"])
            text = (
                rng.choice(edge_cases)
                if rng.random() < 0.2
                else f"{timestamp}, 0{key},{value}"
            )
            lines.append(
                (file_name, line_number, f"{T0},1,0.123" if line_number == 1 else text)
            )
    return lines


def _generate_customers(rng: random.Random) -> list[tuple]:
    return [
        (
            _random_key_or_none(rng),
            rng.choice([None, "", " 230 V"]),
            rng.choice([None, " ", "flat", "FLAT ", "Unknown", 'two "period"']),
            1,
            rng.choice([None, 0.0, 1000.0, 3000.0, 39999.0, 40000.0]),
            "2010-01-01",
            'Calle Ñandú 1, "fondo"\nsecond line \\',
            None,
            *(rng.choice([None, 1, 1, 2]) for _ in range(5)),
        )
        for _ in range(22)
    ] + [(None,) * 13]


def _build_sections() -> list[tuple]:
    def build_ring(*points):
        return [
            {"x": 500_000.0 + x, "y": 6_100_000.0 + y} for x, y in (*points, points[0])
        ]

    square = build_ring((0, 0), (0, 4), (4, 4), (4, 0))
    hole = build_ring((1, 1), (2, 1), (2, 2), (1, 2))
    return [
        (1, 1, 1, "b", [hole, square]),
        (2, 1, 1, "B", [square, build_ring((10, 10), (10, 12), (13, 10))]),
        (3, 1, 2, None, None),
        (4, 1, None, None, []),
        (5, 1, 3, None, [build_ring((0, 0), (1, 1), (2, 2))]),
        (6, None, 1, "C", [square]),
    ]


def _random_key_or_none(rng: random.Random) -> int | None:
    return rng.choice([None, *range(1, 12)])


def _random_date_or_none(rng: random.Random) -> date | None:
    return rng.choice(
        [None, None, date(2019, 7, 31), date(2019, 8, 1), date(2019, 12, 31)]
    )
