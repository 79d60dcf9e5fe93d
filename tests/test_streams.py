"""Streaming results match batch results regardless of arrival order, batching and crashes."""

import os
import random
from functools import partial
from shutil import copytree, ignore_patterns

import pytest
from pyspark.errors import StreamingQueryException

from meterlens.plans import streams_sql
from meterlens.sources.store import PartitionedStore
from meterlens.streaming import heaters, households, ingest
from meterlens.streaming.base import follow_dataset
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    T0,
    Stopped,
    assert_matches_sql,
    snapshot_data_files,
    recorded_work,
    rows,
    crash_on_call,
    write_table,
)

SQL_BY_STREAM = {
    ingest.HouseholdIngest: streams_sql.STREAM_HOUSEHOLD_INGEST,
    households.DailyCompleteness: streams_sql.STREAM_DAILY_COMPLETENESS,
    households.SlotProfile: streams_sql.STREAM_SLOT_PROFILE,
    households.ContractAlerts: streams_sql.STREAM_CONTRACT_ALERTS,
    heaters.FleetLoad: streams_sql.STREAM_FLEET_LOAD,
    heaters.HeaterHouseholdMatch: streams_sql.STREAM_HEATER_HOUSEHOLD_MATCH,
    heaters.HeaterCycles: streams_sql.STREAM_HEATER_CYCLES,
    heaters.TimerGaps: streams_sql.STREAM_TIMER_GAPS,
}


class StreamHarness:
    """Write input files incrementally and restart the stream to process each delivery."""

    def __init__(self, spark, kind, folder, **options):
        self.spark = spark
        self.kind = kind
        self.options = options
        self.data = folder / "data"
        self.output = folder / "output"
        self.n_files = 0

    def deliver(self, name: str, records: list[tuple]) -> None:
        self.n_files += 1
        write_table(
            self.data / f"{name}.parquet" / f"{self.n_files}.parquet", name, records
        )

    def catch_up(self, kind=None):
        paths = str(self.data), str(self.output)
        return follow_dataset(kind or self.kind, self.spark, *paths, **self.options)


def check_every_turn(spark, folder, kind, period):
    class CrashBeforeCheckpointStream(kind):
        def process(self, batch, batch_id):
            super().process(batch, batch_id)
            raise Stopped

    tables = generate_edge_case_tables(seed=2)
    rng = random.Random(0)
    harness = StreamHarness(
        spark,
        kind,
        folder / f"{kind.__name__}-{period}",
        period=period,
        compact_every=2,
    )
    for name in kind.static_inputs:
        harness.deliver(name, tables[name])
    row_batches = {
        name: rng.choices(range(4), [10, 10, 0.05, 5], k=len(tables[name]))
        for name in kind.inputs
    }
    for batch_index in range(4):
        for name in kind.inputs:
            harness.deliver(
                name,
                [
                    row
                    for row, i in zip(tables[name], row_batches[name])
                    if i == batch_index
                ],
            )
        if batch_index == 1:
            with pytest.raises(StreamingQueryException):
                harness.catch_up(CrashBeforeCheckpointStream)
        assert_matches_sql(harness.catch_up(), SQL_BY_STREAM[kind], str(harness.data))


@pytest.mark.parametrize(
    ("kind", "period"),
    [(kind, "month") for kind in SQL_BY_STREAM]
    + [(heaters.HeaterCycles, "day"), (heaters.TimerGaps, "day")],
)
def test_matches_sql_with_out_of_order_rows_and_replay(
    spark, tmp_path, overlapped, kind, period
):
    overlapped(partial(check_every_turn, spark, tmp_path))


@pytest.mark.parametrize(
    ("compact_every", "step", "call"),
    [
        (1, "_note", 1),
        (1, "_publish", 1),
        (1, "_note", 2),
        (1, "refresh", 1),
        (9, "_note", 1),
    ],
)
def test_recovers_from_mid_batch_crash(spark, tmp_path, compact_every, step, call):
    harness = StreamHarness(
        spark, heaters.FleetLoad, tmp_path, compact_every=compact_every
    )
    harness.deliver("timer_readings", [(T0, 1, 1000.0, 230.0)])
    harness.catch_up()
    harness.deliver("timer_readings", [(T0 + 60, 1, 2000.0, 230.0)])
    with crash_on_call(PartitionedStore, step, call), pytest.raises(
        StreamingQueryException
    ):
        harness.catch_up()
    assert rows(harness.catch_up()) == [(T0, 1, 1, 1.5)]
    published_df = spark.read.parquet(str(harness.output / "fleet_load.parquet"))
    assert rows(published_df, "fleet_kw") == [(1.5 if compact_every == 1 else 1.0,)]


@pytest.mark.parametrize(
    "kind",
    [households.DailyCompleteness, heaters.HeaterHouseholdMatch, heaters.TimerGaps],
)
def test_late_row_writes_one_row_regardless_of_table_size(spark, tmp_path, kind):
    def make_reading(name: str, timestamp: int, customer_id: int) -> tuple:
        return (
            timestamp,
            customer_id,
            0.5,
            201908 if name == "household_readings" else 230.0,
        )

    for n_customers in (20, 200):
        harness = StreamHarness(spark, kind, tmp_path / str(n_customers))
        for name in kind.inputs:
            harness.deliver(
                name,
                [
                    make_reading(name, T0, customer_id)
                    for customer_id in range(n_customers)
                ],
            )
        harness.catch_up()
        harness.deliver(kind.inputs[0], [make_reading(kind.inputs[0], T0 + 900, 1)])
        with recorded_work(spark) as metrics:
            harness.catch_up()
        assert metrics.rows_written == 1
        assert metrics.scans_of(r"period=\d+") == 0


@pytest.mark.parametrize("compact_every", [1, 3])
def test_late_readings_retract_gaps_without_rewriting_other_months(
    spark, tmp_path, compact_every
):
    harness = StreamHarness(
        spark, heaters.TimerGaps, tmp_path, compact_every=compact_every
    )
    october_ts = T0 + 70 * 86400

    def process_readings(*timestamps):
        harness.deliver("timer_readings", [(ts, 1, None, None) for ts in timestamps])
        return rows(harness.catch_up(), "gap_start", "gap_end")

    later_gaps = [(T0 + 120, october_ts), (october_ts, october_ts + 500)]
    assert process_readings(T0, T0 + 120, october_ts, october_ts + 500) == [
        (T0, T0 + 120),
        *later_gaps,
    ]
    files_before = snapshot_data_files(
        harness.output / "gaps.parquet" / "period=201910"
    )
    assert process_readings(T0 + 60) == later_gaps
    assert process_readings() == later_gaps
    assert process_readings(T0 - 61) == [(T0 - 61, T0), *later_gaps]
    assert (
        files_before
        and snapshot_data_files(harness.output / "gaps.parquet" / "period=201910")
        == files_before
    )


def test_late_reading_merges_cycles_across_month_boundary(spark, tmp_path):
    harness = StreamHarness(spark, heaters.HeaterCycles, tmp_path)

    def process_readings(*offsets):
        harness.deliver(
            "heater_readings", [(T0 + offset, 1, 1000.0, None) for offset in offsets]
        )
        return [
            (start - T0, end - T0, n)
            for _, start, end, n, _ in rows(harness.catch_up())
        ]

    assert process_readings(-121, 119, 1000) == [
        (-121, -121, 1),
        (119, 119, 1),
        (1000, 1000, 1),
    ]
    assert process_readings(-1) == [(-121, 119, 3), (1000, 1000, 1)]


def test_rejects_checkpoint_that_does_not_match_table(spark, tmp_path):
    harness = StreamHarness(spark, heaters.FleetLoad, tmp_path)
    harness.deliver("timer_readings", [(T0, 1, 1000.0, 230.0)])
    harness.catch_up()
    harness.output = copytree(
        harness.output, tmp_path / "copy", ignore=ignore_patterns("checkpoint")
    )
    with pytest.raises(StreamingQueryException, match="does not fit the table"):
        harness.catch_up()


def test_rejects_partition_period_change_on_restart(spark, tmp_path):
    heaters.TimerGaps(spark, str(tmp_path), period="day")
    with pytest.raises(ValueError, match="not partitioned by month"):
        heaters.TimerGaps(spark, str(tmp_path))


def test_malformed_lines_are_quarantined_with_source_file_name(spark, tmp_path):
    harness = StreamHarness(spark, ingest.HouseholdIngest, tmp_path)
    harness.deliver(
        "household_csv_lines",
        [("a.csv", 1, "x"), ("a.csv", 2, ""), ("a.csv", 3, "1,2,")],
    )
    assert rows(harness.catch_up()) == [(1, 2, None)]
    rejected_df = spark.read.parquet(str(harness.output / "rejected_lines.parquet"))
    assert rows(rejected_df, "file_name", "line_no", "line_text") == [("a.csv", 2, "")]


def test_csv_files_are_ingested_incrementally(spark, tmp_path):
    input_dir = tmp_path / "deliveries"
    output_dir = tmp_path / "output"
    input_dir.mkdir()

    def write_and_ingest(file_name: str, text: str):
        (input_dir / file_name).write_text(text)
        return rows(ingest.ingest_csv_files(spark, str(input_dir), str(output_dir)))

    assert write_and_ingest("a.csv", f"{T0},9,9\n{T0},1,0.5\nbad\n") == [(T0, 1, 0.5)]
    assert write_and_ingest("b [2].csv", f"h\n{T0},01,0.50\n{T0},1,\n") == [
        (T0, 1, 0.5),
        (T0, 1, None),
    ]
    rejected_df = spark.read.parquet(str(output_dir / "rejected_lines.parquet"))
    assert rows(rejected_df, "file_name", "line_no", "line_text") == [
        ("a.csv", 3, "bad")
    ]


def test_file_with_old_modification_time_is_not_skipped(spark, tmp_path):
    harness = StreamHarness(spark, heaters.FleetLoad, tmp_path)
    harness.deliver("timer_readings", [(T0, 1, 1000.0, 230.0)])
    harness.catch_up()
    harness.deliver("timer_readings", [(T0, 2, 1000.0, 230.0)])
    os.utime(harness.data / "timer_readings.parquet" / "2.parquet", (T0, T0))
    assert rows(harness.catch_up()) == [(T0, 2, 2, 2.0)]
