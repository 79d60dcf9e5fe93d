"""Tests for PartitionedStore, including recovery from a crash before each commit step."""

import pytest
from pyspark.sql import functions as F

from meterlens.sources.filesystem import Location
from meterlens.sources.store import PartitionedStore
from tests.support import (
    Stopped,
    snapshot_data_files,
    recorded_work,
    rows,
    crash_on_call,
)

SCHEMA = "n INT, month INT"
ROWS_BEFORE = [(1, 1), (2, 2), (3, 3)]
ROWS_AFTER = [(3, 3), (4, 4), (11, 1)]


def load(spark, path, records=ROWS_BEFORE):
    store = PartitionedStore(spark, str(path), SCHEMA)
    if store.progress is None:
        store.replace(
            store.read().union(spark.createDataFrame(records, SCHEMA)), progress=1
        )
    return store


def apply_partition_changes(spark, path):
    """Update month 1 from its existing rows, delete month 2, keep month 3 and insert month 4."""
    store = PartitionedStore(spark, str(path), SCHEMA)
    if store.progress == 1:
        updated_df = store.read([1]).withColumn("n", F.col("n") + 10)
        store.replace(
            updated_df.union(spark.createDataFrame([(4, 4)], SCHEMA)),
            [1, 2, 4],
            progress=2,
        )
    return store


def test_replace_rewrites_only_affected_partitions_as_plain_parquet(spark, tmp_path):
    load(spark, tmp_path)
    files_before = snapshot_data_files(tmp_path / "month=3")
    assert rows(apply_partition_changes(spark, tmp_path).read()) == ROWS_AFTER
    assert rows(spark.read.parquet(str(tmp_path))) == ROWS_AFTER
    assert snapshot_data_files(tmp_path / "month=3") == files_before
    assert not snapshot_data_files(tmp_path / "_staged")


@pytest.mark.parametrize(
    ("stop", "state_on_opening"),
    [
        ((PartitionedStore, "_note", 1), ROWS_BEFORE),
        *(
            ((Location, "move_to", call_number), ROWS_AFTER)
            for call_number in (1, 2, 3, 4)
        ),
        ((PartitionedStore, "_note", 2), ROWS_AFTER),
    ],
)
def test_interrupted_replace_is_atomic_and_applied_once(
    spark, tmp_path, stop, state_on_opening
):
    load(spark, tmp_path)
    with crash_on_call(*stop), pytest.raises(Stopped):
        apply_partition_changes(spark, tmp_path)
    assert (
        rows(PartitionedStore(spark, str(tmp_path), SCHEMA).read()) == state_on_opening
    )
    assert rows(apply_partition_changes(spark, tmp_path).read()) == ROWS_AFTER


def test_recovers_partition_corrupted_during_replace(spark, tmp_path):
    load(spark, tmp_path)
    with crash_on_call(PartitionedStore, "_publish"), pytest.raises(Stopped):
        apply_partition_changes(spark, tmp_path)
    for part_file in (tmp_path / "month=1").glob("part-*"):
        part_file.write_bytes(b"")
    assert rows(apply_partition_changes(spark, tmp_path).read()) == ROWS_AFTER


def test_discards_uncommitted_files_from_interrupted_initial_load(spark, tmp_path):
    with crash_on_call(PartitionedStore, "_note", 2), pytest.raises(Stopped):
        load(spark, tmp_path)
    assert snapshot_data_files(tmp_path / "month=3")
    assert rows(load(spark, tmp_path, ROWS_BEFORE[:2]).read()) == ROWS_BEFORE[:2]


def test_replace_writes_rows_once_and_backs_up_partitions_from_previous_run(
    spark, tmp_path
):
    load(spark, tmp_path)
    with recorded_work(spark) as metrics:
        apply_partition_changes(spark, tmp_path)
    assert metrics.rows_written == 2
    (backup_dir,) = (tmp_path / "_replaced").iterdir()
    assert rows(spark.read.parquet(str(backup_dir))) == ROWS_BEFORE[:2]


def test_repeated_commits_in_one_run_leave_one_journal_entry_and_no_backups(
    spark, tmp_path
):
    store = load(spark, tmp_path)
    for i in range(3):
        store.replace(store.read([1]).withColumn("n", F.col("n") + 1), progress=i)
        store.record(-i)
    assert rows(store.read([1])) == [(4, 1)]
    assert PartitionedStore(spark, str(tmp_path)).progress == -2
    assert len(list((tmp_path / "_journal").glob("[0-9]*"))) == 1
    assert not (tmp_path / "_replaced").exists()
