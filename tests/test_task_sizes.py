"""Shuffle partition counts scale with input size so that rows per task stay bounded."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlens.models import forecast
from meterlens.operators import curation, inspection, refill, resample
from meterlens.plans.curation import dedupe_monthly_files
from meterlens.session import TASK_ROWS_KEY
from tests.support import T0, recorded_work, rows

LIMIT, N_SERIES, N_STEPS = 2000, 500, 200
N_ROWS = N_SERIES * N_STEPS


@pytest.fixture
def readings(spark):
    """Yield 15-minute readings totalling 50 times the per-task row limit."""
    spark.conf.set(TASK_ROWS_KEY, LIMIT)
    yield spark.range(N_ROWS).selectExpr(
        f"{T0} + 900 * (id div {N_SERIES}) AS datetime",
        f"id % {N_SERIES} AS id",
        "0.25D AS value",
        "if(id % 10 = 0, 201909, 201908) AS file_month",
    )
    spark.conf.unset(TASK_ROWS_KEY)


def get_shuffle_task_counts(metrics, *keys: str) -> set[int]:
    """Return the task counts of the shuffles hash-partitioned by exactly these columns."""
    keys_pattern = "".join(rf"{key}#\w+, " for key in keys)
    return set(
        map(
            int,
            re.findall(
                rf"hashpartitioning\({keys_pattern}(\d+)\)", " ".join(metrics.nodes)
            ),
        )
    )


def test_forecast_window_shuffle_is_sized_by_row_count(spark, readings, tmp_path):
    with recorded_work(spark) as metrics:
        forecast.train(readings, str(tmp_path))
    assert get_shuffle_task_counts(metrics, "id") == {N_ROWS // LIMIT}


def assert_task_sizes_bounded(df: DataFrame) -> None:
    partition_sizes = [
        n for _, n in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == N_ROWS
    assert max(partition_sizes) <= 2.5 * LIMIT


def test_resampling_has_bounded_task_sizes(readings):
    assert_task_sizes_bounded(resample.resample_entities(readings, ["value"], 900))


def test_gap_filling_and_flagging_have_bounded_task_sizes(readings):
    grid_df = resample.resample_entities(readings, ["value"], 900)
    grid_df = refill.flag_and_zero_fill(grid_df, ["value"])
    assert resample.count_grid_steps(readings, 900) == N_ROWS
    assert_task_sizes_bounded(
        refill.with_near_gap_flag(grid_df, 900).filter("NOT near_gap")
    )
    assert_task_sizes_bounded(
        refill.fill_with_mean(grid_df, "value").filter("filled = 0.25")
    )


def test_monthly_file_deduplication_has_bounded_task_sizes(readings):
    assert_task_sizes_bounded(curation.distinct_by_file(readings.union(readings)))


def test_working_copy_and_rewrite_each_use_one_shuffle_sized_by_row_count(
    spark, readings, tmp_path
):
    readings.write.parquet(str(tmp_path / "household_readings.parquet"))
    with recorded_work(spark) as metrics:
        deduped_df = dedupe_monthly_files(spark, str(tmp_path))
    assert deduped_df.count() == N_ROWS
    shuffles = [
        node
        for node in metrics.nodes
        if node.startswith("Exchange") and "part#" in node
    ]
    task_counts = [int(re.search(r", (\d+)\)", node)[1]) for node in shuffles]
    assert task_counts == pytest.approx([N_ROWS / LIMIT] * 2, rel=0.3)


def test_long_series_deduplication_partitions_by_id_and_week(spark, readings):
    short_series_df = readings.filter(f"id = 0 AND datetime > {T0}").withColumn(
        "id", F.lit(-1)
    )
    input_df = readings.union(short_series_df).union(short_series_df)
    with recorded_work(spark) as metrics:
        deduped_df = curation.distinct_long_series(input_df, N_STEPS)
    assert tuple(deduped_df.agg(F.count("*"), F.min("id")).first()) == (N_ROWS, 0)
    assert get_shuffle_task_counts(metrics, "id", "week") == {N_ROWS // LIMIT + 1}


def test_inspection_shuffles_are_sized_by_row_count(spark, readings):
    flagged_df = readings.withColumn("is_outlier", F.lit(False))
    with recorded_work(spark) as metrics:
        comparison_df = inspection.compare_raw_and_cleaned(
            flagged_df, "value", 900, F.avg("value")
        )
        actual = rows(
            comparison_df.groupBy(
                "n_values", "n_outliers", "raw_max", "cleaned"
            ).count()
        )
    assert actual == [(1, 0, 0.25, 0.25, N_ROWS)]
    assert get_shuffle_task_counts(metrics, "id", "datetime") == {N_ROWS // LIMIT}
    assert get_shuffle_task_counts(metrics, "id", "local_date") == {N_ROWS // LIMIT}
