"""Test helpers for building small datasets and comparing results."""

import re
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterlens.sources.schemas import TABLE_SCHEMAS

# Thursday 2019-08-01 00:00 in Montevideo.
T0 = 1564628400


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls last."""
    collected = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, collected), key=lambda row: [(v is None, v) for v in row])


def collect_column(df: DataFrame, column: str, order: str = "datetime") -> list:
    """Collect the values of a column, sorted by the ``order`` column."""
    return [row[column] for row in df.orderBy(order).collect()]


def write_table(path: Path, table_name: str, records: list[tuple]) -> None:
    """Write records to a single Parquet file using the table's schema from ``TABLE_SCHEMAS``."""
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, record)) for record in records], schema
    )
    pq.write_table(table, path)


def write_dataset(directory: Path, **tables: list[tuple]) -> str:
    """Write every table except ``customers``, leaving unspecified tables empty."""
    for table_name in TABLE_SCHEMAS.keys() - {"customers"}:
        write_table(
            directory / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(directory)


def read_csv_lines(directory: Path) -> list[str]:
    """Return the lines of all CSV part files under a directory."""
    part_files = sorted(directory.rglob("part-*.csv"))
    return [line for path in part_files for line in path.read_text().splitlines()]


def snapshot_data_files(directory: Path) -> Counter:
    """Return the path and modification time of each part file, for detecting rewrites."""
    return Counter(
        (str(path), path.stat().st_mtime_ns) for path in directory.rglob("part-*")
    )


@dataclass
class ExecutionMetrics:
    """Plan nodes of the executed Spark queries and the number of rows written to files."""

    nodes: list[str] = field(default_factory=list)
    rows_written: int = 0

    def scans_of(self, pattern: str) -> int:
        """Count the scans whose path ends with the given regex pattern."""
        return sum(
            bool(re.search(rf"Location: .*{pattern}\]", node)) for node in self.nodes
        )


@contextmanager
def recorded_work(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Collect metrics from Spark's SQL status store for the queries run inside the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    metrics = ExecutionMetrics()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_latest_execution_id() -> int:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = as_java(
            status_store.executionsList(max(status_store.executionsCount() - 1, 0), 1)
        )
        return executions[0].executionId() if executions else -1

    baseline_id = get_latest_execution_id()
    yield metrics
    for execution_id in range(baseline_id + 1, get_latest_execution_id() + 1):
        raw_metrics = status_store.executionMetrics(execution_id).toString()
        metric_values = dict(re.findall(r"(\d+) -> ([\d,]*\d)", raw_metrics))
        for node in as_java(status_store.planGraph(execution_id).allNodes()):
            metrics.nodes.append(node.desc())
            if "InsertInto" in node.name():
                accumulator_ids = {
                    m.name(): str(m.accumulatorId()) for m in as_java(node.metrics())
                }
                metrics.rows_written += int(
                    metric_values[accumulator_ids["number of output rows"]].replace(
                        ",", ""
                    )
                )


class Stopped(Exception):
    """Raised to simulate a node failure."""


def crash_on_call(target: object, attribute: str, call_number: int = 1):
    """Return a context manager that patches a function to raise ``Stopped`` on the nth call."""
    original = getattr(target, attribute)
    call_counter = count(1)

    def crash_or_delegate(*args, **kwargs):
        if next(call_counter) == call_number:
            raise Stopped
        return original(*args, **kwargs)

    return patch.object(target, attribute, crash_or_delegate)


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables of a dataset."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            if re.search(rf"\b{path.stem}\b", query):
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
                )
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``df`` matches the query's schema and rows, ignoring row order and float rounding."""
    actual = df.toArrow()
    expected = run_sql(query, data_dir)
    assert actual.column_names == expected.column_names
    assert list(map(_normalize_type, actual.schema)) == list(
        map(_normalize_type, expected.schema)
    )
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"nulls differ in {name}"
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            assert actual_col.cast(expected_col.type).equals(
                expected_col
            ), f"values differ in {name}"


def _normalize_type(declared: pa.Field) -> str:
    return re.sub(r"tz=[^\]]*", "tz", str(declared.type))


def _sort_table(table: pa.Table) -> pa.Table:
    non_float_cols = [
        col for col in table.columns if not pa.types.is_floating(col.type)
    ]
    rounded_cols = [
        pc.round(col, 6) for col in table.columns if pa.types.is_floating(col.type)
    ]
    sort_keys = pa.table(
        {str(i): col for i, col in enumerate(non_float_cols + rounded_cols)}
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
