"""Helpers for building small test corpora. All texts are synthetic."""

import random
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXT_SCHEMA = "doc_id BIGINT, text STRING"
DOCUMENT_SCHEMA = f"{TEXT_SCHEMA}, lang STRING, source STRING, n_chars BIGINT"

# Null, empty and whitespace-only text, non-ASCII separators and scripts, and a very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "x",
    "1234 !!",
    "a\u00a0b\u2003c\x1cd\x85e\x00f",
    "İstanbul ÉCOLE Straße 世界 😀 😀",
    "w" * 70_000,
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    *("score", "n_words", "kept", "blob", "findings", "slot", "count", "first", "a.b"),
    *(
        "row",
        "Result",
        "joined",
        "salt",
        "salts",
        "hot_key",
        "stream",
        "original",
        "id",
        "tie",
    ),
)


def table(
    spark: SparkSession, records: list[tuple], schema: str = TEXT_SCHEMA
) -> DataFrame:
    """Create a three-partition DataFrame from the records. Missing trailing fields are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, record)) for record in records], arrow_schema
    )
    return spark.createDataFrame(arrow_table).repartition(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *(F.lit("own").alias(name) for name in CONFLICTING_COLUMNS))


def build_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return the edge-case texts plus a duplicate row, a duplicate id with new text and a null id."""
    records = list(enumerate(EDGE_CASE_TEXTS, first_id))
    return [*records, records[3], (first_id + 3, "another text"), (None, "no id here")]


def generate_random_words(
    rng: random.Random, n_words: int, vocab_size: int = 5000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n_words)]


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def sort_rows(records) -> list[tuple]:
    """Sort records with nulls last, matching the order of ``tests.support.rows``."""
    return sorted(
        records, key=lambda record: [(value is None, value) for value in record]
    )


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        Path(data_dir, f"{name}.parquet"), columns=list(columns)
    )
    return list(zip(*(values.to_pylist() for values in arrow_table.columns)))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
