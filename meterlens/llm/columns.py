"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlens.operators.joins import join_lookup, unique_column_name


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, matching the behaviour of ``bytes.split``."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\t-\r]", " "), " "), "")


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda reads it per element."""
    return F.transform(F.array(value), func)[0]


def index_range(start: Column, stop: Column) -> Column:
    """Return the integers in ``[start, stop)``, or an empty array if ``stop <= start``."""
    return F.when(start < stop, F.sequence(start, stop - 1)).otherwise(F.array())


def covered_positions(spans: Column) -> Column:
    """Return the sorted distinct positions covered by ``spans``, which must be sorted by start."""
    positions_per_span = F.transform(
        spans, lambda span: index_range(span.start, span.end)
    )
    return F.array_distinct(F.flatten(positions_per_span)).cast("array<int>")


def spans_of(ascending: Column) -> Column:
    """Collapse sorted distinct positions into contiguous ``(start, end)`` spans, end exclusive."""

    def build_spans(next_positions: Column) -> Column:
        starts = F.array_except(ascending, next_positions)
        ends = F.array_except(next_positions, ascending)
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    return let(F.transform(ascending, lambda position: position + 1), build_spans)


def total(numbers: Column, data_type: str = "bigint") -> Column:
    return F.aggregate(numbers, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def row_key(*content_cols: str) -> Column:
    """Build a key for joining results back to their rows, even with null or duplicate ids."""
    return F.struct("doc_id", F.xxhash64("text", *content_cols).alias("version"))


def join_results(
    docs: DataFrame, results: DataFrame, are_rare: bool = False
) -> tuple[DataFrame, str]:
    """Left-join one result per :func:`row_key`; return the DataFrame and the result column name.

    If ``are_rare`` is set, the results are measured first and broadcast when small enough, to avoid
    shuffling the document texts.
    """
    join_key = unique_column_name("row", docs)
    result_col = unique_column_name("joined", docs)
    docs_df = docs.withColumn(join_key, row_key())
    results_df = results.toDF(join_key, result_col)
    joined_df = (
        join_lookup(docs_df, results_df, join_key, "left")
        if are_rare
        else docs_df.join(results_df, join_key, "left")
    )
    return joined_df.drop(join_key), result_col


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names.

    The struct is evaluated once per row: its expression is not duplicated into downstream filters
    or projections.
    """
    field_names = df.select(struct).schema[0].dataType.names
    struct_col = unique_column_name("result", df)
    with_struct_df = df.withColumn(struct_col, struct).drop(*field_names)
    return with_struct_df.select("*", F.inline(F.array(struct_col))).drop(struct_col)


def is_held_out(folds: int = 5) -> Column:
    """Flag about one in ``folds`` documents as held out from training, using a hash of the id."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % folds == 0, F.lit(False)
    )
