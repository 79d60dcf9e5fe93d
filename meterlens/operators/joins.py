"""Skew-aware many-to-one joins, and set operations on ids built on top of them."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, NumericType, StringType

from meterlens.session import get_broadcast_threshold
from meterlens.sources.scratch import checkpoint

# Maximum number of keys to salt. Any less frequent key holds at most 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000

# Target number of rows per salt bucket of a hot key.
_ROWS_PER_SALT = 250

# Fraction of rows sampled to detect hot keys. It affects only partitioning, never the join result.
_SAMPLE_FRACTION = 0.01


@dataclass(frozen=True)
class Lookup:
    """A lookup table with at most one row per key, materialised and sized once for reuse in joins."""

    table: DataFrame
    on: list[str]
    n_bytes: int

    @classmethod
    def of(cls, lookup_df: DataFrame, on: str | Sequence[str]) -> "Lookup":
        checkpointed_df = checkpoint(lookup_df)
        n_bytes = (
            checkpointed_df.agg(F.sum(_estimate_row_bytes(checkpointed_df))).first()[0]
            or 0
        )
        return cls(checkpointed_df, [on] if isinstance(on, str) else list(on), n_bytes)

    def join(
        self,
        df: DataFrame,
        how: str = "inner",
        hot_keys: int = MAX_HOT_KEYS,
        counts: DataFrame | None = None,
    ) -> DataFrame:
        """Join ``df`` to the lookup table without sending all rows of a hot key to one task.

        ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. A table within the broadcast
        threshold is broadcast, and a larger one uses :func:`salted_join`. If ``counts`` is not
        provided, salting needs an extra scan to sample the join keys of ``df``.
        """
        if self.n_bytes <= get_broadcast_threshold(df.sparkSession):
            return df.join(F.broadcast(self.table), self.on, how)
        if counts is None:
            sampled_keys = df.select(*self.on).sample(_SAMPLE_FRACTION, seed=0)
            counts = sampled_keys.groupBy(*self.on).agg(
                (F.count("*") / _SAMPLE_FRACTION).alias("n_rows")
            )
        return salted_join(df, self.table, self.on, counts, how, hot_keys)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table with at most one row per key. See :meth:`Lookup.join`."""
    return Lookup.of(lookup_df, on).join(df, how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    counts: DataFrame,
    how: str = "inner",
    hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Join two large DataFrames in one shuffle, salting hot keys to spread them across tasks.

    ``counts`` has the join key columns and ``n_rows``, the approximate row count per key in ``df``.
    Only the ``hot_keys`` most frequent keys are broadcast, and only their rows in ``lookup_df`` are
    replicated.
    """
    join_key = F.struct(*on)
    hot_key_col, n_salts_col, salt_col = (
        unique_column_name(name, df, lookup_df) for name in ("hot_key", "salts", "salt")
    )
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salts_needed = F.least(
        F.ceil(F.col("n_rows") / _ROWS_PER_SALT), F.lit(n_partitions)
    ).cast("int")
    frequent_keys_df = counts.filter(F.col("n_rows") > _ROWS_PER_SALT).orderBy(
        F.desc("n_rows")
    )
    hot_keys_df = checkpoint(
        frequent_keys_df.limit(hot_keys).select(
            join_key.alias(hot_key_col), salts_needed.alias(n_salts_col)
        )
    )

    def add_salt(side_df: DataFrame, salt_expr: Column) -> DataFrame:
        joined_df = side_df.join(
            F.broadcast(hot_keys_df), join_key == F.col(hot_key_col), "left"
        )
        return joined_df.withColumn(salt_col, salt_expr).drop(hot_key_col, n_salts_col)

    # Salts are deterministic, so a retried task assigns the same ones regardless of row order.
    numeric_cols = [
        f"`{field.name}`"
        for field in df.schema
        if isinstance(field.dataType, NumericType)
    ]
    n_salts = F.coalesce(n_salts_col, F.lit(1))
    salted_df = add_salt(
        df, F.pmod(F.hash(F.spark_partition_id(), *numeric_cols), n_salts)
    )
    replicated_df = add_salt(lookup_df, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted_df.join(replicated_df, [*on, salt_col], how).drop(salt_col)


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Append underscores to ``name`` until it no longer collides with a column in ``dfs``."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def labelled_union(
    dfs_by_label: Mapping[object, DataFrame], label_col: str
) -> DataFrame:
    """Union DataFrames, adding each one's label as a new first column."""
    return union_all(
        df.select(F.lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )


def full_outer_join_summaries(
    dfs: Iterable[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Full outer join summaries that have one row per key, using a single shuffle."""
    union_df = union_all(dfs)
    value_cols = [name for name in union_df.columns if name not in keys]
    return union_df.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in value_cols)
    )


def distinct_keys(*dfs: DataFrame, key: str = "id") -> DataFrame:
    """Return the distinct keys across all the DataFrames."""
    return union_all(df.select(key) for df in dfs).distinct()


def semi_join_any(df: DataFrame, *other_dfs: DataFrame, key: str = "id") -> DataFrame:
    """Keep the rows of ``df`` whose key occurs in any of ``other_dfs``, without duplicating rows."""
    matched_df = join_lookup(df, distinct_keys(*other_dfs, key=key), key, "left_semi")
    return matched_df.select(*df.columns)


def build_membership_flags(subsets: dict[str, DataFrame], key: str = "id") -> DataFrame:
    """Return one row per key found in any subset, with an ``in_NAME`` flag for each subset."""
    flag_cols = [f"in_{name}" for name in subsets]
    flagged_dfs = (
        df.select(key, F.lit(True).alias(flag_col))
        for flag_col, df in zip(flag_cols, subsets.values())
    )
    return full_outer_join_summaries(flagged_dfs, [key]).fillna(False, flag_cols)


def overlap_counts(subsets: dict[str, DataFrame], key: str = "id") -> DataFrame:
    """Count each subset's distinct keys: in total, and in and out of the intersection of all subsets."""
    in_all_subsets = reduce(Column.__and__, (F.col(f"in_{name}") for name in subsets))
    count_structs = [
        F.struct(
            F.lit(name).alias("subset"),
            F.count_if(f"in_{name}").alias("n_ids"),
            F.count_if(in_all_subsets).alias("n_in"),
            F.count_if(F.col(f"in_{name}") & ~in_all_subsets).alias("n_out"),
        )
        for name in subsets
    ]
    return (
        build_membership_flags(subsets, key)
        .agg(F.array(*count_structs).alias("rows"))
        .select(F.inline("rows"))
    )


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate a row's in-memory size: 8 bytes per column, fixed overhead and variable-width data."""
    size = F.lit(8 * len(df.columns) + 24)
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size += F.coalesce(F.octet_length(field.name), F.lit(0))
        elif not isinstance(field.dataType, AtomicType):
            size += F.coalesce(F.octet_length(F.to_json(field.name)), F.lit(0))
    return size
