"""Near-duplicate detection using SimHash fingerprints and BK-tree search.

Fingerprints within Hamming distance ``r`` match on at least one of ``r + 1`` disjoint bit bands. A
*shard* holds the distinct fingerprints that match on one such band, so each fingerprint only needs
to be looked up in the trees of its own shards, and no match is missed.

A small shard's tree is built in the task that searches it. The trees of oversized shards are
broadcast instead, so that their lookups can be distributed across the cluster. Oversized shards are
repeatedly split on their remaining bits until they hold few enough fingerprints to broadcast.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from meterlens.llm.bk_trees import BKForest
from meterlens.llm.columns import row_key
from meterlens.llm.staging import materialize
from meterlens.llm.tasks import broadcast, map_texts, rebatch_by_key
from meterlens.operators.components import connected_components
from meterlens.operators.joins import Lookup, salted_join, unique_column_name, union_all

_SEED = 42
_EDGES_SCHEMA = "high BIGINT, low BIGINT"

# Approximate number of fingerprints per forest built in a task, and the number per lookup batch.
_FOREST_SIZE = 50_000
_LOOKUP_BATCH_SIZE = 1024


@dataclass(frozen=True)
class SimHashConfig:
    """Similarity settings and tree size limits. The size limits never affect the result."""

    shingle_words: int = 3
    max_distance: int = 2
    # A shard with more fingerprints than this is oversized.
    shard_size: int = 500
    # Maximum number of fingerprints in broadcast trees. Each takes 24 bytes.
    broadcast_size: int = 1_000_000

    def __post_init__(self):
        if self.shingle_words < 1 or not 1 <= 2**self.max_distance <= self.shard_size:
            raise ValueError(
                "need shingles of a word or more, and shards of 2 ** max_distance"
            )


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Return the signed SimHash: the bits set in more than half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Repeated shingles count each time. A
    text shorter than ``shingle_words`` is a single shingle, and one with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row, dropping other columns.

    ``component_id`` is the smallest id in the connected component, where edges join fingerprints
    at most ``max_distance`` bits apart. Fingerprints are deduplicated first, so exact copies are
    never paired. Null texts and texts with no words have fingerprint 0 and are matched like any
    other. ``component_id`` is null only if every id in the group is null.
    """
    return _group_near_duplicates(docs, config).select(
        "row.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, in each :func:`near_duplicate_groups` group.

    Ties on id go to the smallest text hash, and duplicate rows are reduced to one. Texts are
    shuffled only if there are too many keys of rows to drop to broadcast them.
    """
    key_col = unique_column_name("row", docs)
    flagged_df = _group_near_duplicates(docs, config).select(
        F.col("row").alias(key_col), (F.col("row") == F.col("first")).alias("is_first")
    )
    counts_df = flagged_df.groupBy(key_col, "is_first").agg(
        F.count("*").alias("n_rows")
    )
    duplicates_df = materialize(
        counts_df.filter("n_rows > 1 OR NOT is_first"), "surplus"
    )

    def join_docs(keys_df: DataFrame, how: str) -> DataFrame:
        keyed_df = docs.withColumn(key_col, row_key())
        return Lookup.of(keys_df.select(key_col), key_col).join(
            keyed_df, how, counts=keys_df
        )

    deduped_df = join_docs(duplicates_df, "left_anti")
    repeated_keys_df = duplicates_df.filter("is_first")
    if not repeated_keys_df.isEmpty():
        deduped_df = deduped_df.union(
            join_docs(repeated_keys_df, "left_semi").dropDuplicates([key_col])
        )
    return deduped_df.drop(key_col)


def _group_near_duplicates(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return ``(row, fingerprint, first)``: each row's key and that of its group's first row."""
    fingerprint_fn = partial(fingerprint, shingle_words=config.shingle_words)
    fingerprint_col = map_texts(
        lambda texts: list(map(fingerprint_fn, texts)), "BIGINT"
    )
    rows_df = materialize(
        docs.select(row_key().alias("row"), fingerprint_col.alias("fingerprint")),
        "fingerprints",
    )
    first_row = F.min(
        F.struct(F.isnull("row.doc_id").alias("is_nameless"), "row")
    ).alias("first")
    distinct_df = rows_df.groupBy("fingerprint").agg(
        first_row, F.count("*").alias("n_rows")
    )
    distinct_df = materialize(distinct_df, "distinct-fingerprints")

    roots_df = connected_components(_find_edges(distinct_df, config)).toDF(
        "fingerprint", "root"
    )
    components_df = distinct_df.join(roots_df, "fingerprint", "left")
    components_df = materialize(
        components_df.withColumn("root", F.coalesce("root", "fingerprint")), "roots"
    )
    groups_df = components_df.groupBy("root").agg(
        F.min("first").alias("first"), F.count("*").alias("n_rows")
    )
    labels_df = salted_join(
        components_df.select("fingerprint", "root"), groups_df, ["root"], groups_df
    )
    labels_df = labels_df.select("fingerprint", F.col("first.row").alias("first"))
    return salted_join(rows_df, labels_df, ["fingerprint"], distinct_df)


def _find_edges(distinct_df: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return enough edges to connect all fingerprints within ``max_distance`` of each other."""
    radius, edge_dfs = config.max_distance, []
    members_df = distinct_df.select(
        "fingerprint", F.lit(0).cast("bigint").alias("mask")
    )
    masks = {0}
    while True:
        members_df, masks = _split_shards(members_df, masks, radius + 1)
        sizes_df = members_df.groupBy("shard").agg(F.count("*").alias("n_rows"))
        oversized = Lookup.of(
            sizes_df.filter(F.col("n_rows") > config.shard_size), "shard"
        )
        small_df = oversized.join(members_df, "left_anti", counts=oversized.table).drop(
            "mask"
        )
        small_df = small_df.repartition("shard").sortWithinPartitions("shard")
        edge_dfs.append(
            small_df.mapInArrow(
                partial(_find_edges_in_shards, radius=radius), _EDGES_SCHEMA
            )
        )

        n_oversized_rows = oversized.table.agg(F.sum("n_rows")).first()[0]
        if not n_oversized_rows:
            return union_all(edge_dfs)
        members_df = materialize(
            oversized.join(members_df, "left_semi", counts=oversized.table), "crowded"
        )
        if n_oversized_rows <= config.broadcast_size:
            return union_all(
                [*edge_dfs, _find_edges_by_broadcast(members_df.drop("mask"), radius)]
            )


def _split_shards(
    members_df: DataFrame, masks: set[int], n_bands: int
) -> tuple[DataFrame, set[int]]:
    """Split the bits outside each mask into bands and assign members to one sub-shard per band."""
    child_masks = {}
    for mask in masks:
        # The top bit is the sign bit, as in Spark's signed integers.
        free_bits = [
            bit for bit in [*(1 << i for i in range(63)), -(1 << 63)] if not mask & bit
        ]
        child_masks[mask] = [
            mask + sum(free_bits[band::n_bands]) for band in range(n_bands)
        ]
    mask_map = F.map_from_arrays(
        F.lit(list(child_masks)).cast("array<bigint>"),
        F.lit(list(child_masks.values())).cast("array<array<bigint>>"),
    )
    exploded_df = members_df.select(
        "fingerprint", F.explode(mask_map[F.col("mask")]).alias("mask")
    )
    shard = F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
    return exploded_df.withColumn("shard", shard), set().union(*child_masks.values())


def _find_edges_in_shards(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for members in rebatch_by_key(batches, "shard", _FOREST_SIZE):
        yield from _search_forest(BKForest(*_to_numpy_arrays(members)), members, radius)


def _find_edges_by_broadcast(members_df: DataFrame, radius: int) -> DataFrame:
    forest = broadcast(
        members_df.sparkSession, BKForest(*_to_numpy_arrays(members_df.toArrow()))
    )

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _search_forest(forest.value, batch, radius)

    n_tasks = members_df.sparkSession.sparkContext.defaultParallelism
    return members_df.repartition(n_tasks, "fingerprint").mapInArrow(
        search_partition, _EDGES_SCHEMA
    )


def _search_forest(
    forest: BKForest, members: pa.Table, radius: int
) -> Iterator[pa.RecordBatch]:
    for start in range(0, len(members), _LOOKUP_BATCH_SIZE):
        pairs = forest.search(
            *_to_numpy_arrays(members.slice(start, _LOOKUP_BATCH_SIZE)), radius
        )
        yield _to_star_edges(pairs[:, pairs[0] > pairs[1]])


def _to_numpy_arrays(members: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return members["shard"].to_numpy(), members["fingerprint"].to_numpy()


def _to_star_edges(pairs: np.ndarray) -> pa.RecordBatch:
    """Reduce pairs to star graphs with the same connectivity and at most one edge per fingerprint."""
    nodes, endpoints = np.unique(pairs.ravel(), return_inverse=True)
    root = np.arange(len(nodes))
    while np.diff(pair_roots := root[endpoints.reshape(pairs.shape)], axis=0).any():
        np.minimum.at(root, pair_roots.max(axis=0), pair_roots.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    is_leaf = nodes != nodes[root]
    return pa.record_batch({"high": nodes[is_leaf], "low": nodes[root][is_leaf]})
