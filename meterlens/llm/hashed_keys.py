"""Shuffle roughly one 64-bit hash per corpus word, using less disk than the corpus itself.

One row per hash would be several times larger than the compressed texts. Hashes are therefore
processed one range at a time and shuffled as packed binary arrays, avoiding per-row overhead.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain, pairwise
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterlens.llm.staging import materialize
from meterlens.llm.tasks import chunk_by_size
from meterlens.operators.layout import choose_num_partitions
from meterlens.sources.tables import get_table_path

# Target bytes of text per pass. Smaller inputs do not justify a separate pass.
PASS_BYTES = 128 << 20

# Each pass rescans the texts, so the number of passes is capped to keep the runtime linear.
MAX_PASSES = 5

# Number of entries a task buffers before partitioning them into shards.
_BUFFER_SIZE = 1 << 19

# Shards' worth of entries assigned to a task that streams one block or chunk at a time.
_STREAMED_SHARDS = 8


@dataclass(frozen=True)
class HashRange:
    """An inclusive range of signed hashes, ``low`` to ``high``. Defaults to all 64-bit values."""

    low: int = -(2**63)
    high: int = 2**63 - 1

    def holds(self, hashes: Column | np.ndarray) -> Column | np.ndarray:
        return (hashes >= self.low) & (hashes <= self.high)


class WeightTable:
    """A bounded in-memory lookup from hash to weight. Weights of duplicate hashes are summed."""

    def __init__(self, keys: np.ndarray, weights: np.ndarray):
        self.keys, self.weights = pd.Index(keys), weights
        if not self.keys.is_unique:
            codes, self.keys = self.keys.factorize()
            self.weights = np.bincount(codes, weights)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of matched keys, their weights, and the indices of unmatched keys."""
        indices = self.keys.get_indexer(keys)
        matched = np.flatnonzero(indices >= 0)
        return matched, self.weights[indices[matched]], np.flatnonzero(indices < 0)


@dataclass(frozen=True)
class TermBatch:
    """Rows with a partial ``weight``, and the terms whose weights are still to be added.

    Row ``owners[i]`` still needs ``counts[i]`` times the weight of ``keys[i]``.
    """

    rows: pa.RecordBatch
    owners: np.ndarray
    keys: np.ndarray
    counts: np.ndarray

    def __len__(self) -> int:
        return len(self.rows) + len(self.keys)


def split_hash_ranges(n_bytes: int) -> list[HashRange]:
    """Split the hash space into equal, disjoint ranges, one per pass over ``n_bytes`` of text."""
    n_passes = min(max(ceil(n_bytes / PASS_BYTES), 1), MAX_PASSES)
    bounds = (2**64 * n // n_passes - 2**63 for n in range(n_passes + 1))
    return [HashRange(low, stop - 1) for low, stop in pairwise(bounds)]


def materialize_sequentially(dfs: Iterable[DataFrame], directory: str) -> DataFrame:
    """Materialize the DataFrames one at a time and return their union.

    Each is written and its shuffle files are cleaned up before the next one starts.
    """
    tables = [materialize(df, str(i), directory, "zstd") for i, df in enumerate(dfs)]
    paths = (get_table_path(directory, str(i)) for i in range(len(tables)))
    return tables[0].sparkSession.read.schema(tables[0].schema).parquet(*paths)


def sum_by_hashes(
    df: DataFrame,
    extract_entries: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
    hash_cols: Sequence[str],
    n_shards: int,
) -> DataFrame:
    """Group the output of ``extract_entries`` by ``hash_cols`` and sum the remaining columns.

    The entries and the result both follow ``schema``, with the hash columns first. Tasks
    pre-aggregate their entries before the shuffle, so frequent hashes do not skew a shard.
    """
    dtypes = {
        field.name: field.type.to_pandas_dtype()
        for field in _ddl_to_arrow_schema(schema)
    }
    names = list(dtypes)
    sum_cols = list(dtypes)[len(hash_cols) :]

    def aggregate(held: pa.Table) -> pa.Table:
        sums = held.group_by(hash_cols, use_threads=False).aggregate(
            [(c, "sum") for c in sum_cols]
        )
        return sums.select(
            [*hash_cols, *(f"{c}_sum" for c in sum_cols)]
        ).rename_columns(names)

    def partition_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_size(
            chain.from_iterable(map(extract_entries, batches)), limit=_BUFFER_SIZE
        ):
            partial_sums = aggregate(pa.Table.from_batches(chunk))
            fields = {name: partial_sums[name].to_numpy() for name in names}
            partition_key = sum(fields[name] >> i for i, name in enumerate(hash_cols))
            yield pa.record_batch(_partition_by_hash(partition_key, n_shards, **fields))

    def aggregate_shard(shard: pa.Table) -> pa.Table:
        sums = aggregate(
            pa.table(
                {name: _unpack_values(shard[name], dtypes[name]) for name in names}
            )
        )
        # Cluster rows by the first hash column, which helps compression and later joins on it.
        return sums.take(
            np.argsort(sums[0].to_numpy().astype(np.uint16), kind="stable")
        )

    packed_df = df.mapInArrow(
        partition_entries, ", ".join(["shard INT", *(f"{c} BINARY" for c in names)])
    )
    return _group_by_shard(packed_df, n_shards).applyInArrow(aggregate_shard, schema)


def add_weights(
    df: DataFrame,
    extract_terms: Callable[[pa.RecordBatch], Iterable[TermBatch]],
    weights: DataFrame,
    n_entries: float,
) -> DataFrame:
    """Add key weights to the rows from ``extract_terms`` and return ``(held, n_rows)`` blocks.

    Each task buffers terms into blocks and sends every shard of the ``(key, weight)`` table one
    request with the block's keys for that shard. The shard responds with one array of matching
    weights, and the responses are summed per block. Responses therefore never hold more entries
    than were requested, regardless of the number of shards. ``n_entries``, the approximate number
    of keys and weights, determines the partition counts. Decode blocks with :func:`read_block`.
    """
    n_shards = choose_num_partitions(df.sparkSession, n_entries)
    n_stream_tasks = choose_num_partitions(
        df.sparkSession, n_entries / _STREAMED_SHARDS
    )
    request_ddl = (
        "shard INT, block BIGINT, held BINARY, owner BINARY, key BINARY, n BINARY"
    )
    request_schema = _ddl_to_arrow_schema(request_ddl)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        blocks = chunk_by_size(
            chain.from_iterable(map(extract_terms, batches)), limit=_BUFFER_SIZE
        )
        for index, parts in enumerate(blocks):
            # The block's rows pass through one shard unchanged and rejoin the responses afterwards.
            block_id = partition_id << 32 | index
            payload_shard = (partition_id + index) % n_shards
            payload = _serialize_batch(pa.concat_batches([part.rows for part in parts]))
            payload_row = {"shard": payload_shard, "block": block_id, "held": payload}
            yield pa.RecordBatch.from_pylist([payload_row], request_schema)

            offsets = accumulate((len(part.rows) for part in parts), initial=0)
            row_ids = np.concatenate(
                [part.owners + offset for part, offset in zip(parts, offsets)]
            )
            keys = np.concatenate([part.keys for part in parts])
            counts = np.concatenate([part.counts for part in parts]).astype(np.uint32)
            packed = _partition_by_hash(
                keys, n_shards, owner=row_ids.astype(np.uint32), key=keys, n=counts
            )
            if n_requests := len(packed["shard"]):
                packed |= {
                    "block": np.full(n_requests, block_id),
                    "held": pa.nulls(n_requests, pa.binary()),
                }
                yield pa.record_batch(packed, schema=request_schema)

    def partition_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_size(batches, limit=_BUFFER_SIZE):
            keys, values = (
                column.to_numpy() for column in pa.concat_batches(chunk).columns
            )
            yield pa.record_batch(
                _partition_by_hash(keys, n_shards, key=keys, weight=values)
            )

    def sum_responses(responses: pa.Table) -> pa.Table:
        rows = read_block(responses["held"].drop_null()[0])
        row_ids = _unpack_values(responses["owner"], np.uint32)
        values = _unpack_values(responses["weight"], float)
        sums = rows["weight"].to_numpy() + np.bincount(row_ids, values, len(rows))
        rows = rows.set_column(
            rows.schema.get_field_index("weight"), "weight", pa.array(sums)
        )
        return pa.table({"held": [_serialize_batch(rows)], "n_rows": [len(rows)]})

    # Sort so that a retried task produces the same blocks.
    requests = _group_by_shard(
        df.sortWithinPartitions(*df.columns).mapInArrow(build_requests, request_ddl),
        n_shards,
    )
    lookup_df = weights.select("key", "weight").coalesce(n_stream_tasks)
    lookup_df = lookup_df.mapInArrow(
        partition_weights, "shard INT, key BINARY, weight BINARY"
    )
    responses_df = requests.cogroup(_group_by_shard(lookup_df, n_shards)).applyInArrow(
        _lookup_weights, "block BIGINT, held BINARY, owner BINARY, weight BINARY"
    )
    blocks = responses_df.repartition(n_stream_tasks, "block").groupBy("block")
    return blocks.applyInArrow(sum_responses, "held BINARY, n_rows BIGINT")


def read_block(held: pa.BinaryScalar) -> pa.RecordBatch:
    """Deserialize the rows of one block returned by :func:`add_weights`."""
    return pa.ipc.open_stream(held.as_py()).read_next_batch()


def _serialize_batch(batch: pa.RecordBatch) -> bytes:
    return batch.schema.serialize().to_pybytes() + batch.serialize().to_pybytes()


def _ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _lookup_weights(asked: pa.Table, known: pa.Table) -> pa.Table:
    """For each request, return the row indices of its matched keys and their weights to add."""
    weights = WeightTable(
        _unpack_values(known["key"], np.int64), _unpack_values(known["weight"], float)
    )
    matched, values, _ = weights.find(_unpack_values(asked["key"], np.int64))
    row_ids, counts = (
        _unpack_values(asked[name], np.uint32)[matched] for name in ("owner", "n")
    )
    sizes = pc.binary_length(asked["key"]).fill_null(0).to_numpy() // 8
    bounds = np.searchsorted(matched, np.append(0, np.cumsum(sizes)))
    packed = {
        "owner": _pack_values(row_ids, bounds),
        "weight": _pack_values(counts * values, bounds),
    }
    return pa.table({"block": asked["block"], "held": asked["held"], **packed})


def _group_by_shard(df: DataFrame, n_shards: int) -> GroupedData:
    return df.repartitionById(n_shards, F.col("shard")).groupBy("shard")


def _partition_by_hash(
    hashes: np.ndarray, n_shards: int, **fields: np.ndarray
) -> dict[str, pa.Array]:
    """Hash-partition the fields, returning each non-empty ``shard`` and its packed values."""
    shards = (hashes % n_shards).astype(np.min_scalar_type(n_shards))
    order = np.argsort(shards, kind="stable")
    sizes = np.bincount(shards)
    non_empty = np.flatnonzero(sizes)
    bounds = np.append(0, np.cumsum(sizes[non_empty]))
    packed = {
        name: _pack_values(values[order], bounds) for name, values in fields.items()
    }
    return {"shard": pa.array(non_empty, pa.int32()), **packed}


def _pack_values(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each slice between consecutive bounds into a binary value that Spark copies in bulk."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def _unpack_values(packed: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(packed.drop_null().to_pylist()), dtype)
