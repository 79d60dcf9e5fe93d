"""Helpers for passing texts, groups of rows and models to Python workers in size-bounded chunks."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Bytes of text that NumPy processes at a time, sized to keep its arrays CPU cache friendly.
CHUNK_BYTES = 1 << 20


def map_texts(func: Callable[[list[bytes]], Sequence], return_type: str) -> Column:
    """Apply ``func`` to the UTF-8 bytes of ``text`` in an Arrow UDF, treating nulls as empty.

    ``func`` receives about ``CHUNK_BYTES`` of whole texts per call and returns a list or an Arrow
    array with one result per text.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batch(texts: pa.Array) -> pa.Array:
        results = map(func, chunk_by_size(text.as_py() or b"" for text in texts))
        return pa.concat_arrays(
            [pa.array([], arrow_type), *(pa.array(r, arrow_type) for r in results)]
        )

    return F.arrow_udf(process_batch, return_type)(F.col("text").cast("binary"))


def chunk_by_size(
    items: Iterable, size_fn: Callable = len, limit: int = CHUNK_BYTES
) -> Iterator[list]:
    """Yield consecutive chunks of items, closing each once its size reaches or exceeds ``limit``."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size_fn(item)
        if chunk_size >= limit:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, n_rows: int
) -> Iterator[pa.Table]:
    """Rebatch rows into tables of ``n_rows``, extending each so that no key group is split.

    The input must be sorted in ascending order by the integer column ``key``.
    """
    pending = []
    for batch in batches:
        buffered = pa.Table.from_batches([*pending, batch])
        keys = buffered[key].to_numpy()
        while len(keys) > n_rows and keys[n_rows - 1] != keys[-1]:
            end = np.searchsorted(keys, keys[n_rows - 1], side="right")
            yield buffered[:end]
            buffered, keys = buffered[end:], keys[end:]
        pending = buffered.to_batches()
    if sum(map(len, pending)):
        yield pa.Table.from_batches(pending)


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open integer ranges into parallel arrays of range indices and values."""
    sizes = stops - starts
    range_idx = np.repeat(np.arange(len(sizes)), sizes)
    return range_idx, np.arange(len(range_idx)) + (stops - np.cumsum(sizes))[range_idx]


def broadcast(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a size-bounded object along with its class definition. Each worker loads it once."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


class _PickleByValue:
    def __init__(self, model: object):
        self.model = model

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.model),)
