"""Connected components of a graph with integer nodes.

Edges are directed from ``high`` to ``low``. Each iteration redirects them to smaller nodes without
increasing the edge count, until every component is a star rooted at its minimum node.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlens.operators.joins import join_lookup
from meterlens.session import get_max_group_rows
from meterlens.sources.filesystem import Location
from meterlens.sources.scratch import create_scratch_dir
from meterlens.sources.tables import write_parquet


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-root node of a two-column edge list.

    The root is the minimum node of its component. Edges are contracted within each partition
    first. Components that span partitions are merged with the large-star and small-star operations
    of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    """
    high = F.greatest(*pairs.columns)
    low = F.least(*pairs.columns)
    edges = pairs.filter(high > low).select(high.alias("high"), low.alias("low"))
    scratch_dir = Location(
        pairs.sparkSession, create_scratch_dir(pairs.sparkSession, "edges")
    )
    for step in count():
        # Write to Parquet to reset the size statistics. A checkpoint would keep the estimate, which
        # the self-joins raise to the fourth power each iteration until query planning stalls.
        edges = write_parquet(
            _contract_partitions(edges.distinct()), (scratch_dir / str(step)).path
        )
        if step:
            (scratch_dir / str(step - 1)).delete()
        if _is_star_forest(edges):
            return edges.toDF("node", "root")
        edges = _small_star(_large_star(edges))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    is_unresolved = (F.max("is_high") > 0) & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_unresolved.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` node with that node's minimum neighbour, if it is smaller."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = join_lookup(edges, min_neighbours, "low", "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = join_lookup(edges, _min_neighbours(edges), "high")
    return joined.select(new_high.alias("high"), F.col("lowest").alias("low"))


def _contract_partitions(edges: DataFrame) -> DataFrame:
    """Contract each partition's edges into stars in bounded chunks, preserving connectivity."""
    max_rows = get_max_group_rows(edges.sparkSession)

    def contract_chunk(chunk: pa.Table) -> pa.RecordBatch:
        nodes, idx = np.unique(
            np.concatenate([chunk["high"], chunk["low"]]), return_inverse=True
        )
        parent = np.arange(len(nodes))
        while np.diff(roots := parent[idx.reshape(2, -1)], axis=0).any():
            np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
            while (parent != parent[parent]).any():
                parent = parent[parent]
        is_leaf = nodes != nodes[parent]
        return pa.record_batch({"high": nodes[is_leaf], "low": nodes[parent][is_leaf]})

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            buffer = pa.Table.from_batches([*pending, batch])
            while buffer.num_rows >= max_rows:
                yield contract_chunk(buffer[:max_rows])
                buffer = buffer[max_rows:]
            pending = buffer.to_batches()
        if pending:
            yield contract_chunk(pa.Table.from_batches(pending))

    return edges.mapInArrow(contract_batches, edges.schema.toNullable())
