"""Find each customer's peers by exact k-nearest-neighbor search over daily load shapes.

Identical shapes are deduplicated to one point. A random sample of points provides the centers of
Voronoi cells, so cells are small in dense regions. The first pass probes the cells of each point's
nearest centers, and the second probes every cell that could still contain a closer neighbor. Fewer
cells are pruned when shapes are weakly clustered; in the worst case all pairs are compared.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlens.operators.joins import join_lookup
from meterlens.sources.scratch import checkpoint

# Maximum number of cell centers to broadcast. Beyond this limit, cells get larger instead.
_MAX_CELLS = 50_000

# Number of query points for which a task computes distances at a time.
_BLOCK_SIZE = 128


def find_similar_customers(
    shapes: DataFrame, k: int = 10, cell_size: int = 128, n_probes: int = 24
) -> DataFrame:
    """Return ``(id, place, peer_id, distance, daily_kwh, peer_daily_kwh)`` for ``k`` peers per id.

    Peers and distances are exact, with ties broken by the smaller id. ``cell_size`` and
    ``n_probes`` (the number of cells searched in the first pass) affect only performance.
    """
    is_candidate = (
        F.row_number().over(Window.partitionBy("shape").orderBy("id")) <= k + 1
    )
    members = F.collect_list(F.struct(F.col("id").alias("peer_id"), "daily_kwh")).alias(
        "members"
    )
    points = (
        shapes.withColumn("is_needed", is_candidate)
        .filter("is_needed")
        .groupBy("shape")
    )
    points = checkpoint(points.agg(F.min("id").alias("point"), members))

    neighbors = _find_nearest_neighbours(
        points.drop("members"), k + 1, cell_size, max(n_probes, k + 1)
    )
    peer = F.struct("distance", "peer_id", F.col("daily_kwh").alias("peer_daily_kwh"))
    peers_by_shape = (
        neighbors.join(
            points.select(F.col("point").alias("other"), F.inline("members")), "other"
        )
        .groupBy("point")
        .agg(F.slice(F.sort_array(F.collect_list(peer)), 1, k + 1).alias("peers"))
        .join(points.drop("members"), "point")
    )
    peers_without_self = F.slice(
        F.filter("peers", lambda x: x.peer_id != F.col("id")), 1, k
    )
    ranked = join_lookup(shapes, peers_by_shape, "shape").select(
        "id", "daily_kwh", F.posexplode(peers_without_self)
    )
    rank = (F.col("pos") + 1).alias("place")
    return ranked.select(
        "id", rank, "col.peer_id", "col.distance", "daily_kwh", "col.peer_daily_kwh"
    )


def _find_nearest_neighbours(
    points: DataFrame, k: int, cell_size: int, n_probes: int
) -> DataFrame:
    """Return ``(point, other, distance)`` for each point's ``k`` nearest, including itself."""

    def to_matrix(table: pa.Table) -> np.ndarray:
        return np.array(table["shape"].to_pylist())

    def squared_distances(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        return sum(
            np.subtract.outer(a, b) ** 2 for a, b in zip(queries.T, candidates.T)
        )

    def brute_force_knn(
        queries: np.ndarray, candidates: np.ndarray, n: int
    ) -> tuple[np.ndarray, np.ndarray]:
        indices, distances = [], []
        for block in np.split(queries, range(_BLOCK_SIZE, len(queries), _BLOCK_SIZE)):
            squared = squared_distances(block, candidates)
            indices.append(np.argsort(squared, axis=1, kind="stable")[:, :n].copy())
            distances.append(np.sqrt(np.take_along_axis(squared, indices[-1], axis=1)))
        return np.concatenate(indices), np.concatenate(distances)

    def route_to_nearest_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, _ = brute_force_knn(
                to_matrix(batch), broadcast_centers.value, n_probes
            )
            yield batch.append_column(
                "cells", pa.array(cells.tolist(), pa.list_(pa.int64()))
            )

    def route_to_remaining_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _BLOCK_SIZE):
                block = batch.slice(start, _BLOCK_SIZE)
                centers = broadcast_centers.value
                cells, point_dists = brute_force_knn(
                    to_matrix(block), centers, len(centers)
                )
                center_dists = (
                    np.take_along_axis(
                        squared_distances(centers[cells[:, 0]], centers), cells, axis=1
                    )
                    ** 0.5
                )
                # Prune a cell if its bisector with the point's own cell is outside the radius.
                radius = block["reach"].to_numpy()[:, None]
                should_probe = point_dists**2 <= (
                    point_dists[:, :1] ** 2 + 2 * center_dists * radius
                ) * (1 + 1e-9)
                should_probe[:, 1:n_probes] = False
                probe_cells = pa.array(
                    map(np.compress, should_probe, cells), pa.list_(pa.int64())
                )
                yield block.select(["shape", "point"]).append_column(
                    "cells", probe_cells
                )

    def search_cell(queries: pa.Table) -> pa.Table:
        cell_points = queries.filter(queries["probe"].to_numpy() == 0).sort_by("point")
        indices, distances = brute_force_knn(
            to_matrix(queries), to_matrix(cell_points), k
        )
        return pa.table(
            {
                "point": np.repeat(queries["point"].to_numpy(), indices.shape[1]),
                "other": cell_points["point"].to_numpy()[indices.ravel()],
                "distance": distances.ravel(),
            }
        )

    def search(queries: DataFrame, router: Callable) -> DataFrame:
        return (
            queries.mapInArrow(
                router, "shape ARRAY<DOUBLE>, point BIGINT, cells ARRAY<BIGINT>"
            )
            .select("shape", "point", F.posexplode("cells").alias("probe", "cell"))
            .groupBy("cell")
            .applyInArrow(search_cell, "point BIGINT, other BIGINT, distance DOUBLE")
        )

    def keep_top_k(candidates: DataFrame) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy("point").orderBy("distance", "other")
        )
        return (
            candidates.withColumn("place", rank)
            .filter(F.col("place") <= k)
            .drop("place")
        )

    n_cells = min(points.count() // cell_size + 1, _MAX_CELLS)
    sampled_points = points.orderBy(F.xxhash64("point")).limit(n_cells).toArrow()
    broadcast_centers = points.sparkSession.sparkContext.broadcast(
        to_matrix(sampled_points)
    )
    first_pass = keep_top_k(search(points, route_to_nearest_cells))
    if n_cells <= n_probes:
        return first_pass
    first_pass = checkpoint(first_pass)
    search_radii = first_pass.groupBy("point").agg(F.max("distance").alias("reach"))
    second_pass = keep_top_k(
        search(points.join(search_radii, "point"), route_to_remaining_cells)
    )
    return keep_top_k(first_pass.union(second_pass).distinct())
