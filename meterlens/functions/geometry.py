"""Planar area and centroid of polygons stored as ``ARRAY<ARRAY<STRUCT<x, y>>>``.

Rings must be closed. Clockwise rings add area and counterclockwise rings (holes) subtract it.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlens.functions import ColumnOrName, as_column

_SHOELACE_FIELDS = ("twice_area", "moment_x", "moment_y", "magnitude")

# Net areas within this tolerance, relative to the summed products, are floating-point noise.
_AREA_TOLERANCE = 1e-14


def polygon_measures(rings: ColumnOrName) -> Column:
    """Return the net area and area-weighted centroid of all rings as ``STRUCT<area, x, y>``.

    All three fields are null if the polygon is null, empty or contains a null. A degenerate polygon
    has area 0 and a null centroid.
    """
    rings = as_column(rings)
    points = F.flatten(rings)
    is_valid = (F.size(points) > 0) & F.forall(
        points, lambda p: p.x.isNotNull() & p.y.isNotNull()
    )

    def compute_measures(origin: Column) -> Column:
        return _let(
            _shoelace_sums(rings, origin), lambda sums: _area_and_centroid(sums, origin)
        )

    return F.when(is_valid, _let(F.get(points, 0), compute_measures))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so it is evaluated once, however often the lambdas in ``body`` reference it."""
    return F.transform(F.array(value), body)[0]


def _shoelace_sums(rings: Column, origin: Column) -> Column:
    """Sum the shoelace terms of all edges, relative to ``origin`` for numerical stability."""

    def edge_terms(start: Column, end: Column) -> Column:
        x0 = start.x - origin.x
        y0 = start.y - origin.y
        x1 = end.x - origin.x
        y1 = end.y - origin.y
        cross = x1 * y0 - x0 * y1
        terms = (
            cross,
            (x0 + x1) * cross,
            (y0 + y1) * cross,
            F.abs(x1 * y0) + F.abs(x0 * y1),
        )
        return F.struct(
            *(term.alias(name) for name, term in zip(_SHOELACE_FIELDS, terms))
        )

    def ring_terms(ring: Column) -> Column:
        n_edges = F.greatest(F.size(ring) - 1, F.lit(0))
        return F.zip_with(
            F.slice(ring, 1, n_edges), F.slice(ring, 2, n_edges), edge_terms
        )

    return F.aggregate(
        F.flatten(F.transform(rings, ring_terms)),
        F.struct(*(F.lit(0.0).alias(name) for name in _SHOELACE_FIELDS)),
        lambda acc, edge: F.struct(
            *((acc[name] + edge[name]).alias(name) for name in _SHOELACE_FIELDS)
        ),
    )


def _area_and_centroid(sums: Column, origin: Column) -> Column:
    twice_area = F.when(
        F.abs(sums.twice_area) > sums.magnitude * _AREA_TOLERANCE, sums.twice_area
    )
    return F.struct(
        F.coalesce(twice_area / 2, F.lit(0.0)).alias("area"),
        (origin.x + sums.moment_x / (twice_area * 3)).alias("x"),
        (origin.y + sums.moment_y / (twice_area * 3)).alias("y"),
    )
