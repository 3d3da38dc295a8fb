"""Explode shapes into one row per polygon, then one row per edge. Geometry is planar, in degrees.

Crossing an edge toggles between the inside and outside of its ring (the even-odd rule). Each ring has a 64-bit token,
so the XOR of the crossed tokens identifies the rings that contain a point. It equals SHELL exactly when the point is
inside the shell and outside every hole, regardless of winding order or ring intersections.
"""

from collections.abc import Sequence
from functools import cache
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    explode,
    expr,
    floor,
    get,
    greatest,
    hypot,
    inline,
    isnull,
    least,
    lit,
    posexplode,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from hearthgrid.functions.geojson import invalid_geometry_reason, usable_polygons
from hearthgrid.functions.logic import prevent_pushdown
from hearthgrid.operators.partitioning import repartition_by_keys

SHELL = 1
# Padding in degrees: well above floating-point error and well below the size of any map feature.
MARGIN = 1e-9
# Grids end just past the valid coordinate range. The outermost cells are unbounded, so outliers add no extra cells.
GRID_DEGREES = 181
# Rings are distributed across tasks in arcs of this many edges.
EDGES_PER_ARC = 4096


class Edge(NamedTuple):
    """The endpoint columns of a straight edge.

    Polygon edges point north, or east if horizontal, so two polygons compute identical values for a shared edge.
    """

    x1: Column
    y1: Column
    x2: Column
    y2: Column

    @classmethod
    def of_row(cls) -> Self:
        return cls(*map(col, cls._fields))

    @classmethod
    def of_struct(cls, edge: Column) -> Self:
        return cls(*map(edge.getField, cls._fields))

    def length(self) -> Column:
        return hypot(self.x2 - self.x1, self.y2 - self.y1)

    def west(self) -> Column:
        return least(self.x1, self.x2)

    def east(self) -> Column:
        return greatest(self.x1, self.x2)

    def side(self, x: Column, y: Column) -> Column:
        """Return the cross product: positive if a point is left of the edge, zero if collinear, negative if right."""
        return (self.x2 - self.x1) * (y - self.y1) - (self.y2 - self.y1) * (x - self.x1)

    def crosses(self, y: Column) -> Column:
        """Return whether the edge crosses a latitude. The upper endpoint is excluded so no vertex is counted twice."""
        return (self.y1 <= y) & (y < self.y2)

    def x_at(self, y: Column) -> Column:
        """Return the longitude at which a non-horizontal edge intersects a latitude."""
        return self.x1 + (y - self.y1) / (self.y2 - self.y1) * (self.x2 - self.x1)

    def reversed_unless(self, condition: Column) -> list[Column]:
        """Return the aliased columns x1 to y2, with the endpoints swapped unless `condition` is true."""
        swapped = (self.x2, self.y2, self.x1, self.y1)
        return [
            when(condition, a).otherwise(b).alias(name)
            for name, a, b in zip(self._fields, self, swapped)
        ]

    def pointing_north(self) -> list[Column]:
        return self.reversed_unless(
            (self.y1 < self.y2) | ((self.y1 == self.y2) & (self.x1 < self.x2))
        )


def parse_shapes(shapes: DataFrame) -> DataFrame:
    """Parse the GeoJSON column `shape` into a `polygons` column, which is null for invalid geometry."""
    return shapes.withColumn("polygons", prevent_pushdown(usable_polygons("shape")))


def select_invalid_shapes(parsed: DataFrame) -> DataFrame:
    """Return the rows for which `parse_shapes` found no polygons, with the rejection reason."""
    return (
        parsed.filter(isnull("polygons"))
        .drop("polygons")
        .withColumn("reasons", invalid_geometry_reason(col("shape")))
    )


def polygon_rows(shapes: DataFrame, zone_keys: Sequence[str]) -> DataFrame:
    """Return `zone_keys` and `rings` for each valid polygon in the GeoJSON column `shape`. Duplicates are parsed once."""
    distinct_shapes = shapes.select(*zone_keys, "shape").distinct()
    return distinct_shapes.select(
        *zone_keys, explode(usable_polygons("shape")).alias("rings")
    )


def edge_rows(polygons: DataFrame, zone_keys: Sequence[str]) -> DataFrame:
    """Return one row per edge of each distinct polygon: `zone_keys`, polygon_id, the ring's token, and x1 to y2.

    Rings are split into short arcs before the shuffle, so even a single huge polygon is exploded by many tasks.
    """
    polygon_id = xxhash64(
        *zone_keys, "rings", transform("rings", lambda ring: size(ring))
    )
    arc_starts = f"sequence(1, greatest(size(ring) - 1, 1), {EDGES_PER_ARC})"
    ring_arcs = expr(
        f"transform(rings, ring -> transform({arc_starts}, start -> slice(ring, start, {EDGES_PER_ARC + 1})))"
    )
    arcs = (
        polygons.select(
            *zone_keys, polygon_id.alias("polygon_id"), ring_arcs.alias("cut")
        )
        .select(*zone_keys, "polygon_id", posexplode("cut").alias("ring_no", "arcs"))
        .select(
            *zone_keys,
            "polygon_id",
            "ring_no",
            posexplode("arcs").alias("arc_no", "arc"),
        )
    )
    distinct_arcs = repartition_by_keys(
        arcs, "polygon_id", "ring_no", "arc_no"
    ).distinct()

    token = when(col("ring_no") == 0, SHELL).otherwise(xxhash64("ring_no"))
    edges_in_arc = size("arc") - 1
    vertex_pairs = arrays_zip(
        F.slice("arc", 1, edges_in_arc), F.slice("arc", 2, edges_in_arc)
    )
    edges = distinct_arcs.select(
        *zone_keys,
        "polygon_id",
        token.alias("token"),
        inline(vertex_pairs).alias("a", "b"),
    )
    return edges.filter("a[0] <> b[0] OR a[1] <> b[1]").select(
        *zone_keys, "polygon_id", "token", *_orient_north("a", "b")
    )


@cache
def _orient_north(start: str, end: str) -> list[Column]:
    return Edge(get(start, 0), get(start, 1), get(end, 0), get(end, 1)).pointing_north()


def grid_cell(degrees: Column, per_degree: Column | float) -> Column:
    """Return the index, along one axis, of the grid cell that contains a coordinate."""
    return floor(
        greatest(least(degrees, lit(GRID_DEGREES)), lit(-GRID_DEGREES)) * per_degree
    )


def cells_between(low: Column, high: Column, per_degree: Column | int) -> Column:
    """Explode an interval into the indexes of all grid cells it touches along one axis."""
    return explode(sequence(grid_cell(low, per_degree), grid_cell(high, per_degree)))


def explode_to_strips(edges: DataFrame, per_degree: int) -> DataFrame:
    """Explode each edge into one row per latitude `strip` it touches, with its `west` and `east` bounds in that strip."""
    strips = cells_between(col("y1") - MARGIN, col("y2") + MARGIN, per_degree)
    return edges.withColumn("strip", strips).withColumns(bounds_in_strip(per_degree))


def explode_to_cells(edges: DataFrame, per_degree: int) -> DataFrame:
    """Explode each edge into one row per square grid cell (`strip`, `grid_column`) it touches."""
    grid_columns = cells_between(col("west"), col("east"), per_degree)
    return (
        explode_to_strips(edges, per_degree)
        .withColumn("grid_column", grid_columns)
        .drop("west", "east")
    )


@cache
def bounds_in_strip(strips_per_degree: int | str) -> dict[str, Column]:
    """Return an edge's `west` and `east` bounds within its row's `strip`. The resolution may be a column name."""
    edge = Edge.of_row()
    strip = col("strip")
    per_degree = expr(str(strips_per_degree))
    south = when(strip > -GRID_DEGREES * per_degree, strip / per_degree - MARGIN)
    north = when(strip < GRID_DEGREES * per_degree, (strip + 1) / per_degree + MARGIN)
    is_horizontal = edge.y1 == edge.y2
    entry_x = when(is_horizontal, edge.x1).otherwise(
        edge.x_at(greatest(edge.y1, south))
    )
    exit_x = when(is_horizontal, edge.x2).otherwise(edge.x_at(least(edge.y2, north)))
    return {
        "west": least(entry_x, exit_x) - MARGIN,
        "east": greatest(entry_x, exit_x) + MARGIN,
    }
