"""Point-in-polygon join, implemented as an equi-join on grid cells.

Each polygon is split into thin latitude strips. Within a strip, its edges form a few clusters separated by edge-free
intervals that are entirely inside or entirely outside. A span is one cluster plus the interior interval east of it:

    outside   |  edges  |       interior        |  edges  |   outside
            west       east                   reach

Most points fall in the interior interval and match with two comparisons. Only points within a cluster need a ray
casting test (Shimrit, 1962) against its few edges, so the cost of a match does not grow with polygon size. Strips are
processed independently, so indexing one very large polygon is parallelized across many tasks.

An index too large to broadcast has a bitmap sketch of one bigint per cell, marking the slices covered by spans. It is
used as a pre-filter, so only points and spans that share a slice are shuffled.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    atan2,
    bit_or,
    bit_xor,
    bool_or,
    broadcast,
    call_function,
    col,
    collect_list,
    collect_set,
    count_if,
    exists,
    explode,
    flatten,
    forall,
    greatest,
    isnotnull,
    isnull,
    lead,
    lit,
    sequence,
    shiftleft,
    struct,
    transform,
    when,
    xxhash64,
)

from hearthgrid.functions.sphere import is_valid_point
from hearthgrid.operators.joins import Lookup
from hearthgrid.operators.partitioning import repartition_by_keys
from hearthgrid.operators.polygons import (
    SHELL,
    Edge,
    edge_rows,
    grid_cell,
    explode_to_strips,
)
from hearthgrid.scratch import materialize, stage

# Edges through the same point are collinear if their angles, in radians, match to this many decimal places.
ANGLE_DECIMALS = 9
# A span that crosses more grid columns than this is indexed on a coarser grid, with columns this many times as wide.
LONG_SPAN = 32
# Crossings are counted along one ray per strip, at this fraction of its height, where a vertex is unlikely to lie.
RAY_CAST_OFFSET = 0.4142135623730951
# Number of west-to-east slices per cell, one for each bit of a bigint.
SLICES = 64


class ZoneIndex:
    """Reusable spatial index for point-in-polygon lookups. A zone is all polygons with equal `zone` values.

    `polygons` must have a `rings` column or be the output of `edge_rows`. `by` lists additional join keys: a point
    only matches polygons with the same values in those columns, which must be included in the point's keys.

    Both resolutions must be powers of two; they affect performance only, never the result. Indexes built from the
    same polygons have the same `digest`.
    """

    def __init__(
        self,
        polygons: DataFrame,
        zone_cols: Sequence[str],
        strips_per_degree: int = 256,
        columns_per_degree: int = 8,
        by: Sequence[str] = (),
    ):
        self.zone = list(zone_cols)
        self._by = list(by)
        self._strips = strips_per_degree
        self._columns = columns_per_degree
        staged = stage(
            self._by_cell(self._spans_of(polygons)),
            digest=bit_xor(xxhash64("polygon_id", "west", "cell")),
            has_long=bool_or("is_long"),
        )
        self._spans = Lookup.staged(staged)
        self._sketch = (
            None if self._spans.is_small else Lookup.of(_slices_by_cell(staged.rows))
        )
        self._kinds_of_span = [False, True] if staged.metrics["has_long"] else [False]
        self.digest: int | None = staged.metrics["digest"]

    def locate(
        self, points: DataFrame, keys: Sequence[str], only_on_globe: bool = True
    ) -> DataFrame:
        """Return each point's `keys` paired with every zone whose polygon union strictly contains the point.

        `points` must have longitude and latitude columns. Holes and outer boundaries count as outside; edges shared
        by adjacent polygons of a zone count as inside.
        """
        pairs = self._matches(points, keys, only_on_globe).groupBy(
            "_point", *keys, "_x", "_y", *self.zone
        )
        matches = pairs.agg(
            bool_or(isnull("view")).alias("is_clear"),
            collect_set("view").alias("views"),
        )
        return matches.filter(col("is_clear") | _is_surrounded("views")).select(
            *keys, *self.zone
        )

    def bit_sets(
        self, points: DataFrame, bitmasks: Mapping[str, Column], are_few: bool = False
    ) -> DataFrame:
        """Return each longitude and latitude inside a zone, with the bitwise OR of each bitmask over its zones.

        Unlike `locate`, this combines a point's interior matches by hash aggregation, avoiding a sort. If `are_few`
        is set and the index is too large to broadcast, the points are broadcast so that the index is not shuffled.
        """
        agg_exprs = [bit_or(name).alias(name) for name in bitmasks]
        boundary_zone = when(isnotnull("view"), struct(*self.zone)).alias("on_edge_of")
        return (
            self._matches(points, [], only_on_globe=True, are_few=are_few)
            .withColumns(dict(bitmasks))
            .groupBy("_point", "_x", "_y", boundary_zone, "view")
            .agg(*agg_exprs)
            .groupBy("_point", "_x", "_y", "on_edge_of")
            .agg(*agg_exprs, collect_list("view").alias("views"))
            .filter(isnull("on_edge_of") | _is_surrounded("views"))
            .groupBy(
                "_point", col("_x").alias("longitude"), col("_y").alias("latitude")
            )
            .agg(*agg_exprs)
            .drop("_point")
        )

    def _matches(
        self,
        points: DataFrame,
        keys: Sequence[str],
        only_on_globe: bool,
        are_few: bool = False,
    ) -> DataFrame:
        """Return a row per point-polygon match with its `_point` hash. Only boundary matches have a `view`."""
        x = col("_x")
        y = col("_y")
        rings = col("rings")
        filtered = points.filter(is_valid_point()) if only_on_globe else points
        coords = filtered.select(
            *keys, col("longitude").alias("_x"), col("latitude").alias("_y")
        )
        hashed = coords.withColumn("_point", xxhash64(*coords.columns))
        # Repartition by the point hash, or Spark would shuffle again to group by floating-point keys.
        # Skip this when the index is too large to broadcast, since that join repartitions by cell anyway.
        probes = (
            (repartition_by_keys(hashed, "_point") if self._spans.is_small else hashed)
            .withColumn("is_long", explode(lit(self._kinds_of_span)))
            .withColumn(
                "cell", _cell_key(grid_cell(y, self._strips), self._grid_column("_x"))
            )
            .withColumn(
                "_slices", self._slices_between("_x", "_x", self._grid_column("_x"))
            )
            .drop("is_long")
        )
        candidates = self._with_spans(probes, are_few).filter(
            (x >= col("west")) & (x < col("reach"))
        )
        point_rings = when(x >= col("east"), SHELL).otherwise(
            _containing_rings("_x", "_y")
        )
        # Filter inside the generator to avoid evaluating the ray casting test twice.
        classified = candidates.withColumn(
            "rings", explode(F.filter(array(point_rings), _is_shell_or_edge))
        )
        topology = when(rings.isNull(), _local_topology("_x", "_y")).alias("view")
        return classified.select("_point", *coords.columns, *self.zone, topology)

    def _with_spans(self, probes: DataFrame, are_few: bool) -> DataFrame:
        """Join each probe to the candidate spans in its cell, a superset of the spans that contain it."""
        spans = self._spans
        join_keys = ["cell", *self._by]
        if are_few and not spans.is_small:
            return spans.rows.join(broadcast(probes.drop("_slices")), join_keys)
        if spans.is_small or not self._sketch.is_small:
            return spans.join(probes.drop("_slices"), join_keys)
        pruned_probes = materialize(_filter_by_sketch(probes, self._sketch.rows))
        # The remaining probes only occupy cells in the index sketch, so their own sketch is also safe to broadcast.
        pruned_spans = _filter_by_sketch(
            spans.rows, _slices_by_cell(pruned_probes)
        ).drop("_slices")
        return replace(spans, rows=pruned_spans).join_stored(pruned_probes, join_keys)

    def _spans_of(self, polygons: DataFrame) -> DataFrame:
        strip_keys = [*self._by, *self.zone, "polygon_id", "strip"]
        strip_window = Window.partitionBy(*strip_keys).orderBy("west")
        prev_max_east = F.max("east").over(
            strip_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        crosses_ray = Edge.of_row().crosses(
            (col("strip") + RAY_CAST_OFFSET) / self._strips
        )
        edges = (
            edge_rows(polygons, [*self._by, *self.zone])
            if "rings" in polygons.columns
            else polygons
        )
        clusters = (
            repartition_by_keys(
                explode_to_strips(edges, self._strips), "polygon_id", "strip"
            )
            .withColumn("after_gap", col("west") > prev_max_east)
            .withColumn("cluster", count_if("after_gap").over(strip_window))
            .groupBy(*strip_keys, "cluster")
            .agg(
                F.min("west").alias("west"),
                F.max("east").alias("east"),
                bit_xor(when(crosses_ray, col("token")).otherwise(0)).alias("crossed"),
                collect_list(struct(*Edge._fields, "token")).alias("edges"),
            )
        )
        rings_east = bit_xor("crossed").over(strip_window)
        span_columns = {
            "rings_west": rings_east.bitwiseXOR(col("crossed")),
            "reach": when(
                rings_east == SHELL, lead("west").over(strip_window)
            ).otherwise(col("east")),
        }
        return clusters.withColumns(span_columns).drop("cluster", "crossed")

    def _by_cell(self, spans: DataFrame) -> DataFrame:
        has_edges = col("grid_column") <= self._grid_column("east")
        cells = (
            spans.withColumn(
                "is_long", col("reach") - col("west") > LONG_SPAN / self._columns
            )
            .withColumn(
                "grid_column",
                explode(
                    sequence(self._grid_column("west"), self._grid_column("reach"))
                ),
            )
            .withColumn("edges", when(has_edges, col("edges")))
            .withColumn("cell", _cell_key(col("strip"), col("grid_column")))
            .withColumn(
                "_slices", self._slices_between("west", "reach", col("grid_column"))
            )
        )
        # Sort by cell for memory locality, since each point scans all spans in its cell.
        return cells.drop("strip", "grid_column").sortWithinPartitions("cell")

    def _grid_column(self, longitude: str, parts: int = 1) -> Column:
        per_degree = when(col("is_long"), self._columns / LONG_SPAN).otherwise(
            self._columns
        )
        return grid_cell(col(longitude), per_degree * parts)

    def _slices_between(self, west: str, east: str, grid_column: Column) -> Column:
        """Return a bitmask of the slices of a grid column that overlap a longitude interval."""
        first, last = (
            self._grid_column(bound, SLICES) - grid_column * SLICES
            for bound in (west, east)
        )
        left_shift, right_shift = (
            greatest(gap, lit(0)).cast("int") for gap in (first, SLICES - 1 - last)
        )
        all_bits = lit(-1).cast("bigint")
        start_mask = call_function("shiftleft", all_bits, left_shift)
        return start_mask.bitwiseAND(
            call_function("shiftrightunsigned", all_bits, right_shift)
        )


def _slices_by_cell(rows: DataFrame) -> DataFrame:
    return rows.groupBy("cell").agg(bit_or("_slices").alias("_marked"))


def _filter_by_sketch(rows: DataFrame, sketch: DataFrame) -> DataFrame:
    """Keep rows whose slices overlap the sketch, which must be small enough to broadcast."""
    overlaps_sketch = col("_slices").bitwiseAND(col("_marked")) != 0
    return rows.join(broadcast(sketch), "cell").filter(overlaps_sketch).drop("_marked")


def _cell_key(strip: Column, grid_column: Column) -> Column:
    """Pack the strip, grid column and span type into one join key. Spark joins fastest on a single bigint."""
    return (shiftleft(strip, 31) + grid_column) * 2 + col("is_long").cast("int")


def _is_shell_or_edge(rings: Column) -> Column:
    return rings.isNull() | (rings == SHELL)


@cache
def _containing_rings(longitude: str, latitude: str) -> Column:
    """Return the XOR of the tokens of rings containing a point in an edge cluster, or null if it is on an edge."""
    x, y = col(longitude), col(latitude)

    def apply_crossing(rings: Column, edge_struct: Column) -> Column:
        edge = Edge.of_struct(edge_struct)
        side = edge.side(x, y)
        return (
            when((y < edge.y1) | (y > edge.y2) | (side > 0), rings)
            .when(side == 0, when(~x.between(edge.west(), edge.east()), rings))
            .when(y < edge.y2, rings.bitwiseXOR(edge_struct["token"]))
            .otherwise(rings)
        )

    return aggregate("edges", "rings_west", apply_crossing)


def _toggle_rings(rings: Column, tokens: Column) -> Column:
    return aggregate(tokens, rings, lambda acc, token: acc.bitwiseXOR(token))


@cache
def _local_topology(longitude: str, latitude: str) -> Column:
    """Return a span's topology at a boundary point: the `rings` just west of the point and its outgoing `rays`."""
    x, y = col(longitude), col(latitude)

    def is_west_of_point(edge_struct: Column) -> Column:
        edge = Edge.of_struct(edge_struct)
        return edge.crosses(y) & (edge.side(x, y) < 0)

    def get_incident_rays(edge_struct: Column) -> Column:
        edge = Edge.of_struct(edge_struct)
        is_on_edge = (
            (edge.side(x, y) == 0)
            & y.between(edge.y1, edge.y2)
            & x.between(edge.west(), edge.east())
        )
        heading = F.round(atan2(edge.y2 - edge.y1, edge.x2 - edge.x1), ANGLE_DECIMALS)

        def build_ray(end_x: Column, end_y: Column, angle: Column) -> Column:
            ray = struct(angle.alias("angle"), edge_struct["token"].alias("token"))
            return when(is_on_edge & ((x != end_x) | (y != end_y)), ray)

        return array(
            build_ray(edge.x2, edge.y2, heading),
            build_ray(edge.x1, edge.y1, heading - math.pi),
        )

    rings = _toggle_rings(
        col("rings_west"), F.filter("edges", is_west_of_point)["token"]
    )
    rays = array_compact(flatten(transform("edges", get_incident_rays)))
    return struct(rings.alias("rings"), rays.alias("rays"))


@cache
def _is_surrounded(views: str) -> Column:
    """Check whether a boundary point is interior to the union of its polygons, given each one's local topology.

    The rays divide the point's neighbourhood into sectors. A clockwise sweep from the west, toggling rings at each
    ray, determines which polygons cover each sector.
    """

    def is_sector_covered(ray: Column) -> Column:
        def covers_sector(topology: Column) -> Column:
            swept_rays = F.filter(
                topology["rays"], lambda other: other["angle"] >= ray["angle"]
            )
            return _toggle_rings(topology["rings"], swept_rays["token"]) == SHELL

        return exists(views, covers_sector)

    return forall(flatten(f"{views}.rays"), is_sector_covered)
