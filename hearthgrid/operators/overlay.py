"""Edge-based polygon intersection tests and union boundaries.

Edges are paired only within small grid cells and split at every intersection. A segment is on the union's boundary
if exactly one of its sides is inside a polygon, as determined by a point-in-polygon join. No task ever holds a
whole layer.

Three techniques avoid a quadratic self-join in dense cells. Their polygons are first dissolved hierarchically in
small groups, so each round processes only the remaining boundary edges. Cells that still have many edges are
subdivided. If the edges are too long for subdivision to separate them, a sweep-line algorithm is used instead.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lead,
    least,
    lit,
    log2,
    pmod,
    sequence,
    signum,
    stack,
    struct,
    try_divide,
    when,
    xxhash64,
)

from hearthgrid.functions.sphere import POINT_COLUMNS
from hearthgrid.operators.components import with_component_totals
from hearthgrid.operators.containment import ZoneIndex
from hearthgrid.operators.joins import Lookup
from hearthgrid.operators.partitioning import repartition_by_keys
from hearthgrid.operators.polygons import (
    GRID_DEGREES,
    MARGIN,
    Edge,
    bounds_in_strip,
    edge_rows,
    grid_cell,
    explode_to_cells,
)
from hearthgrid.operators.sweep import find_candidate_edge_pairs
from hearthgrid.scratch import materialize, run_concurrently, stage

CELLS_PER_DEGREE = 512
# Edges closer than this (two micrometres, in degrees) are treated as coincident when boundaries are merged.
TOLERANCE = 2e-11
# A cell with more edges is dense. It is subdivided so that a line across it has a quarter this many per subcell.
CROWDED_EDGES = 128
# A dense cell uses the sweep line instead of subdivision if its edges would cross more subcells than this on average.
MOST_PARTS_PER_EDGE = 8
# Number of polygons in a dense cell that are dissolved together as one group.
LOT_SIZE = 16
# Segments are probed at this fraction of their length, which is unlikely to share a latitude with any vertex.
PROBE_FRACTION = 0.4321

_OWNER_KEYS = ["layer", "owner"]
_CELL = ["layer", "strip", "grid_column"]


def _edge(struct_col: Column | str) -> Edge:
    return Edge.of_struct(
        col(struct_col) if isinstance(struct_col, str) else struct_col
    )


def _source_edge(struct_col: str) -> Column:
    """Return the input edge that a segment was split from, or the edge itself if it was never split."""
    return coalesce(
        f"{struct_col}.uncut",
        struct(*(f"{struct_col}.{name}" for name in Edge._fields)),
    )


def _endpoint_sides(a: Edge, b: Edge) -> dict[str, Column]:
    """Return the orientation of each endpoint relative to the other edge."""
    b_sides = {"b_start": a.side(b.x1, b.y1), "b_end": a.side(b.x2, b.y2)}
    return b_sides | {"a_start": b.side(a.x1, a.y1), "a_end": b.side(a.x2, a.y2)}


def _boxes_intersect(a: Edge, b: Edge, gap: float) -> Column:
    return (
        (a.y1 <= b.y2 + gap)
        & (b.y1 <= a.y2 + gap)
        & (a.west() <= b.east() + gap)
        & (b.west() <= a.east() + gap)
    )


def _fraction_along(edge: Edge, x: Column, y: Column) -> Column:
    """Return a point's fractional position along an edge: 0 at its start and 1 at its end."""
    dx, dy = edge.x2 - edge.x1, edge.y2 - edge.y1
    return ((x - edge.x1) * dx + (y - edge.y1) * dy) / (dx * dx + dy * dy)


def _intersection_point(
    edge: Edge, start_side: Column, end_side: Column
) -> tuple[Column, Column]:
    """Return the point where an edge crosses a line, given its endpoints' signed offsets from that line."""
    fraction = try_divide(start_side, start_side - end_side)
    return edge.x1 + fraction * (edge.x2 - edge.x1), edge.y1 + fraction * (
        edge.y2 - edge.y1
    )


class _EdgeGrid:
    """Spatial index of edges by the grid cells they touch, with statistics on the densest cells."""

    def __init__(self, edges: DataFrame):
        edge_struct = struct(*Edge._fields, "owner", "uncut").alias("b")
        self._filed = stage(
            explode_to_cells(edges, CELLS_PER_DEGREE).select(
                *_CELL, "polygon_id", edge_struct
            )
        )
        split = (
            F.pow(2, ceil(log2(4 * count("*") / CROWDED_EDGES)))
            .cast("bigint")
            .alias("split")
        )
        avg_span = avg(least(_edge("b").length() * CELLS_PER_DEGREE, lit(1.0))).alias(
            "reach"
        )
        cell_stats = self._filed.rows.groupBy(*_CELL).agg(
            split, avg_span, count_distinct("polygon_id").alias("polygons")
        )
        # The outermost strips are unbounded, so the sweep's finite slabs cannot cover them.
        is_inner = F.abs("strip") < GRID_DEGREES * CELLS_PER_DEGREE
        is_swept = is_inner & (col("reach") * col("split") > MOST_PARTS_PER_EDGE)
        self._crowds = stage(
            cell_stats.filter(col("split") > 4).withColumn("is_swept", is_swept),
            split=F.max(when(~col("is_swept"), col("split"))),
            swept=count_if("is_swept"),
            polygons=F.max("polygons"),
        )
        self.finest_split: int = self._crowds.metrics["split"] or 1
        self.most_polygons: int = self._crowds.metrics["polygons"] or 0

    def crowding_polygons(self) -> DataFrame:
        """Return the IDs of polygons in dense cells that contain more than LOT_SIZE polygons."""
        dense_cell_rows = Lookup.staged(self._crowds).join(
            self._filed.rows.drop("b"), _CELL
        )
        return (
            dense_cell_rows.filter(col("polygons") > LOT_SIZE)
            .select("polygon_id")
            .distinct()
        )

    def pairs(self) -> DataFrame:
        """Return the `layer` and edges `a` and `b` of each pair that may intersect, including self-pairs."""
        cells = stage(self._split()) if self._crowds.count else self._filed
        edges = Lookup(cells.rows.drop("polygon_id"), Lookup.staged(cells).is_small)
        pairs = edges.join(
            edges.rows.withColumnRenamed("b", "a"), edges.rows.drop("b").columns
        )
        pairs = pairs.select("layer", "a", "b")
        if self._crowds.metrics["swept"]:
            sweep_edges = (
                Lookup.staged(self._crowds)
                .join(self._filed.rows, _CELL)
                .filter("is_swept")
            )
            pairs = pairs.union(
                materialize(find_candidate_edge_pairs(sweep_edges, TOLERANCE))
            )
        return pairs.filter(_boxes_intersect(_edge("a"), _edge("b"), TOLERANCE))

    def _split(self) -> DataFrame:
        split = col("split")

        def explode_subcells(cell_col: str, low: Column, high: Column) -> Column:
            first = col(cell_col) * split
            last = (col(cell_col) + 1) * split - 1
            bounds = (
                least(greatest(grid_cell(coord, CELLS_PER_DEGREE * split), first), last)
                for coord in (low, high)
            )
            return explode(sequence(*bounds))

        return (
            Lookup.staged(self._crowds)
            .join(self._filed.rows, _CELL, "left")
            .filter("is_swept IS NOT TRUE")
            .select(*_CELL, coalesce(split, lit(1)).alias("split"), "b", "b.*")
            .withColumn("per_degree", CELLS_PER_DEGREE * split)
            .withColumn(
                "strip",
                explode_subcells("strip", col("y1") - MARGIN, col("y2") + MARGIN),
            )
            .withColumn(
                "grid_column",
                explode_subcells(
                    "grid_column", *bounds_in_strip("per_degree").values()
                ),
            )
            .select(*_CELL, "split", "b")
        )


def _build_zone_index(edges: DataFrame, split: int = 1) -> ZoneIndex:
    return ZoneIndex(
        edges, ["owner"], CELLS_PER_DEGREE * split, columns_per_degree=64, by=["layer"]
    )


def _locate(
    indexes: Sequence[ZoneIndex], points: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return reduce(
        DataFrame.union,
        [index.locate(points, keys, only_on_globe=False) for index in indexes],
    )


def _find_touching_owners(
    pairs: DataFrame, indexes: Sequence[ZoneIndex], vertices: DataFrame
) -> DataFrame:
    """Return links (a, b) between owners whose edges intersect, or where one has a vertex inside the other.

    Splitting introduces floating-point error, so intersections are tested on the original input edges.
    """
    a = _edge(_source_edge("a"))
    b = _edge(_source_edge("b"))
    b_start, b_end, a_start, a_end = map(signum, _endpoint_sides(a, b).values())
    intersects = (
        _boxes_intersect(a, b, 0) & (b_start * b_end <= 0) & (a_start * a_end <= 0)
    )
    edge_links = pairs.filter((col("a.owner") < col("b.owner")) & intersects).select(
        "a.owner", "b.owner"
    )
    nested = _locate(
        indexes, vertices.withColumnRenamed("owner", "inner"), ["layer", "inner"]
    )
    return (
        edge_links.union(nested.select("inner", "owner"))
        .toDF("a", "b")
        .filter(col("a") != col("b"))
    )


def _find_split_points(pairs: DataFrame) -> DataFrame:
    """Return the points (x, y) at which edge `a` is split, with their fractional position `along` it.

    Collinear overlaps are deduplicated by keeping the edge that sorts first: `shadow` is +1 where an overlap with
    an edge that sorts before `a` starts, and -1 where it ends.
    """
    a, b = _edge("a"), _edge("b")
    a_start, a_end, b_start, b_end = map(col, ["a_start", "a_end", "b_start", "b_end"])
    tolerance_a = TOLERANCE * a.length()
    tolerance_b = TOLERANCE * b.length()
    pairs = pairs.withColumns(_endpoint_sides(a, b)).withColumns(
        {
            "starts_on_a": F.abs(b_start) <= tolerance_a,
            "ends_on_a": F.abs(b_end) <= tolerance_a,
            "lies_on_b": greatest(F.abs(a_start), F.abs(a_end)) <= tolerance_b,
            "clear_of_b": least(F.abs(a_start), F.abs(a_end)) > tolerance_b,
            "from_along": _fraction_along(a, b.x1, b.y1),
            "to_along": _fraction_along(a, b.x2, b.y2),
        }
    )

    starts_on_a = col("starts_on_a")
    ends_on_a = col("ends_on_a")
    b_sorts_first = col("b") < col("a")
    is_collinear = (starts_on_a & ends_on_a) | col("lies_on_b")
    overlap_delta = when(
        b_sorts_first & is_collinear, signum(col("to_along") - col("from_along"))
    ).otherwise(0.0)
    crosses = (
        (b_start * b_end < 0)
        & (a_start * a_end < 0)
        & col("clear_of_b")
        & ~starts_on_a
        & ~ends_on_a
    )
    # Always compute the intersection on the edge that sorts first, so the segments of both edges meet exactly.
    coord_pairs = zip(
        _intersection_point(b, b_start, b_end), _intersection_point(a, a_start, a_end)
    )
    x, y = (when(b_sorts_first, on_b).otherwise(on_a) for on_b, on_a in coord_pairs)
    pairs = pairs.withColumns(
        {"joins": overlap_delta, "crosses": crosses, "crossing_x": x, "crossing_y": y}
    )

    overlap_delta = col("joins")
    x = col("crossing_x")
    y = col("crossing_y")
    at_start = [
        starts_on_a | (overlap_delta != 0),
        "from_along",
        b.x1,
        b.y1,
        overlap_delta,
    ]
    at_end = [ends_on_a | (overlap_delta != 0), "to_along", b.x2, b.y2, -overlap_delta]
    at_crossing = ["crosses", _fraction_along(a, x, y), x, y, lit(0.0)]
    split_points = stack(lit(3), *at_start, *at_end, *at_crossing).alias(
        "is_stop", "along", "x", "y", "shadow"
    )
    is_relevant = col("is_stop") & ((col("shadow") != 0) | col("along").between(0, 1))
    return pairs.select("layer", "a", split_points).filter(is_relevant)


def _split_edges(pairs: DataFrame) -> DataFrame:
    """Split edges at every intersection so that no two segments cross or overlap."""
    edge_window = Window.partitionBy("layer", "a").orderBy("along", "x", "y")
    segments = repartition_by_keys(_find_split_points(pairs), "layer", "a").select(
        "layer",
        "a.owner",
        _source_edge("a").alias("uncut"),
        "along",
        col("x").alias("x1"),
        col("y").alias("y1"),
        lead("x").over(edge_window).alias("x2"),
        lead("y").over(edge_window).alias("y2"),
        F.sum("shadow").over(edge_window).alias("shadows"),
    )
    belongs_to_edge = (col("along") >= 0) & (col("along") < 1) & (col("shadows") == 0)
    return segments.filter(
        belongs_to_edge & (Edge.of_row().length() > TOLERANCE)
    ).select(*_OWNER_KEYS, *Edge._fields, "uncut")


def _exposed(
    pairs: DataFrame, indexes: Sequence[ZoneIndex], for_reuse: bool = False
) -> DataFrame:
    """Return the segments with the interior on only one side, given by `hand`: 1 for left and -1 for right.

    With `for_reuse`, segments keep their `uncut` source edge for use in a later overlay. The result then also
    includes segments with the interior on neither side, such as spikes, whose `hand` is 0.
    """
    segments = _split_edges(pairs).withColumnRenamed("owner", "own_owner")
    segments = materialize(segments if for_reuse else segments.drop("uncut"))
    segment, side = Edge.of_row(), col("hand")
    offset = side * TOLERANCE / segment.length()
    probe_coords = {
        "longitude": segment.x1
        + (segment.x2 - segment.x1) * PROBE_FRACTION
        - (segment.y2 - segment.y1) * offset,
        "latitude": segment.y1
        + (segment.y2 - segment.y1) * PROBE_FRACTION
        + (segment.x2 - segment.x1) * offset,
    }
    probes = segments.withColumn("hand", explode(lit([1, -1]))).withColumns(
        probe_coords
    )
    covered = _locate(indexes, probes, [*segments.columns, "hand"]).drop("owner")
    if for_reuse:
        covered = covered.unionByName(segments.withColumn("hand", lit(0)))
    covered_sides = covered.groupBy(*segments.columns).agg(
        F.min(side).alias("least"), F.max(side).alias("most")
    )
    boundary = covered_sides.filter(col("most") - col("least") < 2).withColumnRenamed(
        "own_owner", "owner"
    )
    return boundary.withColumn(
        "hand", signum(col("least") + col("most")).cast("bigint")
    ).drop("least", "most")


def _dissolve_groups(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Dissolve touching polygons within each `lot` group, returning the merged edges and links between their owners."""

    def build_pairs_and_indexes(
        layer: Column, df: DataFrame
    ) -> tuple[DataFrame, list[ZoneIndex]]:
        relabelled = df.withColumns({"layer": layer, "owner": col("polygon_id")})
        grid = _EdgeGrid(relabelled)
        pairs, index = run_concurrently(
            df.sparkSession,
            grid.pairs,
            lambda: _build_zone_index(relabelled, grid.finest_split),
        )
        return pairs, [index]

    edges = materialize(edges)
    group_key = xxhash64("layer", "lot")
    min_edge = F.min(coalesce("uncut", struct(*Edge._fields))).alias("corner")
    polygons = edges.groupBy("polygon_id", "lot", *_OWNER_KEYS).agg(min_edge)
    vertices = polygons.select(group_key, "polygon_id", "corner.x1", "corner.y1").toDF(
        *_OWNER_KEYS, *POINT_COLUMNS
    )
    min_id_aggs = [
        F.min("polygon_id").alias("merged_id"),
        F.min("owner").alias("least_owner"),
    ]
    merged = with_component_totals(
        polygons,
        "polygon_id",
        _find_touching_owners(*build_pairs_and_indexes(group_key, edges), vertices),
        *min_id_aggs,
    )

    member_edges = edges.join(merged.select("polygon_id", "merged_id"), "polygon_id")
    boundary = _exposed(
        *build_pairs_and_indexes(col("merged_id"), member_edges), for_reuse=True
    )
    outlines = (
        boundary.drop("layer")
        .withColumnRenamed("owner", "polygon_id")
        .join(merged, "polygon_id")
    )
    merged_cols = {
        "owner": col("least_owner"),
        "polygon_id": col("merged_id"),
        "token": F.abs("hand"),
    }
    oriented_cols = dict(zip(Edge._fields, Edge.of_row().pointing_north()))
    return outlines.withColumns(merged_cols | oriented_cols).select(
        *edges.columns
    ), merged.select("owner", "least_owner")


class Overlay:
    """Overlay of materialized polygons (layer, owner, rings). Each layer is processed independently.

    `owner` is the bigint ID of the feature that a polygon belongs to.
    """

    def __init__(self, polygons: DataFrame):
        null_edge = lit(None).cast(
            f"struct<{', '.join(f'{name}: double' for name in Edge._fields)}>"
        )
        edges = edge_rows(polygons, _OWNER_KEYS).withColumn("uncut", null_edge)
        vertex = col("rings")[0][0]
        self._corners = polygons.select(*_OWNER_KEYS, vertex[0], vertex[1]).toDF(
            *_OWNER_KEYS, *POINT_COLUMNS
        )
        self._links: list[DataFrame] = []
        grid, *self._indexes = run_concurrently(
            polygons.sparkSession,
            lambda: _EdgeGrid(edges),
            lambda: _build_zone_index(edges),
        )
        if grid.most_polygons > LOT_SIZE:
            grid = self._dissolve_crowds(edges, grid)
        self._pairs = grid.pairs()

    def touching_owners(self) -> DataFrame:
        """Return links (a, b) connecting owners that share a point: their edges intersect, or one contains the other."""
        return reduce(
            DataFrame.union,
            self._links,
            _find_touching_owners(self._pairs, self._indexes, self._corners),
        )

    def outline_edges(self) -> DataFrame:
        """Return the boundary edges (layer, owner, x1 to y2) of each layer's union, with the interior on their left.

        `owner` is the edge's original owner or another in the same connected component.
        """
        return _exposed(self._pairs, self._indexes).select(
            *_OWNER_KEYS, *Edge.of_row().reversed_unless(col("hand") > 0)
        )

    def _dissolve_crowds(self, edges: DataFrame, grid: _EdgeGrid) -> _EdgeGrid:
        """Replace the polygons in dense cells with the boundaries of at most LOT_SIZE dissolved groups."""
        dense_ids = Lookup.of(grid.crowding_polygons())
        num_groups = LOT_SIZE
        sparse_edges, dense_edges = (
            dense_ids.join_even(edges, ["polygon_id"], how)
            for how in ("left_anti", "left_semi")
        )
        while num_groups * LOT_SIZE < grid.most_polygons:
            num_groups *= LOT_SIZE
        dense_edges = dense_edges.withColumn("lot", col("polygon_id"))
        while num_groups > 1:
            dense_edges, links = _dissolve_groups(
                dense_edges.withColumn("lot", pmod("lot", lit(num_groups)))
            )
            self._links.append(links)
            num_groups //= LOT_SIZE
        dense_edges = materialize(dense_edges.drop("lot"))
        grid = _EdgeGrid(sparse_edges.unionByName(dense_edges))
        self._indexes = run_concurrently(
            sparse_edges.sparkSession,
            lambda: _build_zone_index(sparse_edges),
            lambda: _build_zone_index(dense_edges, grid.finest_split),
        )
        return grid
