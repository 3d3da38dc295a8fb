"""Convert directed outline edges to GeoJSON without collecting a shape's edges in one task.

Edges are chained into short paths, which are linked to their successors at shared vertices. List ranking assigns each
path a ring and a position on it, a ring's signed area distinguishes shells from holes, and a point-in-polygon join
finds each hole's shell. Each shape is output as one string, so only its serialized paths are collected in one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    atan2,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    inline,
    isnull,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    stack,
    struct,
    substr,
    when,
    xxhash64,
    zeroifnull,
)

from hearthgrid.functions.sphere import POINT_COLUMNS
from hearthgrid.operators.components import with_components
from hearthgrid.operators.containment import ZoneIndex
from hearthgrid.operators.cycles import rank_cycles
from hearthgrid.operators.joins import Lookup
from hearthgrid.operators.partitioning import repartition_by_keys
from hearthgrid.operators.paths import chain_edges
from hearthgrid.operators.polygons import SHELL, Edge, grid_cell
from hearthgrid.scratch import StagedResult, materialize, stage

NO_POLYGONS = '{"type":"MultiPolygon","coordinates":[]}'
# Floating-point error can separate endpoints where three edges meet. A gap wider than this, in degrees, is invalid.
SNAP_TOLERANCE = 1e-9


class OpenOutlineError(ValueError):
    """Raised when edges do not form closed rings."""


def _ends(paths: DataFrame, keys: list[str]) -> DataFrame:
    """Unpivot each path into a `departure` and an `arrival` row, each with its vertex x, y and the angle seen from it."""
    departure = struct(
        atan2("dy1", "dx1").alias("angle"),
        "path",
        "x1",
        "y1",
        "dx1",
        "dy1",
        "area",
        "bends",
    )
    arrival = struct(
        atan2(-col("dy2"), -col("dx2")).alias("angle"), "path", "dx2", "dy2"
    )
    endpoints = stack(
        lit(2), "x1", "y1", lit(None), departure, "x2", "y2", arrival, lit(None)
    )
    return paths.select(*keys, endpoints.alias("x", "y", "arrival", "departure"))


def _pair_edges_at_corners(
    endpoints: DataFrame, vertex_keys: list[str], turn_left: bool
) -> DataFrame:
    """Pair each arrival with the departure that makes the sharpest turn. The two alternate around a vertex.

    `is_shared` marks vertices with several incoming edges, and `surplus` is the in-degree minus the out-degree.
    """
    by_angle = [
        sort_array(collect_list(end)).alias(f"{end}s")
        for end in ("arrival", "departure")
    ]
    arrivals = col("arrivals")
    departures = col("departures")
    pair_idx = col("place")
    num_pairs = greatest(size(arrivals), size(departures))
    offset = zeroifnull(
        (get(departures, 0)["angle"] < get(arrivals, 0)["angle"]).cast("int")
    ) - int(turn_left)
    vertices = (
        repartition_by_keys(
            endpoints.withColumn("spot", xxhash64(*vertex_keys)), "spot"
        )
        .groupBy("spot", *vertex_keys)
        .agg(*by_angle)
    )
    paired = vertices.withColumn(
        "place", explode(sequence(lit(0), num_pairs - 1))
    ).select(
        *vertex_keys,
        get(arrivals, pair_idx).alias("arrival"),
        get(departures, pmod(pair_idx + offset, num_pairs)).alias("departure"),
        (num_pairs > 1).alias("is_shared"),
        (size(arrivals) - size(departures)).alias("surplus"),
    )
    return paired.withColumns(
        {"node": col("arrival.path"), "next": col("departure.path")}
    )


def _snap_endpoints(
    endpoints: DataFrame, loose: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the endpoints, merging unbalanced (`loose`) vertices that lie within `SNAP_TOLERANCE` of each other."""
    vertices = materialize(
        loose.distinct().withColumn("a", monotonically_increasing_id())
    )
    cells = vertices.withColumns(
        {f"square_{axis}": grid_cell(col(axis), 1 / SNAP_TOLERANCE) for axis in "xy"}
    )
    adjacent_cells = cells.withColumnsRenamed(
        {"a": "b", "x": "other_x", "y": "other_y"}
    )
    for cell_col in ("square_x", "square_y"):
        adjacent_cells = adjacent_cells.withColumn(
            cell_col, explode(sequence(col(cell_col) - 1, col(cell_col) + 1))
        )
    candidate_pairs = cells.join(adjacent_cells, [*keys, "square_x", "square_y"])
    snap_pairs = candidate_pairs.filter(
        expr("hypot(x - other_x, y - other_y)") <= SNAP_TOLERANCE
    )

    clustered = materialize(with_components(vertices, "a", snap_pairs.select("a", "b")))
    snap_points = clustered.groupBy("component").agg(
        F.min(struct("x", "y")).alias("weld"), F.sum("surplus").alias("left")
    )
    if unmatched := snap_points.filter(col("left") != 0).first():
        raise OpenOutlineError(
            f"an outline breaks off at ({unmatched.weld.x}, {unmatched.weld.y})"
        )
    snap_lookup = Lookup.of(
        clustered.join(snap_points, "component").select(*keys, "x", "y", "weld")
    )
    joined = snap_lookup.join_even(endpoints, [*keys, "x", "y"], "left")
    return joined.withColumns({axis: coalesce(f"weld.{axis}", axis) for axis in "xy"})


def _assign_paths_to_rings(paths: DataFrame, keys: list[str]) -> DataFrame:
    """Return each `path` ID with its `cycle`, its `rank` in that cycle, and whether the ring `turns` at its start."""
    endpoints = _ends(paths, keys)
    vertex_keys = [*keys, "x", "y"]
    vertex_metrics = {
        "loose": count_if(col("surplus") != 0),
        "shared": count_if("is_shared"),
    }
    links = stage(
        _pair_edges_at_corners(endpoints, vertex_keys, turn_left=True), **vertex_metrics
    )
    if links.metrics["loose"]:
        endpoints = _snap_endpoints(
            endpoints,
            links.rows.filter("surplus <> 0").select(*vertex_keys, "surplus"),
            keys,
        )
        links = stage(
            _pair_edges_at_corners(endpoints, vertex_keys, turn_left=True),
            **vertex_metrics,
        )

    # Turning left separates polygons that only touch. Turning right within each cycle then separates touching holes.
    ranked = rank_cycles(links)
    if links.metrics["shared"]:
        relinked = stage(
            _pair_edges_at_corners(
                ranked.filter("is_shared"), [*vertex_keys, "cycle"], turn_left=False
            ),
            **vertex_metrics,
        )
        if relinked.metrics["shared"]:
            ranked = rank_cycles(
                stage(
                    links.rows.filter("NOT is_shared").unionByName(
                        relinked.rows.drop("cycle")
                    )
                )
            )

    is_turn = expr("arrival.dx2 * departure.dy1 <> arrival.dy2 * departure.dx1")
    return ranked.select(*keys, "cycle", "rank", "departure.*", is_turn.alias("turns"))


def _summarize_rings(ring_paths: DataFrame, keys: list[str]) -> StagedResult:
    """Stage each non-degenerate cycle with its signed `area`, `size` in paths, and minimum turning vertex as `start`."""
    rings = ring_paths.groupBy(*keys, "cycle").agg(
        F.sum("area").alias("area"),
        count("*").alias("size"),
        (F.sum("bends") + count_if("turns")).alias("bends"),
        F.min(when(col("turns"), struct("x1", "y1", "dx1", "dy1", "rank"))).alias(
            "start"
        ),
    )
    return stage(
        rings.filter("area <> 0 AND bends >= 3").drop("bends"),
        holes=count_if(col("area") < 0),
    )


def _find_innermost_shells(
    holes: DataFrame, shell_paths: DataFrame, keys: list[str]
) -> DataFrame:
    """For each hole's `cycle`, return the start of the smallest given shell that contains it, if any, as `around`."""
    inner_vertices_sql = (
        "from_json('[' || substr(text, 2) || ']', 'array<array<double>>')"
    )
    segments = (
        shell_paths.withColumn("inner", expr(inner_vertices_sql))
        .withColumn(
            "ends",
            expr(
                "arrays_zip(array(array(x1, y1)) || inner, inner || array(array(x2, y2)))"
            ),
        )
        .select(*keys, "cycle", "area", "start", inline("ends").alias("a", "b"))
    )
    edge = Edge(*(col(end)[axis] for end in "ab" for axis in (0, 1)))
    polygon_cols = [
        col("cycle").alias("polygon_id"),
        lit(SHELL).cast("bigint").alias("token"),
    ]
    shell_edges = segments.select(
        *keys, "area", "start", *polygon_cols, *edge.pointing_north()
    )
    # Rings touch only at vertices, so the midpoint of a hole's edge is strictly inside or outside each shell.
    midpoint = {
        name: expr(f"start.{axis}1 + start.d{axis}1 / 2")
        for name, axis in zip(POINT_COLUMNS, "xy")
    }
    matches = ZoneIndex(shell_edges, ["area", "start"], by=keys).locate(
        holes.withColumns(midpoint), [*keys, "cycle"]
    )
    return matches.groupBy("cycle").agg(min_by("start", "area").alias("around"))


def _with_shells(
    rings: StagedResult, ring_paths: DataFrame, paths: StagedResult, keys: list[str]
) -> DataFrame:
    """Add `shell`: the ring's own start or, for a hole, the start of the smallest enclosing shell of the same shape.

    A hole that no other shell encloses defaults to its shape's largest shell, which therefore need not be indexed.
    """
    start = col("start")
    is_shell = col("area") > 0
    if not rings.metrics["holes"]:
        return rings.rows.withColumn("shell", start)

    shell_stats = (
        rings.rows.filter(is_shell)
        .groupBy(*keys)
        .agg(max_by(start, "area"), count("*"))
    )
    is_ambiguous_hole = ~is_shell & (col("shells") > 1)
    enriched = stage(
        Lookup.counted(shell_stats.toDF(*keys, "largest", "shells"), rings.count).join(
            rings.rows, keys, "left"
        ),
        contested=count_if(is_ambiguous_hole),
        orphans=count_if(isnull("largest")),
    )
    if enriched.metrics["orphans"]:
        raise OpenOutlineError("an outline has a hole but no shell")

    assigned = enriched.rows.withColumn("around", col("largest"))
    if enriched.metrics["contested"]:
        smaller_shells = enriched.rows.filter(
            is_shell & (start != col("largest"))
        ).select("cycle", "area", "start")
        shell_members = Lookup.counted(smaller_shells, rings.count).join(
            ring_paths.select("path", "cycle"), ["cycle"]
        )
        shell_paths = paths.rows.drop("area").join(shell_members, "path")
        innermost_shells = _find_innermost_shells(
            enriched.rows.filter(is_ambiguous_hole), shell_paths, keys
        )
        assigned = materialize(enriched.rows.join(innermost_shells, "cycle", "left"))
    shell = when(is_shell, start).otherwise(coalesce("around", "largest"))
    return assigned.select(*rings.rows.columns, shell.alias("shell"))


def _serialize_paths(paths: DataFrame) -> DataFrame:
    """Add each path's index in its ring (`place`) and full GeoJSON `text`. A ring's first path closes the previous ring."""
    path_idx = col("place")

    def format_position(prefix: Column, x: str, y: str) -> Column:
        return concat(prefix, concat_ws(",", x, y), lit("]"))

    brackets = (
        when(path_idx > 0, ",[").when(col("area") < 0, "],[[").otherwise("]],[[[")
    )
    opening = when(col("turns"), format_position(brackets, "x1", "y1"))
    closing = when(
        path_idx == col("size") - 1, format_position(lit(",["), "start.x1", "start.y1")
    )
    indexed = paths.withColumn("place", pmod(col("rank") - col("start.rank"), "size"))
    return indexed.withColumn("text", concat_ws("", opening, "text", closing))


def assemble_outlines(
    edges: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per shape with the aggregates over its edges and a GeoJSON MultiPolygon as `outline`.

    A shape's edges (x1, y1, x2, y2) must share the same non-null `keys` and have the interior on their left.
    Collinear vertices are dropped. Rings start at their lexicographically smallest vertex and are ordered by it.
    """
    keys, staged_edges = list(keys), stage(edges)
    paths = stage(
        chain_edges(staged_edges, keys).withColumn(
            "path", monotonically_increasing_id()
        )
    )
    ring_paths = _assign_paths_to_rings(paths.rows, keys)
    rings = _summarize_rings(ring_paths, keys)
    ring_lookup = Lookup.counted(
        _with_shells(rings, ring_paths, paths, keys).drop(*keys), rings.count
    )
    path_ranks = ring_lookup.join(
        ring_paths.select("path", "cycle", "rank", "turns"), ["cycle"]
    )
    serialized = _serialize_paths(paths.rows.drop("area").join(path_ranks, "path"))

    sorted_paths = sort_array(
        collect_list(struct("shell", col("area") < 0, "start", "place", "text"))
    )
    outlines = (
        repartition_by_keys(serialized, *keys)
        .groupBy(*keys)
        .agg(array_join(sorted_paths["text"], "").alias("outline"))
    )
    geojson = concat(
        lit(NO_POLYGONS[:-2]), substr("outline", lit(len("]],") + 1)), lit("]]]}")
    )
    shapes = (
        staged_edges.rows.groupBy(*keys).agg(*aggregates)
        if aggregates
        else staged_edges.rows.select(*keys).distinct()
    )
    return shapes.join(outlines, keys, "left").withColumn(
        "outline", coalesce(geojson, lit(NO_POLYGONS))
    )
