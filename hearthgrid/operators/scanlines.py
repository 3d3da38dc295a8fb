"""Compute polygon union and intersection areas using scanlines of constant latitude.

A chord is a scanline interval inside a polygon. It has `y`, `height` (of the slab the scanline represents), `west`
and `east`. Results are exact along each scanline; the only error comes from sampling each slab at its midpoint.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_xor,
    col,
    collect_set,
    concat,
    count_if,
    expr,
    floor,
    greatest,
    inline,
    lead,
    least,
    lit,
    size,
    sort_array,
    when,
)

from hearthgrid.operators.partitioning import repartition_by_keys
from hearthgrid.operators.polygons import SHELL, Edge, cells_between, edge_rows

# Edges whose |dx| / dy exceeds this ratio count as flat. Evenly spaced scanlines would sample them poorly.
FLAT_SLOPE = 4
# Chords up to this width, in degrees, are floating-point error between coincident edges.
WIDTH_EPSILON = 1e-12
# Flat edges shorter than this, in degrees, add too little area error to justify a scanline across the whole map.
LONG_RUN = 0.005


def compute_adaptive_chords(
    polygons: DataFrame,
    zone_keys: Sequence[str],
    shared_keys: Sequence[str],
    per_degree: int,
) -> DataFrame:
    """Compute each polygon's chords, using the same scanlines for polygons with equal `shared_keys` values.

    Slabs are at most 1 / `per_degree` high and are also split at the endpoints of flat edges, so that even a long
    sliver thinner than a slab is measured accurately.
    """
    edge, strip = Edge.of_row(), col("strip")
    edges = edge_rows(polygons, zone_keys).withColumn(
        "strip", cells_between(edge.y1, edge.y2, per_degree)
    )

    is_flat = F.abs(edge.x2 - edge.x1) > FLAT_SLOPE * (edge.y2 - edge.y1)
    flat_endpoints = [
        when(is_flat & (floor(y * per_degree) == strip), y) for y in (edge.y1, edge.y2)
    ]
    inner_cuts = [
        collect_set(end).over(Window.partitionBy(*shared_keys, "strip"))
        for end in flat_endpoints
    ]
    cuts = sort_array(
        concat(array(strip / per_degree, (strip + 1) / per_degree), *inner_cuts)
    )

    south, north = col("south"), col("north")
    slabs = (
        repartition_by_keys(edges, *shared_keys, "strip")
        .withColumn("cuts", cuts)
        .select(*edges.columns, _explode_slab_bounds())
        .filter(south < north)
        .withColumns({"y": (south + north) / 2, "height": north - south})
    )
    return compute_scanline_chords(slabs, [*zone_keys, "strip"])


def build_shared_scanlines(edges: DataFrame, per_degree: int) -> DataFrame:
    """Build scanlines shared by all edges, splitting each latitude `strip` at the endpoints of long, flat edges.

    Each scanline has its `y` and the `south`, `north` and `height` of its slab.
    """
    edge = Edge.of_row()
    strip = col("strip")
    south = col("south")
    north = col("north")
    dx = F.abs(edge.x2 - edge.x1)
    needs_cut = (dx > LONG_RUN) & (dx > FLAT_SLOPE * (edge.y2 - edge.y1))
    inner_cuts = [
        collect_set(when(needs_cut & (floor(y * per_degree) == strip), y))
        for y in (edge.y1, edge.y2)
    ]
    cuts = sort_array(
        concat(array(strip / per_degree, (strip + 1) / per_degree), *inner_cuts)
    ).alias("cuts")
    strips = (
        edges.withColumn("strip", cells_between(edge.y1, edge.y2, per_degree))
        .groupBy("strip")
        .agg(cuts)
    )
    slabs = strips.select("strip", _explode_slab_bounds()).filter(south < north)
    return slabs.withColumns({"y": (south + north) / 2, "height": north - south})


def _explode_slab_bounds() -> Column:
    return inline(arrays_zip("cuts", F.slice("cuts", 2, size("cuts")))).alias(
        "south", "north"
    )


def compute_scanline_chords(
    candidates: DataFrame, zone_keys: Sequence[str]
) -> DataFrame:
    """Compute each polygon's chords from candidate (edge, scanline) pairs."""
    edge, y = Edge.of_row(), col("y")
    crossings = candidates.filter(edge.crosses(y)).withColumn("west", edge.x_at(y))
    window = Window.partitionBy(*zone_keys, "polygon_id", "y").orderBy("west")
    spans = crossings.withColumns(
        {"east": lead("west").over(window), "rings": bit_xor("token").over(window)}
    )
    clamped = spans.filter(F.abs(y) < 90).withColumns(
        {"west": _clamp_longitude("west"), "east": _clamp_longitude("east")}
    )
    interior = clamped.filter(
        (col("rings") == SHELL) & (col("east") - col("west") > WIDTH_EPSILON)
    )
    return interior.select(*zone_keys, "y", "height", "west", "east")


def _clamp_longitude(longitude: str) -> Column:
    return greatest(least(longitude, lit(180.0)), lit(-180.0))


def merge_chords(chords: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge touching or overlapping chords within each group and scanline."""
    window = Window.partitionBy(*keys, "y").orderBy("west")
    after_gap = (
        col("west")
        > F.max("east").over(window.rowsBetween(Window.unboundedPreceding, -1))
        + WIDTH_EPSILON
    )
    runs = chords.withColumn("after_gap", after_gap).withColumn(
        "run", count_if("after_gap").over(window)
    )
    return (
        runs.groupBy(*keys, "y", "run")
        .agg(F.min("west").alias("west"), F.max("east").alias("east"))
        .drop("run")
    )


def build_stepped_outline(chords: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return directed edges (x1, y1, x2, y2) outlining non-overlapping chords extruded from `south` to `north`."""
    turn = col("turn")
    endpoints = chords.select(
        *keys, "south", "north", expr("stack(2, west, 1, east, -1) AS (x, turn)")
    )
    sides = (
        endpoints.groupBy(*keys, "south", "north", "x")
        .agg(F.sum(turn).alias("turn"))
        .filter(turn != 0)
    )
    vertical = sides.select(
        *keys, *Edge(*map(col, ("x", "north", "x", "south"))).reversed_unless(turn > 0)
    )

    corners = sides.select(
        *keys, "x", expr("stack(2, south, turn, north, -turn) AS (y, turn)")
    )
    window = Window.partitionBy(*keys, "y").orderBy("x")
    steps = corners.withColumns(
        {"above": F.sum(turn).over(window), "next_x": lead("x").over(window)}
    )
    horizontal = Edge(*map(col, ("x", "y", "next_x", "y"))).reversed_unless(
        col("above") > 0
    )
    return vertical.union(
        steps.filter((col("above") != 0) & (col("x") < col("next_x"))).select(
            *keys, *horizontal
        )
    )


def trim_overlaps(chords: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Trim overlapping chords within each group and scanline to avoid double-counting area."""
    preceding_window = (
        Window.partitionBy(*keys, "y")
        .orderBy("west")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    trimmed = chords.withColumn(
        "west", greatest("west", F.max("east").over(preceding_window))
    )
    return trimmed.filter(col("east") - col("west") > WIDTH_EPSILON)
