"""Find candidate intersections among many long, near-parallel edges that a grid index cannot separate.

Latitude is recursively bisected into slabs, as in a segment tree (Bentley, 1977). At each level, an edge fully spans a
few slabs and ends inside a few more. Wherever two edges intersect, one of them spans a slab that the other enters.
The edges that span a slab are sorted from west to east, and adjacent edges are grouped into a hierarchy of bundles.
An edge descends only into the bundles that it crosses, or nearly crosses, within the slab. Parallel edges keep
their order and never intersect, regardless of slope.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    struct,
    when,
)

from hearthgrid.operators.joins import Lookup
from hearthgrid.operators.partitioning import repartition_by_keys, task_count
from hearthgrid.operators.polygons import Edge, grid_cell
from hearthgrid.scratch import stage

# Leaf slabs are about six micrometres high.
LEAVES_PER_DEGREE = 2**34
# Each bundle has a fan-out of 2**BUNDLE_BITS.
BUNDLE_BITS = 3

_SLAB = ["layer", "level", "slab"]
_WEST = ["bottom_west", "top_west"]
_EAST = ["bottom_east", "top_east"]


def _assign_to_slabs(edges: DataFrame, max_level: int, gap: float) -> DataFrame:
    """Assign each `edge` to every slab it enters, unless it fully spans the parent slab.

    Within a slab, the edge buffered by `gap` is bounded vertically by `bottom` and `top` (fractions of the slab's
    height), and horizontally by west and east bounds that are linear between the two.
    """

    def spans_slab(level: str, slab: str) -> Column:
        return expr(
            f"shiftleft({slab}, {level}) >= lowest AND shiftleft({slab} + 1, {level}) <= highest + 1"
        )

    first = expr("shiftright(lowest, level)")
    last = expr("shiftright(highest, level)")
    height = col("height")
    slab_start = col("slab") * height
    leaf_bounds = {
        "bottom": greatest("lowest", slab_start),
        "top": least(col("highest") + 1, slab_start + height),
    }
    slabs = (
        edges.withColumn("level", explode(sequence(lit(0), lit(max_level))))
        .withColumn(
            "slab", explode(array_distinct(array(first, first + 1, last - 1, last)))
        )
        .filter(
            col("slab").between(first, last)
            & ~spans_slab("level + 1", "shiftright(slab, 1)")
        )
        .withColumn("height", expr("shiftleft(1L, level)"))
    )

    edge, bounds = Edge.of_struct(col("b")), []
    is_horizontal = (edge.y2 - edge.y1) * LEAVES_PER_DEGREE < 1
    x_margin = gap * (1 + F.abs(edge.x2 - edge.x1) / (edge.y2 - edge.y1))
    for end, leaf in leaf_bounds.items():
        x = edge.x_at(leaf / LEAVES_PER_DEGREE)
        bounds += [
            ((leaf - slab_start) / height).alias(end),
            when(is_horizontal, edge.west() - gap)
            .otherwise(x - x_margin)
            .alias(f"{end}_west"),
            when(is_horizontal, edge.east() + gap)
            .otherwise(x + x_margin)
            .alias(f"{end}_east"),
        ]
    return slabs.select("edge", *_SLAB, *bounds)


def _is_on_one_side() -> Column:
    """Check whether an edge is entirely west or entirely east of a `bundle` within their slab."""

    def bound_at(side: str, end: str) -> Column:
        return col(f"bundle.bottom_{side}") * (1 - col(end)) + col(
            f"bundle.top_{side}"
        ) * col(end)

    is_west = (col("bottom_east") < bound_at("west", "bottom")) & (
        col("top_east") < bound_at("west", "top")
    )
    is_east = (col("bottom_west") > bound_at("east", "bottom")) & (
        col("top_west") > bound_at("east", "top")
    )
    return is_west | is_east


def _descend(entering: DataFrame, ordered: DataFrame, shift: int) -> DataFrame:
    """Join edges to their slab's bundles of size 2**`shift`, limited to children of the bundle at `place` if present."""
    bounds = struct(
        *[F.min(name).alias(name) for name in _WEST],
        *[F.max(name).alias(name) for name in _EAST],
    )
    bundles = ordered.groupBy(*_SLAB, shiftright("place", shift).alias("inner")).agg(
        bounds.alias("bundle"), F.min("edge").alias("other")
    )
    if "place" not in entering.columns:
        return Lookup.of(bundles).join(entering, _SLAB)
    bundles_by_parent = Lookup.of(
        bundles.withColumn("place", shiftright("inner", BUNDLE_BITS))
    )
    return bundles_by_parent.join_costly(
        entering.drop("other"), [*_SLAB, "place"]
    ).drop("place")


def find_candidate_edge_pairs(edges: DataFrame, gap: float) -> DataFrame:
    """Return `layer`, `a` and `b` for all same-layer edge pairs within `gap` degrees, with few false positives.

    `edges` has a `layer` and a struct `b` holding a north-pointing edge. The result includes both orderings of each
    pair, as well as self-pairs.
    """
    edge = Edge.of_struct(col("b"))
    index_columns = {
        "edge": monotonically_increasing_id(),
        "lowest": grid_cell(edge.y1 - gap, LEAVES_PER_DEGREE),
        "highest": grid_cell(edge.y2 + gap, LEAVES_PER_DEGREE),
    }
    distinct_edges = repartition_by_keys(edges.select("layer", "b").distinct(), "b")
    indexed = stage(
        distinct_edges.withColumns(index_columns),
        leaves=F.max(col("highest") - col("lowest") + 1),
    )
    entering = _assign_to_slabs(
        indexed.rows, (indexed.metrics["leaves"] or 1).bit_length() - 1, gap
    )

    sort_keys = [*_SLAB, col("bottom_west") + col("top_east"), "edge"]
    spanning = entering.filter("bottom = 0 AND top = 1").repartitionByRange(
        task_count(edges.sparkSession), *sort_keys
    )
    ordered = stage(
        spanning.sortWithinPartitions(*sort_keys).withColumn(
            "place", monotonically_increasing_id()
        )
    )
    (max_edges_per_slab,) = (
        ordered.rows.groupBy(*_SLAB).count().agg(F.max("count")).first()
    )
    for shift in reversed(
        range(0, (max_edges_per_slab or 1).bit_length(), BUNDLE_BITS)
    ):
        candidates = _descend(entering, ordered.rows, shift).filter(~_is_on_one_side())
        entering = candidates.drop("bundle").withColumnRenamed("inner", "place")

    pairs = entering.selectExpr(
        "layer", "stack(2, edge, other, other, edge) AS (a_no, b_no)"
    ).distinct()
    edges_by_id = Lookup(
        indexed.rows.select("edge", "b"), Lookup.staged(indexed).is_small
    )
    for side in ("a", "b"):
        pairs = edges_by_id.renamed(f"{side}_no", side).join_costly(
            pairs, [f"{side}_no"]
        )
    return pairs.select("layer", "a", "b")
