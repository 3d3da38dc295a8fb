"""Exact fraction of each grid cell covered by an outline, computed with Green's theorem.

Each non-horizontal edge segment contributes the signed area to its west, in its own cell and in all cells further
west in its row. Edges are therefore aggregated per cell first, so each row's running total only scans cells.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    signum,
    try_divide,
    when,
)

from hearthgrid.operators.polygons import GRID_DEGREES, Edge, cells_between

# Coverage fractions below this threshold are treated as floating-point error.
SHARE_EPSILON = 1e-7


def compute_cell_coverage(
    outline: DataFrame, keys: Sequence[str], per_degree: int
) -> DataFrame:
    """Return cell_x, cell_y and covered_share per group. Edges (x1, y1, x2, y2) must have the interior on the left."""
    edge = Edge.of_row()
    cell_x = col("cell_x")
    cell_y = col("cell_y")
    south, north, west, east, rise = map(
        col, ("south", "north", "west", "east", "rise")
    )
    segments = (
        outline.select(
            *keys, signum(edge.y2 - edge.y1).alias("sign"), *edge.pointing_north()
        )
        .withColumn("cell_y", cells_between(edge.y1, edge.y2, per_degree))
        .withColumn("south", greatest(edge.y1, cell_y / per_degree))
        .withColumn("north", least(edge.y2, (cell_y + 1) / per_degree))
        .filter(south < north)
        .withColumn("west", least(edge.x_at(south), edge.x_at(north)))
        .withColumn("east", greatest(edge.x_at(south), edge.x_at(north)))
        .withColumn("cell_x", cells_between(west, east, per_degree))
    )
    last_cell = GRID_DEGREES * per_degree
    x_min = greatest(west, when(cell_x > -last_cell, cell_x / per_degree))
    x_max = least(east, when(cell_x < last_cell, (cell_x + 1) / per_degree))
    segment_fraction = coalesce(try_divide(x_max - x_min, east - west), lit(1.0))
    boundary_cells = (
        segments.withColumn(
            "rise", col("sign") * segment_fraction * (north - south) * per_degree
        )
        .groupBy(*keys, "cell_y", "cell_x")
        .agg(
            F.sum(rise).alias("rise"),
            F.sum(rise * ((x_min + x_max) / 2 * per_degree - cell_x)).alias("own"),
        )
    )

    window = Window.partitionBy(*keys, "cell_y").orderBy(desc("cell_x"))
    running_rise = col("beyond")
    totals = boundary_cells.withColumns(
        {"beyond": F.sum(rise).over(window), "next_x": lead(cell_x).over(window)}
    )
    # Cells before the next boundary cell have no non-horizontal edges, so their coverage equals the running total.
    start_x = coalesce(when(running_rise > SHARE_EPSILON, col("next_x") + 1), cell_x)
    coverage = when(col("x") == cell_x, running_rise - rise + col("own")).otherwise(
        running_rise
    )
    cells = totals.withColumn("x", explode(sequence(start_x, cell_x)))
    covered_cells = cells.filter((coverage > SHARE_EPSILON) & (F.abs("x") < last_cell))
    columns = [col("x").cast("int"), cell_y.cast("int"), least(coverage, lit(1.0))]
    return covered_cells.select(*keys, *columns).toDF(
        *keys, "cell_x", "cell_y", "covered_share"
    )
