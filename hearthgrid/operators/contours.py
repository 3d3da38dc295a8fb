"""Contour extraction from a sparse, high-resolution cost grid, such as travel times for street cells.

The grid is partitioned into square blocks, and border cells are replicated to adjacent blocks as a halo. Each task
processes one small raster at a time, regardless of the total grid size.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    explode,
    floor,
    least,
    lit,
    radians,
    sequence,
)

from hearthgrid.operators.partitioning import repartition_by_keys

BLOCK_CELLS = 128

_ENDS = ["x1", "y1", "x2", "y2"]


def _apply_approach_cost(
    cost: np.ndarray,
    widths: np.ndarray,
    radius_x: int,
    reach: float,
    cost_per_cell: float,
) -> np.ndarray:
    """Return each cell's minimum cost, allowing a straight-line move to any cell within `reach` cell heights.

    `widths` holds each row's cell width as a fraction of its height, and `radius_x` is the search radius in columns
    at the narrowest width. Results within `reach` of the raster border are invalid.
    """
    min_cost, radius_y = cost, int(reach)
    for dx, dy in product(
        range(-radius_x, radius_x + 1), range(-radius_y, radius_y + 1)
    ):
        distance = np.sqrt((dx * widths) ** 2 + dy**2)
        approach_cost = np.where(distance <= reach, cost_per_cell * distance, np.inf)
        min_cost = np.minimum(
            min_cost, np.roll(cost + approach_cost, (dx, dy), axis=(0, 1))
        )
    return min_cost


def _extract_boundary_edges(mask: np.ndarray) -> Iterator[np.ndarray]:
    """Yield arrays of (x1, y1, x2, y2) edges with the interior on their left, skipping the first row and column."""
    current = mask[1:, 1:]
    for neighbour, edge_offsets in (
        (mask[1:, :-1], [0, 0, 1, 0]),
        (mask[:-1, 1:], [0, 1, 0, 0]),
    ):
        yield np.tile(np.argwhere(current & ~neighbour), 2) + edge_offsets
        yield np.tile(np.argwhere(~current & neighbour), 2) + np.roll(edge_offsets, 2)


def contour_edges(
    cells: DataFrame,
    keys: Sequence[str],
    levels: Sequence[int],
    per_degree: int,
    reach: float,
    cost_per_cell: float,
) -> DataFrame:
    """Return, for each group and `level`, the directed edges bounding the area whose cost is at most that level.

    `cells` must have the key columns and one `cost` per cell_x and cell_y. Cells up to `reach` cell heights from an
    input cell are also considered, at an extra `cost_per_cell` per cell height of distance.
    """
    margin_y = int(reach) + 1

    def trace_contours(block_key: tuple, block_cells: pa.Table) -> pa.Table:
        *group_values, block_x, block_y = block_key
        west = block_x.as_py() * BLOCK_CELLS
        south = block_y.as_py() * BLOCK_CELLS
        margin_x = block_cells["margin_x"][0].as_py()
        cost = np.full((BLOCK_CELLS + 2 * margin_x, BLOCK_CELLS + 2 * margin_y), np.inf)
        x = block_cells["cell_x"].to_numpy() - west
        y = block_cells["cell_y"].to_numpy() - south
        cost[x + margin_x, y + margin_y] = block_cells["cost"].to_numpy()
        latitudes = (south - margin_y + np.arange(cost.shape[1])) / per_degree
        widths = np.array([math.cos(math.radians(latitude)) for latitude in latitudes])
        cost = _apply_approach_cost(cost, widths, margin_x - 1, reach, cost_per_cell)
        cost = cost[margin_x - 1 : -margin_x, margin_y - 1 : -margin_y]

        edges = [
            np.concatenate(list(_extract_boundary_edges(cost <= level)))
            for level in levels
        ]
        edge_coords = (np.concatenate(edges) + [west, south, west, south]) / per_degree
        columns = {
            name: pa.repeat(value, len(edge_coords))
            for name, value in zip(keys, group_values)
        }
        columns["level"] = np.repeat(np.int32(levels), list(map(len, edges)))
        return pa.table(columns | dict(zip(_ENDS, edge_coords.T)))

    def explode_to_blocks(cell_col: str, margin: Column | int) -> Column:
        first, last = (
            floor((col(cell_col) + sign * margin) / BLOCK_CELLS) for sign in (-1, 1)
        )
        return explode(sequence(first, last))

    # Cells narrow towards the poles, so size the east-west margin for the block's row closest to a pole.
    max_abs_latitude = (
        F.abs(col("block_y") + 0.5) * BLOCK_CELLS + BLOCK_CELLS / 2 + margin_y
    ) / per_degree
    min_width = cos(radians(least(max_abs_latitude, lit(90 - 1 / per_degree))))
    cells = (
        cells.withColumn("block_y", explode_to_blocks("cell_y", margin_y))
        .withColumn("margin_x", floor(reach / min_width) + 1)
        .withColumn("block_x", explode_to_blocks("cell_x", col("margin_x")))
    )
    block_cols = [*keys, "block_x", "block_y"]
    schema = f"{cells.select(*keys).schema.toDDL()}, level int, x1 double, y1 double, x2 double, y2 double"
    return (
        repartition_by_keys(cells, *block_cols)
        .groupBy(*block_cols)
        .applyInArrow(trace_contours, schema)
    )
