"""Simplify polygon rings within a fixed tolerance (Douglas and Peucker, 1973, with a clean-up pass).

All rings in an Arrow batch are concatenated into one flat array of positions, so each step is vectorized across them.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from hearthgrid.functions.geojson import POLYGONS_SCHEMA

MIN_RING_POSITIONS = 4


def _compute_deviations(
    points: np.ndarray, keep_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each position's distance to the edge between its surrounding retained positions, and that edge's index."""
    anchors = np.flatnonzero(keep_mask)
    edge_ids = np.cumsum(keep_mask) - 1
    edges = np.diff(points[anchors], append=0)[edge_ids]
    offsets = points - points[anchors][edge_ids]
    projections = np.divide(
        offsets, edges, out=np.zeros_like(offsets), where=edges != 0
    ).real
    return np.abs(offsets - np.clip(projections, 0, 1) * edges), edge_ids


def _first_index_per_group(mask: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    indexes = np.flatnonzero(mask)
    return indexes[np.diff(group_ids[indexes], prepend=-1) != 0]


def select_positions_to_keep(
    points: np.ndarray, lengths: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a keep mask for closed rings of the given lengths. Each keeps its endpoints and at least four positions."""
    ring_ids = np.repeat(np.arange(len(lengths)), lengths)
    ring_starts = np.cumsum(lengths) - lengths
    is_endpoint = np.zeros(len(points), bool)
    is_endpoint[ring_starts] = is_endpoint[ring_starts + lengths - 1] = True
    keep = is_endpoint.copy()
    while True:
        errors, edge_ids = _compute_deviations(points, keep)
        errors[keep] = -1
        is_split = (errors > tolerance) & (
            errors == np.maximum.reduceat(errors, np.flatnonzero(keep))[edge_ids]
        )
        below_min_size = (
            np.bincount(ring_ids, keep | is_split)[ring_ids] < MIN_RING_POSITIONS
        )
        is_required = below_min_size & (
            errors == np.maximum.reduceat(errors, ring_starts)[ring_ids]
        )
        if not (is_split | is_required).any():
            break
        keep[_first_index_per_group(is_split, edge_ids)] = keep[
            _first_index_per_group(is_required, ring_ids)
        ] = True

    # Positions retained later can make earlier ones redundant. Try removing alternate positions in two passes.
    for candidates in (
        np.flatnonzero(keep & ~is_endpoint)[::2],
        np.flatnonzero(keep & ~is_endpoint)[1::2],
    ):
        max_removals = np.bincount(ring_ids, keep) - MIN_RING_POSITIONS
        keep[candidates] = False
        errors, edge_ids = _compute_deviations(points, keep)
        redundant = candidates[
            np.maximum.reduceat(errors, np.flatnonzero(keep))[edge_ids[candidates]]
            <= tolerance
        ]
        rank_in_ring = np.arange(len(redundant)) - np.searchsorted(
            ring_ids[redundant], ring_ids[redundant]
        )
        keep[candidates] = True
        keep[redundant[rank_in_ring < max_removals[ring_ids[redundant]]]] = False
    return keep


def simplify_polygons(polygons_column: str, tolerance: float) -> Column:
    """Simplify polygons, preserving all rings. Every dropped position is within `tolerance` degrees of its new edge."""

    @arrow_udf(POLYGONS_SCHEMA)
    def simplify_batch(geometries: pa.Array) -> pa.Array:
        polygons = geometries.flatten()
        positions = polygons.flatten().flatten()
        lengths = polygons.flatten().value_lengths().to_numpy()
        longitudes, latitudes = (
            pc.list_element(positions, axis).to_numpy() for axis in (0, 1)
        )
        keep_mask = select_positions_to_keep(
            longitudes + 1j * latitudes, lengths, tolerance
        )
        nested = positions.filter(keep_mask)
        ring_ends = np.cumsum(keep_mask)[np.cumsum(lengths) - 1]
        for end_offsets in (
            ring_ends,
            np.cumsum(polygons.value_lengths()),
            np.cumsum(geometries.value_lengths()),
        ):
            nested = pa.ListArray.from_arrays(
                pa.array(np.append(0, end_offsets), pa.int32()), nested
            )
        return nested

    return simplify_batch(polygons_column)
