"""Chain directed edges into paths locally within each spatial partition.

Edges are partitioned by start vertex, so a task sees all outgoing edges of a vertex. If there is only one, the next
edge is unambiguous. This resolves nearly every boundary vertex and leaves far fewer rows for the ring-closing joins.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hearthgrid.operators.cycles import compute_run_offsets
from hearthgrid.operators.partitioning import task_count
from hearthgrid.operators.polygons import Edge, grid_cell
from hearthgrid.scratch import StagedResult

EDGES_PER_TASK = 500_000
EDGES_PER_PATH = 2048
# Shapes are range-partitioned west to east within latitude strips, so adjacent edges usually share a partition.
STRIPS_PER_DEGREE = 8

_ENDS = ["x1", "y1", "dx1", "dy1", "x2", "y2", "dx2", "dy2"]


def _factorize_keys(*keys: np.ndarray) -> np.ndarray:
    """Return an integer code per row. Rows share a code if and only if all their keys are equal."""
    order = np.lexsort(keys)
    is_new_key = np.any([key[order][1:] != key[order][:-1] for key in keys], axis=0)
    codes = np.zeros(len(order), np.intp)
    codes[order[1:]] = np.cumsum(is_new_key)
    return codes


def _find_unique_predecessors(edges: pa.Table, keys: list[str]) -> np.ndarray:
    """Return each edge's predecessor index if its start vertex has in- and out-degree 1, otherwise its own index."""
    shape_codes = [
        np.tile(edges[key].combine_chunks().dictionary_encode().indices, 2)
        for key in keys
    ]
    coords = [np.append(edges[f"{axis}1"], edges[f"{axis}2"]) for axis in "xy"]
    src_ids, dst_ids = np.split(_factorize_keys(*coords, *shape_codes), 2)
    out_degree, in_degree = (
        np.bincount(vertex_ids, minlength=2 * len(edges))
        for vertex_ids in (src_ids, dst_ids)
    )
    edge_ids = np.arange(len(edges))
    incoming_edge = np.zeros(2 * len(edges), np.intp)
    incoming_edge[dst_ids] = edge_ids
    return np.where(
        (out_degree[src_ids] == 1) & (in_degree[src_ids] == 1),
        incoming_edge[src_ids],
        edge_ids,
    )


def _build_paths(edges: pa.Table, keys: list[str]) -> pa.Table:
    edges = edges.sort_by([("x1", "ascending"), ("y1", "ascending")])
    x1, y1, x2, y2 = (edges[name].to_numpy() for name in Edge._fields)
    dx = x2 - x1
    dy = y2 - y1
    edge_ids = np.arange(len(edges))
    predecessors = _find_unique_predecessors(edges, keys)
    is_turn = dx[predecessors] * dy != dy[predecessors] * dx

    # Also start a path at each run's minimum (x, y) bend, so a ring can start at its minimum under any partitioning.
    heads, offsets = compute_run_offsets(predecessors, np.ones_like(edge_ids))
    is_path_start = offsets % EDGES_PER_PATH == 0
    is_path_start[
        edge_ids[is_turn][np.unique(heads[is_turn], return_index=True)[1]]
    ] = True
    order = np.lexsort((offsets, heads))
    bounds = np.append(np.flatnonzero(is_path_start[order]), len(order))
    first = order[bounds[:-1]]
    last = order[bounds[1:] - 1]
    is_bend = (is_turn & ~is_path_start)[order]

    x, y = (pc.cast(axis[order[is_bend]], pa.string()) for axis in (x1, y1))
    bend_offsets = pa.array(np.append(0, is_bend.cumsum())[bounds], pa.int32())
    bends = pa.ListArray.from_arrays(
        bend_offsets, pc.binary_join_element_wise(",[", x, ",", y, "]", "")
    )
    endpoints = (
        x1[first],
        y1[first],
        dx[first],
        dy[first],
        x2[last],
        y2[last],
        dx[last],
        dy[last],
    )
    measures = {
        "area": np.add.reduceat(((x1 + x2) * dy / 2)[order], bounds[:-1]),
        "bends": bends.value_lengths(),
        "text": pc.binary_join(bends, ""),
    }
    return pa.table(
        {key: edges[key].take(first) for key in keys}
        | dict(zip(_ENDS, endpoints))
        | measures
    )


def chain_edges(edges: StagedResult, keys: list[str]) -> DataFrame:
    """Chain each shape's edges into paths, using every edge exactly once.

    A path starts at (x1, y1) with direction (dx1, dy1) and ends at (x2, y2) with direction (dx2, dy2). `area` is the
    signed area between the path and longitude 0, `bends` is the number of bends between its endpoints, and `text`
    holds their coordinates as JSON, each prefixed with a comma.
    """

    def chain_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            yield from _build_paths(pa.Table.from_batches(batches), keys).to_batches()

    df = edges.rows.select(*keys, *Edge._fields)
    num_partitions = max(
        task_count(df.sparkSession, 0), math.ceil(edges.count / EDGES_PER_TASK)
    )
    partitioned = df.repartitionByRange(
        num_partitions, *keys, grid_cell(col("y1"), STRIPS_PER_DEGREE), "x1", "y1"
    )
    measures_ddl = ", ".join(f"{name} double" for name in [*_ENDS, "area"])
    return partitioned.mapInArrow(
        chain_partition,
        f"{df.select(*keys).schema.toDDL()}, {measures_ddl}, bends int, text string",
    )
