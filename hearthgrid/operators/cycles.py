"""Distributed list ranking: find the cycles formed by successor links and each node's position in its cycle.

Each task resolves the links within its range partition by pointer jumping (Wyllie, 1979), producing complete cycles
and open runs. The runs are contracted into nodes of a much smaller problem, which is solved recursively. If too many
links cross partitions, the algorithm falls back to pointer jumping with self-joins. The number of nodes per task is
bounded regardless of cycle length.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, zeroifnull

from hearthgrid.operators.joins import Lookup
from hearthgrid.scratch import StagedResult, materialize, stage

NODES_PER_TASK = 1_000_000
# Fall back to self-joins if range partitioning leaves more than this many open runs per node.
MAX_RUNS_PER_NODE = 0.5


def compute_run_offsets(
    predecessors: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's run head and the total size of the nodes before it. A head is its own predecessor."""
    indices = min_index = np.arange(len(predecessors))
    pointers = predecessors
    for _ in range(len(indices).bit_length()):
        min_index = np.minimum(min_index, min_index[pointers])
        pointers = pointers[pointers]
    # Pointers only fail to reach a head on a cycle. Break each cycle before its smallest node.
    heads = np.where(
        (predecessors[pointers] != pointers) & (min_index == indices),
        indices,
        predecessors,
    )
    offsets = np.where(heads == indices, 0, sizes[heads])
    while (heads != heads[heads]).any():
        heads, offsets = heads[heads], offsets + offsets[heads]
    return heads, offsets


def _find_local_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each node's `run` (head node ID), `offset` in the run, and `leaves` (whether its link crosses partitions)."""
    if not (batches := list(batches)):
        return
    links = pa.Table.from_batches(batches).sort_by("node")
    nodes, successors, sizes = (
        links[name].to_numpy() for name in ("node", "next", "size")
    )
    successor_indices = np.searchsorted(nodes, successors).clip(max=len(nodes) - 1)
    is_local = nodes[successor_indices] == successors
    predecessors = np.arange(len(nodes))
    predecessors[successor_indices[is_local]] = np.flatnonzero(is_local)
    heads, offsets = compute_run_offsets(predecessors, sizes)
    for name, values in {
        "run": nodes[heads],
        "offset": offsets,
        "leaves": ~is_local,
    }.items():
        links = links.append_column(name, pa.array(values))
    yield from links.to_batches(max_chunksize=1 << 16)


def _rank_by_pointer_jumping(links: DataFrame) -> DataFrame:
    """Rank nodes with self-joins that double each `span`, tracking the smallest node seen and the distance to it."""
    pointers = links.selectExpr(
        "node", "next", "size AS span", "node AS cycle", "0L AS steps"
    )
    while True:
        targets = pointers.select(
            col("node").alias("next"),
            struct("next", "span", "cycle", "steps").alias("ahead"),
        )
        updated = pointers.join(targets, "next").selectExpr(
            "node",
            "ahead.next",
            "span + ahead.span AS span",
            "least(cycle, ahead.cycle) AS cycle",
            "IF(ahead.cycle < cycle, span + ahead.steps, steps) AS steps",
            "ahead.cycle < cycle AS has_changed",
        )
        staged = stage(updated, changes=count_if("has_changed"))
        pointers = staged.rows
        if not staged.metrics["changes"]:
            return pointers.selectExpr("node", "cycle", "-steps AS rank")


def _ranked(links: DataFrame, count: int, least_tasks: int = 1) -> DataFrame:
    """Add `cycle` and `rank` columns, where each node occupies `size` consecutive ranks."""
    num_partitions = max(least_tasks, math.ceil(count / NODES_PER_TASK))
    partitioned = (
        links.repartitionByRange(num_partitions, "node")
        if num_partitions > 1
        else links.repartition(1)
    )
    schema = f"{links.schema.toNullable().toDDL()}, run bigint, offset bigint, leaves boolean"
    local_runs = stage(
        partitioned.mapInArrow(_find_local_runs, schema), runs=count_if("leaves")
    )
    if not (num_open_runs := local_runs.metrics["runs"]):
        return local_runs.rows.select(
            *links.columns, col("run").alias("cycle"), col("offset").alias("rank")
        )

    runs = local_runs.rows.filter("leaves").selectExpr(
        "run AS node", "next", "offset + size AS size"
    )
    should_recurse = num_open_runs <= max(MAX_RUNS_PER_NODE * count, NODES_PER_TASK)
    ranked_runs = (
        _ranked(runs, num_open_runs)
        if should_recurse
        else _rank_by_pointer_jumping(materialize(runs))
    )
    run_lookup = Lookup.counted(
        ranked_runs.selectExpr("node AS run", "cycle", "rank"), num_open_runs
    )
    # Each run fits within one partition, so there are no hot keys.
    return run_lookup.join_even(local_runs.rows, ["run"], "left").select(
        *links.columns,
        coalesce("cycle", "run").alias("cycle"),
        (zeroifnull("rank") + col("offset")).alias("rank"),
    )


def rank_cycles(links: StagedResult) -> DataFrame:
    """Add each `node`'s `cycle`, identified by a member node, and its sequential `rank` from an arbitrary start.

    Every bigint `node` must be the `next` of exactly one node. Other columns pass through. Fewer passes are needed
    when nodes and their successors have nearby IDs.
    """
    parallelism = links.rows.sparkSession.sparkContext.defaultParallelism
    return _ranked(
        links.rows.withColumn("size", lit(1).cast("bigint")), links.count, parallelism
    ).drop("size")
