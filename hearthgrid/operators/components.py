"""Distributed connected components using iterative graph contraction.

Each task computes the components of its own partition of the edges. When a node gets different roots in different
tasks, those roots are connected by new edges, which form a much smaller graph for the next iteration. Roots are
chosen in hash order, so long chains shrink geometrically regardless of id order, and a high-degree node produces at
most one row per task.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from hearthgrid.operators.joins import Lookup, with_group_totals
from hearthgrid.scratch import StagedResult, materialize, stage

LINKS_PER_TASK = 2_000_000
# Any odd multiplier permutes the 64-bit integers; this one is 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the root of its component, using only the edges in this partition."""
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not endpoints:
        return
    ids = np.concatenate(endpoints, axis=1)
    _, first_idx, inverse = np.unique(
        ids.astype(np.uint64) * HASH_MULTIPLIER, return_index=True, return_inverse=True
    )
    nodes, (a, b) = ids.ravel()[first_idx], inverse.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    yield pa.record_batch({"node": nodes, "root": nodes[root]})


def _find_roots(edges: StagedResult, least_tasks: int = 1) -> DataFrame:
    """Map each `node` in `edges` to the `root` of its component across all partitions."""
    num_tasks = max(least_tasks, math.ceil(edges.count / LINKS_PER_TASK))
    df = (
        edges.rows.repartitionByRange(num_tasks, *edges.rows.columns)
        if num_tasks > 1
        else edges.rows.coalesce(1)
    )
    roots_df = materialize(
        df.select("a", "b").mapInArrow(_find_local_roots, "node bigint, root bigint")
    )
    if num_tasks == 1:
        return roots_df

    min_roots_df = roots_df.groupBy("node").agg(F.min("root").alias("root"))
    pairs_df = roots_df.select(
        F.min("root").over(Window.partitionBy("node")).alias("a"),
        col("root").alias("b"),
    )
    root_edges = stage(pairs_df.filter(col("a") != col("b")).distinct())
    if not root_edges.count:
        return min_roots_df
    lookup = Lookup.counted(
        _find_roots(root_edges).toDF("root", "merged_root"), 2 * root_edges.count
    )
    return lookup.join(min_roots_df, ["root"], "left").select(
        "node", coalesce("merged_root", "root").alias("root")
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each `node` in the edge list with its `component`, the id of an arbitrary node in that component.

    `edges_df` must have bigint columns `a` and `b`. Any preceding columns act as locality hints: edges are
    range-partitioned in column order, so most merging happens in the first iteration.
    """
    parallelism = edges_df.sparkSession.sparkContext.defaultParallelism
    return _find_roots(
        stage(edges_df.distinct()), least_tasks=parallelism
    ).withColumnRenamed("root", "component")


def with_components(rows: DataFrame, key: str, edges_df: DataFrame) -> DataFrame:
    """Add a `component` column identifying each row's connected component. `key` must be a unique node id."""
    labelled_df = rows.join(
        connected_components(edges_df).withColumnRenamed("node", key), key, "left"
    )
    return labelled_df.withColumn("component", coalesce("component", key))


def with_component_totals(
    rows: DataFrame, key: str, edges_df: DataFrame, *aggs: Column
) -> DataFrame:
    """Add aggregates computed over each row's connected component."""
    return with_group_totals(
        with_components(rows, key, edges_df), ["component"], *aggs
    ).drop("component")
