"""Build a nearest-neighbour graph with NN-descent (Dong, Charikar and Li, 2011), as a sequence of Spark joins.

A neighbour's neighbour is likely also a neighbour. Each iteration scores every node's forward and reverse neighbours
pairwise, and merges any improvements into their neighbour lists. Neighbourhoods hold only ids and are bounded in size,
even for nodes with a very high in-degree. They are partitioned into shards, and each vector is joined once to every
shard that needs it, regardless of how many neighbourhoods in that shard reference it.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)

from hearthgrid.llm import vectors
from hearthgrid.llm.vectors import NEIGHBOUR_LIST_SCHEMA, ShardLayout
from hearthgrid.scratch import StagedResult, materialize, stage

# Each node's initial neighbours come from two random groups of about this size.
START_GROUP = 256
# Number of initial neighbours retained as long-range shortcuts between distant clusters.
NUM_SHORTCUTS = 4
# Stop once an iteration replaces less than this fraction of the edges.
CONVERGENCE_THRESHOLD = 0.1


def _local_join(
    groups: DataFrame, nodes: DataFrame, shards: ShardLayout, degree: int
) -> DataFrame:
    """Score each group's `nodes` pairwise and return lists of each node's top matches above its threshold `bar`."""

    def score_pairs(neighbour_lists: pa.Table, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("node")
        ids = shard["node"].to_numpy()
        thresholds = shard["bar"].to_numpy()
        matrix = shards.unpacked(shard["packed"])
        keys, members, fresh = vectors.flatten_neighbour_lists(
            neighbour_lists, "nodes", "fresh"
        )
        order = np.lexsort((~fresh, members, keys))
        order = order[vectors.find_run_starts(keys[order], members[order])]
        indices = np.searchsorted(ids, members[order])
        fresh = fresh[order]

        results = []
        for start, end in pairwise([*vectors.find_run_starts(keys[order]), len(order)]):
            group_indices = indices[start:end]
            is_fresh = fresh[start:end]
            group_vectors = matrix[group_indices].astype(np.float64)
            scores = group_vectors @ group_vectors.T
            np.fill_diagonal(scores, -np.inf)
            # Skip pairs where neither node is new, as they were compared in an earlier iteration.
            is_better = (scores > thresholds[group_indices, None]) & (
                is_fresh[:, None] | is_fresh
            )
            if len(over_limit := np.flatnonzero(is_better.sum(axis=1) > degree)):
                is_better[
                    over_limit[:, None],
                    np.argsort(-scores[over_limit], axis=1)[:, degree:],
                ] = False
            src, dst = np.nonzero(is_better)
            results.append(
                (ids[group_indices[src]], ids[group_indices[dst]], scores[src, dst])
            )
        keys, matches, scores = map(np.concatenate, zip(*results))
        return pa.table(
            vectors.build_neighbour_lists(
                keys, matches, scores, np.ones(len(keys), bool)
            )
        )

    lists = groups.select(shards.of("key"), "key", "nodes", "fresh")
    shard_lists, shard_nodes = (
        shards.dealt(df).groupBy("shard")
        for df in (lists, vectors.replicate_nodes_to_shards(lists, nodes))
    )
    return shard_lists.cogroup(shard_nodes).applyInArrow(
        score_pairs, NEIGHBOUR_LIST_SCHEMA
    )


def _reverse_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, nodes, scores, fresh = vectors.flatten_neighbour_lists(
            pa.table(batch), "nodes", "scores", "fresh"
        )
        order = np.argsort(nodes)
        yield vectors.build_neighbour_lists(
            nodes[order], keys[order], scores[order], fresh[order]
        )


def _build_neighbourhoods(
    graph: DataFrame, shards: ShardLayout, degree: int
) -> DataFrame:
    """Return each `key` with its forward neighbours and its nearest `degree` reverse neighbours as `nodes`."""
    reverse = vectors.merge_neighbour_lists(
        graph.mapInArrow(_reverse_edges, NEIGHBOUR_LIST_SCHEMA), degree, shards.count
    )
    joined = graph.join(
        reverse.select("key", struct("nodes", "fresh").alias("back")), "key", "left"
    )
    merged_columns = [
        coalesce(concat(name, f"back.{name}"), name).alias(name)
        for name in ("nodes", "fresh")
    ]
    return joined.select("key", *merged_columns)


def _merge_and_stage(
    neighbour_lists: DataFrame, shards: ShardLayout, degree: int
) -> StagedResult:
    update_rate = avg(size(vectors.fresh_nodes()) / size("nodes"))
    return stage(
        vectors.merge_neighbour_lists(neighbour_lists, degree, shards.count),
        replaced=update_rate,
    )


def neighbour_graph(
    packed: DataFrame, count: int, shards: ShardLayout, degree: int
) -> DataFrame:
    """Return each of the `count` nodes as a `key` with an adjacency list `nodes` that starts with the node itself.

    Each node gets about `degree` nearest neighbours, as many reverse edges, and a few shortcuts.
    """
    num_groups = max(math.ceil(count / START_GROUP), 1)
    group_ids = array(
        *(
            pmod(xxhash64("node", lit(seed)), num_groups) + seed * num_groups
            for seed in range(2)
        )
    )
    grouped = packed.select("node", explode(group_ids).alias("key")).groupBy("key")
    random_groups = grouped.agg(
        collect_list("node").alias("nodes"), collect_list(lit(True)).alias("fresh")
    )
    initial_nodes = packed.withColumn("bar", lit(-math.inf))
    initial_graph = graph = _merge_and_stage(
        _local_join(random_groups, initial_nodes, shards, degree), shards, degree
    )

    while (graph.metrics["replaced"] or 0) >= CONVERGENCE_THRESHOLD:
        thresholds = graph.rows.select(
            col("key").alias("node"), vectors.score_threshold(degree).alias("bar")
        )
        updated = materialize(
            _build_neighbourhoods(graph.rows, shards, degree).filter(
                array_contains("fresh", True)
            )
        )
        candidates = _local_join(
            updated, packed.join(thresholds, "node"), shards, degree
        )
        graph = _merge_and_stage(
            vectors.clear_fresh_flags(graph.rows).unionByName(candidates),
            shards,
            degree,
        )

    joined = (
        packed.select(col("node").alias("key"))
        .join(_build_neighbourhoods(graph.rows, shards, degree), "key", "left")
        .join(
            initial_graph.rows.select(
                "key", F.slice("nodes", 1, NUM_SHORTCUTS).alias("shortcuts")
            ),
            "key",
            "left",
        )
    )
    adjacency = coalesce(concat(array("key"), "nodes", "shortcuts"), array("key"))
    return joined.select("key", array_distinct(adjacency).alias("nodes"))
