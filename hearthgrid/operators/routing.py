"""Least-cost routing on street networks of any size.

The graph is partitioned into tiles with a bounded number of nodes. In each sweep, tiles that received offers
(candidate costs) run Dijkstra's algorithm locally and send new offers to adjacent tiles. The number of Spark jobs
therefore scales with the tiles a route crosses rather than its segments, and later sweeps touch only a few tiles.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from hearthgrid.functions.sphere import POINT_COLUMNS
from hearthgrid.operators.joins import Lookup
from hearthgrid.operators.partitioning import repartition_by_keys
from hearthgrid.scratch import StagedResult, materialize, stage

NODES_PER_TILE = 10_000
ARCS_PER_NODE = 10_000
# Compact labels to the lowest cost per node after this many sweeps, so that later sweeps read fewer tables.
SWEEPS_PER_COMPACTION = 6
SQUARES_PER_DEGREE = (1 / 16, 1 / 4, 1, 4, 16, 64)

_BLOCK = ["network", "tile"]
_LABEL = pa.schema(
    {
        "network": pa.string(),
        "tile": pa.int64(),
        "origin": pa.string(),
        "node_id": pa.int64(),
        "cost": pa.float64(),
        "is_offer": pa.bool_(),
    }
)


def _rows(table: pa.Table, *names: str) -> zip:
    return zip(*(table[name].to_numpy().tolist() for name in names))


def _run_dijkstra(
    best_costs: dict, heap: list, leaving: dict, budget: float
) -> Iterator[tuple[int, float]]:
    """Run Dijkstra's algorithm from (cost, node) entries, updating `best_costs` and yielding improved (node, cost)."""
    heapq.heapify(heap)
    while heap and heap[0][0] <= budget:
        cost, node = heapq.heappop(heap)
        if cost < best_costs.get(node, math.inf):
            best_costs[node] = cost
            yield node, cost
            for end, arc_cost in leaving.get(node, ()):
                if cost + arc_cost < best_costs.get(end, math.inf):
                    heapq.heappush(heap, (cost + arc_cost, end))


def _relax_tile(
    block: tuple, labels: pa.Table, arcs: pa.Table, budget: float
) -> pa.Table:
    """Process one tile's offers and return the improved labels, plus new offers for nodes in other tiles."""
    network, tile = (value.as_py() for value in block)
    internal_arcs = defaultdict(list)
    boundary_arcs = defaultdict(list)
    for start, end, end_tile, cost in _rows(arcs, "start", "end", "end_tile", "cost"):
        if end_tile == tile:
            internal_arcs[start].append((end, cost))
        else:
            boundary_arcs[start].append((end_tile, end, cost))

    best_costs = defaultdict(dict)
    offers = defaultdict(list)
    for origin, node, cost, is_offer in _rows(
        labels, "origin", "node_id", "cost", "is_offer"
    ):
        if is_offer:
            offers[origin].append((cost, node))
        else:
            best_costs[origin][node] = min(cost, best_costs[origin].get(node, math.inf))

    updates = []
    for origin in offers:
        for node, cost in _run_dijkstra(
            best_costs[origin], offers[origin], internal_arcs, budget
        ):
            updates.append((network, tile, origin, node, cost, False))
            for end_tile, end, arc_cost in boundary_arcs.get(node, ()):
                if cost + arc_cost <= budget:
                    updates.append(
                        (network, end_tile, origin, end, cost + arc_cost, True)
                    )
    return (
        pa.table(list(zip(*updates)), schema=_LABEL)
        if updates
        else _LABEL.empty_table()
    )


def _assign_nodes_to_tiles(nodes: DataFrame) -> Lookup:
    """Map each node_id to a tile, which is a contiguous range on a space-filling curve.

    The assignment does not affect the routes. This one bounds the nodes per tile and keeps tile boundaries short.
    """
    cells = [
        floor(col(axis) * per_degree)
        for per_degree in SQUARES_PER_DEGREE
        for axis in POINT_COLUMNS
    ]
    tile = floor(monotonically_increasing_id() / NODES_PER_TILE)
    return Lookup.of(
        nodes.orderBy(*cells, "node_id").select("node_id", tile.alias("tile"))
    )


def _split_hubs(arcs: DataFrame) -> DataFrame:
    """Reduce skew by salting the arcs of high-degree nodes into separate tiles, connected by zero-cost arcs."""
    salt_counts = arcs.groupBy("network", "start").agg(
        ceil(count("*") / ARCS_PER_NODE).alias("shares")
    )
    hubs = stage(salt_counts.filter(col("shares") > 1))
    if not hubs.count:
        return arcs
    salted_tile = when(
        isnotnull("shares"), xxhash64("start", pmod(xxhash64("end"), "shares"))
    )
    joined = Lookup.staged(hubs).join(arcs, ["network", "start"], "left")
    link_columns = {"end": col("start"), "end_tile": salted_tile, "cost": lit(0.0)}
    links = joined.dropna(subset="shares").withColumns(link_columns).distinct()
    return materialize(
        joined.withColumn("tile", coalesce(salted_tile, "tile"))
        .unionByName(links)
        .drop("shares")
    )


class Router:
    """Search several networks at once over a shared set of nodes (node_id, longitude, latitude).

    `arcs` has the columns network, start, end and cost. Costs must be non-negative.
    """

    def __init__(self, nodes: DataFrame, arcs: DataFrame):
        self._tiles = _assign_nodes_to_tiles(
            nodes.select("node_id", *POINT_COLUMNS).distinct()
        )
        min_cost_arcs = arcs.groupBy("network", "start", "end").agg(
            F.min("cost").alias("cost")
        )
        tiled_arcs = self._tiles.renamed("end", "end_tile").join_costly(
            min_cost_arcs, ["end"]
        )
        tiled_arcs = self._tiles.renamed("start", "tile").join_costly(
            tiled_arcs, ["start"]
        )
        self._arcs = _split_hubs(materialize(tiled_arcs.sortWithinPartitions("tile")))

    def least_costs(self, seeds: DataFrame, budget: float = math.inf) -> DataFrame:
        """Return the minimum cost from each origin to every node within budget, as network, origin, node_id, cost.

        `seeds` has the same columns and gives the initial cost of each start node. An origin may have many seeds.
        """
        label_keys = ["network", "origin", "node_id"]
        min_cost = F.min("cost").alias("cost")
        initial_offers = seeds.groupBy(*label_keys).agg(
            min_cost, lit(True).alias("is_offer")
        )
        updates = self._tiles.join_even(initial_offers, ["node_id"]).select(
            *_LABEL.names
        )
        sweep_paths = []
        active_tile = when(col("is_offer"), col("tile"))
        while True:
            sweep = stage(
                updates, first_tile=F.min(active_tile), last_tile=F.max(active_tile)
            )
            sweep_paths.append(sweep.path)
            labels = seeds.sparkSession.read.schema(sweep.rows.schema).parquet(
                *sweep_paths
            )
            if sweep.metrics["first_tile"] is None:
                return (
                    labels.filter(~col("is_offer")).groupBy(*label_keys).agg(min_cost)
                )
            updates = self._take_offers(sweep, labels, budget)
            if len(sweep_paths) > SWEEPS_PER_COMPACTION:
                compacted = (
                    labels.filter(~col("is_offer"))
                    .groupBy(*label_keys, "tile", "is_offer")
                    .agg(min_cost)
                )
                sweep_paths = [stage(compacted.sortWithinPartitions("tile")).path]

    def _take_offers(
        self, sweep: StagedResult, labels: DataFrame, budget: float
    ) -> DataFrame:
        """Relax the tiles that received offers in the previous sweep."""
        active = sweep.rows.filter("is_offer").select(*_BLOCK)
        # Neighbouring tiles have nearby IDs, so this range filter lets the scans skip most of a large map.
        in_range = col("tile").between(
            sweep.metrics["first_tile"], sweep.metrics["last_tile"]
        )

        def group_by_tile(df: DataFrame) -> GroupedData:
            return repartition_by_keys(
                df.filter(in_range).join(active, _BLOCK, "left_semi"), *_BLOCK
            ).groupBy(*_BLOCK)

        def relax(block: tuple, tile_labels: pa.Table, tile_arcs: pa.Table) -> pa.Table:
            return _relax_tile(block, tile_labels, tile_arcs, budget)

        return (
            group_by_tile(labels)
            .cogroup(group_by_tile(self._arcs))
            .applyInArrow(relax, sweep.rows.schema)
        )
