"""Approximate nearest neighbours by inner product, using greedy beam search over an NN-descent graph.

All queries traverse the graph together, one join per iteration. Each keeps a beam of its best nodes so far, expands the
unvisited (`fresh`) ones, and scores their neighbours on the original vectors. Each graph shard is stored with all the
vectors it links to, so only the queries are shuffled. Only hot shards are replicated, to spread their queries across
tasks. Neither vectors nor links are ever collected to the driver, and no join depends on broadcasting.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_repeat,
    broadcast,
    ceil,
    col,
    collect_list,
    collect_set,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from hearthgrid.llm import vectors
from hearthgrid.llm.nn_descent import neighbour_graph
from hearthgrid.llm.tables import read_table
from hearthgrid.llm.vectors import NEIGHBOUR_LIST_SCHEMA, ShardLayout
from hearthgrid.operators.joins import Lookup
from hearthgrid.operators.partitioning import repartition_by_keys
from hearthgrid.operators.ranking import top_rows
from hearthgrid.scratch import (
    materialize,
    materialize_and_cleanup,
    shuffles_discarded,
    small_batches,
    stage,
)

# A walk starts from about this many random nodes, and from the node with the query's own vector if there is one.
NUM_ENTRY_NODES = 24
# A walk converges once all its top results are visited and less than this fraction of its beam is unvisited.
CONVERGENCE_THRESHOLD = 1 / 16
# Approximate maximum number of walks per task.
WALKS_PER_TASK = 100_000
# Relative tolerance for ties, since floating-point summation order can make equal scores differ.
ROUNDING_TOLERANCE = 1e-12


@contextmanager
def _small_batch_context(spark: SparkSession) -> Iterator[None]:
    """Clean up each step's shuffle files, and keep batches small because every row holds a whole neighbour list."""
    with shuffles_discarded(spark), small_batches(spark, "4m"):
        yield


def _score_neighbours(
    shards: ShardLayout, beam: int, frontier: pa.Table, shard_nodes: pa.Table
) -> pa.Table:
    """For each walk, return the top `beam` neighbours of its `hubs` in one shard that score at least its `bar`."""
    candidates = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(frontier):
        shard_nodes = shard_nodes.sort_by("node")
        ids = shard_nodes["node"].to_numpy()
        adjacency = shard_nodes["nodes"].combine_chunks()
        matrix = shards.unpacked(shard_nodes["packed"])
        queries = shards.unpacked(frontier["packed"])
        links = pa.ListArray.from_arrays(
            adjacency.offsets, np.searchsorted(ids, adjacency.values.to_numpy())
        )
        for key, min_score, hubs, query in zip(
            frontier["key"].to_numpy(),
            frontier["bar"].to_numpy(),
            frontier["hubs"],
            queries,
        ):
            indices = np.sort(
                links.take(np.searchsorted(ids, hubs.values.to_numpy()))
                .flatten()
                .to_numpy()
            )
            indices = indices[vectors.find_run_starts(indices)]
            scores = matrix[indices] @ query.astype(np.float64)
            top_k = np.flatnonzero(scores >= min_score)
            top_k = top_k[np.argsort(-scores[top_k], kind="stable")[:beam]]
            candidates.append(
                (np.full(len(top_k), key), ids[indices[top_k]], scores[top_k])
            )
    keys, nodes, scores = map(np.concatenate, zip(*candidates))
    return pa.table(
        vectors.build_neighbour_lists(keys, nodes, scores, np.ones(len(keys), bool))
    )


def _expand_frontier(
    graph: DataFrame,
    frontier: DataFrame,
    num_walks: int,
    shards: ShardLayout,
    beam: int,
) -> DataFrame:
    """Score the neighbours of each walk's frontier nodes. Hot shards are salted and replicated to mitigate skew."""

    def cogroup_and_score(
        frontier_df: DataFrame, graph_df: DataFrame, *keys: str
    ) -> DataFrame:
        cogrouped = frontier_df.groupBy(*keys).cogroup(graph_df.groupBy(*keys))
        return cogrouped.applyInArrow(
            lambda rows, shard_nodes: _score_neighbours(
                shards, beam, rows, shard_nodes
            ),
            NEIGHBOUR_LIST_SCHEMA,
        )

    if num_walks <= WALKS_PER_TASK:
        return cogroup_and_score(shards.dealt(frontier), graph, "shard")
    frontier = materialize(frontier)
    salt_counts = Lookup.of(
        frontier.groupBy("shard").agg(ceil(F.count("*") / WALKS_PER_TASK).alias("lots"))
    )
    salted = (
        salt_counts.join(frontier, ["shard"])
        .withColumn("lot", pmod(xxhash64("key"), "lots"))
        .drop("lots")
    )
    hot_shards = salt_counts.join_even(graph, ["shard"]).filter("lots > 1")
    replicas = hot_shards.withColumn(
        "lot", expr("explode(sequence(1, lots - 1))")
    ).drop("lots")
    primary_scores = cogroup_and_score(
        shards.dealt(salted.filter("lot = 0")), graph, "shard"
    )
    return primary_scores.unionByName(
        cogroup_and_score(salted.filter("lot > 0"), replicas, "shard", "lot")
    )


@dataclass(frozen=True)
class NeighbourIndex:
    """A graph index backed by two materialized tables: distinct vectors (`nodes`) and adjacency lists (`links`)."""

    nodes: DataFrame
    links: DataFrame
    count: int
    shards: ShardLayout
    most_neighbours: int

    @classmethod
    def build(
        cls, embeddings: DataFrame, most_neighbours: int = 20, degree: int = 32
    ) -> Self:
        """Index every `vec_id` and `embedding`, for searches of up to `most_neighbours` results.

        Rows with a null id are dropped, as are vectors that are null, empty or zero, or that contain a null or
        non-finite component. Duplicate ids keep their minimum vector. Shorter vectors are treated as zero-padded.
        Identical vectors are deduplicated into one node. Other columns are ignored.
        """
        spark = embeddings.sparkSession
        dtype = vectors.infer_component_dtype(embeddings)
        with _small_batch_context(spark):
            valid = stage(
                vectors.filter_valid_vectors(embeddings),
                dimensions=F.max(size("vector")),
            )
            dimensions = valid.metrics["dimensions"] or 1
            nodes = stage(
                vectors.build_vector_nodes(
                    valid.rows, dimensions, dtype, most_neighbours + 1
                )
            )
            shards = ShardLayout.for_graph(
                spark, nodes.count, dimensions, dimensions * dtype.itemsize, degree
            )
            packed = nodes.rows.select("node", "packed")
            links = materialize_and_cleanup(
                spark, partial(neighbour_graph, packed, nodes.count, shards, degree)
            )
        return cls(nodes.rows, links, nodes.count, shards, most_neighbours)

    def search(
        self,
        queries: DataFrame,
        neighbours: int = 20,
        beam: int = 256,
        skip_own_id: bool = True,
    ) -> DataFrame:
        """Return approximate nearest neighbours: `query_id`, 1-based `rank`, `vec_id` and exact inner product `score`.

        Queries have the same schema and validation rules as the indexed rows. Ties go to the smaller id. A wider
        `beam` improves recall at a proportional cost. A query returns all candidates if there are fewer than
        requested, and no rows if the index is empty.
        """
        if not 0 < neighbours <= self.most_neighbours:
            raise ValueError(
                f"this index answers for 1 to {self.most_neighbours} neighbours"
            )
        with _small_batch_context(queries.sparkSession):
            valid_queries = materialize(vectors.filter_valid_vectors(queries))
            distinct = stage(
                vectors.build_vector_nodes(
                    valid_queries,
                    self.shards.dimensions,
                    vectors.infer_component_dtype(queries),
                    1,
                )
            )
            query_nodes = distinct.rows.withColumnRenamed("node", "key")
            beams = self._walk(
                query_nodes, distinct.count, max(beam, neighbours + 1), neighbours + 1
            )

        cutoff = vectors.score_threshold(neighbours + 1)
        top_nodes = F.filter(
            "nodes",
            lambda _, i: col("scores")[i]
            >= cutoff - ROUNDING_TOLERANCE * F.abs(cutoff),
        )
        candidates = beams.select("key", explode(top_nodes).alias("node"))
        with_query = candidates.join(
            query_nodes.select("key", col("vector").alias("query")), "key"
        )
        # The join key can be skewed: by inner product, a few high-norm vectors can be among every query's nearest.
        nodes = Lookup(self.nodes, is_small=False)
        pairs = (nodes.join_even if distinct.count <= WALKS_PER_TASK else nodes.join)(
            with_query, ["node"]
        )
        scored = pairs.select(
            "key", vectors.inner_product("query", "vector").alias("score"), "vec_ids"
        )
        result = struct((-col("score")).alias("order"), "vec_id", "score")
        by_query = scored.withColumn("vec_id", explode("vec_ids")).groupBy("key")
        top_k = by_query.agg(
            F.slice(sort_array(collect_list(result)), 1, neighbours + 1).alias("best")
        )

        query_results = valid_queries.toDF("query_id", "vector").join(
            top_k.join(query_nodes.select("key", "vector"), "key"), "vector"
        )
        matches = (
            F.filter("best", lambda x: x["vec_id"] != col("query_id"))
            if skip_own_id
            else col("best")
        )
        rows = query_results.select(
            "query_id", posexplode(F.slice(matches, 1, neighbours)).alias("at", "one")
        )
        return rows.select(
            "query_id", (col("at") + 1).alias("rank"), "one.vec_id", "one.score"
        )

    def _first_beams(self, query_nodes: DataFrame) -> DataFrame:
        def hash_bucket(column: str) -> Column:
            return pmod(xxhash64(column), max(self.count // NUM_ENTRY_NODES, 1)).alias(
                "gate"
            )

        random_entries = query_nodes.select("key", hash_bucket("key")).join(
            self.nodes.select("node", hash_bucket("node")), "gate"
        )
        exact_matches = query_nodes.select("key", "vector").join(
            self.nodes.select("node", "vector"), "vector"
        )
        entries = random_entries.select("key", "node").union(
            exact_matches.select("key", "node")
        )
        defaults = {"scores": lit(float("-inf")), "fresh": lit(True)}
        beams = entries.groupBy("key").agg(collect_set("node").alias("nodes"))
        return beams.withColumns(
            {
                name: array_repeat(value, size("nodes"))
                for name, value in defaults.items()
            }
        )

    def _walk(
        self, query_nodes: DataFrame, num_walks: int, beam: int, results: int
    ) -> DataFrame:
        """Run beam search until every walk converges, and return each walk's final beam."""
        links = self.links.select(
            self.shards.of("key"), col("key").alias("node"), "nodes"
        )
        nodes_with_links = self.nodes.select("node", "packed").join(
            links.drop("shard"), "node"
        )
        home_shard_links = when(col("shard") == self.shards.of("node"), col("nodes"))
        shard_nodes = vectors.replicate_nodes_to_shards(
            links, nodes_with_links
        ).withColumn("nodes", home_shard_links)
        # Persisting keeps the graph partitioned across iterations. Lost partitions are rebuilt from the stored tables.
        graph = (
            self.shards.dealt(shard_nodes)
            .sortWithinPartitions("shard")
            .persist(StorageLevel.DISK_ONLY)
        )

        has_large_frontier = size(vectors.fresh_nodes()) >= math.ceil(
            beam * CONVERGENCE_THRESHOLD
        )
        is_active = has_large_frontier | array_contains(
            F.slice("fresh", 1, results), True
        )
        min_score = vectors.score_threshold(beam).alias("bar")
        active = materialize(self._first_beams(query_nodes))
        converged = []
        try:
            while True:
                frontier = active.select(
                    "key", min_score, explode(vectors.fresh_nodes()).alias("hub")
                )
                by_shard = frontier.groupBy(self.shards.of("hub"), "key", "bar").agg(
                    collect_list("hub").alias("hubs")
                )
                candidates = _expand_frontier(
                    graph,
                    by_shard.join(query_nodes.select("key", "packed"), "key"),
                    num_walks,
                    self.shards,
                    beam,
                )
                merged = vectors.merge_neighbour_lists(
                    vectors.clear_fresh_flags(active).unionByName(candidates),
                    beam,
                    self.shards.count,
                )
                beams = stage(merged, walking=count_if(is_active))
                converged.append(beams.rows.filter(~is_active))
                active, num_walks = (
                    beams.rows.filter(is_active),
                    beams.metrics["walking"],
                )
                if not num_walks:
                    return reduce(DataFrame.unionByName, converged)
        finally:
            graph.unpersist()


def measure_recall(
    search_results: DataFrame,
    embeddings: DataFrame,
    neighbours: int = 20,
    max_queries: int = 200,
) -> float:
    """Estimate the recall of `search_results`, whose queries and neighbours both come from `embeddings`.

    Up to `max_queries` queries, sampled by hash, are compared with every vector to get the ground truth. A result that
    ties with the last true neighbour counts as a hit. Recall is 1 if there are no results.
    """
    rows = vectors.filter_valid_vectors(embeddings)
    sampled_ids = (
        search_results.select("query_id")
        .toDF("vec_id")
        .distinct()
        .orderBy(xxhash64("vec_id"))
        .limit(max_queries)
    )
    query_block = (
        rows.join(broadcast(sampled_ids), "vec_id")
        .agg(collect_list(struct("vec_id", "vector")))
        .scalar()
    )
    scored = (
        repartition_by_keys(rows, "vec_id")
        .withColumn("block", query_block)
        .select("vec_id", "vector", inline("block").alias("query_id", "query"))
        .filter(col("vec_id") != col("query_id"))
        .select("query_id", vectors.inner_product("query", "vector").alias("exact"))
    )
    nearest = top_rows(scored, ["query_id"], [desc("exact")], neighbours).groupBy(
        "query_id"
    )
    ground_truth = stage(
        nearest.agg(F.min("exact").alias("least"), F.count("*").alias("wanted")),
        wanted=F.sum("wanted"),
    )
    hits = search_results.join(ground_truth.rows, "query_id").filter(
        (col("score") >= col("least")) & (col("rank") <= neighbours)
    )
    return hits.count() / ground_truth.metrics["wanted"] if ground_truth.count else 1.0


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 20 approximate nearest neighbours by inner product for each `vec_id` divisible by 20, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return NeighbourIndex.build(embeddings).search(
        embeddings.filter(col("vec_id") % 20 == 0)
    )
