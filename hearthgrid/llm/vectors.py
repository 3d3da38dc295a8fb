"""Nearest-neighbour graph utilities: vector nodes, sharding, and top-k neighbour lists.

A neighbour list is a row of `key`, `nodes`, `scores` and `fresh`, ordered by descending score. A node is fresh until
it has been expanded.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    forall,
    get,
    isnotnull,
    lit,
    pmod,
    size,
    xxhash64,
    zip_with,
)

from hearthgrid.operators.partitioning import task_count
from hearthgrid.operators.ranking import top_rows

NEIGHBOUR_LIST_SCHEMA = (
    "key bigint, nodes array<bigint>, scores array<double>, fresh array<boolean>"
)
# Upper bound on vector bytes per shard, even if none of the shard's neighbourhoods share a node.
SHARD_VECTOR_BYTES = 128 * 1024 * 1024
# Minimum number of nodes that justifies a separate task.
NODES_PER_TASK = 8000


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return each `vec_id` with its finite, non-zero `vector` as doubles. Duplicate ids keep the smallest vector."""
    vector = col("embedding").cast("array<double>")
    is_valid = forall(vector, lambda x: F.abs(x) < float("inf")) & exists(
        vector, lambda x: x != 0
    )
    valid_rows = embeddings.filter(isnotnull("vec_id") & is_valid)
    return valid_rows.groupBy(col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.min(vector).alias("vector")
    )


def inner_product(left_col: str, right_col: str) -> Column:
    """Compute the inner product in double precision, zero-padding the shorter vector."""
    products = zip_with(
        left_col, right_col, lambda left, right: coalesce(left * right, lit(0.0))
    )
    return aggregate(products, lit(0.0), lambda acc, product: acc + product)


@dataclass(frozen=True)
class ShardLayout:
    """Hash partitioning of nodes into `count` shards, and decoding of their packed vectors of length `dimensions`."""

    count: int
    dimensions: int

    @classmethod
    def for_graph(
        cls,
        spark: SparkSession,
        num_nodes: int,
        dimensions: int,
        vector_bytes: int,
        degree: int,
    ) -> Self:
        min_shards = math.ceil(
            num_nodes * 2 * degree * vector_bytes / SHARD_VECTOR_BYTES
        )
        return cls(
            max(min_shards, task_count(spark, num_nodes / NODES_PER_TASK)), dimensions
        )

    def of(self, node: Column | str) -> Column:
        return pmod(xxhash64(node), self.count).cast("int").alias("shard")

    def dealt(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self.count, "shard")

    def unpacked(self, packed: pa.ChunkedArray) -> np.ndarray:
        """Decode one or more packed vectors into a matrix with one row per vector."""
        byte_width = len(packed[0].as_py())
        fixed_binary = packed.cast(pa.binary(byte_width)).combine_chunks()
        values = fixed_binary.buffers()[1][fixed_binary.offset * byte_width :][
            : len(fixed_binary) * byte_width
        ]
        return np.frombuffer(values, f"<f{byte_width // self.dimensions}").reshape(
            len(fixed_binary), self.dimensions
        )


def replicate_nodes_to_shards(
    neighbour_lists: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Replicate each node once per `shard` that references it, so high-degree nodes do not become hot keys."""
    return (
        neighbour_lists.select("shard", explode("nodes"))
        .toDF("shard", "node")
        .distinct()
        .join(nodes, "node")
    )


def infer_component_dtype(embeddings: DataFrame) -> np.dtype:
    """Return the narrowest dtype that represents the embedding components without loss."""
    return np.dtype(
        "<f4" if dict(embeddings.dtypes)["embedding"] == "array<float>" else "<f8"
    )


def build_vector_nodes(
    vectors: DataFrame, dimensions: int, dtype: np.dtype, ids_per_node: int
) -> DataFrame:
    """Build one `node` per distinct `vector`, with its `ids_per_node` smallest `vec_ids` and its `packed` bytes."""

    @arrow_udf("binary")
    def pack(batch: pa.Array) -> pa.Array:
        matrix = np.zeros((len(batch), dimensions), dtype)
        for row, vector in zip(matrix, batch):
            row[: len(vector)] = vector.values.to_numpy()[:dimensions]
        return pa.array([row.tobytes() for row in matrix], pa.binary())

    ids_by_vector = top_rows(vectors, ["vector"], ["vec_id"], ids_per_node).groupBy(
        "vector"
    )
    nodes = ids_by_vector.agg(
        F.min("vec_id").alias("node"), collect_list("vec_id").alias("vec_ids")
    )
    return nodes.withColumn("packed", pack("vector"))


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices where any of the integer columns changes value, including index 0."""
    return np.flatnonzero(
        np.any([np.diff(column, prepend=~column[:1]) for column in columns], axis=0)
    )


def flatten_neighbour_lists(
    neighbour_lists: pa.Table, *column_names: str
) -> list[np.ndarray]:
    """Flatten neighbour lists into parallel arrays: the key of each entry, followed by the requested columns."""
    columns = [neighbour_lists[name].combine_chunks() for name in column_names]
    keys = np.repeat(neighbour_lists["key"].to_numpy(), columns[0].value_lengths())
    return [
        keys,
        *(column.flatten().to_numpy(zero_copy_only=False) for column in columns),
    ]


def build_neighbour_lists(
    keys: np.ndarray, nodes: np.ndarray, scores: np.ndarray, fresh: np.ndarray
) -> pa.RecordBatch:
    """Group consecutive entries with the same key into neighbour lists."""
    starts = find_run_starts(keys)
    offsets = pa.array(np.append(starts, len(keys)), pa.int32())
    list_arrays = [
        pa.ListArray.from_arrays(offsets, pa.array(values))
        for values in (nodes, scores, fresh)
    ]
    return pa.record_batch(
        [keys[starts], *list_arrays], names=["key", "nodes", "scores", "fresh"]
    )


def _merge_batches(batches: list[pa.RecordBatch], k: int) -> pa.RecordBatch:
    flattened = [
        flatten_neighbour_lists(pa.table(batch), "nodes", "scores", "fresh")
        for batch in batches
    ]
    keys, nodes, scores, fresh = map(np.concatenate, zip(*flattened))
    order = np.lexsort((nodes, keys))
    starts = find_run_starts(keys[order], nodes[order])
    keys = keys[order[starts]]
    nodes = nodes[order[starts]]
    scores = np.fmax.reduceat(scores[order], starts)
    fresh = np.logical_and.reduceat(fresh[order], starts)
    top_indices = np.lexsort((-scores, keys))[
        np.arange(len(keys)) - np.searchsorted(keys, keys) < k
    ]
    return build_neighbour_lists(
        keys[top_indices], nodes[top_indices], scores[top_indices], fresh[top_indices]
    )


def merge_neighbour_lists(
    neighbour_lists: DataFrame, k: int, num_partitions: int
) -> DataFrame:
    """Merge into one list of the top `k` nodes per key. The merge is streaming, so a key may have any number of lists."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in filter(len, batches):
            merged = _merge_batches([*pending, batch], k)
            yield merged[:-1]
            pending = [merged[-1:]]
        yield from pending

    non_empty = neighbour_lists.select("key", "nodes", "scores", "fresh").filter(
        size("nodes") > 0
    )
    return (
        non_empty.repartition(num_partitions, "key")
        .sortWithinPartitions("key")
        .mapInArrow(merge_partition, NEIGHBOUR_LIST_SCHEMA)
    )


def score_threshold(k: int) -> Column:
    """Return the score needed to enter a top-`k` list, or negative infinity if the list is not full."""
    return coalesce(get("scores", k - 1), lit(float("-inf")))


def fresh_nodes() -> Column:
    return F.filter("nodes", lambda _, i: col("fresh")[i])


def clear_fresh_flags(neighbour_lists: DataFrame) -> DataFrame:
    """Set every `fresh` flag in the neighbour lists to false."""
    return neighbour_lists.withColumn("fresh", array_repeat(lit(False), size("nodes")))
