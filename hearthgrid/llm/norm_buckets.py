"""Exact top-k inner product search on sparse vectors, with LEMP pruning (Teflioudi, Gemulla and Mykytiuk, 2015).

Vectors are processed in buckets by descending norm, and each query tracks a threshold: its k-th best score so far.
By Cauchy-Schwarz, a query can skip any bucket whose maximum norm is too small to reach the threshold. Within a bucket,
only the posting lists of the query's largest coordinates are scanned; the contribution of the other coordinates is
bounded by both their maxima in the bucket and each vector's residual norm. The remaining candidates are scored exactly.

A first pass processes the highest-norm vectors in the table. Its results set the initial thresholds for every task in
the second pass, so a task emits very few rows unless it holds a true top-k result. Vectors are sorted within their
partitions and never shuffled.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from hearthgrid.operators.ranking import top_rows
from hearthgrid.scratch import materialize

BUCKET_VECTORS = 4096
FIRST_PASS_FRACTION = 1 / 16
# Skipped coordinates may together contribute at most this fraction of a query's threshold.
SKIPPED_FRACTION = 0.4
# Bounds are computed in floating point, so lower the threshold by far more than their rounding error.
TOLERANCE_FACTOR = 1 - 1e-9


class QueryVector(NamedTuple):
    """A sparse vector with positive integer `weights` in ascending order."""

    coordinates: np.ndarray
    weights: np.ndarray


class Bucket:
    """An inverted index over a batch of vectors, with one sorted posting list per coordinate."""

    def __init__(self, vectors: pa.RecordBatch):
        self.ids = vectors["id"].to_numpy()
        self.lengths = vectors["length"].to_numpy()
        self.longest = self.lengths.max()
        rows = np.repeat(
            np.arange(len(vectors)), vectors["coordinates"].value_lengths()
        )
        cells = (
            vectors["coordinates"].flatten().to_numpy().astype(np.int64) * len(vectors)
            + rows
        )
        order = np.argsort(cells)
        self._cells = cells[order]
        self._rows = rows[order]
        self._values = vectors["values"].flatten().to_numpy()[order]
        self._coordinates, starts = np.unique(
            self._cells // len(vectors), return_index=True
        )
        self._bounds, self._maxima = np.append(starts, len(cells)), np.maximum.reduceat(
            self._values, starts
        )

    def survivors(self, query: QueryVector, threshold: int, count: int) -> np.ndarray:
        """Return the indices of candidate rows that could both reach `threshold` and rank in the bucket's top `count`."""
        list_ids = np.searchsorted(self._coordinates, query.coordinates).clip(
            max=len(self._coordinates) - 1
        )
        is_shared = self._coordinates[list_ids] == query.coordinates
        list_ids = list_ids[is_shared]
        weights = query.weights[is_shared].astype(np.float64)
        if np.linalg.norm(weights) * self.longest < threshold * TOLERANCE_FACTOR:
            return np.empty(0, np.intp)
        prefix_bounds = np.append(0, np.cumsum(weights * self._maxima[list_ids]))
        if prefix_bounds[-1] < threshold * TOLERANCE_FACTOR:
            return np.empty(0, np.intp)

        skipped = np.searchsorted(prefix_bounds, threshold * SKIPPED_FRACTION) - 1
        starts = self._bounds[list_ids[skipped:]]
        ends = self._bounds[list_ids[skipped:] + 1]
        sizes = ends - starts
        entries = np.arange(sizes.sum()) + np.repeat(ends - sizes.cumsum(), sizes)
        rows = self._rows[entries]
        values = self._values[entries].astype(np.float64)
        partial_scores = np.bincount(rows, values * np.repeat(weights[skipped:], sizes))
        matched = np.flatnonzero(partial_scores)
        residual_norms = np.sqrt(
            self.lengths[matched] ** 2 / TOLERANCE_FACTOR
            - np.bincount(rows, values**2)[matched]
        )
        upper_bounds = partial_scores[matched] + np.minimum(
            prefix_bounds[skipped], np.linalg.norm(weights[:skipped]) * residual_norms
        )
        lower_bound = (
            np.partition(partial_scores[matched], -count)[-count]
            if len(matched) >= count
            else 0
        )
        return matched[upper_bounds >= max(threshold, lower_bound) * TOLERANCE_FACTOR]

    def scores(self, query: QueryVector, rows: np.ndarray) -> np.ndarray:
        """Compute the exact inner product of `query` with each of the given rows."""
        cells = query.coordinates[:, None] * len(self.ids) + rows
        entries = np.searchsorted(self._cells, cells).clip(max=len(self._cells) - 1)
        return query.weights @ np.where(
            self._cells[entries] == cells, self._values[entries], 0
        )


def _top_k_per_partition(
    batches: Iterator[pa.RecordBatch],
    queries: Sequence[QueryVector],
    thresholds: list[int],
    count: int,
) -> Iterator[pa.RecordBatch]:
    top_k = [np.empty((2, 0), np.int64)] * len(queries)
    for batch in batches:
        for start in range(0, len(batch), BUCKET_VECTORS):
            bucket = Bucket(batch[start : start + BUCKET_VECTORS])
            for query_index, query in enumerate(queries):
                if len(rows := bucket.survivors(query, thresholds[query_index], count)):
                    candidates = np.hstack(
                        [
                            top_k[query_index],
                            [bucket.ids[rows], bucket.scores(query, rows)],
                        ]
                    )
                    candidates = candidates[:, candidates[1] >= thresholds[query_index]]
                    top_k[query_index] = candidates[
                        :, np.lexsort((candidates[0], -candidates[1]))[:count]
                    ]
                    if top_k[query_index].shape[1] == count:
                        thresholds[query_index] = top_k[query_index][1, -1]
    ids, scores = np.hstack(top_k)
    query_indices = np.repeat(
        np.arange(len(top_k)), [results.shape[1] for results in top_k]
    )
    yield pa.record_batch({"query": query_indices, "id": ids, "score": scores})


def top_k_inner_products(
    vectors: DataFrame, queries: Sequence[QueryVector], count: int
) -> DataFrame:
    """Return the `id`, `score` and `position` of the top `count` vectors with a positive score for each `query` index.

    `vectors` is a materialized table of `id`, distinct `coordinates`, their non-negative integer `values` and the
    L2 norm `length`. Ties go to the smaller id. The queries are broadcast, so the caller must limit their size.
    """
    broadcast_queries = vectors.sparkSession.sparkContext.broadcast(list(queries))
    norm = col("length")
    by_score = [desc("score"), "id"]
    nonzero = vectors.filter(norm > 0)

    def run_pass(df: DataFrame, known_thresholds: dict[int, int]) -> DataFrame:
        thresholds = [
            known_thresholds.get(query_index, 1) for query_index in range(len(queries))
        ]
        return df.sortWithinPartitions(norm.desc()).mapInArrow(
            lambda batches: _top_k_per_partition(
                batches, broadcast_queries.value, list(thresholds), count
            ),
            "query bigint, id bigint, score bigint",
        )

    (norm_cutoff,) = nonzero.approxQuantile(
        "length", [1 - FIRST_PASS_FRACTION], 0.01
    ) or [0.0]
    first_pass = materialize(
        top_rows(
            run_pass(nonzero.filter(norm > norm_cutoff), {}), ["query"], by_score, count
        )
    )
    kth_scores = dict(
        first_pass.filter(col("position") == count).select("query", "score").collect()
    )
    candidates = first_pass.drop("position").unionByName(
        run_pass(nonzero.filter(norm <= norm_cutoff), kth_scores)
    )
    top_k = materialize(top_rows(candidates, ["query"], by_score, count))
    broadcast_queries.destroy()
    return top_k
