import math

import numpy as np
import pytest

from hearthgrid.llm import neighbours, nn_descent
from hearthgrid.llm.neighbours import (
    NeighbourIndex,
    embedding_neighbours,
    measure_recall,
)
from hearthgrid.operators import joins
from tests.llm.corpus import table, with_colliding_columns, write_corpus


def exact_neighbour_pairs(
    queries: dict[int, np.ndarray], matrix: np.ndarray, top_k: int
) -> set[tuple[int, int]]:
    ranked = {
        query_id: np.argsort(-(matrix @ vector), kind="stable")
        for query_id, vector in queries.items()
    }
    return {
        (query_id, int(vec_id))
        for query_id, ids in ranked.items()
        for vec_id in ids[ids != query_id][:top_k]
    }


def test_nn_descent_and_beam_search_achieve_high_recall(spark, monkeypatch):
    monkeypatch.setattr(nn_descent, "START_GROUP", 32)
    rng = np.random.default_rng(0)
    points = rng.normal(size=(12, 24))[rng.integers(12, size=3050)] + rng.normal(
        size=(3050, 24)
    )
    points = (
        (points * rng.uniform(0.8, 1.25, (3050, 1))).astype(np.float32).astype(float)
    )
    matrix = points[:3000]
    held_out = dict(enumerate(points[3000:], 3000))

    index = NeighbourIndex.build(
        table(spark, "embeddings", enumerate(matrix.tolist())),
        most_neighbours=10,
        degree=16,
    )
    queries = table(
        spark,
        "embeddings",
        [(query_id, vector.tolist()) for query_id, vector in held_out.items()],
    )
    results = sorted(index.search(queries, neighbours=10, beam=64).collect())

    expected_edges = exact_neighbour_pairs(dict(enumerate(matrix[:300])), matrix, 10)
    assert len(
        expected_edges & set(index.links.selectExpr("key", "explode(nodes)").collect())
    ) >= 0.9 * len(expected_edges)
    assert (
        len(
            exact_neighbour_pairs(held_out, matrix, 10)
            & {(row.query_id, row.vec_id) for row in results}
        )
        >= 0.9 * 500
    )
    assert [row.rank for row in results] == list(range(1, 11)) * 50
    assert [row.score for row in results] == pytest.approx(
        [points[row.query_id] @ points[row.vec_id] for row in results]
    )


def test_handles_heavily_duplicated_vector(spark, tmp_path):
    matrix = np.random.default_rng(1).integers(-9, 10, size=(900, 16)).astype(float)
    matrix[::3] = 9

    results = embedding_neighbours(
        spark, write_corpus(tmp_path, embeddings=enumerate(matrix.tolist()))
    ).collect()

    expected = exact_neighbour_pairs(
        {vec_id: matrix[vec_id] for vec_id in range(0, 900, 20)}, matrix, 20
    )
    assert len(results) == len(expected)
    assert len(
        expected & {(row.query_id, row.vec_id) for row in results}
    ) >= 0.98 * len(expected)
    assert [row.vec_id for row in sorted(results) if row.query_id == 0] == list(
        range(3, 63, 3)
    )


def test_distinguishes_near_duplicate_vectors(spark, tmp_path):
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(3000, 64))
    for offset, noise in ((0, 0.05), (1, 0.001)):
        matrix[offset::3] = matrix[offset] + noise * rng.normal(size=(1000, 64))
    matrix = (
        (matrix / np.linalg.norm(matrix, axis=1, keepdims=True))
        .astype(np.float32)
        .astype(float)
    )

    results = embedding_neighbours(
        spark, write_corpus(tmp_path, embeddings=enumerate(matrix.tolist()))
    ).collect()

    expected = exact_neighbour_pairs(
        {vec_id: matrix[vec_id] for vec_id in range(0, 3000, 20)}, matrix, 20
    )
    assert len(
        expected & {(row.query_id, row.vec_id) for row in results}
    ) >= 0.97 * len(expected)


def test_salting_preserves_results_for_high_norm_hub_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "WALKS_PER_TASK", 30)
    monkeypatch.setattr(joins, "ROWS_PER_SHARD", 10)
    matrix = np.random.default_rng(2).integers(1, 100, size=(120, 8)).astype(float)
    matrix[:6] *= 10
    embeddings = table(spark, "embeddings", enumerate(matrix.tolist()))

    results = (
        NeighbourIndex.build(embeddings, most_neighbours=3, degree=8)
        .search(embeddings, neighbours=3, beam=12)
        .collect()
    )

    assert sorted((row.query_id, row.vec_id) for row in results) == sorted(
        exact_neighbour_pairs(dict(enumerate(matrix)), matrix, 3)
    )


def test_recall_is_measured_against_exact_search(spark):
    embeddings = table(
        spark, "embeddings", enumerate([[1.0], [5.0], [4.0], [4.0], [2.0], None])
    )
    rows = [(0, 1, 1, 5.0), (0, 2, 3, 4.0), (1, 1, 2, 20.0), (1, 2, 4, 10.0)]
    results = table(
        spark, "query_id bigint, rank int, vec_id bigint, score double", rows
    )
    assert measure_recall(results, embeddings, neighbours=2) == 0.75


def test_invalid_vectors_are_excluded(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1e30, 1.0]),
        (3, [-1.0]),
        (4, [0.0, 2.0]),
        (5, [0.0, -2.0, 7.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    embeddings = with_colliding_columns(
        table(
            spark,
            "embeddings",
            [*valid_rows, *enumerate(invalid_vectors, 6), (None, [1.0])],
        ),
        "vector",
        "node",
    )

    results = sorted(NeighbourIndex.build(embeddings).search(embeddings).collect())

    assert [row.query_id for row in results] == sorted([1, 2, 3, 4, 5] * 4)
    assert results[:4] == [
        (1, 1, 2, float(np.float32(1e30))),
        (1, 2, 4, 0.0),
        (1, 3, 5, 0.0),
        (1, 4, 3, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_results_without_candidates(spark, tmp_path, rows):
    results = embedding_neighbours(spark, write_corpus(tmp_path, embeddings=rows))
    assert results.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert results.isEmpty()
