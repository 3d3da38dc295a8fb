import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from hearthgrid.llm.quantization import ProductQuantizer, embedding_codes
from tests.llm.corpus import read_rows, table, with_colliding_columns, write_corpus


def reference_codes(rows: list[tuple]) -> list[tuple]:
    """Compute the expected `embedding_codes` output using Python integers and brute-force distances."""
    valid_rows = sorted(
        row
        for row in rows
        if row[1] is not None
        and all(x is not None and math.isfinite(x) for x in row[1])
    )
    width = math.ceil(max(len(row[1]) for row in valid_rows) / 16)
    vectors = [
        [math.floor(256 * x) for x in vector] + [0] * (16 * width - len(vector))
        for _, vector, _ in valid_rows
    ]

    def find_nearest_centroid(
        subvector: list[int], codebook: list[list[int]]
    ) -> tuple[int, int]:
        return min(
            (sum((a - b) ** 2 for a, b in zip(subvector, centroid)), i)
            for i, centroid in enumerate(codebook)
        )

    components, assignments = [], []
    for subspace in range(16):
        subvectors = [
            vector[subspace * width : (subspace + 1) * width] for vector in vectors
        ]
        codebook = subvectors[:64]
        for _ in range(2):
            cluster_ids = [
                find_nearest_centroid(subvector, codebook)[1]
                for subvector in subvectors
            ]
            for i in set(cluster_ids):
                members = [
                    subvector
                    for subvector, cluster_id in zip(subvectors, cluster_ids)
                    if cluster_id == i
                ]
                codebook[i] = [sum(column) // len(members) for column in zip(*members)]
        components += [
            str(component) for centroid in codebook for component in centroid
        ]
        assignments.append(
            [find_nearest_centroid(subvector, codebook) for subvector in subvectors]
        )

    codes = ["".join(f"{i:02x}" for _, i in parts) for parts in zip(*assignments)]
    errors = [sum(error for error, _ in parts) for parts in zip(*assignments)]
    error_by_label = Counter()
    for row, error in zip(valid_rows, errors):
        error_by_label[row[2]] += error
    digest = hashlib.sha256(",".join(components).encode()).hexdigest()
    return [
        (row[0], code, error, error_by_label[row[2]], digest)
        for row, code, error in zip(valid_rows, codes, errors)
    ]


def random_vectors(
    count: int, dimensions: int, spread: float = 0.2
) -> list[list[float]]:
    rng = random.Random(count)
    return [[rng.gauss(0, spread) for _ in range(dimensions)] for _ in range(count)]


def test_codes_match_reference_implementation(spark, tmp_path, either_join):
    # The low variance yields few distinct subvectors, so ties and unused centroids are common.
    vectors = random_vectors(110, 32, spread=0.008)
    edge_cases = [
        None,
        [],
        [0.0] * 32,
        [-0.001] * 31,
        *([0.5] * 31 + [invalid] for invalid in (None, math.nan, math.inf, -math.inf)),
    ]
    rows = [
        (7 * i - 300, vector, i % 4 or None)
        for i, vector in enumerate([*edge_cases, *vectors, *[vectors[0]] * 50])
    ]
    data_dir = write_corpus(tmp_path, embeddings=rows[::-1])

    assert sorted(embedding_codes(spark, data_dir).collect()) == reference_codes(
        read_rows(data_dir, "embeddings")
    )


@pytest.mark.parametrize("outlier", [1e6, 3e12])
def test_codes_are_exact_with_few_vectors_and_large_outliers(spark, tmp_path, outlier):
    rows = [
        (i, vector, 1)
        for i, vector in enumerate(
            [*random_vectors(5, 16), [outlier] * 16, [-outlier] * 16]
        )
    ]
    data_dir = write_corpus(tmp_path, embeddings=rows)

    assert sorted(embedding_codes(spark, data_dir).collect()) == reference_codes(
        read_rows(data_dir, "embeddings")
    )


def test_returns_no_codes_without_valid_vectors(spark, tmp_path):
    for name, rows in {"empty": [], "unusable": [(1, None), (2, [math.nan])]}.items():
        codes = embedding_codes(spark, write_corpus(tmp_path / name, embeddings=rows))
        assert codes.collect() == [] and dict(codes.dtypes)["label_error"] == "bigint"


def test_reported_error_matches_reconstruction_error(spark, plan):
    embeddings = table(
        spark,
        "embeddings",
        [(i or None, vector) for i, vector in enumerate(random_vectors(300, 8))] * 2,
    )
    quantizer = ProductQuantizer.fit(
        with_colliding_columns(embeddings, "cell", "total"),
        parts=4,
        entries=200,
        rounds=1,
        scale=1000,
    )

    encoded = quantizer.encode(
        with_colliding_columns(embeddings, "code", "error", "count")
    )
    decoded_rows = encoded.withColumn(
        "decoded", quantizer.decoded(col("code"))
    ).collect()

    assert len(decoded_rows) == 600 and {
        (len(row.code), row["count"]) for row in decoded_rows
    } == {(4, "decoy")}
    for row in decoded_rows:
        residual = np.floor(np.array(row.embedding) * 1000) - np.floor(
            np.array(row.decoded) * 1000
        )
        assert row.error == residual @ residual
    assert np.mean([row.error for row in decoded_rows]) < 0.02 * 8 * 200**2
    assert plan(encoded).count("encoded(") == 1
    assert (
        spark.range(1).select(quantizer.decoded(lit(None).cast("binary"))).first()[0]
        is None
    )


def test_encode_handles_overflow_and_rejects_extra_dimensions(spark):
    quantizer = ProductQuantizer(np.zeros((2, 1, 1), np.int64), scale=256)

    assert quantizer.encode(table(spark, "embeddings", [(1, [3e38, 0.0])])).first()[
        -2:
    ] == (b"\0\0", None)
    with pytest.raises(Exception, match="3 components"):
        quantizer.encode(table(spark, "embeddings", [(1, [1.0] * 3)])).collect()
