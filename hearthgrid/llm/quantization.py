"""Product quantization (Jégou, Douze and Schmid, 2011): encode a vector of any length as one byte per subvector.

Components are scaled to integers, so each dimension has low cardinality. For each batch, a task dictionary-encodes
every dimension and builds a lookup table of squared differences between its distinct values and the centroids.
Computing a subvector's distance to all centroids then takes a gather and an add per dimension, with no multiplication.

Each training iteration is one scan that shuffles only per-task partial sums for each centroid. All arithmetic uses
integers, so the result does not depend on partitioning or task retries.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrow_udf,
    asc_nulls_last,
    lit,
    lower,
    size,
    struct,
    try_sum,
)

from hearthgrid.functions.logic import all_of
from hearthgrid.llm.tables import read_table
from hearthgrid.operators.joins import with_group_totals

# The largest double that fits in a bigint. Scaled components are clipped to this magnitude.
MAX_COMPONENT = np.nextafter(2.0**63, 0)


def has_valid_embedding() -> Column:
    """Check that `embedding` is non-null and all its components are finite. A null component gives null, not true."""
    return all_of(
        ~array_contains("embedding", lit(value).cast("float"))
        for value in (math.nan, math.inf, -math.inf)
    )


def _to_integer_matrix(vectors: pa.Array, dimensions: int, scale: float) -> np.ndarray:
    """Return a matrix with one zero-padded row of scaled and floored components per vector."""
    lengths = vectors.value_lengths().to_numpy()
    if lengths.max(initial=0) > dimensions:
        raise ValueError(
            f"a vector has {lengths.max()} components, but the codebooks only {dimensions}"
        )
    scaled = np.floor(vectors.flatten().to_numpy().astype(np.float64) * scale)
    matrix = np.zeros((len(vectors), dimensions), np.int64)
    matrix[np.arange(dimensions) < lengths[:, None]] = scaled.clip(
        -MAX_COMPONENT, MAX_COMPONENT
    )
    return matrix


def _overflow_safe_dtype(matrix: np.ndarray, codebooks: np.ndarray) -> type:
    """Return int64, or object (arbitrary-precision integers) if a squared distance could overflow."""
    max_difference = int(np.abs(matrix).max()) + int(np.abs(codebooks).max())
    return np.int64 if max_difference**2 * matrix.shape[1] < 2**63 else object


def find_nearest_centroids(
    matrix: np.ndarray, codebooks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's nearest centroid per subvector (lowest index on ties) and its total squared distance."""
    (parts, entries, subvector_dim), dtype = codebooks.shape, _overflow_safe_dtype(
        matrix, codebooks
    )
    nearest = np.empty((len(matrix), parts), np.uint8)
    errors = np.zeros(len(matrix), dtype)
    for part, codebook in enumerate(codebooks.astype(dtype)):
        distances = np.zeros((len(matrix), entries), dtype)
        for dim in range(subvector_dim):
            dictionary, codes = np.unique(
                matrix[:, part * subvector_dim + dim], return_inverse=True
            )
            distances += ((dictionary.astype(dtype)[:, None] - codebook[:, dim]) ** 2)[
                codes
            ]
        nearest[:, part] = distances.argmin(axis=1)
        errors += distances[np.arange(len(matrix)), nearest[:, part]]
    return nearest, errors


@dataclass(frozen=True, eq=False)
class ProductQuantizer:
    """Integer `codebooks` indexed by subvector, centroid and dimension, for components multiplied by `scale`."""

    codebooks: np.ndarray
    scale: float

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        parts: int = 16,
        entries: int = 64,
        rounds: int = 2,
        scale: float = 256,
    ) -> Self:
        """Fit codebooks with k-means over all rows, initialized from the `embedding`s with the lowest `vec_id`s.

        Null vectors and those with a null or non-finite component are excluded. The rest are zero-padded to the
        maximum length, rounded up to a multiple of `parts`. Rows are not deduplicated; ties on id are broken by
        vector, and null ids sort last. With fewer vectors than `entries`, each vector seeds one centroid.
        """
        if not 0 < entries <= 256:
            raise ValueError(
                "a code has one byte per part, so a codebook has 1 to 256 entries"
            )
        valid_df = df.filter(has_valid_embedding()).select("vec_id", "embedding")
        subvector_dim = max(
            math.ceil((valid_df.agg(F.max(size("embedding"))).first()[0] or 0) / parts),
            1,
        )
        seed_rows = (
            valid_df.orderBy(asc_nulls_last("vec_id"), "embedding")
            .limit(entries)
            .collect()
        )
        seeds = _to_integer_matrix(
            pa.array([row.embedding for row in seed_rows], pa.list_(pa.float64())),
            parts * subvector_dim,
            scale,
        )

        quantizer = cls(
            seeds.reshape(len(seed_rows), parts, subvector_dim).swapaxes(0, 1), scale
        )
        for _ in range(rounds if seed_rows else 0):
            quantizer = quantizer._refined(valid_df.select("embedding"))
        return quantizer

    @property
    def digest(self) -> str:
        """SHA-256 of the codebooks as comma-separated decimals. Decoding requires codebooks with a matching digest."""
        return hashlib.sha256(
            ",".join(map(str, self.codebooks.ravel().tolist())).encode()
        ).hexdigest()

    def encode(self, df: DataFrame) -> DataFrame:
        """Return rows with a valid `embedding`, adding its `code` (one byte per subvector) and squared `error`.

        Existing columns with those names are overwritten, and all others pass through. The error is in scaled units,
        and is null if it overflows a bigint. A vector with more dimensions than the codebooks raises an error.
        """

        @arrow_udf("struct<code: binary, error: bigint>")
        def encode_batch(vectors: pa.Array) -> pa.Array:
            nearest, errors = find_nearest_centroids(
                self._integers(vectors), self.codebooks
            )
            codes = pa.Array.from_buffers(
                pa.binary(nearest.shape[1]), len(nearest), [None, pa.py_buffer(nearest)]
            )
            overflow_mask = errors > np.iinfo(np.int64).max
            errors = pa.array(
                np.where(overflow_mask, 0, errors).astype(np.int64), mask=overflow_mask
            )
            return pa.StructArray.from_arrays(
                [codes.cast(pa.binary()), errors], ["code", "error"]
            )

        result = encode_batch("embedding")
        return df.filter(has_valid_embedding()).withColumns(
            {"code": result["code"], "error": result["error"]}
        )

    def decoded(self, code: Column) -> Column:
        """Reconstruct a vector from its code, using the midpoint of each component's quantization interval."""
        parts, _, subvector_dim = self.codebooks.shape

        @arrow_udf("array<double>")
        def decode_batch(codes: pa.Array) -> pa.Array:
            indexes = np.frombuffer(
                b"".join(codes.fill_null(bytes(parts)).to_pylist()), np.uint8
            ).reshape(-1, parts)
            components = (
                self.codebooks[np.arange(parts), indexes].ravel() + 0.5
            ) / self.scale
            offsets = pa.array(
                np.arange(len(codes) + 1) * parts * subvector_dim, pa.int32()
            )
            return pa.ListArray.from_arrays(offsets, components, mask=codes.is_null())

        return decode_batch(code)

    def _integers(self, vectors: pa.Array) -> np.ndarray:
        parts, _, subvector_dim = self.codebooks.shape
        return _to_integer_matrix(vectors, parts * subvector_dim, self.scale)

    def _refined(self, vectors: DataFrame) -> Self:
        """Update each centroid to the floored mean of its assigned subvectors. Empty clusters are left unchanged."""
        parts, entries, subvector_dim = self.codebooks.shape

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros((parts * entries, subvector_dim), object)
            counts = np.zeros(parts * entries, np.int64)
            for batch in filter(len, batches):
                matrix = self._integers(batch["embedding"])
                centroid_ids = (
                    find_nearest_centroids(matrix, self.codebooks)[0]
                    + np.arange(parts) * entries
                ).ravel()
                sums = np.zeros(
                    totals.shape, _overflow_safe_dtype(matrix, self.codebooks)
                )
                np.add.at(
                    sums,
                    centroid_ids,
                    matrix.reshape(-1, subvector_dim).astype(sums.dtype),
                )
                totals = totals + sums.astype(object)
                counts = counts + np.bincount(centroid_ids, minlength=len(counts))
            decimal_totals = pa.array(totals.ravel().tolist(), pa.decimal128(38))
            yield pa.record_batch(
                {
                    "cell": np.arange(totals.size),
                    "total": decimal_totals,
                    "count": counts.repeat(subvector_dim),
                }
            )

        partial_sums = vectors.mapInArrow(
            sum_partition, "cell bigint, total decimal(38), count bigint"
        ).filter("count > 0")
        updated_codebooks = self.codebooks.flatten()
        for cell, total, count in (
            partial_sums.groupBy("cell").sum("total", "count").collect()
        ):
            updated_codebooks[cell] = int(total) // count
        return replace(self, codebooks=updated_codebooks.reshape(self.codebooks.shape))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid embedding's 16-byte hex code, its error, its label's total error, and the codebook digest."""
    embeddings = read_table(spark, data_dir, "embeddings")
    quantizer = ProductQuantizer.fit(embeddings)
    # Wrap the label in a struct to make the join key null-safe.
    encoded = quantizer.encode(embeddings).select(
        "vec_id", "code", "error", struct("label").alias("group")
    )
    with_totals = with_group_totals(
        encoded, ["group"], try_sum("error").alias("label_error")
    )
    digest = lit(quantizer.digest).alias("codebooks_sha256")
    return with_totals.select(
        "vec_id", lower(F.hex("code")).alias("code"), "error", "label_error", digest
    )
