"""A locality-preserving sort key that tends to cluster documents with similar tokens.

Token counts are feature-hashed into a fixed-length vector, then randomly projected to a few dimensions. The key is
that point's Hilbert curve index. It does not depend on other documents, so keys are comparable across runs.
"""

from collections.abc import Sequence

import numpy as np

# A prime modulus distributes regular patterns of token ids evenly across buckets.
NUM_FEATURES = 2039
DIMENSIONS, BITS = 6, 10


def project_to_unit_cube(documents: Sequence[np.ndarray], seed: int) -> np.ndarray:
    """Project each non-empty array of token ids to a point in the unit cube."""
    # RandomState produces the same stream across NumPy versions.
    projection = np.random.RandomState(seed).standard_normal((NUM_FEATURES, DIMENSIONS))
    projection -= projection.mean(axis=0)
    # Square roots of relative frequencies form a unit vector and keep frequent tokens from dominating.
    vectors = (
        np.sqrt(np.bincount(ids % NUM_FEATURES, minlength=NUM_FEATURES) / len(ids))
        for ids in documents
    )
    projected = np.array([vector @ projection for vector in vectors]).reshape(
        -1, DIMENSIONS
    )
    return 0.5 + 0.5 * np.tanh(projected)


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert curve index of each row of coordinates in [0, 2 ** bits) (Skilling, 2004)."""
    axes = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level) & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_mask
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)

    # Interleaving the axes' bits gives the Gray code of the index.
    indices = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            indices = indices << 1 | (indices ^ axis >> level) & 1
    return indices


def hilbert_keys(documents: Sequence[np.ndarray], seed: int = 0) -> np.ndarray:
    cells = (project_to_unit_cube(documents, seed) * (1 << BITS)).astype(np.int64)
    return hilbert_index(cells.clip(max=(1 << BITS) - 1), BITS)
