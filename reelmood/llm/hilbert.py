"""Hilbert curve sort keys that cluster texts with similar words."""

import numpy as np

from reelmood.llm.ragged import RaggedArray

MAX_DIMENSIONS = 8


def project(word_hashes: RaggedArray, dimensions: int) -> np.ndarray:
    """Return a random projection of each text's hashed word counts, as a unit or zero vector.

    The bytes of a word's hash serve as its column of the projection matrix.
    """
    columns = word_hashes.values.view(np.int8).reshape(-1, MAX_DIMENSIONS)[
        :, :dimensions
    ]
    vectors = (
        RaggedArray(columns, word_hashes.offsets).sums(np.int64)
        + word_hashes.sizes[:, None] / 2
    )
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of integers below ``2 ** bits`` (Skilling, 2004)."""
    axes = list(points.astype(np.int64).T)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = (axis >> level) & 1 == 1
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask

    # The interleaved bits are the Gray code of the index.
    index = np.zeros(len(points), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | ((axis >> level) ^ index) & 1
    return index


def curve_keys(word_hashes: RaggedArray, dimensions: int) -> np.ndarray:
    """Return the Hilbert index of each text's projection, on the finest grid that fits 62 bits."""
    bits = min(62 // dimensions, 32)
    points = np.rint((project(word_hashes, dimensions) + 1) / 2 * ((1 << bits) - 1))
    return hilbert_index(points, bits)
