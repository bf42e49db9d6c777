"""In-memory stage of the metric-space similarity join: Jaccard distance and Voronoi partitioning.

Each partition holds residents (its inner set) and outer rows replicated from other partitions. It
emits resident-resident and resident-outer pairs; outer-outer pairs belong to another partition.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd

from reelmood.llm.ragged import RaggedArray

NUM_PIVOTS = 8

# Block size for brute-force comparison of residents once further partitioning stops helping.
LEAF_RESIDENTS = 128

# A cell that retains more than this fraction of its parent's residents is not split again.
STALL_RATIO = 0.5

_MAX_MATRIX_CELLS = 1 << 22

# Distance tolerance, so that rounding error can add a candidate pair but never drop one.
ROUNDING_TOLERANCE = 1e-9


def compute_intersection_sizes(few: RaggedArray, many: RaggedArray) -> np.ndarray:
    """Return the pairwise intersection sizes between the sets in ``few`` and ``many``."""
    few_columns, shingles = pd.factorize(few.values)
    many_columns = pd.Index(shingles).get_indexer(many.values)
    sides = ((len(few), few.rows, few_columns), (len(many), many.rows, many_columns))
    counts = np.zeros((len(few), len(many)), np.int64)
    block_size = max(1, _MAX_MATRIX_CELLS // (len(few) + len(many)))
    for start in range(0, len(shingles), block_size):
        matrices = []
        for num_rows, rows, columns in sides:
            matrix = np.zeros(
                (num_rows, min(block_size, len(shingles) - start)), np.float32
            )
            in_block = (columns >= start) & (columns < start + block_size)
            matrix[rows[in_block], columns[in_block] - start] = 1
            matrices.append(matrix)
        counts += (matrices[0] @ matrices[1].T).astype(np.int64)
    return counts


def assign_cells(
    pivots: RaggedArray, sets: RaggedArray, is_resident: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return two pivot-by-set boolean masks: each cell's residents and its outer rows.

    If x is nearest to pivot p and y is within r of x, the triangle inequality makes p at most 2r
    further from y than y's own nearest pivot. Residents of different cells only need comparing
    once, so a resident is replicated only to cells with a lower index than its own.
    """
    intersection = compute_intersection_sizes(pivots, sets)
    distances = 1 - intersection / (pivots.sizes[:, None] + sets.sizes - intersection)
    cell = np.arange(len(pivots))[:, None]
    nearest_cell = distances.argmin(axis=0)
    in_range = (
        distances
        <= distances.min(axis=0) + 2 * float(1 - threshold) + ROUNDING_TOLERANCE
    )
    return is_resident & (cell == nearest_cell), in_range & (
        ~is_resident | (cell < nearest_cell)
    )


def find_similar_pairs(
    sets: RaggedArray,
    is_resident: np.ndarray,
    include_resident_pairs: bool,
    threshold: Fraction,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each similar pair in a partition exactly once, in batches of row index pairs.

    If ``include_resident_pairs`` is false, only resident-outer pairs are yielded.
    """
    partitions = [(np.flatnonzero(is_resident), np.flatnonzero(~is_resident), np.inf)]
    while partitions:
        residents, outer_rows, parent_size = partitions.pop()
        if LEAF_RESIDENTS < len(residents) <= STALL_RATIO * parent_size:
            members = np.concatenate([residents, outer_rows])
            resident_mask = np.arange(len(members)) < len(residents)
            pivots = sets.take(residents[:: -(-len(residents) // NUM_PIVOTS)])
            for inner_mask, outer_mask in zip(
                *assign_cells(pivots, sets.take(members), resident_mask, threshold)
            ):
                outer_mask &= include_resident_pairs | ~resident_mask
                partitions.append(
                    (members[inner_mask], members[outer_mask], len(residents))
                )
            continue
        for start in range(0, len(residents), LEAF_RESIDENTS):
            block = residents[start : start + LEAF_RESIDENTS]
            candidates = (
                np.concatenate([residents[start:], outer_rows])
                if include_resident_pairs
                else outer_rows
            )
            is_similar = _reaches(sets.take(block), sets.take(candidates), threshold)
            left, right = np.nonzero(
                np.triu(is_similar, 1) if include_resident_pairs else is_similar
            )
            yield block[left], candidates[right]


def _reaches(few: RaggedArray, many: RaggedArray, threshold: Fraction) -> np.ndarray:
    """Return whether each pair's Jaccard similarity meets the threshold, using integer arithmetic."""
    intersection = compute_intersection_sizes(few, many)
    union = few.sizes[:, None] + many.sizes - intersection
    return intersection * threshold.denominator >= union * threshold.numerator


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge edges into the union-find ``roots`` in place. A root is its component's lowest index."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
