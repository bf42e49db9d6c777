"""Seeded, exact-size dataset splits that avoid sorting or shuffling the full dataset.

A seeded hash of the key defines a pseudo-random row order. Two small aggregations find the hash
values at the split boundaries, and each row is assigned by comparing its hash with those constants.
The hash is collision-free on 64-bit keys, so there are no ties at a boundary.

Both functions read ``rows`` twice, so pass a materialized table with one row per key.
"""

import math
from collections.abc import Callable, Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmood.errors import InsufficientDataError

SEED = 42
FOLDS = 5
HOLDOUT_SHARE = Fraction(1, 5)

# Hashes are counted in 2 ** 16 equal-width buckets; only buckets containing a boundary are sorted.
_BAND_BITS = 16


def assign_fold(
    rows: DataFrame, key: str, folds: int = FOLDS, seed: int = SEED
) -> Column:
    """Return each row's 1-based fold. Sizes differ by at most one, with larger folds first."""

    def get_boundary_ranks(num_rows: int) -> list[int]:
        if num_rows < folds:
            raise InsufficientDataError(f"{num_rows} rows cannot fill {folds} folds")
        fold_size, remainder = divmod(num_rows, folds)
        return [fold * fold_size + min(fold, remainder) for fold in range(1, folds)]

    if folds < 2:
        raise ValueError("there must be at least two folds")
    return _assign_split(rows, key, seed, get_boundary_ranks)


def is_held_out(
    rows: DataFrame, key: str, fraction: Fraction = HOLDOUT_SHARE, seed: int = SEED
) -> Column:
    """Return a column that is true for exactly ``ceil(fraction * n)`` of the ``n`` rows."""
    if not 0 < fraction < 1:
        raise ValueError("the held-out share must lie strictly between 0 and 1")
    return (
        _assign_split(
            rows,
            key,
            seed,
            lambda num_rows: [math.ceil(fraction * num_rows)] if num_rows else [],
        )
        == 1
    )


def _assign_split(
    rows: DataFrame,
    key: str,
    seed: int,
    get_boundary_ranks: Callable[[int], Sequence[int]],
) -> Column:
    """Return each row's 1-based split index.

    ``get_boundary_ranks`` maps the row count to the rank of the last row before each boundary.
    """
    hash_expr = f"xxhash64({seed}L, {key})"
    bucketed_df = rows.selectExpr(f"{hash_expr} AS position").selectExpr(
        "position", f"shiftright(position, {64 - _BAND_BITS}) AS band"
    )
    histogram = bucketed_df.groupBy("band").count().toArrow().sort_by("band")
    buckets = histogram["band"].to_numpy()
    offsets = np.concatenate([[0], np.cumsum(histogram["count"].to_numpy())])

    ranks = get_boundary_ranks(int(offsets[-1]))
    if not ranks:
        return F.lit(1)
    bucket_indices = np.searchsorted(offsets, ranks) - 1
    bucket_ranks = [
        (buckets[i], rank - offsets[i])
        for i, rank in zip(bucket_indices, ranks, strict=True)
    ]
    boundaries = (
        bucketed_df.filter(
            " OR ".join(f"band = {bucket}" for bucket, _ in bucket_ranks)
        )
        .selectExpr(
            "*", "row_number() OVER (PARTITION BY band ORDER BY position) AS place"
        )
        .filter(
            " OR ".join(
                f"(band = {bucket} AND place = {rank})" for bucket, rank in bucket_ranks
            )
        )
        .collect()
    )
    return F.expr(
        " + ".join(
            [
                "1",
                *(
                    f"INT({hash_expr} > {boundary.position}L)"
                    for boundary in boundaries
                ),
            ]
        )
    )
