"""Deduplication by key, key validation and surrogate key generation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmood.errors import KeyViolationError


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to ``order_by``, with nulls sorting lowest.

    Uses an aggregate rather than a window: each task emits one candidate per key, so a hot key
    adds no more shuffle data than any other.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("latest")
    return (
        df.groupBy(*key_cols)
        .agg(latest)
        .select(*key_cols, "latest.*")
        .select(df.columns)
    )


def require_unique_keys(df: DataFrame, key_cols: Sequence[str]) -> int:
    """Return the row count, raising :class:`KeyViolationError` on null or duplicate keys."""
    has_null = " OR ".join(f"{name} IS NULL" for name in key_cols)
    key_counts = df.groupBy(*key_cols).agg(F.expr("count(*) AS key_rows"))
    num_keys, nulls, dups = key_counts.selectExpr(
        "count(*)", f"count_if({has_null})", "count_if(key_rows > 1)"
    ).first()
    if nulls or dups:
        raise KeyViolationError(
            f"{', '.join(key_cols)} has {nulls} null and {dups} repeated values"
        )
    return num_keys


def require_consistent_duplicates(
    df: DataFrame, key: str, value_cols: Sequence[str]
) -> None:
    """Raise :class:`KeyViolationError` on null keys or duplicates that differ in ``value_cols``.

    Only the keys and a hash of each row are shuffled.
    """
    row_hash = F.xxhash64(*value_cols, *(F.isnull(name) for name in value_cols))
    grouped = df.select(key, row_hash.alias("version")).groupBy(key)
    flagged_df = grouped.agg(F.expr("min(version) < max(version) AS differs"))
    nulls, conflicts = flagged_df.select(
        F.count_if(F.isnull(key)), F.count_if("differs")
    ).first()
    if nulls or conflicts:
        raise KeyViolationError(
            f"{key} has {nulls} null values and {conflicts} with conflicting rows"
        )


def with_surrogate_key(df: DataFrame, name: str = "row_id") -> DataFrame:
    """Prepend a unique, non-negative, non-consecutive ID column, without a shuffle.

    The IDs depend on how the input is partitioned: write the result before relying on them.
    """
    return df.select(F.monotonically_increasing_id().alias(name), "*")


def first_by_key(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Return one row for each of the ``limit`` lowest keys, assuming duplicates are identical.

    The cutoff is computed from the keys alone, so only the selected rows are shuffled in full.
    """
    lowest_keys = df.select(key).distinct().orderBy(key).limit(limit)
    return df.filter(F.col(key) <= lowest_keys.agg(F.max(key)).scalar()).dropDuplicates(
        [key]
    )
