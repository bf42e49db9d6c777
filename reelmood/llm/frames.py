"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable
from itertools import count
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmood.sources.files import resolve_hadoop_path
from reelmood.workspace import materialize, new_scratch_path, session_settings

BROADCAST_BYTES = 32 << 20

# Per-row overhead in a hash table, excluding variable-length values.
_ROW_BYTES = 64

# Shuffle files are no longer needed once a step's result is on shared storage.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class ScratchDir:
    """Temporary directory on shared storage for one operator's checkpoints, deleted on exit.

    Checkpoints survive executor loss and truncate the lineage of downstream steps.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._purpose = purpose
        self._folder = new_scratch_path(spark, f"{purpose}_steps")
        self._numbers = count()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        fs, path = resolve_hadoop_path(self._spark, self._folder)
        fs.delete(path, True)

    def store(self, rows: DataFrame) -> DataFrame:
        """Checkpoint ``rows`` to Parquet. The result is valid until the ``with`` block exits."""
        path = f"{self._folder}/{next(self._numbers)}"
        with session_settings(self._spark, _SHUFFLE_CLEANUP_CONF):
            rows.write.parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def result(self, rows: DataFrame) -> DataFrame:
        """Materialize a DataFrame that must outlive the ``with`` block."""
        with session_settings(self._spark, _SHUFFLE_CLEANUP_CONF):
            return materialize(rows, self._purpose)


def is_broadcastable(df: DataFrame, row_bytes: Column) -> bool:
    """Return whether a materialized DataFrame's estimated size is within the broadcast limit."""
    total_bytes = df.select(
        F.sum(F.coalesce(row_bytes, F.lit(0)) + _ROW_BYTES)
    ).first()[0]
    return (total_bytes or 0) <= BROADCAST_BYTES


def broadcast_if_light(df: DataFrame, row_bytes: Column) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it is within the broadcast limit.

    A larger DataFrame is returned unchanged and uses a shuffle join, with the same result.
    """
    return F.broadcast(df) if is_broadcastable(df, row_bytes) else df


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a lowercase column name that does not collide with any column of ``rows``."""
    existing_names = {name.lower() for name in rows.columns}
    return next(
        name for n in count() if (name := base_name + "_" * n) not in existing_names
    )


def with_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing any with the same names.

    Wrapping it in ``explode`` makes Spark evaluate the struct once, even with a downstream filter.
    """
    temp_name = unique_column_name(rows, "fields")
    nested_df = rows.select("*", F.explode(F.array(struct_col)).alias(temp_name))
    field_names = nested_df.schema[temp_name].dataType.names
    return nested_df.drop(*field_names).select("*", f"{temp_name}.*").drop(temp_name)


def lookup(rows: DataFrame, key: Column, table: DataFrame, name: str) -> DataFrame:
    """Left join ``table`` on ``key`` and add its ``value`` as column ``name`` (null if unmatched).

    ``table`` must have one row per ``key``. Its columns are aliased to avoid name collisions.
    """
    join_key = unique_column_name(rows, f"{name}_key")
    lookup_df = table.select(F.col("key").alias(join_key), F.col("value").alias(name))
    return rows.join(lookup_df, key == F.col(join_key), "left").drop(join_key)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if the body uses it inside a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def text_digest(text: Column | str = "text") -> Column:
    """Return the first 16 bytes of the text's SHA-256 hash, or null if the text is null."""
    return F.substring(F.unhex(F.sha2(text, 256)), 1, 16)
