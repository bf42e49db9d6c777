"""Scratch space on the cluster's shared storage, and helpers for reusing DataFrames."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmood.errors import ReelmoodError


def get_shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session without that setting gets a temporary folder instead.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise ReelmoodError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelmood-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared root."""
    return f"{get_shared_root(spark)}/reelmood/{prefix}_{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to shared scratch space and read them back.

    Unlike a cache, the copy survives executor loss, so non-deterministic values are never
    recomputed.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, prefix)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block, then restore them."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block, letting AQE size the partitions."""
    aqe_settings = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}
    with session_settings(rows.sparkSession, aqe_settings):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def collect_at_most(rows: DataFrame, limit: int) -> list[Row] | None:
    """Collect ``rows`` to the driver, or return None if there are more than ``limit``."""
    collected = rows.take(limit + 1)
    return collected if len(collected) <= limit else None


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local tuples, using Arrow to avoid a Python stage."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, schema=to_arrow_schema(struct))
    return spark.createDataFrame(table, struct).coalesce(1)
