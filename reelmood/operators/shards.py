"""Labelled examples cached in bounded, deterministic shards for iterative jobs.

Each example is assigned to a worker by a hash of its key, so the assignment depends only on the
data and settings. A shard is the set of workers processed by one task. How workers are grouped into
shards does not affect results.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmood.operators.descent import TrainingSettings
from reelmood.operators.network import feature_matrix
from reelmood.workspace import cached

MAX_SHARD_ROWS = 262_144

# Maximum number of partial results merged at one node of the tree aggregation.
FAN_IN = 64

_PARTIAL_SCHEMA = "part int, amounts array<double>"


class Shard(NamedTuple):
    """The examples processed by one task, sorted by worker and key."""

    number: int
    features: np.ndarray
    labels: np.ndarray
    folds: np.ndarray
    workers: np.ndarray


@dataclass(frozen=True)
class ShardedExamples:
    """Cached examples with one shard per partition. Created by :func:`sharded`."""

    rows: DataFrame
    count: int
    shards: int
    rows_per_worker: int

    def total(
        self, map_func: Callable[[Shard], np.ndarray], fan_in: int = FAN_IN
    ) -> np.ndarray:
        """Apply ``map_func`` to every shard and return the flattened sum of its results.

        Uses tree aggregation in shard order: no step merges more than ``fan_in`` vectors, and the
        result is bitwise reproducible regardless of task scheduling or retries.
        """

        def map_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            batches = list(batches)
            if batches:
                batch = pa.concat_batches(batches)
                shard = Shard(
                    number=batch["shard"][0].as_py(),
                    features=feature_matrix(batch["features"]),
                    labels=batch["label"].to_numpy(),
                    folds=batch["fold"].to_numpy(),
                    workers=batch["worker"].to_numpy(),
                )
                yield _build_partial_batch(shard.number, map_func(shard))

        def merge_partials(group: pa.Table) -> pa.Table:
            return pa.table(
                _build_partial_batch(
                    group["part"][0].as_py() // fan_in, _ordered_sum(group)
                )
            )

        partials_df = self.rows.mapInArrow(map_shard, _PARTIAL_SCHEMA)
        num_partials = self.shards
        while num_partials > fan_in:
            grouped = partials_df.groupBy(F.expr(f"part DIV {fan_in}"))
            partials_df = grouped.applyInArrow(merge_partials, _PARTIAL_SCHEMA)
            num_partials = math.ceil(num_partials / fan_in)
        return _ordered_sum(partials_df.toArrow())


def shard_count(num_rows: int, workers: int, cores: int) -> int:
    """Return the number of shards: one per core, or more to bound shard size, up to ``workers``."""
    return min(workers, max(cores, math.ceil(num_rows / MAX_SHARD_ROWS)))


@contextmanager
def sharded(
    examples: DataFrame,
    *key: str,
    settings: TrainingSettings = TrainingSettings(),
    shards: int | None = None,
) -> Iterator[ShardedExamples]:
    """Hash-partition examples into balanced shards by their unique ``key``, and cache them.

    ``examples`` has ``features``, a ``label`` of 0 or 1 and optionally a ``fold``. It is read twice
    here, and again if an executor is lost, so it should be materialized.
    """
    num_rows = examples.count()
    workers = max(1, math.ceil(num_rows / settings.rows_per_worker))
    cores = examples.sparkSession.sparkContext.defaultParallelism
    shards = shards or shard_count(num_rows, workers, cores)
    validated_label = (
        "IF(label IN (0, 1), label, raise_error('every label must be 0 or 1'))"
    )
    sharded_df = (
        examples.selectExpr(
            "*", f"pmod(xxhash64({', '.join(key)}), {workers}) AS worker"
        )
        .selectExpr("*", f"INT(worker % {shards}) AS shard")
        .repartitionById(shards, "shard")
        .sortWithinPartitions("worker", *key)
        .selectExpr(
            "shard",
            "worker",
            "features",
            f"CAST({validated_label} AS DOUBLE) AS label",
            "fold" if "fold" in examples.columns else "0 AS fold",
        )
    )
    with cached(sharded_df):
        yield ShardedExamples(sharded_df, num_rows, shards, settings.rows_per_worker)


def _build_partial_batch(part_id: int, values: np.ndarray) -> pa.RecordBatch:
    flat_values = np.ravel(values).astype(float)
    return pa.record_batch(
        {"part": pa.array([part_id], pa.int32()), "amounts": [flat_values]}
    )


def _ordered_sum(partials: pa.Table) -> np.ndarray:
    values = partials.sort_by("part")["amounts"].combine_chunks().flatten().to_numpy()
    return values.reshape(len(partials), -1).sum(axis=0)
