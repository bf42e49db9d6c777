"""Distributed training of online learners using iterative parameter mixing.

In each epoch, every worker trains on its own partition, starting from the broadcast parameters, and
the results are averaged (McDonald, Hall and Mann, 2010). The partitioning and ordering of examples
depend only on their texts.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmood.llm.frames import ScratchDir
from reelmood.llm.words import chunk_batches
from reelmood.operators.joins import broadcast_if_small
from reelmood.workspace import cached

# Capped because the driver collects one parameter vector per worker.
MAX_WORKERS = 32

# Updates the parameters in place from chunks of ``text`` and ``label``, given the epoch index.
Learner = Callable[[np.ndarray, Iterable[pa.RecordBatch], int], None]


def text_key() -> Column:
    """Hash the text into a sort key for deterministic sampling. Duplicate texts share a key."""
    return F.xxhash64(F.coalesce(F.col("text"), F.lit(""))).alias("text_key")


def fetch_examples(
    docs: DataFrame, sample_df: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Join ``text`` onto the sampled ``(text_key, label)`` rows, deduplicate and checkpoint."""
    texts_df = docs.select(text_key(), F.make_valid_utf8("text").alias("text"))
    examples_df = texts_df.join(
        broadcast_if_small(scratch.store(sample_df)), "text_key"
    )
    return scratch.store(examples_df.dropDuplicates(["text_key", "label"]))


def train_with_parameter_mixing(
    examples_df: DataFrame,
    initial_params: np.ndarray,
    learner: Learner,
    epochs: int,
    rows_per_worker: int,
) -> np.ndarray:
    """Train on the output of :func:`fetch_examples` and return the final parameters.

    Examples are never collected to the driver. Empty input returns the initial parameters.
    """
    params = initial_params
    n_rows = examples_df.count()
    if not n_rows:
        return params
    n_workers = min(MAX_WORKERS, -(-n_rows // rows_per_worker))
    partitioned_df = examples_df.withColumn(
        "worker", F.expr(f"int(pmod(xxhash64(text_key), {n_workers}))")
    )
    partitioned_df = partitioned_df.repartitionById(
        n_workers, "worker"
    ).sortWithinPartitions("text_key", "label")
    with cached(partitioned_df.select("text", "label")) as train_df:
        for epoch in range(epochs):
            params = _run_epoch(train_df, params, learner, epoch) / n_rows
    return params


def _run_epoch(
    train_df: DataFrame, initial_params: np.ndarray, learner: Learner, epoch: int
) -> np.ndarray:
    """Run one epoch and return the sum of the workers' parameters, weighted by row count."""
    params_bc = train_df.sparkSession.sparkContext.broadcast(initial_params)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_sizes, params = [], params_bc.value.copy()

        def iter_counted_chunks() -> Iterator[pa.RecordBatch]:
            for chunk in chunk_batches(batches):
                chunk_sizes.append(len(chunk))
                yield chunk

        learner(params, iter_counted_chunks(), epoch)
        yield pa.record_batch({"weighted": [(params * sum(chunk_sizes)).tobytes()]})

    results = train_df.mapInArrow(train_partition, "weighted binary").collect()
    params_bc.destroy()
    return sum(
        np.frombuffer(row.weighted, initial_params.dtype) for row in results
    ).reshape(initial_params.shape)
