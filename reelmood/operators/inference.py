"""Batch inference with stored networks on tables of feature vectors.

The forward pass runs on Arrow batches. As a Spark expression, its 336 multiplications generate a
method too large for the JVM to compile, which is several times slower.
"""

import math
from collections.abc import Iterator, Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmood.operators.joins import Dimension
from reelmood.operators.network import (
    Network,
    feature_matrix,
    compute_loss_and_correct_count,
)
from reelmood.workspace import collect_at_most, materialize

# At 3 KB each, this many networks can be broadcast to every task.
MAX_BROADCAST_NETWORKS = 2_000

_METRIC_SUMS_SCHEMA = "run_id string, examples bigint, loss double, hits bigint"


def probability(network: Network, features: Column | str = "features") -> Column:
    """Predict the probability of class 1 with one network. Vectors must have four elements."""

    @F.arrow_udf("double")
    def network_probability(vectors: pa.Array) -> pa.Array:
        return pa.array(network.probabilities(feature_matrix(vectors)))

    return network_probability(features)


def predict_with_selected_network(
    networks: Mapping, network_key: Column | str, features: Column | str = "features"
) -> Column:
    """Predict each row's probability with the network for its key, or null if there is none."""

    @F.arrow_udf("double")
    def chosen_network_probability(keys: pa.Array, vectors: pa.Array) -> pa.Array:
        return _score_by_network(
            keys, vectors, lambda idx: networks.get(keys[idx].as_py())
        )

    return chosen_network_probability(network_key, features)


def score_by_run(
    df: DataFrame, runs: DataFrame, max_shipped: int = MAX_BROADCAST_NETWORKS
) -> DataFrame:
    """Add ``probability`` using each row's ``run_id``. Rows with a null ``run_id`` are not scored.

    ``runs`` holds the ``layers`` of valid runs. Up to ``max_shipped`` networks are broadcast to the
    tasks to avoid shuffling ``df``; a larger registry is joined instead.
    """
    networks = _collect_networks(runs, max_shipped)
    if networks is not None:
        return df.withColumn(
            "probability", predict_with_selected_network(networks, "run_id")
        )

    @F.arrow_udf("double")
    def joined_probability(
        run_ids: pa.Array, vectors: pa.Array, layers: pa.Array
    ) -> pa.Array:
        def get_network(idx: int) -> Network | None:
            return (
                Network.from_layers(layers[idx].as_py())
                if layers[idx].is_valid
                else None
            )

        return _score_by_network(run_ids, vectors, get_network)

    layers = Dimension(runs.select("run_id", "layers"), is_small=False)
    joined_df = layers.join_to(df, ["run_id"], spread_by=df.columns)
    probability_col = joined_probability("run_id", "features", "layers").alias(
        "probability"
    )
    return joined_df.select(*df.columns, probability_col)


def evaluate_runs(
    examples: DataFrame, runs: DataFrame, max_shipped: int = MAX_BROADCAST_NETWORKS
) -> DataFrame:
    """Compute ``examples``, ``loss`` and ``accuracy`` per valid run on the same labelled vectors.

    If there are too many runs to broadcast at once, they are evaluated one hash bucket at a time.
    The result is empty if there are no examples.
    """
    networks = _collect_networks(runs, max_shipped)
    if networks is not None:
        return evaluate_networks(examples, networks)
    num_buckets = math.ceil(2 * runs.count() / max_shipped)
    results = []
    for bucket in range(num_buckets):
        run_rows = runs.filter(
            f"pmod(xxhash64(run_id), {num_buckets}) = {bucket}"
        ).collect()
        networks = {run.run_id: Network.from_layers(run.layers) for run in run_rows}
        results.append(
            materialize(evaluate_networks(examples, networks), "run_metrics")
        )
    return reduce(lambda left, right: left.union(right), results)


def evaluate_networks(
    examples: DataFrame, networks: Mapping[str, Network]
) -> DataFrame:
    """Compute loss and accuracy per ``run_id`` in a single pass, without replicating examples."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        count, sums = 0, np.zeros((len(networks), 2))
        for batch in batches:
            features = feature_matrix(batch["features"])
            labels = batch["label"].to_numpy()
            count += len(labels)
            for idx, network in enumerate(networks.values()):
                sums[idx] += compute_loss_and_correct_count(
                    network.probabilities(features), labels
                )
        if count and networks:
            columns = [
                list(networks),
                [count] * len(networks),
                sums[:, 0],
                sums[:, 1].astype(int),
            ]
            yield pa.record_batch(columns, names=["run_id", "examples", "loss", "hits"])

    partials = examples.select("features", "label").mapInArrow(
        aggregate_partition, _METRIC_SUMS_SCHEMA
    )
    return partials.groupBy("run_id").agg(
        F.expr("sum(examples) AS examples"),
        F.expr("sum(loss) / sum(examples) AS loss"),
        F.expr("sum(hits) / sum(examples) AS accuracy"),
    )


def _collect_networks(runs: DataFrame, limit: int) -> dict[str, Network] | None:
    run_rows = collect_at_most(runs.select("run_id", "layers"), limit)
    if run_rows is None:
        return None
    return {run.run_id: Network.from_layers(run.layers) for run in run_rows}


def _score_by_network(keys: pa.Array, vectors: pa.Array, get_network) -> pa.Array:
    """Score rows in one batch per distinct key. ``get_network`` maps a row index to its network."""
    codes = keys.dictionary_encode().indices.fill_null(-1).to_numpy()
    probabilities = np.zeros(len(codes))
    null_mask = np.ones(len(codes), bool)
    for code in np.unique(codes[codes >= 0]):
        indices = np.flatnonzero(codes == code)
        network = get_network(int(indices[0]))
        if network is not None:
            probabilities[indices] = network.probabilities(
                feature_matrix(vectors.take(indices))
            )
            null_mask[indices] = False
    return pa.array(probabilities, mask=null_mask)
