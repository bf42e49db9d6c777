"""Distributed training using local SGD with model averaging (Stich, ICLR 2019).

Averaging is single-level regardless of dataset size. Each worker runs mini-batch gradient descent
on its own rows, starting from the shared state. The model after an epoch is the mean of the worker
models, weighted by row count, and by default all workers start the next epoch from that mean. With
one worker this is equivalent to sequential training. Tasks return only parameters and metric sums,
and any number of models can share the same passes over the data.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import numpy as np

from reelmood.errors import InsufficientDataError
from reelmood.operators.descent import Learner, TrainingSettings, Worker, run_epoch
from reelmood.operators.network import (
    PARAMETER_COUNT,
    Network,
    backpropagate,
    layer_views,
    compute_loss_and_correct_count,
)
from reelmood.operators.shards import Shard, ShardedExamples


class Trial(NamedTuple):
    """A model to train on rows outside the ``held_out`` fold, from scratch or from ``start``."""

    settings: TrainingSettings
    held_out: int | None = None
    start: Learner | None = None


class Metrics(NamedTuple):
    """Row count, mean cross-entropy loss and accuracy."""

    rows: int
    loss: float
    accuracy: float


@dataclass
class TrainingResult:
    """A trial's training history: the network and running metrics for each epoch."""

    trial: Trial
    learner: Learner
    networks: list[Network] = field(default_factory=list)
    history: list[Metrics] = field(default_factory=list)

    @property
    def network(self) -> Network:
        """The final network."""
        return self.learner.network


def train(examples: ShardedExamples, trials: Sequence[Trial]) -> list[TrainingResult]:
    """Train all ``trials`` together, running one Spark job per worker synchronization."""
    epochs_per_sync = trials[0].settings.epochs_per_sync
    sync_configs = {
        (t.settings.rows_per_worker, t.settings.epochs_per_sync) for t in trials
    }
    if sync_configs != {(examples.rows_per_worker, epochs_per_sync)}:
        raise ValueError(
            "trials that share their examples must share workers and sync interval"
        )
    if not examples.count:
        raise InsufficientDataError("there are no labelled examples to train on")
    results = [
        TrainingResult(
            trial,
            trial.start or Learner.starting_from(Network.initial(trial.settings.seed)),
        )
        for trial in trials
    ]
    completed_epochs = 0
    while active := [
        result for result in results if result.trial.settings.epochs > completed_epochs
    ]:
        end_epoch = min(
            completed_epochs + epochs_per_sync,
            *(result.trial.settings.epochs for result in active),
        )
        _run_epochs(examples, active, range(completed_epochs + 1, end_epoch + 1))
        completed_epochs = end_epoch
    return results


def train_folds_sequentially(
    examples: ShardedExamples,
    settings: TrainingSettings,
    batch_sizes: Sequence[int],
    warm_start: bool,
) -> list[TrainingResult]:
    """Hold out each fold in turn and train on the rest, using that fold's batch size.

    With ``warm_start``, each fold resumes from the previous fold's model and momentum, so later
    folds validate on rows already seen in training. Otherwise, each fold trains from scratch.
    """
    trials = [
        Trial(replace(settings, batch_size=batch_size), held_out=fold)
        for fold, batch_size in enumerate(batch_sizes, start=1)
    ]
    if not warm_start:
        return train(examples, trials)
    results: list[TrainingResult] = []
    for trial in trials:
        results += train(
            examples, [trial._replace(start=results[-1].learner if results else None)]
        )
    return results


def validate(
    examples: ShardedExamples, network_folds: Sequence[tuple[Network, int]]
) -> list[Metrics]:
    """Evaluate each network on its paired fold, all in a single pass."""

    def evaluate_shard(shard: Shard) -> np.ndarray:
        sums = []
        for network, fold in network_folds:
            fold_mask = shard.folds == fold
            probabilities = network.probabilities(shard.features[fold_mask])
            sums.append(
                (
                    fold_mask.sum(),
                    *compute_loss_and_correct_count(
                        probabilities, shard.labels[fold_mask]
                    ),
                )
            )
        return np.array(sums)

    return [
        _mean_metrics(*sums)
        for sums in examples.total(evaluate_shard).reshape(len(network_folds), 3)
    ]


def full_gradient(
    examples: ShardedExamples, network: Network
) -> tuple[Metrics, np.ndarray]:
    """Compute metrics and the exact gradient of the mean loss over all examples in one pass."""

    def compute_shard_gradient(shard: Shard) -> np.ndarray:
        gradient = np.empty(PARAMETER_COUNT)
        labels = shard.labels[:, None]
        layers = layer_views(network.parameters)
        layer_gradients = layer_views(gradient)
        probabilities = backpropagate(
            layers, layer_gradients, shard.features, labels, 1.0
        )
        return np.concatenate(
            [
                [len(labels), *compute_loss_and_correct_count(probabilities, labels)],
                gradient,
            ]
        )

    sums = examples.total(compute_shard_gradient)
    return _mean_metrics(*sums[:3]), sums[3:] / sums[0]


def _run_epochs(
    examples: ShardedExamples, results: Sequence[TrainingResult], epochs: range
) -> None:
    """Run ``epochs`` for every trial on every shard, and update ``results`` with the averages."""
    trial_states = [
        (result.trial.settings, result.trial.held_out, result.learner)
        for result in results
    ]
    # One shard's partial aggregate for one trial. Models are scaled by their worker's row count, so
    # weighted means can be computed from the summed partials.
    partial_dtype = np.dtype(
        [
            ("rows", float),
            ("state", float, (Learner.SIZE,)),
            ("parameters", float, (len(epochs), PARAMETER_COUNT)),
            ("outcomes", float, (len(epochs), 2)),
        ]
    )

    def train_shard(shard: Shard) -> np.ndarray:
        partials = np.zeros(len(trial_states), partial_dtype)
        for partial, (settings, held_out, learner) in zip(
            partials, trial_states, strict=True
        ):
            train_indices = np.flatnonzero(shard.folds != held_out)
            if not len(train_indices):
                continue
            worker_ids, row_counts = np.unique(
                shard.workers[train_indices], return_counts=True
            )
            indices_by_worker = np.split(train_indices, np.cumsum(row_counts)[:-1])
            learners = Learner(np.tile(learner.state, (len(worker_ids), 1)))
            for epoch_index, epoch in enumerate(epochs):
                seeds = (
                    [settings.seed, held_out or 0, epoch, worker_id]
                    for worker_id in worker_ids
                )
                workers = list(
                    map(Worker, indices_by_worker, map(np.random.default_rng, seeds))
                )
                learners, *metric_sums = run_epoch(
                    learners, workers, shard.features, shard.labels, settings
                )
                partial["parameters"][epoch_index] = (
                    row_counts @ learners.network.parameters
                )
                partial["outcomes"][epoch_index] = metric_sums
            partial["rows"], partial["state"] = (
                len(train_indices),
                row_counts @ learners.state,
            )
        return partials.view(float)

    for result, totals in zip(
        results, examples.total(train_shard).view(partial_dtype), strict=True
    ):
        result.history += [
            _mean_metrics(totals["rows"], *sums) for sums in totals["outcomes"]
        ]
        result.networks += [
            Network(sums / totals["rows"]) for sums in totals["parameters"]
        ]
        result.learner = Learner(totals["state"] / totals["rows"])


def _mean_metrics(num_rows: float, total_loss: float, num_correct: float) -> Metrics:
    if not num_rows:
        raise InsufficientDataError("one side of the split has no examples")
    return Metrics(
        int(num_rows), float(total_loss / num_rows), float(num_correct / num_rows)
    )
