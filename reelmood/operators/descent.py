"""What one task does during training: mini-batch descent for each of its workers."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from reelmood.operators.network import (
    HIDDEN_UNITS,
    LAYER_SHAPES,
    PARAMETER_COUNT,
    Network,
    backpropagate,
    layer_views,
    compute_loss_and_correct_count,
)

ADAM_BETAS = (0.9, 0.999)
ADAM_EPSILON = 1e-7


@dataclass(frozen=True)
class TrainingSettings:
    """How a network is trained.

    ``optimizer`` is 'sgd' (with Nesterov momentum) or 'adam'. Without a ``batch_size``, all of a
    worker's rows form one batch. There is one worker per ``rows_per_worker`` examples, and all
    workers restart from their average after every ``epochs_per_sync`` epochs.
    """

    optimizer: str = "sgd"
    dropout: float = 0.3
    batch_size: int | None = 10
    epochs: int = 30
    learning_rate: float = 0.001
    momentum: float = 0.9
    seed: int = 42
    rows_per_worker: int = 1_024
    epochs_per_sync: int = 1

    def __post_init__(self):
        if self.optimizer not in ("sgd", "adam"):
            raise ValueError(f"unknown optimizer {self.optimizer!r}")
        if not 0 <= self.dropout < 1:
            raise ValueError("dropout must be at least 0 and below 1")
        if self.epochs < 1 or (self.batch_size is not None and self.batch_size < 1):
            raise ValueError("epochs and batch size must be positive")
        if self.rows_per_worker < 1 or self.epochs_per_sync < 1:
            raise ValueError("rows per worker and epochs per sync must be positive")


@dataclass(frozen=True, eq=False)
class Learner:
    """A network with its optimizer's memory, as one vector so that learners can be averaged.

    Attributes:
        state: The parameters, their velocities, their mean squared gradients and the number of
            steps taken. A leading axis stacks workers.
    """

    state: np.ndarray

    SIZE = 3 * PARAMETER_COUNT + 1

    @classmethod
    def starting_from(cls, network: Network) -> "Learner":
        """A learner that has taken no step yet."""
        return cls(np.pad(network.parameters, (0, cls.SIZE - PARAMETER_COUNT)))

    @property
    def network(self) -> Network:
        """The current network. It shares memory with this learner."""
        return Network(self.state[..., :PARAMETER_COUNT])

    def step(self, gradient: np.ndarray, settings: TrainingSettings) -> None:
        """Take one optimizer step, in place."""
        parameters = self.state[..., :PARAMETER_COUNT]
        velocity = self.state[..., PARAMETER_COUNT : 2 * PARAMETER_COUNT]
        if settings.optimizer == "sgd":
            descent = settings.learning_rate * gradient
            velocity *= settings.momentum
            velocity -= descent
            parameters += settings.momentum * velocity - descent
            return
        squares = self.state[..., 2 * PARAMETER_COUNT : -1]
        steps = self.state[..., -1:]
        first, second = ADAM_BETAS
        steps += 1
        velocity += (1 - first) * (gradient - velocity)
        squares += (1 - second) * (gradient * gradient - squares)
        rate = settings.learning_rate * np.sqrt(1 - second**steps) / (1 - first**steps)
        parameters -= rate * velocity / (np.sqrt(squares) + ADAM_EPSILON)


class Worker(NamedTuple):
    """The numbers of one worker's rows, and its source of randomness for one epoch."""

    rows: np.ndarray
    random: np.random.Generator


def run_epoch(
    learners: Learner,
    workers: Sequence[Worker],
    features: np.ndarray,
    labels: np.ndarray,
    settings: TrainingSettings,
) -> tuple[Learner, float, int]:
    """Have each worker use each of its rows once, in shuffled batches, on its own stacked learner.

    A batch is too little work for one NumPy call, so the workers step in lockstep. They do not
    affect each other. Returns their learners afterwards, and the summed loss and right answers seen
    on the way, which are measured with dropout on.
    """
    most = max(len(worker.rows) for worker in workers)
    batch_size = settings.batch_size or most
    slots, kept = _build_minibatches(
        workers, math.ceil(most / batch_size), batch_size, settings.dropout
    )
    used = slots >= 0
    row_weights = (used / np.maximum(used.sum(axis=-1, keepdims=True), 1))[..., None]
    batch_features = features[slots]
    batch_labels = labels[slots][..., None]
    last_step = used[..., 0].sum(axis=0) - 1

    running = Learner(learners.state.copy())
    finished = np.empty_like(learners.state)
    gradient = np.empty((len(workers), PARAMETER_COUNT))
    layers = layer_views(running.network.parameters)
    slopes = layer_views(gradient)
    seen = np.empty_like(batch_labels)
    for step in range(len(slots)):
        masks = kept[step] / (1 - settings.dropout)
        seen[step] = backpropagate(
            layers,
            slopes,
            batch_features[step],
            batch_labels[step],
            row_weights[step],
            masks,
        )
        running.step(gradient, settings)
        np.copyto(finished, running.state, where=(last_step == step)[:, None])
    return Learner(finished), *compute_loss_and_correct_count(
        seen[used], batch_labels[used]
    )


def _build_minibatches(
    workers: Sequence[Worker], steps: int, batch_size: int, dropout: float
) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers by step, worker and place in the batch, with -1 for an empty place.

    Also which hidden units stay on, by step, layer, worker, place and unit.
    """
    slots = np.full((len(workers), steps * batch_size), -1)
    kept = np.zeros((*slots.shape, len(LAYER_SHAPES) - 1, HIDDEN_UNITS), bool)
    for number, (rows, random) in enumerate(workers):
        slots[number, : len(rows)] = random.permutation(rows)
        draws = random.random((len(rows), *kept.shape[2:]), dtype=np.float32)
        kept[number, : len(rows)] = draws >= dropout
    kept = kept.reshape(len(workers), steps, batch_size, -1, HIDDEN_UNITS)
    return (
        slots.reshape(kept.shape[:3]).swapaxes(0, 1).copy(),
        kept.transpose(1, 3, 0, 2, 4).copy(),
    )
