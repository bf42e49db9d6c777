"""Test the network's forward and backward passes, optimizers and single-shard training epoch."""

import numpy as np
import pytest

from reelmood.operators.descent import Learner, TrainingSettings, Worker, run_epoch
from reelmood.operators.inference import probability
from reelmood.operators.network import (
    LAYER_SHAPES,
    PARAMETER_COUNT,
    Network,
    backpropagate,
    layer_views,
    compute_loss_and_correct_count,
)
from reelmood.workspace import create_small_df

FIXED_NETWORK = Network.from_layers(
    [
        {
            "weights": ((np.tensordot((7, 3), np.indices(shape), 1) + 5 * n) % 11 - 5)
            / 8,
            "bias": ((np.arange(shape[1]) + n) % 3 - 1) / 8,
        }
        for n, shape in enumerate(LAYER_SHAPES, start=1)
    ]
)


def sample(count: int):
    rng = np.random.default_rng(0)
    return rng.normal(size=(count, 4)), rng.integers(0, 2, count).astype(float)


def train_one_epoch(partitions, features, labels, settings):
    """Run one worker per partition of row indices, all with the same initial network and seed."""
    learners = Learner(
        np.tile(Learner.starting_from(FIXED_NETWORK).state, (len(partitions), 1))
    )
    workers = [
        Worker(row_indices, np.random.default_rng(9)) for row_indices in partitions
    ]
    return run_epoch(learners, workers, features, labels, settings)


def test_fixed_network_returns_expected_probabilities(spark):
    expected = {
        (0.1, 0.1, 0.1, 0.7): 0.348601,
        (0, 1, 0, 0): 0.622459,
        (0, 0, 0, 0): 0.408749,
    }
    vectors_df = create_small_df(
        spark, [(vector,) for vector in expected], "features array<double>"
    )
    for vector, actual in vectors_df.select(
        "features", probability(FIXED_NETWORK)
    ).collect():
        assert actual == pytest.approx(expected[tuple(vector)], abs=1e-6)


def test_rejects_feature_vectors_of_wrong_length(spark):
    vectors_df = create_small_df(
        spark, [([0.0] * 3,), ([0.0] * 5,)], "features array<double>"
    )
    with pytest.raises(Exception, match="must have 4 elements"):
        vectors_df.select(probability(FIXED_NETWORK)).collect()


def test_batch_probabilities_match_single_row_probabilities():
    features = sample(1003)[0]
    network = Network.initial(1)
    expected = [
        network.probabilities(features[i : i + 1])[0] for i in range(len(features))
    ]
    assert network.probabilities(features).tolist() == expected


def test_initial_weights_are_glorot_uniform_and_survive_serialization():
    network = Network.initial(42)
    assert len(network.parameters) == 369
    for weights, bias in layer_views(network.parameters):
        assert 0.8 < np.abs(weights).max() / np.sqrt(6 / sum(weights.shape)) <= 1
        assert not bias.any()
    assert np.array_equal(
        Network.from_layers(network.to_layers()).parameters, network.parameters
    )


@pytest.mark.parametrize("dropout", [False, True])
def test_gradient_matches_finite_differences(dropout):
    features, labels = sample(12)
    rng = np.random.default_rng(1)
    masks = rng.integers(0, 2, (2, 12, 16)) * 2.0 if dropout else None

    def compute_loss_and_grad(parameters):
        gradient = np.empty(PARAMETER_COUNT)
        views = layer_views(parameters), layer_views(gradient)
        probabilities = backpropagate(*views, features, labels[:, None], 1.0, masks)
        return compute_loss_and_correct_count(probabilities[:, 0], labels)[0], gradient

    params = rng.normal(scale=0.3, size=PARAMETER_COUNT)
    numerical_gradient = [
        (
            compute_loss_and_grad(params + delta)[0]
            - compute_loss_and_grad(params - delta)[0]
        )
        / 2e-6
        for delta in np.eye(PARAMETER_COUNT) * 1e-6
    ]
    assert compute_loss_and_grad(params)[1] == pytest.approx(
        numerical_gradient, abs=1e-6
    )


@pytest.mark.parametrize(
    ("optimizer", "expected"), [("sgd", [0.99905, 0.997695]), ("adam", [0.999, 0.998])]
)
def test_optimizer_steps_with_constant_gradient(optimizer, expected):
    learner = Learner.starting_from(Network(np.ones(PARAMETER_COUNT)))
    for weight in expected:
        learner.step(np.full(PARAMETER_COUNT, 0.5), TrainingSettings(optimizer))
        assert learner.network.parameters == pytest.approx(weight, abs=1e-7)


@pytest.mark.parametrize("count", [1, 37, 5_003])
def test_epoch_processes_each_row_exactly_once(count):
    features, labels = sample(count)
    no_update_settings = TrainingSettings(dropout=0, learning_rate=0)
    partitions = np.array_split(np.arange(count), min(count, 3))
    _, *metrics = train_one_epoch(partitions, features, labels, no_update_settings)
    assert metrics == pytest.approx(
        compute_loss_and_correct_count(FIXED_NETWORK.probabilities(features), labels)
    )


def test_worker_matches_sequential_gradient_descent_regardless_of_other_workers():
    features, labels = sample(99)
    settings = TrainingSettings(dropout=0)
    gradient = np.empty(PARAMETER_COUNT)
    expected = Learner.starting_from(FIXED_NETWORK)
    for batch in np.split(np.random.default_rng(9).permutation(25), [10, 20]):
        views = layer_views(expected.network.parameters), layer_views(gradient)
        backpropagate(*views, features[batch], labels[batch, None], 1 / len(batch))
        expected.step(gradient, settings)
    learners, *_ = train_one_epoch(
        np.split(np.arange(99), [25]), features, labels, settings
    )
    assert learners.state[0] == pytest.approx(expected.state, abs=1e-15)


@pytest.mark.parametrize(
    "bad", [{"optimizer": "lbfgs"}, {"dropout": 1}, {"batch_size": 0}]
)
def test_rejects_invalid_training_settings(bad):
    with pytest.raises(ValueError):
        TrainingSettings(**bad)
