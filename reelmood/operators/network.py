"""The dense 4-16-16-1 classifier: parameters, and forward and backward passes on one batch."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmood.functions.outcomes import DECISION_THRESHOLD, PROBABILITY_CLIP
from reelmood.functions.vectors import FEATURE_WIDTH, sql_finite_vector

HIDDEN_UNITS = 16
LAYER_SHAPES = tuple(pairwise((FEATURE_WIDTH, HIDDEN_UNITS, HIDDEN_UNITS, 1)))
PARAMETER_COUNT = sum((inputs + 1) * units for inputs, units in LAYER_SHAPES)


@dataclass(frozen=True, eq=False)
class Network:
    """A feed-forward network with two ReLU layers and a sigmoid output.

    Attributes:
        parameters: Flat array of each layer's weights in row-major order, followed by its biases.
    """

    parameters: np.ndarray

    @classmethod
    def initial(cls, seed: int) -> "Network":
        """Create a network with Glorot-uniform weights and zero biases."""
        rng = np.random.default_rng(seed)
        parameters = np.zeros(PARAMETER_COUNT)
        for weights, _ in layer_views(parameters):
            limit = np.sqrt(6 / sum(weights.shape))
            weights[:] = rng.uniform(-limit, limit, weights.shape)
        return cls(parameters)

    @classmethod
    def from_layers(cls, layers: Sequence) -> "Network":
        """Deserialize a network from a run's ``layers`` column, which must be valid."""
        arrays = [
            np.ravel(layer[field]) for layer in layers for field in ("weights", "bias")
        ]
        return cls(np.concatenate(arrays))

    def to_layers(self) -> list[dict]:
        """Serialize the network for a run's ``layers`` column."""
        views = layer_views(self.parameters)
        return [
            {"weights": weights.tolist(), "bias": bias[0].tolist()}
            for weights, bias in views
        ]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1 for each row of a matrix, with dropout disabled.

        ``einsum`` sums every row in the same order, which a BLAS product does not guarantee, so
        identical vectors get identical probabilities regardless of their position in a batch.
        """
        activations = features
        with np.errstate(over="ignore", invalid="ignore"):
            for weights, bias in layer_views(self.parameters):
                logits = np.einsum("ri,iu->ru", activations, weights) + bias
                activations = np.maximum(logits, 0)
            return sigmoid(logits[:, 0])


def has_valid_layers(layers: str = "layers") -> Column:
    """Check that stored layers match this network's shapes and contain only finite values."""
    checks = [f"size({layers}) = {len(LAYER_SHAPES)}"]
    for idx, (inputs, units) in enumerate(LAYER_SHAPES):
        layer = f"get({layers}, {idx})"
        checks += [
            f"size({layer}.weights) = {inputs}",
            f"forall({layer}.weights, line -> {sql_finite_vector('line', units)})",
            sql_finite_vector(f"{layer}.bias", units),
        ]
    return F.expr(f"coalesce({' AND '.join(checks)}, false)")


def feature_matrix(features: pa.Array) -> np.ndarray:
    """Convert an Arrow column of feature vectors to a matrix with one row per vector."""
    if (
        features.null_count
        or (features.value_lengths().to_numpy() != FEATURE_WIDTH).any()
    ):
        raise ValueError(f"every feature vector must have {FEATURE_WIDTH} elements")
    return features.flatten().to_numpy(zero_copy_only=False).reshape(-1, FEATURE_WIDTH)


def layer_views(parameters: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return views of each layer's weights and bias row. Leading axes index stacked networks."""
    batch_shape = parameters.shape[:-1]
    views = []
    start = 0
    for inputs, units in LAYER_SHAPES:
        end = start + (inputs + 1) * units
        block = parameters[..., start:end].reshape(*batch_shape, inputs + 1, units)
        views.append((block[..., :inputs, :], block[..., inputs:, :]))
        start = end
    return views


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def compute_loss_and_correct_count(
    probabilities: np.ndarray, labels: np.ndarray
) -> tuple[float, int]:
    """Return the summed cross-entropy of clipped probabilities and the correct prediction count."""
    clipped = np.clip(probabilities, PROBABILITY_CLIP, 1 - PROBABILITY_CLIP)
    loss = -np.log(np.where(labels == 1, clipped, 1 - clipped)).sum()
    return float(loss), int(((probabilities > DECISION_THRESHOLD) == labels).sum())


def backpropagate(
    layers, gradients, features, labels, sample_weights, masks=None
) -> np.ndarray:
    """Write the gradient of a batch's weighted cross-entropy into ``gradients``.

    ``layers`` and ``gradients`` come from :func:`layer_views`; ``labels`` and ``sample_weights``
    are column vectors. ``masks`` holds the dropout mask of each hidden layer. Returns the
    probabilities as a column vector.
    """
    activations, derivatives = [features], []
    for idx, (weights, bias) in enumerate(layers[:-1]):
        logits = activations[-1] @ weights + bias
        derivatives.append(logits > 0 if masks is None else (logits > 0) * masks[idx])
        activations.append(logits * derivatives[-1])
    weights, bias = layers[-1]
    probabilities = sigmoid(activations[-1] @ weights + bias)

    delta = (probabilities - labels) * sample_weights
    for idx in reversed(range(len(layers))):
        np.matmul(activations[idx].swapaxes(-1, -2), delta, out=gradients[idx][0])
        np.add.reduce(delta, axis=-2, keepdims=True, out=gradients[idx][1])
        if idx:
            delta = (delta @ layers[idx][0].swapaxes(-1, -2)) * derivatives[idx - 1]
    return probabilities
