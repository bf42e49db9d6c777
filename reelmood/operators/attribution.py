"""Feature attribution for network predictions using exact Shapley values."""

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmood.errors import InsufficientDataError
from reelmood.functions.vectors import FEATURE_NAMES, FEATURE_WIDTH
from reelmood.operators.network import Network, feature_matrix

_RESULT_COLUMNS = [
    "probability",
    "base_probability",
    *(f"{name}_effect" for name in FEATURE_NAMES),
]


def mean_vector(vectors: DataFrame) -> np.ndarray:
    """Return the element-wise mean of ``features``. Requires at least one row."""
    means = vectors.select(
        *(F.avg(F.col("features")[i]) for i in range(FEATURE_WIDTH))
    ).first()
    if means[0] is None:
        raise InsufficientDataError("there are no vectors to take a baseline from")
    return np.array(means)


def explain_predictions(
    vectors: DataFrame, network: Network, baseline: np.ndarray
) -> DataFrame:
    """Replace ``features`` with ``probability``, ``base_probability`` and four effect columns.

    A feature's effect is its Shapley value: the change in probability when it switches from the
    baseline value to the row's, averaged over all feature orderings. The effects sum to the
    difference between the two probabilities. All 16 coalitions are scored inside the UDF, which
    avoids exploding rows.
    """

    def explain(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = _shapley_values(feature_matrix(batch), network, baseline)
            yield pa.StructArray.from_arrays(columns, _RESULT_COLUMNS)

    explanation = F.arrow_udf(
        explain, ", ".join(f"{name} double" for name in _RESULT_COLUMNS)
    )("features")
    return vectors.withColumn("features", explanation).selectExpr(
        "* EXCEPT (features)", "features.*"
    )


def _shapley_values(
    features: np.ndarray, network: Network, baseline: np.ndarray
) -> list[np.ndarray]:
    """Return the prediction, baseline prediction and Shapley values. Coalitions are bitmasks."""
    feature_bits = 1 << np.arange(FEATURE_WIDTH)
    coalitions = range(1 << FEATURE_WIDTH)
    outputs = [
        network.probabilities(np.where(mask & feature_bits, features, baseline))
        for mask in coalitions
    ]
    effects = [
        sum(
            (outputs[mask | bit] - outputs[mask])
            / comb(FEATURE_WIDTH - 1, mask.bit_count())
            for mask in coalitions
            if not mask & bit
        )
        / FEATURE_WIDTH
        for bit in feature_bits
    ]
    return [outputs[-1], outputs[0], *effects]
