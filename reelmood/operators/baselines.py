"""Logistic regression and naive Bayes baselines for the network, fitted with Spark aggregates."""

import json
import math
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmood.errors import InsufficientDataError, ReelmoodError
from reelmood.functions.literals import sql_double
from reelmood.functions.vectors import FEATURE_WIDTH
from reelmood.operators.vocabulary import PADDING_ID, VOCABULARY_SIZE

# L2 regularization strength: scales the sum of squared weights added to the mean logistic loss.
RIDGE_PENALTY = 0.0005

_INPUTS = ("1D", *(f"features[{position}]" for position in range(FEATURE_WIDTH)))
_INPUT_PAIRS = tuple(combinations_with_replacement(range(len(_INPUTS)), 2))


@dataclass(frozen=True)
class LogisticModel:
    """Logistic regression on the four sentiment scores. The first coefficient is the intercept."""

    coefficients: tuple[float, ...]

    def log_odds(self) -> Column:
        """Return the log-odds of class 1 for the ``features`` column."""
        terms = zip(self.coefficients, _INPUTS, strict=True)
        return F.expr(
            " + ".join(f"{sql_double(weight)} * {value}" for weight, value in terms)
        )

    def probability(self) -> Column:
        """Return the probability of class 1 for the ``features`` column."""
        return _logistic(self.log_odds())


@dataclass(frozen=True)
class WordBayesModel:
    """Naive Bayes classifier on the distinct word ids in a sequence.

    Attributes:
        prior: The prior log-odds of class 1.
        evidence: Log-likelihood ratios, indexed by word id. Zero for the padding id.
    """

    prior: float
    evidence: tuple[float, ...]

    def evidence_table(self) -> Column:
        """Return the log-likelihood ratios as a constant array, indexed by word id."""
        return F.from_json(F.lit(json.dumps(self.evidence)), "array<double>")

    def probability(self, sequence_col: str = "padded_sequences") -> Column:
        """Return the probability of class 1 for a column of word ids."""
        log_ratios = self.evidence_table()
        word_ids = F.array_distinct(sequence_col)
        return _logistic(
            F.aggregate(
                word_ids,
                F.lit(self.prior),
                lambda acc, word_id: acc + log_ratios[word_id],
            )
        )


def fit_logistic(
    examples: DataFrame,
    penalty: float = RIDGE_PENALTY,
    tolerance: float = 1e-6,
    max_iter: int = 100,
) -> LogisticModel:
    """Fit L2-regularized logistic regression to ``features`` and ``label`` by Newton's method.

    With five coefficients, one aggregate yields the full Hessian, and convergence takes about six
    passes where a first-order solver takes dozens. The input should be materialized or cached.
    """
    ridge = 2 * penalty * np.array([0.0] + [1.0] * FEATURE_WIDTH)
    coefficients = np.zeros(len(_INPUTS))
    step = np.zeros(len(_INPUTS))
    best_loss = math.inf
    for _ in range(max_iter):
        candidate = coefficients - step
        loss, gradient, hessian = _compute_loss_and_derivatives(examples, candidate)
        loss += ridge @ candidate**2 / 2
        if loss > best_loss + 1e-12:
            step /= 2
            continue
        coefficients, best_loss = candidate, loss
        step = np.linalg.solve(hessian + np.diag(ridge), gradient + ridge * candidate)
        if np.abs(step).max() < tolerance:
            return LogisticModel(tuple((coefficients - step).tolist()))
    raise ReelmoodError(f"the logistic model did not converge in {max_iter} passes")


def fit_word_bayes(
    examples: DataFrame,
    sequence_col: str = "padded_sequences",
    vocab_size: int = VOCABULARY_SIZE,
) -> WordBayesModel:
    """Fit naive Bayes in one pass from per-label document frequencies of ids below ``vocab_size``."""
    # Add the padding id to every sequence so that its count equals the class size.
    explode_expr = (
        f"explode(array_union({sequence_col}, array({PADDING_ID}))) AS token_id"
    )
    doc_freqs = (
        examples.selectExpr("label", explode_expr)
        .groupBy("label", "token_id")
        .count()
        .toArrow()
    )
    counts = np.zeros((2, vocab_size))
    counts[doc_freqs["label"].to_numpy(), doc_freqs["token_id"].to_numpy()] = doc_freqs[
        "count"
    ].to_numpy()
    negatives, positives = counts[:, PADDING_ID]
    if not negatives + positives:
        raise InsufficientDataError("there are no labelled sequences to learn from")

    is_observed = counts.any(axis=0) & (np.arange(vocab_size) != PADDING_ID)
    smoothed = counts[:, is_observed] + 1
    likelihoods = smoothed / smoothed.sum(axis=1, keepdims=True)
    log_ratios = np.zeros(vocab_size)
    log_ratios[is_observed] = np.log(likelihoods[1] / likelihoods[0])
    return WordBayesModel(
        math.log((positives + 1) / (negatives + 1)), tuple(log_ratios.tolist())
    )


def _logistic(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _compute_loss_and_derivatives(
    examples: DataFrame, coefficients: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the mean cross-entropy loss, gradient and Hessian at ``coefficients``."""
    scored = examples.withColumn("z", LogisticModel(tuple(coefficients)).log_odds())
    gradient_sql = ", ".join(f"avg((p - label) * {value})" for value in _INPUTS)
    hessian_sql = ", ".join(
        f"avg(p * (1 - p) * {_INPUTS[i]} * {_INPUTS[j]})" for i, j in _INPUT_PAIRS
    )
    stats = (
        scored.withColumn("p", _logistic(F.col("z")))
        .selectExpr(
            "min(label) = 0 AND max(label) = 1 AS has_both_labels",
            "avg(greatest(z, 0D) + log1p(exp(-abs(z))) - label * z) AS loss",
            f"array({gradient_sql}) AS gradient",
            f"array({hessian_sql}) AS curvature",
        )
        .first()
    )
    if not stats.has_both_labels:
        raise InsufficientDataError(
            "a logistic model needs examples labelled 0 and 1, and no others"
        )
    hessian = np.zeros((len(_INPUTS), len(_INPUTS)))
    for (i, j), value in zip(_INPUT_PAIRS, stats.curvature, strict=True):
        hessian[i, j] = hessian[j, i] = value
    return stats.loss, np.array(stats.gradient), hessian
