"""Test the logistic regression and word-ID naive Bayes baselines."""

from collections import Counter

import numpy as np
import pytest

from reelmood.errors import InsufficientDataError
from reelmood.operators.baselines import fit_logistic
from reelmood.plans.sentiment_sql import SCORED_REVIEWS
from reelmood.plans.sequences_sql import ENCODED_REVIEWS
from reelmood.plans.training import logistic_baseline, sequence_classifier
from reelmood.workspace import create_small_df
from tests.support import run_sql, tuples


def load_train_test_rows(data_dir, statement):
    rows = sorted(
        run_sql(data_dir, statement).to_pylist(), key=lambda row: row["review_id"]
    )
    train = [row for row in rows if row["split"] == "train" and row["label"] in (0, 1)]
    return train, [row for row in rows if row["split"] == "test"]


def objective_gradient(coefficients, inputs, labels):
    residuals = 1 / (1 + np.exp(-inputs @ coefficients)) - labels
    return inputs.T @ residuals / len(labels) + 0.001 * np.r_[0, coefficients[1:]]


def test_logistic_regression_matches_gradient_descent_reference(spark, awkward_dir):
    train, test = load_train_test_rows(awkward_dir, SCORED_REVIEWS)
    train_inputs, test_inputs = (
        np.array([[1, *row["features"]] for row in rows]) for rows in (train, test)
    )
    labels = np.array([row["label"] for row in train])
    coefficients = np.zeros(5)
    for _ in range(20_000):
        coefficients -= 2 * objective_gradient(coefficients, train_inputs, labels)

    predictions = tuples(logistic_baseline(spark, awkward_dir))
    assert [row[:2] for row in predictions] == [
        (row["review_id"], row["label"]) for row in test
    ]
    expected = 1 / (1 + np.exp(-test_inputs @ coefficients))
    assert [row[2] for row in predictions] == pytest.approx(expected, abs=1e-9)


def test_logistic_regression_handles_separable_imbalanced_classes(spark):
    rows = [([0.0, 1.0, 0.0, -1.0], 0)] * 999 + [([0.0, 0.0, 1.0, 1.0], 1)]
    examples = create_small_df(spark, rows, "features array<double>, label bigint")
    inputs = np.array([[1, *row[0]] for row in rows])
    labels = np.array([row[1] for row in rows])
    coefficients = np.array(fit_logistic(examples).coefficients)
    assert objective_gradient(coefficients, inputs, labels) == pytest.approx(
        0, abs=1e-12
    )
    with pytest.raises(InsufficientDataError):
        fit_logistic(examples.filter("label = 0"))


def test_sequence_classifier_matches_naive_bayes_reference(spark, sample_dir):
    train, test = load_train_test_rows(sample_dir, ENCODED_REVIEWS)
    class_counts = Counter(row["label"] for row in train)
    doc_freqs = [Counter(), Counter()]
    for row in train:
        doc_freqs[row["label"]].update(set(row["padded_sequences"]) - {0})
    vocab = doc_freqs[0].keys() | doc_freqs[1].keys()
    smoothed_totals = [counts.total() + len(vocab) for counts in doc_freqs]

    def reference_probability(word_ids):
        neg_log_prob, pos_log_prob = (
            np.log(
                [
                    class_counts[y] + 1,
                    *(
                        (doc_freqs[y][n] + 1) / smoothed_totals[y]
                        for n in vocab & set(word_ids)
                    ),
                ]
            ).sum()
            for y in (0, 1)
        )
        return 1 / (1 + np.exp(neg_log_prob - pos_log_prob))

    predictions = tuples(sequence_classifier(spark, sample_dir))
    expected = [reference_probability(row["padded_sequences"]) for row in test]
    assert [row[2] for row in predictions] == pytest.approx(expected, abs=1e-9)
    assert (
        np.mean(
            [
                label == predicted
                for _, label, _, predicted in predictions
                if label in (0, 1)
            ]
        )
        > 0.6
    )
