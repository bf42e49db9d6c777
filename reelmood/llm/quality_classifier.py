"""Logistic regression on hashed word n-grams, trained by FTRL-Proximal (McMahan et al., 2013)."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmood.llm.frames import ScratchDir
from reelmood.llm.learning import fetch_examples, text_key, train_with_parameter_mixing
from reelmood.llm.ragged import RaggedArray
from reelmood.llm.words import SpanHasher, Words, mix64, apply_text_udf, split_words

# Word shapes map lowercase letters to "a", uppercase letters to "A" and digits to "0".
_BYTE_SHAPE_TABLE = np.array(
    [
        ord(
            "a"
            if byte > 127 or c.islower()
            else "A" if c.isupper() else "0" if c.isdigit() else c
        )
        for byte, c in enumerate(map(chr, range(256)))
    ],
    np.uint64,
)


@dataclass(frozen=True)
class FtrlSettings:
    """Feature and optimiser hyperparameters. ``max_examples`` caps the training set size."""

    buckets: int = 1 << 19
    longest_ngram: int = 2
    alpha: float = 0.5
    beta: float = 0.05
    l1: float = 0.005
    l2: float = 0.01
    epochs: int = 4
    max_examples: int = 40_000
    rows_per_worker: int = 4_000


@dataclass(frozen=True)
class QualityModel:
    """Trained classifier. ``weights`` holds one weight per hash bucket, followed by the bias."""

    weights: np.ndarray
    longest_ngram: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score`` >= 0.5).

        Scores depend only on the full text, so identical texts get identical scores. Null texts
        and texts with no words are scored by the bias alone. No shuffle is required.
        """
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(self.weights)
        longest_ngram = self.longest_ngram

        def predict_proba(texts: pa.Array) -> pa.Array:
            weights = broadcast_weights.value
            margins = np.full(len(texts), weights[-1], np.float64)
            for buckets, values in features(
                split_words(texts), len(weights) - 1, longest_ngram
            ):
                margins += RaggedArray(
                    weights[buckets.values] * values.values, values.offsets
                ).sums()
            return pa.array(_sigmoid(margins))

        scored = docs.withColumn("score", apply_text_udf(predict_proba, "double"))
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new Parquet directory."""
        table = pa.table(
            {"weights": [self.weights], "longest_ngram": [self.longest_ngram]}
        )
        spark.createDataFrame(table).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by :meth:`save`."""
        row = spark.read.parquet(path).first()
        return cls(np.array(row.weights, np.float32), row.longest_ngram)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, settings: FtrlSettings = FtrlSettings()
) -> QualityModel:
    """Train a model to predict ``labels`` (``doc_id``, ``quality`` 0 or 1) from texts in ``docs``.

    Examples are deduplicated by text and label, then sampled deterministically if there are more
    than ``max_examples``. Null ids and other labels are ignored, and null texts are treated as
    empty. With no training examples, the model scores everything 0.5.
    """
    valid_labels = labels.selectExpr("doc_id", "int(quality) AS label").filter(
        "label IN (0, 1)"
    )
    labelled_keys = (
        docs.select("doc_id", text_key())
        .join(valid_labels, "doc_id")
        .drop("doc_id")
        .distinct()
    )
    sampled_keys = labelled_keys.orderBy("text_key", "label").limit(
        settings.max_examples
    )

    def train_epoch(
        state: np.ndarray, examples: Iterable[pa.RecordBatch], _: int
    ) -> None:
        for chunk in examples:
            words = split_words(chunk["text"])
            feature_groups = features(words, settings.buckets, settings.longest_ngram)
            for row, label in enumerate(chunk["label"].to_pylist()):
                buckets = np.concatenate(
                    [*(b[row] for b, _ in feature_groups), [settings.buckets]]
                )
                values = np.concatenate([*(v[row] for _, v in feature_groups), [1.0]])
                ftrl_update(state, buckets, values, label, settings)

    state = np.zeros((2, settings.buckets + 1), np.float32)
    with ScratchDir(docs.sparkSession, "quality") as scratch:
        examples = fetch_examples(docs, sampled_keys, scratch)
        state = train_with_parameter_mixing(
            examples, state, train_epoch, settings.epochs, settings.rows_per_worker
        )
    return QualityModel(ftrl_weights(*state, settings), settings.longest_ngram)


def features(
    words: Words, buckets: int, longest_ngram: int
) -> list[tuple[RaggedArray, RaggedArray]]:
    """Return each text's hash buckets and feature values for word and word-shape n-grams.

    A shape encodes the class of a word's first and last character and whether it repeats the
    previous word, which generalises to words unseen in training. Each n-gram feature group has its
    own bucket range. Values are square roots of relative frequencies, to normalise for text length.
    """
    hashes = words.hashes
    data = np.frombuffer(words.data, np.uint8)
    is_repeat = np.zeros(len(hashes.values), np.uint64)
    is_repeat[1:] = (hashes.values[1:] == hashes.values[:-1]) & (
        hashes.remaining[:-1] > 1
    )
    shapes = (
        _BYTE_SHAPE_TABLE[data[words.starts]] << 16
        | _BYTE_SHAPE_TABLE[data[words.ends - 1]] << 8
        | is_repeat
    )
    group_size = buckets // (2 * longest_ngram)
    feature_groups = []
    for hasher in (
        SpanHasher(hashes),
        SpanHasher(RaggedArray(mix64(shapes), hashes.offsets)),
    ):
        for n in range(1, longest_ngram + 1):
            ngrams = hasher.ngrams(n)
            bucket_ids = ((ngrams.values >> 32) * group_size >> 32).astype(
                np.int32
            ) + len(feature_groups) * group_size
            active_buckets, counts = RaggedArray(bucket_ids, ngrams.offsets).distinct()
            values = np.sqrt(counts / ngrams.sizes[active_buckets.rows])
            feature_groups.append(
                (active_buckets, RaggedArray(values, active_buckets.offsets))
            )
    return feature_groups


def ftrl_weights(z: np.ndarray, n: np.ndarray, settings: FtrlSettings) -> np.ndarray:
    """Compute regularised weights from the sums of adjusted (z) and squared (n) gradients."""
    thresholded = np.sign(z) * np.maximum(np.abs(z) - settings.l1, 0)
    return -thresholded / ((settings.beta + np.sqrt(n)) / settings.alpha + settings.l2)


def ftrl_update(
    state: np.ndarray,
    buckets: np.ndarray,
    values: np.ndarray,
    label: int,
    settings: FtrlSettings,
) -> None:
    """Update ``state`` (rows z and n) in place from one example. ``buckets`` must be distinct."""
    z, n = state[0][buckets], state[1][buckets]
    weights = ftrl_weights(z, n, settings)
    gradient = (_sigmoid((weights * values).sum()) - label) * values
    updated_n = n + gradient**2
    state[0][buckets] = (
        z + gradient - (np.sqrt(updated_n) - np.sqrt(n)) / settings.alpha * weights
    )
    state[1][buckets] = updated_n


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
