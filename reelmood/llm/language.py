"""Language identification using averaged subword embeddings and a softmax (Joulin et al., 2017).

Subwords are hashed n-grams of a word's UTF-8 bytes, padded with a space on each side. Training
splits each text into spans of 1, 2, 4 and more words, so the model handles both short and long
texts. A tenth of the examples is held out to calibrate the probabilities, using temperature scaling
that depends on the word count, and to select the rejection threshold.
"""

from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from itertools import product
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmood.errors import ReelmoodError
from reelmood.llm.frames import ScratchDir, with_fields
from reelmood.llm.learning import fetch_examples, text_key, train_with_parameter_mixing
from reelmood.llm.ragged import RaggedArray, sizes_to_offsets, concat_ranges
from reelmood.llm.words import (
    Words,
    chunk_batches,
    mix64,
    apply_text_udf,
    read_bytes,
    split_words,
)
from reelmood.operators.ranking import top_per_group
from reelmood.workspace import collect_at_most, create_small_df

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000

_SUBWORD_BYTES = (2, 3, 4)
_LETTER = r"\p{L}"
_LETTERS_ONLY_TABLE = bytes(
    b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256)
)


@dataclass(frozen=True)
class LanguageSettings:
    """Model and training hyperparameters. ``texts_per_language`` caps the sample size.

    The acceptance threshold is the lowest score that achieves ``precision`` on the shortest
    calibration spans, capped at ``precision`` itself.
    """

    buckets: int = 1 << 16
    dimensions: int = 16
    learning_rate: float = 1.0
    epochs: int = 4
    precision: float = 0.99
    texts_per_language: int = 1_000
    rows_per_worker: int = 600
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """Trained embeddings, softmax layer and calibration parameters.

    The logits of a text of n words are multiplied by ``sharpness * n ** growth``.
    """

    languages: list[str]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0
    min_score: float = 0.0

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, its calibrated probability ``score``, and an ``accepted`` flag.

        Uses the full text and no other column. Null texts and texts without letters get ``und``
        with score 0, as does every text if the model has no languages. Ties are broken
        alphabetically, and identical texts get identical predictions. No shuffle is required.
        """
        # The softmax layer is linear, so it can be applied before averaging.
        logit_table_bc = docs.sparkSession.sparkContext.broadcast(
            self.embeddings @ self.output
        )
        lang_codes = np.array([*self.languages, UNDETERMINED])
        sharpness = self.sharpness
        growth = self.growth
        min_score = self.min_score

        def predict_batch(texts: pa.Array) -> pa.Array:
            words = _words(texts)
            logits = _mean_logits(words, words.hashes.offsets, logit_table_bc.value)
            probs = _softmax(
                _scale_logits(logits, words.hashes.sizes, sharpness, growth)
            )
            is_scorable = np.array(
                pc.match_substring_regex(texts, _LETTER).fill_null(False)
            )
            is_scorable &= len(lang_codes) > 1
            predictions = lang_codes[np.where(is_scorable, probs.argmax(axis=1), -1)]
            scores = np.where(is_scorable, probs.max(axis=1), 0.0)
            fields = [
                pa.array(predictions, pa.string()),
                scores,
                is_scorable & (scores >= min_score),
            ]
            return pa.StructArray.from_arrays(
                fields, ["lang_pred", "score", "accepted"]
            )

        result_type = "lang_pred string, score double, accepted boolean"
        return with_fields(docs, apply_text_udf(predict_batch, result_type))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new Parquet directory."""
        record = asdict(self) | {
            "embeddings": list(self.embeddings),
            "output": list(self.output),
        }
        record["languages"] = pa.scalar(self.languages, pa.list_(pa.string()))
        spark.createDataFrame(pa.Table.from_pylist([record])).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by :meth:`save`."""
        record = spark.read.parquet(path).first().asDict()
        return cls(
            **record | {n: np.float32(record[n]) for n in ("embeddings", "output")}
        )


def train_language_model(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, on a deterministic per-language sample.

    Rows with a null language or no letters are ignored, and texts are deduplicated per language. If
    no rows remain, the model has no languages. Without calibration data, it rejects no predictions.
    """
    valid_df = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER))
    languages, sample_df = _sample_per_language(valid_df, settings.texts_per_language)

    # Stack the embeddings and the transposed softmax layer in one parameter matrix.
    shape = (settings.buckets + max(len(languages), 1), settings.dimensions)
    initial_params = np.zeros(shape, np.float32)
    initial_params[settings.buckets :] = np.random.default_rng(settings.seed).normal(
        scale=0.5, size=initial_params[settings.buckets :].shape
    )

    def train_epoch(
        params: np.ndarray, batches: Iterable[pa.RecordBatch], epoch: int
    ) -> None:
        learning_rate = settings.learning_rate * (1 - epoch / settings.epochs)
        rng = np.random.default_rng([settings.seed, epoch])
        for chunk in batches:
            _apply_sgd_updates(
                *np.split(params, [settings.buckets]), chunk, learning_rate, rng
            )

    with ScratchDir(docs.sparkSession, "language") as scratch:
        examples_df = fetch_examples(valid_df, sample_df, scratch)
        train_df = examples_df.where("place % 10 != 0")
        holdout_df = examples_df.where("place % 10 = 0")
        trained_params = train_with_parameter_mixing(
            train_df,
            initial_params,
            train_epoch,
            settings.epochs,
            settings.rows_per_worker,
        )
        embeddings = trained_params[: settings.buckets]
        output = trained_params[settings.buckets :].T
        calibration = _calibrate(holdout_df, embeddings @ output, settings.precision)
    return LanguageModel(languages, embeddings, output, *calibration)


def _sample_per_language(
    docs: DataFrame, sample_size: int
) -> tuple[list[str], DataFrame]:
    """Return the languages, and ``label``, ``text_key`` and ``place`` for each one's lowest keys.

    Keys are uniformly distributed, so each language's count gives a cutoff for pre-filtering them.
    This avoids shuffling all texts of a large language into one task.
    """
    keyed_df = docs.select("lang", text_key())
    counts_df = keyed_df.groupBy("lang").agg(F.approx_count_distinct("text_key"))
    lang_counts = collect_at_most(counts_df, MAX_LANGUAGES)
    if lang_counts is None:
        raise ReelmoodError(f"lang has more than {MAX_LANGUAGES} values")
    bounds = [
        (lang, label, 2.0**64 * ((2 * sample_size + 100) / count - 0.5))
        for label, (lang, count) in enumerate(sorted(lang_counts))
    ]
    bounds_df = create_small_df(
        docs.sparkSession, bounds, "lang string, label bigint, bound double"
    )
    candidates_df = keyed_df.join(F.broadcast(bounds_df), "lang").where(
        "text_key <= bound"
    )
    distinct_df = candidates_df.select("label", "text_key").distinct()
    return [row[0] for row in bounds], top_per_group(
        distinct_df, ["label"], "text_key", sample_size, "place"
    )


def _words(texts: pa.Array) -> Words:
    return split_words(pc.utf8_lower(texts), _LETTERS_ONLY_TABLE)


def _hash_subwords(words: Words, buckets: int) -> tuple[RaggedArray, np.ndarray]:
    """Return the subword bucket ids per distinct word, and each word's index into those rows."""
    codes, unique_hashes = pd.factorize(words.hashes.values)
    word_indices = np.empty(len(unique_hashes), np.int64)
    word_indices[codes] = np.arange(len(codes))
    starts = words.starts[word_indices, None] - 1
    ends = words.ends[word_indices, None] + 1
    widths = np.broadcast_to(_SUBWORD_BYTES, (len(unique_hashes), len(_SUBWORD_BYTES)))
    counts = np.maximum(ends - starts - widths + 1, 0)
    positions = concat_ranges(
        np.broadcast_to(starts, counts.shape).ravel(), counts.ravel()
    )
    hashes = mix64(
        read_bytes(words.data, positions, np.repeat(widths.ravel(), counts.ravel()))
    )
    bucket_ids = ((hashes >> 32) * buckets >> 32).astype(np.int32)
    return RaggedArray(bucket_ids, sizes_to_offsets(counts.sum(axis=1))), codes


def _build_spans(words: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Split all texts into spans, returning the span offsets and each span's text index.

    The first half of a text is one span. Spans of doubling length start in the middle, because the
    start and end of a text often contain boilerplate in another language.
    """
    half_sizes = words.sizes // 2
    counts = np.frexp(words.sizes - half_sizes)[1]
    span_starts = (
        np.repeat(words.offsets[:-1] + half_sizes, counts)
        + (1 << concat_ranges(0, counts))
        - 1
    )
    offsets = np.union1d(span_starts, words.offsets)
    return offsets, np.searchsorted(words.offsets, offsets[:-1], "right") - 1


def _mean_logits(
    words: Words, offsets: np.ndarray, logit_table: np.ndarray
) -> np.ndarray:
    """Average the subword logits over each span between consecutive word offsets."""
    subwords, codes = _hash_subwords(words, len(logit_table))
    counts = np.maximum(RaggedArray(subwords.sizes[codes], offsets).sums(), 1)
    logits = np.empty((len(counts), logit_table.shape[1]))
    for lang_index, column in enumerate(logit_table.T):
        word_logits = RaggedArray(column[subwords.values], subwords.offsets).sums(
            np.float64
        )
        logits[:, lang_index] = RaggedArray(word_logits[codes], offsets).sums() / counts
    return logits


def _apply_sgd_updates(
    embeddings: np.ndarray,
    output: np.ndarray,
    chunk: pa.RecordBatch,
    learning_rate: float,
    rng: np.random.Generator,
) -> None:
    """Apply one in-place SGD step on the cross-entropy loss of each span, in random order."""
    words = _words(chunk["text"])
    subwords, codes = _hash_subwords(words, len(embeddings))
    offsets, text_indices = _build_spans(words.hashes)
    word_subwords = subwords.take(codes)
    spans = RaggedArray(word_subwords.values, word_subwords.offsets[offsets])
    buckets, counts = spans.distinct()
    weights = RaggedArray(
        (counts / spans.sizes[buckets.rows]).astype(np.float32), buckets.offsets
    )
    labels = chunk["label"].to_numpy()[text_indices]
    for span in rng.permutation(len(spans)).tolist():
        span_embeddings = embeddings.take(buckets[span], axis=0)
        hidden = weights[span] @ span_embeddings
        error = _softmax(output @ hidden)
        error[labels[span]] -= 1
        embeddings[buckets[span]] = span_embeddings - np.outer(
            weights[span], learning_rate * error @ output
        )
        output -= np.outer(learning_rate * error, hidden)


def _calibrate(
    holdout_df: DataFrame, logit_table: np.ndarray, precision: float
) -> tuple[float, ...]:
    """Return the sharpness and growth that minimize span log loss, and the acceptance threshold."""
    logit_table_bc = holdout_df.sparkSession.sparkContext.broadcast(logit_table)

    def compute_span_logits(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            words = _words(chunk["text"])
            offsets, text_indices = _build_spans(words.hashes)
            logits = pa.array(list(_mean_logits(words, offsets, logit_table_bc.value)))
            columns = [chunk["label"].take(text_indices), np.diff(offsets), logits]
            yield pa.record_batch(columns, ["label", "n_words", "logits"])

    spans = holdout_df.mapInArrow(
        compute_span_logits, "label long, n_words long, logits array<double>"
    ).toArrow()
    if not len(spans):
        return 1.0, 0.0, 0.0
    labels = spans["label"].to_numpy()
    word_counts = spans["n_words"].to_numpy()
    logits = RaggedArray.from_arrow(spans["logits"]).values.reshape(len(spans), -1)

    def log_loss(scaling: tuple[float, float]) -> float:
        probs = _softmax(_scale_logits(logits, word_counts, *scaling))[
            np.arange(len(labels)), labels
        ]
        return round(float(-np.log(np.maximum(probs, 1e-6)).mean()), 9)

    grid = product(
        (2 ** (step / 4) for step in range(-12, 9)), (0.0, 0.125, 0.25, 0.375, 0.5)
    )
    scaling = min(grid, key=log_loss)
    probs = _softmax(_scale_logits(logits, word_counts, *scaling))
    # Long spans are nearly always classified correctly and would mask errors on short ones.
    is_shortest = word_counts == word_counts.min()
    is_correct = probs.argmax(axis=1) == labels
    threshold = find_score_threshold(
        probs.max(axis=1)[is_shortest], is_correct[is_shortest], precision
    )
    return *scaling, min(threshold, precision)


def find_score_threshold(
    scores: np.ndarray, is_correct: np.ndarray, precision: float
) -> float:
    """Return the lowest score threshold that achieves ``precision``, or infinity if none does."""
    negated_scores, score_ranks = np.unique(-scores, return_inverse=True)
    cumulative_precision = np.cumsum(np.bincount(score_ranks, is_correct)) / np.cumsum(
        np.bincount(score_ranks)
    )
    return float(
        min(-negated_scores[cumulative_precision >= precision], default=np.inf)
    )


def _scale_logits(
    logits: np.ndarray, word_counts: np.ndarray, sharpness: float, growth: float
) -> np.ndarray:
    return logits * sharpness * word_counts[:, None] ** growth


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)
