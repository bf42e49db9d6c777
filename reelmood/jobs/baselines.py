"""Fitting, saving and applying the two baseline classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmood.functions.outcomes import is_binary_label
from reelmood.functions.vectors import FEATURE_NAMES
from reelmood.operators.baselines import (
    LogisticModel,
    WordBayesModel,
    fit_logistic,
    fit_word_bayes,
)
from reelmood.operators.sequences import Encoder
from reelmood.sources.tables import StoredTable
from reelmood.workspace import cached, materialize, create_small_df

_COEFFICIENT_SCHEMA = ", ".join(
    f"{name} double" for name in ("intercept", *FEATURE_NAMES)
)


def train_logistic(examples: DataFrame, location: str) -> None:
    """Fit a logistic regression on ``features`` and ``label`` and save its five coefficients."""
    spark = examples.sparkSession
    model = fit_logistic(materialize(examples.select("features", "label"), "examples"))
    coefficients = create_small_df(spark, [model.coefficients], _COEFFICIENT_SCHEMA)
    StoredTable(spark, location).replace(coefficients)


def apply_logistic(vectors: DataFrame, location: str) -> DataFrame:
    """Score with the saved logistic regression, replacing ``features`` with ``probability``."""
    model = LogisticModel(
        tuple(StoredTable(vectors.sparkSession, location).read().first())
    )
    return vectors.withColumn("probability", model.probability()).drop("features")


def train_sequence_model(reviews: DataFrame, location: str) -> None:
    """Fit a vocabulary on all ``reviews`` and a classifier on labelled reviews' padded token ids.

    Both are saved in a single table, one row per word, so they are replaced atomically.
    """
    spark = reviews.sparkSession
    with cached(reviews.select("review_id", "label", "text")) as texts:
        encoder = Encoder.fit(texts)
        model = fit_word_bayes(encoder.encode_padded(texts.filter(is_binary_label())))
    vocabulary = encoder.vocabulary.withColumn(
        "evidence", model.evidence_table()[F.col("token_id")]
    )
    StoredTable(spark, location).replace(vocabulary, prior=model.prior)


def apply_sequence_model(reviews: DataFrame, location: str) -> DataFrame:
    """Score with the saved sequence classifier, replacing ``text`` with ``probability``."""
    table = StoredTable(reviews.sparkSession, location)
    vocabulary = table.read()
    token_weights = (
        vocabulary.select("token_id", "evidence").toArrow().sort_by("token_id")
    )
    model = WordBayesModel(
        table.note("prior"), (0.0, *token_weights["evidence"].to_pylist())
    )
    encoded = Encoder(vocabulary).encode_padded(reviews).drop("text", "was_truncated")
    return encoded.withColumn("probability", model.probability()).drop(
        "padded_sequences"
    )
