"""Queries for tokenization, vocabulary fitting and sequence encoding."""

from pyspark.sql import DataFrame, SparkSession

from reelmood.functions.text import words
from reelmood.operators import drift, sequences
from reelmood.operators.sequences import Encoder
from reelmood.operators.vocabulary import (
    count_words,
    estimate_distinct_words,
    estimate_vocabulary,
    fit_vocabulary,
)
from reelmood.sources.inputs import read_input
from reelmood.sources.reviews import TRAIN, read_reviews
from reelmood.workspace import materialize


def tokenize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each review into an ordered array of lowercase words."""
    tokenized = read_reviews(spark, data_dir).select(
        "review_id", words("text").alias("words")
    )
    return tokenized.selectExpr("*", "size(words) AS word_count")


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's frequency, review count and first occurrence in the training split."""
    counts = count_words(read_reviews(spark, data_dir, TRAIN))
    return counts.withColumnsRenamed(
        {"text_count": "review_count", "first_key": "first_review_id"}
    )


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a vocabulary of up to 10,000 token ids on the training split."""
    return fit_vocabulary(read_reviews(spark, data_dir, TRAIN))


def approx_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an approximate vocabulary on the training split, using bounded memory per task."""
    return estimate_vocabulary(read_reviews(spark, data_dir, TRAIN))


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct word count for each split and for the whole corpus."""
    return estimate_distinct_words(read_reviews(spark, data_dir), "split")


def encode_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each review as a full-length token id sequence using the training vocabulary."""
    reviews, encoder = _reviews_and_encoder(spark, data_dir)
    return encoder.encode(reviews).select("review_id", "token_ids")


def padded_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each review as token ids, truncated or padded on the right to length 120."""
    reviews, encoder = _reviews_and_encoder(spark, data_dir)
    return encoder.encode_padded(reviews).select(
        "review_id", "padded_sequences", "was_truncated"
    )


def sequence_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report out-of-vocabulary, truncation and padding statistics for each split."""
    reviews, encoder = _reviews_and_encoder(spark, data_dir)
    return sequences.sequence_coverage(encoder.encode(reviews), "split")


def vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's new word count and word distribution divergence from the first month."""
    return drift.vocabulary_drift(read_reviews(spark, data_dir), "posted_at")


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the documents corpus to its labels table and encode it as padded token ids."""
    labels = read_input(spark, data_dir, "labels").selectExpr(
        "doc_id", "BIGINT(toxic) AS label"
    )
    # The labels table scales with the documents, so use a sort-merge join on the unique key.
    documents = read_input(spark, data_dir, "documents").select("doc_id", "text")
    labelled_docs = materialize(
        documents.join(labels.hint("merge"), "doc_id"), "labelled_documents"
    )
    padded = Encoder.fit(labelled_docs, "doc_id").encode_padded(labelled_docs, "doc_id")
    return padded.select("doc_id", "label", "padded_sequences")


def _reviews_and_encoder(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Encoder]:
    """Return the deduplicated reviews and an encoder fitted on the training split.

    The reviews are materialized so that fitting and encoding share one shuffle of the texts.
    """
    deduplicated = read_reviews(spark, data_dir).select("review_id", "split", "text")
    reviews = materialize(deduplicated, "distinct_reviews")
    return reviews, Encoder.fit(reviews.filter(reviews["split"] == TRAIN))
