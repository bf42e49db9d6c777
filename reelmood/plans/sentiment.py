"""Lexicon-based sentiment queries at the token and review level."""

from pyspark.sql import DataFrame, SparkSession

from reelmood.functions import text
from reelmood.jobs.datasets import scored
from reelmood.operators import profiles
from reelmood.operators.sentiment import context_valences, token_valences
from reelmood.sources.inputs import read_input
from reelmood.sources.lexicon import parse_valences, read_lexicon, read_valences
from reelmood.sources.reviews import read_labelled_reviews, read_reviews


def scan_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the lexicon file into one valence per word."""
    return parse_valences(read_input(spark, data_dir, "lexicon_lines"))


def sentiment_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize reviews, preserving case, and flag those where only some tokens are all caps."""
    tokens = text.sentiment_tokens("text").alias("tokens")
    tokenized = read_reviews(spark, data_dir).select("review_id", tokens)
    return tokenized.withColumn("mixed_caps", text.has_mixed_caps("tokens"))


def context_valence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lexicon match's valence, adjusted for capitalization, boosters and negation."""
    return context_valences(
        read_reviews(spark, data_dir), read_lexicon(spark, data_dir)
    )


def token_valence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token's final valence, to explain a review's scores."""
    return token_valences(read_reviews(spark, data_dir), read_lexicon(spark, data_dir))


def sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the negative, neutral, positive and compound scores for each review."""
    return scored(read_reviews(spark, data_dir), data_dir)


def lexicon_word_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each lexicon word's usage in the training reviews and its agreement with labels."""
    labelled_reviews = read_labelled_reviews(spark, data_dir)
    return profiles.lexicon_usage(labelled_reviews, read_valences(spark, data_dir))


def lexicon_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the out-of-lexicon words that best separate positive from negative reviews."""
    labelled_reviews = read_labelled_reviews(spark, data_dir)
    return profiles.lexicon_gaps(labelled_reviews, read_valences(spark, data_dir))
