"""Sentiment scores and training examples, computed directly from the input tables."""

from pyspark.sql import DataFrame, SparkSession

from reelmood.functions.vectors import score_vector
from reelmood.operators.sentiment import score_sentiment
from reelmood.sources.lexicon import read_lexicon
from reelmood.sources.reviews import TRAIN, read_labelled_reviews, read_reviews


def scored(reviews: DataFrame, data_dir: str, *extra_cols: str) -> DataFrame:
    """Return ``review_id``, ``extra_cols`` and the four scores computed with the input lexicon."""
    lexicon = read_lexicon(reviews.sparkSession, data_dir)
    return score_sentiment(reviews.select("review_id", *extra_cols, "text"), lexicon)


def load_split_vectors(
    spark: SparkSession, data_dir: str, split: str = TRAIN
) -> DataFrame:
    """Load ``review_id``, ``features`` and unvalidated ``label`` of a split's decodable reviews."""
    return _build_vectors(read_reviews(spark, data_dir, split), data_dir)


def load_labelled_vectors(
    spark: SparkSession, data_dir: str, split: str = TRAIN
) -> DataFrame:
    """Like :func:`load_split_vectors`, but only for reviews labelled 0 or 1."""
    return _build_vectors(read_labelled_reviews(spark, data_dir, split), data_dir)


def _build_vectors(reviews: DataFrame, data_dir: str) -> DataFrame:
    return scored(reviews, data_dir, "label").select(
        "review_id", score_vector(), "label"
    )
