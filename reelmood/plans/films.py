"""Queries that aggregate review sentiment by film."""

from pyspark.sql import DataFrame, SparkSession

from reelmood.jobs.datasets import scored
from reelmood.jobs.scoring import classify_scores
from reelmood.operators.films import film_trend, aggregate_film_sentiment
from reelmood.sources.registry import Registry
from reelmood.sources.reviews import distinct_reviews, read_raw_reviews


def film_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's mean score, predicted positive rate, and best and worst reviews."""
    reviews = distinct_reviews(
        read_raw_reviews(spark, data_dir).filter("film_id IS NOT NULL")
    )
    model = Registry.read(spark, data_dir).load()
    return aggregate_film_sentiment(
        classify_scores(scored(reviews, data_dir, "film_id", "label"), model)
    )


def film_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each film's daily mean score and trailing seven-day mean."""
    dated_reviews = read_raw_reviews(spark, data_dir).filter(
        "film_id IS NOT NULL AND posted_at IS NOT NULL"
    )
    return film_trend(
        scored(distinct_reviews(dated_reviews), data_dir, "film_id", "posted_at")
    )
