"""Sentiment by film. Map-side partial aggregation keeps popular films from causing skew."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmood.functions.dates import utc_date

# Compound scores have four decimals. Summing them as integers makes the mean order-independent.
SCORE_SCALE = 10_000
SCALED_COMPOUND = f"CAST(rint(sentiment_compound * {SCORE_SCALE}) AS BIGINT)"


def aggregate_film_sentiment(classified_df: DataFrame) -> DataFrame:
    """Compute mean score, predicted and labelled positive shares, and best/worst review per film.

    ``classified_df`` has one row per review, with its scores, ``label`` and ``predicted_class``.
    """
    return classified_df.groupBy("film_id").agg(
        F.expr("count(*) AS review_count"),
        F.expr(f"sum({SCALED_COMPOUND}) / count(*) / {SCORE_SCALE} AS mean_compound"),
        F.expr("avg(predicted_class) AS predicted_positive_share"),
        F.expr("avg(label) FILTER (WHERE label IN (0, 1)) AS labelled_positive_share"),
        F.expr(
            f"min(struct(-{SCALED_COMPOUND}, review_id)).review_id AS best_review_id"
        ),
        F.expr(
            f"min(struct({SCALED_COMPOUND}, review_id)).review_id AS worst_review_id"
        ),
    )


def film_trend(scored_df: DataFrame, days: int = 7) -> DataFrame:
    """Compute each film's daily mean score and its trailing mean over ``days`` calendar days."""
    daily_df = scored_df.groupBy(
        "film_id", utc_date("posted_at").alias("posted_date")
    ).agg(
        F.expr("count(*) AS review_count"), F.expr(f"sum({SCALED_COMPOUND}) AS points")
    )
    window = f"OVER (PARTITION BY film_id ORDER BY unix_date(posted_date) RANGE {days - 1} PRECEDING)"
    rolling_count = f"sum(review_count) {window}"
    return daily_df.selectExpr(
        "* EXCEPT (points)",
        f"points / review_count / {SCORE_SCALE} AS mean_compound",
        f"{rolling_count} AS review_count_{days}d",
        f"sum(points) {window} / {rolling_count} / {SCORE_SCALE} AS mean_compound_{days}d",
    )
