"""Streaming jobs for reviews: uploads, edits, classification and running totals per film."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelmood.jobs.features import FeatureTable
from reelmood.jobs.ingest import Corpus
from reelmood.jobs.scoring import classify_scores, serve_as_of
from reelmood.operators.films import SCALED_COMPOUND, SCORE_SCALE
from reelmood.operators.sentiment import score_sentiment
from reelmood.sources.lexicon import Lexicon
from reelmood.sources.registry import MODEL_NAME, Registry
from reelmood.sources.reviews import decode_valid_rows, get_undecodable_rows
from reelmood.sources.tables import StoredTable, AggregateTable
from reelmood.sources.traffic import to_prediction_log
from reelmood.streaming.runner import (
    AVAILABLE_NOW,
    StreamConfig,
    deduplicate_stream,
    start_stream,
)
from reelmood.workspace import cached


class UploadStream:
    """Incrementally loads uploaded lines into the corpus table."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        self.corpus = Corpus(spark, location)

    def start(
        self, lines: DataFrame, config: StreamConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Load each micro-batch like the batch job. Line ids resolve conflicts, so no state is needed."""
        return start_stream(
            lines, lambda batch_df, _: self.corpus.load(batch_df), self.location, config
        )

    def read(self) -> DataFrame:
        """Return the current corpus."""
        return self.corpus.reviews.read()


class EditStream:
    """Applies review updates and deletes to an existing feature table."""

    def __init__(self, features: FeatureTable, lexicon: Lexicon):
        self.features = features
        self.lexicon = lexicon

    def start(
        self, edits: DataFrame, config: StreamConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Merge each batch. The table records each review's latest edit, so no state is needed."""

        def merge_batch(batch_df: DataFrame, _: int) -> None:
            self.features.apply_edits(batch_df, self.lexicon)

        return start_stream(edits, merge_batch, self.features.location, config)

    def read(self) -> DataFrame:
        """Return the current feature table."""
        return self.features.read()


class ReviewScoreStream:
    """Scores and classifies each incoming review exactly once, with the Production model.

    ``registry`` is called for every batch, so a promotion or rollback needs no restart. The
    ``predictions`` table can be passed to the monitors as a prediction log.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        lexicon: Lexicon,
        registry: Callable[[], Registry],
        model_name: str = MODEL_NAME,
    ):
        self.location = location
        self.lexicon = lexicon
        self.registry = registry
        self.model_name = model_name
        self.predictions = StoredTable(spark, f"{location}/predictions")
        self.quarantine = StoredTable(spark, f"{location}/quarantine")

    def start(
        self, reviews: DataFrame, config: StreamConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Append predictions for new reviews, and quarantine reviews that cannot be decoded."""
        deduped_df = deduplicate_stream(
            reviews.select("review_id", "text", "received_at"), "review_id"
        )
        return start_stream(deduped_df, self._append, self.location, config)

    def read(self) -> DataFrame:
        """Return the predictions written so far."""
        return self.predictions.read()

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.quarantine.append_batch(
                get_undecodable_rows(batch_df.drop("received_at")), batch_id
            )
            self.predictions.append_batch(
                self.answer(decode_valid_rows(batch_df)), batch_id
            )

    def answer(self, reviews: DataFrame) -> DataFrame:
        """Return the prediction log rows for one batch of new, decoded reviews."""
        scores = score_sentiment(reviews.drop("received_at"), self.lexicon)
        predictions = classify_scores(scores, self.registry().load(self.model_name))
        return to_prediction_log(
            predictions, "review_id", self.model_name, F.current_timestamp()
        )


class ArrivalTimeScoreStream(ReviewScoreStream):
    """Scores each review with the model version that was in Production when it was received.

    This makes the log independent of batch boundaries and of when a backlog is processed. Reviews
    with no valid model version at that time are logged without a prediction.
    """

    def answer(self, reviews: DataFrame) -> DataFrame:
        """Return the point-in-time prediction log rows for one batch of new, decoded reviews."""
        scores = score_sentiment(reviews, self.lexicon)
        return serve_as_of(
            scores, "review_id", "received_at", self.registry(), self.model_name
        )


class FilmSentimentStream:
    """Maintains running sentiment totals per film."""

    def __init__(self, spark: SparkSession, location: str, lexicon: Lexicon):
        self.location = location
        self.lexicon = lexicon
        sum_aggs = dict.fromkeys(
            ["review_count", "favourable", "unfavourable", "points"], "sum"
        )
        aggs = sum_aggs | {"last_posted_at": "max"}
        self.totals = AggregateTable(spark, f"{location}/totals", ["film_id"], aggs)

    def start(
        self, reviews: DataFrame, config: StreamConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Add each new, decodable review to its film's totals."""
        valid_df = decode_valid_rows(reviews.filter("film_id IS NOT NULL"))
        projected_df = valid_df.select("review_id", "film_id", "posted_at", "text")
        return start_stream(
            deduplicate_stream(projected_df, "review_id"),
            self._add,
            self.location,
            config,
        )

    def read(self) -> DataFrame:
        """Return the current sentiment metrics per film."""
        return self.totals.read().selectExpr(
            "* EXCEPT (points, last_posted_at)",
            f"points / review_count / {SCORE_SCALE} AS mean_compound",
            "last_posted_at",
        )

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        increments = score_sentiment(batch_df, self.lexicon).selectExpr(
            "film_id",
            "1 AS review_count",
            "INT(sentiment_compound > 0) AS favourable",
            "INT(sentiment_compound < 0) AS unfavourable",
            f"{SCALED_COMPOUND} AS points",
            "posted_at AS last_posted_at",
        )
        self.totals.append_batch(increments, batch_id)
