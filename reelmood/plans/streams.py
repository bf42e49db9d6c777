"""Queries that replay stored tables through the streaming jobs and return the final tables."""

from pyspark.sql import DataFrame, SparkSession

from reelmood.functions.vectors import SCORE_COLUMNS
from reelmood.jobs.datasets import load_split_vectors
from reelmood.operators.drift import fit_baseline
from reelmood.plans import scratch
from reelmood.sources.lexicon import read_lexicon
from reelmood.sources.registry import Registry
from reelmood.streaming.lifecycle import ModelLifecycle
from reelmood.streaming.replay import replay, replay_in_order
from reelmood.streaming.reviews import (
    EditStream,
    FilmSentimentStream,
    ReviewScoreStream,
    UploadStream,
)
from reelmood.streaming.serving import (
    FeatureDriftStream,
    FeedbackAccuracyStream,
    ServingHealthStream,
)
from reelmood.workspace import materialize, new_scratch_path

# Number of periods in which stored requests are replayed. The lifecycle loop supports any count.
LIFECYCLE_CYCLES = 12


def stream_review_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all uploaded lines as a stream and return the corpus table."""
    job = UploadStream(spark, new_scratch_path(spark, "corpus"))
    job.start(replay(spark, data_dir, "review_uploads")).awaitTermination()
    return job.read()


def stream_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and classify streamed reviews, appending each review once on arrival."""
    lexicon = read_lexicon(spark, data_dir)
    registry = Registry.read(spark, data_dir)
    job = ReviewScoreStream(
        spark, new_scratch_path(spark, "review_scores"), lexicon, lambda: registry
    )
    job.start(replay(spark, data_dir, "reviews")).awaitTermination()
    prediction_columns = ("model_version", "probability", "predicted_class")
    return job.read().select("review_id", *SCORE_COLUMNS, *prediction_columns)


def stream_feature_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all streamed edits into the feature table and return the result."""
    job = EditStream(
        scratch.create_scratch_feature_table(spark, data_dir),
        read_lexicon(spark, data_dir),
    )
    job.start(replay(spark, data_dir, "review_edits")).awaitTermination()
    return job.read()


def stream_film_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's running sentiment aggregates after streaming all reviews."""
    job = FilmSentimentStream(
        spark, new_scratch_path(spark, "films"), read_lexicon(spark, data_dir)
    )
    job.start(replay(spark, data_dir, "reviews")).awaitTermination()
    return job.read()


def stream_serving_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failures, latency and outages per model name over sliding one-hour windows."""
    job = ServingHealthStream(spark, new_scratch_path(spark, "serving_health"))
    job.start(replay(spark, data_dir, "prediction_log")).awaitTermination()
    return job.read()


def stream_feedback_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily prediction accuracy per model name using a stream-stream join with feedback."""
    predictions, feedback = (
        replay(spark, data_dir, name) for name in ("prediction_log", "label_feedback")
    )
    job = FeedbackAccuracyStream(spark, new_scratch_path(spark, "feedback_accuracy"))
    job.start(predictions, feedback).awaitTermination()
    return job.read()


def stream_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily feature drift alerts for the stream of scoring requests."""
    baseline = fit_baseline(load_split_vectors(spark, data_dir))
    job = FeatureDriftStream(spark, new_scratch_path(spark, "feature_drift"), baseline)
    job.start(replay(spark, data_dir, "score_requests")).awaitTermination()
    return job.read()


def continuous_retrain_deploy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitor/retrain/promote/rollback loop on all requests and return its cycle log."""
    job = ModelLifecycle(
        materialize(load_split_vectors(spark, data_dir), "vectors"),
        scratch.copy_registry(spark, data_dir),
        new_scratch_path(spark, "lifecycle"),
    )
    requests = replay_in_order(spark, data_dir, "score_requests", LIFECYCLE_CYCLES)
    job.start(requests).awaitTermination()
    return job.read()
