"""Tests for stream recovery after a failure between writing a batch and committing it."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from reelmood import commands
from reelmood.jobs.datasets import load_split_vectors
from reelmood.jobs.features import FeatureTable
from reelmood.jobs.ingest import Corpus
from reelmood.operators.drift import fit_baseline
from reelmood.plans import scratch, streams_sql
from reelmood.plans.corpus_sql import CHECKED_UPLOADS
from reelmood.sources.lexicon import read_lexicon
from reelmood.sources.registry import Registry
from reelmood.sources.reviews import read_raw_reviews, get_undecodable_rows
from reelmood.sources.tables import StoredTable
from reelmood.streaming import reviews, serving
from reelmood.streaming.replay import replay, replay_in_order
from reelmood.streaming.runner import StreamConfig, start_stream
from tests.support import make_arrow_table, assert_same_rows, at, run_sql, tuples

STREAM_CONFIG = StreamConfig(partitions=2)


def stop_and_resume(job_factory, *streams, stops=1):
    """Run a job until each injected failure, then run a new instance to completion."""
    for _ in range(stops):
        with pytest.raises(StreamingQueryException, match="Stop"):
            job_factory().start(*streams, STREAM_CONFIG).awaitTermination()
    job = job_factory()
    job.start(*streams, STREAM_CONFIG).awaitTermination()
    return job


@pytest.fixture
def stream_of(spark, awkward_dir):
    return lambda table: replay(spark, awkward_dir, table)


def test_upload_stream_recovers(spark, awkward_dir, tmp_path, stream_of, stop_after):
    stop_after(Corpus, "load", calls=2)
    job = stop_and_resume(
        lambda: reviews.UploadStream(spark, str(tmp_path)), stream_of("review_uploads")
    )
    assert_same_rows(job.read(), run_sql(awkward_dir, streams_sql.STREAM_REVIEW_INGEST))
    rejected_sql = (
        f"SELECT line_id, reason FROM ({CHECKED_UPLOADS}) WHERE reason IS NOT NULL"
    )
    quarantined_df = job.corpus.quarantine.read().select("line_id", "reason")
    assert_same_rows(quarantined_df, run_sql(awkward_dir, rejected_sql))


def test_edit_stream_recovers(spark, awkward_dir, stream_of, stop_after):
    location = scratch.create_scratch_feature_table(spark, awkward_dir).location
    lexicon = read_lexicon(spark, awkward_dir)
    stop_after(FeatureTable, "apply_edits", calls=2)
    job = stop_and_resume(
        lambda: reviews.EditStream(FeatureTable.open(spark, location), lexicon),
        stream_of("review_edits"),
    )
    assert_same_rows(
        job.read(), run_sql(awkward_dir, streams_sql.STREAM_FEATURE_UPSERT)
    )


def test_review_score_stream_recovers(
    spark, awkward_dir, tmp_path, stream_of, stop_after
):
    lexicon = read_lexicon(spark, awkward_dir)
    registry = Registry.read(spark, awkward_dir)
    stop_after(StoredTable, "append_batch", calls=3)
    job = stop_and_resume(
        lambda: reviews.ReviewScoreStream(
            spark, str(tmp_path), lexicon, lambda: registry
        ),
        stream_of("reviews"),
    )
    expected = run_sql(awkward_dir, streams_sql.STREAM_REVIEW_SCORES)
    assert_same_rows(job.read().select(expected.column_names), expected)
    invalid_df = get_undecodable_rows(
        read_raw_reviews(spark, awkward_dir).select("review_id", "text")
    )
    assert_same_rows(job.quarantine.read(), invalid_df)


def test_film_sentiment_stream_recovers(
    spark, awkward_dir, tmp_path, stream_of, stop_after
):
    lexicon = read_lexicon(spark, awkward_dir)
    stop_after(StoredTable, "append_batch", calls=2)
    job = stop_and_resume(
        lambda: reviews.FilmSentimentStream(spark, str(tmp_path), lexicon),
        stream_of("reviews"),
    )
    assert_same_rows(
        job.read(), run_sql(awkward_dir, streams_sql.STREAM_FILM_SENTIMENT)
    )


def test_serving_health_stream_recovers(
    spark, awkward_dir, tmp_path, stream_of, stop_after
):
    stop_after(StoredTable, "append_batch", calls=2)
    job = stop_and_resume(
        lambda: serving.ServingHealthStream(spark, str(tmp_path)),
        stream_of("prediction_log"),
    )
    assert_same_rows(
        job.read(), run_sql(awkward_dir, streams_sql.STREAM_SERVING_HEALTH)
    )


def test_feature_drift_stream_recovers(
    spark, awkward_dir, tmp_path, stream_of, stop_after
):
    baseline = fit_baseline(load_split_vectors(spark, awkward_dir))
    stop_after(StoredTable, "append_batch", calls=2)
    job = stop_and_resume(
        lambda: serving.FeatureDriftStream(spark, str(tmp_path), baseline),
        stream_of("score_requests"),
    )
    assert_same_rows(job.read(), run_sql(awkward_dir, streams_sql.STREAM_FEATURE_DRIFT))


def test_feedback_accuracy_stream_recovers(
    spark, awkward_dir, tmp_path, stream_of, stop_after
):
    stop_after(StoredTable, "append_batch", calls=2)
    job = stop_and_resume(
        lambda: serving.FeedbackAccuracyStream(spark, str(tmp_path)),
        stream_of("prediction_log"),
        stream_of("label_feedback"),
    )
    assert_same_rows(
        job.read(), run_sql(awkward_dir, streams_sql.STREAM_FEEDBACK_ACCURACY)
    )


def test_salts_prediction_key_that_becomes_hot_in_later_batch(
    spark, tmp_path, monkeypatch
):
    hot_keys = []
    salted_lookup = serving.salted_lookup

    def salted_lookup_spy(*args, **kwargs):
        hot_keys.append(args[-1])
        return salted_lookup(*args, **kwargs)

    def run_batch(batch_id: int, predictions: list[int], feedback: list[int]):
        base_prediction = {"model_name": "m", "probability": 0.9, "predicted_at": at()}
        base_feedback = {"label": 1, "labelled_at": at(hours=2)}
        ids = enumerate(feedback, start=batch_id * 10**6)
        for table, rows in {
            "prediction_log": [
                base_prediction | {"prediction_id": n} for n in predictions
            ],
            "label_feedback": [
                base_feedback | {"feedback_id": n, "prediction_id": p} for n, p in ids
            ],
        }.items():
            (tmp_path / table).mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(table, rows), tmp_path / table / f"{batch_id}.parquet"
            )
        paths = (
            f"{tmp_path}/{name}" for name in ("prediction_log", "label_feedback", "job")
        )
        commands.stream_feedback(spark, *paths).awaitTermination()
        return hot_keys[-1]

    monkeypatch.setattr(serving, "salted_lookup", salted_lookup_spy)
    assert run_batch(0, predictions=[1], feedback=[1, 2]) == []
    assert run_batch(1, predictions=[], feedback=[1, 2] * 10_000) == [1, 2]
    assert run_batch(2, predictions=[2], feedback=[]) == [2]
    daily_df = serving.FeedbackAccuracyStream(spark, f"{tmp_path}/job").read()
    assert tuples(daily_df, "pairs", "agreeing", "mean_delay_hours") == [
        (20_002, 20_002, 2.0)
    ]


def test_state_partitions_follow_session_config_for_small_input(
    spark, tiny_dir, tmp_path
):
    job = serving.ServingHealthStream(spark, str(tmp_path))
    query = job.start(replay(spark, tiny_dir, "prediction_log"))
    query.awaitTermination()
    assert len(query.recentProgress) >= 3
    assert {
        state.numShufflePartitions for state in query.lastProgress.stateOperators
    } == {8}


def test_ordered_replay_emits_all_rows_in_one_batch_per_period(
    spark, tiny_dir, tmp_path
):
    batch_stats = []

    def record_batch_stats(batch_df, _):
        batch_stats.append(
            batch_df.selectExpr(
                "count(*)", "min(received_at)", "max(received_at)"
            ).first()
        )

    stream_df = replay_in_order(spark, tiny_dir, "reviews", periods=4)
    start_stream(stream_df, record_batch_stats, str(tmp_path)).awaitTermination()
    timestamps = [timestamp for _, *bounds in batch_stats for timestamp in bounds]
    assert len(batch_stats) == 4
    assert timestamps == sorted(timestamps)
    assert (
        sum(stats[0] for stats in batch_stats)
        == read_raw_reviews(spark, tiny_dir).count()
    )


def test_replay_splits_bursts_into_small_files_and_keeps_sparse_periods_separate(
    spark, tmp_path, monkeypatch
):
    hours = [0] + [30] * 4_000 + [60, 99]
    table_path = tmp_path / "reviews.parquet"
    rows = [
        {"review_id": n, "received_at": at(hours=hour)} for n, hour in enumerate(hours)
    ]
    pq.write_table(make_arrow_table("reviews", rows), table_path)
    monkeypatch.setattr(
        "reelmood.streaming.replay._FILE_BYTES", table_path.stat().st_size // 8
    )
    file_row_counts = []

    def record_file_row_counts(batch_df, _):
        file_row_counts.append(
            [count for _, count in batch_df.groupBy("file").count().collect()]
        )

    stream_df = replay_in_order(spark, str(tmp_path), "reviews", periods=4)
    files_df = stream_df.selectExpr("_metadata.file_name AS file")
    start_stream(
        files_df, record_file_row_counts, str(tmp_path / "job")
    ).awaitTermination()
    assert max(map(max, file_row_counts)) <= len(hours) / 7
    assert list(map(sum, file_row_counts)) == [1, 4_000, 1, 1]
