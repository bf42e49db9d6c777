"""End-to-end tests covering upload ingestion, corpus storage, scoring and monitoring."""

import json
import math

import pyarrow.parquet as pq
import pytest

from reelmood import commands
from reelmood.operators.descent import TrainingSettings
from reelmood.plans import scratch
from reelmood.sources.inputs import input_path, read_input
from reelmood.sources.registry import MODEL_NAME, PRODUCTION, RegistryStore
from reelmood.sources.traffic import read_log
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_compound_network,
    run_sql,
    tuples,
    write_inputs,
)
from tests.test_against_sql import QUERIES, get_reference_sql


def test_uploads_are_scored_and_monitored_across_promotion_without_restart(
    spark, tmp_path
):
    reviews = [
        {"review_id": n, "text": "good", "split": "train", "label": 1} for n in (1, 2)
    ]
    data_dir = write_inputs(
        tmp_path / "data",
        review_uploads=[
            {"line_id": n, "line_text": json.dumps(r)} for n, r in enumerate(reviews)
        ],
        lexicon_lines=[{"line_no": 1, "line_text": "good\t1.9"}],
        label_feedback=[
            {"feedback_id": n, "prediction_id": n, "label": 1} for n in (1, 2)
        ],
    )
    store = RegistryStore(spark, f"{tmp_path}/registry")
    corpus_path = f"{tmp_path}/corpus"
    for run_id, slope in (("contrary", -5), ("sound", 5)):
        store.save_run(
            run_id, MODEL_NAME, make_compound_network(slope), TrainingSettings()
        )
        store.register(run_id)
    uploads_path = input_path(data_dir, "review_uploads")
    table_name = scratch.unique_table_name(spark)
    features_df = commands.ingest_features(
        spark, data_dir, uploads_path, corpus_path, table_name
    )
    assert tuples(features_df, "review_id", "sentiment_compound") == [
        (1, 0.4404),
        (2, 0.4404),
    ]

    (landing_dir := tmp_path / "landing").mkdir()
    query = commands.stream_scores(
        spark,
        data_dir,
        str(landing_dir),
        store.location,
        f"{tmp_path}/live",
        interval="100 milliseconds",
    )
    try:
        for version, review in enumerate(
            commands.Corpus(spark, corpus_path).raw().collect(), start=1
        ):
            store.set_stage(PRODUCTION, {MODEL_NAME: version})
            pq.write_table(
                make_arrow_table("reviews", [review.asDict()]), tmp_path / "next"
            )
            (tmp_path / "next").rename(landing_dir / f"{version}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    log_path = f"{tmp_path}/live/predictions"
    daily_df = commands.monitor_performance(
        spark, data_dir, f"{tmp_path}/daily", log=log_path
    )
    losses = [pytest.approx(math.log1p(math.exp(slope * 0.4404))) for slope in (5, -5)]
    assert tuples(daily_df, "model_version", "accuracy", "loss") == list(
        zip((1, 2), (0, 1), losses)
    )

    commands.score_reviews(
        spark, data_dir, store.location, f"{tmp_path}/batch", corpus=corpus_path
    )
    log_path = f"{tmp_path}/batch/predictions"
    health_df = commands.monitor_health(spark, data_dir, f"{tmp_path}/health", log_path)
    assert tuples(health_df, "model_name", "calls", "failures") == [(MODEL_NAME, 2, 0)]


def test_overlapping_upload_batches_match_single_load(spark, sample_dir, tmp_path):
    uploads_df = read_input(spark, sample_dir, "review_uploads")
    registry_path = scratch.copy_registry(spark, sample_dir).location
    for batch_id, predicate in enumerate(["line_id % 3 != 0", "line_id % 3 != 1"]):
        landing_dir = f"{tmp_path}/landing{batch_id}"
        uploads_df.filter(predicate).write.parquet(landing_dir)
        daily_df = commands.score_uploads(
            spark, sample_dir, landing_dir, registry_path, f"{tmp_path}/job"
        )
    assert_same_rows(
        daily_df,
        run_sql(sample_dir, get_reference_sql(QUERIES["ingest_score_monitor"])),
    )
    prediction_ids = tuples(
        read_log(spark, sample_dir, f"{tmp_path}/job/prediction_log"), "prediction_id"
    )
    assert len(set(prediction_ids)) == len(prediction_ids)

    corpus_path = f"{tmp_path}/job/corpus"
    table_name = scratch.unique_table_name(spark)
    features_df = commands.ingest_features(
        spark, sample_dir, landing_dir, corpus_path, table_name
    )
    assert_same_rows(
        features_df,
        run_sql(sample_dir, get_reference_sql(QUERIES["ingest_to_features"])),
    )
