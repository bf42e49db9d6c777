"""Test the quality and language models: held-out accuracy, leakage, calibration and edge cases."""

import math
import random
import zlib

import numpy as np
import pytest

from reelmood.llm.language import (
    LanguageModel,
    find_score_threshold,
    train_language_model,
)
from reelmood.llm.quality_classifier import (
    FtrlSettings,
    QualityModel,
    ftrl_update,
    train_quality_model,
)
from reelmood.llm.queries import document_languages, quality_scores
from reelmood.sources.inputs import read_input
from reelmood.workspace import create_small_df
from tests.llm import support
from tests.llm.support import corpus, make_edge_case_documents, stored
from tests.support import tuples, write_inputs


def expected_fold(row: dict, num_folds: int) -> int:
    return zlib.crc32(str(row["doc_id"]).encode()) % num_folds


def test_ftrl_update_matches_published_algorithm():
    rng = random.Random(0)
    settings = FtrlSettings(alpha=0.1, beta=1.0, l1=0.3, l2=0.5)
    state = np.zeros((2, 6))
    z = [0.0] * 6
    n = [0.0] * 6
    for _ in range(200):
        x, label = {i: rng.random() for i in rng.sample(range(6), 3)}, rng.randrange(2)
        ftrl_update(
            state, np.array(list(x)), np.array(list(x.values())), label, settings
        )
        w = {
            i: (math.copysign(0.3, z[i]) - z[i]) / ((1 + n[i] ** 0.5) / 0.1 + 0.5)
            for i in x
        }
        w = {i: w[i] if abs(z[i]) > 0.3 else 0 for i in x}
        error = 1 / (1 + math.exp(-sum(w[i] * x[i] for i in x))) - label
        for i, value in x.items():
            gradient = error * value
            z[i] += gradient - ((n[i] + gradient**2) ** 0.5 - n[i] ** 0.5) / 0.1 * w[i]
            n[i] += gradient**2
    assert state == pytest.approx(np.array([z, n]))


def test_quality_model_is_accurate_on_held_out_rows_without_leakage(
    spark, sample_dir, tmp_path
):
    docs = stored(sample_dir, "documents")
    labels = stored(sample_dir, "labels")
    rows = {row.doc_id: row for row in quality_scores(spark, sample_dir).collect()}
    assert all(
        rows[doc["doc_id"]].held_out == (expected_fold(doc, 3) == 1) for doc in docs
    )
    assert all(
        0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows.values()
    )
    for quality in (0, 1):
        held_out = [
            label
            for label in labels
            if expected_fold(label, 3) == 1 and label["quality"] == quality
        ]
        assert (
            np.mean([rows[label["doc_id"]].predicted == quality for label in held_out])
            >= 0.9
        )

    flipped_labels = [
        label | {"quality": label["quality"] ^ (expected_fold(label, 3) == 1)}
        for label in labels
    ]
    masked_docs = [doc | {"lang": None, "source": None} for doc in reversed(docs)]
    rerun_df = quality_scores(
        spark, write_inputs(tmp_path, documents=masked_docs, labels=flipped_labels)
    )
    assert {row.doc_id: row for row in rerun_df.collect()} == rows


def test_distributed_training_is_accurate_on_bounded_sample(
    spark, sample_dir, tmp_path
):
    docs, labels = (
        read_input(spark, sample_dir, name) for name in ("documents", "labels")
    )
    settings = FtrlSettings(max_examples=300, rows_per_worker=50)
    train_quality_model(docs, labels, settings).save(spark, f"{tmp_path}/model")
    scored_df = (
        QualityModel.load(spark, f"{tmp_path}/model").score(docs).join(labels, "doc_id")
    )
    assert scored_df.selectExpr("avg(int(predicted = quality))").first()[0] > 0.97


def test_language_model_is_accurate_on_held_out_rows_without_leakage(
    spark, sample_dir, tmp_path
):
    docs = stored(sample_dir, "documents")
    rows = {row.doc_id: row for row in document_languages(spark, sample_dir).collect()}
    assert all(
        rows[doc["doc_id"]].held_out == (expected_fold(doc, 4) == 2) for doc in docs
    )
    held_out = [doc for doc in docs if expected_fold(doc, 4) == 2]
    assert (
        np.mean([rows[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out])
        > 0.97
    )

    relabelled_docs = [
        doc | {"lang": "xx"} if expected_fold(doc, 4) == 2 else doc for doc in docs
    ]
    rerun_df = document_languages(
        spark, write_inputs(tmp_path, documents=relabelled_docs)
    )
    assert {row.doc_id: row for row in rerun_df.collect()} == rows


def test_language_model_is_calibrated_and_rejects_low_confidence(
    spark, sample_dir, tmp_path
):
    docs = read_input(spark, sample_dir, "documents")
    train_language_model(docs.where("doc_id % 2 = 0")).save(spark, f"{tmp_path}/model")
    words = docs.where("doc_id % 2 = 1").selectExpr(
        "lang", "explode(slice(split(text, ' '), 30, 5)) AS text"
    )
    predictions = (
        LanguageModel.load(spark, f"{tmp_path}/model").predict(words).toPandas()
    )
    is_correct = predictions.lang == predictions.lang_pred
    assert abs(predictions.score.mean() - is_correct.mean()) < 0.1
    assert 0 < predictions.accepted.mean() < 1
    assert is_correct[predictions.accepted].mean() > max(
        0.95, is_correct[~predictions.accepted].mean()
    )


def test_score_threshold_does_not_split_ties():
    scores = np.array([0.9, 0.8, 0.8, 0.5])
    is_correct = np.array([True, True, False, True])
    assert [
        find_score_threshold(scores, is_correct, precision) for precision in (0.7, 0.9)
    ] == [0.5, 0.9]
    assert find_score_threshold(scores, ~is_correct, 0.9) == math.inf


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    labels = [(1, 1), (1, 1), (2, 0), (3, 0), (6, 1), (None, 1), (7, None)]
    model = train_quality_model(
        docs, create_small_df(spark, labels, "doc_id bigint, quality int")
    )
    scored_df = model.score(docs)
    support.assert_extra_columns_preserved(scored_df, "score")
    assert len(set(tuples(scored_df.where("doc_id IN (3, 4, 5)"), "score"))) == 1
    assert scored_df.where("score BETWEEN 0 AND 1").count() == docs.count()

    model = train_language_model(docs)
    support.assert_extra_columns_preserved(model.predict(docs), "score")
    texts = [None, "", "12 + 3 = 😀 …", "中", support.LONG_TEXT]
    predictions = tuples(model.predict(corpus(spark, texts)).drop("text"))
    assert [row[1:] for row in predictions[:3]] == [("und", 0, False)] * 3
    assert (
        {row[1] for row in predictions[3:]}
        <= set(model.languages)
        == {"de", "en", "fr"}
    )


def test_models_trained_on_empty_input_return_defaults(spark):
    docs = make_edge_case_documents(spark)
    empty_df = make_edge_case_documents(spark, [])
    quality_model = train_quality_model(
        empty_df, create_small_df(spark, [], "doc_id bigint, quality int")
    )
    language_model = train_language_model(empty_df)
    assert set(tuples(quality_model.score(docs), "score", "predicted")) == {(0.5, 1)}
    assert set(tuples(language_model.predict(docs), "lang_pred", "score")) == {
        ("und", 0)
    }
    assert (
        quality_model.score(empty_df).count()
        == language_model.predict(empty_df).count()
        == 0
    )
