"""Test evaluation metrics against hand-computed values and brute-force implementations."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelmood.functions.outcomes import log_loss
from reelmood.operators import evaluation
from reelmood.operators.drift import feature_quantiles, prediction_drift
from reelmood.operators.monitoring import accuracy_alerts
from reelmood.workspace import session_settings, create_small_df
from tests.support import at, tuples

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def judged(spark, positive_scores, negative_scores):
    rows = [("m", 1, p) for p in positive_scores] + [
        ("m", 0, p) for p in negative_scores
    ]
    return create_small_df(
        spark, rows, "model string, label bigint, probability double"
    )


def test_classification_metrics_match_hand_computed_values(spark):
    predictions_df = judged(spark, [0.9, 0.6, 0.5, 0.3], [0.7, 0.4, 0.2, 0.2, 0.1, 0.1])
    assert predictions_df.select(F.avg(log_loss())).first()[0] == pytest.approx(
        0.488511, abs=1e-6
    )
    assert tuples(evaluation.confusion_matrix(predictions_df)) == [
        (0, 0, 5),
        (0, 1, 1),
        (1, 0, 2),
        (1, 1, 2),
    ]
    assert tuples(evaluation.classification_report(predictions_df)) == [
        pytest.approx(row, abs=1e-6)
        for row in (
            ("0", 0.714286, 0.833333, 0.769231, 6),
            ("1", 0.666667, 0.5, 0.571429, 4),
            ("accuracy", 0.7, 0.7, 0.7, 10),
            ("macro avg", 0.690476, 0.666667, 0.67033, 10),
            ("weighted avg", 0.695238, 0.7, 0.69011, 10),
        )
    ]


def test_auc_across_many_buckets_matches_pairwise_count(spark):
    rng = np.random.default_rng(0)
    positive_scores = rng.beta(3, 2, 700).round(3)
    negative_scores = rng.beta(2, 3, 500).round(3)
    with session_settings(spark, NO_COALESCE_CONF):
        result = tuples(
            evaluation.roc_auc(
                judged(spark, positive_scores, negative_scores), ["model"]
            )
        )
    expected = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert result == [("m", 700, 500, pytest.approx(expected, abs=1e-12))]


def test_ks_distance_across_many_buckets_matches_empirical_cdfs(spark):
    rng = np.random.default_rng(0)
    baseline = rng.random(400).round(2)
    shifted = rng.beta(2, 1, 300)
    scores_by_week = {0: baseline, 1: shifted, 2: np.tile(shifted, 3), 4: baseline}
    rows = [
        ("m", at(weeks=week), p)
        for week, scores in scores_by_week.items()
        for p in scores
    ]
    schema = "model_name string, predicted_at timestamp, probability double"
    with session_settings(spark, NO_COALESCE_CONF):
        result = tuples(prediction_drift(create_small_df(spark, rows, schema)))
    expected_ks = max(
        abs((baseline <= x).mean() - (shifted <= x).mean())
        for x in [*baseline, *shifted]
    )
    assert [row[-1] for row in result] == [None, pytest.approx(expected_ks), 0, None]


def test_f1_confidence_interval_matches_row_level_bootstrap(spark):
    predictions_df = judged(spark, [0.9] * 90 + [0.1] * 30, [0.9] * 20 + [0.1] * 160)
    labels, predicted = np.array(
        [(row.label, row.probability > 0.5) for row in predictions_df.collect()]
    ).T
    indices = np.random.default_rng(1).integers(0, 300, (10_000, 300))
    f1_scores = (
        2
        * (labels * predicted)[indices].sum(axis=1)
        / (labels + predicted)[indices].sum(axis=1)
    )
    (result,) = tuples(evaluation.bootstrap_f1(predictions_df, ["model"]))
    assert result[1:3] == (300, 180 / 230)
    assert result[3:] == pytest.approx(np.percentile(f1_scores, [2.5, 97.5]), abs=0.005)
    assert tuples(
        evaluation.bootstrap_f1(predictions_df.repartition(3), ["model"])
    ) == [result]
    single_negative_df = judged(spark, [], [0.1])
    assert tuples(evaluation.bootstrap_f1(single_negative_df, ["model"])) == [
        ("m", 1, 0, 0, 0)
    ]


def test_slice_exactly_at_margin_is_not_flagged_weak(spark):
    rows = [
        ("edge", 1, 20, 5),
        ("edge", 2, 20, 3),
        ("past", 1, 20, 6),
        ("past", 2, 20, 3),
    ]
    rows += [("few", 1, 9, 9), ("few", 2, 10**14, 0)]
    counts_df = create_small_df(
        spark, rows, "model string, film int, judged bigint, errors bigint"
    )
    weak_slices_df = evaluation.slice_accuracy(counts_df, ["model"], "film").filter(
        "is_weak"
    )
    assert tuples(weak_slices_df, "model", "film") == [("past", 1)]


def test_accuracy_alert_spans_days_without_traffic(spark):
    correct_by_day = {0: 40, 10: 20, 30: 28, 40: 0}
    rows = [
        ("m", at(days=d), n < correct)
        for d, correct in correct_by_day.items()
        for n in range(40)
    ]
    schema = "model_name string, predicted_at timestamp, is_correct boolean"
    assert tuples(accuracy_alerts(create_small_df(spark, rows, schema))) == [
        ("m", at(days=10).date(), at(days=16).date(), 7, 0.5),
        ("m", at(days=40).date(), at(days=40).date(), 1, 0.0),
    ]


@pytest.mark.parametrize("count", [1, 7, 200_000])
def test_approximate_quantiles_are_within_rank_error_bound(spark, count):
    ranks_df = spark.range(1, count + 1, numPartitions=5).orderBy(F.hash("id"))
    vectors_df = ranks_df.selectExpr(
        "1 AS week", "array_repeat(DOUBLE(id), 4) AS features"
    )
    rows = tuples(
        feature_quantiles(vectors_df, ["week"]), "pct", "requests", "quantile_value"
    )
    assert len(rows) == 28
    for percentile, request_count, rank in rows:
        assert request_count == count
        assert abs(rank - percentile * count / 100) <= 0.001 * count + 1
