"""Tests that compare reports on small tables with hand-computed results."""

import math
from datetime import date

import pytest
from pytest import approx

from reelmood.errors import InsufficientDataError
from reelmood.plans.catalog import QUERIES
from reelmood.sources.registry import MODEL_NAME
from tests.support import at, make_compound_network, tuples, write_inputs

MONDAY = at().date()

# With this lexicon, "good" has the compound score 1 / sqrt(1 + 15), and "bad" its negation.
LEXICON = [
    {"line_no": 1, "line_text": "good\t1"},
    {"line_no": 2, "line_text": "bad\t-1"},
]

# For "good", the Production model predicts a probability of 3/4 and the Staging model 1/4.
_MODELS = [
    {
        "run_id": stage,
        "model_name": MODEL_NAME,
        "model_version": version,
        "change_id": version,
        "stage": stage,
        "changed_at": at(),
        "layers": make_compound_network(sign * 4 * math.log(3)).to_layers(),
    }
    for version, stage, sign in ((1, "Production", 1), (2, "Staging", -1))
]
REGISTRY = dict.fromkeys(["model_runs", "model_versions", "stage_changes"], _MODELS)


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name: str, **tables) -> list[tuple]:
        data_dir = write_inputs(tmp_path, lexicon_lines=LEXICON, **REGISTRY, **tables)
        return tuples(QUERIES[name](spark, data_dir))

    return run_report


def reviews(*rows: tuple[str, int | None, int]) -> list[dict]:
    """Build training reviews for one film from (text, label, day offset) tuples."""
    defaults = {"film_id": 1, "split": "train"}
    return [
        defaults
        | {
            "review_id": n,
            "text": text.encode(),
            "label": label,
            "posted_at": at(days=day),
        }
        for n, (text, label, day) in enumerate(rows)
    ]


def calls(*rows: tuple[float, list[int]]) -> dict[str, list[dict]]:
    """Build prediction log and feedback rows from (probability, chronological labels) tuples."""
    defaults = {
        "model_name": "m",
        "model_version": 1,
        "predicted_at": at(),
        "review_id": 0,
    }
    feedback = enumerate(
        (n, label) for n, (_, labels) in enumerate(rows) for label in labels
    )
    return {
        "prediction_log": [
            defaults | {"prediction_id": n, "probability": p}
            for n, (p, _) in enumerate(rows)
        ],
        "label_feedback": [
            {
                "feedback_id": k,
                "prediction_id": n,
                "label": label,
                "labelled_at": at(hours=k),
            }
            for k, (n, label) in feedback
        ],
    }


def requests(*rows: tuple[float, int | None]) -> list[dict]:
    """Build scoring requests for the main model from (compound score, label) tuples."""
    defaults = {"model_name": MODEL_NAME, "requested_at": at()}
    return [
        defaults | {"request_id": n, "features": [0, 0, 0, compound], "label": label}
        for n, (compound, label) in enumerate(rows)
    ]


def test_shadow_comparison(report):
    request_rows = requests(
        (0.25, 1), (0.25, 1), (-0.25, 0), (0.25, 0), (0.25, None), (0, 1)
    )
    assert report("shadow_comparison", score_requests=request_rows) == [
        (MODEL_NAME, 1, 2, MONDAY, 6, approx(2.5 / 6), 5, 1, 3, -1.0)
    ]


def test_feedback_coverage(report):
    tables = calls((0.9, [1, 0]), (0.8, []), (0.5, [0, 0]), (-1, [1]))
    assert report("feedback_coverage", **tables) == [("m", MONDAY, 3, 2, 1, 0.5, 1.0)]


def test_calibration_bins(report):
    tables = calls((0.3, [0]), (0.34, [0, 1]), (1.0, [1]), (0.7, []))
    assert report("calibration_bins", **tables) == [
        ("m", 1, 3, 2, approx(0.32), 0.5, approx(0.12)),
        ("m", 1, 9, 1, 1.0, 1.0, approx(0.12)),
    ]


def test_bootstrap_f1_interval(report):
    # 25% of resamples contain only the true positive, and 25% only the false positive.
    tables = calls((0.9, [1]), (0.9, [0]))
    assert report("bootstrap_f1_interval", **tables) == [
        ("m", 1, 2, approx(2 / 3), 0.0, 1.0)
    ]


def test_vocabulary_drift(report):
    review_rows = reviews(("aa bb", 1, 0), ("aa cc", 1, 31), ("cc dd dd", 1, 62))
    assert report("vocabulary_drift", reviews=review_rows) == [
        (date(2025, 1, 1), 2, 2, 2, approx(0)),
        (date(2025, 2, 1), 2, 2, 1, approx(0.5)),
        (date(2025, 3, 1), 3, 2, 1, approx(1)),
    ]


def test_lexicon_gaps(report):
    review_pair = [("good slaps SLAPS film", 1, 0), ("bad mid film", 0, 0)]
    review_rows = reviews(*review_pair * 5, ("mid", -1, 0))
    assert report("lexicon_gaps", reviews=review_rows) == [
        ("negative", 1, "mid", 0, 5, approx(1 / 6)),
        ("positive", 1, "slaps", 5, 0, approx(6)),
    ]


def test_film_sentiment_trend(report):
    review_rows = reviews(
        ("good", 1, 0), ("good", 1, 0), ("bad", 0, 6), ("so so", 0, 7)
    )
    assert report("film_sentiment_trend", reviews=review_rows) == [
        (1, MONDAY, 2, 0.25, 2, 0.25),
        (1, at(days=6).date(), 1, -0.25, 3, approx(0.25 / 3)),
        (1, at(days=7).date(), 1, 0.0, 2, -0.125),
    ]


def test_approx_feature_quantiles(report):
    request_rows = requests(*((n / 100, None) for n in range(1, 101)))
    quantiles = report("approx_feature_quantiles", score_requests=request_rows)
    assert len(quantiles) == 4 * 7
    for _, feature, percentile, count, value in quantiles:
        assert (count, value) == (
            100,
            approx(percentile / 100 * (feature == "compound"), abs=0.011),
        )


def test_approx_distinct_words(report):
    review_rows = reviews(("aa bb AA", 1, 0), ("bb, cc", 1, 0))
    assert report("approx_distinct_words", reviews=review_rows) == [
        ("all", True, 5, 3),
        ("train", False, 5, 3),
    ]


def test_prediction_attribution(report):
    # The model uses only the compound score, which averages 0 over the labelled reviews.
    review_rows = reviews(("good", 1, 0), ("bad", 0, 0), ("good", -1, 0))
    assert report("prediction_attribution", reviews=review_rows) == [
        (n, 1, approx(0.5 + contribution), 0.5, 0, 0, 0, approx(contribution))
        for n, contribution in enumerate([0.25, -0.25, 0.25])
    ]


def test_attribution_requires_training_set(report):
    with pytest.raises(InsufficientDataError):
        report("prediction_attribution", reviews=reviews(("good", None, 0)))


def test_training_serving_skew(report):
    vectors = [[0, 0, 1, 0.3], [0, 0, 0.94, 0.25], [0, 0, 1]]
    served_rows = [
        {"prediction_id": n, "features": vector} for n, vector in enumerate(vectors)
    ]
    tables = calls(*[(0.5, [])] * 4) | {"reviews": reviews(("good", 1, 0))}
    skew_rows = report("training_serving_skew", served_features=served_rows, **tables)
    assert [row[4:] for row in skew_rows] == [
        ("close", 0, 0, 0, 0.05),
        ("skewed", 0, 0, -0.06, 0),
        ("bad_features", *[None] * 4),
        ("not_logged", *[None] * 4),
    ]
