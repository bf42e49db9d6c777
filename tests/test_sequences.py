"""Test exact and approximate vocabularies and the encoding of text as token ID sequences."""

import math
import random
from collections import Counter

import pytest

from reelmood.operators.sequences import Encoder
from reelmood.operators.vocabulary import (
    estimate_distinct_words,
    estimate_vocabulary,
    fit_vocabulary,
)
from reelmood.plans import sequences
from tests.support import assert_same_rows, get_physical_plan, texts, tuples


@pytest.fixture(scope="module")
def reviews(spark):
    return texts(
        spark, "The plot, the cast: GOOD!", "good cast<br />didn't care", "?!", None
    )


@pytest.fixture(scope="module", params=["embedded", "joined"])
def encoder(request, reviews):
    return Encoder(
        fit_vocabulary(reviews, size=6), 1000 if request.param == "embedded" else 0
    )


def test_vocabulary_breaks_ties_by_first_occurrence_including_at_size_limit(reviews):
    assert tuples(
        fit_vocabulary(reviews, size=6), "token_id", "word", "occurrences"
    ) == [
        (1, "<OOV>", None),
        (2, "the", 2),
        (3, "cast", 2),
        (4, "good", 2),
        (5, "plot", 1),
    ]


def test_unknown_words_map_to_oov_and_texts_without_words_encode_as_empty(
    reviews, encoder
):
    expected = [(1, [2, 5, 2, 3, 4]), (2, [4, 3, 1, 1, 1]), (3, []), (4, [])]
    assert tuples(encoder.encode(reviews).drop("text")) == expected


@pytest.mark.parametrize(
    ("length", "end", "expected"),
    [
        (4, "post", [2, 5, 2, 3]),
        (4, "pre", [5, 2, 3, 4]),
        (5, "post", [2, 5, 2, 3, 4]),
        (7, "post", [2, 5, 2, 3, 4, 0, 0]),
        (7, "pre", [0, 0, 2, 5, 2, 3, 4]),
    ],
)
def test_truncation_and_padding(reviews, encoder, length, end, expected):
    padded_df = encoder.encode_padded(
        reviews, length=length, truncating=end, padding=end
    )
    assert tuples(padded_df, "review_id", "text") == tuples(reviews)
    rows = tuples(padded_df.drop("text"))
    assert rows[0] == (1, expected, length < 5)
    assert rows[2:] == [(3, [0] * length, False), (4, [0] * length, False)]


def test_small_vocabulary_encodes_without_join_or_shuffle(reviews):
    plan = get_physical_plan(Encoder(fit_vocabulary(reviews)).encode_padded(reviews))
    assert "Join" not in plan
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    "odd_word", ["映" * 100_000, "x" * 49_999, "\0\x1f\r\u2028", "🍿'"], ids=len
)
def test_encodes_long_words_and_special_characters(spark, odd_word):
    reviews_df = texts(spark, f"{odd_word} plot {odd_word}")
    assert tuples(Encoder.fit(reviews_df).encode(reviews_df).drop("text")) == [
        (1, [2, 3, 2])
    ]


def test_estimated_counts_stay_within_error_bound_above_sketch_capacity(spark):
    rng = random.Random(3)
    tokens = [f"w{int(rng.paretovariate(0.4))}" for _ in range(30_000)]
    lines = [
        " ".join(tokens[start : start + 30]) for start in range(0, len(tokens), 30)
    ]
    exact_counts = Counter(tokens)
    error_bound = math.ceil(len(tokens) / 200)

    estimated_df = estimate_vocabulary(
        texts(spark, *lines).repartition(3), size=152, counters=200
    )
    token_ids, top_words, estimates = zip(*tuples(estimated_df), strict=True)
    assert token_ids == tuple(range(2, 152))
    assert list(estimates) == sorted(estimates, reverse=True)
    undercounts = [
        exact_counts[word] - count
        for word, count in zip(top_words, estimates, strict=True)
    ]
    assert 0 <= min(undercounts) < max(undercounts) <= error_bound
    assert (
        max(exact_counts[word] for word in exact_counts.keys() - top_words)
        <= min(map(exact_counts.get, top_words)) + error_bound
    )


def test_estimated_vocabulary_is_exact_within_sketch_capacity(spark, awkward_dir):
    exact_df = sequences.word_counts(spark, awkward_dir).selectExpr(
        "word", "occurrences AS n"
    )
    estimated_df = sequences.approx_vocabulary(spark, awkward_dir)
    assert_same_rows(estimated_df.selectExpr("word", "estimated_count AS n"), exact_df)


def test_distinct_word_estimates_are_within_tolerance(spark):
    reviews_df = spark.range(300_000).selectExpr(
        "IF(id < 200000, 'all', 'test') AS split", "'same w' || id % 250000 AS text"
    )
    assert tuples(estimate_distinct_words(reviews_df, "split")) == [
        ("all", False, 400_000, pytest.approx(200_001, rel=0.03)),
        ("all", True, 600_000, pytest.approx(250_001, rel=0.03)),
        ("test", False, 200_000, pytest.approx(100_001, rel=0.03)),
    ]


def test_distinct_word_estimate_returns_only_total_row_when_no_words(spark):
    no_words_df = texts(spark, "?!").selectExpr("'train' AS split", "text")
    assert tuples(estimate_distinct_words(no_words_df, "split")) == [
        ("all", True, 0, 0)
    ]
