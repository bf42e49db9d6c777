"""Lexicon scoring on sentences worked out by hand."""

import pytest

from reelmood.functions.vectors import SCORE_COLUMNS
from reelmood.operators.sentiment import score_sentiment, token_valences
from reelmood.plans.sentiment import sentiment_scores
from reelmood.sources.lexicon import Lexicon
from reelmood.workspace import session_settings
from tests.support import make_lexicon, get_physical_plan, texts, tuples

# Each sentence with its token valences and its four scores.
SENTENCES = {
    "The book was good.": ([0, 0, 0, 1.9], (0, 0.508, 0.492, 0.4404)),
    "The book was not good.": ([0, 0, 0, 0, -1.406], (0.376, 0.624, 0, -0.3412)),
    "The book was very good.": ([0, 0, 0, 0, 2.193], (0, 0.556, 0.444, 0.4927)),
    "The book was GOOD.": ([0, 0, 0, 2.633], (0, 0.452, 0.548, 0.5622)),
    "THE BOOK WAS GOOD.": ([0, 0, 0, 1.9], (0, 0.508, 0.492, 0.4404)),
    "The book was good!!!": ([0, 0, 0, 1.9], (0, 0.443, 0.557, 0.5826)),
    "Was it bad??": ([0, 0, -2.5], (0.659, 0.341, 0, -0.594)),
    "good plot but bad acting": ([0.95, 0, 0, -3.75, 0], (0.49, 0.309, 0.201, -0.5859)),
    "The book was kind of good.": ([0, 0, 0, 0, 0, 1.607], (0, 0.657, 0.343, 0.3832)),
    "the least good film": ([0, 0, -1.406, 0], (0.445, 0.555, 0, -0.3412)),
    "at least good": ([0, 0, 1.9], (0, 0.408, 0.592, 0.4404)),
    "good and not good": ([1.9, 0, 0, 1.9], (0, 0.256, 0.744, 0.7003)),
    "never so good": ([0, 0, 2.85], (0, 0.342, 0.658, 0.5927)),
    "very much too bad": ([0, 0, 0, -2.7637], (0.556, 0.444, 0, -0.5809)),
    "it was such bad news": ([0, 0, 0, 3.0, 0], (0, 0.5, 0.5, 0.6124)),
    ":)": ([2.0], (0, 0, 1, 0.4588)),
    "good.<br />": ([0, 0], (0, 1, 0, 0)),
    "a !": ([], (0, 0, 0, 0)),
    None: ([], (0, 0, 0, 0)),
}


def compute_scores(spark, lexicon, *contents):
    scored = score_sentiment(texts(spark, *contents), lexicon)
    return [row[1:] for row in tuples(scored, "review_id", *SCORE_COLUMNS)]


def test_token_valences(spark, lexicon):
    tokens = token_valences(texts(spark, *SENTENCES), lexicon)
    assert tuples(tokens, "review_id", "token_no", "valence") == [
        (review_id, token_no, valence)
        for review_id, (valences, _) in enumerate(SENTENCES.values(), start=1)
        for token_no, valence in enumerate(valences, start=1)
    ]


@pytest.mark.parametrize("is_small", [True, False])
def test_scores_whether_or_not_the_word_lists_are_broadcast(spark, lexicon, is_small):
    lists = Lexicon(
        *(table._replace(is_small=is_small) for table in vars(lexicon).values())
    )
    assert compute_scores(spark, lists, *SENTENCES) == [
        scores for _, scores in SENTENCES.values()
    ]


def test_there_may_be_any_number_of_rule_terms(spark):
    kinds = [
        ("very{}", "booster", 0.293),
        ("not{}", "negator", -0.74),
        ("bad news{}", "idiom", 3),
    ]
    terms = [
        (term.format(n), kind, weight)
        for term, kind, weight in kinds
        for n in range(7_000)
    ]
    lexicon = make_lexicon(spark, {"good": 1.9, "bad": -2.5}, terms)
    sentences = [
        "The book was very{} good.",
        "The book was not{} good.",
        "it was such bad news{}",
    ]
    scores = compute_scores(
        spark, lexicon, *(sentence.format(6_999) for sentence in sentences)
    )
    assert scores == [SENTENCES[sentence.format("")][1] for sentence in sentences]


def test_a_repeated_token_can_keep_its_own_context(spark, lexicon):
    review = texts(spark, "good and not good")
    tokens = token_valences(review, lexicon, context="position")
    assert [row[-1] for row in tuples(tokens)] == [1.9, 0, 0, -1.406]
    scores = score_sentiment(review, lexicon, context="position")
    assert tuples(scores) == [(1, 0.329, 0.274, 0.397, 0.1265)]


def test_zeros_ties_and_halves_are_those_of_decimal_arithmetic(spark):
    entries = [("aa", 0.1), ("bb", 0.2), ("cc", -0.15), ("dd", 0.009), ("ee", -0.007)]
    lexicon = make_lexicon(spark, dict(entries))
    cancelling, halves = compute_scores(
        spark, lexicon, "aa bb cc cc!!!", "bb " * 25 + "xx " * 2
    )
    # In binary, 0.1 + 0.2 exceeds 0.15 + 0.15, which would hand the emphasis to the positive side.
    assert cancelling == (0.5, 0, 0.5, 0)
    assert halves[1:3] == (0.063, 0.938)


def test_the_end_of_a_very_long_text_counts(spark, lexicon):
    (scores,) = compute_scores(
        spark, lexicon, "good " * 250_000 + "bad " * 190_000 + "plot :)"
    )
    assert scores[3] == 0.4588


def test_millions_of_strong_words_do_not_overflow(spark):
    lexicon = make_lexicon(spark, {"aa": 4.0})
    assert compute_scores(spark, lexicon, "but " + "aa " * 1_600_000) == [(0, 0, 1, 1)]


def test_tokens_are_never_shuffled(spark, tiny_dir):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(sentiment_scores(spark, tiny_dir))
    assert plan.count("Exchange hashpartitioning(review_id") == 1
    assert plan.index("Generate posexplode") < plan.index("Exchange hashpartitioning")
    assert "SortMergeJoin" not in plan
    assert "Python" not in plan
