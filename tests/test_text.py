"""Tests for UTF-8 decoding and the sentiment and word tokenizers."""

import string

import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmood.functions.text import (
    EDGE_PUNCTUATION,
    has_mixed_caps,
    sentiment_tokens,
    words,
)
from reelmood.sources.reviews import distinct_reviews, get_undecodable_rows
from tests.awkward import INVALID_UTF8
from tests.support import make_input_df, texts, tuples

FRAGMENTS = [
    *"aZé_9Σİ🙂.!?'\"-,)<",
    "ab",
    "CD",
    "!!",
    " ",
    " ",
    "\t",
    "\r",
    "\n",
    "\xa0",
    "\u2028",
]


def reference_tokens(text: str) -> list[str]:
    def strip_edge_punctuation(token: str) -> str:
        candidates = [token.removeprefix(mark) for mark in EDGE_PUNCTUATION]
        candidates += [token.removesuffix(mark) for mark in EDGE_PUNCTUATION]
        valid = [
            c
            for c in candidates
            if len(c) > 1 and set(c).isdisjoint(string.punctuation)
        ]
        return valid[0] if valid else token

    return [
        strip_edge_punctuation(token)
        for token in regex.split(r"\p{White_Space}", text)
        if len(token) > 1
    ]


def reference_words(text: str) -> list[str]:
    delimiters = set(f"\t\n{string.punctuation}") - {"'"}
    normalized = "".join(" " if c in delimiters else c for c in text.lower())
    return [word for word in normalized.split(" ") if word]


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(st.randoms(use_true_random=True))
def test_tokenizers_match_python_reference(spark, rng):
    samples = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(1000)
    ]
    tokens = sentiment_tokens("text")
    result_df = texts(spark, *samples).select(
        "text", tokens, has_mixed_caps(tokens), words("text")
    )
    for text, actual_tokens, mixed_caps, actual_words in result_df.collect():
        assert actual_tokens == reference_tokens(text)
        assert mixed_caps == (
            0 < sum(map(str.isupper, actual_tokens)) < len(actual_tokens)
        )
        assert actual_words == reference_words(text)


def test_strips_only_one_listed_punctuation_prefix_or_suffix(spark):
    text = """good. "good good?!?! good?! good... "good" good.<br :) a. I"""
    (tokens,) = texts(spark, text).select(sentiment_tokens("text")).first()
    assert tokens == ["good"] * 3 + [
        "good?!",
        "good...",
        '"good"',
        "good.<br",
        ":)",
        "a.",
    ]


def test_words_preserves_html_tag_names_and_apostrophes(spark):
    (actual_words,) = (
        texts(spark, "Good cast<br />didn't\r\nend").select(words("text")).first()
    )
    assert actual_words == ["good", "cast", "br", "didn't\r", "end"]


def test_quarantines_invalid_utf8_unchanged_and_keeps_valid_text(spark):
    valid_utf8 = [b"", "cafe\u0301 \ufffd \U0001f37f\0".encode()]
    rows = [
        {"review_id": n, "text": raw}
        for n, raw in enumerate([None, *valid_utf8, *INVALID_UTF8])
    ]
    raw_df = make_input_df(spark, "reviews", rows * 2)
    round_tripped = [
        text.encode()
        for _, text in tuples(distinct_reviews(raw_df), "review_id", "text")
    ]
    assert round_tripped == [b"", *valid_utf8]
    assert [
        text for _, text in tuples(get_undecodable_rows(raw_df), "review_id", "text")
    ] == INVALID_UTF8
