"""Test quality metrics against a Python reference, and the cutoffs' false rejection bound."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelmood.llm.quality_rules import (
    binomial_tail,
    calibrate_cutoffs,
    drop_rejected,
    evaluate_rules,
    add_quality_metrics,
)
from reelmood.llm.queries import rule_verdicts
from reelmood.workspace import create_small_df
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_ROWS,
    corpus,
    make_edge_case_documents,
    random_text,
    words_of,
)
from tests.support import get_physical_plan, tuples

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            n + k
            for n, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(words) < 50 or 2 * n_repeat_words > len(words),
    )


def make_measures_with_symbol_rates(spark, rows):
    """Build metrics from (stratum, quality, symbols per 1,000 words) that pass all other rules."""
    indexed_rows = [(n, *row) for n, row in enumerate(rows)]
    docs = create_small_df(
        spark, indexed_rows, "doc_id bigint, lang string, quality int, n_symbols int"
    )
    constants = (
        "1000 n_words, 5000 word_chars, 5000 n_letters, 0 n_capitals, 9 n_lines, "
    )
    constants += "0 n_dup_lines, 0 n_repeat_words, false base_failed, doc_id text_hash"
    return docs.selectExpr("*", *constants.split(", "))


def test_counts_match_python_reference(spark):
    rng = random.Random(0)
    alphabet = ["a", "b", "A", "😀", "#|", "\xa0", *"   \n\n\r\t\x0b"]
    texts = ["".join(rng.choices(alphabet, k=n)) for n in range(0, 400, 3)]
    texts += [row[1] for row in EDGE_CASE_ROWS] + [
        "a a a",
        "a a a a",
        "ab c d a bc d",
        random_text(49, 1),
    ]
    texts += [
        f"{random_text(25, 1)} {random_text(n_words, 2)} {random_text(25, 1)}"
        for n_words in (49, 50)
    ]
    expected = [(n, *reference_counts(text)) for n, text in enumerate(texts)]
    assert (
        tuples(add_quality_metrics(corpus(spark, texts)), "doc_id", *COUNT_COLUMNS)
        == expected
    )


def test_binomial_tail_matches_exact_cdf(spark):
    cases = [(0, 1), (0, 90), (3, 200), (40, 1000), (5, 5)]
    df = create_small_df(spark, cases, "k bigint, n bigint")
    for k, n, tail in df.select(
        "*", binomial_tail(F.col("k"), F.col("n"), 0.05)
    ).collect():
        expected = sum(
            math.comb(n, j) * 0.05**j * 0.95 ** (n - j) for j in range(k + 1)
        )
        assert tail == pytest.approx(expected, rel=1e-9)


def test_false_rejection_bound_holds_per_stratum_with_overlapping_classes(spark):
    rng = random.Random(0)
    rows = [
        (
            f"s{stratum}",
            quality,
            rng.randrange(0 if quality else 100, 200 + 10 * stratum),
        )
        for stratum in range(20)
        for quality in [1] * 600 + [0] * 900
    ]
    metrics_df = make_measures_with_symbol_rates(spark, rows)
    cutoffs = dict(
        tuples(
            calibrate_cutoffs(metrics_df, metrics_df, "lang", 0.2),
            "stratum",
            "max_symbols",
        )
    )
    false_rejection_rates = [
        1 - 1000 * cutoffs[f"s{stratum}"] / (200 + 10 * stratum)
        for stratum in range(20)
    ]
    assert 0.1 < max(false_rejection_rates) <= 0.2


def test_required_sample_size_grows_with_strata_including_null(spark):
    # Bounding the rate at 5% with 95% confidence takes 59 rejection-free trials, or 72 with two strata.
    single_stratum = [("a", 1, 0)] * 59 + [("a", 0, 5000)]
    for rows, certified_lang in (
        (single_stratum, "a"),
        (single_stratum + [(None, 1, 0)] * 72 + [(None, 0, 5000)], None),
    ):
        metrics_df = make_measures_with_symbol_rates(
            spark, [*rows, (certified_lang, None, 100), (certified_lang, None, 101)]
        )
        cutoffs = calibrate_cutoffs(metrics_df, metrics_df)
        assert tuples(cutoffs, "stratum", "scale") == [(certified_lang, 1.0)]
        rejected_df = evaluate_rules(metrics_df, cutoffs).where("NOT kept")
        assert tuples(rejected_df, "lang", "n_symbols", "rejected_by") == [
            (certified_lang, 101, "symbols"),
            (certified_lang, 5000, "symbols"),
        ]


def test_calibration_ignores_duplicate_texts(spark):
    metrics_df = make_measures_with_symbol_rates(spark, [("a", 1, 0)] * 500).withColumn(
        "text_hash", F.lit(0)
    )
    assert calibrate_cutoffs(metrics_df, metrics_df).count() == 0


def test_query_keeps_high_quality_and_rejects_low_quality_documents(spark, sample_dir):
    result = rule_verdicts(spark, sample_dir)
    docs = support.stored(sample_dir, "documents")
    expected = sorted((doc["doc_id"], *reference_counts(doc["text"])) for doc in docs)
    assert tuples(result, "doc_id", *COUNT_COLUMNS) == expected
    assert result.where("base_failed AND kept").count() == 0
    passed_by_id = dict(tuples(result.where("NOT base_failed"), "doc_id", "kept"))
    english_ids = {doc["doc_id"] for doc in docs if doc["lang"] == "en"}
    labels = [
        row
        for row in support.stored(sample_dir, "labels")
        if row["doc_id"] in passed_by_id
    ]
    good_passed = [passed_by_id[row["doc_id"]] for row in labels if row["quality"]]
    bad_passed = [
        passed_by_id[row["doc_id"]]
        for row in labels
        if not row["quality"] and row["doc_id"] in english_ids
    ]
    assert sum(good_passed) >= 0.99 * len(good_passed) and sum(bad_passed) <= 0.1 * len(
        bad_passed
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    label_rows = [(1, 1), (1, 1), (1, 0), (None, 1), (6, None), (7, 9), (99, 1)]
    labels = create_small_df(spark, label_rows, "doc_id bigint, quality int")
    cutoffs = calibrate_cutoffs(add_quality_metrics(docs), labels)
    support.assert_extra_columns_preserved(
        evaluate_rules(add_quality_metrics(docs), cutoffs), "text_hash"
    )
    filtered_df = drop_rejected(docs, cutoffs)
    assert filtered_df.columns == docs.columns
    assert [doc_id for (doc_id,) in tuples(filtered_df, "doc_id")] == [
        None,
        1,
        1,
        2,
        6,
        7,
        7,
    ]
    empty_df = make_edge_case_documents(spark, [])
    assert (
        drop_rejected(
            empty_df, calibrate_cutoffs(add_quality_metrics(empty_df), labels.limit(0))
        ).count()
        == 0
    )
