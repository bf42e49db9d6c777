"""Test contamination detection against brute-force edit distances for all document-item pairs."""

import pytest

from reelmood.llm.decontamination import (
    BLOCK_BYTES,
    drop_contaminated,
    find_contamination,
)
from reelmood.llm.queries import benchmark_leaks
from reelmood.workspace import create_small_df
from tests.llm import support
from tests.llm.support import (
    LONG_TEXT,
    corpus,
    apply_random_edits,
    make_edge_case_documents,
    random_text,
    stored,
)
from tests.support import get_physical_plan, tuples


def make_benchmark(spark, items):
    return create_small_df(spark, items, "item_id bigint, text string")


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 400])
def test_finds_exactly_the_matches_within_edit_budget(spark, block_bytes):
    items = [random_text(num_words, num_words) for num_words in (5, 9, 14, 30, 70)] + [
        "ab cd " * 8
    ]
    texts = [
        f"{random_text(n % 3 * 20, 200 + n)} {apply_random_edits(item, n % 20 * len(item) // 250, n)} "
        + random_text(n % 4, 9)
        for item in items
        for n in range(30)
    ]
    distances = [
        (
            doc_id,
            item_id,
            min(
                support.reference_edit_distance_row(
                    item.split(), text.split(), anchored=False
                )
            ),
        )
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    ]
    expected = [row for row in distances if row[2] <= len(items[row[1]].split()) // 5]
    benchmark = make_benchmark(spark, enumerate(items))
    matches = find_contamination(
        corpus(spark, texts), benchmark, block_bytes=block_bytes
    ).toArrow()
    assert tuples(matches, "doc_id", "item_id", "edits") == expected
    assert len(texts) / 2 < len(expected) < len(texts)
    for row in matches.to_pylist():
        span = texts[row["doc_id"]].split()[row["start_word"] : row["end_word"]]
        item = items[row["item_id"]].split()
        assert (
            support.reference_edit_distance_row(item, span, anchored=True)[-1]
            == row["edits"]
        )


def test_matching_ignores_case_punctuation_and_whitespace(spark):
    items = [(1, "What's the capital of Österreich?"), (2, "今天的天气非常好吗朋友")]
    texts = [
        "Q: “WHAT’S the capital—of ÖSTERREICH”",
        "他问今天的天气非常坏吗朋友们",
        "the capital",
    ]
    matches = find_contamination(corpus(spark, texts), make_benchmark(spark, items))
    assert tuples(matches, "doc_id", "item_id", "edits") == [(0, 1, 0), (1, 2, 1)]


def test_benchmark_leaks_finds_exact_matches_without_shuffle(spark, sample_dir):
    items = stored(sample_dir, "benchmark")
    matches = benchmark_leaks(spark, sample_dir)
    exact_matches = {
        (doc["doc_id"], item["item_id"])
        for doc in stored(sample_dir, "documents")
        for item in items
        if item["text"] in doc["text"]
    }
    assert exact_matches and exact_matches <= set(
        tuples(matches.filter("edits = 0"), "doc_id", "item_id")
    )
    assert matches.count() < 1.5 * len(exact_matches)
    assert "Exchange" not in get_physical_plan(matches)


def test_handles_edge_case_rows(spark):
    items = [(1, random_text(20, 1001))] * 2 + [
        (None, LONG_TEXT[-49:]),
        (2, random_text(10, 1002)),
    ]
    benchmark = make_benchmark(
        spark, [*items, (3, None), (4, ""), (5, random_text(4, 1003))]
    )
    docs = make_edge_case_documents(spark)
    assert tuples(
        find_contamination(docs, benchmark), "doc_id", "item_id", "end_word"
    ) == [
        (None, 2, 10),
        *[(1, 1, 20)] * 2,
        (2, 1, 20),
        (6, None, 120_000),
        (7, 2, 10),
    ]
    clean_df = drop_contaminated(docs, benchmark)
    assert [doc_id for (doc_id,) in tuples(clean_df, "doc_id")] == [None, 3, 4, 5, 7, 8]
    support.assert_extra_columns_preserved(clean_df)


def test_reports_first_span_when_edit_distances_tie(spark):
    docs = corpus(
        spark, [f"{random_text(10, 1)} {random_text(30, 2)} {random_text(10, 1)}"]
    )
    matches = find_contamination(docs, make_benchmark(spark, [(1, random_text(10, 1))]))
    assert tuples(matches, "start_word", "end_word") == [(0, 10)]


def test_handles_empty_inputs(spark):
    docs = make_edge_case_documents(spark)
    benchmark = make_benchmark(spark, [(1, random_text(20, 1001))])
    assert (
        find_contamination(make_edge_case_documents(spark, []), benchmark).count() == 0
    )
    assert drop_contaminated(docs, make_benchmark(spark, [])).count() == docs.count()
