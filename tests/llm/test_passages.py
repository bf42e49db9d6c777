"""Test repeated passage detection against brute-force 50-word windows and injected edits."""

from collections import defaultdict
from functools import partial

import numpy as np
import pytest

from reelmood.llm import passages as search
from reelmood.llm import shared_seeds, skew
from reelmood.llm.edits import edit_distance
from reelmood.llm.frames import ScratchDir
from reelmood.llm.passages import PassageSettings, remove_passages, repeated_passages
from reelmood.llm.queries import duplicate_passages
from reelmood.llm.words import mix64
from tests.llm import support
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    corpus,
    apply_random_edits,
    make_edge_case_documents,
    random_text,
    words_of,
)
from tests.support import tuples


def assert_complete_and_sound(texts: dict[int, str], passages: list) -> None:
    words_by_doc = {n: words_of(texts[n]) for n in sorted(texts)}
    covered = defaultdict(set)
    first_doc_by_window = {}
    for row in passages:
        words = words_by_doc[row.doc_id][row.start_word : row.end_word]
        source_words = words_by_doc[row.source_doc_id][
            row.source_start_word : row.source_end_word
        ]
        assert (
            row.source_doc_id < row.doc_id
            and len(words) == row.end_word - row.start_word >= 50
        )
        assert edit_distance(words, source_words) <= row.edits <= 0.2 * len(words)
        covered[row.doc_id].update(range(row.start_word, row.end_word))
    for doc_id, words in words_by_doc.items():
        for start in range(len(words) - 49):
            if (
                first_doc_by_window.setdefault(
                    hash(tuple(words[start : start + 50])), doc_id
                )
                < doc_id
            ):
                assert covered[doc_id].issuperset(range(start, start + 50)), (
                    doc_id,
                    start,
                )


def test_query_covers_all_exact_repeats(spark, sample_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in support.stored(sample_dir, "documents")
    }
    passages = duplicate_passages(spark, sample_dir).collect()
    assert any(row.edits for row in passages)
    assert_complete_and_sound(texts, passages)


def test_detects_edge_case_repeats(spark):
    words = random_text(50, 1).split()
    # Every short seed of this passage first occurs in one of two documents that contain only part of it.
    texts = [
        " ".join(part) for part in (words[:49], words[1:], words + ["x"], ["y"] + words)
    ]
    texts += [
        f"{random_text(n, 100 + n)} u{n} {random_text(55, 2)} v{n}" for n in range(40)
    ]
    texts += [f"u{n} {random_text(49, 3)} v{n}" for n in range(2)]
    texts += [apply_random_edits(random_text(400, 4), n % 9, n) for n in range(30)]
    texts += [
        "la " * 60,
        "la " * 500,
        f"{random_text(20, 5)} " * 4,
        f"{random_text(20, 5)} " * 9,
    ]
    passages = repeated_passages(corpus(spark, texts)).collect()
    assert_complete_and_sound(dict(enumerate(texts)), passages)
    assert sum(texts[row.doc_id] == "la " * 500 for row in passages) <= 10
    assert sorted(row[:4] for row in passages if row.doc_id < 46) == [
        (3, 2, 1, 51),
        *((4 + n, 4, n + 1, n + 56) for n in range(1, 40)),
    ]


def test_detects_full_edited_passage_without_long_exact_match(spark):
    original = random_text(200, 1).split()
    edited = [*original[:30], "new", *original[30:65], *original[67:100]]
    edited += ["a", "b", *original[102:]]
    edited[135], edited[170] = "other", "words"
    texts = [
        f"{random_text(33, 2)} {' '.join(original)} end",
        f"Start,\n{' '.join(edited)}  the rest.",
    ]
    docs = corpus(spark, texts)
    passages = repeated_passages(docs)
    assert tuples(passages.drop("text_digest")) == [(1, 0, 1, 200, 33, 233, 7)]
    assert tuples(remove_passages(docs, passages)) == [
        (0, texts[0]),
        (1, "Start,\nthe rest."),
    ]


@pytest.mark.parametrize("quotes", [1, 12])
def test_finds_source_of_edited_passage_despite_earlier_fragments(
    spark, monkeypatch, quotes
):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 5)
    original = random_text(80, 1).split()
    doc_words = [
        [f"own{n}", *part]
        for n in range(quotes)
        for part in (original[:49], original[31:])
    ]
    doc_words += [original, [*original[:40], "changed", *original[41:]]]
    passages = repeated_passages(corpus(spark, map(" ".join, doc_words)))
    assert tuples(passages.drop("text_digest")) == [
        (2 * quotes + 1, 2 * quotes, 0, 80, 0, 80, 1)
    ]


def test_detects_full_short_passages_with_evenly_spaced_edits(spark):
    texts, expected = [], []
    for n, (size, num_edits) in enumerate(
        [(50, 10), (60, 6), (75, 15), (100, 10), (100, 20)] * 4
    ):
        original = random_text(size, n).split()
        edit_positions = {
            (2 * i + 1) * size // (2 * num_edits) for i in range(num_edits)
        }
        edited = [
            f"edit{n}" if pos in edit_positions else word
            for pos, word in enumerate(original)
        ]
        texts += [" ".join(original), " ".join([f"own{n}"] * n + edited)]
        expected.append((2 * n + 1, 2 * n, n, n + size, 0, size, num_edits))
    assert (
        tuples(repeated_passages(corpus(spark, texts)).drop("text_digest")) == expected
    )


def test_dense_seed_length_decreases_with_error_rate():
    lengths = [
        PassageSettings(error_rate=rate).dense_seed_words for rate in (0, 0.1, 0.2, 0.3)
    ]
    assert lengths == [25, 7, 4, 3]


def test_insertion_splits_passage_only_if_both_parts_meet_min_length(spark):
    texts = []
    for n, (before, after) in enumerate([(45, 45), (60, 30), (60, 60)]):
        words = random_text(before + after, n).split()
        texts += [
            " ".join(words),
            " ".join(words[:before] + [f"new{n}"] * 11 + words[before:]),
        ]
    assert tuples(repeated_passages(corpus(spark, texts)).drop("text_digest")) == [
        (1, 0, 0, 101, 0, 90, 11),
        (3, 2, 0, 101, 0, 90, 11),
        (5, 4, 0, 60, 0, 60, 0),
        (5, 4, 71, 131, 60, 120, 0),
    ]


def test_seeds_are_packed_before_shuffle(spark, monkeypatch):
    docs = corpus(spark, [random_text(5_000, n) for n in range(20)])
    row_counts = []
    original_map_in_arrow = type(docs).mapInArrow

    def spy_map_in_arrow(df, *args):
        mapped_df = original_map_in_arrow(df, *args)
        if "text" in df.columns:
            row_counts.append(mapped_df.count())
        return mapped_df

    monkeypatch.setattr(type(docs), "mapInArrow", spy_map_in_arrow)
    assert repeated_passages(docs).isEmpty()
    assert 0 < sum(row_counts) < 20 * 5_000 / 2


def test_long_repeats_match_packed_seeds_and_emit_merged_runs(spark, monkeypatch):
    docs = corpus(spark, [f"own{n} {random_text(5_000, n % 2)}" for n in range(20)])
    row_counts = {}
    original_map_in_arrow = type(docs).mapInArrow
    original_chains = search._chains

    def spy_map_in_arrow(df, *args):
        mapped_df = original_map_in_arrow(df, *args)
        if "seeds" in df.columns:
            row_counts["seeds"] = mapped_df.count()
        return mapped_df

    def spy_chains(matches, *args):
        row_counts.setdefault("matches", matches.count())
        return original_chains(matches, *args)

    monkeypatch.setattr(type(docs), "mapInArrow", spy_map_in_arrow)
    monkeypatch.setattr(search, "_chains", spy_chains)
    passages = tuples(repeated_passages(docs).drop("text_digest"))
    assert passages == [(n, n % 2, 1, 5_001, 1, 5_001, 0) for n in range(2, 20)]
    assert (
        0 < row_counts["seeds"] < 5_000 and 0 < row_counts["matches"] <= 20 * 5_000 / 10
    )


def test_source_propagates_to_matching_rows_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(shared_seeds, "SEEDS_AT_ONCE", 8)

    def extract_seeds(batch):
        for ids in np.array_split(batch["id"].to_numpy()[::-1], 3):
            row_ids = ids.repeat(3)
            offsets = np.tile(np.int32([0, 4, 9]), len(ids))
            positions = offsets + row_ids.astype(np.int32)
            seed_cols = {
                "row": row_ids,
                "position": positions,
                "length": np.full_like(offsets, 4),
            }
            source_cols = {
                "source_doc_id": row_ids // 2,
                "source_row": row_ids,
                "source_position": positions,
            }
            yield {"key": mix64(offsets.astype(np.int64))} | seed_cols | source_cols

    matches = shared_seeds.find_first_matches(
        spark.range(0, 60, 1, 4), extract_seeds, 180
    )
    runs = ((0, 8), (9, 4))
    assert tuples(matches) == [
        (n, n + x, size, 0, 0, x) for n in range(2, 60) for x, size in runs
    ]


def test_marks_flag_seeds_shared_with_earlier_or_later_documents(spark, monkeypatch):
    monkeypatch.setattr(shared_seeds, "SEEDS_AT_ONCE", 8)
    texts = [
        f"{random_text(6, n % 7)} a stock line {random_text(3, 100 + n)} la la la"
        for n in range(40)
    ]
    bigrams = [list(zip(text.split(), text.split()[1:])) for text in texts]
    expected = []
    for n, doc_bigrams in enumerate(bigrams):
        earlier, later = sum(bigrams[:n], []), sum(bigrams[n + 1 :], [])
        expected.append(
            (
                n,
                bytes(
                    (bigram in earlier) + 2 * (bigram in later)
                    for bigram in doc_bigrams
                ),
            )
        )
    extract_seeds = partial(search._extract_short_seeds, length=2, window=1)
    total_chars = sum(map(len, texts))
    with ScratchDir(spark, "marks") as scratch:
        marks = shared_seeds.mark_shared_seeds(
            corpus(spark, texts), total_chars, extract_seeds, 1, scratch
        )
        assert (
            sorted((row.doc_id, bytes(row.marks)) for row in marks.collect())
            == expected
        )


def test_short_single_word_runs_are_aligned_only_for_candidate_passages(
    spark, monkeypatch
):
    # These synthetic texts deliberately resemble low-quality content.
    texts = [f"before{n} " * 30 + "la " * 45 + f"after{n} " * 30 for n in range(40)]
    texts += [
        "la " * 45 + "edit after7 edit after7 after7",
        "la " * 30 + "x " * 5 + "la " * 15,
    ]
    original_aligned = search._aligned
    pair_counts = []

    def spy_aligned(chains, *args):
        pair_counts.append(chains.select("row", "source_row").distinct().count())
        return original_aligned(chains, *args)

    monkeypatch.setattr(search, "_aligned", spy_aligned)
    passages = repeated_passages(corpus(spark, texts)).collect()
    assert_complete_and_sound(dict(enumerate(texts)), passages)
    assert sorted(row[:4] for row in passages) == [(40, 7, 0, 50), (41, 0, 0, 50)]
    assert max(pair_counts) <= 2 * len(texts)


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(
        spark, [*EDGE_CASE_ROWS, (9, f"own {LONG_TEXT[-499:]}", None, None, None)]
    )
    passages = repeated_passages(docs)
    assert tuples(passages.drop("text_digest")) == [
        (2, 1, 0, 80, 0, 80, 0),
        (9, 6, 1, 101, 119_900, 120_000, 0),
    ]
    deduplicated_df = remove_passages(docs, passages)
    expected = [
        (n, {2: "", 9: "own "}.get(n, text))
        for n, text in tuples(docs, "doc_id", "text")
    ]
    assert tuples(deduplicated_df, "doc_id", "text") == expected
    support.assert_extra_columns_preserved(deduplicated_df)


def test_handles_empty_input_and_rejects_invalid_settings(spark):
    docs = make_edge_case_documents(spark, [])
    assert remove_passages(docs, repeated_passages(docs)).count() == 0
    with pytest.raises(ValueError):
        PassageSettings(min_words=10)
