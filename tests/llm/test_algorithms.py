"""The algorithms that run inside tasks, against their textbook versions."""

import random
from fractions import Fraction
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmood.llm import chaining, voronoi
from reelmood.llm.edits import find_best_match, edit_distance
from reelmood.llm.hilbert import hilbert_index
from reelmood.llm.mincut import solve_min_cut
from reelmood.llm.neighbourhoods import compute_signatures
from reelmood.llm.passages import find_minimizers
from reelmood.llm.ragged import RaggedArray, sizes_to_offsets
from reelmood.llm.words import SpanHasher, mix64, shingle_sets, split_words
from tests.llm.support import reference_edit_distance_row, words_of

deterministic_settings = settings(deadline=None, derandomize=True, database=None)
TEXTS = st.lists(
    st.none() | st.text("aAÉé \n\x0b\x1c\xa0\0😀", max_size=60), max_size=6
)


def make_ragged(rows) -> RaggedArray:
    values = np.array([value for row in rows for value in row], np.uint64)
    return RaggedArray(
        values, sizes_to_offsets(np.array([len(row) for row in rows], np.int64))
    )


@deterministic_settings
@given(TEXTS, st.integers(1, 3))
def test_ngrams_have_equal_hashes_exactly_when_they_are_equal(texts, n):
    grams = SpanHasher(split_words(pa.array(texts, pa.string())).hashes).ngrams(n)
    plain = [list(zip(*(words_of(text)[k:] for k in range(n)))) for text in texts]
    assert grams.sizes.tolist() == list(map(len, plain))
    pairs = set(zip(sum(plain, []), grams.values.tolist()))
    assert (
        len(pairs)
        == len({gram for gram, _ in pairs})
        == len({code for _, code in pairs})
    )


def test_long_words_differ_by_their_last_byte_and_by_the_order_of_their_parts():
    words = [
        "a" * 999 + "b",
        "a" * 999 + "c",
        "abcdefgh12345678",
        "12345678abcdefgh",
        "a",
        "a\0",
    ]
    assert shingle_sets(pa.array([" ".join(words * 2)]), 1).sizes.tolist() == [
        len(words)
    ]


@deterministic_settings
@given(st.text("abc", max_size=80), st.text("abc", max_size=80))
def test_bit_parallel_distances_match_the_edit_matrix(pattern, text):
    assert (
        edit_distance(pattern, text)
        == reference_edit_distance_row(pattern, text, anchored=True)[-1]
    )
    row, (distance, start, end) = reference_edit_distance_row(
        pattern, text, False
    ), find_best_match(pattern, text)
    assert (distance, end) == (min(row), row.index(min(row)))
    assert (
        reference_edit_distance_row(pattern, text[start:end], anchored=True)[-1]
        == distance
    )


@pytest.mark.parametrize("seed", range(60))
def test_the_cut_is_the_cheapest_labelling_with_the_least_content(seed):
    draw = random.Random(seed)
    wishes = [draw.randint(-6, 6) for _ in range(draw.randint(0, 9))]
    pairs = combinations(range(len(wishes)), 2)
    edges = [(a, b, draw.randint(0, 4)) for a, b in pairs if draw.random() < 0.4]

    def cost(labels):
        against = sum(
            abs(wish) for wish, label in zip(wishes, labels) if (wish > 0) != label
        )
        return against + sum(c for a, b, c in edges if labels[a] != labels[b]), sum(
            labels
        )

    best = min(product((False, True), repeat=len(wishes)), key=cost)
    assert tuple(solve_min_cut(wishes, edges)) == best


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_the_curve_visits_every_cell_by_single_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    places = hilbert_index(cells, bits)
    assert sorted(places) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(axis=1)) == {1}


@deterministic_settings
@given(
    st.sets(
        st.tuples(st.integers(0, 200), st.integers(0, 200), st.integers(1, 9)),
        min_size=1,
    )
)
def test_fenwick_chaining_matches_the_quadratic_recurrence(found):
    matches, expected = sorted(found), []
    for x, y, length in matches:
        gains = [
            score - chaining.GAP_COST * (x - px - n + y - py - n)
            for score, (px, py, n) in zip(expected, matches)
            if px + n <= x and py + n <= y
        ]
        expected.append(length + max([0, *gains]))
    assert chaining.compute_chain_scores(matches)[0] == pytest.approx(expected)
    assert sorted(sum(chaining.build_chains(matches, max_gap=50), [])) == matches


@deterministic_settings
@given(
    st.lists(st.lists(st.integers(0, 5), max_size=12), max_size=4), st.integers(1, 5)
)
def test_minimizers_are_the_least_of_every_window(rows, window):
    values, expected = make_ragged(rows), set()
    for offset, row in zip(values.offsets, rows):
        for start in range(len(row) - window + 1):
            least = min(row[start : start + window])
            expected |= {
                offset + n for n in range(start, start + window) if row[n] == least
            }
    assert find_minimizers(values, window).tolist() == sorted(expected)


@pytest.mark.parametrize("among_residents", [True, False])
def test_voronoi_recursion_finds_each_link_once_and_saves_comparisons(
    monkeypatch, among_residents
):
    draw = random.Random(0)
    compared = []
    reaches = voronoi._reaches
    starts = [draw.randrange(300) for _ in range(400)]
    sets = [set(range(start, start + draw.randint(95, 105))) for start in starts]
    resides = np.arange(len(sets)) % 4 > 0

    def counting(few, many, threshold):
        compared.append(len(few) * len(many))
        return reaches(few, many, threshold)

    monkeypatch.setattr(voronoi, "LEAF_RESIDENTS", 8)
    monkeypatch.setattr(voronoi, "_reaches", counting)
    found = voronoi.find_similar_pairs(
        make_ragged(sets), resides, among_residents, Fraction(9, 10)
    )
    assert sorted(tuple(sorted(pair)) for batch in found for pair in zip(*batch)) == [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if 10 * len(sets[a] & sets[b]) >= 9 * len(sets[a] | sets[b])
        and (resides[a] != resides[b] or (among_residents and resides[a]))
    ]
    assert sum(compared) < 0.6 * (300 * 100 + among_residents * 300 * 150)


@pytest.mark.parametrize("threshold", [*map(Fraction, ("1/3", "4/5", "17/20", "1"))])
def test_sets_at_the_threshold_share_more_signatures_than_either_may_pass_over(
    threshold,
):
    for size in [*range(1, 40), *range(200, 700, 7), 5_000]:
        shingles = mix64(np.arange(int(size / threshold)) + 10_000 * size)
        sets = make_ragged([sorted(shingles[:size]), sorted(shingles)])
        keys, rows, classes, spare = compute_signatures(sets, threshold)
        common = np.isin(keys, np.intersect1d(keys[rows == 0], keys[rows == 1]))
        common &= classes == classes[rows == 0].max()
        assert common.sum() // 2 > spare[common].max()
