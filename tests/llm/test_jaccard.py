"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from reelmood.llm import metric_join
from reelmood.llm.components import find_connected_components
from reelmood.llm.frames import ScratchDir
from reelmood.llm.jaccard import drop_near_duplicates, find_similarity_components
from reelmood.llm.queries import similar_documents
from reelmood.llm.shared_keys import build_key_batch
from reelmood.workspace import create_small_df
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_ROWS,
    corpus,
    apply_random_edits,
    make_edge_case_documents,
    random_text,
    stored,
)
from tests.support import tuples


def reference_clusters(texts, n: int, threshold: Fraction) -> list[tuple]:
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - n, 0) + 1) if words else ()
        sets.append({tuple(words[start : start + n]) for start in starts})
    roots, degrees = list(range(len(sets))), [0] * len(sets)
    for a, b in combinations(range(len(sets)), 2):
        overlap = len(sets[a] & sets[b])
        if overlap and overlap >= threshold * (len(sets[a]) + len(sets[b]) - overlap):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            low, high = sorted((roots[a], roots[b]))
            roots = [low if root == high else root for root in roots]
    return list(zip(range(len(sets)), map(len, sets), roots, degrees))


def test_similar_documents_matches_brute_force(spark, tiny_dir):
    docs = sorted(stored(tiny_dir, "documents"), key=lambda doc: doc["doc_id"])
    expected = reference_clusters([doc["text"] for doc in docs], 4, Fraction(85, 100))
    assert tuples(similar_documents(spark, tiny_dir)) == expected


@pytest.mark.parametrize("block_load", [metric_join.BLOCK_LOAD, 4_000])
def test_handles_clusters_chains_and_boundaries_regardless_of_partitioning(
    spark, monkeypatch, block_load
):
    chain_words = random_text(400, 1).split()
    boilerplate = random_text(60, 2)
    texts = [apply_random_edits(random_text(250, 3), n % 7, n) for n in range(90)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 2)]
    texts += [f"{boilerplate} {random_text(n, 100 + n)}" for n in range(40)]
    # Sharing 80 of 100 shingles is exactly at the threshold; sharing 79 is just below it.
    texts += [
        random_text(104, 4),
        random_text(84, 4),
        random_text(104, 5),
        random_text(83, 5),
    ]
    texts += ["One Two", "one\ttwo\n", "one two three", "É", "é", "", None, None, " "]
    random.Random(0).shuffle(texts)

    split_calls = []
    original_split = metric_join._split
    monkeypatch.setattr(
        metric_join,
        "_split",
        lambda *args: split_calls.append(args) or original_split(*args),
    )
    components = find_similarity_components(corpus(spark, texts), block_load=block_load)
    assert tuples(components) == reference_clusters(texts, 5, Fraction(4, 5))
    assert bool(split_calls) == (block_load < metric_join.BLOCK_LOAD)
    deduplicated_df = drop_near_duplicates(corpus(spark, texts), block_load=block_load)
    assert tuples(deduplicated_df, "doc_id") == sorted(
        set(tuples(components, "component_id"))
    )


@pytest.fixture
def residents(monkeypatch) -> list[int]:
    """Record how many distinct texts require pairwise comparison in each join."""
    counts = []
    original_join_tiles = metric_join._join_tiles

    def join_tiles_spy(tiles, threshold):
        counts.append(tiles.filter("resides").select("node").distinct().count())
        return original_join_tiles(tiles, threshold)

    monkeypatch.setattr(metric_join, "_join_tiles", join_tiles_spy)
    return counts


def test_links_dense_cluster_without_pairwise_comparison(spark, residents):
    cluster = [apply_random_edits(random_text(300, 1), 1, n) for n in range(200)]
    outliers = [apply_random_edits(random_text(300, 1), 6, n) for n in range(5)]
    texts = cluster + cluster[:20] + outliers
    components = find_similarity_components(corpus(spark, texts), block_load=8_000)
    assert tuples(components) == reference_clusters(texts, 5, Fraction(4, 5))
    assert residents == [len(outliers)]


def test_deduplicates_sparse_cluster_without_pairwise_comparison(spark, residents):
    # Cluster members match the original but rarely each other. Outliers match one member or none.
    cluster = [apply_random_edits(random_text(300, 1), 5, n) for n in range(200)]
    outliers = [
        apply_random_edits(text, 5, 500 + n) for n, text in enumerate(cluster[:4])
    ]
    outliers += [apply_random_edits(random_text(300, 1), 12, 600 + n) for n in range(4)]
    texts = [*outliers, *cluster, random_text(300, 1)]

    deduplicated_df = drop_near_duplicates(corpus(spark, texts), block_load=8_000)
    roots = {(root,) for _, _, root, _ in reference_clusters(texts, 5, Fraction(4, 5))}
    assert (
        tuples(deduplicated_df, "doc_id")
        == sorted(roots)
        == [(0,), (4,), (5,), (6,), (7,)]
    )
    assert 0 < residents[0] <= len(outliers)


def test_handles_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (9, support.LONG_TEXT + " end", None, None, None)]
    docs = make_edge_case_documents(spark, rows)
    assert tuples(
        find_similarity_components(docs), "doc_id", "component_id", "n_links"
    ) == [
        (None, None, 0),
        (None, 7, 1),
        *[(1, 1, 2)] * 2,
        (2, 1, 2),
        *((n, n, 0) for n in (3, 4, 5)),
        (6, 6, 1),
        (7, 7, 0),
        (7, 7, 1),
        (8, 8, 0),
        (9, 6, 1),
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [doc_id for (doc_id,) in tuples(deduplicated_df, "doc_id")] == [
        None,
        1,
        3,
        4,
        5,
        6,
        7,
        7,
        8,
    ]
    support.assert_extra_columns_preserved(deduplicated_df)


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert find_similarity_components(make_edge_case_documents(spark, [])).count() == 0
    with pytest.raises(ValueError):
        find_similarity_components(make_edge_case_documents(spark), threshold=0)


def test_finds_connected_components_of_shuffled_chain_and_star(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((999, n) for n in range(500, 600)), (7, 7)]
    with ScratchDir(spark, "test") as scratch:
        components = tuples(
            find_connected_components(
                create_small_df(spark, edges, "a int, b int"), scratch
            )
        )
    assert components == [(n, 0) for n in range(1, 200)] + [
        (n, 500) for n in [*range(501, 600), 999]
    ]


def test_hot_key_does_not_cause_skew():
    batch = build_key_batch(np.zeros(1_000, np.uint64), np.arange(1_000))
    assert np.unique(batch["lane"], return_counts=True)[1].max() <= 2
    assert all(batch["is_shared"].to_pylist())
