"""Detect exact and approximate matches of benchmark items in a corpus.

An item with a budget of k word edits is split into k + 1 segments. By the pigeonhole principle, any
match contains at least one segment unchanged. Exact segment hits identify candidate windows, which
are verified with Myers's edit distance algorithm. The segment index is broadcast to avoid shuffling
the documents.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmood.llm.edits import find_best_match
from reelmood.llm.ragged import RaggedArray, sizes_to_offsets, concat_ranges
from reelmood.llm.words import SpanHasher, apply_text_udf, slices_by_size, split_words
from reelmood.workspace import materialize

# Approximate text size of a benchmark block. Each block requires one pass over the corpus.
BLOCK_BYTES = 32 << 20

_FIELDS = ("item_id", "item_words", "error_budget", "edits", "start_word", "end_word")
_FILTER_BITS = 23
_HIT_BATCH_SIZE = 1 << 20

_ALPHANUMERIC_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
)
_NON_ASCII_PUNCTUATION = r"[^\p{L}\p{M}\p{N}\x00-\x7f]"
_UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.2,
    min_words: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per document and matching benchmark item (``item_id``, ``text``).

    A document matches an item of n words if it has a span within ``error_rate * n`` word
    insertions, deletions or substitutions of the item. Words are lowercased alphanumeric runs; in
    scripts without spaces, each character is a word. The output has ``doc_id``, ``item_id``,
    ``item_words``, ``error_budget``, and the closest span's ``edits``, ``start_word`` and
    ``end_word`` (0-based, end-exclusive). Ties go to the earliest span.

    Items shorter than ``min_words``, including nulls, are not evidence of leakage and never match.
    Documents that are null or have no words never match either. Texts are never truncated.
    Benchmark items are deduplicated, duplicate documents are each reported, and null IDs are
    preserved. Other columns are ignored. The result is empty if either input is empty.
    """
    results = [
        docs.select("doc_id", F.inline(matches))
        for matches in _build_match_columns(
            benchmark, error_rate, min_words, block_bytes
        )
    ]
    return reduce(
        DataFrame.union,
        [*(materialize(df, "leaks") for df in results[:-1]), results[-1]],
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.2,
    min_words: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` would flag, preserving all columns."""
    for block, matches in enumerate(
        _build_match_columns(benchmark, error_rate, min_words, block_bytes)
    ):
        # Materialize between blocks so each task holds at most one block's index.
        docs = (materialize(docs, "clean") if block else docs).filter(
            F.size(matches) == 0
        )
    return docs


def _build_match_columns(
    benchmark: DataFrame, error_rate: float, min_words: int, block_bytes: int
) -> Iterator[Column]:
    """Yield one array column per benchmark block, listing each document's matches."""
    if not 0 <= error_rate < 1 or min_words < 1:
        raise ValueError(
            "the error rate must be from 0 to below 1, and an item needs a word"
        )
    items = benchmark.selectExpr(
        "bigint(item_id)", "make_valid_utf8(text) AS text"
    ).distinct()
    total_bytes = items.selectExpr(
        "coalesce(sum(coalesce(octet_length(text), 0) + 16), 1)"
    ).first()[0]
    num_blocks = -(-total_bytes // block_bytes)
    result_type = f"array<struct<{', '.join(f'{name}: bigint' for name in _FIELDS)}>>"
    for block in range(num_blocks):
        table = items.filter(
            f"pmod(xxhash64(item_id, text), {num_blocks}) = {block}"
        ).toArrow()
        index = benchmark.sparkSession.sparkContext.broadcast(
            _build_index(table, error_rate, min_words)
        )
        yield apply_text_udf(
            lambda texts, index=index: _find_matches(texts, index.value), result_type
        )


def _hash_normalized_words(texts: pa.Array) -> RaggedArray:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION, " "
    )
    normalized = pc.replace_substring_regex(normalized, _UNSPACED_SCRIPTS, r" \0 ")
    return split_words(normalized, _ALPHANUMERIC_TABLE).hashes


def _build_index(items: pa.Table, error_rate: float, min_words: int) -> dict:
    """Build an index of the items' words, edit budgets and hash-sorted segments."""
    words = _hash_normalized_words(items["text"])
    budgets = np.minimum(
        (words.sizes * error_rate + 1e-9).astype(np.int64), words.sizes - 1
    )
    counts = np.where(words.sizes >= min_words, budgets + 1, 0)
    item = np.repeat(np.arange(len(words)), counts)
    segment = concat_ranges(0, counts)
    starts, ends = (
        words.sizes[item] * n // counts[item] for n in (segment, segment + 1)
    )
    hashes = SpanHasher(words).spans(words.offsets[item] + starts, ends - starts)
    order = np.argsort(hashes)
    hash_filter = np.zeros(1 << _FILTER_BITS, bool)
    hash_filter[hashes >> (64 - _FILTER_BITS)] = True
    return {
        "ids": items["item_id"].to_pylist(),
        "words": (words.values, words.offsets),
        "budgets": budgets,
        "lengths": np.unique(ends - starts).tolist(),
        "may_be_piece": hash_filter,
        "hashes": hashes[order],
        "items": item[order],
        "starts": starts[order],
    }


def _find_exact_hits(words: RaggedArray, index: dict) -> Iterator[np.ndarray]:
    """Yield sorted batches of (row, item, implied item start) for all exact segment hits."""
    hasher = SpanHasher(words)
    for length in index["lengths"]:
        ngrams = hasher.ngrams(length)
        positions = np.flatnonzero(
            index["may_be_piece"][ngrams.values >> (64 - _FILTER_BITS)]
        )
        first = np.searchsorted(index["hashes"], ngrams.values[positions], "left")
        counts = (
            np.searchsorted(index["hashes"], ngrams.values[positions], "right") - first
        )
        for batch in slices_by_size(counts, _HIT_BATCH_SIZE):
            segment = concat_ranges(first[batch], counts[batch])
            pos = np.repeat(positions[batch], counts[batch])
            row = np.searchsorted(ngrams.offsets, pos, "right") - 1
            start = pos - ngrams.offsets[row] - index["starts"][segment]
            yield np.unique(
                np.stack([row, index["items"][segment], start], axis=1), axis=0
            )


def _find_candidate_windows(
    hits: np.ndarray, sizes: np.ndarray, budgets: np.ndarray
) -> Iterator[tuple[int, ...]]:
    """Return merged (row, item, start, end) windows covering every match containing these hits."""
    row, item, start = hits.T
    low = np.maximum(start - budgets[item], 0)
    high = start + sizes[item] + budgets[item]
    is_start = np.ones(len(hits), bool)
    is_start[1:] = (
        (row[1:] != row[:-1]) | (item[1:] != item[:-1]) | (low[1:] > high[:-1])
    )
    is_end = np.roll(is_start, -1)
    return zip(
        *(
            v.tolist()
            for v in (row[is_start], item[is_start], low[is_start], high[is_end])
        )
    )


def _find_matches(texts: pa.Array, index: dict) -> pa.Array:
    words = _hash_normalized_words(texts)
    items = RaggedArray(*index["words"])
    sizes, budgets = items.sizes, index["budgets"]
    best_matches: dict[tuple[int, int], tuple[int, int, int]] = {}
    for hits in _find_exact_hits(words, index):
        for row, item, low, high in _find_candidate_windows(hits, sizes, budgets):
            edits, start, end = find_best_match(
                items[item].tolist(), words[row][low:high].tolist()
            )
            if edits <= budgets[item]:
                match = (edits, low + end, low + start)
                best_matches[row, item] = min(
                    match, best_matches.get((row, item), match)
                )
    records = [
        (index["ids"][item], sizes[item], budgets[item], edits, start, end)
        for (_, item), (edits, end, start) in sorted(best_matches.items())
    ]
    match_counts = np.bincount(
        np.array([row for row, _ in best_matches], np.int64), minlength=len(words)
    )
    values = pa.array(records, pa.struct([(name, pa.int64()) for name in _FIELDS]))
    return pa.ListArray.from_arrays(
        sizes_to_offsets(match_counts).astype(np.int32), values
    )
