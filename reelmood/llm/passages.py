"""Detect and remove exact and near-duplicate passages across documents.

1. Each text is reduced to short seeds: its minimizers, the word k-mers with the lowest hash in each
   window. Most texts share too few of them to contain an exact duplicate and skip to step 5.
2. Where all short seeds are shared, every passage-length n-gram also becomes a seed. These long
   seeds guarantee full recall for exact duplicates; the short ones find most near-duplicates.
3. Each seed is joined to its first occurrence, so a passage in n documents produces n matches.
4. Matches between two texts are chained, and each chain is aligned word by word (see ``chaining``).
5. All texts are reseeded densely enough that a passage retains a seed wherever its edits fall.
   Each seed not yet covered by a passage is paired with all its earlier occurrences, since the
   first may be only a fragment. Pairs that pass the context filter (see ``contexts``) are chained
   and aligned.
"""

import math
import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmood.llm import chaining, skew
from reelmood.llm.contexts import ContextFilter, fingerprint_words
from reelmood.llm.frames import (
    ScratchDir,
    broadcast_if_light,
    is_broadcastable,
    lookup,
    unique_column_name,
    text_digest,
)
from reelmood.llm.ragged import (
    RaggedArray,
    sizes_to_offsets,
    concat_ranges,
    find_run_starts,
)
from reelmood.llm.shared_seeds import (
    EARLIER,
    LATER,
    Columns,
    find_first_matches,
    mark_shared_seeds,
)
from reelmood.llm.skew import get_hot_key_salts, salted_join
from reelmood.llm.words import (
    CHUNK_BYTES,
    WORD_PATTERN,
    SpanHasher,
    chunk_batches,
    mix64,
    apply_text_udf,
    slices_by_size,
    split_words,
)
from reelmood.operators.joins import broadcast_if_small

_SPAN_COLUMNS = (
    "start_word",
    "end_word",
    "source_start_word",
    "source_end_word",
    "edits",
)
_WORD_BYTES = 4

# Size of a tile row excluding its context, and the target volume of tile rows per task.
_PLACE_BYTES = 32
_TILE_BYTES_PER_TASK = 16 << 20


@dataclass(frozen=True)
class PassageSettings:
    """Thresholds for duplicate passages and the seed density of the first search stage."""

    min_words: int = 50
    error_rate: float = 0.2
    seed_words: int = 6
    window: int = 10

    def __post_init__(self):
        if min(self.seed_words, self.window) < 1 or self.min_seeds < 1:
            raise ValueError(
                "a passage must be long enough for a whole window of seeds"
            )
        if not 0 <= self.error_rate < 1:
            raise ValueError("the error rate must be at least 0 and less than 1")

    @property
    def min_seeds(self) -> int:
        """Minimum number of short seeds in the shortest exact duplicate passage."""
        return (self.min_words - self.seed_words + 1) // self.window

    @property
    def dense_seed_words(self) -> int:
        """Largest seed length at which every passage has more non-overlapping seeds than edits."""
        sizes = range(self.min_words, 2 * self.min_words)
        return min((size + 1) // (int(self.error_rate * size) + 2) for size in sizes)


def repeated_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Find the passages that each document duplicates from a document with a smaller id.

    A passage has at least ``min_words`` words, of which a fraction up to ``error_rate`` may be
    edited. Exact duplicates are fully covered, and near-duplicates retain a seed wherever their
    edits fall. An alignment is extended outwards to a matching word as long as that adds at most
    one edit per two words, so unrelated words cannot pad a short duplicate. The output has
    ``doc_id``, ``source_doc_id``, ``start_word``, ``end_word``, ``source_start_word``,
    ``source_end_word`` (zero-based, end-exclusive), the number of ``edits`` in the alignment, and
    the ``text_digest`` that the positions refer to. Nested passages are dropped; among identical
    spans, the one with the fewest edits is kept, with ties broken by the smallest source id.

    Edits may be contiguous, as in an inserted sentence. Duplicates more than ``2 * min_words``
    words apart are reported as separate passages.

    Rows with a null id, and null or short texts, produce no passages and are never a source. Texts
    are never truncated. Duplicate rows count once, and rows with the same id are not compared with
    each other. Other columns are ignored.
    """
    texts = docs.selectExpr("bigint(doc_id)", "make_valid_utf8(text) AS text").dropna()
    with ScratchDir(docs.sparkSession, "passages") as scratch:
        text_bytes = docs.selectExpr("nvl(sum(octet_length(text)), 0)").first()[0]
        candidates = scratch.store(
            _find_candidates(texts, text_bytes, settings, scratch)
        )
        candidate_ids = candidates.select("row", "doc_id", "text_digest")
        first_copies = scratch.store(
            candidate_ids.groupBy("text_digest").agg(
                F.min("doc_id").alias("source_doc_id"),
                F.min_by("row", "doc_id").alias("row"),
                F.count("*").alias("count"),
            )
        )
        unique_texts = candidates.join(
            broadcast_if_small(first_copies.select("row")), "row"
        )
        min_matched_words = min(settings.seed_words + 1, settings.min_words)
        chains = scratch.store(
            _chains(
                _find_seed_matches(unique_texts, settings), settings, min_matched_words
            )
        )
        aligned = _aligned(chains, candidates, settings)

        # A full-text duplicate needs no seeds: it is a single passage sourced from the first copy.
        hot_key_salts = get_hot_key_salts(first_copies, ["text_digest"])
        duplicates = salted_join(
            candidates,
            first_copies.drop("row"),
            ["text_digest"],
            hot_key_salts,
            ["row"],
        )
        duplicates = duplicates.where(
            f"doc_id > source_doc_id AND n_words >= {settings.min_words}"
        )
        full_span = ("0L", "n_words", "0L", "n_words", "0L")
        duplicates = duplicates.selectExpr(
            "doc_id", "source_doc_id", *full_span, "text_digest"
        )
        known_passages = scratch.store(aligned.union(duplicates))

        bounds = ContextFilter(
            settings.min_words, settings.error_rate, settings.dense_seed_words
        )
        matches = _find_additional_matches(
            unique_texts, known_passages, text_bytes, bounds, scratch
        )
        extra_passages = _aligned(
            scratch.store(_chains(matches, settings, 1)), candidates, settings
        )
        return scratch.result(
            _drop_nested_passages(known_passages.union(extra_passages))
        )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Return all rows of ``docs`` with the passages from :func:`repeated_passages` removed.

    Each passage is removed along with its trailing whitespace. Everything else is unchanged,
    including null texts, so a fully duplicated document remains as a row with no words.
    """
    word_regex = re.compile(rf"{WORD_PATTERN}[\x20\x09-\x0D]*")

    def remove_spans(text: str | None, spans: list[list[int]] | None) -> str | None:
        if spans is None:
            return None
        starts = [match.start() for match in word_regex.finditer(text)] + [len(text)]
        segments, position = [], 0
        for start, end in spans:
            segments.append(text[position : starts[start]])
            position = max(position, starts[end])
        return "".join(segments) + text[position:]

    def remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(remove_spans, texts.to_pylist(), spans.to_pylist()), texts.type
        )

    spans = F.sort_array(F.collect_list(F.array("start_word", "end_word"))).alias(
        "value"
    )
    spans_by_doc = passages.groupBy(F.struct("doc_id", "text_digest").alias("key")).agg(
        spans
    )
    valid_text = F.make_valid_utf8("text")
    join_key = F.struct(
        F.expr("bigint(doc_id) AS doc_id"), text_digest(valid_text).alias("text_digest")
    )
    spans_col = unique_column_name(docs, "spans")
    joined = lookup(
        docs,
        join_key,
        broadcast_if_light(spans_by_doc, 48 * F.size("value")),
        spans_col,
    )
    cleaned_text = F.arrow_udf(remove_spans_batch, "string")(
        F.when(F.col(spans_col).isNotNull(), valid_text), spans_col
    )
    return joined.withColumn("text", F.coalesce(cleaned_text, "text")).drop(spans_col)


def find_minimizers(ngrams: RaggedArray, window: int) -> np.ndarray:
    """Return the indices of unsigned values that are the minimum of a full window in their row."""
    num_windows = len(ngrams.values) - window + 1
    if num_windows <= 0:
        return np.zeros(0, np.int64)
    is_full = ngrams.remaining[:num_windows] >= window
    minima = _rolling_extreme(np.minimum, ngrams.values, window) * is_full

    # The minimum of a window never exceeds any value the window contains.
    is_minimizer = ngrams.values == _rolling_extreme(
        np.maximum, np.pad(minima, window - 1), window
    )
    return np.flatnonzero(
        is_minimizer & np.repeat(ngrams.sizes >= window, ngrams.sizes)
    )


def _rolling_extreme(ufunc: np.ufunc, values: np.ndarray, window: int) -> np.ndarray:
    """Compute a rolling minimum or maximum by repeatedly doubling the window width."""
    width = 1
    while width < window:
        step = min(width, window - width)
        values = ufunc(values[:-step], values[step:])
        width = width + step
    return values


def _downsample_repeated_seeds(
    keys: np.ndarray, rows: np.ndarray, positions: np.ndarray, block_size: int
) -> tuple:
    """Keep only the first and last of a run of identical seeds per ``block_size`` positions.

    Otherwise a single word repeated many times would produce a seed at every position.
    """
    keep_mask = np.zeros(len(keys), bool)
    run_starts = find_run_starts(keys, rows, positions // block_size)
    keep_mask[run_starts] = keep_mask[run_starts - 1] = True
    return keys[keep_mask], rows[keep_mask], positions[keep_mask].astype(np.int32)


def _extract_short_seeds(texts: pa.Array, length: int, window: int) -> tuple:
    """Return the keys, rows and positions of the k-mers with the lowest hash in each window."""
    ngrams = SpanHasher(split_words(texts).hashes).ngrams(length)
    if window == 1:
        return (
            ngrams.values,
            ngrams.rows,
            concat_ranges(0, ngrams.sizes).astype(np.int32),
        )
    indices = find_minimizers(ngrams, window)
    rows = ngrams.keep(indices).rows
    return _downsample_repeated_seeds(
        ngrams.values[indices], rows, indices - ngrams.offsets[rows], window
    )


def _shared_seed_positions(marks: RaggedArray) -> RaggedArray:
    """Return the positions of the shared seeds in each text, in ascending order."""
    indices = np.flatnonzero(marks.values)
    shared = marks.keep(indices)
    return RaggedArray(
        (indices - marks.offsets[shared.rows]).astype(np.int32), shared.offsets
    )


def _find_candidates(
    texts: DataFrame, text_bytes: int, settings: PassageSettings, scratch: ScratchDir
) -> DataFrame:
    """Return the texts that share a dense seed, as packed word hashes plus those seeds' ``marks``.

    ``seeds`` holds the positions of the shared short seeds, or null if there are too few for an
    exact duplicate.
    """

    def mark_seeds(length: int, window: int) -> DataFrame:
        seed_fn = partial(_extract_short_seeds, length=length, window=window)
        return mark_shared_seeds(texts, text_bytes, seed_fn, 2 / (window + 1), scratch)

    def marks_to_positions(column: pa.Array) -> pa.Array:
        return _shared_seed_positions(
            RaggedArray.from_binary(column, np.uint8)
        ).to_arrow(np.int32)

    def pack_word_hashes(chunk: pa.Array) -> pa.Array:
        words = split_words(chunk).hashes
        return RaggedArray(words.values.astype(np.uint32), words.offsets).to_binary()

    seeds = mark_seeds(settings.seed_words, settings.window)
    seeds = seeds.select(
        "doc_id", F.arrow_udf(marks_to_positions, "array<int>")("marks").alias("seeds")
    )
    is_cluster = (
        f"get(seeds, n + {settings.min_seeds - 1}) - first <= {2 * settings.min_words}"
    )
    dense_marks = mark_seeds(settings.dense_seed_words, 1)
    # Force sort-merge joins: marks compress too well for on-disk size to predict broadcast size.
    candidates = texts.join(dense_marks.hint("merge"), "doc_id").join(
        seeds.hint("merge"), "doc_id", "left"
    )
    candidates = candidates.select(
        "doc_id",
        F.expr(
            f"IF(size(filter(seeds, (first, n) -> {is_cluster})) > 0, seeds, NULL) AS seeds"
        ),
        "marks",
        text_digest().alias("text_digest"),
        apply_text_udf(pack_word_hashes, "binary").alias("words"),
    )
    n_words_expr = f"int(length(words) DIV {_WORD_BYTES}) AS n_words"
    return candidates.selectExpr(
        "*", n_words_expr, "monotonically_increasing_id() AS row"
    )


def _generate_seeds(
    batch: pa.RecordBatch, settings: PassageSettings
) -> Iterator[Columns]:
    """Yield a batch's shared short seeds, plus long seeds wherever the short ones leave no gap."""
    words = RaggedArray.from_binary(batch["words"], np.int32)
    shared = RaggedArray.from_arrow(batch["seeds"])
    hasher = SpanHasher(
        RaggedArray(mix64(words.values.astype(np.int64)), words.offsets)
    )
    in_range = shared.values + settings.seed_words <= words.sizes[shared.rows]
    short_starts = (words.offsets[shared.rows] + shared.values)[in_range]

    # Every window of k-mers inside an exact duplicate contains a shared seed.
    total_words = len(words.values)
    num_windows = settings.min_words - settings.seed_words - settings.window + 2
    seeds_before = sizes_to_offsets(
        np.bincount(short_starts, minlength=total_words + settings.window)
    )
    gaps_before = sizes_to_offsets(
        seeds_before[settings.window :][:total_words] == seeds_before[:total_words]
    )
    long_starts = np.flatnonzero(words.remaining >= settings.min_words)
    long_starts = long_starts[
        gaps_before[long_starts + num_windows] == gaps_before[long_starts]
    ]

    for seed_starts, length in (
        (short_starts, settings.seed_words),
        (long_starts, settings.min_words),
    ):
        keys, rows = hasher.spans(seed_starts, length), words.rows[seed_starts]
        keys, rows, positions = _downsample_repeated_seeds(
            keys, rows, seed_starts - words.offsets[rows], length
        )
        codes, _ = pd.factorize(keys + rows.view(np.uint64))
        first_indices = find_run_starts(np.maximum.accumulate(codes))
        doc_id, row = (batch[name].to_numpy()[rows] for name in ("doc_id", "row"))
        yield {
            "key": keys,
            "row": row,
            "position": positions,
            "length": np.full(len(keys), length, np.int32),
            "source_doc_id": doc_id,
            "source_row": row,
            "source_position": positions[first_indices][codes],
        }


def _find_seed_matches(unique_texts: DataFrame, settings: PassageSettings) -> DataFrame:
    """Match each run of seeds to its first occurrence, if that has a smaller document id."""

    def generate_batch_seeds(batch: pa.RecordBatch) -> Iterator[Columns]:
        for chunk in _chunk_candidates(batch):
            yield from _generate_seeds(chunk, settings)

    texts = unique_texts.where("seeds IS NOT NULL").drop("text_digest", "marks")
    max_seeds_expr = f"size(seeds) + least(n_words, {settings.window}L * size(seeds))"
    return find_first_matches(
        texts,
        generate_batch_seeds,
        texts.selectExpr(f"nvl(sum({max_seeds_expr}), 0)").first()[0],
    )


def _chunk_candidates(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch of candidates into chunks with a bounded word count."""
    return (
        batch[rows]
        for rows in slices_by_size(batch["n_words"].to_numpy(), CHUNK_BYTES // 8)
    )


def _map_chunks(texts: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Apply ``func``, which yields record batches, to each chunk of candidates."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _chunk_candidates(batch):
                yield from func(chunk)

    return texts.mapInArrow(process_batches, schema)


def _build_span_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any span."""
    start_counts, end_counts = (
        np.bincount(indices, minlength=size + 1) for indices in (starts, ends)
    )
    return np.cumsum(start_counts - end_counts)[:size] > 0


def _may_repeat(
    words: RaggedArray, shared_starts: np.ndarray, bounds: ContextFilter
) -> np.ndarray:
    """Flag the words that lie in a span whose minimum edit count is within the edit budget.

    Every seed not in ``shared_starts`` must contain an edit. The count is lowest when each edit
    falls on the last word of a seed.
    """
    total_words = len(words.values)
    next_unshared = np.arange(total_words + 1)
    next_unshared[shared_starts] = total_words
    next_unshared = np.minimum.accumulate(next_unshared[::-1])[::-1]
    next_edit = np.append(
        np.minimum(next_unshared + bounds.seed_words - 1, total_words), total_words
    )
    after_edit = np.minimum(next_edit + 1, total_words + 1)

    # A span preceded by a shared seed in the same text can start at that seed with no extra edits.
    is_start = np.ones(total_words + 1, bool)
    is_start[shared_starts + 1], is_start[words.offsets] = False, True
    starts = np.flatnonzero(is_start[:total_words])
    remaining = words.remaining[starts].astype(np.int32)
    max_sizes = np.zeros(len(starts), np.int32)
    ends, after_start = starts, starts + 1
    for edits in range(bounds.most_edits + 1):
        ends = after_edit.take(ends)
        if edits >= bounds.allowed(bounds.min_words):
            sizes = np.minimum((ends - after_start).astype(np.int32), remaining)
            np.maximum(
                max_sizes, sizes * (sizes >= bounds.shortest(edits)), out=max_sizes
            )
    feasible = np.flatnonzero(max_sizes > 0)
    return _build_span_mask(
        starts[feasible], starts[feasible] + max_sizes[feasible], total_words
    )


def _add_neighbour_keys(
    words: RaggedArray,
    seed_starts: np.ndarray,
    keys: np.ndarray,
    asks: np.ndarray,
    bounds: ContextFilter,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield seed indices, their join keys, and whether each seed queries for a source on that key.

    A seed inside a run of one repeated word gets an extra key for each nearby word. A passage
    starts and ends with a matching word, so one that spans a shorter run has a matching word near
    the run. Unless the repeated word could form a passage by itself, the seed only queries
    occurrences with such a neighbour.
    """
    starts = find_run_starts(words.values, words.rows)
    ends = np.append(starts[1:], len(words.values))
    seed_runs = np.repeat(np.arange(len(starts)), ends - starts)[seed_starts]
    in_run_seeds = np.flatnonzero(
        (seed_starts + bounds.seed_words <= ends[seed_runs]) & (bounds.seed_words > 1)
    )
    rows = words.rows[seed_starts[in_run_seeds]]
    radius = bounds.min_words + bounds.longest_gap
    low = np.searchsorted(
        ends,
        np.maximum(seed_starts[in_run_seeds] - radius, words.offsets[rows]),
        "right",
    )
    high = np.searchsorted(
        starts, np.minimum(seed_starts[in_run_seeds] + radius, words.offsets[rows + 1])
    )
    seeds, neighbour_runs = np.repeat(in_run_seeds, high - low), concat_ranges(
        low, high - low
    )
    seeds, neighbour_runs = (
        values[neighbour_runs != seed_runs[seeds]] for values in (seeds, neighbour_runs)
    )

    anchor_runs = seed_runs[seeds]
    neighbours = words.values[starts[neighbour_runs]]
    sizes = ends - starts
    gaps = np.maximum(
        starts[neighbour_runs] - ends[anchor_runs],
        starts[anchor_runs] - ends[neighbour_runs],
    )
    is_near = gaps <= bounds.longest_gap
    is_same_word = neighbours == words.values[starts[anchor_runs]]
    run_resumes = (
        np.bincount(seeds[is_near & is_same_word], minlength=len(seed_starts)) > 0
    )
    word_counts = sizes[seed_runs] + np.bincount(
        seeds[is_same_word], sizes[neighbour_runs[is_same_word]], len(seed_starts)
    )
    min_matched_words = bounds.min_words - bounds.allowed(bounds.min_words)
    can_form_passage = (sizes[seed_runs] >= bounds.min_words) | (
        run_resumes & (word_counts >= min_matched_words)
    )
    is_base_query = asks.copy()
    is_base_query[in_run_seeds] &= can_form_passage[in_run_seeds]
    yield np.arange(len(seed_starts)), keys, is_base_query

    neighbour_keys = keys[seeds] + mix64(
        2 * neighbours.astype(np.int64) + (neighbour_runs > anchor_runs)
    )
    is_neighbour_query = (is_near | run_resumes[seeds]) & (asks & ~is_base_query)[seeds]
    yield seeds[~is_same_word], neighbour_keys[~is_same_word], is_neighbour_query[
        ~is_same_word
    ]


def _extract_unresolved_seeds(
    batch: pa.RecordBatch, bounds: ContextFilter
) -> Iterator[pa.RecordBatch]:
    """Yield a batch's dense seeds that query for a source or may be a source for a later text.

    Query seeds (``asks``) do not overlap, contain a word outside all known passages, and could be
    part of a passage.
    """
    words = RaggedArray.from_binary(batch["words"], np.int32)
    marks = RaggedArray.from_binary(batch["marks"], np.uint8)
    spans = (RaggedArray.from_arrow(batch[name]) for name in ("starts", "ends"))
    shared = _shared_seed_positions(marks)
    length = bounds.seed_words
    total_words = len(words.values)
    in_range = shared.values + length <= words.sizes[shared.rows]
    rows = shared.rows[in_range]
    positions = shared.values[in_range]
    seed_starts = words.offsets[rows] + positions
    flags = marks.values[marks.offsets[rows] + positions]
    is_covered = _build_span_mask(
        *(words.offsets[span.rows] + span.values for span in spans), total_words
    )
    uncovered_before = sizes_to_offsets(~is_covered)
    is_query = (
        uncovered_before[seed_starts + length] > uncovered_before[seed_starts]
    ) & (flags & EARLIER > 0)
    is_query &= (positions % length == 0) & _may_repeat(words, seed_starts, bounds)[
        seed_starts
    ]
    hasher = SpanHasher(
        RaggedArray(mix64(words.values.astype(np.int64)), words.offsets)
    )
    keyed_seeds = _add_neighbour_keys(
        words, seed_starts, hasher.spans(seed_starts, length), is_query, bounds
    )
    for seeds, keys, query_mask in keyed_seeds:
        ids = {name: batch[name].take(rows[seeds]) for name in ("doc_id", "row")}
        columns = {
            "key": keys.view(np.int64),
            "position": positions[seeds],
            "asks": query_mask,
        }
        yield pa.record_batch(ids | columns).filter(
            query_mask | (flags[seeds] & LATER > 0)
        )


def _to_fingerprints(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Replace the ``words`` column with a ``letters`` column of word fingerprints."""
    fingerprints = fingerprint_words(RaggedArray.from_binary(batch["words"], np.int32))
    yield batch.drop_columns("words").append_column("letters", fingerprints.to_binary())


def _add_seed_contexts(
    batch: pa.RecordBatch, bounds: ContextFilter
) -> Iterator[pa.RecordBatch]:
    """Explode ``wanted`` into one row per seed, with the fingerprints of the surrounding words."""
    seeds = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
    rows = np.repeat(np.arange(len(batch)), batch["wanted"].value_lengths().to_numpy())
    fingerprints = RaggedArray.from_binary(batch["letters"], np.uint8)
    context_matrix = bounds.around(fingerprints, rows, seeds["position"].to_numpy())
    buffers = [None, pa.py_buffer(context_matrix)]
    contexts = pa.Array.from_buffers(
        pa.binary(context_matrix.shape[1]), len(context_matrix), buffers
    )
    for name in ("doc_id", "row"):
        seeds = seeds.append_column(name, batch[name].take(rows))
    yield seeds.append_column("context", contexts.cast(pa.binary()))


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows already sorted by ``tile`` so that no tile is split across batches."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        last_tile_start = find_run_starts(batch["tile"].to_numpy())[-1]
        pending = [batch[last_tile_start:]]
        if last_tile_start:
            yield batch[:last_tile_start]
    yield from pending


def _find_additional_matches(
    unique_texts: DataFrame,
    known_passages: DataFrame,
    text_bytes: int,
    bounds: ContextFilter,
    scratch: ScratchDir,
) -> DataFrame:
    """Match each seed outside ``known_passages`` to all earlier occurrences that may be its source.

    The pairs for a frequent seed are partitioned into a grid of tiles with bounded row counts.
    Tiles are processed in multiple passes to limit the tile data on disk to about ``text_bytes``.
    """
    spans = known_passages.groupBy("doc_id", "text_digest").agg(
        F.collect_list("start_word").alias("starts"),
        F.collect_list("end_word").alias("ends"),
    )
    spans = broadcast_if_light(spans, 16 * F.size("starts"))
    texts = unique_texts.join(spans, ["doc_id", "text_digest"], "left").drop(
        "seeds", "text_digest"
    )
    texts = texts.withColumns(
        {name: F.nvl(name, F.array()) for name in ("starts", "ends")}
    )
    id_schema = "doc_id bigint, row bigint"
    seed_schema = f"{id_schema}, key bigint, position int, asks boolean"
    seeds = scratch.store(
        _map_chunks(
            texts, partial(_extract_unresolved_seeds, bounds=bounds), seed_schema
        )
    )
    query_keys = scratch.store(seeds.where("asks").select("key").distinct())
    if is_broadcastable(query_keys, F.lit(0)):
        seeds = seeds.join(F.broadcast(query_keys), "key", "semi")
    key_stats = seeds.groupBy("key").agg(
        F.count("*").alias("count"),
        F.count_if("asks").alias("askers"),
        F.min("doc_id").alias("first_holder"),
        F.expr("max(IF(asks, doc_id, NULL)) AS last_asker"),
    )
    key_stats = scratch.store(key_stats.where("first_holder < last_asker")).selectExpr(
        "*",
        f"int(ceil(count / {skew.ROWS_PER_SALT})) AS holder_lots",
        f"int(ceil(askers / {skew.ROWS_PER_SALT})) AS asker_lots",
    )
    has_role = "role -> IF(role, asks AND doc_id > first_holder, doc_id < last_asker)"
    seeds_by_row = (
        salted_join(
            seeds, key_stats, ["key"], get_hot_key_salts(key_stats, ["key"]), ["row"]
        )
        .withColumn("asks", F.expr(f"explode(filter(array(true, false), {has_role}))"))
        .groupBy("row")
        .agg(
            F.expr(
                "collect_list(struct(key, position, asks, holder_lots, asker_lots)) AS wanted"
            )
        )
    )
    fingerprints = _map_chunks(
        unique_texts.select("doc_id", "row", "n_words", "words"),
        _to_fingerprints,
        f"{id_schema}, n_words int, letters binary",
    )
    role_schema = (
        "key bigint, position int, asks boolean, holder_lots int, asker_lots int"
    )
    seed_contexts = _map_chunks(
        scratch.store(fingerprints.join(seeds_by_row, "row")),
        partial(_add_seed_contexts, bounds=bounds),
        f"{role_schema}, {id_schema}, context binary",
    )
    bucket_expr = "pmod(xxhash64(row, position), IF(asks, asker_lots, holder_lots))"
    other_buckets_expr = "sequence(0L, IF(asks, holder_lots, asker_lots) - 1)"
    tiles = (
        seed_contexts.withColumns(
            {
                "lot": F.expr(bucket_expr),
                "other": F.expr(f"explode({other_buckets_expr})"),
            }
        )
        .withColumn(
            "tile", F.expr("xxhash64(key, IF(asks, lot, other), IF(asks, other, lot))")
        )
        .select("tile", "doc_id", "asks", "row", "position", "context")
    )

    num_rows = key_stats.selectExpr(
        "nvl(sum(count * asker_lots + askers * holder_lots), 0)"
    ).first()[0]
    total_bytes = num_rows * (2 * bounds.radius + bounds.seed_words + _PLACE_BYTES)
    num_passes = max(1, math.ceil(total_bytes / max(text_bytes, _TILE_BYTES_PER_TASK)))
    parallelism = tiles.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, math.ceil(total_bytes / num_passes / _TILE_BYTES_PER_TASK)
    )
    subsets = (
        tiles.where(F.pmod("tile", F.lit(num_passes)) == i) for i in range(num_passes)
    )
    matches = (
        _match_within_tiles(subset.repartition(num_partitions, "tile"), bounds)
        for subset in subsets
    )
    return reduce(DataFrame.union, map(scratch.store, matches))


def _match_within_tiles(tiles: DataFrame, bounds: ContextFilter) -> DataFrame:
    """Return each tile's pairs that pass the context filter. Tiles must not span partitions."""

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            groups, _ = pd.factorize(batch["tile"].to_numpy())
            is_query = batch["asks"].to_numpy(zero_copy_only=False)
            contexts = RaggedArray.from_binary(batch["context"], np.uint8).values
            locations = batch.select(["doc_id", "row", "position"])
            for query_indices, source_indices in bounds.pairs(
                groups, is_query, contexts.reshape(len(batch), -1)
            ):
                yield pa.record_batch(
                    locations.take(query_indices).columns
                    + locations.take(source_indices).columns,
                    output_cols,
                )

    output_cols = [
        prefix + name
        for prefix in ("", "source_")
        for name in ("doc_id", "row", "position")
    ]
    schema = ", ".join(
        f"{name} {'int' if 'position' in name else 'bigint'}" for name in output_cols
    )
    sorted_tiles = tiles.sortWithinPartitions("tile", "doc_id", F.desc("asks"))
    return sorted_tiles.mapInArrow(match_batches, schema).withColumn(
        "length", F.lit(bounds.seed_words)
    )


def _merge_diagonal_runs(
    pair_ids: np.ndarray,
    starts: np.ndarray,
    source_starts: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Merge matches that overlap on a diagonal into (pair id, start, source start, length) rows."""
    order = np.lexsort((starts, source_starts - starts, pair_ids))
    matches = np.stack([pair_ids, starts, source_starts, lengths], axis=1)[order]
    is_new_diagonal = np.zeros(len(matches), np.int64)
    is_new_diagonal[find_run_starts(matches[:, 0], matches[:, 2] - matches[:, 1])] = 1
    lows = (is_new_diagonal.cumsum() << 32) + matches[:, 1]
    highs = np.maximum.accumulate(lows + matches[:, 3])
    is_run_start = np.concatenate([[True], lows[1:] > highs[:-1]])
    return np.column_stack(
        [
            matches[is_run_start, :3],
            highs[np.roll(is_run_start, -1)] - lows[is_run_start],
        ]
    )


def _select_covering_runs(runs: list[list[int]], min_words: int) -> Iterator[list[int]]:
    """Yield a minimum interval cover of the long runs, plus the short runs that add coverage.

    This prunes repetitive texts, which match their source on a new diagonal at every word.
    """
    runs = sorted(runs, key=lambda run: run[1])
    starts = [run[1] for run in runs]
    ends = [run[1] + run[3] for run in runs]
    long_ends = (
        end if end - start >= min_words else 0 for start, end in zip(starts, ends)
    )
    max_ends = list(accumulate(long_ends, max))
    is_covered = bytearray(max(ends))
    selected = set()
    covered_end = 0
    while covered_end < max_ends[-1]:
        next_start = max(covered_end, starts[bisect_right(max_ends, covered_end)])
        covered_end = max_ends[bisect_right(starts, next_start) - 1]
        best_index = bisect_left(max_ends, covered_end)
        selected.add(best_index)
        is_covered[starts[best_index] : covered_end] = b"\1" * (
            covered_end - starts[best_index]
        )
    for i, run in enumerate(runs):
        if i in selected or is_covered.find(0, starts[i], ends[i]) >= 0:
            yield run


def _chains(
    matches: DataFrame, settings: PassageSettings, least_words: int
) -> DataFrame:
    """Chain matches into rows of ``row``, ``source_row``, ``chain`` and a unique ``number``."""
    match_cols = ("source_row", "position", "source_position", "length")
    max_gap = 2 * settings.min_words

    def iter_chains(batch: pa.RecordBatch) -> Iterator[tuple[int, int, list]]:
        """Yield the chains of each text-source pair that match at least ``least_words`` words."""
        sources, *span_arrays = (
            RaggedArray.from_arrow(batch[name]) for name in match_cols
        )
        pair_starts = find_run_starts(sources.rows, sources.values)
        pair_ids = np.repeat(
            pair_starts, np.diff(pair_starts, append=len(sources.values))
        )
        runs = _merge_diagonal_runs(
            pair_ids, *(column.values for column in span_arrays)
        )
        runs = RaggedArray(runs, np.searchsorted(runs[:, 0], sources.offsets))
        for i, row in enumerate(batch["row"].to_pylist()):
            covering_runs = sorted(
                map(tuple, _select_covering_runs(runs[i].tolist(), settings.min_words))
            )
            for pair_id, pair_runs in groupby(covering_runs, key=lambda run: run[0]):
                for chain in chaining.build_chains(
                    [run[1:] for run in pair_runs], max_gap
                ):
                    if sum(run[2] for run in chain) >= least_words:
                        yield row, int(sources.values[pair_id]), chain

    def chain_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chain_type = pa.list_(pa.list_(pa.int32()))
        record_type = pa.struct(
            {"row": pa.int64(), "source_row": pa.int64(), "chain": chain_type}
        )
        for batch in batches:
            sizes = batch["source_row"].value_lengths().to_numpy()
            for rows in slices_by_size(sizes, CHUNK_BYTES // 8):
                records = list(iter_chains(batch[rows]))
                yield pa.RecordBatch.from_struct_array(pa.array(records, record_type))

    sorted_matches = F.sort_array(
        F.collect_list(F.struct("source_doc_id", *match_cols))
    ).alias("all")
    matches_by_row = (
        matches.groupBy("row")
        .agg(sorted_matches)
        .select("row", *(f"all.{name}" for name in match_cols))
    )
    chains = matches_by_row.mapInArrow(
        chain_batches, "row bigint, source_row bigint, chain array<array<int>>"
    )
    return chains.withColumn("number", F.monotonically_increasing_id())


def _aligned(
    found: DataFrame, suspects: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Align each chain into passages, shuffling only the words around it to the alignment step."""
    margin = 2 * settings.min_words
    can_broadcast = is_broadcastable(found, F.lit(0))

    def fetch_context(row_col: str, side: int, *columns: str) -> DataFrame:
        last_match = "element_at(chain, -1)"
        ranges = found.selectExpr(
            "number",
            f"{row_col} AS row",
            f"greatest(chain[0][{side}] - {margin}, 0) AS low",
            f"{last_match}[{side}] + {last_match}[2] + {margin} AS high",
        )
        if can_broadcast:
            joined = suspects.join(F.broadcast(ranges), "row")
        else:
            hot_key_salts = get_hot_key_salts(ranges.groupBy("row").count(), ["row"])
            joined = salted_join(ranges, suspects, ["row"], hot_key_salts, ["number"])
        slice_expr = (
            f"substring(words, {_WORD_BYTES} * low + 1, {_WORD_BYTES} * (high - low))"
        )
        return joined.withColumn("words", F.expr(slice_expr)).selectExpr(
            "number", *columns
        )

    doc_context = fetch_context("row", 0, "doc_id", "text_digest", "low", "words")
    source_context = fetch_context(
        "source_row", 1, *(f"{c} source_{c}" for c in ("doc_id", "low", "words"))
    )

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = RaggedArray.from_binary(batch["words"], np.int32)
            sources = RaggedArray.from_binary(batch["source_words"], np.int32)
            records = zip(
                *(batch[name].to_pylist() for name in ("chain", "low", "source_low"))
            )
            rows, spans = [], []
            for row, (chain, offset, source_offset) in enumerate(records):
                chain = [
                    (x - offset, y - source_offset, length) for x, y, length in chain
                ]
                pair = texts[row].tolist(), sources[row].tolist()
                for span in chaining.align(
                    chain, *pair, settings.min_words, settings.error_rate
                ):
                    rows.append(row)
                    spans.append(span)
            metadata = batch.select(
                ["doc_id", "source_doc_id", "text_digest", "low", "source_low"]
            )
            doc_id, source_doc_id, digest, *offsets = metadata.take(
                pa.array(rows, pa.int64())
            ).columns
            spans = np.array(spans, np.int64).reshape(-1, len(_SPAN_COLUMNS))
            spans[:, :4] += np.column_stack(offsets).repeat(2, axis=1)
            yield pa.record_batch(
                [doc_id, source_doc_id, *spans.T, digest], output_cols
            )

    output_cols = ["doc_id", "source_doc_id", *_SPAN_COLUMNS, "text_digest"]
    schema = (
        ", ".join(f"{name} bigint" for name in output_cols[:-1])
        + ", text_digest binary"
    )
    pairs = (
        found.select("number", "chain")
        .join(doc_context, "number")
        .join(source_context, "number")
    )
    return pairs.mapInArrow(align_batches, schema)


def _drop_nested_passages(passages: DataFrame) -> DataFrame:
    """Drop passages that are contained in another passage of the same text."""
    sort_cols = (
        "start_word",
        F.desc("end_word"),
        "edits",
        "source_doc_id",
        "source_start_word",
    )
    text_window = Window.partitionBy("doc_id", "text_digest").orderBy(
        *sort_cols, "source_end_word"
    )
    prev_max_end = F.max("end_word").over(
        text_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_max_end = passages.withColumn("reached", F.coalesce(prev_max_end, F.lit(0)))
    return with_max_end.where("end_word > reached").drop("reached")
