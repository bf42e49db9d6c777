"""Find seeds shared between documents and their first occurrences. Any word may start a seed.

One row per seed would be many times larger than the text, so seeds are shuffled as packed columns.
They are bucketed by key for matching, and the shared ones are then bucketed by document. Hot keys
do not cause skew: for each key, a chunk of texts sends only its first and last document for
comparison with other chunks, since those in between already have an earlier and a later match.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from reelmood.llm.frames import ScratchDir
from reelmood.llm.ragged import RaggedArray, sizes_to_offsets, find_run_starts
from reelmood.llm.words import chunk_batches, mix64

# Bit flags in a mark: the seed also occurs in a document with a smaller or a greater id.
EARLIER, LATER = 1, 2

# Approximate number of seeds a task holds in memory at once.
SEEDS_AT_ONCE = 1 << 19

# Keys of a large corpus are matched in this many passes, each of which frees its shuffle files.
_NUM_PASSES = 2

# This estimate only affects bucket sizing.
_BYTES_PER_WORD = 6

_SOURCE_TYPES = {
    "source_doc_id": np.int64,
    "source_row": np.int64,
    "source_position": np.int32,
}
_TYPES = _SOURCE_TYPES | {
    "key": np.uint64,
    "doc_id": np.int64,
    "row": np.int64,
    "position": np.int32,
    "length": np.int32,
    "home": np.int32,
    "mark": np.uint8,
}

Columns = dict[str, np.ndarray]

# Maps an array of texts to each seed's key, text index and position within that text.
Seeder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]


def mark_shared_seeds(
    texts: DataFrame,
    text_bytes: int,
    seeder: Seeder,
    density: float,
    scratch: ScratchDir,
) -> DataFrame:
    """Return ``doc_id`` and ``marks`` for each document that shares a seed with another.

    ``marks`` has one byte of flags per word, up to the last shared seed. Passes and buckets are
    sized from the corpus size (``text_bytes``) and the number of seeds per word (``density``).
    """
    spark = texts.sparkSession
    estimated_batches = text_bytes / _BYTES_PER_WORD / SEEDS_AT_ONCE
    parallelism = spark.sparkContext.defaultParallelism
    num_passes = (
        math.ceil(_NUM_PASSES * density)
        if estimated_batches * density > parallelism
        else 1
    )
    num_key_buckets = max(
        4 * parallelism, math.ceil(estimated_batches * density / num_passes)
    )
    num_doc_buckets = max(4 * parallelism, math.ceil(estimated_batches / 2))

    def match_seeds(bucket: pa.Table) -> pa.Table:
        seeds = _mark_duplicate_seeds(_unpack_seeds(bucket))
        del seeds["key"]
        shared = _take(seeds, np.flatnonzero(seeds["mark"]))
        return pa.table(
            _pack_seeds(
                shared, _hash_to_buckets(mix64(shared["doc_id"]), num_doc_buckets)
            )
        )

    packed_schema = "bucket int, doc_id binary, position binary, mark binary"
    with ScratchDir(spark, "seeds") as pass_scratch:
        pass_dfs = []
        for pass_index in range(num_passes):
            emit_seeds = partial(
                _partition_seeds,
                seeder=seeder,
                turn=pass_index,
                turns=num_passes,
                buckets=num_key_buckets,
            )
            seeds_df = texts.mapInArrow(emit_seeds, f"{packed_schema}, key binary")
            pass_dfs.append(
                pass_scratch.store(
                    _apply_per_bucket(
                        seeds_df, num_key_buckets, match_seeds, packed_schema
                    )
                )
            )
        shared_df = reduce(DataFrame.union, pass_dfs)
        marks_df = _apply_per_bucket(
            shared_df,
            num_doc_buckets,
            _build_document_marks,
            "doc_id bigint, marks binary",
        )
        return scratch.store(marks_df)


def find_first_matches(
    texts: DataFrame,
    seeder: Callable[[pa.RecordBatch], Iterator[Columns]],
    num_seeds: int,
) -> DataFrame:
    """Find runs of seeds whose first occurrence is in a document with a smaller id.

    ``seeder`` yields the ``key``, ``row``, ``position`` and ``length`` of about ``num_seeds`` seeds
    in total, one chunk at a time. Each seed's initial source is its first occurrence in its own text.

    Within a chunk, only the first document with a key is routed to that key's bucket; the others
    are salted across buckets. The chunk's seeds are then regrouped in one ``home`` bucket, where the
    source found for that first document is propagated to the rest.
    """
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(4 * parallelism, math.ceil(2 * num_seeds / SEEDS_AT_ONCE))

    def assign_buckets(seeds: Columns) -> Columns:
        seeds = _with_first_source(
            seeds | {"mark": np.zeros(len(seeds["key"]), np.uint8)}
        )
        home_buckets = (
            _hash_to_buckets(mix64(seeds["row"][:1]), num_buckets)
            .astype(np.int32)
            .repeat(len(seeds["key"]))
        )
        salted_keys = seeds["key"] + mix64(seeds["row"]) * seeds["mark"]
        return seeds | {
            "home": home_buckets,
            "bucket": _hash_to_buckets(salted_keys, num_buckets),
        }

    def emit_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _pack_in_batches(
            assign_buckets(seeds) for batch in batches for seeds in seeder(batch)
        )

    def match_seeds(bucket: pa.Table) -> pa.Table:
        seeds = _with_first_source(_unpack_seeds(bucket))
        marks = seeds.pop("mark")
        duplicates = _take(seeds, np.flatnonzero(marks))
        home_buckets = duplicates.pop("home").astype(np.min_scalar_type(num_buckets))
        return pa.table(_pack_seeds(duplicates, home_buckets))

    def resolve_matches(bucket: pa.Table) -> pa.Table:
        return pa.table(
            _merge_consecutive_seeds(_with_first_source(_unpack_seeds(bucket)))
        )

    columns = ("row", "position", "length", *_SOURCE_TYPES)
    packed_schema = ", ".join(
        ["bucket int", *(f"{name} binary" for name in ("key", *columns))]
    )
    seeds_df = texts.mapInArrow(
        emit_seeds, f"{packed_schema}, mark binary, home binary"
    )
    output_schema = ", ".join(
        f"{name} {'int' if _TYPES[name] is np.int32 else 'bigint'}" for name in columns
    )
    return _apply_per_bucket(
        _apply_per_bucket(seeds_df, num_buckets, match_seeds, packed_schema),
        num_buckets,
        resolve_matches,
        output_schema,
    )


def _apply_per_bucket(
    rows: DataFrame, buckets: int, func: Callable, schema: str
) -> DataFrame:
    num_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism, buckets // 8
    )
    return (
        rows.repartition(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(func, schema)
    )


def _pack_in_batches(chunks: Iterator[Columns]) -> Iterator[pa.RecordBatch]:
    """Buffer chunks of seeds and yield them as record batches packed by ``bucket``."""
    buffer: list[Columns] = []

    def flush() -> pa.RecordBatch:
        seeds = {
            name: np.concatenate([chunk[name] for chunk in buffer])
            for name in buffer[0]
        }
        buffer.clear()
        buckets = seeds.pop("bucket")
        return _pack_seeds(seeds, buckets)

    for seeds in chunks:
        buffer.append(seeds)
        if sum(len(chunk["key"]) for chunk in buffer) >= SEEDS_AT_ONCE:
            yield flush()
    if buffer:
        yield flush()


def _partition_seeds(
    batches: Iterator[pa.RecordBatch],
    seeder: Seeder,
    turn: int,
    turns: int,
    buckets: int,
) -> Iterator[pa.RecordBatch]:
    """Generate the seeds for pass ``turn`` of ``turns``, packed into buckets by key."""

    def assign_buckets(chunk: pa.RecordBatch) -> Columns:
        keys, rows, positions = seeder(chunk["text"])
        in_pass = np.flatnonzero(_hash_to_buckets(keys << 32, turns) == turn)
        seeds = {
            "doc_id": chunk["doc_id"].to_numpy()[rows[in_pass]],
            "position": positions[in_pass],
        }
        seeds = _mark_duplicate_seeds(
            seeds | {"mark": np.zeros(len(in_pass), np.uint8), "key": keys[in_pass]}
        )
        fully_marked = np.flatnonzero(seeds["mark"] == EARLIER | LATER)
        seeds["key"][fully_marked] += mix64(seeds["doc_id"][fully_marked])
        return seeds | {"bucket": _hash_to_buckets(seeds["key"], buckets)}

    return _pack_in_batches(map(assign_buckets, chunk_batches(batches)))


def _with_first_source(seeds: Columns) -> Columns:
    """Give each seed its key's earliest source, setting ``EARLIER`` if the source id decreases."""
    codes, unique_keys = pd.factorize(seeds["key"])
    doc_ids = seeds["source_doc_id"]
    min_per_key = np.full(len(unique_keys), np.iinfo(np.int64).max)
    np.minimum.at(min_per_key, codes, doc_ids)
    is_later = doc_ids > min_per_key[codes]
    first_indices = np.empty(len(unique_keys), np.int64)
    candidates = np.flatnonzero(~is_later)

    # Texts may share an id, so break ties by source row to pick the same text for every seed.
    source_rows, min_per_key[:] = (
        seeds["source_row"][candidates],
        np.iinfo(np.int64).max,
    )
    np.minimum.at(min_per_key, codes[candidates], source_rows)
    candidates = candidates[source_rows == min_per_key[codes[candidates]]]
    first_indices[codes[candidates]] = candidates
    sources = _take({name: seeds[name] for name in _SOURCE_TYPES}, first_indices[codes])
    return (
        seeds | sources | {"mark": seeds.get("mark", 0) | is_later * np.uint8(EARLIER)}
    )


def _merge_consecutive_seeds(seeds: Columns) -> Columns:
    """Merge equal-length seeds that are consecutive in both a text and its source into one match."""
    row_codes, _ = pd.factorize(seeds["row"])
    length_codes, lengths = pd.factorize(seeds["length"])
    sort_keys = ((row_codes * len(lengths) + length_codes) << 32) + seeds["position"]
    order = np.argsort(sort_keys)
    seeds = {
        name: seeds[name][order]
        for name in ("row", "position", "length", *_SOURCE_TYPES)
    }
    is_run_start = np.append(True, np.diff(sort_keys[order]) > seeds["length"][:-1])
    is_run_start[
        find_run_starts(
            seeds["source_row"], seeds["source_position"] - seeds["position"]
        )
    ] = True
    run_ends = (seeds["position"] + seeds["length"])[np.roll(is_run_start, -1)]
    runs = _take(seeds, np.flatnonzero(is_run_start))
    return runs | {"length": run_ends - runs["position"]}


def _mark_duplicate_seeds(seeds: Columns) -> Columns:
    """Add ``EARLIER`` and ``LATER`` flags to seeds whose key also occurs in another document."""
    candidates = _find_duplicate_candidates(seeds["key"])
    marks = seeds["mark"].copy()
    codes, unique_keys = pd.factorize(seeds["key"][candidates])
    doc_ids = seeds["doc_id"][candidates]
    boundary_ids = np.empty(len(unique_keys), np.int64)
    boundary_ids[codes] = doc_ids
    for flag, reducer in ((EARLIER, np.minimum), (LATER, np.maximum)):
        reducer.at(boundary_ids, codes, doc_ids)
        marks[candidates] |= (doc_ids != boundary_ids[codes]) * np.uint8(flag)
    return seeds | {"mark": marks}


def _find_duplicate_candidates(keys: np.ndarray) -> np.ndarray:
    """Return the indices of all duplicate keys, plus a few false positives whose low bits collide.

    Most keys are unique, and a single sort filters them out faster than a hash table.
    """
    index_bits = len(keys).bit_length()
    indexed_keys = keys << index_bits
    indexed_keys |= np.arange(len(keys), dtype=np.uint64)
    indexed_keys.sort()
    matches_prev = np.zeros(len(keys) + 1, bool)
    matches_prev[1:-1] = indexed_keys[1:] ^ indexed_keys[:-1] < 1 << index_bits
    return (
        indexed_keys[np.flatnonzero(matches_prev[1:] | matches_prev[:-1])]
        & (1 << index_bits) - 1
    ).view(np.int64)


def _build_document_marks(bucket: pa.Table) -> pa.Table:
    """Aggregate a bucket of shared seeds into one row of marks per document."""
    seeds = _unpack_seeds(bucket)
    codes, doc_ids = pd.factorize(seeds["doc_id"])
    sizes = np.zeros(len(doc_ids), np.int32)
    np.maximum.at(sizes, codes, seeds["position"] + 1)
    marks = RaggedArray(np.zeros(sizes.sum(), np.uint8), sizes_to_offsets(sizes))
    flat_indices = marks.offsets[codes] + seeds["position"]
    for flag in (EARLIER, LATER):
        marks.values[flat_indices[seeds["mark"] & flag > 0]] |= flag
    return pa.table({"doc_id": doc_ids, "marks": marks.to_binary()})


def _hash_to_buckets(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map each hash to a bucket in ``[0, num_buckets)`` using its upper 32 bits."""
    return ((hashes >> 32) * num_buckets >> 32).astype(np.min_scalar_type(num_buckets))


def _take(seeds: Columns, indices: np.ndarray) -> Columns:
    return {name: values[indices] for name, values in seeds.items()}


def _pack_seeds(seeds: Columns, buckets: np.ndarray) -> pa.RecordBatch:
    """Pack seeds into one row per bucket, encoding each column's values as binary."""
    order = np.argsort(buckets, kind="stable")
    starts = find_run_starts(buckets[order])
    offsets = np.append(starts, len(order))
    columns = {
        name: RaggedArray(values[order], offsets).to_binary()
        for name, values in seeds.items()
    }
    return pa.record_batch(
        {"bucket": buckets[order[starts]].astype(np.int32)} | columns
    )


def _unpack_seeds(bucket: pa.Table) -> Columns:
    names = (name for name in bucket.column_names if name != "bucket")
    return {
        name: RaggedArray.from_binary(bucket[name], _TYPES[name]).values
        for name in names
    }
