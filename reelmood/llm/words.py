"""Vectorized 64-bit hashing of words and word n-grams, one chunk of texts at a time."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmood.llm.ragged import (
    RaggedArray,
    sizes_to_offsets,
    concat_ranges,
    find_run_starts,
)

# Target chunk size, which bounds memory use per task. A text is never split across chunks.
CHUNK_BYTES = 1 << 20

WHITE_SPACE = b" \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Tables for ``bytes.translate`` that map every word delimiter to a space.
PRESERVE_CASE = bytes.maketrans(WHITE_SPACE, b" " * len(WHITE_SPACE))
ASCII_LOWER = PRESERVE_CASE.lower()

# 2**64 divided by the golden ratio: an odd number, so it has an inverse modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the bijective SplitMix64 finaliser."""
    mixed = values.view(np.uint64) + np.uint64(_HASH_BASE)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(factor)
    mixed ^= mixed >> 31
    return mixed


@dataclass(frozen=True)
class Words:
    """Words in a batch of texts: their byte ranges in ``data`` and one row of hashes per text."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: RaggedArray


def read_bytes(data: bytes, starts: np.ndarray, counts: np.ndarray | int) -> np.ndarray:
    """Read up to 8 bytes at each offset as a uint64. ``data`` needs 7 bytes of trailing padding."""
    sliding_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    return sliding_view[starts] & _BYTE_MASKS[np.minimum(counts, 8)]


def split_words(texts: pa.Array, translation_table: bytes = PRESERVE_CASE) -> Words:
    """Split on the bytes that ``translation_table`` maps to spaces. Null texts yield no words."""
    contents = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
    data = b" ".join([b"", *contents, b" " * 8]).translate(translation_table)
    in_word = np.frombuffer(data, np.uint8) != ord(" ")
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    lengths = ends - starts

    # Hash in 8-byte blocks, mixing each with the number of bytes remaining in its word.
    def hash_blocks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            read_bytes(data, offsets, remaining)
            + remaining.view(np.uint64) * np.uint64(_HASH_BASE)
        )

    hashes = hash_blocks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_words] - 1) // 8
    word_indices = np.repeat(long_words, extra_blocks)
    block_offsets = 8 * concat_ranges(1, extra_blocks)
    extra_hashes = hash_blocks(
        starts[word_indices] + block_offsets, lengths[word_indices] - block_offsets
    )
    hashes[long_words] += RaggedArray(
        extra_hashes, sizes_to_offsets(extra_blocks)
    ).sums()

    text_starts = sizes_to_offsets(
        np.array([len(text) + 1 for text in contents], np.int64)
    )
    return Words(
        data, starts, ends, RaggedArray(hashes, np.searchsorted(starts, text_starts))
    )


@cache
def _cached_powers(base: int) -> np.ndarray:
    return np.cumprod(np.full(CHUNK_BYTES // 2, base, np.uint64))


def _powers(base: int, count: int) -> np.ndarray:
    """Return the first ``count`` powers of ``base`` modulo 2**64, caching enough for one chunk."""
    cached = _cached_powers(base)
    return (
        cached[:count]
        if count <= len(cached)
        else np.cumprod(np.full(count, base, np.uint64))
    )


class SpanHasher:
    """Hashes any span of consecutive words in constant time using polynomial prefix sums."""

    def __init__(self, words: RaggedArray):
        num_words = len(words.values)
        self._words = words
        self._inverses = _powers(pow(_HASH_BASE, -1, 1 << 64), num_words)
        self._sums = np.zeros(num_words + 1, np.uint64)
        np.cumsum(words.values * _powers(_HASH_BASE, num_words), out=self._sums[1:])

    def spans(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return one hash per span. ``starts`` index into the flattened words of all texts."""
        return mix64(
            (self._sums[starts + lengths] - self._sums[starts]) * self._inverses[starts]
        )

    def ngrams(self, n: int) -> RaggedArray:
        """Return the n-gram hashes of each text, in order."""
        counts = np.maximum(self._words.sizes - n + 1, 0)
        run_lengths = np.column_stack([counts, self._words.sizes - counts]).ravel()
        is_valid_start = np.repeat(np.tile([True, False], len(counts)), run_lengths)
        sums = self._sums[n:] - self._sums[:-n]
        sums *= self._inverses[: len(sums)]
        return RaggedArray(
            mix64(sums[is_valid_start[: len(sums)]]), sizes_to_offsets(counts)
        )


def shingle_sets(texts: pa.Array, n: int) -> RaggedArray:
    """Return the sorted, distinct n-gram hashes of each text after ASCII lowercasing.

    A text with fewer than ``n`` words becomes a single shingle. A text without words has none.
    """
    words = split_words(texts, ASCII_LOWER).hashes
    widths = np.minimum(words.sizes, n)
    counts = np.where(widths > 0, words.sizes - widths + 1, 0)
    hashes = SpanHasher(words).spans(
        concat_ranges(words.offsets[:-1], counts), np.repeat(widths, counts)
    )
    return RaggedArray(hashes, sizes_to_offsets(counts)).distinct()[0]


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into slices whose total size, excluding each one's last row, is under ``limit``."""
    boundaries = [
        *find_run_starts(sizes_to_offsets(sizes)[:-1] // limit).tolist(),
        len(sizes),
    ]
    return map(slice, boundaries[:-1], boundaries[1:])


def _slice_texts(texts: pa.Array) -> Iterator[slice]:
    return slices_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), CHUNK_BYTES)


def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks bounded by the byte size of ``text``."""
    for batch in batches:
        for row_slice in _slice_texts(batch["text"]):
            yield batch[row_slice]


def apply_text_udf(
    function: Callable[[pa.Array], pa.Array], result_type: str, column: str = "text"
) -> Column:
    """Apply ``function`` to a string column as an Arrow UDF, one chunk of texts at a time.

    Invalid UTF-8 is replaced with U+FFFD before the function is called. The UDF is marked
    nondeterministic only so that the optimizer evaluates it once and does not inline it in filters.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in _slice_texts(texts):
                yield function(texts[row_slice])

    return F.arrow_udf(apply, result_type).asNondeterministic()(
        F.make_valid_utf8(column)
    )
