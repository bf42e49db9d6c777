"""Filter pairs of seed occurrences by whether their context windows could share a passage.

A passage of twice the minimum length has a half with the same or a lower error rate, so searching
for shorter passages is sufficient. Both filters, bigram overlap and edit distance, are necessary
conditions that every such passage meets at each of its seeds. Contexts store a one-byte fingerprint
per word, so hash collisions can only cause false positives.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from reelmood.llm.ragged import (
    RaggedArray,
    sizes_to_offsets,
    concat_ranges,
    find_run_starts,
)
from reelmood.llm.words import slices_by_size

# Number of bigram matches and context pairs that a task holds in memory at once.
_MATCH_BATCH_SIZE = 1 << 15
_PAIR_BATCH_SIZE = 1 << 12


def fingerprint_words(words: RaggedArray) -> RaggedArray:
    """Map each word to a nonzero one-byte fingerprint for use in contexts."""
    return RaggedArray((words.values % 255 + 1).astype(np.uint8), words.offsets)


def _coalesce_batches(
    batches: Iterator[tuple[np.ndarray, np.ndarray]],
) -> Iterator[np.ndarray]:
    """Merge small batches of pairs to amortise the overhead of each comparison."""
    buffer = np.zeros((2, 0), np.int64)
    for batch in batches:
        buffer = np.concatenate([buffer, batch], axis=1)
        if buffer.shape[1] >= _PAIR_BATCH_SIZE:
            flush_size = buffer.shape[1] // _PAIR_BATCH_SIZE * _PAIR_BATCH_SIZE
            yield buffer[:, :flush_size]
            buffer = buffer[:, flush_size:]
    yield buffer


@dataclass(frozen=True)
class ContextFilter:
    """Candidate filter for passages of at least ``min_words`` that match within ``error_rate``."""

    min_words: int
    error_rate: float
    seed_words: int

    def allowed(self, num_words: int) -> int:
        """Return the edit budget for a passage of ``num_words`` words."""
        return int(self.error_rate * num_words)

    def shortest(self, edits: int) -> int:
        """Return the minimum passage length that allows ``edits`` (at most ``most_edits``)."""
        sizes = range(self.min_words, 2 * self.min_words)
        return next(size for size in sizes if edits <= self.allowed(size))

    @property
    def most_edits(self) -> int:
        """Maximum edits in a passage too short to split in half."""
        return self.allowed(2 * self.min_words - 1)

    @property
    def longest_gap(self) -> int:
        """Maximum edits in a passage too short to split in half between two matching words."""
        return int(
            self.error_rate * (2 * self.min_words - 1) / (1 - self.error_rate) + 1e-9
        )

    @property
    def radius(self) -> int:
        """Words needed per side to cover as many unedited bigrams as a minimum-length passage."""
        extra_edits = self.most_edits - self.allowed(self.min_words)
        return max(self.min_words - self.seed_words + 2 * extra_edits, 1)

    def around(
        self, fingerprints: RaggedArray, rows: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return each seed's context window as a row of bytes, zero-padded at text boundaries."""
        padded = np.zeros(
            len(fingerprints.values) + (len(fingerprints) + 1) * self.radius, np.uint8
        )
        starts = fingerprints.offsets[:-1] + np.arange(len(fingerprints)) * self.radius
        padded[concat_ranges(starts + self.radius, fingerprints.sizes)] = (
            fingerprints.values
        )
        width = 2 * self.radius + self.seed_words
        return sliding_window_view(padded, width)[starts[rows] + positions]

    def pairs(
        self, groups: np.ndarray, is_query: np.ndarray, contexts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pair each query row with the earlier non-query rows in its group that may match it."""
        for queries, candidates in _coalesce_batches(
            self._overlapping(groups, is_query, contexts)
        ):
            for start in range(0, len(queries), _PAIR_BATCH_SIZE):
                batch = (
                    queries[start : start + _PAIR_BATCH_SIZE],
                    candidates[start : start + _PAIR_BATCH_SIZE],
                )
                is_close = self._are_close(contexts[batch[0]], contexts[batch[1]])
                yield batch[0][is_close], batch[1][is_close]

    def _overlapping(
        self, groups: np.ndarray, is_query: np.ndarray, contexts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield pairs that share enough bigrams, given that an edit changes at most two.

        A row's most frequent bigrams are assumed to match and are skipped. Rows that share a short
        boilerplate phrase are therefore paired only if they also share rarer bigrams on the same
        side of it.
        """
        num_rows = len(is_query)
        query_rows = np.flatnonzero(is_query)
        min_overlap = self.min_words - 1 - 2 * self.allowed(self.min_words)
        if min_overlap < 1:
            contexts, min_overlap = np.ones((num_rows, 2), np.uint8), 1
        row_bits = num_rows.bit_length()
        weight_bits = (contexts.shape[1] - 1).bit_length()

        def encode_bigrams(rows: np.ndarray) -> np.ndarray:
            """Pack (group, side, bigram, row) into one integer for each bigram in ``rows``."""
            fingerprints = contexts[rows].astype(np.uint16)
            packed = (fingerprints[:, :-1] << 8 | fingerprints[:, 1:]).astype(np.int64)
            packed <<= row_bits
            row_keys = (groups[rows] << 17 + row_bits | rows)[:, None]
            packed[:, : self.radius] |= row_keys
            packed[:, self.radius :] |= row_keys | 1 << 16 + row_bits
            return packed

        is_word = contexts[~is_query] > 0
        index = encode_bigrams(np.flatnonzero(~is_query))[
            is_word[:, :-1] & is_word[:, 1:]
        ]
        index.sort()
        index = index[find_run_starts(index)]

        # Probe the index in sorted order for cache locality.
        query_keys = np.sort(encode_bigrams(query_rows), axis=None)
        rows = query_keys & (1 << row_bits) - 1
        offsets = np.searchsorted(index, query_keys - rows)
        sizes = np.searchsorted(index, query_keys) - offsets
        by_row = np.argsort(rows.astype(np.min_scalar_type(num_rows)), kind="stable")
        by_row = by_row.reshape(len(query_rows), contexts.shape[1] - 1)
        query_keys = query_keys[by_row]
        offsets = offsets[by_row]
        sizes = sizes[by_row]
        assumed_overlap = 2 * min_overlap // 3
        np.put_along_axis(sizes, np.argsort(-sizes, axis=1)[:, :assumed_overlap], 0, 1)
        sizes[np.count_nonzero(sizes, axis=1) + assumed_overlap < min_overlap] = 0

        # Look up each distinct bigram once per row and weight it by its count in that row.
        probes = np.flatnonzero(sizes)
        run_starts = find_run_starts(query_keys.ravel()[probes])
        weights = np.zeros_like(sizes)
        weights.flat[probes[run_starts]] = np.diff(run_starts, append=len(probes))
        sizes[weights == 0] = 0
        query_tags = query_rows[:, None] << row_bits + weight_bits | weights
        postings = (index & (1 << row_bits) - 1) << weight_bits
        for batch in slices_by_size(sizes.sum(axis=1), _MATCH_BATCH_SIZE):
            matches = postings[
                concat_ranges(offsets[batch].ravel(), sizes[batch].ravel())
            ]
            matches |= np.repeat(query_tags[batch].ravel(), sizes[batch].ravel())
            matches.sort()
            pairs = matches >> weight_bits
            starts = find_run_starts(pairs)
            overlap = np.diff(
                sizes_to_offsets(matches & (1 << weight_bits) - 1)[
                    np.append(starts, len(matches))
                ]
            )
            yield np.divmod(
                pairs[starts[overlap + assumed_overlap >= min_overlap]], 1 << row_bits
            )

    def _are_close(self, queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Flag pairs where a span over the seed meets the edit budget, or could past the window."""
        sides = (slice(self.radius - 1, None, -1), slice(-self.radius, None))
        left, right = (
            self._least_edits(queries[:, side], candidates[:, side]) for side in sides
        )
        suffix_max = np.full((self.radius + 2, len(queries)), -np.inf)
        for length in range(self.radius, -1, -1):
            slack = float(self.error_rate * length) - right[length]
            np.maximum(suffix_max[length + 1], slack, out=suffix_max[length])
        max_slack = np.full(len(queries), -np.inf)
        for length, edits in enumerate(left):
            min_right_words = max(self.min_words - self.seed_words - length, 0)
            slack = float(self.error_rate * length) - edits
            np.maximum(max_slack, slack + suffix_max[min_right_words], out=max_slack)
        max_slack += self.error_rate * self.seed_words
        return (max_slack > -1e-9) | (
            np.minimum(left[-1], right[-1]) <= self.most_edits
        )

    def _least_edits(self, queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return minimum edit distances, with a row per query prefix length and a column per pair.

        Prefixes past the end of a text get a sentinel above any passage's edit budget. The banded
        edit matrix is filled by antidiagonals, whose cells are independent, storing one cell per
        diagonal.
        """
        radius, band = self.radius, self.most_edits
        sentinel = 2 * radius + self.seed_words + band
        dtype = np.min_scalar_type(sentinel + 1)
        queries, candidates = np.ascontiguousarray(queries.T), np.ascontiguousarray(
            candidates.T[::-1]
        )
        diagonals = np.arange(-band - 1, band + 2)
        initial_costs = np.where(
            abs(diagonals) > band, sentinel, abs(diagonals)
        ).astype(dtype)
        costs = [
            initial_costs[parity::2, None].repeat(queries.shape[1], 1)
            for parity in (0, 1)
        ]
        min_edits = np.arange(radius + 1, dtype=dtype)[:, None].repeat(
            queries.shape[1], 1
        )
        for antidiag in range(2, 2 * radius + band + 1):
            low = max(1, (antidiag - band + 1) // 2)
            high = min(radius, antidiag - 1, (antidiag + band) // 2)
            offset, parity = divmod(2 * low - antidiag + band + 1, 2)
            cells = costs[parity][offset:][: high + 1 - low]
            neighbours = costs[1 - parity][offset + parity - 1 :][: len(cells) + 1]
            # Words beyond the candidate's context may match, so they add no substitution cost.
            first = max(low, antidiag - radius)
            words = queries[first - 1 : high]
            mismatches = words != candidates[radius - antidiag + first :][: len(words)]
            cells[first - low :] += mismatches.view(np.uint8)
            indel_costs = np.minimum(neighbours[:-1], neighbours[1:])
            indel_costs += 1
            np.minimum(cells, indel_costs, out=cells)
            np.minimum(min_edits[low : high + 1], cells, out=min_edits[low : high + 1])
        np.maximum(
            min_edits[1:], (queries == 0) * dtype.type(sentinel), out=min_edits[1:]
        )
        return min_edits
