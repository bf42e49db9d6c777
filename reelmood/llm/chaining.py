"""Build fuzzy passages from exact matches between two texts by collinear chaining and alignment."""

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate, compress, count, pairwise, product
from operator import ge

from reelmood.llm.edits import edit_distance

# (text start, source start, length), in words.
Match = tuple[int, int, int]

# Penalty per word skipped in either text; a matched word scores 1. The penalty is low because seeds
# are sparse, so most skipped words turn out to match as well.
GAP_COST = 0.05

# Alignment skips a mismatch of up to four words if it is followed by three matching words.
_MAX_SKIPPED_WORDS = 4
_SKIPS = sorted(
    product(range(_MAX_SKIPPED_WORDS + 1), repeat=2),
    key=lambda skip: (max(skip), skip[0] != skip[1]),
)[1:]
_RESYNC_WORDS = 3

# Number of words compared at a time in a long exact run.
_STRIDE = 16


class MaxFenwickTree:
    """A Fenwick tree for prefix maximum queries."""

    def __init__(self, size: int, min_value: tuple):
        self._least = min_value
        self._tree = [min_value] * (size + 1)

    def offer(self, index: int, value: tuple) -> None:
        """Update the entry at the 1-based ``index`` if ``value`` is greater."""
        while index < len(self._tree) and value > self._tree[index]:
            self._tree[index] = value
            index += index & -index

    def best(self, index: int) -> tuple:
        """Return the maximum over positions 1 to ``index``, inclusive."""
        prefix_max = self._least
        while index:
            prefix_max = max(prefix_max, self._tree[index])
            index &= index - 1
        return prefix_max


def compute_chain_scores(matches: Sequence[Match]) -> tuple[list[float], list[int]]:
    """Return the score and predecessor index of the best chain ending at each sorted match.

    A predecessor must end at or before the start of the match in both texts. The gap cost separates
    into one term per match, so the best predecessor is a prefix maximum over source end positions.
    """
    source_ends = sorted({source_start + length for _, source_start, length in matches})
    pending = sorted(range(len(matches)), key=lambda i: -matches[i][0] - matches[i][2])
    tree = MaxFenwickTree(len(source_ends), (float("-inf"), -1))
    scores, predecessors = [], []
    for start, source_start, length in matches:
        while (previous := matches[pending[-1]])[0] + previous[2] <= start:
            index = pending.pop()
            priority = scores[index] + GAP_COST * (
                previous[0] + previous[1] + 2 * previous[2]
            )
            tree.offer(
                bisect_right(source_ends, previous[1] + previous[2]), (priority, index)
            )
        priority, index = tree.best(bisect_right(source_ends, source_start))
        gain = priority - GAP_COST * (start + source_start)
        scores.append(length + max(gain, 0))
        predecessors.append(index if gain > 0 else -1)
    return scores, predecessors


def build_chains(matches: Sequence[Match], max_gap: int) -> Iterator[list[Match]]:
    """Group sorted matches into chains, highest score first, splitting at gaps over ``max_gap``."""
    if len(matches) == 1:
        yield list(matches)
        return
    scores, predecessors = compute_chain_scores(matches)
    unused = set(range(len(matches)))
    for index in sorted(unused, key=lambda i: -scores[i]):
        chain: list[Match] = []
        while index in unused:
            start, source_start, length = matches[index]
            if (
                chain
                and max(chain[-1][0] - start, chain[-1][1] - source_start) - length
                > max_gap
            ):
                break
            unused.remove(index)
            chain.append(matches[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def _get_resync_trigrams(words: list[int], start: int) -> list[tuple[int, int, int]]:
    """Return the trigrams at offsets 0 to ``_MAX_SKIPPED_WORDS`` from ``start``."""
    window = words[start : start + _MAX_SKIPPED_WORDS + _RESYNC_WORDS]
    return list(zip(window, window[1:], window[2:]))


def _match_full_strides(
    text: list[int], source: list[int], start: int, source_start: int, max_length: int
) -> int:
    """Return the number of words before the first mismatched stride, up to ``max_length``."""
    for length in range(0, max_length, _STRIDE):
        pos = start + length
        source_pos = source_start + length
        if text[pos : pos + _STRIDE] != source[source_pos : source_pos + _STRIDE]:
            return length
    return max_length


def _extend_forward(text: list[int], source: list[int]) -> list[Match]:
    """Find exact runs from the start of both texts until a mismatch is too large to skip."""
    runs, pos, source_pos = [], 0, 0
    while True:
        length = 0
        max_length = min(len(text) - pos, len(source) - source_pos)
        while length < max_length and text[pos + length] == source[source_pos + length]:
            length += 1
            if length == _STRIDE:
                length = _match_full_strides(text, source, pos, source_pos, max_length)
        if length:
            runs.append((pos, source_pos, length))
        if max_length - length < _RESYNC_WORDS:
            return runs
        pos = pos + length
        source_pos = source_pos + length
        trigrams = _get_resync_trigrams(text, pos)
        source_trigrams = _get_resync_trigrams(source, source_pos)
        if set(trigrams).isdisjoint(source_trigrams):
            return runs
        for skipped, source_skipped in _SKIPS:
            in_bounds = skipped < len(trigrams) and source_skipped < len(
                source_trigrams
            )
            if in_bounds and trigrams[skipped] == source_trigrams[source_skipped]:
                pos = pos + skipped
                source_pos = source_pos + source_skipped
                break


def _extend_chain(
    chain: Sequence[Match], text: list[int], source: list[int]
) -> list[Match]:
    """Return the chain plus the runs found by extending its matches forwards, then backwards."""
    runs: list[Match] = []
    for match, next_match in pairwise([*chain, (len(text), len(source), 0)]):
        start, source_start, length = match
        prev_end, source_prev_end = (
            (runs[-1][0] + runs[-1][2], sum(runs[-1][1:])) if runs else (0, 0)
        )
        if prev_end < start and source_prev_end < source_start:
            backward = _extend_forward(
                text[prev_end:start][::-1], source[source_prev_end:source_start][::-1]
            )
            runs += [
                (start - x - n, source_start - y - n, n)
                for x, y, n in reversed(backward)
            ]
        end, source_end = start + length, source_start + length
        forward = _extend_forward(
            text[end : next_match[0]], source[source_end : next_match[1]]
        )
        runs += [match, *((end + x, source_end + y, n) for x, y, n in forward)]
    return runs


def _max_feasible_edits(text: list[int], source: list[int], max_edits: int) -> int:
    """Return the largest n where the first 2n text words and 3n source words share n in order.

    Uses a bit-parallel longest common subsequence (Hyyrö 2004): each zero bit of ``unmatched`` is
    one word of the LCS. The scan stops after the longest text prefix in which at least half the
    words occur in the source.
    """
    in_source = set(source[: 3 * max_edits]).__contains__
    shared_counts = list(accumulate(map(in_source, text[: 2 * max_edits])))[1::2]
    max_edits = max(compress(count(1), map(ge, shared_counts, count(1))), default=0)
    position_masks: dict[int, int] = {}
    for pos, word in enumerate(source[: 3 * max_edits]):
        position_masks[word] = position_masks.get(word, 0) | 1 << pos
    unmatched, feasible_edits = -1, 0
    for edits in range(1, min(max_edits, len(text) // 2) + 1):
        for word in text[2 * edits - 2 : 2 * edits]:
            match_mask = unmatched & position_masks.get(word, 0)
            unmatched = (unmatched + match_mask) | (unmatched - match_mask)
        if (~unmatched & (1 << 3 * edits) - 1).bit_count() >= edits:
            feasible_edits = edits
    return feasible_edits


def _align_prefix(text: list[int], source: list[int], max_edits: int) -> list[Match]:
    """Return all exact runs, of any length, in the best prefix alignment of the two texts.

    Each word scores 1 and each edit costs 2. Every additional edit advances the wavefront to the
    furthest reachable point on each diagonal.
    """
    best_score, best_runs = 0, ()
    wavefront = {0: (0, ())}
    size, source_size = len(text), len(source)
    for edits in range(_max_feasible_edits(text, source, max_edits) + 1):
        if size - 2 * edits < best_score:
            break
        next_wavefront = {}
        for diagonal, (start, runs) in wavefront.items():
            end = start
            limit = size if size + diagonal < source_size else source_size - diagonal
            if start >= limit:
                continue
            while end < limit and text[end] == source[end + diagonal]:
                end += 1
            if end > start:
                runs += ((start, start + diagonal, end - start),)
                if end - 2 * edits >= best_score:
                    best_score, best_runs = end - 2 * edits, runs
            if diagonal not in next_wavefront or next_wavefront[diagonal][0] <= end:
                next_wavefront[diagonal] = end + 1, runs
            if (
                diagonal - 1 not in next_wavefront
                or next_wavefront[diagonal - 1][0] <= end
            ):
                next_wavefront[diagonal - 1] = end + 1, runs
            if (
                diagonal + 1 not in next_wavefront
                or next_wavefront[diagonal + 1][0] < end
            ):
                next_wavefront[diagonal + 1] = end, runs
        wavefront = next_wavefront
    return list(best_runs)


def _extend_fuzzy_ends(
    runs: list[Match], text: list[int], source: list[int], max_edits: int
) -> list[Match]:
    """Extend both ends of ``runs`` into regions where edits are too dense for a seed to match."""
    (start, source_start, _), (x, y, n) = runs[0], runs[-1]
    end, source_end = x + n, y + n
    backward = _align_prefix(text[:start][::-1], source[:source_start][::-1], max_edits)
    forward = _align_prefix(text[end:], source[source_end:], max_edits)
    return [
        *((start - x - n, source_start - y - n, n) for x, y, n in reversed(backward)),
        *runs,
        *((end + x, source_end + y, n) for x, y, n in forward),
    ]


def _bridge_gaps(
    runs: list[Match],
    costs: list[int],
    uncovered: set[int],
    min_words: int,
    error_rate: float,
) -> Iterator[tuple[int, int]]:
    """Yield (first, last) run indices of passages covering ``uncovered`` runs, across any gap."""
    cumulative_edits = [0, *accumulate(costs)]
    excess = [
        edits - error_rate * (x + n) for edits, (x, _, n) in zip(cumulative_edits, runs)
    ]
    suffix_min = list(accumulate(reversed(excess), min))[::-1]
    span_first = span_last = last_emitted = -1
    for first, (start, _, _) in enumerate(runs):
        last = (
            bisect_right(
                suffix_min, cumulative_edits[first] - error_rate * start + 1e-9
            )
            - 1
        )
        if last > span_last and runs[last][0] + runs[last][2] - start >= min_words:
            span_first, span_last = first, last
        if first in uncovered and last_emitted < first <= span_last:
            yield span_first, span_last
            last_emitted = span_last


def align(
    chain: Sequence[Match],
    text: list[int],
    source: list[int],
    min_words: int,
    error_rate: float,
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield (start, end, source start, source end, edits) for each passage along a chain.

    The cost of a gap between exact runs is its edit distance. A span with too many edits is split
    at its costliest gap, so valid subspans are not discarded with it. A span is also split if one
    gap exceeds the edit budget of a minimum-length passage, which preserves new text between two
    passages. A resulting subspan that is too short is still reported as part of any enclosing span
    that meets the error rate overall.
    """
    max_edits = int(error_rate * (2 * min_words - 1))
    runs = _extend_fuzzy_ends(
        _extend_chain(chain, text, source), text, source, max_edits
    )
    costs = [
        edit_distance(text[x + n : next_x], source[y + n : next_y])
        for (x, y, n), (next_x, next_y, _) in pairwise(runs)
    ]
    spans = [(0, len(runs) - 1)]
    accepted = []
    uncovered = set(range(len(runs)))
    while spans:
        first, last = spans.pop()
        (start, _, _), (x, _, n) = runs[first], runs[last]
        if x + n - start < min_words:
            continue
        gaps = costs[first:last]
        if (
            sum(gaps) <= error_rate * (x + n - start)
            and max([0, *gaps]) <= error_rate * min_words
        ):
            accepted.append((first, last))
            uncovered.difference_update(range(first, last + 1))
        else:
            middle = (first + last) // 2
            split_index = max(
                range(first, last), key=lambda gap: (costs[gap], -abs(gap - middle))
            )
            spans += [(split_index + 1, last), (first, split_index)]
    for first, last in [
        *accepted,
        *_bridge_gaps(runs, costs, uncovered, min_words, error_rate),
    ]:
        (start, source_start, _), (x, y, n) = runs[first], runs[last]
        yield start, x + n, source_start, y + n, sum(costs[first:last])
