"""Edit distances using Myers's bit-parallel algorithm (1999).

Each column of the DP matrix is encoded as two Python integers, so patterns may have any length.
"""

from collections.abc import Hashable, Iterator, Sequence


def _compute_last_dp_row(
    pattern: Sequence[Hashable], text: Sequence[Hashable], anchored: bool
) -> Iterator[int]:
    """Yield the pattern's edit distance at each end position, from 0 to ``len(text)``.

    If ``anchored``, a match must start at position 0; otherwise it may start anywhere.
    """
    match_masks: dict[Hashable, int] = {}
    for index, symbol in enumerate(pattern):
        match_masks[symbol] = match_masks.get(symbol, 0) | 1 << index
    distance = len(pattern)
    full_mask = (1 << distance) - 1
    last_row_bit = 1 << distance
    vert_pos, vert_neg = full_mask, 0
    yield distance
    for symbol in text:
        match_mask = match_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) << 1 | anchored
        horiz_neg = (vert_pos & diag_zero) << 1
        distance += bool(horiz_pos & last_row_bit) - bool(horiz_neg & last_row_bit)
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
        yield distance


def edit_distance(source: Sequence[Hashable], target: Sequence[Hashable]) -> int:
    """Return the Levenshtein distance between two sequences."""
    if set(source).isdisjoint(target):
        return max(len(source), len(target))
    *_, distance = _compute_last_dp_row(source, target, anchored=True)
    return distance


def find_best_match(
    pattern: Sequence[Hashable], text: Sequence[Hashable]
) -> tuple[int, int, int]:
    """Return ``(distance, start, end)`` for the best approximate match of ``pattern`` in ``text``.

    Ties are broken by earliest end position, then by shortest length.
    """
    distance, end = min(
        (d, end)
        for end, d in enumerate(_compute_last_dp_row(pattern, text, anchored=False))
    )
    reverse_distances = _compute_last_dp_row(
        pattern[::-1], text[:end][::-1], anchored=True
    )
    return (
        distance,
        end - next(n for n, d in enumerate(reverse_distances) if d == distance),
        end,
    )
