"""Ragged arrays stored as flat values and offsets, for vectorised processing of text batches."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, column: pa.Array | pa.ChunkedArray) -> Self:
        """Build from an Arrow list column, which must not contain nulls."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        offsets = column.offsets.to_numpy().astype(np.int64)
        return cls(column.flatten().to_numpy(), offsets - offsets[0])

    def to_arrow(self, dtype: type) -> pa.Array:
        """Convert to an Arrow list column, reinterpreting the values as ``dtype``."""
        return pa.ListArray.from_arrays(
            self.offsets.astype(np.int32), self.values.view(dtype)
        )

    @classmethod
    def from_binary(cls, column: pa.Array | pa.ChunkedArray, dtype: type) -> Self:
        """Build from an Arrow binary column without nulls, interpreting its bytes as ``dtype``."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if not len(column):
            return cls(np.zeros(0, dtype), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data[offsets[0] : offsets[-1]], dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary column, which avoids per-element overhead in Spark."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32())
        buffers = [
            None,
            offsets.buffers()[1],
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    @property
    def remaining(self) -> np.ndarray:
        """The number of values from each position to the end of its row, inclusive."""
        return np.repeat(self.offsets[1:], self.sizes) - np.arange(self.offsets[-1])

    def take(self, row_indices: np.ndarray) -> Self:
        """Select rows by index, in the given order."""
        starts = self.offsets[row_indices]
        sizes = self.offsets[row_indices + 1] - starts
        return type(self)(
            self.values[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
        )

    def keep(self, value_indices: np.ndarray) -> Self:
        """Keep only the values at the given ascending flat indices, preserving all rows."""
        return type(self)(
            self.values[value_indices], np.searchsorted(value_indices, self.offsets)
        )

    def distinct(self) -> tuple[Self, np.ndarray]:
        """Return each row's distinct values in ascending order, and their counts in that row."""
        sorted_array = type(self)(self.values.copy(), self.offsets)
        for row in range(len(self)):
            sorted_array[row].sort()
        run_starts = find_run_starts(sorted_array.rows, sorted_array.values)
        return sorted_array.keep(run_starts), np.diff(
            run_starts, append=len(self.values)
        )

    def sums(self, dtype: type | None = None) -> np.ndarray:
        """Sum each row, returning zero for empty rows. The values may be vectors."""
        totals = np.zeros(
            (len(self), *self.values.shape[1:]), dtype or self.values.dtype
        )
        non_empty = np.flatnonzero(self.sizes)
        totals[non_empty] = np.add.reduceat(
            self.values, self.offsets[non_empty], dtype=totals.dtype
        )
        return totals
