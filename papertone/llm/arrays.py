"""Ragged arrays backed by flat NumPy buffers, with conversions to and from Arrow."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike

# Approximate amount of text a task processes at a time, regardless of Spark's batch size.
SLICE_BYTES = 1 << 20
SLICE_ROWS = 1 << 14


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows. Row `i` is `values[offsets[i]:offsets[i + 1]]`, and offsets start at 0."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(
        cls, column: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.uint8
    ) -> "Ragged":
        """View a string or binary column as rows of fixed-width values (zero-copy). Nulls become empty rows."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if column.null_count:
            column = column.fill_null(b"")
        if not len(column):
            return cls(np.empty(0, dtype), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def stacked(cls, arrays: list["Ragged"]) -> "Ragged":
        """Concatenate the rows of several ragged arrays."""
        lengths = np.concatenate([array.lengths for array in arrays])
        return cls(
            np.concatenate([array.values for array in arrays]),
            lengths_to_offsets(lengths),
        )

    def to_arrow(self, arrow_type: pa.DataType | None = None) -> pa.Array:
        """Return an Arrow array of each row's bytes, cast to `arrow_type` (binary by default)."""
        values = np.ascontiguousarray(self.values).view(np.uint8)
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            arrow_type or pa.binary()
        )

    def to_lists(self) -> pa.Array:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def astype(self, dtype: DTypeLike) -> "Ragged":
        """Cast the values to `dtype`, preserving row boundaries."""
        return Ragged(self.values.astype(dtype, copy=False), self.offsets)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum `weights` by row, given one integer or boolean weight per value."""
        return np.diff(lengths_to_offsets(weights)[self.offsets])

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def take(self, rows: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        starts = self.offsets[rows]
        lengths = self.offsets[rows + 1] - starts
        return Ragged(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def framed(self, prefix: list[int], suffix: list[int]) -> "Ragged":
        """Prepend `prefix` and append `suffix` to every row."""
        offsets = self.offsets + (len(prefix) + len(suffix)) * np.arange(len(self) + 1)
        values = np.empty(offsets[-1], self.values.dtype)
        is_original = np.ones(offsets[-1], bool)
        for starts, affix in (
            (offsets[:-1], prefix),
            (offsets[1:] - len(suffix), suffix),
        ):
            for i, value in enumerate(affix):
                values[starts + i], is_original[starts + i] = value, False
        values[is_original] = self.values
        return Ragged(values, offsets)


def slice_bounds(
    lengths: np.ndarray, size: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Return ranges of whole rows, each with a total length of about `size` and at most `SLICE_ROWS` rows."""
    return pairwise(
        run_offsets(
            lengths_to_offsets(lengths)[:-1] // size
            + np.arange(len(lengths)) // SLICE_ROWS
        ).tolist()
    )


def _release_freed_memory() -> None:
    """Release unused memory from both allocators, since it accumulates in Python workers reused across jobs."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_text_slices(
    texts: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES
) -> Iterator[Ragged]:
    """Yield the UTF-8 bytes of a text column in bounded slices, without splitting any text."""
    _release_freed_memory()
    for start, end in slice_bounds(Ragged.from_arrow(texts).lengths, size):
        yield Ragged.from_arrow(texts[start:end])


def iter_batch_slices(
    batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices with about `size` bytes in the given string or binary column."""
    for batch in batches:
        _release_freed_memory()
        for start, end in slice_bounds(Ragged.from_arrow(batch[column]).lengths, size):
            yield batch[start:end]
