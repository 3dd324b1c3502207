"""Ragged arrays: variable-length rows stored in one flat NumPy array for vectorized processing."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def count_distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    values = np.sort(values)
    run_starts = np.flatnonzero(run_start_mask(values))
    return values[run_starts], np.diff(run_starts, append=len(values))


def downcast_integers(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that fits them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


@dataclass(frozen=True)
class Ragged:
    """A ragged array where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. Every value belongs to a row."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lists(cls, rows: Sequence[Sequence[int]], dtype: type) -> "Ragged":
        """Build a ragged array from Python lists."""
        return cls(
            np.fromiter(chain.from_iterable(rows), dtype),
            lengths_to_offsets([len(row) for row in rows]),
        )

    @classmethod
    def of_arrow(cls, rows: pa.ListArray) -> "Ragged":
        """Build a ragged array from an Arrow list array, treating null rows as empty."""
        return cls(
            rows.flatten().to_numpy(),
            lengths_to_offsets(rows.value_lengths().fill_null(0).to_numpy()),
        )

    @classmethod
    def grouped(
        cls, values: np.ndarray, row_indices: np.ndarray, num_rows: int
    ) -> "Ragged":
        """Group values into rows by ``row_indices``, which must be sorted in ascending order."""
        return cls(
            values, lengths_to_offsets(np.bincount(row_indices, minlength=num_rows))
        )

    @classmethod
    def stacked(cls, arrays: Sequence["Ragged"]) -> "Ragged":
        """Concatenate ragged arrays along the row axis."""
        lengths = np.concatenate([array.lengths for array in arrays])
        return cls(
            np.concatenate([array.values for array in arrays]),
            lengths_to_offsets(lengths),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select the rows at ``indices``, in the given order."""
        starts = self.offsets[indices]
        return self.cut(starts, self.offsets[1:][indices] - starts)

    def cut(self, starts: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """Build a ragged array from arbitrary slices of the flat values."""
        return Ragged(self.values[spans(starts, lengths)], lengths_to_offsets(lengths))

    def joiner(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function equivalent to ``take(indices).values``, optimized for repeated calls.

        It is faster because Arrow copies whole rows into a presized buffer.
        """
        rows = self.to_binary(self.values.dtype).cast(pa.binary_view())
        views = np.frombuffer(rows.buffers()[1], "V16", len(self))
        data = list(filter(None, rows.buffers()[2:]))

        def gather_values(indices: np.ndarray) -> np.ndarray:
            selected = pa.Array.from_buffers(
                rows.type,
                len(indices),
                [None, pa.py_buffer(views.take(indices)), *data],
            )
            packed = selected.cast(pa.large_binary())
            return np.frombuffer(
                packed.buffers()[2], np.uint8, packed.total_values_length
            ).view(self.values.dtype)

        return gather_values

    def merge(self, boundaries: np.ndarray) -> "Ragged":
        """Merge the rows between each pair of consecutive boundaries into one row."""
        return Ragged(self.values, self.offsets[boundaries])

    def to_lists(self) -> pa.ListArray:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )

    def to_binary(self, dtype: str) -> pa.BinaryArray:
        """Convert to an Arrow binary array, serializing each row's values as ``dtype``."""
        values = np.ascontiguousarray(self.values, dtype)
        buffers = [
            None,
            pa.py_buffer(self.offsets * values.itemsize),
            pa.py_buffer(values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )
