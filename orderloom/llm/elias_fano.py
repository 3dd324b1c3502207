"""Elias-Fano encoding of non-decreasing integers (Vigna, "Quasi-Succinct Indices", 2013).

``n`` values up to ``u`` take about ``2 + log2(u / n)`` bits each. The low bits of each value are stored
verbatim. The high bits form a bit vector in which value ``i`` sets bit ``high + i``, so reading a
value is a *select* query for the ``i``-th set bit. A 32-bit rank sample every 512 bits speeds this up.
"""

import struct
from dataclasses import dataclass

import numpy as np

# Value count, low-part bit width, total low-part size in bytes, bit vector block count.
_HEADER = struct.Struct("<IIII")
_BLOCK_BYTES = 64

# Lookup table of set bit positions for each byte value, least significant first.
_SET_BIT_POSITIONS = np.argsort(
    1 - (np.arange(256)[:, None] >> np.arange(8) & 1), axis=1, kind="stable"
)


@dataclass(frozen=True)
class EliasFano:
    """An encoded sequence. ``high`` has one row per block, and ``ones_before`` counts the bits set before each."""

    count: int
    low_width: int
    low: np.ndarray
    high: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-decreasing sequence of unsigned integers."""
        values, count = np.asarray(values, np.uint64), len(values)
        if (values[1:] < values[:-1]).any():
            raise ValueError("Elias-Fano coding needs ascending values.")
        max_value = int(values[-1]) if count else 0
        low_width = max((max_value // max(count, 1)).bit_length() - 1, 0)
        low_bits = np.unpackbits(
            values.astype("<u8").view(np.uint8).reshape(-1, 8),
            axis=1,
            bitorder="little",
        )
        block_count = ((max_value >> low_width) + count) // (8 * _BLOCK_BYTES) + 1
        high_bits = np.zeros(block_count * 8 * _BLOCK_BYTES, bool)
        high_bits[(values >> low_width).astype(np.int64) + np.arange(count)] = True
        high = np.packbits(high_bits, bitorder="little").reshape(
            block_count, _BLOCK_BYTES
        )
        popcounts = np.bitwise_count(high).sum(axis=1)
        low = np.packbits(low_bits[:, :low_width], bitorder="little")
        return cls(
            count, low_width, low, high, (popcounts.cumsum() - popcounts).astype("<u4")
        )

    @classmethod
    def parse(cls, data: bytes, offset: int = 0) -> tuple["EliasFano", int]:
        """Return a zero-copy view of the encoded sequence at byte ``offset`` of ``data``, and its end offset."""
        count, low_width, low_bytes, block_count = _HEADER.unpack_from(data, offset)
        ones_before = np.frombuffer(
            data, "<u4", block_count, offset := offset + _HEADER.size
        )
        high = np.frombuffer(
            data,
            np.uint8,
            block_count * _BLOCK_BYTES,
            offset := offset + ones_before.nbytes,
        )
        low = np.frombuffer(data, np.uint8, low_bytes, offset := offset + high.nbytes)
        return (
            cls(
                count,
                low_width,
                low,
                high.reshape(block_count, _BLOCK_BYTES),
                ones_before,
            ),
            offset + low_bytes,
        )

    def to_bytes(self) -> bytes:
        """Serialize the header, rank samples, bit vector and low parts, in that order."""
        header = _HEADER.pack(self.count, self.low_width, len(self.low), len(self.high))
        return (
            header
            + self.ones_before.tobytes()
            + self.high.tobytes()
            + self.low.tobytes()
        )

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, place: int) -> int:
        return int(self.take(np.array([place]))[0])

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Decode the values at ``indices``."""
        if ((indices < 0) | (indices >= self.count)).any():
            raise IndexError("The sequence has no such place.")
        shifts = np.arange(self.low_width)
        bit_positions = indices[:, None] * self.low_width + shifts
        low = ((self.low[bit_positions >> 3] >> (bit_positions & 7) & 1) << shifts).sum(
            axis=1
        )
        return (self._select(indices) - indices).astype(
            np.uint64
        ) << self.low_width | low.astype(np.uint64)

    def _select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the set bits with the given ranks, searching by block, then byte, then bit."""
        blocks = (
            np.searchsorted(self.ones_before, ranks.astype(np.uint32), side="right") - 1
        )
        local_ranks = ranks - self.ones_before[blocks]
        cumulative_ones = np.bitwise_count(self.high[blocks]).cumsum(
            axis=1, dtype=np.int16
        )
        byte_indices = (cumulative_ones <= local_ranks[:, None]).sum(axis=1)
        byte_values = self.high[blocks, byte_indices]
        local_ranks -= cumulative_ones[
            np.arange(len(ranks)), byte_indices
        ] - np.bitwise_count(byte_values)
        return (blocks * _BLOCK_BYTES + byte_indices) * 8 + _SET_BIT_POSITIONS[
            byte_values, local_ranks
        ]
