"""Vectorized word tokenization for batches of texts."""

import string
from functools import cached_property

import numpy as np
import pyarrow as pa

from orderloom.llm.ragged import mix64, lengths_to_offsets, spans
from orderloom.llm.tasks import to_utf8_bytes

WHITE_SPACE = " \t\n\x0b\x0c\r"

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def _build_translation_table(separators: str, lower_case: bool) -> bytes:
    table = bytes.maketrans(separators.encode(), b" " * len(separators))
    return table.lower() if lower_case else table


# Byte translation tables that map word separators to spaces and optionally lowercase A-Z.
VERBATIM = _build_translation_table(WHITE_SPACE, lower_case=False)
LOWER_CASE = _build_translation_table(WHITE_SPACE, lower_case=True)
SEARCH_TERMS = _build_translation_table(
    WHITE_SPACE + string.punctuation, lower_case=True
)


class WordBatch:
    """The words of a batch of texts, in order. Text ``i`` spans word indices ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, texts: pa.Array, translation_table: bytes = VERBATIM):
        rows = to_utf8_bytes(texts)
        self._joined = b" ".join([b"", *rows, b" " * 8]).translate(translation_table)
        self._bytes = np.frombuffer(self._joined, np.uint8)
        self._text_starts = lengths_to_offsets([len(row) + 1 for row in rows]) + 1
        in_word = self._bytes != _SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        self._starts = boundaries[::2] + 1
        self._lengths = boundaries[1::2] - boundaries[::2]
        self.offsets = np.searchsorted(self._starts, self._text_starts)
        self.counts = np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their indices and the dictionary of distinct words."""
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(self._lengths)),
            pa.py_buffer(self._joined.translate(None, b" ")),
        ]
        encoded = pa.Array.from_buffers(
            pa.large_string(), len(self._starts), buffers
        ).dictionary_encode()
        return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, deterministic across tasks."""
        uint64_windows = np.ndarray(
            len(self._joined) - 7, "<u8", self._joined, strides=(1,)
        )
        hashes = (
            uint64_windows[self._starts] & _LOW_BYTE_MASKS[np.minimum(self._lengths, 8)]
        )
        long_word_indices = np.flatnonzero(self._lengths > 8)
        extra_chunks = (self._lengths[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, extra_chunks)
        byte_offsets = 8 * spans(np.ones_like(extra_chunks), extra_chunks)
        chunks = (
            uint64_windows[self._starts[word_indices] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(self._lengths[word_indices] - byte_offsets, 8)]
        )
        np.add.at(
            hashes, word_indices, mix64(mix64(chunks) + byte_offsets.astype(np.uint64))
        )
        return mix64(hashes + 1)

    def code_point_spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's start and end offsets within its text, in code points."""
        cumulative_chars = np.cumsum((self._bytes & 0xC0) != 0x80, dtype=np.int32)
        text_offsets = cumulative_chars[self._text_starts - 1][self.owners]
        return (
            cumulative_chars[self._starts - 1] - text_offsets,
            cumulative_chars[self._starts + self._lengths - 1] - text_offsets,
        )

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word integer ``values`` for each text."""
        return np.diff(lengths_to_offsets(values)[self.offsets])
