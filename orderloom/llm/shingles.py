"""Word shingle sets, with similarity sketches and exact intersection sizes."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from orderloom.llm.ragged import Ragged, count_distinct, mix64, spans
from orderloom.llm.words import LOWER_CASE, WordBatch

_EMPTY_BIN = np.iinfo(np.uint64).max
_ROUND_SHIFT = 48
_PLACEMENTS_PER_STEP = 2**16


@dataclass(frozen=True)
class ShingleSets:
    """The distinct shingles of each text, encoded as collision-free integer ids.

    The ids are local to this batch. ``hashes`` maps each id to a hash that is stable across batches.
    """

    sets: Ragged
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build the set of ``width``-word shingles for each text, ignoring ASCII case.

        A text with fewer than ``width`` words yields one shingle, or none if it has no words.
        """
        words = WordBatch(texts, LOWER_CASE)
        word_ids, distinct_words = words.numbered()
        # Pad the end of each text so that a short text still forms one full shingle.
        pad_offsets = (width - 1) * np.arange(len(texts) + 1)
        positions = np.arange(len(word_ids)) + pad_offsets[words.owners]
        padded_size = len(word_ids) + pad_offsets[-1]
        symbols = np.zeros(padded_size, np.int64)
        word_hashes = np.zeros(padded_size, np.uint64)
        symbols[positions], word_hashes[positions] = word_ids + 1, words.hashes()

        shingle_counts = np.maximum(words.counts - width + 1, words.counts > 0)
        starts = spans((words.offsets + pad_offsets)[:-1], shingle_counts)
        keys = symbols[starts]
        hashes = word_hashes[starts]
        base = len(distinct_words) + 1
        for offset in range(1, width):
            if int(keys.max(initial=0)) * base >= 2**62:
                keys = pd.factorize(keys)[0]
            keys = keys * base + symbols[offset:][starts]
            hashes = mix64(hashes) + word_hashes[offset:][starts]

        shingle_ids, distinct_keys = pd.factorize(keys)
        shingle_hashes = np.empty(len(distinct_keys), np.uint64)
        shingle_hashes[shingle_ids] = hashes
        packed_pairs, _ = count_distinct(
            np.repeat(np.arange(len(texts)), shingle_counts) << 32 | shingle_ids
        )
        return cls(
            Ragged.grouped(packed_pairs & (2**32 - 1), packed_pairs >> 32, len(texts)),
            shingle_hashes,
        )

    def sketches(self, num_bins: int) -> np.ndarray:
        """Compute a similarity sketch for each set, as one row of ``num_bins`` values.

        Implements Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (2017).

        Each round hashes every shingle to a bin, and a bin keeps the minimum value from the first round
        that hits it. A set is finished once all its bins are filled, which takes one round for a long text.
        The last ``num_bins`` rounds send all shingles to each bin in turn, so a non-empty set never has an
        empty bin. Two sets match in a bin with probability equal to their Jaccard similarity, and the number
        of matches satisfies Chernoff bounds.
        """
        sketches = np.full((len(self.sets), num_bins), _EMPTY_BIN)
        hashes = self.hashes[self.sets.values]
        set_ids = self.sets.owners
        rounds_done = 0
        while len(hashes):
            # Later rounds never change a filled bin, so several rounds can be batched for small sets.
            num_rounds = min(
                max(_PLACEMENTS_PER_STEP // len(hashes), 1),
                rounds_done + 1,
                2 * num_bins - rounds_done,
            )
            rounds = np.arange(rounds_done, rounds_done + num_rounds, dtype=np.uint64)[
                :, None
            ]
            round_hashes = mix64(hashes + mix64(rounds + 1))
            bin_ids = np.where(
                rounds < num_bins,
                (round_hashes & 0xFFFFFFFF) * num_bins >> 32,
                rounds % num_bins,
            ).view(np.int64)
            values = rounds << _ROUND_SHIFT | round_hashes >> (64 - _ROUND_SHIFT)
            np.minimum.at(
                sketches.ravel(), (set_ids * num_bins + bin_ids).ravel(), values.ravel()
            )
            has_empty_bin = (sketches.max(axis=1) == _EMPTY_BIN)[set_ids]
            hashes = hashes[has_empty_bin]
            set_ids = set_ids[has_empty_bin]
            rounds_done = rounds_done + num_rounds
        return sketches

    def overlaps_of_halves(self) -> np.ndarray:
        """Return the intersection size of each set in the first half with its counterpart in the second half."""
        num_pairs = len(self.sets) // 2
        keys, counts = count_distinct(
            self.sets.owners % num_pairs << 32 | self.sets.values
        )
        return np.bincount(keys[counts > 1] >> 32, minlength=num_pairs)

    def holders(self) -> Ragged:
        """Build an inverted index from each shingle to the sets that contain it."""
        keys = np.sort(self.sets.values << 32 | self.sets.owners)
        return Ragged.grouped(keys & (2**32 - 1), keys >> 32, len(self.hashes))
