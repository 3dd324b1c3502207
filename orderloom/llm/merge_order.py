"""An automaton over pieces that enforces BPE merge order.

Per-piece weights alone cannot make a shortest path reproduce BPE. However, a sequence of pieces is a BPE
tokenization if and only if every adjacent pair is the BPE tokenization of its own text (Berglund, Martens and
van der Merwe, "Constructing a BPE Tokenization DFA", 2024). This defines an automaton whose state is the last piece.
It has too many transitions to precompute, so they are evaluated lazily.
"""

from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd

_NO_MERGE_RANK = np.iinfo(np.int32).max
_CACHE_SLOTS = 2_097_143


class MergeOrderAutomaton:
    """BPE tokenization automaton for the vocabulary ``ids``. Pieces with higher scores are merged first."""

    def __init__(self, ids: dict[str, int], scores: np.ndarray):
        if not ids.keys() >= set("".join(ids)):
            raise ValueError("Every character of a BPE piece must be a piece itself.")
        self._size = len(scores)
        ranks = np.unique(-scores, return_inverse=True)[1].tolist()
        merges = {
            ids[text[:split]] * self._size + ids[text[split:]]: ranks[piece_id]
            for text, piece_id in ids.items()
            for split in range(1, len(text))
            if text[:split] in ids and text[split:] in ids
        }
        self._merges = pd.Index(list(merges), np.int64)
        self._merge_ranks = np.array([*merges.values(), _NO_MERGE_RANK])

        # Run BPE on each piece's characters. Before each merge, record the first and last symbols and the merge rank.
        shape = (self._size, max(map(len, ids), default=1))
        self._first, self._last, self._next_rank = (
            np.full(shape, _NO_MERGE_RANK, np.int32) for _ in range(3)
        )
        self.reachable = {}
        for text, piece_id in ids.items():
            symbols = list(text)
            for step in range(len(text)):
                pairs = enumerate(map("".join, pairwise(symbols)))
                rank, pos = min(
                    ((ranks[ids[pair]], pos) for pos, pair in pairs if pair in ids),
                    default=(_NO_MERGE_RANK, 0),
                )
                self._first[piece_id, step], self._last[piece_id, step] = (
                    ids[symbols[0]],
                    ids[symbols[-1]],
                )
                self._next_rank[piece_id, step] = rank
                if rank < _NO_MERGE_RANK:
                    symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
            if len(symbols) == 1:
                self.reachable[text] = piece_id

    @cached_property
    def _known(self) -> np.ndarray:
        """Direct-mapped cache of recent transitions, each encoded as ``pair_key << 1 | is_allowed``."""
        return np.full(_CACHE_SLOTS, -1)

    def allows(self, prev_ids: np.ndarray, next_ids: np.ndarray) -> np.ndarray:
        """Return whether each piece in ``next_ids`` may follow the corresponding piece in ``prev_ids``."""
        pair_keys = prev_ids * self._size + next_ids
        entries = self._known[pair_keys % _CACHE_SLOTS]
        misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(misses):
            inverse, new_keys = pd.factorize(pair_keys[misses])
            new_entries = self._known[new_keys % _CACHE_SLOTS] = (
                new_keys << 1 | self._stay_apart(*np.divmod(new_keys, self._size))
            )
            entries[misses] = new_entries[inverse]
        return entries & 1 == 1

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges in order and return True where no cross-boundary merge takes priority."""
        is_allowed = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left = left * self._first.shape[1]
        right = right * self._first.shape[1]
        while len(pending):
            boundary_keys = self._last.take(left).astype(
                np.int64
            ) * self._size + self._first.take(right)
            boundary_rank = self._merge_ranks[self._merges.get_indexer(boundary_keys)]
            left_rank = self._next_rank.take(left)
            right_rank = self._next_rank.take(right)
            # Break rank ties in favour of the leftmost merge.
            is_merged = (boundary_rank < left_rank) & (boundary_rank <= right_rank)
            is_allowed[pending[is_merged]] = False
            is_active = ~is_merged & (
                np.minimum(left_rank, right_rank) < _NO_MERGE_RANK
            )
            left = (left + (left_rank <= right_rank))[is_active]
            right = (right + (left_rank > right_rank))[is_active]
            pending = pending[is_active]
        return is_allowed
