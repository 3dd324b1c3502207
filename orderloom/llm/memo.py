"""Cache token ids by word, since most words in a corpus are repeats."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderloom.llm.ragged import Ragged

MAX_CACHE_BYTES = 48 * 2**20


class WordCache:
    """Token id cache that calls ``encode`` only on misses. When full, it evicts all but the latest batch of words."""

    def __init__(
        self, encode: Callable[[pa.Array], Ragged], capacity: int = MAX_CACHE_BYTES
    ):
        self._encode, self._capacity = encode, capacity
        self._words = pa.array([], pa.large_string())
        self._ids = Ragged.of_lists([], np.int32)

    def __call__(self, words: pa.LargeStringArray) -> Ragged:
        """Return the token ids of each word. ``words`` must not contain duplicates."""
        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            new_words = words.take(misses)
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            self._ids = Ragged.stacked([self._ids, self._encode(new_words)])
            self._words = pa.concat_arrays([self._words, new_words])
        ids = self._ids.take(cache_indices)
        if (
            self._words.nbytes + self._ids.values.nbytes + self._ids.offsets.nbytes
            > self._capacity
        ):
            self._words, self._ids = words, ids
        return ids
