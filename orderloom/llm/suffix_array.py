"""Batched suffix array construction by prefix doubling (Manber and Myers, 1993)."""

import numpy as np

from orderloom.llm.ragged import Ragged, run_start_mask


def find_maximal_repeats(sequences: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets (ascending) and lengths of substrings that repeat within their own sequence.

    Repeats contained in a longer repeat are omitted. Each result is a maximal repeat, and together
    they cover all repeats. Occurrences may overlap.

    The suffixes that begin with a repeat form an LCP interval: a range of the suffix array in which adjacent
    suffixes share a prefix at least as long as the repeat (Abouelhoda, Kurtz and Ohlebusch, 2004). The innermost
    interval containing a suffix therefore gives the longest repeat starting there, which is right-maximal.
    It is also left-maximal unless the suffix starting one position earlier lies in a deeper interval.
    """
    sentinel = sequences.values.max(initial=0) + 1
    terminated = Ragged(
        np.insert(sequences.values, sequences.offsets[1:], sentinel),
        sequences.offsets + np.arange(len(sequences) + 1),
    )
    suffixes, lcp = build_suffix_array(
        terminated.owners * (sentinel + 1) + terminated.values
    )
    repeat_lengths = np.empty_like(suffixes)
    repeat_lengths[suffixes] = np.maximum(lcp, np.roll(lcp, -1))
    repeat_lengths = np.delete(repeat_lengths, terminated.offsets[1:] - 1)
    starts = np.flatnonzero(
        (repeat_lengths > 0) & (np.diff(repeat_lengths, prepend=0) >= 0)
    )
    return starts, repeat_lengths[starts]


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each suffix's longest common prefix (LCP) length with its predecessor.

    The last symbol must be unique.
    """
    size = len(symbols)
    suffixes = np.arange(size)
    ranks = np.zeros(size, np.int64)
    active_positions = np.arange(size)
    keys = symbols
    ranks_by_level = []
    while len(active_positions):
        sort_order = np.argsort(keys)
        active_suffixes = suffixes[active_positions] = suffixes[
            active_positions[sort_order]
        ]
        is_run_start = run_start_mask(keys[sort_order])
        ranks[active_suffixes] = np.maximum.accumulate(active_positions * is_run_start)
        tied = np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))
        active_positions = active_positions[tied]
        active_suffixes = active_suffixes[tied]
        keys = (
            ranks[active_suffixes] * size
            + ranks[active_suffixes + 2 ** len(ranks_by_level)]
        )
        ranks_by_level.append(ranks.astype(np.int32))
    return suffixes, _compute_lcp_array(symbols, suffixes, ranks_by_level)


def _compute_lcp_array(
    symbols: np.ndarray, suffixes: np.ndarray, ranks_by_level: list[np.ndarray]
) -> np.ndarray:
    """Compute LCP lengths by binary lifting: equal ranks at level ``k`` imply a common prefix of ``2**k`` symbols."""
    match_positions = np.flatnonzero(~run_start_mask(symbols[suffixes]))
    left = suffixes[match_positions - 1]
    right = suffixes[match_positions]
    for level, ranks in reversed(list(enumerate(ranks_by_level))):
        step = (ranks[left] == ranks[right]) * 2**level
        left += step
        right += step
    lcp = np.zeros_like(suffixes)
    lcp[match_positions] = right - suffixes[match_positions]
    return lcp
