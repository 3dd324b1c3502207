"""A SentencePiece model compiled into a weighted finite-state transducer.

The transducer is a cascade that starts with the `Normalizer`. The *lexicon* is a trie that maps characters
to pieces. For an out-of-vocabulary character, a *fallback* arc emits its bytes, or the unknown piece if the
model has no byte fallback. BPE models add a `MergeOrderAutomaton` as the last stage. Composing a text with
the cascade gives a lattice, and the text's encoding is the lattice's shortest path in the tropical semiring,
where weights add along a path and the minimum-weight path is selected. Decoding inverts the cascade.

If no piece can span two words, every path passes through the word boundaries, so each distinct word is
encoded only once. The search is vectorized across all lattices in a batch, one character per step.
"""

import re
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from orderloom.llm.memo import WordCache
from orderloom.llm.merge_order import MergeOrderAutomaton
from orderloom.llm.normalizer import Normalizer, longest_match_pattern
from orderloom.llm.piece_model import SPACE_MARK, PieceType, Piece, PieceModel
from orderloom.llm.ragged import Ragged, lengths_to_offsets, run_start_mask
from orderloom.llm.tasks import iter_chunks, to_utf8_bytes

# The label of a fallback arc. It also marks the start of a path, since any piece may follow either.
_FALLBACK = -1
# Penalty that SentencePiece adds to the weight of its rarest piece for an unknown character.
_FALLBACK_PENALTY = 10.0
# Score per byte, excluding the first, of a user-defined piece in a unigram model.
_USER_PIECE_BONUS = 0.1
_CODE_POINT_BITS = 21
_NO_CHARACTER = 2**_CODE_POINT_BITS - 1
_LATTICE_BYTES = 2**17
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


class PieceTransducer:
    """Encoder and decoder that matches the ``sentencepiece`` library for the same model.

    Results can differ only when two unigram segmentations tie, such as ``a aaa`` and ``aaa a``, because the
    library rounds its cumulative score to 32 bits.
    """

    def __init__(self, model: PieceModel):
        ids = model.ids_of(PieceType.NORMAL)
        user_ids = model.ids_of(PieceType.USER_DEFINED)
        scores = np.array([_score(piece) for piece in model.pieces])
        self._normalizer = Normalizer(model)
        self._merge_order = MergeOrderAutomaton(ids, scores) if model.is_bpe else None
        self._never_merged = (
            re.compile(longest_match_pattern(user_ids))
            if model.is_bpe and user_ids
            else None
        )
        self._lexicon = _PieceTrie(
            (self._merge_order.reachable if model.is_bpe else ids) | user_ids
        )
        weights = np.ones_like(scores) if model.is_bpe else -scores
        self._weights = np.append(weights, weights.max() + _FALLBACK_PENALTY)
        self._splits_at_words = not any(
            " " in text.lstrip(" ") for text in ids | user_ids
        )

        self._surfaces = Ragged.of_lists(
            [_surface_bytes(piece, model) for piece in model.pieces], np.uint8
        )
        byte_ids = np.flatnonzero(
            [piece.kind is PieceType.BYTE for piece in model.pieces]
        )
        self._byte_ids = byte_ids[np.argsort(self._surfaces.take(byte_ids).values)]
        self._byte_fallback, (self._unknown_id,) = (
            model.byte_fallback,
            model.ids_of(PieceType.UNKNOWN).values(),
        )
        trim_leading_space = model.dummy_prefix or model.squeeze_spaces
        self._trimmed = np.array(
            [trim_leading_space and piece.text[0] == " " for piece in model.pieces]
        )
        self._trims_all = model.squeeze_spaces

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text as a row of piece ids."""
        rows = list(map(self._normalizer, to_utf8_bytes(texts)))
        data = np.frombuffer(b"".join(rows), np.uint8)
        text_starts = lengths_to_offsets([len(row) for row in rows])
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._splits_at_words:
            is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        if self._never_merged:
            for row, row_start in zip(rows, text_starts[:-1], strict=True):
                for match in self._never_merged.finditer(row):
                    is_boundary[row_start + match.start()] = is_boundary[
                        row_start + match.end()
                    ] = True
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        words = (
            Ragged(data, boundaries)
            .to_binary("u1")
            .view(pa.string())
            .dictionary_encode()
        )
        ids_by_word = self._memo(words.dictionary.cast(pa.large_string()))
        ids = ids_by_word.take(words.indices.to_numpy()).merge(
            np.searchsorted(boundaries, text_starts)
        )
        return ids if self._byte_fallback else _collapse_runs(ids, self._unknown_id)

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each row of ids, dropping control pieces and replacing each invalid UTF-8 byte with U+FFFD."""
        if ((ids.values < 0) | (ids.values >= len(self._surfaces))).any():
            raise ValueError("A piece id lies outside the model's vocabulary.")
        return pa.array([self._spell(ids[row]) for row in range(len(ids))], pa.string())

    def _spell(self, ids: np.ndarray) -> str:
        """Decode one row of ids. Bytes separated by a control piece never combine into one character."""
        surfaces = self._surfaces.take(ids)
        prefix_length = self._added_spaces(ids)
        control_offsets = np.maximum(
            surfaces.offsets[1:][surfaces.lengths == 0] - prefix_length, 0
        )
        return "".join(
            _decode_utf8(run.tobytes())
            for run in np.split(surfaces.values[prefix_length:], control_offsets)
        )

    def _added_spaces(self, ids: np.ndarray) -> int:
        """Count the leading spaces in a row that are not part of the original text."""
        num_spaces = 0
        for piece_id in ids:
            num_spaces += self._trimmed[piece_id]
            if (
                len(self._surfaces[piece_id]) > self._trimmed[piece_id]
                or num_spaces
                and not self._trims_all
            ):
                break
        return num_spaces

    @cached_property
    def _memo(self) -> WordCache:
        def encode_words(words: pa.Array) -> Ragged:
            batches = iter_chunks([pa.record_batch({"word": words})], _LATTICE_BYTES)
            return Ragged.stacked([self._transduce(batch["word"]) for batch in batches])

        return WordCache(encode_words)

    def _transduce(self, words: pa.Array) -> Ragged:
        """Encode each word using a lattice with one state before each character and one after the last."""
        joined = "".join(words.to_numpy(zero_copy_only=False))
        word_offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())
        code_points = np.insert(
            np.frombuffer(joined.encode("utf-32-le"), "<i4"),
            word_offsets[1:],
            _NO_CHARACTER,
        )
        sources, labels = self._shortest_paths(
            len(code_points), *self._lexicon.compose(code_points)
        )

        is_fallback = labels == _FALLBACK
        fallback_ids = self._fallback_ids(code_points[sources[is_fallback]].tolist())
        ids_per_arc = np.ones(len(labels), np.int64)
        ids_per_arc[is_fallback] = fallback_ids.lengths
        ids = np.repeat(labels, ids_per_arc).astype(np.int32)
        ids[ids == _FALLBACK] = fallback_ids.values
        return Ragged(
            ids,
            lengths_to_offsets(ids_per_arc)[
                np.searchsorted(sources, word_offsets + np.arange(len(word_offsets)))
            ],
        )

    def _fallback_ids(self, code_points: list[int]) -> Ragged:
        if not self._byte_fallback:
            return Ragged.of_lists([[self._unknown_id]] * len(code_points), np.int32)
        utf8_bytes = Ragged.of_lists(
            [chr(code).encode() for code in code_points], np.uint8
        )
        return Ragged(self._byte_ids[utf8_bytes.values], utf8_bytes.offsets)

    def _shortest_paths(
        self, num_states: int, *arcs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the source and label of each arc on the shortest paths through ``num_states`` states, in order.

        A state that no arc spans is a *cut vertex*: every path visits it, so the segments between cut vertices are
        searched in parallel. One best path per state also suffices for BPE, which segments each prefix uniquely.
        """
        all_sources, all_targets, _ = arcs
        states = np.arange(num_states)
        max_targets = np.zeros(num_states, np.int64)
        np.maximum.at(max_targets, all_sources + 1, all_targets)
        is_cut_vertex = np.maximum.accumulate(max_targets) <= states
        depths = (
            all_targets - np.maximum.accumulate(states * is_cut_vertex)[all_sources]
        )
        depth_order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max())), kind="stable"
        )
        # An arc leaving a cut vertex restarts the search as if from state 0, which has no incoming arcs.
        arcs = [
            column[depth_order]
            for column in (*arcs, all_sources * ~is_cut_vertex[all_sources])
        ]

        distances, predecessors, last_labels = (
            np.full(num_states, initial) for initial in (np.inf, -1, _FALLBACK)
        )
        distances[0] = 0
        for start, end in pairwise(lengths_to_offsets(np.bincount(depths))):
            sources, targets, labels, origins = (column[start:end] for column in arcs)
            costs = distances[origins] + self._weights[labels]
            if self._merge_order:
                prev_labels = last_labels[origins]
                pair_indices = np.flatnonzero(
                    (prev_labels != _FALLBACK) & (labels != _FALLBACK)
                )
                costs[
                    pair_indices[
                        ~self._merge_order.allows(
                            prev_labels[pair_indices], labels[pair_indices]
                        )
                    ]
                ] = np.inf
            np.minimum.at(distances, targets, costs)
            # Ties resolve to the last path, which ends in the longest piece.
            best_arcs = np.flatnonzero(costs == distances[targets])
            predecessors[targets[best_arcs]], last_labels[targets[best_arcs]] = (
                sources[best_arcs],
                labels[best_arcs],
            )

        on_path = is_cut_vertex & (predecessors >= 0)
        frontier = predecessors[on_path]
        while len(frontier := frontier[~is_cut_vertex[frontier]]):
            on_path[frontier] = True
            frontier = predecessors[frontier]
        return predecessors[on_path], last_labels[on_path]


class _PieceTrie:
    """A trie of the vocabulary pieces. State 0 is the root, and arc ``n`` leads to state ``n + 1``."""

    def __init__(self, ids: dict[str, int]):
        arcs, outputs = {}, {}
        for text, piece_id in ids.items():
            state = 0
            for character in text:
                state = arcs.setdefault(
                    state << _CODE_POINT_BITS | ord(character), len(arcs) + 1
                )
            outputs[state] = piece_id
        self._arcs = pd.Index(list(arcs), np.int64)
        self._outputs = np.array(
            [outputs.get(state, _FALLBACK) for state in range(len(arcs) + 1)]
        )

    def compose(self, code_points: np.ndarray) -> list[np.ndarray]:
        """Return the source, target and label of every piece and fallback arc in ``code_points``, shortest first."""
        sources = np.flatnonzero(code_points != _NO_CHARACTER)
        states = np.zeros_like(sources)
        arcs_by_length = []
        while len(sources):
            states = (
                self._arcs.get_indexer(
                    states << _CODE_POINT_BITS
                    | code_points[sources + len(arcs_by_length)]
                )
                + 1
            )
            labels = self._outputs[states]
            matches = (
                np.flatnonzero(labels != _FALLBACK) if arcs_by_length else slice(None)
            )
            arcs_by_length.append(
                (
                    sources[matches],
                    sources[matches] + len(arcs_by_length) + 1,
                    labels[matches],
                )
            )
            sources = sources[states > 0]
            states = states[states > 0]
        return [np.concatenate(column) for column in zip(*arcs_by_length, strict=True)]


def _score(piece: Piece) -> float:
    if piece.kind is PieceType.USER_DEFINED:
        return _USER_PIECE_BONUS * (
            len(piece.text.replace(" ", SPACE_MARK).encode()) - 1
        )
    return piece.score


def _collapse_runs(ids: Ragged, piece_id: int) -> Ragged:
    """Collapse consecutive occurrences of ``piece_id`` within each row into one."""
    keep_mask = (
        (ids.values != piece_id)
        | run_start_mask(ids.values)
        | run_start_mask(ids.owners)
    )
    return Ragged(ids.values[keep_mask], lengths_to_offsets(keep_mask)[ids.offsets])


def _surface_bytes(piece: Piece, model: PieceModel) -> bytes:
    if piece.kind is PieceType.BYTE:
        return bytes([int(piece.text.strip("<>"), 16)])
    return (
        {PieceType.CONTROL: "", PieceType.UNKNOWN: model.unknown_surface}
        .get(piece.kind, piece.text)
        .encode()
    )


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
