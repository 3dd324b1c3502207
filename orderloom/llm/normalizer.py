"""SentencePiece text normalisation: the first, unweighted stage of the model's transducer."""

import re
from array import array
from collections.abc import Collection, Iterable

from orderloom.llm.piece_model import SPACE_MARK, PieceType, PieceModel

# Bit masks for a double-array trie unit: the incoming byte label, the end-of-key flag and the value flag.
_LABEL = 0xFF
_ENDS_KEY = 1 << 8
_IS_VALUE = 1 << 31


class Normalizer:
    """Applies the model's character map and then its whitespace rules to UTF-8 text."""

    def __init__(self, model: PieceModel):
        protected_pieces = [
            text.replace(" ", SPACE_MARK)
            for text in model.ids_of(PieceType.USER_DEFINED)
        ]
        self._character_map = (
            _CharacterMap(model.character_map, protected_pieces)
            if model.character_map
            else None
        )
        rewrites = (
            (model.squeeze_spaces, rb"(?<![^ ]) +", b""),
            (model.dummy_prefix, rb"\A", b" "),
            (True, SPACE_MARK.encode(), b" "),
            (model.squeeze_spaces, rb"(?<! ) +\Z", b""),
        )
        self._rewrites = [
            (re.compile(pattern), replacement)
            for enabled, pattern, replacement in rewrites
            if enabled
        ]

    def __call__(self, text: bytes) -> bytes:
        if not text:
            return text
        if self._character_map:
            text = self._character_map.rewrite(text)
        for pattern, replacement in self._rewrites:
            text = pattern.sub(replacement, text)
        return text


def longest_match_pattern(texts: Iterable[str]) -> bytes:
    """Build a longest-match regex for ``texts`` over UTF-8 bytes. It never matches if ``texts`` is empty."""
    literals = sorted((text.encode() for text in texts), key=len, reverse=True)
    return b"(?=%b)(?:%b)" % (
        _byte_class_pattern({literal[0] for literal in literals}),
        b"|".join(map(re.escape, literals)),
    )


class _CharacterMap:
    """Normalisation rules such as NFKC, serialised as a size header, a double-array trie and replacement strings.

    Rules are applied left to right by longest match, except where one of ``protected_pieces`` starts.
    """

    def __init__(self, blob: bytes, protected_pieces: Iterable[str]):
        trie_end = 4 + int.from_bytes(blob[:4], "little")
        self._units = array("I", blob[4:trie_end])
        self._replacements = blob[trie_end:]
        # Prefilter on the first two bytes to avoid a trie traversal at most positions.
        root_transitions = self._arcs(0)
        single_byte_keys = [
            byte
            for byte, state in root_transitions.items()
            if self._units[state] & _ENDS_KEY
        ]
        second_bytes = {
            byte for state in root_transitions.values() for byte in self._arcs(state)
        }
        self._starts = re.compile(
            b"(%b)|%b|%b%b"
            % (
                longest_match_pattern(protected_pieces),
                *map(
                    _byte_class_pattern,
                    (single_byte_keys, root_transitions, second_bytes),
                ),
            )
        )

    def rewrite(self, text: bytes) -> bytes:
        """Apply the normalisation rules to ``text``."""
        parts, last_end, pos = [], 0, 0
        while match := self._starts.search(text, pos):
            if match[1]:
                pos = match.end()
            elif rule := self._longest_rule(text, match.start()):
                state, pos = rule
                parts += text[last_end : match.start()], self._replacement(state)
                last_end = pos
            else:
                pos = match.start() + 1
        return b"".join([*parts, text[last_end:]])

    def _longest_rule(self, text: bytes, pos: int) -> tuple[int, int] | None:
        """Return the final trie state and end offset of the longest rule matching at ``pos``, or None."""
        state, longest_match = 0, None
        while pos < len(text) and (state := self._step(state, text[pos])):
            pos += 1
            if self._units[state] & _ENDS_KEY:
                longest_match = state, pos
        return longest_match

    def _replacement(self, state: int) -> bytes:
        start = self._units[self._children(state)] & ~_IS_VALUE
        return self._replacements[start : self._replacements.index(0, start)]

    def _arcs(self, state: int) -> dict[int, int]:
        return {
            byte: next_state
            for byte in range(256)
            if (next_state := self._step(state, byte))
        }

    def _step(self, state: int, byte: int) -> int | None:
        next_state = self._children(state) ^ byte
        return (
            next_state
            if byte and self._units[next_state] & (_IS_VALUE | _LABEL) == byte
            else None
        )

    def _children(self, state: int) -> int:
        """Return a state's base index. Its value is stored at ``base`` and each child at ``base ^ byte``."""
        unit = self._units[state]
        return state ^ (unit >> 10 << 8 * (unit >> 9 & 1))


def _byte_class_pattern(byte_values: Collection[int]) -> bytes:
    return b"[%b]" % re.escape(bytes(sorted(byte_values))) if byte_values else b"(?!)"
