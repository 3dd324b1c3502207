"""A compressed radix trie over byte strings (Morrison, "PATRICIA", 1968)."""

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np

_NODE_BYTES = 600


@dataclass(slots=True)
class _Node:
    """A trie node with the ``label`` of its incoming edge. Only terminal nodes, where a key ends, have a ``value``."""

    label: bytes
    children: dict[int, "_Node"] = field(default_factory=dict)
    value: object = None


class PatriciaTrie:
    """Maps keys to values by exact byte comparison. ``size`` is the estimated memory usage in bytes."""

    def __init__(self):
        self._root = _Node(b"")
        self.size = 0

    def setdefault(self, key: bytes, value: object) -> object:
        """Return the value for ``key``, inserting ``value`` if the key is missing."""
        node, depth = self._root, 0
        while depth < len(key):
            child = node.children.get(key[depth])
            if child is None:
                child = node.children[key[depth]] = _Node(key[depth:])
                self.size += len(child.label)
            elif not key.startswith(child.label, depth):
                child = node.children[key[depth]] = _split_edge(
                    child, _common_prefix_length(child.label, memoryview(key)[depth:])
                )
            node, depth = child, depth + len(child.label)
        if node.value is None:
            node.value = value
            self.size += _NODE_BYTES
        return node.value

    def spill(self, keep: bytes | None = None) -> Iterator[tuple[bytes, object]]:
        """Evict every entry except the one for ``keep``, yielding them depth-first in key order."""
        stack = [(b"", self._root)]
        self._root, self.size = _Node(b""), 0
        while stack:
            prefix, node = stack.pop()
            key = prefix + node.label
            stack.extend(
                (key, node.children[byte])
                for byte in sorted(node.children, reverse=True)
            )
            if node.value is None:
                continue
            if key == keep:
                self.setdefault(key, node.value)
            else:
                yield key, node.value


def _split_edge(node: _Node, prefix_length: int) -> _Node:
    """Split the incoming edge of ``node`` after ``prefix_length`` bytes and return the new parent."""
    prefix, node.label = node.label[:prefix_length], node.label[prefix_length:]
    return _Node(prefix, {node.label[0]: node})


def _common_prefix_length(left: bytes, right: memoryview) -> int:
    length = min(len(left), len(right))
    mismatches = np.frombuffer(left, np.uint8, length) != np.frombuffer(
        right, np.uint8, length
    )
    return int(mismatches.argmax()) if mismatches.any() else length
