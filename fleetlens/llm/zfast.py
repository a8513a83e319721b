"""A z-fast trie (Belazzougui, Boldi and Vigna, 2010) over strings represented by their prefix hashes.

The trie is path-compressed: each node represents an edge covering the depths ``(parent.depth, depth]``. Nodes are
indexed by their handle, the prefix at the 2-fattest depth in that interval. A search probes a logarithmic number
of handles instead of traversing from the root.
"""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass

HASH_BYTES = 16


def get_prefix_hash(string: bytes, depth: int) -> bytes:
    """Return the prefix hash at ``depth``. ``string`` concatenates all prefix hashes, empty prefix first."""
    return string[HASH_BYTES * depth : HASH_BYTES * (depth + 1)]


def length(string: bytes) -> int:
    return len(string) // HASH_BYTES - 1


def two_fattest(low: int, high: int) -> int:
    """Return the integer in ``(low, high]`` with the most trailing zero bits."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


@dataclass(eq=False, slots=True)
class Node:
    """Trie node representing the first ``depth`` symbols of ``string``."""

    string: bytes
    depth: int
    parent: Node | None


class ZFastTrie:
    """Trie of strings that share a common prefix of ``root_depth`` symbols."""

    def __init__(self, root_depth: int = 0) -> None:
        self.root = Node(b"", root_depth, None)
        self._by_handle: dict[bytes, Node] = {}
        self._by_first_symbol: dict[bytes, Node] = {}

    def bottom_up(self) -> list[Node]:
        """Return all non-root nodes, children before parents."""
        return sorted(self._by_handle.values(), key=lambda node: -node.depth)

    def exit_of(self, string: bytes) -> tuple[Node, int]:
        """Return the exit node, on whose edge ``string`` diverges or ends, and the matched prefix length."""
        node, high = self.root, length(string)
        while node.depth < high:
            depth = two_fattest(node.depth, high)
            if found := self._by_handle.get(get_prefix_hash(string, depth)):
                node = found
            else:
                high = depth - 1
        # If the string diverges from an edge before its handle, the search only reaches the parent.
        prefix_len = _common_prefix_length(node, string)
        if prefix_len == node.depth and (
            child := self._by_first_symbol.get(get_prefix_hash(string, prefix_len + 1))
        ):
            return child, _common_prefix_length(child, string)
        return node, prefix_len

    def insert(self, string: bytes) -> Node:
        """Insert a string and return its terminal node."""
        node, prefix_len = self.exit_of(string)
        if prefix_len < node.depth:
            child = node
            node = Node(node.string, prefix_len, node.parent)
            child.parent = node
            self._enter(child)
            self._enter(node)
        if prefix_len < length(string):
            node = Node(string, length(string), node)
            self._enter(node)
        return node

    def _enter(self, node: Node) -> None:
        """Index a node. After an edge split, each old key is reassigned to one of the halves, so none goes stale."""
        self._by_handle[
            get_prefix_hash(node.string, two_fattest(node.parent.depth, node.depth))
        ] = node
        self._by_first_symbol[get_prefix_hash(node.string, node.parent.depth + 1)] = (
            node
        )


def _common_prefix_length(node: Node, string: bytes) -> int:
    if node.parent is None:
        return node.depth
    depths = range(node.parent.depth + 1, node.depth + 1)
    return node.parent.depth + bisect_left(
        depths,
        True,
        key=lambda depth: get_prefix_hash(string, depth)
        != get_prefix_hash(node.string, depth),
    )
