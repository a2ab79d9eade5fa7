"""A compressed radix (Patricia) trie that maps byte strings to document ids."""

from collections.abc import Iterator
from dataclasses import dataclass

# Approximate Python object memory overhead per key and per document id.
_NODE_BYTES = 600
_DOC_ENTRY_BYTES = 40


@dataclass
class Terminal:
    """The document ids for one key, their minimum, and the total row count they represent."""

    smallest: int
    holders: list[int]
    rows: int = 0


@dataclass
class _Node:
    label: bytes
    children: dict[int, "_Node"]
    terminal: Terminal | None = None


class RadixTrie:
    """A trie whose keys share nodes for common prefixes and are compared byte for byte."""

    def __init__(self) -> None:
        self._root = _Node(b"", {})
        self.footprint = 0

    def insert(self, key: bytes, doc_id: int, rows: int = 1) -> None:
        node = self._node_for(key)
        terminal = node.terminal = node.terminal or Terminal(doc_id, [])
        terminal.smallest = min(terminal.smallest, doc_id)
        terminal.holders.append(doc_id)
        terminal.rows += rows
        self.footprint += _DOC_ENTRY_BYTES

    def spill(self) -> Iterator[tuple[bytes, Terminal]]:
        """Yield every key with its terminal, releasing the trie subtree by subtree."""
        stack = [(b"", self._root)]
        self._root, self.footprint = _Node(b"", {}), 0
        while stack:
            prefix, node = stack.pop()
            key = prefix + node.label
            if node.terminal:
                yield key, node.terminal
            stack.extend((key, child) for child in node.children.values())

    def _node_for(self, key: bytes) -> _Node:
        node, depth = self._root, 0
        while depth < len(key):
            child = node.children.get(key[depth])
            if child is None:
                child = node.children[key[depth]] = _Node(key[depth:], {})
                self.footprint += _NODE_BYTES + len(child.label)
            elif not key.startswith(child.label, depth):
                prefix_length = _common_prefix_length(child.label, key, depth)
                suffix_node = _Node(
                    child.label[prefix_length:], child.children, child.terminal
                )
                child = _Node(
                    child.label[:prefix_length], {suffix_node.label[0]: suffix_node}
                )
                node.children[key[depth]] = child
            node, depth = child, depth + len(child.label)
        return node


def _common_prefix_length(label: bytes, key: bytes, depth: int) -> int:
    """Find the common prefix length of ``label`` and ``key[depth:]`` by binary search.

    Assumes that the first byte of ``label`` matches but the whole label does not.
    """
    low, high = 1, len(label)
    while high - low > 1:
        mid = (low + high) // 2
        if key.startswith(label[low:mid], depth + low):
            low = mid
        else:
            high = mid
    return low
