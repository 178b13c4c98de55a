"""A compressed trie of whole texts: texts that begin alike share the nodes of what they have in common."""

from __future__ import annotations

from collections.abc import Iterator


class Node:
    """``edge`` leads here from the node above; ``least`` is the smallest id of the text that ends here."""

    __slots__ = ("edge", "below", "least", "rows")

    def __init__(self, edge: str):
        self.edge = edge
        self.below: dict[str, Node] = {}
        self.least: int | None = None
        self.rows: list[tuple] = []


def _common(a: str, b: str, at: int) -> int:
    """How many characters of ``a`` stand in ``b`` from ``at`` on; at least one does."""
    low, high = 1, min(len(a), len(b) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if b.startswith(a[low:middle], at + low):
            low = middle
        else:
            high = middle - 1
    return low


class TextTrie:
    def __init__(self) -> None:
        self.root, self.size = Node(""), 0

    def _end(self, text: str) -> Node:
        """The node at which ``text`` ends, made if it isn't there."""
        node, at = self.root, 0
        while at < len(text):
            child = node.below.get(text[at])
            if child is None:
                child = node.below[text[at]] = Node(text[at:])
                self.size += len(child.edge)
            elif not text.startswith(child.edge, at):
                shared = _common(child.edge, text, at)
                upper = node.below[text[at]] = Node(child.edge[:shared])
                child.edge = child.edge[shared:]
                upper.below[child.edge[0]] = child
                child = upper
            node, at = child, at + len(child.edge)
        return node

    def insert(self, text: str, number: int, row: tuple) -> list[tuple]:
        """Put in a row with its id; returns the rows of this text that don't have its smallest id."""
        node = self._end(text)
        if node.least is None or number < node.least:
            node.least, node.rows, larger = number, [row], node.rows
            return larger
        if number > node.least:
            return [row]
        node.rows.append(row)
        return []

    def texts(self) -> Iterator[tuple[str, Node]]:
        """Every text with the node at which it ends, whose ``rows`` have the smallest id."""
        waiting = [("", self.root)]
        while waiting:
            above, node = waiting.pop()
            text = above + node.edge
            if node.rows:
                yield text, node
            waiting.extend((text, child) for child in node.below.values())
