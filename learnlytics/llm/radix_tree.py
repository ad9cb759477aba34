"""Adaptive radix trees over byte keys made of fixed-width units.

A node holds the bytes that all its keys share (path compression) and finds its children by
their first byte. It has three layouts, each used up to its size: a sorted list of bytes, a table of
slots, one place for every byte. Units are what callers count: results come for the depths at
which a whole number of units ends, wherever the tree happens to branch.
"""

from __future__ import annotations

from collections.abc import Iterator

LISTED, SLOTTED = 16, 48


class Node:
    """Bytes since the parent, children, and the count and least name of keys that end here."""

    __slots__ = ("path", "edges", "kids", "count", "least")

    def __init__(self, path: bytes, count: int = 0, least: int | None = None):
        self.path, self.count, self.least = path, count, least
        self.edges, self.kids = b"", []

    def child(self, byte: int) -> Node | None:
        size = len(self.kids)
        if size <= LISTED:
            at = self.edges.find(byte)
        elif size <= SLOTTED:
            at = self.edges[byte] - 1
        else:
            at = byte
        return self.kids[at] if at >= 0 else None

    def put(self, kid: Node) -> None:
        """Add ``kid``, or let it replace the child with the same first byte."""
        byte, size = kid.path[0], len(self.kids)
        if size > SLOTTED:
            self.kids[byte] = kid
        elif self.child(byte):
            self.kids[self.edges.find(byte) if size <= LISTED else self.edges[byte] - 1] = kid
        elif size < LISTED:
            at = sum(edge < byte for edge in self.edges)
            self.edges = self.edges[:at] + kid.path[:1] + self.edges[at:]
            self.kids.insert(at, kid)
        elif size < SLOTTED:
            slots = bytearray(256)
            for at, old in enumerate(self.kids):
                slots[old.path[0]] = at + 1
            slots[byte] = size + 1
            self.edges = bytes(slots)
            self.kids.append(kid)
        else:
            places: list[Node | None] = [None] * 256
            for old in (*self.kids, kid):
                places[old.path[0]] = old
            self.edges, self.kids = b"", places

    def ordered(self) -> list[Node]:
        """Children in the order of their bytes."""
        return sorted(filter(None, self.kids), key=lambda kid: kid.path[0])


def _common(a: bytes, b: bytes) -> int:
    """Length of the common start of two byte strings."""
    size = min(len(a), len(b))
    rest = int.from_bytes(a[:size], "big") ^ int.from_bytes(b[:size], "big")
    return size - (rest.bit_length() + 7) // 8


def insert(root: Node, key: bytes, count: int, least: int) -> None:
    """Add ``count`` keys equal to ``key``, the least of their names being ``least``."""
    node, at = root, 0
    while at < len(key):
        kid = node.child(key[at])
        if kid is None:
            node.put(Node(key[at:], count, least))
            return
        if not key.startswith(kid.path, at):
            same = _common(kid.path, key[at:at + len(kid.path)])
            upper = Node(kid.path[:same])
            kid.path = kid.path[same:]
            upper.put(kid)
            node.put(upper)
            kid = upper
        node, at = kid, at + len(kid.path)
    node.count += count
    node.least = least if node.least is None else min(node.least, least)


def walk(root: Node) -> Iterator[tuple[Node, int, int, bool, bool]]:
    """All nodes, parents first: node, its parent's place in this order (-1: none), the depth in
    bytes at which its path starts, and whether the first and the last key lie on it."""
    todo, n = [(root, -1, 0, True, True)], 0
    while todo:
        node, parent, start, first, last = item = todo.pop()
        yield item
        kids = node.ordered()
        for i in reversed(range(len(kids))):
            todo.append((kids[i], n, start + len(node.path),
                         first and i == 0 and not node.count, last and i == len(kids) - 1))
        n += 1
