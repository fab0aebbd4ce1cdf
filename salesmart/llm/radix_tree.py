"""An adaptive radix tree over byte keys."""

from __future__ import annotations

from collections.abc import Iterator


class Node:
    """A tree node: the bytes ``key[start:end]`` lead to it, and ``values`` belong to ``key[:end]``.

    Up to 16 children are searched by their first bytes. Up to 48 are found through an index of
    256 one-byte slots, more in a table of 256 children.
    """

    __slots__ = ("key", "start", "end", "values", "bytes", "children")

    def __init__(self, key: bytes, start: int, end: int):
        self.key, self.start, self.end = key, start, end
        self.values, self.bytes, self.children = [], bytearray(), []

    def child(self, byte: int) -> Node | None:
        if len(self.children) == 256:
            return self.children[byte]
        if len(self.bytes) == 256:
            slot = self.bytes[byte]
            return self.children[slot - 1] if slot else None
        at = self.bytes.find(byte)
        return self.children[at] if at >= 0 else None

    def put(self, node: Node) -> None:
        """Add a child, or replace the one that begins with the same byte."""
        byte, indexed = node.key[node.start], len(self.bytes) == 256
        if len(self.children) == 256:
            self.children[byte] = node
            return
        at = self.bytes[byte] - 1 if indexed else self.bytes.find(byte)
        if at >= 0:
            self.children[at] = node
            return
        self.children.append(node)
        if indexed and len(self.children) > 48:
            table: list[Node | None] = [None] * 256
            for child in self.children:
                table[child.key[child.start]] = child
            self.children, self.bytes = table, bytearray()
        elif indexed:
            self.bytes[byte] = len(self.children)
        elif len(self.children) > 16:
            self.bytes = bytearray(256)
            for slot, child in enumerate(self.children, 1):
                self.bytes[child.key[child.start]] = slot
        else:
            self.bytes.append(byte)

    def __iter__(self) -> Iterator[Node]:
        return (child for child in self.children if child is not None)


def shared_bytes(a: bytes, b: bytes, start: int = 0) -> int:
    """Length of the longest common prefix, found by halving; the first ``start`` bytes are equal."""
    low, high = start, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def insert(root: Node, key: bytes, value) -> None:
    """Add a value under ``key``, splitting a compressed path where the key leaves it."""
    node = root
    while node.end < len(key):
        child = node.child(key[node.end])
        if child is None:
            child = Node(key, node.end, len(key))
            node.put(child)
        elif child.key[child.start:child.end] != key[child.start:child.end]:
            fork = Node(key, child.start, min(child.end, shared_bytes(child.key, key, child.start)))
            child.start = fork.end
            fork.put(child)
            node.put(fork)
            child = fork
        node = child
    node.values.append(value)
