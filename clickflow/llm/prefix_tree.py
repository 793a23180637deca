"""A trie of sorted token sets that answers similarity queries."""

from __future__ import annotations

import numpy as np

# Tokens of an edge compared before the bound is tried again.
STEP = 32


class _Node:
    __slots__ = ("tokens", "depth", "children", "ends", "least", "most", "member", "united")

    def __init__(self, tokens: np.ndarray, depth: int, size: int, member: int):
        self.tokens, self.depth = tokens, depth  # depth: tokens before this edge
        self.children: dict[int, _Node] = {}
        self.ends = False
        self.least = self.most = size
        self.member, self.united = member, True


class PrefixTree:
    """Distinct token sets, each a sorted array, joined into components as they are added.

    Sets that start with the same tokens share a path, so their common part is
    compared once. A subtree is skipped when the tokens left cannot bring the
    overlap to the threshold, when all its sets are too short or too long, and
    when all its sets already belong to the component of the new set.
    """

    def __init__(self, percent: int):
        self.percent = percent
        self.root = _Node(np.zeros(0, np.int64), 0, 0, 0)
        self.root.least = 1 << 60
        self.parent: list[int] = []

    def component(self, member: int) -> int:
        parent = self.parent
        while parent[member] != member:
            parent[member] = parent[parent[member]]
            member = parent[member]
        return member

    def add(self, tokens: np.ndarray) -> int:
        """Link a set with the sets added before it, then store it; returns its number."""
        member = len(self.parent)
        self.parent.append(member)
        if self.root.children:
            self._search(tokens, member)
        self._insert(tokens, member)
        return member

    def _search(self, query: np.ndarray, member: int) -> None:
        size, percent = len(query), self.percent
        stack = [(child, 0, 0) for child in self.root.children.values()]
        while stack:
            node, place, overlap = stack.pop()
            if 100 * node.most < percent * size or 100 * size < percent * node.least:
                continue
            if node.united and self.component(node.member) == self.component(member):
                continue
            needed = -(-percent * (size + node.least) // (100 + percent))
            end = node.depth
            for begin in (0, STEP) if len(node.tokens) > 2 * STEP else (0,):
                edge = node.tokens[begin : STEP if not begin and len(node.tokens) > 2 * STEP else None]
                found = query[place:].searchsorted(edge)
                found[found == size - place] = -1
                if place < size:
                    overlap += int(np.count_nonzero(query[place:][found] == edge))
                place += int(query[place:].searchsorted(edge[-1], "right"))
                end += len(edge)
                if overlap + min(size - place, node.most - end) < needed:
                    break
            else:
                if node.ends and (100 + percent) * overlap >= percent * (size + end):
                    self._unite(node, member)
                stack.extend((child, place, overlap) for child in node.children.values())

    def _unite(self, node: _Node, member: int) -> None:
        # Where a set ends inside the tree, node.member is that set.
        a, b = self.component(node.member), self.component(member)
        self.parent[max(a, b)] = min(a, b)

    def _insert(self, tokens: np.ndarray, member: int) -> None:
        node, size, depth = self.root, len(tokens), 0
        while True:
            node.least, node.most = min(node.least, size), max(node.most, size)
            if node is not self.root:
                node.united = node.united and self.component(node.member) == self.component(member)
            if depth == size:
                node.ends, node.member = True, member
                return
            child = node.children.get(int(tokens[depth]))
            if child is None:
                leaf = _Node(tokens[depth:], depth, size, member)
                leaf.ends = True
                node.children[int(tokens[depth])] = leaf
                return
            length = min(len(child.tokens), size - depth)
            differ = np.flatnonzero(child.tokens[:length] != tokens[depth : depth + length])
            same = int(differ[0]) if len(differ) else length
            if same < len(child.tokens):
                upper = _Node(child.tokens[:same], depth, child.least, child.member)
                upper.most, upper.united = child.most, child.united
                child.tokens, child.depth = child.tokens[same:], depth + same
                upper.children[int(child.tokens[0])] = child
                node.children[int(tokens[depth])] = child = upper
            node, depth = child, depth + same
