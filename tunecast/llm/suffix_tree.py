"""Suffix trees of symbol sequences and the longest common extensions they give.

Ukkonen's construction adds one symbol at a time.  An Euler tour then lists the
suffixes in order with the depth of the node where the tour turned between two
neighbours.  The lowest common ancestor of two suffixes is the least such depth
between them, so the length they share is a range minimum, found in constant time
with a sparse table.
"""

from __future__ import annotations

import numpy as np


def ukkonen(symbols: list[int], alphabet: int) -> tuple[dict[int, int], list[int], list[int]]:
    """Edges, and the first position and end of each node's incoming edge.

    The key of an edge is its upper node times ``alphabet`` plus its first symbol.
    A leaf has end −1; leaves are made in the order of their suffixes.  The last
    symbol must not occur before.
    """
    edges: dict[int, int] = {}
    begin, end, link = [0], [0], [0]
    node = length = waiting = at = 0
    for i, symbol in enumerate(symbols):
        waiting += 1
        unlinked = 0
        while waiting:
            if not length:
                at = i
            key = node * alphabet + symbols[at]
            below = edges.get(key)
            if below is None:
                edges[key] = len(begin)
                begin.append(i)
                end.append(-1)
                link.append(0)
                if unlinked:
                    link[unlinked] = node
                    unlinked = 0
            else:
                stop = end[below]
                span = (i + 1 if stop < 0 else stop) - begin[below]
                if length >= span:
                    at += span
                    length -= span
                    node = below
                    continue
                middle = begin[below] + length
                if symbols[middle] == symbol:
                    length += 1
                    if unlinked:
                        link[unlinked] = node
                    break
                fork = len(begin)
                edges[key] = fork
                edges[fork * alphabet + symbol] = fork + 1
                edges[fork * alphabet + symbols[middle]] = below
                begin += (begin[below], i)
                end += (middle, -1)
                link += (0, 0)
                begin[below] = middle
                if unlinked:
                    link[unlinked] = fork
                unlinked = fork
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                at = i - waiting + 1
    return edges, begin, end


class SuffixTree:
    """Order of all suffixes, and the length that any two share."""

    def __init__(self, symbols: list[int], marks: int):
        """Symbols below ``marks`` occur once each and end a part of the sequence;
        the last symbol is one of them."""
        self.size, self.marks = len(symbols), marks
        alphabet = max(symbols) + 1
        edges, begin, end = ukkonen(symbols, alphabet)
        keys = np.fromiter(edges.keys(), "i8", len(edges))
        below = np.fromiter(edges.values(), "i8", len(edges))
        self._upper, self._first, self._below = keys // alphabet, keys % alphabet, below
        ends = np.array(end)
        self._span = np.where(ends < 0, 0, ends - np.array(begin)).tolist()
        leaf = ends < 0
        self._suffix = np.where(leaf, np.cumsum(leaf) - 1, -1).tolist()
        order, self._shared = self._tour(self._first)
        self.rank = self._ranks(order)

    def _tour(self, symbol_order: np.ndarray) -> tuple[list[int], list[int]]:
        """Suffixes in the order of an Euler tour, each with the depth of the node
        at which the tour turned towards it."""
        order = np.lexsort((-symbol_order, self._upper))  # pushed last, visited first
        children = self._below[order].tolist()
        bounds = np.searchsorted(self._upper[order], np.arange(len(self._span) + 1)).tolist()
        suffix, span = self._suffix, self._span
        found, turns = [], []
        stack = [(0, 0, 0)]
        while stack:
            node, depth, turn = stack.pop()
            if suffix[node] >= 0 and node:
                found.append(suffix[node])
                turns.append(turn)
                continue
            depth += span[node]
            a, b = bounds[node], bounds[node + 1] - 1
            stack += [(child, depth, depth) for child in children[a:b]]
            stack.append((children[b], depth, turn))
        return found, turns

    def _ranks(self, order: list[int]) -> np.ndarray:
        ranks = np.empty(self.size, "i8")
        ranks[order] = np.arange(self.size)
        return ranks

    def reversed_rank(self) -> np.ndarray:
        """Ranks of the suffixes if all symbols but the marks were in reverse order."""
        turned = np.where(self._first < self.marks, self._first, self.marks + self._first.max() - self._first)
        return self._ranks(self._tour(turned)[0])

    def shared(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the longest common prefix of suffixes ``a`` and ``b``, in pairs
        of different suffixes.  One level of the sparse table is held at a time."""
        low, high = np.minimum(self.rank[a], self.rank[b]) + 1, np.maximum(self.rank[a], self.rank[b]) + 1
        level = np.frexp(high - low)[1] - 1
        out, table = np.zeros(len(low), "i8"), np.array(self._shared)
        for k in range(int(level.max(initial=-1)) + 1):
            if k:
                table = np.minimum(table[:-(1 << k - 1)], table[1 << k - 1:])
            mine = np.flatnonzero(level == k)
            out[mine] = np.minimum(table[low[mine]], table[high[mine] - (1 << k)])
        return out
