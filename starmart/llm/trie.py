"""An array-backed trie of code points, built and traversed one level at a time."""

from functools import cached_property

import numpy as np
import pyarrow as pa

from starmart.llm.ragged import ranges
from starmart.llm.words import code_points

ROOT = 0
_SYMBOL_BITS = 21


class Trie:
    """A trie of the words ``points[start:start + length]``, with nodes numbered in level order.

    The nodes at depth ``d`` are ``levels[d]:levels[d + 1]``, and word ``i`` ends at node
    ``terminals[i]``.
    """

    def __init__(self, points: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self.terminals = np.full(len(lengths), ROOT)
        self.levels = [0, 1]
        edges = [np.array([-1])]
        active_words = np.flatnonzero(lengths)
        depth = 0
        while len(active_words):
            edge_keys = (
                self.terminals[active_words] << _SYMBOL_BITS
                | points[starts[active_words] + depth]
            )
            level_edges, node_offsets = np.unique(edge_keys, return_inverse=True)
            self.terminals[active_words] = self.levels[-1] + node_offsets
            self.levels.append(self.levels[-1] + len(level_edges))
            edges.append(level_edges)
            depth += 1
            active_words = active_words[lengths[active_words] > depth]
        self._edges = np.concatenate(edges)
        self.parents, self.symbols = np.divmod(self._edges, 1 << _SYMBOL_BITS)

    @classmethod
    def of(cls, words: list[str]) -> "Trie":
        points, bounds = code_points(pa.array(words, pa.string()))
        return cls(points, bounds[:-1], np.diff(bounds))

    def __len__(self) -> int:
        return len(self._edges)

    def step(
        self, nodes: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the ``nodes`` with a child for their symbol, and those children."""
        edge_keys = nodes << _SYMBOL_BITS | symbols
        candidates = np.searchsorted(self._edges, edge_keys).clip(max=len(self) - 1)
        match_idx = np.flatnonzero(self._edges[candidates] == edge_keys)
        return match_idx, candidates[match_idx]

    def children(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all children as two arrays: parent indices into ``nodes``, and child node ids."""
        starts = self._first_child[nodes]
        counts = self._first_child[nodes + 1] - starts
        return np.repeat(np.arange(len(nodes)), counts), ranges(starts, counts)

    @cached_property
    def _first_child(self) -> np.ndarray:
        return np.searchsorted(self.parents, np.arange(len(self) + 1))
