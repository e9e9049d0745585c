"""Vectorized fuzzy matching of words against a lexicon within a bounded edit distance.

Uses the universal automaton from Schulz and Mihov, "Fast string correction with Levenshtein
automata" (2002). Its state is the band of edit distances around the diagonal, and its input is a
bitmask of the word's characters in that band that match the term's next character. One transition
table therefore works for every word, and all words traverse the lexicon's trie in a single batch.

One half of a term contains at most half of the edits. As in Mihov and Schulz, "Fast approximate
search in large dictionaries" (2004), the search runs forward and backward and allows only that many
edits in the first half, which prunes the search where the trie's branching factor is highest.
"""

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np

from starmart.llm.ragged import segment_ids_from_bounds
from starmart.llm.trie import ROOT, Trie

MAX_EDITS = 2
_BAND_WIDTH = 2 * MAX_EDITS + 1
_DISTANCE_CAP = MAX_EDITS + 1
# Outside the Unicode range, so padding never matches a character in a term.
_PAD_CODE_POINT = 0x110000


class TermTries(NamedTuple):
    forward: Trie
    backward: Trie

    @classmethod
    def of(cls, terms: list[str]) -> "TermTries":
        return cls(Trie.of(terms), Trie.of([term[::-1] for term in terms]))


def find_fuzzy_matches(
    tries: TermTries, chars: np.ndarray, bounds: np.ndarray, max_edits: np.ndarray
) -> np.ndarray:
    """Return a 3 x N array of (word, term, distance) for terms within each word's ``max_edits``."""
    matches = [
        np.empty((3, 0), int),
        *_search_trie(tries.forward, chars, bounds, max_edits),
    ]
    reversed_inputs = chars[::-1], len(chars) - bounds[::-1], max_edits[::-1]
    for word_ids, term_ids, distances in _search_trie(tries.backward, *reversed_inputs):
        matches.append([len(max_edits) - 1 - word_ids, term_ids, distances])
    return np.unique(np.concatenate(matches, axis=1), axis=1)


def _search_trie(
    trie: Trie, chars: np.ndarray, bounds: np.ndarray, max_edits: np.ndarray
) -> Iterator[np.ndarray]:
    """Search breadth-first for matches that use at most half the edit budget in the first half."""
    bands, transitions = _build_automaton()
    min_distances = bands.min(axis=1)
    lengths = np.diff(bounds)
    term_by_node = np.full(len(trie), -1)
    term_by_node[trie.terminals] = np.arange(len(trie.terminals))
    starts = bounds[:-1] + _BAND_WIDTH * np.arange(1, len(bounds))
    padded = np.full(len(chars) + _BAND_WIDTH * len(bounds), _PAD_CODE_POINT, np.int32)
    padded[
        np.arange(len(chars)) + _BAND_WIDTH * (segment_ids_from_bounds(bounds) + 1)
    ] = chars

    midpoints, depth = (lengths - max_edits) // 2, 0
    word_ids = np.arange(len(midpoints))
    nodes = np.full(len(midpoints), ROOT)
    states = np.zeros(len(midpoints), int)
    while len(word_ids):
        edit_budget = np.where(
            depth < midpoints[word_ids], max_edits[word_ids] // 2, max_edits[word_ids]
        )
        band_starts = starts[word_ids] + depth - MAX_EDITS
        parents, nodes = _next_nodes(
            trie, nodes, edit_budget[:, None] - bands[states], padded, band_starts
        )
        symbols, band_starts = trie.symbols[nodes], band_starts[parents]
        match_mask = sum(
            (padded[i:][band_starts] == symbols).view(np.uint8) << i
            for i in range(_BAND_WIDTH)
        )
        states = transitions[states[parents], match_mask]
        depth = depth + 1
        active = np.flatnonzero(min_distances[states] <= edit_budget[parents])
        word_ids = word_ids[parents[active]]
        nodes = nodes[active]
        states = states[active]

        candidates = np.flatnonzero(
            (term_by_node[nodes] >= 0) & (abs(lengths[word_ids] - depth) <= MAX_EDITS)
        )
        distances = bands[
            states[candidates], lengths[word_ids[candidates]] - depth + MAX_EDITS
        ]
        matches = np.array(
            [word_ids[candidates], term_by_node[nodes[candidates]], distances]
        )
        yield matches[:, distances <= max_edits[word_ids[candidates]]]


def _next_nodes(
    trie: Trie,
    nodes: np.ndarray,
    remaining_edits: np.ndarray,
    padded: np.ndarray,
    band_starts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Expand all children if edits remain, otherwise only those matching the word's characters."""
    can_edit = (remaining_edits > 0).any(axis=1)
    parents, children = trie.children(nodes[can_edit])
    exact_parents, band_offsets = np.nonzero(
        (remaining_edits == 0) & ~can_edit[:, None]
    )
    matched, exact_children = trie.step(
        nodes[exact_parents], padded[band_starts[exact_parents] + band_offsets]
    )
    exact_parents, exact_children = np.divmod(
        np.unique(exact_parents[matched] * len(trie) + exact_children), len(trie)
    )
    return np.append(np.flatnonzero(can_edit)[parents], exact_parents), np.append(
        children, exact_children
    )


@cache
def _build_automaton() -> tuple[np.ndarray, np.ndarray]:
    """Return each state's distance band and the transition table. State 0 is the initial state."""
    initial_band = (_DISTANCE_CAP,) * MAX_EDITS + tuple(range(MAX_EDITS + 1))
    bands, transitions = [initial_band], []
    for band in bands:
        successors = [
            _advance_band(band, match_mask) for match_mask in range(1 << _BAND_WIDTH)
        ]
        bands.extend(
            successor
            for successor in dict.fromkeys(successors)
            if successor not in bands
        )
        transitions.append([bands.index(successor) for successor in successors])
    return np.array(bands, np.int8), np.array(transitions)


def _advance_band(band: tuple[int, ...], match_mask: int) -> tuple[int, ...]:
    cells = [_DISTANCE_CAP]
    for i, (diagonal, above) in enumerate(zip(band, (*band[1:], _DISTANCE_CAP))):
        cells.append(
            min(
                diagonal + 1 - (match_mask >> i & 1),
                above + 1,
                cells[-1] + 1,
                _DISTANCE_CAP,
            )
        )
    return tuple(cells[1:])
