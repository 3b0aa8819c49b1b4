"""Fuzzy matching of words against a lexicon within a small edit distance.

Each word's Levenshtein automaton is traversed together with the lexicon trie, so a subtree is pruned as soon as the
automaton can no longer accept. All automata share one transition table: a state is the band of edit distances around
the diagonal, and an input is a bitmask of which nearby characters in the word match the trie node's character
(Schulz and Mihov, "Fast string correction with Levenshtein automata", 2002).
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from lotline.llm.arrays import to_code_points, sizes_to_offsets, spread

MAX_EDITS = 2
# A term ending in this marker is a stem: it matches any word with that exact prefix.
STEM_MARK = "-"
_BAND = 2 * MAX_EDITS + 1
_OVER_MAX_EDITS = MAX_EDITS + 1


def max_edits_for_term(term: str) -> int:
    """Return the edit distance allowed for a term. Short terms allow fewer edits to limit false positives."""
    return (
        0
        if len(term) < 5 or term.endswith(STEM_MARK)
        else 1 if len(term) < 9 else MAX_EDITS
    )


class TermTrie:
    """A lexicon trie in level order. Node ``n`` has the children ``range(_first_child[n], _first_child[n + 1])``."""

    def __init__(self, terms: Sequence[str]):
        prefixes = {
            "",
            *(term[:end] for term in terms for end in range(1, len(term) + 1)),
        }
        nodes = {
            prefix: node
            for node, prefix in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))
        }
        parents = np.array([nodes[prefix[:-1]] for prefix in nodes if prefix], np.int64)
        self._first_child = 1 + sizes_to_offsets(
            np.bincount(parents, minlength=len(nodes))
        )
        self._characters = np.array(
            [ord(prefix[-1]) if prefix else 0 for prefix in nodes], np.uint32
        )
        self._terms = np.full(len(nodes), -1)
        self._edits_below = np.zeros(len(nodes), np.int64)
        self._edits_here, self._stems = np.full((2, len(nodes)), -1)
        for term_idx, term in enumerate(terms):
            path = [nodes[term[:end]] for end in range(len(term) + 1)]
            self._terms[path[-1]], self._edits_here[path[-1]] = (
                term_idx,
                max_edits_for_term(term),
            )
            self._edits_below[path] = np.maximum(
                self._edits_below[path], max_edits_for_term(term)
            )
            if term.endswith(STEM_MARK):
                self._stems[path[-2]] = term_idx
        self._bands, self._transitions = _build_universal_automaton()

    def nearest(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the nearest term (-1 if none) and its edit distance for each non-empty word.

        The first character must match exactly. Ties go to the lowest term index.
        """
        code_points, offsets = to_code_points(words)
        starts, lengths = offsets[:-1], np.diff(offsets)
        n_nodes = len(self._terms)
        min_edits = self._bands.min(axis=1)
        best = np.full(len(words), _OVER_MAX_EDITS * n_nodes)

        initials = self._characters[1 : self._first_child[1]]
        word = np.flatnonzero(np.isin(code_points[starts], initials))
        node = 1 + np.searchsorted(initials, code_points[starts[word]])
        state = np.zeros(len(word), np.int64)
        depth = 0
        while len(word):
            start = starts[word]
            length = lengths[word]
            char = self._characters[node]
            match_bits = 0
            for bit, pos in enumerate(range(depth - MAX_EDITS, depth + MAX_EDITS + 1)):
                if pos >= 0:
                    match_bits = (
                        match_bits
                        | (
                            (code_points.take(start + pos, mode="clip") == char)
                            & (pos < length)
                        )
                        << bit
                    )
            state = self._transitions[state, match_bits]
            depth = depth + 1

            end_cell = length - depth + MAX_EDITS
            edits = self._bands[state, end_cell.clip(0, _BAND - 1)]
            accepted = (
                (edits <= self._edits_here[node]) & (end_cell >= 0) & (end_cell < _BAND)
            )
            np.minimum.at(
                best,
                word[accepted],
                edits[accepted] * n_nodes + self._terms[node[accepted]],
            )
            has_stem = (self._stems[node] >= 0) & (self._bands[state, MAX_EDITS] == 0)
            np.minimum.at(best, word[has_stem], self._stems[node[has_stem]])

            can_match = min_edits[state] <= self._edits_below[node]
            parent, child_idx = spread(
                (self._first_child[node + 1] - self._first_child[node]) * can_match
            )
            word = word[parent]
            state = state[parent]
            node = self._first_child[node[parent]] + child_idx
        edits, term_indices = np.divmod(best, n_nodes)
        return np.where(edits < _OVER_MAX_EDITS, term_indices, -1), edits


def _build_universal_automaton() -> tuple[np.ndarray, np.ndarray]:
    """Return the edit distance band of each state and the transition table. State 0 is the start state."""
    bands = [(_OVER_MAX_EDITS,) * MAX_EDITS + tuple(range(MAX_EDITS + 1))]
    states, transitions = {bands[0]: 0}, []
    for band in bands:
        for match_bits in range(1 << _BAND):
            cells = [_OVER_MAX_EDITS]
            for bit, (diagonal, above) in enumerate(
                zip(band, (*band[1:], _OVER_MAX_EDITS), strict=True)
            ):
                cells.append(
                    min(
                        diagonal + 1 - (match_bits >> bit & 1),
                        above + 1,
                        cells[-1] + 1,
                        _OVER_MAX_EDITS,
                    )
                )
            if (next_band := tuple(cells[1:])) not in states:
                states[next_band] = len(bands)
                bands.append(next_band)
            transitions.append(states[next_band])
    return np.array(bands), np.array(transitions).reshape(len(bands), -1)
