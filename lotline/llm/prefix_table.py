"""Left-to-right byte-pair encoding (BPE) that does not apply merges to the input text.

Two tokens are *compatible* if their concatenation encodes to exactly those two. A token sequence is the encoding of its
text if and only if all adjacent tokens are compatible (Berglund and van der Merwe, "Formalizing BPE tokenization",
2023). So among the tokens ending at a position, exactly one is compatible with the last token of the preceding prefix.
A table of these last tokens is filled from Aho-Corasick matches, and backtracking through it recovers the encoding.
"""

from collections.abc import Mapping
from functools import cache
from itertools import pairwise

import numpy as np
import pandas as pd

_NO_MERGE_RANK = np.iinfo(np.int32).max
_NONE = -1
# Maximum segment length for the vectorised path (one character per step). Longer segments are faster sequentially.
_SIDE_BY_SIDE = 96


def _pack_pair_key(first, second):
    """Pack two integers into one key. The second is a code point or token id and must fit in 21 bits."""
    return first << 21 | second


class Automaton:
    """An Aho-Corasick automaton over tokens. State 0 is the root, and edge ``n`` leads to state ``n + 1``."""

    def __init__(self, ids: Mapping[str, int], vocab_size: int):
        prefixes = sorted(
            {token[:end] for token in ids for end in range(len(token) + 1)}
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}

        def find_longest_suffix(text: str, lookup: Mapping[str, int]) -> int:
            return next(
                (
                    lookup[text[start:]]
                    for start in range(len(text) + 1)
                    if text[start:] in lookup
                ),
                _NONE,
            )

        self._edges = pd.Index(
            [
                _pack_pair_key(states[prefix[:-1]], ord(prefix[-1]))
                for prefix in prefixes[1:]
            ]
        )
        self._fallback = np.array(
            [find_longest_suffix(prefix[1:], states) for prefix in prefixes]
        )
        self.longest_match = np.array(
            [find_longest_suffix(prefix, ids) for prefix in prefixes]
        )
        self.shorter_match = np.full(vocab_size, _NONE)
        self.shorter_match[list(ids.values())] = [
            find_longest_suffix(token[1:], ids) for token in ids
        ]

    def advance(self, states: np.ndarray, code_points: np.ndarray) -> np.ndarray:
        next_states = self._edges.get_indexer(_pack_pair_key(states, code_points)) + 1
        if len(unmatched := np.flatnonzero((next_states == 0) & (states != 0))):
            next_states[unmatched] = self.advance(
                self._fallback[states[unmatched]], code_points[unmatched]
            )
        return next_states


class PrefixTable:
    """A BPE encoder that orders merges by ``ranks``: lowest rank first, with ties going to the leftmost pair.

    Out-of-vocabulary characters are encoded as ``unknown_id``.
    """

    def __init__(
        self,
        ids: Mapping[str, int],
        ranks: Mapping[tuple[str, str], int],
        unknown_id: int,
    ):
        vocab_size = max(unknown_id, *ids.values()) + 1
        self._unknown_id = unknown_id
        self._lengths = np.ones(vocab_size, np.int64)
        self._lengths[list(ids.values())] = list(map(len, ids))
        self._joinable = pd.Index(
            list(
                {
                    _pack_pair_key(ord(a), ord(b))
                    for token in ids
                    for a, b in pairwise(token)
                }
            )
        )
        merges = {
            _pack_pair_key(ids[left], ids[right]): rank
            for (left, right), rank in ranks.items()
        }
        self._merges = pd.Index(list(merges))
        self._merge_ranks = np.array([*merges.values(), _NO_MERGE_RANK])

        # Record each token's merge history: the first part, last part and next merge rank at every stage.
        stages = [(unknown_id, unknown_id, _NO_MERGE_RANK)]
        reachable_ids = {}
        self._first_stage = np.zeros(vocab_size, np.int64)
        for token, token_id in ids.items():
            history = _merge_history(token, ranks)
            if history[-1][0] == token:
                reachable_ids[token], self._first_stage[token_id] = token_id, len(
                    stages
                )
                stages += [
                    (ids[left], ids[right], rank) for left, right, rank in history
                ]
        self._left_part, self._right_part, self._next_rank = np.array(stages).T.copy()
        self._automaton = Automaton(reachable_ids, vocab_size)

    def encode(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts given as code points. Return all token ids and the position of each token's last character."""
        code_points = code_points.astype(np.int64)
        # Split into independent segments between characters that are never adjacent within a token.
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = (
            self._joinable.get_indexer(
                _pack_pair_key(code_points[:-1], code_points[1:])
            )
            < 0
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        starts, ends = boundaries[:-1], boundaries[1:]

        last_tokens = np.empty(len(code_points), np.int64)
        is_long = ends - starts > _SIDE_BY_SIDE
        self._fill_side_by_side(
            last_tokens, code_points, starts[~is_long], ends[~is_long]
        )
        self._fill_one_by_one(last_tokens, code_points, starts[is_long], ends[is_long])

        is_token_end = np.zeros(len(code_points), bool)
        while len(ends):
            is_token_end[ends - 1] = True
            ends = ends - self._lengths[last_tokens[ends - 1]]
            starts, ends = starts[ends > starts], ends[ends > starts]
        return last_tokens[is_token_end], np.flatnonzero(is_token_end)

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check that no merge crosses each token pair's boundary by replaying both merge histories in rank order."""
        inverse, pairs = pd.factorize(_pack_pair_key(left, right))
        a = self._first_stage[pairs >> 21]
        b = self._first_stage[pairs & (1 << 21) - 1]
        is_compatible = np.ones(len(pairs), bool)
        pending = np.arange(len(pairs))
        while len(pending):
            cross_rank = self._merge_ranks[
                self._merges.get_indexer(
                    _pack_pair_key(self._right_part[a], self._left_part[b])
                )
            ]
            left_rank = self._next_rank[a]
            right_rank = self._next_rank[b]
            crosses_boundary = (cross_rank < left_rank) & (cross_rank <= right_rank)
            is_compatible[pending[crosses_boundary]] = False
            active = ~crosses_boundary & (
                np.minimum(left_rank, right_rank) < _NO_MERGE_RANK
            )
            pending = pending[active]
            a = (a + (left_rank <= right_rank))[active]
            b = (b + (left_rank > right_rank))[active]
        return is_compatible[inverse]

    def _fill_side_by_side(
        self,
        last_tokens: np.ndarray,
        code_points: np.ndarray,
        positions: np.ndarray,
        ends: np.ndarray,
    ) -> None:
        shorter_match = self._automaton.shorter_match
        states = np.zeros(len(positions), np.int64)
        n_read = 0
        while len(positions):
            states = self._automaton.advance(states, code_points[positions])
            n_read = n_read + 1
            tokens = self._automaton.longest_match[states]
            pending = positions
            tokens[tokens == _NONE] = self._unknown_id
            while len(pending):
                last_tokens[pending] = tokens
                ambiguous = (self._lengths[tokens] < n_read) & (
                    shorter_match[tokens] != _NONE
                )
                tokens = tokens[ambiguous]
                pending = pending[ambiguous]
                incompatible = ~self.compatible(
                    last_tokens[pending - self._lengths[tokens]], tokens
                )
                tokens = shorter_match[tokens[incompatible]]
                pending = pending[incompatible]
            active = positions + 1 < ends
            positions = positions[active] + 1
            ends = ends[active]
            states = states[active]

    def _fill_one_by_one(
        self,
        last_tokens: np.ndarray,
        code_points: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> None:
        automaton = self._automaton
        lengths = self._lengths
        advance = cache(
            lambda state, code_point: automaton.advance(
                np.array([state]), np.array([code_point])
            ).item()
        )
        is_compatible = cache(
            lambda left, right: self.compatible(
                np.array([left]), np.array([right])
            ).item()
        )
        for start, end in zip(starts, ends, strict=True):
            state, table = 0, []
            for code_point in code_points[start:end].tolist():
                state = advance(state, code_point)
                token = automaton.longest_match.item(state)
                while (length := lengths.item(token)) <= len(
                    table
                ) and not is_compatible(table[-length], token):
                    token = automaton.shorter_match.item(token)
                table.append(token)
            last_tokens[start:end] = table


def _merge_history(
    token: str, ranks: Mapping[tuple[str, str], int]
) -> list[tuple[str, str, int]]:
    """Apply BPE merges to a token's characters and return (first part, last part, next merge rank) for each stage."""
    parts, history = list(token), []
    while True:
        pair_ranks = [ranks.get(pair, _NO_MERGE_RANK) for pair in pairwise(parts)]
        rank = min(pair_ranks, default=_NO_MERGE_RANK)
        history.append((parts[0], parts[-1], rank))
        if rank == _NO_MERGE_RANK:
            return history
        position = pair_ranks.index(rank)
        parts[position : position + 2] = [parts[position] + parts[position + 1]]
