"""A single island of an island-model grouping genetic algorithm for bin packing.

See Falkenauer, "A hybrid grouping genetic algorithm for bin packing" (1996). Each gene is a whole bin. A *packing* is
an array mapping each item to its bin ID, with IDs numbered consecutively from 0.
"""

import math
from bisect import bisect_left, insort

import numpy as np

# Maximum number of bins injected from the donor during crossover, and removed during mutation.
_INJECTED_BINS = 6
_DISSOLVED_BINS = 4
_UNPLACED = -1


class Island:
    """A population of packings of the same items, sorted by fitness with the best first."""

    def __init__(
        self, lengths: np.ndarray, capacity: int, size: int, rng: np.random.Generator
    ):
        self._lengths = lengths
        self._capacity = capacity
        self._size = size
        self._random = rng
        self.population: list[np.ndarray] = []
        self._ranks: list[tuple[int, int]] = []
        self._fewest_bins = bin_count_lower_bound(lengths, capacity)
        self._weights = lengths.astype(np.float64)

    def seed(self) -> None:
        """Initialize the population with best-fit decreasing, adding increasing noise to the sort order."""
        for sigma in np.linspace(0, 0.3, self._size):
            order = np.argsort(
                -self._lengths * self._random.lognormal(0, sigma, len(self._lengths)),
                kind="stable",
            )
            self.admit(self._best_fit(np.full(len(order), _UNPLACED), order))
            if self.is_optimal:
                return

    def admit(self, packing: np.ndarray) -> None:
        """Insert a packing, ranked by bin count. Ties favour uneven loads, which make it easier to empty a bin."""
        loads = self._loads(packing)
        if (rank := (len(loads), -int(loads @ loads))) not in self._ranks:
            position = bisect_left(self._ranks, rank)
            self._ranks.insert(position, rank)
            self.population.insert(position, packing)
            del self._ranks[self._size :], self.population[self._size :]

    @property
    def is_optimal(self) -> bool:
        return self._ranks[0][0] <= self._fewest_bins

    def evolve(self, n_children: int) -> None:
        for _ in range(n_children):
            if self.is_optimal:
                return
            parent_indices = self._random.integers(
                len(self.population), size=(2, 2)
            ).min(axis=1)
            child = self.cross(
                *(self.population[idx] for idx in sorted(parent_indices))
            )
            self.admit(self._replace_displaced(self._mutate(child)))

    def cross(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Apply crossover: inject some of the donor's fullest bins and remove the recipient bins that overlap them."""
        loads = self._loads(donor)
        fullest = _top_k_indices(
            loads + self._random.random(len(loads)),
            self._random.integers(1, _INJECTED_BINS + 1),
        )
        is_injected = _is_in_bins(donor, fullest)
        child = np.where(
            _is_in_bins(recipient, recipient[is_injected]), _UNPLACED, recipient
        )
        child[is_injected] = recipient.max() + 1 + donor[is_injected]
        return child

    def _mutate(self, packing: np.ndarray) -> np.ndarray:
        """Unassign the items of a few random bins, favouring bins with more free space."""
        loads = self._loads(packing)
        residuals = np.where(loads > 0, self._capacity - loads, 0)
        bins_to_remove = _top_k_indices(
            residuals * self._random.exponential(size=len(residuals)), _DISSOLVED_BINS
        )
        return np.where(_is_in_bins(packing, bins_to_remove), _UNPLACED, packing)

    def _replace_displaced(self, packing: np.ndarray) -> np.ndarray:
        """Swap each unplaced item with a shorter one where that adds the most load, then best-fit the remainder."""
        lengths = self._lengths
        in_use = self._loads(packing) > 0
        packing = np.append(np.cumsum(in_use) - 1, _UNPLACED)[packing]
        residuals = np.append(self._capacity - self._loads(packing), 0)
        unplaced = np.flatnonzero(packing == _UNPLACED)
        candidates = np.flatnonzero(residuals[packing] > 0)
        for item in unplaced[np.argsort(-lengths[unplaced])] if len(candidates) else ():
            gains = lengths[item] - lengths[candidates]
            gains[gains > residuals[packing[candidates]]] = 0
            if gains[best := gains.argmax()] > 0:
                bin_id = packing[candidates[best]]
                packing[item], packing[candidates[best]], candidates[best] = (
                    bin_id,
                    _UNPLACED,
                    item,
                )
                residuals[bin_id] -= gains[best]
        unplaced = np.flatnonzero(packing == _UNPLACED)
        return self._best_fit(packing, unplaced[np.argsort(-lengths[unplaced])])

    def _best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each item to the bin that leaves the least residual capacity, opening a new bin if none fits."""
        residuals = self._capacity - self._loads(packing)
        usable = np.flatnonzero(
            residuals >= self._lengths[items].min(initial=self._capacity)
        )
        by_residual = sorted(
            zip(residuals[usable].tolist(), usable.tolist(), strict=True)
        )
        n_bins = len(residuals)
        for item, length in zip(
            items.tolist(), self._lengths[items].tolist(), strict=True
        ):
            if (position := bisect_left(by_residual, (length,))) < len(by_residual):
                residual, bin_id = by_residual.pop(position)
            else:
                residual = self._capacity
                bin_id = n_bins
                n_bins = n_bins + 1
            packing[item] = bin_id
            if residual > length:
                insort(by_residual, (residual - length, bin_id))
        return packing

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self._weights)[1:].astype(np.int64)


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    return np.argpartition(scores, -min(k, len(scores)))[-k:]


def _is_in_bins(packing: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Return a mask of the items assigned to ``bins``. Unplaced items map to the lookup table's last entry."""
    is_selected = np.zeros(packing.max() + 2, bool)
    is_selected[bins] = True
    return is_selected[packing]


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return the L2 lower bound on the number of bins (Martello and Toth 1990).

    Items over half the capacity each need their own bin. For any size threshold, items between it and half the
    capacity must use residual space of at least that size, or additional bins.
    """
    residuals = capacity - lengths[2 * lengths > capacity]
    sizes = lengths[2 * lengths <= capacity]
    excess_by_size = np.bincount(sizes, sizes, capacity) - np.bincount(
        residuals, residuals, capacity
    )
    return len(residuals) + math.ceil(
        max(np.cumsum(excess_by_size[::-1]).max(), 0) / capacity
    )
