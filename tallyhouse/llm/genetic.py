"""A grouping genetic algorithm for bin packing (Falkenauer, 1996).

A packing is an array mapping each item to a bin, numbered consecutively from 0. Its genes are whole
bins: a child inherits bins from both parents, and displaced items are reinserted by best fit.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable

import numpy as np

_UNASSIGNED = -1
_MAX_INJECTED = 6
_MAX_MUTATED = 6


class Island:
    """Evolves packings of a fixed set of items. No item may be longer than `capacity`."""

    def __init__(self, lengths: np.ndarray, capacity: int, rng: np.random.Generator):
        self._lengths = lengths
        self._capacity = capacity
        self._random = rng

    def founder(self, noise: float) -> np.ndarray:
        """Build an initial packing by randomized best-fit decreasing.

        Items are sorted by length with a relative jitter of up to `noise`.
        """
        noisy_lengths = self._lengths * (
            1 + noise * self._random.uniform(-1, 1, len(self._lengths))
        )
        order = np.argsort(-noisy_lengths, kind="stable")
        return self._best_fit(np.full(len(self._lengths), _UNASSIGNED), order)

    def cost(self, bins: np.ndarray) -> float:
        """Return the bin count minus the mean squared fill ratio, which favours uneven loads."""
        fill_ratios = self._fills(bins) / self._capacity
        return len(fill_ratios) - float(np.mean(fill_ratios**2))

    def evolve(
        self, packings: Iterable[np.ndarray], population_size: int, n_children: int
    ) -> list[np.ndarray]:
        """Evolve the population and return the best `population_size` packings, best first.

        Stops after `n_children` children or on reaching the lower bound on the bin count. A child
        replaces the worst member if it is better and no member already has the same cost.
        """
        population = {self.cost(bins): bins for bins in packings}
        lower_bound = bin_count_lower_bound(self._lengths, self._capacity)
        for _ in range(n_children):
            costs = sorted(population)[:population_size]
            population = {cost: population[cost] for cost in costs}
            if costs[0] <= lower_bound:
                break
            *tournament_costs, donor_cost = self._random.choice(costs, 3)
            child = self.crossover(
                population[min(tournament_costs)], population[donor_cost]
            )
            population.setdefault(self.cost(child), child)
        return [population[cost] for cost in sorted(population)[:population_size]]

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Return a child of `receiver` with some well-filled bins injected from `donor`.

        Receiver bins that share an item with an injected bin are removed and their other items
        reinserted. As a mutation, a few receiver bins with free space are removed too.
        """
        donor_loads = self._fills(donor)
        free_space = self._capacity - self._fills(receiver)
        well_filled = donor_loads >= np.median(donor_loads)
        # Favour donor bins whose items are in underfilled receiver bins.
        weights = well_filled * (1 + np.bincount(donor, free_space[receiver]))
        injected = self._draw(weights, _MAX_INJECTED)[donor]

        removed = self._draw(free_space, _MAX_MUTATED)
        removed[receiver[injected]] = True
        child = np.where(
            injected,
            len(free_space) + donor,
            np.where(removed[receiver], _UNASSIGNED, receiver),
        )
        child = self._swap_in(_renumber_bins(child))
        return self._best_fit(child, self._loose_items(child))

    def _draw(self, weights: np.ndarray, max_samples: int) -> np.ndarray:
        """Return a mask of up to `max_samples` indices, sampled in proportion to `weights`."""
        cum_weights = np.cumsum(weights)
        samples = (
            self._random.random(self._random.integers(1, max_samples + 1))
            * cum_weights[-1]
        )
        mask = np.zeros(len(weights), bool)
        mask[np.searchsorted(cum_weights, samples)] = True
        return mask

    def _swap_in(self, bins: np.ndarray) -> np.ndarray:
        """Swap each unassigned item with the shorter item that gives the tightest fit, if any."""
        free_space = self._capacity - self._fills(bins)
        candidates = np.flatnonzero((bins != _UNASSIGNED) & (free_space[bins] > 0))
        bin_ids = bins[candidates]
        lengths = self._lengths[candidates]
        for item in self._loose_items(bins):
            delta = self._lengths[item] - lengths
            remaining = free_space[bin_ids] - delta
            feasible = np.flatnonzero((delta > 0) & (remaining >= 0))
            if len(feasible):
                best = feasible[np.argmin(remaining[feasible])]
                bins[item], bins[candidates[best]] = bin_ids[best], _UNASSIGNED
                candidates[best], lengths[best] = item, self._lengths[item]
                free_space[bin_ids[best]] = remaining[best]
        return bins

    def _best_fit(self, bins: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each item in order to the fullest bin it fits in, opening a new bin if needed."""
        free_space = self._capacity - self._fills(bins)
        n_bins = len(free_space)
        open_bins = np.flatnonzero(free_space)
        by_free_space = sorted(zip(free_space[open_bins].tolist(), open_bins.tolist()))
        assignments = []
        for length in self._lengths[items].tolist():
            index = bisect_left(by_free_space, (length,))
            if index < len(by_free_space):
                remaining, bin_id = by_free_space.pop(index)
            else:
                remaining = self._capacity
                bin_id = n_bins
                n_bins = n_bins + 1
            if remaining > length:
                insort(by_free_space, (remaining - length, bin_id))
            assignments.append(bin_id)
        bins[items] = assignments
        return bins

    def _loose_items(self, bins: np.ndarray) -> np.ndarray:
        """Return the indices of unassigned items, longest first."""
        unassigned = np.flatnonzero(bins == _UNASSIGNED)
        return unassigned[np.argsort(-self._lengths[unassigned], kind="stable")]

    def _fills(self, bins: np.ndarray) -> np.ndarray:
        return np.bincount(bins + 1, self._lengths)[1:].astype(np.int64)


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins in any packing.

    The total length must fit, and no two items longer than half the capacity can share a bin.
    """
    return max(-(-int(lengths.sum()) // capacity), int((2 * lengths > capacity).sum()))


def _renumber_bins(bins: np.ndarray) -> np.ndarray:
    new_ids = np.cumsum(np.bincount(bins + 1)[1:] > 0) - 1
    return np.where(bins == _UNASSIGNED, _UNASSIGNED, new_ids[bins])
