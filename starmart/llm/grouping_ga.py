"""A single island of an island-model grouping genetic algorithm for bin packing.

Based on Falkenauer, "A Hybrid Grouping Genetic Algorithm for Bin Packing" (1996): the genes are
whole bins, so a child inherits its parents' well-filled bins intact.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

UNASSIGNED = -1
MAX_INJECTED_BINS = 12
MAX_ELIMINATED_BINS = 4


class Packing(NamedTuple):
    """An assignment of items to dense bin ids. Cost favors fewer bins, then more uneven loads."""

    bins: np.ndarray
    loads: np.ndarray

    @property
    def cost(self) -> tuple[int, int]:
        return len(self.loads), -int(self.loads @ self.loads)


@dataclass(frozen=True)
class Island:
    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def packing(self, bins: np.ndarray) -> Packing:
        return Packing(bins, np.bincount(bins, self.lengths).astype(np.int64))

    def founders(self, population_size: int) -> list[Packing]:
        """Seed the population with best-fit decreasing, plus noisy variants unless optimal."""
        unassigned = np.full(len(self.lengths), UNASSIGNED)
        baseline = self.best_fit(unassigned)
        num_variants = 0 if self._is_optimal(baseline) else population_size - 1
        return [
            baseline,
            *(self.best_fit(unassigned, noise=0.3) for _ in range(num_variants)),
        ]

    def evolve(
        self, population: list[Packing], population_size: int, num_offspring: int
    ) -> list[Packing]:
        """Evolve with elitism and return the top ``population_size`` packings, best first."""
        by_cost = {packing.cost: packing for packing in population}
        for _ in range(num_offspring):
            costs = sorted(by_cost)[:population_size]
            if self._is_optimal(by_cost[costs[0]]):
                break
            rank_a, rank_b, donor_rank = self.random.integers(len(costs), size=3)
            child = self.crossover(
                by_cost[costs[min(rank_a, rank_b)]], by_cost[costs[donor_rank]]
            )
            by_cost = {cost: by_cost[cost] for cost in costs} | {child.cost: child}
        return [by_cost[cost] for cost in sorted(by_cost)[:population_size]]

    def crossover(self, recipient: Packing, donor: Packing) -> Packing:
        """Inject some of the donor's fuller bins, and repack recipient bins that share their items.

        As a mutation, the recipient's emptiest bins are also eliminated and their items reinserted.
        """
        candidate_bins = np.flatnonzero(donor.loads >= np.median(donor.loads))
        selected_bins = self.random.choice(
            candidate_bins, self.random.integers(MAX_INJECTED_BINS) + 1
        )
        is_injected = np.isin(donor.bins, selected_bins)
        emptiest_bins = np.argsort(recipient.loads)[
            : self.random.integers(MAX_ELIMINATED_BINS) + 1
        ]
        is_displaced = np.isin(
            recipient.bins, np.concatenate((recipient.bins[is_injected], emptiest_bins))
        )
        bins = np.select(
            [is_injected, is_displaced],
            [len(recipient.loads) + donor.bins, UNASSIGNED],
            recipient.bins,
        )
        return self.best_fit(bins, noise=self.random.choice([0.0, 0.3]))

    def best_fit(self, bins: np.ndarray, noise: float = 0.0) -> Packing:
        """Pack unassigned items using best-fit decreasing, with ``noise`` perturbing the order."""
        bins, is_assigned, pending = (
            bins.copy(),
            bins != UNASSIGNED,
            np.flatnonzero(bins == UNASSIGNED),
        )
        bins[is_assigned] = (np.cumsum(np.bincount(bins[is_assigned]) > 0) - 1)[
            bins[is_assigned]
        ]
        free_space = self.capacity - np.bincount(
            bins[is_assigned], self.lengths[is_assigned]
        ).astype(np.int64)
        by_free_space = np.sort(free_space << 32 | np.arange(len(free_space))).tolist()
        priority = self.lengths[pending] * (
            1 + noise * self.random.random(len(pending))
        )
        pending = pending[np.argsort(-priority, kind="stable")]
        for item, shifted_length in zip(
            pending.tolist(), (self.lengths[pending] << 32).tolist()
        ):
            index = bisect_left(by_free_space, shifted_length)
            entry = (
                by_free_space.pop(index)
                if index < len(by_free_space)
                else self.capacity << 32 | index
            )
            insort(by_free_space, entry - shifted_length)
            bins[item] = entry & 0xFFFFFFFF
        return self.packing(bins)

    def _is_optimal(self, packing: Packing) -> bool:
        volume_bound = -(-self.lengths.sum() // self.capacity)
        return len(packing.loads) <= max(
            volume_bound, (2 * self.lengths > self.capacity).sum()
        )
