"""Bin packing for one bounded group of items: best fit decreasing, followed by swap-based local search.

The search increases the sum of squared bin loads (Fleszar and Hindi, 2002). A fuller bin swaps up to two of its
items for one or two items with a larger total size from an emptier bin. This concentrates free capacity in the
least loaded bins until they are empty.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations

Bin = list[int]


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Place each item, largest first, in the tightest bin that fits it. Return bins of indexes into ``sizes``."""
    bins: list[Bin] = []
    bins_by_residual: dict[int, list[Bin]] = defaultdict(list)
    residual_mask = (
        0  # Bit r is set while some bin has a residual capacity of exactly r.
    )
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        size = sizes[item]
        if fit_mask := residual_mask >> size:
            residual = size + (fit_mask & -fit_mask).bit_length() - 1
            target_bin = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                residual_mask ^= 1 << residual
        else:
            residual, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(item)
        bins_by_residual[residual - size].append(target_bin)
        residual_mask |= 1 << (residual - size)
    return bins


def _bundles_by_size(items: Bin, sizes: Sequence[int]) -> dict[int, tuple[int, ...]]:
    """Map each total size reachable with at most two items to one bundle of items with that total."""
    items_by_size = defaultdict(list)
    for item in items:
        items_by_size[sizes[item]].append(item)
    candidates = [item for group in items_by_size.values() for item in group[:2]]
    pairs = {sizes[a] + sizes[b]: (a, b) for a, b in combinations(candidates, 2)}
    return pairs | {sizes[item]: (item,) for item in candidates} | {0: ()}


class _SwapCandidates:
    """Index of the bundles available for swapping, keyed by total size and searched in LIFO order."""

    def __init__(self, sizes: Sequence[int]):
        self._sizes = sizes
        self._by_total: dict[int, list[tuple[Bin, tuple[int, ...]]]] = defaultdict(list)
        self._totals = 0
        self._holder: dict[int, Bin] = {}

    def add(self, donor: Bin) -> None:
        self._holder.update(dict.fromkeys(donor, donor))
        for total, bundle in _bundles_by_size(donor, self._sizes).items():
            self._by_total[total].append((donor, bundle))
            self._totals |= 1 << total

    def withdraw(self, items: Sequence[int]) -> None:
        for item in items:
            del self._holder[item]

    def largest(
        self, base_size: int, max_gain: int
    ) -> tuple[int, Bin, tuple[int, ...]] | None:
        """Return (gain, donor, bundle) for the largest bundle exceeding ``base_size`` by up to ``max_gain``, if any."""
        while gain := (
            (self._totals >> (base_size + 1)) & ((1 << max_gain) - 1)
        ).bit_length():
            candidates = self._by_total[base_size + gain]
            while candidates:
                donor, bundle = candidates[-1]
                if (
                    self._holder.get(bundle[0]) is donor
                    and self._holder.get(bundle[-1]) is donor
                ):
                    return gain, donor, bundle
                candidates.pop()
            self._totals ^= 1 << (base_size + gain)
        return None


def _run_swap_pass(bins: list[Bin], sizes: Sequence[int], capacity: int) -> bool:
    """Swap items between each underfull bin, fullest first, and the bins after it. Return True if any moved."""

    def bin_load(items: Bin) -> int:
        return sum(sizes[item] for item in items)

    underfull = sorted(
        (items for items in bins if bin_load(items) < capacity),
        key=bin_load,
        reverse=True,
    )
    candidates = _SwapCandidates(sizes)
    swapped = False
    for donor in underfull:
        candidates.add(donor)
    for receiver in underfull:
        candidates.withdraw(receiver)
        while receiver and (residual := capacity - bin_load(receiver)):
            best_improvement, best_swap = 0, None
            for total, outgoing in _bundles_by_size(receiver, sizes).items():
                if candidate := candidates.largest(total, residual):
                    gain, donor, incoming = candidate
                    improvement = (
                        2 * gain * (capacity - residual - bin_load(donor) + gain)
                    )
                    if improvement > best_improvement:
                        best_improvement = improvement
                        best_swap = (donor, outgoing, incoming)
            if best_swap is None:
                break
            donor, outgoing, incoming = best_swap
            receiver[:] = [item for item in receiver if item not in outgoing] + list(
                incoming
            )
            donor[:] = [item for item in donor if item not in incoming] + list(outgoing)
            candidates.withdraw(incoming)
            candidates.add(donor)
            swapped = True
    return swapped


def improve_by_swaps(
    bins: Sequence[Bin], sizes: Sequence[int], capacity: int
) -> list[Bin]:
    """Run swap passes until one finds no improving swap or the bin count reaches its lower bound."""
    lower_bound = max(
        -(-sum(sizes) // capacity), sum(2 * size > capacity for size in sizes)
    )
    bins = [list(items) for items in bins]
    while len(bins) > lower_bound and _run_swap_pass(bins, sizes, capacity):
        bins = [items for items in bins if items]
    return bins
