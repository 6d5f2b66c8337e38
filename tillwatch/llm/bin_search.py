"""Bin packing for a bounded group of items using best-fit decreasing followed by local search.

The search swaps items between two underfull bins to increase the sum of their squared loads. This shifts load from
lighter bins to fuller ones until the lighter bins are empty. The objective is bounded, so the search terminates.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np


def pack_items(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Pack items into bins and return each bin's item indexes. No length may exceed the capacity."""
    sizes = lengths.tolist()
    return improve_packing(best_fit_decreasing(sizes, capacity), sizes, capacity)


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Assign each item, largest first, to the bin where it leaves the least free space."""
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for item in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        pos = bisect_left(open_bins, (sizes[item], 0))
        if pos == len(open_bins):
            bins.append([])
        free_space, bin_index = (
            open_bins.pop(pos) if pos < len(open_bins) else (capacity, len(bins) - 1)
        )
        bins[bin_index].append(item)
        if free_space > sizes[item]:
            insort(open_bins, (free_space - sizes[item], bin_index))
    return bins


def improve_packing(
    bins: Sequence[Sequence[int]], sizes: Sequence[int], capacity: int
) -> list[list[int]]:
    """Apply moves and 1-for-1 or 2-for-1 swaps until reaching a local optimum or the lower bound on the bin count."""
    search = _LocalSearch(bins, sizes, capacity)
    min_bins = -(-sum(sizes) // capacity)
    while sum(map(bool, search.bins)) > min_bins and search.sweep():
        pass
    return [items for items in search.bins if items]


class _LocalSearch:
    """Local search over swaps between bins. Each side of a swap is a *subset* of zero, one or two items."""

    def __init__(
        self, bins: Sequence[Sequence[int]], sizes: Sequence[int], capacity: int
    ):
        self.bins = [list(items) for items in bins]
        self.sizes = sizes
        self.capacity = capacity
        self.fills = [sum(sizes[item] for item in items) for items in bins]

    def sweep(self) -> bool:
        """Apply the best swap for each underfull bin, fullest first. Return whether any bin changed."""
        underfull = [
            bin_index
            for bin_index, load in enumerate(self.fills)
            if 0 < load < self.capacity
        ]
        underfull.sort(key=self.fills.__getitem__, reverse=True)
        # Index subsets by (item count, total size), least-loaded bin last, and track that bin's load per key.
        subset_index = defaultdict(list)
        min_loads = np.full((3, self.capacity + 1), np.inf)
        for source in underfull:
            for size, subset in self._parcels(source):
                subset_index[len(subset), size].append((source, subset))
        for key, candidates in subset_index.items():
            min_loads[key] = self.fills[candidates[-1][0]]
        changed: set[int] = set()
        for target in underfull:
            if (
                target not in changed
                and (source := self._trade(target, subset_index, min_loads, changed))
                is not None
            ):
                changed |= {target, source}
        return bool(changed)

    def _trade(
        self, target: int, subset_index: dict, min_loads: np.ndarray, changed: set[int]
    ) -> int | None:
        """Apply the highest-gain swap with a bin not in ``changed``. Return that bin, or None if no swap helps."""
        load = self.fills[target]
        deltas = np.arange(1, self.capacity - load + 1)
        best_gain, best_swap = 0, None
        for size, subset in self._parcels(target):
            for count in (1, 2) if len(subset) == 1 else (1,):
                # Moving d from a bin with load g to one with load f increases the sum of squares by 2 d (f + d - g).
                gains = deltas * (
                    load + deltas - min_loads[count, size + 1 : size + 1 + len(deltas)]
                )
                while gains[pos := int(gains.argmax())] > best_gain:
                    delta, gains[pos] = pos + 1, 0
                    candidates = subset_index[count, size + delta]
                    while candidates and candidates[-1][0] in changed:
                        candidates.pop()
                    min_loads[count, size + delta] = (
                        self.fills[candidates[-1][0]] if candidates else np.inf
                    )
                    candidate = next(
                        (
                            c
                            for c in reversed(candidates)
                            if c[0] != target and c[0] not in changed
                        ),
                        None,
                    )
                    if (
                        candidate
                        and (gain := delta * (load + delta - self.fills[candidate[0]]))
                        > best_gain
                    ):
                        best_gain, best_swap = gain, (subset, *candidate)
        if best_swap is None:
            return None
        outgoing, source, incoming = best_swap
        self._hand_over(outgoing, target, source)
        self._hand_over(incoming, source, target)
        return source

    def _parcels(self, bin_index: int) -> Iterator[tuple[int, tuple[int, ...]]]:
        """Yield (total size, subset) for a bin's subsets of up to two items, deduplicated by item count and size."""
        by_size = defaultdict(list)
        for item in self.bins[bin_index]:
            by_size[self.sizes[item]].append(item)
        yield 0, ()
        yield from ((size, (items[0],)) for size, items in by_size.items())
        candidates = [item for items in by_size.values() for item in items[:2]]
        yield from {
            self.sizes[a] + self.sizes[b]: (a, b)
            for a, b in combinations(candidates, 2)
        }.items()

    def _hand_over(self, subset: tuple[int, ...], source: int, target: int) -> None:
        for item in subset:
            self.bins[source].remove(item)
            self.bins[target].append(item)
            self.fills[source] -= self.sizes[item]
            self.fills[target] += self.sizes[item]
