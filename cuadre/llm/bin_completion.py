"""Bin packing by bin completion (Korf, 2002), a branch-and-bound search over whole bins.

Each search node takes the largest remaining item and branches on the undominated completions of
its bin. Best-fit decreasing gives the initial incumbent, and a branch is pruned as soon as it
wastes more space than a solution with fewer bins could. Items of equal size are interchangeable,
so the search tracks a count per size. Sets of sizes and sums are stored as integer bitsets.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import islice

Bins = list[tuple[int, ...]]


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> Bins:
    """Put each item, largest first, into the fullest bin that has room for it."""
    bins_by_free_space: dict[int, list[list[int]]] = defaultdict(list)
    free_space_mask = 0
    for size in sorted(sizes, reverse=True):
        free_space, contents = capacity, []
        if fit_mask := free_space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            contents = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        contents.append(size)
        bins_by_free_space[free_space - size].append(contents)
        free_space_mask |= 1 << free_space - size
    return [
        tuple(contents) for bins in bins_by_free_space.values() for contents in bins
    ]


def bin_count_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count from the total item size plus unavoidable waste."""
    slack_by_size: dict[int, int] = defaultdict(int)
    for size in sizes:
        if 2 * size > capacity:
            slack_by_size[capacity - size] += capacity - size
        else:
            slack_by_size[size] -= size
    running_slack = waste = 0
    for size in sorted(slack_by_size):
        running_slack += slack_by_size[size]
        waste = max(waste, running_slack)
    return -(-(sum(sizes) + waste) // capacity)


def complete_bins(sizes: Sequence[int], capacity: int, max_completions: float) -> Bins:
    """Pack items of size 1 to ``capacity`` and return each bin as a tuple of sizes.

    The result is optimal unless the search needs more than ``max_completions`` completions. In that
    case it is the best incumbent, which includes every item and is never worse than best fit.
    """
    best = best_fit_decreasing(sizes, capacity)
    lower_bound = bin_count_lower_bound(sizes, capacity)
    total_size = sum(sizes)
    remaining = _RemainingItems(sizes, capacity, max_completions)
    path: Bins = []
    branch_indices = [0]
    waste = max_depth = 0
    while len(best) > lower_bound:
        max_waste = (len(best) - 1) * capacity - total_size - waste
        completion = next(
            islice(remaining.completions(max_waste), branch_indices[-1], None), None
        )
        if completion:
            branch_indices[-1] += 1
            branch_indices.append(0)
            path.append(completion)
            remaining.change(completion, -1)
            waste += capacity - sum(completion)
            continue
        if len(path) > max_depth or not remaining.sizes:
            # The deepest dead end so far may still beat the incumbent once best fit packs the rest.
            max_depth = len(path)
            best = min(
                best, path + best_fit_decreasing(remaining.items(), capacity), key=len
            )
        if not path or remaining.fillings_left <= 0:
            break
        branch_indices.pop()
        remaining.change(path[-1], +1)
        waste -= capacity - sum(path.pop())
    return best


class _RemainingItems:
    """Multiset of the item sizes that have not been packed yet."""

    def __init__(
        self, sizes: Sequence[int], capacity: int, max_completions: float
    ) -> None:
        self.capacity = capacity
        self.fillings_left = max_completions
        self.counts, self.sizes = [0] * (capacity + 1), 0
        self.change(sizes, +1)

    def items(self) -> list[int]:
        return [size for size, count in enumerate(self.counts) for _ in range(count)]

    def change(self, sizes: Sequence[int], delta: int) -> None:
        for size in sizes:
            previous_count = self.counts[size]
            self.counts[size] += delta
            if not previous_count or not self.counts[size]:
                self.sizes ^= 1 << size

    def completions(self, max_waste: int) -> Iterator[tuple[int, ...]]:
        """Yield undominated bins that contain the largest item and waste at most ``max_waste``.

        Bins are ordered by waste ascending, then by smallest item descending, which saves the
        small items for the gaps in the last bins.
        """
        if not self.sizes or max_waste < 0:
            return
        largest = self.sizes.bit_length() - 1
        free_space = self.capacity - largest
        subsets = _SubsetSums(self.counts, largest, free_space)
        for waste in range(min(max_waste, free_space) + 1):
            for subset in subsets.with_sum(free_space - waste):
                self.fillings_left -= 1
                if self.fillings_left < 0:
                    return
                if not self._is_dominated(largest, subset, waste):
                    yield largest, *subset

    def _is_dominated(self, largest: int, subset: tuple[int, ...], waste: int) -> bool:
        """Return whether another item could be added, or replace some items without more waste."""
        available_sizes = self.sizes
        used = (largest, *subset)
        for size in set(used):
            if used.count(size) == self.counts[size]:
                available_sizes ^= 1 << size
        single_item_sums = multi_item_sums = 0
        for size in subset:
            multi_item_sums |= (single_item_sums | multi_item_sums) << size
            single_item_sums |= 1 << size
        improving_sizes = (1 | single_item_sums | multi_item_sums) << 1 if waste else 0
        span = 1
        while span < waste:
            step = min(span, waste - span)
            improving_sizes |= improving_sizes << step
            span += step
        return bool(available_sizes & (multi_item_sums | improving_sizes))


class _SubsetSums:
    """Subset-sum enumerator over the remaining items, excluding the largest one.

    Sizes are added lazily in descending order. Each *layer* stores a size, its count and the sums
    reachable with larger items, so every branch of the enumeration yields a subset.
    """

    def __init__(self, counts: Sequence[int], largest: int, free_space: int) -> None:
        self.layers: list[tuple[int, int, int]] = []
        self.sums = 1
        self.unread = self._take_in(counts, largest, free_space)

    def _take_in(
        self, counts: Sequence[int], largest: int, free_space: int
    ) -> Iterator[int]:
        """Build layers lazily, yielding each index at which ``free_space`` is a reachable sum."""
        sums, capacity_mask = 1, (2 << free_space) - 1
        for size in range(min(free_space, largest), 0, -1):
            if counts[size] and (
                count := min(counts[size] - (size == largest), free_space // size)
            ):
                self.layers.append((size, count, sums))
                for _ in range(count):
                    sums |= sums << size & capacity_mask
                if sums >> free_space:
                    yield len(self.layers) - 1
        self.sums = sums

    def with_sum(self, target: int) -> Iterator[tuple[int, ...]]:
        """Yield all subsets that sum to ``target``. The full free space must be queried first."""
        if not target:
            yield ()
        elif not self.layers:
            for layer in self.unread:
                yield from self._ending_in(layer, target)
        elif self.sums >> target & 1:
            for layer in range(len(self.layers)):
                yield from self._ending_in(layer, target)

    def _ending_in(self, layer: int, target: int) -> Iterator[tuple[int, ...]]:
        size, count, larger_sums = self.layers[layer]
        for copies in range(1, min(count, target // size) + 1):
            remainder, suffix = target - copies * size, (size,) * copies
            if not remainder:
                yield suffix
            elif larger_sums >> remainder & 1:
                for prev_layer in range(layer):
                    if self.layers[prev_layer + 1][2] >> remainder & 1:
                        yield from (
                            prefix + suffix
                            for prefix in self._ending_in(prev_layer, remainder)
                        )
