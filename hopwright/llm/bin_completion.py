"""Bin packing by bin completion (Korf, 2002 and 2003), run within a single task.

The branch-and-bound search fills one bin at a time, starting from the largest unpacked item. It
tries only undominated completions, fullest first, and prunes any branch that wastes too much space
to use fewer bins than the incumbent. Best-fit decreasing provides the initial incumbent.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence

Bins = list[list[int]]


def pack(sizes: Sequence[int], capacity: int, max_steps: int) -> Bins:
    """Pack `sizes` into bins, optimally if the search finishes within `max_steps`.

    Otherwise return the best packing found so far, which is never worse than best-fit decreasing.
    """
    if not all(0 < size <= capacity for size in sizes):
        raise ValueError(f"Sizes must lie between 1 and {capacity}")
    best, lower_bound, total_size = (
        best_fit_decreasing(sizes, capacity),
        bin_count_lower_bound(sizes, capacity),
        sum(sizes),
    )
    remaining_items = _UnpackedItems(sizes, capacity, max_steps)
    bins: Bins = []
    waste = 0

    def waste_budget() -> int:
        return (len(best) - 1) * capacity - total_size - waste

    stack = [remaining_items.fillings(waste_budget())]
    while stack and len(best) > lower_bound and remaining_items.steps_left > 0:
        if len(bins) == len(stack):
            waste -= capacity - sum(bins.pop())
        completion = next(stack[-1], None)
        if completion is None:
            stack.pop()
            continue
        bins.append(completion)
        waste += capacity - sum(completion)
        if waste_budget() >= 0 and remaining_items.is_empty():
            best = list(bins)
        elif waste_budget() >= 0:
            stack.append(remaining_items.fillings(waste_budget()))
    if len(best) == lower_bound:
        return best
    unpacked = Counter(sizes) - Counter(
        size for completion in bins for size in completion
    )
    return min(best, bins + best_fit_decreasing(unpacked.elements(), capacity), key=len)


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> Bins:
    """Place each item, in decreasing order of size, into the fullest bin that can hold it."""
    bins: Bins = []
    bins_by_free_space: dict[int, Bins] = defaultdict(list)
    free_space_mask = 0
    for size in sorted(sizes, reverse=True):
        if feasible_mask := free_space_mask >> size:
            free_space = size + (feasible_mask & -feasible_mask).bit_length() - 1
            target_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(size)
        bins_by_free_space[free_space - size].append(target_bin)
        free_space_mask |= 1 << (free_space - size)
    return bins


def bin_count_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count, allowing for unfillable space next to large items."""
    small_sizes = sorted((size for size in sizes if 2 * size <= capacity), reverse=True)
    waste = carryover = 0
    for free_space in sorted(capacity - size for size in sizes if 2 * size > capacity):
        while small_sizes and small_sizes[-1] <= free_space:
            carryover += small_sizes.pop()
        waste += max(free_space - carryover, 0)
        carryover = max(carryover - free_space, 0)
    return -(-(sum(sizes) + waste) // capacity)


class _UnpackedItems:
    """The multiset of item sizes not yet assigned to a bin. Sets of sizes are integer bitmasks."""

    def __init__(self, sizes: Sequence[int], capacity: int, max_steps: int) -> None:
        self.steps_left = max_steps
        self._capacity = capacity
        self._counts = Counter(sizes)
        self._present = sum(1 << size for size in self._counts)

    def is_empty(self) -> bool:
        return not self._present

    def fillings(self, max_waste: int) -> Iterator[list[int]]:
        """Yield the undominated bins containing the largest item, in ranges of increasing waste.

        The items of a yielded bin stay removed from the multiset until the generator is resumed.
        """
        largest = self._largest(self._capacity)
        free_space = self._capacity - largest
        self._add(largest, -1)
        waste_low = 0
        while waste_low <= min(max_waste, free_space):
            waste_high = min(2 * waste_low, max_waste)
            for completion in self._completions(
                [], free_space, largest, range(waste_low, waste_high + 1)
            ):
                yield [largest, *completion]
            waste_low = waste_high + 1
        self._add(largest, 1)

    def _completions(
        self, selected: list[int], free_space: int, limit: int, waste_range: range
    ) -> Iterator[list[int]]:
        """Yield extensions of `selected`, using sizes up to `limit`, with waste in `waste_range`."""
        self.steps_left -= 1
        if free_space in waste_range and not self._is_dominated(selected, free_space):
            yield selected
        max_fill = free_space - waste_range[0]
        min_fill = free_space - waste_range[-1]
        smallest = (self._present & -self._present).bit_length() - 1
        size = self._largest(min(limit, max_fill))
        while (
            size and size * (max_fill // smallest) >= min_fill and self.steps_left > 0
        ):
            if max_fill - smallest < size < min_fill:
                # This size wastes too much space on its own but leaves too little for another item.
                size = self._largest(max_fill - smallest)
                continue
            for count in range(min(self._counts[size], max_fill // size), 0, -1):
                self._add(size, -count)
                extended = selected + [size] * count
                yield from self._completions(
                    extended, free_space - size * count, size - 1, waste_range
                )
                self._add(size, count)
            size = self._largest(size - 1)

    def _is_dominated(self, selected: list[int], free_space: int) -> bool:
        """Check if an unpacked item could extend `selected`, or replace a smaller item or several."""
        sizes_mask = subset_sums_mask = 0
        for size in selected:
            subset_sums_mask |= (subset_sums_mask | sizes_mask) << size
            sizes_mask |= 1 << size
        if subset_sums_mask & self._present:
            return True
        dominating_mask = (1 | sizes_mask | subset_sums_mask) << 1
        margin = 1
        while margin < free_space:
            shift = min(margin, free_space - margin)
            dominating_mask |= dominating_mask << shift
            margin += shift
        return free_space > 0 and bool(dominating_mask & self._present)

    def _largest(self, limit: int) -> int:
        """Return the largest unpacked size up to `limit`, or 0 if there is none."""
        return max((self._present & ((2 << limit) - 1)).bit_length() - 1, 0)

    def _add(self, size: int, delta: int) -> None:
        old_count = self._counts[size]
        self._counts[size] = old_count + delta
        if old_count == 0 or old_count + delta == 0:
            self._present ^= 1 << size
