"""Bin completion (Korf, "An Improved Algorithm for Optimal Bin Packing", 2003) for one shard.

The search fills one bin at a time: it takes the largest remaining item and branches over the
undominated completions of its bin. A branch is pruned as soon as it has wasted more space than a
packing with one bin fewer than the incumbent could. Sets of sizes are stored as integer bitmasks.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence

Bins = list[list[int]]

_COMPLETION_SORT_BATCH_SIZE = 8


def pack(sizes: Sequence[int], capacity: int, max_steps: int) -> Bins:
    """Pack items into bins. Each size must be between 1 and ``capacity``.

    The packing is optimal if the search ends within ``max_steps``. Otherwise it is the best one
    found, which never uses more bins than best-fit decreasing.
    """
    incumbent = best_fit_decreasing(sizes, capacity)
    min_bins = lower_bound(sizes, capacity)
    while len(incumbent) > min_bins and max_steps > 0:
        search = _BinCompletionSearch(sizes, capacity, max_steps)
        candidate = search.run(spare=(len(incumbent) - 1) * capacity - sum(sizes))
        if len(candidate) >= len(incumbent):
            break
        incumbent = candidate
        max_steps = search.steps_left
    return incumbent


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> Bins:
    """Place each item, in descending order of size, into the fullest bin that can hold it."""
    bins = []
    bins_by_residual = defaultdict(list)
    residual_mask = 0
    for size in sorted(sizes, reverse=True):
        if feasible_mask := residual_mask >> size:
            residual = size + (feasible_mask & -feasible_mask).bit_length() - 1
            target_bin = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                residual_mask ^= 1 << residual
        else:
            residual, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(size)
        bins_by_residual[residual - size].append(target_bin)
        residual_mask |= 1 << (residual - size)
    return bins


def lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on bins from the total size plus unfillable space beside large items."""
    counts = Counter(sizes)
    waste = carry = 0
    for residual in range(1, (capacity + 1) // 2):
        carry += residual * (counts[residual] - counts[capacity - residual])
        waste = waste + max(-carry, 0)
        carry = max(carry, 0)
    return -(-(sum(sizes) + waste) // capacity)


class _BinCompletionSearch:
    def __init__(self, sizes: Iterable[int], capacity: int, max_steps: int) -> None:
        self.capacity = capacity
        self.steps_left = max_steps
        self._counts = Counter(sizes)
        self._in_stock = sum(1 << size for size in self._counts)

    def run(self, spare: int) -> Bins:
        """Search for a packing that wastes at most ``spare``; use best fit for remaining items."""
        bins, branches = [], [self._fillings(spare)]
        while branches and self._in_stock and self.steps_left > 0:
            if completion := next(branches[-1], None):
                bins.append(completion)
                spare -= self.capacity - sum(completion)
                self._restock(completion, -1)
                branches.append(self._fillings(spare))
            elif bins:
                branches.pop()
                spare += self.capacity - sum(bins[-1])
                self._restock(bins.pop(), 1)
            else:
                break
        return bins + best_fit_decreasing(self._counts.elements(), self.capacity)

    def _restock(self, sizes: Iterable[int], delta: int) -> None:
        for size in sizes:
            self._counts[size] += delta
            self._in_stock &= ~(1 << size)
            self._in_stock |= bool(self._counts[size]) << size

    def _fillings(self, spare: int) -> Iterator[list[int]]:
        """Yield undominated completions of the largest item's bin that waste at most ``spare``.

        Exact fits are yielded immediately; the rest are batched and yielded fullest first.
        """
        largest = self._in_stock.bit_length() - 1
        inexact_fits = []
        for completion, waste, unused_mask in self._maximal_fillings(largest):
            if waste > spare or _is_dominated(completion[1:], waste, unused_mask):
                continue
            if waste:
                inexact_fits.append(completion)
            else:
                yield completion
                if len(completion) <= 2:
                    # A single item that completes the bin exactly dominates every other completion.
                    return
            if len(inexact_fits) == _COMPLETION_SORT_BATCH_SIZE:
                yield from sorted(inexact_fits, key=sum, reverse=True)
                inexact_fits = []
        yield from sorted(inexact_fits, key=sum, reverse=True)

    def _maximal_fillings(self, largest: int) -> Iterator[tuple[list[int], int, int]]:
        """Yield (descending sizes, waste, unused size mask) for bins that fit no smaller item."""
        selected = []
        used_counts = Counter()
        unused_mask = self._in_stock
        residual, size = self.capacity, largest
        while self.steps_left > 0:
            self.steps_left -= 1
            if size > 0:
                selected.append(size)
                residual -= size
                used_counts[size] += 1
                unused_mask ^= (used_counts[size] == self._counts[size]) << size
                size = _largest_size_at_most(unused_mask, min(size, residual))
                if size <= 0:
                    yield selected.copy(), residual, unused_mask
            elif len(selected) > 1:
                size = selected.pop()
                residual += size
                used_counts[size] -= 1
                unused_mask |= 1 << size
                size = _largest_size_at_most(unused_mask, size - 1)
            else:
                return


def _largest_size_at_most(size_mask: int, limit: int) -> int:
    return (size_mask & ((2 << limit) - 1)).bit_length() - 1


def _is_dominated(items: Sequence[int], waste: int, unused_mask: int) -> bool:
    """Check whether an unused item could be added, or replace several items or a smaller one."""
    single_sizes = multi_item_sums = 0
    for size in items:
        multi_item_sums |= (multi_item_sums | single_sizes) << size
        single_sizes |= 1 << size
    replacement_mask = _expand_sizes_by_slack(multi_item_sums, waste)
    if waste:
        replacement_mask |= _expand_sizes_by_slack((single_sizes | 1) << 1, waste - 1)
    return bool(replacement_mask & unused_mask)


def _expand_sizes_by_slack(size_mask: int, slack: int) -> int:
    """Return a bitmask of the sizes that exceed a size in ``size_mask`` by 0 to ``slack``."""
    covered = 0
    while covered < slack:
        step = min(covered + 1, slack - covered)
        size_mask = size_mask | size_mask << step
        covered = covered + step
    return size_mask
