"""Bin packing for one shard of document pieces using the bin completion algorithm.

Based on Korf, "A New Algorithm for Optimal Bin Packing" (2002). The search branches on whole bins
instead of single items: the largest remaining item opens a bin, and each undominated completion of
that bin is a branch. A branch is pruned once it wastes too much capacity to beat the best known
packing, which is initialized with best-fit decreasing.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

Bin = tuple[int, ...]


def best_fit(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Pack with best-fit decreasing: put each item, largest first, in the fullest bin it fits."""
    bins: list[list[int]] = []
    residuals: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        position = bisect_left(residuals, (size, 0))
        if position == len(residuals):
            residuals.append((capacity, len(bins)))
            bins.append([])
        residual, bin_index = residuals.pop(position)
        bins[bin_index].append(size)
        insort(residuals, (residual - size, bin_index))
    return [tuple(items) for items in bins]


def lower_bound(sizes: Iterable[int], capacity: int) -> int:
    """Return a lower bound on the bin count: total size plus unavoidable waste by large items."""
    sorted_sizes = sorted(sizes)
    large_start = bisect_right(sorted_sizes, capacity // 2)
    waste = carry = n_used = 0
    for large_size in reversed(sorted_sizes[large_start:]):
        n_fitting = bisect_right(sorted_sizes, capacity - large_size)
        carry += sum(sorted_sizes[n_used:n_fitting]) - (capacity - large_size)
        waste = waste + max(-carry, 0)
        carry = max(carry, 0)
        n_used = n_fitting
    return -(-(sum(sorted_sizes) + waste) // capacity)


def complete_bins(
    sizes: Sequence[int], capacity: int, max_completions: int
) -> list[Bin]:
    """Pack positive ``sizes`` into the fewest bins found within ``max_completions`` attempts.

    The result is optimal if the search finishes early, and never worse than :func:`best_fit`.
    """
    best = best_fit(sizes, capacity)
    min_bins = lower_bound(sizes, capacity)
    total_size = sum(sizes)
    remaining = _RemainingItems(sizes)
    path = []
    waste = 0
    branches = [_generate_completions(remaining, capacity)]
    next_trial_depth = len(best) // 2

    while branches and len(best) > min_bins and max_completions > 0:
        max_completions -= 1
        completion = next(branches[-1], None)
        residual = capacity - sum(completion or ())
        if (
            completion is None
            or waste + residual > (len(best) - 1) * capacity - total_size
        ):
            # Completions are generated fullest first, so no later one can do better.
            branches.pop()
            if path:
                waste -= capacity - sum(path[-1])
                remaining.put(path.pop())
            continue

        remaining.take(completion)
        if _is_dominated(completion[1:], residual, remaining):
            remaining.put(completion)
            continue
        path.append(completion)
        branches.append(_generate_completions(remaining, capacity))
        waste += residual
        if not remaining.sizes or len(path) >= next_trial_depth:
            best = min(
                best, path + best_fit(remaining.counts.elements(), capacity), key=len
            )
            next_trial_depth = (len(path) + len(best)) // 2 + 1
    return best


class _RemainingItems:
    """Multiset of unpacked items: distinct ``sizes`` in ascending order and their ``counts``."""

    def __init__(self, items: Iterable[int]):
        self.counts = Counter(items)
        self.sizes = sorted(self.counts)

    def take(self, items: Bin) -> None:
        for size in items:
            self.counts[size] -= 1
            if not self.counts[size]:
                del self.sizes[bisect_left(self.sizes, size)]

    def put(self, items: Bin) -> None:
        for size in items:
            if not self.counts[size]:
                insort(self.sizes, size)
            self.counts[size] += 1

    def has_between(self, low: int, high: int) -> bool:
        return bisect_left(self.sizes, low) < bisect_right(self.sizes, high)


def _generate_completions(remaining: _RemainingItems, capacity: int) -> Iterator[Bin]:
    """Yield candidate bins containing the largest remaining item, fullest first.

    Exact fits with one or two more items come first because they save small items for later bins.
    """
    if not remaining.sizes:
        return
    largest = remaining.sizes[-1]
    residual = capacity - largest

    def count_available(size: int) -> int:
        return remaining.counts.get(size, 0) - (size == largest)

    if count_available(residual):
        yield largest, residual
        return
    sizes = remaining.sizes[: bisect_right(remaining.sizes, residual)]
    for size in sizes[bisect_left(sizes, (residual + 1) // 2) :]:
        if count_available(size) and count_available(residual - size) > (
            2 * size == residual
        ):
            yield largest, size, residual - size

    # Bit n of subset_sums[i] is set if items of the i smallest sizes can sum to n.
    subset_sums = [1]
    residual_mask = (2 << residual) - 1
    for size in sizes:
        reachable = subset_sums[-1]
        for _ in range(min(count_available(size), residual // size)):
            reachable |= reachable << size
        subset_sums.append(reachable & residual_mask)

    def generate_subsets(target_sum: int, n_sizes: int) -> Iterator[Bin]:
        if not target_sum:
            yield ()
        for index in reversed(range(bisect_right(sizes, target_sum, hi=n_sizes))):
            size = sizes[index]
            for copies in range(min(count_available(size), target_sum // size), 0, -1):
                if subset_sums[index] >> (target_sum - copies * size) & 1:
                    for rest in generate_subsets(target_sum - copies * size, index):
                        yield (size,) * copies + rest

    for target_sum in range(residual, -1, -1):
        if subset_sums[-1] >> target_sum & 1:
            for items in generate_subsets(target_sum, len(sizes)):
                if target_sum < residual or len(items) != 2:
                    yield largest, *items


def _is_dominated(items: Bin, residual: int, remaining: _RemainingItems) -> bool:
    """Check if an unpacked item fits with ``items`` or can replace some without adding waste."""
    if any(remaining.has_between(size + 1, size + residual) for size in {0, *items}):
        return True
    seen_sizes: set[int] = set()
    multi_item_sums: set[int] = set()
    for size in items:
        multi_item_sums |= {size + total for total in seen_sizes | multi_item_sums}
        seen_sizes.add(size)
    return any(
        remaining.has_between(total, total + residual) for total in multi_item_sums
    )
