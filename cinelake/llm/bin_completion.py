"""Bin packing by bin completion (Korf, 2002), on a histogram of item lengths.

Items of equal length are interchangeable, so a plan lists bin patterns with their repeat counts. Plan size and search
cost depend on the capacity, but not on the number of items.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import islice
from operator import length_hint

BinPattern = tuple[int, ...]
PackingPlan = list[tuple[BinPattern, int]]

SEARCH_STEPS = 4000

_STEPS_PER_BEST_FIT = 32
_SUBSETS_PER_STEP = 10


def plan_bins(
    histogram: Mapping[int, int], capacity: int, max_steps: int = SEARCH_STEPS
) -> PackingPlan:
    """Pack all items into the fewest bins that a branch-and-bound search finds within ``max_steps`` steps.

    Each step completes bins containing the largest remaining item. A branch is pruned when its waste, plus a lower
    bound on the remaining waste, cannot beat the incumbent. Best-fit decreasing provides the initial incumbent and
    completes partial plans into new candidates, so the result is never worse than best-fit decreasing. The result is
    optimal if the search runs to completion.
    """
    remaining = +Counter(histogram)
    if not all(0 < length <= capacity for length in remaining):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    total_length = sum(length * count for length, count in remaining.items())
    best_plan = best_fit_decreasing(remaining, capacity)
    lower_bound = bin_count_lower_bound(remaining, capacity)
    path: PackingPlan = []
    branches_tried = [0]
    waste = 0
    budget = iter(range(max_steps * _SUBSETS_PER_STEP))
    for step in range(max_steps):
        max_waste = (bin_count(best_plan) - 1) * capacity - total_length - waste
        branch = None
        if remaining and _waste_lower_bound(remaining, capacity) <= max_waste:
            branch = next(
                islice(
                    _generate_branches(remaining, capacity, max_waste, budget),
                    branches_tried[-1],
                    None,
                ),
                None,
            )
        if not branches_tried[-1] and (not branch or step % _STEPS_PER_BEST_FIT == 0):
            best_plan = min(
                best_plan,
                path + best_fit_decreasing(remaining, capacity),
                key=bin_count,
            )
        if bin_count(best_plan) == lower_bound or not (
            branch or path and length_hint(budget)
        ):
            break
        if branch:
            pattern, repeats = branch
            path.append(branch)
            branches_tried[-1] += 1
            branches_tried.append(0)
        else:
            pattern, removed_repeats = path.pop()
            repeats = -removed_repeats
            branches_tried.pop()
        waste += repeats * (capacity - sum(pattern))
        for length in pattern:
            remaining[length] -= repeats
            if not remaining[length]:
                del remaining[length]
    return best_plan


def bin_count(plan: PackingPlan) -> int:
    """Return the number of bins a plan uses."""
    return sum(repeats for _, repeats in plan)


def bin_count_lower_bound(histogram: Mapping[int, int], capacity: int) -> int:
    """Return a lower bound on the number of bins any plan needs."""
    total_length = sum(length * count for length, count in histogram.items())
    return -(-(total_length + _waste_lower_bound(histogram, capacity)) // capacity)


def best_fit_decreasing(histogram: Mapping[int, int], capacity: int) -> PackingPlan:
    """Pack each item, longest first, into the fullest bin that has space for it."""
    bins_by_space: dict[int, PackingPlan] = {capacity: [((), sum(histogram.values()))]}
    free_spaces = [capacity]
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            index = bisect_left(free_spaces, length)
            free_space = free_spaces[index]
            pattern, available_bins = bins_by_space[free_space].pop()
            items_per_bin = min(free_space // length, count)
            repeats = min(available_bins, count // items_per_bin)
            count -= items_per_bin * repeats
            if repeats < available_bins:
                bins_by_space[free_space].append((pattern, available_bins - repeats))
            elif not bins_by_space[free_space]:
                del bins_by_space[free_space], free_spaces[index]
            if (slack := free_space - items_per_bin * length) not in bins_by_space:
                insort(free_spaces, slack)
            bins_by_space.setdefault(slack, []).append(
                (pattern + (length,) * items_per_bin, repeats)
            )
    return [
        (pattern, repeats)
        for group in bins_by_space.values()
        for pattern, repeats in group
        if pattern
    ]


def _waste_lower_bound(histogram: Mapping[int, int], capacity: int) -> int:
    """Return the space that smaller items cannot fill next to items over half a bin (Martello and Toth, 1990)."""
    waste = surplus = 0
    for size, is_gap, count in sorted(
        (min(n, capacity - n), 2 * n > capacity, count)
        for n, count in histogram.items()
    ):
        surplus += -size * count if is_gap else size * count
        if surplus < 0:
            waste, surplus = waste - surplus, 0
    return waste


def _generate_branches(
    remaining: Counter, capacity: int, max_waste: int, budget: Iterator
) -> Iterator[tuple[BinPattern, int]]:
    """Yield the undominated bin patterns containing the largest item, fullest first.

    Each pattern is yielded with its maximum repeat count, then with a count of one. Every subset examined consumes
    one element of ``budget``.
    """
    largest = max(remaining)
    free_space = capacity - largest
    candidates = Counter(
        {
            length: count - (length == largest)
            for length, count in remaining.items()
            if length <= free_space
        }
    )
    for subset, _ in zip(
        _generate_feasible_subsets(+candidates, free_space, max_waste), budget
    ):
        slack = free_space - sum(subset)
        if not _is_dominated(subset, slack, candidates - Counter(subset)):
            pattern = (largest, *subset)
            repeats = min(
                remaining[length] // count for length, count in Counter(pattern).items()
            )
            yield pattern, min(repeats, max_waste // slack) if slack else repeats
            if repeats > 1:
                yield pattern, 1


def _generate_feasible_subsets(
    histogram: Counter, free_space: int, max_waste: int
) -> Iterator[BinPattern]:
    """Yield the subsets that leave at most ``max_waste`` of ``free_space`` unused, in descending order of sum.

    For each sum, a single item comes first, then pairs from most to least available. This reserves scarce short
    items for the bins that nothing else can fill.
    """
    lengths = sorted(histogram)
    # Bit s of subset_sums[i] is set if items of the i shortest lengths can sum to s.
    subset_sums = [1]
    space_mask = (2 << free_space) - 1
    for length in lengths:
        reachable = subset_sums[-1]
        for _ in range(min(histogram[length], free_space // length)):
            reachable |= reachable << length & space_mask
        subset_sums.append(reachable)

    def find_subsets(target: int, num_lengths: int) -> Iterator[BinPattern]:
        if not target:
            yield ()
        for i in reversed(range(min(num_lengths, bisect_left(lengths, target + 1)))):
            if not subset_sums[i + 1] >> target & 1:
                return
            length = lengths[i]
            for count in range(min(histogram[length], target // length), 0, -1):
                if subset_sums[i] >> target - count * length & 1:
                    yield from (
                        (length,) * count + rest
                        for rest in find_subsets(target - count * length, i)
                    )

    for target in range(free_space, max(free_space - max_waste, 0) - 1, -1):
        if subset_sums[-1] >> target & 1:
            if histogram[target]:
                yield (target,)
            pairs = (
                (target - length, length) for length in lengths if 2 * length <= target
            )
            pair_counts = (
                (min(histogram[a], histogram[b]) // (1 + (a == b)), b, a)
                for a, b in pairs
            )
            yield from (
                (a, b)
                for pair_count, b, a in sorted(pair_counts, reverse=True)
                if pair_count
            )
            yield from (
                subset
                for subset in find_subsets(target, len(lengths))
                if len(subset) not in (1, 2)
            )


def _is_dominated(subset: BinPattern, slack: int, unused: Counter) -> bool:
    """Return whether an unused item could be added, replace a shorter one, or replace several of no greater sum."""
    single_item_sums = multi_item_sums = 0
    for length in subset:
        multi_item_sums |= (multi_item_sums | single_item_sums) << length
        single_item_sums |= 1 << length
    subset_sums = single_item_sums | multi_item_sums | 1
    return any(
        multi_item_sums >> length & 1
        or length + 1 - (subset_sums & (1 << length) - 1).bit_length() <= slack
        for length in unused
    )
