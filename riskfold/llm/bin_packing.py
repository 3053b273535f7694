"""Bin packing on a histogram of lengths: dominance reduction, then best fit decreasing.

Items of equal length are interchangeable, so bins are planned as patterns with a repeat count.
Time and memory therefore depend on the bin capacity rather than the number of items.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple


class BinPattern(NamedTuple):
    """A group of ``bins`` identical bins; ``items`` maps each item length to its count per bin."""

    items: dict[int, int]
    bins: int


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Return bin patterns that hold exactly the items in ``histogram`` (length to count)."""
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"Every length must lie between 1 and {capacity}.")
    fixed_patterns, remaining = fix_dominant_sets(histogram, capacity)
    return fixed_patterns + best_fit_decreasing(remaining, capacity)


def fix_dominant_sets(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], Counter[int]]:
    """Apply the Martello-Toth reduction and return the fixed bins and the remaining items.

    Set A dominates set B if B can be partitioned into groups that are each no longer than a
    distinct item of A. A set that dominates every other way to fill the bin of one of its items
    belongs to some optimal packing, so it can be fixed. Removing items only removes alternatives,
    so the set is fixed as many times as the item counts allow. Passes repeat until nothing changes.
    """
    remaining, fixed_patterns = +Counter(histogram), []
    changed = True
    while changed:
        changed = False
        for length in sorted(remaining, reverse=True):
            while remaining[length] and (
                items := _find_dominant_set(length, remaining, capacity)
            ):
                num_bins = min(
                    remaining[size] // count for size, count in items.items()
                )
                remaining -= Counter(
                    {size: count * num_bins for size, count in items.items()}
                )
                fixed_patterns.append(BinPattern(dict(items), num_bins))
                changed = True
    return fixed_patterns, remaining


def _find_dominant_set(
    length: int, remaining: Counter[int], capacity: int
) -> Counter[int] | None:
    """Find a set of at most three items that dominates all others with an item of ``length``."""
    free_space = capacity - length
    # Three items per length are enough to check dominance for sets of this size.
    candidates = [
        size
        for size in sorted(remaining)
        if size <= free_space
        for _ in range(min(remaining[size] - (size == length), 3))
    ]
    if not candidates:
        return Counter([length])
    longest = candidates[-1]
    if longest == free_space:
        return Counter([length, longest])
    if len(candidates) >= 3 and sum(candidates[:3]) <= free_space:
        return None

    # At most two more items fit. Collect the best pairs that the longest item does not dominate.
    pairs = []
    for i, first in enumerate(candidates):
        num_fitting = bisect_right(candidates, free_space - first, hi=i)
        if num_fitting and first + candidates[num_fitting - 1] > longest:
            pairs.append((first, candidates[num_fitting - 1]))
    if not pairs:
        return Counter([length, longest])
    best_pair = (longest, max(second for _, second in pairs))
    return Counter([length, *best_pair]) if best_pair in pairs else None


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[BinPattern]:
    """Put each item, longest first, into the fullest bin that has room for it."""
    open_bins: list[tuple[int, BinPattern]] = []

    def get_free_space(entry: tuple[int, BinPattern]) -> int:
        return entry[0]

    for length in sorted(histogram, reverse=True):
        remaining = histogram[length]
        while remaining:
            index = bisect_left(open_bins, length, key=get_free_space)
            is_new = index == len(open_bins)
            free_space, pattern = (
                (capacity, BinPattern({}, remaining))
                if is_new
                else open_bins.pop(index)
            )
            # Once a bin takes an item, it stays the best fit until it has no room for another.
            items_per_bin = min(free_space // length, remaining)
            num_bins = min(pattern.bins, remaining // items_per_bin)
            new_pattern = BinPattern(pattern.items | {length: items_per_bin}, num_bins)
            insort(
                open_bins,
                (free_space - items_per_bin * length, new_pattern),
                key=get_free_space,
            )
            if not is_new and num_bins < pattern.bins:
                insort(
                    open_bins,
                    (free_space, BinPattern(pattern.items, pattern.bins - num_bins)),
                    key=get_free_space,
                )
            remaining -= items_per_bin * num_bins
    return [pattern for _, pattern in open_bins]
