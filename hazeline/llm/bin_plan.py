"""Bin packing over a length histogram, so cost depends on bin capacity rather than data size.

Sets that provably belong to an optimal packing are fixed first (the reduction of Martello and
Toth, 1990), and best-fit decreasing packs the rest. Identical bins are processed as a group.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class BinPattern(NamedTuple):
    """`bins` identical bins, each with (length, copies) `contents` and `free` unused capacity."""

    free: int
    contents: tuple[tuple[int, int], ...]
    bins: int

    def adding(self, length: int, copies: int, bins: int) -> BinPattern:
        return BinPattern(
            self.free - length * copies, (*self.contents, (length, copies)), bins
        )


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Return bin patterns that together pack exactly `histogram[length]` items of each length."""
    fixed, remaining = fix_dominant_sets(histogram, capacity)
    return fixed + best_fit_decreasing(remaining, capacity)


def fix_dominant_sets(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], dict[int, int]]:
    """Return the bins that can be fixed without losing optimality, and the remaining histogram.

    Removing items creates no new competing sets, so each dominant set is fixed as many times as
    the item counts allow.
    """
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    fixed: list[BinPattern] = []
    changed = True
    while changed:
        changed = False
        for item in np.flatnonzero(counts)[::-1].tolist():
            while counts[item] and (
                dominant_set := _find_dominant_set(counts, item, capacity)
            ):
                contents = tuple(Counter(dominant_set).items())
                num_bins = min(
                    int(counts[length]) // copies for length, copies in contents
                )
                np.subtract.at(counts, dominant_set, num_bins)
                fixed.append(
                    BinPattern(capacity - sum(dominant_set), contents, num_bins)
                )
                changed = True
    return fixed, {
        length: int(counts[length]) for length in np.flatnonzero(counts).tolist()
    }


def _find_dominant_set(
    counts: np.ndarray, item: int, capacity: int
) -> list[int] | None:
    """Find up to three lengths, including `item`, that dominate every other packing of its bin.

    Set A dominates set B if B can be partitioned into groups that each fit in place of a distinct
    member of A. Returns None if no dominant set is found.
    """
    free = capacity - item
    lengths = np.arange(free + 1)
    candidates = np.repeat(
        lengths, np.minimum(counts[: free + 1] - (lengths == item), 3)
    )
    if len(candidates) == 0:
        return [item]
    largest = int(candidates[-1])
    if largest == free:
        return [item, largest]
    if len(candidates) > 2 and candidates[:3].sum() <= free:
        return None
    # At most two more items fit. Pair each candidate with the largest preceding one that fits.
    pair_idx = (
        np.minimum(
            np.searchsorted(candidates, free - candidates, "right"),
            range(len(candidates)),
        )
        - 1
    )
    if largest >= (candidates + candidates[pair_idx])[pair_idx >= 0].max(initial=0):
        return [item, largest]
    if pair_idx[-1] < 0:
        return None
    second = int(candidates[pair_idx[-1]])
    alternatives = candidates[candidates > second][:2]
    return (
        [item, largest, second]
        if len(alternatives) < 2 or alternatives.sum() > free
        else None
    )


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[BinPattern]:
    """Pack each item, longest first, into the fullest bin with enough free capacity.

    The chosen bin remains the best fit for items of the same length until no more of them fit.
    """
    patterns: list[BinPattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            idx = bisect_left(patterns, (length,))
            best = (
                patterns.pop(idx)
                if idx < len(patterns)
                else BinPattern(capacity, (), remaining)
            )
            copies = min(best.free // length, remaining)
            num_bins = min(best.bins, remaining // copies)
            insort(patterns, best.adding(length, copies, num_bins))
            if best.contents and num_bins < best.bins:
                insort(patterns, best._replace(bins=best.bins - num_bins))
            remaining -= num_bins * copies
    return patterns
