"""Task-local sparse suffix sorting, longest common prefixes (LCP) and longest previous factors."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def ragged_range(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and offset within it, for consecutive groups of these sizes."""
    groups = np.repeat(np.arange(len(counts)), counts)
    return groups, np.arange(len(groups)) - (np.cumsum(counts) - counts)[groups]


def sort_suffixes(
    starts: np.ndarray, symbols_at: Callable[[np.ndarray, int], np.ndarray], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first `depth` symbols; return the order and the LCP with each predecessor.

    `symbols_at(starts, n)` returns the nth symbol of the suffixes at `starts`. Each step examines
    only the suffixes that are still tied, so the cost scales with the common prefix lengths.
    """
    order = np.arange(len(starts))
    lcp = np.zeros(len(starts), np.int32)
    tied_ranks = order.copy()
    suffix_ids = order.copy()
    matches_prev = order > 0
    for step in range(depth):
        symbols = symbols_at(starts[suffix_ids], step)
        inversions = np.flatnonzero(matches_prev[1:] & (symbols[1:] < symbols[:-1]))
        if len(inversions):
            dst, src = _group_sort_indices(
                np.cumsum(~matches_prev), inversions, symbols
            )
            symbols[dst] = symbols[src]
            order[tied_ranks[dst]] = suffix_ids[dst] = suffix_ids[src]
        matches_prev[1:] &= symbols[1:] == symbols[:-1]
        if not len(active := _non_singleton_indices(matches_prev)):
            break
        tied_ranks = tied_ranks[active]
        suffix_ids = suffix_ids[active]
        matches_prev = matches_prev[active]
        lcp[tied_ranks] += matches_prev
    return order, lcp


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, shortest: int = 1
) -> np.ndarray:
    """Return, for each suffix in sorted order, its maximum LCP with a suffix at a smaller position.

    The best match is the nearest suffix with a smaller position, on either side in sorted order
    (Crochemore and Ilie, 2008). Positions may be equal. Factors under `shortest` are returned as 0.
    """
    matches_prev = lcp >= shortest
    factors = np.zeros_like(lcp)
    candidates = _non_singleton_indices(matches_prev)
    positions = positions[candidates]
    lcp = lcp[candidates] * matches_prev[candidates]
    left_lcp = _lcp_with_previous_smaller(positions, lcp)
    right_lcp = _lcp_with_previous_smaller(positions[::-1], np.roll(lcp, -1)[::-1])
    factors[candidates] = np.maximum(left_lcp, right_lcp[::-1])
    return factors


def _lcp_with_previous_smaller(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP with the nearest preceding suffix that has a smaller position.

    Uses binary lifting over sparse tables to skip blocks that contain no smaller position.
    """
    min_positions, min_lcp = [positions], [lcp]
    while min_lcp[-1].any():
        half = 1 << len(min_positions) - 1
        for minima in (min_positions, min_lcp):
            minima.append(minima[-1].copy())
            np.minimum(minima[-2][half:], minima[-2][:-half], out=minima[-1][half:])
    nearest = np.arange(len(positions)) - 1
    length = lcp.copy()
    for level in reversed(range(len(min_positions) - 1)):
        active = np.flatnonzero(
            (min_positions[level][nearest] >= positions) & (length > 0)
        )
        length[active] = np.minimum(length[active], min_lcp[level][nearest[active]])
        nearest[active] -= 1 << level
    return length


def _non_singleton_indices(matches_prev: np.ndarray) -> np.ndarray:
    """Return the indices of elements that match their predecessor or successor."""
    has_match = matches_prev.copy()
    has_match[:-1] |= matches_prev[1:]
    return has_match.nonzero()[0]


def _group_sort_indices(
    groups: np.ndarray, inversions: np.ndarray, symbols: np.ndarray
) -> tuple[np.ndarray | slice, np.ndarray]:
    """Return destination and source indices that sort each group with `inversions` by symbol."""
    if groups[0] == groups[-1]:
        return slice(None), symbols.argsort()
    unsorted = np.zeros(groups[-1] + 1, bool)
    unsorted[groups[inversions]] = True
    indices = unsorted[groups].nonzero()[0]
    # Two plain sorts are many times faster than ``np.lexsort``.
    by_symbol = indices[symbols[indices].argsort()]
    return (
        indices,
        by_symbol[
            np.sort(groups[by_symbol] << 32 | np.arange(len(indices))) & 0xFFFFFFFF
        ],
    )
