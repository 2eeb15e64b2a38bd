"""Longest common extension (LCE) queries on sampled suffixes (Burkhardt and Kärkkäinen, 2003).

For any two positions, a common offset below `MODULUS` moves both to sampled positions. Words are
compared directly up to that offset; the rest is a range minimum query over the sorted sample.
"""

from __future__ import annotations

import numpy as np

from hazeline.llm.suffixes import sort_suffixes

# Difference cover: every residue modulo 21 is the difference of two of these five values.
MODULUS = 21
COVER = (0, 1, 4, 14, 16)

_COVER_INDEX = np.array([COVER.index(i) if i in COVER else -1 for i in range(MODULUS)])
_IS_SAMPLED_AT_OFFSET = (
    _COVER_INDEX[np.add.outer(np.arange(MODULUS), np.arange(MODULUS)) % MODULUS] >= 0
)
# For each pair of residues, the smallest offset that puts both in the cover.
_COMMON_SAMPLE_OFFSETS = (
    _IS_SAMPLED_AT_OFFSET[:, None] & _IS_SAMPLED_AT_OFFSET[None, :]
).argmax(axis=2)


class LongestCommonExtensionIndex:
    """Answers LCE queries over a sequence of non-negative word codes."""

    def __init__(self, words: np.ndarray) -> None:
        # Pad with unique sentinels so every comparison stops before going out of bounds.
        self._words = np.concatenate(
            [words, -1 - np.arange(2 * MODULUS, dtype=words.dtype)]
        )
        samples = np.add.outer(np.arange(0, len(words) + 1, MODULUS), COVER).ravel()
        levels = self._name_prefixes(samples)
        self._rank = levels[-1]
        order = np.argsort(self._rank)
        self._minima = _build_sparse_table(
            self._neighbour_extensions(samples, order, levels[:-1])
        )

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCE length, in words, for each pair of distinct positions."""
        offsets = _COMMON_SAMPLE_OFFSETS[left % MODULUS, right % MODULUS]
        lengths = self._compare(left, right, offsets)
        active = np.flatnonzero(lengths == offsets)
        ranks = [
            self._rank[_sample_index(pos[active] + offsets[active])]
            for pos in (left, right)
        ]
        low, high = np.minimum(*ranks), np.maximum(*ranks)
        level = np.frexp(high - low)[1] - 1
        range_minima = (
            self._minima[level, low],
            self._minima[level, high - (1 << level)],
        )
        lengths[active] += np.minimum(*range_minima)
        return lengths

    def _name_prefixes(self, samples: np.ndarray) -> list[np.ndarray]:
        """Rank the samples by prefix doubling from `MODULUS` words, returning one array per level.

        A sample shifted by a multiple of the modulus is also a sample, so doubling needs no ranks
        for unsampled positions.
        """
        order, lcp = sort_suffixes(
            samples, lambda pos, offset: self._words[pos + offset], MODULUS
        )
        ranks = np.empty(len(samples), np.int32)
        ranks[order] = np.cumsum(lcp < MODULUS) - 1
        levels = [ranks]
        while ranks.max() < len(samples) - 1:
            shifted_ranks = np.roll(ranks, -len(COVER) << len(levels) - 1)
            pairs = ranks.astype(np.int64) << 32 | shifted_ranks
            levels.append(
                ranks := np.unique(pairs, return_inverse=True)[1].astype(np.int32)
            )
        return levels

    def _neighbour_extensions(
        self, samples: np.ndarray, order: np.ndarray, levels: list[np.ndarray]
    ) -> np.ndarray:
        """Return the LCP array: the common prefix length of each sample in `order` and the next."""
        left, right = order[:-1], order[1:]
        for level, ranks in reversed(list(enumerate(levels))):
            shift = (ranks[left] == ranks[right]) * (len(COVER) << level)
            left, right = left + shift, right + shift
        tail_lengths = self._compare(
            samples[left], samples[right], np.full(len(left), MODULUS)
        )
        return samples[left] - samples[order[:-1]] + tail_lengths

    def _compare(
        self, left: np.ndarray, right: np.ndarray, max_lengths: np.ndarray
    ) -> np.ndarray:
        lengths = np.zeros(len(left), np.int64)
        active = np.flatnonzero(max_lengths)
        step = 0
        while len(active):
            active = active[
                self._words[left[active] + step] == self._words[right[active] + step]
            ]
            lengths[active] = step = step + 1
            active = active[max_lengths[active] > step]
        return lengths


def _sample_index(positions: np.ndarray) -> np.ndarray:
    return positions // MODULUS * len(COVER) + _COVER_INDEX[positions % MODULUS]


def _build_sparse_table(values: np.ndarray) -> np.ndarray:
    """Build a range minimum table where entry `[k, i]` is the minimum of `values[i : i + 2**k]`."""
    table = np.zeros((len(values).bit_length(), len(values)), np.int32)
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << level - 1
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    return table
