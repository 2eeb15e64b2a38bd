"""Document excerpts, the compact format used to shuffle suffixes between tasks.

A *window* is a suffix truncated to the minimum match length. Its *seed* is its minimizer, the
smallest hash of its short substrings (Roberts et al., 2004), so equal windows have equal seeds.
Adjacent windows usually share a seed too, and are shuffled as one excerpt at about three bytes
per suffix.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard

from hazeline.llm.suffixes import ragged_range

WORD_BYTES = 8
MIN_WINDOW = 2 * WORD_BYTES

_MAX_WINDOWS = 128
_CACHED_BYTES = 1 << 16
# Fibonacci hashing constant: the odd integer nearest to 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Excerpts(NamedTuple):
    """A columnar batch of excerpts. `version` distinguishes texts with the same `doc_id`.

    `start` is an excerpt's offset in its text, and `seed` is the hash shared by all its windows.
    """

    doc_id: np.ndarray
    version: np.ndarray
    start: np.ndarray
    seed: np.ndarray
    content: pa.LargeBinaryArray

    @classmethod
    def joined(cls, batches: Sequence[Excerpts]) -> Excerpts:
        *metadata, contents = zip(*batches)
        return cls(*map(np.concatenate, metadata), pa.concat_arrays(contents))

    def take(self, indices: np.ndarray) -> Excerpts:
        return Excerpts(
            *(column[indices] for column in self[:-1]), self.content.take(indices)
        )

    def flat(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated content bytes and the offsets of the excerpt boundaries."""
        _, offsets, data = self.content.buffers()
        bounds = np.frombuffer(
            offsets, np.int64, len(self.content) + 1, 8 * self.content.offset
        )
        return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]

    def cut(self, window: int, seed_bytes: int) -> Excerpts:
        """Split the excerpts wherever the seed changes, keeping each window exactly once."""
        data, bounds = self.flat()
        seeds = _compute_minimizers(data, window, seed_bytes)
        ends = bounds[1:] - window + 1
        is_boundary = np.concatenate([[True], seeds[1:] != seeds[:-1], [True]])
        is_boundary[bounds[:-1]] = is_boundary[ends] = True
        run_bounds = np.flatnonzero(is_boundary)
        rows = np.searchsorted(bounds, run_bounds[:-1], "right") - 1
        window_counts = np.diff(run_bounds) * (run_bounds[:-1] < ends[rows])
        run_index, chunk_index = ragged_range(-(-window_counts // _MAX_WINDOWS))
        offset = run_bounds[run_index] + chunk_index * _MAX_WINDOWS
        rows = rows[run_index]
        size = np.minimum(run_bounds[run_index + 1] - offset, _MAX_WINDOWS) + window - 1
        # Minimizers are skewed towards small values, so rehash them for an even distribution.
        seed = (seeds[offset] * _HASH_MULTIPLIER >> np.uint64(16)).astype(np.int64)
        start = self.start[rows] + offset - bounds[rows]
        content = _copy_slices(data, offset, size)
        return Excerpts(self.doc_id[rows], self.version[rows], start, seed, content)

    def copied(self, threshold: int) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and content ids for content occurring more than `threshold` times."""
        data, bounds = self.flat()
        words = np.ndarray(len(data) - WORD_BYTES + 1, np.uint64, data, strides=1)
        # Prefilter by counting a hash of both ends, so most excerpts skip the full comparison.
        hashes = (
            words[bounds[:-1]] * _HASH_MULTIPLIER + words[bounds[1:] - WORD_BYTES]
        ) * _HASH_MULTIPLIER
        buckets = (hashes >> np.uint64(64 - len(hashes).bit_length())).astype(np.int64)
        candidates = np.flatnonzero(np.bincount(buckets)[buckets] > threshold)
        content_ids = (
            self.content.take(candidates).dictionary_encode().indices.to_numpy()
        )
        is_frequent = np.bincount(content_ids)[content_ids] > threshold
        return candidates[is_frequent], content_ids[is_frequent]

    def packed(self, compressor: zstandard.ZstdCompressor) -> bytes:
        """Serialize to two zstd frames: the byte-transposed numeric columns, then the content."""
        data, bounds = self.flat()
        metadata = np.column_stack(
            [np.diff(self.doc_id, prepend=0), *self[1:-1], np.diff(bounds)]
        )
        return compressor.compress(
            metadata.view(np.uint8).T.copy()
        ) + compressor.compress(data)

    @classmethod
    def unpacked(
        cls, block: bytes, decompressor: zstandard.ZstdDecompressor
    ) -> Excerpts:
        stream = decompressor.decompressobj()
        planes = np.frombuffer(stream.decompress(block), np.uint8).reshape(
            8 * len(cls._fields), -1
        )
        doc_id_deltas, *metadata, sizes = planes.T.copy().view(np.int64).T
        buffers = np.append(0, np.cumsum(sizes)), decompressor.decompress(
            stream.unused_data
        )
        content = pa.Array.from_buffers(
            pa.large_binary(), len(sizes), [None, *map(pa.py_buffer, buffers)]
        )
        return cls(np.cumsum(doc_id_deltas), *metadata, content)


def machine_words(data: np.ndarray) -> np.ndarray:
    """Read `WORD_BYTES` bytes at each offset as a big-endian integer, preserving sort order."""
    return np.ndarray(len(data) - WORD_BYTES + 1, ">u8", data, strides=1).astype(
        np.uint64
    )


def _compute_minimizers(data: np.ndarray, window: int, seed_bytes: int) -> np.ndarray:
    """For each window of `data`, return the minimum hash of its `seed_bytes`-long substrings."""
    seeds = np.empty(len(data) - window + 1, np.uint32)
    num_hashes = window - seed_bytes + 1
    last_word = seed_bytes - WORD_BYTES
    for start in range(0, len(seeds), _CACHED_BYTES):
        words = machine_words(data[start : start + _CACHED_BYTES + window - 1])
        hashes = words[last_word:] * _HASH_MULTIPLIER
        for offset in range(0, last_word, WORD_BYTES):
            hashes = (
                hashes ^ hashes >> np.uint64(32) ^ words[offset : offset - last_word]
            ) * _HASH_MULTIPLIER
        minima = (hashes >> np.uint64(32)).astype(np.uint32)
        span = 1
        while step := min(span, num_hashes - span):
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        seeds[start : start + _CACHED_BYTES] = minima
    return seeds


def _copy_slices(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.LargeBinaryArray:
    """Copy possibly overlapping slices of `data` using Arrow's view layout for long strings."""
    prefixes = np.ndarray(len(data) - 3, np.int32, data, strides=1)[starts]
    views = np.stack(
        [sizes, prefixes, np.zeros_like(sizes), starts], axis=1, dtype=np.int32
    )
    buffers = [None, pa.py_buffer(views), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary_view(), len(views), buffers).cast(
        pa.large_binary()
    )
