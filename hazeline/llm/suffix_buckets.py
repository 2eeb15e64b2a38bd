"""Executor-side tasks for a bucketed suffix array: partitioning suffixes and sorting them.

Suffixes that begin with the same window have the same seed, so they land in the same bucket. A
bucket that overflows repartitions its suffixes to the next *level*, which uses longer seeds. On the
last level the seed is the whole window, so distinct windows are evenly distributed.

With a very large number of buckets, each task would emit only a tiny block per bucket. Suffixes are
then shuffled in stages: first to a wide range of buckets, then to progressively narrower ranges.
"""

from __future__ import annotations

import math
from collections.abc import Generator, Iterable, Iterator, Sized
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard

from hazeline.llm.batches import bounded_slices
from hazeline.llm.excerpts import WORD_BYTES, Excerpts, machine_words
from hazeline.llm.suffixes import longest_previous_factors, ragged_range, sort_suffixes

# A row is either a confirmed duplicate span, or a `block` of excerpts (`size` content bytes) for the
# range starting at `bucket`. In a block, an excerpt's seed is its sub-bucket index within the range.
ROW_SCHEMA = pa.schema(
    {"bucket": pa.int32(), "block": pa.binary()}
    | dict.fromkeys(["size", "doc_id", "version", "start", "end"], pa.int64())
)

# For sorting, extra seed bits split a bucket into sub-buckets that roughly fit the CPU cache.
_SHELVES, _SHELF_EXCERPTS = 64, 4096
# An excerpt with more copies than this within one task is sorted only once.
_MAX_COPIES = 8

RecordBatches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class SuffixBuckets:
    """A layout of `count` buckets per level, each up to `capacity` bytes, for `window`-byte matches.

    The skewed buckets listed in `crowded` are skipped, so their suffixes never land in a single
    task. Each shuffle stage splits a bucket range into at most `fan_out` subranges.
    """

    window: int
    count: int
    capacity: int
    crowded: tuple[int, ...] = ()
    fan_out: float = math.inf

    @property
    def widths(self) -> list[int]:
        """The number of buckets per range after each shuffle stage."""
        num_stages = max(math.ceil(math.log(self.count) / math.log(self.fan_out)), 1)
        return [
            math.ceil(self.count ** (1 / num_stages)) ** i
            for i in reversed(range(num_stages))
        ]

    @property
    def seed_bytes(self) -> list[int]:
        """The seed length in bytes for each level."""
        return sorted({WORD_BYTES, self.window // 2, self.window})

    def deal(self, batches: Iterable[pa.RecordBatch]) -> RecordBatches:
        """Partition rows of `doc_id`, `version`, `start` and `content` into `ROW_SCHEMA` batches."""
        for batch in batches:
            *key_columns, content = batch.columns
            metadata = *(column.to_numpy() for column in key_columns), np.zeros(
                len(batch), np.int64
            )
            yield from self._deal(
                Excerpts(*metadata, content.cast(pa.large_binary())), 0
            )
        # An idle worker would otherwise hold on to its peak memory allocation.
        pa.default_memory_pool().release_unused()

    def forward(
        self, width: int, first_bucket: int, batches: Iterable[pa.RecordBatch]
    ) -> RecordBatches:
        """Repartition blocks of the range starting at `first_bucket` into ranges of `width` buckets."""
        decompressor = zstandard.ZstdDecompressor()
        for batch in batches:
            yield batch.filter(batch["block"].is_null()).cast(ROW_SCHEMA)
            blocks, sizes = (
                batch["block"].drop_null(),
                batch["size"].drop_null().to_numpy(),
            )
            for indices in filter(
                len, _group_indices(2 * np.cumsum(sizes) // self.capacity)
            ):
                parts = [
                    Excerpts.unpacked(b.as_py(), decompressor)
                    for b in blocks.take(indices)
                ]
                excerpts = Excerpts.joined(parts)
                sub_buckets = first_bucket * _SHELVES + excerpts.seed
                yield _pack_blocks(
                    excerpts._replace(seed=sub_buckets),
                    np.arange(len(sub_buckets)),
                    width,
                )

    def settle(self, bucket: int, batches: Iterable[pa.RecordBatch]) -> RecordBatches:
        """Find a bucket's duplicate spans, or repartition it to the next level if it overflows."""
        level = bucket // self.count
        decompressor = zstandard.ZstdDecompressor()
        buffer = []
        size = 0
        limit = self.capacity
        overflows = False
        for batch in batches:
            yield batch.filter(batch["block"].is_null()).cast(ROW_SCHEMA)
            for block in batch["block"].drop_null():
                buffer.append(Excerpts.unpacked(block.as_py(), decompressor))
                size += buffer[-1].content.nbytes
                if size > limit:
                    buffer = [Excerpts.joined(buffer)]
                    retained, canonical = yield from self._fold(buffer[0])
                    buffer = [buffer[0].take(retained)]
                    size = buffer[0].content.nbytes
                    overflows |= (
                        2 * size * len(np.unique(canonical)) / len(canonical)
                        > self.capacity
                    )
                    overflows &= level + 1 < len(self.seed_bytes)
                    if overflows:
                        yield from self._deal(buffer.pop(), level + 1)
                        size = 0
                    limit = max(self.capacity, 2 * size)
        if buffer and overflows:
            yield from self._deal(Excerpts.joined(buffer), level + 1)
        elif buffer:
            buffer = [Excerpts.joined(buffer)]
            retained, canonical = yield from self._fold(buffer[0])
            yield self._repeats(buffer.pop(), retained, canonical)
        pa.default_memory_pool().release_unused()

    def _deal(self, source: Excerpts, level: int) -> RecordBatches:
        seed_bytes = self.seed_bytes[level]
        num_sub_buckets = self.count * _SHELVES
        # The fewer windows share a seed, the more bytes their excerpts take.
        expansion = 1 + 2 * self.window // (self.window - seed_bytes + 2)
        for chunk in bounded_slices(
            source.content, self.capacity // (2 * expansion) + 1
        ):
            excerpts = source.take(np.arange(chunk.start, chunk.stop)).cut(
                self.window, seed_bytes
            )
            retained, _ = yield from self._fold(excerpts)
            excerpts = excerpts._replace(
                seed=level * num_sub_buckets + excerpts.seed % num_sub_buckets
            )
            is_deferred = np.isin(excerpts.seed[retained] // _SHELVES, self.crowded)
            is_deferred &= level + 1 < len(self.seed_bytes)
            yield _pack_blocks(excerpts, retained[~is_deferred], self.widths[0])
            if is_deferred.any():
                yield from self._deal(excerpts.take(retained[is_deferred]), level + 1)

    def _fold(
        self, excerpts: Excerpts
    ) -> Generator[pa.RecordBatch, None, tuple[np.ndarray, np.ndarray]]:
        """Deduplicate frequent excerpts: keep those in the first document, yield the rest as spans.

        Returns the retained row indices and, for each, the canonical row that is sorted in its place.
        """
        rows, group_ids = excerpts.copied(_MAX_COPIES)
        doc_order = np.argsort(excerpts.doc_id[rows])
        _, first_indices, group_ids = np.unique(
            group_ids[doc_order], return_index=True, return_inverse=True
        )
        canonical = np.arange(len(excerpts.doc_id))
        canonical[rows[doc_order]] = rows[doc_order[first_indices[group_ids]]]
        is_duplicate = excerpts.doc_id > excerpts.doc_id[canonical]
        duplicates = np.flatnonzero(is_duplicate)
        retained = np.flatnonzero(~is_duplicate)
        yield self._spans(
            excerpts, duplicates, 0, np.diff(excerpts.flat()[1])[duplicates]
        )
        return retained, canonical[retained]

    def _repeats(
        self, excerpts: Excerpts, retained: np.ndarray, canonical: np.ndarray
    ) -> pa.RecordBatch:
        to_sort = retained[canonical == retained]
        spans = []
        num_sub_buckets = min(
            _SHELVES, 1 << (len(to_sort) // _SHELF_EXCERPTS).bit_length()
        )
        for rows in (
            to_sort[group]
            for group in _group_indices(excerpts.seed[to_sort] % num_sub_buckets)
        ):
            excerpt_idx, start, end = _find_repeated_spans(
                excerpts.take(rows), self.window
            )
            spans.append([rows[excerpt_idx], start, end])
        excerpt_idx, start, end = np.hstack(spans)
        counts = np.bincount(excerpt_idx, minlength=len(excerpts.doc_id))
        row_idx, rank = ragged_range(counts[canonical])
        span_idx = np.argsort(excerpt_idx, stable=True)[
            (np.cumsum(counts) - counts)[canonical[row_idx]] + rank
        ]
        return self._spans(excerpts, retained[row_idx], start[span_idx], end[span_idx])

    def _spans(
        self,
        excerpts: Excerpts,
        rows: np.ndarray,
        start: np.ndarray | int,
        end: np.ndarray,
    ) -> pa.RecordBatch:
        """Convert ranges within the given excerpt `rows` to spans, merging consecutive windows."""
        doc_id, version, offset = (column[rows] for column in excerpts[:3])
        start, end = start + offset, end + offset
        is_first = np.ones(len(rows), bool)
        is_first[1:] = (doc_id[1:] != doc_id[:-1]) | (version[1:] != version[:-1])
        is_first[1:] |= start[1:] != end[:-1] - self.window + 1
        ends = end[np.roll(is_first, -1)]
        return _rows(
            doc_id=doc_id[is_first],
            version=version[is_first],
            start=start[is_first],
            end=ends,
        )


def _pack_blocks(excerpts: Excerpts, rows: np.ndarray, width: int) -> pa.RecordBatch:
    """Pack excerpt `rows` into one block per `width` buckets. Seeds must be global sub-bucket ids."""
    range_ids, local_seeds = np.divmod(excerpts.seed, width * _SHELVES)
    excerpts = excerpts._replace(seed=local_seeds)
    compressor = zstandard.ZstdCompressor(level=1)
    first_buckets, sizes, blocks = [], [], []
    for block_rows in (
        rows[group] for group in _group_indices(range_ids[rows]) if len(group)
    ):
        block = excerpts.take(block_rows)
        first_buckets.append(range_ids[block_rows[0]] * width)
        sizes.append(block.content.nbytes)
        blocks.append(block.packed(compressor))
    return _rows(bucket=first_buckets, size=sizes, block=blocks)


def _find_repeated_spans(
    excerpts: Excerpts, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the excerpt index, start and end of each run of windows seen in an earlier document.

    The document id serves as a suffix's position, so only other documents count as earlier. Suffixes
    are compared one machine word at a time and only up to the window length, since a longer factor
    is just a run of windows.
    """
    data, bounds = excerpts.flat()
    excerpt_idx, offsets = ragged_range(np.diff(bounds) - window + 1)
    starts = bounds[excerpt_idx] + offsets
    words = machine_words(data)
    depth = -(-window // WORD_BYTES)

    def word_at(suffixes: np.ndarray, step: int) -> np.ndarray:
        return words[min(step * WORD_BYTES, window - WORD_BYTES) :][suffixes]

    order, lcp = sort_suffixes(starts, word_at, depth)
    factors = longest_previous_factors(
        excerpts.doc_id[excerpt_idx[order]], lcp, shortest=depth
    )
    repeated = np.sort(order[factors > 0])
    is_first = np.diff(starts[repeated], prepend=-window) > 1
    first = repeated[is_first]
    last = repeated[np.roll(is_first, -1)]
    return excerpt_idx[first], offsets[first], offsets[last] + window


def _group_indices(keys: np.ndarray) -> list[np.ndarray]:
    """Return the indices of each distinct key, in ascending order."""
    order = np.sort(keys << 32 | np.arange(len(keys))) & 0xFFFFFFFF
    return np.split(order, 1 + np.flatnonzero(np.diff(keys[order])))


def _rows(**columns: Sized) -> pa.RecordBatch:
    count = max(map(len, columns.values()))
    return pa.record_batch(
        [columns.get(f.name, pa.nulls(count, f.type)) for f in ROW_SCHEMA], ROW_SCHEMA
    )
