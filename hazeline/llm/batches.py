"""Helpers for Python tasks that process Arrow batches of text in bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import batched
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import SparkSession

SLICE_BYTES = 8 << 20
_WORDS_PER_CALL = 256

T = TypeVar("T")


def broadcast_per_worker(spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast a value of bounded size and return a getter for the worker-local copy.

    The copy and any state it caches are reused across that worker's tasks in a stage.
    """
    broadcast = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})

    def get_worker_copy():
        if "copy" not in broadcast.value:
            broadcast.value["copy"] = cloudpickle.loads(broadcast.value["pickled"])
        return broadcast.value["copy"]

    return get_worker_copy


def bounded_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive row slices of at most `limit` bytes plus one text of any length."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    _, starts = np.unique((np.cumsum(sizes) - sizes) // limit, return_index=True)
    return map(slice, starts.tolist(), [*starts[1:].tolist(), len(texts)])


class WordCache:
    """Memoizes an expensive per-word function in Arrow arrays.

    When the cache exceeds `limit` bytes, the newest entries are evicted. Frequent words tend to
    appear early, so they stay cached.
    """

    def __init__(
        self, compute: Callable[[list[str]], pa.Array], limit: int = 64 << 20
    ) -> None:
        self._compute = compute
        self._limit = limit
        self._words = pa.array([], pa.string())
        self._values = compute([])

    def lookup(self, words: pa.Array) -> pa.Array:
        """Return the value for each word, computing and caching any misses."""
        encoded = words.cast(pa.string()).dictionary_encode()
        # Build the hash table from the batch's words rather than the whole cache to keep it small.
        codes = pc.index_in(self._words, encoded.dictionary).fill_null(-1).to_numpy()
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[codes[codes >= 0]] = np.flatnonzero(codes >= 0)
        misses = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        new_words = misses.to_numpy(zero_copy_only=False)
        new_values = (
            self._compute(list(batch)) for batch in batched(new_words, _WORDS_PER_CALL)
        )
        self._words = pa.concat_arrays([self._words, misses])
        self._values = pa.concat_arrays([self._values, *new_values])
        result = self._values.take(cache_indices).take(encoded.indices)
        while self._words.nbytes + self._values.nbytes > self._limit:
            new_size = len(self._words) * 7 // 8
            self._words, self._values = self._words[:new_size], self._values[:new_size]
        return result
