"""Detect and collapse periodic runs: word sequences that repeat consecutively in a text.

In a run of period q, each word equals the word q positions later, over a span of at least the
minimum run length minus q. Probing at that stride therefore hits every run, and the probe count
over all periods is a harmonic sum. Two longest-common-extension (LCE) queries extend a probe to
the full run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.llm.batches import bounded_slices
from hazeline.llm.columns import as_text, unpacked
from hazeline.llm.difference_cover import LongestCommonExtensionIndex
from hazeline.llm.suffixes import ragged_range

_RUN_FIELDS = ("start", "length", "period")
_RESULT_SCHEMA = "struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"
# Texts are indexed in batches sized to fit the CPU cache.
_INDEX_BYTES = 1 << 20


def find_periodic_runs(
    docs: DataFrame, min_words: int = 6, min_repeats: int = 4, text_col: str = "text"
) -> DataFrame:
    """Add `runs` and `collapsed` columns, replacing any existing columns with those names.

    Words are split on ASCII whitespace and indexed from 0. Each run has a `start`, a `length` of
    at least `min_words` words and `min_repeats` periods, and its smallest `period`. Runs are
    maximal, may overlap, and are sorted by start, then period. `collapsed` drops the words after
    the first period of each run and joins the rest with single spaces.

    Period length is unbounded, and memory use is roughly linear in the longest text. Null and
    blank texts have no runs and collapse to an empty string. Rows are processed independently
    with no shuffle: duplicate rows and other columns are preserved, and empty input stays empty.
    """
    if min_repeats < 2:
        raise ValueError(
            f"A run holds its period at least twice, not {min_repeats} times"
        )

    @F.arrow_udf(_RESULT_SCHEMA)
    def analyze_batch(texts: pa.Array) -> pa.Array:
        batches = (texts[rows] for rows in bounded_slices(texts, _INDEX_BYTES))
        return pa.concat_arrays(
            [_analyze_texts(batch, min_words, min_repeats) for batch in batches]
        )

    analyzed_df = docs.select(
        F.struct("*").alias("row"), analyze_batch(as_text(text_col)).alias("found")
    )
    return unpacked(
        analyzed_df, runs=F.col("found.runs"), collapsed=F.col("found.collapsed")
    )


def _analyze_texts(texts: pa.Array, min_words: int, min_repeats: int) -> pa.StructArray:
    # A blank text yields one empty word, which cannot form a run and collapses to an empty string.
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts.cast(pa.string())))
    word_offsets = words.offsets.to_numpy()
    encoded = words.values.dictionary_encode()
    separators = len(encoded.dictionary) + np.arange(len(texts))
    codes = np.insert(encoded.indices.to_numpy(), word_offsets[1:], separators)
    text_offsets = word_offsets + np.arange(len(word_offsets))
    start, length, period = _find_runs(codes, text_offsets, min_words, min_repeats)

    text_idx = np.searchsorted(text_offsets, start, "right") - 1
    coverage_deltas = np.zeros(len(words.values) + 1, np.int32)
    np.add.at(coverage_deltas, start - text_idx + period, 1)
    np.add.at(coverage_deltas, start - text_idx + length, -1)
    keep_idx = np.flatnonzero(np.cumsum(coverage_deltas[:-1]) == 0)
    remaining_words = pa.ListArray.from_arrays(
        np.searchsorted(keep_idx, word_offsets), words.values.take(keep_idx)
    )
    runs = pa.StructArray.from_arrays(
        [start - text_offsets[text_idx], length, period], _RUN_FIELDS
    )
    runs_per_text = pa.ListArray.from_arrays(np.searchsorted(start, text_offsets), runs)
    collapsed = pc.binary_join(remaining_words, " ")
    return pa.StructArray.from_arrays([runs_per_text, collapsed], ["runs", "collapsed"])


def _find_runs(
    codes: np.ndarray, text_offsets: np.ndarray, min_words: int, min_repeats: int
) -> np.ndarray:
    """Return the `_RUN_FIELDS` of all runs, sorted, for the texts at `text_offsets` in `codes`."""
    forward_lce = LongestCommonExtensionIndex(codes)
    backward_lce = LongestCommonExtensionIndex(codes[::-1])
    run_batches = [np.empty((len(_RUN_FIELDS), 0), np.int64)]
    for probe, period in _probes(text_offsets, min_words, min_repeats):
        match_idx = np.flatnonzero(codes[probe] == codes[probe + period])
        probe = probe[match_idx]
        period = period[match_idx]
        left_extension = backward_lce(len(codes) - probe, len(codes) - probe - period)
        length = left_extension + period + forward_lce(probe, probe + period)
        is_run = length >= np.maximum(min_words, min_repeats * period)
        run_batches.append(
            np.stack([probe - left_extension, length, period])[:, is_run]
        )
    # Deduplicate: a run is found with its smallest period first, then with multiples of it.
    runs = np.hstack(run_batches)
    runs = runs[:, np.unique(runs[0] << 32 | runs[1], return_index=True)[1]]
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _probes(
    text_offsets: np.ndarray, min_words: int, min_repeats: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the harmonic grid's positions and periods, one batch per power-of-two period range."""
    word_counts = np.diff(text_offsets) - 1
    max_periods = word_counts // min_repeats
    for min_period in (
        1 << power for power in range(int(max_periods.max()).bit_length())
    ):
        text_idx, period = ragged_range(
            np.clip(max_periods - min_period + 1, 0, min_period)
        )
        period += min_period
        stride = np.maximum(min_words, min_repeats * period) - period
        period_idx, probe_idx = ragged_range((word_counts[text_idx] - period) // stride)
        yield (text_offsets[text_idx] + stride - 1)[period_idx] + probe_idx * stride[
            period_idx
        ], period[period_idx]
