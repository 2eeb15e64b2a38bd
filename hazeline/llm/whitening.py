"""PCA whitening: project embeddings onto their principal axes and scale to unit variance.

Each partition aggregates its vectors into a `Spectrum`, and the spectra are merged by tree
aggregation. A second pass projects all vectors onto the leading axes and diagonalises their
covariance in that subspace. This Rayleigh-Ritz step removes the rounding error accumulated by the
incremental updates.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.llm.spectrum import Spectrum

# Approximate number of values a task buffers at a time.
_BLOCK_VALUES = 1 << 22
# Maximum number of summaries merged by one task.
_FAN_IN = 8
# Extra axes, beyond those requested, included in the refinement subspace.
_EXTRA_COMPONENTS = 8
# Explained variance ratios below this threshold are treated as rounding error.
_MIN_VARIANCE_RATIO = 1e-13

Summary = tuple


@dataclass(frozen=True)
class Whitening:
    """A whitening model fitted on `count` vectors: their `mean`, principal `axes` and `variances`.

    `axes` has one unit-norm column per component. `variances` are population variances (divided by
    `count`), in descending order.
    """

    count: int
    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.mean) @ (self.axes / self.variances**0.5)


def fit_whitening(
    df: DataFrame, components: int = 8, vector_col: str = "embedding"
) -> Whitening:
    """Fit a whitening model with the leading `components` of all valid vectors, including duplicates.

    A vector is valid if it is non-null, has only finite entries, and has the most common length
    (ties go to the longest). Zero-variance axes cannot be whitened and are dropped, so empty input
    or identical vectors yield no components. Axes with equal variance get an arbitrary orthogonal
    basis. Signs are normalized so that each axis's largest-magnitude entry is positive.
    """
    if components < 1:
        raise ValueError(f"Whitening needs at least one component, not {components}")
    dim_counts_df = (
        df.filter(is_valid_vector(vector_col))
        .groupBy(F.size(vector_col).alias("size"))
        .count()
    )
    dim = dim_counts_df.select(F.max(F.struct("count", "size"))["size"]).first()[0]
    if not dim:
        return Whitening(0, np.empty(0), np.empty((0, 0)), np.empty(0), 0.0)
    vectors_df = df.filter(is_valid_vector(vector_col, dim)).select(vector_col)

    def decompose(blocks: Iterable[np.ndarray]) -> Summary:
        return tuple(reduce(Spectrum.with_rows, blocks, Spectrum.empty(dim)))

    def merge(left: Summary, right: Summary) -> Summary:
        return tuple(Spectrum(*left).merged(Spectrum(*right)))

    return _refine_whitening(
        vectors_df, Spectrum(*_tree_aggregate(vectors_df, decompose, merge)), components
    )


def whiten(df: DataFrame, model: Whitening, vector_col: str = "embedding") -> DataFrame:
    """Add or replace `whitened` with one coordinate per component, or null for invalid vectors.

    Other columns and duplicate rows are preserved. Does not trigger a shuffle.
    """
    dim, n_components = model.axes.shape

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
        coordinates = model.apply(
            vectors.flatten().to_numpy().reshape(is_valid.sum(), dim)
        )
        offsets = np.append(0, np.cumsum(is_valid) * n_components)
        return pa.ListArray.from_arrays(
            offsets, coordinates.ravel(), mask=vectors.is_null()
        )

    return df.withColumn(
        "whitened", project(F.when(is_valid_vector(vector_col, dim), F.col(vector_col)))
    )


def identity_error(
    df: DataFrame, model: Whitening, vector_col: str = "embedding"
) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity.

    This measures rounding error on the training data and drift on new data. Returns 0 if there are
    no valid vectors.
    """
    vectors_df = df.filter(is_valid_vector(vector_col, len(model.mean))).select(
        vector_col
    )
    moments = _moments(vectors_df, model.mean, model.axes / model.variances**0.5)
    if moments is None:
        return 0.0
    return float(np.abs(moments[1] - np.eye(len(model.variances))).max(initial=0))


def is_valid_vector(vector_col: str, dim: int | None = None) -> Column:
    """Check that a vector has only finite entries and length `dim` (by default, any nonzero length)."""
    is_finite = F.forall(vector_col, lambda x: F.abs(x.cast("double")) < math.inf)
    has_valid_dim = F.size(vector_col) > 0 if dim is None else F.size(vector_col) == dim
    return F.coalesce(has_valid_dim & is_finite, F.lit(False))


def _refine_whitening(
    vectors_df: DataFrame, spectrum: Spectrum, components: int
) -> Whitening:
    basis = spectrum.vectors[:, -(components + _EXTRA_COMPONENTS) :]
    mean, covariance, total_variance = _moments(vectors_df, spectrum.mean, basis)
    variances, rotation = np.linalg.eigh(covariance)
    top_indices = np.flatnonzero(variances > _MIN_VARIANCE_RATIO * abs(total_variance))[
        ::-1
    ][:components]
    axes = basis @ rotation[:, top_indices]
    axes *= np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(top_indices))])
    return Whitening(spectrum.count, mean, axes, variances[top_indices], total_variance)


def _moments(
    vectors_df: DataFrame, centre: np.ndarray, basis: np.ndarray
) -> Summary | None:
    """Compute the mean, covariance along `basis` and total variance, or None for empty input."""

    def compute_sums(block: np.ndarray) -> Summary:
        centred = block - centre
        projected = centred @ basis
        return (
            len(block),
            centred.sum(axis=0),
            projected.T @ projected,
            np.vdot(centred, centred),
        )

    def add(left: Summary, right: Summary) -> Summary:
        return tuple(a + b for a, b in zip(left, right))

    totals = _tree_aggregate(
        vectors_df, lambda blocks: reduce(add, map(compute_sums, blocks), (0,) * 4), add
    )
    if totals is None:
        return None
    mean_offset, second_moment, mean_squared_norm = (
        total / totals[0] for total in totals[1:]
    )
    covariance = second_moment - np.outer(mean_offset @ basis, mean_offset @ basis)
    return (
        centre + mean_offset,
        covariance,
        float(mean_squared_norm - mean_offset @ mean_offset),
    )


def _tree_aggregate(
    vectors_df: DataFrame,
    summarize_blocks: Callable[[Iterable[np.ndarray]], Summary],
    merge: Callable[[Summary, Summary], Summary],
) -> Summary | None:
    """Tree-aggregate per-partition summaries. Each summary must start with its row count."""

    def serialize(summary: Summary | None) -> Iterator[pa.RecordBatch]:
        if summary and summary[0]:
            yield pa.record_batch({"summary": [pickle.dumps(summary)]})

    def merge_batches(batches: Iterable[pa.RecordBatch]) -> Summary | None:
        rows = sorted(
            (row["task"], row["summary"]) for b in batches for row in b.to_pylist()
        )
        return (
            reduce(merge, (pickle.loads(summary) for _, summary in rows))
            if rows
            else None
        )

    def summarize_partitions(df: DataFrame, summarize: Callable) -> DataFrame:
        summaries_df = df.mapInArrow(
            lambda batches: serialize(summarize(batches)), "summary binary"
        )
        return summaries_df.withColumn("task", F.spark_partition_id())

    n_partitions = vectors_df.rdd.getNumPartitions()
    summaries_df = summarize_partitions(
        vectors_df, lambda batches: summarize_blocks(_iter_blocks(batches))
    )
    while n_partitions > _FAN_IN:
        n_partitions = math.ceil(n_partitions / _FAN_IN)
        summaries_df = summarize_partitions(
            summaries_df.repartitionById(n_partitions, "task"), merge_batches
        )
    return merge_batches(summaries_df.toArrow().to_batches())


def _iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch[0].flatten().to_numpy().reshape(len(batch), -1))
        if sum(chunk.size for chunk in buffer) >= _BLOCK_VALUES:
            yield np.vstack(buffer, dtype=float)
            buffer = []
    if buffer:
        yield np.vstack(buffer, dtype=float)
