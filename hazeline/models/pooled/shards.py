"""Feature rows packed into cached matrices, with aggregation passes shared across model fits.

A fit is a generator that yields an `AggregationPass`, receives the aggregates, and finally returns
its result. `run_with_shared_passes` advances any number of fits together, with one scan of the
shards per step.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Generator, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import groupby
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.times import week_number
from hazeline.models.pooled.bundles import (
    bundled,
    compress,
    expand,
    is_bundled,
    regrouped,
)
from hazeline.schemas import HOUR_KEY
from hazeline.workspace import run_concurrently, get_shuffle_partitions

SHARD_ROWS_SETTING = "spark.hazeline.shardRows"
# About 38 MB of features per shard, regardless of dataset size.
DEFAULT_SHARD_ROWS = 32_768
SLICE_ROWS = 2048
_TASKS_PER_SHUFFLE_PARTITION = 4
# Maximum number of partial aggregates merged at one node of the aggregation tree.
_FAN_IN = 16
# Columns with a standard deviation below this are treated as constant and not rescaled.
_MIN_SCALE = 1e-6
# Hashes that determine a row's shard and position within it, and that group rows by date.
_SHARD_HASH_EXPRS = (
    "zip_with(location_id, datetime, (place, hour) -> xxhash64(place, hour)) AS lot",
    "transform(datetime, hour -> xxhash64(date(hour))) AS day",
)
# Sharding by hour gives the most balanced shards, but only consecutive hours compress well. Above
# this shard count, size matters more, so rows are sharded by location and week.
_HOURLY_SHARDING_THRESHOLD = 16
# Weekly shards form shard groups (the `chain` column), each read by one task. The group count is a
# multiple of 12, which most core counts divide. A full group is about 150 MB in single precision.
_CHAINS_AT_A_TIME, _CHAIN_SHARDS = 12, 8

T = TypeVar("T")
Aggregates = Sequence[np.ndarray | float]
MergeFunction = Callable[[Aggregates, Aggregates], Aggregates]


def add(left: Aggregates, right: Aggregates) -> Aggregates:
    return [a + b for a, b in zip(left, right, strict=True)]


class Shard(NamedTuple):
    """A random subset of the rows, in random order. `day` is a hash of each row's date."""

    x: np.ndarray
    y: np.ndarray
    day: np.ndarray
    index: int


class Scaler(NamedTuple):
    """Mean and population standard deviation of each column."""

    mean: np.ndarray
    deviation: np.ndarray

    @property
    def scale(self) -> np.ndarray:
        return np.where(self.deviation < _MIN_SCALE, 1.0, self.deviation)


class AggregationPass(NamedTuple):
    """A request to apply `kernel` to each batch of `rows` and reduce the results with `merge`.

    Batches are slices that fit in the CPU cache, unless `whole_shards` is set. With
    `whole_chains`, a batch holds an entire shard group, with features in single precision.
    """

    rows: ShardedDataset
    kernel: Callable[[Shard], Aggregates]
    whole_shards: bool = False
    merge: MergeFunction = add
    whole_chains: bool = False


PassGenerator = Generator[AggregationPass, Aggregates, T]


@dataclass(frozen=True)
class ShardedDataset:
    """The packed rows with a non-missing `target` value. `shards` is None inside a task.

    After `standardized`, kernels receive z-scores, and `count`, `features` and `labels` are set.
    """

    target: str
    shards: DataFrame | None = None
    tasks: int = 1
    count: int | None = None
    features: Scaler | None = None
    labels: Scaler | None = None

    def standardized(self) -> PassGenerator[ShardedDataset]:
        """Return a copy of the dataset with scalers fitted to its rows."""

        def compute_moments(shard: Shard) -> Aggregates:
            matrix = np.column_stack([shard.x, shard.y])
            return len(matrix), matrix.mean(axis=0), matrix.var(axis=0)

        def merge_moments(left: Aggregates, right: Aggregates) -> Aggregates:
            (n, mean, variance), (other_n, other_mean, other_variance) = left, right
            weight = other_n / (n + other_n)
            delta = other_mean - mean
            within = variance + weight * (other_variance - variance)
            return (
                n + other_n,
                mean + weight * delta,
                within + weight * (1 - weight) * delta**2,
            )

        count, mean, variance = yield AggregationPass(
            self, compute_moments, merge=merge_moments
        )
        stddev = np.sqrt(variance)
        features = Scaler(mean[:-1], stddev[:-1])
        labels = Scaler(mean[-1], stddev[-1])
        return replace(self, count=count, features=features, labels=labels)


def get_shard_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(SHARD_ROWS_SETTING, str(DEFAULT_SHARD_ROWS)))


def task_count(spark: SparkSession, num_items: int) -> int:
    """Return a task count of one per expensive work item, capped at a few per shuffle partition."""
    return min(num_items, _TASKS_PER_SHUFFLE_PARTITION * get_shuffle_partitions(spark))


def _shard_group_count(shards: int) -> int:
    """Derive the group count from the shard count alone, so fits do not depend on the cluster."""
    if shards <= _HOURLY_SHARDING_THRESHOLD:
        return shards
    return _CHAINS_AT_A_TIME * math.ceil(shards / (_CHAINS_AT_A_TIME * _CHAIN_SHARDS))


def _scan_task_count(spark: SparkSession, tasks: int) -> int:
    """Return the task count for a pass, capping large scans at a multiple of the core count.

    Every task of every pass emits model-sized aggregates, which require a shuffle above `_FAN_IN`
    tasks. To limit that cost, each core merges the aggregates of all the shards it reads.
    """
    cores = spark.sparkContext.defaultParallelism
    return tasks if tasks <= _FAN_IN else min(tasks, cores * max(_FAN_IN // cores, 1))


def with_shard_hashes(
    bundles: DataFrame, targets: Sequence[str], *kept: str
) -> DataFrame:
    """Select the `kept` columns plus the features, targets and hashes that `packed` requires."""
    return bundles.selectExpr(*kept, "features", *targets, *_SHARD_HASH_EXPRS)


def packed(
    groups: GroupedData,
    targets: Sequence[str],
    get_feature_indices: Callable[[int], Sequence[int]],
) -> DataFrame:
    """Pack each group of bundles from `with_shard_hashes` into a single row of matrices.

    ``key`` holds the last grouping key. Rows are sorted by their ``lot`` hash, except that feature
    vectors are compressed in input order, with ``places`` holding their sort indices.
    """
    names = ["features", "places", "day", *targets]

    def pack_group(key: tuple, group: pa.Table) -> pa.Table:
        def flatten(name: str) -> np.ndarray:
            return group[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)

        indices = list(get_feature_indices(key[-1].as_py()))
        order = np.argsort(flatten("lot"), stable=True)
        columns = np.hstack([expand(cell).T[indices] for cell in group["features"]])
        cells = [compress(columns.T), order.astype(np.int32).tobytes()]
        cells += [flatten(name)[order].tobytes() for name in names[2:]]
        return pa.table(
            {"key": pa.array(key[-1:]), **{n: [cell] for n, cell in zip(names, cells)}}
        )

    return groups.applyInArrow(
        pack_group, ", ".join(["key int", *(f"{n} binary" for n in names)])
    )


@contextmanager
def sharded(
    rows: DataFrame, targets: Sequence[str], row_count: int, features: Sequence[int]
) -> Iterator[Callable[[str], ShardedDataset]]:
    """Cache the selected `features` as shards and yield a per-target `ShardedDataset` factory.

    `rows` may be plain or bundled, and `row_count` may be approximate. More rows produce more
    shards, never larger ones. Hashes of location and time determine a row's shard and position,
    so fits are reproducible on any cluster and shards are recomputed identically after executor
    loss.
    """
    num_shards = max(math.ceil(row_count / get_shard_rows(rows.sparkSession)), 1)
    num_groups = _shard_group_count(num_shards)
    tasks = task_count(rows.sparkSession, num_groups)
    group_id = F.col("shard") % num_groups

    def assign_shard(location: Column, hour: Column) -> Column:
        time_bucket = (
            hour if num_shards <= _HOURLY_SHARDING_THRESHOLD else week_number(hour)
        )
        return F.pmod(F.xxhash64(location, time_bucket), F.lit(num_shards)).cast("int")

    if not is_bundled(rows):
        rows = bundled(
            rows.selectExpr(*HOUR_KEY, *targets, "features", "0 AS pool"), "pool"
        )
    hashed = with_shard_hashes(
        rows.withColumn("shard", F.zip_with(*HOUR_KEY, assign_shard)), targets, "shard"
    )
    assigned = regrouped(hashed, "shard", targets).withColumn("chain", group_id)
    grouped = assigned.repartitionById(tasks, "chain").groupBy("chain", "shard")
    shards = packed(grouped, targets, lambda _: features).withColumnRenamed(
        "key", "shard"
    )
    shards = shards.withColumn("chain", group_id).persist()
    try:
        shards.count()
        yield partial(ShardedDataset, shards=shards, tasks=tasks)
    finally:
        shards.unpersist()


def run_on_single_shard(fit: PassGenerator[T], shard: pa.RecordBatch) -> T:
    """Run a fit to completion inside the task that holds all its rows."""
    group = _ShardGroup(_iter_shard_records([shard]))
    try:
        step = next(fit)
        while True:
            step = fit.send(
                reduce(step.merge, (aggs for _, aggs in group.run({0: step})))
            )
    except StopIteration as stop:
        return stop.value


def run_with_shared_passes(fits: Iterable[PassGenerator[T]]) -> list[T]:
    """Run fits on the same shards to completion and return their results in order.

    If a pass has fewer than two tasks per core, the fits run in several concurrent groups. One
    group can then work while another waits for a straggler task or computes its next step. This
    does not affect the results.
    """
    fits, results = list(fits), {}

    def advance(idx: int, aggs: Aggregates | None) -> AggregationPass | None:
        try:
            return fits[idx].send(aggs)
        except StopIteration as stop:
            results[idx] = stop.value

    def run_fits(pending: dict[int, AggregationPass]) -> None:
        while pending:
            aggs = _scan(pending)
            pending = {
                idx: step for idx in pending if (step := advance(idx, aggs[idx]))
            }

    if first_passes := [
        (idx, step) for idx in range(len(fits)) if (step := advance(idx, None))
    ]:
        dataset = first_passes[0][1].rows
        spark = dataset.shards.sparkSession
        cores = spark.sparkContext.defaultParallelism
        tasks = _scan_task_count(spark, dataset.tasks)
        num_groups = min(math.ceil(2 * cores / tasks), len(first_passes))
        run_concurrently(
            spark,
            (
                partial(run_fits, dict(first_passes[n::num_groups]))
                for n in range(num_groups)
            ),
        )
    return [results[idx] for idx in range(len(fits))]


def _scan(passes: Mapping[int, AggregationPass]) -> dict[int, Aggregates]:
    """Run all `passes` in one Spark job, using tree aggregation with a fan-in of `_FAN_IN`."""
    datasets = [step.rows for step in passes.values()]
    passes = {
        idx: p._replace(rows=replace(p.rows, shards=None)) for idx, p in passes.items()
    }

    def merge_results(
        results: Iterable[tuple[int, Aggregates]],
    ) -> dict[int, Aggregates]:
        totals = {}
        for idx, aggs in results:
            totals[idx] = (
                passes[idx].merge(totals[idx], aggs) if idx in totals else aggs
            )
        return totals

    def deserialize(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, Aggregates]]:
        cells = (cell for batch in batches for cell in batch["sums"])
        return (item for cell in cells for item in pickle.loads(cell.as_py()).items())

    def aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(_iter_shard_records(batches), key=lambda shard: shard["chain"])
        results = (
            result for _, group in groups for result in _ShardGroup(group).run(passes)
        )
        yield pa.record_batch({"sums": [pickle.dumps(merge_results(results))]})

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"sums": [pickle.dumps(merge_results(deserialize(batches)))]}
        )

    columns = [
        "chain",
        "shard",
        "features",
        "places",
        "day",
        *{ds.target for ds in datasets},
    ]
    shards = datasets[0].shards
    tasks = _scan_task_count(shards.sparkSession, datasets[0].tasks)
    results = (
        shards.selectExpr(*columns).coalesce(tasks).mapInArrow(aggregate, "sums binary")
    )
    while tasks > _FAN_IN:
        tasks = math.ceil(tasks / _FAN_IN)
        with_task_id = results.withColumn("task", F.spark_partition_id())
        results = with_task_id.repartitionById(tasks, "task").mapInArrow(
            combine, "sums binary"
        )
    return merge_results(deserialize(results.toArrow().to_batches()))


def _iter_shard_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each shard as a dictionary of Arrow scalars keyed by column name."""
    for batch in batches:
        for cells in zip(*batch.columns):
            yield dict(zip(batch.column_names, cells))


class _ShardGroup:
    """Shards that are read together. Only the last one read keeps its ``features`` decompressed."""

    def __init__(self, shards: Iterable[dict]) -> None:
        self._shards, self._last = list(shards), None

    def __iter__(self) -> Iterator[dict]:
        for shard in self._shards:
            if self._last is None or self._last["shard"] is not shard["shard"]:
                self._last = shard | {
                    "features": np.ascontiguousarray(expand(shard["features"]))
                }
            yield self._last

    def run(
        self, passes: Mapping[int, AggregationPass]
    ) -> Iterator[tuple[int, Aggregates]]:
        """Yield the pass index and kernel result for each batch of each pass.

        Passes with `whole_chains` buffer the entire group, one pass at a time. The first of them
        shares its scan with the per-shard passes.
        """
        shard_passes = {
            idx: step for idx, step in passes.items() if not step.whole_chains
        }
        for group_pass_idx in [idx for idx in passes if idx not in shard_passes] or [
            None
        ]:
            buffered = []
            for shard in self:
                for idx, step in shard_passes.items():
                    yield from (
                        (idx, step.kernel(batch))
                        for batch in _iter_shard_slices(shard, step)
                    )
                if group_pass_idx is not None:
                    batches = _iter_shard_slices(shard, passes[group_pass_idx])
                    buffered += [
                        batch._replace(x=batch.x.astype(np.float32))
                        for batch in batches
                    ]
            shard_passes = {}
            if buffered:
                buffered = _concat_shards(buffered)
                yield group_pass_idx, passes[group_pass_idx].kernel(buffered)


def _concat_shards(batches: Sequence[Shard]) -> Shard:
    *columns, indices = zip(*batches)
    return Shard(*map(np.concatenate, columns), indices[0])


def _iter_shard_slices(shard: dict, step: AggregationPass) -> Iterator[Shard]:
    dataset = step.rows
    dtypes = {dataset.target: float, "day": np.int64, "places": np.int32}
    y, day, order = (
        np.frombuffer(shard[col].as_buffer(), dtype) for col, dtype in dtypes.items()
    )
    labeled = np.flatnonzero(~np.isnan(y))
    size = len(y) if step.whole_shards else SLICE_ROWS
    for start in range(0, len(labeled), size):
        indices = labeled[start : start + size]
        x = shard["features"].take(order[indices], axis=0)
        if dataset.features is not None:
            x -= dataset.features.mean
            x *= 1 / dataset.features.scale
        yield Shard(x, y[indices], day[indices], shard["shard"].as_py())
