"""Test pooled estimators on sharded data against closed-form solutions and held-out rows."""

import json
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pytest

from hazeline.models.pooled import shards
from hazeline.models.pooled.scoring import score
from hazeline.models.pooled.shards import (
    AggregationPass,
    run_with_shared_passes,
    sharded,
)
from hazeline.models.records import records
from hazeline.queries.models import grid_search_refit
from tests.building import make_hourly_series, to_spark

FEATURE_NAMES = ["a", "b", "noise", "copy_of_a", "constant"]
TRAIN, REFIT = 5000, 6000


def make_training_data(seed: int, num_rows: int) -> tuple[np.ndarray, np.ndarray]:
    a, b, noise, error = np.random.default_rng(seed).normal(size=(4, num_rows))
    y = 100 + 20 * np.maximum(a, 0) * (1 + np.maximum(-b, 0)) + 5 * b + error
    return np.column_stack([1000 + 3 * a, b, noise, a, np.full(num_rows, 1010.1)]), y


X, Y = make_training_data(0, REFIT)


def fit_reference_ridge(x, y, penalty):
    mean = x.mean(axis=0)
    scale = np.where(x.std(axis=0) < 1e-6, 1, x.std(axis=0))
    z = (x - mean) / scale
    weights = np.linalg.solve(
        z.T @ z + penalty * np.eye(z.shape[1]), z.T @ (y - y.mean())
    )
    return lambda features: np.clip(
        y.mean() + (features - mean) / scale @ weights, 0, 500
    )


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


@pytest.fixture(scope="module")
def table(spark):
    is_train = np.arange(REFIT) < TRAIN
    labels = make_hourly_series(
        1,
        train=np.where(is_train, Y, None),
        validation=np.where(is_train, None, Y),
        refit=Y,
    )
    return to_spark(spark, labels.assign(features=list(X)))


def run(fit):
    return run_with_shared_passes([fit])[0]


def make_shards(table, targets, num_shards: int):
    """Split the table into `num_shards` shards, given the test session's 1000 rows per shard."""
    return sharded(table, targets, 1000 * num_shards, range(len(FEATURE_NAMES)))


@contextmanager
def standardized(spark, x, y):
    df = to_spark(spark, make_hourly_series(1, y=y).assign(features=list(x)))
    with sharded(df, ["y"], len(y), range(x.shape[1])) as row_set:
        yield run(row_set("y").standardized())


@pytest.fixture(scope="module")
def row_sets(table):
    targets = ["train", "validation", "refit"]
    with make_shards(table, targets, 3) as row_set:
        yield [row_set(target) for target in targets]


@pytest.fixture(scope="module")
def train(row_sets):
    return run(row_sets[0].standardized())


def test_feature_statistics_aggregate_across_many_shards(table):
    with make_shards(table, ["train"], 200) as row_set:
        rows = run(row_set("train").standardized())
    assert rows.tasks > 16 and rows.count == TRAIN
    np.testing.assert_allclose(rows.features.mean, X[:TRAIN].mean(axis=0))
    np.testing.assert_allclose(rows.features.scale, [*X[:TRAIN, :4].std(axis=0), 1])


def test_unpersisted_shards_are_recomputed_deterministically(table):
    def compute_checksum(rows):
        def shard_checksum(shard):
            return (
                int((shard.y.argsort() * np.arange(len(shard.y))).sum())
                * (shard.index + 1),
            )

        return (yield AggregationPass(rows, shard_checksum, whole_shards=True))

    with make_shards(table, ["train"], 20) as row_set:
        rows = row_set("train")
        cached_checksum = run(compute_checksum(rows))
        rows.shards.unpersist(blocking=True)
        assert run(compute_checksum(rows)) == cached_checksum


def test_empty_nested_arrays_are_read_without_accessing_offsets():
    # The JVM sends empty nested arrays with an empty offsets buffer; memory past it is arbitrary.
    empty_offsets = pa.py_buffer(np.array([7], np.int32)).slice(0, 0)
    values = pa.array([], pa.float64())
    inner = pa.Array.from_buffers(
        pa.list_(values.type), 0, [None, empty_offsets], children=[values]
    )
    table = pa.table({"support_vectors": pa.ListArray.from_arrays([0, 0], inner)})
    assert list(records(table)) == [{"support_vectors": []}]
