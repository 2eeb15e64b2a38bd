"""Test that fits on many shards run in concurrent groups instead of blocking on a single pass."""

from threading import Barrier

from hazeline.models.pooled import shards
from hazeline.models.pooled.shards import (
    AggregationPass,
    ShardedDataset,
    run_with_shared_passes,
)


def test_two_groups_run_concurrently_when_pass_is_one_task_wave(spark, monkeypatch):
    barrier = Barrier(2, timeout=10)

    def fake_scan(passes):
        barrier.wait()
        return {i: [i] for i in passes}

    def fit():
        return (
            yield AggregationPass(ShardedDataset("y", spark.range(0), tasks=48), len)
        )

    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 12)
    monkeypatch.setattr(shards, "_scan", fake_scan)
    assert run_with_shared_passes(fit() for _ in range(9)) == [[i] for i in range(9)]
