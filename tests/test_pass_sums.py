"""Test that an aggregation pass's shuffle size depends on core count, not shard count."""

import numpy as np
import pytest

from hazeline.models.pooled.shards import (
    AggregationPass,
    run_with_shared_passes,
    sharded,
)
from tests.building import make_hourly_series, to_spark
from tests.measuring import shuffled_rows

ROWS = 4000


@pytest.mark.parametrize(("cores", "shuffled"), [(12, 0), (20, 20)])
def test_shard_sums_are_preaggregated_per_core(spark, monkeypatch, cores, shuffled):
    def compute_totals(dataset):
        return (
            yield AggregationPass(dataset, lambda shard: (len(shard.y), shard.x.sum()))
        )

    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
    values = np.arange(ROWS)
    pdf = make_hourly_series(1, y=values).assign(
        location_id=values, features=list(values[:, None] / 1)
    )
    with sharded(to_spark(spark, pdf), ["y"], 100_000, [0]) as get_dataset:
        assert get_dataset("y").tasks > cores
        with shuffled_rows(spark) as stage_rows:
            (sums,) = run_with_shared_passes([compute_totals(get_dataset("y"))])
    assert list(sums) == [ROWS, values.sum()]
    assert sum(map(sum, stage_rows)) == shuffled
