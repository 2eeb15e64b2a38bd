"""Test forecasts resumed from stored state against a full replay of each history."""

import numpy as np
import pandas as pd
import pytest

from hazeline.models.series.families import arima, varma
from hazeline.operators.as_of import join_as_of
from hazeline.schemas import AIR
from hazeline.workspace import materialize
from tests.building import make_hourly_series, to_spark
from tests.odd_tables import HOUR, START

STEPS = [1, 6]
FAMILIES = {1: arima(), 2: varma()}


def make_hourly_readings(num_hours: int) -> pd.DataFrame:
    random_walks = 150 + np.random.default_rng(0).normal(
        0, 1, (len(AIR.measures), num_hours)
    ).cumsum(axis=1)
    hourly_pdf = make_hourly_series(1, **dict(zip(AIR.measures, random_walks)))
    return hourly_pdf.assign(fetched_at=hourly_pdf.datetime)


def make_forecast_requests(spark, hour_offsets):
    timestamps = pd.Series(
        [START + offset * HOUR for offset in hour_offsets], dtype="datetime64[us]"
    )
    requests_pdf = pd.DataFrame(
        {"forecast_id": range(len(timestamps)), "requested_at": timestamps}
    )
    return to_spark(spark, requests_pdf.assign(location_id=1, history_days=np.int32(8)))


@pytest.fixture(scope="module")
def models(spark):
    """Return ARIMA and VARMA models. The ARIMA errors never decay, so resuming needs exact state."""
    varma_matrices = [
        (weight * np.eye(7) + 0.01).ravel().tolist() for weight in (0.6, 0.2, 0.7)
    ]
    rows = [
        (1, 1, 1, [0.0], [1.0], [0.01], [[0.3], [0.1]], [[0.0], [-1.0]], STEPS, 3),
        (
            1,
            2,
            0,
            [150.0] * 7,
            [9.0] * 7,
            [0.1] * 7,
            varma_matrices[:2],
            varma_matrices[2:],
            STEPS,
            1,
        ),
    ]
    schema = """location_id long, model_id long, d int, signal_mean array<double>,
        signal_scale array<double>, intercept array<double>, ar array<array<double>>,
        ma array<array<double>>, horizons array<int>, first_origin int"""
    return materialize(spark.createDataFrame(rows, schema).coalesce(1))


def test_as_of_join_matches_latest_version_from_each_table(spark):
    left_df = spark.sql("VALUES (1, 0), (1, 5), (1, 5), (1, 9), (2, 9) AS t(key, time)")
    tied_time_df = spark.sql(
        "VALUES (1, 5, 'a'), (1, 5, 'b'), (1, 8, NULL) AS t(key, time, value)"
    )
    null_time_df = spark.sql(
        "VALUES (1, NULL, 'c'), (2, 10, 'd') AS t(key, time, value)"
    )
    joined_df = join_as_of(
        left_df, ["key"], "time", ranked=tied_time_df, lasting=null_time_df
    )
    assert joined_df.orderBy("key", "time").collect() == [
        (1, 0, None, ("c",)),
        *[(1, 5, ("b",), ("c",))] * 2,
        (1, 9, (None,), ("c",)),
        (2, 9, None, None),
    ]
