"""Test that compressing rows and shuffling them into lane partitions is lossless."""

from datetime import datetime

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from hazeline.operators.lanes import LANE_COLUMN, LANE_ROWS_SETTING, Lanes
from hazeline.operators.packing import to_bit_matrix, compress, decode_block
from hazeline.operators.readings import earliest_readings
from hazeline.schemas import AIR
from tests.building import make_readings, make_hourly_series, to_spark
from tests.comparing import assert_same_rows

EDGE_CASE_DOUBLES = [
    None,
    -0.0,
    0.1 + 0.2,
    5e-324,
    1e308,
    -12.3,
    np.nan,
    np.inf,
    -np.inf,
]


@pytest.mark.parametrize("usual", [0, 500])
def test_block_round_trip_is_bit_exact(usual):
    values = [*EDGE_CASE_DOUBLES, *np.arange(usual) / 10]
    ids = [None, -(2**63), 2**63 - 1, *range(len(values) - 3)]
    batch = pa.record_batch({"x": values, "id": ids})
    actual = decode_block(compress(batch), batch.schema)
    assert actual.schema == batch.schema
    np.testing.assert_equal(to_bit_matrix(actual.columns), to_bit_matrix(batch.columns))


def test_partitioning_preserves_edge_case_rows_and_duplicates(spark):
    edge_cases = [
        (None, None, None, None),
        (-1, datetime(1969, 12, 31, 23, 59, 59, 7), 0.5, "a"),
    ]
    df = spark.createDataFrame(
        edge_cases, "location_id int, datetime timestamp_ntz, x double, s string"
    )
    for input_df in (df.union(df), df.drop("x"), df.limit(0)):
        assert_same_rows(
            Lanes.of(input_df).deal(input_df).drop(LANE_COLUMN).toArrow(),
            input_df.toArrow(),
        )


def test_partitioning_splits_skewed_locations_and_months(spark, setting):
    setting(LANE_ROWS_SETTING, 2000)
    lengths = enumerate([20_000, *[50] * 400])
    df = to_spark(
        spark, pd.concat(make_hourly_series(n, x=range(count)) for n, count in lengths)
    )
    partitioned_pdf = Lanes.of(df).deal(df).toArrow().to_pandas()
    assert (
        len(partitioned_pdf) == 40_000
        and partitioned_pdf[LANE_COLUMN].value_counts().max() < 4000
    )
    months = partitioned_pdf.groupby(
        ["location_id", partitioned_pdf.datetime.dt.to_period("M")]
    )
    assert months[LANE_COLUMN].nunique().max() == 1


def test_partitioning_preserves_earliest_readings_and_deduplicates_before_shuffle(
    spark,
):
    edge_cases = [
        (2, 0, 2, 5.0),
        (2, 0, 1, None),
        (2, 1, 1, float("inf")),
        *[(2, 2, 3, 1.0)] * 2,
    ]
    readings_df = make_readings(
        spark, AIR, *edge_cases, *((1, 0, 999 - n, n / 2) for n in range(900))
    )
    lanes = Lanes.of(readings_df)
    actual = earliest_readings(readings_df, AIR, whole=True, lanes=lanes).drop(
        LANE_COLUMN
    )
    assert_same_rows(
        actual.toArrow(), earliest_readings(readings_df, AIR).toArrow(), tolerance=0
    )
    assert lanes.deal(readings_df, earliest="fetched_at").count() == 5
