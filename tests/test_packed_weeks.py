"""Test that packing hourly rows by week for the shuffle into segments is lossless."""

from datetime import datetime, timedelta

import pandas as pd

from hazeline.operators.features import build_feature_table
from hazeline.operators.packed_weeks import pack_weeks, unpack_weeks
from tests.building import make_learnable_hours, make_empty_locations, to_spark
from tests.comparing import assert_same_rows

SCHEMA = "location_id long, datetime timestamp_ntz, x double, note string"


def test_round_trip_preserves_edge_case_values_and_timestamps(spark):
    values = [
        None,
        -0.0,
        0.1 + 0.2,
        1e308,
        float("nan"),
        -209_000.1,
        209_000.1,
        *[12.5] * 9,
    ]
    # The last start time is just before a DST transition in the session time zone.
    starts = [
        datetime(1969, 12, 31, 20),
        datetime(2025, 1, 1, 0, 7, 1, 3),
        datetime(2025, 3, 9),
    ]
    rows = [
        (location, start + timedelta(hours=n), value, str(n))
        for location in (None, 1)
        for start in starts
        for n, value in enumerate(values)
    ]
    df = spark.createDataFrame([*rows, rows[0], (1, None, 1.0, None)], SCHEMA).coalesce(
        2
    )
    actual = unpack_weeks(pack_weeks(df))
    assert actual.dtypes == df.dtypes
    assert sorted(map(repr, actual.collect())) == sorted(map(repr, df.collect()))


def test_features_match_with_and_without_packing(spark):
    hourly_pdf = pd.concat(
        [make_learnable_hours(1, 900).round(1), make_learnable_hours(2, 200)]
    )
    hourly_pdf.loc[300, "pm10"] = None
    df = to_spark(spark, hourly_pdf.drop(range(600, 790)))
    actual, expected = (
        build_feature_table(df, make_empty_locations(spark), packed=packed).toArrow()
        for packed in (True, False)
    )
    assert len(actual) > 300
    assert_same_rows(actual, expected, tolerance=0)
