"""Test the monthly dataset, which is built in its output partitions to avoid shuffling wide rows."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hazeline.operators.segments import Timeline, split_into_months
from hazeline.schemas import FEEDS, HOUR_KEY
from hazeline.sources.monthly_store import MonthlyStore
from tests.building import make_learnable_hours, make_hourly_series, to_spark
from tests.comparing import assert_same_rows

HOURS = 3000
# One hour of measures takes about 200 bytes, compared with about 400 for a dataset row.
NARROW_BYTES = 260 * HOURS


@pytest.fixture
def stores(spark, tmp_path):
    hourly_df = to_spark(spark, make_learnable_hours(1, HOURS))
    stores = [MonthlyStore.of_feed(spark, str(tmp_path), feed) for feed in FEEDS]
    for feed, store in zip(FEEDS, stores):
        measures = (
            f"{short_name} AS {name}" for name, short_name in feed.short_names.items()
        )
        store.replace_all(hourly_df.selectExpr(*HOUR_KEY, *measures))
    return stores


@pytest.mark.parametrize(("before", "after"), [(168, 24), (1, 1)])
def test_monthly_windows_match_full_series_windows_with_gaps(spark, before, after):
    fractions = enumerate([1, 0.3, 0.03, 0.001])
    samples = (
        make_hourly_series(n, x=range(9000)).sample(frac=fraction, random_state=n)
        for n, fraction in fractions
    )
    df = to_spark(spark, pd.concat(samples))

    def build_window_exprs(timeline):
        return (
            "*",
            f"{timeline.lag('x', before)} AS back",
            f"{timeline.lead('x', after)} AS ahead",
        )

    months = split_into_months(
        df, F.expr("location_id % 2"), before=before, after=after
    )
    expected = df.selectExpr(*build_window_exprs(Timeline(["location_id"])))
    actual = months.trim(months.rows.selectExpr(*build_window_exprs(months.timeline)))
    assert_same_rows(actual.select(expected.columns).toArrow(), expected.toArrow())
