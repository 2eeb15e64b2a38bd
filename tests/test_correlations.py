"""Test correlations on hourly data spread across many partitions."""

import numpy as np
import pandas as pd

from hazeline.operators.exploration import CORRELATION_COLUMNS, correlation_matrix
from hazeline.workspace import materialize
from tests.building import make_learnable_hours, to_spark
from tests.measuring import shuffled_rows


def test_pairwise_sums_are_not_shuffled_per_task(spark):
    hourly_pdf = pd.concat(
        make_learnable_hours(location, 100) for location in range(10)
    )
    repartitioned_df = materialize(
        to_spark(spark, hourly_pdf).repartition(20, "datetime")
    )
    with shuffled_rows(spark) as stage_rows:
        actual = correlation_matrix(repartitioned_df).toPandas()
    assert len(actual) == 10 * 66 and set(actual.n) == {100}
    assert sum(map(sum, stage_rows)) <= len(hourly_pdf) + len(actual)
    expected = (
        hourly_pdf.groupby("location_id")[list(CORRELATION_COLUMNS)].corr().stack()
    )
    actual = actual.set_index(["location_id", "var_a", "var_b"])
    np.testing.assert_allclose(actual.r, expected[list(actual.index)], atol=1e-12)
