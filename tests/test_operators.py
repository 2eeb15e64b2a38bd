"""Test operators against brute-force implementations on time series spanning many segments."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hazeline.operators import diagnostics, exploration
from hazeline.operators.features import FeatureSpec, build_feature_table, usable_targets
from hazeline.operators.metrics import score_predictions, with_errors
from hazeline.operators.quantiles import exact_quantiles
from hazeline.operators.ranking import top_per_group
from hazeline.operators.rolling import rolling_name, with_rolling_stats
from hazeline.operators.segments import (
    SEGMENT_ROWS_SETTING,
    Timeline,
    split_into_segments,
)
from hazeline.operators.split import (
    SplitRatios,
    chronological_split,
    select_fitting_rows,
)
from hazeline.schemas import MissingColumnsError
from hazeline.workspace import BROADCAST_ROWS_SETTING
from tests.building import (
    to_sorted_pandas,
    make_learnable_hours,
    make_empty_locations,
    make_hourly_series,
    to_spark,
)

_ = np.nan


@pytest.mark.parametrize(
    ("segment_rows", "broadcast_rows"), [(7, 0), (100, 10_000), (10_000, 0)]
)
def test_segmented_windows_match_full_series_windows(
    spark, setting, segment_rows, broadcast_rows
):
    setting(SEGMENT_ROWS_SETTING, segment_rows)
    setting(BROADCAST_ROWS_SETTING, broadcast_rows)
    rng = np.random.default_rng(0)
    series = [make_hourly_series(n, x=rng.normal(size=n)) for n in (1, 100, 101, 600)]
    hourly_pdf = pd.concat(series, ignore_index=True)
    gap_hours = rng.choice([0, 5, 2000], len(hourly_pdf), p=[0.9, 0.07, 0.03])
    hourly_pdf["datetime"] += pd.to_timedelta(gap_hours.cumsum(), "h").as_unit("us")

    segments = split_into_segments(to_spark(spark, hourly_pdf), before=30, after=9)
    timeline = segments.timeline
    shift_exprs = (f"{timeline.lag('x', 30)} AS back", f"{timeline.lead('x', 9)} AS on")
    shifted_df = segments.rows.selectExpr("*", *shift_exprs)
    result = to_sorted_pandas(segments.trim(shifted_df))
    by_location = hourly_pdf.groupby("location_id").x

    np.testing.assert_array_equal(result.back, by_location.shift(30))
    np.testing.assert_array_equal(result["on"], by_location.shift(-9))
    np.testing.assert_array_equal(result.row_id, by_location.cumcount())
    np.testing.assert_array_equal(result.series_rows, by_location.transform("size"))


def test_long_series_is_split_into_bounded_segments(spark):
    segments = split_into_segments(
        to_spark(spark, make_hourly_series(1, x=np.zeros(5000))), before=168
    )
    max_segment_rows = (
        segments.rows.groupBy("segment").count().agg(F.max("count")).first()[0]
    )
    assert max_segment_rows <= segments.size + 3 * 168


def test_rolling_statistics_are_exact_for_large_and_constant_values(spark):
    values = np.r_[1e9 + np.random.default_rng(1).normal(size=40), _, np.full(30, 0.1)]
    lengths = (2, 5, 10, 20)
    df = to_spark(spark, make_hourly_series(1, x=values))
    result = to_sorted_pandas(
        with_rolling_stats(df, Timeline(["location_id"]), ["x"], lengths)
    )
    for length in lengths:
        padded = np.r_[[_] * (length - 1), values]
        windows = np.lib.stride_tricks.sliding_window_view(padded, length)
        rolling_std = result[rolling_name("x", "std", length)]
        np.testing.assert_allclose(
            result[rolling_name("x", "mean", length)], windows.mean(axis=1)
        )
        np.testing.assert_allclose(rolling_std, windows.std(axis=1, ddof=1), atol=1e-6)
        assert rolling_std.iloc[-1] == 0


@pytest.mark.parametrize(
    ("spec", "width"),
    [
        (FeatureSpec(), 145),
        (FeatureSpec(weather=()), 81),
        (FeatureSpec(weather=("is_raining",), time=False), 77),
    ],
)
def test_usable_targets_match_feature_table(spark, spec, width):
    hourly_pdf = make_learnable_hours(1, 420)
    for i, column in enumerate(
        ["so2", "rain", "pressure_msl", "wind_direction", "pm10"]
    ):
        hourly_pdf.loc[180 + 12 * i, column] = _
    hourly_df = to_spark(spark, hourly_pdf)
    table = to_sorted_pandas(
        build_feature_table(hourly_df, make_empty_locations(spark), spec, [6])
    ).dropna()
    assert set(table.features.map(len)) == {width} == {len(spec.names)}
    assert list(
        to_sorted_pandas(usable_targets(hourly_df, spec, [6])).dropna().row_id
    ) == list(table.row_id)


def test_features_report_missing_columns(spark):
    hourly_df = to_spark(
        spark,
        make_learnable_hours(1, 3).drop(columns=["no2", "rain"]).assign(humidity=_),
    )
    with pytest.raises(MissingColumnsError, match="no2, rain"):
        build_feature_table(hourly_df, make_empty_locations(spark))
    unavailable = set(FeatureSpec().weather) - set(
        FeatureSpec.available_in(hourly_df).weather
    )
    assert unavailable == {"rain", "is_raining", "humidity", "temp_humidity"}


def test_split_sizes_use_double_precision_arithmetic(spark):
    totals_df = spark.createDataFrame([(19_680,), (19_703,), (10,)], "n bigint")
    sizes = totals_df.withColumns(SplitRatios().sizes("n")).drop("n").collect()
    assert sizes == [(13_776, 1_967, 3_937), (13_792, 1_970, 3_941), (7, 0, 3)]


@pytest.mark.parametrize(
    "ratios", [(0.7, 0.1, 0.1), (0.9, 0.1, 0.0), (1.2, -0.4, 0.2), (_, 0.1, 0.2)]
)
def test_rejects_invalid_split_ratios(ratios):
    with pytest.raises(ValueError, match="ratios"):
        SplitRatios(*ratios)


def test_split_skips_short_series_and_zero_limit_keeps_all_rows(spark):
    hourly_pdf = pd.concat(
        [make_learnable_hours(1, 169 + 200), make_learnable_hours(2, 169 + 10)]
    )
    split = chronological_split(
        usable_targets(to_spark(spark, hourly_pdf), horizons=[1]), [1]
    )
    assert dict(split.sizes.select("location_id", "splittable").collect()) == {
        1: True,
        2: False,
    }
    stage_counts_df = select_fitting_rows(split.rows).groupBy("stage").count()
    assert dict(stage_counts_df.collect()) == {"search": 140, "refit": 160}


def test_scores_match_worked_example(spark):
    df = to_spark(
        spark,
        make_hourly_series(1, y_true=[40, 60, 120, 490], y_pred=[-10, 110, 130, 520]),
    )
    scores = score_predictions(with_errors(df), ["location_id"]).first().asDict()
    expected = {"mae": 27.5, "mse": 1075, "r2": 0.967832, "bias": 7.5}
    expected |= {"classes_seen": 4, "class_accuracy": 0.75, "class_macro_f1": 2 / 3}
    assert {name: scores[name] for name in expected} == pytest.approx(expected)


def test_exact_quantiles(spark):
    rng = np.random.default_rng(2)
    groups = [[5.0], [0, 1e12], rng.integers(0, 3, 500), rng.normal(0, 50, 999)]
    df = to_spark(
        spark,
        pd.concat(make_hourly_series(n, x=values) for n, values in enumerate(groups)),
    )
    probabilities = {"least": 0.0, "q1": 0.25, "middle": 0.5, "high": 0.99}
    for n, count, *actual in exact_quantiles(
        df, ["location_id"], "x", probabilities
    ).collect():
        assert count == len(groups[n])
        np.testing.assert_allclose(
            actual, np.quantile(groups[n], list(probabilities.values()))
        )


def test_salted_top_n_is_exact_for_large_n(spark):
    df = spark.range(5000).selectExpr("id", "int(id < 4000) AS key")
    top_pdf = top_per_group(df, ["key"], [F.desc("id")], 1500, "rank").toPandas()
    assert sorted(top_pdf.id) == list(range(2500, 5000))
    assert set(top_pdf.id + top_pdf["rank"]) == {4000, 5000}


def test_scatter_sample_is_uniform_and_independent_of_row_order(spark):
    series_pdf = make_hourly_series(
        1, y_true=np.arange(9000) + 20, y_pred=np.full(9000, 12)
    )
    combined_pdf = pd.concat([series_pdf, series_pdf[:7].assign(location_id=2)])
    predictions_df = to_spark(spark, combined_pdf.assign(horizon=1, model_name="M"))
    sample = to_sorted_pandas(diagnostics.scatter_sample(predictions_df))
    reordered = to_sorted_pandas(
        diagnostics.scatter_sample(predictions_df.repartition(5, "y_true"))
    )
    pd.testing.assert_frame_equal(sample, reordered)
    assert sample.location_id.value_counts().to_dict() == {1: 2500, 2: 7}
    downsampled = sample[sample.location_id == 1]
    assert 0.46 < (downsampled.y_true < 4520).mean() < 0.54
    assert set(downsampled.axis_low) == {7} and set(downsampled.axis_high) == {
        downsampled.y_true.max() + 5
    }


def test_approximate_quantiles_are_within_rank_error(spark):
    values = np.random.default_rng(3).lognormal(3, 1, 60_000)
    hourly_pdf = make_hourly_series(1, us_aqi=values, abs_error=values).assign(
        horizon=1, model_name="M"
    )
    df = to_spark(spark, hourly_pdf)
    df = df.withColumn("datetime", F.expr("TIMESTAMP_NTZ '2025-01-01'")).repartition(7)
    for estimates, probabilities in [
        (exploration.monthly_aqi_percentiles(df).first(), exploration.AQI_PERCENTILES),
        (diagnostics.approx_error_quartiles(df).first(), diagnostics.QUARTILES),
    ]:
        for name, probability in probabilities.items():
            assert estimates[name] in values
            assert (values <= estimates[name]).mean() == pytest.approx(
                probability, abs=0.001
            )
