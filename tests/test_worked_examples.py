"""Test summaries, diagnostics and advisories against hand-computed results on small inputs."""

from datetime import datetime

import pytest
from pytest import approx

from hazeline.operators import diagnostics, exploration, scores
from hazeline.operators.metrics import with_errors
from tests.building import make_hourly_series, to_spark


def values(spark, columns: str, *rows: str):
    return spark.sql(f"VALUES {', '.join(f'({row})' for row in rows)}").toDF(
        *columns.split()
    )


def collect_sorted_tuples(df, *sort_columns: str) -> list[tuple]:
    return [
        tuple(row) for row in df.drop("location_id").orderBy(*sort_columns).collect()
    ]


@pytest.fixture(scope="module")
def hours(spark):
    """Return readings for Friday 23:00, Saturday 00:00 and two Mondays 00:00 in Tokyo (UTC+9)."""
    return values(
        spark,
        "location_id datetime us_aqi pm25 wind_direction wind_speed",
        "1, TIMESTAMP_NTZ '2025-01-03 14:00', 50D, 10D, 337.5D, 1.9D",
        "1, TIMESTAMP_NTZ '2025-01-03 15:00', 90D, 20D, 22.4D, 0D",
        "1, TIMESTAMP_NTZ '2025-04-06 15:00', 100D, 60D, 22.5D, 6D",
        "1, TIMESTAMP_NTZ '2025-05-04 15:00', NULL, 30D, 90D, 2D",
    )


@pytest.fixture(scope="module")
def tokyo(spark):
    columns = "location_id name latitude longitude timezone"
    return values(spark, columns, "1, 'Tokyo', 35.7D, 139.7D, 'Asia/Tokyo'")


def test_class_distribution(hours):
    distribution = {
        name: stats
        for name, *stats in collect_sorted_tuples(
            exploration.class_distribution(hours), "hours"
        )
    }
    assert distribution.pop("good") == [1, 1 / 3] and distribution.pop("moderate") == [
        2,
        2 / 3,
    ]
    assert list(distribution.values()) == [[0, 0]] * 4


def test_yearly_mean_is_weighted_by_hour_count(hours):
    assert collect_sorted_tuples(exploration.monthly_pm25_trend(hours), "month") == [
        (2025, 1, 2, 15, 30),
        (2025, 4, 1, 60, 30),
        (2025, 5, 1, 30, 30),
    ]


def test_diurnal_profile_and_weekend_effect_use_local_time(hours, tokyo):
    profile = collect_sorted_tuples(
        exploration.diurnal_profile(hours, tokyo), "local_hour"
    )
    assert profile == [(0, 3, approx(110 / 3)), (23, 1, 10)]
    assert exploration.weekend_effect(hours, tokyo).collect() == [
        (1, 2, 1, 75, 90, approx(20))
    ]


def test_april_is_classified_as_spring_and_dry_season(hours):
    assert collect_sorted_tuples(
        exploration.seasonal_comparison(hours), "scheme", "period"
    ) == [
        ("dry_wet", "dry", 3, 80, 30),
        ("dry_wet", "wet", 1, None, 30),
        ("season", "spring", 2, 100, 45),
        ("season", "winter", 2, 70, 15),
    ]


def test_wind_sectors_wrap_around_north(hours):
    assert collect_sorted_tuples(exploration.wind_effect(hours), "sector") == [
        ("N", 0, 2, 70),
        ("NE", 3, 1, 100),
    ]


def test_correlation_uses_pairwise_complete_observations(hours):
    # Deviations are (-30, 10, 20) and (-20, -10, 30), so r = 1100 / sqrt(1400 * 1400).
    actual = collect_sorted_tuples(
        exploration.correlation_matrix(hours, ["us_aqi", "pm25"]), "n"
    )
    assert actual == [("us_aqi", "pm25", 3, approx(11 / 14))]


def predictions(spark, y_true, y_pred):
    predictions_pdf = make_hourly_series(1, y_true=y_true, y_pred=y_pred).assign(
        horizon=1, model_name="MLP"
    )
    return with_errors(to_spark(spark, predictions_pdf))


def test_whiskers_end_at_most_extreme_errors_within_iqr_fences(spark):
    errors = [0, 10, 11, 12, 13, 14, 15, 21, 22]
    predictions_df = predictions(spark, [100] * 9, [100 - error for error in errors])
    box_stats = diagnostics.error_box_stats(predictions_df).first()
    # With Q1 = 11 and Q3 = 15, the 1.5 * IQR fences are 5 and 21.
    assert (box_stats.q1, box_stats.median, box_stats.q3) == (11, 13, 15)
    assert (box_stats.whisker_low, box_stats.whisker_high, box_stats.outliers) == (
        10,
        21,
        2,
    )


def test_histogram_last_bin_is_closed_and_constant_errors_use_unit_range(spark):
    def compute_bins(*errors):
        predictions_df = predictions(
            spark, [100] * len(errors), [100 + error for error in errors]
        )
        return [
            row[3:]
            for row in collect_sorted_tuples(
                diagnostics.residual_histogram(predictions_df, bins=4), "bin"
            )
        ]

    assert compute_bins(-4, -2, -2, 4) == [
        (-4, -2, 1, -1),
        (-2, 0, 2, -1),
        (0, 2, 0, -1),
        (2, 4, 1, -1),
    ]
    assert compute_bins(3, 3) == [
        (2.5, 2.75, 0, 3),
        (2.75, 3, 0, 3),
        (3, 3.25, 2, 3),
        (3.25, 3.5, 0, 3),
    ]


def test_confusion_matrix_rates_are_normalized_by_true_class(spark):
    confusion_df = diagnostics.confusion_matrices(
        predictions(spark, [10, 20, 50, 600], [-5, 50, 51, 300])
    )
    assert confusion_df.count() == 36
    assert {row[3:] for row in confusion_df.filter("n > 0 OR rate != 0").collect()} == {
        ("good", "good", 2, 2 / 3),
        ("good", "moderate", 1, 1 / 3),
        ("hazardous", "very_unhealthy", 1, 1),
    }


def test_comparison_grid_is_complete_and_in_display_order(spark):
    scores_df = values(
        spark,
        "location_id horizon model_name mae rmse r2 class_macro_f1",
        "1, 1, 'MARS', 1D, 2D, 0.5D, 0.7D",
        "1, 6, 'Aardvark', 3D, 4D, 0.5D, 0.7D",
        "1, 6, 'VARMA', 5D, double('NaN'), 0.5D, 0.7D",
    )
    grid_df = scores.comparison_grid(scores_df)
    assert grid_df.count() == 3 * 2 * 4
    rmse_rows = (
        grid_df.filter("metric = 'rmse'").orderBy("display_rank", "horizon").collect()
    )
    assert [row.model_name for row in rmse_rows[::2]] == ["VARMA", "MARS", "Aardvark"]
    assert [row.value for row in rmse_rows] == [None, None, 2, None, None, 4]
