"""Test query plan properties that affect performance on a large cluster."""

import pytest

from hazeline.queries import exploration, features, ingest, serving


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_all_feature_windows_share_one_shuffle_and_sort(spark, small_tables):
    plan = get_executed_plan(features.feature_frame(spark, small_tables))
    assert plan.count("Exchange hashpartitioning") == plan.count("Sort [") == 1


def test_unused_measure_columns_are_pruned(spark, small_tables):
    plan = get_executed_plan(exploration.monthly_pm25_trend(spark, small_tables))
    assert "pm2_5" in plan and "ozone" not in plan


def test_request_time_range_is_pushed_down_to_scan(spark, small_tables, setting):
    setting("spark.sql.maxMetadataStringLength", 1000)
    assert "GreaterThanOrEqual(datetime" in get_executed_plan(
        serving.live_frame(spark, small_tables)
    )


def test_response_body_is_parsed_once(spark, small_tables):
    assert (
        get_executed_plan(ingest.air_payload_rows(spark, small_tables)).count(
            "parseJson"
        )
        == 1
    )
