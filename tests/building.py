"""Builders for small test datasets."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from hazeline.schemas import AIR_COLUMNS, HOUR_KEY, WEATHER_COLUMNS, Feed
from tests.odd_tables import HOUR, START


def to_spark(spark: SparkSession, pdf: pd.DataFrame) -> DataFrame:
    """Convert from pandas to Spark, keeping timestamps timezone-naive and mapping NaN to null."""
    table = pa.Table.from_pandas(pdf, preserve_index=False)
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def to_sorted_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toPandas().sort_values(HOUR_KEY, ignore_index=True)


def make_hourly_series(location: int, **columns: Sequence[float]) -> pd.DataFrame:
    """Build a contiguous hourly time series for one location."""
    pdf = pd.DataFrame(columns, dtype=float)
    timestamps = pd.date_range(START, periods=len(pdf), freq="h", unit="us")
    return pdf.assign(location_id=location, datetime=timestamps)


def make_readings(
    spark: SparkSession, feed: Feed, *rows: tuple[int, int, int, float]
) -> DataFrame:
    """Build readings from (location ID, event hour, fetch hour, value for all measures) tuples."""
    readings = [
        (
            location_id,
            START + event_hour * HOUR,
            START + fetch_hour * HOUR,
            *[value] * len(feed.measures),
        )
        for location_id, event_hour, fetch_hour, value in rows
    ]
    return spark.createDataFrame(readings, feed.readings_schema).coalesce(2)


def make_learnable_hours(location: int, num_hours: int) -> pd.DataFrame:
    """Build hourly air and weather data where AQI depends on lag-1 wind speed and a daily cycle."""
    rng = np.random.default_rng(location)
    columns = {
        name: rng.normal(20, 3, num_hours) for name in (*AIR_COLUMNS, *WEATHER_COLUMNS)
    }
    daily_cycle = 30 * np.sin(np.arange(num_hours) * 2 * np.pi / 24)
    wind_effect = 3 * np.roll(columns["wind_speed"], 1)
    columns["us_aqi"] = 160 + daily_cycle - wind_effect + rng.normal(0, 1, num_hours)
    return make_hourly_series(location, **columns)


def make_empty_locations(spark: SparkSession) -> DataFrame:
    return spark.range(0).selectExpr("id AS location_id", "'UTC' AS timezone")
