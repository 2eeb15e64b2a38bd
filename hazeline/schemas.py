"""Column names and schemas shared across jobs.

All timestamps are ``timestamp_ntz`` in UTC, unless the column name contains ``local``. Results do
not depend on the Spark session time zone.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

HOUR_KEY = ["location_id", "datetime"]
HORIZON_KEY = ["location_id", "horizon"]
MODEL_KEY = ["location_id", "horizon", "model_name"]

# Default forecast horizons, in hours.
HORIZONS = (1, 6, 24)


def double_columns_ddl(columns: Iterable[str]) -> str:
    """Return a DDL schema string that declares each column as a double."""
    return ", ".join(f"{name} double" for name in columns)


@dataclass(frozen=True)
class Feed:
    """An hourly feed, with a mapping from its measures to the short names used downstream."""

    name: str
    short_names: Mapping[str, str]

    @property
    def measures(self) -> tuple[str, ...]:
        return tuple(self.short_names)

    @property
    def readings_schema(self) -> str:
        """Schema of fetched readings, which may contain multiple rows for the same hour."""
        key_ddl = "location_id bigint, datetime timestamp_ntz, fetched_at timestamp_ntz"
        return f"{key_ddl}, {double_columns_ddl(self.measures)}"


# Each feed maps its source field names to dataset column names.
AIR = Feed(
    "air_quality",
    {
        "pm2_5": "pm25",
        "pm10": "pm10",
        "carbon_monoxide": "co",
        "nitrogen_dioxide": "no2",
        "sulphur_dioxide": "so2",
        "ozone": "o3",
        "us_aqi": "us_aqi",
        "european_aqi": "european_aqi",
    },
)
WEATHER = Feed(
    "weather",
    {
        "temperature_2m": "temperature",
        "relative_humidity_2m": "humidity",
        "dew_point_2m": "dew_point",
        "pressure_msl": "pressure_msl",
        "surface_pressure": "surface_pressure",
        "precipitation": "precipitation",
        "rain": "rain",
        "cloud_cover": "cloud_cover",
        "wind_speed_10m": "wind_speed",
        "wind_direction_10m": "wind_direction",
        "wind_gusts_10m": "wind_gusts",
    },
)
FEEDS = (AIR, WEATHER)

POLLUTANTS = ("pm25", "pm10", "no2", "o3", "co", "so2")
SIGNALS = ("us_aqi", *POLLUTANTS)
AIR_COLUMNS = (*POLLUTANTS, "us_aqi", "european_aqi")
WEATHER_COLUMNS = tuple(WEATHER.short_names.values())

REQUESTS_SCHEMA = (
    "request_id bigint, location_id bigint, requested_at timestamp_ntz, start_date date, "
    "end_date date, lookback_days int"
)
RESPONSES_SCHEMA = (
    "response_id bigint, request_id bigint, location_id bigint, feed string, coverage string, "
    "start_date date, end_date date, fetched_at timestamp_ntz, http_status int, body string"
)

METRICS = ("mae", "mse", "rmse", "r2", "class_accuracy", "class_macro_f1")
SCORES_SCHEMA = (
    f"location_id bigint, horizon int, model_name string, {double_columns_ddl(METRICS)}, "
    "train_rows bigint, validation_rows bigint, test_rows bigint, feature_count bigint, "
    "prediction_path string, notes string"
)


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""

    def __init__(self, input_name: str, missing: list[str]) -> None:
        super().__init__(f"{input_name} lacks required columns: {', '.join(missing)}")
        self.missing = missing


def require_columns(df: DataFrame, columns: Iterable[str], input_name: str) -> None:
    """Raise an error listing any `columns` missing from `df`. Does not trigger a Spark job."""
    present = set(df.columns)
    missing = [name for name in dict.fromkeys(columns) if name not in present]
    if missing:
        raise MissingColumnsError(input_name, missing)
