"""Feature engineering and train/validation/test split queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazeline.functions.times import local_time_text, time_features
from hazeline.operators import features, scaling, split
from hazeline.operators.readings import deduplicate_feed, with_local_time
from hazeline.plans.training import TrainingSettings, record_run, report_unsplittable
from hazeline.schemas import AIR, HORIZON_KEY, HORIZONS, HOUR_KEY, SIGNALS, WEATHER
from hazeline.sources.exchange import save_parquet
from hazeline.sources.run_store import RunStore
from hazeline.sources.tables import Tables
from hazeline.workspace import make_unique_path, materialize


def local_time_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build local time, cyclical and calendar features for each location and hour."""
    tables = Tables(spark, sf_dir)
    hourly = with_local_time(
        tables.readings(AIR).select(*HOUR_KEY).distinct(), tables["locations"]
    )
    text_cols = {"time_local": local_time_text("datetime", "timezone")}
    return hourly.withColumns(text_cols | time_features("datetime_local")).drop(
        "timezone"
    )


def signal_lag_bank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return AQI and the six pollutants with lag features ranging from 1 to 168 rows."""
    return features.build_lag_features(Tables(spark, sf_dir).hours(AIR))


def rolling_signal_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute rolling means and standard deviations of AQI, PM2.5 and PM10 over 3 to 168 rows."""
    return features.build_rolling_features(Tables(spark, sf_dir).hours(AIR))


def weather_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build raw and derived weather features, each with its short-term lags."""
    readings = Tables(spark, sf_dir).readings(WEATHER)
    return features.build_weather_features(
        deduplicate_feed(readings, WEATHER, whole=True)
    )


def future_weather_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a 24-row weather lookahead window per hour as input for weather-driven forecasts."""
    columns = ("temperature", "humidity", "wind_speed", "rain")
    return features.build_future_windows(
        Tables(spark, sf_dir).hours(WEATHER), columns, max(HORIZONS)
    )


def feature_frame(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the hourly training rows that have all 145 features and at least one AQI target."""
    tables = Tables(spark, sf_dir)
    hourly = tables.paired_hours(packed=True)
    feature_table = features.build_feature_table(
        hourly, tables["locations"], packed=True
    )
    return feature_table.dropna(
        "all", subset=[features.target_name(horizon) for horizon in HORIZONS]
    )


def chronological_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each training row to a split per horizon, and report series too short to split."""
    targets = features.usable_targets(Tables(spark, sf_dir).paired_hours())
    split_rows, sizes = split.chronological_split(targets)
    report_unsplittable(sizes, RunStore.fresh(spark))
    return split_rows.select(*HORIZON_KEY, "datetime", "row_id", "y_true", "split")


def run_metadata(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the training run metadata per location and horizon to JSON, and read it back."""
    sizes = split.split_sizes(
        features.usable_targets(Tables(spark, sf_dir).paired_hours())
    )
    return record_run(sizes, TrainingSettings(), RunStore.fresh(spark))


def recent_training_rows(
    spark: SparkSession, sf_dir: str, limit: int = 200
) -> DataFrame:
    """Return the rows used to fit a model capped at the latest `limit` rows per location."""
    targets = features.usable_targets(Tables(spark, sf_dir).paired_hours())
    training_rows = split.select_fitting_rows(
        split.chronological_split(targets).rows, limit
    )
    return training_rows.select(*HORIZON_KEY, "stage", "datetime", "recency", "y_true")


def standardize_signals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit scalers on the first 80% of each location's rows, save them, and return z-scores."""
    complete_rows = (
        Tables(spark, sf_dir).hours(AIR).select(*HOUR_KEY, *SIGNALS).dropna()
    )
    hourly = materialize(scaling.mark_fitting_rows(complete_rows))
    fitted_scalers = scaling.fit_scalers(
        hourly.filter("is_fit"), ["location_id"], SIGNALS
    )
    saved_scalers = save_parquet(fitted_scalers, make_unique_path(spark, "scalers"))
    return scaling.standardize(hourly, saved_scalers, ["location_id"], SIGNALS).select(
        *HOUR_KEY,
        "is_fit",
        *(f"{signal}_z" for signal in SIGNALS),
        scaling.restore("us_aqi", SIGNALS).alias("us_aqi_restored"),
    )
