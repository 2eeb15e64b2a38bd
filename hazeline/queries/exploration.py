"""Exploratory analysis of air quality and the factors that affect it at each location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazeline.operators import exploration
from hazeline.schemas import AIR
from hazeline.sources.tables import Tables


def aqi_class_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the proportion of hours in each health class per location."""
    return exploration.class_distribution(Tables(spark, sf_dir).hours(AIR))


def approx_aqi_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the approximate median and upper percentiles of AQI per month across locations."""
    return exploration.monthly_aqi_percentiles(Tables(spark, sf_dir).hours(AIR))


def monthly_pm25_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute mean PM2.5 by location, year and month."""
    return exploration.monthly_pm25_trend(Tables(spark, sf_dir).hours(AIR))


def diurnal_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute mean PM2.5 by location and local hour of day."""
    tables = Tables(spark, sf_dir)
    return exploration.diurnal_profile(tables.hours(AIR), tables["locations"])


def seasonal_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each location's AQI and PM2.5 by season and by dry vs. wet half of the year."""
    return exploration.seasonal_comparison(Tables(spark, sf_dir).hours(AIR))


def wind_effect(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute mean AQI by location, wind direction and wind speed."""
    return exploration.wind_effect(Tables(spark, sf_dir).paired_hours(whole=False))


def weekend_effect(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare weekend and weekday AQI for each location."""
    tables = Tables(spark, sf_dir)
    return exploration.weekend_effect(tables.hours(AIR), tables["locations"])


def correlation_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute pairwise correlations of AQI, pollutants and main weather variables per location."""
    return exploration.correlation_matrix(Tables(spark, sf_dir).paired_hours())
