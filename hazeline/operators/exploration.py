"""Air quality aggregations by AQI class, month, hour of day, season, wind and weekday.

All functions expect one row per location and hour, with measures under their short names.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions.aqi import AQI_CLASSES, aqi_class
from hazeline.functions.numeric import percent_of
from hazeline.functions.times import is_dry_season, is_weekend, season
from hazeline.functions.weather import compass_sector, speed_band
from hazeline.operators.readings import with_local_time
from hazeline.schemas import SIGNALS

CORRELATION_COLUMNS = (
    *SIGNALS,
    "temperature",
    "humidity",
    "pressure_msl",
    "rain",
    "wind_speed",
)
AQI_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# This accuracy limits a percentile's rank error to 0.02% of the rows.
_SKETCH_ACCURACY = 5000


def class_distribution(hourly: DataFrame) -> DataFrame:
    """Return the count and share of hours in each AQI class per location."""
    counts = (
        hourly.filter("us_aqi IS NOT NULL")
        .withColumn("aqi_class", aqi_class("us_aqi"))
        .groupBy("location_id")
        .agg(
            F.expr("count(*) AS total"),
            *(
                F.expr(f"count_if(aqi_class = '{name}') AS {name}")
                for name in AQI_CLASSES
            ),
        )
    )
    by_class = counts.unpivot(
        ["location_id", "total"], list(AQI_CLASSES), "aqi_class", "hours"
    )
    return by_class.selectExpr(
        "location_id", "aqi_class", "hours", "hours / total AS share"
    )


def monthly_aqi_percentiles(hourly: DataFrame) -> DataFrame:
    """Compute approximate `AQI_PERCENTILES` per UTC month across all locations."""
    percentiles = F.percentile_approx(
        "us_aqi", list(AQI_PERCENTILES.values()), _SKETCH_ACCURACY
    )
    return (
        hourly.filter("us_aqi IS NOT NULL")
        .groupBy(F.year("datetime").alias("year"), F.month("datetime").alias("month"))
        .agg(
            F.count("*").alias("hours"),
            *(
                percentiles[index].alias(name)
                for index, name in enumerate(AQI_PERCENTILES)
            ),
        )
    )


def monthly_pm25_trend(hourly: DataFrame) -> DataFrame:
    """Compute mean PM2.5 per location and UTC month, plus the mean over all hours of that year."""
    year_window = Window.partitionBy("location_id", "year")
    return (
        hourly.filter("pm25 IS NOT NULL")
        .withColumns({"year": F.year("datetime"), "month": F.month("datetime")})
        .groupBy("location_id", "year", "month")
        .agg(F.count("*").alias("hours"), F.sum("pm25").alias("total"))
        .withColumn("mean_pm25", F.expr("total / hours"))
        .withColumn(
            "year_mean_pm25",
            F.sum("total").over(year_window) / F.sum("hours").over(year_window),
        )
        .drop("total")
    )


def diurnal_profile(hourly: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute mean PM2.5 per location and local hour of day."""
    return (
        with_local_time(hourly.filter("pm25 IS NOT NULL"), locations)
        .groupBy("location_id", F.hour("datetime_local").alias("local_hour"))
        .agg(F.count("*").alias("hours"), F.avg("pm25").alias("mean_pm25"))
    )


def seasonal_comparison(hourly: DataFrame) -> DataFrame:
    """Compute mean AQI and PM2.5 for the four seasons and for the dry and wet half-years."""
    schemes = {
        "season": season("datetime"),
        "dry_wet": F.when(is_dry_season("datetime"), "dry").otherwise("wet"),
    }
    return (
        hourly.withColumns(schemes)
        .unpivot(["location_id", "us_aqi", "pm25"], list(schemes), "scheme", "period")
        .groupBy("location_id", "scheme", "period")
        .agg(
            F.count("*").alias("hours"),
            F.avg("us_aqi").alias("mean_us_aqi"),
            F.avg("pm25").alias("mean_pm25"),
        )
    )


def wind_effect(hourly: DataFrame) -> DataFrame:
    """Compute mean AQI by wind speed band and the compass sector the wind blows from."""
    return (
        hourly.dropna(subset=["us_aqi", "wind_direction", "wind_speed"])
        .groupBy(
            "location_id",
            compass_sector("wind_direction").alias("sector"),
            speed_band("wind_speed").alias("speed_band"),
        )
        .agg(F.count("*").alias("hours"), F.avg("us_aqi").alias("mean_us_aqi"))
    )


def weekend_effect(hourly: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute mean AQI on weekdays and weekends in local time, and the percentage change."""
    return (
        with_local_time(hourly.filter("us_aqi IS NOT NULL"), locations)
        .withColumn("weekend", is_weekend("datetime_local"))
        .groupBy("location_id")
        .agg(
            F.expr("count_if(NOT weekend) AS weekday_hours"),
            F.expr("count_if(weekend) AS weekend_hours"),
            F.expr("avg(us_aqi) FILTER (WHERE NOT weekend) AS weekday_aqi"),
            F.expr("avg(us_aqi) FILTER (WHERE weekend) AS weekend_aqi"),
        )
        .withColumn(
            "change_pct", percent_of(F.expr("weekend_aqi - weekday_aqi"), "weekday_aqi")
        )
    )


def correlation_matrix(
    hourly: DataFrame, variables: Sequence[str] = CORRELATION_COLUMNS
) -> DataFrame:
    """Compute Pearson's r per location and pair of `variables`, using rows where both are non-null.

    The fixed list of column pairs is exploded and partially aggregated within one stage, so each
    task emits one row per pair for every location it reads. Repartitioning by location and year
    first prevents every task from emitting those rows when a location's data is scattered.
    """
    pairs = ", ".join(f"({a}, {b})" for a, b in combinations(range(len(variables)), 2))
    names = F.lit(list(variables))
    corr_expr = "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))"
    has_variance = "min(x) < max(x) AND min(y) < max(y)"
    return (
        hourly.select("location_id", F.year("datetime").alias("_year"), *variables)
        .repartition("location_id", "_year")
        .selectExpr("location_id", f"array({', '.join(variables)}) AS values")
        .selectExpr("*", f"inline(array({pairs})) AS (a, b)")
        .withColumn("x", F.expr("IF(values[b] IS NULL, NULL, values[a])"))
        .withColumn("y", F.expr("IF(values[a] IS NULL, NULL, values[b])"))
        .groupBy("location_id", "a", "b")
        .agg(
            F.count("x").alias("n"),
            F.expr(
                f"IF({has_variance}, greatest(least({corr_expr}, 1D), -1D), NULL) AS r"
            ),
        )
        .select(
            "location_id",
            F.get(names, "a").alias("var_a"),
            F.get(names, "b").alias("var_b"),
            "n",
            "r",
        )
    )
