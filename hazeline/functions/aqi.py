"""The US Air Quality Index scale: health classes, valid range and forecast bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazeline.functions.numeric import as_column

# Inclusive upper bound of each US AQI health class.
CLASS_UPPER_BOUNDS = {
    "good": 50,
    "moderate": 100,
    "unhealthy_sensitive": 150,
    "unhealthy": 200,
    "very_unhealthy": 300,
    "hazardous": float("inf"),
}
AQI_CLASSES = tuple(CLASS_UPPER_BOUNDS)
AQI_MIN, AQI_MAX = 0.0, 500.0


def aqi_class(aqi: Column | str) -> Column:
    """Return the health class for an AQI value, or null if the value is null or NaN."""
    aqi = as_column(aqi)
    (first_class, first_upper_bound), *remaining_classes = CLASS_UPPER_BOUNDS.items()
    class_expr = F.when(aqi <= first_upper_bound, first_class)
    for name, upper_bound in remaining_classes:
        class_expr = class_expr.when(aqi <= upper_bound, name)
    return class_expr


def clip_aqi(prediction: Column | str) -> Column:
    """Clip a prediction to the valid AQI range. Null and NaN inputs return null."""
    prediction = as_column(prediction)
    return (
        F.when(prediction < AQI_MIN, AQI_MIN)
        .when(prediction <= AQI_MAX, prediction)
        .when(prediction <= float("inf"), AQI_MAX)
    )


def error_band(prediction: Column | str, rmse: Column | str) -> dict[str, Column]:
    """Return ``aqi_low`` and ``aqi_high``: prediction +/- one RMSE, clipped to the AQI range."""
    prediction = as_column(prediction)
    rmse = as_column(rmse)
    return {
        "aqi_low": F.greatest(prediction - rmse, F.lit(AQI_MIN)),
        "aqi_high": F.least(prediction + rmse, F.lit(AQI_MAX)),
    }
