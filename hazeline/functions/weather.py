"""Features derived from hourly weather measurements."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazeline.functions.numeric import as_column

COMPASS_SECTORS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")


def eastward_wind(speed: Column | str, direction: Column | str) -> Column:
    """Return the u component of wind blowing *from* `direction`, given in degrees."""
    return -as_column(speed) * F.sin(F.radians(direction))


def northward_wind(speed: Column | str, direction: Column | str) -> Column:
    """Return the v component of wind blowing *from* `direction`, given in degrees."""
    return -as_column(speed) * F.cos(F.radians(direction))


def is_raining(rain: Column | str) -> Column:
    """Return 1 if rainfall is positive, else 0. Null is treated as no rain."""
    return F.when(as_column(rain) > 0, 1).otherwise(0)


def compass_sector(direction: Column | str) -> Column:
    """Bucket a direction into a 45-degree compass sector. Boundary values round clockwise."""
    sector_idx = F.floor((F.pmod(direction, F.lit(360.0)) + 22.5) / 45) % len(
        COMPASS_SECTORS
    )
    return F.get(F.lit(list(COMPASS_SECTORS)), sector_idx.cast("int"))


def speed_band(speed: Column | str) -> Column:
    """Bucket wind speed: 0 below 2 m/s, 1 below 4, 2 below 6, and 3 for 6 or more."""
    speed = as_column(speed)
    return (
        F.when(speed < 2, 0).when(speed < 4, 1).when(speed < 6, 2).when(speed >= 6, 3)
    )
