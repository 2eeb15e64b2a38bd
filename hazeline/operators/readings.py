"""Deduplicate raw readings, including refetches and revisions, to one row per location and hour."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.numeric import finite_columns
from hazeline.functions.times import local_time, month_tag
from hazeline.operators.lanes import LANE_COLUMN, Lanes
from hazeline.operators.skew import join_lookup
from hazeline.schemas import (
    AIR,
    AIR_COLUMNS,
    HOUR_KEY,
    WEATHER,
    WEATHER_COLUMNS,
    Feed,
    require_columns,
)
from hazeline.workspace import materialize

# Fallback time zone for locations that do not specify one.
DEFAULT_ZONE = "Asia/Bangkok"


def earliest_readings(
    readings: DataFrame,
    feed: Feed,
    *extra_aggs: Column,
    whole: bool = False,
    lanes: Lanes | None = None,
) -> DataFrame:
    """Return the earliest-fetched row per location and hour, with NaN and infinities set to null.

    Rows with the same fetch time are duplicates, so aggregating per column still yields a
    consistent row. It also keeps this a hash aggregation, which deduplicates before the shuffle
    and allows column pruning. `extra_aggs` are additional aggregates over the same groups.

    The drawback is that each measure carries its own fetch timestamp. Jobs that use most measures
    should set `whole`, which gives the same result using a sort aggregation on rows just over half
    as wide. With `lanes`, rows are compressed for the shuffle, and the result is partitioned by
    lane and includes the lane column.
    """
    _require_readings(readings, feed)
    earliest_row = f"min_by(struct({', '.join(feed.measures)}), fetched_at)"
    earliest_values = [
        F.expr(
            f"{earliest_row}.{name}" if whole else f"min_by({name}, fetched_at)"
        ).alias(name)
        for name in feed.measures
    ]
    if lanes:
        readings = lanes.deal(readings, earliest=None if extra_aggs else "fetched_at")
    return (
        readings.withColumns(finite_columns(*feed.measures))
        .groupBy(*([LANE_COLUMN] if lanes else []), *HOUR_KEY)
        .agg(F.expr("min(fetched_at) AS fetched_at"), *earliest_values, *extra_aggs)
    )


def latest_readings(readings: DataFrame, feed: Feed) -> DataFrame:
    """Return the most recently fetched row per location and hour, as preferred for backfills."""
    latest_values = [
        F.expr(f"max_by({name}, fetched_at) AS {name}") for name in feed.measures
    ]
    return (
        readings.withColumns(finite_columns(*feed.measures))
        .groupBy(*HOUR_KEY)
        .agg(F.expr("max(fetched_at) AS fetched_at"), *latest_values)
    )


def earliest_readings_with_revisions(readings: DataFrame, feed: Feed) -> DataFrame:
    """Return `earliest_readings` with a ``fetches`` count and a ``revised`` flag for changed values."""
    fetches = readings.dropDuplicates([*HOUR_KEY, "fetched_at"])
    is_revised = " OR ".join(
        f"count({name}) > 0 AND (count({name}) < count(*) OR min({name}) < max({name}))"
        for name in feed.measures
    )
    return earliest_readings(
        fetches, feed, F.expr("count(*) AS fetches"), F.expr(f"{is_revised} AS revised")
    )


def filter_time_range(
    readings: DataFrame, start: Column, end: Column | None = None
) -> DataFrame:
    """Filter readings to the hours from `start` (inclusive) to `end` (exclusive).

    Spark cannot push TIMESTAMP_NTZ predicates down to Parquet, so the bounds are also applied to
    ``month_tag``, if present, to enable partition pruning on a monthly store.
    """
    conditions = [F.col("datetime") >= start, F.col("month_tag") >= month_tag(start)]
    if end is not None:
        conditions += [F.col("datetime") < end, F.col("month_tag") <= month_tag(end)]
    applicable_conditions = (
        conditions if "month_tag" in readings.columns else conditions[::2]
    )
    return reduce(DataFrame.where, applicable_conditions, readings)


def with_short_names(
    hourly_df: DataFrame, feed: Feed, key: Sequence[str] = HOUR_KEY
) -> DataFrame:
    """Select `key` and the feed's measures, aliased to the names used by datasets and models."""
    alias_exprs = [
        f"{name} AS {short_name}" for name, short_name in feed.short_names.items()
    ]
    return hourly_df.selectExpr(*key, *alias_exprs)


def deduplicate_feed(readings: DataFrame, feed: Feed, whole: bool = False) -> DataFrame:
    """Deduplicate with `earliest_readings` and rename the measures to their short names."""
    return with_short_names(earliest_readings(readings, feed, whole=whole), feed)


def shared_lanes(air: DataFrame, weather: DataFrame) -> Lanes:
    """Build lanes that co-partition both feeds, so rows for the same hour share a lane."""
    return Lanes.of(air.select("datetime").union(weather.select("datetime")))


def join_hourly_feeds(air: DataFrame, weather: DataFrame) -> DataFrame:
    """Inner join two deduplicated hourly feeds, dropping hours missing from either side.

    Both sides grow with the data, so neither is broadcast. The join needs no extra shuffle if the
    inputs come from `earliest_readings` or are already partitioned by their `shared_lanes`.
    """
    join_keys = (
        [LANE_COLUMN, *HOUR_KEY]
        if LANE_COLUMN in air.columns and LANE_COLUMN in weather.columns
        else HOUR_KEY
    )
    return (
        with_short_names(air, AIR, join_keys)
        .join(with_short_names(weather, WEATHER, join_keys).hint("merge"), join_keys)
        .selectExpr(*HOUR_KEY, *AIR_COLUMNS, *WEATHER_COLUMNS)
    )


def build_hourly_table(
    air_readings: DataFrame,
    weather_readings: DataFrame,
    whole: bool = False,
    packed: bool = False,
) -> DataFrame:
    """Join the earliest readings of both feeds into the hourly table that most jobs start from.

    `packed` trades CPU time for a much smaller shuffle and triggers an eager count of the readings.
    """
    _require_readings(air_readings, AIR)
    _require_readings(weather_readings, WEATHER)
    lanes = shared_lanes(air_readings, weather_readings) if packed else None
    air = earliest_readings(air_readings, AIR, whole=whole, lanes=lanes)
    return join_hourly_feeds(
        air, earliest_readings(weather_readings, WEATHER, whole=whole, lanes=lanes)
    )


def with_timezone(df: DataFrame, locations: DataFrame, spread_by: str) -> DataFrame:
    """Add each location's ``timezone``, using `DEFAULT_ZONE` for unknown locations or null zones."""
    timezones = locations.select("location_id", "timezone")
    joined_df = join_lookup(
        df, timezones, ["location_id"], spread_by, "left", timezones.count()
    )
    return joined_df.fillna({"timezone": DEFAULT_ZONE})


def with_default_zone(locations: DataFrame, df: DataFrame, timezone: str) -> DataFrame:
    """Extend `locations` so that locations in `df` default to `timezone`, not `DEFAULT_ZONE`."""
    if timezone == DEFAULT_ZONE:
        return locations
    location_ids = df.select("location_id").distinct()
    return materialize(
        locations.join(location_ids, "location_id", "full").fillna(
            {"timezone": timezone}
        )
    )


def with_local_time(
    df: DataFrame, locations: DataFrame, time_column: str = "datetime"
) -> DataFrame:
    """Add ``timezone`` and ``datetime_local``, the wall-clock time at the location."""
    zoned_df = with_timezone(df, locations, spread_by=time_column)
    return zoned_df.withColumn("datetime_local", local_time(time_column, "timezone"))


def _require_readings(readings: DataFrame, feed: Feed) -> None:
    require_columns(
        readings, [*HOUR_KEY, "fetched_at", *feed.measures], f"The {feed.name} feed"
    )
