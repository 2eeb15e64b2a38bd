"""Calendar fields, time zone conversion, parsing and formatting for UTC ``timestamp_ntz`` values.

``date_format`` and ``date_trunc`` convert through the session time zone, which shifts timestamps
that fall in a daylight saving gap. These functions therefore use only dates, intervals and casts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazeline.functions.numeric import as_column

# Three-month seasons starting in December, and the six dry-season months.
SEASONS = ("winter", "spring", "summer", "autumn")
DRY_MONTHS = (11, 12, 1, 2, 3, 4)

# Timestamp patterns for feed payloads, raw CSV files and training CSV files, respectively.
PAYLOAD_TIME = r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d)?\z"
RAW_CSV_TIME = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
ZONED_TIME = r"^\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?\z"

TIME_FEATURES = (
    *(
        f"{part}_{func}"
        for part in ("hour", "day_of_week", "month")
        for func in ("sin", "cos")
    ),
    "is_weekend",
    "is_dry_season",
)


def parse_time(text: Column, pattern: str) -> Column:
    """Parse a string as a UTC timestamp; return null unless it matches `pattern` and is valid."""
    if pattern != ZONED_TIME:
        return F.when(text.rlike(pattern), text.try_cast("timestamp_ntz"))
    local_ts = F.substring(text, 1, 19).try_cast("timestamp_ntz")
    offset = F.when(F.length(text) > 20, F.substring(text, 20, 6)).otherwise("00:00")
    return F.when(
        text.rlike(pattern), local_ts - offset.try_cast("interval hour to minute")
    )


def add_hours(ts: Column | str, hours: Column | str | int) -> Column:
    return F.timestamp_add(
        "HOUR", F.lit(hours) if isinstance(hours, int) else hours, ts
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return (as_column(end) - as_column(start)).cast("bigint")


def hour_number(ts: Column | str) -> Column:
    """Return whole hours since the Unix epoch."""
    return F.unix_date(as_column(ts).cast("date")) * 24 + F.hour(ts)


def week_number(ts: Column | str) -> Column:
    """Return whole weeks since the Unix epoch, used to partition a location's rows across tasks."""
    return F.floor(F.unix_date(as_column(ts).cast("date")) / 7)


def week_start(week: int) -> Column:
    """Return the start timestamp of the given `week_number`."""
    return F.date_from_unix_date(F.lit(7 * week)).cast("timestamp_ntz")


def month_tag(ts: Column | str) -> Column:
    """Format a date or timestamp as ``yyyy_MM``, the partition key of the monthly stores."""
    return F.date_format(as_column(ts).cast("date"), "yyyy_MM")


def local_time(ts: Column | str, time_zone: Column | str) -> Column:
    """Convert a UTC timestamp to local time in `time_zone`."""
    return F.convert_timezone(F.lit("UTC"), as_column(time_zone), ts)


def local_time_text(ts: Column | str, time_zone: Column | str) -> Column:
    """Format a UTC timestamp as ISO 8601 local time, with the offset in effect at that instant."""
    local_ts = local_time(ts, time_zone)
    offset_seconds = seconds_between(ts, local_ts)
    offset_minutes = (F.abs(offset_seconds) / 60).cast("int")
    return F.concat(
        F.translate(F.substring(local_ts.cast("string"), 1, 19), " ", "T"),
        F.when(offset_seconds < 0, "-").otherwise("+"),
        F.lpad(F.floor(offset_minutes / 60).cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad((offset_minutes % 60).cast("string"), 2, "0"),
    )


def season(ts: Column | str) -> Column:
    return F.get(F.lit(list(SEASONS)), (F.month(ts) % 12 / 3).cast("int"))


def is_weekend(ts: Column | str) -> Column:
    return F.weekday(ts) >= 5


def is_dry_season(ts: Column | str) -> Column:
    return F.month(ts).isin(*DRY_MONTHS)


def calendar_columns(ts: Column | str) -> dict[str, Column]:
    """Return the calendar columns of the processed dataset. Monday is day 0; flags are 0 or 1."""
    return {
        "year": F.year(ts),
        "month": F.month(ts),
        "day": F.dayofmonth(ts),
        "hour": F.hour(ts),
        "day_of_week": F.weekday(ts),
        "is_weekend": is_weekend(ts).cast("int"),
        "season": season(ts),
        "is_dry_season": is_dry_season(ts).cast("int"),
    }


def time_features(local_ts: Column | str) -> dict[str, Column]:
    """Compute `TIME_FEATURES` from local time. Cyclical encoding keeps 23:00 adjacent to 0:00."""
    cycles = ((F.hour(local_ts), 24), (F.weekday(local_ts), 7), (F.month(local_ts), 12))
    angles = [part * (math.tau / period) for part, period in cycles]
    cyclical_features = [func(angle) for angle in angles for func in (F.sin, F.cos)]
    flags = [is_weekend(local_ts).cast("int"), is_dry_season(local_ts).cast("int")]
    return dict(zip(TIME_FEATURES, cyclical_features + flags, strict=True))
