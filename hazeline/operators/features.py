"""Feature engineering for the supervised models: lags, rolling statistics, weather and local time.

Offsets count a location's rows, not clock hours, so a lag can silently span a data gap;
`hazeline.operators.gaps.missing_hour_ranges` lists those gaps. Training uses window functions to
compute features for every hour, while serving uses aggregates to compute them for a single hour.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import product, starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.times import TIME_FEATURES, local_time, time_features
from hazeline.functions.weather import eastward_wind, is_raining, northward_wind
from hazeline.operators.packed_weeks import pack_weeks
from hazeline.operators.readings import with_timezone
from hazeline.operators.rolling import rolling_name, rolling_names, with_rolling_stats
from hazeline.operators.segments import Timeline, split_into_segments
from hazeline.operators.skew import join_lookup
from hazeline.schemas import (
    HORIZONS,
    HOUR_KEY,
    SIGNALS,
    WEATHER_COLUMNS,
    require_columns,
)

# Lag offsets and window lengths in rows, and the signals that get rolling statistics.
SIGNAL_LAGS = (1, 3, 6, 12, 24, 168)
WEATHER_LAGS = (1, 3, 6)
ROLLING_LENGTHS = (3, 6, 24, 168)
ROLLING_SIGNALS = ("us_aqi", "pm25", "pm10")
HISTORY_ROWS = max(SIGNAL_LAGS)

# Maps each derived weather column to its source columns.
DERIVED_WEATHER_INPUTS = {
    "wind_u": ("wind_speed", "wind_direction"),
    "wind_v": ("wind_speed", "wind_direction"),
    "temp_humidity": ("temperature", "humidity"),
    "pressure_diff": ("pressure_msl",),
    "is_raining": ("rain",),
}
WEATHER_FEATURES = (*WEATHER_COLUMNS, *DERIVED_WEATHER_INPUTS)
# Bitmask column: bit N is set if the location has the Nth weather feature.
WEATHER_SET_COLUMN = "weather_set"
ALL_WEATHER_MASK = 2 ** len(WEATHER_FEATURES) - 1


def encode_weather_set(column: str) -> Column:
    """Encode an array column of weather feature names as a `WEATHER_SET_COLUMN` bitmask."""
    bits = enumerate(WEATHER_FEATURES)
    return F.expr(
        " + ".join(
            f"IF(array_contains({column}, '{name}'), {2**bit}, 0)" for bit, name in bits
        )
    )


def lag_names(columns: Sequence[str], lags: Sequence[int]) -> list[str]:
    return [f"{column}_lag_{lag}h" for column in columns for lag in lags]


def target_name(horizon: int) -> str:
    return f"target_us_aqi_t{horizon}"


@dataclass(frozen=True)
class FeatureSpec:
    """The optional weather and local-time features that a model uses."""

    weather: tuple[str, ...] = WEATHER_FEATURES
    time: bool = True

    @classmethod
    def available_in(cls, hourly: DataFrame, time: bool = True) -> FeatureSpec:
        """Build a spec from weather columns with any non-null value, plus their derived features."""
        candidates = [
            name for name in ("datetime", *WEATHER_FEATURES) if name in hourly.columns
        ]
        counts = hourly.selectExpr(*(f"count({name})" for name in candidates)).first()
        populated = {name for name, count in zip(candidates, counts) if count}
        available = (
            name
            for name in WEATHER_FEATURES
            if name in populated
            or all(col in populated for col in DERIVED_WEATHER_INPUTS.get(name, [name]))
        )
        return cls(tuple(available), time)

    def within(self, mask: int) -> FeatureSpec:
        """Return a copy limited to the weather features set in a `WEATHER_SET_COLUMN` bitmask."""
        selected = (
            name for name in self.weather if mask >> WEATHER_FEATURES.index(name) & 1
        )
        return FeatureSpec(tuple(selected), self.time)

    def names_within(self, mask_column: str) -> Column:
        """Return an array column equivalent to ``within(mask).names`` for each row's bitmask."""
        bits = {
            name: bit
            for bit, column in enumerate(WEATHER_FEATURES)
            for name in (column, *lag_names([column], WEATHER_LAGS))
        }
        name_exprs = (
            (
                f"IF(getbit({mask_column}, {bits[n]}) = 1, '{n}', NULL)"
                if n in bits
                else f"'{n}'"
            )
            for n in self.names
        )
        return F.expr(f"array_compact(array({', '.join(name_exprs)}))")

    @property
    def names(self) -> list[str]:
        """Feature names in vector order (sorted by code point); 145 with all options enabled."""
        return sorted(
            [
                *SIGNALS,
                *lag_names(SIGNALS, SIGNAL_LAGS),
                *rolling_names(ROLLING_SIGNALS, ROLLING_LENGTHS),
                *self.weather,
                *lag_names(self.weather, WEATHER_LAGS),
                *(TIME_FEATURES if self.time else ()),
            ]
        )

    def weather_inputs(self, columns: Collection[str]) -> list[str]:
        """Return the source columns for the weather features, given the available `columns`."""
        inputs = (
            source
            for name in self.weather
            for source in (
                [name] if name in columns else DERIVED_WEATHER_INPUTS.get(name, [name])
            )
        )
        return list(dict.fromkeys(inputs))

    def inputs(self, hourly: DataFrame, passthrough: Sequence[str] = ()) -> DataFrame:
        """Select the feature inputs and `passthrough` columns. Raise an error if any is missing."""
        columns = [
            *HOUR_KEY,
            *SIGNALS,
            *self.weather_inputs(hourly.columns),
            *passthrough,
        ]
        require_columns(hourly, columns, "The hourly table")
        return hourly.selectExpr(*columns)

    def vector(self) -> Column:
        """Assemble the feature columns into an array of doubles named ``features``."""
        return F.expr(f"array({', '.join(self.names)}) AS features")


def with_lags(
    df: DataFrame, timeline: Timeline, columns: Sequence[str], lags: Sequence[int]
) -> DataFrame:
    """Add a lag of each column for each row offset in `lags`, named by `lag_names`."""
    lag_exprs = [timeline.lag(column, lag) for column in columns for lag in lags]
    names = lag_names(columns, lags)
    return df.selectExpr(
        "*", *(f"{expr} AS {name}" for expr, name in zip(lag_exprs, names))
    )


def with_targets(
    df: DataFrame, timeline: Timeline, horizons: Sequence[int]
) -> DataFrame:
    """Add the future AQI for each row offset in `horizons`, named by `target_name`."""
    targets = (
        f"{timeline.lead('us_aqi', horizon)} AS {target_name(horizon)}"
        for horizon in horizons
    )
    return df.selectExpr("*", *targets)


def with_derived_weather(
    df: DataFrame, timeline: Timeline, features: Collection[str] = WEATHER_FEATURES
) -> DataFrame:
    """Add the derived weather columns listed in `features`, leaving existing ones unchanged."""
    missing = [
        name
        for name in DERIVED_WEATHER_INPUTS
        if name in features and name not in df.columns
    ]
    if not missing:
        return df
    derived = {
        "wind_u": eastward_wind("wind_speed", "wind_direction"),
        "wind_v": northward_wind("wind_speed", "wind_direction"),
        "temp_humidity": F.expr("temperature * humidity"),
        "pressure_diff": F.expr(f"pressure_msl - {timeline.lag('pressure_msl', 1)}"),
        "is_raining": is_raining("rain"),
    }
    return df.withColumns({name: derived[name] for name in missing})


def with_features(df: DataFrame, timeline: Timeline, spec: FeatureSpec) -> DataFrame:
    """Add a column for each of `spec.names`. Time features require ``datetime_local``."""
    df = with_derived_weather(df, timeline, spec.weather)
    # Add the lag columns last to keep rows narrow while computing rolling statistics.
    df = with_rolling_stats(df, timeline, ROLLING_SIGNALS, ROLLING_LENGTHS)
    df = with_lags(df, timeline, SIGNALS, SIGNAL_LAGS)
    df = with_lags(df, timeline, spec.weather, WEATHER_LAGS)
    return df.withColumns(time_features("datetime_local")) if spec.time else df


def latest_features(df: DataFrame, keys: Sequence[str], spec: FeatureSpec) -> DataFrame:
    """Compute the `with_features` columns for each group's latest row in a single aggregation.

    `df` must contain the derived weather columns, ``timezone``, and ``age`` (0 for a group's
    latest row, 1 for the previous row, and so on).
    """

    def lag_expr(column: str, age: int) -> str:
        return f"max({column}) FILTER (WHERE age = {age})"

    def rolling_expr(agg_func: str, column: str, length: int) -> str:
        filtered_arg = f"({column}) FILTER (WHERE age < {length})"
        return f"IF(count{filtered_arg} = {length}, {agg_func}{filtered_arg}, NULL)"

    agg_exprs = {
        name: lag_expr(name, 0) for name in ("datetime", *SIGNALS, *spec.weather)
    }
    for columns, lags in ((SIGNALS, SIGNAL_LAGS), (spec.weather, WEATHER_LAGS)):
        agg_exprs |= zip(
            lag_names(columns, lags), starmap(lag_expr, product(columns, lags))
        )
    for column, length in product(ROLLING_SIGNALS, ROLLING_LENGTHS):
        agg_exprs[rolling_name(column, "mean", length)] = rolling_expr(
            "avg", column, length
        )
        agg_exprs[rolling_name(column, "std", length)] = rolling_expr(
            "stddev_samp", column, length
        )
    latest = (
        df.filter(f"age <= {HISTORY_ROWS}")
        .groupBy(*keys, "timezone")
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()))
        .withColumn("datetime_local", local_time("datetime", "timezone"))
    )
    return latest.withColumns(time_features("datetime_local"))


def build_feature_table(
    hourly: DataFrame,
    locations: DataFrame,
    spec: FeatureSpec = FeatureSpec(),
    horizons: Sequence[int] = HORIZONS,
    required: Collection[str] | None = None,
    passthrough: Sequence[str] = (),
    packed: bool = False,
) -> DataFrame:
    """Build the feature table, dropping rows missing any `required` feature (default: all).

    Columns: the key; ``row_id``, the index among all of the location's rows; one nullable target
    per horizon; the `passthrough` columns; and ``features``, in `spec.names` order. No values are
    imputed. `packed` trades CPU time for a smaller shuffle by packing hourly rows into weeks.
    """
    df = spec.inputs(hourly, passthrough)
    if packed:
        df = pack_weeks(df)
    if spec.time:
        df = with_timezone(df, locations, "datetime")
    segments = split_into_segments(
        df, before=HISTORY_ROWS, after=max(horizons, default=0)
    )
    df = with_targets(segments.rows, segments.timeline, horizons)
    if spec.time:
        df = df.withColumn("datetime_local", local_time("datetime", "timezone"))
    df = segments.trim(with_features(df, segments.timeline, spec))
    required = spec.names if required is None else list(required)
    if required:
        df = df.dropna(subset=required)
    return df.select(
        *HOUR_KEY, "row_id", *map(target_name, horizons), *passthrough, spec.vector()
    )


def usable_targets(
    hourly: DataFrame,
    spec: FeatureSpec = FeatureSpec(),
    horizons: Sequence[int] = HORIZONS,
) -> DataFrame:
    """Return each hour's ``row_id``, ``us_aqi`` and targets (null if any feature is missing).

    Feature availability follows from which inputs are non-null, so jobs that do not need feature
    values can shuffle four flags per row instead of computing 145 columns.
    """
    targets = (
        f"IF(complete, {name}, NULL) AS {name}" for name in map(target_name, horizons)
    )
    df = _with_completeness(hourly, spec, horizons)
    return df.selectExpr(*HOUR_KEY, "segment", "row_id", "us_aqi", *targets)


def _with_completeness(
    hourly: DataFrame, spec: FeatureSpec, horizons: Sequence[int]
) -> DataFrame:
    """Return each hour's targets, ``complete`` flag and lookback start (``looks_back_to``)."""

    def all_not_null(columns: Sequence[str]) -> str:
        return " AND ".join(["true", *(f"{column} IS NOT NULL" for column in columns)])

    derived = set(spec.weather) - set(hourly.columns)
    # A derived rain flag is non-null even when the rain amount is null.
    nullable = (name for name in spec.weather if name not in derived & {"is_raining"})
    weather_columns = FeatureSpec(tuple(nullable)).weather_inputs(hourly.columns)
    flags = spec.inputs(hourly).selectExpr(
        *HOUR_KEY,
        "us_aqi",
        f"{all_not_null(SIGNALS)} AS has_signals",
        f"{all_not_null(ROLLING_SIGNALS)} AS has_rolled",
        f"{all_not_null(weather_columns)} AS has_weather",
        f"{all_not_null(['pressure_msl'] if 'pressure_diff' in derived else [])} AS has_pressure",
    )
    segments = split_into_segments(
        flags, before=HISTORY_ROWS, after=max(horizons, default=0)
    )
    timeline = segments.timeline
    last_null_row_id = timeline.running("max(IF(has_rolled, -1, row_id))")
    conditions = [
        *(timeline.lag("has_signals", lag) for lag in (0, *SIGNAL_LAGS)),
        *(timeline.lag("has_weather", lag) for lag in (0, *WEATHER_LAGS)),
        *(timeline.lag("has_pressure", lag + 1) for lag in (0, *WEATHER_LAGS)),
        f"row_id - {last_null_row_id} >= {max(ROLLING_LENGTHS)}",
    ]
    df = with_targets(segments.rows, timeline, horizons).selectExpr(
        "*",
        f"{' AND '.join(conditions)} AS complete",
        f"{timeline.lag('datetime', HISTORY_ROWS)} AS looks_back_to",
    )
    return segments.trim(df)


def latest_complete_features(
    hourly: DataFrame, locations: DataFrame, spec: FeatureSpec = FeatureSpec()
) -> DataFrame:
    """Return the key and ``features`` of each location's latest hour with no missing features.

    Completeness flags identify that hour and the start of its lookback window. Only rows in that
    range are then used, and features are computed for that hour only. `hourly` is read twice.
    """
    complete = _with_completeness(hourly, spec, horizons=()).filter("complete")
    bounds = complete.groupBy("location_id").agg(
        F.max("looks_back_to").alias("first_hour"), F.max("datetime").alias("last_hour")
    )
    df = join_lookup(spec.inputs(hourly), bounds, ["location_id"], "datetime")
    recent = df.filter("datetime BETWEEN first_hour AND last_hour")
    df = with_timezone(recent, locations, "datetime")
    timeline = Timeline(["location_id"])
    with_age = df.withColumn("age", F.expr(f"{HISTORY_ROWS} - {timeline.position()}"))
    derived = with_derived_weather(with_age, timeline, spec.weather)
    return latest_features(derived, ["location_id"], spec).select(
        *HOUR_KEY, spec.vector()
    )


def build_lag_features(hourly: DataFrame) -> DataFrame:
    """Return each hour's signals and their lags at the `SIGNAL_LAGS` row offsets."""
    segments = split_into_segments(
        hourly.select(*HOUR_KEY, *SIGNALS), before=HISTORY_ROWS
    )
    lagged = with_lags(segments.rows, segments.timeline, SIGNALS, SIGNAL_LAGS)
    return segments.trim(lagged).selectExpr(
        *HOUR_KEY, *SIGNALS, *lag_names(SIGNALS, SIGNAL_LAGS)
    )


def build_rolling_features(hourly: DataFrame) -> DataFrame:
    """Compute trailing means and standard deviations of `ROLLING_SIGNALS` over `ROLLING_LENGTHS`."""
    segments = split_into_segments(
        hourly.select(*HOUR_KEY, *ROLLING_SIGNALS), before=HISTORY_ROWS
    )
    stats = with_rolling_stats(
        segments.rows, segments.timeline, ROLLING_SIGNALS, ROLLING_LENGTHS
    )
    names = rolling_names(ROLLING_SIGNALS, ROLLING_LENGTHS)
    return segments.trim(stats).selectExpr(*HOUR_KEY, *names)


def build_weather_features(hourly: DataFrame) -> DataFrame:
    """Return the hourly `WEATHER_FEATURES`, each with an array of its values at `WEATHER_LAGS`."""
    segments = split_into_segments(hourly, before=max(WEATHER_LAGS) + 1)
    df = with_derived_weather(segments.rows, segments.timeline)
    df = with_lags(df, segments.timeline, WEATHER_FEATURES, WEATHER_LAGS)
    lag_arrays = (
        f"array({', '.join(lag_names([name], WEATHER_LAGS))}) AS {name}_lags"
        for name in WEATHER_FEATURES
    )
    return segments.trim(df).selectExpr(*HOUR_KEY, *WEATHER_FEATURES, *lag_arrays)


def build_future_windows(
    hourly: DataFrame, columns: Sequence[str], length: int
) -> DataFrame:
    """Return each column's next `length` values as an array.

    Windows past the end of a series are padded with its last row; ``padded`` counts those entries.
    """
    segments = split_into_segments(hourly.select(*HOUR_KEY, *columns), after=length)
    timeline = segments.timeline
    df = segments.rows.selectExpr(
        "*",
        *(
            f"{timeline.overall(f'last({column})')} AS last_{column}"
            for column in columns
        ),
    )

    def lead_array_expr(column: str) -> str:
        steps = range(1, length + 1)
        leads = (
            f"lead({column}, {step}, last_{column}) {timeline.over()}" for step in steps
        )
        return f"array({', '.join(leads)}) AS {column}"

    df = df.selectExpr(
        *HOUR_KEY,
        "row_id",
        "segment",
        *map(lead_array_expr, columns),
        f"int(greatest(row_id + {length} + 1 - series_rows, 0)) AS padded",
    )
    return segments.trim(df).drop("row_id", "segment")
