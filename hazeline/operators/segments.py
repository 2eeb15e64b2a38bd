"""Row-based windows over series of any length, with bounded work per task.

A standard window sends an entire series to one task. This module splits a long series into
*segments*, each padded with the neighbouring rows that its window frames need. Offsets are in rows,
not hours, so the padding cannot be selected by timestamp. It is derived from an index of weekly
row counts, which is 168 times smaller than the data. Results match those of a standard window,
even if the series has gaps.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.times import week_number
from hazeline.operators.lanes import LANE_COLUMN, Lanes, lane_count, month_number
from hazeline.operators.packed_weeks import hour_count, is_packed, unpack_weeks
from hazeline.workspace import with_join_hint, prepare_lookup_table, materialize

SEGMENT_ROWS_SETTING = "spark.hazeline.segmentRows"
DEFAULT_SEGMENT_ROWS = 4096

_MONTH_EXPR = month_number()
# Window columns make rows several times wider, so these tasks get proportionally fewer rows than a lane.
_WIDENING_FACTOR = 4
_ROUTE_COLUMNS = ("_week", "_week_start", "_week_stop", "_series_rows", "_segments")


@dataclass(frozen=True)
class Timeline:
    """A window spec partitioned by `keys` and ordered by time, for building SQL window expressions.

    SQL strings are used because building a hundred lags through the `Column` API takes seconds.
    """

    keys: Sequence[str]
    time: str = "datetime"

    def reversed(self) -> Timeline:
        return Timeline(self.keys, f"{self.time} DESC")

    def lag(self, expr: str, offset: int) -> str:
        return f"lag({expr}, {offset}) {self.over()}" if offset else expr

    def lead(self, expr: str, offset: int) -> str:
        return f"lead({expr}, {offset}) {self.over()}"

    def position(self) -> str:
        """Return SQL for the zero-based row number within the window partition."""
        return f"(row_number() {self.over()} - 1L)"

    def running(self, aggregate: str) -> str:
        """Return SQL for a cumulative aggregate up to and including the current row."""
        return f"{aggregate} {self.over('ROWS UNBOUNDED PRECEDING')}"

    def overall(self, aggregate: str) -> str:
        """Return SQL for an aggregate over the entire window partition."""
        frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
        return f"{aggregate} {self.over(frame)}"

    def over(self, frame: str = "") -> str:
        return (
            f"OVER (PARTITION BY {', '.join(self.keys)} ORDER BY {self.time} {frame})"
        )


@dataclass(frozen=True)
class Segments:
    """Series split into padded segments. Apply windows over `timeline` to `rows`, then call `trim`.

    `rows` has three added columns: ``segment``; ``row_id``, the zero-based row number within the
    full series; and ``series_rows``, the length of that series.
    """

    rows: DataFrame
    timeline: Timeline
    size: int

    def trim(self, df: DataFrame) -> DataFrame:
        """Drop the padding so that each row appears exactly once."""
        return df.filter(f"row_id DIV {self.size} = segment")


@dataclass(frozen=True)
class Months:
    """Series split into padded calendar months. Used like `Segments`, but without row numbers."""

    rows: DataFrame
    timeline: Timeline

    def trim(self, df: DataFrame) -> DataFrame:
        """Drop the padding so that each row appears exactly once."""
        return df.filter(f"{_MONTH_EXPR} <=> segment")


def get_segment_rows(spark: SparkSession) -> int:
    size = int(spark.conf.get(SEGMENT_ROWS_SETTING, str(DEFAULT_SEGMENT_ROWS)))
    if size < 1:
        raise ValueError(f"{SEGMENT_ROWS_SETTING} must be at least 1, not {size}")
    return size


def split_into_segments(
    df: DataFrame,
    keys: Sequence[str] = ("location_id",),
    *,
    before: int = 0,
    after: int = 0,
    ordered: bool = False,
) -> Segments:
    """Split `df` into segments padded with `before` preceding and `after` following rows.

    `df` must be unique by `keys` and ``datetime``. It is materialized and indexed eagerly, so
    select only the columns needed. With `ordered`, the result is range-partitioned by keys and
    time, so it can be written in order without another shuffle. Output of `pack_weeks` is shuffled
    in packed form and then unpacked into hourly rows.
    """
    df = materialize(df)
    segment_size = get_segment_rows(df.sparkSession)
    timeline = Timeline([*keys, "segment"])
    df_with_week = df.withColumn("_week", week_number("datetime"))
    weekly_counts = df_with_week.groupBy(*keys, "_week").agg(
        hour_count(df).alias("count")
    )
    routes = materialize(
        _build_segment_routes(weekly_counts, keys, segment_size, before, after)
    )

    row_id = timeline.position()
    series_rows = timeline.overall("count(*)")
    if route_count := routes.count():
        padded_df = df_with_week.join(
            with_join_hint(routes, route_count), [*keys, "_week"], "left"
        ).withColumn("segment", F.expr("explode(coalesce(_segments, array(0L)))"))
        row_id += f" + coalesce({timeline.running('first(_week_start)')}, 0)"
        series_rows = f"coalesce(_series_rows, {series_rows})"
    else:
        # A literal would be constant-folded into the partitioning, making the windows shuffle again.
        padded_df = df.withColumn("segment", F.expr("explode(array(0L))"))

    repartition = padded_df.repartitionByRange if ordered else padded_df.repartition
    if is_packed(df):
        # Spark would size partitions by their packed bytes, causing the unpacked rows to spill.
        num_partitions = lane_count(
            df.sparkSession, _WIDENING_FACTOR * df.select(hour_count(df)).first()[0]
        )
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        padded_df = unpack_weeks(
            repartition(max(num_partitions, parallelism), *timeline.keys)
        )
    else:
        padded_df = repartition(*timeline.keys)
    numbered_df = padded_df.withColumns(
        {"row_id": F.expr(row_id), "series_rows": F.expr(series_rows)}
    )
    return Segments(numbered_df.drop(*_ROUTE_COLUMNS), timeline, segment_size)


def filter_and_segment(
    df: DataFrame,
    keep_flags: DataFrame,
    filter_fn: Callable[[DataFrame, Timeline], DataFrame],
    *,
    before: int,
    after: int,
) -> Segments:
    """Apply `filter_fn` and segment like `split_into_segments`, with a single shuffle of `df`.

    `filter_fn` may add columns and look back one row, even to a row that it drops. `keep_flags`
    holds the key of every row and a precomputed ``kept`` flag for whether it passes the filter.
    `df` is scanned once.
    """
    segment_size = get_segment_rows(df.sparkSession)
    keys = ["location_id"]
    timeline = Timeline([*keys, "segment"])
    week = week_number("datetime").alias("_week")
    weekly_counts = keep_flags.groupBy(*keys, week).agg(
        F.count_if("kept").alias("count")
    )
    routes = prepare_lookup_table(
        _build_segment_routes(weekly_counts, keys, segment_size, before + 1, after)
    )
    padded_df = (
        df.select("*", week)
        .join(routes, [*keys, "_week"], "left")
        .withColumn("segment", F.expr("explode(coalesce(_segments, array(0L)))"))
        .repartition(*timeline.keys)
    )
    # A segment's first row has no predecessor and may be filtered out, so count back from the end.
    row_count = timeline.overall("count(*)")
    first_row_id = f"coalesce({timeline.overall('max(_week_stop)')} - {row_count}, 0)"
    numbered_df = filter_fn(padded_df, timeline).selectExpr(
        "*",
        f"{first_row_id} + {timeline.position()} AS row_id",
        f"coalesce(_series_rows, {row_count}) AS series_rows",
    )
    return Segments(numbered_df.drop(*_ROUTE_COLUMNS), timeline, segment_size)


def split_into_months(
    df: DataFrame, bucket: Column, *, before: int, after: int
) -> Months:
    """Split hourly rows into months padded with `before` preceding and `after` following rows.

    Rows are distributed across `Lanes` by month, `bucket` and location, so the window results can
    be written to monthly partitions without being shuffled.
    """
    df = materialize(df).withColumns(
        {
            "_month": F.expr(_MONTH_EXPR),
            "_week": week_number("datetime"),
            "_bucket": bucket,
        }
    )
    week_key = ["location_id", "_month", "_week"]
    week_timeline = Timeline(["location_id"], "_month, _week")
    end_offset = week_timeline.running("sum(count)")
    week_index = df.groupBy(*week_key).count()
    week_index = week_index.selectExpr(
        *week_key,
        f"{end_offset} AS _stop",
        f"{end_offset} - count AS _start",
        f"{week_timeline.lag('_month', 1)} AS _previous",
        f"{week_timeline.lead('_month', 1)} AS _next",
    )

    def collect_nearby_months(
        month_column: str, boundary: str, padding_rows: int
    ) -> str:
        """Return SQL for the months across week boundaries under `padding_rows` rows from this week's."""
        frame = f"RANGE BETWEEN CURRENT ROW AND {max(padding_rows - 1, 0)} FOLLOWING"
        return f"collect_set({month_column}) {Timeline(week_timeline.keys, boundary).over(frame)}"

    nearby_months = f"concat({collect_nearby_months('_next', '_stop', before)}, {collect_nearby_months('_previous', '_start DESC', after)})"
    other_months = week_index.selectExpr(
        *week_key, f"array_remove({nearby_months}, _month) AS _others"
    )
    routes = materialize(other_months.filter("size(_others) > 0"))
    timeline = Timeline([LANE_COLUMN, "segment", "_bucket", "location_id"])
    padded_df = (
        df.join(with_join_hint(routes, routes.count()), week_key, "left")
        .withColumn(
            "segment",
            F.expr("explode(concat(array(_month), ifnull(_others, array())))"),
        )
        .drop("_month", "_week", "_others")
    )
    return Months(
        Lanes.of(padded_df, F.col("_bucket"), "segment").deal(padded_df), timeline
    )


def with_row_numbers(
    df: DataFrame, keys: Sequence[str] = ("location_id",)
) -> DataFrame:
    """Add ``row_id``, ``series_rows`` and ``segment``, as described for `Segments`."""
    segments = split_into_segments(df, keys)
    return segments.trim(segments.rows)


def flag_months_in_range(
    monthly_counts: DataFrame, predicate: str, flag_name: str, before: int, after: int
) -> DataFrame:
    """Add `flag_name`, true for months that match `predicate` or have a row in range of a match.

    The range covers `before` rows preceding a matching month and `after` rows following it.
    `monthly_counts` holds the row ``count`` per location and ``month_tag``.
    """
    month_timeline = Timeline(["location_id"], "month_tag")
    end_offset = month_timeline.running("sum(count)")
    rows_since_match = f"_start - lag(IF({predicate}, _stop, NULL)) IGNORE NULLS {month_timeline.over()}"
    rows_until_match = f"lead(IF({predicate}, _start, NULL)) IGNORE NULLS {month_timeline.over()} - _stop"
    flag_expr = f"({predicate} OR {rows_since_match} < {after} OR {rows_until_match} < {before}) IS TRUE AS {flag_name}"
    offsets = monthly_counts.selectExpr(
        "*", f"{end_offset} AS _stop", f"{end_offset} - count AS _start"
    )
    return offsets.selectExpr(*monthly_counts.columns, flag_expr)


def _build_segment_routes(
    weekly_counts: DataFrame,
    keys: Sequence[str],
    segment_size: int,
    before: int,
    after: int,
) -> DataFrame:
    """Map each week of a multi-segment series to its row offsets and the segments that need it."""
    week_timeline = Timeline(keys, "_week")
    return (
        weekly_counts.selectExpr(
            "*",
            f"{week_timeline.running('sum(count)')} - count AS _week_start",
            f"{week_timeline.overall('sum(count)')} AS _series_rows",
        )
        .filter(f"_series_rows > {segment_size}")
        .selectExpr(
            *keys,
            "_week",
            "_week_start",
            "_week_start + count AS _week_stop",
            "_series_rows",
            f"""sequence(
                greatest(_week_start - {after}, 0) DIV {segment_size},
                (least(_week_start + count + {before}, _series_rows) - 1) DIV {segment_size}
            ) AS _segments""",
        )
    )
