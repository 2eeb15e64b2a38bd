"""Persist ARIMA and VARMA model states between runs for incremental forecasting.

These forecasts depend on the location's full history. With a state checkpoint per week, a run
processes only new hours, and a request for any time needs one state and under a week of readings.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.times import hour_number, week_number
from hazeline.models.series.resuming import (
    SERIES_KEY,
    STATE,
    STATE_SCHEMA,
    forecasts_within_weeks,
    weekly_states,
)
from hazeline.operators.as_of import join_as_of
from hazeline.operators.live import readings_of_weeks, with_windows
from hazeline.operators.readings import deduplicate_feed
from hazeline.operators.skew import join_lookup
from hazeline.schemas import AIR, HOUR_KEY
from hazeline.sources.bookmark import Bookmark
from hazeline.sources.monthly_store import MonthlyStore
from hazeline.sources.snapshot import Snapshot
from hazeline.workspace import materialize

_KEY_SCHEMA = "location_id bigint, model_id bigint"


class SeriesStateStore:
    """Model states stored under `path`. Supports a single writer, which is safe to interrupt.

    A model's id is derived from its coefficients, so a refitted model never resumes from another's
    state. States are append-only: a run's ``revision`` supersedes all earlier states from the
    first week it wrote onward. Watermarks, written last, track the readings each model has processed.

    If the air readings come from a monthly store, pass it as `source` so that only partitions with
    new files are scanned for new readings.
    """

    def __init__(
        self, spark: SparkSession, path: str, source: MonthlyStore | None = None
    ) -> None:
        self._bookmark = source and Bookmark(source, f"{path}/source")
        self._states = MonthlyStore(
            spark,
            f"{path}/states",
            f"{_KEY_SCHEMA}, revision bigint, {STATE_SCHEMA}",
            key=[*SERIES_KEY, "datetime", "revision"],
        )
        watermark_schema = (
            f"{_KEY_SCHEMA}, last_hour timestamp_ntz, last_fetch timestamp_ntz"
        )
        self._marks = Snapshot(spark, f"{path}/marks", watermark_schema)

    def read(self, locations: DataFrame | None = None) -> DataFrame:
        """Return the current state per model and week with data, optionally for `locations` only."""
        states = (
            self._states.read()
            if locations is None
            else self._states.read_locations(locations)
        )
        return _latest_valid_states(states).drop("revision")

    def advance(self, models: DataFrame, air_readings: DataFrame) -> None:
        """Incrementally update the states of `models` with unprocessed readings.

        A reading is new if its hour or fetch time is past the model's watermark for that location.
        A model resumes from its last state before the earliest new hour, so late-arriving data is
        applied in time order. A model that was absent from the last run is recomputed from scratch.
        """
        if self._bookmark is None:
            return self._advance(models, air_readings, air_readings)
        with self._bookmark.moving_on(air_readings) as changed_partitions:
            candidate_readings = air_readings.filter(
                self._bookmark.store.within(changed_partitions)
            )
            self._advance(models, air_readings, candidate_readings)

    def forecast(
        self, requests: DataFrame, models: DataFrame, air_readings: DataFrame
    ) -> DataFrame:
        """Call `advance`, then join each request to the forecasts of its location's `models`.

        ``origin_time`` is the latest hour in the request's window that a model can forecast from;
        if there is none, no row is returned. A forecast never uses hours after the request time.
        """
        self.advance(models, air_readings)
        valid_requests = with_windows(requests).filter("window_start IS NOT NULL")
        requests_with_hour = valid_requests.withColumn(
            "hour", hour_number("requested_at")
        )
        requests_by_week = requests_with_hour.groupBy(
            "location_id", week_number("requested_at").alias("week")
        )
        requested_hours = requests_by_week.agg(
            F.sort_array(F.collect_set("hour")).alias("asked")
        )
        model_weeks = materialize(requested_hours.join(models, "location_id"))

        effective_week = (week_number("datetime") + 1).alias("week")
        states = self.read(model_weeks).select(*SERIES_KEY, effective_week, *STATE)
        weeks_with_state = join_as_of(model_weeks, SERIES_KEY, "week", resumed=states)
        (readings,) = readings_of_weeks(model_weeks, air_readings)
        forecasts = forecasts_within_weeks(
            weeks_with_state, deduplicate_feed(readings, AIR)
        )
        request_forecasts = join_lookup(
            requests_with_hour, forecasts, ["location_id", "hour"], "forecast_id"
        )
        return request_forecasts.filter("origin_time >= window_start").drop(
            "hour", "window_start"
        )

    def forget(self, locations: DataFrame) -> None:
        """Delete the states and watermarks of `locations`. Required after readings are deleted."""
        locations = materialize(locations.select("location_id").distinct())
        self._marks.replace(self._marks.read().join(locations, "location_id", "anti"))
        stored_states = materialize(self._states.read_locations(locations))
        self._states.replace_location_months(stored_states.limit(0), stored_states)

    def compact(self) -> None:
        """Compact small files from previous runs and delete superseded states from disk."""
        valid_keys = materialize(
            _latest_valid_states(self._states.read()).select(*self._states.key)
        )
        self._states.compact(
            keep=lambda df: df.join(valid_keys, valid_keys.columns, "semi")
        )

    def _advance(
        self, models: DataFrame, readings: DataFrame, candidate_readings: DataFrame
    ) -> None:
        """Update the model states, then the watermarks.

        `candidate_readings` is the subset of `readings` that may be new to a model from the last run.
        """
        stored_watermarks = self._marks.read().withColumn("is_known", F.lit(True))
        watermarks = materialize(
            models.select(*SERIES_KEY).join(stored_watermarks, SERIES_KEY, "left")
        )
        updates = materialize(
            _summarize_new_readings(watermarks, readings, candidate_readings)
        )
        if not updates.isEmpty():
            prior_states = (
                self.read(updates)
                .join(updates, SERIES_KEY)
                .filter("datetime < first_new_hour")
            )
            resume_states = prior_states.groupBy(*SERIES_KEY).agg(
                F.max(F.struct(*STATE)).alias("resumed")
            )
            stale_models = models.join(updates, SERIES_KEY, "semi").join(
                resume_states, SERIES_KEY, "left"
            )
            states = weekly_states(materialize(stale_models), readings)
            self._states.insert_absent(
                states.withColumn("revision", F.lit(time.time_ns()))
            )
        watermark_aggs = (
            F.max(name).alias(name) for name in ("last_hour", "last_fetch")
        )
        combined_watermarks = watermarks.unionByName(updates, allowMissingColumns=True)
        self._marks.replace(
            combined_watermarks.groupBy(*SERIES_KEY).agg(*watermark_aggs)
        )


def _summarize_new_readings(
    watermarks: DataFrame, readings: DataFrame, candidate_readings: DataFrame
) -> DataFrame:
    """Return the first hour, last hour and last fetch time of each model's new readings, if any."""
    min_exprs = (f"string(min({name}))" for name in ("last_hour", "last_fetch"))
    model_count, known_count, watermark_count, *min_watermarks = watermarks.selectExpr(
        "count(*)", "count(is_known)", "count(last_hour)", *min_exprs
    ).first()
    is_new = "(datetime > {} OR fetched_at > {}) IS NOT FALSE"
    fetches = (candidate_readings if known_count == model_count else readings).select(
        *HOUR_KEY, "fetched_at"
    )
    if 0 < watermark_count == model_count:
        fetches = fetches.filter(
            is_new.format(*(f"TIMESTAMP_NTZ '{ts}'" for ts in min_watermarks))
        )
    return (
        join_lookup(
            fetches, watermarks, ["location_id"], "datetime", lookup_rows=model_count
        )
        .filter(is_new.format("last_hour", "last_fetch"))
        .groupBy(*SERIES_KEY)
        .agg(
            F.min("datetime").alias("first_new_hour"),
            F.max("datetime").alias("last_hour"),
            F.max("fetched_at").alias("last_fetch"),
        )
    )


def _latest_valid_states(stored_states: DataFrame) -> DataFrame:
    """Return the latest state per model and week, unless an earlier week has a newer revision."""
    latest_state = F.max(F.struct("revision", *STATE)).alias("last")
    latest_per_week = stored_states.groupBy(
        *SERIES_KEY, week_number("datetime").alias("week")
    ).agg(latest_state)
    max_revision = F.expr(
        f"max(last.revision) OVER (PARTITION BY {', '.join(SERIES_KEY)} ORDER BY week)"
    )
    valid_states = latest_per_week.withColumn("newest", max_revision).filter(
        "last.revision = newest"
    )
    return valid_states.select(*SERIES_KEY, "last.*")
