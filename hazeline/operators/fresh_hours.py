"""Build each forecast request's window from fetched feed data, falling back to stored readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.functions.numeric import finite_columns
from hazeline.operators.as_of import join_as_of
from hazeline.operators.live import window_hours, with_windows
from hazeline.operators.readings import earliest_readings
from hazeline.schemas import AIR, FEEDS, HOUR_KEY, WEATHER, Feed

# Maps each feed to the column that flags an hour as fetched rather than read from storage.
FETCHED_FLAG_COLUMNS = {AIR.name: "air_fetched", WEATHER.name: "weather_fetched"}


def plan_window_calls(requests: DataFrame) -> DataFrame:
    """Plan one API call per feed for each window's date range, skipping invalid requests.

    Requests with the same location and dates share a call, using the earliest one's ID and time.
    """
    date_exprs = ("date(window_start) AS start_date", "date(requested_at) AS end_date")
    return (
        with_windows(requests)
        .filter("window_start IS NOT NULL")
        .groupBy("location_id", *map(F.expr, date_exprs))
        .agg(F.expr("min(struct(requested_at, forecast_id AS request_id)) AS first"))
        .withColumn("feed", F.explode(F.lit([feed.name for feed in FEEDS])))
        .select("location_id", "feed", "start_date", "end_date", "first.*")
    )


def build_request_windows(
    requests: DataFrame,
    fetched: Sequence[DataFrame],
    stored: Sequence[DataFrame] | None = None,
) -> DataFrame:
    """Return each request's window hours that exist in both feeds, with `FETCHED_FLAG_COLUMNS`.

    `fetched` holds each feed's hourly entries with ``known_at``, ``response_id`` and ``pos``. Each
    hour uses the entire latest entry as of the request time, breaking ties by highest response ID,
    then lowest position. If there is none, it falls back to that hour's earliest `stored` reading.
    """
    sources = zip(FEEDS, fetched, stored or [None] * len(FEEDS))
    versions = {
        feed.name: _build_reading_versions(feed, *dfs) for feed, *dfs in sources
    }
    as_of_requests = requests.withColumn("known_at", F.col("requested_at"))
    request_hours = window_hours(
        as_of_requests, versions[AIR.name].select(*HOUR_KEY).distinct()
    )
    joined = join_as_of(request_hours, HOUR_KEY, "known_at", **versions)
    return joined.dropna(subset=list(versions)).selectExpr(
        *request_hours.drop("known_at").columns,
        *(
            f"{f.name}.{name} AS {alias}"
            for f in FEEDS
            for name, alias in f.short_names.items()
        ),
        *(
            f"{feed}.response_id IS NOT NULL AS {flag}"
            for feed, flag in FETCHED_FLAG_COLUMNS.items()
        ),
    )


def _build_reading_versions(
    feed: Feed, fetched: DataFrame, stored: DataFrame | None
) -> DataFrame:
    precedence = ("known_at", "response_id", "-pos AS lead")
    entries = fetched.withColumns(finite_columns(*feed.measures))
    entries = entries.selectExpr(*HOUR_KEY, *precedence, *feed.measures)
    if stored is None:
        return entries
    earliest_stored = earliest_readings(stored, feed).drop("fetched_at")
    return entries.unionByName(earliest_stored, allowMissingColumns=True)
