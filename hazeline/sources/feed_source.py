"""Spark data source for the air quality and weather feeds, with batch and streaming readers.

The batch reader fetches past dates and the streaming reader polls. Both emit one row per attempt in
`RESPONSES_SCHEMA`, so `call_answers` and `ingest_responses` work as they do on saved responses.
Partition planning uses only dates. Each task reads the locations table in batches and makes its
assigned API calls, so the full list of calls is never materialized.
"""

from __future__ import annotations

import hashlib
import operator
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from functools import reduce
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as api

from hazeline.operators.periods import LOOKBACK_DAYS, WEATHER_CHUNK_DAYS
from hazeline.schemas import AIR, RESPONSES_SCHEMA, WEATHER
from hazeline.sources.feeds import REGIONAL, RETRY_PAUSES, Call, Fetch, attempts
from hazeline.workspace import materialize

POLL_SECONDS = 300

_PUSHDOWN_SETTING = "spark.sql.python.filterPushdown.enabled"
_LOCATION_COLUMNS = ["location_id", "latitude", "longitude"]
_PERIOD = pa.schema(
    {"feed": pa.string(), "start_date": pa.date32(), "end_date": pa.date32()}
)
_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.In: lambda column, values: column.isin(values),
}
# Fibonacci hashing: 2**64 divided by the golden ratio. Avoids skew from evenly spaced IDs.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class FeedSource:
    """Calls `fetch` for each location in a Parquet table, using at most `connections` tasks.

    `locations` is a path or URI that PyArrow can open on every executor. Rows with a null ID or
    coordinate are skipped. As in the ingest job, each month needs one air quality call, and one
    weather call per `chunk_days`. Calls are retried and fall back to global coverage.
    """

    fetch: Fetch
    locations: str
    connections: int = 8
    chunk_days: int = WEATHER_CHUNK_DAYS
    pauses: tuple[float, ...] = RETRY_PAUSES
    clock: Callable[[], float] = time.time

    def __post_init__(self) -> None:
        if min(self.connections, self.chunk_days) < 1:
            raise ValueError("connections and chunk_days must be at least 1")

    def read(
        self,
        spark: SparkSession,
        start_date: date,
        end_date: date,
        predicate: Column | str = "true",
    ) -> DataFrame:
        """Fetch the responses matching `predicate` from `start_date` to `end_date`, inclusive.

        Comparison and IN filters on ``location_id``, ``feed``, ``start_date`` and ``end_date``,
        combined with AND, are pushed down to skip API calls. Other filters apply after fetching.
        The result is materialized, so downstream steps and executor loss do not repeat calls.
        """
        spark.conf.set(_PUSHDOWN_SETTING, True)
        options = {
            "first": start_date.isoformat(),
            "last": end_date.isoformat(),
            "at": int(self.clock()),
        }
        return materialize(
            spark.read.load(format=self._register(spark), **options).filter(predicate)
        )

    def stream(
        self,
        spark: SparkSession,
        interval_seconds: int = POLL_SECONDS,
        lookback_days: int = LOOKBACK_DAYS,
    ) -> DataFrame:
        """Stream responses by polling all locations once every `interval_seconds`.

        The offset is the time of the last poll, so a restart does not repeat committed polls. Each
        poll starts `lookback_days` before the previous poll's date, so it backfills downtime of any
        length. Locations are reloaded on each poll. Every action on a batch repeats its API calls,
        so a ``foreachBatch`` function must materialize it first, as `ingest_responses` does.
        """
        if interval_seconds < 1 or lookback_days < 0:
            raise ValueError(
                "every_seconds must be positive, and lookback_days not negative"
            )
        options = {"every": interval_seconds, "lookback": lookback_days}
        return spark.readStream.load(format=self._register(spark), **options)

    def _register(self, spark: SparkSession) -> str:
        """Register this data source and return its format name.

        Options can only be strings, so a dedicated class captures the fetch function by closure.
        """
        source = self
        format_name = f"hazeline_feeds_{uuid.uuid4().hex}"

        class FeedDataSource(api.DataSource):
            @classmethod
            def name(cls) -> str:
                return format_name

            def schema(self) -> str:
                return RESPONSES_SCHEMA

            def reader(self, schema) -> _RangeReader:
                date_bounds = (
                    date.fromisoformat(self.options[key]) for key in ("first", "last")
                )
                periods = _periods(*date_bounds, source.chunk_days)
                return _RangeReader(source, periods, int(self.options["at"]))

            def streamReader(self, schema) -> _PollReader:
                return _PollReader(
                    source, *(int(self.options[key]) for key in ("every", "lookback"))
                )

        spark.dataSource.register(FeedDataSource)
        return format_name


@dataclass
class _FetchPartition(api.InputPartition):
    """One connection's API calls for `periods`. `at` is the run's start time in epoch seconds."""

    connection: int
    periods: list[dict]
    at: int


class _BaseFeedReader:
    """Shared reader logic for partitioning API calls across tasks and executing them."""

    def __init__(self, source: FeedSource) -> None:
        self._source = source
        self._wanted = reduce(
            operator.and_, (ds.field(name).is_valid() for name in _LOCATION_COLUMNS)
        )

    def _shares(self, periods: pa.Table, at: int) -> list[_FetchPartition]:
        return [
            _FetchPartition(index, periods.to_pylist(), at)
            for index in range(self._source.connections)
        ]

    def read(self, partition: _FetchPartition) -> Iterator[tuple]:
        dataset = ds.dataset(self._source.locations, partitioning="hive")
        for batch in dataset.to_batches(columns=_LOCATION_COLUMNS, filter=self._wanted):
            hashes = batch["location_id"].to_numpy().astype(
                np.uint64
            ) * _HASH_MULTIPLIER >> np.uint64(32)
            for period_index, period in enumerate(partition.periods):
                partition_mask = (
                    hashes + period_index
                ) % self._source.connections == partition.connection
                for location in batch.filter(partition_mask).to_pylist():
                    yield from self._responses(location, period, partition.at)

    def _responses(self, location: dict, period: dict, at: int) -> Iterator[tuple]:
        location_id = location.pop("location_id")
        call = Call(
            **location,
            **period,
            coverage=REGIONAL if period["feed"] == AIR.name else None,
        )
        # Reserve the low byte of the response ID for the attempt number.
        request_id = _hash_values(at, location_id)
        base_response_id = _hash_values(at, location_id, *period.values()) & ~0xFF
        call_attempts = attempts(self._source.fetch, call, self._source.pauses)
        for response_id, attempt in enumerate(call_attempts, base_response_id):
            request_fields = (
                call.feed,
                attempt["coverage"],
                call.start_date,
                call.end_date,
            )
            response_fields = (
                attempt[name] for name in ("fetched_at", "http_status", "body")
            )
            yield response_id, request_id, location_id, *request_fields, *response_fields


class _RangeReader(_BaseFeedReader, api.DataSourceReader):
    def __init__(self, source: FeedSource, periods: pa.Table, at: int) -> None:
        super().__init__(source)
        self._periods, self._at = periods, at

    def pushFilters(self, filters: list[api.Filter]) -> Iterator[api.Filter]:
        for predicate in filters:
            compare = _COMPARISONS.get(type(predicate))
            column = compare and ".".join(predicate.attribute)
            if column == "location_id":
                self._wanted &= compare(ds.field(column), predicate.value)
            elif column in _PERIOD.names:
                self._periods = self._periods.filter(
                    compare(ds.field(column), predicate.value)
                )
            else:
                yield predicate

    def partitions(self) -> Sequence[_FetchPartition]:
        return self._shares(self._periods, self._at)


class _PollReader(_BaseFeedReader, api.DataSourceStreamReader):
    def __init__(
        self, source: FeedSource, interval_seconds: int, lookback_days: int
    ) -> None:
        super().__init__(source)
        self._every = interval_seconds
        self._lookback = timedelta(lookback_days)

    def initialOffset(self) -> dict:
        return {"polled_at": None}

    def latestOffset(self) -> dict:
        return {"polled_at": int(self._source.clock()) // self._every * self._every}

    def partitions(self, start: dict, end: dict) -> Sequence[_FetchPartition]:
        poll_times = [
            offset["polled_at"]
            for offset in (start, end)
            if offset["polled_at"] is not None
        ]
        poll_dates = [
            datetime.fromtimestamp(poll_time, UTC).date() for poll_time in poll_times
        ]
        periods = _periods(
            min(poll_dates) - self._lookback, poll_dates[-1], self._source.chunk_days
        )
        return self._shares(periods, poll_times[-1])


def _periods(start_date: date, end_date: date, chunk_days: int) -> pa.Table:
    """Return the feed and date range of each API call needed for one location."""
    days, feed_chunks = (
        start_date + timedelta(n) for n in range((end_date - start_date).days + 1)
    ), []
    for _, month_group in groupby(days, lambda day: day.month):
        month_days = list(month_group)
        feed_chunks += [
            (AIR, month_days),
            *((WEATHER, chunk) for chunk in batched(month_days, chunk_days)),
        ]
    rows = [
        {"feed": feed.name, "start_date": dates[0], "end_date": dates[-1]}
        for feed, dates in feed_chunks
    ]
    return pa.Table.from_pylist(rows, _PERIOD)


def _hash_values(*values: object) -> int:
    digest = hashlib.blake2b(
        " ".join(map(str, values)).encode(), digest_size=8
    ).digest()
    return int.from_bytes(digest, signed=True)
