"""Streaming ingestion into the monthly stores. The first value for an hour is never overwritten."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazeline.functions.numeric import finite_columns
from hazeline.operators.periods import LOOKBACK_DAYS, is_late
from hazeline.operators.readings import earliest_readings
from hazeline.schemas import FEEDS, HOUR_KEY, Feed
from hazeline.sources.monthly_store import MonthlyStore
from hazeline.sources.payloads import decode, first_hours, get_invalid_responses
from hazeline.streaming.arrivals import (
    compact_feed_stores,
    set_aside,
    start_micro_batches,
)
from hazeline.workspace import run_concurrently, materialize


def ingest_responses(
    responses: DataFrame, root: str, interval: str | None = None
) -> StreamingQuery:
    """Decode a stream of responses into both stores under `root`, with no lateness limit.

    Invalid responses are quarantined in ``root/invalid_responses``.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        decoded = materialize(decode(batch.dropDuplicates(["response_id"])))

        def insert_feed(feed: Feed) -> None:
            deduplicated = first_hours(decoded, feed, ["fetched_at", "response_id"])
            MonthlyStore.of_feed(spark, root, feed).insert_absent(deduplicated)

        quarantine = partial(
            set_aside,
            get_invalid_responses(decoded),
            f"{root}/invalid_responses",
            batch_id,
        )
        run_concurrently(
            spark, [quarantine, *(partial(insert_feed, feed) for feed in FEEDS)]
        )

    compact = partial(compact_feed_stores, responses.sparkSession, root)
    return start_micro_batches(responses, process_batch, root, interval, compact)


def ingest_polls(
    readings: DataFrame,
    feed: Feed,
    root: str,
    interval: str | None = None,
    lookback_days: int = LOOKBACK_DAYS,
) -> StreamingQuery:
    """Ingest a stream of overlapping polls into a feed's store under `root`.

    Readings that arrive after the lookback window go to ``root/late_readings`` for backfill.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        store = MonthlyStore.of_feed(batch.sparkSession, root, feed)
        late = is_late(lookback_days)
        writes = [
            partial(store.insert_absent, earliest_readings(batch.filter(~late), feed)),
            partial(
                set_aside,
                batch.filter(late).distinct(),
                f"{root}/late_readings",
                batch_id,
            ),
        ]
        run_concurrently(batch.sparkSession, writes)

    compact = partial(compact_feed_stores, readings.sparkSession, root, [feed])
    return start_micro_batches(readings, process_batch, root, interval, compact)


def deduplicate_polls(
    readings: DataFrame,
    feed: Feed,
    lookback_days: int = LOOKBACK_DAYS,
    days_ahead: int = 1,
) -> DataFrame:
    """Deduplicate a stream of overlapping polls by location and hour, for sinks that cannot.

    State for an hour is retained for as long as a poll can return it: from `days_ahead` days
    before its date to the end of the lookback window. Rows outside that range are dropped. The
    first batch containing an hour wins, but the row chosen within a batch is nondeterministic.
    """
    is_early = F.expr(f"datediff(date(datetime), date(fetched_at)) > {days_ahead}")
    fetch_day = F.expr("timestamp_seconds(86400L * unix_date(date(fetched_at)))")
    return (
        readings.filter(~is_late(lookback_days) & ~is_early)
        .withColumns(finite_columns(*feed.measures) | {"_day": fetch_day})
        .withWatermark("_day", f"{days_ahead + lookback_days + 1} days")
        .dropDuplicatesWithinWatermark(HOUR_KEY)
        .drop("_day")
    )
