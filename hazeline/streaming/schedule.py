"""Scheduled ingestion: fetch both feeds for each run and store the new hourly records."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazeline.functions.times import month_tag
from hazeline.operators.periods import LOOKBACK_DAYS, WEATHER_CHUNK_DAYS
from hazeline.plans.ingest import REPORT_COUNTS, FetchedRuns, requests_for
from hazeline.schemas import FEEDS, Feed
from hazeline.sources.feeds import Supplier, failed_calls
from hazeline.sources.monthly_store import MonthlyStore
from hazeline.sources.payloads import explode_hourly_rows
from hazeline.streaming.arrivals import (
    compact_feed_stores,
    get_completed_months,
    set_aside,
    start_micro_batches,
)
from hazeline.workspace import run_concurrently, prepare_lookup_table

POLL_INTERVAL = "5 minutes"

_RUN_SCHEMA = (
    "request_id bigint, location_id bigint, requested_at timestamp_ntz, status string"
)


class ScheduledIngest:
    """Streaming ingest job that maintains both feed stores and the run ledger under `root`.

    A run is one ingest request, with the same success criteria as in the batch job. The ledger is
    written last and acts as the commit log: a committed run's API calls are never repeated. A run
    interrupted before its commit is retried and inserts only the missing hourly records.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        supplier: Supplier,
        lookback_days: int = LOOKBACK_DAYS,
        chunk_days: int = WEATHER_CHUNK_DAYS,
    ) -> None:
        self.root = root
        self._spark = spark
        self._supplier = supplier
        self._lookback_days = lookback_days
        self._chunk_days = chunk_days
        schema = ", ".join([_RUN_SCHEMA, *(f"{name} bigint" for name in REPORT_COUNTS)])
        self._ledger = MonthlyStore(
            spark, f"{root}/runs", schema, ["request_id"], "requested_at"
        )

    def poll(
        self, locations: DataFrame, interval: str | None = POLL_INTERVAL
    ) -> StreamingQuery:
        """Ingest all `locations` once per `interval`, or run once and stop if it is None.

        Spark checkpoints each micro-batch's timestamp, so a replay makes the same requests. After
        downtime longer than the lookback window, the first run backfills from the last run's date.
        """
        reader = self._spark.readStream.format("rate-micro-batch")
        ticks_df = reader.load(rowsPerBatch=1, numPartitions=1)
        last_run_date: date | None = None

        def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
            """Ingest one tick. Only the first can be a replay, so later ticks skip ledger reads."""
            nonlocal last_run_date
            for (epoch_micros,) in batch_df.collect():
                now = datetime(1970, 1, 1) + timedelta(microseconds=epoch_micros)
                elapsed = now.date() - (last_run_date or self._last_day_before(now))
                lookback_days = max(self._lookback_days, elapsed.days)
                requests = requests_for(locations, lookback_days=lookback_days, now=now)
                (self._run if last_run_date else self._run_unfinished)(
                    requests, epoch_micros
                )
                last_run_date = now.date()

        timestamps_df = ticks_df.select(F.unix_micros(F.current_timestamp()))
        return start_micro_batches(
            timestamps_df, process_batch, f"{self.root}/_clock", interval, self.tidy
        )

    def follow(
        self, requests: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Process a stream of ingest requests, which must arrive in request-time order."""
        checkpoint_path = f"{self.root}/_requests"
        return start_micro_batches(
            requests, self._run_unfinished, checkpoint_path, interval, self.tidy
        )

    def report(self, months: Collection[str] | None = None) -> DataFrame:
        """Return each completed run with its status and its fetched and inserted record counts.

        API calls without a valid response are recorded in ``root/failed_calls``, keyed by batch ID
        or tick timestamp.
        """
        return self._ledger.read(months).drop("month_tag")

    def tidy(self) -> None:
        """Compact the completed monthly partitions of the feed stores and the ledger."""
        compact_feed_stores(self._spark, self.root)
        self._ledger.compact(get_completed_months(self._ledger))

    def _run_unfinished(self, requests: DataFrame, batch_id: int) -> None:
        pending_df = self._ledger.absent(requests.dropDuplicates(["request_id"])).drop(
            "month_tag"
        )
        if not pending_df.isEmpty():
            self._run(pending_df, batch_id)

    def _run(self, pending_df: DataFrame, batch_id: int) -> None:
        runs = FetchedRuns.of(
            pending_df, self._supplier, self._lookback_days, self._chunk_days
        )
        request_ids_df = prepare_lookup_table(pending_df.select("request_id"))

        def insert_feed_records(feed: Feed) -> DataFrame:
            """Insert missing records and return one row per record stored by these runs.

            Records from earlier attempts are included so that a retry reports the same counts.
            """
            store = MonthlyStore.of_feed(self._spark, self.root, feed)
            hourly_df = explode_hourly_rows(runs.counted, feed, ["location_id"])
            location_months_df = hourly_df.withColumn(
                "month_tag", month_tag("datetime")
            )
            existing_df = (
                store.read_location_months(location_months_df)
                .join(request_ids_df, "request_id")
                .select("request_id")
            )
            inserted_df = store.insert_absent(runs.first_hours(feed)).select(
                "request_id"
            )
            return existing_df.union(inserted_df).withColumn("feed", F.lit(feed.name))

        write_failed_calls = partial(
            set_aside, failed_calls(runs.answers), f"{self.root}/failed_calls", batch_id
        )
        _, *inserted_dfs = run_concurrently(
            self._spark,
            [
                write_failed_calls,
                *(partial(insert_feed_records, feed) for feed in FEEDS),
            ],
        )
        self._ledger.append(
            runs.outcomes(reduce(DataFrame.union, inserted_dfs), "requested_at")
        )

    def _last_day_before(self, now: datetime) -> date:
        recent_runs_df = self._ledger.read(self._ledger.months()[-2:])
        prior_runs_df = recent_runs_df.filter(f"requested_at < TIMESTAMP_NTZ '{now}'")
        return (
            prior_runs_df.selectExpr("date(max(requested_at))").first()[0] or now.date()
        )
