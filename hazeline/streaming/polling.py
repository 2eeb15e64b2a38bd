"""The polling job: keep both raw stores up to date, and report row counts for each poll.

A poll is the rows of one feed that share a location and fetch time. Its rows may span batches and
may be delivered twice, so counts are never summed across batches. Instead, a ledger records each
polled hour once, and the counts for the polls in a batch are recomputed from it.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazeline.functions.times import month_tag
from hazeline.operators.periods import LOOKBACK_DAYS, is_late
from hazeline.operators.readings import earliest_readings
from hazeline.schemas import FEEDS, HOUR_KEY, Feed
from hazeline.sources.monthly_store import MonthlyStore
from hazeline.streaming.arrivals import (
    union_feeds,
    compact_feed_stores,
    get_completed_months,
    start_micro_batches,
)
from hazeline.workspace import run_concurrently, materialize

POLL_KEY = ["feed", "location_id", "fetched_at"]

_FETCH_KEY = [*HOUR_KEY, "fetched_at"]
_POLL_SCHEMA = "feed string, location_id bigint, fetched_at timestamp_ntz"
_COUNT_EXPRS = {
    "hours_fetched": "count(*)",
    **{
        f"hours_{name}": f"count_if(outcome = '{name}')"
        for name in ("late", "inserted", "known")
    },
}


class FeedPoller:
    """Maintains both feeds' stores, their late rows and the poll report under `root`."""

    def __init__(
        self, spark: SparkSession, root: str, lookback_days: int = LOOKBACK_DAYS
    ) -> None:
        self.root = root
        self._spark = spark
        self._lookback_days = lookback_days
        self._ledger = MonthlyStore(
            spark,
            f"{root}/polled_hours",
            f"{_POLL_SCHEMA}, datetime timestamp_ntz, outcome string",
            key=[*POLL_KEY, "datetime"],
            time="fetched_at",
        )
        self._reports = MonthlyStore(
            spark,
            f"{root}/poll_report",
            ", ".join([_POLL_SCHEMA, *(f"{name} bigint" for name in _COUNT_EXPRS)]),
            key=[*POLL_KEY, "hours_fetched"],
            time="fetched_at",
        )

    def start(
        self, air: DataFrame, weather: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that ingests both streams of polled rows."""
        polls = union_feeds(air, weather)
        return start_micro_batches(
            polls, lambda batch, _: self.update(batch), self.root, interval, self.tidy
        )

    def report(self, months: Collection[str] | None = None) -> DataFrame:
        """Return the number of fetched, late, inserted and already stored hours per poll."""
        return _deduplicate_reports(self._reports.read(months))

    def late_store(self, feed: Feed) -> MonthlyStore:
        """Open the backfill store of deduplicated rows that arrived after the lookback window."""
        path = f"{self.root}/late_{feed.name}"
        return MonthlyStore(self._spark, path, feed.readings_schema, key=_FETCH_KEY)

    def update(self, readings: DataFrame) -> None:
        """Ingest a batch of rows from both feeds, identified by the ``feed`` column."""
        feed_outcomes = run_concurrently(
            self._spark, (partial(self._absorb, readings, f) for f in FEEDS)
        )
        outcomes = materialize(reduce(DataFrame.union, feed_outcomes))
        self._ledger.insert_absent(outcomes)
        polls = outcomes.select(
            *POLL_KEY, month_tag("fetched_at").alias("month_tag")
        ).distinct()
        agg_exprs = (F.expr(f"{expr} AS {name}") for name, expr in _COUNT_EXPRS.items())
        # The ledger co-locates a poll's rows, so they are partially aggregated before the shuffle.
        poll_counts = (
            self._ledger.read_location_months(polls).groupBy(*POLL_KEY).agg(*agg_exprs)
        )
        self._reports.insert_absent(poll_counts.join(polls.select(*POLL_KEY), POLL_KEY))

    def tidy(self) -> None:
        """Compact the completed months of every table."""
        compact_feed_stores(self._spark, self.root)
        for store in (*map(self.late_store, FEEDS), self._ledger):
            store.compact(get_completed_months(store))
        self._reports.compact(get_completed_months(self._reports), _deduplicate_reports)

    def _absorb(self, readings: DataFrame, feed: Feed) -> DataFrame:
        """Store one feed's rows, and return the ``outcome`` of each."""
        store = MonthlyStore.of_feed(self._spark, self.root, feed)
        late = is_late(self._lookback_days)
        feed_df = readings.filter(F.col("feed") == feed.name).select(
            *_FETCH_KEY, *feed.measures
        )
        late_df = feed_df.filter(late).dropDuplicates(_FETCH_KEY)
        inserts = [
            partial(
                store.insert_absent,
                earliest_readings(feed_df.filter(~late), feed, whole=True),
            ),
            partial(self.late_store(feed).insert_absent, late_df),
        ]
        run_concurrently(self._spark, inserts)
        # A row counts as inserted if its key and fetch time are stored; this also holds on replay.
        on_time_df = feed_df.filter(~late).withColumn(
            "month_tag", month_tag("datetime")
        )
        stored_keys = store.read_location_months(on_time_df).selectExpr(
            *_FETCH_KEY, "true AS won"
        )
        outcome = F.when(late, "late").when(F.col("won"), "inserted").otherwise("known")
        fetch_keys = feed_df.select(*_FETCH_KEY).distinct()
        return fetch_keys.join(stored_keys.hint("merge"), _FETCH_KEY, "left").select(
            F.lit(feed.name).alias("feed"), *_FETCH_KEY, outcome.alias("outcome")
        )


def _deduplicate_reports(reports: DataFrame) -> DataFrame:
    """Return the latest counts for each poll.

    A poll is reported again when more of its rows arrive. Counts never decrease, so the maximum
    is the latest.
    """
    return reports.groupBy(*POLL_KEY).agg(
        *(F.max(name).alias(name) for name in _COUNT_EXPRS)
    )
