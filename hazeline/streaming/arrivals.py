"""Helpers for streaming from an inbox directory and replaying archived rows into one."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazeline.schemas import FEEDS, Feed
from hazeline.sources.files import Folder
from hazeline.sources.monthly_store import MonthlyStore
from hazeline.workspace import run_concurrently

BATCH_BYTES = 4 << 30
REPLAY_DELIVERIES = 2
COMPACTION_INTERVAL_SETTING = "spark.hazeline.compactEveryBatches"
DEFAULT_COMPACTION_INTERVAL = 100


class Archive(NamedTuple):
    """Historical rows, their schema, and the inbox to replay them into."""

    rows: DataFrame
    schema: str
    inbox: str


def read_inbox_stream(
    spark: SparkSession, inbox: str, schema: str, max_bytes: int | None = BATCH_BYTES
) -> DataFrame:
    """Stream the Parquet files that arrive in `inbox`, oldest first, with an explicit schema.

    Each micro-batch reads up to `max_bytes`, but always at least one file. The backlog after an
    outage is therefore processed and committed in batches that the cluster can handle.
    """
    Folder(spark, inbox).create()
    rate_limit = {"maxBytesPerTrigger": max_bytes} if max_bytes else {}
    return spark.readStream.schema(schema).options(**rate_limit).parquet(inbox)


def union_feeds(air: DataFrame, weather: DataFrame) -> DataFrame:
    """Union both feeds into one stream, with a ``feed`` column identifying the source."""
    air, weather = (
        s.withColumn("feed", F.lit(f.name)) for f, s in zip(FEEDS, (air, weather))
    )
    return air.unionByName(weather, allowMissingColumns=True)


def get_completed_months(store: MonthlyStore) -> list[str]:
    """Return the stored months before the current one, which is still too active to compact."""
    return [month for month in store.months() if month < f"{datetime.now(UTC):%Y_%m}"]


def start_micro_batches(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    root: str,
    interval: str | None = None,
    compact: Callable[[], None] = lambda: None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run `process_batch` on each micro-batch, checkpointing to ``root/_progress``.

    With a trigger `interval`, such as ``"5 minutes"``, the query keeps running. Otherwise it
    processes the available data and stops; the next run resumes from the checkpoint.

    Micro-batches produce small files, so `compact` is called every 100 batches, or as configured
    by the session's `COMPACTION_INTERVAL_SETTING`.
    """
    compaction_interval = int(
        stream.sparkSession.conf.get(
            COMPACTION_INTERVAL_SETTING, str(DEFAULT_COMPACTION_INTERVAL)
        )
    )

    def process_and_compact(batch: DataFrame, batch_id: int) -> None:
        process_batch(batch, batch_id)
        if (batch_id + 1) % compaction_interval == 0:
            compact()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_and_compact)
        .option("checkpointLocation", f"{root}/_progress")
        .trigger(**trigger)
        .start()
    )


def compact_feed_stores(
    spark: SparkSession, root: str, feeds: Sequence[Feed] = FEEDS
) -> None:
    """Compact the completed months of the raw stores under `root`."""
    for feed in feeds:
        store = MonthlyStore.of_feed(spark, root, feed)
        store.compact(get_completed_months(store))


def set_aside(rows: DataFrame, path: str, batch_id: int) -> None:
    """Quarantine a batch's rejected rows. A replayed batch overwrites its own partition."""
    rows.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def replay(
    archives: Sequence[Archive],
    start_query: Callable[..., StreamingQuery],
    num_chunks: int = REPLAY_DELIVERIES,
    time_col: str = "fetched_at",
) -> None:
    """Run a streaming job over archived rows in their original arrival order.

    All `archives` are split at the same `time_col` boundaries into `num_chunks` chunks of similar
    size. After each chunk is written, `start_query` is called with one stream per archive and runs
    until it has caught up, so the query never sees a partially written chunk.
    """
    times = reduce(
        DataFrame.union, (archive.rows.select(time_col) for archive in archives)
    )
    spark = times.sparkSession
    fractions = [i / num_chunks for i in range(num_chunks)]
    quantiles = F.percentile_approx(time_col, fractions, 100).cast("array<string>")
    bounds = [
        F.lit(q).cast("timestamp_ntz")
        for q in (times.select(quantiles).first()[0] or [])[1:]
    ]
    chunk_expr = sum(
        ((F.col(time_col) >= bound).cast("int") for bound in bounds), F.lit(0)
    )

    def write_chunk(archive: Archive, chunk_id: int) -> None:
        archive.rows.filter(chunk_expr == chunk_id).write.mode("append").parquet(
            archive.inbox
        )

    for chunk_id in range(len(bounds) + 1):
        run_concurrently(
            spark, (partial(write_chunk, archive, chunk_id) for archive in archives)
        )
        start_query(
            *(read_inbox_stream(spark, a.inbox, a.schema, None) for a in archives)
        ).awaitTermination()
