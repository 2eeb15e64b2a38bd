"""Utilities for checkpointing, join hints, repartitioning and concurrent job submission.

Data that must survive executor loss is written to the directory set in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar
from weakref import WeakSet

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
BROADCAST_ROWS_SETTING = "spark.hazeline.broadcastRows"
DEFAULT_BROADCAST_ROWS = 200_000


class _ProcessLocalSet(WeakSet):
    """A WeakSet that pickles as empty, since task closures include the globals they reference."""

    def __reduce__(self) -> tuple:
        return type(self), ()


_MATERIALIZED: WeakSet[DataFrame] = _ProcessLocalSet()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    Only a local session may leave it unset; it then gets a temporary directory deleted on exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="hazeline-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss.

    A DataFrame already materialized by this function is returned unchanged.
    """
    if df not in _MATERIALIZED:
        get_shared_folder(df.sparkSession)
        df = df.checkpoint()
        _MATERIALIZED.add(df)
    return df


def fits_broadcast(spark: SparkSession, row_count: int) -> bool:
    """Return whether a narrow table with `row_count` rows is within the broadcast threshold."""
    return row_count <= int(
        spark.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )


def with_join_hint(df: DataFrame, row_count: int) -> DataFrame:
    """Hint a broadcast join if the narrow table is small enough, otherwise a sort-merge join."""
    return df.hint(
        "broadcast" if fits_broadcast(df.sparkSession, row_count) else "merge"
    )


def prepare_lookup_table(df: DataFrame) -> DataFrame:
    """Materialize a narrow lookup table and apply `with_join_hint` using its row count.

    Without a hint, Spark relies on compressed file sizes and may broadcast the larger side.
    """
    df = materialize(df)
    return with_join_hint(df, df.count())


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` into the session's full number of shuffle partitions.

    AQE coalesces partitions by byte size. Use this for work that is compute-heavy for its size.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def run_concurrently(
    spark: SparkSession,
    tasks: Iterable[Callable[[], T]],
    max_workers: int | None = None,
) -> list[T]:
    """Run independent Spark jobs concurrently so that stragglers do not leave the cluster idle."""
    tasks = [inheritable_thread_target(spark)(task) for task in tasks]
    with ThreadPoolExecutor(max_workers or len(tasks) or 1) as pool:
        return [future.result() for future in [pool.submit(task) for task in tasks]]
