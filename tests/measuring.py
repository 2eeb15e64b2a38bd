"""Helpers for collecting task input and shuffle metrics from the Spark event log."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import SparkSession


@contextmanager
def shuffled_rows(
    spark: SparkSession, scans: bool = False
) -> Iterator[list[list[int]]]:
    """Yield a list populated on exit with shuffle records read per task, grouped by stage.

    If `scans` is true, the counts also include records read from files.
    """

    def count_records_read(metrics: dict) -> int:
        input_records = scans * metrics["Input Metrics"]["Records Read"]
        return metrics["Shuffle Read Metrics"]["Total Records Read"] + input_records

    stage_rows = []
    with _capture_task_metrics(spark) as metrics_by_stage:
        yield stage_rows
    stage_rows.extend(
        list(map(count_records_read, stage)) for stage in metrics_by_stage.values()
    )


@contextmanager
def shuffled_bytes(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list populated on exit with shuffle bytes written per stage."""
    stage_bytes = []
    with _capture_task_metrics(spark) as metrics_by_stage:
        yield stage_bytes
    for stage in metrics_by_stage.values():
        stage_bytes.append(
            sum(
                task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in stage
            )
        )


@contextmanager
def _capture_task_metrics(spark: SparkSession) -> Iterator[dict[int, list[dict]]]:
    """Capture task metrics for the `with` block only; a full session log would take gigabytes."""
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    metrics_by_stage = defaultdict(list)
    with TemporaryDirectory() as log_dir:
        conf = jvm.org.apache.spark.SparkConf(False).set(
            "spark.eventLog.compress", "false"
        )
        listener_args = (
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
            sc.hadoopConfiguration(),
        )
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "test", jvm.scala.Option.empty(), *listener_args
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield metrics_by_stage
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        for file in Path(log_dir).rglob("events_*"):
            for event in map(json.loads, file.read_bytes().splitlines()):
                if event.get("Task Metrics", {}).get("Shuffle Read Metrics"):
                    metrics_by_stage[event["Stage ID"]].append(event["Task Metrics"])
