"""Incremental updates of the PM2.5 lag and rolling features, without rebuilding the dataset.

A late reading affects the next 168 rows, and lateness is unbounded, so in-memory state would have
to hold every location's full history. State is instead kept in a store of readings and an index
of its row counts. Each batch reads only the months around its own readings for each location, and
writes only the rows and counts that those readings change.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazeline.functions.times import month_tag
from hazeline.operators.dataset import PM25_HISTORY, with_pm25_history
from hazeline.operators.features import HISTORY_ROWS
from hazeline.operators.readings import earliest_readings
from hazeline.operators.segments import split_into_segments, flag_months_in_range
from hazeline.schemas import AIR, HOUR_KEY, double_columns_ddl
from hazeline.sources.monthly_store import MONTH_KEY, MonthlyStore
from hazeline.streaming.arrivals import get_completed_months, start_micro_batches
from hazeline.workspace import prepare_lookup_table, materialize

_HOUR_KEY_SCHEMA = "location_id bigint, datetime timestamp_ntz"
_VALUE_COLUMNS = ("pm25", *PM25_HISTORY)


class Pm25Features:
    """The feature table under `root`, and the job that maintains it.

    A corrected row is appended with a higher ``revision``, and readers see only the highest. The
    revision is the number of hours stored for the location. It increases monotonically, and equal
    revisions have equal values, so replaying a batch is idempotent.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = root
        self._readings = MonthlyStore(
            spark,
            f"{root}/readings",
            f"{_HOUR_KEY_SCHEMA}, fetched_at timestamp_ntz, pm25 double",
        )
        # Monthly counts never decrease, so the index is also append-only and readers take the max.
        self._index = MonthlyStore(
            spark,
            f"{root}/month_sizes",
            f"{_HOUR_KEY_SCHEMA}, count bigint",
            key=[*HOUR_KEY, "count"],
        )
        self._revisions = MonthlyStore(
            spark,
            f"{root}/features",
            f"{_HOUR_KEY_SCHEMA}, revision bigint, {double_columns_ddl(_VALUE_COLUMNS)}",
            key=[*HOUR_KEY, "revision"],
        )

    def start(self, air: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a query that updates the features from a stream of air readings."""
        return start_micro_batches(
            air, lambda batch, _: self.update(batch), self.root, interval, self.tidy
        )

    def read(self, months: Collection[str] | None = None) -> DataFrame:
        """Return the latest feature row for each location and hour."""
        return _get_latest_revisions(self._revisions.read(months)).drop("revision")

    def compact(self, months: Collection[str]) -> None:
        """Merge the small files of `months`, and drop their superseded revisions from disk."""
        self._readings.compact(months)
        self._index.compact(months, _get_max_counts)
        self._revisions.compact(months, _get_latest_revisions)

    def tidy(self) -> None:
        """Compact the completed months."""
        self.compact(get_completed_months(self._readings))

    def update(self, readings: DataFrame) -> None:
        """Ingest a batch of air readings and recompute the affected features."""
        incoming = materialize(
            earliest_readings(readings, AIR).select(
                *HOUR_KEY,
                "fetched_at",
                F.col("pm2_5").alias("pm25"),
                month_tag("datetime").alias("month_tag"),
            )
        )
        self._readings.insert_absent(incoming)
        by_month = self._readings.read_location_months(incoming).groupBy(*MONTH_KEY)
        agg_exprs = (F.expr("min(datetime) AS datetime"), F.expr("count(*) AS count"))
        self._index.insert_absent(by_month.agg(*agg_exprs))

        index = _get_max_counts(self._index.read_locations(incoming))
        affected_months = materialize(_get_affected_months(index, incoming))
        # A stored row is new if its key and fetch time match this batch; this also holds on replay.
        fetch_keys = incoming.selectExpr(
            *HOUR_KEY, "fetched_at", "true AS is_new"
        ).hint("merge")
        history = (
            self._readings.read_location_months(affected_months)
            .join(prepare_lookup_table(affected_months), MONTH_KEY)
            .join(fetch_keys, [*HOUR_KEY, "fetched_at"], "left")
            .select(*HOUR_KEY, "pm25", "revision", "is_new")
        )
        segments = split_into_segments(history, before=HISTORY_ROWS)
        last_new_row_id = segments.timeline.running("max(IF(is_new, row_id, NULL))")
        features = with_pm25_history(segments.rows, segments.timeline)
        candidates = features.withColumn(
            "since_new", F.expr(f"row_id - {last_new_row_id}")
        )
        self._revisions.insert_absent(
            segments.trim(candidates).filter(f"since_new <= {HISTORY_ROWS}")
        )


def _get_latest_revisions(stored: DataFrame) -> DataFrame:
    latest_values = (
        F.expr(f"max_by({name}, revision) AS {name}") for name in _VALUE_COLUMNS
    )
    return stored.groupBy(*HOUR_KEY).agg(
        F.max("revision").alias("revision"), *latest_values
    )


def _get_max_counts(index: DataFrame) -> DataFrame:
    agg_exprs = (F.expr("min(datetime) AS datetime"), F.expr("max(count) AS count"))
    return index.groupBy(*MONTH_KEY).agg(*agg_exprs)


def _get_affected_months(index: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return each location's months within `HISTORY_ROWS` rows of a month with incoming data."""
    incoming_months = incoming.selectExpr(*MONTH_KEY, "true AS touched").distinct()
    month_counts = index.join(incoming_months, MONTH_KEY, "left")
    return (
        flag_months_in_range(
            month_counts, "touched", "near", HISTORY_ROWS, HISTORY_ROWS
        )
        .selectExpr("*", "sum(count) OVER (PARTITION BY location_id) AS revision")
        .filter("near")
        .select(*MONTH_KEY, "revision")
    )
