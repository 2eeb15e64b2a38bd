"""Pack time series into one Spark row per segment and process those rows with NumPy."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazeline.models.records import records
from hazeline.operators.segments import Segments, split_into_segments
from hazeline.schemas import HOUR_KEY
from hazeline.workspace import materialize, repartition_by_keys

_ROWS_PER_BATCH = 64


def complete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop hours missing any of `columns`. Models treat the rest as consecutive, ignoring gaps."""
    return df.select(*HOUR_KEY, *columns).dropna(subset=list(columns))


def pack_blocks(
    df: DataFrame, keys: Sequence[str], before: int, after: int = 0
) -> DataFrame:
    """Materialize one row per series and segment, with its ``hours`` and row-major ``values``.

    `df` must have the series `keys`, ``datetime`` and an array column ``value``. A block's arrays
    start at offset ``first_row`` of the series and include the padding. The segment's non-padding
    rows run from ``own_from`` (inclusive) to ``own_to`` (exclusive).
    """
    segments = split_into_segments(df, keys, before=before, after=after)
    return materialize(build_blocks(segments, before, after))


def build_blocks(segments: Segments, before: int, after: int) -> DataFrame:
    """Build the rows of `pack_blocks` without materializing them, partitioned for `join_blocks`."""
    block_key = segments.timeline.keys
    start = f"segment * {segments.size}"
    end = f"(segment + 1) * {segments.size}"
    points = F.expr("sort_array(collect_list(struct(row_id, datetime, value))) AS at")
    return (
        segments.rows.where(
            f"row_id >= {start} - {before} AND row_id < {end} + {after}"
        )
        .groupBy(*block_key, "series_rows")
        .agg(F.min("row_id").alias("first_row"), points)
        .selectExpr(
            *block_key,
            "first_row",
            f"int({start} - first_row) AS own_from",
            f"int(least({end}, series_rows) - first_row) AS own_to",
            f"{end} >= series_rows AS is_last",
            "at.datetime AS hours",
            "flatten(at.value) AS values",
        )
    )


def replicate_per_block(df: DataFrame, blocks: DataFrame) -> DataFrame:
    """Replicate each row of `df` for every ``segment`` of its series."""
    block_key = _block_key(blocks)
    return df.join(blocks.select(*block_key), block_key[:-1])


def join_blocks(
    df: DataFrame, blocks: DataFrame, tasks: int | None = None
) -> DataFrame:
    """Join rows to their block. The join key includes the segment, so long series span tasks."""
    join_key = _block_key(blocks)
    df = df.repartition(tasks, *join_key) if tasks else df
    return _repartition_by_keys(blocks, join_key, tasks).join(
        df.hint("merge"), join_key
    )


def _repartition_by_keys(
    df: DataFrame, keys: Sequence[str], tasks: int | None
) -> DataFrame:
    return df.repartition(tasks, *keys) if tasks else repartition_by_keys(df, *keys)


def _block_key(blocks: DataFrame) -> list[str]:
    return blocks.columns[: blocks.columns.index("segment") + 1]


def collect_block_summaries(
    summaries: DataFrame,
    keys: Sequence[str],
    *columns: str,
    shared: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Collect each series' block summary `columns` into the array ``parts``, ordered by segment.

    Summaries are small, and a year of hourly data produces about two. `shared` columns are
    constant within a series and are kept once.
    """
    parts = F.sort_array(F.collect_list(F.struct("segment", *columns))).alias("parts")
    shared_aggs = (F.first(name).alias(name) for name in shared)
    return (
        _repartition_by_keys(summaries, keys, tasks)
        .groupBy(*keys)
        .agg(parts, *shared_aggs)
    )


@dataclass(frozen=True)
class Block:
    """One standardized segment. `own` indexes the non-padding rows of `signals` and `inputs`."""

    signals: np.ndarray
    inputs: np.ndarray
    own: np.ndarray
    first_row: int

    @classmethod
    def of(cls, row: dict, signal_count: int) -> Block:
        """Build a block from a `pack_blocks` row that also has per-column ``mean`` and ``scale``.

        If the row has a length ``n``, the series is treated as ending after that many rows.
        """
        values = (row["values"].reshape(-1, len(row["mean"])) - row["mean"]) / row[
            "scale"
        ]
        end = (
            min(row["own_to"], row["n"] - row["first_row"])
            if "n" in row
            else row["own_to"]
        )
        indices = np.arange(row["own_from"], end)
        return cls(
            values[:, :signal_count],
            values[:, signal_count:],
            indices,
            row["first_row"],
        )

    @property
    def positions(self) -> np.ndarray:
        """The positions of the non-padding rows in the full series."""
        return self.own + self.first_row

    def signals_back(self, lag: int) -> np.ndarray:
        """Return the signals `lag` rows before each non-padding row, clamped to the first row."""
        if self.first_row > 0 and lag > self.own[0]:
            raise ValueError(
                f"A model looks {lag} rows back, further than its block is padded"
            )
        return self.signals.take(self.own - lag, axis=0, mode="clip")

    def inputs_at(self, offset: int) -> np.ndarray:
        """Return the inputs `offset` rows after each non-padding row, clamped to the end rows."""
        return self.inputs.take(self.own + offset, axis=0, mode="clip")


def flat_map_rows(
    df: DataFrame,
    keep_cols: Sequence[str],
    func: Callable[[dict], Iterable[dict]],
    added_ddl: str,
) -> DataFrame:
    """Flat-map `func` over the rows, returning `keep_cols` and the columns declared in `added_ddl`.

    Each row represents a whole block or series, and its arrays are passed as NumPy arrays.
    Overflow is not an error here: it yields non-finite values, which mark a fit as failed.
    """
    schema = StructType([*df.select(*keep_cols).schema, *StructType.fromDDL(added_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(
            chain.from_iterable(map(records, batches)), _ROWS_PER_BATCH
        ):
            with np.errstate(all="ignore"):
                results = [
                    {name: row[name] for name in keep_cols} | result
                    for row in chunk
                    for result in func(row)
                ]
            yield pa.RecordBatch.from_pylist(results, schema=arrow_schema)

    return df.mapInArrow(map_partition, schema)
