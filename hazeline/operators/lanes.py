"""Repartition hourly rows by month and location, shuffling them as compressed blocks.

The shuffle partitions are called *lanes*. Their number depends on row count rather than shuffle
size, so work per task is bounded regardless of compression ratio. Large months are split across
lanes by location and small months share a lane, so each task writes to only a few directories.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from hazeline.operators.packing import (
    compress,
    decode_block,
    coalesce_batches,
    sort_key,
)

LANE_COLUMN = "_lane"
LANE_ROWS_SETTING = "spark.hazeline.laneRows"
DEFAULT_LANE_ROWS = 262_144

# To keep all cores busy, lanes may shrink to this fraction of their target size.
_MIN_SHARE = 1 / 4
_BLOCK_ROWS = 8192


def lane_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of partitions to use for `row_count` hourly rows."""
    full_lanes = row_count / int(
        spark.conf.get(LANE_ROWS_SETTING, str(DEFAULT_LANE_ROWS))
    )
    return math.ceil(
        max(
            full_lanes,
            min(full_lanes / _MIN_SHARE, spark.sparkContext.defaultParallelism),
            1,
        )
    )


def month_number(column: str = "datetime") -> str:
    return f"year({column}) * 12 + month({column})"


@dataclass(frozen=True)
class Lanes:
    """Maps each key in `parts` (a month or month bucket) to the lanes between adjacent `edges`."""

    part: Column
    parts: np.ndarray
    edges: np.ndarray
    count: int

    @classmethod
    def of(
        cls, df: DataFrame, bucket: Column | None = None, month: str = month_number()
    ) -> Lanes:
        """Plan evenly sized lanes for `df`. Eagerly counts rows by `month` and `bucket`."""
        key_expr = F.expr(f"shiftleft(bigint({month}), 32)") + (
            0 if bucket is None else bucket
        )
        key_expr = F.coalesce(key_expr, F.lit(0))
        keys, sizes = np.array(
            sorted(df.groupBy(key_expr).count().collect()) or [(0, 1)]
        ).T
        num_lanes = lane_count(df.sparkSession, int(sizes.sum()))
        return cls(
            key_expr,
            keys,
            np.append(0, sizes.cumsum()) / sizes.sum() * num_lanes,
            num_lanes,
        )

    def deal(self, df: DataFrame, earliest: str | None = None) -> DataFrame:
        """Add `LANE_COLUMN` and repartition by it, keeping each location's month in one partition.

        Aggregations, windows and joins whose keys include `LANE_COLUMN` need no further shuffle.
        If `earliest` is set, each batch keeps only the first row by that column per location and
        hour, which removes most duplicates before the shuffle.
        """
        keys = self.parts
        edges = self.edges
        num_lanes = self.count
        columns = df.columns
        schema = to_arrow_schema(df.schema)

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in coalesce_batches(batches):
                key_indices = np.searchsorted(keys[:-1], batch["_part"].to_numpy())
                positions = (
                    edges[key_indices]
                    + np.diff(edges)[key_indices] * batch["_share"].to_numpy()
                )
                lane_ids = np.minimum(positions.astype(np.int32), num_lanes - 1)
                blocks, data = _block_row_indices(
                    batch, lane_ids, earliest
                ), batch.select(columns)
                payloads = [compress(data.take(block)) for block in blocks]
                yield pa.record_batch(
                    {
                        LANE_COLUMN: lane_ids[[block[0] for block in blocks]],
                        "block": payloads,
                    }
                )

        @F.arrow_udf(ArrayType(df.schema.toNullable()))
        def unpack(identical_blocks: pa.Array) -> pa.Scalar:
            decoded = decode_block(
                identical_blocks[0].as_py(), schema
            ).to_struct_array()
            return pa.ListArray.from_arrays([0, len(decoded)], decoded)[0]

        normalized_hash = F.expr(f"hash(bigint(location_id)) / {2**32}D + 0.5D")
        keyed = df.withColumns({"_part": self.part, "_share": normalized_hash})
        shuffled = keyed.mapInArrow(
            pack, f"{LANE_COLUMN} int, block binary"
        ).repartitionById(num_lanes, LANE_COLUMN)
        # Spark preserves output partitioning across a window UDF, but not across a scalar UDF.
        decoded = unpack("block").over(Window.partitionBy(LANE_COLUMN, "block"))
        return shuffled.select(LANE_COLUMN, decoded.alias("rows")).select(
            LANE_COLUMN, F.inline("rows")
        )


def _block_row_indices(
    batch: pa.RecordBatch, lane_ids: np.ndarray, earliest: str | None
) -> list[np.ndarray]:
    """Split row indices into single-lane blocks, grouped by location and sorted by time."""
    location_codes = (
        batch["location_id"].dictionary_encode(null_encoding="encode").indices
    )
    sort_keys = np.array(
        [sort_key(batch["datetime"]), sort_key(location_codes), lane_ids]
    )
    order = np.lexsort(
        [sort_key(batch[earliest]), *sort_keys] if earliest else sort_keys
    )
    if earliest:
        order = order[np.append(True, np.diff(sort_keys[:, order]).any(axis=0))]
    lane_bounds = pairwise(
        [0, *(np.flatnonzero(np.diff(lane_ids[order])) + 1), len(order)]
    )
    return [
        order[start : min(start + _BLOCK_ROWS, lane_end)]
        for lane_start, lane_end in lane_bounds
        for start in range(lane_start, lane_end, _BLOCK_ROWS)
    ]
