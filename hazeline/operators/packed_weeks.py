"""Losslessly pack a location's week into one row that native Spark expressions can decode.

A packed row has ``location_id`` and the week start as ``datetime``, so it can be joined and
partitioned like an hourly row. Measures use frame-of-reference encoding: `encode_decimals` codes
are stored as offsets from the weekly minimum. Low and high bytes are stored separately because the
high bytes are mostly zero and compress well in a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.operators.packing import (
    MAX_CODE,
    to_bit_matrix,
    encode_decimals,
    coalesce_batches,
    sort_key,
)
from hazeline.schemas import HOUR_KEY

_HOUR_MICROS = 3_600_000_000
_WEEK_MICROS = 168 * _HOUR_MICROS
# Value arrays are column-major. The first column holds the hour offset from the week start.
_PACKED_COLUMN_TYPES = {
    "_hours": "int",
    "_low": "array<tinyint>",
    "_high": "array<smallint>",
    "_odd": "array<double>",
    "_scales": "array<double>",
}
# Prefix for non-double columns, which are stored as unencoded arrays.
_PLAIN_PREFIX = "_plain_"


def is_packed(df: DataFrame) -> bool:
    return set(_PACKED_COLUMN_TYPES) <= set(df.columns)


def hour_count(df: DataFrame) -> Column:
    """Return an aggregate expression that counts the hours in `df`, whether packed or not."""
    return F.expr("ifnull(sum(_hours), 0)" if is_packed(df) else "count(*)")


def pack_weeks(hourly: DataFrame) -> DataFrame:
    """Pack each batch by location and week. There is no shuffle, so a week may span several rows."""
    dtypes = dict(hourly.drop(*HOUR_KEY).dtypes)
    measures = [name for name, dtype in dtypes.items() if dtype == "double"]
    plain_columns = [name for name in dtypes if name not in measures]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _pack_batch(batch, measures, plain_columns)
            for batch in coalesce_batches(batches)
        )

    fields = [
        *(
            f"{name} {dtype}"
            for name, dtype in (
                *hourly.select(*HOUR_KEY).dtypes,
                *_PACKED_COLUMN_TYPES.items(),
            )
        ),
        f"_bases struct<{', '.join(f'{name}: int' for name in ('datetime', *measures))}>",
        *(f"{_PLAIN_PREFIX}{name} array<{dtypes[name]}>" for name in plain_columns),
    ]
    return hourly.mapInArrow(pack, ", ".join(fields))


def unpack_weeks(weeks: DataFrame) -> DataFrame:
    """Unpack `pack_weeks` output into hourly rows, keeping any columns added after packing."""

    def decode_expr(column_index: int, name: str) -> str:
        array_index = f"{column_index} * _hours + _at"
        code = f"_bases.{name} + 256 * _high[{array_index}] + _low[{array_index}]"
        return f"coalesce(_odd[{array_index}], ({code}) / _scales[{column_index}])"

    encoded_columns = weeks.schema["_bases"].dataType.names
    exprs = {
        name: decode_expr(index, name) for index, name in enumerate(encoded_columns)
    }
    exprs["datetime"] = f"datetime + INTERVAL 1 HOUR * {exprs['datetime']}"
    plain_columns = [name for name in weeks.columns if name.startswith(_PLAIN_PREFIX)]
    exprs |= {
        name.removeprefix(_PLAIN_PREFIX): f"{name}[_at]" for name in plain_columns
    }
    struct_fields = ", ".join(f"{expr} AS {name}" for name, expr in exprs.items())
    passthrough = (
        c
        for c in weeks.columns
        if c not in ("datetime", "_bases", *_PACKED_COLUMN_TYPES, *plain_columns)
    )
    inline_expr = (
        f"inline(transform(sequence(0, _hours - 1), _at -> struct({struct_fields})))"
    )
    return weeks.selectExpr(*passthrough, inline_expr)


def _pack_batch(
    batch: pa.RecordBatch, measures: Sequence[str], plain_columns: Sequence[str]
) -> pa.RecordBatch:
    batch = batch.sort_by([(name, "ascending") for name in HOUR_KEY])
    location_codes = (
        batch["location_id"].dictionary_encode(null_encoding="encode").indices
    )
    week, offset_micros = np.divmod(sort_key(batch["datetime"]), _WEEK_MICROS)
    boundaries = (
        np.flatnonzero(np.diff([sort_key(location_codes), week]).any(axis=0)) + 1
    )
    offsets = np.array([0, *boundaries, len(batch)], np.int32)
    starts, sizes = offsets[:-1], np.diff(offsets)

    bits, valid = to_bit_matrix(
        [pa.array(offset_micros / _HOUR_MICROS), *(batch[name] for name in measures)]
    )
    codes, scales, exact = encode_decimals(bits)
    bases = np.minimum.reduceat(
        np.where(valid & exact, codes, MAX_CODE), starts, axis=1
    )
    deltas = np.where(valid & exact, codes - bases.repeat(sizes, axis=1), 0)

    def flatten_by_week(matrix: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [matrix[:, start:end].ravel() for start, end in pairwise(offsets)]
        )

    def to_list_array(values: pa.Array, null_mask: pa.Array | None = None) -> pa.Array:
        return pa.ListArray.from_arrays(offsets * len(bits), values, mask=null_mask)

    first_keys = batch.select(HOUR_KEY).take(starts)
    week_starts = pa.array(
        week[starts] * _WEEK_MICROS, mask=np.asarray(first_keys["datetime"].is_null())
    )
    low_bytes = pa.array(
        flatten_by_week(((deltas & 255) - 128).astype(np.int8)),
        mask=flatten_by_week(~valid),
    )
    unencoded = pa.array(flatten_by_week(bits.view(float)), mask=flatten_by_week(exact))
    columns = {
        "location_id": first_keys["location_id"],
        "datetime": week_starts.view(first_keys["datetime"].type),
        "_hours": sizes,
        "_low": to_list_array(low_bytes),
        "_high": to_list_array(
            pa.array(flatten_by_week((deltas >> 8).astype(np.int16)))
        ),
        "_odd": to_list_array(
            unencoded, pa.array(np.logical_and.reduceat(exact.all(axis=0), starts))
        ),
        "_scales": pa.repeat(scales.ravel().tolist(), len(starts)),
        "_bases": pa.StructArray.from_arrays(
            list((bases + 128).astype(np.int32)), ["datetime", *measures]
        ),
    }
    plain_arrays = {
        _PLAIN_PREFIX + name: pa.ListArray.from_arrays(offsets, batch[name])
        for name in plain_columns
    }
    return pa.record_batch(columns | plain_arrays)
