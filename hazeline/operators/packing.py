"""Lossless block compression for hourly rows.

Measures have few decimal places and change little between hours. Shuffle compression cannot exploit
either property in row-oriented doubles, so blocks store them as columns of small integers.
Values that do not round-trip bit for bit are stored unencoded.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

# Number of rows a task sorts at a time to group them by location.
_COALESCED_BATCH_ROWS = 131_072
_SCALES = 10.0 ** np.arange(5)
_SCALE_SAMPLE_ROWS = 128
MAX_CODE = 2**21
_CODEC, _LEVEL = "zstd", 1
_SIZE_BYTES = 8


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine record batches into larger ones, skipping empty batches."""
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(map(len, buffer)) >= _COALESCED_BATCH_ROWS:
            yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
            buffer = []
    if buffer:
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()


def sort_key(column: pa.Array) -> np.ndarray:
    """Convert IDs or timestamps to integer sort keys, with nulls last."""
    return column.cast(pa.int64()).fill_null(np.iinfo(np.int64).max).to_numpy()


def to_bit_matrix(columns: Sequence[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit columns as a (columns, rows) int64 matrix (0 for null) and a validity mask."""
    bits = [column.view(pa.int64()).fill_null(0).to_numpy() for column in columns]
    return np.array(bits), np.array(
        [np.asarray(column.is_valid()) for column in columns]
    )


def encode_decimals(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode doubles from `to_bit_matrix` as scaled integers.

    Return the codes, each column's scale, and a mask of values that round-trip exactly. Inexact
    values get code 0. Scales are chosen from a sample of rows and affect only the encoded size.
    """

    def quantize(bits: np.ndarray, scales: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        values = bits.view(float)
        in_range = np.where(np.abs(values) < MAX_CODE / scales, values, 0)
        codes = np.rint(in_range * scales).astype(np.int64)
        return codes, (codes / scales).view(np.int64) == bits

    _, sample_exact = quantize(
        bits[:, :: bits.shape[1] // _SCALE_SAMPLE_ROWS + 1], _SCALES[:, None, None]
    )
    saved_bits = 64 * sample_exact.mean(axis=2) - np.log2(_SCALES)[:, None]
    scales = _SCALES[saved_bits.argmax(axis=0), None]
    codes, exact = quantize(bits, scales)
    return codes * exact, scales, exact


def compress(batch: pa.RecordBatch) -> bytes:
    """Compress a batch for `decode_block`. Rows sorted by location and time compress best."""
    doubles, integers = _encoded_columns(batch.schema)
    bits, valid = to_bit_matrix([batch[name] for name in doubles + integers])
    measures, int_values = np.split(bits, [len(doubles)])
    codes, scales, exact = encode_decimals(measures)
    deltas = np.diff(np.vstack([codes, int_values]), prepend=0)
    # Zigzag encoding moves the sign to the lowest bit, so a small delta's upper bytes are all zero.
    byte_planes = (
        ((deltas << 1) ^ (deltas >> 63)).reshape(-1, 1).view(np.uint8).T.copy()
    )
    plain_columns = {
        name: batch[name]
        for name in batch.column_names
        if name not in doubles + integers
    }
    data = pickle.dumps(
        (byte_planes, scales, exact, measures[~exact], valid, plain_columns)
    )
    return len(data).to_bytes(_SIZE_BYTES) + pa.Codec(_CODEC, _LEVEL).compress(
        data, asbytes=True
    )


def decode_block(block: bytes, schema: pa.Schema) -> pa.RecordBatch:
    data = pa.decompress(
        block[_SIZE_BYTES:], int.from_bytes(block[:_SIZE_BYTES]), _CODEC
    )
    byte_planes, scales, exact, unencoded, valid, columns = pickle.loads(data)
    zigzag = np.stack(byte_planes, axis=1).view(np.uint64).reshape(valid.shape)
    bits = ((zigzag >> 1) ^ -(zigzag & 1)).view(np.int64).cumsum(axis=1)
    measures = bits[: len(scales)]
    measures[:] = (measures / scales).view(np.int64)
    measures[~exact] = unencoded
    doubles, integers = _encoded_columns(schema)
    for name, values, is_valid in zip(doubles + integers, bits, valid):
        null_mask = None if is_valid.all() else ~is_valid
        columns[name] = pa.array(values, mask=null_mask).view(schema.field(name).type)
    return pa.record_batch([columns[name] for name in schema.names], schema.names)


def _encoded_columns(schema: pa.Schema) -> tuple[list[str], list[str]]:
    doubles = [field.name for field in schema if pa.types.is_float64(field.type)]
    integers = [
        f.name for f in schema if f.type == pa.int64() or pa.types.is_timestamp(f.type)
    ]
    return doubles, integers
