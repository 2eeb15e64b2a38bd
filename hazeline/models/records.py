"""Convert Arrow rows containing model-sized arrays to plain dictionaries."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def records(rows: pa.RecordBatch | pa.Table) -> Iterator[dict]:
    """Yield each row as a dictionary, converting numeric and temporal arrays to NumPy arrays.

    ``to_pandas`` would do the same, but it reads past the buffers of the empty nested arrays that
    the JVM sends, which can crash the process.
    """
    for cells in zip(*rows.columns):
        yield dict(zip(rows.column_names, map(_cell_to_python, cells)))


def _cell_to_python(cell: pa.Scalar) -> object:
    if cell.is_valid and pa.types.is_struct(cell.type):
        return {name: _cell_to_python(field) for name, field in cell.items()}
    if cell.is_valid and pa.types.is_list(cell.type):
        if pa.types.is_primitive(cell.type.value_type):
            return cell.values.to_numpy(zero_copy_only=False)
        return [_cell_to_python(item) for item in cell.values]
    return cell.as_py()
