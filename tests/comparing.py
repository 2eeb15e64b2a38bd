"""Helpers for comparing actual and expected query results, ignoring row order."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hazeline.queries.definitions import load_query_sql

Query = Callable[[SparkSession, str], DataFrame]

RESULTS_PATH = Path(__file__).parents[1] / "docs" / "results.md"


def run_sql(statement: str, folder: str) -> pa.Table:
    """Run a statement in DuckDB, with a view for each table in `folder`."""
    with duckdb.connect() as conn:
        for path in Path(folder).glob("*.parquet"):
            conn.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
            )
        return pa.table(conn.sql(statement))


def run_reference_query(name: str, folder: str) -> pa.Table:
    """Return a query's expected result by running its SQL definition in DuckDB."""
    return run_sql(load_query_sql(name), folder)


def checked(query: Query, spark: SparkSession, folder: str) -> pa.Table:
    """Return a query's result after validating its schema and unique key against the docs."""
    section_pattern = (
        rf"### {query.__name__}\n.*?- Key: (.*?)\n- Columns: (.*?)\n(?!  )"
    )
    key_columns, schema_ddl = re.search(
        section_pattern, RESULTS_PATH.read_text(), re.DOTALL
    ).groups()
    df = query(spark, folder)
    assert df.schema.simpleString() == StructType.fromDDL(schema_ddl).simpleString()
    result = df.toArrow()
    assert len(result.group_by(key_columns.split(", ")).aggregate([])) == len(result)
    return result


@contextmanager
def side_by_side(
    spark: SparkSession, folder: str, queries: Iterable[Query]
) -> Iterator[Callable[[str], pa.Table]]:
    """Run `queries` in a thread pool and yield a function that waits for a result by query name.

    Planning dominates query time on small tables, so running them concurrently saves minutes.
    """
    with ThreadPoolExecutor(4) as pool:
        futures = {q.__name__: pool.submit(checked, q, spark, folder) for q in queries}
        yield lambda name: futures[name].result()
        pool.shutdown(cancel_futures=True)


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-7
) -> None:
    """Assert equality after sorting by non-nested columns; floats may differ by `tolerance`."""
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert len(actual) == len(expected)
    scalar_columns = [f.name for f in actual.schema if not pa.types.is_nested(f.type)]
    sort_columns = sorted(
        scalar_columns, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    sort_keys = [(name, "ascending") for name in sort_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_values(actual[name], expected[name], name, tolerance)


def _assert_same_values(actual, expected, name: str, tolerance: float) -> None:
    np.testing.assert_array_equal(
        actual.is_null(), expected.is_null(), f"nulls of {name}"
    )
    if pa.types.is_list(actual.type):
        lengths = (pc.list_value_length(values) for values in (actual, expected))
        _assert_same_values(*lengths, f"lengths of {name}", tolerance)
        _assert_same_values(
            pc.list_flatten(actual), pc.list_flatten(expected), name, tolerance
        )
    elif pa.types.is_floating(actual.type):
        doubles = (
            values.drop_null().cast(pa.float64()) for values in (actual, expected)
        )
        np.testing.assert_allclose(
            *doubles, rtol=0, atol=tolerance, equal_nan=False, err_msg=name
        )
    else:
        np.testing.assert_array_equal(actual.drop_null(), expected.drop_null(), name)
