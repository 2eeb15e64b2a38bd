"""Write DataFrames as Parquet, CSV or JSON and read them back with an explicit schema.

Each ``save_`` function overwrites its output path and returns a DataFrame backed by the written
files, so downstream steps avoid recomputing the data.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hazeline.workspace import run_concurrently

SaveFunction = Callable[[DataFrame, str], DataFrame]

# Use RFC 4180 quoting without whitespace trimming so that text round-trips unchanged.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def save_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def save_tables(
    tables: Mapping[str, DataFrame], folder: str, save_fn: SaveFunction = save_parquet
) -> list[DataFrame]:
    """Save tables concurrently, each under its own name in `folder`."""
    spark = next(iter(tables.values())).sparkSession
    return run_concurrently(
        spark, (partial(save_fn, df, f"{folder}/{name}") for name, df in tables.items())
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, free_text: bool = False
) -> DataFrame:
    """Read CSV files. `free_text` allows multiline fields but limits reads to one task per file."""
    return (
        spark.read.schema(schema).options(**_CSV_OPTIONS, multiLine=free_text).csv(path)
    )


def save_csv(rows: DataFrame, path: str, free_text: bool = False) -> DataFrame:
    rows.write.mode("overwrite").options(**_CSV_OPTIONS, quoteAll=free_text).csv(path)
    return read_csv(rows.sparkSession, path, rows.schema, free_text)


def save_json(rows: DataFrame, path: str) -> DataFrame:
    """Write UTF-8 JSON Lines, keeping nulls so that every record has the same fields."""
    rows.write.mode("overwrite").json(path, ignoreNullFields=False)
    return rows.sparkSession.read.schema(rows.schema).json(path)
