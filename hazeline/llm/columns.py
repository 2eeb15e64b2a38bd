"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.workspace import get_shuffle_partitions

WHITE_SPACE = r"\x20\x09-\x0D"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    Spark does not eliminate common subexpressions inside lambdas, so without this binding an array
    that is indexed in a loop would be recomputed for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def as_text(column: Column | str) -> Column:
    """Cast a column to string, replacing null with an empty string and bad UTF-8 with U+FFFD."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty strings."""
    return F.array_remove(F.split(text, f"[{WHITE_SPACE}]+"), "")


def shingle_hashes(words: Column, size: int) -> Column:
    """Return a 64-bit hash of each shingle of `size` words. `words` must be bound by `let`."""
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(0), F.size(words) - size))
    return F.transform(
        starts.otherwise(F.array()),
        lambda start: F.xxhash64(*(words[start + offset] for offset in range(size))),
    )


def salt_column(spark: SparkSession, *columns: Column | str) -> Column:
    """Return a salt that spreads a key's rows over as many buckets as there are shuffle partitions.

    The aggregated side collects the salts that actually occur in each group and explodes them
    before joining back. A skewed key then uses the whole cluster, while a small one costs one row.
    """
    return F.pmod(F.xxhash64(*columns), F.lit(get_shuffle_partitions(spark))).cast(
        "int"
    )


def unpacked(rows: DataFrame, **results: Column) -> DataFrame:
    """Expand the `row` struct into the caller's columns, with `results` added or replaced.

    Nesting the caller's columns in a struct avoids name collisions with an operator's own columns.
    """
    row = F.col("row")
    for name, value in results.items():
        row = row.withField(name, value)
    return rows.select(row.alias("row")).select("row.*")
