"""As-of (point-in-time) joins that avoid pairing each row with every earlier version."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_as_of(
    rows: DataFrame, keys: Sequence[str], time: str, **versions: DataFrame
) -> DataFrame:
    """Join each row to the latest record at or before its `time` in each table of `versions`.

    Each table adds a struct of its other columns, named after its keyword argument, or null if no
    record matches the `keys`. Ties on time resolve to the greatest struct, and a null time sorts
    before all others. All tables are unioned and sorted once, so the cost scales with the sum of
    their sizes, not the product.
    """
    unioned = rows.select(*keys, time, F.struct("*").alias("_row"))
    for name, df in versions.items():
        values = F.struct(*df.drop(*keys, time).columns).alias(name)
        unioned = unioned.unionByName(
            df.select(*keys, time, values), allowMissingColumns=True
        )
    window = Window.partitionBy(*keys).orderBy(time, F.isnotnull("_row"), *versions)
    frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = unioned.withColumns(
        {name: F.last(name, True).over(frame) for name in versions}
    )
    return filled.filter(F.isnotnull("_row")).select("_row.*", *versions)
