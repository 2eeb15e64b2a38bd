"""Select the top N rows per group without shuffling an entire group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MAP_SIDE_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
_SALT_BUCKETS = 32


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return each group's first `limit` rows by `order_by`, numbered from 1 in `rank_column`.

    Spark applies small limits map-side, before the shuffle. Larger limits are first applied to
    salted subgroups, and only the remaining rows are ranked together.
    """

    def rank_and_limit(candidates: DataFrame, *salt: Column) -> DataFrame:
        window = Window.partitionBy(*keys, *salt).orderBy(*order_by)
        return candidates.withColumn(rank_column, F.row_number().over(window)).filter(
            f"{rank_column} <= {limit}"
        )

    if limit > int(df.sparkSession.conf.get(_MAP_SIDE_LIMIT_SETTING)):
        df = rank_and_limit(df, F.pmod(F.xxhash64(*df.columns), F.lit(_SALT_BUCKETS)))
    return rank_and_limit(df)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return each group's first row by `order_by`, keeping all columns."""
    return top_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def priority_sort_order(column: str, priorities: Sequence[str]) -> list[Column | str]:
    """Return sort keys that put `priorities` first, in order, then other values by code point."""
    position = F.array_position(F.lit(list(priorities)), F.col(column))
    return [F.nullif(position, F.lit(0)).asc_nulls_last(), column]
