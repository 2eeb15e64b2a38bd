"""Lookup joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.workspace import fits_broadcast, materialize

JOIN_SALTS_SETTING = "spark.hazeline.joinSalts"
DEFAULT_JOIN_SALTS = 32

_SALT_COLUMN = "_join_salt"


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    spread_by: Column | str,
    how: str = "inner",
    lookup_rows: int | None = None,
) -> DataFrame:
    """Run an inner, left or semi join without sending all rows of a hot key to one task.

    The lookup is broadcast if its row count is small enough. Otherwise `df` is salted with a hash
    of `spread_by`, and the lookup is replicated for each salt. The lookup is materialized and
    counted first, unless the caller passes an upper bound on its row count as `lookup_rows`.
    """
    spark = df.sparkSession
    if lookup_rows is None:
        lookup = materialize(lookup)
        lookup_rows = lookup.count()
    if fits_broadcast(spark, lookup_rows):
        return df.join(F.broadcast(lookup), list(join_keys), how)
    num_salts = int(spark.conf.get(JOIN_SALTS_SETTING, str(DEFAULT_JOIN_SALTS)))
    salted_df = df.withColumn(
        _SALT_COLUMN, F.pmod(F.xxhash64(spread_by), F.lit(num_salts)).cast("int")
    )
    replicated_lookup = lookup.withColumn(
        _SALT_COLUMN, F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    return salted_df.join(
        replicated_lookup.hint("merge"), [*join_keys, _SALT_COLUMN], how
    ).drop(_SALT_COLUMN)
