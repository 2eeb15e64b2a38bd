"""Exact quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.operators.segments import Timeline
from hazeline.operators.skew import join_lookup

# Buckets are log-scaled: each is about 6% wider than the previous one.
_BUCKETS_PER_LOG_UNIT = 16


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Return ``n`` and one linearly interpolated quantile per named probability for each group.

    Spark's ``percentile`` holds all of a group's values in one buffer. This instead uses a histogram
    to find the buckets containing the target ranks and sorts only their distinct values.
    `column` must be finite, and `df` is read twice.
    """
    bucket_expr = (
        f"floor(signum({column}) * log1p(abs({column})) * {_BUCKETS_PER_LOG_UNIT})"
    )
    salt_expr = "xxhash64(*) AS lot"
    bucketed = df.selectExpr(
        *keys, f"{column} AS value", f"{bucket_expr} AS bucket", salt_expr
    )
    positions = {
        name: f"((n - 1) * {probability!r}D)"
        for name, probability in probabilities.items()
    }

    def contains_rank(rank: str) -> str:
        return f"{rank} BETWEEN below AND below + count - 1"

    bucket_window = Timeline(keys, "bucket")
    ranks = [
        f"{round_func}({pos})"
        for pos in positions.values()
        for round_func in ("floor", "ceil")
    ]
    target_buckets = (
        bucketed.groupBy(*keys, "bucket")
        .count()
        .selectExpr(
            "*",
            f"{bucket_window.running('sum(count)')} - count AS below",
            f"{bucket_window.overall('sum(count)')} AS n",
        )
        .filter(" OR ".join(map(contains_rank, ranks)))
        .drop("count")
    )
    value_window = Timeline([*keys, "bucket"], "value")
    ranked = (
        join_lookup(bucketed, target_buckets, [*keys, "bucket"], "lot")
        .groupBy(*keys, "bucket", "below", "n", "value")
        .count()
        .withColumn(
            "below", F.expr(f"below + {value_window.running('sum(count)')} - count")
        )
    )

    def interpolate(pos: str) -> str:
        low = f"max(IF({contains_rank(f'floor({pos})')}, value, NULL))"
        high = f"max(IF({contains_rank(f'ceil({pos})')}, value, NULL))"
        return f"{low} + ({high} - {low}) * ({pos} - floor({pos}))"

    quantiles = (
        F.expr(f"{interpolate(pos)} AS {name}") for name, pos in positions.items()
    )
    return ranked.groupBy(*keys, "n").agg(*quantiles)
