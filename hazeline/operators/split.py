"""Split each location's examples chronologically into train, validation and test periods.

There is no gap between periods, so the last targets of one period fall within the next.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.operators.features import target_name
from hazeline.operators.segments import Timeline
from hazeline.schemas import HORIZONS, HOUR_KEY
from hazeline.workspace import prepare_lookup_table, materialize

SPLIT_SIZE_COLUMNS = ("train_rows", "validation_rows", "test_rows")
_SPLITTABLE_PREDICATE = " AND ".join(f"{size} > 0" for size in SPLIT_SIZE_COLUMNS)
_RECENCY_EXPRS = {
    "search": "train_rows - position",
    "refit": "train_rows + validation_rows - position",
}


@dataclass(frozen=True)
class SplitRatios:
    """The fraction of a location's examples assigned to each split, in chronological order."""

    train: float = 0.7
    validation: float = 0.1
    test: float = 0.2

    def __post_init__(self) -> None:
        ratios = (self.train, self.validation, self.test)
        if not (all(ratio > 0 for ratio in ratios) and abs(sum(ratios) - 1) <= 1e-8):
            raise ValueError(
                f"Split ratios must be positive and add up to 1, not {ratios}"
            )

    def sizes(self, total: str) -> dict[str, Column]:
        """Build `SPLIT_SIZE_COLUMNS` for `total` examples. Boundaries are floored products of doubles."""
        train_end = f"floor({total} * {self.train!r}D)"
        validation_end = f"floor({total} * {self.train + self.validation!r}D)"
        sizes = (
            train_end,
            f"{validation_end} - {train_end}",
            f"{total} - {validation_end}",
        )
        return {name: F.expr(size) for name, size in zip(SPLIT_SIZE_COLUMNS, sizes)}


class Split(NamedTuple):
    """The result of `chronological_split`: labelled `rows` and the `split_sizes` of all locations."""

    rows: DataFrame
    sizes: DataFrame


def chronological_split(
    hourly_df: DataFrame,
    horizons: Sequence[int] = HORIZONS,
    ratios: SplitRatios = SplitRatios(),
) -> Split:
    """Return one row per horizon and hour with a non-null target, labelled in the ``split`` column.

    `hourly_df` is the output of `usable_targets`. Rows also get ``y_true``, the
    `SPLIT_SIZE_COLUMNS`, and their ``position`` within their location and horizon. A location and
    horizon pair is excluded if any of its splits would be empty.

    Examples are numbered within the existing segments of `hourly_df`, then offset by the counts of
    earlier segments using a lookup table with one row per segment.
    """
    segment_key = ["location_id", "segment"]
    within_segment = Timeline(segment_key)
    across_segments = Timeline(["location_id"], "segment")
    count_exprs = {horizon: f"count({target_name(horizon)})" for horizon in horizons}
    hourly_df = materialize(
        hourly_df.selectExpr(
            "*",
            *(
                f"{within_segment.running(n)} AS seen_{h}"
                for h, n in count_exprs.items()
            ),
        )
    )
    offsets = hourly_df.groupBy(*segment_key).agg(
        *(
            F.expr(f"{across_segments.running(f'sum({n})')} - {n} AS earlier_{h}")
            for h, n in count_exprs.items()
        ),
        *(
            F.expr(f"{across_segments.overall(f'sum({n})')} AS total_{h}")
            for h, n in count_exprs.items()
        ),
    )
    unpivot_expr = _stack_expr(
        "horizon, y_true, position, total",
        [
            f"{h}, {target_name(h)}, earlier_{h} + seen_{h} - 1, total_{h}"
            for h in horizons
        ],
    )
    label_expr = """CASE WHEN position < train_rows THEN 'train'
                     WHEN position < train_rows + validation_rows THEN 'validation'
                     ELSE 'test' END"""
    split_df = (
        hourly_df.join(prepare_lookup_table(offsets), segment_key)
        .selectExpr(*HOUR_KEY, "row_id", "us_aqi", unpivot_expr)
        .withColumns(ratios.sizes("total"))
        .filter(f"y_true IS NOT NULL AND {_SPLITTABLE_PREDICATE}")
        .withColumn("split", F.expr(label_expr))
        .drop("total")
    )
    return Split(split_df, split_sizes(hourly_df, horizons, ratios))


def split_sizes(
    hourly_df: DataFrame,
    horizons: Sequence[int] = HORIZONS,
    ratios: SplitRatios = SplitRatios(),
) -> DataFrame:
    """Compute the split sizes per location and horizon from the output of `usable_targets`.

    ``splittable`` is false for the pairs that `chronological_split` excludes.
    """
    counts = hourly_df.groupBy("location_id").agg(
        *(
            F.count(target_name(horizon)).alias(f"rows_{horizon}")
            for horizon in horizons
        )
    )
    unpivot_expr = _stack_expr(
        "horizon, frame_rows", [f"{horizon}, rows_{horizon}" for horizon in horizons]
    )
    return (
        counts.selectExpr("location_id", unpivot_expr)
        .withColumns(ratios.sizes("frame_rows"))
        .withColumn("splittable", F.expr(_SPLITTABLE_PREDICATE))
    )


def stage_predicate(stage: str, limit: int = 0) -> str:
    """Return a SQL predicate that selects the split rows used for fitting in `stage`.

    ``search`` fits on the train rows, and ``refit`` on the train and validation rows. A positive
    `limit` keeps only that many recent rows per location and horizon, trading accuracy for speed.
    """
    if limit < 0:
        raise ValueError(f"The row limit must not be negative, but is {limit}")
    return (
        f"{_RECENCY_EXPRS[stage]} BETWEEN 1 AND {limit}"
        if limit
        else f"{_RECENCY_EXPRS[stage]} >= 1"
    )


def select_fitting_rows(split_df: DataFrame, limit: int = 0) -> DataFrame:
    """Return the rows matching `stage_predicate` for each ``stage``. The latest has ``recency`` 1."""
    stage_exprs = [
        f"'{stage}', IF({stage_predicate(stage, limit)}, int({recency}), NULL)"
        for stage, recency in _RECENCY_EXPRS.items()
    ]
    return split_df.selectExpr("*", _stack_expr("stage, recency", stage_exprs)).filter(
        "recency IS NOT NULL"
    )


def _stack_expr(columns: str, row_exprs: Sequence[str]) -> str:
    """Build a SQL ``stack`` call that unpivots into `columns`, with one row per `row_exprs` entry."""
    return f"stack({len(row_exprs)}, {', '.join(row_exprs)}) AS ({columns})"
