"""Rolling means and standard deviations at a small, fixed cost per row.

Spark recomputes a sliding frame for each row, so a 168-row frame costs 168 updates. This module
builds a long window by merging lagged copies of a shorter one (168 = 7 x 24, 24 = 4 x 6) with the
pairwise formula of Chan, Golub and LeVeque (1979). Unlike subtracting running sums, this loses
no precision, and a null affects only the windows that contain it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hazeline.operators.segments import Timeline

# Windows up to this length are computed directly from lagged values in a single step.
_MAX_DIRECT_WINDOW_ROWS = 6


def rolling_name(column: str, statistic: str, length: int) -> str:
    return f"{column}_roll_{statistic}_{length}h"


def rolling_names(columns: Sequence[str], lengths: Sequence[int]) -> list[str]:
    return [
        rolling_name(column, statistic, length)
        for column in columns
        for length in lengths
        for statistic in ("mean", "std")
    ]


def with_rolling_stats(
    df: DataFrame, timeline: Timeline, columns: Sequence[str], lengths: Sequence[int]
) -> DataFrame:
    """Add each column's rolling mean and sample standard deviation for each window length.

    Windows end at the current row, inclusive. Both statistics are null if the window is incomplete
    or contains a null. The new columns are named by `rolling_names`.
    """
    if min(lengths) < 2:
        raise ValueError("A rolling window needs at least two rows")
    output_columns = [*df.columns, *rolling_names(columns, lengths)]
    merges_by_subwindow: dict[int, list[_WindowMerge]] = {}
    for length in lengths:
        divisors = (n for n in lengths if n < length and length % n == 0)
        sub_length = max(divisors, default=1) if length > _MAX_DIRECT_WINDOW_ROWS else 1
        merges_by_subwindow.setdefault(sub_length, []).extend(
            _WindowMerge(column, sub_length, length) for column in columns
        )
    for _, merges in sorted(merges_by_subwindow.items()):
        df = df.selectExpr(
            "*", *(sql for merge in merges for sql in merge.inputs(timeline))
        )
        df = df.selectExpr("*", *(sql for merge in merges for sql in merge.outputs()))
    return df.selectExpr(*(f"`{name}`" for name in output_columns))


class _WindowMerge:
    """SQL builder that merges consecutive `sub_length`-row subwindows into a `length`-row window."""

    def __init__(self, column: str, sub_length: int, length: int) -> None:
        self.column = column
        self.part = sub_length
        self.length = length
        self.offsets = range(sub_length, length, sub_length)
        self.mean = (
            rolling_name(column, "mean", sub_length) if sub_length > 1 else column
        )
        self.squares = (
            rolling_name(column, "squares", sub_length) if sub_length > 1 else None
        )

    def _earlier(self, name: str) -> list[str]:
        return [f"_{name}_{offset}_for_{self.length}" for offset in self.offsets]

    def inputs(self, timeline: Timeline) -> list[str]:
        return [
            f"{timeline.lag(name, offset)} AS {alias}"
            for name in filter(None, (self.mean, self.squares))
            for offset, alias in zip(self.offsets, self._earlier(name))
        ]

    def outputs(self) -> list[str]:
        # Center the means on the latest subwindow, so constant values give a variance of exactly 0.
        deltas = [
            f"({lagged_mean} - {self.mean})" for lagged_mean in self._earlier(self.mean)
        ]
        delta_sum = f"({' + '.join(deltas)})"
        num_subwindows = self.length // self.part
        ss_between = f"{' + '.join(f'{d} * {d}' for d in deltas)} - {delta_sum} * {delta_sum} / {num_subwindows}"
        ss_within = [self.squares, *self._earlier(self.squares)] if self.squares else []
        sum_of_squares = " + ".join([*ss_within, f"{self.part} * ({ss_between})"])
        stat_exprs = {
            "mean": f"{self.mean} + {delta_sum} / {num_subwindows}",
            "squares": sum_of_squares,
            "std": f"sqrt(({sum_of_squares}) / {self.length - 1})",
        }
        return [
            f"{sql} AS {rolling_name(self.column, statistic, self.length)}"
            for statistic, sql in stat_exprs.items()
        ]
