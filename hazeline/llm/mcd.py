"""Minimum-covariance-determinant estimates for any number of groups, in built-in functions.

Concentration steps (Rousseeuw and Van Driessen, 1999) refit the mean and covariance on the points
closest to the last fit, until the determinant stops falling. A ridge keeps the covariance regular
when most points agree on a feature (Boudt et al., 2020).

A step is one aggregation over all points: they are summed in thin shells of distance, and a
group's few shells, not its points, are then ranked. So a large group is never sorted or gathered.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.operators.skew import join_lookup
from hazeline.workspace import materialize

_SHELLS_PER_LOG_UNIT = 32


def chi_square_quantile(probability: float, freedom: int) -> float:
    """By the cube-root approximation of Wilson and Hilferty."""
    return freedom * _cube_root_normal(freedom).inv_cdf(probability) ** 3


def _cube_root_normal(freedom: int) -> NormalDist:
    return NormalDist(1 - 2 / (9 * freedom), (2 / (9 * freedom)) ** 0.5)


class RobustCovariance:
    """Fits and applies one estimate per `group` to rows that have a `vector` of finite doubles.

    `resolutions` are the smallest standard deviations that the features are granted. `support` is
    the share of a group's points that the estimate rests on; the rest may be arbitrary. A fit has
    converged when a step lowers the logarithm of its determinant by less than `tolerance`.
    """

    def __init__(
        self,
        resolutions: Sequence[float],
        support: float = 0.75,
        tolerance: float = 1e-3,
    ) -> None:
        if not 0.5 <= support < 1 or min(resolutions) <= 0 or tolerance <= 0:
            raise ValueError(
                "support must be in [0.5, 1); resolutions and tolerance positive"
            )
        self._ridge = [resolution**2 for resolution in resolutions]
        self._support = support
        self._tolerance = tolerance
        self._axes = range(size := len(resolutions))
        self._pairs = [(i, j) for i in self._axes for j in self._axes if j <= i]
        self._moments = {f"m{i}": f"vector[{i}]" for i in self._axes}
        self._moments |= {
            f"m{i}_{j}": f"vector[{i}] * vector[{j}]" for i, j in self._pairs
        }
        # The central part of a normal distribution is narrower than the whole by this factor.
        edge = chi_square_quantile(support, size) / (size + 2)
        self._consistency = support / _cube_root_normal(size + 2).cdf(edge ** (1 / 3))

    def fit(self, rows: DataFrame) -> DataFrame:
        """Per `group`: `center`, `precision` (the inverse covariance, row by row) and `log_det`.

        Equal vectors count once, so a mass of copies cannot pass for the typical row. Each group
        is concentrated from two starts, and keeps the smaller determinant.
        """
        points = materialize(rows.select("group", "vector").distinct())
        active = materialize(self._starts(points))
        finished = []
        count = active.count()
        while count or not finished:
            near = join_lookup(points, active, ["group"], "vector", lookup_rows=count)
            estimates = materialize(self._concentrate(near))
            falling = F.col("previous") - F.col("log_det") >= self._tolerance
            finished.append(estimates.filter(~falling))
            active = estimates.filter(falling)
            count = active.count()
        best = F.min(F.struct("log_det", "start", "center", "precision")).alias("best")
        chosen = reduce(DataFrame.union, finished).groupBy("group").agg(best)
        return chosen.select("group", "best.center", "best.precision", "best.log_det")

    def squared_distance(self) -> Column:
        """The squared Mahalanobis distance of `vector`, in a row joined to its estimate."""
        size = len(self._axes)
        terms = (
            f"{1 + (i != j)} * precision[{i * size + j}]"
            f" * (vector[{i}] - center[{i}]) * (vector[{j}] - center[{j}])"
            for i, j in self._pairs
        )
        return F.expr(f"abs({' + '.join(terms)})")

    def _starts(self, points: DataFrame) -> DataFrame:
        """Around the mean of all points: their own covariance, and the bare resolutions."""
        means = (
            F.expr(f"avg({value}) AS {name}") for name, value in self._moments.items()
        )
        moments = points.groupBy("group").agg(*means)
        starts = moments.selectExpr(
            "*", "explode(array(0, 1)) AS start", "NULL AS previous"
        )
        return self._estimates(starts, "start").withColumn(
            "log_det", F.lit(float("inf"))
        )

    def _concentrate(self, points: DataFrame) -> DataFrame:
        """Refit on the innermost shells; the one at the edge of the support counts in part."""
        shell = F.floor(F.log1p(self.squared_distance()) * _SHELLS_PER_LOG_UNIT).alias(
            "shell"
        )
        sums = (
            F.expr(f"sum({value}) AS {name}") for name, value in self._moments.items()
        )
        shells = points.groupBy("group", "start", shell).agg(
            F.count("*").alias("points"), F.max("log_det").alias("previous"), *sums
        )
        fit = Window.partitionBy("group", "start")
        wanted = F.ceil(F.sum("points").over(fit) * self._support)
        surplus = F.sum("points").over(fit.orderBy("shell")) - wanted
        inner = shells.withColumn(
            "part", F.least(1 - surplus / F.col("points"), F.lit(1.0))
        )
        means = (
            F.expr(f"sum(part * {m}) / sum(part * points) AS {m}")
            for m in self._moments
        )
        moments = inner.filter("part > 0").groupBy("group", "start")
        moments = moments.agg(F.max("previous").alias("previous"), *means)
        return self._estimates(moments, f"{self._consistency}D")

    def _estimates(self, moments: DataFrame, scale: str) -> DataFrame:
        def covariance(i: int, j: int) -> str:
            spread = f"{scale} * (m{max(i, j)}_{min(i, j)} - m{i} * m{j})"
            return f"{spread} + {self._ridge[i]}D" if i == j else spread

        matrix = ", ".join(covariance(i, j) for i in self._axes for j in self._axes)
        center = f"array({', '.join(f'm{i}' for i in self._axes)}) AS center"
        inverse = _inverse_and_log_determinant(f"array({matrix})", len(self._axes))
        return moments.selectExpr(
            "group", "start", "previous", center, f"inline(array({inverse}))"
        )


def _inverse_and_log_determinant(matrix: str, size: int) -> str:
    """SQL that sweeps a positive definite matrix on every pivot, which leaves minus its inverse."""
    pivot = f"s.m[k * {size + 1}]"
    row = f"int(at DIV {size})"
    column = f"at % {size}"
    return f"""aggregate(
        sequence(0, {size - 1}),
        named_struct('m', {matrix}, 'log_det', 0D),
        (s, k) -> named_struct(
            'm', transform(s.m, (cell, at) -> CASE
                WHEN {row} = k AND {column} = k THEN -1 / {pivot}
                WHEN {row} = k OR {column} = k THEN cell / {pivot}
                ELSE cell - s.m[{row} * {size} + k] * s.m[k * {size} + {column}] / {pivot} END),
            'log_det', s.log_det + ln({pivot})),
        s -> named_struct('precision', transform(s.m, cell -> -cell), 'log_det', s.log_det))"""
