"""Generate rolling forecasts over each location's history without refitting the models."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.aqi import clip_aqi
from hazeline.models.series.blocks import (
    Block,
    collect_block_summaries,
    flat_map_rows,
    replicate_per_block,
    join_blocks,
)
from hazeline.models.series.recursion import Equations, propagate_states, term_weights

_INPUT_COLUMNS = ("input_mean", "input_scale", "input_coef")


def rolling_forecasts(
    blocks: DataFrame, models: DataFrame, keys: Sequence[str], horizons: Column
) -> DataFrame:
    """Return each model's forecasts from every hour of its location, clipped to the AQI range.

    `keys` identify a row of `models` and include ``location_id``; `horizons` is an array of the
    steps to forecast. The result has ``location_id``, ``horizon``, the origin's ``datetime`` and
    ``position`` in the series, and ``y_pred``. Signals after an origin never leak into its
    forecast. If `models` has a ``since`` column, only origins at or after that time are returned.
    """
    since = (
        F.col("since")
        if "since" in models.columns
        else F.lit(None).cast("timestamp_ntz")
    )
    models = models.withColumns({"horizons": horizons, "since": since})
    equations = select_equation_columns(models, *keys, "horizons", "since")
    initialized_blocks = blocks_with_initial_states(blocks, equations, keys)
    skip_count = F.expr("size(filter(hours, hour -> hour < since))")
    forecasts = flat_map_rows(
        initialized_blocks.withColumn("passed", skip_count).filter("passed < own_to"),
        ["location_id"],
        _forecast_block,
        "horizon int, datetime array<timestamp_ntz>, position array<bigint>, y_pred array<double>",
    )
    exploded = forecasts.selectExpr(
        "location_id", "horizon", "inline(arrays_zip(datetime, position, y_pred))"
    )
    return exploded.withColumn("y_pred", clip_aqi("y_pred"))


def select_equation_columns(models: DataFrame, *keep_cols: str) -> DataFrame:
    """Select `keep_cols` and the stored model columns that `BlockRun` requires."""
    missing = [name for name in _INPUT_COLUMNS if name not in models.columns]
    models = models.withColumns(
        {col: F.expr("CAST(array() AS array<double>)") for col in missing}
    )
    return models.selectExpr(
        *keep_cols,
        *("d", "intercept", "ar", "ma", "input_coef"),
        *{"resumed"}.intersection(models.columns),
        "concat(signal_mean, input_mean) AS mean",
        "concat(signal_scale, input_scale) AS scale",
    )


def blocks_with_initial_states(
    blocks: DataFrame, equations: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join `equations` to every block of their series and add each block's initial ``state``."""
    replicated = replicate_per_block(equations, blocks)
    # Only moving-average terms carry state from one block to the next.
    non_final_blocks = blocks.filter("NOT is_last").drop("hours")
    ma_blocks = join_blocks(replicated.filter("size(ma) > 0"), non_final_blocks)
    tails = flat_map_rows(
        ma_blocks,
        [*keys, "segment"],
        _compute_response_tail,
        "tail array<array<double>>",
    )
    states = flat_map_rows(
        collect_block_summaries(tails, keys, "tail"),
        keys,
        _states,
        "segment bigint, state array<double>",
    )
    return join_blocks(replicated.join(states, [*keys, "segment"], "left"), blocks)


class BlockRun(NamedTuple):
    """One model evaluated on one block, built from a `row` that holds both.

    If the row has a saved state in ``resumed``, the series resumes from it: positions continue from
    the saved position, and the state's recent signals are prepended to the first block.
    """

    row: dict
    model: Equations
    block: Block

    @classmethod
    def of(cls, row: dict) -> BlockRun:
        k, d = len(row["intercept"]), np.array([row["d"]])
        ar, ma = (
            np.array(row[name]).reshape(1, -1, k, k).swapaxes(2, 3)
            for name in ("ar", "ma")
        )
        input_coef = row["input_coef"].reshape(1, k, -1).swapaxes(1, 2)
        model = Equations(
            row["intercept"][None], ar, ma, input_coef, d, start=d + ar.shape[1]
        )
        if state := row.get("resumed"):
            prefix_len = 0 if row["first_row"] else len(state["recent"]) // k
            row = row | {
                "values": np.append(state["recent"][: prefix_len * k], row["values"]),
                "first_row": row["first_row"] + state["position"] + 1 - prefix_len,
                "own_from": row["own_from"] + prefix_len,
                "own_to": row["own_to"] + prefix_len,
            }
        return cls(row, model, Block.of(row, k))

    def hours(self) -> np.ndarray:
        """Return each row's timestamp. Rows from a saved state all use its last timestamp."""
        hours = self.row["hours"]
        prefix_len = len(self.block.signals) - len(hours)
        return (
            np.insert(hours, [0] * prefix_len, self.row["resumed"]["datetime"])
            if prefix_len
            else hours
        )

    def response(self) -> np.ndarray:
        """Return `Equations.response`. A first block has only one term, even when resumed."""
        response = self.model.response(self.block)[0]
        state = self.row.get("resumed")
        is_resumed = state and self.row["segment"] == 0
        return (
            _apply_initial_state(state["errors"], response)[None]
            if is_resumed
            else response
        )

    def errors(self) -> np.ndarray:
        """Return the most recent one-step errors after each non-padding row."""
        if not len(self.block.own):
            return np.empty((0, self.model.state_size))
        state = self.row.get("state")
        return (
            self.response()[0]
            if state is None
            else _apply_initial_state(state, self.response())
        )

    def forecasts(
        self, errors: np.ndarray, horizons: Collection[int]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each horizon with its unclipped AQI forecasts from every non-padding row."""
        steps = zip(
            range(1, max(horizons) + 1), self.model.forecasts(self.block, errors)
        )
        for step, forecast in steps:
            if step in horizons:
                # Fall back to the current value where the model has diverged to NaN.
                aqi = np.where(
                    np.isnan(forecast), self.block.signals_back(0), forecast
                )[:, 0]
                yield step, aqi * self.row["scale"][0] + self.row["mean"][0]


def _apply_initial_state(state: np.ndarray, response: np.ndarray) -> np.ndarray:
    return np.tensordot(term_weights(state), response, 1)


def _compute_response_tail(row: dict) -> Iterator[dict]:
    yield {"tail": list(BlockRun.of(row).response()[:, -1])}


def _states(row: dict) -> Iterator[dict]:
    final_states = propagate_states(
        np.stack(part["tail"])[None] for part in row["parts"]
    )
    for segment, state in enumerate(final_states, start=1):
        yield {"segment": segment, "state": state[0]}


def _forecast_block(row: dict) -> Iterator[dict]:
    run = BlockRun.of(row)
    origin_mask = run.block.own >= row["passed"]
    for horizon, values in run.forecasts(run.errors(), row["horizons"]):
        yield {
            "horizon": horizon,
            "datetime": row["hours"][run.block.own[origin_mask]],
            "position": run.block.positions[origin_mask],
            "y_pred": values[origin_mask],
        }
