"""Evaluate model equations on a block independently of the preceding blocks.

One-step errors follow a linear recurrence whose *state* is the last few errors. A block's errors
are therefore an affine function of its initial state, and all blocks can compute that function in
parallel. Composing the functions' last rows then gives each block's true initial state. This is
a parallel prefix computation (Blelloch, 1990), and it is exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from hazeline.models.series.blocks import Block


@dataclass(frozen=True)
class Equations:
    """Several models of one series, stacked along the first axis of every array.

    Matrices multiply row vectors from the right. `ar` and `ma` have shape (models, lags, k, k), and
    `input_coef` has shape (models, inputs, k). Errors are 0 before row `start` of the series.
    """

    intercept: np.ndarray
    ar: np.ndarray
    ma: np.ndarray
    input_coef: np.ndarray
    d: np.ndarray
    start: np.ndarray

    @property
    def state_size(self) -> int:
        return max(self.ma.shape[1], 1) * self.intercept.shape[1]

    def distinct(self) -> tuple[Equations, np.ndarray]:
        """Return the deduplicated models and the index of each original model among them."""
        arrays = (self.intercept, self.ar, self.ma, self.input_coef, self.d, self.start)
        seen = {}
        # Adding 0.0 normalizes negative zero so that equal values have the same bytes.
        params = np.hstack([array.reshape(len(array), -1) for array in arrays]) + 0.0
        first_indices = [
            seen.setdefault(model.tobytes(), idx) for idx, model in enumerate(params)
        ]
        unique_indices, inverse = np.unique(first_indices, return_inverse=True)
        return Equations(*(array[unique_indices] for array in arrays)), inverse

    def level_ar(self) -> np.ndarray:
        """Return `ar` with differencing multiplied in, for use on the undifferenced series."""
        count, k = self.intercept.shape
        identity = np.broadcast_to(np.eye(k), (count, 1, k, k))
        polynomial = np.concatenate(
            [identity, -self.ar, np.zeros((count, self.d.max(), k, k))], 1
        )
        for diff_order in range(self.d.max()):
            polynomial[self.d > diff_order, 1:] -= polynomial[self.d > diff_order, :-1]
        return -polynomial[:, 1:]

    def transition(self) -> np.ndarray:
        """Return the one-step state transition matrix. The state holds the latest error first."""
        count, lags, k, _ = self.ma.shape
        matrix = np.tile(np.eye(self.state_size, k=k), (count, 1, 1))
        matrix[:, : lags * k, :k] = -self.ma.reshape(count, lags * k, k)
        return matrix

    def response(self, block: Block) -> np.ndarray:
        """Return the state after each non-padding row, with shape (models, terms, rows, state).

        Term 0 is the zero-state response, and term 1 + i is the response to a unit value in element
        i of the initial state. A series' first block starts from zero and has only term 0.
        """
        ar = self.level_ar()
        transition = self.transition()
        count, lags, k, _ = ar.shape
        regressors = np.hstack(
            [*map(block.signals_back, range(1, lags + 1)), block.inputs_at(0)]
        )
        weights = np.concatenate(
            [ar.reshape(count, lags * k, k), self.input_coef], axis=1
        )
        residuals = (
            block.signals_back(0) - self.intercept[:, None] - regressors @ weights
        )

        num_terms = 1 if block.positions[0] == 0 else 1 + self.state_size
        forcing = np.zeros((count, num_terms, len(block.own), self.state_size))
        forcing[:, 0, :, :k] = (
            residuals * (block.positions >= self.start[:, None])[..., None]
        )
        forcing[:, 1:, 0] = transition[:, : num_terms - 1]
        return solve_recurrence(forcing, transition[:, None])

    def forecasts(self, block: Block, states: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the first model's forecasts from each non-padding row for horizons 1, 2, etc."""
        ar = self.level_ar()[0]
        ma = self.ma[0]
        k = self.intercept.shape[1]
        lagged = [block.signals_back(lag) for lag in range(len(ar))]
        errors = np.hsplit(states, self.state_size // k)
        step = 0
        while True:
            forecast = (
                self.intercept[0] + block.inputs_at(step + 1) @ self.input_coef[0]
            )
            for values, weights in [*zip(lagged, ar), *zip(errors, ma[step:])]:
                forecast += values @ weights
            yield forecast
            lagged, step = [forecast, *lagged[:-1]], step + 1


def propagate_states(tails: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Yield each block's final state, given the last rows of consecutive blocks' responses."""
    state = None
    for tail in tails:
        state = (
            tail[:, 0]
            if state is None
            else np.einsum("mt,mts->ms", term_weights(state), tail)
        )
        yield state


def term_weights(state: np.ndarray) -> np.ndarray:
    """Return the weight of each response term for a block with the given initial `state`."""
    return np.insert(state, 0, 1.0, axis=-1)


def solve_recurrence(forcing: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Solve ``x[t] = x[t-1] @ matrix + forcing[t]`` in place, by odd-even reduction."""
    if forcing.shape[-2] > 1:
        pairs = forcing[..., :-1:2, :] @ matrix + forcing[..., 1::2, :]
        forcing[..., 1::2, :] = solve_recurrence(pairs, matrix @ matrix)
        forcing[..., 2::2, :] += forcing[..., 1:-1:2, :] @ matrix
    return forcing
