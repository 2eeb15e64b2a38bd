"""Per-location model families, defined by their columns and candidate orders."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

from hazeline.schemas import SIGNALS


class Order(NamedTuple):
    """Autoregressive, differencing and moving-average orders."""

    p: int
    d: int
    q: int


@dataclass(frozen=True)
class SeriesFamily:
    """Models of the form ``w[t] = c + sum(ar[i] w[t-i]) + sum(ma[j] e[t-j]) + B x[t] + e[t]``.

    ``w`` holds the `signals`, AQI first, differenced ``d`` times; ``c`` is 0 when ``d > 0``.
    ``x`` holds the exogenous `inputs`, whose future values are assumed known. `long_lags` is
    the order of the long autoregression whose residuals approximate ``e`` during estimation.
    """

    name: str
    orders: tuple[Order, ...]
    signals: tuple[str, ...]
    inputs: tuple[str, ...] = ()
    long_lags: int = 4

    def __post_init__(self) -> None:
        if not self.orders:
            raise ValueError(f"{self.name} needs at least one order to try")

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.signals, *self.inputs)

    @property
    def max_p(self) -> int:
        return max(order.p for order in self.orders)

    @property
    def max_q(self) -> int:
        return max(order.q for order in self.orders)

    @property
    def unscored_rows(self) -> int:
        """The number of leading rows excluded from scoring, as not all orders can predict them."""
        return max(order.p + order.d for order in self.orders)

    @property
    def reach(self) -> int:
        """The lookback required for estimation, in rows."""
        return max(self.unscored_rows, self.long_lags + self.max_q)


def arima(max_p: int = 3, max_d: int = 1, max_q: int = 3) -> SeriesFamily:
    """Build the univariate AQI family, with every order up to the limits except white noise."""
    grid = product(range(max_p + 1), range(max_d + 1), range(max_q + 1))
    orders = tuple(Order(*order) for order in grid if any(order))
    return SeriesFamily(
        "ARIMA", orders, ("us_aqi",), long_lags=2 * (max_p + max_q) + max_d
    )


def varma(max_p: int = 2, max_q: int = 1, inputs: tuple[str, ...] = ()) -> SeriesFamily:
    """Build the VARMA family for AQI and the six pollutants, or VARMAX given weather `inputs`."""
    orders = tuple(
        Order(p, 0, q) for p in range(1, max_p + 1) for q in range(max_q + 1)
    )
    name = "VARMAX" if inputs else "VARMA"
    return SeriesFamily(name, orders, SIGNALS, inputs, long_lags=max_p + max_q + 1)
