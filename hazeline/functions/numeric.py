"""Missing values, number parsing and display rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with an optional exponent. A plain cast would also accept "1d" or "0x1p3".
_DECIMAL_NUMBER = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), as_column(value))


def finite_columns(*names: str) -> dict[str, Column]:
    """Return a ``withColumns`` mapping equivalent to `finite_or_null` on each named column."""
    return {
        name: F.expr(f"IF(abs({name}) < double('inf'), {name}, NULL)") for name in names
    }


def parse_number(text: Column) -> Column:
    """Parse a string as a double; return null unless it is a finite decimal after trimming."""
    number = F.when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double"))
    # Unlike `finite_or_null`, this evaluates the number once. A matching string can overflow to
    # infinity but never parses as NaN.
    return F.nullif(F.nullif(number, F.lit(float("inf"))), F.lit(float("-inf")))


def round_for_display(value: Column | str, scale: int) -> Column:
    """Round half to even, first rounding to eight decimals to remove floating-point error."""
    return F.bround(F.round(value, 8), scale)


def percent_of(part: Column, total: Column | str) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is 0."""
    return F.try_divide(part * 100, total)
