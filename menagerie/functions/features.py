"""Per-row feature expressions: built-in Spark expressions only, so they stay inside codegen."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from menagerie.operators.names import as_column

ZERO_POLICIES = ("ieee", "error", "null")


def row_sum(columns: list[str | Column]) -> Column:
    """Sum of the columns as a 64-bit integer; NULL when any of them is NULL."""
    cols = [as_column(c).cast("long") for c in columns]
    return reduce(lambda a, b: a + b, cols)


def ceil_div(column: str | Column, divisor: int) -> Column:
    """The smallest integer not below ``column / divisor``, by exact integer arithmetic.

    Floating-point division would round large step counts. SQL ``div`` truncates toward
    zero and ``%`` keeps the dividend's sign, so one is added only for a positive remainder:
    5120 gives 52, 5100 gives 51, -150 gives -1, NULL stays NULL.
    """
    if divisor <= 0:
        raise ValueError("divisor must be positive")
    x = as_column(column).cast("long")
    d = F.lit(divisor).cast("long")
    return F.call_function("div", x, d) + F.when(x % d > 0, F.lit(1)).otherwise(F.lit(0))


def _squared_divisor(weight: Column, square: Column, on_zero: str) -> Column:
    if on_zero not in ZERO_POLICIES:
        raise ValueError(f"on_zero must be one of {ZERO_POLICIES}")
    ratio = weight / square
    if on_zero == "ieee":
        # IEEE semantics: w / 0 is +-Infinity, 0 / 0 is NaN. Spark's own division never
        # returns these, so multiply by Infinity instead.
        at_zero = weight * F.lit(float("inf"))
    elif on_zero == "null":
        at_zero = F.lit(None).cast("double")
    else:
        at_zero = F.raise_error(F.lit("[DIVIDE_BY_ZERO] Division by zero: the squared divisor is 0"))
    return F.when(weight.isNull() | square.isNull(), F.lit(None).cast("double")).when(
        square == 0, at_zero
    ).otherwise(ratio)


def ratio_to_square_f32(numerator: str | Column, base: str | Column, on_zero: str = "ieee") -> Column:
    """``numerator / base**2`` in double, with the base and its square rounded to 32-bit floats."""
    h = as_column(base).cast("float")
    square = (h * h).cast("float").cast("double")
    return _squared_divisor(as_column(numerator).cast("double"), square, on_zero)


def ratio_to_square(numerator: str | Column, base: str | Column, on_zero: str = "error") -> Column:
    """``numerator / (base * base)`` in double precision."""
    h = as_column(base).cast("double")
    return _squared_divisor(as_column(numerator).cast("double"), h * h, on_zero)
