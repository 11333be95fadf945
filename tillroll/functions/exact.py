"""Ratio and rounding helpers that avoid floating-point error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark never reduces the scale of a decimal result below 6, so sums, differences and integer
# multiples of this type stay exact.
EXACT_DECIMAL_TYPE = "decimal(38,6)"


def as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def total(col: Column | str, where: Column | None = None) -> Column:
    """Sum `col` over the rows that satisfy `where`, returning 0 instead of null if there are none."""
    amount = as_column(col) if where is None else F.when(where, as_column(col))
    return F.coalesce(F.sum(amount), F.lit(0))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator` as a double, or null if `denominator` is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator` as an unrounded percentage of `denominator`, or null if `denominator` is 0."""
    return ratio(numerator, denominator) * 100


def rounded_ratio(numerator: str, denominator: str, scale: int) -> Column:
    """Divide two SQL expressions, rounding half-even to `scale` decimals; null unless `denominator` is positive.

    Both operands must be counts or monetary amounts. Spark rounds the quotient to six decimals, which
    could turn a near-tie into an exact tie, so a seventh decimal records the sign of the rounding error.
    """
    dividend, divisor = (
        f"CAST(CAST({x} AS decimal(38,3)) * 1000 AS decimal(38,0))"
        for x in (numerator, denominator)
    )
    quotient = f"{dividend} / {divisor}"
    error_sign = f"int(sign({dividend} - {quotient} * {divisor}))"
    rounded = (
        f"bround(CAST({quotient} AS decimal(37,7)) + {error_sign} * 0.0000001, {scale})"
    )
    return F.expr(f"CAST(IF({divisor} > 0, {rounded}, NULL) AS decimal(38,{scale}))")


def rounded_percent(numerator: str, denominator: str, scale: int) -> Column:
    """Return one SQL expression as a percentage of another, rounded half-even to `scale` decimals, as a double."""
    return rounded_ratio(
        f"100 * CAST({numerator} AS {EXACT_DECIMAL_TYPE})", denominator, scale
    ).cast("double")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer part of the exact quotient as a long."""
    return F.call_function("div", dividend, F.lit(divisor))
