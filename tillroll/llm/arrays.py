"""Array helpers for multi-step computations within a single SQL expression."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` only once.

    Spark does not eliminate common subexpressions inside higher-order array functions.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def total(values: Column) -> Column:
    """Return the sum of an array as a double."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute the prefix sums of an array in log n passes. Appending one element at a time would be quadratic.

    `combine` may be any associative function with 0 as its identity. Returns null for an empty array.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    return let(
        values,
        lambda arr: F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(arr)).cast("int")), arr, scan_step
        ),
    )
