"""Arithmetic expressions for exact sums and explicit division-by-zero handling."""

from __future__ import annotations

import json
import math
import operator
from collections.abc import Iterable
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    from_json,
    lit,
    sequence,
    try_divide,
    when,
)

from marginwise.schemas import MONEY_TOTAL


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def all_not_null(*names: str) -> Column:
    """Check that all given columns are non-null. Unlike ``dropna``, supports predicate pushdown."""
    return reduce(operator.and_, [col(name).isNotNull() for name in names])


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0, preserving the data type."""
    return coalesce(value, lit(0))


def sum_columns(*names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in names]


def money_sum(name: str) -> Column:
    """Return the exact sum of a column of raw line amounts, or null if all are null.

    A plain sum accumulates into a BigDecimal, which dominates the scan cost. Instead, the digits
    are summed in three groups that each fit in 64 bits: those below a million, the next five and
    the rest. Like a plain sum, this handles ten billion maximum amounts without overflow.
    """
    amount = f"cast({name} AS decimal(18, 2))"
    small_amount = f"try_cast({name} AS decimal(8, 2))"
    low_sum = (
        f"sum(coalesce({small_amount}, cast({amount} % 1000000 AS decimal(8, 2))))"
    )
    millions = f"if({small_amount} IS NULL, {amount} div 1000000, 0)"
    middle_sum = f"sum({millions} % 100000)"
    high_sum = f"sum({millions} div 100000)"
    return expr(f"{low_sum} + ({middle_sum} + {high_sum} * 100000BD) * 1000000BD").cast(
        MONEY_TOTAL
    )


def money_mean(name: str) -> Column:
    """Return the unweighted mean of raw line amounts, independent of partitioning."""
    return safe_divide(money_sum(name), count(name))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null when the denominator is 0.

    Both operands are first scaled by 100 to integers, which doubles represent exactly. Equal ratios
    therefore produce equal doubles, and a margin of exactly 20 does not fail a filter as
    19.999999999999996. Adding 0.0 normalizes negative zero.
    """
    scaled_numerator, scaled_denominator = (
        (as_column(operand) * Decimal(100)).cast("double")
        for operand in (numerator, denominator)
    )
    return try_divide(scaled_numerator, scaled_denominator) + 0.0


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 when the denominator is 0."""
    return coalesce_zero(safe_divide(numerator, denominator))


def unguarded_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``; x / 0 is infinity with the sign of x, 0 / 0 is null."""
    numerator_col = as_column(numerator)
    signed_infinity = when(numerator_col > 0, math.inf).when(
        numerator_col < 0, -math.inf
    )
    return when(as_column(denominator) == 0, signed_infinity).otherwise(
        safe_divide(numerator_col, denominator)
    )


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or 0 when the total is 0."""
    return ratio(as_column(part) * 100, total)


def clamp(value: Column | str, low: Column | float, high: Column | float) -> Column:
    """Clamp the value to ``[low, high]``, preserving nulls."""
    value = as_column(value)
    return when(value < low, low).when(value > high, high).otherwise(value)


def constant_array(values: Iterable[object], element_type: str) -> Column:
    """Build a constant lookup array, sent to the JVM as one JSON string instead of per element."""
    return from_json(
        lit(json.dumps(list(values), default=str)), f"array<{element_type}>"
    )


def explode_grid_points(num_points: int) -> Column:
    """Generate one row per grid index from 0 to ``num_points - 1``."""
    if num_points < 2:
        raise ValueError(f"a grid needs at least two points, not {num_points}")
    return explode(sequence(lit(0).cast("long"), lit(num_points - 1)))


def grid_value(
    low: Column, high: Column, index: Column | str, num_points: int
) -> Column:
    """Return the value at ``index`` on an evenly spaced grid from ``low`` to ``high`` inclusive."""
    return low + (high - low) * as_column(index) / (num_points - 1)
