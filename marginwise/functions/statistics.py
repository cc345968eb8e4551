"""Statistical expressions that Spark lacks, or whose built-in versions fail on constant columns."""

from __future__ import annotations

import math
from functools import cache
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    covar_pop,
    element_at,
    exp,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from marginwise.functions.arithmetic import clamp

# Critical values use a lookup table up to this many degrees of freedom. Above it, a series
# expansion in 1/n is accurate to about 1e-9.
_TABULATED_DEGREES = 100


def has_multiple_values(value: Column | str) -> Column:
    """Check whether a group has at least two distinct values.

    Uses min and max aggregates because floating-point error makes a variance check unreliable.
    """
    return F.min(value) < F.max(value)


def correlation(x: Column | str, y: Column | str) -> Column:
    """Return the Pearson correlation aggregate, or null if either column is constant."""
    pearson_r = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(
        has_multiple_values(x) & has_multiple_values(y), clamp(pearson_r, -1.0, 1.0)
    )


def normal_density(x: Column, mean: Column, stddev: Column) -> Column:
    """Evaluate the normal probability density function at ``x``."""
    z = (x - mean) / stddev
    return exp(-z * z / 2) / (stddev * math.sqrt(2 * math.pi))


def t_critical_value(confidence: float, degrees: Column) -> Column:
    """Return the two-sided Student's t critical value for the given confidence level.

    The result is null below one degree of freedom. Large degrees of freedom use the series
    expansion in formula 26.7.5 of Abramowitz and Stegun's Handbook of Mathematical Functions.
    """
    if not 0 < confidence < 1:
        raise ValueError(f"confidence must lie between 0 and 1, not {confidence}")
    z = NormalDist().inv_cdf((1 + confidence) / 2)
    coefficients = [
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
        (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160,
    ]
    series = z + sum(
        c / F.pow(degrees, power) for power, c in enumerate(coefficients, start=1)
    )
    lookup_table = lit(
        [
            _solve_t_critical_value(confidence, n)
            for n in range(1, _TABULATED_DEGREES + 1)
        ]
    )
    return when(degrees > _TABULATED_DEGREES, series).when(
        degrees >= 1, element_at(lookup_table, degrees.cast("int"))
    )


@cache
def _solve_t_critical_value(confidence: float, degrees: int) -> float:
    """Solve for t by bisection on the angle atan(t / sqrt(degrees)), which is bounded."""
    low, high = 0.0, math.pi / 2
    while low < (angle := (low + high) / 2) < high:
        if _central_probability(angle, degrees) < confidence:
            low = angle
        else:
            high = angle
    return math.sqrt(degrees) * math.tan(angle)


def _central_probability(angle: float, degrees: int) -> float:
    """Compute P(|T| <= t) by integrating the density, expressed as a power of cos(angle)."""
    area, total_area = (angle, math.pi / 2) if degrees % 2 else (math.sin(angle), 1.0)
    for power in range(2 if degrees % 2 else 3, degrees, 2):
        area = (
            math.cos(angle) ** (power - 1) * math.sin(angle) + (power - 1) * area
        ) / power
        total_area *= (power - 1) / power
    return area / total_area
