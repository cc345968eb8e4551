"""Regression of price on log quantity that is robust to luxury goods and mistyped prices.

MLlib's Huber regression estimates its own threshold and takes roughly a hundred passes. With two
coefficients and a threshold given in dollars, Newton's method needs about five.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    lit,
    log1p,
    posexplode,
    when,
)

from marginwise.operators.pricing import filter_valid_lines, with_change_per_doubling
from marginwise.schemas import INTEGER, REAL, make_schema
from marginwise.session import materialize, create_small_dataframe

_FIT_SCHEMA = make_schema(
    line_count=INTEGER, slope=REAL, intercept=REAL, mean_loss=REAL
)

# Damping factors tried on each pass, from the safe IRLS step (1) to the full Newton step (0).
_DAMPINGS = (1.0, 0.3, 0.1, 0.03, 0.01, 1e-3, 1e-4, 1e-5, 1e-6, 0.0)


class _CandidateFit(NamedTuple):
    """Candidate coefficients (intercept, slope), with the total loss and its derivatives."""

    line: np.ndarray
    loss: float
    descent: np.ndarray
    inlier_curvature: np.ndarray
    outlier_curvature: np.ndarray

    def next_lines(self) -> list[np.ndarray]:
        hessians = [
            self.inlier_curvature + d * self.outlier_curvature for d in _DAMPINGS
        ]
        return [
            self.line + np.linalg.pinv(hessian) @ self.descent for hessian in hessians
        ]


def robust_price_fit(
    purchases: DataFrame,
    threshold: float = 5.0,
    tolerance: float = 1e-11,
    max_passes: int = 200,
) -> DataFrame:
    """Fit the ``pricing.price_fit`` model by minimising mean Huber loss, returning one row.

    The loss is quadratic for residuals up to ``threshold`` dollars and linear beyond. Each pass
    scans the distinct (quantity, price) pairs rather than the purchase lines. Raises
    ``RuntimeError`` if the fit has not converged after ``max_passes``.
    """
    points = materialize(
        filter_valid_lines(purchases)
        .groupBy("quantity", col("purchase_price").cast("double").alias("y"))
        .agg(count("*").alias("lines"))
        .withColumn("x", log1p("quantity"))
    )
    line_count, x_min, x_max = points.agg(
        F.sum("lines"), F.min("x"), F.max("x")
    ).first()
    result = (line_count or 0, None, None, None)

    if x_min != x_max:
        # Scale x to [0, 1] to keep the Hessian well conditioned.
        scaled = points.withColumn("x", (col("x") - x_min) / (x_max - x_min))
        best = _select_best_fit(scaled, [np.zeros(2)], threshold)
        for _ in range(max_passes):
            previous = best
            best = _select_best_fit(scaled, best.next_lines(), threshold)
            if previous.loss - best.loss <= tolerance * best.loss:
                break
        else:
            raise RuntimeError(
                f"The robust fit was still improving after {max_passes} passes"
            )
        slope = float(best.line[1]) / (x_max - x_min)
        result = (
            line_count,
            slope,
            float(best.line[0]) - slope * x_min,
            best.loss / line_count,
        )

    fit = with_change_per_doubling(
        create_small_dataframe(purchases.sparkSession, [result], _FIT_SCHEMA)
    )
    return fit.select(
        "line_count", "slope", "intercept", "change_per_doubling", "mean_loss"
    )


def _select_best_fit(
    points: DataFrame, candidates: list[np.ndarray], threshold: float
) -> _CandidateFit:
    """Evaluate candidate coefficients in one pass and return the fit with the lowest loss."""
    x = col("x")
    residual = col("residual")
    line_count = col("lines")
    abs_error = F.abs(residual)
    is_inlier = abs_error <= threshold
    weight = line_count * threshold / greatest(abs_error, lit(threshold))
    loss = when(is_inlier, abs_error * abs_error / 2).otherwise(
        threshold * (abs_error - threshold / 2)
    )
    powers = [lit(1.0), x, x, x * x]
    totals = (
        points.select(
            "*", posexplode(lit(np.array(candidates).tolist())).alias("trial", "line")
        )
        .withColumn("residual", col("y") - col("line")[0] - col("line")[1] * x)
        .groupBy("trial")
        .agg(
            F.sum(line_count * loss).alias("loss"),
            array([F.sum(weight * residual * p) for p in powers[:2]]).alias("descent"),
            *[
                array([F.sum(when(mask, weight * p).otherwise(0.0)) for p in powers])
                for mask in (is_inlier, ~is_inlier)
            ],
        )
        .collect()
    )
    trial, min_loss, descent, *hessians = min(
        totals, key=lambda row: (row.loss, row.trial)
    )
    return _CandidateFit(
        candidates[trial], min_loss, np.array(descent), *np.reshape(hessians, (2, 2, 2))
    )
