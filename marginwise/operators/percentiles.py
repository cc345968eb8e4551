"""Exact, linearly interpolated percentiles for datasets of any size.

Spark's built-in ``percentile`` holds every distinct value in one task, and floating-point error
in its interpolation can turn a threshold of 63 into 62.99999999999999. This module avoids sorting
or shuffling the values: a histogram locates the bucket containing each target position, and only
that bucket is refined until the value is resolved. This usually takes two or three scans, and at
most six for doubles. Rows are then compared with the adjacent data values rather than with an
interpolated double.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    lit,
    log2,
    nanvl,
    posexplode,
    signum,
    when,
)

from marginwise.operators.ordering import Number

# The initial histogram is logarithmic. The full range of finite doubles needs about a million
# buckets; amounts from a cent to a trillion need fewer than 12,000.
_BUCKETS_PER_POWER_OF_TWO = 256
# Number of equal-width sub-buckets a bucket is split into on each refinement pass.
_NUM_SUB_BUCKETS = 4096


@dataclass(frozen=True)
class Percentile:
    """An exact percentile and its adjacent data values. All fields are None if there is no data."""

    below: Number | None = None
    exact: Fraction | None = None
    above: Number | None = None

    @property
    def column(self) -> Column:
        """The percentile as a double literal."""
        return lit(None if self.exact is None else float(self.exact)).cast("double")

    def covers(self, col_name: str) -> Column:
        """Return a predicate for source column values at or below the percentile."""
        return col(col_name) <= lit(self.below)

    def reached_by(self, col_name: str) -> Column:
        """Return a predicate for source column values at or above the percentile."""
        return col(col_name) >= lit(self.above)


class _Bucket(NamedTuple):
    """A histogram bucket's observed minimum, observed maximum and value count."""

    low: Number
    high: Number
    size: int


def compute_percentiles(
    df: DataFrame,
    col_name: str,
    quantiles: Sequence[float | Fraction],
    weight: str | None = None,
) -> list[Percentile]:
    """Compute percentiles of a column's non-null values, at positions ``quantile * (n - 1)``.

    ``weight`` names a column of frequency weights. ``df`` is scanned several times, so it should
    be a stored or materialized table. Only bucket statistics are collected to the driver.
    """
    return compute_percentiles_by_column(df, {col_name: quantiles}, weight)[col_name]


def compute_percentiles_by_column(
    df: DataFrame,
    quantiles_by_col: Mapping[str, Sequence[float | Fraction]],
    weight: str | None = None,
) -> dict[str, list[Percentile]]:
    """Compute percentiles for several columns using shared scans. See ``compute_percentiles``.

    For percentiles of a few groups, give each group a column that is null in other groups' rows.
    """
    if not all(
        0 <= quantile <= 1
        for quantiles in quantiles_by_col.values()
        for quantile in quantiles
    ):
        raise ValueError(
            f"fractions must lie between 0 and 1, not {dict(quantiles_by_col)}"
        )
    row_weight = col(weight) if weight else lit(1)
    weighted_df = df.filter(row_weight > 0).select(
        *quantiles_by_col, row_weight.alias("_times")
    )
    buckets = _build_histograms(
        weighted_df, {name: _log_bucket_key(name) for name in quantiles_by_col}
    )
    positions = {
        name: [
            Fraction(str(quantile)) * (_total_count(buckets[name]) - 1)
            for quantile in quantiles
        ]
        for name, quantiles in quantiles_by_col.items()
        if buckets[name]
    }
    while True:
        resolutions = {
            name: _resolve_positions(buckets[name], positions[name])
            for name in positions
        }
        to_refine = {
            name: unresolved
            for name, (_, unresolved) in resolutions.items()
            if unresolved
        }
        if not to_refine:
            break
        sub_buckets = _build_histograms(
            weighted_df,
            {name: _sub_bucket_key(name, to_refine[name]) for name in to_refine},
        )
        for name in to_refine:
            if _total_count(sub_buckets[name]) != _total_count(to_refine[name]):
                raise RuntimeError(
                    "The rows changed between two scans; materialize them first"
                )
            buckets[name] = (buckets[name] - to_refine[name]) | sub_buckets[name]

    def interpolate(
        values_by_position: Mapping[int, Number], position: Fraction
    ) -> Percentile:
        below = values_by_position[math.floor(position)]
        above = values_by_position[math.ceil(position)]
        exact = Fraction(below) + (Fraction(above) - Fraction(below)) * (position % 1)
        return Percentile(below, exact, above)

    defaults = {
        name: [Percentile() for _ in quantiles]
        for name, quantiles in quantiles_by_col.items()
    }
    return defaults | {
        name: [
            interpolate(values_by_position, position) for position in positions[name]
        ]
        for name, (values_by_position, _) in resolutions.items()
    }


def _resolve_positions(
    buckets: set[_Bucket], positions: Sequence[Fraction]
) -> tuple[dict[int, Number], set[_Bucket]]:
    """Return the resolved values adjacent to each position and the buckets that need refining."""
    sorted_buckets = sorted(buckets)
    cumulative_counts = list(accumulate(bucket.size for bucket in sorted_buckets))
    values_by_position, unresolved = {}, set()
    for position in {
        round_fn(pos) for pos in positions for round_fn in (math.floor, math.ceil)
    }:
        index = bisect_right(cumulative_counts, position)
        bucket, end = sorted_buckets[index], cumulative_counts[index]
        if position == end - bucket.size or bucket.low == bucket.high:
            values_by_position[position] = bucket.low
        elif position == end - 1:
            values_by_position[position] = bucket.high
        else:
            unresolved.add(bucket)
    return values_by_position, unresolved


def _log_bucket_key(col_name: str) -> Column:
    """Return a logarithmic bucket key that also encodes the sign; null for null and NaN."""
    value = nanvl(col(col_name).cast("double"), lit(None))
    magnitude = coalesce(floor(log2(F.abs(value)) * _BUCKETS_PER_POWER_OF_TWO), lit(0))
    return magnitude * 3 + signum(value).cast("long")


def _sub_bucket_key(col_name: str, buckets: set[_Bucket]) -> Column:
    """Return an equal-width sub-bucket key, or null for values outside ``buckets``.

    A bucket's minimum and maximum always fall into different sub-buckets.
    """
    value = col(col_name)

    def build_key(index: int, bucket: _Bucket) -> Column:
        normalized = (value - bucket.low).cast("double") / float(
            bucket.high - bucket.low
        )
        in_bucket = value.between(bucket.low, bucket.high)
        return when(
            in_bucket,
            index * (_NUM_SUB_BUCKETS + 1) + floor(normalized * _NUM_SUB_BUCKETS),
        )

    return coalesce(
        *[build_key(*indexed_bucket) for indexed_bucket in enumerate(sorted(buckets))]
    )


def _build_histograms(
    df: DataFrame, bucket_keys: Mapping[str, Column]
) -> dict[str, set[_Bucket]]:
    """Build a histogram for each column from its bucket key, in a single scan."""
    keyed_df = df.select(
        "*", posexplode(array(*bucket_keys.values())).alias("_column", "_bucket")
    )
    bucket_stats = (
        keyed_df.filter(col("_bucket").isNotNull())
        .groupBy("_column", "_bucket")
        .agg(
            F.sum("_times"),
            *[agg_fn(name) for name in bucket_keys for agg_fn in (F.min, F.max)],
        )
    )
    histograms = [set() for _ in bucket_keys]
    for col_index, _, size, *bounds in bucket_stats.collect():
        histograms[col_index].add(
            _Bucket(*bounds[2 * col_index : 2 * col_index + 2], size)
        )
    return dict(zip(bucket_keys, histograms, strict=True))


def _total_count(buckets: set[_Bucket]) -> int:
    return sum(bucket.size for bucket in buckets)
