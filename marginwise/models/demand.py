"""Forecast monthly demand per brand to guide purchasing.

A forecast is the product of the brand's sales rate since its first sale, a seasonal index, and the
probability that the brand is still active. A month without sales is weak evidence of
discontinuation for a brand that sells twice a year but strong evidence for one that sells daily.
Distinguishing the two matters more than any smoothing.
"""

from __future__ import annotations

from collections import Counter
from datetime import date
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    floor,
    get,
    greatest,
    lit,
    log2,
    pmod,
    posexplode,
    try_divide,
    when,
    year,
)

from marginwise.functions.arithmetic import all_not_null, coalesce_zero
from marginwise.session import materialize

# Prior for the fraction of brands discontinued each month.
_PRIOR_DROP_RATE = 0.02
# Weight of the no-seasonality prior, as a fraction of a typical month's sales line count.
_SEASON_PRIOR_WEIGHT = 0.05
# Sales lines beyond this multiple of the typical quantity are progressively downweighted.
_OUTLIER_MULTIPLE = 50


def forecast_brand_demand(
    store_sales: DataFrame, start: date, months: int = 3, decay: float = 0.95
) -> DataFrame:
    """Return forecast and actual units per brand for ``months`` months from ``start``.

    Only brands sold before ``start`` are included, and only those earlier sales inform the
    forecast. Each month of history has ``decay`` times the weight of the following month.
    """
    if start.day != 1 or months < 1 or not 0 < decay < 1:
        raise ValueError(
            "need the first day of a month, at least one month and 0 < decay < 1"
        )
    month = col("month")
    units = col("sales_quantity")
    month_offset = (
        (year("sales_date") - start.year) * 12 + F.month("sales_date") - start.month
    )
    sales = store_sales.filter(
        all_not_null("brand", "sales_quantity")
        & (col("sales_date") < add_months(lit(start), months))
    ).withColumn("month", month_offset)
    seasonal_index = _seasonal_index(sales.filter(col("sales_date") < start))
    seasonal_factor = get(lit(seasonal_index), pmod(month, 12))

    age = when(month < 0, -month)
    max_age, min_age = F.max(age), F.min(age)
    total_weight = (decay - F.pow(decay, max_age + 1)) / (1 - decay)
    rate = try_divide(F.sum(units / seasonal_factor * F.pow(decay, age)), total_weight)
    brands = materialize(
        sales.groupBy("brand")
        .agg(
            greatest(rate, lit(0.0)).alias("rate"),
            F.count(age).alias("lines"),
            (max_age - min_age + 1).alias("months_selling"),
            max_age.alias("months_known"),
            array([F.sum(when(month == n, units)) for n in range(months)]).alias(
                "actuals"
            ),
        )
        .filter(col("lines") > 0)
    )
    drop_rate_expr = F.sum(1 - _active_probability(_PRIOR_DROP_RATE)) / F.sum(
        "months_selling"
    )
    (drop_rate,) = brands.agg(coalesce_zero(drop_rate_expr)).first()

    survival = _active_probability(drop_rate) * F.pow(1 - drop_rate, month + 1)
    return brands.select("*", posexplode("actuals").alias("month", "actual")).select(
        "brand",
        add_months(lit(start), month).alias("month_start"),
        coalesce_zero("actual").alias("actual_units"),
        (col("rate") * seasonal_factor * survival).alias("forecast_units"),
    )


def _seasonal_index(history: DataFrame) -> list[float]:
    """Return seasonal factors for the twelve months from the start, normalized to a mean of 1.

    Months are weighted by their sales line count, so a month with only a few misdated rows has
    negligible influence.
    """
    line_counts, volumes = _monthly_volumes(history)
    if not volumes:
        return [1.0] * 12
    weights = list(line_counts.values())
    mean_volume = fmean([volumes[month] for month in line_counts], weights)
    relative_volumes = [1.0, *[volumes[month] / mean_volume for month in line_counts]]
    prior_weight = _SEASON_PRIOR_WEIGHT * fmean(weights, weights)
    factors = [
        fmean(
            relative_volumes,
            [
                prior_weight,
                *[n * (month % 12 == season) for month, n in line_counts.items()],
            ],
        )
        for season in range(12)
    ]
    return [factor / fmean(factors) for factor in factors]


def _monthly_volumes(history: DataFrame) -> tuple[Counter[int], Counter[int]]:
    """Return monthly line counts and positive unit totals, downweighting outlier quantities."""
    log2_bucket = floor(log2(F.abs(col("sales_quantity").cast("double")) + 1))
    histogram = (
        history.groupBy("month", log2_bucket)
        .agg(F.count("*"), F.sum("sales_quantity"))
        .collect()
    )
    line_counts, volumes = Counter(), Counter()
    if histogram:
        _, buckets, counts, _ = zip(*histogram, strict=True)
        outlier_threshold = _OUTLIER_MULTIPLE * 2 ** fmean(buckets, counts)
        for month, bucket, count, units in histogram:
            line_counts[month] += count
            volumes[month] += units / (1 + (2**bucket / outlier_threshold) ** 2)
    return line_counts, +volumes


def _active_probability(drop_rate: float) -> Column:
    """Return the probability that a brand is still active, given the time since its last sale."""
    months_selling = col("months_selling")
    months_known = col("months_known")
    gap_likelihood = F.pow(months_selling / months_known, "lines")
    return when(months_selling == months_known, 1.0).otherwise(
        coalesce_zero(try_divide(gap_likelihood, gap_likelihood + drop_rate))
    )
