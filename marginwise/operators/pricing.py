"""Bulk discount analysis of unit price against quantity. These operators read raw purchase lines."""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    inline,
    isnull,
    least,
    lit,
    log,
    log1p,
    regr_intercept,
    regr_slope,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from marginwise.functions.arithmetic import (
    all_not_null,
    clamp,
    explode_grid_points,
    grid_value,
    money_mean,
    money_sum,
    coalesce_zero,
    safe_divide,
)
from marginwise.functions.statistics import correlation, has_multiple_values
from marginwise.operators.percentiles import compute_percentiles
from marginwise.schemas import PAIR_KEY
from marginwise.session import materialize

SAMPLE_COLUMNS = [*PAIR_KEY, "po_number", "purchase_date", "quantity", "purchase_price"]

# A fitted slope smaller than this is rounding noise around a constant price.
_SLOPE_TOLERANCE = 1e-9


def filter_valid_lines(purchases: DataFrame) -> DataFrame:
    """Keep lines with a positive quantity and price, excluding returns, free goods and nulls."""
    return purchases.filter((col("quantity") > 0) & (col("purchase_price") > 0))


def sample_lines(purchases: DataFrame, size: int = 10_000, seed: int = 42) -> DataFrame:
    """Sample valid lines uniformly without replacement, independent of order and partitioning.

    Each line gets an exponential arrival time from its content hash, and the ``size`` earliest are
    selected. Only hashes are shuffled; a broadcast join with at most ``size`` rows then fetches the
    full lines. Lines are prefiltered by a time cutoff that retains enough of them with very high
    probability, so the final sort sees about ``size`` rows in total. If too few remain, sampling is
    retried without the cutoff.
    """
    # xxhash64 skips nulls, so include null indicators to distinguish their positions.
    content_hash = xxhash64(*SAMPLE_COLUMNS, *[isnull(name) for name in SAMPLE_COLUMNS])
    lines = filter_valid_lines(purchases).select(
        *SAMPLE_COLUMNS, content_hash.alias("content")
    )
    total_count = lines.count()
    oversample_size = size + 10 * math.sqrt(size) + 50
    cutoff = (
        -math.log1p(-oversample_size / total_count)
        if oversample_size < total_count
        else math.inf
    )
    sampled_hashes = materialize(_shortest_waits(lines, size, seed, cutoff))
    if sampled_hashes.count() < min(size, total_count):
        sampled_hashes = materialize(_shortest_waits(lines, size, seed, math.inf))
    return (
        lines.join(broadcast(sampled_hashes.groupBy("content").count()), "content")
        .groupBy("content", "count")
        .agg(F.min(struct(*SAMPLE_COLUMNS)).alias("line"))
        .select(inline(array_repeat("line", col("count").cast("int"))))
    )


def price_fit(purchases: DataFrame) -> DataFrame:
    """Return one row with the price-quantity correlation and the least-squares regression.

    The model is ``price = intercept + slope * ln(1 + quantity)``; its coefficients are null unless
    quantities differ. ``change_per_doubling`` is the change in unit price, in dollars, when the
    order quantity doubles.
    """
    price = col("purchase_price").cast("double")
    log_quantity = log1p("quantity")
    return (
        filter_valid_lines(purchases)
        .agg(
            count("*").alias("line_count"),
            correlation("quantity", price).alias("correlation"),
            when(
                has_multiple_values("quantity"), regr_slope(price, log_quantity)
            ).alias("slope"),
            when(
                has_multiple_values("quantity"), regr_intercept(price, log_quantity)
            ).alias("intercept"),
        )
        .transform(with_change_per_doubling)
    )


def with_change_per_doubling(fit: DataFrame) -> DataFrame:
    return fit.withColumn("change_per_doubling", col("slope") * math.log(2))


def bulk_discount_by_brand(purchases: DataFrame) -> DataFrame:
    """Compute the ``price_fit`` slope per vendor-brand pair with multiple distinct quantities.

    Product mix confounds the overall fit: cheap goods are bought in larger lots, which looks like
    a discount.
    """
    slope = regr_slope("purchase_price", log1p("quantity"))
    return (
        filter_valid_lines(purchases)
        .filter(all_not_null(*PAIR_KEY))
        .groupBy(PAIR_KEY)
        .agg(
            count("*").alias("line_count"),
            money_mean("purchase_price").alias("avg_unit_price"),
            when(F.abs(slope) >= _SLOPE_TOLERANCE, slope).otherwise(0.0).alias("slope"),
            has_multiple_values("quantity").alias("sizes_differ"),
        )
        .filter("sizes_differ")
        .drop("sizes_differ")
        .transform(with_change_per_doubling)
    )


def quantity_histogram(purchases: DataFrame) -> DataFrame:
    """Aggregate valid lines by quantity: count, price sum and sum of squared price deviations.

    The small result is materialized so that bands, quantity percentiles and the fit can be computed
    without rescanning the purchases.
    """
    price_sum_of_squares = var_pop(col("purchase_price").cast("double")) * count("*")
    return materialize(
        filter_valid_lines(purchases)
        .groupBy("quantity")
        .agg(
            count("*").alias("line_count"),
            money_sum("purchase_price").alias("price_sum"),
            price_sum_of_squares.alias("price_scatter"),
        )
    )


def histogram_fit(histogram: DataFrame) -> DataFrame:
    """Compute ``price_fit`` from a pre-aggregated ``quantity_histogram``."""
    line_count = col("line_count")
    values = [
        col("quantity").cast("double"),
        log1p("quantity"),
        safe_divide("price_sum", line_count),
    ]
    means = [F.sum(line_count * value) / F.sum(line_count) for value in values[:2]]
    means = histogram.agg(
        *means, safe_divide(F.sum("price_sum"), F.sum(line_count))
    ).first()
    qty_dev, log_qty_dev, price_dev = (
        value - mean for value, mean in zip(values, means, strict=True)
    )

    def sum_products(x: Column, y: Column) -> Column:
        return F.sum(line_count * x * y)

    denominator_sq = sum_products(qty_dev, qty_dev) * (
        sum_products(price_dev, price_dev) + F.sum("price_scatter")
    )
    pearson_r = clamp(
        try_divide(sum_products(qty_dev, price_dev), sqrt(denominator_sq)), -1.0, 1.0
    )
    raw_slope = try_divide(
        sum_products(log_qty_dev, price_dev), sum_products(log_qty_dev, log_qty_dev)
    )
    slope = when(has_multiple_values("quantity"), raw_slope)
    return histogram.agg(
        coalesce_zero(F.sum(line_count)).alias("line_count"),
        when(has_multiple_values("quantity"), pearson_r).alias("correlation"),
        slope.alias("slope"),
        (lit(means[2]) - slope * means[1]).alias("intercept"),
    ).transform(with_change_per_doubling)


def fit_curve(
    histogram: DataFrame,
    fit: DataFrame,
    points: int = 200,
    upper_quantile: float = 0.99,
) -> DataFrame:
    """Evaluate ``price_fit`` at evenly spaced quantities from the minimum to ``upper_quantile``."""
    low, high = compute_percentiles(
        histogram, "quantity", [0, upper_quantile], weight="line_count"
    )
    return (
        fit.filter(col("line_count") > 0)
        .withColumn("point", explode_grid_points(points))
        .withColumn("quantity", grid_value(low.column, high.column, "point", points))
        .select(
            "point",
            "quantity",
            (col("intercept") + col("slope") * log1p("quantity")).alias("fitted_price"),
        )
    )


def quantity_bands(histogram: DataFrame, bands: int = 10) -> DataFrame:
    """Compute the mean unit price per quantity band, using roughly equal-frequency binning.

    Edges are deduplicated, so equal quantities always share a band. Upper edges are inclusive, as
    is the first band's lower edge. Empty bands leave gaps in the numbering.
    """
    fractions = [Fraction(step, bands) for step in range(bands + 1)]
    quantiles = compute_percentiles(
        histogram, "quantity", fractions, weight="line_count"
    )
    edges = sorted({quantile.exact or 0 for quantile in quantiles})
    quantity = col("quantity")
    line_count = F.sum("line_count")
    band = coalesce(
        *[
            when(
                quantity <= math.floor(upper),
                struct(
                    lit(band_number).cast("long").alias("band"),
                    lit(float(lower)).alias("lower_edge"),
                    lit(float(upper)).alias("upper_edge"),
                ),
            )
            for band_number, (lower, upper) in enumerate(
                list(pairwise(edges)) or [edges * 2], start=1
            )
        ]
    )
    return (
        histogram.withColumn("range", band)
        .groupBy("range.band", "range.lower_edge", "range.upper_edge")
        .agg(
            (F.sum(quantity.cast("double") * col("line_count")) / line_count).alias(
                "avg_qty"
            ),
            F.min(quantity).alias("min_qty"),
            F.max(quantity).alias("max_qty"),
            safe_divide(F.sum("price_sum"), line_count).alias("avg_unit_price"),
            line_count.alias("line_count"),
        )
    )


def optimal_band(
    bands: DataFrame, fit: DataFrame, min_lines: int = 100, min_share: float = 0.01
) -> DataFrame:
    """Return the cheapest eligible band from ``quantity_bands``, with ``price_fit`` statistics.

    An eligible band has at least ``min_lines`` lines and ``min_share`` of all lines. The result is
    empty if no band qualifies.
    """
    fit_stats = fit.select("line_count", "correlation", "change_per_doubling").first()
    required_lines = max(
        min_lines, math.floor(Fraction(str(min_share)) * fit_stats.line_count)
    )
    return (
        bands.filter(col("line_count") >= required_lines)
        .orderBy("avg_unit_price", "band")
        .limit(1)
        .select(
            "band",
            "min_qty",
            "max_qty",
            "avg_unit_price",
            "line_count",
            lit(fit_stats.line_count).cast("long").alias("lines_analyzed"),
            lit(fit_stats.correlation).cast("double").alias("correlation"),
            lit(fit_stats.change_per_doubling)
            .cast("double")
            .alias("change_per_doubling"),
        )
    )


def _shortest_waits(
    lines: DataFrame, size: int, seed: int, deadline: float
) -> DataFrame:
    """Return the content hashes of the ``size`` earliest exponential arrivals up to ``deadline``.

    Duplicate lines are counted first and their arrival times generated as order statistics, with
    each interarrival time divided by the number of remaining duplicates. This way, no hash is
    exploded into more than ``size`` rows.
    """
    content_hash = col("content")
    duplicate_count = col("count")
    duplicate_index = col("copy")

    def draw_interarrival_time(index: Column) -> Column:
        random_bits = shiftrightunsigned(
            xxhash64(lit(seed), content_hash, index.cast("long")), 11
        )
        return -log((random_bits + 1) / 2**53) / (duplicate_count - index + 1)

    return (
        lines.groupBy(content_hash)
        .count()
        .filter(draw_interarrival_time(lit(1)) <= deadline)
        .withColumn(
            "copy", explode(sequence(lit(1), least(duplicate_count, lit(size))))
        )
        .withColumn(
            "wait",
            F.sum(draw_interarrival_time(duplicate_index)).over(
                Window.partitionBy(content_hash).orderBy(duplicate_index)
            ),
        )
        .filter(col("wait") <= deadline)
        .orderBy("wait", content_hash)
        .limit(size)
        .select(content_hash)
    )
