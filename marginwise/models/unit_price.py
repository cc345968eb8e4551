"""Unit price prediction by vendor, brand and quantity.

The model is log(price) = vendor-brand intercept + vendor slope * bulk, where bulk measures how far
an order exceeds the median quantity. Slopes are estimated within each vendor-brand pair, so cheap
goods bought in large lots are not mistaken for a bulk discount. Every step is an aggregation or a
join; the model has one row per pair and stays distributed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    first,
    floor,
    greatest,
    lit,
    log,
)

from marginwise.functions.arithmetic import all_not_null, money_mean
from marginwise.operators.costs import listed_costs
from marginwise.operators.joins import lookup_join
from marginwise.operators.percentiles import compute_percentiles
from marginwise.operators.pricing import quantity_histogram, filter_valid_lines
from marginwise.schemas import PAIR_KEY
from marginwise.session import materialize

# Shrinkage strength: the sum of squares at which a vendor's own slope and the global slope have
# equal weight.
_SLOPE_PRIOR_WEIGHT = 2.0
# A price at this log2 distance from its pair's most common price bucket gets half weight.
_OUTLIER_LOG2_THRESHOLD = 1.4


@dataclass(frozen=True)
class UnitPriceModel:
    """Log-price intercepts per vendor-brand pair, with brand, vendor and global fallbacks."""

    pairs: DataFrame
    brands: DataFrame
    vendors: DataFrame
    usual_quantity: int
    level: float
    slope: float

    def predict(self, orders: DataFrame) -> DataFrame:
        """Add ``predicted_price`` to rows with a vendor number, a brand and a quantity."""
        joined = lookup_join(orders, self.pairs, PAIR_KEY)
        joined = lookup_join(joined, self.brands, ["brand"])
        joined = lookup_join(joined, self.vendors, ["vendor_number"])
        intercept = coalesce(
            "pair_level", "brand_level", "vendor_level", lit(self.level)
        )
        slope = coalesce("vendor_slope", lit(self.slope))
        price = exp(intercept + slope * _log_bulk_ratio(self.usual_quantity))
        return joined.select(*orders.columns, price.alias("predicted_price"))


def fit_unit_prices(
    purchases: DataFrame, purchase_prices: DataFrame
) -> UnitPriceModel | None:
    """Fit a model on valid purchase lines and the price list; return None if no line is valid."""
    valid_lines = _filter_valid_purchases(purchases)
    (median,) = compute_percentiles(
        quantity_histogram(valid_lines), "quantity", [0.5], weight="line_count"
    )
    median_quantity = median.below
    if median_quantity is None:
        return None

    paid_prices = valid_lines.select(
        *PAIR_KEY, _log_bulk_ratio(median_quantity), log("purchase_price")
    )
    # Treat the listed cost as one extra non-bulk observation to cover pairs with no purchases.
    list_prices = listed_costs(purchase_prices.filter(all_not_null(*PAIR_KEY))).select(
        *PAIR_KEY, lit(0.0), log("listed_cost")
    )
    pairs = materialize(
        _pair_moments(paid_prices.union(list_prices).toDF(*PAIR_KEY, "x", "y"))
    )

    def estimate_slope(prior: float) -> Column:
        return (F.sum("xy") + _SLOPE_PRIOR_WEIGHT * prior) / (
            F.sum("xx") + _SLOPE_PRIOR_WEIGHT
        )

    slope, intercept = pairs.agg(estimate_slope(0.0), avg("y")).first()
    vendors = pairs.groupBy("vendor_number").agg(
        estimate_slope(slope).alias("vendor_slope"), avg("y").alias("vendor_level")
    )
    pair_intercepts = lookup_join(pairs, vendors, ["vendor_number"]).select(
        *PAIR_KEY, (col("y") - col("vendor_slope") * col("x")).alias("pair_level")
    )
    brands = pairs.groupBy("brand").agg(
        avg(col("y") - slope * col("x")).alias("brand_level")
    )
    return UnitPriceModel(
        pair_intercepts, brands, vendors, median_quantity, intercept, slope
    )


def backtest_unit_prices(
    purchases: DataFrame, purchase_prices: DataFrame, split_date: date
) -> DataFrame:
    """Train on purchases before ``split_date`` and predict the mean prices paid on or after it."""
    observed = (
        _filter_valid_purchases(purchases.filter(col("purchase_date") >= split_date))
        .groupBy(*PAIR_KEY, "quantity")
        .agg(
            count("*").alias("line_count"),
            money_mean("purchase_price").alias("observed_price"),
        )
    )
    model = fit_unit_prices(
        purchases.filter(col("purchase_date") < split_date), purchase_prices
    )
    if model is None:
        return observed.withColumn("predicted_price", lit(None).cast("double"))
    return model.predict(observed)


def _filter_valid_purchases(purchases: DataFrame) -> DataFrame:
    return filter_valid_lines(purchases).filter(all_not_null(*PAIR_KEY))


def _log_bulk_ratio(median_quantity: int) -> Column:
    return greatest(log(col("quantity") / median_quantity), lit(0.0))


def _pair_moments(prices: DataFrame) -> DataFrame:
    """Compute weighted means and centred product sums of bulk (x) and log price (y) per pair.

    Prices are first aggregated into log2 buckets (``octave``). Each bucket is downweighted by its
    distance from the pair's most common one, so that data entry errors, such as a case price
    entered as a unit price, do not bias the model.
    """
    x, y, n = col("x"), col("y"), col("n")
    terms = {"n": lit(1), "x": x, "y": y, "xx": x * x, "xy": x * y}
    buckets = prices.groupBy(*PAIR_KEY, floor(y / math.log(2)).alias("octave")).agg(
        *[F.sum(term).alias(name) for name, term in terms.items()]
    )
    pair_window = Window.partitionBy(PAIR_KEY).orderBy(n.desc(), "octave")
    distance = (
        col("octave") - first("octave").over(pair_window)
    ) / _OUTLIER_LOG2_THRESHOLD
    return (
        buckets.withColumn("weight", 1 / (1 + distance**8))
        .groupBy(PAIR_KEY)
        .agg(*[F.sum(col(name) * col("weight")).alias(name) for name in terms])
        .select(
            *PAIR_KEY,
            (x / n).alias("x"),
            (y / n).alias("y"),
            (col("xx") - x * x / n).alias("xx"),
            (col("xy") - x * y / n).alias("xy"),
        )
    )
