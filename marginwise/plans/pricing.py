"""Queries for bulk discounts, purchase prices and freight."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marginwise.models import freight, robust_fit, unit_price
from marginwise.operators import costs, pricing, trends
from marginwise.plans.common import (
    Source,
    cast_decimals_to_double,
    lazy_summary,
    raw_table,
    read_selected_raw_tables,
    summary_snapshot,
)
from marginwise.session import run_concurrently


def valid_purchase_lines(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return quantity and unit price for purchase lines where both are positive."""
    valid_lines = pricing.filter_valid_lines(raw_table(spark, data_dir, "purchases"))
    return cast_decimals_to_double(valid_lines.select("quantity", "purchase_price"))


def purchase_sample(
    spark: SparkSession, data_dir: Source, size: int = 10_000, seed: int = 42
) -> DataFrame:
    """Return a reproducible uniform sample of valid purchase lines for a scatter plot."""
    return cast_decimals_to_double(
        pricing.sample_lines(raw_table(spark, data_dir, "purchases"), size, seed)
    )


def price_quantity_corr(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute the correlation between quantity and unit price."""
    fit = pricing.price_fit(raw_table(spark, data_dir, "purchases"))
    return fit.select("line_count", "correlation")


def price_log_fit(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Fit a least-squares linear regression of unit price on log quantity."""
    return pricing.price_fit(raw_table(spark, data_dir, "purchases")).drop(
        "correlation"
    )


def robust_price_fit(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Fit a linear regression of unit price on log quantity using Huber loss."""
    return robust_fit.robust_price_fit(raw_table(spark, data_dir, "purchases"))


def price_fit_curve(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return fitted unit prices over the typical quantity range."""
    histogram = pricing.quantity_histogram(raw_table(spark, data_dir, "purchases"))
    return pricing.fit_curve(histogram, pricing.histogram_fit(histogram))


def quantity_bands(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute the mean unit price per quantity decile band."""
    histogram = pricing.quantity_histogram(raw_table(spark, data_dir, "purchases"))
    return pricing.quantity_bands(histogram)


def optimal_quantity_band(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return the lowest-priced quantity band with a sufficient sample size."""
    histogram = pricing.quantity_histogram(raw_table(spark, data_dir, "purchases"))
    tasks = [
        partial(func, histogram)
        for func in (pricing.quantity_bands, pricing.histogram_fit)
    ]
    return pricing.optimal_band(*run_concurrently(spark, tasks))


def bulk_discount_by_brand(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute the bulk discount for each vendor and brand."""
    return pricing.bulk_discount_by_brand(raw_table(spark, data_dir, "purchases"))


def purchase_price_variance(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compare prices paid with the listed cost per vendor and brand."""
    tables = read_selected_raw_tables(spark, data_dir, "purchases", "purchase_prices")
    return cast_decimals_to_double(costs.purchase_price_variance(*tables))


def landed_margin(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute profit per summary row after freight and excise tax."""
    return cast_decimals_to_double(
        costs.landed_margin(summary_snapshot(spark, data_dir, "*"))
    )


def realized_margin(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute each vendor's profit on goods sold, separating out spend on unsold inventory."""
    return cast_decimals_to_double(costs.realized_margin(lazy_summary(spark, data_dir)))


def brand_sourcing(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return each brand's primary and lowest-cost vendors, and the savings from using the latter."""
    return cast_decimals_to_double(
        costs.brand_sourcing(raw_table(spark, data_dir, "purchases"))
    )


def promotion_lift(
    spark: SparkSession, data_dir: Source, baseline_days: int = 28
) -> DataFrame:
    """Find periods when a product sold below its shelf price and measure the sales lift."""
    tables = read_selected_raw_tables(spark, data_dir, "store_sales", "purchase_prices")
    return cast_decimals_to_double(trends.promotion_lift(*tables, baseline_days))


def unit_price_model(
    spark: SparkSession, data_dir: Source, test_from: date = date(2025, 10, 1)
) -> DataFrame:
    """Return predicted and actual unit prices from ``test_from`` on, training on earlier purchases."""
    tables = read_selected_raw_tables(spark, data_dir, "purchases", "purchase_prices")
    return unit_price.backtest_unit_prices(*tables, test_from)


def freight_cost_model(
    spark: SparkSession, data_dir: Source, test_from: date = date(2025, 10, 1)
) -> DataFrame:
    """Predict freight and flag overcharges for invoices dated on or after ``test_from``."""
    invoices = raw_table(spark, data_dir, "vendor_invoice")
    return cast_decimals_to_double(freight.flag_overcharges(invoices, test_from))
