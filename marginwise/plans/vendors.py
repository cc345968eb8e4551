"""Vendor comparison queries: tiers, margins, segments, scorecards and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginwise.models import segments
from marginwise.operators import bootstrap, tiers, trends, vendors
from marginwise.operators.summary import PURCHASE_TOTALS, ROW_KEY
from marginwise.plans.common import (
    Source,
    cast_decimals_to_double,
    lazy_summary,
    raw_table,
    read_selected_raw_tables,
    summary_snapshot,
)


def vendor_sales_totals(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return total sales per vendor, used to assign tiers."""
    return cast_decimals_to_double(
        tiers.vendor_sales_totals(lazy_summary(spark, data_dir))
    )


def vendor_tiers(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return the vendors in the top and bottom sales quartiles."""
    return cast_decimals_to_double(tiers.vendor_tiers(lazy_summary(spark, data_dir)))


def tier_margins(
    spark: SparkSession, data_dir: Source, tier: str = tiers.TOP_TIER
) -> DataFrame:
    """Return brand margins for the vendors in one tier."""
    return tiers.tier_margins(*_load_summary_and_tiers(spark, data_dir), tier).drop(
        "tier"
    )


def tier_margin_union(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return brand margins for both tiers, labelled by tier."""
    return tiers.tier_margins(*_load_summary_and_tiers(spark, data_dir))


def tier_margin_ci(
    spark: SparkSession, data_dir: Source, confidence: float = 0.95
) -> DataFrame:
    """Return each tier's mean margin with a Student's t confidence interval."""
    summary_df, tiers_df = _load_summary_and_tiers(spark, data_dir)
    return tiers.margin_intervals(
        tiers_df, tiers.tier_margins(summary_df, tiers_df), confidence
    )


def tier_margin_bootstrap_ci(
    spark: SparkSession, data_dir: Source, confidence: float = 0.95
) -> DataFrame:
    """Return each tier's mean margin with a bootstrap confidence interval."""
    return bootstrap.bootstrap_intervals(tier_margin_union(spark, data_dir), confidence)


def tier_margin_gap(
    spark: SparkSession, data_dir: Source, confidence: float = 0.95
) -> DataFrame:
    """Test whether the difference between the tiers' mean margins is statistically significant."""
    return tiers.margin_gap(tier_margin_union(spark, data_dir), confidence)


def tier_margin_distribution(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return quartiles and a density curve for each tier's margins."""
    return tiers.margin_distribution(tier_margin_union(spark, data_dir))


def vendor_scorecard(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return revenue, profit, spend share, stock risk and tier per vendor."""
    measures = [
        *PURCHASE_TOTALS,
        "total_sales_quantity",
        "total_sales_dollars",
        "gross_profit",
    ]
    summary_df = summary_snapshot(spark, data_dir, *ROW_KEY, *measures)
    return cast_decimals_to_double(vendors.vendor_scorecard(summary_df))


def monthly_vendor_trend(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return each vendor's monthly spend, sales, freight, profit and turnover."""
    tables = read_selected_raw_tables(
        spark, data_dir, "purchases", "store_sales", "vendor_invoice"
    )
    return cast_decimals_to_double(vendors.monthly_trend(*tables))


def vendor_profit_bridge(
    spark: SparkSession, data_dir: Source, year: int = 2025
) -> DataFrame:
    """Attribute each vendor's YoY profit change to volume, price, cost, stock and product range."""
    tables = read_selected_raw_tables(spark, data_dir, "purchases", "store_sales")
    return trends.profit_bridge(*tables, year)


def vendor_identity_groups(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Resolve vendor numbers into business entities based on shared names."""
    return cast_decimals_to_double(
        vendors.identity_groups(raw_table(spark, data_dir, "purchases"))
    )


def vendor_segments(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Cluster vendors into four segments by scale, margin and turnover."""
    return segments.vendor_segments(lazy_summary(spark, data_dir))


def _load_summary_and_tiers(
    spark: SparkSession, data_dir: Source
) -> tuple[DataFrame, DataFrame]:
    summary_df = summary_snapshot(
        spark, data_dir, *ROW_KEY, "total_sales_dollars", "profit_margin"
    )
    return summary_df, tiers.vendor_tiers(summary_df)
