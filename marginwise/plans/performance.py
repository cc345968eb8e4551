"""Queries for top sellers, spend concentration, promotion candidates and the business report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginwise.jobs.report import answer_business_questions, store_chart_data
from marginwise.operators import concentration, performance
from marginwise.plans.common import (
    Source,
    cast_decimals_to_double,
    lazy_summary,
    create_published_database,
)


def profitable_rows(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return summary rows with positive profit, margin and units sold."""
    return cast_decimals_to_double(
        performance.profitable_rows(lazy_summary(spark, data_dir))
    )


def quality_snapshot(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return summary counts and totals before and after filtering to profitable rows."""
    return cast_decimals_to_double(
        performance.quality_snapshot(lazy_summary(spark, data_dir))
    )


def vendor_profit_report(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Rank all vendor names by gross profit."""
    return cast_decimals_to_double(
        performance.vendor_profit_report(lazy_summary(spark, data_dir))
    )


def top_vendors_by_sales(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return the top ten vendor names by revenue from profitable rows."""
    return cast_decimals_to_double(
        performance.sales_leaders(lazy_summary(spark, data_dir), "vendor_name")
    )


def top_brands_by_sales(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return the top ten brands by revenue from profitable rows."""
    return cast_decimals_to_double(
        performance.sales_leaders(lazy_summary(spark, data_dir), "brand")
    )


def brand_performance(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Aggregate profitable rows by brand and vendor name."""
    return cast_decimals_to_double(
        performance.brand_performance(lazy_summary(spark, data_dir))
    )


def promotion_candidates(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return brands in the bottom sales quartile and the top margin quartile."""
    return cast_decimals_to_double(
        performance.promotion_candidates(lazy_summary(spark, data_dir))
    )


def approx_promotion_candidates(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return unranked promotion candidates using approximate quartiles."""
    return cast_decimals_to_double(
        performance.approx_promotion_candidates(lazy_summary(spark, data_dir))
    )


def vendor_spend(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return purchase spend per vendor."""
    return cast_decimals_to_double(
        concentration.vendor_spend(lazy_summary(spark, data_dir))
    )


def spend_pareto(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Rank vendors by spend, with individual and cumulative shares."""
    pareto = concentration.spend_pareto(lazy_summary(spark, data_dir))
    return cast_decimals_to_double(pareto.drop("running_spend"))


def spend_concentration(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return the top vendors' spend shares and the number of vendors needed to exceed 80%."""
    pareto = concentration.spend_pareto(lazy_summary(spark, data_dir))
    return cast_decimals_to_double(concentration.spend_concentration(pareto))


def business_questions_report(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Write the results for the twelve business questions and return their key metrics."""
    return cast_decimals_to_double(
        answer_business_questions(create_published_database(spark, data_dir))
    )


def report_scatter_data(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return all points for the report's margin vs. sales and price vs. quantity scatter plots."""
    return store_chart_data(create_published_database(spark, data_dir))
