"""Queries for inventory turnover, unsold stock and demand forecasts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marginwise.models.demand import forecast_brand_demand
from marginwise.operators import inventory
from marginwise.plans.common import (
    Source,
    cast_decimals_to_double,
    lazy_summary,
    raw_table,
    read_selected_raw_tables,
)


def vendor_turnover(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute inventory turnover (units sold / units purchased) per vendor."""
    return inventory.vendor_turnover(lazy_summary(spark, data_dir))


def low_turnover_vendors(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return the lowest-turnover vendors among those meeting a minimum volume."""
    return inventory.low_turnover_vendors(lazy_summary(spark, data_dir))


def locked_capital(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute the capital tied up in unsold inventory per vendor."""
    return inventory.locked_capital(lazy_summary(spark, data_dir))


def locked_capital_pareto(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Rank vendors by locked capital, with individual and cumulative shares."""
    pareto = inventory.locked_capital_pareto(lazy_summary(spark, data_dir))
    return pareto.drop("unsold_qty", "avg_unit_cost")


def slow_moving_brands(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return brands with low turnover or with sales below purchase spend."""
    return cast_decimals_to_double(
        inventory.slow_moving_brands(lazy_summary(spark, data_dir))
    )


def unsold_stock_aging(
    spark: SparkSession, data_dir: Source, as_of: date = date(2025, 12, 31)
) -> DataFrame:
    """Break down each vendor's unsold units and their cost by inventory age."""
    tables = read_selected_raw_tables(spark, data_dir, "purchases", "store_sales")
    return inventory.unsold_stock_aging(*tables, as_of)


def replenishment_review(
    spark: SparkSession,
    data_dir: Source,
    as_of: date = date(2025, 12, 31),
    recent_days: int = 90,
) -> DataFrame:
    """Compute days of supply per vendor and brand, flagging reorder and clearance candidates."""
    tables = read_selected_raw_tables(spark, data_dir, "purchases", "store_sales")
    return inventory.replenishment_review(*tables, as_of, recent_days)


def brand_demand_forecast(
    spark: SparkSession, data_dir: Source, start: date = date(2025, 10, 1)
) -> DataFrame:
    """Return forecast and actual units per brand for the three months from ``start``."""
    return forecast_brand_demand(raw_table(spark, data_dir, "store_sales"), start)
