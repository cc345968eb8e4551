"""Cost analysis beyond gross profit: freight, excise tax, unsold stock and overpayment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, struct, when

from marginwise.functions.arithmetic import (
    all_not_null,
    coalesce_zero,
    percent,
    safe_divide,
    sum_columns,
)
from marginwise.operators.joins import lookup_join
from marginwise.operators.pricing import filter_valid_lines
from marginwise.operators.summary import ROW_KEY
from marginwise.schemas import PAIR_KEY


def landed_margin(summary: DataFrame) -> DataFrame:
    """Compute profit per summary row after excise tax and allocated vendor freight.

    Freight is allocated in proportion to spend, treating negative spend as zero, or evenly if the
    vendor has no spend. Vendor totals use a join rather than a window, which would put all of a
    large vendor's rows in one task.
    """
    weight = greatest("total_purchase_dollars", lit(0))
    vendor_totals = summary.groupBy("vendor_number").agg(
        F.sum(weight).alias("vendor_weight"), count("*").alias("vendor_rows")
    )
    share = coalesce(safe_divide(weight, "vendor_weight"), 1 / col("vendor_rows"))
    profit_after_tax = col("gross_profit") - col("total_excise_tax")
    return (
        lookup_join(summary, vendor_totals, ["vendor_number"])
        .withColumn("allocated_freight", col("freight_cost") * share)
        .withColumn("net_profit", profit_after_tax - col("allocated_freight"))
        .withColumn("net_margin", percent("net_profit", "total_sales_dollars"))
        .select(
            *ROW_KEY, "gross_profit", "allocated_freight", "net_profit", "net_margin"
        )
    )


def realized_margin(summary: DataFrame) -> DataFrame:
    """Compute profit on goods sold per vendor number, alongside the summary's gross profit.

    Gross profit deducts all spend from sales to date, so building inventory looks like a loss.
    Here, units sold are valued at their vendor-brand pair's average unit cost. The remaining spend
    is ``stock_change``, which is negative when older stock was sold. A pair with no net units
    purchased has no unit cost, so all its spend counts as cost. Sales are counted once per pair,
    even if the vendor name has several spellings.
    """
    units_bought = col("total_purchase_quantity")
    units_sold = col("total_sales_quantity")
    spend = col("total_purchase_dollars")
    sales = col("total_sales_dollars")
    unit_cost = when(units_bought > 0, safe_divide(spend, units_bought))
    return (
        summary.groupBy(PAIR_KEY)
        .agg(
            *sum_columns("total_purchase_quantity", "total_purchase_dollars"),
            F.max(units_sold).alias("total_sales_quantity"),
            F.max(sales).alias("total_sales_dollars"),
        )
        .groupBy("vendor_number")
        .agg(
            *sum_columns("total_sales_dollars", "total_purchase_dollars"),
            F.sum(coalesce(unit_cost * units_sold, spend)).alias("cost_of_goods_sold"),
            coalesce_zero(F.sum(unit_cost * (units_bought - units_sold))).alias(
                "stock_change"
            ),
        )
        .withColumn("gross_profit", sales - spend)
        .withColumn("realized_profit", sales - col("cost_of_goods_sold"))
        .withColumn("profit_margin", percent("gross_profit", sales))
        .withColumn("realized_margin", percent("realized_profit", sales))
    )


def brand_sourcing(purchases: DataFrame) -> DataFrame:
    """Compute each brand's main vendor share and the potential savings from its cheapest vendor.

    The main vendor supplied the most units, and the cheapest has the lowest unit cost across its
    valid lines; ties go to the lower vendor number. Vendors are compared with aggregations rather
    than pairwise, so this scales to any number of vendors per brand.
    """
    units = col("units")
    spend = col("spend")
    vendor = col("vendor_number")
    unit_cost = safe_divide(spend, units).alias("unit_cost")
    scaled_cheapest_spend = col("cheapest.spend") * units
    return (
        filter_valid_lines(purchases)
        .filter(all_not_null(*PAIR_KEY))
        .groupBy(PAIR_KEY)
        .agg(
            F.sum("quantity").alias("units"),
            F.sum(col("purchase_price") * col("quantity")).alias("spend"),
        )
        .groupBy("brand")
        .agg(
            count("*").alias("vendors"),
            *sum_columns("units", "spend"),
            F.min(struct(-units, vendor, units)).alias("main"),
            F.min(struct(unit_cost, vendor, units, spend)).alias("cheapest"),
        )
        .select(
            "brand",
            "vendors",
            units,
            spend,
            col("main.vendor_number").alias("main_vendor"),
            percent("main.units", units).alias("main_share_pct"),
            col("cheapest.vendor_number").alias("cheapest_vendor"),
            col("cheapest.unit_cost").alias("cheapest_unit_cost"),
            safe_divide(
                spend * col("cheapest.units") - scaled_cheapest_spend, "cheapest.units"
            ).alias("possible_savings"),
        )
    )


def listed_costs(purchase_prices: DataFrame) -> DataFrame:
    """Return the lowest positive listed cost for each vendor and brand."""
    return (
        purchase_prices.filter(col("purchase_price") > 0)
        .groupBy(PAIR_KEY)
        .agg(F.min("purchase_price").alias("listed_cost"))
    )


def purchase_price_variance(
    purchases: DataFrame, purchase_prices: DataFrame
) -> DataFrame:
    """Compute dollars paid above listed cost per vendor and brand; negative values are savings."""
    totals_by_price = (
        filter_valid_lines(purchases)
        .groupBy(*PAIR_KEY, "purchase_price")
        .agg(count("*").alias("lines"), F.sum("quantity").alias("units"))
    )
    price_diff = col("purchase_price") - col("listed_cost")
    return (
        lookup_join(totals_by_price, listed_costs(purchase_prices), PAIR_KEY, "inner")
        .groupBy(*PAIR_KEY, "listed_cost")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("units").alias("units"),
            F.sum(when(price_diff > 0, col("lines")).otherwise(0)).alias(
                "lines_above_list"
            ),
            F.sum(price_diff * col("units")).alias("variance_dollars"),
        )
    )
