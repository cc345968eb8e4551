"""Build the vendor and brand summary of purchases, sales and profit.

Each raw table is pre-aggregated by its join key to limit skew: a vendor or product with a third
of all lines is shuffled as one row per task. Duplicate keys are handled by multiplying totals
instead of fanning out rows in the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat_ws,
    count,
    length,
    lit,
    signum,
    when,
)
from pyspark.sql.types import NumericType, StructField

from marginwise.functions.arithmetic import (
    money_sum,
    coalesce_zero,
    safe_divide,
    ratio,
    unguarded_ratio,
)
from marginwise.functions.text import strip
from marginwise.operators.joins import lookup_join
from marginwise.schemas import (
    MAX_VENDOR_NAME_LENGTH,
    MONEY_TOTAL,
    PAIR_KEY,
    REAL,
    SUMMARY_SCHEMA,
    TYPED_SUMMARY_SCHEMA,
    RawTables,
)

ROW_KEY = ["vendor_number", "vendor_name", "brand"]
PURCHASE_TOTALS = ["total_purchase_quantity", "total_purchase_dollars"]
SALES_TOTALS = [
    "total_sales_quantity",
    "total_sales_dollars",
    "total_sales_price",
    "total_excise_tax",
]
UNKNOWN_VENDOR_NAME = "0"

# Doubles within this tolerance of half a cent are rounded as an exact half.
_ROUNDING_TOLERANCE = 1e-9


def purchase_totals(purchases: DataFrame) -> DataFrame:
    """Aggregate purchase lines with a positive price by vendor, raw vendor name and brand."""
    return (
        purchases.filter(col("purchase_price") > 0)
        .groupBy(ROW_KEY)
        .agg(
            count("*").alias("line_count"),
            money_sum("purchase_price").alias("paid_price_sum"),
            F.sum("quantity").alias("quantity"),
            money_sum("dollars").alias("dollars"),
        )
    )


def listing_totals(purchase_prices: DataFrame) -> DataFrame:
    """Aggregate the price list into additive totals by vendor and brand."""
    return purchase_prices.groupBy(PAIR_KEY).agg(
        count("*").alias("listings"),
        count("price").alias("priced_listings"),
        money_sum("price").alias("shelf_price_sum"),
    )


def sales_by_vendor_brand(store_sales: DataFrame) -> DataFrame:
    """Sum units, revenue, unit prices and excise tax by vendor and brand, purchased or not."""
    return store_sales.groupBy("vendor_no", "brand").agg(
        F.sum("sales_quantity").alias("total_sales_quantity"),
        money_sum("sales_dollars").alias("total_sales_dollars"),
        money_sum("sales_price").alias("total_sales_price"),
        money_sum("excise_tax").alias("total_excise_tax"),
    )


def freight_by_vendor(vendor_invoice: DataFrame) -> DataFrame:
    """Sum freight by vendor number, including duplicate and reissued invoices."""
    return vendor_invoice.groupBy("vendor_number").agg(
        money_sum("freight").alias("freight_cost")
    )


def join_price_list(purchase_agg: DataFrame, listing_agg: DataFrame) -> DataFrame:
    """Inner join ``purchase_totals`` to ``listing_totals`` and compute mean prices.

    Each purchase line counts once per matching listing, so a vendor-brand pair listed twice has
    its totals doubled. ``reconciliation.reconcile_summary`` reports the amount this adds.
    """
    listing_count = col("listings")
    return purchase_agg.join(listing_agg, PAIR_KEY).select(
        *ROW_KEY,
        safe_divide("paid_price_sum", "line_count").alias("purchase_price"),
        safe_divide("shelf_price_sum", "priced_listings").alias("actual_price"),
        (col("quantity") * listing_count).alias("total_purchase_quantity"),
        (col("dollars") * listing_count)
        .cast(MONEY_TOTAL)
        .alias("total_purchase_dollars"),
    )


def purchase_summary(purchases: DataFrame, purchase_prices: DataFrame) -> DataFrame:
    """Return mean prices, units and spend of listed purchases by vendor, raw name and brand."""
    return join_price_list(purchase_totals(purchases), listing_totals(purchase_prices))


def add_sales_and_freight(
    purchase_agg: DataFrame, sales_agg: DataFrame, freight_agg: DataFrame
) -> DataFrame:
    """Left join vendor-brand sales and total vendor freight to each purchase summary row.

    Sales with no matching purchases are dropped. Missing sales and freight default to 0.
    """
    with_sales = purchase_agg.join(
        sales_agg.withColumnRenamed("vendor_no", "vendor_number"), PAIR_KEY, "left"
    )
    return lookup_join(with_sales, freight_agg, ["vendor_number"]).select(
        *purchase_agg.columns,
        *[coalesce_zero(name).alias(name) for name in (*SALES_TOTALS, "freight_cost")],
    )


def join_raw_tables(raw: RawTables) -> DataFrame:
    """Aggregate and join the raw tables into the first twelve summary columns, before cleaning."""
    return add_sales_and_freight(
        purchase_summary(raw.purchases, raw.purchase_prices),
        sales_by_vendor_brand(raw.store_sales),
        freight_by_vendor(raw.vendor_invoice),
    )


def clean_summary(joined: DataFrame) -> DataFrame:
    """Fill null metrics with 0 and null vendor names with '0', and trim vendor names.

    This runs after aggregation, so names that differ only in padding remain separate rows.
    """
    numeric_cols = [
        field.name for field in joined.schema if isinstance(field.dataType, NumericType)
    ]
    vendor_name = strip(coalesce("vendor_name", lit(UNKNOWN_VENDOR_NAME)))
    return joined.withColumns(
        {"vendor_name": vendor_name}
        | {name: coalesce_zero(name) for name in numeric_cols if name not in PAIR_KEY}
    )


def with_kpis(cleaned: DataFrame, guarded: bool = True) -> DataFrame:
    """Add gross profit, margin, stock turnover and the sales-to-purchase ratio.

    Division by zero returns 0, so an unsold product has a loss but a margin of 0. With
    ``guarded=False`` it returns infinity, or null for 0 / 0, which makes such rows easy to spot
    during exploration. Freight and excise tax are not deducted; see ``costs.landed_margin``.
    """
    divide = ratio if guarded else unguarded_ratio
    profit = (col("total_sales_dollars") - col("total_purchase_dollars")).cast(
        MONEY_TOTAL
    )
    return cleaned.withColumns(
        {
            "gross_profit": profit,
            "profit_margin": divide(profit * 100, "total_sales_dollars"),
            "stock_turnover": divide("total_sales_quantity", "total_purchase_quantity"),
            "sales_to_purchase_ratio": divide(
                "total_sales_dollars", "total_purchase_dollars"
            ),
        }
    )


def build_summary(raw: RawTables, guarded: bool = True) -> DataFrame:
    """Build the sixteen-column summary, one row per vendor number, raw vendor name and brand."""
    return with_kpis(clean_summary(join_raw_tables(raw)), guarded)


def with_rejection_reason(summary: DataFrame) -> DataFrame:
    """Add a ``reason`` column listing the typed summary constraints violated, or '' if none."""
    duplicate_keys = summary.groupBy(PAIR_KEY).count().filter(col("count") > 1)
    overflow_flags = array(
        *[_cast_to_declared_type(field).isNull() for field in TYPED_SUMMARY_SCHEMA]
    )
    reasons = concat_ws(
        ",",
        when(col("count").isNotNull(), "repeated_key"),
        when(length("vendor_name") > MAX_VENDOR_NAME_LENGTH, "name_too_long"),
        when(array_contains(overflow_flags, True), "out_of_range"),
    )
    return lookup_join(summary, duplicate_keys, PAIR_KEY).select(
        *summary.columns, reasons.alias("reason")
    )


def with_declared_types(summary: DataFrame) -> DataFrame:
    """Cast the summary to ``TYPED_SUMMARY_SCHEMA``, rounding half away from zero."""
    return summary.select(
        [
            _cast_to_declared_type(field).alias(field.name)
            for field in TYPED_SUMMARY_SCHEMA
        ]
    )


def _cast_to_declared_type(field: StructField) -> Column:
    value = col(field.name)
    if SUMMARY_SCHEMA[field.name].dataType == REAL:
        value = value + signum(value) * _ROUNDING_TOLERANCE
    return value.try_cast(field.dataType)
