"""Reconciliation of the summary against raw tables, and of invoices against purchase orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    when,
)

from marginwise.functions.arithmetic import all_not_null, money_sum, coalesce_zero
from marginwise.operators.joins import union_all
from marginwise.schemas import ORDER_KEY, PAIR_KEY, RawTables


def reconcile_summary(raw: RawTables, summary: DataFrame) -> DataFrame:
    """Reconcile raw spend and sales to the summary totals per vendor number.

    ``summary_spend = raw_spend - unpriced_spend - unlisted_spend + repeated_spend`` and
    ``summary_sales = raw_sales - dropped_sales + repeated_sales``. Summary totals are read from
    ``summary`` rather than recomputed, so a stale summary fails to reconcile.
    """
    is_priced = coalesce(col("purchase_price") > 0, lit(False))
    purchase_totals = (
        raw.purchases.groupBy(*PAIR_KEY, is_priced.alias("is_priced"))
        .agg(money_sum("dollars").alias("dollars"))
        .select(
            *PAIR_KEY,
            when(col("is_priced"), col("dollars")).alias("priced"),
            when(~col("is_priced"), col("dollars")).alias("unpriced"),
        )
    )
    listings = raw.purchase_prices.select(
        *PAIR_KEY, all_not_null(*PAIR_KEY).alias("is_listing")
    )
    sales_totals = raw.store_sales.groupBy(
        col("vendor_no").alias("vendor_number"), "brand"
    ).agg(money_sum("sales_dollars").alias("sales"))
    summary_totals = summary.select(
        *PAIR_KEY, "total_purchase_dollars", "total_sales_dollars"
    )
    pairs = (
        union_all([purchase_totals, listings, sales_totals, summary_totals])
        .groupBy(PAIR_KEY)
        .agg(
            bool_or(isnull("is_listing")).alias("traded"),
            count_if("is_listing").alias("listings"),
            *[
                coalesce_zero(F.sum(name)).alias(name)
                for name in ("priced", "unpriced", "sales")
            ],
            count("total_sales_dollars").alias("summary_rows"),
            F.sum("total_purchase_dollars").alias("summary_spend"),
            F.sum("total_sales_dollars").alias("summary_sales"),
        )
    )

    def get_dropped_amount(amount_col: str, count_col: str) -> Column:
        return when(col(count_col) == 0, col(amount_col))

    def get_duplicated_amount(amount_col: str, count_col: str) -> Column:
        return when(col(count_col) > 1, col(amount_col) * (col(count_col) - 1))

    measures = {
        "raw_spend": col("priced") + col("unpriced"),
        "unpriced_spend": "unpriced",
        "unlisted_spend": get_dropped_amount("priced", "listings"),
        "repeated_spend": get_duplicated_amount("priced", "listings"),
        "summary_spend": "summary_spend",
        "raw_sales": "sales",
        "dropped_sales": get_dropped_amount("sales", "summary_rows"),
        "repeated_sales": get_duplicated_amount("sales", "summary_rows"),
        "summary_sales": "summary_sales",
    }
    return (
        pairs.filter("traded")
        .groupBy("vendor_number")
        .agg(
            *[
                coalesce_zero(F.sum(amount)).alias(name)
                for name, amount in measures.items()
            ]
        )
    )


def reconcile_invoices(purchases: DataFrame, vendor_invoice: DataFrame) -> DataFrame:
    """Compare ordered and invoiced totals per vendor and order, and assign a match status."""

    def aggregate_by_order(df: DataFrame, count_col: str, prefix: str) -> DataFrame:
        return (
            df.filter(all_not_null(*ORDER_KEY))
            .groupBy(ORDER_KEY)
            .agg(
                count("*").alias(count_col),
                F.sum("quantity").alias(f"{prefix}_quantity"),
                money_sum("dollars").alias(f"{prefix}_dollars"),
            )
        )

    order_totals = aggregate_by_order(purchases, "line_count", "ordered")
    invoice_totals = aggregate_by_order(vendor_invoice, "invoice_count", "invoiced")
    totals_match = (col("ordered_quantity") == col("invoiced_quantity")) & (
        col("ordered_dollars") == col("invoiced_dollars")
    )
    status = (
        when(col("invoice_count") == 0, "no_invoice")
        .when(col("line_count") == 0, "no_lines")
        .when(col("invoice_count") > 1, "several_invoices")
        .when(totals_match, "matched")
        .otherwise("mismatch")
    )
    return (
        order_totals.join(invoice_totals, ORDER_KEY, "full")
        .fillna(0)
        .withColumn("status", status)
    )
