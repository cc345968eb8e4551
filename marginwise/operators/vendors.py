"""Vendor-level analysis: scorecards, monthly trends and entity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, lower, trunc

from marginwise.functions.arithmetic import (
    all_not_null,
    money_sum,
    coalesce_zero,
    percent,
    ratio,
    sum_columns,
)
from marginwise.functions.text import UNICODE_WHITE_SPACE, strip
from marginwise.operators import concentration, inventory, tiers
from marginwise.operators.components import connected_components
from marginwise.operators.joins import lookup_join, union_all
from marginwise.schemas import VENDOR_KEY
from marginwise.session import run_concurrently, materialize

# Normalized (trimmed, lowercase) names that do not identify a vendor.
_PLACEHOLDER_NAMES = ("", "n/a")


def vendor_scorecard(summary: DataFrame) -> DataFrame:
    """Return revenue, profit, spend share, inventory risk and tier per vendor number and name."""
    money_cols = ["total_sales_dollars", "total_purchase_dollars", "gross_profit"]
    # The analyses below only sum by vendor, so they can use these totals instead of the summary.
    totals = materialize(
        summary.groupBy(VENDOR_KEY).agg(
            *sum_columns(*money_cols, "total_purchase_quantity", "total_sales_quantity")
        )
    )
    pareto, low_turnover, tier_assignments = run_concurrently(
        summary.sparkSession,
        [
            lambda: concentration.spend_pareto(totals),
            lambda: inventory.low_turnover_vendors(totals),
            lambda: tiers.vendor_tiers(totals),
        ],
    )
    vendor_metrics = union_all(
        [
            totals.select(*VENDOR_KEY, *money_cols),
            pareto.select(*VENDOR_KEY, "rank", "purchase_share_pct"),
            inventory.vendor_turnover(totals).select(*VENDOR_KEY, "inventory_turnover"),
            low_turnover.select(*VENDOR_KEY, lit(True).alias("is_slow")),
            inventory.locked_capital(summary).select(*VENDOR_KEY, "locked_capital"),
            tier_assignments.select(*VENDOR_KEY, "tier"),
        ]
    )
    return vendor_metrics.groupBy(VENDOR_KEY).agg(
        *[F.max(name).alias(name) for name in money_cols],
        percent(F.max("gross_profit"), F.max("total_sales_dollars")).alias(
            "profit_margin"
        ),
        F.max("rank").alias("spend_rank"),
        F.max("purchase_share_pct").alias("purchase_share_pct"),
        F.max("inventory_turnover").alias("inventory_turnover"),
        (count_if("is_slow") > 0).alias("low_turnover"),
        coalesce_zero(F.max("locked_capital")).alias("locked_capital"),
        (count_if(col("tier") == tiers.TOP_TIER) > 0).alias("top_tier"),
        (count_if(col("tier") == tiers.LOW_TIER) > 0).alias("low_tier"),
    )


def monthly_trend(
    purchases: DataFrame, store_sales: DataFrame, vendor_invoice: DataFrame
) -> DataFrame:
    """Compute spend, sales, freight, profit and cumulative turnover by vendor number and month.

    Rows are assigned to months by business date, including late-arriving data. Running totals
    use one row per month, so large vendors do not skew the window partitions.
    """

    def select_measures(
        df: DataFrame, vendor_col: str, date_col: str, **measure_cols: str
    ) -> DataFrame:
        return df.filter(all_not_null(vendor_col, date_col)).select(
            col(vendor_col).alias("vendor_number"),
            trunc(date_col, "month").alias("month_start"),
            *[col(source_col).alias(name) for name, source_col in measure_cols.items()],
        )

    purchase_measures = select_measures(
        purchases.filter(col("purchase_price") > 0),
        "vendor_number",
        "purchase_date",
        purchase_quantity="quantity",
        purchase_dollars="dollars",
    )
    sales_measures = select_measures(
        store_sales,
        "vendor_no",
        "sales_date",
        sales_quantity="sales_quantity",
        sales_dollars="sales_dollars",
    )
    freight_measures = select_measures(
        vendor_invoice, "vendor_number", "invoice_date", freight="freight"
    )
    agg_funcs = {
        "purchase_quantity": F.sum,
        "purchase_dollars": money_sum,
        "sales_quantity": F.sum,
        "sales_dollars": money_sum,
        "freight": money_sum,
    }
    cumulative_window = Window.partitionBy("vendor_number").orderBy("month_start")
    return (
        union_all([purchase_measures, sales_measures, freight_measures])
        .groupBy("vendor_number", "month_start")
        .agg(
            *[
                coalesce_zero(agg_func(name)).alias(name)
                for name, agg_func in agg_funcs.items()
            ]
        )
        .withColumns(
            {
                "gross_profit": col("sales_dollars") - col("purchase_dollars"),
                "turnover_to_date": ratio(
                    F.sum("sales_quantity").over(cumulative_window),
                    F.sum("purchase_quantity").over(cumulative_window),
                ),
            }
        )
    )


def identity_groups(purchases: DataFrame) -> DataFrame:
    """Group vendor numbers linked directly or transitively by a shared name.

    Names are trimmed and lowercased before matching. Each number is linked to the lowest number
    with the same name, so the edge count for a common name is linear rather than quadratic.
    """
    normalized_name = lower(strip("vendor_name", UNICODE_WHITE_SPACE))
    name_variants = materialize(
        purchases.filter(all_not_null("vendor_number"))
        .groupBy(VENDOR_KEY)
        .agg(money_sum("dollars").alias("spend"))
        .select("vendor_number", normalized_name.alias("name"), "spend")
    )
    valid_names = name_variants.filter(~col("name").isin(*_PLACEHOLDER_NAMES))
    min_vendor_by_name = valid_names.groupBy("name").agg(
        F.min("vendor_number").alias("first_bearer")
    )
    edges = lookup_join(valid_names, min_vendor_by_name, ["name"]).select(
        "vendor_number", "first_bearer"
    )
    components = connected_components(edges).toDF("vendor_number", "group_id")

    vendors = (
        name_variants.groupBy("vendor_number")
        .agg(coalesce_zero(F.sum("spend")).alias("vendor_spend"))
        .join(components, "vendor_number", "left")
        .withColumn("group_id", coalesce("group_id", "vendor_number"))
    )
    group_totals = vendors.groupBy("group_id").agg(
        count("*").alias("group_size"), F.sum("vendor_spend").alias("group_spend")
    )
    return lookup_join(vendors, group_totals, ["group_id"]).select(
        "vendor_number", "group_id", "group_size", "vendor_spend", "group_spend"
    )
