"""Inventory turnover, stock aging and capital locked in unsold stock."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    desc,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from marginwise.functions.arithmetic import (
    all_not_null,
    coalesce_zero,
    safe_divide,
    ratio,
    sum_columns,
)
from marginwise.operators.ordering import rank_all
from marginwise.operators.percentiles import compute_percentiles
from marginwise.operators.pricing import filter_valid_lines
from marginwise.schemas import PAIR_KEY, VENDOR_KEY
from marginwise.session import materialize


def vendor_turnover(summary: DataFrame) -> DataFrame:
    """Compute units sold / units purchased per vendor, excluding those with zero net purchases."""
    return (
        summary.groupBy(VENDOR_KEY)
        .agg(
            F.sum("total_purchase_quantity").alias("total_purchase_qty"),
            F.sum("total_sales_quantity").alias("total_sales_qty"),
        )
        .filter(col("total_purchase_qty") != 0)
        .withColumn(
            "inventory_turnover", ratio("total_sales_qty", "total_purchase_qty")
        )
    )


def low_turnover_vendors(
    summary: DataFrame, volume_quantile: float = 0.25, turnover_quantile: float = 0.25
) -> DataFrame:
    """Rank low-turnover vendors with significant purchase volume, lowest turnover first.

    Vendors below ``volume_quantile`` of units purchased are excluded. Of the rest, those at or
    below ``turnover_quantile`` of turnover are flagged.
    """
    vendors = materialize(vendor_turnover(summary))
    (volume_threshold,) = compute_percentiles(
        vendors, "total_purchase_qty", [volume_quantile]
    )
    eligible = vendors.filter(volume_threshold.reached_by("total_purchase_qty"))
    (turnover_threshold,) = compute_percentiles(
        eligible, "inventory_turnover", [turnover_quantile]
    )
    ranking = rank_all(
        eligible.filter(turnover_threshold.covers("inventory_turnover")),
        ["inventory_turnover", desc("total_purchase_qty"), *VENDOR_KEY],
    )
    return ranking.rows.withColumns(
        {
            "volume_threshold": volume_threshold.column,
            "turnover_threshold": turnover_threshold.column,
            "flagged_count": lit(ranking.row_count).cast("long"),
        }
    )


def locked_capital(summary: DataFrame) -> DataFrame:
    """Value unsold units at the vendor's average unit cost, for each vendor with unsold stock.

    Units are netted per brand, so an oversold brand does not offset another brand's stock.
    """
    purchased_qty = col("total_purchase_quantity")
    sold_qty = col("total_sales_quantity")
    stocked_dollars = F.sum(when(purchased_qty > 0, col("total_purchase_dollars")))
    return (
        summary.groupBy(*VENDOR_KEY, "brand")
        .agg(
            *sum_columns(
                "total_purchase_quantity",
                "total_sales_quantity",
                "total_purchase_dollars",
            )
        )
        .groupBy(VENDOR_KEY)
        .agg(
            F.sum(greatest(purchased_qty - sold_qty, lit(0))).alias("unsold_qty"),
            ratio(stocked_dollars, F.sum(greatest(purchased_qty, lit(0)))).alias(
                "avg_unit_cost"
            ),
        )
        .filter(col("unsold_qty") > 0)
        .withColumn("locked_capital", col("unsold_qty") * col("avg_unit_cost"))
    )


def locked_capital_pareto(summary: DataFrame) -> DataFrame:
    """Rank ``locked_capital`` with individual and cumulative shares (null if the total is 0)."""
    ranking = rank_all(
        locked_capital(summary),
        [F.round("locked_capital", 6).desc(), *VENDOR_KEY],
        {"running_capital": "locked_capital"},
    )
    total = lit(float(ranking.totals["locked_capital"]))
    return ranking.rows.withColumns(
        {
            "share_pct": try_divide(col("locked_capital") * 100, total),
            "cumulative_share_pct": try_divide(col("running_capital") * 100, total),
            "total_locked_capital": total,
        }
    ).drop("running_capital")


def slow_moving_brands(
    summary: DataFrame, turnover_quantile: float = 0.25
) -> DataFrame:
    """Return stocked brands with low turnover or with sales below purchase spend."""
    brands = materialize(
        summary.groupBy("brand")
        .agg(
            *sum_columns("total_purchase_quantity", "total_sales_quantity"),
            *sum_columns("total_purchase_dollars", "total_sales_dollars"),
        )
        .filter(col("total_purchase_quantity") > 0)
        .withColumn(
            "stock_turnover", ratio("total_sales_quantity", "total_purchase_quantity")
        )
    )
    (turnover_threshold,) = compute_percentiles(
        brands, "stock_turnover", [turnover_quantile]
    )
    return brands.withColumns(
        {
            "sales_to_purchase_ratio": ratio(
                "total_sales_dollars", "total_purchase_dollars"
            ),
            "weak_turnover": turnover_threshold.covers("stock_turnover"),
            "below_cost": col("total_sales_dollars") < col("total_purchase_dollars"),
        }
    ).filter(col("weak_turnover") | col("below_cost"))


def unsold_stock_aging(
    purchases: DataFrame,
    store_sales: DataFrame,
    as_of: date,
    age_limits: Sequence[int] = (90, 180, 365),
) -> DataFrame:
    """Compute unsold units and their cost on ``as_of`` per vendor and age band, assuming FIFO.

    Purchases are aggregated into lots by vendor, brand and day. Each vendor-brand window partition
    therefore has at most one row per calendar day, regardless of the number of purchase lines.
    """
    lots = (
        filter_valid_lines(purchases)
        .filter(all_not_null(*PAIR_KEY) & (col("purchase_date") <= as_of))
        .groupBy(*PAIR_KEY, "purchase_date")
        .agg(
            F.sum("quantity").alias("units"),
            F.sum(col("purchase_price").cast("double") * col("quantity")).alias("cost"),
        )
    )
    sales_totals = (
        store_sales.filter(col("sales_date") <= as_of)
        .groupBy(col("vendor_no").alias("vendor_number"), "brand")
        .agg(greatest(F.sum("sales_quantity"), lit(0)).alias("units_sold"))
    )
    cumulative_units = F.sum("units").over(
        Window.partitionBy(PAIR_KEY).orderBy("purchase_date")
    )
    age_days = datediff(lit(as_of), "purchase_date")
    return (
        lots.join(sales_totals, PAIR_KEY, "left")
        .withColumn(
            "unsold_qty", least("units", cumulative_units - coalesce_zero("units_sold"))
        )
        .filter(col("unsold_qty") > 0)
        .withColumn("unsold_value", col("cost") * col("unsold_qty") / col("units"))
        .groupBy(*PAIR_KEY, _age_band(age_days, age_limits).alias("age_band"))
        .agg(*sum_columns("unsold_qty", "unsold_value"))
        .groupBy("vendor_number", "age_band")
        .agg(*sum_columns("unsold_qty", "unsold_value"), count("*").alias("brands"))
    )


def replenishment_review(
    purchases: DataFrame,
    store_sales: DataFrame,
    as_of: date,
    recent_days: int = 90,
    min_cover: int = 14,
    max_cover: int = 180,
) -> DataFrame:
    """Compute days of cover at the recent sales rate and an action per purchased vendor-brand pair.

    Stock is units purchased minus units sold up to ``as_of``, as in ``unsold_stock_aging``. Pairs
    with net sales in the last ``recent_days`` are labeled 'reorder' below ``min_cover`` days,
    'overstocked' above ``max_cover`` and 'ok' otherwise. Other pairs are labeled 'dead_stock', or
    'inactive' if no stock remains.
    """
    if recent_days < 1:
        raise ValueError(f"recent_days must be at least 1, not {recent_days}")
    sold_qty, zero = col("sales_quantity"), lit(0)
    is_recent = datediff(lit(as_of), "sales_date") < recent_days
    purchase_totals = (
        filter_valid_lines(purchases)
        .filter(all_not_null(*PAIR_KEY) & (col("purchase_date") <= as_of))
        .groupBy(PAIR_KEY)
        .agg(
            F.sum("quantity").alias("bought"),
            F.max("purchase_date").alias("last_bought"),
        )
    )
    sales_totals = (
        store_sales.filter(col("sales_date") <= as_of)
        .groupBy(col("vendor_no").alias("vendor_number"), "brand")
        .agg(
            F.sum(sold_qty).alias("sold"),
            F.sum(when(is_recent, sold_qty)).alias("recent"),
            F.max(when(sold_qty > 0, col("sales_date"))).alias("last_sold"),
        )
    )
    unsold_qty = col("unsold_qty")
    days_of_cover = col("days_of_cover")
    action = (
        when(days_of_cover < min_cover, "reorder")
        .when(days_of_cover > max_cover, "overstocked")
        .when(days_of_cover.isNotNull(), "ok")
        .when(unsold_qty > 0, "dead_stock")
        .otherwise("inactive")
    )
    return (
        purchase_totals.join(sales_totals, PAIR_KEY, "left")
        .select(
            *PAIR_KEY,
            "last_bought",
            "last_sold",
            greatest(col("bought") - greatest("sold", zero), zero).alias("unsold_qty"),
            greatest("recent", zero).alias("recent_units"),
        )
        .withColumn(
            "days_of_cover", safe_divide(unsold_qty * recent_days, "recent_units")
        )
        .withColumn("action", action)
    )


def _age_band(age_days: Column, limits: Sequence[int]) -> Column:
    *starts, last_start = [0, *[limit + 1 for limit in limits]]
    bands = [
        when(age_days <= end, f"{start}-{end}") for start, end in zip(starts, limits)
    ]
    return coalesce(*bands, lit(f"{last_start}+"))
