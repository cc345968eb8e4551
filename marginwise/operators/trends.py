"""Sales and profit drivers over time: promotion lift and the year-over-year profit bridge."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    concat,
    count,
    count_if,
    min_by,
    unix_date,
    when,
)

from marginwise.functions.arithmetic import (
    all_not_null,
    money_sum,
    coalesce_zero,
    safe_divide,
    sum_columns,
)
from marginwise.operators.joins import union_all
from marginwise.schemas import MONEY_TOTAL, PAIR_KEY, RAW_KEYS

_SALES_PAIR_KEY = RAW_KEYS["store_sales"]
_ROUNDING_TOLERANCE = 1e-6


def promotion_lift(
    store_sales: DataFrame, purchase_prices: DataFrame, baseline_days: int = 28
) -> DataFrame:
    """Measure lift for each period when a vendor-brand pair sold only below its lowest shelf price.

    Days without sales do not end a period. ``markdown_dollars`` is the total discount, and ``lift``
    is the ratio of units per selling day to the mean on regular-price days in the preceding
    ``baseline_days``. Sales are pre-aggregated by day, so even a hot key's window partition holds
    only one row per day.
    """
    quantity = col("sales_quantity")
    price = col("sales_price")
    units = col("units")
    daily_sales = (
        store_sales.filter(
            (quantity > 0) & (price > 0) & all_not_null(*_SALES_PAIR_KEY, "sales_date")
        )
        .groupBy(*_SALES_PAIR_KEY, "sales_date")
        .agg(
            F.max(price).alias("top_price"),
            F.sum(quantity).alias("units"),
            F.sum(price * quantity).cast(MONEY_TOTAL).alias("charged"),
        )
    )
    shelf_prices = (
        purchase_prices.filter(col("price") > 0)
        .groupBy(col("vendor_number").alias("vendor_no"), "brand")
        .agg(F.min("price").alias("shelf_price"))
    )
    is_regular_price = col("top_price") >= col("shelf_price")
    pair_window = Window.partitionBy(_SALES_PAIR_KEY).orderBy("day")
    full_price_revenue = (col("shelf_price") * F.sum(units)).cast(MONEY_TOTAL)
    window_exprs = {
        "run": count_if(is_regular_price).over(pair_window),
        "baseline": avg(when(is_regular_price, units)).over(
            pair_window.rangeBetween(-baseline_days, -1)
        ),
    }
    return (
        daily_sales.join(shelf_prices, _SALES_PAIR_KEY)
        .withColumn("day", unix_date("sales_date"))
        .withColumns(window_exprs)
        .filter(~is_regular_price)
        .groupBy(*_SALES_PAIR_KEY, "shelf_price", "run")
        .agg(
            F.min("sales_date").alias("start_date"),
            F.max("sales_date").alias("end_date"),
            count("*").alias("selling_days"),
            *sum_columns("units"),
            (full_price_revenue - F.sum("charged")).alias("markdown_dollars"),
            min_by("baseline", "day").alias("baseline_units"),
        )
        .select(
            *_SALES_PAIR_KEY,
            *("start_date", "end_date", "shelf_price", "selling_days", "units"),
            *("markdown_dollars", "baseline_units"),
            (units / col("selling_days") / col("baseline_units")).alias("lift"),
        )
    )


def profit_bridge(purchases: DataFrame, store_sales: DataFrame, year: int) -> DataFrame:
    """Decompose each vendor's gross profit change from ``year - 1`` to ``year`` into five effects.

    Vendor-brand pairs purchased and sold in both years contribute to volume (unit change at the
    prior year's unit profit), selling price, unit cost and stock (spend moving into or out of
    inventory). For any other pair, the entire change is attributed to the product range effect.
    The effects sum to the total change.
    """

    def aggregate_by_year(
        df: DataFrame, date_col: str, vendor_col: str, **measure_cols: str
    ) -> DataFrame:
        (quantity_alias, quantity_col), (dollars_alias, dollars_col) = (
            measure_cols.items()
        )
        return (
            df.filter(col(date_col).between(date(year - 1, 1, 1), date(year, 12, 31)))
            .filter(all_not_null(vendor_col, "brand"))
            .groupBy(
                col(vendor_col).alias("vendor_number"),
                "brand",
                F.year(date_col).alias("year"),
            )
            .agg(
                F.sum(quantity_col).alias(quantity_alias),
                money_sum(dollars_col).alias(dollars_alias),
            )
        )

    valid_purchases = purchases.filter(col("purchase_price") > 0)
    yearly_sales = aggregate_by_year(
        store_sales,
        "sales_date",
        "vendor_no",
        sold="sales_quantity",
        sales="sales_dollars",
    )
    yearly_purchases = aggregate_by_year(
        valid_purchases,
        "purchase_date",
        "vendor_number",
        bought="quantity",
        spend="dollars",
    )

    def build_yearly_totals_array(name: str) -> Column:
        yearly_amounts = [
            when(col("year") == target_year, col(name))
            for target_year in (year - 1, year)
        ]
        return array([coalesce_zero(F.sum(amount)) for amount in yearly_amounts]).alias(
            name
        )

    measures = ("sold", "sales", "bought", "spend")
    pair_totals = (
        union_all([yearly_sales, yearly_purchases])
        .groupBy(PAIR_KEY)
        .agg(*map(build_yearly_totals_array, measures))
    )
    components = _bridge_components(*map(col, measures))
    totals = {
        name: F.sum(component).cast("double") for name, component in components.items()
    }
    return pair_totals.groupBy("vendor_number").agg(
        *[
            when(F.abs(total) >= _ROUNDING_TOLERANCE, total).otherwise(0.0).alias(name)
            for name, total in totals.items()
        ]
    )


def _bridge_components(
    units_sold: Column, revenue: Column, units_purchased: Column, spend: Column
) -> dict[str, Column]:
    """Build a vendor-brand pair's bridge expressions from [prior, current] arrays of yearly totals."""
    unit_price = [safe_divide(revenue[i], units_sold[i]) for i in (0, 1)]
    unit_cost = [safe_divide(spend[i], units_purchased[i]) for i in (0, 1)]
    profit = [(revenue[i] - spend[i]).cast(MONEY_TOTAL) for i in (0, 1)]
    inventory_change = [
        (units_purchased[i] - units_sold[i]) * unit_cost[i] for i in (0, 1)
    ]
    is_comparable = array_min(concat(units_sold, units_purchased)) > 0
    return {
        "prior_profit": profit[0],
        "current_profit": profit[1],
        "volume_effect": when(
            is_comparable,
            (units_sold[1] - units_sold[0]) * (unit_price[0] - unit_cost[0]),
        ),
        "price_effect": when(
            is_comparable, units_sold[1] * (unit_price[1] - unit_price[0])
        ),
        "cost_effect": when(
            is_comparable, units_sold[1] * (unit_cost[0] - unit_cost[1])
        ),
        "stock_effect": when(is_comparable, inventory_change[0] - inventory_change[1]),
        "range_effect": when(~is_comparable, profit[1] - profit[0]),
    }
