"""Dashboard queries: summary filters, rollups of the filtered rows and panel data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    grouping,
    lit,
    when,
)

from marginwise.functions.arithmetic import coalesce_zero, percent, ratio, sum_columns
from marginwise.functions.text import format_money, format_multiple, format_percent
from marginwise.operators.ordering import rank_all, top_k
from marginwise.schemas import MONEY_TOTAL, SUMMARY_SCHEMA, VENDOR_KEY


@dataclass(frozen=True)
class Selection:
    """A filter on the summary. An empty list matches all values; ``min_margin`` always applies."""

    vendor_names: Sequence[str] = ()
    brands: Sequence[int] = ()
    min_margin: float = -100

    def matches(self) -> Column:
        condition = col("profit_margin") >= self.min_margin
        if self.vendor_names:
            condition &= col("vendor_name").isin(*self.vendor_names)
        if self.brands:
            condition &= col("brand").isin(*self.brands)
        return condition


def apply_selection(
    summary: DataFrame, selection: Selection | None = None
) -> DataFrame:
    """Filter the summary by a selection; by default, keep rows with a margin of at least -100%."""
    return summary.filter((selection or Selection()).matches())


def apply_selections(
    summary: DataFrame, selections: Mapping[str, Selection]
) -> DataFrame:
    """Apply several named selections in one pass, labelling each match in ``selection``."""
    labels = [when(selection.matches(), name) for name, selection in selections.items()]
    return summary.select(
        explode(array_compact(array(*labels))).alias("selection"), "*"
    )


def filter_options(summary: DataFrame) -> DataFrame:
    """Return distinct brands and vendor names as filter options, each ranked in ascending order."""
    brand, name = col("brand"), col("vendor_name")
    options = summary.groupingSets([[brand], [name]], brand, name).agg(
        (grouping(brand) == 0).alias("is_brand")
    )
    ranked = rank_all(
        options.dropna(how="all", subset=["brand", "vendor_name"]),
        [desc("is_brand"), brand, name],
    ).rows
    is_brand = col("is_brand")
    brand_count = ranked.agg(count_if(is_brand)).scalar()
    return ranked.select(
        when(is_brand, "brand").otherwise("vendor_name").alias("field"),
        coalesce(brand.cast("string"), name).alias("value"),
        (col("rank") - when(is_brand, 0).otherwise(brand_count)).alias("rank"),
    )


def kpi_totals(df: DataFrame) -> DataFrame:
    """Compute overall KPIs. ``avg_margin`` is the unweighted row mean, not a ratio of totals."""
    money_cols = ("total_sales_dollars", "gross_profit", "total_purchase_dollars")
    return df.agg(
        count("*").alias("row_count"),
        *[coalesce_zero(F.sum(name)).alias(name) for name in money_cols],
        avg("profit_margin").alias("avg_margin"),
    )


def vendor_rollup(df: DataFrame) -> DataFrame:
    """Aggregate by vendor number and name, deriving margin and turnover from the totals.

    Each summary row repeats its vendor's total freight, so freight uses max rather than sum.
    ``gross_profit_magnitude`` is always positive, so it can be used as a bubble chart size.
    """
    totals = df.groupBy(VENDOR_KEY).agg(
        *sum_columns("total_sales_dollars", "total_purchase_dollars"),
        *sum_columns("total_sales_quantity", "total_purchase_quantity"),
        F.max("freight_cost").alias("freight_cost"),
        *sum_columns("gross_profit"),
    )
    return totals.withColumns(
        {
            "gross_profit_magnitude": greatest(F.abs("gross_profit"), lit(1)),
            "profit_margin": percent("gross_profit", "total_sales_dollars"),
            "stock_turnover": ratio("total_sales_quantity", "total_purchase_quantity"),
        }
    )


def brand_rollup(df: DataFrame) -> DataFrame:
    """Aggregate sales, spend, profit and unweighted mean margin per brand across its vendors."""
    return df.groupBy("brand").agg(
        *sum_columns("total_sales_dollars", "total_purchase_dollars", "gross_profit"),
        avg("profit_margin").alias("avg_margin"),
    )


def vendor_leaderboard(vendors: DataFrame, k: int = 12) -> DataFrame:
    """Return the top ``k`` rows of a ``vendor_rollup`` by sales."""
    metrics = vendors.select(
        *VENDOR_KEY, "total_sales_dollars", "gross_profit", "profit_margin"
    )
    return top_k(metrics, _sales_sort_order(*VENDOR_KEY), k)


def brand_mix(brands: DataFrame, k: int = 15) -> DataFrame:
    """Return the top ``k`` rows of a ``brand_rollup`` by sales, with their combined sales."""
    mix_total = F.sum("total_sales_dollars").over(Window.partitionBy())
    return top_k(brands, _sales_sort_order("brand"), k).withColumn(
        "mix_total_sales", mix_total
    )


def top_brands_by_profit(brands: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` rows of a ``brand_rollup`` by gross profit."""
    metrics = brands.select(
        "brand", "gross_profit", "total_sales_dollars", "avg_margin"
    )
    return top_k(metrics, [desc("gross_profit"), *_sales_sort_order("brand")], k)


def vendor_cards(vendors: DataFrame, vendor_name: str | None = None) -> DataFrame:
    """Return the top row of a ``vendor_rollup`` by sales, optionally filtering by name first."""
    if vendor_name is not None:
        vendors = vendors.filter(col("vendor_name") == vendor_name)
    return vendors.orderBy(*_sales_sort_order(*VENDOR_KEY)).limit(1)


def vendor_drilldown(
    df: DataFrame,
    vendors: DataFrame,
    vendor_name: str | None = None,
    k: int | None = None,
) -> DataFrame:
    """Rank one vendor name's rows by sales and add its KPIs, keeping the top ``k`` if given.

    ``vendors`` is the ``vendor_rollup`` of ``df``, and the name defaults to its top vendor by
    sales. If several vendor numbers share the name, the KPIs come from the best-selling one.
    """
    top_vendor = vendor_cards(vendors, vendor_name).first()

    def get_vendor_field(name: str) -> Column:
        return lit(top_vendor[name] if top_vendor else None).cast(
            vendors.schema[name].dataType
        )

    vendor_rows = df.filter(
        col("vendor_name") == get_vendor_field("vendor_name")
    ).select(
        *VENDOR_KEY,
        "brand",
        "total_purchase_dollars",
        "total_sales_dollars",
        "gross_profit",
        "profit_margin",
        "stock_turnover",
    )
    order = _sales_sort_order(
        "brand", "vendor_number", "total_purchase_dollars", "stock_turnover"
    )
    ranked = (
        rank_all(vendor_rows, order).rows if k is None else top_k(vendor_rows, order, k)
    )
    return ranked.withColumns(
        {
            "vendor_sales": get_vendor_field("total_sales_dollars"),
            "vendor_gross_profit": get_vendor_field("gross_profit"),
            "vendor_margin": get_vendor_field("profit_margin"),
            "vendor_turnover": get_vendor_field("stock_turnover"),
        }
    )


def audit_report(df: DataFrame) -> DataFrame:
    """Rank all rows by sales and format money, percentages and ratios for display."""
    order = _sales_sort_order(
        "vendor_number",
        "brand",
        "vendor_name",
        "total_purchase_dollars",
        "total_purchase_quantity",
        "purchase_price",
    )
    return format_for_display(rank_all(df, order).rows)


def format_for_display(df: DataFrame) -> DataFrame:
    """Format any of the summary's money, percentage and ratio columns in ``df`` as strings."""
    total_cols = [
        field.name for field in SUMMARY_SCHEMA if field.dataType == MONEY_TOTAL
    ]
    formatted = (
        {name: format_money(name) for name in total_cols}
        | {
            name: format_money(name, places=2)
            for name in ("purchase_price", "actual_price")
        }
        | {
            name: format_multiple(name)
            for name in ("stock_turnover", "sales_to_purchase_ratio")
        }
        | {"profit_margin": format_percent("profit_margin")}
    )
    return df.withColumns(
        {name: formatted[name] for name in df.columns if name in formatted}
    )


def _sales_sort_order(*tie_breakers: str) -> list[Column | str]:
    return [desc("total_sales_dollars"), *tie_breakers]
