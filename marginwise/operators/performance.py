"""Sales and profit rankings for vendors and brands, and promotion candidate screening."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
)

from marginwise.functions.arithmetic import coalesce_zero, sum_columns
from marginwise.operators.ordering import rank_all, top_k
from marginwise.operators.percentiles import Percentile, compute_percentiles_by_column
from marginwise.session import materialize


def is_profitable() -> Column:
    """Return the performance analysis filter: positive profit, margin and units sold."""
    return (
        (col("gross_profit") > 0)
        & (col("profit_margin") > 0)
        & (col("total_sales_quantity") > 0)
    )


def profitable_rows(summary: DataFrame) -> DataFrame:
    return summary.filter(is_profitable())


def quality_snapshot(summary: DataFrame) -> DataFrame:
    """Compute counts and totals for all rows ('summary') and for profitable rows ('analysis')."""

    def build_metrics(dataset: str, condition: Column) -> Column:
        def mask_column(col_name: str) -> Column:
            return when(condition, col(col_name))

        return struct(
            lit(dataset).alias("dataset"),
            count_if(condition).alias("row_count"),
            count_distinct(mask_column("vendor_number")).alias("vendors"),
            count_distinct(mask_column("brand")).alias("brands"),
            coalesce_zero(F.sum(mask_column("total_sales_dollars"))).alias(
                "total_sales_dollars"
            ),
            coalesce_zero(F.sum(mask_column("total_purchase_dollars"))).alias(
                "total_purchase_dollars"
            ),
        )

    metrics = array(
        build_metrics("summary", lit(True)), build_metrics("analysis", is_profitable())
    )
    return summary.agg(metrics.alias("datasets")).select(inline("datasets"))


def sales_leaders(summary: DataFrame, group_col: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` values of a column, such as ``brand``, by revenue of profitable rows."""
    revenue = (
        profitable_rows(summary)
        .groupBy(group_col)
        .agg(*sum_columns("total_sales_dollars"))
    )
    return top_k(revenue, [desc("total_sales_dollars"), group_col], k)


def vendor_profit_report(summary: DataFrame) -> DataFrame:
    """Rank vendors by gross profit, merging vendor numbers that share a name."""
    vendor_totals = summary.groupBy("vendor_name").agg(
        F.sum("total_sales_dollars").alias("sales"),
        *sum_columns("gross_profit"),
        avg("profit_margin").alias("avg_profit_margin"),
    )
    return rank_all(vendor_totals, [desc("gross_profit"), "vendor_name"]).rows


def brand_performance(summary: DataFrame) -> DataFrame:
    """Compute sales, mean margin, profit and units of profitable rows per brand and vendor name."""
    return (
        profitable_rows(summary)
        .groupBy("brand", "vendor_name")
        .agg(
            *sum_columns("total_sales_dollars"),
            avg("profit_margin").alias("profit_margin"),
            *sum_columns("gross_profit", "total_sales_quantity"),
        )
    )


class PromotionScreen(NamedTuple):
    """``brand_performance`` rows and the inclusive sales and margin thresholds that filter them."""

    pairs: DataFrame
    sales: Percentile
    margin: Percentile

    @classmethod
    def of(
        cls,
        summary: DataFrame,
        sales_quantile: float = 0.25,
        margin_quantile: float = 0.75,
    ) -> PromotionScreen:
        pairs = materialize(brand_performance(summary))
        quantiles_by_col = {
            "total_sales_dollars": [sales_quantile],
            "profit_margin": [margin_quantile],
        }
        (sales,), (margin,) = compute_percentiles_by_column(
            pairs, quantiles_by_col
        ).values()
        return cls(pairs, sales, margin)

    def passes(self) -> Column:
        return self.sales.covers("total_sales_dollars") & self.margin.reached_by(
            "profit_margin"
        )

    def thresholds(self) -> dict[str, Column]:
        return {
            "sales_threshold": self.sales.column,
            "margin_threshold": self.margin.column,
        }

    def candidates(self) -> DataFrame:
        ranking = rank_all(
            self.pairs.filter(self.passes()),
            [
                F.round("profit_margin", 6).desc(),
                "total_sales_dollars",
                "brand",
                "vendor_name",
            ],
        )
        count = lit(ranking.row_count).cast("long")
        return ranking.rows.withColumns(self.thresholds() | {"candidate_count": count})


def promotion_candidates(
    summary: DataFrame, sales_quantile: float = 0.25, margin_quantile: float = 0.75
) -> DataFrame:
    """Return ``brand_performance`` rows with low sales and a high margin, highest margin first.

    Both thresholds are exact percentiles and inclusive.
    """
    return PromotionScreen.of(summary, sales_quantile, margin_quantile).candidates()


def approx_promotion_candidates(
    summary: DataFrame,
    sales_quantile: float = 0.25,
    margin_quantile: float = 0.75,
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate ``promotion_candidates`` without sorting.

    The thresholds have a relative rank error of at most ``1 / accuracy``.
    """
    sales = col("total_sales_dollars")
    margin = col("profit_margin")
    pairs = materialize(
        brand_performance(summary).select("brand", "vendor_name", sales, margin)
    )
    sales_threshold, margin_threshold = pairs.agg(
        percentile_approx(sales, sales_quantile, accuracy),
        percentile_approx(margin, margin_quantile, accuracy),
    ).first()
    return pairs.filter(
        (sales <= sales_threshold) & (margin >= margin_threshold)
    ).withColumns(
        {
            "sales_threshold": lit(sales_threshold).cast("double"),
            "margin_threshold": lit(margin_threshold).cast("double"),
        }
    )
