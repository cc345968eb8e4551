"""Answer the twelve recurring business questions and store each result as ``report_<name>``.

=======  ====================================================  ================================
1        Which vendors and brands earn the most revenue?       top_vendors, top_brands
2        Which vendors account for the most spend?             spend_pareto
3, 4     How concentrated is spend; who makes up 80% of it?    spend_concentration
5        Which brands have low sales but high margins?         promotion_candidates
6        Do larger purchases cost less per unit?               price_fit, price_curve
7        Which purchase size is cheapest?                      quantity_bands, optimal_band
8        Which vendors have low inventory turnover?            low_turnover_vendors
9, 10    How much capital is in unsold stock, by vendor?       locked_capital
11       How are margins distributed in top and low tiers?     tier_distribution
12       What are the confidence intervals of their means?     tier_intervals
=======  ====================================================  ================================

The scatter plots for questions 5 and 6 use scatter_points, promotion_thresholds, price_curve and
purchase_sample.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from marginwise.functions.arithmetic import coalesce_zero
from marginwise.operators import concentration, inventory, performance, pricing, tiers
from marginwise.operators.joins import union_all
from marginwise.session import run_concurrently
from marginwise.sources.database import Database
from marginwise.sources.summary_store import stored_summary

ResultWriter = Callable[[str, DataFrame], DataFrame]


def report_table_name(name: str) -> str:
    return f"report_{name}"


def answer_business_questions(database: Database) -> DataFrame:
    """Overwrite all report tables and return one row of headline metrics derived from them.

    The summary's files are listed once, so every report reads the same snapshot.
    """
    summary = stored_summary(database)
    purchases = database.raw("purchases")
    answers: dict[str, DataFrame] = {}
    store = partial(_store_result, database, answers)
    tasks = [
        partial(_store_pricing_and_charts, purchases),
        _store_sales_leaders,
        _store_spend_analysis,
        _store_inventory_analysis,
        _store_tier_analysis,
    ]
    run_concurrently(database.spark, [partial(task, summary, store) for task in tasks])
    return _build_headline_metrics(answers)


def store_chart_data(database: Database) -> DataFrame:
    """Overwrite only the results and chart data for questions 5 to 7; return all scatter points."""
    summary = stored_summary(database)
    purchases = database.raw("purchases")
    return _store_pricing_and_charts(
        purchases, summary, partial(_store_result, database, {})
    )


def _store_result(
    database: Database, answers: dict[str, DataFrame], name: str, rows: DataFrame
) -> DataFrame:
    answers[name] = database.replace(report_table_name(name), rows)
    return answers[name]


def _store_sales_leaders(summary: DataFrame, store: ResultWriter) -> None:
    store("quality_snapshot", performance.quality_snapshot(summary))
    store("top_vendors", performance.sales_leaders(summary, "vendor_name"))
    store("top_brands", performance.sales_leaders(summary, "brand"))


def _store_spend_analysis(summary: DataFrame, store: ResultWriter) -> None:
    pareto_df = store("spend_pareto", concentration.spend_pareto(summary))
    store("spend_concentration", concentration.spend_concentration(pareto_df))


def _store_pricing_and_charts(
    purchases: DataFrame, summary: DataFrame, store: ResultWriter
) -> DataFrame:
    brand_points_df, *_ = run_concurrently(
        summary.sparkSession,
        [
            lambda: _store_promotion_candidates(summary, store),
            lambda: _store_bulk_purchase_analysis(purchases, store),
            lambda: store("purchase_sample", pricing.sample_lines(purchases)),
        ],
    )
    price_points_df = (
        pricing.filter_valid_lines(purchases)
        .groupBy("quantity", "purchase_price")
        .count()
    )
    point_cols = _scatter_point_columns(
        "quantity", "purchase_price", col("count"), lit(False)
    )
    price_points_df = price_points_df.select(
        lit("bulk_price").alias("chart"), *point_cols
    )
    return store("scatter_points", union_all([brand_points_df, price_points_df]))


def _scatter_point_columns(
    x: str, y: str, count: Column, highlighted: Column
) -> list[Column]:
    return [
        col(x).cast("double").alias("x"),
        col(y).cast("double").alias("y"),
        count.cast("long").alias("point_count"),
        highlighted.alias("highlighted"),
    ]


def _store_promotion_candidates(summary: DataFrame, store: ResultWriter) -> DataFrame:
    """Store the candidates and thresholds; return scatter points with candidates highlighted."""
    screen = performance.PromotionScreen.of(summary)
    store("promotion_candidates", screen.candidates())
    single_row_df = summary.sparkSession.range(1, numPartitions=1).select()
    store("promotion_thresholds", single_row_df.withColumns(screen.thresholds()))
    point_cols = _scatter_point_columns(
        "total_sales_dollars", "profit_margin", lit(1), screen.passes()
    )
    return screen.pairs.select(
        lit("brand_margin").alias("chart"), "brand", "vendor_name", *point_cols
    )


def _store_bulk_purchase_analysis(purchases: DataFrame, store: ResultWriter) -> None:
    histogram = pricing.quantity_histogram(purchases)
    fit_df = store("price_fit", pricing.histogram_fit(histogram))
    store("price_curve", pricing.fit_curve(histogram, fit_df))
    bands_df = store("quantity_bands", pricing.quantity_bands(histogram))
    store("optimal_band", pricing.optimal_band(bands_df, fit_df))


def _store_inventory_analysis(summary: DataFrame, store: ResultWriter) -> None:
    store("low_turnover_vendors", inventory.low_turnover_vendors(summary))
    store("locked_capital", inventory.locked_capital_pareto(summary))


def _store_tier_analysis(summary: DataFrame, store: ResultWriter) -> None:
    vendor_tiers_df = store("vendor_tiers", tiers.vendor_tiers(summary))
    margins_df = tiers.tier_margins(summary, vendor_tiers_df)
    store("tier_distribution", tiers.margin_distribution(margins_df))
    store("tier_intervals", tiers.margin_intervals(vendor_tiers_df, margins_df))


def _build_headline_metrics(answers: dict[str, DataFrame]) -> DataFrame:
    """Union the reports' metrics (at most one row per selection) and aggregate into one row."""

    def select_metrics(
        name: str, condition: Column | None = None, **columns: Column | str
    ) -> DataFrame:
        df = answers[name] if condition is None else answers[name].filter(condition)
        return df.select(*columns.values()).toDF(*columns)

    dataset = col("dataset")
    tier = col("tier")
    is_top_ranked = col("rank") == 1
    metrics_df = union_all(
        [
            select_metrics(
                "quality_snapshot", dataset == "summary", summary_rows="row_count"
            ),
            select_metrics(
                "quality_snapshot", dataset == "analysis", analysis_rows="row_count"
            ),
            select_metrics("top_vendors", is_top_ranked, top_vendor_name="vendor_name"),
            select_metrics("top_brands", is_top_ranked, top_brand="brand"),
            answers["spend_concentration"].select(
                "total_spend", "top10_share_pct", "vendors_for_80"
            ),
            select_metrics("promotion_candidates", promotion_pairs=F.count("*")),
            answers["price_fit"].select("correlation", "change_per_doubling"),
            select_metrics(
                "optimal_band", optimal_min_qty="min_qty", optimal_max_qty="max_qty"
            ),
            select_metrics("low_turnover_vendors", slow_vendors=F.count("*")),
            select_metrics(
                "locked_capital",
                total_locked_capital=coalesce_zero(F.sum("locked_capital")),
            ),
            select_metrics(
                "tier_intervals", tier == tiers.TOP_TIER, top_tier_margin="mean_margin"
            ),
            select_metrics(
                "tier_intervals", tier == tiers.LOW_TIER, low_tier_margin="mean_margin"
            ),
        ]
    )
    return metrics_df.agg(*[F.max(name).alias(name) for name in metrics_df.columns])
