"""Tests for column pruning, predicate pushdown and partial aggregation before shuffles."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import row_number

from marginwise.plans import inventory, performance, pricing, quality, summary
from marginwise.session import materialize, materialize_table
from tests.physical_plans import (
    assert_scalable_plan,
    every_plan_checked,
    get_physical_plan,
)


@pytest.fixture(autouse=True)
def large_tables(configure):
    """Disable automatic broadcast joins and avoid truncating scan metadata in plans."""
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    configure({"spark.sql.maxMetadataStringLength": 999})


def get_table_scans(df):
    """Return the columns and pushed filters for each scanned table."""
    pattern = (
        r"FileScan parquet \[(.*?)\].*/(\w+)\.parquet\].*PushedFilters: \[(.*?)\], Read"
    )
    return {
        table: (set(re.findall(r"(\w+)#", columns)), filters)
        for columns, table, filters in re.findall(pattern, get_physical_plan(df))
    }


def test_summary_scans_each_table_once_and_aggregates_before_shuffle(spark, shop_dir):
    df = summary.summary_kpis(spark, shop_dir)
    plan = get_physical_plan(df)
    assert plan.count("FileScan") == 4
    assert (
        len(re.findall(r"partial_.*\n(?:.*(?:Project|Filter) .*\n)*.*FileScan", plan))
        == 4
    )
    assert get_table_scans(df)["vendor_invoice"][0] == {"vendor_number", "freight"}
    assert "GreaterThan(purchase_price,0" in get_table_scans(df)["purchases"][1]


def test_queries_prune_unused_tables_and_columns(spark, shop_dir):
    assert get_table_scans(performance.vendor_spend(spark, shop_dir)).keys() == {
        "purchases",
        "purchase_prices",
    }
    sales_columns, _ = get_table_scans(inventory.vendor_turnover(spark, shop_dir))[
        "store_sales"
    ]
    assert sales_columns == {"vendor_no", "brand", "sales_quantity"}


@pytest.mark.parametrize(
    "query, table, pushed",
    [
        (quality.vendor_sales_by_brand, "store_sales", "EqualTo(vendor_no,4466)"),
        (quality.vendor_rows, "vendor_invoice", "EqualTo(vendor_number,4466)"),
        (pricing.price_log_fit, "purchases", "GreaterThan(quantity,0)"),
        (
            inventory.unsold_stock_aging,
            "store_sales",
            "LessThanOrEqual(sales_date,2025-12-31)",
        ),
    ],
)
def test_filters_are_pushed_down(spark, shop_dir, query, table, pushed):
    assert pushed in get_table_scans(query(spark, shop_dir))[table][1]


def test_plan_check_rejects_unpartitioned_windows_and_cross_joins(spark):
    numbers_df = spark.range(0, 10, 1, 2)
    ranked_df = numbers_df.withColumn("rank", row_number().over(Window.orderBy("id")))
    for df in (ranked_df, numbers_df.join(spark.range(3))):
        for operation in (assert_scalable_plan, materialize, materialize_table):
            with every_plan_checked(), pytest.raises(AssertionError):
                operation(df)
