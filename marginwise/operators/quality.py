"""Data quality checks for raw tables and the summary: nulls, inconsistencies and duplicate keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    least,
    lit,
    struct,
    when,
)

from marginwise.functions.arithmetic import all_not_null, coalesce_zero, percent
from marginwise.operators.joins import lookup_join, union_all
from marginwise.operators.summary import UNKNOWN_VENDOR_NAME
from marginwise.schemas import PAIR_KEY, RAW_KEYS, RAW_MEASURES, SUMMARY_SCHEMA

OK = "ok"

CHECKED_COLUMNS = {
    name: [*keys, *RAW_MEASURES[name]] for name, keys in RAW_KEYS.items()
}

# Failure statuses and their SQL conditions per table, evaluated in order after the null checks.
_VALUE_RULES = {
    "purchases": {
        "bad_price": "purchase_price <= 0",
        "amount_mismatch": "dollars <> purchase_price * quantity",
    },
    "purchase_prices": {"bad_price": "price <= 0 OR purchase_price <= 0"},
    "store_sales": {
        "bad_price": "sales_price <= 0",
        "amount_mismatch": "sales_dollars <> sales_price * sales_quantity",
    },
    "vendor_invoice": {"bad_price": "freight < 0"},
}


def validation_status(table_name: str) -> Column:
    """Return the first failed check for each row of a raw table, or 'ok'.

    Product returns and duplicate rows are normal business activity and pass validation.
    """
    status = when(~all_not_null(*RAW_KEYS[table_name]), "missing_key").when(
        ~all_not_null(*RAW_MEASURES[table_name]), "missing_value"
    )
    for label, condition in _VALUE_RULES[table_name].items():
        status = status.when(expr(condition), label)
    return status.otherwise(OK)


def find_key_violations(
    purchase_prices: DataFrame, vendor_invoice: DataFrame
) -> DataFrame:
    """Find duplicate keys in the price list and invoices, which the summary double-counts.

    ``versions`` is 1 for duplicates with identical amounts and higher when the amounts conflict.
    """

    def find_duplicate_keys(table_name: str, df: DataFrame) -> DataFrame:
        vendor_key, second_key = RAW_KEYS[table_name]
        return (
            df.filter(all_not_null(vendor_key, second_key))
            .groupBy(vendor_key, second_key, *RAW_MEASURES[table_name])
            .count()
            .groupBy(
                lit(table_name).alias("table_name"),
                vendor_key,
                col(second_key).alias("second_key"),
            )
            .agg(F.sum("count").alias("row_count"), count("*").alias("versions"))
            .filter(col("row_count") > 1)
        )

    return union_all(
        [
            find_duplicate_keys("purchase_prices", purchase_prices),
            find_duplicate_keys("vendor_invoice", vendor_invoice),
        ]
    )


def summary_checks(summary: DataFrame) -> DataFrame:
    """Report the number of failing summary rows and their share of spend for each check.

    An 'error' cannot come from building the summary, so the table was corrupted or edited. A
    'warning' marks rows that are computed correctly but can distort sums or averages.
    """
    purchased_qty = col("total_purchase_quantity")
    sold_qty = col("total_sales_quantity")
    spend = col("total_purchase_dollars")
    sales = col("total_sales_dollars")
    purchase_price = col("purchase_price")
    shelf_price = col("actual_price")
    checks = {
        ("missing_value", "error"): ~all_not_null(*SUMMARY_SCHEMA.names),
        ("profit_mismatch", "error"): col("gross_profit") != sales - spend,
        ("repeated_pair", "warning"): col("count").isNotNull(),
        ("unnamed_vendor", "warning"): col("vendor_name").isin("", UNKNOWN_VENDOR_NAME),
        ("zero_denominator", "warning"): (sales == 0)
        | (spend == 0)
        | (purchased_qty == 0),
        ("negative_total", "warning"): least(sales, spend, purchased_qty, sold_qty) < 0,
        ("sold_beyond_purchases", "warning"): sold_qty > purchased_qty,
        ("no_shelf_price", "warning"): shelf_price <= 0,
        ("paid_above_shelf_price", "warning"): (shelf_price > 0)
        & (purchase_price > shelf_price),
    }
    duplicate_pairs = summary.groupBy(PAIR_KEY).count().filter(col("count") > 1)
    findings = [
        struct(
            lit(name).alias("check_name"),
            lit(severity).alias("severity"),
            count("*").alias("row_count"),
            count_if(is_failing).alias("failing_rows"),
            coalesce_zero(F.sum(when(is_failing, spend))).alias("failing_spend"),
            percent(F.sum(when(is_failing, spend)), F.sum(spend)).alias(
                "spend_share_pct"
            ),
        )
        for (name, severity), is_failing in checks.items()
    ]
    joined_df = lookup_join(summary, duplicate_pairs, PAIR_KEY)
    return joined_df.agg(array(*findings).alias("findings")).select(inline("findings"))
