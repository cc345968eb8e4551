"""Exploratory profiling of the raw tables: sizes, schemas, null counts and per-vendor records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnan,
    isnull,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, FloatType, StructField

from marginwise.functions.arithmetic import all_not_null, money_sum, coalesce_zero
from marginwise.functions.text import quote_identifier
from marginwise.operators.joins import lookup_join, union_all
from marginwise.operators.summary import ROW_KEY
from marginwise.schemas import ORDER_KEY, PAIR_KEY, RAW_KEYS, RAW_MEASURES, RawTables

# HyperLogLog sketches with 2^14 registers estimate distinct counts with a standard error of 0.8%.
# They stay sparse, and nearly exact, for small groups.
_SKETCH_BITS = 14
# KLL sketches of this size have a rank error within 0.02% at 99% confidence.
_QUANTILE_SKETCH_SIZE = 2**14
_PROFILE_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# Output columns of vendor_trail, and the select expressions that map each raw table to them.
_TRAIL_COLUMNS = [
    *PAIR_KEY,
    "po_number",
    "quantity",
    "unit_price",
    "dollars",
    "freight",
]
_TRAIL_SOURCES = {
    "purchases": [
        *PAIR_KEY,
        "po_number",
        "quantity",
        "purchase_price AS unit_price",
        "dollars",
    ],
    "purchase_prices": [*PAIR_KEY, "price AS unit_price"],
    "store_sales": [
        "vendor_no AS vendor_number",
        "brand",
        "sales_quantity AS quantity",
        "sales_price AS unit_price",
        "sales_dollars AS dollars",
    ],
    "vendor_invoice": [*ORDER_KEY, "quantity", "dollars", "freight"],
}


def table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and schema of each table."""
    return union_all(
        table.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            lit(len(table.columns)).cast("long").alias("column_count"),
            lit(",".join(table.columns)).alias("column_names"),
            lit(";".join(dtype for _, dtype in table.dtypes)).alias("column_types"),
        )
        for name, table in tables.items()
    )


def column_profile(name: str, table: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Return the label, position, type and null count of each column in a table."""
    column_stats = [
        struct(
            lit(position).cast("long").alias("position"),
            lit(label).alias("column_name"),
            lit(field.dataType.simpleString()).alias("column_type"),
            count("*").alias("row_count"),
            count_if(isnull(quote_identifier(field.name))).alias("null_count"),
        )
        for position, (label, field) in enumerate(
            zip(labels, table.schema, strict=True), start=1
        )
    ]
    return _aggregate_per_column(table, column_stats, lit(name).alias("table_name"))


def table_previews(tables: Mapping[str, DataFrame], limit: int = 5) -> DataFrame:
    """Return up to ``limit`` rows per table as JSON, so different schemas fit in one result."""
    row_json = to_json(struct("*"), {"ignoreNullFields": "false"})
    return union_all(
        table.limit(limit).select(
            lit(name).alias("table_name"), row_json.alias("row_json")
        )
        for name, table in tables.items()
    )


def null_profile(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Count null or NaN values in each column, scanning each dataset once."""

    def count_nulls(field: StructField) -> Column:
        value = col(quote_identifier(field.name))
        is_missing = value.isNull()
        if isinstance(field.dataType, DoubleType | FloatType):
            is_missing |= isnan(value)
        return struct(
            lit(field.name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(is_missing).alias("null_count"),
        )

    return union_all(
        _aggregate_per_column(
            df, [count_nulls(field) for field in df.schema], lit(name).alias("dataset")
        )
        for name, df in datasets.items()
    )


def approx_raw_profile(raw: RawTables) -> DataFrame:
    """Compute the range and approximate distinct count and quantiles of quantity and money columns.

    The estimates use sketches, so each table is scanned once and no rows are shuffled.
    """

    def build_stats(name: str) -> Column:
        value = col(name).cast("double")
        sketch = when(
            count(value) > 0, kll_sketch_agg_double(value, _QUANTILE_SKETCH_SIZE)
        )
        quantiles = kll_sketch_get_quantile_double(
            sketch, lit([*_PROFILE_QUANTILES.values()])
        )
        return struct(
            lit(name).alias("column_name"),
            count(value).alias("value_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            _approx_distinct(name).alias("distinct_values"),
            *[quantiles[i].alias(label) for i, label in enumerate(_PROFILE_QUANTILES)],
        )

    return union_all(
        _aggregate_per_column(
            table,
            list(map(build_stats, RAW_MEASURES[name])),
            lit(name).alias("table_name"),
        )
        for name, table in raw.by_name().items()
    )


def approx_vendor_reach(store_sales: DataFrame) -> DataFrame:
    """Estimate each vendor's distinct brands, stores and placements (store-brand pairs).

    Sales lines are pre-aggregated by placement because Spark falls back to sort-based aggregation
    for sketches when there are many groups.
    """
    return (
        store_sales.filter(col("vendor_no").isNotNull())
        .groupBy("vendor_no", "store", "brand")
        .count()
        .groupBy("vendor_no")
        .agg(
            F.sum("count").alias("line_count"),
            _approx_distinct("brand").alias("brands"),
            _approx_distinct("store").alias("stores"),
            _approx_distinct("store", "brand").alias("placements"),
        )
    )


def vendor_rows(raw: RawTables, vendor: int, limit: int = 500) -> dict[str, DataFrame]:
    """Return up to ``limit`` rows for one vendor from each raw table, with all columns."""
    return {
        name: table.filter(col(RAW_KEYS[name][0]) == vendor).limit(limit)
        for name, table in raw.by_name().items()
    }


def vendor_trail(raw: RawTables, vendor: int, limit: int = 500) -> DataFrame:
    """Union the ``vendor_rows`` results for all four tables under a common schema."""
    return union_all(
        df.selectExpr(*_TRAIL_SOURCES[name]).withColumn("table_name", lit(name))
        for name, df in vendor_rows(raw, vendor, limit).items()
    ).select("table_name", *_TRAIL_COLUMNS)


def vendor_purchases_by_price(purchases: DataFrame, vendor: int) -> DataFrame:
    """Sum one vendor's units and spend per brand and unit price."""
    return (
        purchases.filter(col("vendor_number") == vendor)
        .filter(all_not_null("brand", "purchase_price"))
        .groupBy("brand", "purchase_price")
        .agg(
            coalesce_zero(F.sum("quantity")).alias("quantity"),
            coalesce_zero(money_sum("dollars")).alias("dollars"),
        )
    )


def vendor_sales_by_brand(store_sales: DataFrame, vendor: int) -> DataFrame:
    """Sum one vendor's revenue, unit prices and units per brand."""
    return (
        store_sales.filter((col("vendor_no") == vendor) & col("brand").isNotNull())
        .groupBy("brand")
        .agg(
            coalesce_zero(money_sum("sales_dollars")).alias("sales_dollars"),
            coalesce_zero(money_sum("sales_price")).alias("sales_price"),
            coalesce_zero(F.sum("sales_quantity")).alias("sales_quantity"),
        )
    )


def purchase_summary_by_brand(
    purchases: DataFrame, purchase_prices: DataFrame
) -> DataFrame:
    """Join purchase totals to the price list on brand only, regardless of the listing vendor.

    Each purchase line is counted once per listing of its brand. ``purchase_price`` is the lowest
    price paid; ``actual_price`` and ``volume`` come from the brand's highest-priced listing.
    """
    purchase_totals = (
        purchases.filter(col("purchase_price") > 0)
        .groupBy(ROW_KEY)
        .agg(
            F.min("purchase_price").alias("purchase_price"),
            F.sum("quantity").alias("quantity"),
            money_sum("dollars").alias("dollars"),
        )
    )
    brand_listings = purchase_prices.groupBy("brand").agg(
        count("*").alias("listings"), F.max(struct("price", "volume")).alias("listing")
    )
    return lookup_join(purchase_totals, brand_listings, ["brand"], "inner").select(
        *ROW_KEY,
        "purchase_price",
        "listing.volume",
        col("listing.price").alias("actual_price"),
        (col("quantity") * col("listings")).alias("total_purchase_quantity"),
        (col("dollars") * col("listings")).alias("total_purchase_dollars"),
    )


def _aggregate_per_column(
    table: DataFrame, aggregates: list[Column], label: Column
) -> DataFrame:
    """Compute one struct of aggregates per column in a single pass and explode them into rows."""
    return table.agg(array(*aggregates).alias("columns")).select(
        label, inline("columns")
    )


def _approx_distinct(*cols: str) -> Column:
    """Build an aggregate that estimates distinct combinations, ignoring those containing a null."""
    key_hash = when(all_not_null(*cols), xxhash64(*cols))
    return hll_sketch_estimate(hll_sketch_agg(key_hash, _SKETCH_BITS))
