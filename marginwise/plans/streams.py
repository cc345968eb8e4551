"""Queries that run a streaming job over all available data and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginwise.errors import ExtractError
from marginwise.plans.common import (
    Source,
    cast_decimals_to_double,
    open_database,
    create_scratch_database,
)
from marginwise.schemas import INTEGER, MONEY, TEXT, make_schema
from marginwise.session import create_small_dataframe
from marginwise.streaming import extracts, invoices, sales
from marginwise.streaming.runner import read_raw_table_stream

_SALES_OUTCOME_SCHEMA = make_schema(
    record_id=INTEGER,
    status=TEXT,
    vendor_no=INTEGER,
    brand=INTEGER,
    sales_quantity=INTEGER,
    sales_dollars=MONEY,
)


def stream_extract_ingest(
    spark: SparkSession, data_dir: Source, file_name: str = "Store-Sales.csv"
) -> DataFrame:
    """Ingest a sales extract as a stream and return the outcome of each record."""
    database = create_scratch_database(spark)
    folder = open_database(spark, data_dir).raw_location
    try:
        extracts.ingest_delivery(
            database, "store_sales", folder, file_name
        ).awaitTermination()
    except ExtractError:
        return cast_decimals_to_double(
            create_small_dataframe(spark, [], _SALES_OUTCOME_SCHEMA)
        )
    outcomes_df = extracts.ingest_outcomes(database, "store_sales")
    return cast_decimals_to_double(outcomes_df.select(_SALES_OUTCOME_SCHEMA.names))


def stream_summary_upsert(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Upsert the sales stream into the summary and return the result."""
    database = create_scratch_database(spark, data_dir)
    sales_stream = _read_raw_stream(spark, data_dir, "store_sales")
    sales.keep_summary_current(database, sales_stream).awaitTermination()
    return cast_decimals_to_double(sales.live_summary(database).read())


def stream_daily_vendor_sales(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Aggregate sales by vendor and day, also reporting the late-arriving portion."""
    database = create_scratch_database(spark)
    sales_stream = _read_raw_stream(spark, data_dir, "store_sales")
    sales.keep_daily_sales_current(database, sales_stream).awaitTermination()
    return cast_decimals_to_double(sales.daily_vendor_sales(database).read())


def stream_invoice_upsert(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Upsert all invoices and corrections, and return the latest invoice for each order."""
    database = create_scratch_database(spark)
    invoice_stream = _read_raw_stream(spark, data_dir, "vendor_invoice")
    invoices.keep_invoices_current(database, invoice_stream).awaitTermination()
    return cast_decimals_to_double(
        invoices.current_invoices(database).read().drop("loaded_at")
    )


def stream_invoice_match(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Report each order's purchase lines and spend not invoiced within 30 days."""
    database = create_scratch_database(spark)
    input_streams = [
        _read_raw_stream(spark, data_dir, name)
        for name in ("purchases", "vendor_invoice")
    ]
    invoices.keep_matches_current(database, *input_streams).awaitTermination()
    return cast_decimals_to_double(invoices.invoice_matches(database).read())


def _read_raw_stream(spark: SparkSession, data_dir: Source, name: str) -> DataFrame:
    return read_raw_table_stream(
        spark, open_database(spark, data_dir).raw_location, name
    )
